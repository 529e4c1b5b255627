"""Fill policies: per-attribute rules for handling missing values."""

import re
from collections.abc import Collection, Mapping
from dataclasses import dataclass

from rentmark.schema import ATTRIBUTE_TYPES, ATTRIBUTES

STATISTICS = ("mean", "median", "mode")
# Components of a flat's area, imputed from their mean ratio to the total area.
AREA_PARTS = ("living_area", "kitchen_area")
# The share of serviced flats depends on the building type, so it is imputed per wall material.
GROUP_FILLED_ATTRIBUTE = "is_apartment_mean"
GROUP_KEY = "wall_material_fillna_sim_low"

_DECIMAL = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)")
_BOOLEANS = {"True": 1.0, "False": 0.0}


@dataclass(frozen=True)
class FillRule:
    """The parsed missing value treatment for one attribute.

    ``method`` is keep, delete, mean, median, mode, ratio, group, constant or invalid. ``argument`` is the constant
    (booleans as 0 or 1), or the statistic of a group fill.
    """

    attribute: str
    method: str
    argument: float | str | None = None

    @classmethod
    def parse(cls, attribute: str, treatment: str | None) -> "FillRule":
        """Parse an analyst's treatment string by exact match. Unsupported treatments yield an ``invalid`` rule."""
        dtype = ATTRIBUTE_TYPES.get(attribute)
        if dtype is None or treatment is None:
            return cls(attribute, "invalid")
        if treatment in ("keep", "delete"):
            return cls(attribute, treatment)
        if attribute in AREA_PARTS:
            return cls(attribute, "ratio")
        if treatment in STATISTICS:
            if attribute == GROUP_FILLED_ATTRIBUTE:
                return cls(attribute, "group", treatment)
            is_supported = treatment == "mode" or dtype not in ("string", "boolean")
            return cls(attribute, treatment if is_supported else "invalid")
        constant = _parse_constant(treatment, dtype)
        return (
            cls(attribute, "invalid")
            if constant is None
            else cls(attribute, "constant", constant)
        )

    @property
    def fills(self) -> bool:
        """Whether the rule imputes nulls."""
        return self.method not in ("keep", "delete", "invalid")


def _parse_constant(text: str, dtype: str) -> float | str | None:
    if dtype == "string":
        return text
    if dtype == "boolean":
        return _BOOLEANS.get(text)
    return float(text) if _DECIMAL.fullmatch(text) else None


class FillPolicy:
    """A validated mapping from attribute to treatment. Unlisted attributes and those marked ``delete`` are dropped."""

    def __init__(self, treatments: Mapping[str, object]):
        self.treatments = {
            name: None if value is None else str(value)
            for name, value in treatments.items()
        }
        self.rules = [
            FillRule.parse(name, treatment)
            for name, treatment in self.treatments.items()
        ]
        invalid = {
            rule.attribute: self.treatments[rule.attribute]
            for rule in self.rules
            if rule.method == "invalid"
        }
        if invalid:
            raise ValueError(f"unknown attributes or unsuitable treatments: {invalid}")

    @property
    def kept(self) -> list[str]:
        """The retained attributes, in column order. Excludes the listing ID, which is always retained."""
        return [
            name
            for name in ATTRIBUTES[1:]
            if self.treatments.get(name, "delete") != "delete"
        ]

    @property
    def filled(self) -> list[str]:
        """The attributes imputed by the policy, in column order."""
        return sorted(
            (rule.attribute for rule in self.rules if rule.fills), key=ATTRIBUTES.index
        )

    def only(self, attributes: Collection[str]) -> "FillPolicy":
        """Return a copy restricted to ``attributes``, to avoid fitting and joining unused columns."""
        return FillPolicy(
            {
                name: treatment
                for name, treatment in self.treatments.items()
                if name in attributes
            }
        )

    def changed(self, **overrides: object) -> "FillPolicy":
        """Return a copy with the given treatments overridden."""
        return FillPolicy({**self.treatments, **overrides})


# Treatments selected in the attribute study. 'change' imputes an area component from its ratio to the total area.
BASELINE_POLICY = FillPolicy(
    {
        "offer_id": "keep",
        "price": "keep",
        "n_photos": "keep",
        "source": "keep",
        "house_guid": "keep",
        "house_lat": "keep",
        "house_lon": "keep",
        "floor": "keep",
        "rooms": "keep",
        "renovation": "delete",
        "repair_class_id": "mean",
        "quality_class_id": "mean",
        "quality": "mean",
        "balconies": "0",
        "loggias": "0",
        "area_total": "keep",
        "living_area": "change",
        "kitchen_area": "change",
        "built_year_fillna_own": "delete",
        "built_year_fillna_sim_low": "median",
        "entrance_count": "mode",
        "elevators_count": "mode",
        "floors_fillna_own": "mode",
        "wall_material_fillna_own": "delete",
        "wall_material_fillna_sim_low": "mode",
        "ceiling_height_fillna_own": "mode",
        "flat_class_mean": "mean",
        "is_apartment_mean": "mean",
        "region": "keep",
        "amenities": "keep",
        "infrastructure": "keep",
        "commission": "delete",
        "deposit": "mean",
        "haggle": "True",
        "communal_payments": "delete",
    }
)
# The model uses the more granular quality score, so the two assessed class columns are dropped.
CORRECTIONS_POLICY = BASELINE_POLICY.changed(
    repair_class_id="delete", quality_class_id="delete"
)
