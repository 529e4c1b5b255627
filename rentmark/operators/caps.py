"""Upper bounds for filtering out outlier pairs."""

from dataclasses import dataclass, fields
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentmark.schema import RAW_OBJECT_PRICE


@dataclass(frozen=True)
class Caps:
    """Inclusive upper bounds on a pair's values. None disables a cap; null values fail an active cap."""

    object_price: float | None = None
    analog_price: float | None = None
    price_gap: float | None = None
    rooms: float | None = None
    ceiling: float | None = None

    def condition(self, object_price_column: str = "a_price") -> Column:
        """Build a predicate for all active caps, using simple comparisons to allow Parquet predicate pushdown."""
        bounds = [
            (object_price_column, self.object_price),
            ("b_price", self.analog_price),
            (f"abs({object_price_column} - b_price)", self.price_gap),
            ("a_rooms", self.rooms),
            ("b_rooms", self.rooms),
            ("a_ceiling_height_fillna_own", self.ceiling),
            ("b_ceiling_height_fillna_own", self.ceiling),
        ]
        return reduce(
            and_,
            [F.expr(expr) <= cap for expr, cap in bounds if cap is not None],
            F.lit(True),
        )

    def apply(self, pairs: DataFrame) -> DataFrame:
        """Filter raw or loaded pairs to those within the caps, leaving all columns unchanged."""
        return pairs.filter(
            self.condition(
                RAW_OBJECT_PRICE if RAW_OBJECT_PRICE in pairs.columns else "a_price"
            )
        )

    def flags(self) -> dict[str, Column]:
        """Return a ``fails_<cap>`` column per active cap, to flag loaded pairs instead of dropping them."""
        return {
            f"fails_{name}": ~cap.condition().eqNullSafe(True)
            for name, cap in self.one_by_one().items()
        }

    def one_by_one(self) -> dict[str, "Caps"]:
        """Return a separate ``Caps`` instance for each active cap, keyed by name."""
        limits = {field.name: getattr(self, field.name) for field in fields(self)}
        return {
            name: Caps(**{name: limit})
            for name, limit in limits.items()
            if limit is not None
        }


NO_CAPS = Caps()
# Thresholds derived from the price and attribute studies.
STUDY_CAPS = Caps(
    object_price=172_500, analog_price=232_000, price_gap=220_100, rooms=10, ceiling=7
)
# Looser thresholds that drop only obvious data entry errors from the training data.
TRAINING_CAPS = Caps(rooms=10, ceiling=9)
