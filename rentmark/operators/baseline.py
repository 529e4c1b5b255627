"""Baseline model: estimate an object's price by averaging the rents of its most similar analogs."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from rentmark.functions.pricing import (
    SIMILARITY_ATTRIBUTES,
    difference_columns,
    pct_error,
)
from rentmark.operators.ranking import top_k_per_group, window_group_limit_threshold
from rentmark.operators.reducers import Reducer, reduce_groups

# An object listed at multiple prices gets one estimate per price, computed from the pairs with that price.
ESTIMATE_KEY = ("a_offer_id", "a_price")
TIE_BREAK_COLUMNS = ("b_offer_id", "b_valid_from", "b_price", "a_price")

_CONFIGURABLE_REDUCERS = ("mean", "median", "min", "max")
_CONFIGURABLE_ORDERS = frozenset(f"{name}_diff" for name in SIMILARITY_ATTRIBUTES)


@dataclass(frozen=True)
class Baseline:
    """A rule for selecting an object's analogs and aggregating their prices.

    If ``max_area_diff`` is set, all analogs within that many square metres are used and ``analogs_num`` is ignored.
    Otherwise the first ``analogs_num`` are used, in ascending ``sort_by`` order. If neither is set, all are used.
    Duplicate rows and rows with a null price count towards ``analogs_num``.
    """

    reducer: Reducer = "mean"
    analogs_num: int | None = None
    max_area_diff: float | None = None
    sort_by: Sequence[str] = ()
    price_column: str = "b_price"

    def __post_init__(self) -> None:
        object.__setattr__(self, "sort_by", tuple(self.sort_by))

    @classmethod
    def from_config(cls, config: Row) -> "Baseline | None":
        """Build a rule from an analyst config row. Return None if the reducer or a sort key is unknown."""
        reducer = "mean" if config.agg_function is None else config.agg_function
        sort_by = config.sort_by or ()
        if (
            reducer not in _CONFIGURABLE_REDUCERS
            or not _CONFIGURABLE_ORDERS.issuperset(sort_by)
        ):
            return None
        return cls(reducer, config.analogs_num, config.max_area_total_diff, sort_by)

    @property
    def keeps_nearest(self) -> bool:
        """Whether the rule selects the top k analogs."""
        return self.max_area_diff is None and self.analogs_num is not None

    def select(self, pairs: DataFrame) -> DataFrame:
        """Return the pairs selected by the rule. Top-k selection adds a 1-based rank in ``place``."""
        if self.max_area_diff is not None:
            return with_differences(pairs, ["area_total_diff"]).filter(
                F.col("area_total_diff") <= self.max_area_diff
            )
        if self.analogs_num is not None:
            order_by = [*self.sort_by, *get_tie_break_columns(pairs)]
            return top_k_per_group(
                with_differences(pairs, self.sort_by),
                ["a_offer_id"],
                order_by,
                self.analogs_num,
            )
        return pairs

    def price(
        self, pairs: DataFrame, keys: Sequence[str] = ("a_offer_id",)
    ) -> DataFrame:
        """Compute ``n_analogs`` and the estimated ``target_price`` per object, even if its actual rent is unknown."""
        selected = self.select(pairs).dropna(subset=list(keys))
        aggs = {
            "n_analogs": (self.price_column, "count"),
            "target_price": (self.price_column, self.reducer),
        }
        return reduce_groups(
            selected,
            keys,
            aggs,
            self.keeps_nearest
            and self.analogs_num <= window_group_limit_threshold(pairs),
        )

    def estimate(self, pairs: DataFrame, *extra_keys: str) -> DataFrame:
        """Return estimates and ``pct_error`` for objects with a known rent, also grouped by any ``extra_keys``."""
        return self.price(pairs, [*ESTIMATE_KEY, *extra_keys]).withColumn(
            "pct_error", pct_error()
        )


BY_AREA = ("area_total_diff",)
BY_REPAIR_CLASS = ("repair_class_id_diff", *BY_AREA)
BY_QUALITY_CLASS = ("quality_class_id_diff", *BY_AREA)
BY_QUALITY = ("quality_diff", *BY_AREA)

# Configurations selected in the baseline study.
MEAN_OF_ALL = Baseline()
NEAREST_BY_AREA = Baseline("mean", 3, sort_by=BY_AREA)
MEAN_BY_REPAIR_CLASS = Baseline("mean", 3, sort_by=BY_REPAIR_CLASS)
MEAN_BY_QUALITY_CLASS = Baseline("mean", 3, sort_by=BY_QUALITY_CLASS)
MEDIAN_BY_QUALITY_CLASS = Baseline("median", 8, sort_by=BY_QUALITY_CLASS)
WITHIN_TOLERANCE = Baseline("mean", max_area_diff=6)


def with_differences(pairs: DataFrame, diff_columns: Sequence[str]) -> DataFrame:
    """Add the object-to-analog differences in ``diff_columns`` that are not already present."""
    existing = pairs.columns
    missing = {
        name: diff
        for name, diff in difference_columns().items()
        if name in diff_columns and name not in existing
    }
    return pairs.withColumns(missing)


def get_tie_break_columns(pairs: DataFrame) -> list[str]:
    """Return the columns that break ties between equally similar analogs, making the ranking deterministic."""
    return [name for name in TIE_BREAK_COLUMNS if name in pairs.columns]


def price_range(pairs: DataFrame, reducers: Mapping[str, Reducer]) -> DataFrame:
    """Return one estimate per object and named reducer, computed over all of the object's analogs."""
    aggs = {name: ("b_price", reducer) for name, reducer in reducers.items()}
    wide_estimates = reduce_groups(
        pairs.filter("a_price IS NOT NULL"), ESTIMATE_KEY, aggs
    )
    estimates = wide_estimates.unpivot(
        list(ESTIMATE_KEY), list(reducers), "reducer", "target_price"
    )
    return estimates.withColumn("pct_error", pct_error())


def mape(estimates: DataFrame, *group_by: str) -> DataFrame:
    """Compute ``n_scored`` and the mean absolute percentage error of any model's estimates, overall or per group.

    Objects with a null estimate or a rent of 0 are excluded from both metrics.
    """
    return estimates.groupBy(*group_by).agg(
        F.count(pct_error()).alias("n_scored"), F.avg(pct_error()).alias("mape")
    )
