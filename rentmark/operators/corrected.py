"""Estimates from corrected analog prices: each analog's rent is scaled by a coefficient before averaging.

The coefficient can come from the corrections model or from a caller-supplied rule.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentmark.functions.pricing import pct_error
from rentmark.operators.baseline import ESTIMATE_KEY, get_tie_break_columns
from rentmark.operators.ranking import (
    top_k_per_group,
    window_group_limit_threshold,
    with_group_row_number,
)
from rentmark.operators.reducers import Reducer, reduce_groups

ANALOGS_NUM = 8
HAS_BOTH_PRICES = "a_price IS NOT NULL AND b_price IS NOT NULL"


class AveragingConfig(NamedTuple):
    """The number of least-corrected analogs per estimate (None for all) and the reducer that aggregates them."""

    analogs_num: int | None = ANALOGS_NUM
    reducer: Reducer = "mean"


def with_correction(pairs: DataFrame, coefficient: Column) -> DataFrame:
    """Add ``correction_coeff`` and the analog's ``price_corrected``."""
    scored = pairs.withColumn("correction_coeff", coefficient)
    return scored.withColumn("price_corrected", F.expr("correction_coeff * b_price"))


def _prepare_correction_ranking(scored: DataFrame) -> tuple[DataFrame, list[str]]:
    order_by = ["correction_size", *get_tie_break_columns(scored), "correction_coeff"]
    return (
        scored.withColumn("correction_size", F.expr("abs(correction_coeff - 1)")),
        order_by,
    )


def select_least_corrected(
    scored: DataFrame, analogs_num: int, within: Sequence[str] = ESTIMATE_KEY
) -> DataFrame:
    """Select each group's most similar analogs: the ``analogs_num`` pairs with coefficients closest to 1."""
    candidates, order_by = _prepare_correction_ranking(scored)
    return top_k_per_group(candidates, within, order_by, analogs_num)


def aggregate_corrected_prices(
    scored: DataFrame,
    analogs_num: int | None = ANALOGS_NUM,
    reducer: Reducer = "mean",
    keys: Sequence[str] = ESTIMATE_KEY,
    within: Sequence[str] = (),
) -> DataFrame:
    """Aggregate least-corrected pairs into ``n_analogs, target_price, mean_correction_coeff`` per non-null ``keys``.

    The ranking is partitioned by ``within``, which defaults to ``keys``. ``analogs_num=None`` keeps all pairs.
    """
    selected = (
        scored
        if analogs_num is None
        else select_least_corrected(scored, analogs_num, within or keys)
    )
    aggs = {
        "n_analogs": ("price_corrected", "count"),
        "target_price": ("price_corrected", reducer),
        "mean_correction_coeff": ("correction_coeff", reducer),
    }
    is_bounded = (
        analogs_num is not None and analogs_num <= window_group_limit_threshold(scored)
    )
    return reduce_groups(selected.dropna(subset=list(keys)), keys, aggs, is_bounded)


def estimate_by_rule(
    pairs: DataFrame,
    coefficient: Column,
    analogs_num: int | None = ANALOGS_NUM,
    reducer: Reducer = "mean",
) -> DataFrame:
    """Estimate object prices using a per-pair ``coefficient``. Pairs with a null coefficient are excluded."""
    scored = with_correction(pairs, coefficient).filter("correction_coeff IS NOT NULL")
    return aggregate_corrected_prices(
        scored, analogs_num, reducer, within=["a_offer_id"]
    )


def area_ratio() -> Column:
    """Return the object-to-analog area ratio, a coefficient that assumes rent is proportional to total area."""
    return F.try_divide("a_area_total", "b_area_total")


def compute_baseline_prices(
    pairs: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Compute each group's ``baseline_price``, the mean rent of all its analogs, as a benchmark for corrections."""
    return pairs.groupBy(*keys).agg(
        F.avg("b_price").alias("baseline_price"), *extra_aggs
    )


def compute_corrected_estimates(
    scored: DataFrame,
    analogs_num: int | None = ANALOGS_NUM,
    reducer: Reducer = "mean",
    unscored: DataFrame | None = None,
) -> DataFrame:
    """Compute estimates with ``baseline_price`` and ``pct_error`` from scored pairs where both prices are non-null.

    If scoring is expensive, also pass the same pairs as ``unscored`` to compute the baseline without rescoring.
    """
    baselines = compute_baseline_prices(
        (scored if unscored is None else unscored).filter(HAS_BOTH_PRICES), ESTIMATE_KEY
    )
    joined = aggregate_corrected_prices(
        scored.filter(HAS_BOTH_PRICES), analogs_num, reducer
    ).join(baselines, list(ESTIMATE_KEY))
    estimates = joined.select(
        *ESTIMATE_KEY,
        "n_analogs",
        "baseline_price",
        "target_price",
        "mean_correction_coeff"
    )
    return estimates.withColumn("pct_error", pct_error())


def mape_against_baseline(estimates: DataFrame, *group_by: str) -> DataFrame:
    """Compute ``n_scored, baseline_mape, mape`` for estimates that include a ``baseline_price``."""
    return estimates.groupBy(*group_by).agg(
        F.count(pct_error()).alias("n_scored"),
        F.avg(pct_error("baseline_price")).alias("baseline_mape"),
        F.avg(pct_error()).alias("mape"),
    )


def explain_pairs(scored: DataFrame, analogs_num: int = ANALOGS_NUM) -> DataFrame:
    """Rank each object's scored pairs that have both prices, and flag those used in the estimate."""
    output_columns = [
        "a_offer_id",
        "b_offer_id",
        "a_price",
        "b_price",
        "correction_coeff",
        "price_corrected",
    ]
    candidates, order_by = _prepare_correction_ranking(
        scored.filter(HAS_BOTH_PRICES).select(*output_columns)
    )
    rank = F.col("place")
    return with_group_row_number(candidates, ESTIMATE_KEY, order_by).select(
        *output_columns,
        rank.alias("b_offer_id_num"),
        (rank <= analogs_num).alias("is_used")
    )
