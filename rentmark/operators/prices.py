"""Price analysis: price populations, their summary statistics and outliers, and the effect of outlier removal."""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentmark.functions.pricing import abs_difference, pct_error, percent
from rentmark.operators.baseline import ESTIMATE_KEY, MEAN_OF_ALL
from rentmark.operators.caps import NO_CAPS, Caps
from rentmark.operators.flats import listing_prices
from rentmark.operators.quantiles import (
    QUARTILES,
    exact_fences,
    tukey_fences,
    is_outlier,
    rank_values,
    approx_quantiles,
    value_at,
    value_counts,
    with_fences,
)
from rentmark.operators.reports import fill_missing_grid_rows
from rentmark.operators.split import TimeSplit
from rentmark.sources.scratch import checkpoint
from rentmark.sources.tables import create_small_df

LISTING_POPULATIONS = ("objects", "analogs", "all")


def listing_populations(pairs: DataFrame) -> DataFrame:
    """Return ``population, offer_id, value`` for each distinct listing price in 'objects', 'analogs' and 'all'."""
    return (
        listing_prices(pairs)
        .selectExpr(
            "*",
            "stack(3, 'objects', as_object, 'analogs', as_analog, 'all', true) AS (population, is_member)",
        )
        .filter("is_member")
        .selectExpr("population", "offer_id", "price AS value")
    )


def price_populations(pairs: DataFrame) -> DataFrame:
    """Return ``population, value`` for the listing populations plus 'gap', each pair's absolute price difference."""
    gaps = pairs.select(
        F.lit("gap").alias("population"), abs_difference("price").alias("value")
    )
    return listing_populations(pairs).drop("offer_id").union(gaps)


def score_train_estimates(pairs: DataFrame) -> DataFrame:
    """Return the scored all-analog estimates for objects in the train split."""
    train = TimeSplit(pairs).parts(pairs)["train"]
    return MEAN_OF_ALL.estimate(train, "split").filter("pct_error IS NOT NULL")


def find_listing_outliers(pairs: DataFrame) -> DataFrame:
    """Return listing prices outside their population's exact Tukey fences, with the fence that each one crosses."""
    prices = checkpoint(listing_populations(pairs))
    outliers = prices.join(
        F.broadcast(exact_fences(prices, ["population"])), "population"
    ).filter(is_outlier())
    return outliers.selectExpr(
        "population",
        "offer_id",
        "value AS price",
        "if(value < low_fence, 'low', 'high') AS direction",
        "if(value < low_fence, low_fence, high_fence) AS fence",
    )


def approx_fences(pairs: DataFrame) -> DataFrame:
    """Compute approximate quartiles and fences per price population, with an exact count of the resulting outliers."""
    values = price_populations(pairs)
    quartiles = approx_quantiles(values, ["population"], QUARTILES)
    # Sketch merge order is nondeterministic, so checkpoint the fences before counting outliers against them.
    fences = checkpoint(quartiles.withColumns(tukey_fences(F.col("q1"), F.col("q3"))))
    outlier_counts = value_counts(
        values.join(F.broadcast(fences), "population").filter(is_outlier()),
        "population",
    )
    report = fences.join(
        F.broadcast(outlier_counts), "population", "left"
    ).withColumnRenamed("n", "n_outliers")
    return fill_missing_grid_rows(
        report,
        {"population": [*LISTING_POPULATIONS, "gap"]},
        zeros=["n_values", "n_outliers"],
    )


def with_gap_fences(pairs: DataFrame) -> DataFrame:
    """Add ``price_diff`` and its Tukey fences, computed over all pair rows."""
    return with_fences(
        pairs.withColumn("price_diff", abs_difference("price")), "price_diff"
    )


def find_gap_outliers(pairs: DataFrame) -> DataFrame:
    """Return the distinct matches whose price gap lies outside the fences, with their row counts."""
    outliers = with_gap_fences(pairs).filter(is_outlier("price_diff"))
    return value_counts(
        outliers,
        "a_offer_id",
        "b_offer_id",
        "a_price",
        "b_price",
        "price_diff",
        name="n_rows",
    )


def evaluate_subsets(pairs: DataFrame, subsets: Mapping[str, Column]) -> DataFrame:
    """Report row and object counts, the magnitude of the mean signed gap, and the baseline MAPE per named filter.

    Pairs are pre-aggregated by a bitmask of matching filters, so extra filters add no scans and few shuffled rows.
    """
    subset_mask = sum(
        F.when(condition, 1 << bit).otherwise(0)
        for bit, condition in enumerate(subsets.values())
    )
    partial_sums = pairs.groupBy(*ESTIMATE_KEY, subset_mask.alias("passed")).agg(
        F.count("*").alias("n_rows"),
        F.count("b_price").alias("n_priced"),
        F.sum("b_price").alias("total"),
    )
    estimates = (
        partial_sums.select(
            "*", F.posexplode(F.lit(list(subsets))).alias("bit", "subset")
        )
        .filter("getbit(passed, bit) = 1")
        .groupBy("subset", *ESTIMATE_KEY)
        .agg(*[F.sum(name).alias(name) for name in ("n_rows", "n_priced", "total")])
        .withColumn("target_price", F.try_divide("total", "n_priced"))
    )
    metrics = estimates.groupBy("subset").agg(
        F.sum("n_rows").alias("n_rows"),
        F.count_distinct("a_offer_id").alias("n_objects"),
        F.expr(
            "abs(try_divide(sum(a_price * n_priced - total), sum(nvl2(a_price, n_priced, 0)))) AS abs_mean_gap"
        ),
        F.count(pct_error()).alias("n_scored"),
        F.avg(pct_error()).alias("mape"),
    )
    return fill_missing_grid_rows(
        metrics, {"subset": list(subsets)}, zeros=["n_rows", "n_objects", "n_scored"]
    )


def evaluate_gap_removal(pairs: DataFrame) -> DataFrame:
    """Run :func:`evaluate_subsets` on all pairs, the price gap outliers, and the remaining pairs."""
    is_gap_outlier = F.coalesce(is_outlier("price_diff"), F.lit(False))
    return evaluate_subsets(
        with_gap_fences(pairs),
        {"before": F.lit(True), "removed": is_gap_outlier, "after": ~is_gap_outlier},
    )


def evaluate_caps(pairs: DataFrame, caps: Caps) -> DataFrame:
    """Report retained counts, object coverage and the baseline MAPE with no caps, each cap alone, and all caps."""
    variants = {"none": NO_CAPS, **caps.one_by_one(), "all": caps}
    metrics = checkpoint(
        evaluate_subsets(
            pairs, {name: variant.condition() for name, variant in variants.items()}
        )
    )
    coverage = percent("n_objects", metrics.agg(F.max("n_objects")).scalar()).alias(
        "coverage"
    )
    return metrics.select(
        F.col("subset").alias("cap_name"),
        "n_rows",
        "n_objects",
        coverage,
        "n_scored",
        "mape",
    )


def trim_gaps_until_stable(pairs: DataFrame) -> DataFrame:
    """Iteratively remove price gap outliers until none remain, and return one summary row per round.

    The remaining gaps always form a contiguous range in sorted order, so they are ranked once and each round only
    looks up positions among the distinct values. The pairs are scanned twice regardless of the number of rounds.
    """
    gaps = pairs.select(
        "a_offer_id",
        F.lit("gap").alias("population"),
        abs_difference("price").alias("value"),
    )
    ranked = checkpoint(rank_values(gaps, ["population"]))
    start_rank = 0
    n_rows = ranked.agg(F.sum("n")).first()[0] or 0
    lower_bound, upper_bound = -math.inf, math.inf
    rounds, round_filters = [], []
    while n_rows:
        round_filters.append(F.col("value").between(lower_bound, upper_bound))
        fences = tukey_fences(*_quartiles_in_rank_range(ranked, start_rank, n_rows))
        lower_bound = max(lower_bound, fences["low_fence"])
        upper_bound = min(upper_bound, fences["high_fence"])
        start_rank, n_remaining = (
            ranked.filter(F.col("value").between(lower_bound, upper_bound))
            .agg(F.min("n_before"), F.sum("n"))
            .first()
        )
        rounds.append(
            {
                "round_no": len(rounds) + 1,
                "n_rows": n_rows,
                **fences,
                "n_removed": n_rows - n_remaining,
            }
        )
        if n_remaining == n_rows:
            break
        n_rows = n_remaining

    n_rounds_included = sum(
        (condition.cast("int") for condition in round_filters), F.lit(0)
    )
    last_rounds = (
        gaps.filter("value IS NOT NULL")
        .groupBy("a_offer_id")
        .agg(F.max(n_rounds_included).alias("last_round"))
    )
    objects_by_last_round = value_counts(last_rounds, "last_round").collect()
    for row in rounds:
        row["n_objects"] = sum(
            n
            for last_round, n in objects_by_last_round
            if last_round >= row["round_no"]
        )
    schema = "round_no int, n_rows bigint, n_objects bigint, low_fence double, high_fence double, n_removed bigint"
    return create_small_df(pairs.sparkSession, rounds, schema)


def _quartiles_in_rank_range(
    ranked: DataFrame, start_rank: int, length: int
) -> list[float]:
    quartiles = []
    for quartile_no in (1, 3):
        offset, remainder = divmod(quartile_no * (length - 1), 4)
        lower = value_at(start_rank + offset)
        upper = value_at(start_rank + offset + (remainder > 0))
        quartiles.append(lower + (upper - lower) * (remainder / 4))
    return list(ranked.agg(*quartiles).first())
