"""Daily mean rents with confidence intervals. Every pair row counts, so listings are weighted by row count."""

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentmark.operators.quantiles import value_counts, weighted_mean
from rentmark.operators.split import SEED
from rentmark.session import shuffle_partitions

# The z-score for a two-sided 99% confidence interval.
Z_99 = 2.5758293
RESAMPLES = 1000
_DAILY_GROUP_KEYS = ["side", "valued_on"]
_BLOCK_ROWS = 256
# The increment and the two multipliers of the SplitMix64 generator.
_STEP, _FIRST_MIX, _SECOND_MIX = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)


def daily_prices(pairs: DataFrame) -> DataFrame:
    """Unpivot object and analog prices into ``side, valued_on, value`` rows, dropping null dates and prices."""
    prices = pairs.selectExpr(
        "stack(2, 'object', a_price, 'analog', b_price) AS (side, value)",
        "date(a_actual_dt) AS valued_on",
    )
    return prices.where("valued_on IS NOT NULL AND value IS NOT NULL")


def normal_intervals(prices: DataFrame, z: float = Z_99) -> DataFrame:
    """Compute daily means with intervals of +/- ``z`` standard errors. Bounds are null for days with one price."""
    daily_stats = prices.groupBy(*_DAILY_GROUP_KEYS).agg(
        F.count("*").alias("n_values"),
        F.avg("value").alias("mean_price"),
        (z * F.stddev_samp("value") / F.sqrt(F.count("*"))).alias("margin"),
    )
    bounds = {
        "ci_low": F.expr("mean_price - margin"),
        "ci_high": F.expr("mean_price + margin"),
    }
    return daily_stats.withColumns(bounds).drop("margin")


def poisson_draws(means: np.ndarray, seeds: np.ndarray, n_draws: int) -> np.ndarray:
    """Generate a row of Poisson samples for each integer mean, using only that row's seed for randomness.

    Uses inverse transform sampling with a counter-based uniform generator and one CDF table per distinct mean.
    """
    state = seeds.astype(np.uint64)[:, None] + _STEP * np.arange(
        1, n_draws + 1, dtype=np.uint64
    )
    state = (state ^ state >> np.uint64(30)) * _FIRST_MIX
    state = (state ^ state >> np.uint64(27)) * _SECOND_MIX
    draws = (state >> np.uint64(11)) * 2.0**-53
    for mean in np.unique(means):
        half_width = 9 * math.isqrt(mean) + 20
        support = np.arange(max(mean - half_width, 0), mean + half_width)
        log_weights = np.append(0, np.cumsum(np.log(mean / support[1:])))
        cum_weights = np.cumsum(np.exp(log_weights - log_weights.max()))
        draws[means == mean] = support[
            np.searchsorted(cum_weights / cum_weights[-1], draws[means == mean])
        ]
    return draws


def bootstrap_intervals(
    prices: DataFrame,
    confidence_level: float = 0.99,
    n_resamples: int = RESAMPLES,
    seed: int = SEED,
) -> DataFrame:
    """Compute daily means with percentile bootstrap confidence intervals.

    Uses the Poisson bootstrap (Hanley and MacGibbon, 2006): a price that occurs ``n`` times is resampled
    Poisson(``n``) times. Draws are independent across prices, so a day can be split across any number of tasks.
    Each price seeds its own draws, so the result does not depend on partitioning.
    """
    group_keys = list(_DAILY_GROUP_KEYS)

    def resample(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            partial_sums = []
            for key, group in batch.groupby(group_keys, sort=False):
                values, counts, seeds = (
                    group[name].to_numpy() for name in ("value", "n", "seed")
                )
                factors = np.stack([values, np.ones(len(group))])
                totals_and_sizes = np.zeros((2, n_resamples))
                for start in range(0, len(group), _BLOCK_ROWS):
                    block = slice(start, start + _BLOCK_ROWS)
                    totals_and_sizes += factors[:, block] @ poisson_draws(
                        counts[block], seeds[block], n_resamples
                    )
                partial_sums.append((*key, *totals_and_sizes))
            yield pd.DataFrame(partial_sums, columns=[*group_keys, "totals", "sizes"])

    price_counts = value_counts(prices, *group_keys, "value")
    seeded = price_counts.withColumn(
        "seed", F.shiftrightunsigned(F.xxhash64(F.lit(seed), *group_keys, "value"), 1)
    )
    # Range partitioning co-locates a day's prices, producing few partial sums, but can still split an oversized day.
    range_partitioned = seeded.repartitionByRange(
        shuffle_partitions(prices.sparkSession), *group_keys, "value"
    )
    resampled_means = (
        range_partitioned.sortWithinPartitions(*group_keys, "value")
        .mapInPandas(
            resample,
            "side string, valued_on date, totals array<double>, sizes array<double>",
        )
        .select(
            *group_keys,
            F.posexplode(F.arrays_zip("totals", "sizes")).alias("resample_no", "sums"),
        )
        .groupBy(*group_keys, "resample_no")
        .agg(F.expr("try_divide(sum(sums.totals), sum(sums.sizes)) AS mean"))
    )
    tail = (1 - confidence_level) / 2
    intervals = resampled_means.groupBy(*group_keys).agg(
        F.percentile("mean", [tail, 1 - tail]).alias("bounds")
    )
    daily_stats = price_counts.groupBy(*group_keys).agg(
        F.sum("n").alias("n_values"),
        weighted_mean().alias("mean_price"),
        F.min("value").alias("cheapest"),
        F.max("value").alias("dearest"),
    )
    return daily_stats.join(intervals, group_keys).selectExpr(
        *group_keys,
        "n_values",
        "mean_price",
        "least(greatest(bounds[0], cheapest), dearest) AS ci_low",
        "greatest(least(bounds[1], dearest), cheapest) AS ci_high",
    )
