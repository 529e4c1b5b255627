"""Histograms and kernel density estimates for charts."""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentmark.functions.bins import bin_edge, bin_number
from rentmark.operators.quantiles import value_counts
from rentmark.operators.reports import fill_missing_grid_rows
from rentmark.session import shuffle_partitions
from rentmark.sources.scratch import checkpoint
from rentmark.sources.tables import collect_small, create_small_df

BINS = 50
DATE_BINS = 30
DENSITY_POINTS = 200
# Densities below this threshold are reported as 0.
MIN_DENSITY = 1e-30
# Beyond this many bandwidths, the Gaussian kernel underflows to 0 in double precision.
KERNEL_CUTOFF = 39


def unpivot_measures(measures: DataFrame) -> DataFrame:
    """Unpivot numeric columns into ``measure, value`` rows, dropping nulls."""
    doubles = measures.selectExpr(
        *[f"double({name}) AS {name}" for name in measures.columns]
    )
    return doubles.unpivot([], measures.columns, "measure", "value").filter(
        "value IS NOT NULL"
    )


def compute_value_ranges(
    values: DataFrame, label: str
) -> dict[str, tuple[float, float]]:
    """Return the min and max ``value`` per label. Zero-width ranges are padded by 0.5 on each side."""
    bounds = (
        values.filter("value IS NOT NULL")
        .groupBy(label)
        .agg(F.min("value"), F.max("value"))
    )
    return {
        name: (low, high) if low < high else (low - 0.5, high + 0.5)
        for name, low, high in collect_small(bounds, "histograms")
    }


def _build_range_table(
    values: DataFrame, label: str, ranges: Mapping[str, tuple[float, float]]
) -> DataFrame:
    rows = [(name, float(low), float(high)) for name, (low, high) in ranges.items()]
    return create_small_df(
        values.sparkSession, rows, f"{label} string, low double, high double"
    )


def _bin_edge_column(index: Column, bins: int) -> Column:
    return bin_edge(index, F.col("low"), F.col("high"), bins)


def with_bins(
    values: DataFrame,
    label: str,
    ranges: Mapping[str, tuple[float, float]],
    bins: int = BINS,
) -> DataFrame:
    """Filter to rows whose ``value`` is in their label's range, and add ``bin_no`` and its lower edge ``bin_low``."""
    in_range = values.join(
        F.broadcast(_build_range_table(values, label, ranges)), label
    ).filter("value BETWEEN low AND high")
    binned = in_range.withColumn(
        "bin_no", bin_number(F.col("value"), F.col("low"), F.col("high"), bins)
    )
    return binned.withColumn("bin_low", _bin_edge_column(F.col("bin_no"), bins)).drop(
        "low", "high"
    )


def histograms(
    values: DataFrame,
    label: str,
    ranges: Mapping[str, tuple[float, float]],
    bins: int = BINS,
) -> DataFrame:
    """Return the row count ``n`` per equal-width ``value`` bin over each label's range, including empty bins."""
    counts = value_counts(with_bins(values, label, ranges, bins), label, "bin_no")
    all_bins = _build_range_table(values, label, ranges).selectExpr(
        "*", f"explode(sequence(0, {bins - 1})) AS bin_no"
    )
    return all_bins.join(F.broadcast(counts), [label, "bin_no"], "left").select(
        label,
        "bin_no",
        _bin_edge_column(F.col("bin_no"), bins).alias("bin_low"),
        _bin_edge_column(F.col("bin_no") + 1, bins).alias("bin_high"),
        F.expr("coalesce(n, 0) AS n"),
    )


def date_histogram(df: DataFrame, column: str, bins: int = DATE_BINS) -> DataFrame:
    """Count rows in equal-width bins over a timestamp column's date range, at day granularity."""
    daily_counts = checkpoint(
        value_counts(df.filter(F.isnotnull(column)), F.expr(f"date({column}) AS day"))
    )
    start, end = daily_counts.selectExpr(
        "coalesce(unix_date(min(day)), 0)", "coalesce(unix_date(max(day)), 0)"
    ).first()
    day_offset = f"(unix_date(day) - ({start}))"
    bin_no = (
        f"least({day_offset} * {bins} div {end - start}, {bins - 1})"
        if end > start
        else bins - 1
    )
    counts = daily_counts.groupBy(F.expr(f"int({bin_no}) AS bin_no")).agg(
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
        F.sum("n").alias("n_rows"),
    )
    return fill_missing_grid_rows(counts, {"bin_no": range(bins)}, zeros=["n_rows"])


def density_curves(values: DataFrame, points: int = DENSITY_POINTS) -> DataFrame:
    """Compute a Gaussian KDE per non-constant measure on a uniform grid, using Scott's rule for the bandwidth.

    The sum is exact. Duplicate values share one weighted kernel, evaluated only at grid points within its cutoff.
    """
    spark = values.sparkSession
    stats = values.groupBy("measure").agg(
        F.count("*").alias("n_values"),
        F.min("value").alias("low"),
        F.expr(f"(max(value) - min(value)) / {points - 1} AS step"),
        F.expr("stddev_samp(value) * power(count(*), -0.2D) AS bandwidth"),
    )
    kde_params = create_small_df(
        spark, collect_small(stats.filter("step > 0"), "measures"), stats.schema.toDDL()
    )

    def build_cutoff_index(sign: str) -> str:
        return f"int(least(greatest(rint((value {sign} {KERNEL_CUTOFF} * bandwidth - low) / step), 0), {points - 1}))"

    kernel_sums = (
        value_counts(values, "measure", "value")
        .repartition(shuffle_partitions(spark), "measure", "value")
        .join(F.broadcast(kde_params), "measure")
        .selectExpr(
            "*",
            f"explode(sequence({build_cutoff_index('-')}, {build_cutoff_index('+')})) AS point_no",
        )
        .withColumn("z", F.expr("(low + point_no * step - value) / bandwidth"))
        .groupBy("measure", "point_no")
        .agg(F.expr("sum(n * exp(-0.5D * z * z)) AS kernel_sum"))
    )
    density = F.col("kernel_sum") / (
        F.col("n_values") * F.col("bandwidth") * math.sqrt(2 * math.pi)
    )
    grid = kde_params.selectExpr("*", f"explode(sequence(0, {points - 1})) AS point_no")
    return grid.join(F.broadcast(kernel_sums), ["measure", "point_no"], "left").select(
        "measure",
        "point_no",
        F.expr("low + point_no * step AS x"),
        "bandwidth",
        F.when(density >= MIN_DENSITY, density).otherwise(0.0).alias("density"),
    )
