"""Exact summary statistics for multiple columns or groups at once."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentmark.functions.pricing import percent
from rentmark.operators.flats import canonical_flats
from rentmark.operators.quantiles import (
    QUARTILES,
    unpivot_attributes,
    tukey_fences,
    is_outlier,
    quantile,
    rank_values,
    weighted_mean,
)
from rentmark.operators.reports import fill_missing_grid_rows
from rentmark.schema import ATTRIBUTE_TYPES, ATTRIBUTES, NUMERIC_ATTRIBUTES


def summarize_values(df: DataFrame, group_col: str, groups: Sequence[str]) -> DataFrame:
    """Compute counts, central tendency, spread, Tukey fences and outliers of non-null ``value`` for each of ``groups``.

    The input is scanned once to build value counts. The standard deviation takes a second pass over those counts.
    """
    ranked = rank_values(df, [group_col])
    group_stats = ranked.groupBy(group_col).agg(
        weighted_mean().alias("mean_value"),
        *[quantile(p).alias(name) for name, p in QUARTILES.items()],
    )
    group_stats = group_stats.filter(F.col(group_col).isin(*groups)).withColumns(
        tukey_fences(F.col("q1"), F.col("q3"))
    )
    summary = (
        ranked.join(F.broadcast(group_stats), group_col)
        .groupBy(*group_stats.columns)
        .agg(
            F.sum("n").alias("n_values"),
            F.count("*").alias("n_distinct"),
            F.expr("sum(if(value < 0, n, 0)) AS n_negative"),
            F.sum(F.when(is_outlier(), F.col("n"))).alias("n_outliers"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            F.expr("min(struct(-n, value)).value AS mode_value"),
            F.expr(
                "sqrt(try_divide(sum(n * power(value - mean_value, 2)), sum(n) - 1)) AS stddev"
            ),
        )
    )
    return fill_missing_grid_rows(
        summary,
        {group_col: groups},
        zeros=["n_values", "n_distinct", "n_negative", "n_outliers"],
    )


def profile_attributes(flats: DataFrame) -> DataFrame:
    """Profile each attribute of checkpointed, deduplicated flats: null and distinct counts, plus numeric statistics."""
    n_flats = flats.count()
    numeric_values = unpivot_attributes(
        flats, {name: ATTRIBUTE_TYPES[name] for name in NUMERIC_ATTRIBUTES}
    )
    non_numeric_cols = [name for name in ATTRIBUTES if name not in NUMERIC_ATTRIBUTES]
    non_numeric_counts = (
        unpivot_attributes(flats, dict.fromkeys(non_numeric_cols, "string"))
        .groupBy("attribute_name")
        .agg(
            F.count("text").alias("n_values"),
            F.count_distinct("text").alias("n_distinct"),
        )
    )
    report = summarize_values(
        numeric_values, "attribute_name", NUMERIC_ATTRIBUTES
    ).unionByName(
        fill_missing_grid_rows(
            non_numeric_counts,
            {"attribute_name": non_numeric_cols},
            zeros=["n_values", "n_distinct"],
        ),
        allowMissingColumns=True,
    )
    return report.withColumn("n_null", n_flats - F.col("n_values")).select(
        "attribute_name",
        F.col("n_values").alias("n_present"),
        "n_null",
        percent("n_null", F.lit(n_flats)).alias("null_pct"),
        *[
            "n_distinct",
            "min_value",
            "max_value",
            "mean_value",
            "median_value",
            "mode_value",
            "stddev",
        ],
    )


def error_by_segment(estimates: DataFrame, pairs: DataFrame) -> DataFrame:
    """Compute the mean and exact median error by object region, room count and month. Nulls form their own segment.

    ``estimates`` should have few rows per object, as nearest-analog estimates do.
    """
    objects = canonical_flats(
        pairs, ["region", "rooms"], objects_only=True
    ).withColumnRenamed("offer_id", "a_offer_id")
    errors = estimates.join(objects, "a_offer_id").selectExpr(
        "pct_error AS value",
        "stack(3, 'region', region, 'rooms', string(rooms), 'month', left(string(seen_at), 7)) "
        "AS (segment_by, segment)",
    )
    segments = rank_values(errors, ["segment_by", "segment"]).groupBy(
        "segment_by", "segment"
    )
    return segments.agg(
        F.sum("n").alias("n_scored"),
        weighted_mean().alias("mape"),
        quantile(0.5).alias("median_error"),
    )
