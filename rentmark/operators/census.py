"""Data profiling: row, listing and null counts, and date ranges."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentmark.functions.pricing import percent
from rentmark.operators.quantiles import value_counts
from rentmark.sources.scratch import checkpoint
from rentmark.sources.tables import create_small_df

# 2^14 HyperLogLog (HLL) registers give a standard error of 0.8 percent at up to 16 KB per sketch.
SKETCH_BITS = 14
SKETCH_MERGE_GROUPS = 256


def profile_nulls(df: DataFrame) -> DataFrame:
    """Return each column's data type, non-null and null counts, and null percentage in a single pass."""
    struct_exprs = ", ".join(
        f"struct('{name}' AS column_name, '{dtype}' AS data_type, count(`{name}`) AS n_present)"
        for name, dtype in df.dtypes
    )
    return (
        df.selectExpr("count(*) AS n_rows", f"array({struct_exprs}) AS entries")
        .select("n_rows", F.inline("entries"))
        .withColumn("n_null", F.expr("n_rows - n_present"))
        .withColumn("null_pct", percent("n_null", "n_rows"))
        .drop("n_rows")
    )


def pair_census(pairs: DataFrame) -> DataFrame:
    """Compute exact counts of rows, distinct pairs and listings, plus the date range, in a single scan."""
    pair_stats = pairs.groupBy("a_offer_id", "b_offer_id").agg(
        F.count("*").alias("n_rows"),
        F.min("a_actual_dt").alias("earliest"),
        F.max("a_actual_dt").alias("latest"),
    )
    listing_stats = (
        pair_stats.selectExpr(
            "*",
            "stack(2, a_offer_id, true, b_offer_id, false) AS (offer_id, is_object)",
        )
        .groupBy("offer_id")
        .agg(
            F.expr("sum(if(is_object, n_rows, 0)) AS n_rows"),
            F.expr("count_if(is_object) AS n_as_object"),
            F.expr("count_if(NOT is_object) AS n_as_analog"),
            F.min("earliest").alias("earliest"),
            F.max("latest").alias("latest"),
        )
    )
    return listing_stats.selectExpr(
        "coalesce(sum(n_rows), 0) AS n_rows",
        "coalesce(sum(n_as_object), 0) AS n_pairs",
        "count_if(n_as_object > 0) AS n_objects",
        "count_if(n_as_analog > 0) AS n_analogs",
        "count(*) AS n_flats",
        "count_if(n_as_object = 0) AS n_analog_only",
        "date(min(earliest)) AS first_day",
        "date(max(latest)) AS last_day",
    )


def approx_census(pairs: DataFrame) -> DataFrame:
    """Count rows and estimate distinct listings and pairs, per month and for 'all'. Shuffles only HLL sketches."""
    sketch_inputs = {
        "objects": "a_offer_id",
        "analogs": "b_offer_id",
        "pairs": "xxhash64(a_offer_id, b_offer_id)",
    }
    month = F.expr("trunc(date(a_actual_dt), 'month') AS month")
    # Merge sketches in two stages so that no task receives a sketch from every partition of a large table.
    salted = pairs.withColumn(
        "merge_group", F.spark_partition_id() % SKETCH_MERGE_GROUPS
    )
    partial_sketches = salted.groupBy(month, "merge_group").agg(
        F.count("*").alias("n_rows"),
        *[
            F.hll_sketch_agg(F.expr(expr), SKETCH_BITS).alias(name)
            for name, expr in sketch_inputs.items()
        ],
    )
    default_total = create_small_df(
        pairs.sparkSession, [("all", 0)], "period_name string, n_rows bigint"
    )
    period_sketches = (
        partial_sketches.selectExpr(
            "*",
            "explode(array(coalesce(left(string(month), 7), 'unknown'), 'all')) AS period_name",
        )
        .unionByName(default_total, allowMissingColumns=True)
        .groupBy("period_name")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            *[F.hll_union_agg(name).alias(name) for name in sketch_inputs],
        )
    )
    return period_sketches.select(
        "period_name",
        "n_rows",
        F.hll_sketch_estimate("objects").alias("n_objects"),
        F.hll_sketch_estimate("analogs").alias("n_analogs"),
        F.hll_sketch_estimate(F.hll_union("objects", "analogs")).alias("n_flats"),
        F.hll_sketch_estimate("pairs").alias("n_pairs"),
    )


def count_analogs_per_object(pairs: DataFrame) -> DataFrame:
    """Count rows and distinct analogs per object, and add the mean analog count across all objects."""
    pair_counts = value_counts(pairs, "a_offer_id", "b_offer_id")
    objects = checkpoint(
        pair_counts.groupBy("a_offer_id").agg(
            F.sum("n").alias("n_rows"), F.count("*").alias("n_analogs")
        )
    )
    return objects.withColumn("mean_analogs", objects.agg(F.avg("n_analogs")).scalar())
