from pyspark.sql import functions as F

from rentmark.operators.skew import HashFilter, Lookup, fits_broadcast, find_hot_keys
from rentmark.session import BROADCAST_BYTES
from tests.support import (
    LARGE_SCALE_CONF,
    assert_same_rows,
    get_physical_plan,
    settings,
)


def facts(spark):
    """Return a skewed fact table where half of the rows share one key and a quarter have a null key."""
    key_expr = "CASE WHEN id % 2 = 0 THEN 7 WHEN id % 4 = 1 THEN id % 500 END AS key"
    return spark.range(0, 8000, 1, 16).selectExpr(key_expr)


def names(spark):
    return spark.range(400).selectExpr("id AS key", "concat('flat ', id) AS name")


def test_lookup_matches_left_join(spark, either_size):
    assert_same_rows(
        Lookup(names(spark), "key").attach(facts(spark)),
        facts(spark).join(names(spark), "key", "left"),
    )


def test_large_lookup_distributes_hot_keys_across_partitions(spark):
    with settings(spark, LARGE_SCALE_CONF | {"spark.sql.adaptive.enabled": "false"}):
        joined_df = Lookup(names(spark), "key").attach(facts(spark))
        assert "SortMergeJoin" in get_physical_plan(joined_df)
        partition_stats = (
            joined_df.groupBy(F.spark_partition_id())
            .agg(F.count("*"), F.max("name"))
            .collect()
        )
    assert max(n_rows for _, n_rows, _ in partition_stats) < 8000 / 3


def test_salting_by_row_id_distributes_hot_key_from_single_partition(spark):
    with settings(spark, LARGE_SCALE_CONF | {"spark.sql.adaptive.enabled": "false"}):
        joined_df = Lookup(names(spark), "key").attach(
            spark.range(0, 8000, 1, 1).withColumn("key", F.lit(7)), row_id="id"
        )
        partition_counts = dict(
            joined_df.groupBy(F.spark_partition_id()).agg(F.count("name")).collect()
        )
    assert (
        sum(partition_counts.values()) == 8000
        and max(partition_counts.values()) < 8000 / 3
    )


def test_find_hot_keys_returns_only_keys_above_skew_threshold(spark):
    assert find_hot_keys(facts(spark), ["key"]) is None
    with settings(spark, LARGE_SCALE_CONF):
        assert dict(find_hot_keys(facts(spark), ["key"]).collect()) == {7: 16, None: 8}


def test_long_strings_count_toward_broadcast_threshold(spark):
    with settings(spark, {BROADCAST_BYTES: 1000}):
        assert fits_broadcast(spark.range(3).selectExpr("id", "'short' AS text"))
        assert not fits_broadcast(
            spark.range(3).selectExpr("id", "repeat('long', 100) AS text")
        )
        assert not fits_broadcast(
            spark.range(3).selectExpr("id", "array('of unknown size') AS texts")
        )


def test_undersized_hash_filter_has_false_positives_but_no_false_negatives(spark):
    hash_filter = HashFilter(spark.range(100), F.xxhash64("id"), n_words=8)
    split_dfs = hash_filter.divide(spark.range(400), F.xxhash64("id"))
    unmatched_ids, candidate_ids = (
        [row.id for row in df.collect()] for df in split_dfs
    )
    assert sorted(unmatched_ids + candidate_ids) == list(range(400))
    assert min(unmatched_ids) >= 100 and 100 < len(candidate_ids) < 200


def test_filtered_lookup_handles_duplicate_null_and_narrower_type_keys(spark):
    keys_df = spark.range(40).selectExpr("if(id < 30, int(id % 3), NULL) AS wanted")
    with settings(spark, LARGE_SCALE_CONF):
        full_lookup = Lookup(
            spark.range(500).selectExpr("id AS key", "string(id) AS name"), "key"
        )
        filtered_lookup = full_lookup.narrowed_to(keys_df, ["wanted"])
        assert_same_rows(
            filtered_lookup.attach(keys_df, ["wanted"]),
            full_lookup.attach(keys_df, ["wanted"]),
        )
    assert (filtered_lookup.table.count(), full_lookup.table.count()) == (3, 500)
