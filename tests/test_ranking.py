import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from rentmark.operators.quantiles import quantile, rank_values
from rentmark.operators.ranking import (
    top_k_per_group,
    max_row_per_key,
    with_group_row_number,
    add_global_row_number,
)
from rentmark.operators.summaries import summarize_values
from rentmark.sources.tables import create_small_df
from tests.support import LARGE_SCALE_CONF, get_physical_plan, settings

# Disable AQE partition coalescing so that tiny shuffles span multiple tasks, as they do with real data.
NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.fixture(scope="module")
def skewed():
    """Generate skewed rows: a hot key with many duplicates, a hot null key, single-row keys and null values."""
    rng = random.Random(3)
    rows = [("hot", float(rng.randrange(-20, 90))) for _ in range(300)] + [
        ("hot", 5.0)
    ] * 200
    rows += [(None, rng.random()) for _ in range(80)]
    rows += [("hot", None), ("empty", None), ("two", 1.0), ("two", 2.0)]
    return rows + [(f"key-{i}", float(i)) for i in range(20)]


def group_rows(rows):
    groups = defaultdict(list)
    for key, value in sorted(rows, key=lambda row: (row[1] is None, row[1])):
        groups[key].append(value)
    return groups


def test_quantiles_match_numpy(spark, skewed, either_size):
    probabilities = [0, 0.01, 0.25, 0.5, 0.9, 1]
    with settings(spark, NO_COALESCE_CONF):
        ranked_df = rank_values(
            create_small_df(spark, skewed, "key string, value double"), ["key"]
        )
        actual = {
            key: values
            for key, *values in ranked_df.groupBy("key")
            .agg(*map(quantile, probabilities))
            .collect()
        }
    expected = group_rows(row for row in skewed if row[1] is not None)
    assert actual.keys() == expected.keys()
    for key, values in expected.items():
        assert actual[key] == pytest.approx(np.quantile(values, probabilities))


def test_group_row_numbers_are_consecutive_with_nulls_last(spark, skewed, either_size):
    with settings(spark, NO_COALESCE_CONF):
        actual = with_group_row_number(
            create_small_df(spark, skewed, "key string, value double"),
            ["key"],
            ["value"],
        ).collect()
    groups = group_rows(skewed).items()
    expected = [
        (key, value, row_number)
        for key, values in groups
        for row_number, value in enumerate(values, 1)
    ]
    assert Counter(map(tuple, actual)) == Counter(expected)


def test_hot_key_duplicates_are_numbered_across_multiple_partitions(spark):
    with settings(spark, LARGE_SCALE_CONF | NO_COALESCE_CONF):
        numbered_df = with_group_row_number(
            spark.range(4000).selectExpr("id * 0 AS key", "1 AS value"),
            ["key"],
            ["value"],
        )
        partition_stats = (
            numbered_df.groupBy(F.spark_partition_id())
            .agg(F.count("*"), F.sum("place"))
            .collect()
        )
    assert max(n_rows for _, n_rows, _ in partition_stats) < 2500
    assert (
        sum(row_number_sum for *_, row_number_sum in partition_stats)
        == 4000 * 4001 // 2
    )


def test_top_k_is_unchanged_above_window_group_limit_threshold(spark, skewed):
    df = create_small_df(spark, skewed, "key string, value double")
    expected = top_k_per_group(df, ["key"], ["value"], 7).collect()
    with settings(
        spark, LARGE_SCALE_CONF | {"spark.sql.optimizer.windowGroupLimitThreshold": 5}
    ):
        assert Counter(top_k_per_group(df, ["key"], ["value"], 7).collect()) == Counter(
            expected
        )


def test_window_group_limit_is_applied_before_shuffle(spark):
    df = spark.range(100).selectExpr("id % 3 AS key", "id AS value")
    for limited_df in (
        top_k_per_group(df, ["key"], ["value"], 3),
        max_row_per_key(df, "key", ["value"]),
    ):
        _, before_shuffle = get_physical_plan(limited_df).split("Exchange")
        assert "WindowGroupLimit" in before_shuffle


@pytest.mark.parametrize("n_rows", [0, 1, 1000])
def test_global_row_numbers_follow_sort_order(spark, n_rows):
    with settings(spark, NO_COALESCE_CONF):
        numbered_df, total = add_global_row_number(
            spark.range(n_rows).selectExpr("nullif(id % 3, 0) AS day", "id"),
            ["day", "id"],
        )
    expected = sorted(range(n_rows), key=lambda row_id: (row_id % 3 or 3, row_id))
    assert total == n_rows
    assert sorted((row.place, row.id) for row in numbered_df.collect()) == list(
        enumerate(expected, 1)
    )


def test_summary_statistics_for_populated_and_empty_groups(spark):
    df = create_small_df(
        spark,
        [("x", value) for value in (10, 20, 30, 40, 50, 200)],
        "name string, value double",
    )
    summary = {
        row.name: row for row in summarize_values(df, "name", ["x", "absent"]).collect()
    }
    stats = summary["x"]
    empty_stats = summary["absent"]
    assert (
        stats.q1,
        stats.median_value,
        stats.q3,
        stats.low_fence,
        stats.high_fence,
    ) == (22.5, 35, 47.5, -15, 85)
    assert (stats.n_outliers, stats.mode_value, stats.stddev) == (
        1,
        10,
        pytest.approx(70.828431),
    )
    assert (empty_stats.n_values, empty_stats.n_outliers, empty_stats.mean_value) == (
        0,
        0,
        None,
    )
