"""Exact ranking that avoids sorting a whole table or a hot key's rows in a single task."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rentmark.operators.skew import split_by_hot_keys
from rentmark.sources.scratch import checkpoint
from rentmark.sources.tables import create_small_df

_COPIES_PER_TASK = 100_000


def _ascending(order_by: Sequence[str]) -> list[Column]:
    return [F.asc_nulls_last(name) for name in order_by]


def window_group_limit_threshold(rows: DataFrame) -> int:
    """Return the largest ``k`` for which Spark limits each group to ``k`` rows before a window's shuffle."""
    return int(
        rows.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    )


def top_k_per_group(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str], k: int
) -> DataFrame:
    """Return each group's first ``k`` rows, ascending by ``order_by`` with nulls last, numbered from 1 in ``place``.

    Each map task keeps only its local top ``k`` rows per group (``WindowGroupLimit`` in the plan), so hot keys are
    pruned before the shuffle. Falls back to :func:`with_group_row_number` if ``k`` is too large for that optimization.
    """
    if k > window_group_limit_threshold(rows):
        ranked = with_group_row_number(rows, keys, order_by)
    else:
        ranked = rows.withColumn(
            "place",
            F.row_number().over(
                Window.partitionBy(*keys).orderBy(_ascending(order_by))
            ),
        )
    return ranked.filter(F.col("place") <= k)


def max_row_per_key(rows: DataFrame, key: str, order_by: Sequence[str]) -> DataFrame:
    """Return each key's max row by ``order_by``, nulls lowest. Each map task shuffles only its local max per key."""
    order_sql = ", ".join(f"{name} DESC NULLS LAST" for name in order_by)
    ranked = rows.selectExpr(
        "*", f"row_number() OVER (PARTITION BY {key} ORDER BY {order_sql}) AS place"
    )
    return ranked.filter("place = 1").drop("place")


def with_group_row_number(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add ``place``, the one-based row number within each group, for groups of any size."""
    # The row id breaks ties between duplicates, so that they can also be spread across range partitions.
    unit_counts = rows.withColumns(
        {"n": F.lit(1).cast("bigint"), "_row_id": F.monotonically_increasing_id()}
    )
    ranked = with_running_counts(checkpoint(unit_counts), keys, [*order_by, "_row_id"])
    return ranked.select(*rows.columns, (F.col("n_before") + 1).alias("place"))


def with_running_counts(
    counts: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add the per-group sums ``n_before`` and ``n_total`` to checkpointed rows that each have a count ``n``.

    Regular keys use a single window. Hot keys are range-partitioned and the partitions are summed in parallel.
    """
    regular, hot = split_by_hot_keys(counts, keys)
    ranked = _windowed_running_counts(regular, keys, order_by)
    return (
        ranked
        if hot is None
        else ranked.unionByName(_sliced_running_counts(hot, keys, order_by))
    )


def _windowed_running_counts(
    counts: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(_ascending(order_by))
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return counts.withColumns(
        {
            "n_before": F.sum("n").over(running_window) - F.col("n"),
            "n_total": F.sum("n").over(full_window),
        }
    )


def _sliced_running_counts(
    counts: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    range_partitioned = counts.repartitionByRange(*_ascending([*keys, *order_by]))
    with_partition_ids = checkpoint(
        range_partitioned.withColumns(
            {"_group": F.struct(*keys), "_slice": F.spark_partition_id()}
        )
    )
    partition_totals = with_partition_ids.groupBy("_group", "_slice").agg(
        F.sum("n").alias("n")
    )
    offsets = _windowed_running_counts(
        partition_totals, ["_group"], ["_slice"]
    ).selectExpr("_group", "_slice", "n_before AS _offset", "n_total")
    local_counts = _windowed_running_counts(
        with_partition_ids, ["_group", "_slice"], order_by
    ).drop("n_total")
    return local_counts.join(offsets, ["_group", "_slice"]).select(
        *counts.columns, F.expr("_offset + n_before AS n_before"), "n_total"
    )


def add_global_row_number(
    rows: DataFrame, order_by: Sequence[str]
) -> tuple[DataFrame, int]:
    """Return the table with a one-based global row number in ``place``, and its row count.

    ``order_by`` must uniquely identify a row. Range partitions are sorted in parallel, and each is offset by the row
    count of the preceding partitions. Only one row per partition is collected to the driver.
    """
    range_partitioned = rows.repartitionByRange(
        *_ascending(order_by)
    ).sortWithinPartitions(*_ascending(order_by))
    with_partition_ids = checkpoint(
        range_partitioned.selectExpr(
            "*", "spark_partition_id() _slice", "monotonically_increasing_id() _id"
        )
    )
    partition_stats = sorted(
        with_partition_ids.groupBy("_slice").agg(F.min("_id"), F.count("*")).collect()
    )
    start_positions = list(
        accumulate((n_rows for _, _, n_rows in partition_stats), initial=1)
    )
    offsets = create_small_df(
        rows.sparkSession,
        [
            (partition_id, start - first_id)
            for (partition_id, first_id, _), start in zip(
                partition_stats, start_positions
            )
        ],
        "_slice int, _shift bigint",
    )
    ranked = with_partition_ids.join(F.broadcast(offsets), "_slice").select(
        *rows.columns, F.expr("_id + _shift AS place")
    )
    return ranked, start_positions[-1] - 1


def numbered_copies(rows: DataFrame, run: int = _COPIES_PER_TASK) -> DataFrame:
    """Number duplicate rows from 0 in ``copy``, so that a hash distinguishes them regardless of partitioning.

    Duplicates are counted map-side and regenerated in batches of ``run``. Batches after the first are repartitioned
    across tasks.
    """
    counts = rows.groupBy(*rows.columns).agg(F.count("*").alias("_n"))
    overflow_batches = counts.filter(F.col("_n") > run).selectExpr(
        "*", f"explode(sequence({run}, _n - 1, {run})) AS _first"
    )
    batches = counts.selectExpr("*", "0L AS _first").union(
        overflow_batches.repartition("_first", "_n")
    )
    return batches.select(
        *rows.columns,
        F.expr(f"explode(sequence(_first, least(_first + {run}, _n) - 1)) AS copy"),
    )
