from unittest.mock import Mock

import pytest

from rentmark.operators.skew import Lookup
from rentmark.sources import store
from rentmark.sources.scratch import (
    new_run_dir,
    get_checkpoint_dir,
    checkpoint_to_parquet,
)
from rentmark.sources.store import StoredTable, load, save
from rentmark.sources.tables import read_table, create_small_df
from tests.support import get_physical_plan, settings


def make_rents_df(spark, **rent_by_flat):
    return create_small_df(spark, rent_by_flat.items(), "flat string, rent int")


def test_failed_write_is_not_visible_and_does_not_block_next_write(spark, out):
    save(make_rents_df(spark, old=1), out)
    with pytest.raises(Exception, match="stopped"):
        save(
            spark.range(8).selectExpr(
                "'new' AS flat", "if(id = 7, raise_error('stopped'), 2) AS rent"
            ),
            out,
        )
    assert dict(load(spark, out).collect()) == {"old": 1}
    assert dict(save(make_rents_df(spark, new=3), out).collect()) == {"new": 3}


def test_upserts_replace_by_key_and_stay_idempotent_per_tag_after_compaction(
    spark, out
):
    table = StoredTable(spark, out)
    table.replace(make_rents_df(spark, a=1, b=1), ["flat"])
    table.add(make_rents_df(spark, b=2, c=2), "first", ["flat"])
    table.add(make_rents_df(spark, c=3), "second", ["flat"])
    assert sorted(map(tuple, table.read().collect())) == [("a", 1), ("b", 2), ("c", 3)]
    table.compact()
    table.add(make_rents_df(spark, b=2, c=2), "first", ["flat"])
    assert sorted(map(tuple, table.read().collect())) == [("a", 1), ("b", 2), ("c", 3)]
    assert {path.split("/")[-2] for path in table.read().inputFiles()} == {
        "000004-full"
    }


def test_empty_partitioned_table_preserves_columns(spark, out):
    stored_df = save(make_rents_df(spark), out, partition_by=["flat"])
    assert (stored_df.columns, stored_df.count()) == (["flat", "rent"], 0)


def test_load_before_first_write_raises_file_not_found(spark, out):
    with pytest.raises(FileNotFoundError, match="nothing has been stored"):
        load(spark, out)


def test_run_dirs_are_unique_and_under_checkpoint_dir(spark):
    assert new_run_dir(spark) != new_run_dir(spark)
    assert new_run_dir(spark).startswith(
        spark.conf.get("spark.checkpoint.dir", get_checkpoint_dir(spark))
    )


def test_cluster_session_requires_checkpoint_dir():
    cluster_session = Mock()
    cluster_session.sparkContext.master = "yarn"
    cluster_session.conf.get.return_value = (
        cluster_session.sparkContext.getCheckpointDir.return_value
    ) = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(cluster_session)


@pytest.mark.parametrize("key", [["id"], []])
def test_small_deltas_are_compacted_without_rewriting_large_table(
    spark, out, monkeypatch, key
):
    monkeypatch.setattr(store, "COMPACT_AFTER_WRITES", 3)
    table = StoredTable(spark, out)
    table.replace(spark.range(20_000).selectExpr("id", "xxhash64(id) AS rent"), key)
    for batch_id in [0, 1, 2, 3, 4, 1]:
        table.add(
            create_small_df(
                spark, [(batch_id % 2, batch_id)], "id bigint, rent bigint"
            ),
            f"change-{batch_id}",
            key,
        )
    df = table.read()
    assert {path.split("/")[-2] for path in df.inputFiles()} == {
        "000001-full",
        "000008-fold-2",
    }
    assert df.count() == (20_000 if key else 20_005)
    assert sorted(row.rent for row in df.filter("rent BETWEEN 0 AND 9").collect()) == (
        [3, 4] if key else [*range(5)]
    )


def test_merge_keys_are_pushed_down_to_scan(spark, out):
    table = StoredTable(spark, out)
    table.replace(spark.range(1000), ["id"])
    matched_df = table.read_matching(
        Lookup(create_small_df(spark, [(5,), (7,), (900,)], "id bigint"), "id")
    )
    assert sorted(row.id for row in matched_df.collect()) == [5, 7, 900]
    assert "PushedFilters: [Or(And(GreaterThanOrEqual(id," in get_physical_plan(
        matched_df
    )
    assert table.read_matching(Lookup(spark.range(0), "id")).isEmpty()


def test_read_table_does_not_modify_session_conf(spark, awkward_dir):
    new_session = spark.newSession()
    new_session.conf.unset("spark.sql.codegen.maxFields")
    original_conf = new_session.conf.getAll
    read_table(new_session, awkward_dir, "analog_pairs")
    assert new_session.conf.getAll == original_conf


def test_wide_row_defaults_apply_only_when_unset_and_persist_in_session(spark, out):
    conf_key = "spark.sql.maxConcurrentOutputFileWriters"
    df = spark.range(30).selectExpr("id", "id % 3 AS part")
    with settings(spark, {conf_key: 2}):
        assert (
            checkpoint_to_parquet(df, "part").count(),
            spark.conf.get(conf_key),
        ) == (30, "2")
        for write in (
            lambda: checkpoint_to_parquet(df, "part"),
            lambda: save(df, out, ["part"]),
        ):
            spark.conf.unset(conf_key)
            assert (write().count(), spark.conf.get(conf_key)) == (30, "16")


def test_partition_written_by_one_task_is_read_by_multiple_tasks(spark):
    df = spark.range(0, 400_000, 1, 2).selectExpr(
        "id", "if(id < 200000, 'train', 'val') AS split"
    )
    val_df = checkpoint_to_parquet(df, "split").filter("split = 'val'")
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "128k"}):
        partition_counts = (
            val_df.selectExpr("spark_partition_id() AS task")
            .groupBy("task")
            .count()
            .collect()
        )
    assert [row["count"] for row in partition_counts] == [50_000] * 4
