"""Shared test helpers."""

import math
import os
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession

from rentmark.session import BROADCAST_BYTES, ROWS_PER_TASK
from rentmark.sources import store
from rentmark.sources.tables import (
    TABLE_SCHEMAS,
    rename_target,
    create_small_df,
    table_path,
)

# Force large-scale code paths on small tables: disable broadcast joins and lower the hot-key threshold to a few rows.
LARGE_SCALE_CONF = {
    BROADCAST_BYTES: -1,
    ROWS_PER_TASK: 3,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}


def data_dir(scale: str) -> str:
    """Return the sample data directory for the given scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds the sample tables sf0.001, sf0.01 and sf0.1"
        )
    return f"{os.environ['TEST_DATA_DIR']}/{scale}"


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, object]) -> Iterator[None]:
    """Temporarily override the Spark session configuration."""
    original_conf = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, str(value))
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def stopped_at(table: str, after_commit: bool, skip: int = 0) -> Iterator[None]:
    """Inject a failure into a write to ``table`` after ``skip`` successful writes.

    The data always reaches disk, but the commit marker is written only if ``after_commit`` is true.
    """
    original_commit = store.VersionedFolder.commit
    writes = []

    def failing_commit(folder, write, *args):
        if Path(folder.path).name == table:
            writes.append(write)
        if Path(folder.path).name != table or len(writes) <= skip:
            return original_commit(folder, write, *args)

        def write_and_fail(path):
            write(path)
            raise OSError("stopped")

        original_commit(folder, write if after_commit else write_and_fail, *args)
        raise OSError("stopped")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped"
    ):
        patch.setattr(store.VersionedFolder, "commit", failing_commit)
        yield


def make_pairs(
    spark: SparkSession, rows: list[dict], table: str = "analog_pairs"
) -> DataFrame:
    """Build a DataFrame of pairs as they appear after loading, with unspecified columns set to null."""
    raw_rows = [
        {
            "a_target" if name == "a_price" else name: value
            for name, value in row.items()
        }
        for row in rows
    ]
    return rename_target(create_small_df(spark, raw_rows, TABLE_SCHEMAS[table]))


def connect_duckdb(input_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each input table in ``input_dir``."""
    connection = duckdb.connect()
    for table in TABLE_SCHEMAS:
        path = Path(table_path(input_dir, table))
        connection.sql(
            f"CREATE VIEW {table} AS FROM read_parquet('{path / '*.parquet' if path.is_dir() else path}')"
        )
    return connection


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def _sorted_rows(table: pa.Table) -> list[tuple]:
    def sort_key(row: tuple) -> list:
        rounded = [
            float(f"{value:.7g}") if isinstance(value, float) else value
            for value in row
        ]
        return [(value is None, 0 if value is None else value) for value in rounded]

    return sorted(zip(*[column.to_pylist() for column in table.columns]), key=sort_key)


def assert_same_rows(
    actual: pa.Table | DataFrame, expected: pa.Table | DataFrame
) -> None:
    """Assert that columns, types and rows match, ignoring row order and floating-point summation error."""
    actual, expected = (
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    )
    assert actual.column_names == expected.column_names, (
        actual.column_names,
        expected.column_names,
    )
    for actual_item, expected_item in zip(actual.schema, expected.schema):
        assert actual_item.type.id == expected_item.type.id, (
            actual_item,
            expected_item,
        )
    assert actual.num_rows == expected.num_rows, (actual.num_rows, expected.num_rows)
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        for name, actual_item, expected_item in zip(
            actual.column_names, actual_row, expected_row
        ):
            if isinstance(actual_item, float) and isinstance(expected_item, float):
                assert math.isclose(
                    actual_item, expected_item, rel_tol=1e-9, abs_tol=1e-10
                ), (name, actual_item, expected_item, actual_row)
            else:
                assert actual_item == expected_item, (
                    name,
                    actual_item,
                    expected_item,
                    actual_row,
                )
