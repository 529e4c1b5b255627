"""Read Parquet input tables, and convert small configuration tables between Python and Spark."""

from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rentmark.schema import ARRIVAL_TYPES, RAW_OBJECT_PRICE, RAW_PAIR_TYPES, to_ddl

TABLE_SCHEMAS = {
    "analog_pairs": to_ddl(RAW_PAIR_TYPES),
    "pair_arrivals": to_ddl(ARRIVAL_TYPES),
    "extract_lines": "file_id bigint, line_no bigint, extract_name string, line_text string",
    "fill_policies": "policy_name string, attribute_name string, treatment string",
    "baseline_configs": (
        "config_id bigint, agg_function string, analogs_num int, max_area_total_diff double, sort_by array<string>"
    ),
}
MAX_COLLECTED_ROWS = 10_000


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of an input table under ``data_dir``."""
    return f"{data_dir}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a raw input table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[table_name]).parquet(
        table_path(data_dir, table_name)
    )


def rename_target(raw_pairs: DataFrame) -> DataFrame:
    """Rename the object's price column to its canonical name, ``a_price``."""
    return raw_pairs.withColumnRenamed(RAW_OBJECT_PRICE, "a_price")


def read_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the historical pairs."""
    return rename_target(read_table(spark, data_dir, "analog_pairs"))


def read_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read newly delivered pairs, including their ``delivered_at`` timestamp."""
    return rename_target(read_table(spark, data_dir, "pair_arrivals"))


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence | Mapping], schema: str
) -> DataFrame:
    """Create a DataFrame from local rows via Arrow, so Spark knows its size and starts no Python worker."""
    struct = StructType.fromDDL(schema)
    records = [
        row if isinstance(row, Mapping) else dict(zip(struct.names, row, strict=True))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def collect_small(df: DataFrame, description: str) -> list[Row]:
    """Collect a small DataFrame. Raise ValueError rather than truncate if it exceeds ``MAX_COLLECTED_ROWS``."""
    rows = df.limit(MAX_COLLECTED_ROWS + 1).collect()
    if len(rows) > MAX_COLLECTED_ROWS:
        raise ValueError(f"expected at most {MAX_COLLECTED_ROWS} {description}")
    return rows
