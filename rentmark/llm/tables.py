"""Helpers for reading corpus tables, bounded sampling and lookup joins."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rentmark.operators.skew import Lookup
from rentmark.sources.scratch import checkpoint_to_parquet
from rentmark.sources.tables import table_path

# Executors processing batches of long texts have little memory left for broadcast tables.
MAX_BROADCAST_BYTES = 8 * 1024 * 1024
_HASH_RANGE = 1 << 52


def read_corpus(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    """Read a corpus table: ``documents``, ``labels`` or ``embeddings``."""
    return spark.read.parquet(table_path(data_dir, table))


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text"), F.lit(""))


def deterministic_uniform(*keys: Column | str) -> Column:
    """Hash the keys to a pseudorandom value in [0, 1) that is stable across task retries."""
    return F.pmod(F.xxhash64(*keys), F.lit(_HASH_RANGE)) / _HASH_RANGE


def bounded_sample(df: DataFrame, max_rows: int) -> DataFrame:
    """Sample at most ``max_rows`` training rows by ``doc_id`` hash, so the result is independent of partitioning."""
    sample_key = deterministic_uniform("doc_id", F.lit("sample"))
    oversample_fraction = (max_rows + 6 * math.sqrt(max_rows) + 6) / max(df.count(), 1)
    return (
        df.filter(sample_key < oversample_fraction)
        .orderBy(sample_key, *df.columns)
        .limit(max_rows)
    )


def lookup_from_stored(df: DataFrame, *join_keys: str) -> Lookup:
    """Create a lookup from a materialized table with one row per join key.

    Joins broadcast the table if its measured size is small enough, and otherwise salt hot keys.
    """
    return Lookup(df, *join_keys, stored=True, max_bytes=MAX_BROADCAST_BYTES)


def materialize_lookup(df: DataFrame, *join_keys: str) -> Lookup:
    """Checkpoint a DataFrame to Parquet and wrap it with :func:`lookup_from_stored`."""
    return lookup_from_stored(checkpoint_to_parquet(df), *join_keys)
