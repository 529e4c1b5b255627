"""Skew-resistant joins for data where one listing, building or code accounts for a large share of the rows."""

import copy
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentmark.session import (
    BROADCAST_BYTES,
    ROWS_PER_TASK,
    get_setting,
    shuffle_partitions,
)
from rentmark.sources.scratch import checkpoint

_SHARES_PER_TASK = 4
_BYTES_PER_FIELD = 8
_BYTES_PER_ROW = 16
_FILTER_WORDS = 1 << 20


def find_hot_keys(
    df: DataFrame, keys: Sequence[str], weight: str | None = None
) -> DataFrame | None:
    """Return the hot keys with the number of salt buckets each needs (``n_shares``), or None if there are none.

    A key is hot if its rows exceed one bucket, which holds at least a quarter of an average task's rows. There are
    therefore fewer than four hot keys per shuffle partition at any table size, so the result is always safe to
    broadcast. For pre-aggregated input, ``weight`` names the column that holds the row counts.
    """
    spark = df.sparkSession
    count_expr = F.count("*") if weight is None else F.sum(weight)
    n_rows = df.agg(count_expr).first()[0] or 0
    bucket_size = max(
        get_setting(spark, ROWS_PER_TASK),
        math.ceil(n_rows / (_SHARES_PER_TASK * shuffle_partitions(spark))),
    )
    if n_rows <= bucket_size:
        return None
    buckets_per_key = df.groupBy(*keys).agg(
        F.ceil(count_expr / bucket_size).alias("n_shares")
    )
    hot_keys = checkpoint(buckets_per_key.filter("n_shares > 1"))
    return None if hot_keys.isEmpty() else hot_keys


def split_by_hot_keys(
    df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame | None]:
    """Split ``df`` into rows that are safe to shuffle by key and rows with hot keys (None if there are none)."""
    hot_keys = find_hot_keys(df, keys)
    if hot_keys is None:
        return df, None
    hot_keys = F.broadcast(
        hot_keys.select(*[F.col(key).alias(f"_hot_{key}") for key in keys])
    )
    join_condition = [F.col(key).eqNullSafe(F.col(f"_hot_{key}")) for key in keys]
    return df.join(hot_keys, join_condition, "left_anti"), df.join(
        hot_keys, join_condition, "left_semi"
    )


def fits_broadcast(df: DataFrame, max_bytes: float = math.inf) -> bool:
    """Return whether a checkpointed or stored table is small enough to broadcast, including its string data.

    ``max_bytes`` can lower the session's broadcast threshold.
    """
    size_exprs = [f"{_BYTES_PER_ROW + _BYTES_PER_FIELD * len(df.columns)}L"]
    for name, dtype in df.dtypes:
        if dtype in ("string", "binary"):
            size_exprs.append(f"coalesce(octet_length(`{name}`), 0)")
        elif dtype in ("array<int>", "array<bigint>", "array<double>"):
            size_exprs.append(f"{_BYTES_PER_FIELD} * coalesce(array_size(`{name}`), 0)")
        elif dtype.startswith(("array", "map", "struct")):
            return False
    n_bytes = df.selectExpr(f"coalesce(sum({' + '.join(size_exprs)}), 0)").first()[0]
    return n_bytes <= min(max_bytes, get_setting(df.sparkSession, BROADCAST_BYTES))


class Lookup:
    """A lookup table with one row per key, for joining to DataFrames whose keys may be skewed.

    The table's size is estimated once. Small tables are broadcast. Large tables use a shuffle join in which each
    hot key is salted across a number of buckets proportional to its row count.

    The table is read several times, so it is checkpointed unless ``stored`` indicates that it is cheap to re-read.
    """

    def __init__(
        self,
        table: DataFrame,
        *keys: str,
        stored: bool = False,
        max_bytes: float = math.inf,
    ):
        self.table = table if stored else checkpoint(table)
        self.keys = keys
        self.is_small = fits_broadcast(self.table, max_bytes)

    def attach(
        self,
        df: DataFrame,
        on: Sequence[str] = (),
        prefix: str = "",
        key_source: DataFrame | None = None,
        weight: str | None = None,
        row_id: str | None = None,
    ) -> DataFrame:
        """Left-join the lookup's non-key columns to ``df``, prefixing their names with ``prefix``.

        ``on`` names the join keys in ``df`` if they differ from the lookup's. Hot keys are detected in
        ``key_source``: pass a cheaper DataFrame with the same keys when ``df`` is expensive to compute, along with
        its ``weight`` column if it is pre-aggregated.

        Pass ``row_id`` when rows are joined repeatedly on the same key. The salt is then derived from that column
        instead of the partition ID, which would keep co-located rows together in every later join.
        """
        on = list(on or self.keys)
        key_mapping = dict(zip(self.keys, on, strict=True))
        lookup_df = self.table.toDF(
            *[key_mapping.get(name, prefix + name) for name in self.table.columns]
        )
        if self.is_small:
            return df.join(F.broadcast(lookup_df), on, "left")

        hot_keys = find_hot_keys(df if key_source is None else key_source, on, weight)
        if hot_keys is None:
            return df.join(lookup_df.hint("merge"), on, "left")

        # Salt by input partition ID by default: it also spreads duplicate rows and is stable across task retries.
        n_buckets = F.coalesce("n_shares", F.lit(1))
        salt = (
            F.spark_partition_id() % n_buckets
            if row_id is None
            else F.pmod(F.xxhash64(row_id), n_buckets)
        )
        salted_df = df.join(F.broadcast(hot_keys), on, "left").withColumn("_salt", salt)
        all_salts = F.explode(F.sequence(F.lit(0), n_buckets - 1))
        replicated_lookup = lookup_df.join(
            F.broadcast(hot_keys), on, "left"
        ).withColumn("_salt", all_salts)
        return salted_df.join(
            replicated_lookup.hint("merge"), [*on, "_salt"], "left"
        ).drop("_salt", "n_shares")

    def narrowed_to(self, df: DataFrame, on: Sequence[str]) -> "Lookup":
        """Return a lookup that gives the same join result for ``df``, with most unreferenced keys pruned.

        Keys are filtered map-side, so joining to a small DataFrame does not shuffle the whole lookup table.
        """
        cast_keys = [
            F.col(name).cast(self.table.schema[key].dataType)
            for name, key in zip(on, self.keys, strict=True)
        ]
        pruned = copy.copy(self)
        _, pruned.table = HashFilter(df, F.xxhash64(*cast_keys)).divide(
            self.table, F.xxhash64(*self.keys)
        )
        return pruned

    def matching(self, df: DataFrame) -> DataFrame:
        """Semi-join ``df`` to the lookup's keys. Intended for input with few rows per key."""
        keys_df = self.table.select(*self.keys)
        return df.join(
            F.broadcast(keys_df) if self.is_small else keys_df.hint("merge"),
            list(self.keys),
            "left_semi",
        )


class HashFilter:
    """A bounded-size Bloom filter over 64-bit hashes, used to filter rows without shuffling them.

    Each hash sets one bit. There are no false negatives, but the false positive rate is about 1.5% per million
    members, so the step that processes candidate matches must also be correct for non-members.
    """

    def __init__(
        self, members: DataFrame, hash_col: Column, n_words: int = _FILTER_WORDS
    ):
        self._n_words = n_words
        bitmap = (
            self._located(members, hash_col)
            .groupBy("_word")
            .agg(F.expr("bit_or(shiftleft(1L, _bit)) AS _bits"))
        )
        self._words = checkpoint(bitmap)

    def divide(self, df: DataFrame, *hash_cols: Column) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into definite non-matches and candidate matches on any hash. Each row is in exactly one."""
        flagged = df.withColumn("_is_suspect", F.lit(False))
        for hash_col in hash_cols:
            flagged = self._located(flagged, hash_col).join(
                F.broadcast(self._words), "_word", "left"
            )
            is_candidate = F.expr(
                "_is_suspect OR getbit(coalesce(_bits, 0L), _bit) = 1"
            )
            flagged = flagged.select(*df.columns, is_candidate.alias("_is_suspect"))
        return flagged.filter("NOT _is_suspect").drop("_is_suspect"), flagged.filter(
            "_is_suspect"
        ).drop("_is_suspect")

    def _located(self, df: DataFrame, hash_col: Column) -> DataFrame:
        offsets = {
            "_word": F.pmod("_hash", F.lit(self._n_words)),
            "_bit": F.shiftrightunsigned("_hash", 58).cast("int"),
        }
        return df.withColumn("_hash", hash_col).withColumns(offsets)
