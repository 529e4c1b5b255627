"""Split objects into train, validation and test sets, keeping all pairs of an object in the same split."""

import math
from collections.abc import Sequence
from fractions import Fraction
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentmark.operators.ranking import add_global_row_number, numbered_copies
from rentmark.operators.reports import fill_missing_grid_rows
from rentmark.operators.skew import HashFilter, Lookup
from rentmark.sources.scratch import checkpoint_to_parquet

SPLITS = ("train", "val", "test")
TRAIN_PERCENT = 80
VAL_PERCENT = 10
SEED = 42


def _assign_ordered_splits(objects: DataFrame, order_col: str) -> DataFrame:
    numbered, n_objects = add_global_row_number(objects, [order_col, "a_offer_id"])
    train_end = n_objects * TRAIN_PERCENT // 100
    val_end = train_end + n_objects * VAL_PERCENT // 100
    row_number = F.col("place")
    label = (
        F.when(row_number <= train_end, "train")
        .when(row_number <= val_end, "val")
        .otherwise("test")
    )
    return numbered.withColumn("split", label)


class TimeSplit:
    """A chronological 80/10/10 split by first valuation time, so that models are evaluated on later objects.

    ``objects`` has one row per object: ``a_offer_id, first_seen, n_rows, place, split``.
    """

    def __init__(self, pairs: DataFrame):
        first_seen = pairs.groupBy("a_offer_id").agg(
            F.min("a_actual_dt").alias("first_seen"), F.count("*").alias("n_rows")
        )
        self.objects = _assign_ordered_splits(first_seen, "first_seen")

    @cached_property
    def _held_out(self) -> Lookup:
        return Lookup(
            self.objects.filter("split != 'train'").select("a_offer_id", "split"),
            "a_offer_id",
            stored=True,
        )

    @property
    def is_small(self) -> bool:
        """Whether :meth:`label` can use a broadcast join and avoid a shuffle."""
        return self._held_out.is_small

    def label(self, pairs: DataFrame) -> DataFrame:
        """Add a ``split`` column to pairs from the table this split was built on."""

        def join_labels(df: DataFrame) -> DataFrame:
            return self._held_out.attach(df).selectExpr(
                *pairs.columns, "coalesce(split, 'train') AS split"
            )

        if self.is_small:
            return join_labels(pairs)
        # Rows dated before the earliest held-out object belong to train, so most rows skip the shuffle.
        cutoff = (
            self.objects.filter("split != 'train'")
            .selectExpr("string(min(first_seen))")
            .first()[0]
        )
        if cutoff is None:
            return join_labels(pairs)
        is_before_cutoff = F.col("a_actual_dt") < F.lit(cutoff).cast("timestamp_ntz")
        pre_cutoff_pairs = pairs.filter(is_before_cutoff).withColumn(
            "split", F.lit("train")
        )
        return pre_cutoff_pairs.union(
            join_labels(pairs.filter(~is_before_cutoff | F.isnull("a_actual_dt")))
        )

    def label_objects(self, df: DataFrame) -> DataFrame:
        """Add a ``split`` column to a DataFrame with a bounded number of rows per object."""
        return df.join(self.objects.select("a_offer_id", "split"), "a_offer_id")

    def parts(self, pairs: DataFrame) -> dict[str, DataFrame]:
        """Return the pairs of each split, keyed by split name. Every row is in exactly one split."""
        labelled = self.label(pairs)
        return {name: labelled.filter(F.col("split") == name) for name in SPLITS}


def with_time_split(pairs: DataFrame) -> DataFrame:
    """Add a ``split`` column using :class:`TimeSplit`."""
    return TimeSplit(pairs).label(pairs)


def hashed_split(
    *keys: str,
    seed: int = SEED,
    train_percent: int = TRAIN_PERCENT,
    val_percent: int = VAL_PERCENT,
) -> Column:
    """Assign a pseudorandom split by hashing ``keys``, with the given probabilities. Test gets the remainder.

    No shuffle is needed, and a key's assignment is stable as new data arrives.
    """
    if min(train_percent, val_percent) < 0 or train_percent + val_percent > 100:
        raise ValueError(
            f"cannot split into {train_percent} and {val_percent} percent and a rest"
        )
    bucket = F.pmod(F.xxhash64(F.lit(seed), *keys), F.lit(100))
    return (
        F.when(bucket < train_percent, "train")
        .when(bucket < train_percent + val_percent, "val")
        .otherwise("test")
    )


def _with_random_draws(df: DataFrame, seed: int) -> tuple[DataFrame, DataFrame]:
    """Return ``df`` with a pseudorandom ``draw`` column, and a DataFrame of just the checkpointed draws.

    A draw is a hash of the row's values and its duplicate index. Only possible duplicates are shuffled for indexing.
    """

    def hash_row(duplicate_index: Column) -> Column:
        # xxhash64 ignores nulls, so include a null indicator for each column.
        return F.xxhash64(
            F.lit(seed), duplicate_index, *df.columns, *map(F.isnull, df.columns)
        ).alias("draw")

    hashed_df = df.select("*", hash_row(F.lit(0).cast("bigint")))
    draw_counts = checkpoint_to_parquet(hashed_df.groupBy("draw").count())
    duplicate_filter = HashFilter(draw_counts.filter("count > 1"), F.col("draw"))
    unique_df, candidates = duplicate_filter.divide(hashed_df, F.col("draw"))
    rehashed_df = checkpoint_to_parquet(
        numbered_copies(checkpoint_to_parquet(candidates.drop("draw"))).select(
            *df.columns, hash_row(F.col("copy"))
        )
    )
    unique_draws, _ = duplicate_filter.divide(draw_counts.select("draw"), F.col("draw"))
    return unique_df.union(rehashed_df), unique_draws.union(rehashed_df.select("draw"))


def sized_holdouts(
    df: DataFrame, test_percents: Sequence[int], seed: int = SEED
) -> DataFrame:
    """Return each row once per ``test_pct``, with ``is_test`` set on exactly that percentage of rows, rounded up.

    Each row, including each duplicate, gets a hash-based draw, and the lowest draws are held out. The result is
    therefore independent of partitioning, and smaller holdouts are subsets of larger ones.
    """
    if not test_percents or not all(0 <= pct <= 100 for pct in test_percents):
        raise ValueError(
            f"expected one or more percentages from 0 to 100, got {test_percents}"
        )
    with_draws, draws = _with_random_draws(df, seed)
    numbered, n_rows = add_global_row_number(draws, ["draw"])
    test_sizes = {pct: math.ceil(Fraction(n_rows * pct, 100)) for pct in test_percents}
    thresholds = dict(
        numbered.filter(F.col("place").isin(*test_sizes.values()))
        .select("place", "draw")
        .collect()
    )
    test_flags = {
        pct: F.lit(size > 0 and F.col("draw") <= thresholds[size])
        for pct, size in test_sizes.items()
    }
    holdouts = [
        F.struct(F.lit(pct).alias("test_pct"), is_test.alias("is_test"))
        for pct, is_test in test_flags.items()
    ]
    return with_draws.select(*df.columns, F.inline(F.array(*holdouts)))


def with_shuffled_split(pairs: DataFrame, seed: int = SEED) -> DataFrame:
    """Replace ``split`` with a random assignment that has exactly the same object counts as a time split."""
    objects = (
        pairs.select("a_offer_id")
        .distinct()
        .withColumn("draw", F.xxhash64(F.lit(seed), "a_offer_id"))
    )
    labels = _assign_ordered_splits(objects, "draw").select("a_offer_id", "split")
    return Lookup(labels, "a_offer_id", stored=True).attach(pairs.drop("split"))


def split_sizes(labelled: DataFrame) -> DataFrame:
    """Count rows and objects per split."""
    sizes = labelled.groupBy("split").agg(
        F.count("*").alias("n_rows"), F.count_distinct("a_offer_id").alias("n_objects")
    )
    return fill_missing_grid_rows(
        sizes, {"split": SPLITS}, zeros=["n_rows", "n_objects"]
    )


def split_overlap(labelled: DataFrame) -> DataFrame:
    """For a pair-level split, count each split's rows, objects and objects that also appear in train."""
    objects = labelled.groupBy("a_offer_id").agg(
        *[F.count_if(F.col("split") == name).alias(name) for name in SPLITS]
    )
    membership = objects.withColumn("in_train", F.col("train") > 0).unpivot(
        ["in_train"], list(SPLITS), "split", "n"
    )
    return membership.groupBy("split").agg(
        F.sum("n").alias("n_rows"),
        F.expr("count_if(n > 0) AS n_objects"),
        F.expr("count_if(n > 0 AND in_train) AS n_objects_in_train"),
    )


def split_summary(pairs: DataFrame) -> DataFrame:
    """Report the size and time range of each time split, along with two data leakage metrics.

    ``n_future_rows`` counts rows whose analog version postdates the valuation. ``n_train_analog_objects`` counts
    objects whose listing, and therefore price, appears in train as an analog.
    """
    time_split = TimeSplit(pairs)
    analogs = (
        time_split.label(
            pairs.select("a_offer_id", "a_actual_dt", "b_offer_id", "b_valid_from")
        )
        .groupBy("split", "b_offer_id")
        .agg(F.expr("count_if(b_valid_from > a_actual_dt) AS n_future_rows"))
    )
    train_analogs = analogs.filter("split = 'train'").selectExpr(
        "b_offer_id AS a_offer_id", "true AS is_train_analog"
    )
    object_stats = (
        time_split.objects.join(train_analogs, "a_offer_id", "left")
        .groupBy("split")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.count("*").alias("n_objects"),
            F.min("first_seen").alias("first_seen_min"),
            F.max("first_seen").alias("first_seen_max"),
            F.count("is_train_analog").alias("n_train_analog_objects"),
        )
    )
    analog_stats = analogs.groupBy("split").agg(
        F.count("*").alias("n_analogs"), F.sum("n_future_rows").alias("n_future_rows")
    )
    size_cols = ["n_rows", "n_objects", "n_analogs"]
    leakage_cols = ["n_future_rows", "n_train_analog_objects"]
    summary = fill_missing_grid_rows(
        object_stats.join(analog_stats, "split"),
        {"split": SPLITS},
        zeros=size_cols + leakage_cols,
    )
    return summary.select(
        "split", *size_cols, "first_seen_min", "first_seen_max", *leakage_cols
    )
