"""Jobs that clean, split and write pairs for modelling."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentmark.concurrency import run_concurrently
from rentmark.model.features import FeatureSet
from rentmark.operators.caps import NO_CAPS, STUDY_CAPS, Caps
from rentmark.operators.census import profile_nulls
from rentmark.operators.fill_policy import (
    BASELINE_POLICY,
    CORRECTIONS_POLICY,
    FillPolicy,
)
from rentmark.operators.prepare import baseline_pairs, fit_flats, training_pairs
from rentmark.operators.split import (
    SEED,
    TRAIN_PERCENT,
    VAL_PERCENT,
    TimeSplit,
    hashed_split,
    sized_holdouts,
    split_sizes,
)
from rentmark.sources import store
from rentmark.sources.tables import create_small_df


def _write_splits(labelled: DataFrame, out: str) -> DataFrame:
    """Write ``pairs`` partitioned by a copy of ``split``, so that the data files retain every column."""
    return store.save(
        labelled.withColumn("part", F.col("split")), f"{out}/pairs", ["part"]
    ).drop("part")


def read_split(spark: SparkSession, out: str, split: str) -> DataFrame:
    """Read one split of the pairs written to ``out`` by a job in this module. Other partitions are pruned."""
    return store.load(spark, f"{out}/pairs").filter(F.col("part") == split).drop("part")


def cap_pairs(pairs: DataFrame, out: str, caps: Caps = STUDY_CAPS) -> DataFrame:
    """Write the ``pairs`` that are within the caps, leaving their values unchanged."""
    return store.save(caps.apply(pairs), f"{out}/pairs")


def split_pairs(pairs: DataFrame, out: str) -> DataFrame:
    """Write unimputed ``pairs`` partitioned by time split, then write and return ``objects`` with their splits."""
    time_split = TimeSplit(pairs)
    _write_splits(time_split.label(pairs), out)
    return store.save(
        time_split.objects.select(
            "a_offer_id", "first_seen", "place", "split", "n_rows"
        ),
        f"{out}/objects",
    )


def split_pairs_randomly(
    pairs: DataFrame,
    out: str,
    train_percent: int = TRAIN_PERCENT,
    val_percent: int = VAL_PERCENT,
    seed: int = SEED,
) -> DataFrame:
    """Write unimputed ``pairs`` partitioned by a random split. Rows with the same object and analog share a split."""
    split = hashed_split(
        "a_offer_id",
        "b_offer_id",
        seed=seed,
        train_percent=train_percent,
        val_percent=val_percent,
    )
    return _write_splits(pairs.withColumn("split", split), out)


def hold_out(
    pairs: DataFrame,
    out: str,
    test_percents: Sequence[int] = (20, 50),
    seed: int = SEED,
) -> DataFrame:
    """Write random ``holdouts`` of exactly the given percentages, and their remaining rows, as separate partitions."""
    return store.save(
        sized_holdouts(pairs, test_percents, seed),
        f"{out}/holdouts",
        ["test_pct", "is_test"],
    )


def fit_fill_statistics(
    pairs: DataFrame, out: str, policy: FillPolicy = BASELINE_POLICY
) -> DataFrame:
    """Fit and write the policy's ``fill_statistics``. Use ``FillStatistics.load`` to impute new data the same way."""
    _, statistics = fit_flats(pairs, policy)
    return statistics.save(f"{out}/fill_statistics")


def prepare_baseline(
    pairs: DataFrame,
    out: str,
    policy: FillPolicy = BASELINE_POLICY,
    caps: Caps = NO_CAPS,
) -> DataFrame:
    """Write the baseline's input as ``pairs``, along with the ``nulls_left`` and ``split_sizes`` reports."""
    prepared = _write_splits(baseline_pairs(pairs, policy, caps), out)
    run_concurrently(
        pairs.sparkSession,
        lambda: store.save(profile_nulls(prepared), f"{out}/nulls_left"),
        lambda: store.save(split_sizes(prepared), f"{out}/split_sizes"),
    )
    return prepared


def prepare_corrections(
    pairs: DataFrame,
    out: str,
    policy: FillPolicy = CORRECTIONS_POLICY,
    caps: Caps = NO_CAPS,
) -> DataFrame:
    """Write the model's training table as ``pairs``, along with the ``nulls_left`` report and ``features`` list.

    Building the feature list validates that it has no ID, price or price ratio columns before anything is written.
    """
    spark = pairs.sparkSession
    training_df = training_pairs(pairs, policy, caps)
    features = FeatureSet.of(training_df)
    feature_rows = [(name, name in features.categories) for name in features.names]
    prepared = _write_splits(training_df, out)
    run_concurrently(
        spark,
        lambda: store.save(profile_nulls(prepared), f"{out}/nulls_left"),
        lambda: store.save(
            create_small_df(spark, feature_rows, "feature string, is_category boolean"),
            f"{out}/features",
        ),
    )
    return prepared
