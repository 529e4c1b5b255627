"""Queries on the train, validation and test sets, and on the drift between them."""

from pyspark.sql import DataFrame, SparkSession

from rentmark.operators import drift, split
from rentmark.operators.quantiles import value_counts
from rentmark.plans import prepare
from rentmark.schema import MEASURE_TYPES, RAW_PAIR_TYPES
from rentmark.sources.scratch import new_run_dir
from rentmark.sources.tables import read_pairs, read_table


def chronological_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split objects 80/10/10 chronologically, so that models are evaluated on later listings, and write their pairs."""
    return prepare.split_pairs(
        read_table(spark, data_dir, "analog_pairs"), new_run_dir(spark)
    )


def split_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the size, date range and potential temporal leakage of each split."""
    return split.split_summary(read_pairs(spark, data_dir))


def random_object_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a deterministic, hash-based 80/10/10 split that keeps each object's pairs together."""
    objects = value_counts(read_pairs(spark, data_dir), "a_offer_id", name="n_rows")
    return objects.select(
        "a_offer_id", split.hashed_split("a_offer_id").alias("split"), "n_rows"
    )


def random_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a random pair-level split and report how many held-out objects leak into the train split."""
    split_pairs = prepare.split_pairs_randomly(
        read_table(spark, data_dir, "analog_pairs"), new_run_dir(spark)
    )
    return split.split_overlap(split_pairs)


def sized_holdouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create random holdouts of exactly 20 and exactly 50 percent of pair rows, and write the train and test rows."""
    return prepare.hold_out(
        read_table(spark, data_dir, "analog_pairs"), new_run_dir(spark)
    ).select(
        *["test_pct", "a_offer_id", "a_target", "a_actual_dt"],
        *["b_offer_id", "b_price", "b_valid_from", "b_valid_to", "is_test"],
    )


def feature_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the train-to-test population stability index (PSI) of four object features over fixed bins in [0, 1]."""
    psi = drift.fixed_range_drift(
        split.with_time_split(read_pairs(spark, data_dir)), drift.WATCHED_FEATURES
    )
    return psi.withColumnsRenamed({"n_expected": "n_train", "n_actual": "n_test"})


def feature_drift_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure train-to-test drift of each numeric column using decile bins, as fixed bins miss most of the range."""
    features = [
        name for name, dtype in RAW_PAIR_TYPES.items() if dtype in MEASURE_TYPES
    ]
    return drift.decile_drift(
        split.with_time_split(read_table(spark, data_dir, "analog_pairs")), features
    )
