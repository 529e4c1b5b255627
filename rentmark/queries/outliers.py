"""Queries that detect outliers and evaluate the impact of removing them."""

from pyspark.sql import DataFrame, SparkSession

from rentmark.operators import prices
from rentmark.operators.caps import STUDY_CAPS
from rentmark.plans.prepare import cap_pairs
from rentmark.sources.scratch import new_run_dir
from rentmark.sources.tables import read_pairs, read_table


def cap_outlier_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter to pairs whose prices, price gap, room counts and ceiling heights are within the price study's caps.

    Writes all columns, but returns only the ids, dates and capped columns.
    """
    return cap_pairs(
        read_table(spark, data_dir, "analog_pairs"), new_run_dir(spark)
    ).select(
        *[
            "a_offer_id",
            "a_target",
            "a_rooms",
            "a_ceiling_height_fillna_own",
            "a_actual_dt",
        ],
        *[
            "b_offer_id",
            "b_price",
            "b_rooms",
            "b_ceiling_height_fillna_own",
            "b_valid_from",
            "b_valid_to",
        ],
    )


def flag_outlier_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every pair with one violation flag per cap, so each model can choose which outliers to exclude."""
    flags = [flag.alias(name) for name, flag in STUDY_CAPS.flags().items()]
    return read_pairs(spark, data_dir).select(
        "a_offer_id", "a_actual_dt", "b_offer_id", "b_valid_from", *flags
    )


def outlier_rule_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of pairs and objects each cap retains, and the baseline error on the retained data."""
    return prices.evaluate_caps(read_pairs(spark, data_dir), STUDY_CAPS)


def price_outlier_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find listing prices outside the IQR fences, separately for objects, analogs and all flats."""
    return prices.find_listing_outliers(read_pairs(spark, data_dir))


def price_gap_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs whose price gap is an outlier, which suggests a poor match."""
    return prices.find_gap_outliers(read_pairs(spark, data_dir))


def gap_outlier_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how removing price gap outliers affects the object count and the baseline error."""
    return prices.evaluate_gap_removal(read_pairs(spark, data_dir))


def trim_gap_outliers_until_stable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Iteratively remove price gap outliers until none remain, to find a gap cap that is not inflated by outliers."""
    return prices.trim_gaps_until_stable(read_pairs(spark, data_dir))
