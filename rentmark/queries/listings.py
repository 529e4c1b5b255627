"""Queries on listings and their versions."""

from pyspark.sql import DataFrame, SparkSession

from rentmark.functions.keywords import KEYWORDS, LIST_ATTRIBUTES
from rentmark.operators import attributes, flats
from rentmark.sources.tables import read_pairs


def canonical_flats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate to one row per listing: its latest object valuation, falling back to its latest analog version."""
    return flats.canonical_flats(read_pairs(spark, data_dir))


def latest_analog_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each analog with its version count."""
    return flats.latest_analog_versions(read_pairs(spark, data_dir))


def all_flat_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every distinct version of each listing, whether it appears as an object or as an analog."""
    return flats.all_flat_versions(read_pairs(spark, data_dir))


def analog_only_flats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the listings that appear as analogs but never as objects, with their usage counts."""
    return flats.analog_only_flats(read_pairs(spark, data_dir))


def all_offer_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing's distinct prices and the pair sides (object or analog) on which they appear."""
    return flats.listing_prices(read_pairs(spark, data_dir))


def conflicting_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find listings with multiple prices. Analogs are repriced over time, but an object's price should be fixed."""
    return flats.find_conflicting_prices(read_pairs(spark, data_dir))


def analog_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price history of each repriced analog, flagging periods with more than one price."""
    return flats.analog_price_history(read_pairs(spark, data_dir))


def flat_keyword_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each flat's amenity and infrastructure lists as 15 binary features."""
    flats_df = flats.canonical_flats(read_pairs(spark, data_dir), LIST_ATTRIBUTES)
    return attributes.select_flat_measures(flats_df, ["offer_id", *KEYWORDS])


def amenity_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all spellings found in the amenity and infrastructure lists, for choosing keyword phrases."""
    return attributes.list_vocabulary(
        flats.canonical_flats(read_pairs(spark, data_dir), LIST_ATTRIBUTES)
    )


def suspect_flats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find flats with a negative rent, a commission over 100, or an excessive room count, ceiling height or deposit."""
    return attributes.find_failed_checks(
        flats.canonical_flats(read_pairs(spark, data_dir))
    )
