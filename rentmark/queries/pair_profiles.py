"""Queries that profile the pair table and its prices."""

from pyspark.sql import DataFrame, SparkSession

from rentmark.operators import attributes, census, distributions, prices, trends
from rentmark.plans.studies import study_prices
from rentmark.sources.scratch import new_run_dir
from rentmark.sources.tables import read_pairs, read_table

PRICE_RANGES = {
    **dict.fromkeys(prices.LISTING_POPULATIONS, (0, 800_000)),
    "gap": (-10, 700_000),
}


def pair_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact counts of pairs, objects, analogs and flats, and the date range of the data."""
    return census.pair_census(read_pairs(spark, data_dir))


def approx_listing_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the distinct object, analog, flat and pair counts of a large table, per month and overall."""
    return census.approx_census(read_pairs(spark, data_dir))


def pair_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the data type, non-null count and null rate of each column in the raw pair table."""
    return census.profile_nulls(read_table(spark, data_dir, "analog_pairs"))


def analogs_per_object(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct analogs of each object and report the mean count per object."""
    return census.count_analogs_per_object(read_pairs(spark, data_dir))


def repair_class_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure agreement between the objects' repair class, quality class and rounded quality score."""
    return attributes.class_agreement(read_pairs(spark, data_dir))


def date_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of valuation dates with 30 equal-width bins."""
    return distributions.date_histogram(read_pairs(spark, data_dir), "a_actual_dt")


def price_analysis_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report summary statistics, IQR fences and outlier counts for listing prices, price gaps and baseline errors."""
    return study_prices(read_pairs(spark, data_dir), new_run_dir(spark))


def approx_price_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate IQR fences for prices and price gaps, with exact counts of the values outside them."""
    return prices.approx_fences(read_pairs(spark, data_dir))


def price_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute histograms of listing prices and pair price gaps with 50 equal-width bins."""
    values = prices.price_populations(read_pairs(spark, data_dir))
    return distributions.histograms(
        values, "population", PRICE_RANGES
    ).withColumnRenamed("n", "n_values")


def daily_price_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily mean rents of objects and analogs with 99 percent normal-approximation confidence intervals."""
    return trends.normal_intervals(trends.daily_prices(read_pairs(spark, data_dir)))


def daily_price_bootstrap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily mean rents with 99 percent bootstrap confidence intervals, which account for skewed prices."""
    return trends.bootstrap_intervals(trends.daily_prices(read_pairs(spark, data_dir)))
