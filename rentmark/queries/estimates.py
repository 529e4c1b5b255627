"""Queries that estimate object prices from their analogs and analyze the errors."""

from pyspark.sql import DataFrame, SparkSession

from rentmark.operators import baseline, summaries
from rentmark.operators.corrected import area_ratio
from rentmark.operators.distributions import histograms
from rentmark.operators.prices import score_train_estimates
from rentmark.operators.quantiles import is_outlier, with_fences
from rentmark.operators.reducers import TrimmedMean
from rentmark.operators.reports import MAPE_DECIMALS
from rentmark.plans.studies import try_pricing_rule
from rentmark.sources.scratch import checkpoint, new_run_dir
from rentmark.sources.tables import read_pairs

ERROR_RANGE = (0, 300)


def nearest_analogs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the eight analogs closest in area to each object, to explain its estimate."""
    nearest = baseline.Baseline(analogs_num=8, sort_by=baseline.BY_AREA).select(
        read_pairs(spark, data_dir)
    )
    return nearest.selectExpr(
        "a_offer_id",
        "int(place) AS b_offer_id_num",
        "a_price",
        "b_offer_id",
        "b_valid_from",
        "b_price",
        "area_total_diff",
    )


def estimate_mean_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each object's price as the mean rent of all its analogs. This is the benchmark for other models."""
    return baseline.MEAN_OF_ALL.estimate(read_pairs(spark, data_dir))


def estimate_nearest_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each object's price as the mean rent of its three analogs closest in area."""
    return baseline.NEAREST_BY_AREA.estimate(read_pairs(spark, data_dir))


def estimate_median_by_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each object's price as the median rent of its eight analogs closest in quality class, then area."""
    return baseline.MEDIAN_BY_QUALITY_CLASS.estimate(read_pairs(spark, data_dir))


def estimate_within_tolerance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each object's price as the mean rent of all analogs within six square metres of its area."""
    return baseline.WITHIN_TOLERANCE.estimate(read_pairs(spark, data_dir))


def estimate_reducers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a price range for each object using four built-in reducers and a custom trimmed mean."""
    reducers = {name: name for name in ("mean", "median", "min", "max")} | {
        "trimmed_mean": TrimmedMean(percent=10)
    }
    return baseline.price_range(read_pairs(spark, data_dir), reducers)


def estimate_area_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply a custom pricing rule: scale analog rents by the area ratio and average the eight least corrected."""
    return try_pricing_rule(
        read_pairs(spark, data_dir), new_run_dir(spark), area_ratio()
    )


def error_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of the all-analog baseline's percentage errors on the train split."""
    estimates = score_train_estimates(read_pairs(spark, data_dir))
    errors = estimates.selectExpr(
        "split", f"round(pct_error, {MAPE_DECIMALS}) AS value"
    )
    return (
        histograms(errors, "split", {"train": ERROR_RANGE})
        .drop("split")
        .withColumnRenamed("n", "n_estimates")
    )


def error_outlier_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the train objects whose all-analog baseline error is an outlier."""
    errors = checkpoint(
        score_train_estimates(read_pairs(spark, data_dir)).drop("n_analogs", "split")
    )
    return with_fences(errors, "pct_error").filter(is_outlier("pct_error"))


def error_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the nearest-area baseline's error by region, room count and month to find weak segments."""
    pairs = read_pairs(spark, data_dir)
    return summaries.error_by_segment(baseline.NEAREST_BY_AREA.estimate(pairs), pairs)
