"""Queries that profile the attributes of the deduplicated flats before imputation."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from rentmark.functions.keywords import LIST_ATTRIBUTES
from rentmark.operators import attributes
from rentmark.operators.correlation import pairwise_correlation
from rentmark.operators.distributions import (
    density_curves,
    histograms,
    unpivot_measures,
    compute_value_ranges,
)
from rentmark.operators.flats import canonical_flats
from rentmark.operators.quantiles import approx_quantiles
from rentmark.operators.reports import fill_missing_grid_rows
from rentmark.plans.studies import study_attributes
from rentmark.schema import ATTRIBUTES, NUMERIC_ATTRIBUTES
from rentmark.sources.scratch import checkpoint, new_run_dir
from rentmark.sources.tables import read_pairs

CODED_ATTRIBUTES = (
    "repair_class_id",
    "quality_class_id",
    "rooms",
    "wall_material_fillna_sim_low",
    "ceiling_height_fillna_own",
    "communal_payments",
    "haggle",
    "amenities",
)
CROSSTAB_ATTRIBUTES = {
    "loggias_balconies": ("loggias", "balconies"),
    "wall_apartment": ("wall_material_fillna_sim_low", "is_apartment_mean_round"),
}
PROFILE_QUANTILES = {"p01": 0.01, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}


def _flats(
    spark: SparkSession, data_dir: str, columns: Sequence[str] = ATTRIBUTES
) -> DataFrame:
    return canonical_flats(read_pairs(spark, data_dir), columns)


def _load_measures(
    spark: SparkSession, data_dir: str, measure_names: Sequence[str]
) -> DataFrame:
    return checkpoint(
        attributes.select_flat_measures(_flats(spark, data_dir), measure_names)
    )


def flat_attribute_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each attribute's missing values, distinct values and the statistics used to choose a fill policy."""
    return study_attributes(read_pairs(spark, data_dir), new_run_dir(spark))


def approx_attribute_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of all numeric attributes, for choosing fill values and caps."""
    quantiles = approx_quantiles(
        unpivot_measures(_flats(spark, data_dir).select(*NUMERIC_ATTRIBUTES)),
        ["measure"],
        PROFILE_QUANTILES,
    )
    report = fill_missing_grid_rows(
        quantiles, {"measure": NUMERIC_ATTRIBUTES}, zeros=["n_values"]
    )
    return report.withColumnRenamed("measure", "attribute_name")


def attribute_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 50-bin histogram of each measure over its own range, to reveal outliers and skew."""
    values = unpivot_measures(
        _load_measures(spark, data_dir, attributes.DISTRIBUTION_MEASURES)
    )
    return histograms(
        values, "measure", compute_value_ranges(values, "measure")
    ).withColumnRenamed("n", "n_flats")


def fee_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 50-bin commission and deposit histograms, separating extreme values so they do not distort the bins."""
    values = checkpoint(
        attributes.fee_values(_flats(spark, data_dir, ["commission", "deposit"]))
    )
    return histograms(
        values, "measure", compute_value_ranges(values, "measure")
    ).withColumnRenamed("n", "n_flats")


def keyword_flag_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the frequency of each amenity and infrastructure flag, to see which may be informative."""
    return attributes.flag_totals(_flats(spark, data_dir, LIST_ATTRIBUTES))


def attribute_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate a smooth density curve for each measure, evaluated at 200 points."""
    return density_curves(
        unpivot_measures(
            _load_measures(spark, data_dir, attributes.DISTRIBUTION_MEASURES)
        )
    )


def attribute_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Pearson correlation of each pair of measures over the flats where both are present."""
    measures = _load_measures(spark, data_dir, attributes.CORRELATION_MEASURES)
    return pairwise_correlation(measures).withColumnRenamed("n", "n_flats")


def quality_class_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate quality score with advertised renovation, repair class and quality class to check agreement."""
    columns = ["renovation", "repair_class_id", "quality_class_id", "quality"]
    return attributes.quality_grid(_flats(spark, data_dir, columns))


def flat_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute value counts of the categorical attributes, among all flats and among objects."""
    return attributes.attribute_frequencies(
        _flats(spark, data_dir, CODED_ATTRIBUTES), CODED_ATTRIBUTES
    )


def area_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report living and kitchen area as shares of total area, which motivate their ratio-based imputation."""
    return attributes.area_share_counts(
        _flats(spark, data_dir, ["area_total", "living_area", "kitchen_area"])
    )


def flat_cross_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate loggias by balconies and wall material by apartment share, to justify constant and group fills."""
    columns = [
        "loggias",
        "balconies",
        "wall_material_fillna_sim_low",
        "is_apartment_mean",
    ]
    return attributes.crosstab_counts(
        _flats(spark, data_dir, columns), CROSSTAB_ATTRIBUTES
    )
