"""Queries that impute missing values and build model input."""

from pyspark.sql import DataFrame, SparkSession

from rentmark.functions.pricing import difference_columns
from rentmark.operators import prepare
from rentmark.operators.fill import fit_policy_table
from rentmark.operators.fill_policy import BASELINE_POLICY
from rentmark.operators.flats import canonical_flats
from rentmark.operators.split import with_time_split
from rentmark.plans.prepare import (
    fit_fill_statistics,
    prepare_baseline,
    prepare_corrections,
)
from rentmark.plans.studies import study_fill_policies
from rentmark.schema import ATTRIBUTES, PREFIXES
from rentmark.sources.scratch import checkpoint, new_run_dir
from rentmark.sources.tables import read_pairs, read_table


def _prefixed_columns(attributes: list[str]) -> list[str]:
    return [prefix + name for prefix in PREFIXES for name in attributes]


def imputed_flats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated flats, imputed with statistics, constants, area ratios and means per wall material."""
    flats, statistics = prepare.fit_flats(
        read_pairs(spark, data_dir), BASELINE_POLICY, ATTRIBUTES
    )
    return statistics.fill(flats)


def fill_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the baseline fill policy and save its fill values, so that new data can be imputed consistently."""
    return fit_fill_statistics(read_pairs(spark, data_dir), new_run_dir(spark)).drop(
        "fill_text"
    )


def policy_fill_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and fit each policy in ``fill_policies``, reporting its fill values and the number of flats affected."""
    flats = checkpoint(canonical_flats(read_pairs(spark, data_dir)))
    return fit_policy_table(flats, read_table(spark, data_dir, "fill_policies"))


def compare_fill_policies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepare the pairs with each policy in ``fill_policies`` and compare the remaining nulls and baseline error."""
    policies = read_table(spark, data_dir, "fill_policies")
    return study_fill_policies(
        read_pairs(spark, data_dir), policies, new_run_dir(spark)
    )


def backfill_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether prepared pair values are original, backfilled from the listing, imputed or still missing."""
    return prepare.audit_backfill(read_pairs(spark, data_dir))


def train_only_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute pairs without data leakage: fit statistics on the train split only and never backfill from other rows."""
    pairs = with_time_split(read_pairs(spark, data_dir))
    _, statistics = prepare.fit_flats(pairs.filter("split = 'train'"), BASELINE_POLICY)
    imputed = statistics.fill(pairs, PREFIXES)
    return imputed.select(
        "a_offer_id", "b_offer_id", "split", *_prefixed_columns(BASELINE_POLICY.filled)
    )


def prepare_baseline_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the baseline input with imputed values, keyword flags and a time split, and return its main columns."""
    output_attributes = (
        "offer_id price repair_class_id quality_class_id quality area_total living_area built_year_fillna_sim_low "
        "wall_material_fillna_sim_low is_apartment_mean haggle kitchen_furniture park fitness"
    ).split()
    prepared = prepare_baseline(read_pairs(spark, data_dir), new_run_dir(spark))
    return prepared.select(
        "a_actual_dt",
        "b_valid_from",
        "b_valid_to",
        *_prefixed_columns(output_attributes),
        *difference_columns(),
        "split"
    )


def prepare_corrections_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the model's training table, with 78 features and the price ratio as label, and return its main columns."""
    output_attributes = (
        "offer_id price house_guid rooms quality balconies area_total kitchen_area built_year_fillna_sim_low "
        "ceiling_height_fillna_own is_apartment_mean region deposit haggle washing_machine school fitness"
    ).split()
    prepared = prepare_corrections(read_pairs(spark, data_dir), new_run_dir(spark))
    return prepared.select(*_prefixed_columns(output_attributes), "label", "split")
