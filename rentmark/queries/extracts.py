"""Queries on the raw CSV extracts."""

from pyspark.sql import DataFrame, SparkSession

from rentmark.operators.baseline import TIE_BREAK_COLUMNS, Baseline
from rentmark.operators.split import with_time_split
from rentmark.operators.sweeps import ANALOG_COUNTS, score_baselines
from rentmark.plans import ingest
from rentmark.sources.extracts import audit_files, parse_and_split_records, write_files
from rentmark.sources.scratch import new_run_dir
from rentmark.sources.tables import read_table

_OUTPUT_ATTRIBUTES = (
    "offer_id price n_photos house_guid house_lat rooms renovation quality_class_id area_total region amenities "
    "infrastructure deposit haggle communal_payments"
).split()


def load_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the extracts as CSV files and load them into one typed pair table, quarantining invalid records."""
    run_dir = new_run_dir(spark)
    write_files(read_table(spark, data_dir, "extract_lines"), f"{run_dir}/extracts")
    return ingest.load_folder(spark, f"{run_dir}/extracts", run_dir).select(
        "file_id",
        "line_no",
        *[f"a_{name}" for name in (*_OUTPUT_ATTRIBUTES, "actual_dt")],
        *[f"b_{name}" for name in (*_OUTPUT_ATTRIBUTES, "valid_from", "valid_to")],
        "price_coeff",
    )


def extract_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each CSV file before loading: accepted record count, rejection reasons, and missing or extra columns."""
    return audit_files(read_table(spark, data_dir, "extract_lines"))


def extracts_to_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the raw extracts and write estimates based on the three analogs closest in quality class and area."""
    return ingest.estimate_from_extracts(
        read_table(spark, data_dir, "extract_lines"), new_run_dir(spark)
    )


def sweep_file_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the train error using the first 1 to 20 analogs, to test whether the source lists the best ones first."""
    accepted, _ = parse_and_split_records(read_table(spark, data_dir, "extract_lines"))
    file_order = ("file_id", "line_no")
    pairs = with_time_split(
        accepted.select("a_offer_id", "a_actual_dt", *file_order, *TIE_BREAK_COLUMNS)
    )
    grid = {(k,): Baseline(analogs_num=k, sort_by=file_order) for k in ANALOG_COUNTS}
    return score_baselines(pairs, grid, "analogs_num int", ["train"]).drop("split")
