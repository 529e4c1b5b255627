"""Ingestion jobs for CSV extracts."""

import uuid

from pyspark.sql import DataFrame, SparkSession

from rentmark.functions.pricing import COMPARED_ATTRIBUTES
from rentmark.operators.baseline import MEAN_BY_QUALITY_CLASS, Baseline, mape
from rentmark.operators.fill_policy import BASELINE_POLICY, FillPolicy
from rentmark.operators.prepare import baseline_pairs
from rentmark.operators.reports import fill_missing_grid_rows
from rentmark.operators.split import SPLITS
from rentmark.sources import store
from rentmark.sources.extracts import (
    ACCEPTED,
    REJECTED,
    read_lines,
    parse_and_split_records,
)


def load_lines(lines: DataFrame, out: str) -> DataFrame:
    """Parse numbered extract lines into ``pairs`` and ``quarantine``, and return ``pairs``. Reruns overwrite both."""
    staging_dir = f"{out}/_parsed/{uuid.uuid4().hex}"
    accepted, rejected = parse_and_split_records(lines, staging_dir)
    pairs, quarantine = (
        store.StoredTable(lines.sparkSession, f"{out}/{name}")
        for name in ("pairs", "quarantine")
    )
    quarantine.adopt(f"{staging_dir}/{REJECTED}", rejected.schema)
    pairs.adopt(f"{staging_dir}/{ACCEPTED}", accepted.drop("extract_name").schema)
    return pairs.read()


def load_folder(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """Load all CSV files under ``folder`` into ``pairs``, and their rejected records into ``quarantine``."""
    return load_lines(read_lines(spark, folder), out)


def estimate_from_extracts(
    lines: DataFrame,
    out: str,
    baseline: Baseline = MEAN_BY_QUALITY_CLASS,
    policy: FillPolicy = BASELINE_POLICY,
) -> DataFrame:
    """Load and prepare extracts, write price ``estimates`` and per-split ``mape``, and return the estimates."""
    prepared = baseline_pairs(load_lines(lines, out), policy.only(COMPARED_ATTRIBUTES))
    estimates = store.save(baseline.estimate(prepared, "split"), f"{out}/estimates")
    store.save(
        fill_missing_grid_rows(
            mape(estimates, "split"), {"split": SPLITS}, zeros=["n_scored"]
        ),
        f"{out}/mape",
    )
    return estimates
