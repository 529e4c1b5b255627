"""Post-processing for report tables, whose size is determined by the caller's grid rather than the data."""

from collections.abc import Mapping, Sequence
from itertools import product

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rentmark.sources.tables import create_small_df

# Round MAPE before comparing, so that floating-point summation order does not affect the ranking.
MAPE_DECIMALS = 6


def fill_missing_grid_rows(
    report: DataFrame, grid: Mapping[str, Sequence], zeros: Sequence[str] = ()
) -> DataFrame:
    """Add missing grid points to a report with at most one row per point. Columns in ``zeros`` default to 0."""
    dtypes = dict(report.dtypes)
    grid_df = create_small_df(
        report.sparkSession,
        product(*grid.values()),
        ", ".join(f"{key} {dtypes[key]}" for key in grid),
    )
    full_report = grid_df.join(F.broadcast(report), list(grid), "left")
    return full_report.fillna(0, list(zeros)) if zeros else full_report


def mark_best(scores: DataFrame, group_column: str, param_column: str) -> DataFrame:
    """Flag each group's lowest non-null ``mape`` as ``is_best``, breaking ties by the smallest ``param_column``."""
    window = Window.partitionBy(group_column).orderBy(
        F.round("mape", MAPE_DECIMALS).asc_nulls_last(), param_column
    )
    return scores.withColumn(
        "is_best", (F.row_number().over(window) == 1) & F.isnotnull("mape")
    )
