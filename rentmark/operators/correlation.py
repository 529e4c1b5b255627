"""Pearson correlations with pairwise deletion: a null excludes a row only from the affected column pairs."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentmark.operators.reports import fill_missing_grid_rows

# Correlations below this magnitude are floating-point noise and are reported as 0.
MIN_CORRELATION = 1e-9

_STAT_FIELDS = (
    "n",
    "mean_x",
    "mean_y",
    "xx",
    "yy",
    "xy",
    "min_x",
    "min_y",
    "max_x",
    "max_y",
)
_PAIR_KEY = ("measure_x", "measure_y")


def pairwise_correlation(measures: DataFrame) -> DataFrame:
    """Compute ``measure_x, measure_y, n, pearson_r`` for every pair of numeric columns in a single pass.

    Each pair is centred on the rows where both columns are non-null, so outliers in other rows cannot hurt precision.
    Moments are merged across batches and partitions following Chan, Golub and LeVeque (1979). The correlation is
    null if either column is constant over the pair's non-null rows.
    """
    columns, fields = measures.columns, _STAT_FIELDS

    def compute_partition_moments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # Entry [i, j] of each matrix describes column j over the rows where column i is also non-null.
        n_columns = len(columns)
        count, mean, sum_squares, sum_products = np.zeros((4, n_columns, n_columns))
        mins = np.full((n_columns, n_columns), np.inf)
        maxs = np.full((n_columns, n_columns), -np.inf)
        for batch in batches:
            values = np.column_stack(
                [column.to_numpy(zero_copy_only=False) for column in batch.columns]
            )
            is_present = ~np.isnan(values)
            indicators = is_present.astype(float)
            batch_count = indicators.T @ indicators
            batch_mean = (
                indicators.T
                @ np.where(is_present, values, 0.0)
                / np.maximum(batch_count, 1)
            )
            for index, row_mask in enumerate(is_present.T):
                valid_rows = values[row_mask]
                centred = np.where(
                    is_present[row_mask], valid_rows - batch_mean[index], 0.0
                )
                sum_squares[index] += np.einsum("ij,ij->j", centred, centred)
                sum_products[index] += np.einsum(
                    "ij,ij->j", centred, valid_rows[:, [index]] - batch_mean[:, index]
                )
                mins[index] = np.fmin(
                    mins[index], np.fmin.reduce(valid_rows, initial=np.inf)
                )
                maxs[index] = np.fmax(
                    maxs[index], np.fmax.reduce(valid_rows, initial=-np.inf)
                )
            delta = batch_mean - mean
            batch_weight = batch_count / np.maximum(count + batch_count, 1)
            sum_squares += count * batch_weight * delta**2
            sum_products += count * batch_weight * delta * delta.T
            mean += batch_weight * delta
            count += batch_count
        matrices = (
            count,
            mean.T,
            mean,
            sum_squares.T,
            sum_squares,
            sum_products,
            mins.T,
            mins,
            maxs.T,
            maxs,
        )
        labels = {
            "measure_x": np.repeat(columns, n_columns),
            "measure_y": np.tile(columns, n_columns),
        }
        yield pa.record_batch(
            labels | {field: matrix.ravel() for field, matrix in zip(fields, matrices)}
        )

    schema = ", ".join(
        [
            "measure_x string",
            "measure_y string",
            *[f"{field} double" for field in fields],
        ]
    )
    window = f"OVER (PARTITION BY {', '.join(_PAIR_KEY)})"
    shift_exprs = [
        f"mean_{axis} - sum(n * mean_{axis}) {window} / sum(n) {window} AS shift_{axis}"
        for axis in "xy"
    ]
    moments = (
        measures.selectExpr(*[f"double({name}) AS {name}" for name in columns])
        .mapInArrow(compute_partition_moments, schema)
        .filter("n > 0")
        .selectExpr("*", *shift_exprs)
        .groupBy(*_PAIR_KEY)
        .agg(
            F.sum("n").alias("n"),
            *[
                F.expr(f"sum({a}{b} + n * shift_{a} * shift_{b}) AS {a}{b}")
                for a, b in ("xx", "yy", "xy")
            ],
            F.expr("min(min_x) < max(max_x) AND min(min_y) < max(max_y) AS both_vary"),
        )
    )
    correlations = moments.withColumn(
        "r", F.expr("if(both_vary, try_divide(xy, sqrt(xx) * sqrt(yy)), NULL)")
    )
    correlations = correlations.selectExpr(
        "measure_x",
        "measure_y",
        "bigint(n) AS n",
        f"CASE WHEN abs(r) < {MIN_CORRELATION} THEN 0D WHEN abs(r) > 1 THEN sign(r) ELSE r END AS pearson_r",
    )
    return fill_missing_grid_rows(
        correlations, {"measure_x": columns, "measure_y": columns}, zeros=["n"]
    )
