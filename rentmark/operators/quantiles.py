"""Exact quantiles and Tukey fences for groups of any size.

Spark's built-in ``percentile`` collects a group's values in one task. This module first aggregates them into *value
counts*, rows of ``value`` and ``n``, and derives quantiles from the cumulative counts.
"""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentmark.operators.ranking import with_running_counts
from rentmark.session import shuffle_partitions
from rentmark.sources.scratch import checkpoint

QUARTILES = {"q1": 0.25, "median_value": 0.5, "q3": 0.75}
IQR_MULTIPLIER = 1.5
# This accuracy bounds the sketch's relative rank error at 0.04 percent.
SKETCH_ACCURACY = 2_500
MAX_SKETCHES = 2_048


def value_counts(df: DataFrame, *columns: Column | str, name: str = "n") -> DataFrame:
    """Count the rows for each combination of ``columns``, including nulls."""
    return df.groupBy(*columns).agg(F.count("*").alias(name))


def unpivot_attributes(
    flats: DataFrame, types: Mapping[str, str], *id_columns: str
) -> DataFrame:
    """Unpivot to one row per flat and ``attribute_name``. Numbers and booleans go in ``value``, strings in ``text``."""
    numeric_columns = [name for name, dtype in types.items() if dtype != "string"]
    string_columns = [name for name, dtype in types.items() if dtype == "string"]
    typed = flats.selectExpr(
        *id_columns,
        *[
            f"{'string' if name in string_columns else 'double'}({name}) AS {name}"
            for name in types
        ],
    )
    parts = []
    if numeric_columns:
        parts.append(
            typed.unpivot(
                id_columns, numeric_columns, "attribute_name", "value"
            ).selectExpr("*", "string(NULL) AS text")
        )
    if string_columns:
        parts.append(
            typed.unpivot(
                id_columns, string_columns, "attribute_name", "text"
            ).selectExpr("*", "double(NULL) AS value")
        )
    return reduce(DataFrame.unionByName, parts)


def rank_values(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each group's distinct non-null ``value`` rows, with ``n``, ``n_before`` and ``n_total``."""
    counts = value_counts(df.filter("value IS NOT NULL"), *keys, "value")
    return with_running_counts(checkpoint(counts), keys, ["value"])


def value_at(position: str | int) -> Column:
    """Aggregate ranked values to the value at a zero-based sorted position, given as an integer or SQL expression."""
    return F.expr(
        f"max(if(n_before <= {position} AND {position} < n_before + n, value, NULL))"
    )


def quantile(p: float) -> Column:
    """Aggregate ranked values to the exact quantile, linearly interpolated at position ``p * (n - 1)``."""
    position = f"({float(p)!r}D * (n_total - 1))"
    lower = value_at(f"floor{position}")
    upper = value_at(f"ceil{position}")
    return lower + (upper - lower) * F.expr(f"max({position} - floor{position})")


def weighted_mean() -> Column:
    """Aggregate value counts to the mean of ``value`` weighted by ``n``."""
    return F.expr("try_divide(sum(value * n), sum(n))")


def tukey_fences(q1: Column | float, q3: Column | float) -> dict:
    """Return Tukey's ``low_fence`` and ``high_fence`` for two quartiles, given as columns or as numbers."""
    margin = IQR_MULTIPLIER * (q3 - q1)
    return {"low_fence": q1 - margin, "high_fence": q3 + margin}


def is_outlier(column: str = "value") -> Column:
    """Check whether a value lies strictly outside the row's fences. The result is null for a null value."""
    return F.expr(f"{column} < low_fence OR {column} > high_fence")


def exact_fences(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the exact quartiles and Tukey fences of ``value`` per group."""
    quartiles = (
        rank_values(df, keys)
        .groupBy(*keys)
        .agg(quantile(0.25).alias("q1"), quantile(0.75).alias("q3"))
    )
    return quartiles.withColumns(tukey_fences(F.col("q1"), F.col("q3")))


def with_fences(df: DataFrame, column: str) -> DataFrame:
    """Add the exact fences of ``column`` to every row as literals. They are null if it has no non-null values."""
    fences = exact_fences(
        df.select(F.lit(column).alias("name"), F.col(column).alias("value")), ["name"]
    ).first()
    return df.withColumns(
        {
            fence: F.lit(fences[fence] if fences else None).cast("double")
            for fence in ("low_fence", "high_fence")
        }
    )


def approx_quantiles(
    df: DataFrame, keys: Sequence[str], probabilities: Mapping[str, float]
) -> DataFrame:
    """Compute approximate quantiles and the exact ``n_values`` per group.

    Values are first repartitioned round-robin into a bounded number of partitions, which limits the number of
    sketches to merge per group.
    """
    sketch = F.percentile_approx("value", list(probabilities.values()), SKETCH_ACCURACY)
    return (
        df.select(*keys, "value")
        .repartition(min(shuffle_partitions(df.sparkSession), MAX_SKETCHES))
        .groupBy(*keys)
        .agg(F.count("value").alias("n_values"), sketch.alias("sketch"))
        .select(
            *keys,
            "n_values",
            *[
                F.col("sketch")[index].alias(name)
                for index, name in enumerate(probabilities)
            ],
        )
    )
