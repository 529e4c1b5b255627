"""Unpivot columns into rows so that many columns can be processed in a single pass and shuffle."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def stack_rows(
    key_col: str, columns_by_key: Mapping[object, Mapping[str, Column]]
) -> Column:
    """Return a generator column that emits one row per entry: the key as ``key_col``, then its named values."""
    structs = [
        F.struct(
            F.lit(key).alias(key_col),
            *[column.alias(name) for name, column in columns.items()]
        )
        for key, columns in columns_by_key.items()
    ]
    return F.inline(F.array(*structs))
