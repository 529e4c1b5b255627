"""Reducers that aggregate an object's analog prices into a single value."""

from abc import ABC, abstractmethod
from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentmark.operators.quantiles import quantile, rank_values


class OrderStatistic(ABC):
    """A rank-based reducer. It runs on value counts, so it scales to groups of any size."""

    @abstractmethod
    def aggregate(self) -> Column:
        """Return an aggregate over a group's value counts, with ``value``, ``n``, ``n_before`` and ``n_total``."""


@dataclass(frozen=True)
class Quantile(OrderStatistic):
    """The exact quantile ``p``, interpolated linearly."""

    p: float

    def aggregate(self) -> Column:
        return quantile(self.p)


@dataclass(frozen=True)
class TrimmedMean(OrderStatistic):
    """The mean after dropping ``percent`` of the values, rounded down, from each tail."""

    percent: int

    def aggregate(self) -> Column:
        n_trimmed = f"(n_total * {self.percent} div 100)"
        n_retained = f"greatest(least(n_before + n, n_total - {n_trimmed}) - greatest(n_before, {n_trimmed}), 0)"
        return F.expr(f"try_divide(sum(value * {n_retained}), sum({n_retained}))")


# The name of a Spark aggregate, a function from a column to an aggregate, or an order statistic.
Reducer = str | Callable[[Column], Column] | OrderStatistic


def bounded_aggregate(
    reducer: str | Callable[[Column], Column], column: Column
) -> Column:
    """Convert a reducer to a native Spark aggregate. The median buffers its whole group, so groups must be bounded."""
    if reducer == "median":
        return F.percentile(column, 0.5)
    return (
        F.call_function(reducer, column)
        if isinstance(reducer, str)
        else reducer(column)
    )


def reduce_groups(
    df: DataFrame,
    keys: Sequence[str],
    aggregations: Mapping[str, tuple[str, Reducer]],
    bounded: bool = False,
) -> DataFrame:
    """Return one row per group of non-null ``keys``, with an output column for each named ``(column, reducer)``.

    Unless groups are known to be ``bounded``, the median is computed as an order statistic.
    """
    native_aggregates = []
    order_statistics = defaultdict(list)
    for name, (column, reducer) in aggregations.items():
        if reducer == "median" and not bounded:
            reducer = Quantile(0.5)
        if isinstance(reducer, OrderStatistic):
            order_statistics[column].append(reducer.aggregate().alias(name))
        else:
            native_aggregates.append(
                bounded_aggregate(reducer, F.col(column)).alias(name)
            )

    aggregated = (
        df.groupBy(*keys).agg(*native_aggregates)
        if native_aggregates
        else df.select(*keys).distinct()
    )
    for column, aggregates in order_statistics.items():
        ranked = rank_values(df.select(*keys, F.col(column).alias("value")), keys)
        aggregated = aggregated.join(
            ranked.groupBy(*keys).agg(*aggregates), list(keys), "left"
        )
    return aggregated.select(*keys, *aggregations)
