"""Array expression helpers that stay efficient on very long texts."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_BLOCK_SIZE = 512


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``, avoiding per-element re-evaluation in higher-order functions."""
    return F.transform(F.array(value), body)[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Return the initial value 0, followed by the running result of ``combine`` over the integer array ``values``.

    Appending to an array copies it, so the values are processed in blocks.
    """

    def append(acc: Column, value: Column) -> Column:
        return F.array_append(acc, combine(F.element_at(acc, -1), value))

    def scan_blocks(array: Column) -> Column:
        def append_block(acc: Column, start: Column) -> Column:
            block = F.aggregate(
                F.slice(array, start, _BLOCK_SIZE), F.slice(acc, -1, 1), append
            )
            return F.concat(acc, F.slice(block, 2, _BLOCK_SIZE))

        block_starts = F.sequence(F.lit(1), F.size(array) + 1, F.lit(_BLOCK_SIZE))
        return F.aggregate(
            block_starts, F.array(F.lit(0)).cast("array<int>"), append_block
        )

    return let(values, scan_blocks)
