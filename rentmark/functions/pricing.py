"""Column expressions for price arithmetic and object-to-analog comparisons."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Attributes whose object-to-analog difference measures the similarity of two listings.
SIMILARITY_ATTRIBUTES = ("area_total", "repair_class_id", "quality_class_id", "quality")
# The only listing attributes used by the baseline.
COMPARED_ATTRIBUTES = ("price", *SIMILARITY_ATTRIBUTES)


def abs_difference(attribute: str) -> Column:
    """Return the absolute object-to-analog difference, or null if either value is null."""
    return F.expr(f"abs(a_{attribute} - b_{attribute})")


def difference_columns() -> dict[str, Column]:
    """Return ``price_diff`` and an ``<attribute>_diff`` column for each similarity attribute."""
    return {f"{name}_diff": abs_difference(name) for name in COMPARED_ATTRIBUTES}


def price_ratio() -> Column:
    """Return the object-to-analog price ratio, or null if either price is null or the analog price is 0."""
    return F.try_divide("a_price", "b_price")


def pct_error(estimate_col: str = "target_price") -> Column:
    """Return the absolute percentage error against ``a_price``, or null if that price is 0 or the estimate is null."""
    return F.expr(f"100 * abs(try_divide(a_price - {estimate_col}, a_price))")


def percent(numerator: str, denominator: Column | str) -> Column:
    """Return ``numerator`` as a percentage of ``denominator``, or null if the denominator is 0."""
    return F.try_divide(100.0 * F.col(numerator), denominator)


def round_half_even(value: Column, decimals: int = 0) -> Column:
    """Round with NumPy semantics: scale in double precision, round half to even, then scale back."""
    scale = float(10**decimals)
    return F.rint(value * scale) / scale
