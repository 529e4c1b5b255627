"""Attribute profiling of unique flats: derived measures, frequencies, crosstabs and plausibility checks."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentmark.functions.keywords import KEYWORDS, LIST_ATTRIBUTES, keyword_flags
from rentmark.functions.pricing import round_half_even
from rentmark.functions.reshape import stack_rows
from rentmark.operators.distributions import (
    unpivot_measures,
    compute_value_ranges,
    with_bins,
)
from rentmark.operators.quantiles import unpivot_attributes, value_counts, weighted_mean
from rentmark.schema import ATTRIBUTE_TYPES, NUMERIC_ATTRIBUTES
from rentmark.sources.scratch import checkpoint

AREA_SHARES = {
    "living_by_total_area": "living_area",
    "kitchen_by_total_area": "kitchen_area",
}
_MEASURES = (
    *NUMERIC_ATTRIBUTES,
    "haggle",
    *KEYWORDS,
    *AREA_SHARES,
    "is_apartment_mean_round",
)
DISTRIBUTION_MEASURES = tuple(
    name for name in _MEASURES if name not in ("house_lat", "house_lon")
)
CORRELATION_MEASURES = tuple(
    name for name in _MEASURES if name not in ("haggle", "communal_payments")
)

# A larger commission cannot be a percentage; it is a monetary amount entered in the wrong field.
MAX_COMMISSION_PERCENT = 100
LARGE_DEPOSIT = 300_000
# Check name -> (attribute to check, SQL comparison that is true for failing values).
PLAUSIBILITY_CHECKS = {
    "negative_price": ("price", "< 0"),
    "too_many_rooms": ("rooms", "> 10"),
    "high_ceiling": ("ceiling_height_fillna_own", "> 9"),
    "commission_over_100": ("commission", f"> {MAX_COMMISSION_PERCENT}"),
    "large_deposit": ("deposit", f">= {LARGE_DEPOSIT}"),
}


def _derived_measure_columns() -> dict[str, Column]:
    shares = {
        name: round_half_even(F.try_divide(area_col, "area_total"), 2)
        for name, area_col in AREA_SHARES.items()
    }
    return (
        keyword_flags()
        | shares
        | {"is_apartment_mean_round": round_half_even(F.col("is_apartment_mean"), 1)}
    )


def select_flat_measures(flats: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select the given measures: attributes, keyword flags, rounded area shares or ``is_apartment_mean_round``."""
    derived_cols = _derived_measure_columns()
    return flats.select(
        *[
            derived_cols[name].alias(name) if name in derived_cols else name
            for name in columns
        ]
    )


def attribute_frequencies(flats: DataFrame, attributes: Sequence[str]) -> DataFrame:
    """Count flats, and the objects among them, per attribute value. Null counts as a value."""
    unpivoted_df = unpivot_attributes(
        flats, {name: ATTRIBUTE_TYPES[name] for name in attributes}, "origin"
    )
    return unpivoted_df.groupBy(
        "attribute_name", F.expr("value AS value_number"), F.expr("text AS value_text")
    ).agg(
        F.count("*").alias("n_flats"),
        F.expr("count_if(origin = 'object') AS n_objects"),
    )


def area_share_counts(flats: DataFrame) -> DataFrame:
    """Count flats per rounded living and kitchen area share, and attach the mean of each measure."""
    shares_df = unpivot_measures(select_flat_measures(flats, list(AREA_SHARES)))
    counts_df = value_counts(shares_df, "measure", "value")
    means_df = counts_df.groupBy("measure").agg(weighted_mean().alias("mean_share"))
    joined_df = counts_df.join(F.broadcast(means_df), "measure")
    return joined_df.selectExpr(
        "measure", "value AS area_share", "n AS n_flats", "mean_share"
    )


def crosstab_counts(
    flats: DataFrame, measure_pairs: Mapping[str, tuple[str, str]]
) -> DataFrame:
    """Count flats per combination of values for each named pair of measures."""
    measures_df = select_flat_measures(
        flats,
        list(dict.fromkeys(name for pair in measure_pairs.values() for name in pair)),
    )
    code_cols = {
        name: {"first_code": F.col(first), "second_code": F.col(second)}
        for name, (first, second) in measure_pairs.items()
    }
    stacked_df = measures_df.select(stack_rows("crossing", code_cols))
    return value_counts(stacked_df, *stacked_df.columns, name="n_flats")


def quality_grid(flats: DataFrame) -> DataFrame:
    """Cross-tabulate flats by quality score bin against the advertised renovation and each assessed class."""
    attribute_types = {
        name: ATTRIBUTE_TYPES[name]
        for name in ("renovation", "repair_class_id", "quality_class_id")
    }
    scores_df = checkpoint(
        flats.selectExpr("'quality' AS measure", "quality AS value", *attribute_types)
    )
    binned_df = with_bins(
        scores_df, "measure", compute_value_ranges(scores_df, "measure")
    )
    unpivoted_df = unpivot_attributes(
        binned_df, attribute_types, "bin_no", "bin_low"
    ).filter("value IS NOT NULL OR text IS NOT NULL")
    unpivoted_df = unpivoted_df.selectExpr(
        "attribute_name AS compared_with",
        "text AS renovation",
        "value AS class_id",
        "bin_no AS quality_bin",
        "bin_low",
    )
    return value_counts(unpivoted_df, *unpivoted_df.columns, name="n_flats")


def class_agreement(pairs: DataFrame) -> DataFrame:
    """Count pair rows and distinct objects, grouped by the object's two assessed classes and rounded quality score."""
    rounded_quality = round_half_even(F.col("a_quality")).alias("a_quality_round")
    return pairs.groupBy(
        "a_repair_class_id", "a_quality_class_id", rounded_quality
    ).agg(
        F.count("*").alias("n_rows"), F.count_distinct("a_offer_id").alias("n_objects")
    )


def list_vocabulary(flats: DataFrame) -> DataFrame:
    """Split the amenity and infrastructure lists on single quotes and count the flats containing each token."""
    texts_df = flats.unpivot([], list(LIST_ATTRIBUTES), "text_column", "text")
    tokens_df = texts_df.select(
        "text_column", F.explode(F.array_distinct(F.split("text", "'"))).alias("piece")
    )
    return value_counts(tokens_df, "text_column", "piece", name="n_flats")


def flag_totals(flats: DataFrame) -> DataFrame:
    """Return the count and percentage of flats with each keyword flag set."""
    flags_df = select_flat_measures(flats, list(KEYWORDS)).unpivot(
        [], list(KEYWORDS), "flag", "is_set"
    )
    return flags_df.groupBy("flag").agg(
        F.sum("is_set").alias("n_flats"), (100 * F.avg("is_set")).alias("flat_pct")
    )


def fee_values(flats: DataFrame) -> DataFrame:
    """Unpivot commissions and deposits to ``measure, value`` rows, split so that each measure has one unit and scale."""
    return unpivot_measures(
        flats.selectExpr(
            f"if(commission <= {MAX_COMMISSION_PERCENT}, commission, NULL) AS commission_percent",
            f"if(commission > {MAX_COMMISSION_PERCENT}, commission, NULL) AS commission_sum",
            f"if(deposit < {LARGE_DEPOSIT}, deposit, NULL) AS ordinary_deposit",
            f"if(deposit >= {LARGE_DEPOSIT}, deposit, NULL) AS large_deposit",
        )
    )


def find_failed_checks(
    flats: DataFrame, checks: Mapping[str, tuple[str, str]] = PLAUSIBILITY_CHECKS
) -> DataFrame:
    """Return one row per flat and failed check. Null values never fail a check."""
    check_cols = {
        name: {
            "found_value": F.expr(
                f"if({attribute} {comparison}, double({attribute}), NULL)"
            )
        }
        for name, (attribute, comparison) in checks.items()
    }
    return flats.select(
        "offer_id", stack_rows("check_name", check_cols), "price"
    ).filter("found_value IS NOT NULL")
