"""Extract deduplicated flats and their version history from pairs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentmark.operators.ranking import max_row_per_key
from rentmark.operators.skew import Lookup
from rentmark.schema import ANALOG, ATTRIBUTES, OBJECT
from rentmark.sources.scratch import checkpoint


def project_side(
    pairs: DataFrame,
    prefix: str,
    *extra_exprs: str,
    attributes: Sequence[str] = ATTRIBUTES,
) -> DataFrame:
    """Select one side's attributes without their prefix, followed by the SQL expressions in ``extra_exprs``."""
    return pairs.selectExpr(
        *[f"{prefix}{name} AS {name}" for name in attributes], *extra_exprs
    )


def get_precedence_columns(attributes: Sequence[str] = ATTRIBUTES) -> list[str]:
    """Return the sort columns for deduplicating a listing's records. The record that sorts highest is canonical.

    Objects rank above analogs ('object' sorts after 'analog'). Ties go to the latest time, then the highest attributes.
    """
    return ["origin", "seen_at", *attributes[1:]]


def flat_states(
    pairs: DataFrame, columns: Sequence[str] = ATTRIBUTES, objects_only: bool = False
) -> DataFrame:
    """Return each distinct state of a listing per ``origin``, with its latest ``seen_at`` timestamp.

    Records are deduplicated by hash aggregation before any sort. Attributes after the last one in ``columns``
    cannot affect the canonical values and are pruned.
    """
    compare_columns = ATTRIBUTES[: max(ATTRIBUTES.index(name) for name in columns) + 1]
    records = project_side(
        pairs,
        OBJECT,
        "'object' AS origin",
        "a_actual_dt AS seen_at",
        attributes=compare_columns,
    )
    if not objects_only:
        analogs = project_side(
            pairs,
            ANALOG,
            "'analog' AS origin",
            "b_valid_from AS seen_at",
            attributes=compare_columns,
        )
        records = records.union(analogs)
    return records.groupBy(*compare_columns, "origin").agg(
        F.max("seen_at").alias("seen_at")
    )


def canonical_flats(
    pairs: DataFrame,
    columns: Sequence[str] = ATTRIBUTES,
    objects_only: bool = False,
    states: DataFrame | None = None,
) -> DataFrame:
    """Return the highest-precedence record per listing, with the requested ``columns``, ``origin`` and ``seen_at``.

    Pass the pairs' :func:`flat_states` as ``states`` if they are already materialised.
    """
    states = flat_states(pairs, columns, objects_only) if states is None else states
    compare_columns = states.drop("origin", "seen_at").columns
    flats = max_row_per_key(states, "offer_id", get_precedence_columns(compare_columns))
    return flats.drop(*[name for name in compare_columns[1:] if name not in columns])


def latest_analog_versions(pairs: DataFrame) -> DataFrame:
    """Return the latest version of each analog, with its validity period and version count."""
    analogs = project_side(
        pairs, ANALOG, "b_valid_from AS valid_from", "b_valid_to AS valid_to"
    )
    latest = max_row_per_key(
        analogs, "offer_id", ["valid_from", *ATTRIBUTES[1:], "valid_to"]
    )
    return latest.join(
        analogs.groupBy("offer_id").agg(
            F.count_distinct("valid_from").alias("n_versions")
        ),
        "offer_id",
    )


def all_flat_versions(pairs: DataFrame) -> DataFrame:
    """Return all distinct listing versions across the object and analog sides."""
    return project_side(pairs, OBJECT).union(project_side(pairs, ANALOG)).distinct()


def analog_only_flats(pairs: DataFrame) -> DataFrame:
    """Return analogs that never appear as an object, with their pair row count and latest ``b_valid_from``."""
    analogs = pairs.groupBy(F.col("b_offer_id").alias("offer_id")).agg(
        F.count("*").alias("n_rows"), F.max("b_valid_from").alias("last_valid_from")
    )
    return analogs.join(
        pairs.selectExpr("a_offer_id AS offer_id").distinct(), "offer_id", "left_anti"
    )


def listing_prices(pairs: DataFrame) -> DataFrame:
    """Return distinct ``offer_id, price`` rows with non-null prices, plus ``as_object`` and ``as_analog`` flags."""
    records = pairs.selectExpr(
        "stack(2, a_offer_id, a_price, true, b_offer_id, b_price, false) AS (offer_id, price, is_object)"
    )
    return (
        records.filter("price IS NOT NULL")
        .groupBy("offer_id", "price")
        .agg(
            F.expr("bool_or(is_object) AS as_object"),
            F.expr("bool_or(NOT is_object) AS as_analog"),
        )
    )


def find_conflicting_prices(pairs: DataFrame) -> DataFrame:
    """Return listings with more than one distinct price, with the price count for each side."""
    prices = listing_prices(pairs).groupBy("offer_id")
    return prices.agg(
        F.count("*").alias("n_prices"),
        F.count_if("as_object").alias("n_object_prices"),
        F.count_if("as_analog").alias("n_analog_prices"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
    ).filter("n_prices > 1")


def analog_price_history(pairs: DataFrame) -> DataFrame:
    """Return the price history of each repriced analog. ``has_conflict`` flags periods with multiple prices."""
    versions = checkpoint(
        pairs.filter("b_price IS NOT NULL")
        .groupBy("b_offer_id", "b_valid_from", "b_price")
        .agg(F.max("b_valid_to").alias("b_valid_to"), F.count("*").alias("n_rows"))
    )

    def build_multi_price_lookup(flag_column: str, *keys: str) -> Lookup:
        flags = versions.groupBy(*keys).agg(
            F.expr("min(b_price) < max(b_price)").alias(flag_column)
        )
        return Lookup(flags.filter(flag_column), *keys)

    repriced = (
        build_multi_price_lookup("is_repriced", "b_offer_id")
        .attach(versions)
        .filter("is_repriced")
    )
    flagged = build_multi_price_lookup(
        "has_conflict", "b_offer_id", "b_valid_from"
    ).attach(repriced, key_source=versions)
    return flagged.selectExpr(
        *versions.columns, "coalesce(has_conflict, false) AS has_conflict"
    )
