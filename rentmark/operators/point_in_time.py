"""Point-in-time estimates that use only the analog prices known at each valuation time."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentmark.functions.pricing import pct_error
from rentmark.operators.ranking import with_running_counts
from rentmark.operators.skew import Lookup
from rentmark.sources.scratch import checkpoint, checkpoint_to_parquet

VALUATION_KEY = ["a_offer_id", "a_actual_dt"]


def get_as_of_prices(pairs: DataFrame) -> DataFrame:
    """Return each dated valuation's distinct analogs, excluding self-matches, with their ``known_price`` or null.

    ``known_price`` comes from the analog's latest version, across all pairs, starting at or before the valuation time.
    Ties resolve to the highest price. This is an as-of join: versions and matches are unioned into one timeline per
    analog, and a running count of versions gives each match its effective version number. For hot analogs, the
    timeline is range-partitioned and the join is salted.
    """
    versions = (
        pairs.filter("b_valid_from IS NOT NULL AND b_price IS NOT NULL")
        .groupBy("b_offer_id", F.col("b_valid_from").alias("moment"))
        .agg(
            F.max("b_price").alias("known_price"),
            F.expr("false AS is_match"),
            F.expr("1L AS n"),
        )
    )
    matches = pairs.filter("a_actual_dt IS NOT NULL AND a_offer_id != b_offer_id")
    matches = matches.selectExpr(
        "b_offer_id",
        "a_actual_dt AS moment",
        "a_offer_id",
        "true AS is_match",
        "0L AS n",
    )
    events = checkpoint(
        versions.unionByName(matches.distinct(), allowMissingColumns=True)
    )
    running_counts = with_running_counts(
        events, ["b_offer_id"], ["moment", "is_match", "a_offer_id"]
    )
    timeline = checkpoint_to_parquet(
        running_counts.selectExpr(
            *events.drop("n").columns, "n_before + n AS version_no"
        ),
        "is_match",
    )

    version_key = ["b_offer_id", "version_no"]
    price_lookup = Lookup(
        timeline.filter("NOT is_match").select(*version_key, "known_price"),
        *version_key,
        stored=True
    )
    return price_lookup.attach(
        timeline.filter("is_match").selectExpr(
            "a_offer_id", "moment AS a_actual_dt", *version_key
        )
    )


def compute_as_of_estimates(pairs: DataFrame) -> DataFrame:
    """Average :func:`get_as_of_prices` per dated valuation, alongside ``paired_price``, the mean over its pair rows."""
    paired_estimates = (
        pairs.filter("a_actual_dt IS NOT NULL")
        .groupBy(*VALUATION_KEY)
        .agg(F.max("a_price").alias("a_price"), F.avg("b_price").alias("paired_price"))
    )
    agg_exprs = [
        "count(*) AS n_matched",
        "count(known_price) AS n_analogs",
        "avg(known_price) AS target_price",
    ]
    as_of_estimates = (
        get_as_of_prices(pairs).groupBy(*VALUATION_KEY).agg(*map(F.expr, agg_exprs))
    )
    estimates = paired_estimates.join(as_of_estimates, VALUATION_KEY, "left").fillna(
        0, ["n_matched", "n_analogs"]
    )
    return estimates.withColumn("pct_error", pct_error())
