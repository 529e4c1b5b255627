"""Incremental updates that merge new deliveries into stored tables without rescanning the history.

Tables are sorted by listing id. A merge reads only the key ranges that contain the incoming ids, and writes only the
changed rows, in a single commit.
"""

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentmark.functions.pricing import pct_error
from rentmark.operators.baseline import ESTIMATE_KEY
from rentmark.operators.flats import canonical_flats, get_precedence_columns
from rentmark.operators.skew import Lookup
from rentmark.sources.scratch import checkpoint
from rentmark.sources.store import StoredTable


def _merge_tag() -> str:
    return f"merge-{uuid.uuid4().hex}"


def _with_merge_status(upserts: DataFrame) -> DataFrame:
    """Set ``merge_status`` relative to the initial load: rows added since then stay 'inserted' in later merges."""
    status = F.expr("if(old_status IN ('unchanged', 'updated'), 'updated', 'inserted')")
    return upserts.withColumn("merge_status", status).drop("old_status")


def start_flats(pairs: DataFrame, out: str) -> DataFrame:
    """Initialize the ``flats`` table with the deduplicated historical flats, unless it already exists."""
    table = StoredTable(pairs.sparkSession, f"{out}/flats")
    if not table.exists():
        table.replace(
            canonical_flats(pairs).withColumn("merge_status", F.lit("unchanged")),
            ["offer_id"],
        )
    return table.read()


def merge_flats(deliveries: DataFrame, out: str) -> DataFrame:
    """Upsert deliveries into the ``flats`` table and return the table.

    A row is only replaced by a record with higher precedence, so the merge is idempotent and order-independent.
    """
    table = StoredTable(deliveries.sparkSession, f"{out}/flats")
    incoming = Lookup(canonical_flats(deliveries), "offer_id")
    rank = f"struct({', '.join(get_precedence_columns())})"
    existing = table.read_matching(incoming).selectExpr(
        "offer_id", f"{rank} AS old_rank", "merge_status AS old_status"
    )
    upserts = incoming.table.join(existing, "offer_id", "left").filter(
        f"old_rank IS NULL OR {rank} > old_rank"
    )
    table.add(_with_merge_status(upserts.drop("old_rank")), _merge_tag(), ["offer_id"])
    return table.read()


def _price_sums(pairs: DataFrame, *keys: str) -> DataFrame:
    return pairs.groupBy(*keys).agg(
        F.count("b_price").alias("n_analogs"), F.sum("b_price").alias("price_sum")
    )


def _with_estimate(sums: DataFrame) -> DataFrame:
    return sums.withColumn(
        "target_price", F.try_divide("price_sum", "n_analogs")
    ).withColumn("pct_error", pct_error())


def start_estimates(pairs: DataFrame, out: str) -> DataFrame:
    """Initialize ``estimates`` with historical all-analog estimates and price sums, unless the table already exists."""
    table = StoredTable(pairs.sparkSession, f"{out}/estimates")
    if not table.exists():
        estimates = _with_estimate(
            _price_sums(pairs.filter("a_price IS NOT NULL"), *ESTIMATE_KEY)
        )
        table.replace(
            estimates.withColumn("merge_status", F.lit("unchanged")), ESTIMATE_KEY
        )
    return table.read()


def merge_estimates(deliveries: DataFrame, out: str) -> DataFrame:
    """Merge complete deliveries into the ``estimates`` table, each exactly once, and return the table.

    Deliveries are first recorded in the ``ledger`` under the merge tag. They count as applied only once the estimates
    table has a commit with that tag, so if the job fails between the two writes, the next run applies them.
    """
    table, ledger = (
        StoredTable(deliveries.sparkSession, f"{out}/{name}")
        for name in ("estimates", "ledger")
    )
    sums = _price_sums(deliveries, "delivered_at", *ESTIMATE_KEY)
    if ledger.exists():
        uncommitted_tags = ledger.tags() - table.tags()
        applied = Lookup(
            ledger.read().filter(~F.col("tag").isin(*uncommitted_tags)),
            "delivered_at",
            stored=True,
        )
        sums = (
            applied.attach(sums, key_source=deliveries)
            .filter("tag IS NULL")
            .drop("tag")
        )
    pending_sums = checkpoint(sums)
    if pending_sums.isEmpty():
        return table.read()

    increments = pending_sums.filter("a_price IS NOT NULL").drop("delivered_at")
    affected_keys = Lookup(increments.select(*ESTIMATE_KEY).distinct(), *ESTIMATE_KEY)
    existing = table.read_matching(affected_keys).selectExpr(
        *increments.columns, "merge_status AS old_status"
    )
    merged = (
        existing.unionByName(increments, allowMissingColumns=True)
        .groupBy(*ESTIMATE_KEY)
        .agg(
            F.sum("n_analogs").alias("n_analogs"),
            F.sum("price_sum").alias("price_sum"),
            F.max("old_status").alias("old_status"),
        )
    )
    tag = _merge_tag()
    ledger.add(
        pending_sums.select("delivered_at", F.lit(tag).alias("tag")).distinct(), tag
    )
    table.add(_with_merge_status(_with_estimate(merged)), tag, ESTIMATE_KEY)
    return table.read()
