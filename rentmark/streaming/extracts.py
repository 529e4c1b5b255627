"""Streaming ingestion of CSV extracts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rentmark.concurrency import run_concurrently
from rentmark.operators.skew import Lookup
from rentmark.sources.extracts import number_lines, parse_and_split_records
from rentmark.sources.store import StoredTable
from rentmark.sources.tables import create_small_df
from rentmark.streaming.runner import merge_into, start

_COUNT_COLUMNS = ("n_files", "n_loaded", "n_rejected", "n_coeffs")
_TOTALS_SCHEMA = (
    "extract_name string, n_files bigint, n_loaded bigint, n_rejected bigint, first_valued timestamp_ntz, "
    "last_valued timestamp_ntz, mean_price_coeff double"
)


def _aggregate_totals(contributions: DataFrame) -> DataFrame:
    return contributions.groupBy("extract_name").agg(
        *[F.expr(f"coalesce(sum({name}), 0) AS {name}") for name in _COUNT_COLUMNS],
        F.min("first_valued").alias("first_valued"),
        F.max("last_valued").alias("last_valued"),
        F.sum("coeff_sum").alias("coeff_sum"),
        F.try_divide(F.sum("coeff_sum"), F.sum("n_coeffs")).alias("mean_price_coeff"),
    )


def start_ingest(text: DataFrame, out: str, every: str | None = None) -> StreamingQuery:
    """Append accepted records to ``pairs`` and rejected ones to ``quarantine``, and update ``totals`` per extract.

    ``files`` tracks ingested files, so that a file delivered in several parts is counted only once.
    """

    def process_batch(batch_df: DataFrame, tag: str) -> None:
        spark = batch_df.sparkSession
        pairs, quarantine, files = (
            StoredTable(spark, f"{out}/{name}")
            for name in ("pairs", "quarantine", "files")
        )
        lines = number_lines(batch_df)
        accepted_df, rejected_df = parse_and_split_records(lines)
        batch_files = lines.filter("line_no = 1").select(
            "extract_name", "file_id", F.lit(tag).alias("tag")
        )
        run_concurrently(
            spark,
            lambda: pairs.add(accepted_df.drop("extract_name"), tag),
            lambda: quarantine.add(rejected_df, tag),
            lambda: files.add(batch_files, tag),
        )

        file_log = files.read_matching(Lookup(batch_files.select("file_id"), "file_id"))
        file_log = file_log.groupBy("extract_name", "file_id").agg(
            F.every(F.col("tag") == tag).alias("is_new")
        )
        accepted_metrics = accepted_df.selectExpr(
            "extract_name",
            "1 AS n_loaded",
            "a_actual_dt AS first_valued",
            "a_actual_dt AS last_valued",
            "price_coeff AS coeff_sum",
            "int(price_coeff IS NOT NULL) AS n_coeffs",
        )
        contributions = accepted_metrics.unionByName(
            rejected_df.selectExpr("extract_name", "1 AS n_rejected"),
            allowMissingColumns=True,
        ).unionByName(
            file_log.filter("is_new").selectExpr("extract_name", "1 AS n_files"),
            allowMissingColumns=True,
        )
        merge_into(
            f"{out}/totals",
            _aggregate_totals(contributions),
            tag,
            "extract_name",
            _aggregate_totals,
        )

    return start(text, f"{out}/pairs", process_batch, every)


def read_totals(spark: SparkSession, out: str) -> DataFrame:
    """Read the running totals per extract. The result is empty until the first file has been ingested."""
    totals = StoredTable(spark, f"{out}/totals")
    empty_df = create_small_df(spark, [], _TOTALS_SCHEMA)
    return totals.read().select(*empty_df.columns) if totals.exists() else empty_df
