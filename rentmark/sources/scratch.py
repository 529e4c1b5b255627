"""Checkpoint intermediate results to shared storage so that they survive executor loss."""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from rentmark.session import allow_unsorted_writes, release_freed_memory

# Spark never splits a Parquet row group across tasks, and a default-sized row group holds millions of pairs.
ROWS_PER_ROW_GROUP = 50_000


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named in ``spark.checkpoint.dir``. Only a local session may go without one."""
    sc = spark.sparkContext
    active_dir = sc.getCheckpointDir()
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None) or active_dir
    if checkpoint_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="rentmark-")
    if active_dir is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def new_run_dir(spark: SparkSession) -> str:
    """Return a unique path under the checkpoint directory, for jobs without an output directory."""
    return f"{get_checkpoint_dir(spark).rstrip('/')}/rentmark-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the checkpoint directory and truncate its lineage."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def checkpoint_to_parquet(df: DataFrame, *partition_by: str) -> DataFrame:
    """Like :func:`checkpoint`, but write Parquet so that readers of wide tables can prune columns and partitions.

    A single task may write a whole partition, such as the latest period of a time-ordered table. Partitioned output
    therefore uses small row groups so that it can be read in parallel.
    """
    path = new_run_dir(df.sparkSession)
    writer = df.write
    if partition_by:
        allow_unsorted_writes(df.sparkSession)
        writer = writer.partitionBy(*partition_by).option(
            "parquet.block.row.count.limit", ROWS_PER_ROW_GROUP
        )
    writer.parquet(path)
    release_freed_memory(df.sparkSession)
    return df.sparkSession.read.schema(df.schema).parquet(path)
