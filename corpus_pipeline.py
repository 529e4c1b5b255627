"""Pipeline that transforms raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output and the data directory. Models are trained on the labelled
documents in that directory, so they are unaffected by upstream filtering. Every stage except the last preserves its
input columns. See each operator for how it handles null, empty and duplicate rows.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentmark.llm.near_duplicates import drop_near_duplicates
from rentmark.llm.packing import pack_documents
from rentmark.llm.personal_data import redact_personal_data
from rentmark.llm.presets import (
    fit_language_mixture,
    train_toxicity_model,
    default_sequence_config,
)
from rentmark.llm.tables import read_corpus
from rentmark.llm.toxicity import drop_toxic
from rentmark.sources.scratch import checkpoint_to_parquet


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out toxic documents. Null or empty texts, null ids and duplicate rows get no special handling."""
    return drop_toxic(
        docs,
        train_toxicity_model(
            read_corpus(spark, sf_dir), read_corpus(spark, sf_dir, "labels")
        ),
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster. Blank texts are kept; null ids are dropped."""
    return drop_near_duplicates(docs)


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact PII with placeholder tags in every row and recompute ``n_chars`` (null if the text is null)."""
    return redact_personal_data(docs).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample to the target language and source mix. Rows sharing an id are sampled together; null ids are dropped."""
    return fit_language_mixture(
        docs, read_corpus(spark, sf_dir), read_corpus(spark, sf_dir, "labels")
    ).sample(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows into training sequences, one output row per chunk. A null or empty text yields one EOS token."""
    return pack_documents(docs, default_sequence_config())


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("personal_data", hide_personal_data),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, checkpointing each stage's output to Parquet."""
    df = read_corpus(spark, sf_dir)
    for _, stage in STAGES:
        df = checkpoint_to_parquet(stage(spark, df, sf_dir))
    return df
