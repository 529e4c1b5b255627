"""Synthetic test documents, with text generated from random syllables."""

import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentmark.sources.tables import create_small_df, table_path
from tests.support import data_dir

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
# Names that the operators use for output and intermediate columns.
CONFLICTING_COLUMNS = (
    "spans score kept found row bucket block rank piece length offset copy rate n_copies n_words n_tokens component_id "
    "digest text_hash host domain toxic word sketch count"
).split()
_SYLLABLES = [consonant + vowel for consonant in "bdfgklmnprstvz" for vowel in "aeiou"]


def random_text(
    rng: random.Random, n_words: int, syllables: Sequence[str] = _SYLLABLES
) -> str:
    """Generate ``n_words`` random words of one to three syllables each."""
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(n_words)
    )


def sample_texts() -> list[str]:
    """Read the document texts from the smallest sample corpus."""
    return pq.read_table(table_path(data_dir("sf0.001"), "documents"))[
        "text"
    ].to_pylist()


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a documents table from ``(doc_id, text[, source])`` rows, with extra columns to expose name collisions."""
    records = [
        (doc_id, text, None, (*source, None)[0], text and len(text) or None)
        for doc_id, text, *source in rows
    ]
    return (
        create_small_df(spark, records, DOCUMENT_SCHEMA)
        .coalesce(2)
        .withColumns(dict.fromkeys(CONFLICTING_COLUMNS, F.lit("mine")))
    )


def write_corpus(folder: Path, texts: Sequence[str | None]) -> str:
    """Write ``texts`` as a documents table with IDs starting at 0, and return the data directory."""
    columns = {
        "doc_id": range(len(texts)),
        "text": pa.array(texts, pa.string()),
        "source": ["web"] * len(texts),
    }
    pq.write_table(pa.table(columns), table_path(str(folder), "documents"))
    return str(folder)


def connected_components(
    ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each ID to the smallest ID in its connected component, using naive union-find."""
    parents = {node: node for node in ids}

    def find_root(node: int) -> int:
        while parents[node] != node:
            node = parents[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parents[high] = low
    return {node: find_root(node) for node in parents}
