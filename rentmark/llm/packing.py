"""Pack tokenized documents into as few fixed-length sequences as possible, splitting only those that are too long.

Pieces are hash-partitioned into shards of bounded size, each representative of the corpus. Each shard is packed by an
island-model grouping genetic algorithm. Each island is one Spark group, and the shuffle between epochs also migrates
its best packing to the next island. Only lengths are shuffled, never tokens.
"""

import math
import zlib
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rentmark.llm.grouping_genetic import Island
from rentmark.llm.tables import lookup_from_stored, text_or_empty
from rentmark.llm.texts import make_text_udf
from rentmark.llm.tokenizing import broadcast_tokenizer, encoder_for
from rentmark.operators.ranking import numbered_copies
from rentmark.session import shuffle_partitions
from rentmark.sources.scratch import checkpoint_to_parquet

_PIECE_COLUMNS = ("doc_id", "piece", "start", "length", "ids_crc32")
_INDIVIDUAL_SCHEMA = "shard bigint, island int, n_bins int, cost double, lengths array<int>, bins array<int>"
_INT_LIST_TYPE = pa.list_(pa.int32())
_TOKENIZED_BYTES = 1 << 22


@dataclass(frozen=True)
class SequenceConfig:
    """Tokenization settings: ``end_id`` is appended to each document, and a sequence holds ``capacity`` token ids.

    ``tokenizer_file`` is a ``tokenizers`` JSON file or a SentencePiece ``.model``.
    """

    tokenizer_file: str
    capacity: int = 2048
    end_id: int = 0


@dataclass(frozen=True)
class EvolutionConfig:
    """Search budget for the genetic algorithm. An island stops early only when its packing is provably optimal."""

    shard_pieces: int = 4096
    n_islands: int = 3
    island_size: int = 4
    n_epochs: int = 3
    children_per_epoch: int = 25
    seed: int = 0


def split_documents(
    docs: DataFrame, sequence_config: SequenceConfig, with_ids: bool = False
) -> DataFrame:
    """Tokenize documents and split them into pieces that fit in a sequence.

    Returns ``doc_id``, ``piece``, ``start``, ``length`` and ``ids_crc32`` per piece, plus ``ids`` if ``with_ids`` is
    set. A document that exceeds the capacity is split into full-length pieces, with the remainder as its first piece.
    The checksum is computed over the token ids as little-endian 32-bit integers.
    """
    tokenizer = broadcast_tokenizer(docs.sparkSession, sequence_config.tokenizer_file)

    def tokenize_and_split(texts: pa.Array) -> tuple:
        ids, offsets = encoder_for(tokenizer.value).encode(texts)
        ids = np.insert(ids, offsets[1:], sequence_config.end_id).astype(
            "<i4", copy=False
        )
        pieces_per_doc = []
        for doc_start, doc_end in pairwise(
            (offsets + np.arange(len(offsets))).tolist()
        ):
            split_points = [
                doc_start,
                *reversed(range(doc_end, doc_start, -sequence_config.capacity)),
            ]
            pieces = [
                (low - doc_start, ids[low:high]) for low, high in pairwise(split_points)
            ]
            pieces_per_doc.append(
                [
                    (start, len(piece), zlib.crc32(piece), piece if with_ids else None)
                    for start, piece in pieces
                ]
            )
        return (pieces_per_doc,)

    schema = "pieces array<struct<start: bigint, length: bigint, ids_crc32: bigint, ids: array<int>>>"
    split_docs = docs.select(
        "doc_id",
        make_text_udf(tokenize_and_split, schema, _TOKENIZED_BYTES)(
            text_or_empty()
        ).alias("found"),
    )
    exploded = split_docs.select(
        "doc_id", F.posexplode_outer("found.pieces").alias("piece", "part")
    )
    return exploded.select("doc_id", "piece", "part.*").select(
        *_PIECE_COLUMNS, *(["ids"] if with_ids else [])
    )


def run_epoch(
    individuals: DataFrame, capacity: int, evolution_config: EvolutionConfig, epoch: int
) -> DataFrame:
    """Evolve each island for one epoch, keeping its survivors and migrating a copy of the best to the next island."""

    def evolve_island(group: pa.Table) -> pa.Table:
        shard = group["shard"][0].as_py()
        island_id = group["island"][0].as_py()
        lengths = group["lengths"][0].values.to_numpy()
        rng = np.random.default_rng([evolution_config.seed, shard, island_id, epoch])
        island = Island(lengths, capacity, evolution_config.island_size, rng)
        # Sort so that the result does not depend on input row order.
        for bins in sorted(
            (row.values.to_numpy() for row in group["bins"].drop_null()),
            key=np.ndarray.tobytes,
        ):
            island.admit(bins)
        if epoch == 0:
            island.found()
        island.evolve(evolution_config.children_per_epoch)
        costs, packings = zip(*island.population, island.population[0])
        return pa.table(
            {
                "shard": [shard] * len(costs),
                "island": pa.array(
                    [island_id] * (len(costs) - 1)
                    + [(island_id + 1) % evolution_config.n_islands],
                    pa.int32(),
                ),
                "n_bins": pa.array([n_bins for n_bins, _ in costs], pa.int32()),
                "cost": [cost for _, cost in costs],
                "lengths": pa.array([lengths] * len(costs), _INT_LIST_TYPE),
                "bins": pa.array(
                    [bins.astype(np.int32) for bins in packings], _INT_LIST_TYPE
                ),
            }
        )

    return individuals.groupBy("shard", "island").applyInArrow(
        evolve_island, _INDIVIDUAL_SCHEMA
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: int,
    evolution_config: EvolutionConfig = EvolutionConfig(),
) -> DataFrame:
    """Assign ``sequence_id`` and ``offset`` to materialized rows with a ``length`` from 1 to ``capacity``.

    Every row is assigned exactly once. The result depends only on the rows and the seed, because ties on length are
    broken by the other columns. Within each shard, the packing is never worse than best-fit decreasing.
    """
    n_shards = max(math.ceil(pieces.count() / evolution_config.shard_pieces), 1)
    rows = pieces.drop("sequence_id", "offset").select(
        F.col("length").cast("int"), F.struct("*").alias("row")
    )
    rows = numbered_copies(rows).withColumn(
        "shard", F.pmod(F.xxhash64("row", "copy"), F.lit(n_shards))
    )
    rank = (
        F.row_number().over(
            Window.partitionBy("shard").orderBy("length", "row", "copy")
        )
        - 1
    )
    ranked = checkpoint_to_parquet(
        rows.select("shard", rank.alias("rank"), "length", "row")
    )

    shards = ranked.filter(F.col("length") < capacity).groupBy("shard")
    individuals = shards.agg(
        F.sort_array(F.collect_list("length")).alias("lengths")
    ).selectExpr(
        "*",
        f"explode(sequence(0, {evolution_config.n_islands - 1})) AS island",
        "cast(NULL AS array<int>) AS bins",
    )
    # Islands are small but compute-heavy, so set the partition count explicitly to stop Spark coalescing them by size.
    n_partitions = min(
        n_shards * evolution_config.n_islands, shuffle_partitions(pieces.sparkSession)
    )
    for epoch in range(evolution_config.n_epochs):
        individuals = run_epoch(
            individuals.repartition(n_partitions, "shard", "island"),
            capacity,
            evolution_config,
            epoch,
        )
    best_packings = individuals.groupBy("shard").agg(
        F.min(F.struct("n_bins", "cost", "bins")).alias("best")
    )
    bin_assignments = best_packings.select(
        "shard", F.posexplode("best.bins").alias("rank", "bin")
    )

    # Full-length pieces rank last, so their ranks can be used as bin numbers without collisions.
    packed = ranked.join(bin_assignments, ["shard", "rank"], "left")
    packed = packed.withColumn(
        "sequence_id", F.shiftleft("shard", 32) + F.coalesce("bin", "rank")
    )
    cumulative_length = F.sum("length").over(
        Window.partitionBy("sequence_id").orderBy(F.desc("rank"))
    )
    return packed.select(
        "row.*", "sequence_id", (cumulative_length - F.col("length")).alias("offset")
    )


def pack_documents(
    docs: DataFrame,
    sequence_config: SequenceConfig,
    evolution_config: EvolutionConfig = EvolutionConfig(),
) -> DataFrame:
    """Assign each piece from :func:`split_documents` a ``sequence_id`` and an ``offset``, packed contiguously from 0.

    A null or empty text produces one piece containing only the end id. Every row is packed: duplicate rows are packed
    once per occurrence, and null ids stay null.
    """
    return pack_pieces(
        checkpoint_to_parquet(split_documents(docs, sequence_config)),
        sequence_config.capacity,
        evolution_config,
    )


def assemble_sequences(
    layout: DataFrame, docs: DataFrame, sequence_config: SequenceConfig
) -> DataFrame:
    """Build training rows (``sequence_id``, ``ids`` and piece ``offsets``) from a :func:`pack_documents` layout."""
    join_key = F.concat_ws(":", *_PIECE_COLUMNS).alias("key")
    tokens = checkpoint_to_parquet(
        split_documents(docs, sequence_config, with_ids=True)
        .select(join_key, "ids")
        .dropDuplicates(["key"])
    )
    with_tokens = lookup_from_stored(tokens, "key").attach(
        checkpoint_to_parquet(layout.select(join_key, "sequence_id", "offset"))
    )
    sequences = with_tokens.groupBy("sequence_id").agg(
        F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("parts")
    )
    return sequences.selectExpr(
        "sequence_id", "flatten(parts.ids) AS ids", "parts.offset AS offsets"
    )
