"""Group near-duplicate documents by word shingle similarity, using a Hamming join on their MinHash signatures.

1. Deduplicate documents with identical shingle sets, so exact duplicates add no further work.
2. Build a multi-index of the signatures, in which every pair within the distance limit shares a bucket.
3. Merge buckets that have the same most central document (their *hub*) into one neighbourhood.
4. Compare each document with its hubs, which connects a group of near-duplicates in linear time.
5. Exhaustively search neighbourhoods that still contain multiple groups, in tiles that emit only spanning links.

Every link is verified against the full shingle sets. The groups are therefore the connected components of all verified
pairs within the distance limit, although the pairs within a group are never enumerated.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from rentmark.llm.components import ConnectedComponents
from rentmark.llm.hamming_index import HammingIndex
from rentmark.llm.shingles import compute_minhash_signatures, compute_shingle_sets
from rentmark.llm.tables import materialize_lookup, lookup_from_stored, text_or_empty
from rentmark.llm.texts import (
    sizes_to_offsets,
    releasing_memory,
    iter_text_slices,
    make_text_udf,
)
from rentmark.llm.tiles import TILE_KEY, assign_tiles
from rentmark.operators.skew import Lookup
from rentmark.sources.scratch import checkpoint_to_parquet

# When sizing tiles, a long document counts as multiple rows.
_SHINGLES_PER_ROW = 1000


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for linking documents whose shingle sets have a Jaccard similarity of at least ``min_percent``."""

    shingle_words: int = 5
    min_percent: int = 80

    @cached_property
    def index(self) -> HammingIndex:
        """An index with a false negative rate below 1 in 10,000 at the threshold, and far lower above it."""
        return HammingIndex.for_similarity(self.min_percent / 100)

    def reached(
        self, intersection_size: Column | int, union_size: Column | int
    ) -> Column | bool:
        """Return whether the given set sizes meet the Jaccard similarity threshold."""
        return 100 * intersection_size >= self.min_percent * union_size

    def sketch(self, text: Column) -> Column:
        """Compute a text's ``n_shingles``, a 128-bit ``digest`` of its shingle set, and its MinHash ``signature``."""
        index = self.index

        def compute_sketches(texts: pa.Array) -> tuple:
            shingle_sets = compute_shingle_sets(texts, self.shingle_words)
            signatures = index.signatures(
                compute_minhash_signatures(shingle_sets, index.n_symbols)
            )
            return (
                [len(hashes) for hashes in shingle_sets],
                [xxh3_128_digest(hashes) for hashes in shingle_sets],
                list(signatures),
            )

        return make_text_udf(
            compute_sketches,
            "n_shingles bigint, digest binary, signature array<bigint>",
        )(text)

    def shingles(self, text: Column) -> Column:
        """Return a text's shingle set as an array of hashes."""
        shingle_udf = make_text_udf(
            lambda texts: [compute_shingle_sets(texts, self.shingle_words)],
            "hashes array<bigint>",
        )
        return shingle_udf(text)["hashes"]

    def links(self, left_text: Column, right_text: Column) -> Column:
        """Return whether two texts meet the similarity threshold on their full shingle sets."""

        def verify_pairs(left_texts: pa.Array, right_texts: pa.Array) -> Iterator[bool]:
            for rows in iter_text_slices(right_texts):
                for left, right in zip(
                    *[
                        compute_shingle_sets(texts[rows], self.shingle_words)
                        for texts in (left_texts, right_texts)
                    ]
                ):
                    n_common = len(np.intersect1d(left, right, assume_unique=True))
                    yield self.reached(n_common, len(left) + len(right) - n_common)

        @F.arrow_udf("boolean")
        def are_linked(left_texts: pa.Array, right_texts: pa.Array) -> pa.Array:
            with releasing_memory():
                return pa.array(list(verify_pairs(left_texts, right_texts)), pa.bool_())

        return are_linked(left_text, right_text)


def _text_hash() -> Column:
    return F.xxhash64(text_or_empty())


@releasing_memory()
def _find_spanning_links(tile: pa.Table, similarity: SimilarityConfig) -> pa.Table:
    """Return a spanning forest over the components linked by the tile's verified pairs within the distance limit."""
    index = similarity.index
    texts = tile["text"].combine_chunks()
    shingle_sets = [
        hashes
        for rows in iter_text_slices(texts)
        for hashes in compute_shingle_sets(texts[rows], similarity.shingle_words)
    ]
    sizes = np.array([len(hashes) for hashes in shingle_sets])
    encoded = pa.array(np.concatenate(shingle_sets)).dictionary_encode()
    shingle_sets, in_current_doc = np.split(
        encoded.indices.to_numpy(), np.cumsum(sizes)[:-1]
    ), np.zeros(len(encoded.dictionary), bool)
    symbols = index.symbols(tile["signature"].combine_chunks().flatten().to_numpy())
    component_ids = tile["component_id"].to_numpy().copy()
    blocks = tile["block"].to_numpy()
    is_diagonal = tile["low_block"][0] == tile["high_block"][0]

    links = []
    for row in range(len(shingle_sets)):
        later_rows = np.arange(row + 1, len(shingle_sets))
        eligible = later_rows[
            (component_ids[later_rows] != component_ids[row])
            & (is_diagonal | (blocks[later_rows] != blocks[row]))
        ]
        candidates = eligible[
            (symbols[eligible] != symbols[row]).sum(axis=1) <= index.max_distance
        ]
        if len(candidates):
            in_current_doc[shingle_sets[row]] = True
            is_common = in_current_doc[
                np.concatenate([shingle_sets[other] for other in candidates])
            ]
            in_current_doc[shingle_sets[row]] = False
            n_common = np.add.reduceat(
                is_common, sizes_to_offsets(sizes[candidates])[:-1]
            )
            matched_ids = np.unique(
                component_ids[
                    candidates[
                        similarity.reached(
                            n_common, sizes[row] + sizes[candidates] - n_common
                        )
                    ]
                ]
            )
            links += [{"a": component_ids[row], "b": other} for other in matched_ids]
            component_ids[np.isin(component_ids, matched_ids)] = component_ids[row]
    return pa.Table.from_pylist(links, pa.schema({"a": pa.int64(), "b": pa.int64()}))


class _LinkSearch:
    """Finds near-duplicate links among documents that share a bucket with another document."""

    def __init__(
        self,
        docs: DataFrame,
        distinct_sketches: DataFrame,
        similarity: SimilarityConfig,
    ):
        self.similarity = similarity
        members = checkpoint_to_parquet(
            similarity.index.bucket_members(distinct_sketches)
        )
        # Centrality counts bucket collisions: the more representative a document is of its group, the more it has.
        candidates = checkpoint_to_parquet(
            distinct_sketches.join(
                members.groupBy("doc_id").agg(F.sum("n_others").alias("centrality")),
                "doc_id",
            )
        )
        scored_members = lookup_from_stored(
            candidates.select("doc_id", "centrality"), "doc_id"
        ).attach(members)
        hubs = materialize_lookup(
            scored_members.groupBy("bucket").agg(
                F.expr("max(struct(centrality, doc_id)).doc_id AS hub")
            ),
            "bucket",
        )
        self.neighbours = checkpoint_to_parquet(
            hubs.attach(members).select("hub", "doc_id").distinct()
        )

        self.signatures = lookup_from_stored(
            candidates.select("doc_id", "signature"), "doc_id"
        )
        candidate_keys = lookup_from_stored(
            candidates.select("doc_id", "text_hash"), "doc_id", "text_hash"
        )
        self.texts = materialize_lookup(
            candidate_keys.matching(docs).select("doc_id", "text").distinct(), "doc_id"
        )

    def links_to_hubs(self) -> DataFrame:
        """Return the verified links between documents and their hubs."""
        pairs = self.neighbours.filter("doc_id != hub")

        def join_both_sides(lookup: Lookup, df: DataFrame) -> DataFrame:
            return lookup.attach(
                lookup.attach(df, key_source=pairs), ["hub"], "hub_", key_source=pairs
            )

        is_close = self.similarity.index.are_close("hub_signature", "signature")
        candidates = join_both_sides(
            self.texts, join_both_sides(self.signatures, pairs).filter(is_close)
        )
        return candidates.filter(
            self.similarity.links(F.col("hub_text"), F.col("text"))
        ).selectExpr("hub a", "doc_id b")

    def _shared_counts(self, docs: DataFrame) -> DataFrame:
        """Count each document's shingles that occur in another component (``n_shared``) and the rest (``n_own``)."""
        texts = self.texts.table.join(docs, "doc_id")
        shingle_sets = checkpoint_to_parquet(
            texts.select(
                "doc_id",
                "component_id",
                self.similarity.shingles(F.col("text")).alias("hashes"),
            )
        )
        shingles = shingle_sets.select(
            "doc_id", "component_id", F.explode("hashes").alias("shingle")
        )
        shared_flags = shingles.groupBy("shingle").agg(
            F.expr("min(component_id) < max(component_id) AS is_shared")
        )
        flagged_shingles = materialize_lookup(
            shared_flags.filter("is_shared"), "shingle"
        ).attach(shingles)
        n_shared = F.count("is_shared")
        return flagged_shingles.groupBy("doc_id", "component_id").agg(
            n_shared.alias("n_shared"), (F.count("*") - n_shared).alias("n_own")
        )

    def _contenders(self, components: ConnectedComponents) -> DataFrame:
        """Prune the neighbours to the candidates that could still link two components.

        Shingles unique to a component put an upper bound on similarity across components. This prunes the many
        documents that collide only because of shared boilerplate, in linear time and with no false negatives.
        """
        is_mixed = F.expr("min(component_id) < max(component_id) AS is_mixed")
        labelled = components.label(self.neighbours, "doc_id")
        flagged = materialize_lookup(
            labelled.groupBy("hub").agg(is_mixed).filter("is_mixed"), "hub"
        ).attach(labelled)
        counts = checkpoint_to_parquet(
            self._shared_counts(
                flagged.filter("is_mixed").select("doc_id", "component_id").distinct()
            )
        )

        n_shared = F.col("n_shared")
        n_own = F.col("n_own")
        with_counts = lookup_from_stored(counts, "doc_id").attach(self.neighbours)
        candidates = with_counts.filter(
            self.similarity.reached(n_shared, n_shared + n_own)
        )
        hubs = (
            candidates.groupBy("hub")
            .agg(is_mixed, F.min("n_own").alias("least_own"))
            .filter("is_mixed")
        )
        candidates = materialize_lookup(hubs.drop("is_mixed"), "hub").attach(
            candidates, key_source=self.neighbours
        )
        return checkpoint_to_parquet(
            candidates.filter(
                self.similarity.reached(n_shared, n_shared + n_own + F.col("least_own"))
            )
        )

    def links_between(
        self, components: ConnectedComponents, block_rows: int
    ) -> DataFrame:
        """Return enough links to merge all components connected by a verified pair within the distance limit."""
        candidates = self._contenders(components).withColumnRenamed("hub", "bucket")
        similarity = self.similarity
        weight = F.ceil((F.col("n_shared") + F.col("n_own")) / _SHINGLES_PER_ROW)
        tiled = assign_tiles(candidates, "doc_id", "component_id", block_rows, weight)
        for lookup in (self.signatures, self.texts):
            tiled = lookup.attach(tiled, key_source=candidates)
        return tiled.groupBy(*TILE_KEY).applyInArrow(
            lambda tile: _find_spanning_links(tile, similarity), "a bigint, b bigint"
        )


def _build_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig, block_rows: int
) -> DataFrame:
    docs = docs.filter(F.col("doc_id").isNotNull()).select(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        _text_hash().alias("text_hash"),
        text_or_empty().alias("text"),
    )
    versions = docs.withColumn("sketch", similarity.sketch(F.col("text")))
    sketches = versions.groupBy("doc_id").agg(
        F.min(F.struct("text_hash", "sketch")).alias("version")
    )
    sketches = checkpoint_to_parquet(
        sketches.select("doc_id", "version.text_hash", "version.sketch.*")
    )
    representative = F.min(
        F.struct("doc_id", "text_hash", "n_shingles", "signature")
    ).alias("first")
    distinct_sketches = (
        sketches.filter("n_shingles > 0")
        .groupBy("digest")
        .agg(representative, F.count("*").alias("n_copies"))
    )
    distinct_sketches = checkpoint_to_parquet(
        distinct_sketches.select("digest", "n_copies", "first.*")
    )

    search = _LinkSearch(docs, distinct_sketches, similarity)
    hub_components = ConnectedComponents(search.links_to_hubs())
    merged_components = ConnectedComponents(
        search.links_between(hub_components, block_rows)
    )

    exact_duplicates = lookup_from_stored(
        distinct_sketches.filter("n_copies > 1").selectExpr(
            "digest", "doc_id AS first_id"
        ),
        "digest",
    )
    rows = exact_duplicates.attach(sketches.drop("signature")).withColumn(
        "component_id", F.coalesce("first_id", "doc_id")
    )
    rows = merged_components.label(
        hub_components.label(rows, "component_id"), "component_id"
    )
    return rows.selectExpr(
        "doc_id",
        "n_shingles",
        "component_id",
        "doc_id = component_id AS kept",
        "text_hash",
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_rows: int = 1000,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` (true once per group) for each document.

    ``component_id`` is the smallest id in the connected component. The similarity threshold is inclusive. A null or
    blank text has no shingles and is never linked. Rows with a null id are dropped. Rows that share an id are treated
    as one document; if their texts differ, the one with the lowest hash is used. ``block_rows`` limits the work per
    task in large neighbourhoods and does not affect the result.
    """
    return _build_duplicate_groups(docs, similarity, block_rows).drop("text_hash")


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_rows: int = 1000,
) -> DataFrame:
    """Keep one full row per group from :func:`find_near_duplicate_groups`, choosing the smallest id."""
    groups = _build_duplicate_groups(docs, similarity, block_rows)
    representative_keys = materialize_lookup(
        groups.filter("kept").select("doc_id", "text_hash"), "doc_id", "text_hash"
    )
    rows = docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        _text_hash().alias("text_hash"),
        F.struct("*"),
    )
    deduplicated = rows.toDF("doc_id", "text_hash", "row").dropDuplicates(
        ["doc_id", "text_hash"]
    )
    return representative_keys.matching(deduplicated).select("row.*")
