"""Group near-duplicate embeddings by cosine similarity, using cross-polytope LSH.

1. Compute a digest, cross-polytope codes and a sign sketch for each vector, and deduplicate identical vectors.
2. Group the codes and sketches by cell in every hash table. Multi-probing generates candidate pairs, which are then
   filtered by sketch similarity.
3. Fetch embeddings only for the remaining pairs, and only for the cell in which a pair first collides, so the cost per
   table does not grow with the dimension. Verify each pair by its cosine similarity in double precision.
4. Emit only link counts and a spanning forest from each task, never the pairs themselves.

In a hot bucket of near-duplicates, the vectors within half the threshold angle of a pivot form a *clique*: by the
triangle inequality they are all linked, so they are counted without pairwise comparison.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentmark.llm.components import ConnectedComponents
from rentmark.llm.cross_polytope import SKETCH_BITS, CrossPolytopeIndex, SignSketch
from rentmark.llm.tables import materialize_lookup
from rentmark.llm.tiles import TILE_KEY, assign_tiles
from rentmark.sources.scratch import checkpoint_to_parquet

_MAX_PIVOTS = 1024
_MATRIX_ROWS = 1024
_STRIP_ROWS = 64
# False-negative budget of the sketch filter, as a fraction of the hash tables' budget.
_SKETCH_MISS_SHARE = 0.01
# Pairs of row indices within a tile, in batches of bounded size.
_PairBatches = Iterator[tuple[np.ndarray, np.ndarray]]


def _to_normalized_matrix(vectors: pa.Array) -> np.ndarray:
    """Convert vectors of the same dimension to a float64 matrix with L2-normalized rows."""
    matrix = vectors.flatten().to_numpy().reshape(len(vectors), -1).astype(np.float64)
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _iter_matrix_batches(vectors: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (row indices, normalized matrix) in bounded batches per dimension, skipping null and empty vectors."""
    dimensions = vectors.value_lengths().fill_null(0).to_numpy()
    for dimension in np.unique(dimensions[dimensions > 0]):
        indices = np.flatnonzero(dimensions == dimension)
        for start in range(0, len(indices), _MATRIX_ROWS):
            batch_indices = indices[start : start + _MATRIX_ROWS]
            yield batch_indices, _to_normalized_matrix(vectors.take(batch_indices))


def _to_byte_matrix(column: pa.ChunkedArray) -> np.ndarray:
    """Convert equal-length binary values to a uint8 matrix."""
    return np.frombuffer(b"".join(column.to_numpy()), np.uint8).reshape(len(column), -1)


def _hash_embeddings(vectors: DataFrame) -> DataFrame:
    """Return ``vec_id``, ``embedding`` and a 128-bit ``digest``. The last two are null for invalid vectors."""
    is_finite = F.forall(
        "embedding", lambda x: F.coalesce(F.abs(x) < math.inf, F.lit(False))
    )
    valid_embedding = F.when(
        is_finite & F.exists("embedding", lambda x: x != 0), F.col("embedding")
    )
    cleaned = vectors.select(
        F.col("vec_id").cast("bigint").alias("vec_id"),
        valid_embedding.alias("embedding"),
    )
    digest_parts = [
        F.lpad(F.hex(F.xxhash64(F.lit(salt), "embedding")), 16, "0")
        for salt in range(2)
    ]
    digest = F.when(F.col("embedding").isNotNull(), F.unhex(F.concat(*digest_parts)))
    return cleaned.filter("vec_id IS NOT NULL").withColumn("digest", digest)


def _compute_fingerprints(
    hashed_vectors: DataFrame, index: CrossPolytopeIndex, sketch: SignSketch
) -> DataFrame:
    """Return ``digest``, ``dimension``, ``codes`` and ``sketch`` for each ``vec_id``.

    An id with no valid vector gets only a placeholder digest derived from the id.
    """

    @F.arrow_udf("codes binary, sketch binary")
    def compute_hashes(vectors: pa.Array) -> pa.Array:
        codes = np.zeros((len(vectors), index.n_tables, index.code_bytes), np.uint8)
        sketches = np.zeros((len(vectors), SKETCH_BITS // 8), np.uint8)
        for indices, batch in _iter_matrix_batches(vectors):
            codes[indices], sketches[indices] = index.codes(batch), sketch.of(batch)
        columns = [
            pa.array([row.tobytes() for row in matrix], pa.binary())
            for matrix in (codes, sketches)
        ]
        return pa.StructArray.from_arrays(columns, ["codes", "sketch"])

    fingerprint = F.struct(
        "digest",
        F.size("embedding").alias("dimension"),
        compute_hashes("embedding").alias("hashes"),
    )
    fingerprints = hashed_vectors.select(
        "vec_id", F.when(F.col("digest").isNotNull(), fingerprint).alias("version")
    )
    digest = F.coalesce("version.digest", F.hex("vec_id").cast("binary")).alias(
        "digest"
    )
    deduplicated = fingerprints.groupBy("vec_id").agg(F.min("version").alias("version"))
    return deduplicated.select(
        "vec_id", digest, "version.dimension", "version.hashes.*"
    )


def _get_embeddings(points: DataFrame, hashed_vectors: DataFrame) -> DataFrame:
    """Return ``vec_id`` and ``embedding`` for the given points."""
    lookup = materialize_lookup(points.select("vec_id", "digest"), "vec_id", "digest")
    return (
        lookup.matching(hashed_vectors)
        .select("vec_id", "embedding")
        .dropDuplicates(["vec_id"])
    )


def _with_cliques(
    points: DataFrame,
    hashed_vectors: DataFrame,
    index: CrossPolytopeIndex,
    min_cosine: float,
    hot_threshold: int,
) -> DataFrame:
    """Add a ``clique`` column with the id of the first pivot within half the threshold angle, or null.

    One pivot is chosen from each bucket of the first hash table that has more than ``hot_threshold`` points.
    """
    bucket_key = ["dimension", F.substring("codes", 1, index.cell_hashes + 1)]
    buckets = points.groupBy(*bucket_key).agg(
        F.count("*").alias("n"), F.min_by("vec_id", F.xxhash64("vec_id")).alias("id")
    )
    ids = [
        row.id
        for row in buckets.filter(F.col("n") > hot_threshold).select("id").collect()
    ]
    if not ids:
        return points.withColumn("clique", F.lit(None).cast("bigint"))
    pivots = (
        _get_embeddings(points.filter(F.col("vec_id").isin(ids)), hashed_vectors)
        .toArrow()
        .sort_by("vec_id")
    )
    pivot_ids = pivots["vec_id"].to_numpy()
    pivots_by_dim = {
        batch.shape[1]: (pivot_ids[indices], batch)
        for indices, batch in _iter_matrix_batches(pivots["embedding"].combine_chunks())
    }
    broadcast_pivots = points.sparkSession.sparkContext.broadcast(pivots_by_dim)
    half_angle_cosine = math.sqrt((1 + min_cosine) / 2) + 1e-9

    @F.arrow_udf("bigint")
    def assign_clique(vectors: pa.Array) -> pa.Array:
        clique_ids = np.zeros(len(vectors), np.int64)
        is_unassigned = np.ones(len(vectors), bool)
        for indices, batch in _iter_matrix_batches(vectors):
            if batch.shape[1] in broadcast_pivots.value:
                candidate_ids, pivot_matrix = broadcast_pivots.value[batch.shape[1]]
                is_near = batch @ pivot_matrix.T >= half_angle_cosine
                clique_ids[indices], is_unassigned[indices] = candidate_ids[
                    is_near.argmax(axis=1)
                ], ~is_near.any(axis=1)
        return pa.array(clique_ids, mask=is_unassigned)

    members = hashed_vectors.select(
        "digest", assign_clique("embedding").alias("clique")
    ).filter("clique IS NOT NULL")
    return materialize_lookup(
        members.groupBy("digest").agg(F.min("clique").alias("clique")), "digest"
    ).attach(points)


def _union_roots(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Run vectorized union-find over the edges ``(a[i], b[i])`` and return the root of each element."""
    while (is_disjoint := roots[a] != roots[b]).any():
        a = roots[a[is_disjoint]]
        b = roots[b[is_disjoint]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots


@dataclass(frozen=True)
class _TileSearch:
    """Similarity search within one tile. A row's ``codes`` cover all hash tables up to and including the tile's."""

    index: CrossPolytopeIndex
    sketch: SignSketch
    min_cosine: float

    def _probed_pairs(
        self, matrix: np.ndarray, current_codes: np.ndarray, min_product: float
    ) -> _PairBatches:
        """Yield row pairs with a dot product of at least ``min_product`` where the first probes the second's bucket."""
        probes = current_codes[:, self.index.cell_hashes :]
        bucket_order = np.argsort(probes[:, 0], kind="stable")
        is_probed = np.zeros((probes.max() + 1, len(matrix)), bool)
        is_probed[probes, np.arange(len(matrix))[:, None]] = True
        for start in range(0, len(matrix), _STRIP_ROWS):
            members = bucket_order[start : start + _STRIP_ROWS]
            is_candidate = is_probed[probes[members, 0]]
            queries = np.flatnonzero(is_candidate.any(axis=0))
            is_similar = matrix[members] @ matrix[queries].T >= min_product
            member_idx, query_idx = np.nonzero(is_candidate[:, queries] & is_similar)
            if len(member_idx):
                yield queries[query_idx], members[member_idx]

    def _new_pairs(
        self, tile: pa.Table, matrix: np.ndarray, min_product: float
    ) -> _PairBatches:
        """Yield distinct probed pairs, excluding those covered by a clique, another tile or an earlier hash table."""
        blocks = tile["block"].to_numpy()
        is_diagonal = tile["low_block"][0] == tile["high_block"][0]
        is_unassigned = tile["clique"].is_null().to_numpy()
        cliques = tile["clique"].fill_null(0).to_numpy()
        *earlier_codes, current_codes = (
            _to_byte_matrix(tile["codes"])
            .reshape(len(matrix), -1, self.index.code_bytes)
            .swapaxes(0, 1)
        )
        for a, b in self._probed_pairs(matrix, current_codes, min_product):
            is_new = is_diagonal | (blocks[a] != blocks[b])
            is_new &= is_unassigned[a] | is_unassigned[b] | (cliques[a] != cliques[b])
            a, b = a[is_new], b[is_new]
            # Deduplicate: a pair can be found in both directions and in several hash tables.
            is_new = (a < b) | ~self.index.probes(current_codes[b], current_codes[a])
            for codes in earlier_codes:
                a, b = a[is_new], b[is_new]
                is_new = ~self.index.meet(codes[a], codes[b])
            yield a[is_new], b[is_new]

    def candidates(self, tile: pa.Table) -> pa.Table:
        """Return the rows of new pairs that pass the sketch filter, dropping the ``sketch`` column."""
        is_candidate = np.zeros(len(tile), bool)
        for a, b in self._new_pairs(
            tile,
            self.sketch.signs(_to_byte_matrix(tile["sketch"])),
            self.sketch.min_product,
        ):
            is_candidate[a] = is_candidate[b] = True
        return tile.drop_columns("sketch").filter(is_candidate)

    def links(self, tile: pa.Table) -> pa.Table:
        """Return the weighted link count and union-find root of each vector with links first found in this tile."""
        ids = tile["vec_id"].to_numpy()
        weights = tile["n_copies"].to_numpy()
        n_links = np.zeros(len(ids), np.int64)
        roots = np.arange(len(ids))
        for a, b in self._new_pairs(
            tile,
            _to_normalized_matrix(tile["embedding"].combine_chunks()),
            self.min_cosine,
        ):
            np.add.at(n_links, np.concatenate([a, b]), weights[np.concatenate([b, a])])
            roots = _union_roots(roots, a, b)
        return pa.table(
            {"vec_id": ids, "n_links": n_links, "joined_to": ids[roots]}
        ).filter(n_links > 0)


def _find_verified_links(
    points: DataFrame, hashed_vectors: DataFrame, search: _TileSearch, block_rows: int
) -> DataFrame:
    """Return the combined output of :meth:`_TileSearch.links` for the tiles of all hash tables."""
    index = search.index
    table_offset = F.col("table") * index.code_bytes
    cell = F.substring("codes", table_offset + 1, index.cell_hashes)
    entries = points.withColumn(
        "table", F.explode(F.lit(list(range(index.n_tables))))
    ).select(
        F.concat_ws("-", "table", "dimension", F.hex(cell)).alias("bucket"),
        F.substring("codes", 1, table_offset + index.code_bytes).alias("codes"),
        *["vec_id", "n_copies", "clique", "sketch"],
    )
    tiled = assign_tiles(entries, "vec_id", "clique", block_rows)
    candidates = checkpoint_to_parquet(
        tiled.groupBy(*TILE_KEY).applyInArrow(
            lambda tile: search.candidates(tile), tiled.drop("sketch").schema
        )
    )
    embeddings = _get_embeddings(
        points.join(candidates.select("vec_id").distinct(), "vec_id", "left_semi"),
        hashed_vectors,
    )
    tiles = (
        materialize_lookup(embeddings, "vec_id").attach(candidates).groupBy(*TILE_KEY)
    )
    return checkpoint_to_parquet(
        tiles.applyInArrow(
            lambda tile: search.links(tile), "vec_id long, n_links long, joined_to long"
        )
    )


def find_embedding_duplicate_groups(
    vectors: DataFrame,
    min_cosine: float = 0.9,
    max_miss: float = 0.001,
    block_rows: int = 4096,
) -> DataFrame:
    """Group near-duplicate vectors, given as ``vec_id`` and ``embedding`` columns.

    Returns one row per ``vec_id`` with ``n_links``, ``component_id`` (the smallest id in its connected component) and
    ``kept`` (whether it is the component's representative).

    Pairs below ``min_cosine`` are never linked. A pair exactly at the threshold is missed with a probability of about
    ``max_miss``, and more similar pairs far less often.

    Vectors that are null, empty or all zero, or contain a null or non-finite element, are invalid and get no links.
    Vectors of different dimensions are never linked to each other. Rows with a null id are dropped. Rows that share an
    id are deduplicated to the valid vector with the lowest hash. A task holds at most two blocks of about
    ``block_rows`` vectors. ``vectors`` is read several times, so it should be materialized.
    """
    hashed_vectors = _hash_embeddings(vectors)
    n_vectors = hashed_vectors.count()
    index = CrossPolytopeIndex.tuned(n_vectors, block_rows, min_cosine, max_miss)
    sketch = SignSketch.tuned(min_cosine, _SKETCH_MISS_SHARE * max_miss)
    fingerprints = checkpoint_to_parquet(
        _compute_fingerprints(hashed_vectors, index, sketch)
    )
    by_fingerprint = fingerprints.filter("codes IS NOT NULL").groupBy(
        "digest", "dimension", "codes", "sketch"
    )
    points = checkpoint_to_parquet(
        by_fingerprint.agg(
            F.min("vec_id").alias("vec_id"), F.count("*").alias("n_copies")
        )
    )
    hot_threshold = max(block_rows // 32, n_vectors // _MAX_PIVOTS, 1)
    points = _with_cliques(points, hashed_vectors, index, min_cosine, hot_threshold)
    verified_links = _find_verified_links(
        points, hashed_vectors, _TileSearch(index, sketch, min_cosine), block_rows
    )

    clique_members = points.filter("clique IS NOT NULL")
    edges = verified_links.selectExpr("vec_id AS a", "joined_to AS b").union(
        clique_members.select("vec_id", "clique")
    )
    clique_sizes = materialize_lookup(
        clique_members.groupBy("clique").agg(F.sum("n_copies").alias("n_clique")),
        "clique",
    )
    link_counts = points.join(
        verified_links.groupBy("vec_id").agg(F.sum("n_links").alias("n_found")),
        "vec_id",
        "left",
    )
    link_counts = ConnectedComponents(edges).label(
        clique_sizes.attach(link_counts, key_source=clique_members), "vec_id", points
    )
    n_links_expr = "coalesce(n_clique, n_copies) - 1 + coalesce(n_found, 0) AS n_links"
    results = materialize_lookup(
        link_counts.selectExpr("digest", n_links_expr, "component_id"), "digest"
    ).attach(fingerprints)
    results = results.fillna(0, ["n_links"]).withColumn(
        "component_id", F.coalesce("component_id", "vec_id")
    )
    return results.selectExpr(
        "vec_id", "n_links", "component_id", "vec_id = component_id AS kept"
    )
