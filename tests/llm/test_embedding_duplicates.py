import math
from functools import reduce

import numpy as np
import pytest
from pyspark.sql import functions as F

from rentmark.llm.cross_polytope import (
    CrossPolytopeIndex,
    SignSketch,
    hadamard_transform,
)
from rentmark.llm.embedding_duplicates import find_embedding_duplicate_groups
from rentmark.sources.tables import create_small_df
from tests.llm.corpora import CONFLICTING_COLUMNS, connected_components


def embeddings(spark, rows):
    df = create_small_df(
        spark, rows, "vec_id bigint, embedding array<double>"
    ).coalesce(2)
    return df.withColumns(
        dict.fromkeys([*CONFLICTING_COLUMNS, "codes", "clique", "table"], F.lit("mine"))
    )


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def make_vectors_at_cosine(vectors, cosines, rng):
    noise = rng.normal(size=vectors.shape)
    orthogonal = l2_normalize(
        noise - (noise * vectors).sum(axis=1, keepdims=True) * vectors
    )
    return cosines * vectors + np.sqrt(1 - cosines**2) * orthogonal


def test_hadamard_transform_matches_matrix_multiplication():
    columns = np.random.default_rng(1).normal(size=(16, 3))
    np.testing.assert_allclose(
        hadamard_transform(columns), reduce(np.kron, [[[1, 1], [1, -1]]] * 4) @ columns
    )


@pytest.mark.parametrize(
    ("dimension", "n_vectors"), [(64, 1000), (20, 1000), (200, 10**7)]
)
def test_lsh_has_high_recall_at_threshold_and_few_random_collisions(
    dimension, n_vectors
):
    rng = np.random.default_rng(2)
    index = CrossPolytopeIndex.tuned(n_vectors, 4096, 0.9, max_miss=0.001)
    vectors = l2_normalize(rng.normal(size=(1000, dimension)))
    codes = index.codes(vectors)
    neighbor_codes = index.codes(make_vectors_at_cosine(vectors, 0.9, rng))

    def collision_rate(other):
        return np.any(
            [
                index.meet(codes[:, table], other[:, table])
                for table in range(index.n_tables)
            ],
            axis=0,
        ).mean()

    assert collision_rate(neighbor_codes) >= 0.995
    assert collision_rate(neighbor_codes[::-1]) < 0.04


@pytest.mark.parametrize("dimension", [3, 20, 64, 768])
def test_sketch_accepts_pairs_at_threshold_and_rejects_low_similarity_pairs(dimension):
    rng = np.random.default_rng(4)
    sketch = SignSketch.tuned(0.9, max_miss=1e-5)
    vectors = l2_normalize(rng.normal(size=(2000, dimension)))

    def pass_rate(cosine):
        left = sketch.signs(sketch.of(vectors))
        right = sketch.signs(sketch.of(make_vectors_at_cosine(vectors, cosine, rng)))
        return np.mean((left * right).sum(axis=1) >= sketch.min_product)

    assert pass_rate(0.9) == 1
    assert pass_rate(0.5) < 0.01


def test_duplicate_groups_match_brute_force_with_skewed_buckets(spark, either_size):
    rng = np.random.default_rng(3)
    centroids = l2_normalize(rng.normal(size=(60, 64)))
    dense_cluster = centroids[[0] * 100]
    vectors = [
        centroids,
        make_vectors_at_cosine(centroids, rng.uniform(0.88, 0.92, (60, 1)), rng)
        * 1e200,
        make_vectors_at_cosine(dense_cluster, 0.998, rng),
        make_vectors_at_cosine(dense_cluster, rng.uniform(0.88, 0.99, (100, 1)), rng),
        centroids[[0] * 30 + [1] * 3],
    ]
    vectors = rng.permutation(np.vstack(vectors))
    unit_vectors = l2_normalize(vectors / np.abs(vectors).max(axis=1, keepdims=True))
    adjacency = unit_vectors @ unit_vectors.T >= 0.9
    roots = connected_components(range(len(vectors)), np.argwhere(adjacency).tolist())
    expected = [
        (vec_id, adjacency[vec_id].sum() - 1, root, vec_id == root)
        for vec_id, root in roots.items()
    ]
    actual = find_embedding_duplicate_groups(
        embeddings(spark, enumerate(vectors.tolist())), max_miss=1e-6, block_rows=64
    )
    assert sorted(actual.collect()) == expected


def test_invalid_vectors_form_singleton_groups(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ] * 2
    other_rows = [
        *[(20, [1.0, 0.0])] * 2,
        (20, None),
        (21, [5.0, 0.1]),
        (22, [1.0, 0.0, 0.0]),
        (None, [1.0, 0.0]),
    ]
    actual = find_embedding_duplicate_groups(
        embeddings(spark, [*enumerate(invalid_vectors), *other_rows])
    ).collect()
    singletons = [(vec_id, 0, vec_id, True) for vec_id in range(len(invalid_vectors))]
    assert sorted(actual) == [
        *singletons,
        (20, 1, 20, True),
        (21, 1, 20, False),
        (22, 0, 22, True),
    ]


def test_duplicate_id_resolves_to_same_vector_regardless_of_row_order(spark):
    rows = [(1, [1.0, 0.01]), (2, [0.01, 1.0]), (3, [1.0, 0.0]), (3, [0.0, 1.0])]
    result, reversed_result = (
        sorted(find_embedding_duplicate_groups(embeddings(spark, data)).collect())
        for data in (rows, rows[::-1])
    )
    assert result == reversed_result
    assert sorted(row.n_links for row in result) == [0, 1, 1] and not result[2].kept


def test_empty_input_returns_no_rows(spark):
    assert find_embedding_duplicate_groups(embeddings(spark, [])).collect() == []
