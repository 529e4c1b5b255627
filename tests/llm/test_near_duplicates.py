import random
import re
from collections import Counter
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pytest

from rentmark.llm.components import ConnectedComponents
from rentmark.llm.hamming_index import HammingIndex
from rentmark.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from rentmark.llm.queries import near_duplicates
from rentmark.llm.shingles import compute_minhash_signatures, compute_shingle_sets
from rentmark.llm.tiles import TILE_KEY, assign_tiles
from rentmark.sources.tables import create_small_df
from tests.llm.corpora import (
    write_corpus,
    documents,
    random_text,
    sample_texts,
    connected_components,
)
from tests.support import LARGE_SCALE_CONF, settings


def reference_duplicate_groups(texts, shingle_size):
    shingle_sets = []
    for text in texts:
        words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        shingle_sets.append(
            {
                tuple(words[i : i + shingle_size])
                for i in range(max(len(words) - shingle_size, 0) + 1)
            }
            - {()}
        )
    pairs = combinations(enumerate(shingle_sets), 2)
    edges = [
        (a, b)
        for (a, left), (b, right) in pairs
        if (n := len(left & right)) and 100 * n >= 80 * len(left | right)
    ]
    roots = connected_components(range(len(texts)), edges)
    return [
        (doc_id, len(shingle_sets[doc_id]), root, doc_id == root)
        for doc_id, root in roots.items()
    ]


def make_near_duplicate_texts():
    """Generate sliding-window texts, edited copies around the Jaccard threshold, and texts sharing only a passage."""
    rng = random.Random(1)
    stream, base, passage = (
        random_text(rng, n_words).split() for n_words in (400, 90, 60)
    )
    windows = [" ".join(stream[start : start + 100]) for start in range(0, 300, 10)]
    edited_texts = [
        " ".join(random_text(rng, 1) if rng.random() < 0.025 else word for word in base)
        for _ in range(60)
    ]
    shared_prefix_texts = [
        " ".join([*passage, random_text(rng, rng.randint(5, 30))]) for _ in range(60)
    ]
    texts = [*windows, *edited_texts, *shared_prefix_texts, *[edited_texts[0]] * 60]
    rng.shuffle(texts)
    return texts


def test_duplicate_groups_match_all_pairs_comparison(spark, tmp_path):
    long_text = random_text(random.Random(2), 50_000)
    boundary_cases = [
        "a b c d e f g",
        "a b c d e f g h",
        "p q r s t u",
        "p q r s t u v",
    ]
    edge_cases = [
        None,
        None,
        "",
        " ",
        "Two words",
        "two\tWORDS",
        "É",
        "é",
        long_text,
        long_text + " more",
        *boundary_cases,
    ]
    texts = [*edge_cases, *make_near_duplicate_texts(), *sample_texts()]
    assert sorted(
        near_duplicates(spark, write_corpus(tmp_path, texts)).collect()
    ) == reference_duplicate_groups(texts, 4)


def test_slicing_and_tiling_buckets_preserves_duplicate_groups(spark):
    texts = make_near_duplicate_texts()[:120]
    with settings(
        spark, LARGE_SCALE_CONF | {"spark.sql.execution.arrow.maxRecordsPerBatch": 3}
    ):
        actual = find_near_duplicate_groups(
            documents(spark, enumerate(texts)), block_rows=4
        ).collect()
    assert sorted(actual) == reference_duplicate_groups(texts, 5)


def test_deduplication_keeps_one_original_row_per_group(spark):
    text = random_text(random.Random(3), 100)
    rows = [
        (5, text),
        (2, text + " too"),
        (2, text + " too"),
        (None, "no id"),
        (7, None),
        (8, ""),
        (9, "a"),
        (9, "b"),
    ]
    docs_df = documents(spark, rows)
    deduplicated_rows = drop_near_duplicates(docs_df).collect()
    assert sorted(row.doc_id for row in deduplicated_rows) == [2, 7, 8, 9]
    assert set(deduplicated_rows) <= set(docs_df.collect())


def test_handles_empty_input(spark):
    assert find_near_duplicate_groups(documents(spark, [])).collect() == []


@pytest.mark.parametrize("chunk_errors", [1, 2])
def test_signatures_at_max_hamming_distance_share_a_bucket(spark, chunk_errors):
    index = HammingIndex(chunk_errors=chunk_errors)
    rng = np.random.default_rng(4)
    symbols = rng.integers(4096, size=(50, index.n_chunks, 5))
    # Worst case: all chunks except one exceed the per-chunk error limit by one.
    mismatch_mask = np.broadcast_to(np.arange(5) <= chunk_errors, symbols.shape).copy()
    over_limit = symbols ^ (mismatch_mask << rng.integers(12, size=symbols.shape))
    mismatch_mask[np.arange(50), rng.integers(index.n_chunks, size=50), 0] = False
    at_limit = symbols ^ (
        rng.permuted(mismatch_mask, axis=2) * rng.integers(1, 4096, size=symbols.shape)
    )
    original, near, far = (
        index.signatures(values).tolist() for values in (symbols, at_limit, over_limit)
    )

    members_df = index.bucket_members(
        create_small_df(
            spark, enumerate(original + near), "doc_id long, signature array<long>"
        )
    )
    buckets = members_df.toPandas().groupby("doc_id").bucket.agg(set)
    assert all(buckets[doc_id] & buckets[doc_id + 50] for doc_id in range(50))
    signatures_df = create_small_df(
        spark,
        zip(original, near, far),
        "own array<long>, near array<long>, far array<long>",
    )
    result_df = signatures_df.select(
        index.are_close("own", "near"), index.are_close("own", "far")
    )
    assert set(result_df.collect()) == {(True, False)}


def test_minhash_collision_rate_matches_independent_permutations():
    rng = random.Random(5)
    streams = [[str(rng.getrandbits(40)) for _ in range(50)] for _ in range(2000)]
    text_arrays = [
        pa.array([" ".join(words[window]) for words in streams])
        for window in (slice(45), slice(5, 50))
    ]
    left, right = (
        compute_minhash_signatures(compute_shingle_sets(texts, 1), 80)
        for texts in text_arrays
    )
    distances = (left != right).sum(axis=1)
    assert (distances.mean(), distances.var()) == (
        pytest.approx(16, rel=0.02),
        pytest.approx(12.8, rel=0.1),
    )
    assert HammingIndex.for_similarity(0.8).miss_probability(0.8) < 1e-4


def test_tiles_are_bounded_and_cover_each_candidate_pair_once(spark):
    cliques = dict(enumerate([1] * 60 + [2] * 6 + [None] * 14))
    members_df = create_small_df(
        spark,
        [(0, *member) for member in cliques.items()],
        "bucket int, id long, clique long",
    )
    pair_counts = Counter()
    for (_, low, high), tile in (
        assign_tiles(members_df, "id", "clique", 8).toPandas().groupby(list(TILE_KEY))
    ):
        assert len(tile) <= 30 and not (tile.clique == 1).all()
        pairs = combinations(sorted(zip(tile.id, tile.block)), 2)
        pair_counts.update(
            (a, b)
            for (a, block_a), (b, block_b) in pairs
            if {block_a, block_b} == {low, high}
        )
    assert pair_counts == Counter(
        (a, b)
        for a, b in combinations(cliques, 2)
        if (cliques[a], cliques[b]) != (1, 1)
    )


def test_connected_components_handles_long_paths_hubs_and_duplicate_edges(spark):
    ids = random.Random(6).sample(range(-500, 500), 120)
    edges = [
        *pairwise(ids[:60]),
        *[(ids[60], neighbor) for neighbor in ids[61:110]] * 2,
        (ids[110], ids[110]),
    ]
    nodes_df = create_small_df(spark, [(node,) for node in ids], "id bigint")
    components_df = ConnectedComponents(
        create_small_df(spark, edges, "a bigint, b bigint")
    ).label(nodes_df, "id")
    assert dict(components_df.collect()) == connected_components(ids, edges)
