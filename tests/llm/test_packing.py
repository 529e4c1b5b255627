import zlib
from collections import Counter, defaultdict

import numpy as np
from tokenizers import Tokenizer

from rentmark.llm.grouping_genetic import Island
from rentmark.llm.packing import (
    EvolutionConfig,
    SequenceConfig,
    assemble_sequences,
    pack_documents,
    pack_pieces,
    run_epoch,
)
from rentmark.llm.queries import packed_sequences
from rentmark.llm.tokenizing import encoder_for, tokenizer_path
from rentmark.sources.tables import create_small_df
from tests.llm.corpora import write_corpus, documents, sample_texts

BYTE_BPE = "byte_bpe_50k.json"


def count_sequences(rows, capacity):
    """Return the number of sequences, asserting that each is contiguous and within capacity."""
    sequence_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


def best_fit_decreasing(lengths, capacity):
    free_space = []
    for length in sorted(lengths, reverse=True):
        free_space += [] if any(space >= length for space in free_space) else [capacity]
        free_space[
            free_space.index(min(space for space in free_space if space >= length))
        ] -= length
    return len(free_space)


def make_triplet_lengths(n_bins):
    """Generate length triplets that exactly fill bins of capacity 1000, a hard case for best-fit decreasing."""
    rng = np.random.default_rng(1)
    first = rng.integers(380, 480, n_bins)
    second = rng.integers(251, 270, n_bins)
    return np.concatenate([first, second, 1000 - first - second])


def test_pieces_match_reference_tokenizer_and_pack_no_worse_than_best_fit(
    spark, tmp_path
):
    texts = [
        None,
        "",
        " a" * 2047,
        " a" * 2048,
        " a" * 4095,
        " é😀<|endoftext|>" * 3000,
        *sample_texts(),
    ]
    tokenizer = Tokenizer.from_file(tokenizer_path(BYTE_BPE))
    expected = []
    for doc_id, text in enumerate(texts):
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        starts = [0, *range(len(token_ids) % 2048 or 2048, len(token_ids), 2048)]
        pieces = enumerate(zip(starts, np.split(token_ids, starts[1:])))
        expected += [
            (doc_id, i, start, len(piece), zlib.crc32(piece.tobytes()))
            for i, (start, piece) in pieces
        ]
    rows = packed_sequences(spark, write_corpus(tmp_path, texts)).collect()
    assert sorted(row[:5] for row in rows) == expected
    assert count_sequences(rows, 2048) <= best_fit_decreasing(
        [row.length for row in rows], 2048
    )


def test_crossover_packs_each_item_once_within_capacity():
    lengths = make_triplet_lengths(40)
    island = Island(lengths, 1000, 4, np.random.default_rng(2))
    island.found()
    (_, child), *_, (_, donor) = island.population
    for _ in range(50):
        child = island.crossover(donor, child)
        bin_loads = np.bincount(child, lengths)
        assert (
            0 < bin_loads.min()
            and bin_loads.max() <= 1000
            and bin_loads.sum() == 40_000
        )


def test_genetic_packing_beats_best_fit_and_is_independent_of_partitioning(spark):
    lengths = make_triplet_lengths(120).tolist()
    pieces_df = create_small_df(
        spark, enumerate(lengths), "shard bigint, length bigint"
    )
    config = EvolutionConfig(shard_pieces=200)
    rows = pack_pieces(pieces_df, 1000, config).collect()
    assert sorted(row[:2] for row in rows) == list(enumerate(lengths))
    assert count_sequences(rows, 1000) <= best_fit_decreasing(lengths, 1000) - 4
    assert sorted(
        pack_pieces(pieces_df.repartition(3), 1000, config).collect()
    ) == sorted(rows)


def test_best_packing_migrates_to_next_island(spark):
    schema = "shard bigint, island int, lengths array<int>, bins array<int>"
    last_island_df = create_small_df(
        spark, [(0, 2, make_triplet_lengths(30).tolist(), None)], schema
    )
    migrant, *survivors = sorted(
        run_epoch(
            last_island_df, 1000, EvolutionConfig(n_islands=3, island_size=4), 0
        ).collect()
    )
    assert [row.island for row in (migrant, *survivors)] == [0, 2, 2, 2, 2]
    assert migrant.bins == survivors[0].bins


def test_assembled_sequences_round_trip_with_nulls_and_duplicates(spark):
    rows = [
        *[(1, "the same row")] * 3,
        (1, "another"),
        (None, "no id, but long enough to be cut in two"),
        (2, None),
    ]
    docs_df = documents(spark, rows)
    config = SequenceConfig(tokenizer_path(BYTE_BPE), capacity=8, end_id=50256)
    layout_df = pack_documents(docs_df, config)
    sequences = {
        row.sequence_id: row.ids
        for row in assemble_sequences(layout_df, docs_df, config).collect()
    }
    pieces = layout_df.orderBy("doc_id", "piece").collect()
    assert count_sequences(pieces, 8) == len(sequences)
    token_ids = [
        token
        for row in pieces
        for token in sequences[row.sequence_id][row.offset : row.offset + row.length]
    ]
    decoded = Tokenizer.from_file(config.tokenizer_file).decode(
        token_ids, skip_special_tokens=False
    )
    assert Counter(decoded.split("<|endoftext|>")[:-1]) == Counter(
        text or "" for _, text in rows
    )


def test_handles_empty_input(spark):
    assert (
        pack_documents(
            documents(spark, []), SequenceConfig(tokenizer_path(BYTE_BPE))
        ).collect()
        == []
    )


def test_vocabulary_is_loaded_only_on_executors(spark):
    encoder_for.cache_clear()
    (piece,) = pack_documents(
        documents(spark, [(1, "two words")]), SequenceConfig(tokenizer_path(BYTE_BPE))
    ).collect()
    assert piece.length == 3
    assert encoder_for.cache_info().misses == 0
