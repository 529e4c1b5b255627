import json
from collections import Counter
from functools import cache
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from rentmark.llm import tokenizing
from rentmark.llm.queries import token_counts
from rentmark.llm.token_counts import count_tokens
from rentmark.llm.tokenizing import encoder_for, read_definition, tokenizer_path
from tests.llm.corpora import write_corpus, documents, sample_texts

WORD_BPE = "word_bpe_49k.json"
BYTE_BPE = "byte_bpe_50k.json"
PIECE_BPE = "piece_bpe_32k.model"
FRAGMENTS = [
    *"aA1 .,'\"(/=<|\n\r\t\x0b\x00\x1c\x7f\x85\xa0     　́​’ΣİéÀ中😀",
    *[
        "  ",
        "'s",
        "'ll",
        "the",
        "<|endoftext|>",
        "<|startoftext|>",
        "<|ENDOFTEXT|>",
        "<s>",
        "▁",
        ";",
    ],
]


@cache
def encoder(file_name):
    return encoder_for(read_definition(tokenizer_path(file_name)))


def assert_matches_reference_tokenizer(text_encoder, texts):
    token_ids, offsets = text_encoder.encode(pa.array(texts, pa.string()))
    expected = [text_encoder.encode_whole(text) for text in texts]
    assert [
        token_ids[start:end].tolist() for start, end in pairwise(offsets)
    ] == expected


@pytest.mark.parametrize("file_name", [WORD_BPE, BYTE_BPE, PIECE_BPE])
@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join), max_size=6)
)
def test_tokens_do_not_cross_split_boundaries(file_name, texts):
    assert_matches_reference_tokenizer(encoder(file_name), texts)


def test_full_cache_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(tokenizing, "_CACHE_BYTES", 20_000)
    for text in sample_texts()[:30]:
        assert_matches_reference_tokenizer(encoder(BYTE_BPE), [text])


def test_counts_match_reference_tokenizer(spark, tmp_path):
    texts = [
        None,
        "",
        " \n",
        "x" * 50_000,
        "one more " * 20_000,
        "".join(FRAGMENTS),
        *sample_texts(),
    ]
    tokenizer = Tokenizer.from_file(tokenizer_path(WORD_BPE))
    counts = [
        len(tokenizer.encode(text or "", add_special_tokens=False)) for text in texts
    ]
    expected = [
        (doc_id, len((text or "").encode()), n, n > 2048)
        for doc_id, (text, n) in enumerate(zip(texts, counts))
    ]
    assert (
        sorted(token_counts(spark, write_corpus(tmp_path, texts)).collect()) == expected
    )


def test_sentencepiece_counts_match_reference_tokenizer(spark):
    texts = [
        None,
        "",
        " ",
        "  indented\n\ttext ",
        "x" * 50_000,
        "".join(FRAGMENTS),
        *sample_texts(),
    ]
    tokenizer = SentencePieceProcessor(model_file=tokenizer_path(PIECE_BPE))
    counts_df = count_tokens(
        documents(spark, enumerate(texts)),
        tokenizer_path(PIECE_BPE),
        broadcast_bytes=20_000,
    )
    assert [row.n_tokens for row in sorted(counts_df.collect())] == [
        len(tokenizer.encode(text or "")) for text in texts
    ]


@pytest.mark.parametrize("broadcast_bytes", [0, 2000])
def test_shuffle_join_counts_match_reference_with_nulls_and_duplicates(
    spark, broadcast_bytes
):
    rows = [
        *enumerate(sample_texts()[:20]),
        (None, "no id"),
        *[(50, "twice")] * 2,
        (50, "other text"),
        (51, None),
    ]
    tokenizer = Tokenizer.from_file(tokenizer_path(WORD_BPE))
    actual = count_tokens(
        documents(spark, rows), tokenizer_path(WORD_BPE), broadcast_bytes
    ).collect()
    expected = Counter(
        (doc_id, len(tokenizer.encode(text or "", add_special_tokens=False)))
        for doc_id, text in rows
    )
    assert Counter((row.doc_id, row.n_tokens) for row in actual) == expected


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_handles_empty_input_and_null_text(spark, rows):
    assert count_tokens(documents(spark, rows), tokenizer_path(WORD_BPE)).collect() == [
        (1, 0, 0)
    ] * len(rows)


def test_rejects_tokenizer_that_needs_context_across_split_boundaries(spark, tmp_path):
    definition = json.loads(Path(tokenizer_path(BYTE_BPE)).read_text(encoding="utf-8"))
    definition["pre_tokenizer"]["add_prefix_space"] = True
    (tmp_path / "prefixing.json").write_text(json.dumps(definition))
    with pytest.raises(ValueError, match="depend on text beyond"):
        count_tokens(documents(spark, []), str(tmp_path / "prefixing.json"))
