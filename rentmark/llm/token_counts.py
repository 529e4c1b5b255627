"""Compute exact token counts without encoding full documents.

The tokenizer runs once per distinct pre-token in the corpus. The resulting token counts are joined to each document's
pre-token frequencies and summed. Common pre-tokens, which would be hot keys, use a map-side join against a
size-limited broadcast table; the long tail uses a shuffle join.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentmark.llm.tables import text_or_empty
from rentmark.llm.texts import Words, iter_text_slices, segment_sums, make_text_udf
from rentmark.llm.tokenizing import broadcast_tokenizer, encoder_for
from rentmark.sources.scratch import checkpoint_to_parquet

_BYTES_PER_ENTRY = 16
_FREQUENCIES_SCHEMA = (
    "n_common bigint, rare array<struct<pre_token: string, frequency: int>>"
)


def _count_pre_tokens(
    cut: Callable[[pa.Array], Words], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        slice_pre_tokens, slice_counts = [], []
        for row_slice in iter_text_slices(batch["text"]):
            words = cut(batch["text"][row_slice])
            slice_pre_tokens.append(words.distinct)
            slice_counts.append(np.bincount(words.codes))
        merged = pa.concat_arrays(slice_pre_tokens).dictionary_encode()
        counts = np.bincount(
            merged.indices.to_numpy(), np.concatenate(slice_counts)
        ).astype(np.int64)
        yield pa.record_batch(
            {"pre_token": merged.dictionary.cast(pa.string()), "n_uses": counts}
        )


def _build_pre_token_vocabulary(docs: DataFrame, tokenizer: Broadcast) -> DataFrame:
    """Return each distinct ``pre_token`` with its corpus frequency (``n_uses``) and token count (``n_pieces``)."""
    count_occurrences = partial(_count_pre_tokens, encoder_for(tokenizer.value).cut)

    @F.arrow_udf("int")
    def count_pieces(pre_tokens: pa.Array) -> pa.Array:
        return encoder_for(tokenizer.value).encode_each(pre_tokens).value_lengths()

    counts_df = docs.select(text_or_empty().alias("text")).mapInArrow(
        count_occurrences, "pre_token string, n_uses bigint"
    )
    return (
        counts_df.groupBy("pre_token")
        .agg(F.sum("n_uses").alias("n_uses"))
        .withColumn("n_pieces", count_pieces("pre_token"))
    )


def _split_common(vocabulary: DataFrame, max_bytes: int) -> tuple[pa.Table, DataFrame]:
    """Split the vocabulary into the entries with the highest frequency per byte that fit in ``max_bytes``, and the rest."""
    entry_bytes = F.octet_length("pre_token") + _BYTES_PER_ENTRY
    bucket_col = F.floor(8 * F.log2(F.col("n_uses") / entry_bytes))
    is_common, total_bytes = F.lit(True), 0
    for bucket, bucket_bytes in sorted(
        vocabulary.groupBy(bucket_col).agg(F.sum(entry_bytes)).collect(), reverse=True
    ):
        total_bytes += bucket_bytes
        if total_bytes > max_bytes:
            is_common = bucket_col > bucket
            break
    return vocabulary.filter(is_common).drop(
        "n_uses"
    ).toArrow().combine_chunks(), vocabulary.filter(~is_common)


def _compute_frequencies(words: Words, common_vocab: pa.Table) -> tuple:
    """Return each text's token count from common pre-tokens and the frequencies of its rare pre-tokens."""
    packed_keys, frequency = np.unique(
        words.rows << 32 | words.codes, return_counts=True
    )
    rows = packed_keys >> 32
    codes = packed_keys & 0xFFFFFFFF
    vocab_indices = pc.index_in(words.distinct, common_vocab["pre_token"])
    n_pieces = (
        common_vocab["n_pieces"].take(vocab_indices).fill_null(-1).to_numpy()[codes]
    )
    is_rare = n_pieces < 0
    row_range = np.arange(len(words.bounds))
    rare_frequencies = pa.StructArray.from_arrays(
        [words.distinct.take(codes[is_rare]), pa.array(frequency[is_rare])],
        ["pre_token", "frequency"],
    )
    return (
        segment_sums(
            np.where(is_rare, 0, frequency * n_pieces), np.searchsorted(rows, row_range)
        ),
        pa.ListArray.from_arrays(
            np.searchsorted(rows[is_rare], row_range), rare_frequencies
        ),
    )


def count_tokens(
    docs: DataFrame, tokenizer_file: str, broadcast_bytes: int = 4 * 1024 * 1024
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` for each document.

    ``tokenizer_file`` is a ``tokenizers`` JSON file or a SentencePiece ``.model``. No BOS or EOS token is added. Special
    token strings in a text follow the library's behavior: one token for ``tokenizers``, plain text for SentencePiece.
    ``broadcast_bytes`` limits the size of the common pre-token table; it affects the query plan but never the counts.

    Rows are counted independently, so duplicate rows and null ids are preserved. A null or empty text has zero bytes
    and zero tokens.
    """
    tokenizer = broadcast_tokenizer(docs.sparkSession, tokenizer_file)
    common_vocab, rare_vocab = _split_common(
        checkpoint_to_parquet(_build_pre_token_vocabulary(docs, tokenizer)),
        broadcast_bytes,
    )
    vocab_broadcast = docs.sparkSession.sparkContext.broadcast(common_vocab)
    pre_tokenize = encoder_for(tokenizer.value).cut
    frequencies_udf = make_text_udf(
        lambda texts: _compute_frequencies(pre_tokenize(texts), vocab_broadcast.value),
        _FREQUENCIES_SCHEMA,
    )
    # Checkpoint the row numbers before using them as a join key, so a retried task cannot renumber rows.
    counts_df = checkpoint_to_parquet(
        docs.select(
            "doc_id",
            F.octet_length(text_or_empty()).cast("bigint").alias("n_bytes"),
            frequencies_udf(text_or_empty()).alias("found"),
        ).select(
            "doc_id",
            "n_bytes",
            "found.*",
            F.monotonically_increasing_id().alias("row_no"),
        )
    )
    rare_df = counts_df.select("row_no", F.inline("rare")).join(
        rare_vocab.hint("shuffle_hash"), "pre_token"
    )
    rare_counts_df = rare_df.groupBy("row_no").agg(
        F.sum(F.col("frequency").cast("bigint") * F.col("n_pieces")).alias("n_rare")
    )
    n_tokens = F.col("n_common") + F.coalesce("n_rare", F.lit(0))
    return counts_df.join(rare_counts_df, "row_no", "left").select(
        "doc_id", "n_bytes", n_tokens.alias("n_tokens")
    )
