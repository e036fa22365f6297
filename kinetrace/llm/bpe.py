"""Byte-pair encoding (BPE) of arbitrarily long texts using a tree merge, and decoding.

A long text is split in half recursively, ignoring word boundaries, and the leaf chunks are encoded
by separate tasks. Adjacent chunks are then merged pairwise up the tree. Tokens near a chunk
boundary may be wrong, so a window around it is re-encoded and doubled until it exactly matches the
tokens on both sides. This is sufficient because a BPE sequence is correct if every pair of adjacent
tokens is (Berglund and van der Merwe 2023). In the worst case the window covers both chunks.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_repeat,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    explode,
    octet_length,
    sort_array,
    struct,
)

from kinetrace.llm.corpus import (
    Columns,
    bounded_slices,
    document_key,
    map_batches,
    sanitized_text,
)
from kinetrace.llm.tokenizer import (
    TokenizerCodec,
    BroadcastTokenizer,
    build_id_list_array,
    packed,
)
from kinetrace.session import ship_package, shuffle_partitions

LEAF_CHARS = 1 << 15
INITIAL_WINDOW_SIZE = 256
# All output formats combined take five times the size of the input text.
TEXT_BATCH_BYTES = 1 << 20
# Exceeds the length of a special token's text and any pre-tokenizer's lookahead or lookbehind.
MIN_MATCHING_TOKENS = 24
OUTPUT_TYPES = {"ids": "array<int>", "packed": "binary", "decoded": "string"}


class EncodedChunk(NamedTuple):
    """A chunk of text and its token ids when encoded in isolation."""

    text: str
    ids: np.ndarray


def _skip_combining_marks(text: str, position: int, step: int) -> int:
    """Return the nearest position in direction ``step`` that does not split off a combining mark.

    Unicode normalisation can move combining marks a long way.
    """
    while 0 < position < len(text) and unicodedata.category(text[position]).startswith(
        "M"
    ):
        position += step
    return min(max(position, 0), len(text))


def split_into_leaves(text: str, leaf_chars: int) -> list[str]:
    """Split ``text`` in half recursively and return the leaf chunks in order."""
    middle = _skip_combining_marks(text, len(text) // 2, 1)
    if len(text) <= leaf_chars or middle == len(text):
        return [text]
    return split_into_leaves(text[:middle], leaf_chars) + split_into_leaves(
        text[middle:], leaf_chars
    )


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    min_length = min(len(left), len(right))
    return int(np.argmax(np.append(left[:min_length] != right[:min_length], True)))


def _stable_prefix_length(
    chunk_ids: np.ndarray, tail_ids: np.ndarray, window_ids: np.ndarray
) -> int | None:
    """Count the leading window ids unchanged by a merge; None if too few match ``chunk_ids``.

    ``tail_ids`` encodes the chunk's tail alone, and ``window_ids`` that tail plus the following text.
    """
    unchanged = _common_prefix_length(tail_ids, window_ids)
    matched = _common_prefix_length(chunk_ids[::-1], tail_ids[::-1])
    return (
        unchanged
        if unchanged + matched - len(tail_ids) >= MIN_MATCHING_TOKENS
        else None
    )


def concatenate(
    codec: TokenizerCodec, left: EncodedChunk, right: EncodedChunk
) -> EncodedChunk:
    """Merge two adjacent chunks, re-encoding the text around their boundary."""
    window_size = INITIAL_WINDOW_SIZE
    while True:
        tail = left.text[
            _skip_combining_marks(left.text, len(left.text) - window_size, -1) :
        ]
        head = right.text[: _skip_combining_marks(right.text, window_size, 1)]
        encoded = codec.encode_plainly([tail, head, tail + head])
        tail_ids, head_ids, window_ids = (ids.values.to_numpy() for ids in encoded)
        prefix_len = suffix_len = 0
        if len(tail) < len(left.text):
            prefix_len = _stable_prefix_length(left.ids, tail_ids, window_ids)
        if len(head) < len(right.text):
            suffix_len = _stable_prefix_length(
                right.ids[::-1], head_ids[::-1], window_ids[::-1]
            )
        if (
            prefix_len is not None
            and suffix_len is not None
            and prefix_len + suffix_len <= len(window_ids)
        ):
            left_ids = left.ids[: len(left.ids) - len(tail_ids) + prefix_len]
            right_ids = right.ids[len(head_ids) - suffix_len :]
            ids = np.concatenate(
                [
                    left_ids,
                    window_ids[prefix_len : len(window_ids) - suffix_len],
                    right_ids,
                ]
            )
            return EncodedChunk(left.text + right.text, ids)
        window_size *= 2


def concatenate_all(
    codec: TokenizerCodec, leaves: Sequence[EncodedChunk]
) -> EncodedChunk:
    """Merge encoded leaf chunks pairwise into the encoding of the full text."""
    if len(leaves) == 1:
        return leaves[0]
    halves = leaves[: len(leaves) // 2], leaves[len(leaves) // 2 :]
    return concatenate(codec, *(concatenate_all(codec, half) for half in halves))


def _build_output_columns(
    codec: TokenizerCodec, ids: pa.ListArray, forms: Sequence[str]
) -> Columns:
    converters = {"ids": lambda x: x, "packed": packed, "decoded": codec.decode}
    return {
        "n_tokens": ids.value_lengths(),
        **{form: converters[form](ids) for form in forms},
    }


def _encode_rows(
    batch: pa.RecordBatch, tokenizer: BroadcastTokenizer, forms: Sequence[str]
) -> Iterator[Columns]:
    codec = tokenizer.codec
    for row_slice in bounded_slices(
        pc.binary_length(batch["text"]).to_numpy(), TEXT_BATCH_BYTES
    ):
        columns = dict(zip(batch.column_names, batch[row_slice].columns))
        yield columns | _build_output_columns(
            codec, codec.encode(columns["text"].cast(pa.string())), forms
        )


def _explode_leaves(batch: pa.RecordBatch, leaf_chars: int) -> Iterator[Columns]:
    for row, text in enumerate(batch["text"]):
        leaves = split_into_leaves(text.as_py(), leaf_chars)
        doc_keys = batch["owner"].take(np.full(len(leaves), row))
        yield {"owner": doc_keys, "leaf_no": np.arange(len(leaves)), "text": leaves}


def _join_leaves(
    batch: pa.RecordBatch, tokenizer: BroadcastTokenizer, forms: Sequence[str]
) -> Iterator[Columns]:
    codec = tokenizer.codec
    for row, leaves in enumerate(batch["leaves"]):
        chunks = [
            EncodedChunk(leaf["text"].as_py(), leaf["ids"].values.to_numpy())
            for leaf in leaves
        ]
        ids = concatenate_all(codec, chunks).ids
        columns = _build_output_columns(
            codec, build_id_list_array(np.array([0, len(ids)]), ids), forms
        )
        yield {"owner": batch["owner"][row : row + 1], **columns}


def encode_documents(
    docs_df: DataFrame,
    tokenizer: BroadcastTokenizer,
    forms: Sequence[str] = ("ids",),
    leaf_chars: int = LEAF_CHARS,
) -> DataFrame:
    """Encode each row's full text and return ``doc_id``, ``n_tokens`` and the requested ``forms``.

    The output formats are ``ids``, ``packed`` (the ids as little-endian 32-bit integers) and
    ``decoded`` (the text decoded from them). The ids match the tokenizer library's output for the
    unsplit text, regardless of ``leaf_chars``. No special tokens are added, but one that appears
    literally in a text is mapped to its id. Only texts longer than one leaf are shuffled.

    A null or empty text has no ids and decodes to the empty string. Duplicate rows, duplicate
    document ids and null document ids each keep their own output row. Other columns are ignored,
    and an empty input gives an empty result.
    """
    if leaf_chars < 1 or not set(forms) <= OUTPUT_TYPES.keys():
        raise ValueError(
            f"leaf_chars must be positive and forms among {sorted(OUTPUT_TYPES)}"
        )
    output_ddl = ", ".join(
        ["n_tokens bigint", *(f"{form} {OUTPUT_TYPES[form]}" for form in forms)]
    )
    texts_df = docs_df.select(
        col("doc_id").cast("bigint"), sanitized_text().alias("text")
    )
    is_long = octet_length("text") > leaf_chars
    encode = partial(_encode_rows, tokenizer=tokenizer, forms=forms)
    short_df = map_batches(
        texts_df.filter(~is_long), encode, f"doc_id bigint, {output_ddl}"
    )

    # Deduplicate before encoding so that the leaves of duplicate rows cannot skew one group.
    distinct_df = texts_df.filter(is_long).groupBy("doc_id", "text").count()
    keyed_df = distinct_df.select(
        struct("doc_id", document_key(), "count").alias("owner"), "text"
    )
    key_ddl = f"owner {keyed_df.schema['owner'].dataType.simpleString()}"
    leaf_ddl = f"{key_ddl}, leaf_no int, text string"
    leaves_df = map_batches(
        keyed_df, partial(_explode_leaves, leaf_chars=leaf_chars), leaf_ddl
    )
    repartitioned_df = leaves_df.repartition(
        shuffle_partitions(docs_df.sparkSession), "owner", "leaf_no"
    )
    grouped_df = (
        map_batches(
            repartitioned_df,
            partial(encode, forms=["ids"]),
            f"{leaf_ddl}, ids array<int>",
        )
        .groupBy("owner")
        .agg(sort_array(collect_list(struct("leaf_no", "text", "ids"))).alias("leaves"))
    )
    merge_leaves = partial(_join_leaves, tokenizer=tokenizer, forms=forms)
    long_df = map_batches(
        grouped_df, merge_leaves, f"{key_ddl}, {output_ddl}"
    ).withColumn(
        "doc_id", explode(array_repeat("owner.doc_id", col("owner.count").cast("int")))
    )
    return short_df.unionByName(long_df.drop("owner"))


def decode_documents(encoded_df: DataFrame, tokenizer: BroadcastTokenizer) -> DataFrame:
    """Decode the ``ids`` column into a ``decoded`` column; null ids give the empty string."""

    def decode(ids: pa.Array) -> pa.Array:
        return tokenizer.codec.decode(ids)

    ship_package(encoded_df.sparkSession)
    ids = coalesce("ids", array()).cast(OUTPUT_TYPES["ids"])
    return encoded_df.withColumn("decoded", arrow_udf(decode, "string")(ids))
