"""Tests for tree-merge BPE encoding, decoding and the compressed token store."""

import json
import random
import zlib
from collections import Counter
from functools import cache
from itertools import accumulate

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from py4j.protocol import Py4JJavaError
from pyspark.errors import PythonException
from pyspark.sql.functions import col

from kinetrace.llm import jobs
from kinetrace.llm.bpe import (
    EncodedChunk,
    concatenate_all,
    decode_documents,
    encode_documents,
    split_into_leaves,
)
from kinetrace.llm.corpus import read_documents
from kinetrace.llm.jobs import BYTE_TOKENIZER, WORD_TOKENIZER
from kinetrace.llm.token_store import read_token_store, write_token_store
from kinetrace.llm.tokenizer import TokenizerCodec, BroadcastTokenizer
from tests.llm.brute_force import (
    library_tokenizer,
    pack_little_endian,
    sha256,
    token_ids,
)
from tests.llm.samples import documents, generate_text

PARAMETRIZE_TOKENIZERS = pytest.mark.parametrize(
    "name", [WORD_TOKENIZER, BYTE_TOKENIZER]
)
FRAGMENTS = [
    *"the re ing 's 'll ' s . , !! ; 12 é ß × я İ Σ 漢 😀 <|endoftext|> <|startoftext|> <|".split(),
    *" \n\t\u00a0\u0085\u2003\u0301\u0316\u1100\u1161\u11a8\x00",
]
EDGE_CASE_TEXTS = {
    "unsplit": generate_text(3000, 0).replace(" ", ""),
    "periodic": "a" * 5001,
    "pairs": "x" + "ab" * 3000,
    "gap": "a" + " " * 3000 + "b" + "\n" * 1500 + "c",
    "marks": generate_text(200, 1)
    + "a"
    + "\u0316" * 2000
    + "\u0301 "
    + generate_text(200, 2),
    "quotes": "'" * 999 + "s" + "'s" * 999,
    "special": "<|endoftext|>" * 300,
    "mixed": "".join(random.Random(0).choices(FRAGMENTS, k=9000)),
}


@cache
def codec(name: str) -> TokenizerCodec:
    return TokenizerCodec(library_tokenizer(name).to_str())


def encode_by_tree_merge(
    encoder: TokenizerCodec, text: str, leaf_chars: int
) -> list[int]:
    leaves = split_into_leaves(text, leaf_chars)
    id_lists = encoder.encode(pa.array(leaves))
    chunks = [
        EncodedChunk(leaf, ids.values.to_numpy()) for leaf, ids in zip(leaves, id_lists)
    ]
    return concatenate_all(encoder, chunks).ids.tolist()


@PARAMETRIZE_TOKENIZERS
@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=2)).map("".join))
)
def test_batch_encode_and_decode_match_reference_tokenizer(name, texts):
    id_lists = codec(name).encode(pa.array(texts, pa.string()))
    assert id_lists.to_pylist() == [token_ids(name, text) for text in texts]
    decoded = library_tokenizer(name).decode_batch(
        id_lists.to_pylist(), skip_special_tokens=False
    )
    assert codec(name).decode(id_lists).to_pylist() == decoded


def test_encodes_whole_text_when_tokens_may_span_words():
    config = json.loads(library_tokenizer(BYTE_TOKENIZER).to_str())
    config["pre_tokenizer"]["add_prefix_space"] = True
    ids = TokenizerCodec(json.dumps(config)).encode(pa.array(["one, two"])).to_pylist()
    assert ids == [token_ids(BYTE_TOKENIZER, " one, two")]


@PARAMETRIZE_TOKENIZERS
@pytest.mark.parametrize("case", EDGE_CASE_TEXTS)
@pytest.mark.parametrize("leaf_chars", [37, 700])
def test_tree_merge_matches_whole_text_encoding(name, case, leaf_chars):
    assert encode_by_tree_merge(
        codec(name), EDGE_CASE_TEXTS[case], leaf_chars
    ) == token_ids(name, EDGE_CASE_TEXTS[case])


def test_merging_text_without_spaces_reencodes_only_small_windows(monkeypatch):
    encoder, window_sizes = codec(WORD_TOKENIZER), []
    leaves = split_into_leaves(generate_text(20_000, 0).replace(" ", ""), 8000)
    chunks = [
        EncodedChunk(leaf, encoder.encode_plainly([leaf]).values.to_numpy())
        for leaf in leaves
    ]
    original_encode = encoder.encode_plainly
    monkeypatch.setattr(
        encoder,
        "encode_plainly",
        lambda texts: window_sizes.extend(map(len, texts)) or original_encode(texts),
    )
    concatenate_all(encoder, chunks)
    assert len(window_sizes) == 3 * (len(leaves) - 1) and max(window_sizes) == 512


def test_byte_level_round_trip_across_multiple_tasks(spark):
    texts = [*EDGE_CASE_TEXTS.values(), "short", "", None]
    rows = [*enumerate(texts), (0, texts[0]), (None, texts[1])]
    tokenizer = BroadcastTokenizer.load(spark, BYTE_TOKENIZER)
    encoded_df = encode_documents(documents(spark, rows), tokenizer, leaf_chars=900)
    actual = decode_documents(encoded_df, tokenizer).collect()
    assert Counter(
        (row.doc_id, tuple(row.ids), row.decoded) for row in actual
    ) == Counter(
        (doc_id, tuple(token_ids(BYTE_TOKENIZER, text)), text or "")
        for doc_id, text in rows
    )


def test_round_trip_job_matches_reference_tokenizer(spark, corpus, texts):
    def build_expected_row(doc_id, text):
        ids = token_ids(WORD_TOKENIZER, text)
        decoded = library_tokenizer(WORD_TOKENIZER).decode(
            ids, skip_special_tokens=False
        )
        return doc_id, len(ids), sha256(pack_little_endian(ids)), sha256(decoded)

    actual = Counter(map(tuple, jobs.bpe_round_trip(spark, corpus).collect()))
    assert actual == Counter(build_expected_row(*row) for row in texts)


def test_token_files_read_back_in_order(spark, corpus, texts, setting):
    def build_expected_row(doc_id, text):
        ids = [*token_ids(BYTE_TOKENIZER, text), 2]
        return doc_id, len(ids), zlib.crc32(pack_little_endian(ids))

    setting("spark.sql.execution.arrow.maxRecordsPerBatch", 5)
    actual = jobs.token_files(spark, corpus).orderBy("start").collect()
    assert Counter((r.doc_id, r.n_tokens, r.ids_crc32) for r in actual) == Counter(
        build_expected_row(*row) for row in texts
    )
    doc_ids = [row.doc_id for row in actual]
    assert doc_ids == sorted(doc_ids, key=lambda doc_id: (doc_id is None, doc_id))
    assert [row.start for row in actual] == [
        0,
        *accumulate(row.n_tokens for row in actual[:-1]),
    ]


@pytest.mark.parametrize("hot_id, spellings", [(None, 600), (150, 1)])
def test_skewed_doc_id_is_distributed_across_shards(
    spark, tmp_path, setting, hot_id, spellings
):
    setting("spark.sql.shuffle.partitions", 8)
    rows = [(n, f"text {n}") for n in range(300)]
    rows += [(hot_id, f"copy {n % spellings}") for n in range(600)]
    tokenizer = BroadcastTokenizer.load(spark, BYTE_TOKENIZER)
    write_token_store(documents(spark, rows), tokenizer, str(tmp_path), end_id=2)
    shard_sizes = Counter(pq.read_table(tmp_path / "index")["shard"].to_pylist())
    assert max(shard_sizes.values()) < len(rows) / 4

    setting("spark.sql.shuffle.partitions", 3)
    actual = read_token_store(spark, str(tmp_path)).orderBy("start").collect()
    assert Counter((row.doc_id, *row.ids) for row in actual) == Counter(
        (doc_id, *token_ids(BYTE_TOKENIZER, text), 2) for doc_id, text in rows
    )
    doc_ids = [row.doc_id for row in actual]
    assert doc_ids == sorted(doc_ids, key=lambda doc_id: (doc_id is None, doc_id))
    assert [row.start for row in actual] == [
        0,
        *accumulate(row.n_tokens for row in actual[:-1]),
    ]


def test_token_store_supports_random_access_and_detects_corruption(
    spark, data_dir, tmp_path
):
    docs_df = read_documents(spark, data_dir)
    tokenizer = BroadcastTokenizer.load(spark, BYTE_TOKENIZER)
    root = tmp_path / "with space"
    manifest = write_token_store(docs_df, tokenizer, str(root), end_id=70_000)
    dictionary = (root / "dictionary.zstd").read_bytes()
    assert (manifest.id_bytes, manifest.dictionary_sha256) == (4, sha256(dictionary))
    assert zstandard.ZstdCompressionDict(dictionary).dict_id() != 0

    index = pq.read_table(root / "index").sort_by("n_tokens").to_pylist()
    decompressor = zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(dictionary))
    texts = dict(docs_df.select("doc_id", "text").collect())
    size_without_dict = 0
    for entry in index[:200]:
        shard = root / "shards" / f"{entry['shard']:05d}.bin"
        ids = [*token_ids(BYTE_TOKENIZER, texts[entry["doc_id"]]), 70_000]
        frame = shard.read_bytes()[entry["offset"] :][: entry["length"]]
        assert decompressor.decompress(frame) == pack_little_endian(ids)
        size_without_dict += len(zstandard.compress(pack_little_endian(ids)))
    assert sum(entry["length"] for entry in index[:200]) < 0.9 * size_without_dict

    filtered_df = read_token_store(spark, str(root), col("doc_id") == entry["doc_id"])
    assert [row.ids for row in filtered_df.collect()] == [ids]
    with pytest.raises(Py4JJavaError, match="exists"):
        write_token_store(docs_df.limit(1), tokenizer, str(root), end_id=2)
    shard.write_bytes(
        shard.read_bytes().replace(frame, frame[:-1] + bytes([frame[-1] ^ 1]))
    )
    with pytest.raises(PythonException, match="checksum"):
        read_token_store(spark, str(root)).collect()
