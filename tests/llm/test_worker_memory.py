"""Tests that Python workers receive small text batches and retain little memory after a task."""

import tracemalloc

import pyarrow as pa
from pyspark.sql.functions import lit, repeat

from kinetrace.llm.corpus import map_batches
from kinetrace.llm.jobs import WORD_TOKENIZER
from kinetrace.llm.tokenizer import TokenizerCodec
from kinetrace.session import BATCH_BYTES_SETTING
from tests.llm.brute_force import library_tokenizer


def test_batch_size_is_bounded_when_session_limit_is_unset(spark, setting):
    setting(BATCH_BYTES_SETTING, "8m")
    spark.conf.unset(BATCH_BYTES_SETTING)
    texts_df = spark.range(300, numPartitions=1).select(
        repeat(lit("x"), 100_000).alias("text")
    )
    sizes_df = map_batches(
        texts_df, lambda batch: [{"size": [batch.nbytes]}], "size bigint"
    )
    sizes = [row.size for row in sizes_df.collect()]
    assert sum(sizes) >= 30_000_000 and max(sizes) < 9 << 20


def test_word_cache_uses_little_python_heap_and_preserves_token_ids():
    reference_tokenizer = library_tokenizer(WORD_TOKENIZER)
    codec = TokenizerCodec(reference_tokenizer.to_str())
    words = [f"w{i}" for i in range(30_000)]
    codec.encode(pa.array([" ".join(words[::7])]))
    tracemalloc.start()
    try:
        codec.encode(pa.array([" ".join(words)]))
        retained_bytes, _ = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert retained_bytes < 1 << 20
    text = " ".join([*words[::-3], "unseen"])
    expected = reference_tokenizer.encode(text, add_special_tokens=False).ids
    assert codec.encode(pa.array([text])).to_pylist() == [expected]
