"""Tests for the containment search against a brute-force comparison of all document-item pairs."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from kinetrace.llm import bloom, jobs
from kinetrace.llm.decontamination import (
    SearchConfig,
    find_contained_items,
    flag_contamination,
)
from tests.llm.brute_force import containment_scores
from tests.llm.samples import BENCHMARK_SCHEMA, documents, generate_text


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    members, non_members = np.random.default_rng(0).integers(
        0, 2**64, (2, 5000), np.uint64
    )
    bloom_filter = bloom.build_bloom_filter(
        spark.createDataFrame(pa.table({"hash": members.view(np.int64)}))
    )
    assert len(bloom.probe_bloom_filter(bloom_filter.value, members)) == 5000
    assert len(bloom.probe_bloom_filter(bloom_filter.value, non_members)) < 5


@pytest.mark.parametrize(
    ("threshold", "address_bits"), [(0.8, bloom.MAX_ADDRESS_BITS), (0.5, 7)]
)
def test_finds_edited_and_split_items_of_varying_length(
    spark, monkeypatch, threshold, address_bits
):
    monkeypatch.setattr(bloom, "MAX_ADDRESS_BITS", address_bits)
    rng = random.Random(0)
    sizes = [2, 4, 5, 6, 9, 14, 14, 24, 40, 90, 300, 1200]
    items = {
        item_id: generate_text(size, item_id, "cc")
        for item_id, size in enumerate(sizes)
    }
    items[99] = items[5].upper()
    docs = {}
    for doc_id in range(120):
        words = items[doc_id % len(sizes)].split()
        words = words[: len(words) - rng.randint(0, len(words) // 3)]
        split_idx = rng.randint(0, len(words))
        parts = [
            generate_text(rng.choice([1, 50, 3000]), 1000 + doc_id),
            "!! | ".join(words[split_idx:]),
        ]
        docs[doc_id] = "\n".join(
            [
                *parts,
                generate_text(200, 2000 + doc_id),
                " ".join(words[: split_idx + 4]),
            ]
        )
    benchmark = documents(spark, items.items(), BENCHMARK_SCHEMA)
    actual = find_contained_items(
        documents(spark, docs.items()), benchmark, SearchConfig(5, threshold)
    )
    expected = containment_scores(docs, items, threshold)
    assert {
        (row.doc_id, row.item_id): row.containment for row in actual.collect()
    } == expected
    assert 30 < len(expected) < 130 and min(expected.values()) < threshold + 0.01


def test_job_matches_brute_force(spark, corpus, texts):
    items = zip(*pq.read_table(f"{corpus}/benchmark.parquet").to_pydict().values())
    scores = containment_scores(
        {row_idx: text for row_idx, (_, text) in enumerate(texts)}, dict(items)
    )

    def build_expected_row(row_idx):
        matches = sorted(
            (-score, item)
            for (doc_idx, item), score in scores.items()
            if doc_idx == row_idx
        )
        neg_score, item_id = matches[0] if matches else (0, None)
        return texts[row_idx][0], bool(matches), len(matches), item_id, -neg_score

    actual = Counter(
        map(tuple, jobs.benchmark_decontamination(spark, corpus).collect())
    )
    assert scores and actual == Counter(map(build_expected_row, range(len(texts))))


def test_empty_benchmark_flags_no_documents(spark):
    docs = documents(spark, [(1, generate_text(50, 0))])
    benchmark = documents(spark, [], BENCHMARK_SCHEMA)
    assert flag_contamination(docs, benchmark).collect() == [(1, False, 0, None, 0)]
