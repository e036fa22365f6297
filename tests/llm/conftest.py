"""Corpus fixtures for the LLM tests."""

import pyarrow.parquet as pq
import pytest

from tests.llm.samples import (
    BENCHMARK_SCHEMA,
    EDGE_CASE_ITEMS,
    EDGE_CASE_ROWS,
    arrow_table,
)


@pytest.fixture(scope="session")
def make_corpus(tmp_path_factory):
    def make(rows: list[tuple], benchmark_items: list[tuple] = ()) -> str:
        corpus_dir = tmp_path_factory.mktemp("corpus")
        pq.write_table(arrow_table(rows), corpus_dir / "documents.parquet")
        pq.write_table(
            arrow_table(benchmark_items, BENCHMARK_SCHEMA),
            corpus_dir / "benchmark.parquet",
        )
        return str(corpus_dir)

    return make


@pytest.fixture(scope="session")
def odd_corpus(make_corpus) -> str:
    return make_corpus(EDGE_CASE_ROWS, EDGE_CASE_ITEMS)


@pytest.fixture(params=["tiny_dir", "odd_corpus"])
def corpus(request) -> str:
    """Parametrize a test over the sample corpus and the edge-case corpus."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def texts(corpus) -> list[tuple]:
    """Return ``(doc_id, text)`` for every row of ``corpus``."""
    table = pq.read_table(f"{corpus}/documents.parquet")
    return list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))
