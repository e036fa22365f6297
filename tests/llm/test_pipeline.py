"""End-to-end pipeline tests, plus operator handling of empty tables and extra columns."""

import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext
from pyspark.sql.functions import lit

import corpus_pipeline
from kinetrace import cli
from kinetrace.llm import jobs
from kinetrace.llm.corpus import DOCUMENT_TYPES
from kinetrace.llm.quality import drop_low_quality
from kinetrace.llm.simhash import drop_near_duplicates, near_duplicate_groups
from kinetrace.llm.substrings import remove_repeated_units
from tests.llm.brute_force import token_ids
from tests.llm.samples import (
    CONFLICTING_COLUMNS,
    BENCHMARK_TEXT,
    EDGE_CASE_ROWS,
    SHARED_TEXT,
    documents,
    generate_text,
    rows_of,
)


def read_stage_rows(output_dir) -> dict[str, list[dict]]:
    return {
        name: pq.read_table(output_dir / name).sort_by("doc_id").to_pylist()
        for name, _ in corpus_pipeline.STAGES
    }


def test_each_stage_removes_only_its_target_content(spark, make_corpus, tmp_path):
    essay = generate_text(4000, 50)
    footer = generate_text(20, 51, line_words=10)
    clean_rows = [
        (n, generate_text(90, n, lang, 30), lang)
        for n, lang in enumerate(["aa", "bb"] * 15)
    ]
    clean_rows += [(30, essay, "aa"), (31, f"{generate_text(60, 52)}\n{footer}", None)]
    dirty_rows = [
        (40, "1234 5678", "aa"),
        (41, clean_rows[0][1], "aa"),
        (42, f"{generate_text(60, 53)}\n{footer}", "aa"),
        (43, f"{essay.capitalize()} then", "aa"),
        (
            44,
            f"{generate_text(300, 54)} {BENCHMARK_TEXT} {generate_text(300, 55)}",
            "aa",
        ),
    ]
    result_df = corpus_pipeline.run(
        spark,
        make_corpus(clean_rows + dirty_rows, [(1, BENCHMARK_TEXT)]),
        str(tmp_path),
    )
    stages = read_stage_rows(tmp_path)
    remaining_ids = [
        [row["doc_id"] for row in rows[len(clean_rows) :]] for rows in stages.values()
    ]
    assert remaining_ids == [[41, 42, 43, 44], [42, 43, 44], [42, 44], [42], [42]]
    assert all(
        list(rows[0]) == list(DOCUMENT_TYPES) for rows in list(stages.values())[:-1]
    )
    assert stages["benchmark_decontamination"][-1]["n_chars"] == len(
        generate_text(60, 53)
    )
    texts = [*(text for _, text, _ in clean_rows), generate_text(60, 53)]
    expected = [token_ids(jobs.WORD_TOKENIZER, text) for text in texts]
    assert [row["ids"] for row in rows_of(result_df)] == expected


def test_pipeline_handles_edge_case_rows(spark, odd_corpus, tmp_path):
    corpus_pipeline.run(spark, odd_corpus, str(tmp_path))
    doc_ids = [row["doc_id"] for row in read_stage_rows(tmp_path)["bpe_encoding"]]
    assert [doc_id for doc_id in doc_ids if doc_id not in (4, 9, 10)] == [
        -5,
        5,
        7,
        7,
        2**62,
        None,
    ]


@pytest.mark.parametrize(
    "job",
    [
        jobs.substring_dedup,
        jobs.secret_scan,
        jobs.simhash_near_dedup,
        jobs.quality_rules,
        jobs.bpe_round_trip,
        jobs.line_dedup,
        jobs.pii_pseudonyms,
        jobs.benchmark_decontamination,
        jobs.token_files,
        jobs.language_id,
        corpus_pipeline.run,
    ],
)
def test_empty_table_returns_no_rows(spark, make_corpus, job):
    result_df = job(spark, make_corpus([], [(1, BENCHMARK_TEXT)]))
    assert result_df.collect() == [] and result_df.dtypes[0] == ("doc_id", "bigint")


@pytest.mark.parametrize("broadcast_keys", [1000, 0])
def test_near_dedup_keeps_one_row_per_duplicate_group(
    spark, monkeypatch, broadcast_keys
):
    monkeypatch.setattr("kinetrace.llm.corpus.MAX_BROADCAST_KEYS", broadcast_keys)
    rows = [
        (None, SHARED_TEXT),
        (3, SHARED_TEXT),
        (2, SHARED_TEXT),
        (2, SHARED_TEXT),
        (5, None),
        (4, " "),
        (6, BENCHMARK_TEXT),
    ]
    deduplicated = rows_of(drop_near_duplicates(documents(spark, rows)))
    assert [(row["doc_id"], row["text"]) for row in deduplicated] == [
        (2, SHARED_TEXT),
        (4, " "),
        (6, BENCHMARK_TEXT),
    ]


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES[1:])
def test_downstream_stages_handle_unfiltered_edge_case_rows(
    spark, odd_corpus, name, stage
):
    extra_columns = {column: lit("mine") for column in CONFLICTING_COLUMNS.split()}
    result_df = stage(
        spark, documents(spark, EDGE_CASE_ROWS).withColumns(extra_columns), odd_corpus
    )
    dropped_counts = {
        "line_dedup": 2,
        "simhash_near_dedup": 6,
        "benchmark_decontamination": 1,
    }
    assert len(result_df.collect()) == len(EDGE_CASE_ROWS) - dropped_counts.get(name, 0)


def test_jobs_run_from_the_command_line(spark, odd_corpus, tmp_path):
    cli.main(
        ["secret_scan", odd_corpus, "--save", str(tmp_path / "result")], modules=[jobs]
    )
    assert pq.read_table(tmp_path / "result").num_rows == len(EDGE_CASE_ROWS)
    assert len(cli.discover_jobs([jobs])) == 10


@pytest.mark.parametrize("operator", [remove_repeated_units, near_duplicate_groups])
def test_result_is_unchanged_when_tasks_retry_with_reordered_rows(spark, operator):
    def fail_then_reverse(batches):
        for batch in batches:
            if TaskContext.get().attemptNumber() == 0:
                yield batch[:2]
                raise RuntimeError("executor lost")
            yield batch.take(list(reversed(range(batch.num_rows))))

    docs_df = documents(spark, [(n, generate_text(60, n % 7)) for n in range(20)])
    assert rows_of(
        operator(docs_df.mapInArrow(fail_then_reverse, docs_df.schema))
    ) == rows_of(operator(docs_df))
