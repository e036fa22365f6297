"""Tests for the GRU byte tagger and the language identification built on it."""

import zlib

import numpy as np
import pytest
from kinetrace.llm import jobs
from kinetrace.llm.corpus import read_documents
from kinetrace.llm.gru import PADDING, ByteTagger
from kinetrace.llm.language import (
    identify_languages,
    filter_by_language_score,
    train_language_model,
)
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    SYLLABLES,
    documents,
    generate_text,
    rows_of,
)

LABELLED_ROWS = [
    (n, generate_text(60, n, lang), lang) for n, lang in enumerate(list(SYLLABLES) * 30)
]


def is_held_out(doc_id: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 4 == 2


def make_float64_tagger() -> ByteTagger:
    weights = ByteTagger.random(3, 2, np.random.default_rng(0)).weights
    return ByteTagger(*(weight.astype(float) for weight in weights))


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(documents(spark, LABELLED_ROWS), steps=50)


def test_gradients_match_finite_differences():
    tagger = make_float64_tagger()
    labels = np.array([0, 1])
    byte_ids = np.array([[1, 2, 0, 1, 2], [2, 2, 1, PADDING, PADDING]]).T
    _, gradients = tagger.loss_and_gradients(byte_ids, labels)
    for weight, gradient in zip(tagger.weights, gradients):
        for idx in np.ndindex(tuple(min(size, 4) for size in weight.shape)):
            losses = []
            for delta in (1e-6, -2e-6, 1e-6):
                weight[idx] += delta
                losses.append(tagger.loss_and_gradients(byte_ids, labels)[0])
            assert gradient[idx] == pytest.approx(
                (losses[0] - losses[1]) / 2e-6, abs=1e-7
            )


def test_tagger_is_bidirectional_and_ignores_padding():
    byte_ids = np.array([[1, 2, 3], [9, 2, 3], [1, 2, 9]]).T
    probs = make_float64_tagger().probabilities(byte_ids)
    assert len(set(probs[1, 0])) == 3
    padded = np.vstack([byte_ids, np.full((4, 3), PADDING)])
    np.testing.assert_allclose(make_float64_tagger().probabilities(padded)[:3], probs)


def test_predicts_from_full_text_and_labels_every_position(spark, model):
    prefix = generate_text(3000, 500, "cc")
    body = generate_text(9000, 501, "aa")
    (row,) = rows_of(
        identify_languages(documents(spark, [(1, f"{prefix} {body}")]), model, True)
    )
    body_fraction = len(body.encode()) / len(row["text"].encode())
    assert row["lang_pred"] == "aa" and row["score"] == pytest.approx(
        body_fraction, abs=0.05
    )
    starts = [passage["start"] for passage in row["lang_starts"]]
    langs = [passage["lang"] for passage in row["lang_starts"]]
    labels = np.repeat(langs, np.diff([*starts, len(row["text"])]))
    assert (
        np.mean(labels == np.repeat(["cc", "aa"], [len(prefix), len(body) + 1])) > 0.97
    )


def test_filter_on_unlabelled_corpus_drops_only_texts_without_letters(spark):
    docs = documents(
        spark, enumerate([generate_text(8, 601), "Ü", "12 + 3 = 15 😀", "", None])
    )
    filtered = filter_by_language_score(docs, train_language_model(docs))
    assert [row["doc_id"] for row in rows_of(filtered)] == [0, 1]


def test_sampled_training_is_independent_of_partitioning(spark):
    dfs = (
        documents(spark, LABELLED_ROWS).repartition(num_partitions)
        for num_partitions in (1, 7)
    )
    model_a, model_b = (train_language_model(df, max_windows=30, steps=2) for df in dfs)
    assert model_a.languages == tuple(SYLLABLES)
    np.testing.assert_array_equal(model_a.tagger.inputs, model_b.tagger.inputs)


def test_held_out_accuracy(spark, data_dir):
    labels = read_documents(spark, data_dir)
    predictions = jobs.language_id(spark, data_dir).join(labels, "doc_id").collect()
    assert all(row.held_out == is_held_out(row.doc_id) for row in predictions)
    assert (
        np.mean([row.lang_pred == row.lang for row in predictions if row.held_out])
        > 0.98
    )


def test_held_out_labels_do_not_leak_into_training(spark, make_corpus):
    rows = [
        (n, text, lang if is_held_out(n) else None) for n, text, lang in LABELLED_ROWS
    ]
    predictions = jobs.language_id(spark, make_corpus(rows)).collect()
    assert {(row.lang_pred, row.score) for row in predictions} == {("und", 0)}


def test_handles_edge_case_rows(spark, model):
    predictions = rows_of(
        identify_languages(documents(spark, EDGE_CASE_ROWS), model, passages=True)
    )
    assert len(predictions) == len(EDGE_CASE_ROWS)
    for row in predictions:
        has_letters = any(char.isalpha() for char in row["text"] or "")
        assert (row["lang_pred"] != "und") == has_letters == (0 < row["score"] <= 1)
