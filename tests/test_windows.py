"""Tests for data splits, folds, noise, stored-network scoring and window job outputs."""

import math

import numpy as np
import pandas as pd
import pytest

from kinetrace.operators import splits
from kinetrace.operators.windows import DesignSpec, perturb, segment_signal
from kinetrace.plans import windows
from tests import brute_force
from tests.support import frame, stack_vectors, report, load_usable_windows


def test_shuffle_is_permutation_uncorrelated_with_input_order(spark, data_dir):
    shuffled = frame(windows.shuffle_rows(spark, data_dir), "row_id")
    assert sorted(shuffled.shuffle_no) == list(range(len(shuffled)))
    assert (shuffled.batch_no == shuffled.shuffle_no // 32).all()
    assert abs(np.corrcoef(shuffled.index, shuffled.shuffle_no)[0, 1]) < 0.2
    assert (shuffled.shuffle_no.diff() == 1).mean() < 0.05


def test_holdout_split_assigns_one_fifth_to_test_set(spark, any_dir):
    split = frame(windows.holdout_split(spark, any_dir), "row_id")
    assert len(split) == len(pd.read_parquet(f"{any_dir}/train_windows.parquet"))
    assert (split.subset == "test").sum() == math.ceil(len(split) / 5)


@pytest.mark.parametrize(
    ("size", "tested"), [(0, 0), (1, 1), (30, 3), (70, 7), (8528, 853)]
)
def test_holdout_size_rounds_up_without_floating_point_error(spark, size, tested):
    assert (
        splits.hold_out(spark.range(size), 0.1, "id").where("held_out").count()
        == tested
    )


def test_three_way_split_and_client_shards_have_exact_sizes(spark):
    subsets_df = splits.split_subsets(spark.range(41), 0.2, validate=True, key="id")
    assert dict(subsets_df.groupBy("subset").count().collect()) == {
        "train": 32,
        "valid": 4,
        "test": 5,
    }
    shards_df = splits.assign_client_shards(spark.range(10), 4, "id")
    assert dict(shards_df.groupBy("client_no").count().collect()) == {
        0: 3,
        1: 3,
        2: 2,
        3: 2,
    }


def test_folds_are_balanced_per_label_and_overall(spark, any_dir):
    folds = frame(windows.stratified_folds(spark, any_dir), "row_id")
    for _, repeat in folds.groupby("repeat_no"):
        counts = pd.crosstab(repeat.label, repeat.fold_no).to_numpy()
        assert counts.shape[1] == 10
        assert np.ptp(counts, axis=1).max() <= 1 and np.ptp(counts.sum(axis=0)) <= 1
    by_repeat = folds.pivot(index="row_id", columns="repeat_no", values="fold_no")
    assert (by_repeat[0] == by_repeat[1]).mean() < 0.2


@pytest.mark.parametrize(
    "operator", [splits.shuffle_order, splits.hold_out, splits.assign_folds, perturb]
)
def test_random_operators_depend_on_seed_not_partitioning(spark, setting, operator):
    df = spark.range(300).selectExpr(
        "id row_id", "int(id % 3) label", "array(0D, 1D) features"
    )
    baseline = sorted(operator(df.coalesce(1)).collect())
    setting("spark.sql.shuffle.partitions", 3)
    assert sorted(operator(df.repartition(7)).collect()) == baseline
    assert sorted(operator(df, seed=1).collect()) != baseline


def test_noise_is_independent_and_gaussian(spark, data_dir):
    clean = load_usable_windows(data_dir)
    noisy = frame(windows.add_noise(spark, data_dir), "row_id").set_index("row_id")
    noise = stack_vectors(noisy.features[clean.row_id]) - stack_vectors(clean.features)
    assert noise.mean() == pytest.approx(0, abs=0.002)
    assert noise.std() == pytest.approx(0.1, abs=0.002)
    assert (np.abs(noise) < 0.1).mean() == pytest.approx(0.683, abs=0.01)
    for current, lagged in ((noise[1:], noise[:-1]), (noise[:, 1:], noise[:, :-1])):
        assert abs(np.corrcoef(current.ravel(), lagged.ravel())[0, 1]) < 0.02


def test_noise_preserves_missing_and_infinite_values(spark):
    vectors = [None, [], [None, math.nan, -math.inf, 1.0], [1.0]]
    df = spark.createDataFrame(
        list(enumerate(vectors)), "row_id long, features array<double>"
    )
    missing, empty, mixed, single = (
        row.features for row in perturb(df.coalesce(1)).collect()
    )
    assert missing is None and empty == []
    assert mixed[0] is None and math.isnan(mixed[1]) and mixed[2] == -math.inf
    assert len({1.0, mixed[3], single[0]}) == 3


def test_design_vector_concatenates_window_then_lags_then_leads(spark):
    df = spark.range(3).selectExpr(
        "id row_id", "1 subject", "array(id * 10D) features", "1 flag"
    )
    middle_row = (
        DesignSpec(lags=1, leads=1).vectors(df, "design").where("row_id = 1").first()
    )
    assert middle_row.design == [10, 1, 0, 1, 20, 1]


def test_segmentation_slices_per_channel_and_requires_divisible_width(spark, data_dir):
    df = spark.range(1).selectExpr("sequence(1, 8) AS signal")
    segments_df = segment_signal(df, "signal", width=8, length=2, channels=2)
    assert [row.segment for row in segments_df.collect()] == [
        [1, 2, 5, 6],
        [3, 4, 7, 8],
    ]
    with pytest.raises(ValueError, match="do not divide"):
        windows.segment_design_vectors(spark, data_dir, length=280)


def test_stored_network_matches_brute_force_convolution(spark, data_dir):
    weights = pd.read_parquet(f"{data_dir}/network_weights.parquet")
    usable_windows = load_usable_windows(data_dir, "test_windows")
    scored = frame(
        windows.score_windows_with_network(spark, data_dir), "row_id"
    ).set_index("row_id")
    expected_logits = np.array(
        [
            brute_force.network_logits(weights, "posture", row)
            for row in usable_windows.features
        ]
    )
    actual = scored.loc[usable_windows.row_id]
    unusable = scored.drop(usable_windows.row_id)
    np.testing.assert_allclose(stack_vectors(actual.logits), expected_logits, atol=1e-9)
    np.testing.assert_allclose(
        actual.confidence, brute_force.softmax(expected_logits).max(axis=1)
    )
    assert (actual.focus_class == expected_logits.argmax(axis=1)).all()
    assert len(unusable) and unusable.isna().all(axis=None)


def test_each_window_is_prepared_or_quarantined_exactly_once_after_rerun(
    spark, odd_dir, tmp_path
):
    windows.prepare_training_windows(spark, odd_dir, str(tmp_path))
    prepared = frame(
        windows.prepare_training_windows(spark, odd_dir, str(tmp_path)), "row_id"
    )
    quarantined = pd.read_parquet(tmp_path / "quarantined_train_windows")
    all_windows = pd.read_parquet(f"{odd_dir}/train_windows.parquet")
    assert sorted([*prepared.row_id, *quarantined.row_id]) == sorted(all_windows.row_id)
    counts = {
        row["reason"]: row["rows"]
        for row in report(tmp_path, "quarantined_train_windows")
    }
    assert counts == quarantined.reason.value_counts().to_dict()
    assert set(counts) == {"bad_activity", "no_features", "bad_width", "bad_value"}


def test_flags_join_on_line_number_and_count_mismatch_raises(spark, odd_dir, tmp_path):
    usable_windows = load_usable_windows(odd_dir, "test_windows")
    flag_file = tmp_path / "flags.txt"
    flags = [i % 3 % 2 for i in range(len(usable_windows))]
    flag_file.write_text("\n".join(map(str, flags)))
    prepared = frame(
        windows.prepare_scoring_windows(spark, odd_dir, str(flag_file)), "line_no"
    )
    assert list(prepared.row_id) == list(usable_windows.row_id)
    assert list(prepared.flag) == list(stack_vectors(prepared.design)[:, 561]) == flags
    flag_file.write_text("\n".join(map(str, flags[1:])))
    with pytest.raises(ValueError, match="lines for"):
        windows.prepare_scoring_windows(spark, odd_dir, str(flag_file))


def test_window_ingestion_parses_text_files_and_is_idempotent(spark, tmp_path, setting):
    header = " ".join(["subject", "activity", *(f"F{i}" for i in range(1, 562))])
    data_lines = [
        "\t".join([str(subject), "4", *["0.25"] * 561]) for subject in range(40)
    ]
    data_lines[7] = "cut\tshort"
    (tmp_path / "day one.txt").write_text(
        "\r\n".join([header, *data_lines]), newline=""
    )
    setting("spark.sql.files.maxPartitionBytes", 20_000)
    output_dir = tmp_path / "out"
    input_glob = str(tmp_path / "*.txt")
    for _ in range(2):
        windows.ingest_window_files(spark, "", str(output_dir), input_glob)
    stored = pd.read_parquet(output_dir / "windows").sort_values("line_no")
    assert list(zip(stored.line_no, stored.subject)) == [
        (n + 2, n) for n in range(40) if n != 7
    ]
    (quarantined,) = pd.read_parquet(output_dir / "quarantined_lines").itertuples()
    assert (quarantined.line_no, quarantined.status, quarantined.rejected_line) == (
        9,
        "bad_width",
        "cut\tshort\r",
    )
    assert {"status": "ok", "rows": 39} in report(output_dir, "line_counts")


def test_training_table_respects_flag_lag_and_lead_options(spark, tiny_dir):
    prepared_df = windows.prepare_training_windows(
        spark, tiny_dir, flag=False, lags=1, leads=1
    )
    usable_windows = load_usable_windows(tiny_dir)
    by_subject = usable_windows.groupby("subject").features
    parts = (
        stack_vectors(by_subject.shift(lag).fillna(usable_windows.features))
        for lag in (0, 1, -1)
    )
    np.testing.assert_array_equal(
        stack_vectors(frame(prepared_df, "row_id").design), np.hstack(list(parts))
    )


@pytest.mark.parametrize("length", [10, 3])
def test_sequences_are_chunked_per_subject_from_first_window(
    spark, any_dir, tmp_path, length
):
    expected = [
        (
            subject,
            seq_no,
            list(chunk.row_id),
            list(chunk.label),
            list(stack_vectors(chunk.features).ravel()),
        )
        for subject, subject_windows in load_usable_windows(any_dir).groupby("subject")
        for seq_no, chunk in subject_windows.groupby(
            np.arange(len(subject_windows)) // length
        )
    ]
    actual_df = windows.prepare_window_sequences(spark, any_dir, str(tmp_path), length)
    assert sorted(actual_df.collect()) == expected
    assert len(pd.read_parquet(tmp_path / "window_sequences")) == len(expected)
