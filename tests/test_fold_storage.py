"""Tests that rows assigned to folds use compact storage that supports column pruning."""

from kinetrace.learners.folds import Folds
from tests.test_scaling import get_final_plan, make_waveform_df


def test_reading_fold_assignments_prunes_features_column(spark):
    with Folds.stratified(make_waveform_df(spark, 60, 8), 3) as folds:
        assignments_df = folds.rows.select("row_id", "folds")
        assert "ReadSchema: struct<row_id:bigint,folds:array<int>>" in get_final_plan(
            assignments_df
        )
        assert sorted(row.folds[0] for row in assignments_df.collect()) == sorted(
            [0, 1, 2] * 20
        )
