"""Tests for the command-line interface."""

import pandas as pd

from kinetrace import cli


def test_runs_job_with_options_and_saves_result(spark, data_dir, tmp_path):
    cli.main(
        [
            "capped_override",
            data_dir,
            "--max-changes",
            "2",
            "--save",
            str(tmp_path / "result"),
        ]
    )
    assert pd.read_parquet(tmp_path / "result").changed.sum() == 2
