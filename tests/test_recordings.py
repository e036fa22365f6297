"""Tests for ECG recording ingestion, label maintenance, segmentation and scoring."""

import math
from functools import cache

import numpy as np
import pandas as pd
import pytest

from kinetrace.operators.inference import onnx_network_loader, score_signals
from kinetrace.sources.tables import read_table
from tests.support import report

FOUR_CLASS_SPEC = {"N": (0, 500), "A": (1, 83), "O": (2, 250), "~": (3, 25)}
TWO_CLASS_SPEC = {"N": (0, 500), "A": (1, 71)}


@cache
def standardised(data_dir):
    signals = {}
    for name, samples in pd.read_parquet(f"{data_dir}/ecg_signals.parquet").to_numpy():
        if samples is not None and len(samples) and not np.isnan(samples).any():
            signals[name] = (samples - samples.mean()) / (samples.std() or 1)
    return signals


def load_rhythm_labels(data_dir):
    labels = pd.read_parquet(f"{data_dir}/ecg_labels.parquet").sort_values("revision")
    manifest_names = set(
        pd.read_parquet(f"{data_dir}/ecg_manifest.parquet").record_name
    )
    latest_labels = dict(zip(labels.record_name, labels.rhythm))
    names = sorted(manifest_names & standardised(data_dir).keys())
    return {
        name: latest_labels[name]
        for name in names
        if latest_labels.get(name) is not None
    }


def test_onnx_models_score_multichannel_signals(spark):
    pytest.importorskip("onnxruntime")

    def encode_field(field_number, *parts):
        payload = b"".join(parts)
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    # Dummy model, hand-encoded as protobuf: one Flatten node from float input x to float output y.
    tensor_type = encode_field(2, encode_field(1, b"\x08\x01"))
    node = encode_field(
        1, encode_field(1, b"x"), encode_field(2, b"y"), encode_field(4, b"Flatten")
    )
    graph_io = encode_field(11, encode_field(1, b"x"), tensor_type) + encode_field(
        12, encode_field(1, b"y"), tensor_type
    )
    model = (
        b"\x08\x08"
        + encode_field(7, node, encode_field(2, b"g"), graph_io)
        + encode_field(8, b"\x10\x0d")
    )
    df = spark.createDataFrame(
        [([0.0, 1.0, 4.0, 2.0],), ([1.0],)], "signal array<double>"
    )
    scored = score_signals(
        df, "signal", onnx_network_loader(model), length=2, channels=2
    ).collect()
    assert [row[:2] for row in scored] == [([0.0, 1.0, 4.0, 2.0], 2), (None, None)]
