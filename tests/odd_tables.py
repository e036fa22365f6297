"""Small synthetic tables covering data quality edge cases.

Rows are skewed toward one subject, and ids are sparse, negative or too large to represent exactly
as doubles. Rows are shuffled and include duplicates, nulls, NaN and invalid codes.
"""

from __future__ import annotations

import math
import random
from datetime import UTC, datetime, timedelta
from functools import cache

START_TIME = datetime(2025, 3, 3, tzinfo=UTC)
NAN, INF = math.nan, math.inf
LARGE_ID = 2**60 + 1


def _make_ids(rng: random.Random, count: int) -> list[int]:
    third = count // 3
    sparse_ids = rng.sample(range(-(10**12), -1), third)
    return sorted(
        [*sparse_ids, *range(third), *range(LARGE_ID, LARGE_ID + count - 2 * third)]
    )


def _make_windows(rng: random.Random, count: int) -> list[tuple]:
    rows = []
    for row_index, row_id in enumerate(_make_ids(rng, count)):
        activity = rng.choice([1, 2, 3, 4, 4, 5, 5, 9, 12, 12, None, 0, 13])
        valid_vector = [
            round(rng.gauss(i % 7 == (activity or 0) % 7, 1), 3) for i in range(561)
        ]
        invalid_vectors = [
            None,
            [],
            valid_vector[1:],
            [*valid_vector, 0.0],
            *(
                [invalid_value, *valid_vector[1:]]
                for invalid_value in (None, NAN, INF, -INF)
            ),
        ]
        features = (
            valid_vector
            if row_index % 5
            else invalid_vectors[row_index % len(invalid_vectors)]
        )
        rows.append(
            (
                row_id,
                rng.choice([17] * 6 + [3, LARGE_ID, row_id % 40]),
                activity,
                features,
            )
        )
    return rows


def _make_window_lines() -> list[tuple]:
    feature_names = [f"F{i}" for i in range(1, 562)]
    padding = ["0.5"] * 560
    raw_values = [
        "1",
        " -.5 ",
        "+2.",
        "1E-3",
        "1e999",
        "NaN",
        "Infinity",
        "NA",
        "",
        "0,5",
        "−1",
        "1d",
    ]
    raw_values += ["0x1p3", "1 2", "1e", ".", "--1", "٣", "1\r"]
    records = [["7", "3", value, *padding] for value in raw_values]
    records += [
        [subject, "1", "0", *padding]
        for subject in (" 007 ", "9" * 18, "9" * 19, "-1", "1.0", "")
    ]
    records += [
        ["7", activity, "0", *padding]
        for activity in ("012", "0", "13", "+1", " 12", "")
    ]
    records += [
        ["7", "1", *padding],
        ["7", "1", "0", *padding, ""],
        [" ", ""],
        [""],
        ["\r"],
    ]
    files = {
        "labelled": [
            "  ".join([" subject", "activity", *feature_names]) + "\r",
            *map("\t".join, records),
        ],
        "unlabelled": ["\t".join(["subject", *feature_names])] * 2
        + ["\t".join(["8", "1", *padding]) + "\r"],
        "wrong case": [
            " ".join(["Subject", *feature_names]),
            "\t".join(["8", "1", *padding]),
        ],
    }
    rows = [
        (name, line_no, line)
        for name, lines in files.items()
        for line_no, line in enumerate(lines, 1)
    ]
    return [*rows, ("no header", 2, "1\t2")]


def _make_readings(rng: random.Random) -> list[tuple]:
    # This tick is a tile boundary for every tile size the filters use.
    boundary = 8192
    ticks_by_subject = {
        17: range(-300, boundary + 3000),
        LARGE_ID: [
            *range(boundary - 200, boundary - 1),
            *range(boundary, boundary + 260),
            5 * boundary,
        ],
        3: range(LARGE_ID, LARGE_ID + 700),
    }
    rows = []
    for subject, ticks in ticks_by_subject.items():
        for index, tick in enumerate(ticks):
            channels = [
                round(math.sin(index / (9 + 4 * n)) + rng.gauss(n == 2, 0.2), 3)
                for n in range(6)
            ]
            if 900 <= index < 1200:
                channels[1] = channels[3] = 0.1
            if index in (200, 202) and subject != LARGE_ID:
                channels[rng.randrange(6)] = rng.choice([None, NAN, INF])
            timestamp = START_TIME + timedelta(milliseconds=20 * index)
            activity = None if index > 10_000 else [5, 4, None, 9, 4][tick // 64 % 5]
            rows.append((subject, tick, timestamp, timestamp, activity, *channels))
    return rows


def _make_recordings(rng: random.Random) -> dict[str, list[tuple]]:
    def make_ecg_signal(length: int) -> list[int]:
        return [
            rng.randint(-99, 99) + 900 * (tick % 250 == 0) for tick in range(length)
        ]

    waveforms = [
        make_ecg_signal(length) for length in (3000, 3001, 3500, 3501, 4200, 10) * 4
    ]
    waveforms += [None, [], [1, None] * 1600, [7] * 3600, [32767, -32768] * 1700]
    signals = [(f"r{i}", samples) for i, samples in enumerate(waveforms)]
    record_names = [name for name, _ in signals] + ["R1", " r2", "lost"]
    rhythms = [*"NNNAAO~", None, "", "n", "N "]
    return {
        "ecg_signals": [*signals, ("unlisted", make_ecg_signal(3300))],
        "ecg_manifest": list(enumerate([*record_names, None, "r3", "r4"], 1)),
        "ecg_labels": [
            (name, revision, "N" if name in ("r27", "r28") else rng.choice(rhythms))
            for name in [*record_names[1:], "unlisted"]
            for revision in rng.sample([1, 2, 3], rng.randint(1, 3))
        ],
    }


def _predictions(rng: random.Random) -> dict[str, list[tuple]]:
    windows, current_activity = [], 5
    for row_id in _make_ids(rng, 900):
        current_activity = (
            rng.choice([1, 4, 5, 5, 6]) if rng.random() < 0.02 else current_activity
        )
        prediction = (
            rng.choice([4, 5, 7, 7, 0, 99, None])
            if rng.random() < 0.12
            else current_activity
        )
        label = rng.choice([current_activity] * 6 + [4, 11, 0, 13, None])
        subject = rng.choice([17] * 12 + [3, 3, LARGE_ID, row_id % 50])
        windows.append(
            (
                row_id,
                subject,
                label,
                prediction,
                rng.choice([prediction, current_activity, None, -1]),
            )
        )
    confidences = [0.5, 0.6, 0.8, 0.8001, 0.9, 0.95, 1.0, None, NAN]
    scores = [
        (
            row_id,
            model,
            epoch,
            rng.choice([0, 1, 1, 2, 4, None]),
            rng.choice(confidences),
        )
        for row_id in [row[0] for row in windows] + [555_555]
        for model in ("conv", "Conv", "residual", "conv_focal", "residual_focal")
        for epoch in (1, 9, 19)
        if rng.random() < 0.4
    ]
    return {
        "scored_windows": windows,
        "specialist_scores": [*scores, (-5, "idle", 1, None, None)],
    }


def _make_logits(rng: random.Random) -> list[tuple]:
    edge_cases = [
        None,
        [],
        [1.0, 2.0],
        [NAN, 0.0, 1.0],
        [None, 0.0, 1.0],
        [INF, 0.0, 1.0],
        [2.0] * 3,
    ]
    edge_cases += [[5000.0, -4000.0, 4999.0], [0.0, 3.0, 3.0]]
    rows = []
    for run_id, epoch in [(1, 0), (1, 1), (1, 2), (1, 5), (LARGE_ID, 0), (-2, 3)]:
        for sample in range(60):
            logits = [round(rng.gauss(0, 2), 2) for _ in range(3)]
            logits = [NAN] * 3 if epoch == 2 else rng.choice(edge_cases + [logits] * 15)
            phase = ["train", "valid", "Valid"][sample % 5 // 2]
            label = rng.choice([0, 1, 2, 3, None])
            rows.append(
                (
                    run_id,
                    epoch,
                    phase,
                    sample // 8 * 3000,
                    sample**5,
                    label,
                    logits,
                    START_TIME,
                )
            )
    return rows


def _make_fold_scores(rng: random.Random) -> list[tuple]:
    tied_rows = [
        (9, model, 0, 0, 0.5 + delta, START_TIME)
        for model, delta in (("b", 1e-12), ("a", 0), ("Z", 0))
    ]
    return tied_rows + [
        (
            run_id,
            model,
            0,
            rng.randrange(5),
            accuracy,
            START_TIME + timedelta(rng.randrange(2)),
        )
        for run_id in (1, 2, LARGE_ID)
        for model in ("stack", "Stack", "lda")[run_id % 2 :]
        for accuracy in [
            None,
            NAN,
            -0.1,
            1.5,
            0.0,
            1.0,
            *(rng.random() for _ in range(8)),
        ]
    ]


@cache
def odd_tables() -> dict[str, list[tuple]]:
    rng = random.Random(7)
    tables = {
        "train_windows": _make_windows(rng, 150),
        "test_windows": [(row[0], row[1], row[3]) for row in _make_windows(rng, 60)],
        "window_lines": _make_window_lines(),
        "sensor_samples": _make_readings(rng),
        "training_logits": _make_logits(rng),
        "fold_scores": _make_fold_scores(rng),
        **_make_recordings(rng),
        **_predictions(rng),
    }
    unique_key_tables = (
        "train_windows",
        "test_windows",
        "ecg_signals",
        "ecg_manifest",
        "scored_windows",
    )
    for name, rows in tables.items():
        if name not in unique_key_tables:
            rows += rng.sample(rows, len(rows) // 10) + [rows[0]] * (len(rows) // 3)
        rng.shuffle(rows)
    return tables
