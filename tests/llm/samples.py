"""Small test corpora. All text, credentials and personal data in them are synthetic."""

from __future__ import annotations

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
BENCHMARK_SCHEMA = pa.schema({"item_id": pa.int64(), "text": pa.string()})
SYLLABLES = {
    "aa": "th er on an re he in ed nd ha at en es of or nt ea ti".split(),
    "bb": "sch ung keit lich ber ge ver zu ein ach pf tz ü ö ä ie".split(),
    "cc": "ción que ado ll rr ñ os as ez ue mi bo ja ga ra í".split(),
}
# Column names that collide with those the operators use internally.
CONFLICTING_COLUMNS = (
    "key rank count removed removed_lines secrets replaced score ids leader _spare0 a.b"
)


def generate_text(
    num_words: int, seed: int, lang: str = "aa", line_words: int | None = None
) -> str:
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    ]
    step = line_words or num_words
    return "\n".join(
        " ".join(words[start : start + step]) for start in range(0, num_words, step)
    )


def arrow_table(rows: list[tuple], schema: pa.Schema = DOCUMENTS_SCHEMA) -> pa.Table:
    """Build an Arrow table from tuples, filling missing trailing columns with nulls."""
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def documents(
    spark: SparkSession, rows, schema: pa.Schema = DOCUMENTS_SCHEMA
) -> DataFrame:
    return spark.createDataFrame(arrow_table(list(rows), schema)).repartition(3)


def rows_of(df: DataFrame) -> list[dict]:
    ordered = df.orderBy("doc_id") if "doc_id" in df.columns else df
    return ordered.toArrow().to_pylist()


BENCHMARK_TEXT = generate_text(30, seed=900)
SHARED_TEXT = generate_text(120, seed=901, line_words=30)
LONG_TEXT = generate_text(60_000, seed=902, line_words=400)
EDGE_CASE_ROWS = [
    (-5, generate_text(90, 1), "aa", "web", 1),
    (0, None, "aa", "web", None),
    (1, "", None, None, 0),
    (2, " \t\r\n\n", "bb", None, 5),
    (3, "12345 !!! 678", None, "web", 13),
    (4, "Ü", "bb", "web", 1),
    (5, SHARED_TEXT, "aa", "web", None),
    (5, SHARED_TEXT, "aa", "web", None),
    (6, SHARED_TEXT, None, "mirror", 7),
    (7, generate_text(80, 2, "bb"), "bb", "web", 1),
    (7, generate_text(80, 3, "bb"), "bb", "web", 1),
    (8, f"{LONG_TEXT} {BENCHMARK_TEXT}", "aa", "books", 1),
    (9, "x" * 70_000, None, "web", 1),
    (
        10,
        "😀 a\u0301\u00a0b\u2028\x00 token='0123456789abcdef01234567' 4111111111111111",
        None,
    ),
    (None, generate_text(70, 4, "cc"), "cc", None, None),
    (None, SHARED_TEXT, "aa", None, None),
    (None, None, None, None, None),
    (2**62, generate_text(70, 5, "cc"), "cc", "web", 1),
]
EDGE_CASE_ITEMS = [
    (1, BENCHMARK_TEXT),
    (1, BENCHMARK_TEXT),
    (2, None),
    (3, ""),
    (4, "?!"),
    (None, generate_text(20, 903)),
]
