"""Readers for raw ECG recordings: a manifest, a label list and one file per signal."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, lit, regexp_extract

from kinetrace.session import ship_package
from kinetrace.sources.text import read_column

Decoder = Callable[[bytes], np.ndarray]


def raw_sample_decoder(header_bytes: int = 0) -> Decoder:
    """Return a decoder for little-endian 16-bit samples that follow a fixed-length header."""
    return lambda content: np.frombuffer(content, "<i2", offset=header_bytes)


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Read a file with one ``record_name`` per line into the ``ecg_manifest`` schema."""
    return read_column(spark, path, "record_name", "string")


def read_label_list(spark: SparkSession, path: str, revision: int = 1) -> DataFrame:
    """Read a headerless ``name,rhythm`` CSV file into the ``ecg_labels`` schema."""
    labels = spark.read.csv(path, schema="record_name string, rhythm string")
    return labels.select("record_name", lit(revision).alias("revision"), "rhythm")


def read_signal_files(
    spark: SparkSession, directory: str, decoder: Decoder, pattern: str = "*"
) -> DataFrame:
    """Decode each matching file into an ``ecg_signals`` row, with its stem as ``record_name``.

    A file for which ``decoder`` raises ``ValueError`` gets null samples.
    """
    ship_package(spark)

    def try_decode(content: bytes) -> np.ndarray | None:
        try:
            return decoder(content)
        except ValueError:
            return None

    @arrow_udf("array<smallint>")
    def decode_samples(contents: pa.Array) -> pa.Array:
        return pa.array(
            [try_decode(content.as_py()) for content in contents], pa.list_(pa.int16())
        )

    files = spark.read.load(
        directory, "binaryFile", pathGlobFilter=pattern, recursiveFileLookup=True
    )
    return files.select(
        regexp_extract("path", r"([^/]+?)(\.[^./]*)?$", 1).alias("record_name"),
        decode_samples("content").alias("samples"),
    )
