"""A size-bounded Bloom filter, built with Spark, for filtering rows before a join."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or

from kinetrace.llm.corpus import Columns, map_batches
from kinetrace.llm.words import mix64

HASH_MULTIPLIERS = mix64(np.arange(1, 6, dtype=np.uint64) << 32) | 1
BITS_PER_VALUE = 64
# Cap the filter at 64 MiB. A fuller filter has more false positives, but never false negatives.
MAX_ADDRESS_BITS = 29


def _compute_bit_masks(batch: pa.RecordBatch, address_bits: int) -> Iterator[Columns]:
    values = batch.column(0).to_numpy().view(np.uint64)
    bit_indices = (
        np.outer(HASH_MULTIPLIERS, values).ravel() >> (64 - address_bits)
    ).view(np.int64)
    yield {"word": bit_indices >> 6, "bits": 1 << (bit_indices & 63)}


def build_bloom_filter(values: DataFrame) -> Broadcast:
    """Build and broadcast a Bloom filter from a single column of well-mixed 64-bit hashes."""
    address_bits = min(
        (BITS_PER_VALUE * (values.count() + 1)).bit_length(), MAX_ADDRESS_BITS
    )
    compute_masks = partial(_compute_bit_masks, address_bits=address_bits)
    masks_df = map_batches(values, compute_masks, "word int, bits bigint")
    merged_masks = masks_df.groupBy("word").agg(bit_or("bits").alias("bits")).toArrow()
    words = np.zeros(1 << (address_bits - 6), "<i8")
    words[merged_masks["word"].to_numpy()] = merged_masks["bits"].to_numpy()
    return values.sparkSession.sparkContext.broadcast(words.view(np.uint8))


def probe_bloom_filter(bloom: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the indices of the ``values`` that match the filter, including any false positives."""
    unused_bits = 64 - (8 * len(bloom) - 1).bit_length()
    candidate_indices = np.arange(len(values))
    for multiplier in HASH_MULTIPLIERS:
        bit_indices = ((values * multiplier) >> unused_bits).view(np.int64)
        hits = np.flatnonzero(
            (bloom[bit_indices >> 3] >> (bit_indices & 7).astype(np.uint8)) & 1
        )
        candidate_indices = candidate_indices[hits]
        values = values[hits]
    return candidate_indices
