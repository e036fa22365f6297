"""Near-duplicate detection using 64-bit SimHash fingerprints (Charikar 2002).

Fingerprints are deduplicated and bucketed by Golay blocking key, then every pair in a bucket is
verified by exact Hamming distance. To handle skew, hot buckets are split into blocks and each pair
of blocks forms a separate tile, so no candidates are dropped and no task gets an entire hot bucket.
Tiles emit a spanning forest of their matches instead of every matching pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import count, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    sequence,
    struct,
    to_json,
    xxhash64,
)

from kinetrace.llm import golay
from kinetrace.llm.components import connected_components, union_sets
from kinetrace.llm.corpus import (
    Columns,
    bounded_slices,
    document_key,
    map_batches,
    select_documents,
    map_text_column,
)
from kinetrace.session import materialize, shuffle_partitions, materialize_as_parquet

SEED = 42
BLOCK_SIZE = 1024
MEMBER_BATCH_SIZE = 1 << 16
SHINGLE_BATCH_SIZE = (1 << 16) - 1


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute the signed SimHash of ``text``: the bitwise majority of its shingles' XXH64 hashes."""
    words = text.lower().split()
    width = min(shingle_words, len(words))
    num_shingles = len(words) - width + 1 if words else 0
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, num_shingles, SHINGLE_BATCH_SIZE):
        shifted_words = (
            words[offset : offset + SHINGLE_BATCH_SIZE]
            for offset in range(start, start + width)
        )
        digests = b"".join(
            map(xxhash.xxh64_digest, map(b" ".join, zip(*shifted_words)), repeat(SEED))
        )
        bit_counts += (
            np.unpackbits(np.frombuffer(digests, np.uint8))
            .reshape(-1, 64)
            .sum(0, np.uint16)
        )
    return int.from_bytes(np.packbits(2 * bit_counts > num_shingles), signed=True)


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> Columns:
    encoded = texts.cast(pa.binary()).to_pylist()
    return {"bits": [fingerprint(text, shingle_words) for text in encoded]}


def _assign_buckets(batch: pa.RecordBatch) -> Iterator[Columns]:
    fingerprints = batch["fingerprint"].to_numpy()
    row_indices, keys = golay.compute_blocking_keys(fingerprints)
    yield {"bucket": keys, "fingerprint": fingerprints[row_indices]}


def _build_candidate_groups(
    distinct_fingerprints: DataFrame, block_size: int
) -> DataFrame:
    """Build candidate lists of up to about two blocks that together cover every pair in a bucket."""
    bucketed = map_batches(
        distinct_fingerprints, _assign_buckets, "bucket bigint, fingerprint bigint"
    )
    candidate_buckets = bucketed.groupBy("bucket").count().filter("count > 1")
    num_blocks = ceil(col("count") / block_size)
    block_id = pmod(xxhash64("fingerprint"), num_blocks)
    tile_key = struct("bucket", least("own", "partner"), greatest("own", "partner"))
    return (
        bucketed.join(materialize(candidate_buckets), "bucket")
        .withColumns(
            {"own": block_id, "partner": explode(sequence(lit(0), num_blocks - 1))}
        )
        .groupBy(tile_key)
        .agg(collect_list("fingerprint").alias("members"))
        .select("members")
    )


def _find_spanning_edges(batch: pa.RecordBatch, max_distance: int) -> Iterator[Columns]:
    tile_sizes = batch["members"].value_lengths().to_numpy()
    for batch_slice in bounded_slices(tile_sizes, MEMBER_BATCH_SIZE):
        members = batch["members"][batch_slice].flatten().to_numpy()
        sizes = tile_sizes[batch_slice]
        nodes, node_ids = np.unique(members, return_inverse=True)
        roots = np.arange(len(nodes))
        tile_ends = np.repeat(np.cumsum(sizes), sizes)
        indices = np.arange(len(members))
        for offset in count(1):
            indices = indices[indices + offset < tile_ends[indices]]
            if not len(indices):
                break
            differing_bits = (members[indices] ^ members[indices + offset]).view(
                np.uint64
            )
            match_indices = indices[np.bitwise_count(differing_bits) <= max_distance]
            roots = union_sets(
                roots, node_ids[match_indices], node_ids[match_indices + offset]
            )
        is_non_root = roots != np.arange(len(nodes))
        yield {"one": nodes[roots[is_non_root]], "other": nodes[is_non_root]}


def cluster_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = golay.MAX_DISTANCE,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Link fingerprints within ``max_distance`` and add their connected component as ``leader``."""
    if not 0 <= max_distance <= golay.MAX_DISTANCE:
        raise ValueError(f"the Golay keys cover distances up to {golay.MAX_DISTANCE}")
    # Each narrow row fans out into dozens, so stop Spark from coalescing them into a few partitions.
    num_partitions = shuffle_partitions(fingerprints.sparkSession)
    distinct_fingerprints = fingerprints.select("fingerprint").distinct()
    distinct_fingerprints = materialize(
        distinct_fingerprints.repartition(num_partitions, xxhash64("fingerprint"))
    )
    find_edges = partial(_find_spanning_edges, max_distance=max_distance)
    edges = map_batches(
        _build_candidate_groups(distinct_fingerprints, block_size),
        find_edges,
        "one bigint, other bigint",
    )
    components = connected_components(edges.distinct()).withColumnRenamed(
        "node", "fingerprint"
    )
    joined = fingerprints.join(components, "fingerprint", "left")
    return joined.withColumn("leader", coalesce("leader", "fingerprint"))


def _cluster_documents(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    fingerprint_batch = partial(_compute_fingerprints, shingle_words=shingle_words)
    fingerprints = docs.select(
        "doc_id",
        document_key().alias("key"),
        map_text_column(docs.sparkSession, fingerprint_batch, "bits bigint")[
            "bits"
        ].alias("fingerprint"),
    )
    return materialize(
        cluster_fingerprints(
            materialize_as_parquet(fingerprints, "fingerprints"), max_distance
        )
    )


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = golay.MAX_DISTANCE
) -> DataFrame:
    """Return ``doc_id``, signed ``fingerprint`` and ``component_id`` for every row of ``docs``.

    Each full text is tokenized on ASCII whitespace, with A-Z lowercased. A text with fewer than
    ``shingle_words`` words forms one shingle, and tied bits resolve to 0. Null, empty and blank texts
    have fingerprint 0 and are matched normally. Fingerprints are connected when their Hamming
    distance is at most ``max_distance``. ``component_id`` is the smallest id in the connected
    component, and is null only if all its ids are null. Duplicate rows get identical results, other
    columns are ignored, and empty input produces empty output.
    """
    clustered = _cluster_documents(docs, shingle_words, max_distance)
    component_ids = materialize(
        clustered.groupBy("leader").agg(F.min("doc_id").alias("component_id"))
    )
    return clustered.join(component_ids, "leader").select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = golay.MAX_DISTANCE
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group in ``near_duplicate_groups``.

    The document with the smallest id is kept, with null ids sorted last. If that document has
    multiple rows, ties are broken by JSON sort order, which is deterministic across runs and retries.
    """
    clustered = _cluster_documents(docs, shingle_words, max_distance)
    canonical_keys = materialize(
        clustered.groupBy("leader").agg(F.min("key").alias("first"))
    )
    row_counts = (
        clustered.join(canonical_keys, "leader").groupBy("key", "first").count()
    )
    duplicate_keys = materialize(row_counts.filter("key != first OR count > 1"))
    unique_docs = select_documents(docs, duplicate_keys.select("key"), "left_anti")
    tied_docs = select_documents(
        docs, duplicate_keys.filter("key = first").select("key"), "left_semi"
    )
    keyed_rows = tied_docs.select(document_key().alias("key"), struct("*").alias("row"))
    deduplicated = keyed_rows.groupBy("key").agg(
        min_by("row", to_json("row")).alias("row")
    )
    return unique_docs.union(deduplicated.select("row.*"))
