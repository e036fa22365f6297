"""Detect benchmark items in documents using size-partitioned MinHash containment search.

A 20-word item in a 20,000-word document has a Jaccard similarity near zero, so sketching whole
documents does not work. Items are instead partitioned by size (following Zhu et al. 2016), and each
partition determines the block size for sketching documents and the number of hash functions.

Suppose a document contains a fraction t of an item's q shingles, at any positions. For one hash
function, the item's MinHash equals that of some block of b shingles with probability at least
tq / (q + b). Each partition uses enough functions to keep the false negative rate below a configured
bound. Joining on MinHash values yields candidates, which are verified against the shingle strings.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    count,
    explode,
    isnull,
    lit,
    md5,
    min_by,
    nullif,
    size,
    struct,
    unhex,
)

from kinetrace.llm.bloom import build_bloom_filter, probe_bloom_filter
from kinetrace.llm.corpus import (
    MAX_DOC_ID,
    Columns,
    add_text_columns,
    document_key,
    select_documents,
)
from kinetrace.llm.words import (
    TextBuffer,
    TokenizedWords,
    build_byte_mask_table,
    group_values_by_row,
    mix64,
    concat_ranges,
    hash_strings,
    ngram_hashes,
    ngram_starts,
)
from kinetrace.session import materialize, materialize_as_parquet

NOT_ALPHANUMERIC = build_byte_mask_table(
    bytes(value for value in range(128) if not chr(value).isalnum())
)
LONGEST_BLOCK = 128
SHINGLE_BATCH_SIZE = 1 << 15
SKETCH_SCHEMA = "minima array<bigint>, shingles array<string>"


@dataclass(frozen=True)
class ItemPartition:
    """Items whose distinct ``width``-word shingle count is in ``[2**level, 2**(level + 1))``."""

    width: int
    level: int

    @property
    def block(self) -> int:
        """Number of consecutive document shingles per sketched block."""
        return min(4 << self.level, LONGEST_BLOCK)

    def multipliers(self, search: SearchConfig) -> np.ndarray:
        """Return one odd multiplier per hash function."""
        min_shingles = 1 << self.level
        collision_prob = search.threshold * min_shingles / (min_shingles + self.block)
        hash_ids = np.arange(
            math.ceil(math.log(search.miss, 1 - collision_prob)), dtype=np.uint64
        )
        return mix64(hash_ids + np.uint64((self.width << 40) + (self.level << 32))) | 1


@dataclass(frozen=True)
class SearchConfig:
    """Containment search settings.

    ``threshold`` is the minimum fraction of an item's shingles that a document must contain, and
    ``miss`` is the maximum false negative rate.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    miss: float = 1e-6

    def __post_init__(self):
        if self.shingle_words < 1 or not (
            0 < self.threshold <= 1 and 0 < self.miss < 1
        ):
            raise ValueError(
                "shingles need a word, and threshold and miss must be shares"
            )


def _tokenize_and_hash(texts: pa.Array) -> tuple[TokenizedWords, np.ndarray]:
    """Split texts into lowercase alphanumeric words and return the words and their hashes."""
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\x00-\x7F\pL\pM\pN]+", " "
    )
    words = TokenizedWords.split(TextBuffer.of(normalized), NOT_ALPHANUMERIC)
    return words, hash_strings(words.vocabulary)[words.ids]


def _build_shingle_strings(
    words: TokenizedWords, starts: np.ndarray, width: int
) -> pa.Array:
    columns = (
        words.vocabulary.take(words.ids[starts + offset]) for offset in range(width)
    )
    return pc.binary_join_element_wise(*columns, " ")


def _sketch_items(texts: pa.Array, search: SearchConfig) -> Columns:
    words, hashes = _tokenize_and_hash(texts)
    offsets = np.searchsorted(words.rows, np.arange(len(texts) + 1)).tolist()
    names = ("width", "level", "hashes", "minima", "shingles")
    sketches = {name: [None] * len(texts) for name in names}
    for row in np.unique(words.rows):
        start, end = offsets[row : row + 2]
        width = min(search.shingle_words, end - start)
        shingles = (
            _build_shingle_strings(words, np.arange(start, end - width + 1), width)
            .unique()
            .sort()
        )
        partition = ItemPartition(width, len(shingles).bit_length() - 1)
        shingle_hashes = ngram_hashes(hashes[start:end], width)
        minhashes = np.outer(partition.multipliers(search), shingle_hashes).min(axis=1)
        signed = (shingle_hashes.view(np.int64), minhashes.view(np.int64))
        for name, value in zip(
            names, (width, partition.level, *signed, shingles.to_pylist())
        ):
            sketches[name][row] = value
    return sketches


def _compute_block_minhashes(
    rows: np.ndarray,
    hashes: np.ndarray,
    block_size: int,
    multipliers: np.ndarray,
    bloom: np.ndarray,
) -> Iterator[pa.Table]:
    """Yield (row, value) tables of the per-block MinHash values that pass the Bloom filter."""
    sizes = np.bincount(rows)
    block_counts = -(-sizes // block_size)
    ends = np.cumsum(sizes)
    block_rows = np.repeat(np.arange(len(sizes)), block_counts)
    starts = (ends - sizes)[block_rows] + block_size * concat_ranges(block_counts)
    last_indices = ends[block_rows] - 1
    for offset in range(0, len(block_rows), SHINGLE_BATCH_SIZE // block_size):
        chunk = slice(offset, offset + SHINGLE_BATCH_SIZE // block_size)
        # Pad each text's last block by repeating its last shingle.
        blocks = hashes[
            np.minimum(
                starts[chunk] + np.arange(block_size)[:, None], last_indices[chunk]
            )
        ]
        minhashes = np.concatenate(
            [(blocks * multiplier).min(axis=0) for multiplier in multipliers]
        )
        hits = probe_bloom_filter(bloom, minhashes)
        yield _to_row_value_table(
            block_rows[chunk][hits % blocks.shape[1]], minhashes[hits].view(np.int64)
        )


def _to_row_value_table(rows: np.ndarray, values: np.ndarray | pa.Array) -> pa.Table:
    return pa.table({"row": rows, "value": values})


def _collect_distinct_by_row(
    tables: list[pa.Table], value_type: pa.DataType, num_rows: int
) -> pa.ListArray:
    combined = pa.concat_tables(
        [_to_row_value_table(np.zeros(0, np.int64), pa.array([], value_type)), *tables]
    )
    distinct = (
        combined.group_by(["row", "value"], use_threads=False)
        .aggregate([])
        .sort_by("row")
    )
    return group_values_by_row(
        distinct["row"].to_numpy(), distinct["value"].combine_chunks(), num_rows
    )


def _sketch_documents(
    texts: pa.Array,
    search: SearchConfig,
    partitions: Sequence[ItemPartition],
    bloom: Broadcast,
) -> Columns:
    """Return each text's MinHash values and shingles that pass the Bloom filter.

    Shingles are only collected for texts with at least one MinHash hit.
    """
    words, hashes = _tokenize_and_hash(texts)
    starts = {
        partition.width: ngram_starts(words.rows, partition.width)
        for partition in partitions
    }
    shingle_hashes = {
        width: ngram_hashes(hashes, width)[positions]
        for width, positions in starts.items()
    }
    tables = []
    for partition in partitions:
        rows = words.rows[starts[partition.width]]
        multipliers = partition.multipliers(search)
        tables += _compute_block_minhashes(
            rows,
            shingle_hashes[partition.width],
            partition.block,
            multipliers,
            bloom.value,
        )
    minhashes = _collect_distinct_by_row(tables, pa.int64(), len(texts))

    is_candidate = minhashes.value_lengths().to_numpy() > 0
    shingles = []
    for width, positions in starts.items():
        mask = is_candidate[words.rows[positions]]
        hits = positions[mask][
            probe_bloom_filter(bloom.value, shingle_hashes[width][mask])
        ]
        shingles.append(
            _to_row_value_table(
                words.rows[hits], _build_shingle_strings(words, hits, width)
            )
        )
    return {
        "minima": minhashes,
        "shingles": _collect_distinct_by_row(shingles, pa.string(), len(texts)),
    }


def _find_matches(
    docs: DataFrame, benchmark: DataFrame, search: SearchConfig
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return all document keys, all item ``wording`` digests, and matches with ``containment``."""
    sketch_fn = partial(_sketch_items, search=search)
    schema = f"width int, level int, hashes array<bigint>, {SKETCH_SCHEMA}"
    items = add_text_columns(benchmark.select("item_id", "text"), sketch_fn, schema)
    digest = unhex(md5(array_join("shingles", "\n")))
    items = materialize_as_parquet(
        items.drop("text").withColumn("wording", digest), "items"
    ).filter("width > 0")
    distinct_items = materialize_as_parquet(
        items.drop("item_id").dropDuplicates(["wording"]), "wordings"
    )
    partitions = [
        ItemPartition(*row)
        for row in distinct_items.select("width", "level").distinct().collect()
    ]
    bloom = build_bloom_filter(
        distinct_items.select(explode(concat("minima", "hashes")))
    )

    sketch_fn = partial(
        _sketch_documents, search=search, partitions=partitions, bloom=bloom
    )
    keyed_docs = docs.select("doc_id", document_key().alias("key"), "text")
    doc_sketches = materialize_as_parquet(
        add_text_columns(keyed_docs, sketch_fn, SKETCH_SCHEMA).drop("text"), "sketches"
    )

    def explode_sketch(
        df: DataFrame, key_col: str, array_col: str, size_col: str
    ) -> DataFrame:
        with_size = df.select(key_col, size("shingles").alias(size_col), array_col)
        return with_size.select(key_col, size_col, explode(array_col).alias("value"))

    candidates = (
        explode_sketch(doc_sketches, "key", "minima", "offered")
        .join(explode_sketch(distinct_items, "wording", "minima", "size"), "value")
        .filter(col("offered") / col("size") >= search.threshold)
        .select("key", "wording")
        .distinct()
    )
    matches = (
        candidates.join(
            explode_sketch(distinct_items, "wording", "shingles", "size"), "wording"
        )
        .join(
            explode_sketch(doc_sketches, "key", "shingles", "offered"),
            ["key", "value"],
            "left_semi",
        )
        .groupBy("key", "wording", "size")
        .agg((count("*") / col("size")).alias("containment"))
        .filter(col("containment") >= search.threshold)
    )
    return (
        doc_sketches.select("doc_id", "key"),
        items.select("item_id", "wording"),
        matches,
    )


def find_contained_items(
    docs: DataFrame, benchmark: DataFrame, search: SearchConfig = SearchConfig()
) -> DataFrame:
    """Return ``doc_id``, ``item_id`` and exact ``containment`` for each document-item match."""
    _, items, matches = _find_matches(docs, benchmark, search)
    doc_id = nullif("key.id", lit(MAX_DOC_ID)).alias("doc_id")
    return matches.join(items.distinct(), "wording").select(
        doc_id, "item_id", "containment"
    )


def flag_contamination(
    docs: DataFrame, benchmark: DataFrame, search: SearchConfig = SearchConfig()
) -> DataFrame:
    """Return ``contaminated``, ``n_items`` and the best ``item_id`` and ``containment`` per row.

    Text is split into lowercase alphanumeric words, so matching ignores punctuation and layout.
    Containment is the fraction of an item's distinct shingles found anywhere in the text. The
    threshold is inclusive, and ties are broken by the smallest item id. An item shorter than one
    shingle must appear in full. Items and documents that are null or have no words never match.

    Duplicate benchmark rows count once. Every document row gets a result, including duplicates and
    rows with a null id. Other columns are ignored. An empty benchmark flags no documents, and an
    empty ``docs`` produces an empty result.
    """
    doc_keys, items, matches = _find_matches(docs, benchmark, search)
    item_groups = items.distinct().groupBy("wording").agg(F.min("item_id"), count("*"))
    sort_key = struct(-col("containment"), isnull("item_id"), "item_id")
    best_matches = (
        matches.join(
            materialize(item_groups.toDF("wording", "item_id", "ids")), "wording"
        )
        .groupBy("key")
        .agg(F.sum("ids"), min_by("item_id", sort_key), F.max("containment"))
        .toDF("key", "n_items", "item_id", "containment")
    )
    flagged = doc_keys.join(best_matches, "key", "left").fillna(
        {"n_items": 0, "containment": 0.0}
    )
    contaminated = (col("n_items") > 0).alias("contaminated")
    return flagged.select("doc_id", contaminated, "n_items", "item_id", "containment")


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, search: SearchConfig = SearchConfig()
) -> DataFrame:
    """Drop the rows that ``flag_contamination`` would flag, leaving the rest unchanged."""
    *_, matches = _find_matches(docs, benchmark, search)
    return select_documents(docs, matches.select("key"), "left_anti")
