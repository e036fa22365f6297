"""A compressed token id store with random access by document.

Short documents compress poorly on their own, so all documents share one zstandard dictionary::

    dictionary.zstd      trained on serialised id arrays
    shards/00042.bin     magic bytes, dictionary SHA-256, then one zstandard frame per document
    index/               Parquet: doc_id, start, n_tokens, shard, offset, length
    manifest.json        id width, end id, totals and hashes; written last

Ids are little-endian, 16-bit if the vocabulary fits and 32-bit otherwise. Documents are sorted by
ascending ``doc_id`` across shards, and ``start`` is each document's global token offset.
"""

from __future__ import annotations

import hashlib
import json
import uuid
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass
from functools import partial
from itertools import accumulate, groupby

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    get,
    lit,
    md5,
    monotonically_increasing_id,
    pmod,
    spark_partition_id,
    substring,
    xxhash64,
)

from kinetrace.functions.arrays import long_array
from kinetrace.llm.corpus import (
    Columns,
    add_text_columns,
    bounded_slices,
    document_key,
    map_batches,
    map_partitions,
)
from kinetrace.llm.tokenizer import BroadcastTokenizer, packed, unpack_token_ids
from kinetrace.llm.words import TextBuffer
from kinetrace.session import materialize, shuffle_partitions, materialize_as_parquet
from kinetrace.sources.files import create_file, qualify_path, read_file

MAGIC = b"KTTOKEN1"
MAX_DICTIONARY_BYTES = 1 << 22
SAMPLE_BYTES = 1 << 13
OUTPUT_TYPES = {"ids": "array<int>", "packed": "binary"}
INDEX_SCHEMA = (
    "doc_id bigint, start bigint, n_tokens bigint, shard int, offset bigint, length int"
)


@dataclass(frozen=True)
class Manifest:
    """Metadata required to read a completed token store."""

    id_bytes: int
    end_id: int
    documents: int
    tokens: int
    dictionary_sha256: str
    tokenizer_sha256: str


def _resolve_shard_path(root: str, shard: int) -> tuple[fs.FileSystem, str]:
    uri = f"{root}/shards/{shard:05d}.bin"
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), "/" + uri.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def _serialise(texts: pa.Array, tokenizer: BroadcastTokenizer, end: bytes) -> Columns:
    blobs = packed(tokenizer.codec.encode(texts), len(end)).to_pylist()
    return {"ids": [blob + end for blob in blobs]}


def _compress(
    texts: pa.Array,
    tokenizer: BroadcastTokenizer,
    end: bytes,
    dictionary: Broadcast,
    level: int,
) -> Columns:
    zstd_dict = zstandard.ZstdCompressionDict(dictionary.value)
    compressor = zstandard.ZstdCompressor(
        level, zstd_dict, write_checksum=True, write_dict_id=False
    )
    blobs = _serialise(texts, tokenizer, end)["ids"]
    return {
        "n_tokens": [len(blob) // len(end) for blob in blobs],
        "frame": list(map(compressor.compress, blobs)),
    }


def train_dictionary(
    docs: DataFrame,
    tokenizer: BroadcastTokenizer,
    end: bytes,
    size: int,
    sample_documents: int,
) -> bytes:
    """Train a dictionary on up to ``sample_documents`` id arrays, truncated to ``SAMPLE_BYTES``.

    The sample only affects the compression ratio. If there is too little data to train on, the raw
    sample bytes are used as the dictionary.
    """
    hash_bucket = pmod(xxhash64("doc_id"), lit(max(docs.count(), 1)))
    sampled = docs.filter(hash_bucket < sample_documents).select("doc_id", "text")
    serialised = add_text_columns(
        sampled, partial(_serialise, tokenizer=tokenizer, end=end), "ids binary"
    )
    truncated = serialised.select(substring("ids", 1, SAMPLE_BYTES).alias("ids"))
    samples = [
        bytes(row.ids) for row in truncated.orderBy(md5("ids")).take(sample_documents)
    ]
    try:
        return zstandard.train_dictionary(size, samples, k=256, d=6).as_bytes()
    except zstandard.ZstdError:
        return b"".join([end, *samples])[:size]


def _partition_into_shards(frames: DataFrame) -> DataFrame:
    """Range-partition and sort ``frames`` into storage order, with one ``shard`` per task.

    A unique row id lets partition boundaries split rows with the same ``doc_id`` or even the same
    text. Frames are materialized first so range sampling and executor loss don't re-encode them.
    """
    numbered = materialize_as_parquet(
        frames.withColumn("number", monotonically_increasing_id()), "frames"
    )
    sort_keys = asc_nulls_last("doc_id"), "version", "number"
    return (
        numbered.repartitionByRange(shuffle_partitions(frames.sparkSession), *sort_keys)
        .sortWithinPartitions(*sort_keys)
        .select("doc_id", "n_tokens", "frame", spark_partition_id().alias("shard"))
    )


def _split_batches_by_shard(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, pa.RecordBatch]]:
    for batch in batches:
        groups = np.unique(
            batch["shard"].to_numpy(), return_index=True, return_counts=True
        )
        yield from (
            (int(shard), batch.slice(start, count))
            for shard, start, count in zip(*groups)
        )


def _write_shards(
    batches: Iterator[pa.RecordBatch], root: str, header: bytes
) -> Iterator[Columns]:
    """Stream sorted frames to shard files and yield index rows with shard-relative offsets."""
    for shard, shard_batches in groupby(
        _split_batches_by_shard(batches), key=lambda item: item[0]
    ):
        filesystem, path = _resolve_shard_path(root, shard)
        shard_dir = path.rpartition("/")[0]
        filesystem.create_dir(shard_dir)
        # Retries are idempotent: each writes the same bytes to a temp file, renamed on completion.
        temp_path = f"{shard_dir}/.attempt-{uuid.uuid4().hex}"
        offset = len(header)
        start = 0
        with filesystem.open_output_stream(temp_path) as file:
            file.write(header)
            for _, batch in shard_batches:
                frames, counts = (
                    TextBuffer.of(batch["frame"].cast(pa.binary())),
                    batch["n_tokens"],
                )
                file.write(frames.data)
                starts = start + np.append(0, np.cumsum(counts.to_numpy()))
                yield {
                    **{name: batch[name] for name in ("doc_id", "n_tokens", "shard")},
                    "start": starts[:-1],
                    "offset": offset + frames.borders[:-1].astype(np.int64),
                    "length": np.diff(frames.borders),
                }
                offset, start = offset + len(frames.data), starts[-1]
        filesystem.move(temp_path, path)


def write_token_store(
    docs: DataFrame,
    tokenizer: BroadcastTokenizer,
    path: str,
    end_id: int,
    dictionary_bytes: int = 1 << 17,
    sample_documents: int = 2000,
    level: int = 3,
) -> Manifest:
    """Tokenize each text without truncation, append ``end_id``, and write a new store to ``path``.

    Fails if ``path`` already contains a store. Only compressed frames are shuffled, and the driver
    collects only the dictionary training sample and one row of totals per shuffle partition.

    A null or empty text is stored as just ``end_id``. All rows are stored, including duplicates.
    Rows with the same id are ordered by text hash and may span shards, and null ids sort last.
    Other columns are ignored, and empty input produces a valid store with no shards.
    """
    if not 256 <= dictionary_bytes <= MAX_DICTIONARY_BYTES:
        raise ValueError(f"a dictionary has from 256 to {MAX_DICTIONARY_BYTES} bytes")
    spark = docs.sparkSession
    docs = docs.select(col("doc_id").cast("bigint"), "text")
    end = end_id.to_bytes(
        2 if max(tokenizer.highest_id, end_id) < 1 << 16 else 4, "little"
    )
    dictionary = train_dictionary(
        docs, tokenizer, end, dictionary_bytes, sample_documents
    )
    digest = hashlib.sha256(dictionary)
    root = qualify_path(spark, path)
    create_file(spark, f"{root}/dictionary.zstd", dictionary)

    broadcast_dict = spark.sparkContext.broadcast(dictionary)
    compress = partial(
        _compress, tokenizer=tokenizer, end=end, dictionary=broadcast_dict, level=level
    )
    frames = add_text_columns(docs, compress, "n_tokens bigint, frame binary").select(
        "doc_id", document_key()["version"].alias("version"), "n_tokens", "frame"
    )
    write = partial(_write_shards, root=root, header=MAGIC + digest.digest())
    shard_index = materialize(
        map_partitions(_partition_into_shards(frames), write, INDEX_SCHEMA)
    )
    totals = shard_index.groupBy("shard").agg(F.sum("n_tokens"), F.count("*")).collect()
    token_counts = {shard: count for shard, count, _ in totals}
    starts = [
        0,
        *accumulate(
            token_counts.get(shard, 0)
            for shard in range(max(token_counts, default=0) + 1)
        ),
    ]
    index = shard_index.withColumn(
        "start", col("start") + get(long_array(starts), "shard")
    )
    index.write.parquet(f"{root}/index")

    num_docs = sum(doc_count for _, _, doc_count in totals)
    manifest = Manifest(
        len(end), end_id, num_docs, starts[-1], digest.hexdigest(), tokenizer.sha256
    )
    create_file(
        spark, f"{root}/manifest.json", json.dumps(asdict(manifest), indent=2).encode()
    )
    return manifest


def _read_frames(
    entries: pa.RecordBatch, root: str, manifest: Manifest, dictionary: Broadcast
) -> Iterator[Columns]:
    header = MAGIC + bytes.fromhex(manifest.dictionary_sha256)
    decompressor = zstandard.ZstdDecompressor(
        zstandard.ZstdCompressionDict(dictionary.value)
    )
    for shard, batch in _split_batches_by_shard(iter([entries])):
        filesystem, path = _resolve_shard_path(root, shard)
        offsets = batch["offset"].to_numpy()
        ends = offsets + batch["length"].to_numpy()
        with filesystem.open_input_file(path) as file:
            if file.read(len(header)) != header:
                raise ValueError(f"{path} was not written with this store's dictionary")
            # Coalesce nearby frames into a single range read.
            for part in bounded_slices(np.diff(offsets, append=ends[-1])):
                block_start = offsets[part][0]
                block = memoryview(
                    file.read_at(ends[part][-1] - block_start, block_start)
                )
                ranges = zip(offsets[part] - block_start, ends[part] - block_start)
                blobs = [
                    decompressor.decompress(block[start:end]) for start, end in ranges
                ]
                ids = unpack_token_ids(pa.array(blobs, pa.binary()), manifest.id_bytes)
                columns = {
                    "n_tokens": ids.value_lengths(),
                    "ids": ids,
                    "packed": packed(ids),
                }
                yield {
                    "doc_id": batch["doc_id"][part],
                    "start": batch["start"][part],
                    **columns,
                }


def read_token_store(
    spark: SparkSession,
    path: str,
    where: Column | None = None,
    forms: Sequence[str] = ("ids",),
) -> DataFrame:
    """Read a token store as ``doc_id``, ``start``, ``n_tokens`` and the columns in ``forms``.

    ``forms`` may include ``ids`` (an array) and ``packed`` (binary, 32 bits per id). ``where``
    filters the index, so only matching frames are decompressed. Raises an error if the store is
    incomplete, the dictionary doesn't match or a frame is corrupt.
    """
    manifest = Manifest(**json.loads(read_file(spark, f"{path}/manifest.json")))
    dictionary = read_file(spark, f"{path}/dictionary.zstd")
    if hashlib.sha256(dictionary).hexdigest() != manifest.dictionary_sha256:
        raise ValueError(
            f"the dictionary in {path} is not the one that its manifest names"
        )
    index = spark.read.schema(INDEX_SCHEMA).parquet(f"{path}/index")
    filtered_index = index if where is None else index.filter(where)
    entries = filtered_index.repartitionById(shuffle_partitions(spark), "shard")
    read = partial(
        _read_frames,
        root=qualify_path(spark, path),
        manifest=manifest,
        dictionary=spark.sparkContext.broadcast(dictionary),
    )
    output_fields = "".join(f", {form} {OUTPUT_TYPES[form]}" for form in forms)
    schema = f"doc_id bigint, start bigint, n_tokens bigint{output_fields}"
    return map_batches(entries.sortWithinPartitions("shard", "offset"), read, schema)
