"""Broadcast a ``tokenizers`` definition to executors for batch encoding and decoding."""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import cached_property, lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from kinetrace.llm.corpus import bounded_slices
from kinetrace.llm.words import TextBuffer, build_byte_mask_table

MAX_FILE_BYTES = 1 << 27
MAX_CACHED_PIECES = 500_000
MAX_CACHED_BYTES = 1 << 24
CHARACTERS_PER_CALL = 1 << 14
WORDS_PER_ROW = 256
AFFIX_KEYS = ("continuing_subword_prefix", "end_of_word_suffix")
EMPTY_PIECE_BATCH = pa.record_batch(
    {"piece": pa.array([], pa.string()), "ids": pa.array([], pa.binary())}
)

PIECE_START_CHARS = " ,.!?;:\n"
# Two math signs in the accented Latin range, and a letter whose lowercase ends in a combining mark.
NON_WORD_END_CHARS = "×÷İ"
ALPHANUMERIC = np.array([bytes([value]).isalnum() for value in range(256)])
# Word-level tokenizer regexes: one for whitespace, one for contractions, words, digits and symbols.
KNOWN_PATTERNS = (r"\s+", r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+")


def _get_components(stage: dict | None, list_key: str) -> list[dict]:
    return stage.get(list_key, [stage]) if stage else []


def _preserves_word_boundaries(config: dict) -> bool:
    """Check that no token or rule spans from a letter or digit into ``PIECE_START_CHARS``."""
    whitespace_regex, word_regex = ({"Regex": pattern} for pattern in KNOWN_PATTERNS)
    safe_normalizers = [{"type": "NFC"}, {"type": "Lowercase"}]
    safe_normalizers.append(
        {"type": "Replace", "pattern": whitespace_regex, "content": " "}
    )
    word_split = {
        "type": "Split",
        "pattern": word_regex,
        "behavior": "Removed",
        "invert": True,
    }
    *splits, last = _get_components(config["pre_tokenizer"], "pretokenizers") or [{}]
    return (
        all(
            stage in safe_normalizers
            for stage in _get_components(config["normalizer"], "normalizers")
        )
        and last.get("type") == "ByteLevel"
        and not last["add_prefix_space"]
        and splits == ([] if last.get("use_regex", True) else [word_split])
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or set(token["content"]) & set(PIECE_START_CHARS)
            for token in config["added_tokens"]
        )
    )


def _find_split_offsets(text: TextBuffer) -> np.ndarray:
    """Return the byte offsets at which to split ``text`` into pieces.

    Splits occur at text boundaries, ``PIECE_START_CHARS`` after a word, and spaces after a symbol.
    """
    data = np.frombuffer(text.data, np.uint8)
    offsets = (
        np.flatnonzero(
            text.among(build_byte_mask_table(PIECE_START_CHARS.encode()))[1:]
        )
        + 1
    )
    # UTF-8 lead bytes are C3 to C9 for accented Latin letters and D0, D1 for Cyrillic.
    lead = data[np.maximum(offsets - 2, 0)]
    last = data[offsets - 1]
    is_letter = ((lead >= 0xC3) & (lead <= 0xC9)) | (lead == 0xD0) | (lead == 0xD1)
    for first, second in map(str.encode, NON_WORD_END_CHARS):
        is_letter &= (lead != first) | (last != second)
    is_space_boundary = (
        (data[offsets] == ord(" ")) & (last > ord(" ")) & (last <= ord("~"))
    )
    split_mask = np.zeros(len(data) + 1, np.bool_)
    split_mask[offsets[ALPHANUMERIC[last] | is_letter | is_space_boundary]] = True
    split_mask[text.borders] = True
    return np.flatnonzero(split_mask)


def build_id_list_array(offsets: np.ndarray, ids: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array of 32-bit token ids from ``offsets`` and flat ``ids``."""
    return pa.ListArray.from_arrays(
        offsets.astype(np.int32), ids.astype(np.int32, copy=False)
    )


def packed(lists: pa.ListArray, id_bytes: int = 4) -> pa.Array:
    """Pack each list of token ids into a binary value of little-endian unsigned integers."""
    offsets = lists.offsets.to_numpy()
    ids = lists.flatten().to_numpy().astype(f"<u{id_bytes}")
    buffers = [None, pa.py_buffer((offsets - offsets[0]) * id_bytes), pa.py_buffer(ids)]
    return pa.Array.from_buffers(pa.binary(), len(lists), buffers)


def unpack_token_ids(blobs: pa.Array, id_bytes: int = 4) -> pa.ListArray:
    """Unpack binary values produced by ``packed`` into lists of token ids."""
    buffer = TextBuffer.of(blobs)
    return build_id_list_array(
        buffer.borders // id_bytes, np.frombuffer(buffer.data, f"<u{id_bytes}")
    )


class TokenizerCodec:
    """A codec that matches ``tokenizers`` exactly, without truncating, padding or adding tokens.

    If the tokenizer encodes words independently, each distinct word is encoded once and cached.
    """

    def __init__(self, definition: str):
        config = json.loads(definition)
        self._by_pieces = _preserves_word_boundaries(config)
        affixes = (config["model"].get(name) for name in AFFIX_KEYS)
        self._spells_bytes = (
            self._by_pieces
            and config["pre_tokenizer"]["type"] == "ByteLevel"
            and not (config["normalizer"] or any(affixes))
            and all(
                symbol in config["model"]["vocab"] for symbol in ByteLevel.alphabet()
            )
        )
        self._cache = EMPTY_PIECE_BATCH
        self._library = Tokenizer.from_str(definition)
        self._library.no_truncation()
        self._library.no_padding()

    def encode_plainly(self, texts: Sequence[str]) -> pa.ListArray:
        """Encode texts directly with the underlying tokenizer, bypassing the piece cache."""
        lengths, ids = [0], [np.zeros(0, np.int32)]
        for part in bounded_slices(
            np.fromiter(map(len, texts), np.int64), CHARACTERS_PER_CALL
        ):
            encodings = self._library.encode_batch_fast(
                texts[part], add_special_tokens=False
            )
            id_lists = [encoding.ids for encoding in encodings]
            lengths.extend(map(len, id_lists))
            ids.append(np.fromiter(chain.from_iterable(id_lists), np.int32))
        return build_id_list_array(np.cumsum(lengths), np.concatenate(ids))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        if not self._by_pieces:
            return self.encode_plainly(texts.to_pylist())
        text = TextBuffer.of(texts)
        split_offsets = _find_split_offsets(text)
        pieces = text.pieces(split_offsets).dictionary_encode()
        encoded = unpack_token_ids(
            self._look_up(pieces.dictionary).take(pieces.indices)
        )
        offsets = encoded.offsets.take(np.searchsorted(split_offsets, text.borders))
        return pa.ListArray.from_arrays(offsets, encoded.values)

    def _look_up(self, unique_pieces: pa.Array) -> pa.Array:
        """Return packed token ids for ``unique_pieces``, encoding only the cache misses.

        The cache uses Arrow, as Python strings take several times the memory and never release it.
        """
        if (
            len(self._cache) > MAX_CACHED_PIECES
            or self._cache["piece"].nbytes > MAX_CACHED_BYTES
        ):
            self._cache = EMPTY_PIECE_BATCH
        hits = self._cache.filter(pc.is_in(self._cache["piece"], unique_pieces))
        cached_ids = hits["ids"].take(pc.index_in(unique_pieces, hits["piece"]))
        is_miss = cached_ids.is_null()
        misses = unique_pieces.filter(is_miss)
        blobs = self._encode_pieces(misses)
        columns = map(pa.concat_arrays, zip(self._cache.columns, (misses, blobs)))
        self._cache = pa.record_batch(list(columns), schema=EMPTY_PIECE_BATCH.schema)
        return pc.replace_with_mask(cached_ids, is_miss, blobs)

    def _encode_pieces(self, pieces: pa.Array) -> pa.Array:
        """Encode each piece as packed token ids.

        Per-piece call overhead costs as much as the encoding itself. If tokens map exactly to the
        input bytes, plain words are concatenated into long rows for encoding, and word boundaries
        are recovered from token lengths.
        """
        if not self._spells_bytes:
            return packed(self.encode_plainly(pieces.to_pylist()))
        is_word = pc.match_substring_regex(pieces, r"^ \pL+$")
        words = TextBuffer.of(pieces.filter(is_word))
        rows = words.pieces(
            np.append(words.borders[::WORDS_PER_ROW], words.borders[-1])
        )
        ids = self.encode_plainly(rows.to_pylist()).values.to_numpy()
        ends = np.cumsum(pc.utf8_length(self._spellings).take(ids).to_numpy())
        word_ids = build_id_list_array(
            np.searchsorted(ends, words.borders, side="right"), ids
        )
        non_word_ids = self.encode_plainly(
            pieces.filter(pc.invert(is_word)).to_pylist()
        )
        words_first = pc.array_sort_indices(is_word, order="descending")
        return packed(
            pa.concat_arrays([word_ids, non_word_ids]).take(
                pc.sort_indices(words_first)
            )
        )

    @cached_property
    def _spellings(self) -> pa.Array:
        max_id = max(self._library.get_vocab().values())
        return pa.array(map(self._library.id_to_token, range(max_id + 1)), pa.string())

    def decode(self, lists: pa.ListArray) -> pa.Array:
        """Decode each list of token ids, keeping special tokens and skipping unknown ids."""
        ids = lists.flatten()
        if self._library.decoder is None and (pc.max(ids).as_py() or 0) < len(
            self._spellings
        ):
            # Without a decoder, the library joins tokens with spaces.
            offsets = lists.offsets.to_numpy()
            tokens = self._spellings.take(ids)
            if not tokens.null_count:
                return pc.binary_join(
                    pa.ListArray.from_arrays(offsets - offsets[0], tokens), " "
                )
        rows = (row.values.to_numpy().tolist() for row in lists)
        texts = [self._library.decode(row, skip_special_tokens=False) for row in rows]
        return pa.array(texts, pa.string())


@dataclass(frozen=True)
class BroadcastTokenizer:
    """A handle to a broadcast tokenizer that is cheap to capture in a closure."""

    sha256: str
    highest_id: int
    definition: Broadcast = field(compare=False)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> BroadcastTokenizer:
        """Load and broadcast a local JSON file, resolving bare filenames in ``$TOKENIZER_DIR``."""
        file = (
            Path(path)
            if os.sep in path
            else Path(os.environ.get("TOKENIZER_DIR", ""), path)
        )
        if file.stat().st_size > MAX_FILE_BYTES:
            raise ValueError(f"{file} is too large to broadcast")
        content = file.read_bytes()
        max_id = max(Tokenizer.from_buffer(content).get_vocab().values())
        definition = spark.sparkContext.broadcast(content.decode())
        return cls(hashlib.sha256(content).hexdigest(), max_id, definition)

    @property
    def codec(self) -> TokenizerCodec:
        """The codec for this tokenizer, loaded once per Python worker."""
        return _load_codec(self)


@lru_cache(maxsize=1)
def _load_codec(tokenizer: BroadcastTokenizer) -> TokenizerCodec:
    # Each Spark task gets one core, but the library defaults to one thread per core on the host.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return TokenizerCodec(tokenizer.definition.value)
