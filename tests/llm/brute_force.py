"""Brute-force reference implementations of the corpus operators."""

from __future__ import annotations

import hashlib
import os
import re
from collections import Counter
from functools import cache

import numpy as np
import xxhash
from tokenizers import Tokenizer

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")
SECRET_ASSIGNMENT_PATTERN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.IGNORECASE | re.ASCII,
)


def sha256(content: str | bytes) -> str:
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()


def pack_little_endian(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


@cache
def library_tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


def token_ids(name: str, text: str | None) -> list[int]:
    return library_tokenizer(name).encode(text or "", add_special_tokens=False).ids


def rule_findings(text: str | None) -> list[tuple[str, int, int]]:
    text = text or ""
    findings = [
        ("assign", *m.span())
        for m in SECRET_ASSIGNMENT_PATTERN.finditer(text)
        if len(m[2]) >= 6
    ]
    findings += [
        ("access", *m.span())
        for m in re.finditer("AKIA[A-Z0-9]+", text)
        if len(m[0]) >= 20
    ]
    findings += [
        ("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24
    ]
    return sorted(findings, key=lambda finding: finding[1])


def simhash(text: str | None) -> int:
    words = WORD_PATTERN.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * ((hashes >> bit) & 1).sum() > len(hashes)
    )


def connected_components(
    fingerprints: dict[int, int], max_distance: int = 3
) -> dict[int, int]:
    ids = np.array(sorted(fingerprints))
    hashes = np.array([fingerprints[doc_id] % 2**64 for doc_id in ids], np.uint64)
    components = {}
    for root in range(len(ids)):
        stack = [] if root in components else [root]
        components.setdefault(root, root)
        while stack:
            for neighbour in np.flatnonzero(
                np.bitwise_count(hashes ^ hashes[stack.pop()]) <= max_distance
            ):
                if neighbour not in components:
                    components[neighbour] = root
                    stack.append(neighbour)
    return {int(ids[member]): int(ids[root]) for member, root in components.items()}


def quality_counts(text: str | None) -> tuple[int, ...]:
    words = WORD_PATTERN.findall(text or "")
    lines = [line for line in (text or "").split("\n") if WORD_PATTERN.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + k
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for k in range(3)
    }
    num_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def non_blank_lines(text: str | None) -> list[tuple[int, str]]:
    trimmed = (line.strip(" \t\v\f\r") for line in (text or "").split("\n"))
    return [(line_no, line) for line_no, line in enumerate(trimmed) if line]


def remove_repeated_runs(
    texts: list, min_lines: int, min_chars: int, long_line_words: int = 25
) -> list:
    """Remove duplicate texts and sufficiently long duplicate line runs from rank-ordered ``texts``."""
    seen, results = set(), []
    for text in texts:
        lines, duplicate_idx = non_blank_lines(text), set()
        for start in range(len(lines)):
            run_hash = hashlib.md5()
            num_chars = 0
            has_long_line = False
            for end in range(start, len(lines)):
                run_hash.update(lines[end][1].encode() + b"\n")
                num_chars += len(lines[end][1])
                has_long_line = (
                    has_long_line
                    or len(WORD_PATTERN.findall(lines[end][1])) >= long_line_words
                )
                meets_min_length = (
                    has_long_line or end - start + 1 >= min_lines
                ) and num_chars >= min_chars
                if run_hash.digest() in seen and (
                    meets_min_length or end - start + 1 == len(lines)
                ):
                    duplicate_idx.update(range(start, end + 1))
                seen.add(run_hash.digest())
        removed_line_nos = {lines[i][0] for i in duplicate_idx}
        for i in duplicate_idx & {i - 1 for i in duplicate_idx}:
            removed_line_nos.update(range(lines[i][0], lines[i + 1][0]))
        retained_lines = (
            line
            for n, line in enumerate((text or "").split("\n"))
            if n not in removed_line_nos
        )
        results.append(text and "\n".join(retained_lines))
    return results


def containment_scores(
    docs: dict[int, str], items: dict[int, str], threshold: float = 0.8
) -> dict:
    def shingles(text: str | None, width: int) -> set[tuple]:
        words = re.findall(r"[^\W_]+", (text or "").lower())
        return set(zip(*(words[offset:] for offset in range(width))))

    shingles_by_item = {
        item_id: next(
            ((w, shingles(text, w)) for w in range(5, 0, -1) if shingles(text, w)), None
        )
        for item_id, text in items.items()
    }
    shingles_by_item = {
        item_id: entry for item_id, entry in shingles_by_item.items() if entry
    }
    scores = {}
    for doc_id, text in docs.items():
        doc_shingles = {
            width: shingles(text, width)
            for width in {w for w, _ in shingles_by_item.values()}
        }
        for item_id, (width, item_shingles) in shingles_by_item.items():
            scores[doc_id, item_id] = len(item_shingles & doc_shingles[width]) / len(
                item_shingles
            )
    return {pair: score for pair, score in scores.items() if score >= threshold}
