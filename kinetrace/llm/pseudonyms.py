"""Replace PII with keyed, format-preserving pseudonyms.

Card numbers map to valid card numbers and dates to valid dates, so the text still reads naturally.
The mapping is a permutation determined only by the secret: it is consistent across documents, tasks
and runs, distinct values never collide, and there is no lookup table to shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, conv, sha2, substring

from kinetrace.llm.corpus import (
    Columns,
    unused_column_name,
    map_text_column,
    sanitized_text,
)
from kinetrace.llm.feistel import FeistelCipher
from kinetrace.llm.personal_formats import PII_FORMATS

PII_PREFILTER = re.compile("[0-9@]")
REWRITE_SCHEMA = (
    "text string, replaced array<struct<kind: string, start: int, end: int>>"
)


def _find_replacements(
    text: str, shuffler: FeistelCipher
) -> Iterator[tuple[int, int, str, str]]:
    """Yield (start, end, kind, pseudonym) for each valid match in order. Matches never span lines."""
    offset = 0
    for line in text.split("\n"):
        if PII_PREFILTER.search(line):
            matched_mask = bytearray(len(line))
            replacements = []
            for kind, pattern, rewrite in PII_FORMATS:
                for match in pattern.finditer(line):
                    start, end = match.span()
                    if not any(matched_mask[start:end]) and (
                        pseudonym := rewrite(match, shuffler)
                    ):
                        matched_mask[start:end] = b"\1" * (end - start)
                        replacements.append(
                            (offset + start, offset + end, kind, pseudonym)
                        )
            yield from sorted(replacements)
        offset += len(line) + 1


def rewrite_text(
    text: str, shuffler: FeistelCipher
) -> tuple[str, list[tuple[str, int, int]]]:
    """Return the text with PII replaced, and the kind and original span of each replacement."""
    parts, replaced_spans, last_end = [], [], 0
    for start, end, kind, pseudonym in _find_replacements(text, shuffler):
        parts += text[last_end:start], pseudonym
        replaced_spans.append((kind, start, end))
        last_end = end
    return "".join([*parts, text[last_end:]]), replaced_spans


def _rewrite_batch(texts: pa.Array, shuffler: FeistelCipher) -> Columns:
    candidate_mask = pc.match_substring_regex(texts, PII_PREFILTER.pattern).to_pylist()
    results = [
        rewrite_text(text.as_py(), shuffler) if is_candidate else (None, [])
        for text, is_candidate in zip(texts, candidate_mask)
    ]
    return {
        "text": [text if replaced_spans else None for text, replaced_spans in results],
        "replaced": [replaced_spans for _, replaced_spans in results],
    }


def _rewrite_documents(docs: DataFrame, shuffler: FeistelCipher) -> DataFrame:
    temp_col = unused_column_name(docs)
    rewrite = partial(_rewrite_batch, shuffler=shuffler)
    result = col(temp_col)
    return (
        docs.withColumn(
            temp_col, map_text_column(docs.sparkSession, rewrite, REWRITE_SCHEMA)
        )
        .withColumns(
            {"text": coalesce(result["text"], "text"), "replaced": result["replaced"]}
        )
        .drop(temp_col)
    )


def pseudonymise(docs: DataFrame, secret: str) -> DataFrame:
    """Replace PII in ``text`` and record each kind and original code point span in ``replaced``.

    Covers card numbers (Luhn), IBANs (mod 97), US Social Security numbers, phone numbers, IPv4, IPv6
    and MAC addresses, dates from 1900 to 2099 and email local parts. Separators, card network,
    country and email domain are preserved, as are letters outside ``ALPHABETS`` and values that fail
    validation. A value gets the same pseudonym regardless of punctuation. For dates, this holds only
    when the pseudonym fits the original date format.
    This is not anonymisation: small domains such as dates remain vulnerable to frequency analysis.

    Each row is processed in full and independently, so duplicate rows and nulls in other columns
    have no effect. Null and empty texts are unchanged, an existing ``replaced`` column is
    overwritten, and empty input produces empty output.
    """
    return _rewrite_documents(docs, FeistelCipher.from_secret(secret))


def restore(docs: DataFrame, secret: str) -> DataFrame:
    """Reverse ``pseudonymise`` using the same secret."""
    return _rewrite_documents(docs, FeistelCipher.from_secret(secret, direction=-1))


def derive_corpus_secret(docs: DataFrame) -> str:
    """Derive a secret that can only be reproduced with access to all the original texts.

    It needs no key store and is deterministic across runs, but changes whenever the corpus does.
    """
    digests = docs.select(sha2(sanitized_text(), 256).alias("digest"))
    digest_parts = (conv(substring("digest", 1 + 16 * i, 16), 16, 10) for i in range(4))
    sums = digests.agg(
        *(F.sum(part.cast("decimal(28)")) for part in digest_parts)
    ).first()
    return ":".join(map(str, sums))
