"""Tests for secret scanning. All credentials are fake."""

import math
import random
import string
from collections import Counter

import pytest

from kinetrace.llm import jobs
from tests.llm.brute_force import rule_findings, sha256
from tests.llm.samples import rows_of

FAKE_SECRET = "q8Zr2LmX0vTn5KdW9sYb3HfJ7cPa1GuE"


def test_job_matches_brute_force(spark, corpus, texts):
    def build_expected_row(doc_id, text):
        findings = rule_findings(text)
        counts = Counter(kind for kind, _, _ in findings)
        serialized = ",".join(":".join(map(str, finding)) for finding in findings)
        return (
            doc_id,
            counts["assign"],
            counts["access"],
            counts["hex"],
            sha256(serialized),
            serialized,
        )

    def drop_entropy_findings(*columns):
        return *columns[:-1], ",".join(
            s for s in columns[-1].split(",") if "entropy" not in s
        )

    actual = Counter(
        drop_entropy_findings(*row) for row in jobs.secret_scan(spark, corpus).collect()
    )
    assert actual == Counter(build_expected_row(*row) for row in texts)
