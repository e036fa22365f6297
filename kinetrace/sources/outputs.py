"""Output directory management for a job's tables, files and reports."""

from __future__ import annotations

import json
import logging
import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from kinetrace.session import new_scratch_path
from kinetrace.sources.files import create_file, exists, is_write_complete, read_file
from kinetrace.sources.tables import files_digest

log = logging.getLogger(__name__)

RUN_ID = re.compile(r"[A-Za-z0-9][A-Za-z0-9_.-]*")


@dataclass(frozen=True)
class JobOutput:
    """Writes named outputs under ``folder`` without modifying its other contents."""

    spark: SparkSession
    folder: str

    @classmethod
    def open(cls, spark: SparkSession, folder: str | None, job_name: str) -> JobOutput:
        """Create a ``JobOutput`` for ``folder``, defaulting to a new path in shared storage."""
        return cls(
            spark, folder.rstrip("/") if folder else new_scratch_path(spark, job_name)
        )

    def for_run(self, run_id: str) -> JobOutput:
        """Return a ``JobOutput`` for the given run's subdirectory."""
        if not RUN_ID.fullmatch(run_id):
            raise ValueError(
                f"a run id may hold letters, digits, '_', '.' and '-': {run_id!r}"
            )
        return JobOutput(self.spark, self.path(f"runs/{run_id}"))

    def path(self, name: str) -> str:
        """Return the path of the output ``name``."""
        return f"{self.folder}/{name}"

    def table(
        self,
        name: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        compression: str | None = None,
    ) -> DataFrame:
        """Write or overwrite a Parquet table, then read it back."""
        writer = df.write.mode("overwrite").partitionBy(*partition_by)
        writer.parquet(self.path(name), compression=compression)
        log.info("wrote table %s", self.path(name))
        return (
            self.spark.read.schema(df.schema)
            .parquet(self.path(name))
            .select(df.columns)
        )

    def text(
        self, name: str, lines: DataFrame, partition_by: Sequence[str] = ()
    ) -> None:
        """Write text with dynamic partition overwrite, keeping partitions absent from ``lines``."""
        writer = lines.write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.partitionBy(*partition_by).text(self.path(name))
        log.info("wrote text %s", self.path(name))

    def claim(
        self, name: str, inputs: Sequence[str | None], **settings: object
    ) -> None:
        """Save a fingerprint of the inputs and settings for ``name``, or validate it on a rerun.

        Completed stages are reused, so a rerun raises ``ValueError`` if either has changed.
        """
        path = self.path(f"claims/{name}.json")
        fingerprint = {key: repr(value) for key, value in settings.items()}
        fingerprint["inputs"] = files_digest(self.spark, list(filter(None, inputs)))
        if not exists(self.spark, path):
            create_file(self.spark, path, json.dumps(fingerprint, indent=2).encode())
        saved = json.loads(read_file(self.spark, path))
        changed_keys = [
            key for key in saved | fingerprint if saved.get(key) != fingerprint.get(key)
        ]
        if changed_keys:
            raise ValueError(
                f"{self.folder} was begun with other {', '.join(changed_keys)}; use a new run id"
            )

    def stage(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        """Reuse table ``name`` if complete, otherwise build and write it. Call ``claim`` first."""
        if self.has(name):
            log.info("reusing finished stage %s", self.path(name))
            return self.spark.read.parquet(self.path(name))
        return self.table(name, build())

    def has(self, name: str) -> bool:
        """Return whether the output ``name`` was written successfully."""
        return is_write_complete(self.spark, self.path(name))

    def report(self, name: str, df: DataFrame) -> None:
        """Write or overwrite a human-readable summary as JSON Lines under ``reports``."""
        df.write.mode("overwrite").json(
            self.path(f"reports/{name}"), ignoreNullFields=False
        )
        log.info("wrote report %s", self.path(f"reports/{name}"))
