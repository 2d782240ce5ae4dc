"""A commit log of versioned JSON records, each written atomically. The latest record holds the current state."""

from __future__ import annotations

import json
import uuid
from bisect import bisect_left
from dataclasses import dataclass

from pyspark.sql import SparkSession

from tallyhouse.sources import folders


@dataclass(frozen=True)
class CommitLog:
    spark: SparkSession
    folder: str

    def latest(self) -> tuple[int, dict]:
        """Return the latest version and its record, or ``(0, {})`` if there is none, without listing the directory."""
        upper_bound = 1
        while self._has(upper_bound):
            upper_bound *= 2
        version = (
            bisect_left(
                range(upper_bound),
                True,
                lo=upper_bound // 2 + 1,
                key=lambda candidate: not self._has(candidate),
            )
            - 1
        )
        return version, (
            json.loads(folders.read_text(self.spark, self._path(version)))
            if version
            else {}
        )

    def add(self, version: int, record: dict) -> None:
        """Commit a record atomically by writing a hidden temporary file and renaming it."""
        temp_path = f"{self.folder}/_draft-{uuid.uuid4().hex}"
        folders.write_text(self.spark, temp_path, json.dumps(record))
        folders.rename(self.spark, temp_path, self._path(version))

    def _has(self, version: int) -> bool:
        return folders.exists(self.spark, self._path(version))

    def _path(self, version: int) -> str:
        return f"{self.folder}/{version:010d}.json"
