"""A table that appends numbered batches with exactly-once semantics."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.calendar import year_month_of
from tallyhouse.sources.store import (
    RemoveCallback,
    Revision,
    Store,
    StoredTable,
    collect_distinct_dates,
)

TARGET_FILE_BYTES = 128 << 20


class BatchTable:
    """A table that tags each row with its batch ID, so rewriting a batch replaces it, even after compaction."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        day: Callable[[], Column] | None = None,
    ):
        self.store = Store(spark, path)
        self._rows = StoredTable("rows", f"{schema}, batch bigint", day)

    def exists(self) -> bool:
        return self.store.current().number > 0

    def write(self, batch_id: int, df: DataFrame) -> DataFrame:
        """Write one batch idempotently and return the persisted rows."""
        with self.store.revise() as revision:
            last_batch_id = revision.notes.get("last_batch", batch_id - 1)
            if batch_id <= last_batch_id:
                self._withdraw(revision, batch_id)
            revision.notes["last_batch"] = max(batch_id, last_batch_id)
            return revision.append(
                self._rows, df.withColumn("batch", F.lit(batch_id).cast("bigint"))
            ).drop("batch")

    def read(self, before: int | None = None) -> DataFrame:
        """Read all rows, or only those with a batch ID less than ``before``."""
        df = self.store.current().read(self._rows)
        return (df if before is None else df.filter(F.col("batch") < before)).drop(
            "batch"
        )

    def compact(
        self,
        target_bytes: int = TARGET_FILE_BYTES,
        remove: RemoveCallback | None = None,
    ) -> None:
        """Compact small files by month, skipping months that are already compact. Not safe with concurrent writers.

        ``remove`` is called for every replaced directory. By default, only those created in this run are deleted.
        """
        store = Store(self.store.spark, self.store.folder, remove)
        with store.revise() as revision:
            revision.compact(self._rows, target_bytes)
        store.sweep()

    def file_counts(self) -> dict[int, int]:
        """Return the number of active data files per month, keyed by ``yyyymm``."""
        return self.store.current().file_counts(self._rows)

    def _withdraw(self, revision: Revision, batch_id: int) -> None:
        existing_rows = revision.read(self._rows).filter(F.col("batch") == batch_id)
        if not existing_rows.isEmpty():
            affected_months = (
                set(
                    map(
                        year_month_of,
                        collect_distinct_dates(existing_rows, self._rows.day()),
                    )
                )
                if self._rows.day
                else None
            )
            revision.replace(
                self._rows,
                revision.read(self._rows, affected_months).filter(
                    F.col("batch") != batch_id
                ),
                affected_months,
            )
