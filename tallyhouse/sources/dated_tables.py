"""Tables for incremental processing by date: an append log and running totals."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession

from tallyhouse.operators.grouping import totals
from tallyhouse.sources.batch_table import BatchTable


class DatedLog(BatchTable):
    """A log of rows appended in numbered batches, with efficient reads by date."""

    def __init__(self, spark: SparkSession, path: str, schema: str, day: Column):
        super().__init__(spark, path, schema, lambda: day)

    def read_days(
        self, dates: Collection[date], batch_filter: Column | None = None
    ) -> DataFrame:
        """Read the rows for the given dates. ``batch_filter`` is an optional predicate on the ``batch`` column."""
        df = self.store.current().read_days(self._rows, dates)
        return (df if batch_filter is None else df.filter(batch_filter)).drop("batch")


class RunningTotals:
    """Running totals per key. Each batch stores only its deltas and overwrites them if it is replayed."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        day: Column,
    ):
        self._additions = DatedLog(spark, path, schema, day)
        self._keys = keys

    def add(self, batch_id: int, deltas: DataFrame) -> None:
        self._additions.write(batch_id, deltas)

    def read(self, before: int | None = None) -> DataFrame:
        """Return the current totals, or the totals of the batches preceding batch ``before``."""
        deltas = self._additions.read(before)
        return totals(deltas.groupBy(*self._keys), *deltas.drop(*self._keys).columns)
