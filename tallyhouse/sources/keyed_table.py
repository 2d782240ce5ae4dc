"""A single table that is upserted by key."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.grouping import latest_per_key
from tallyhouse.sources.store import Store, StoredTable


class KeyedTable:
    """A merge-on-read table. Each upsert writes only its own rows, with a ``revision`` for ``fold`` to order by."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        fold: Callable[[DataFrame], DataFrame],
    ):
        self.store = Store(spark, path)
        self.schema = f"{schema}, revision int"
        self._rows = StoredTable("rows", self.schema, fold=fold)

    @classmethod
    def latest_wins(
        cls, spark: SparkSession, path: str, schema: str, *keys: str
    ) -> KeyedTable:
        return cls(
            spark, path, schema, partial(latest_per_key, keys=keys, order=["revision"])
        )

    def exists(self) -> bool:
        return self.store.current().number > 0

    def read(self) -> DataFrame:
        return self.store.current().read(self._rows).drop("revision")

    def upsert(self, df: DataFrame) -> KeyedTable:
        with self.store.revise() as revision:
            revision.append(
                self._rows, df.withColumn("revision", F.lit(revision.number))
            )
        return self
