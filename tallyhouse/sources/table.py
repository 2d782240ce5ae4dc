"""A table stored as a folder of Parquet or JSON files with a declared schema."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import cache
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.functions.hashing import pack_digest, unpack_digest
from tallyhouse.operators.sizing import get_shuffle_partitions
from tallyhouse.sources import folders

# With fewer shuffle partitions than this, hash partitioning a few dozen months causes too much skew.
_MIN_WRITE_SLOTS = 128

ZSTD = {"compression": "zstd"}
_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
    "ignoreNullFields": "false",
    "mode": "FAILFAST",
}


def zstd(level: int, plain: Sequence[str] = ()) -> dict[str, str]:
    """Build Parquet zstd options. ``plain`` columns skip dictionary encoding, as runs compress better without it."""
    encodings = {f"parquet.enable.dictionary#{name}": "false" for name in plain}
    return {**ZSTD, "parquet.compression.codec.zstd.level": str(level), **encodings}


@cache
def column_names(schema: str) -> tuple[str, ...]:
    return tuple(StructType.fromDDL(schema).names)


def create_local_dataframe(
    spark: SparkSession, records: Sequence[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Create a small local relation of known size that needs no Python worker. Missing fields are null."""
    spark_schema = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(list(records), to_arrow_schema(spark_schema)), spark_schema
    )


@dataclass(frozen=True)
class Table:
    """A file-based table that any Spark reader can load directly. Concurrent writers are not supported.

    ``digests`` lists the hex digest columns, which are packed as binary for shuffles.
    """

    spark: SparkSession
    path: str
    schema: str
    partition_by: tuple[str, ...] = ()
    sort_by: tuple[str, ...] = ()
    file_format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)
    digests: tuple[str, ...] = ()

    @classmethod
    def json_lines(
        cls,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_by: tuple[str, ...] = (),
    ) -> Table:
        """Define a JSON Lines table with explicit nulls and UTC timestamps."""
        return cls(
            spark, path, schema, partition_by, file_format="json", options=_JSON_OPTIONS
        )

    @property
    def columns(self) -> tuple[str, ...]:
        return column_names(self.schema)

    def exists(self) -> bool:
        return folders.exists(self.spark, self.path)

    def read(self) -> DataFrame:
        """Read the table, returning an empty DataFrame if it was never written."""
        return self._load(self.path)

    def read_partition(self, value: int) -> DataFrame:
        """Read the rows for one value of the first partition column, without listing other partitions."""
        return self._load(f"{self.path}/{self.partition_by[0]}={value:d}")

    def replace(self, df: DataFrame, clustered: bool = False) -> Table:
        """Overwrite the table. Set ``clustered`` to skip the shuffle if ``df`` is already partitioned the same way."""
        self._writer(df, clustered).mode("overwrite").option(
            "partitionOverwriteMode", "static"
        ).save(self.path)
        return self

    def append(self, df: DataFrame, clustered: bool = False) -> Table:
        self._writer(df, clustered).mode("append").save(self.path)
        return self

    def replace_partitions(self, df: DataFrame, clustered: bool = False) -> Table:
        """Overwrite only the partitions present in ``df``. Spark stages them and swaps them in on commit."""
        self._writer(df, clustered).mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        ).save(self.path)
        return self

    def cluster(self, df: DataFrame) -> DataFrame:
        """Rebalance by the partition columns: small partitions get one task each, and large ones are split."""
        digest_cols = [name for name in self.digests if name in df.columns]
        packed_df = df.withColumns({name: pack_digest(name) for name in digest_cols})
        rebalanced_df = packed_df.hint(
            "rebalance",
            max(get_shuffle_partitions(df), _MIN_WRITE_SLOTS),
            *self.partition_by,
        )
        return rebalanced_df.withColumns(
            {name: unpack_digest(name) for name in digest_cols}
        )

    def _load(self, path: str) -> DataFrame:
        if not folders.exists(self.spark, path):
            return create_local_dataframe(self.spark, [], self.schema)
        reader = (
            self.spark.read.format(self.file_format)
            .schema(self.schema)
            .options(**self.options)
        )
        return (
            (reader if path == self.path else reader.option("basePath", self.path))
            .load(path)
            .select(*self.columns)
        )

    def _writer(self, df: DataFrame, clustered: bool = False) -> DataFrameWriter:
        df = df.select(*self.columns)
        if self.partition_by and not clustered:
            df = self.cluster(df)
        if self.sort_by:
            df = df.sortWithinPartitions(*self.partition_by, *self.sort_by)
        return (
            df.write.format(self.file_format)
            .options(**self.options)
            .partitionBy(*self.partition_by)
        )
