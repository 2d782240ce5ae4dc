"""Fact table export: ZSTD Parquet under ``sales/version=/partition_year=/partition_month=``."""

from __future__ import annotations

from collections.abc import Collection, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.plans.star.facts import FACT_ENCODING, FACT_PARTITIONS, FACT_SCHEMA
from tallyhouse.sources import folders
from tallyhouse.sources.commits import CommitLog
from tallyhouse.sources.scratch import ensure_folder, released_afterwards, stage
from tallyhouse.sources.store import RemoveCallback
from tallyhouse.sources.table import Table

_MAX_WRITERS_CONF_KEY = "spark.sql.maxConcurrentOutputFileWriters"
# Matches the number of files Spark packs into one split by default. A task with more months sorts its remaining rows.
_MAX_CONCURRENT_WRITERS = 32


@dataclass(frozen=True)
class SalesExport:
    spark: SparkSession
    folder: str

    def versions(self) -> list[str]:
        return [
            name.removeprefix("version=")
            for name in folders.children(self.spark, f"{self.folder}/sales")
        ]

    def folder_of(self, version: str) -> str:
        return f"{self.folder}/sales/version={folders.validate_folder_name(version)}"

    def table(self, version: str) -> Table:
        return self._table_at(self.folder_of(version))

    @released_afterwards()
    def publish(self, fact: DataFrame, version: str, clustered: bool = False) -> None:
        """Overwrite a single version, keeping its existing files until the new ones are fully written.

        Set ``clustered`` when ``fact`` is read from year/month partitions, to copy it without a shuffle or sort.
        """
        table = self._table_at(ensure_folder(self.spark, self.folder_of(version)))
        existing_partitions = self._months_in(table.path)
        if existing_partitions and existing_partitions - {
            _month_partition_path(*month)
            for month in fact.select(*FACT_PARTITIONS).distinct().collect()
        }:
            # A partition overwrite would leave stale months, so stage all the data and replace the whole table.
            table.replace(stage(fact, "export"))
        else:
            with self._without_sorting(clustered):
                table.replace_partitions(fact, clustered)

    def amend(
        self,
        version: str,
        months: Collection[tuple[int, int]],
        facts: DataFrame,
        remove: RemoveCallback,
        clustered: bool = False,
    ) -> None:
        """Replace the given month partitions of a version with ``facts``, which may leave a month empty.

        New partitions are staged and recorded in a commit log before any old one is removed, so that
        :meth:`finish_amending` can complete the swap after a crash. For ``clustered`` see :meth:`publish`.
        """
        staging_dir = ensure_folder(self.spark, self._aside(version))
        with self._without_sorting(clustered):
            self._table_at(f"{staging_dir}/facts").append(facts, clustered)
        target_partitions = [_month_partition_path(*month) for month in months]
        staged_partitions = self._months_in(f"{staging_dir}/facts")
        CommitLog(self.spark, staging_dir).add(
            1,
            {
                partition: partition in staged_partitions
                for partition in target_partitions
            },
        )
        self.finish_amending(version, remove)

    def finish_amending(self, version: str, remove: RemoveCallback) -> None:
        """Swap in the partitions of a committed amendment and clean up files left by incomplete writes."""
        staging_dir = self._aside(version)
        version_dir = self.folder_of(version)
        for partition, has_replacement in (
            CommitLog(self.spark, staging_dir).latest()[1].items()
        ):
            is_staged = folders.exists(self.spark, f"{staging_dir}/facts/{partition}")
            if (is_staged or not has_replacement) and folders.exists(
                self.spark, f"{version_dir}/{partition}"
            ):
                remove(f"{version_dir}/{partition}")
            if is_staged:
                folders.rename(
                    self.spark,
                    f"{staging_dir}/facts/{partition}",
                    f"{version_dir}/{partition}",
                )
        spark_staging_dirs = (
            name
            for name in folders.children(self.spark, version_dir)
            if name.startswith(".spark-staging")
        )
        for path in (
            staging_dir,
            *(f"{version_dir}/{name}" for name in spark_staging_dirs),
        ):
            if folders.exists(self.spark, path):
                remove(path)

    def read(self) -> DataFrame:
        """Read all exported versions. ``version`` is declared as a string to preserve leading zeros."""
        schema = f"version string, {FACT_SCHEMA}"
        return Table(
            self.spark, f"{self.folder}/sales", schema, ("version", *FACT_PARTITIONS)
        ).read()

    def contents(self) -> DataFrame:
        """Compute control totals for each partition from the exported files."""
        return (
            self.read()
            .groupBy("version", *FACT_PARTITIONS)
            .agg(
                F.count("*").alias("fact_rows"),
                F.sum("line_amount").alias("net_sales"),
                F.min("sales_key").alias("min_sales_key"),
                F.max("sales_key").alias("max_sales_key"),
            )
        )

    @contextmanager
    def _without_sorting(self, clustered: bool) -> Iterator[None]:
        """Enable concurrent file writers (one per month) for clustered input, unless the session sets its own limit.

        Spark would otherwise sort each split by month and spill, as fact rows take five times their disk size in memory.
        """
        if not clustered or self.spark.conf.get(_MAX_WRITERS_CONF_KEY, None):
            yield
            return
        self.spark.conf.set(_MAX_WRITERS_CONF_KEY, _MAX_CONCURRENT_WRITERS)
        try:
            yield
        finally:
            self.spark.conf.unset(_MAX_WRITERS_CONF_KEY)

    def _aside(self, version: str) -> str:
        return f"{self.folder}/amendments/{folders.validate_folder_name(version)}"

    def _table_at(self, path: str) -> Table:
        return Table(
            self.spark, path, FACT_SCHEMA, FACT_PARTITIONS, options=FACT_ENCODING
        )

    def _months_in(self, path: str) -> set[str]:
        year_dirs = (
            name
            for name in folders.children(self.spark, path)
            if name.startswith("partition_year=")
        )
        return {
            f"{year_dir}/{month_dir}"
            for year_dir in year_dirs
            for month_dir in folders.children(self.spark, f"{path}/{year_dir}")
        }


def _month_partition_path(year: int, month: int) -> str:
    return f"partition_year={year:d}/partition_month={month:d}"
