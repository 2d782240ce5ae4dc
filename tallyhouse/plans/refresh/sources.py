"""Refresh sources: a table of raw lines, CSV files, a table of delivered files, or an archived version.

Each source is identified by a fingerprint of its numbered records, so identical records have the
same version regardless of file size, line endings, or how they are split across files.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.errors import DataQualityError
from tallyhouse.functions.hashing import version_from_digest
from tallyhouse.functions.sales import coalesce_zero
from tallyhouse.operators.grouping import latest_per_key
from tallyhouse.operators.joins import lookup_sparse
from tallyhouse.operators.ordering import running_sums
from tallyhouse.plans.ingest import deliveries
from tallyhouse.plans.ingest.versioning import fingerprint_records, with_content_hash
from tallyhouse.plans.refresh.warehouse import Warehouse
from tallyhouse.session import run_in_parallel
from tallyhouse.sources import folders
from tallyhouse.sources.csv_files import read_csv_source
from tallyhouse.sources.inputs import RAW_SCHEMA
from tallyhouse.sources.scratch import stage


@dataclass(frozen=True)
class SourceVersion:
    """A source's contents at a point in time. ``parts`` lists the ``source_hash`` and ``file_bytes`` of its files."""

    source_hash: str
    file_bytes: int
    records: DataFrame
    parts: DataFrame | None = None

    @classmethod
    def of(
        cls,
        records: DataFrame,
        file_bytes: int | None = None,
        parts: DataFrame | None = None,
    ) -> SourceVersion:
        """Create a version by fingerprinting numbered raw records. ``file_bytes`` defaults to the size of their values."""
        fingerprint = fingerprint_records(records).first()
        return cls(
            fingerprint.source_hash,
            fingerprint.text_bytes if file_bytes is None else file_bytes,
            records,
            parts,
        )


class Source(Protocol):
    path: str

    def open(self, warehouse: Warehouse, run_id: str) -> SourceVersion:
        """Validate the source and fingerprint its contents."""


@dataclass(frozen=True)
class TableSource:
    """Raw lines that already have unique row numbers. ``path`` is metadata only; no data is read from it."""

    rows: DataFrame
    path: str

    def open(self, warehouse: Warehouse, run_id: str) -> SourceVersion:
        expected_dtypes = [
            (field.name, field.dataType.simpleString())
            for field in StructType.fromDDL(RAW_SCHEMA)
        ]
        if missing_columns := [
            f"{name} {dtype}"
            for name, dtype in expected_dtypes
            if (name, dtype) not in self.rows.dtypes
        ]:
            raise DataQualityError(
                f"{self.path} lacks the columns {', '.join(missing_columns)}."
            )
        return SourceVersion.of(self.rows)


@dataclass(frozen=True)
class CsvSource:
    """A CSV file, directory or glob pattern, read as a single source in filename order."""

    path: str

    def open(self, warehouse: Warehouse, run_id: str) -> SourceVersion:
        records = read_csv_source(warehouse.spark, self.path)
        return SourceVersion.of(
            records, folders.size_in_bytes(warehouse.spark, self.path)
        )


@dataclass(frozen=True)
class DeliveredFiles:
    """The latest loadable delivery for each path, concatenated into a single source in path order.

    Opening the source archives the selected files and records the rejected deliveries.
    """

    files: DataFrame
    path: str

    def open(self, warehouse: Warehouse, run_id: str) -> SourceVersion:
        parsed_files = deliveries.parse_files(with_content_hash(self.files))
        is_loadable = deliveries.is_loadable()
        latest_files = latest_per_key(
            parsed_files.verdicts.filter(is_loadable),
            ["source_path"],
            deliveries.DELIVERY_ORDER,
        )
        cumulative_counts = running_sums(
            latest_files, [], ["source_path"], upto=F.col("record_count")
        )
        offset = (F.col("upto") - F.col("record_count")).alias("offset")
        selected_files = stage(
            cumulative_counts.select(
                "file_id", offset, F.col("sha256").alias("source_hash"), "file_bytes"
            ),
            "chosen",
        )

        def build_source_version() -> SourceVersion:
            records = parsed_files.records(selected_files.select("file_id", "offset"))
            renumbered_records = records.withColumn(
                "source_row_number", F.col("offset") + F.col("source_row_number")
            )
            (total_bytes,) = selected_files.agg(
                coalesce_zero(F.sum("file_bytes"))
            ).first()
            return SourceVersion.of(
                renumbered_records,
                total_bytes,
                selected_files.select("source_hash", "file_bytes").distinct(),
            )

        rejected_files = parsed_files.verdicts.filter(~is_loadable).withColumn(
            "run_id", F.lit(run_id)
        )
        version, _, _ = run_in_parallel(
            warehouse.spark,
            build_source_version,
            lambda: warehouse.files.add(
                lookup_sparse(self.files, selected_files.select("file_id"), "file_id")
            ),
            lambda: warehouse.refused_files.append(rejected_files),
        )
        return version


@dataclass(frozen=True)
class ArchivedVersion:
    """A source version read from the warehouse's snapshot archive. Loading it rolls the warehouse back."""

    version: str

    @property
    def path(self) -> str:
        return f"archive/snapshots/{self.version}"

    def open(self, warehouse: Warehouse, run_id: str) -> SourceVersion:
        registry_entry = (
            warehouse.versions.read()
            .filter(version_from_digest("source_hash") == self.version)
            .first()
        )
        manifest = registry_entry and warehouse.snapshots.manifest(
            registry_entry.source_hash
        )
        if not manifest:
            raise DataQualityError(
                f"{warehouse.root} has no snapshot of the version {self.version}."
            )
        snapshot_version = SourceVersion.of(
            warehouse.snapshots.records(registry_entry.source_hash).read(),
            manifest.file_bytes,
        )
        if (
            not snapshot_version.source_hash
            == manifest.source_hash
            == registry_entry.source_hash
        ):
            raise DataQualityError(
                f"The snapshot of the version {self.version} does not match its manifest."
            )
        return snapshot_version
