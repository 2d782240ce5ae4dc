"""Write-once archives of ingested data. The manifest is written last and acts as the commit marker."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tallyhouse.errors import DataQualityError
from tallyhouse.functions.hashing import ROWS_DIGEST_KIND, VERSION_LENGTH
from tallyhouse.plans.ingest.deliveries import has_expected_header
from tallyhouse.plans.ingest.versioning import get_first_deliveries, with_content_hash
from tallyhouse.sources.inputs import LINE_ENCODING, RAW_SCHEMA
from tallyhouse.sources.scratch import released_afterwards, stage
from tallyhouse.sources.table import Table, create_local_dataframe

_PROVENANCE_FIELDS = "source_version string, source_path string, archived_at timestamp, file_bytes bigint"
_FILE_MANIFEST_SCHEMA = f"sha256 string, {_PROVENANCE_FIELDS}"
_SNAPSHOT_MANIFEST_SCHEMA = (
    f"source_hash string, hash_kind string, {_PROVENANCE_FIELDS}"
)


class FileArchive:
    """Archive of raw file contents, deduplicated by content hash.

    Contents are packed into Parquet files sorted by version. This keeps the file count low even with
    millions of deliveries, and lets a lookup by version skip most of each file.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        schema = "source_version string, sha256 string, file_content binary"
        self.contents = Table(
            spark, f"{folder}/contents", schema, sort_by=("source_version",)
        )
        self.manifests = Table.json_lines(
            spark, f"{folder}/manifests", _FILE_MANIFEST_SCHEMA
        )

    def add(self, files: DataFrame) -> FileArchive:
        """Archive the first delivery of each new content hash, skipping files without the expected header."""
        with released_afterwards():
            hashed_files = with_content_hash(files.filter(has_expected_header())).drop(
                "file_content"
            )
            unarchived = stage(
                hashed_files.join(
                    self.manifests.read().select("sha256"), "sha256", "left_anti"
                ),
                "hashes",
            )
            if not unarchived.isEmpty():
                first_deliveries = get_first_deliveries(unarchived)
                # An interrupted run may have written a file's content but not its manifest.
                files_to_write = first_deliveries.join(
                    self.contents.read().select("sha256"), "sha256", "left_anti"
                )
                self.contents.append(
                    with_content_hash(
                        files.join(
                            files_to_write.select("file_id"), "file_id", "left_semi"
                        )
                    )
                )
                manifests = unarchived.join(
                    first_deliveries.select("file_id"), "file_id", "left_semi"
                )
                self.manifests.append(
                    manifests.withColumnRenamed("delivered_at", "archived_at")
                )
        return self

    def retrieve(self, source_version: str) -> DataFrame:
        return self.contents.read().filter(F.col("source_version") == source_version)


class SnapshotStore:
    """Stores the numbered raw records of each source version under ``<folder>/<version>``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self.manifests = Table.json_lines(
            spark, f"{folder}/manifests", _SNAPSHOT_MANIFEST_SCHEMA
        )

    def records(self, source_hash: str) -> Table:
        return Table(
            self.spark,
            f"{self.folder}/{source_hash[:VERSION_LENGTH]}",
            RAW_SCHEMA,
            options=LINE_ENCODING,
        )

    def manifest(self, source_hash: str) -> Row | None:
        """Return a version's snapshot manifest, or ``None`` if there is no complete snapshot."""
        version_filter = F.col("source_version") == source_hash[:VERSION_LENGTH]
        return (
            self.manifests.read().filter(version_filter).first()
            if self.records(source_hash).exists()
            else None
        )

    def keep(
        self,
        source_hash: str,
        df: DataFrame,
        source_path: str,
        size_bytes: int,
        archived_at: datetime,
    ) -> Table:
        """Get or create a version's snapshot. ``df`` is read only if no complete snapshot exists."""
        version = source_hash[:VERSION_LENGTH]
        records = self.records(source_hash)
        existing_manifest = self.manifest(source_hash)
        if existing_manifest is None:
            records.replace(df)
            manifest = {
                "source_hash": source_hash,
                "hash_kind": ROWS_DIGEST_KIND,
                "source_version": version,
                "source_path": source_path,
                "archived_at": archived_at,
                "file_bytes": size_bytes,
            }
            self.manifests.append(
                create_local_dataframe(self.spark, [manifest], self.manifests.schema)
            )
        elif existing_manifest.source_hash != source_hash:
            raise DataQualityError(
                f"Version {version} is taken by another content, {existing_manifest.source_hash}."
            )
        return records
