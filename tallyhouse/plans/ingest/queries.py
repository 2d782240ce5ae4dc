"""Ingestion jobs for delivered source files and the invoice feed."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans.ingest import deliveries, versioning
from tallyhouse.plans.ingest.archive import FileArchive, SnapshotStore
from tallyhouse.plans.ingest.backfill import backfill
from tallyhouse.plans.layers import RAW_TABLE, Layers
from tallyhouse.sources.inputs import RAW_SCHEMA, input_path, read_input
from tallyhouse.sources.scratch import output_folder, stage
from tallyhouse.sources.table import Table


def header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each delivered file's header and whether it matches the expected header."""
    return deliveries.audit_headers(_read_source_files(spark, data_dir))


def source_file_triage(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate the delivered files and record each rejected file with its rejection reason."""
    validated = deliveries.triage(_read_source_files(spark, data_dir))
    validation_results = stage(
        validated.select("file_id", "source_path", "file_status", "record_count"),
        "triage",
    )
    rejected_files = validation_results.filter(~deliveries.is_loadable())
    deliveries.rejected_files_table(spark, output_folder(spark, out_dir)).replace(
        rejected_files
    )
    return validation_results


def fingerprint_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each delivered file's hash, its version and the first delivery with identical content."""
    return versioning.fingerprint_files(_read_source_files(spark, data_dir))


def fingerprint_large_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a content version for the whole invoice feed, which is too large to hash as a single value."""
    return versioning.fingerprint_records(read_input(spark, data_dir, "invoice_feed"))


def archive_sources(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Archive distinct file contents, run a second pass to ensure none were missed, and return the manifests."""
    files = _read_source_files(spark, data_dir)
    return (
        FileArchive(spark, f"{output_folder(spark, out_dir)}/archive/files")
        .add(files)
        .add(files)
        .manifests.read()
    )


def snapshot_source(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Save a write-once snapshot of the invoice feed under its content version and return the stored records."""
    feed = read_input(spark, data_dir, RAW_TABLE)
    path = input_path(data_dir, RAW_TABLE)
    fingerprint = versioning.fingerprint_records(feed).first()
    snapshots = SnapshotStore(
        spark, f"{output_folder(spark, out_dir)}/archive/snapshots"
    )
    return snapshots.keep(
        fingerprint.source_hash, feed, path, fingerprint.text_bytes, datetime.now(UTC)
    ).read()


def write_layer(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Overwrite the raw layer table with the invoice feed and return the written rows."""
    return Layers.for_output(spark, out_dir).write(
        RAW_TABLE, read_input(spark, data_dir, RAW_TABLE)
    )


def read_layer(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Read the raw layer table from ``out_dir``, first creating it from the invoice feed if it does not exist."""
    layers = Layers.for_output(spark, out_dir)
    if not layers.table(RAW_TABLE).exists():
        write_layer(spark, data_dir, layers.folder)
    return layers.read(RAW_TABLE)


def read_raw_csv(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Store the records of every loadable file as text, with their row number in the file."""
    records = deliveries.read_records(
        deliveries.triage(_read_source_files(spark, data_dir)), "file_id"
    )
    table = Table(
        spark,
        f"{output_folder(spark, out_dir)}/raw/file_records",
        f"file_id bigint, {RAW_SCHEMA}",
    )
    return table.replace(records).read()


def backfill_runs(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Process each delivered file as an independent load and record its outcome."""
    return backfill(_read_source_files(spark, data_dir), output_folder(spark, out_dir))


def version_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the added, removed and unchanged records in each new version of a source file."""
    return versioning.diff_versions(_read_source_files(spark, data_dir))


def _read_source_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "source_files")
