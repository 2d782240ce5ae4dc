"""Source versioning: content hashes and diffs between consecutive versions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.hashing import rows_digest, version_from_digest
from tallyhouse.functions.sales import coalesce_zero
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.ordering import with_bounded_window_columns
from tallyhouse.plans.ingest.deliveries import DELIVERY_ORDER, is_loadable, parse_files
from tallyhouse.sources.inputs import RAW_COLUMNS
from tallyhouse.sources.scratch import stage


def with_content_hash(files: DataFrame) -> DataFrame:
    """Add the ``sha256`` of each file's exact bytes, its ``source_version`` label and its ``file_bytes``."""
    hashed_files = files.withColumn("sha256", F.sha2("file_content", 256))
    return hashed_files.withColumns(
        {
            "source_version": version_from_digest("sha256"),
            "file_bytes": F.octet_length("file_content").cast("bigint"),
        }
    )


def get_first_deliveries(hashed_files: DataFrame) -> DataFrame:
    """Return the ``file_id`` of the earliest delivery for each ``sha256``."""
    return hashed_files.groupBy("sha256").agg(
        F.min(F.struct(*DELIVERY_ORDER))["file_id"].alias("file_id")
    )


def fingerprint_files(files: DataFrame) -> DataFrame:
    """Hash every file with non-null content and add the ID of the first delivery with the same hash."""
    output_cols = ["file_id", "source_path", "sha256", "source_version", "file_bytes"]
    hashed_files = stage(
        with_content_hash(files.dropna(subset="file_content")).drop("file_content"),
        "hashes",
    )
    first_deliveries = get_first_deliveries(hashed_files).withColumnRenamed(
        "file_id", "first_file_id"
    )
    return lookup(hashed_files.select(*output_cols), first_deliveries, "sha256")


def fingerprint_records(raw: DataFrame) -> DataFrame:
    """Compute a single-row fingerprint of numbered raw records in one pass, without shuffling them.

    The hash covers every value and row number, so it is sensitive to the source's record order. It is
    not the SHA-256 of a file. ``text_bytes`` is the total size of the values.
    """
    row_bytes = sum(
        coalesce_zero(F.octet_length(name)).cast("bigint") for name in RAW_COLUMNS
    )
    fingerprint = raw.agg(
        rows_digest(["source_row_number", *RAW_COLUMNS]).alias("source_hash"),
        F.count("*").alias("records"),
        coalesce_zero(F.sum(row_bytes)).alias("text_bytes"),
    )
    return fingerprint.select(
        "source_hash",
        version_from_digest("source_hash").alias("source_version"),
        "records",
        "text_bytes",
    )


def diff_versions(files: DataFrame) -> DataFrame:
    """Count each loadable file's added, removed and unchanged records against the previous version at the same path.

    Records are compared by the SHA-256 of their values, regardless of position. Duplicates are counted individually.
    """
    parsed = parse_files(files)
    loadable_files = parsed.verdicts.filter(is_loadable()).select(
        "source_path", *DELIVERY_ORDER, "record_count"
    )
    versions = with_bounded_window_columns(
        stage(loadable_files, "versions"),
        ["source_path"],
        DELIVERY_ORDER,
        previous_file_id=F.lag("file_id").over,
        previous_count=F.lag("record_count", default=0).over,
        next_file_id=F.lead("file_id").over,
    )

    # Each record is used in two diffs: as the current version for its own file and as the baseline for the next.
    file_id_cols = ["file_id", "next_file_id"]
    digest = F.unhex(F.sha2(F.to_json(F.array(*RAW_COLUMNS)), 256)).alias("digest")
    records = parsed.records(versions.select(*file_id_cols)).select(
        *file_id_cols, digest
    )
    diff_rows = records.select(
        F.posexplode(F.array(*file_id_cols)).alias("is_past", "file_id"), "digest"
    )
    overlap_count = F.least(F.sum("is_past"), F.count("*") - F.sum("is_past"))
    overlap_by_digest = (
        diff_rows.dropna(subset="file_id")
        .groupBy("file_id", "digest")
        .agg(overlap_count.alias("kept"))
    )
    unchanged_count = coalesce_zero("kept")
    return versions.join(
        overlap_by_digest.groupBy("file_id").agg(F.sum("kept").alias("kept")),
        "file_id",
        "left",
    ).select(
        "file_id",
        "source_path",
        "previous_file_id",
        (F.col("record_count") - unchanged_count).alias("added_records"),
        (F.col("previous_count") - unchanged_count).alias("removed_records"),
        unchanged_count.alias("kept_records"),
    )
