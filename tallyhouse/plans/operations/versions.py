"""The source version registry, which tracks the archive path and load times of each content hash."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.hashing import version_from_digest
from tallyhouse.plans.operations.ledger import RUNNING
from tallyhouse.sources.inputs import SCHEMAS
from tallyhouse.sources.keyed_table import KeyedTable

_REGISTRY_EXPRS = (
    *(
        f"min_by({name}, revision) AS {name}"
        for name in ("archived_path", "file_bytes", "first_seen_at")
    ),
    "max(last_processed_at) AS last_processed_at",
)


def version_registry(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the registry table, keyed by hash. Upserting an existing hash can only advance ``last_processed_at``."""

    def merge_revisions(df: DataFrame) -> DataFrame:
        return df.groupBy("source_hash").agg(
            *map(F.expr, _REGISTRY_EXPRS), F.min("revision").alias("revision")
        )

    return KeyedTable(
        spark,
        f"{folder}/dataset_versions",
        SCHEMAS["version_registry"],
        merge_revisions,
    )


def registry_sql(upserts_relation: str) -> str:
    """Return SQL that merges the stored upserts into the current registry, for use in a view."""
    return f"SELECT source_hash, {', '.join(_REGISTRY_EXPRS)} FROM {upserts_relation} GROUP BY source_hash"


def build_version_registry(
    events: DataFrame, archive_dir: str = "data/archive"
) -> DataFrame:
    """Build one registry row per source hash in the run start events, taking file metadata from the earliest."""
    start_events = events.filter(
        (F.col("status") == RUNNING) & F.col("source_hash").isNotNull()
    )
    source_versions = start_events.groupBy("source_hash").agg(
        F.min(F.struct("event_at", "event_id", "source_path", "file_bytes")).alias(
            "first"
        ),
        F.max("event_at").alias("last_processed_at"),
    )
    file_name = F.substring_index("first.source_path", "/", -1)
    return source_versions.select(
        "source_hash",
        F.concat(
            F.lit(f"{archive_dir}/"),
            version_from_digest("source_hash"),
            F.lit("/"),
            file_name,
        ).alias("archived_path"),
        "first.file_bytes",
        F.col("first.event_at").alias("first_seen_at"),
        "last_processed_at",
    )
