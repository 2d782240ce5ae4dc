"""Streaming ingestion of source files, deduplicated by content hash."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tallyhouse.functions.hashing import version_from_digest
from tallyhouse.functions.sales import coalesce_zero
from tallyhouse.operators.grouping import totals
from tallyhouse.operators.sizing import repartition_small_scan
from tallyhouse.plans.ingest.backfill import OUTCOME_TABLES, route_records
from tallyhouse.plans.ingest.deliveries import (
    REJECTED_FILES_SCHEMA,
    ParsedFiles,
    is_loadable,
    parse_files,
)
from tallyhouse.plans.ingest.versioning import with_content_hash
from tallyhouse.plans.operations.ledger import ROW_COUNT_COLUMNS
from tallyhouse.session import run_in_parallel
from tallyhouse.sources.batch_table import BatchTable
from tallyhouse.streaming.runner import build_batch_writer

_METRIC_COLUMNS = (*ROW_COUNT_COLUMNS, "net_sales")
_CONTENT_SCHEMA = """sha256 string, deliveries bigint, raw_rows bigint, clean_rows bigint, rejected_rows bigint,
    duplicate_rows bigint, net_sales decimal(38,4)"""


class FileIngestStream:
    """Loads the lines of each new content hash under its source version and quarantines rejected files.

    ``contents`` has one row per batch and content hash. Metrics are recorded only in the batch that
    loaded the content, so summing across batches gives the totals without double counting.
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        self.folder = base_dir
        self.refused = BatchTable(
            spark, f"{base_dir}/landed/quarantine/refused_files", REJECTED_FILES_SCHEMA
        )
        self.contents = BatchTable(
            spark, f"{base_dir}/landed/metadata/contents", _CONTENT_SCHEMA
        )
        self.lines = {
            outcome: BatchTable(
                spark,
                f"{base_dir}/landed/{path}",
                f"source_version string, sha256 string, {schema}",
            )
            for outcome, (path, schema) in OUTCOME_TABLES.items()
        }

    def writer(self, files_df: DataFrame) -> DataStreamWriter:
        return build_batch_writer(files_df, self.folder, "file_ingest", self.apply)

    def apply(self, batch_id: int, files_df: DataFrame) -> None:
        parsed = parse_files(
            with_content_hash(repartition_small_scan(files_df, "file_id"))
        )
        run_in_parallel(
            files_df.sparkSession,
            lambda: self._load(batch_id, parsed),
            lambda: self.refused.write(
                batch_id, parsed.verdicts.filter(~is_loadable())
            ),
        )

    def read(self) -> DataFrame:
        """Return the delivery count, row counts and net sales for each loaded content hash."""
        return totals(
            self.contents.read().groupBy("sha256"), "deliveries", *_METRIC_COLUMNS
        )

    def _load(self, batch_id: int, parsed: ParsedFiles) -> None:
        def write_lines(outcome: str, df: DataFrame) -> DataFrame:
            return self.lines[outcome].write(
                batch_id, df.withColumn("source_version", version_from_digest("sha256"))
            )

        loadable_df = parsed.verdicts.filter(is_loadable())
        deliveries_df = loadable_df.groupBy("sha256").agg(
            F.count("*").alias("deliveries"), F.min("file_id").alias("file_id")
        )
        new_df = deliveries_df.join(
            self.contents.read(before=batch_id).select("sha256").distinct(),
            "sha256",
            "left_anti",
        )
        records_df = parsed.records(new_df.select("file_id", "sha256")).drop("file_id")
        metrics_df = deliveries_df.join(
            route_records(records_df, "sha256", write_lines), "sha256", "left"
        )
        self.contents.write(
            batch_id,
            metrics_df.withColumns(
                {name: coalesce_zero(name) for name in _METRIC_COLUMNS}
            ),
        )
