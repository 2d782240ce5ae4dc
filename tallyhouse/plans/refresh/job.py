"""Full refresh job. Safe to rerun after any failure without manual cleanup."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.hashing import VERSION_LENGTH
from tallyhouse.plans.cleaning import lines
from tallyhouse.plans.cleaning.outliers import flag_outliers
from tallyhouse.plans.layers import RAW_TABLE, Layers
from tallyhouse.plans.operations.ledger import (
    FAILED,
    ROW_COUNT_COLUMNS,
    RUN_SCHEMA,
    RUNNING,
    SUCCESS,
    new_run_id,
)
from tallyhouse.plans.operations.lineage import build_lineage_edges
from tallyhouse.plans.quality import checks, history
from tallyhouse.plans.refresh.sources import Source, SourceVersion
from tallyhouse.plans.refresh.warehouse import Warehouse
from tallyhouse.plans.star.facts import daily_summary
from tallyhouse.session import run_in_parallel
from tallyhouse.sources.scratch import released_afterwards
from tallyhouse.sources.table import create_local_dataframe

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class RunSummary:
    run_id: str
    status: str
    source_version: str
    raw_rows: int
    clean_rows: int
    rejected_rows: int
    duplicate_rows: int
    duration_seconds: float
    warehouse: str


def refresh(
    warehouse: Warehouse,
    source: Source,
    thresholds: checks.Thresholds = checks.Thresholds(),
    run_id: str | None = None,
) -> RunSummary:
    """Load ``source``, run the quality checks, and publish the warehouse tables and export.

    Raises :class:`DataQualityError` if the source schema is invalid or a critical check fails.
    On error, the failure is saved in the run record and the previously published tables stay in place.
    ``run_id`` must be unique and is generated if omitted.
    """
    started_at = datetime.now(UTC)
    if run_id and warehouse.find_run(run_id):
        raise ValueError(f"The run id {run_id} is taken.")
    run_id = run_id or new_run_id(started_at)
    try:
        with released_afterwards():
            version = _start_run(warehouse, source, run_id, started_at)
            with warehouse.new_build(run_id, version.source_hash) as tables:
                run_in_parallel(
                    warehouse.spark,
                    lambda: _register_source_version(warehouse, version, started_at),
                    lambda: rebuild_tables(tables.read(RAW_TABLE), tables),
                )
            row_counts = _run_quality_checks(warehouse, tables, thresholds, run_id)
            completed_at = _publish(
                warehouse, tables, version.source_hash, run_id, row_counts
            )
    except Exception as error:
        _record_failure(warehouse, run_id, error)
        raise
    finally:
        warehouse.update_names()
    summary = RunSummary(
        run_id=run_id,
        status=SUCCESS,
        source_version=version.source_hash[:VERSION_LENGTH],
        duration_seconds=round((completed_at - started_at).total_seconds(), 2),
        warehouse=warehouse.root,
        **row_counts,
    )
    logger.info("Published %s", summary)
    return summary


def rebuild_tables(raw_df: DataFrame, tables: Layers) -> None:
    """Write the staging, quarantine, warehouse and summary tables, parsing and deduplicating the lines only once."""
    typed_df = tables.write("typed_sales", lines.parse_lines(raw_df))
    clean_df, with_counts_df = lines.deduplicate(lines.filter_accepted_lines(typed_df))
    valid_df = tables.write("valid_sales", flag_outliers(clean_df))

    def write_quarantine() -> None:
        duplicates_df = lines.find_duplicate_lines(
            lines.filter_accepted_lines(typed_df), with_counts_df
        )
        tables.write_all(
            invalid_sales=lines.filter_invalid_lines(typed_df),
            duplicate_sales=duplicates_df,
        )

    def write_summary() -> None:
        tables.write("daily_sales_summary", daily_summary(valid_df))

    run_in_parallel(
        tables.spark,
        lambda: tables.write_star(valid_df),
        write_quarantine,
        write_summary,
    )


def _start_run(
    warehouse: Warehouse, source: Source, run_id: str, started_at: datetime
) -> SourceVersion:
    """Log the run start, even if the source cannot be opened, and ensure the source has a snapshot."""
    source_metadata = {}
    try:
        version = source.open(warehouse, run_id)
        source_metadata = {
            "source_hash": version.source_hash,
            "file_bytes": version.file_bytes,
        }
    finally:
        warehouse.log_event(
            run_id, RUNNING, started_at, source_path=source.path, **source_metadata
        )
    logger.info("Run %s loads %s as %s", run_id, source.path, version.source_hash)
    warehouse.snapshots.keep(
        version.source_hash,
        version.records,
        source.path,
        version.file_bytes,
        started_at,
    )
    return version


def _register_source_version(
    warehouse: Warehouse, version: SourceVersion, processed_at: datetime
) -> None:
    version_record = {
        "source_hash": version.source_hash,
        "file_bytes": version.file_bytes,
        "archived_path": warehouse.snapshots.records(version.source_hash).path,
    }
    versions_df = create_local_dataframe(
        warehouse.spark,
        [version_record],
        "source_hash string, file_bytes bigint, archived_path string",
    )
    if version.parts is not None:
        versions_df = versions_df.unionByName(
            version.parts.withColumn(
                "archived_path", F.lit(warehouse.files.contents.path)
            )
        )
    timestamp_columns = {
        "first_seen_at": F.lit(processed_at),
        "last_processed_at": F.lit(processed_at),
    }
    warehouse.versions.upsert(versions_df.withColumns(timestamp_columns))


def _run_quality_checks(
    warehouse: Warehouse, tables: Layers, thresholds: checks.Thresholds, run_id: str
) -> dict[str, int]:
    """Run the checks and return row counts. Saves the results, report and alert before raising on a critical failure."""
    metrics_df = checks.measure(tables.read)
    metrics = metrics_df.first().asDict()
    results = checks.evaluate_checks(
        create_local_dataframe(warehouse.spark, [metrics], metrics_df.schema.toDDL()),
        thresholds,
    )
    warehouse.quality.record_run(
        history.add_run_metadata(results, run_id, datetime.now(UTC))
    )
    history.enforce_quality_gate(results)
    return {name: metrics[name] for name in ROW_COUNT_COLUMNS}


def _publish(
    warehouse: Warehouse,
    tables: Layers,
    source_hash: str,
    run_id: str,
    row_counts: dict[str, int],
) -> datetime:
    warehouse.export.publish(
        tables.read("fact_sales"), source_hash[:VERSION_LENGTH], clustered=True
    )
    completed_at = datetime.now(UTC)
    run_record = {
        "run_id": run_id,
        "source_hash": source_hash,
        "status": SUCCESS,
        "completed_at": completed_at,
    }
    warehouse.lineage.append(
        build_lineage_edges(
            create_local_dataframe(warehouse.spark, [run_record], RUN_SCHEMA)
        )
    )
    warehouse.log_event(run_id, SUCCESS, completed_at, **row_counts)
    return completed_at


def _record_failure(warehouse: Warehouse, run_id: str, error: Exception) -> None:
    logger.error("Run %s failed: %s", run_id, error)
    try:
        warehouse.log_event(run_id, FAILED, datetime.now(UTC), error_message=str(error))
    except Exception as logging_error:
        error.add_note(f"The failure could not be recorded either: {logging_error}")
