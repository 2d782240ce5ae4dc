"""Jobs that process load history and downstream lineage."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.plans.operations import alerts, lineage, monitoring, versions
from tallyhouse.plans.operations.ledger import (
    RUN_SCHEMA,
    aggregate_run_events,
    summarise_runs,
)
from tallyhouse.plans.operations.review import review_sources
from tallyhouse.plans.quality.history import QualityLog
from tallyhouse.sources.inputs import read_input
from tallyhouse.sources.scratch import output_folder, released_afterwards, stage
from tallyhouse.sources.table import Table


def run_ledger(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Store the current record of every load, aggregated from its start and finish events."""
    return (
        Table(spark, f"{_metadata(spark, out_dir)}/etl_runs", RUN_SCHEMA)
        .replace(_load_runs(spark, data_dir))
        .read()
    )


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each past load's status, source version, row counts and duration."""
    return summarise_runs(_load_runs(spark, data_dir))


def upsert_dataset_versions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the source versions found in run events into a stored copy of the version registry."""
    registry = versions.version_registry(spark, _metadata(spark, out_dir))
    if not registry.exists():
        registry.upsert(read_input(spark, data_dir, "version_registry"))
    updates = versions.build_version_registry(read_input(spark, data_dir, "run_events"))
    return registry.upsert(updates).read()


def data_lineage(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Record table-level lineage once per successful load."""
    table = lineage.lineage_table(spark, _metadata(spark, out_dir))
    return lineage.record_lineage(table, _load_runs(spark, data_dir)).read()


def lineage_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace every downstream table and dashboard back to the origins it depends on."""
    return lineage.trace_origins(read_input(spark, data_dir, "lineage_edges"))


def latest_run_review(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return each source's latest run, its stored quality report and the last successfully loaded version."""
    log = QualityLog(spark, f"{output_folder(spark, out_dir)}/quality")
    return review_sources(
        _load_runs(spark, data_dir),
        log.catch_up_reports(read_input(spark, data_dir, "check_history")),
    )


def run_service_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each source's status counts, load durations and longest failure streak."""
    return monitoring.compute_service_levels(_load_runs(spark, data_dir))


def freshness_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods when a nightly source exceeded the freshness threshold, as of the latest logged event."""
    return monitoring.find_freshness_gaps(
        _load_runs(spark, data_dir), now=_latest_event_time(spark, data_dir)
    )


def volume_change_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag loads whose row count deviates sharply from their source's recent baseline."""
    return monitoring.detect_volume_changes(_load_runs(spark, data_dir))


@released_afterwards()
def alert_feed(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append new run failures, freshness gaps, volume anomalies, failed checks and rejected files to a JSON alert log."""
    checks, files = (
        read_input(spark, data_dir, name) for name in ("check_history", "source_files")
    )
    detected_alerts = alerts.build_alerts(
        stage(_load_runs(spark, data_dir)),
        _latest_event_time(spark, data_dir),
        checks,
        files,
    )
    return alerts.append_new_alerts(
        alerts.alert_log(spark, _metadata(spark, out_dir)), detected_alerts
    ).read()


def _latest_event_time(spark: SparkSession, data_dir: str) -> Column:
    return read_input(spark, data_dir, "run_events").select(F.max("event_at")).scalar()


def _load_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return aggregate_run_events(read_input(spark, data_dir, "run_events"))


def _metadata(spark: SparkSession, out_dir: str | None) -> str:
    return f"{output_folder(spark, out_dir)}/metadata"
