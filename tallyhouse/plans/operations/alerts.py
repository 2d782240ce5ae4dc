"""A single feed of on-call alerts, for an alert router to deliver."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.grouping import union_all
from tallyhouse.plans.ingest.deliveries import is_loadable, triage
from tallyhouse.plans.operations import monitoring
from tallyhouse.plans.operations.ledger import FAILED
from tallyhouse.plans.quality.checks import CRITICAL, WARNING
from tallyhouse.sources.table import Table, column_names

ALERT_SCHEMA = (
    "kind string, severity string, subject string, at timestamp, detail string"
)


def alert_log(spark: SparkSession, folder: str) -> Table:
    return Table.json_lines(spark, f"{folder}/alert_feed", ALERT_SCHEMA)


def build_alerts(
    runs: DataFrame, now: Column, checks: DataFrame, files: DataFrame
) -> DataFrame:
    """Build alerts for failed runs, stale sources, volume anomalies, failed checks and rejected files.

    ``subject`` is the affected run ID or source path. A stale-source alert is timestamped with the
    start of its freshness gap, so it stays the same while the gap grows and after it has closed.
    """
    failed_runs = runs.filter(F.col("status") == FAILED)
    freshness_gaps = monitoring.find_freshness_gaps(runs, now)
    volume_anomalies = monitoring.detect_volume_changes(runs).filter(
        F.col("alert") != "NONE"
    )
    volume_anomalies = volume_anomalies.join(
        runs.select("run_id", "completed_at"), "run_id"
    )
    failed_checks = checks.filter(~F.col("passed"))
    rejected_files = triage(files).filter(~is_loadable())
    return union_all(
        _to_alert_rows(
            failed_runs,
            "RUN_FAILED",
            F.lit(CRITICAL),
            "run_id",
            "completed_at",
            F.col("error_message"),
        ),
        _to_alert_rows(
            freshness_gaps,
            "SOURCE_STALE",
            F.lit(WARNING),
            "source_path",
            "gap_start",
            F.lit(None),
        ),
        _to_alert_rows(
            volume_anomalies,
            "VOLUME_CHANGED",
            F.lit(WARNING),
            "run_id",
            "completed_at",
            F.col("alert"),
        ),
        _to_alert_rows(
            failed_checks,
            "CHECK_FAILED",
            F.col("severity"),
            "run_id",
            "checked_at",
            F.col("check_name"),
        ),
        _to_alert_rows(
            rejected_files,
            "FILE_REFUSED",
            F.lit(CRITICAL),
            "source_path",
            "delivered_at",
            F.col("file_status"),
        ),
    )


def append_new_alerts(log: Table, alerts: DataFrame) -> Table:
    """Append only the alerts not already in the log, to avoid duplicate notifications."""
    return log.append(alerts.subtract(log.read()))


def _to_alert_rows(
    df: DataFrame,
    kind: str,
    severity: Column,
    subject_col: str,
    timestamp_col: str,
    detail: Column,
) -> DataFrame:
    return df.select(F.lit(kind), severity, subject_col, timestamp_col, detail).toDF(
        *column_names(ALERT_SCHEMA)
    )
