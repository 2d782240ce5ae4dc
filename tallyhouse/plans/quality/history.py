"""Quality check history and the reports, alerts, gate decisions and trends derived from it.

Duplicate check results within a run are counted once in every output.
"""

from __future__ import annotations

import zlib
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.errors import DataQualityError
from tallyhouse.operators.joins import lookup
from tallyhouse.plans.quality.checks import CHECK_NAMES, CRITICAL, blocks, verdict
from tallyhouse.session import run_in_parallel
from tallyhouse.sources.inputs import SCHEMAS
from tallyhouse.sources.table import Table

_CHECKS_TYPE = "array<struct<name:string,severity:string,value:double,threshold:string,passed:boolean>>"
_REPORT_SCHEMA = f"run_id string, checked_at_utc timestamp, checks {_CHECKS_TYPE}"
# Reports are partitioned into hash buckets (the "shelf" column) by the CRC-32 of the run ID.
_NUM_BUCKETS = 64


class QualityLog:
    """The append-only quality records of a warehouse: check history, JSON reports and JSON alerts."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.results = Table(
            spark, f"{base_dir}/check_results", SCHEMAS["check_history"]
        )
        self.reports = Table.json_lines(
            spark, f"{base_dir}/reports", f"{_REPORT_SCHEMA}, shelf int", ("shelf",)
        )
        self.alerts = Table.json_lines(
            spark,
            f"{base_dir}/alerts",
            f"run_id string, alerts {_CHECKS_TYPE}, at timestamp",
        )

    def record_run(self, check_results: DataFrame) -> None:
        """Append a new run's check results (with run metadata), its report and, if any check failed, an alert."""
        run_in_parallel(
            self.spark,
            lambda: self.results.append(check_results),
            lambda: self.reports.append(
                _with_hash_bucket(build_report_documents(check_results)), clustered=True
            ),
            lambda: self.alerts.append(build_alert_records(check_results)),
        )

    def catch_up_reports(self, history: DataFrame) -> DataFrame:
        """Backfill missing reports for the runs in ``history`` and return all reports."""
        return _append_new_runs(
            self.reports, _with_hash_bucket(build_report_documents(history))
        ).drop("shelf")

    def open_report(self, run_id: str) -> DataFrame:
        """Return a run's report, or an empty DataFrame. Reads only the partition for its hash bucket."""
        partition_df = self.reports.read_partition(
            zlib.crc32(run_id.encode()) % _NUM_BUCKETS
        )
        return partition_df.filter(F.col("run_id") == run_id).drop("shelf")

    def catch_up_alerts(self, history: DataFrame) -> DataFrame:
        """Backfill missing alerts for the runs in ``history`` and return all alerts."""
        return _append_new_runs(self.alerts, build_alert_records(history))


def add_run_metadata(
    results: DataFrame, run_id: str, checked_at: datetime
) -> DataFrame:
    """Add ``run_id`` and ``checked_at`` to check results to match the check history schema."""
    return results.select(
        F.lit(run_id).alias("run_id"), "*", F.lit(checked_at).alias("checked_at")
    )


def build_report_documents(history: DataFrame) -> DataFrame:
    """Build one report document per run, containing all of its checks."""
    return history.groupBy("run_id").agg(
        F.max("checked_at").alias("checked_at_utc"),
        _collect_distinct_checks().alias("checks"),
    )


def build_alert_records(history: DataFrame) -> DataFrame:
    """Build one alert record per run with a failed check, regardless of severity."""
    failed_checks = history.filter(~F.col("passed"))
    return failed_checks.groupBy("run_id").agg(
        _collect_distinct_checks().alias("alerts"), F.max("checked_at").alias("at")
    )


def get_gate_decisions(history: DataFrame) -> DataFrame:
    """Return whether each run may publish, based on the stored ``passed`` flags."""
    is_blocking = blocks(F.col("severity"), F.col("passed"))
    checks_by_run = (
        history.select("run_id", "check_name", "severity", "passed")
        .distinct()
        .groupBy("run_id")
    )
    return checks_by_run.agg(
        F.count("*").alias("checks"),
        F.array_join(
            F.sort_array(F.collect_list(F.when(is_blocking, F.col("check_name")))), ";"
        ).alias("failed_critical"),
        F.count_if(~F.col("passed") & ~is_blocking).alias("failed_warnings"),
        verdict(F.bool_or(is_blocking)).alias("status"),
    )


def enforce_quality_gate(check_results: DataFrame) -> None:
    """Raise ``DataQualityError`` if a critical check failed. Expects one run's results, small enough to collect."""
    failed_names = [
        check.check_name
        for check in check_results.filter(
            blocks(F.col("severity"), F.col("passed"))
        ).collect()
    ]
    if failed_names:
        raise DataQualityError(
            f"Publication is blocked by failed critical checks: {', '.join(failed_names)}"
        )


def critical_failures(history: DataFrame) -> DataFrame:
    """Return the run count, failure count, and first and last failure times for each critical check."""
    critical_checks = history.filter(F.col("severity") == CRITICAL).select(
        "run_id", "check_name", "passed", "checked_at"
    )
    failed_at = F.when(~F.col("passed"), F.col("checked_at"))
    return (
        critical_checks.distinct()
        .groupBy("check_name")
        .agg(
            F.count("*").alias("runs_checked"),
            F.count_if(~F.col("passed")).alias("failures"),
            F.min(failed_at).alias("first_failed_at"),
            F.max(failed_at).alias("last_failed_at"),
        )
    )


def get_check_trend(history: DataFrame, runs: DataFrame) -> DataFrame:
    """Join check results to their run's start time, latest run first. Results for unknown runs are dropped."""
    result_columns = ["check_name", "observed_value", "threshold", "passed"]
    distinct_checks = history.select("run_id", *result_columns).distinct()
    joined_df = lookup(
        distinct_checks, runs.select("run_id", "started_at"), "run_id", "inner"
    )
    return joined_df.select("run_id", "started_at", *result_columns).orderBy(
        F.desc("started_at"), "check_name", "run_id"
    )


def _collect_distinct_checks() -> Column:
    """Aggregate a run's distinct checks into an array, standard checks first. Deduplicates before the shuffle."""
    position = F.array_position(F.lit(list(CHECK_NAMES)), F.col("check_name"))
    check_struct = F.struct(
        F.when(position > 0, position).otherwise(len(CHECK_NAMES) + 1).alias("place"),
        F.col("check_name").alias("name"),
        "severity",
        F.col("observed_value").alias("value"),
        "threshold",
        "passed",
    )
    sorted_checks = F.array_distinct(F.sort_array(F.collect_set(check_struct)))
    return F.transform(sorted_checks, lambda check: check.dropFields("place"))


def _with_hash_bucket(reports: DataFrame) -> DataFrame:
    return reports.withColumn(
        "shelf", (F.crc32(F.col("run_id").cast("binary")) % _NUM_BUCKETS).cast("int")
    )


def _append_new_runs(table: Table, records: DataFrame) -> DataFrame:
    return table.append(
        records.join(table.read().select("run_id"), "run_id", "left_anti")
    ).read()
