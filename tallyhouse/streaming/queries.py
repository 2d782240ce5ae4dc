"""Streaming jobs over the input tables.

Each job processes all available data and returns its output table. When rerun with the same
``out_dir``, it resumes from its checkpoint and processes only new files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.sources.inputs import stream_input
from tallyhouse.sources.scratch import output_folder
from tallyhouse.streaming.control_totals import ControlTotalStream
from tallyhouse.streaming.files import FileIngestStream
from tallyhouse.streaming.lines import (
    CleanLineStream,
    DailySummaryStream,
    HourlySalesStream,
)
from tallyhouse.streaming.monitoring import RejectionAlertStream, RunLedgerStream
from tallyhouse.streaming.runner import run_available_now
from tallyhouse.streaming.sessions import InvoiceSessionStream


def stream_file_ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest source files as they arrive, deduplicating by content hash."""
    return _run_stream(FileIngestStream, spark, data_dir, out_dir, "source_files")


def stream_clean_lines(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse, validate and deduplicate incoming lines into the clean table, quarantining invalid ones."""
    return _run_stream(CleanLineStream, spark, data_dir, out_dir, "invoice_feed")


def stream_daily_summary(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Incrementally update the daily sales summary from incoming lines."""
    return _run_stream(DailySummaryStream, spark, data_dir, out_dir, "invoice_feed")


def stream_hourly_sales(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Aggregate on-time lines into hourly sales per country and quarantine late lines."""
    return _run_stream(HourlySalesStream, spark, data_dir, out_dir, "invoice_feed")


def stream_invoice_sessions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Sessionize incoming lines by invoice, starting a new session after an inactivity gap."""
    return _run_stream(InvoiceSessionStream, spark, data_dir, out_dir, "invoice_feed")


def stream_rejection_alerts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Monitor the daily rejection rate of incoming lines and alert on days above the threshold."""
    return _run_stream(RejectionAlertStream, spark, data_dir, out_dir, "invoice_feed")


def stream_run_ledger(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update the run ledger from start and end events."""
    return _run_stream(RunLedgerStream, spark, data_dir, out_dir, "run_events")


def stream_control_totals(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Reconcile control totals against the lines that arrive within a day of them."""
    return _run_stream(
        ControlTotalStream, spark, data_dir, out_dir, "control_totals", "invoice_feed"
    )


def _run_stream(
    job_cls: type,
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None,
    *input_names: str,
) -> DataFrame:
    job = job_cls(spark, output_folder(spark, out_dir))
    run_available_now(
        spark,
        job.writer(*(stream_input(spark, data_dir, name) for name in input_names)),
    )
    return job.read()
