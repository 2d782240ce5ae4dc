"""Daily operations review of each source's latest run and last successful load."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.joins import lookup
from tallyhouse.plans.operations.ledger import SUCCESS


def review_sources(runs: DataFrame, reports: DataFrame) -> DataFrame:
    """Return each source's latest run, that run's quality report, the last successful run and the run count since."""
    runs = runs.dropna(subset="source_path").select(
        "source_path",
        F.struct("started_at", "run_id", "status", "source_hash").alias("run"),
    )
    last_success = (
        runs.filter(F.col("run.status") == SUCCESS)
        .groupBy("source_path")
        .agg(F.max("run").alias("good"))
    )
    runs_since_success = F.count_if(
        F.col("good").isNull() | (F.col("run") > F.col("good"))
    ).alias("runs_since_good")
    by_source = lookup(runs, last_success, "source_path").groupBy("source_path", "good")
    latest = by_source.agg(F.max("run").alias("last"), runs_since_success).select(
        "source_path",
        "last.run_id",
        "last.status",
        F.col("good.run_id").alias("good_run_id"),
        F.col("good.source_hash").alias("good_source_hash"),
        "runs_since_good",
    )
    has_report = F.col("checks").isNotNull().alias("report_found")
    return latest.join(reports, "run_id", "left").select(
        *latest.columns, has_report, "checked_at_utc", "checks"
    )
