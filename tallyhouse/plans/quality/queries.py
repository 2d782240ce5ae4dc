"""Data quality jobs for the invoice feed and the check history of past runs.

Checks that accept ``warehouse_dir`` run against that warehouse's published tables. If it is omitted,
they do a dry run against the tables that loading the feed would produce.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.grouping import row_count, combine_single_rows
from tallyhouse.plans.cleaning import lines
from tallyhouse.plans.cleaning.feed import (
    read_clean_feed,
    read_raw_feed,
    read_typed_feed,
)
from tallyhouse.plans.cleaning.lines import LINE_KEY, ROW_NUMBER
from tallyhouse.plans.cleaning.queries import layer_row_counts
from tallyhouse.plans.layers import RAW_TABLE
from tallyhouse.plans.operations.ledger import aggregate_run_events, new_run_id
from tallyhouse.plans.quality import audits, checks, history
from tallyhouse.plans.quality.history import QualityLog
from tallyhouse.plans.quality.profile import profile_columns
from tallyhouse.plans.refresh.warehouse import Warehouse
from tallyhouse.plans.star.facts import derive_star
from tallyhouse.session import run_in_parallel
from tallyhouse.sources.inputs import read_input
from tallyhouse.sources.scratch import output_folder, released_afterwards, stage


@released_afterwards()
def check_results(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    thresholds: checks.Thresholds = checks.Thresholds(),
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Run all seven checks and append the results to the check history as one run."""
    metrics = checks.measure(_tables(spark, data_dir, warehouse_dir))
    now = datetime.now(UTC)
    run_id = new_run_id(now)
    results = history.add_run_metadata(
        checks.evaluate_checks(metrics, thresholds), run_id, now
    )
    stored_results = _open_quality_log(spark, out_dir).results.append(results).read()
    return stored_results.filter(stored_results.run_id == run_id).drop(
        "run_id", "checked_at"
    )


def quality_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write one JSON report per past run with all of its checks, and return the stored reports."""
    return _open_quality_log(spark, out_dir).catch_up_reports(
        read_input(spark, data_dir, "check_history")
    )


def quality_alerts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append one JSON alert per past run with a failed check, and return the alert log."""
    alerts = _open_quality_log(spark, out_dir).catch_up_alerts(
        read_input(spark, data_dir, "check_history")
    )
    return alerts.withColumnRenamed("at", "alerted_at")


def quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quality gate decision for each past run. Warnings never block publication."""
    return history.get_gate_decisions(read_input(spark, data_dir, "check_history"))


def critical_failure_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize how often and when each critical check has failed."""
    return history.critical_failures(read_input(spark, data_dir, "check_history"))


def quality_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored check results with their run's start time, latest run first."""
    runs = aggregate_run_events(read_input(spark, data_dir, "run_events"))
    return history.get_check_trend(read_input(spark, data_dir, "check_history"), runs)


def line_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find (invoice, product, timestamp) keys shared by multiple clean lines."""
    clean_df = read_clean_feed(spark, data_dir).select(
        *LINE_KEY, ROW_NUMBER, "quantity", "unit_price", "line_amount"
    )
    return audits.find_line_key_collisions(stage(clean_df))


def rejection_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize quarantined rows by validation rule and month."""
    return audits.summarize_rejections(read_typed_feed(spark, data_dir))


def key_uniqueness(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compare the fact table's row count with its distinct key count."""
    return audits.audit_key_uniqueness(
        _tables(spark, data_dir, warehouse_dir)("fact_sales")
    )


def source_has_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the feed is not empty."""
    return checks.evaluate_checks(
        row_count(read_raw_feed(spark, data_dir), "raw_rows"), names=["source_has_rows"]
    )


def valid_rows_exist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that at least one row remains after validation and deduplication."""
    return checks.evaluate_checks(
        row_count(read_clean_feed(spark, data_dir), "clean_rows"),
        names=["valid_rows_exist"],
    )


def rejected_row_percentage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the percentage of rows failing validation is within the threshold."""
    return checks.evaluate_checks(
        layer_row_counts(spark, data_dir), names=["rejected_row_percentage"]
    )


def duplicate_row_percentage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the percentage of duplicate rows is within the threshold."""
    return checks.evaluate_checks(
        layer_row_counts(spark, data_dir), names=["duplicate_row_percentage"]
    )


def product_referential_integrity(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Check that every fact row has a matching row in ``dim_product``."""
    read_table = _tables(spark, data_dir, warehouse_dir)
    orphan_counts = checks.count_orphans(
        read_table("fact_sales"), read_table("dim_product"), "product"
    )
    return checks.evaluate_checks(
        orphan_counts, names=["product_referential_integrity"]
    )


def date_referential_integrity(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Check that every fact row has a matching row in ``dim_date``."""
    read_table = _tables(spark, data_dir, warehouse_dir)
    orphan_counts = checks.count_orphans(
        read_table("fact_sales"), read_table("dim_date"), "date"
    )
    return checks.evaluate_checks(orphan_counts, names=["date_referential_integrity"])


def fact_row_reconciliation(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Check that ``fact_sales`` and ``valid_sales`` have the same row count."""
    read_table = _tables(spark, data_dir, warehouse_dir)
    row_counts = combine_single_rows(
        row_count(read_table("valid_sales"), "clean_rows"),
        row_count(read_table("fact_sales"), "fact_rows"),
    )
    return checks.evaluate_checks(row_counts, names=["fact_row_reconciliation"])


def source_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each source column's missing, unparseable and most frequent values by arrival month."""
    return profile_columns(read_raw_feed(spark, data_dir))


def _tables(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None
) -> Callable[[str], DataFrame]:
    if warehouse_dir:
        return Warehouse(spark, warehouse_dir).tables().read
    typed_df = stage(
        read_typed_feed(spark, data_dir).select(ROW_NUMBER, *lines.BUSINESS_COLUMNS),
        "typed",
    )
    accepted_df = lines.filter_accepted_lines(typed_df)
    invalid_df = lines.filter_invalid_lines(typed_df)
    clean_df = stage(lines.deduplicate_with_counts(accepted_df), "clean")
    (valid_df, star_schema), duplicates_df = run_in_parallel(
        spark,
        lambda: derive_star(clean_df.drop("copies", "later_rows")),
        lambda: lines.find_duplicate_lines(accepted_df, clean_df),
    )
    tables = {
        RAW_TABLE: typed_df,
        "valid_sales": valid_df,
        "invalid_sales": invalid_df,
        "duplicate_sales": duplicates_df,
    }
    return (tables | star_schema._asdict()).__getitem__


def _open_quality_log(spark: SparkSession, out_dir: str | None) -> QualityLog:
    return QualityLog(spark, f"{output_folder(spark, out_dir)}/quality")
