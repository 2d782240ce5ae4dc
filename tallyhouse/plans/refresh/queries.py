"""Refresh jobs that load the input tables and return the resulting warehouse state.

These jobs do not raise when a source fails validation; the run is recorded as ``FAILED`` instead.
"""

from __future__ import annotations

from contextlib import suppress
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.errors import DataQualityError
from tallyhouse.functions.calendar import utc_timestamp_literal
from tallyhouse.functions.hashing import VERSION_LENGTH, version_from_digest
from tallyhouse.operators.grouping import row_count, union_all
from tallyhouse.plans.cleaning.feed import read_raw_feed
from tallyhouse.plans.operations.ledger import ROW_COUNT_COLUMNS, SUCCESS, new_run_id
from tallyhouse.plans.quality.audits import reconcile_layers
from tallyhouse.plans.quality.checks import Thresholds, health
from tallyhouse.plans.refresh.job import refresh
from tallyhouse.plans.refresh.sources import (
    ArchivedVersion,
    DeliveredFiles,
    Source,
    TableSource,
)
from tallyhouse.plans.refresh.warehouse import Warehouse
from tallyhouse.plans.star.facts import FACT_PARTITIONS, FACT_SCHEMA
from tallyhouse.sources.inputs import input_path, read_input
from tallyhouse.sources.scratch import output_folder
from tallyhouse.sources.table import create_local_dataframe


def feed_source(
    spark: SparkSession, data_dir: str, arrived_before: str | None = None
) -> TableSource:
    """Return the invoice feed as a source, optionally limited to rows that arrived before a UTC cutoff."""
    raw_df = read_raw_feed(spark, data_dir)
    if arrived_before:
        raw_df = raw_df.filter(
            F.col("arrived_at") < utc_timestamp_literal(arrived_before)
        )
    return TableSource(raw_df, input_path(data_dir, "invoice_feed"))


def attempt_refresh(
    warehouse: Warehouse, source: Source, thresholds: Thresholds = Thresholds()
) -> str:
    """Run a refresh and return its run ID, suppressing any ``DataQualityError``."""
    run_id = new_run_id(datetime.now(UTC))
    with suppress(DataQualityError):
        refresh(warehouse, source, thresholds, run_id)
    return run_id


def full_refresh(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    thresholds: Thresholds = Thresholds(),
) -> DataFrame:
    """Run the nightly load of the invoice feed and return the stored run summary."""
    warehouse = _warehouse(spark, out_dir)
    run_id = attempt_refresh(warehouse, feed_source(spark, data_dir), thresholds)
    return (
        warehouse.summaries()
        .filter(F.col("run_id") == run_id)
        .select("status", "source_version", *ROW_COUNT_COLUMNS)
    )


def refresh_from_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rebuild the warehouse from each shop's latest loadable file and return the stored daily summary."""
    warehouse = _warehouse(spark, out_dir)
    source = DeliveredFiles(
        read_input(spark, data_dir, "source_files"),
        input_path(data_dir, "source_files"),
    )
    return warehouse.tables(attempt_refresh(warehouse, source)).read(
        "daily_sales_summary"
    )


def refresh_rerun(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the same feed twice and return row counts to show idempotency: only history tables should grow."""
    warehouse = _warehouse(spark, out_dir)
    source = feed_source(spark, data_dir)
    attempt_refresh(warehouse, source)
    tables = warehouse.tables(attempt_refresh(warehouse, source))
    datasets = {
        "etl_runs": warehouse.runs(),
        "dataset_versions": warehouse.versions.read(),
        "snapshots": warehouse.snapshots.manifests.read(),
        "check_results": warehouse.quality.results.read(),
        "data_lineage": warehouse.lineage.read(),
        "alerts": warehouse.quality.alerts.read(),
        "fact_sales": tables.read("fact_sales"),
        "export": warehouse.export.read(),
    }
    return union_all(
        *(
            row_count(df, "row_count").select(F.lit(name).alias("object_name"), "*")
            for name, df in datasets.items()
        )
    )


def refresh_changed_source(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    initial_cutoff: str = "2011-10-01",
) -> DataFrame:
    """Load the feed as of ``initial_cutoff``, then in full, and return monthly export totals for both runs."""
    warehouse = _warehouse(spark, out_dir)
    run_ids = [
        attempt_refresh(warehouse, feed_source(spark, data_dir, cutoff))
        for cutoff in (initial_cutoff, None)
    ]
    successful_runs = warehouse.runs().filter(F.col("status") == SUCCESS)
    runs = successful_runs.filter(F.col("run_id").isin(run_ids)).select(
        F.array_position(F.lit(run_ids), F.col("run_id"))
        .cast("int")
        .alias("run_number"),
        version_from_digest("source_hash").alias("version"),
        (
            F.col("run_id")
            == successful_runs.select(F.max_by("run_id", "completed_at")).scalar()
        ).alias("in_warehouse"),
    )
    export_totals = warehouse.export.contents().join(runs, "version")
    return export_totals.select(
        "run_number", *FACT_PARTITIONS, "fact_rows", "net_sales", "in_warehouse"
    )


def restore_from_archive(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    initial_cutoff: str = "2011-10-01",
) -> DataFrame:
    """Load the feed as of ``initial_cutoff`` and in full, then roll back and return the restored fact rows, if any."""
    warehouse = _warehouse(spark, out_dir)
    first_run_id, _ = (
        attempt_refresh(warehouse, feed_source(spark, data_dir, cutoff))
        for cutoff in (initial_cutoff, None)
    )
    restore_run_id = attempt_refresh(
        warehouse,
        ArchivedVersion(warehouse.find_run(first_run_id).source_hash[:VERSION_LENGTH]),
    )
    if warehouse.find_run(restore_run_id).status != SUCCESS:
        return create_local_dataframe(spark, [], FACT_SCHEMA)
    return warehouse.tables().read("fact_sales")


def warehouse_catalog(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    initial_cutoff: str = "2011-10-01",
    rejected_cutoff: str = "2011-01-01",
) -> DataFrame:
    """Load an earlier feed, the full feed twice and a feed that is rejected, then return each catalog view's row count."""
    warehouse = _warehouse(spark, out_dir)
    for cutoff in (initial_cutoff, None, None):
        attempt_refresh(warehouse, feed_source(spark, data_dir, cutoff))
    rejected_source = feed_source(spark, data_dir, rejected_cutoff)
    attempt_refresh(
        warehouse,
        rejected_source,
        Thresholds(minimum_valid_rows=rejected_source.rows.count() + 1),
    )
    count_queries = (
        f"SELECT '{name}' AS table_name, count(*) AS row_count FROM {name}"
        for name in warehouse.register()
    )
    return spark.sql(" UNION ALL ".join(count_queries)).withColumn(
        "stored_builds", F.lit(len(warehouse.build_folders()))
    )


def warehouse_health(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    thresholds: Thresholds = Thresholds(),
) -> DataFrame:
    """Load the feed, rerun all seven checks on the stored tables, and return the overall status."""
    warehouse = _warehouse(spark, out_dir)
    run_id = attempt_refresh(warehouse, feed_source(spark, data_dir), thresholds)
    return health(warehouse.tables(run_id), thresholds)


def layer_reconciliation(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the feed, then reconcile monthly net sales across all tables that dashboards may read."""
    warehouse = _warehouse(spark, out_dir)
    run_id = attempt_refresh(warehouse, feed_source(spark, data_dir))
    return reconcile_layers(warehouse.tables(run_id), warehouse.exported(run_id))


def _warehouse(spark: SparkSession, out_dir: str | None) -> Warehouse:
    return Warehouse(spark, output_folder(spark, out_dir))
