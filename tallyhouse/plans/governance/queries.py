"""Reconciliation, masking and retention jobs for the invoice feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.plans.cleaning.feed import read_clean_feed
from tallyhouse.plans.cleaning.outliers import flag_outliers
from tallyhouse.plans.governance import masking, reconciliation, retention
from tallyhouse.plans.governance.warehouse_purge import census, purge_warehouse
from tallyhouse.plans.masterdata.customers import get_deleted_customers
from tallyhouse.plans.refresh.queries import attempt_refresh, feed_source
from tallyhouse.plans.refresh.warehouse import Warehouse
from tallyhouse.sources.inputs import read_input
from tallyhouse.sources.scratch import output_folder, released_afterwards, stage
from tallyhouse.sources.store import RemoveCallback, Store


def control_total_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each invoice's loaded lines against its upstream control total."""
    return reconciliation.reconcile(
        read_clean_feed(spark, data_dir), read_input(spark, data_dir, "control_totals")
    )


def masked_export(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    secret: str | None = None,
) -> DataFrame:
    """Export clean lines with customer ids tokenised using the given or configured secret."""
    export_dir = f"{output_folder(spark, out_dir)}/exports"
    return masking.export_masked(
        read_clean_feed(spark, data_dir),
        export_dir,
        secret or masking.get_masking_secret(spark),
    )


@released_afterwards()
def retention_purge(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    first_kept_month: int = 201007,
    remove: RemoveCallback | None = None,
) -> DataFrame:
    """Enforce retention on the stored valid lines, first loading the feed if the store is uninitialised."""
    store = Store(
        spark, f"{output_folder(spark, out_dir)}/staging/retained_lines", remove
    )
    if not store.current().number:
        with store.revise() as revision:
            revision.replace(
                retention.RETAINED_LINES,
                flag_outliers(stage(read_clean_feed(spark, data_dir))),
            )
    deleted_customers_df = get_deleted_customers(
        read_input(spark, data_dir, "customer_master")
    )
    return retention.enforce_retention(store, first_kept_month, deleted_customers_df)


def warehouse_retention(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    first_kept_day: str = "2010-07-01",
    remove: RemoveCallback | None = None,
) -> DataFrame:
    """Purge every warehouse layer and export, and return row counts before and after.

    Loads the feed first if the warehouse is empty.
    """
    warehouse = Warehouse(spark, output_folder(spark, out_dir))
    if not warehouse.find_run():
        attempt_refresh(warehouse, feed_source(spark, data_dir))
    counts_before_df = stage(
        census(warehouse).select("table_name", F.col("rows").alias("rows_before")),
        "census",
    )
    purge_warehouse(
        warehouse,
        first_kept_day,
        read_input(spark, data_dir, "customer_master"),
        remove,
    )
    return counts_before_df.join(
        census(warehouse).withColumnRenamed("rows", "rows_after"), "table_name"
    )
