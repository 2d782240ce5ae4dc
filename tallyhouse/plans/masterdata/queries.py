"""Jobs that process the product and customer change logs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans.cleaning.feed import read_clean_feed
from tallyhouse.plans.masterdata import customers, enrichment, products
from tallyhouse.session import run_in_parallel
from tallyhouse.sources.inputs import SCHEMAS, read_input
from tallyhouse.sources.scratch import output_folder, released_afterwards
from tallyhouse.sources.table import Table


@released_afterwards()
def product_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the SCD Type 2 product history and quarantine invalid changes."""
    folder = output_folder(spark, out_dir)
    change_log = read_input(spark, data_dir, "product_master")
    history = Table(spark, f"{folder}/master/product_history", products.HISTORY_SCHEMA)
    quarantine = Table(
        spark, f"{folder}/quarantine/product_changes", SCHEMAS["product_master"]
    )
    run_in_parallel(
        spark,
        lambda: history.replace(products.product_history(change_log)),
        lambda: quarantine.replace(change_log.filter(~products.is_valid_change())),
    )
    return history.read()


def point_in_time_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each cleaned line with the product and customer master data valid at invoice time."""
    return enrichment.enrich_point_in_time(
        read_clean_feed(spark, data_dir),
        products.product_history(read_input(spark, data_dir, "product_master")),
        customers.customer_history(read_input(spark, data_dir, "customer_master")),
    )


def master_data_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the products inferred from sales with the master catalogue."""
    catalogue = products.get_current_products(
        read_input(spark, data_dir, "product_master")
    )
    return products.audit_catalogue(read_clean_feed(spark, data_dir), catalogue)


def customer_identity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve linked customer accounts to a master ID and report their combined net sales."""
    return enrichment.resolve_identities(
        read_input(spark, data_dir, "customer_master"), read_clean_feed(spark, data_dir)
    )
