"""Jobs that build parts of the star schema from the invoice feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions import calendar, sales
from tallyhouse.plans.cleaning.feed import read_clean_feed, stage_clean_feed
from tallyhouse.plans.cleaning.lines import ROW_NUMBER
from tallyhouse.plans.layers import Layers
from tallyhouse.plans.star import dimensions, facts
from tallyhouse.plans.star.export import SalesExport
from tallyhouse.plans.star.facts import Star
from tallyhouse.session import run_in_parallel
from tallyhouse.sources.scratch import released_afterwards, stage


def feed_star(spark: SparkSession, data_dir: str) -> Star:
    """Build the star schema for the whole feed, assigning surrogate keys without writing any output table."""
    return facts.derive_star(stage_clean_feed(spark, data_dir))[1]


@released_afterwards()
def dim_product(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the product dimension: a surrogate key and the most frequent description per stock code."""
    return Layers.for_output(spark, out_dir).write(
        "dim_product", dimensions.dim_product(read_clean_feed(spark, data_dir))
    )


@released_afterwards()
def dim_customer(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the customer dimension: each customer's key and most frequent country, plus the Unknown member."""
    return Layers.for_output(spark, out_dir).write(
        "dim_customer", dimensions.dim_customer(read_clean_feed(spark, data_dir))
    )


def dim_date(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the date dimension: calendar attributes for every date with a transaction."""
    return Layers.for_output(spark, out_dir).write(
        "dim_date", dimensions.dim_date(read_clean_feed(spark, data_dir))
    )


@released_afterwards()
def dim_invoice(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the invoice dimension: a surrogate key and the header attributes per invoice."""
    return Layers.for_output(spark, out_dir).write(
        "dim_invoice", dimensions.dim_invoice(read_clean_feed(spark, data_dir))
    )


@released_afterwards()
def fact_sales(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write each valid line with its hash key, dimension keys, measures and flags, partitioned by year and month."""
    return Layers.for_output(spark, out_dir).write(
        "fact_sales", feed_star(spark, data_dir).fact_sales
    )


def daily_sales_summary(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the invoice count, gross sales, returns and net sales per day."""
    summary = facts.daily_summary(read_clean_feed(spark, data_dir))
    return Layers.for_output(spark, out_dir).write("daily_sales_summary", summary)


def export_partitioned(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    version: str = "000000001234",
) -> DataFrame:
    """Export the fact table twice under one version to show idempotency, and return per-partition control totals."""
    layers = Layers.for_output(spark, out_dir)
    fact = fact_sales(spark, data_dir, layers.folder)
    export = SalesExport(spark, f"{layers.folder}/exports")
    export.publish(fact, version, clustered=True)
    export.publish(fact, version, clustered=True)
    return export.contents()


def star_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a denormalized table for analysts: each fact with its product, customer, invoice and date attributes."""
    star = feed_star(spark, data_dir)
    return facts.star_join(
        star._replace(fact_sales=stage(star.fact_sales, "facts", "zstd"))
    )


def sales_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ``sales_key`` of each clean line, for tracing a fact back to its source row."""
    return read_clean_feed(spark, data_dir).select(
        ROW_NUMBER, sales.sales_key().alias("sales_key")
    )


def date_partition_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date key and partition columns of each clean line."""
    keys = calendar.date_partition_keys("invoice_ts")
    return read_clean_feed(spark, data_dir).withColumns(keys).select(ROW_NUMBER, *keys)


def most_frequent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent description for each stock code."""
    return dimensions.resolve_product_descriptions(read_clean_feed(spark, data_dir))


def surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a dense surrogate key to each invoice number."""
    invoices = read_clean_feed(spark, data_dir).select("invoice_no").distinct()
    return dimensions.assign_surrogate_keys(invoices, "invoice_no", "invoice_key")


def add_unknown_member(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the surrogate key of each customer ID, plus key 0 for the Unknown member."""
    return dimensions.dim_customer(read_clean_feed(spark, data_dir)).drop("country")


def lookup_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the product key and invoice key of each clean line."""
    lines = stage(
        read_clean_feed(spark, data_dir).drop("quantity", "unit_price", "line_amount")
    )
    dimension_tables = run_in_parallel(
        spark,
        lambda: dimensions.dim_product(lines),
        lambda: dimensions.dim_invoice(lines),
    )
    return facts.lookup_keys(
        lines.select(ROW_NUMBER, "stock_code", "invoice_no"), *dimension_tables
    )


def lookup_or_unknown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the customer key of each clean line, defaulting to 0 for anonymous lines."""
    lines = stage(
        read_clean_feed(spark, data_dir).select(ROW_NUMBER, "customer_id", "country")
    )
    return facts.lookup_keys(lines.drop("country"), dimensions.dim_customer(lines))
