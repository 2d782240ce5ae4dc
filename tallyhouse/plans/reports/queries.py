"""Reports computed from the invoice feed. Reports that need no surrogate keys skip building the star schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.sales import is_sale
from tallyhouse.plans.cleaning.feed import read_clean_feed
from tallyhouse.plans.cleaning.outliers import flag_outliers
from tallyhouse.plans.layers import Layers
from tallyhouse.plans.reports import dashboards, standard
from tallyhouse.plans.star.dimensions import (
    resolve_product_descriptions,
    resolve_customer_countries,
)
from tallyhouse.plans.star.facts import daily_summary
from tallyhouse.plans.star.queries import fact_sales, feed_star, lookup_or_unknown
from tallyhouse.sources.scratch import output_folder, stage
from tallyhouse.sources.table import Table


def monthly_net_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the daily summary to net sales per month."""
    return standard.monthly_net_sales(daily_summary(read_clean_feed(spark, data_dir)))


def net_sales_for_year(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, year: int = 2011
) -> DataFrame:
    """Write the fact table, then query it for one year's exact monthly net sales."""
    tables = Layers.for_output(spark, out_dir)
    fact_sales(spark, data_dir, tables.folder)
    return standard.net_sales_for_year(tables, year)


def top_products(spark: SparkSession, data_dir: str, count: int = 10) -> DataFrame:
    """Return the top products by gross sales. Returns are ignored, not subtracted."""
    product_sales = resolve_product_descriptions(
        read_clean_feed(spark, data_dir),
        gross_sales=F.when(is_sale(), F.col("line_amount")),
    )
    return standard.top_products(product_sales, count)


def country_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank customers' home countries by net sales. Anonymous sales are attributed to ``Unknown``."""
    return standard.country_ranking(
        resolve_customer_countries(
            read_clean_feed(spark, data_dir), net_sales=F.col("line_amount")
        )
    )


def sales_and_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the line count and total amount for sales and for returns."""
    return standard.sales_and_returns(read_clean_feed(spark, data_dir))


def warehouse_inspection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the feed's star schema in one row: time range, dimension sizes, anonymous facts and outliers."""
    star = feed_star(spark, data_dir)
    projected_fact = star.fact_sales.select(
        "invoice_ts", "customer_key", "quantity_outlier", "price_outlier"
    )
    return standard.inspection(star._replace(fact_sales=stage(projected_fact)))


def sales_date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest and latest invoice timestamps of the clean lines."""
    return standard.sales_date_range(read_clean_feed(spark, data_dir))


def dimension_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each of the four dimensions."""
    return standard.dimension_counts(feed_star(spark, data_dir))


def unknown_customer_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the fact rows that reference the Unknown customer."""
    return standard.unknown_customer_facts(lookup_or_unknown(spark, data_dir))


def outlier_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the quantity outliers and price outliers among the clean lines."""
    return standard.outlier_counts(
        flag_outliers(
            stage(read_clean_feed(spark, data_dir).select("quantity", "unit_price"))
        )
    )


def sales_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up revenue and exact distinct counts by month, year and country, with all subtotals."""
    return dashboards.sales_rollup(read_clean_feed(spark, data_dir))


def rolling_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a gap-filled daily series per country, with rolling, year-to-date and prior-year metrics."""
    return dashboards.rolling_daily_sales(read_clean_feed(spark, data_dir))


def top_products_by_country_month(
    spark: SparkSession, data_dir: str, count: int = 10
) -> DataFrame:
    """Return the top products by gross sales per country and month."""
    lines = read_clean_feed(spark, data_dir).drop(
        "invoice_no", "quantity", "unit_price"
    )
    return dashboards.top_products_by_country_month(stage(lines), count)


def approx_distinct_rollup(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write daily HyperLogLog sketches and use them to estimate distinct invoices and customers per period."""
    table = Table(
        spark,
        f"{output_folder(spark, out_dir)}/cache/daily_sketches",
        dashboards.SKETCH_SCHEMA,
    )
    table.replace(dashboards.daily_sketches(read_clean_feed(spark, data_dir)))
    return dashboards.distinct_counts_from_sketches(table.read())
