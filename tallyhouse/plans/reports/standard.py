"""Standard reports over the persisted warehouse tables.

Facts are aggregated by key before joining to a dimension, so no report joins or shuffles individual fact rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.sales import round_to_cents, is_sale
from tallyhouse.operators.grouping import row_count, combine_single_rows
from tallyhouse.plans.layers import Layers
from tallyhouse.plans.star.dimensions import UNKNOWN_CUSTOMER_KEY
from tallyhouse.plans.star.facts import FACT_PARTITIONS, Star


def monthly_net_sales(daily_summary: DataFrame) -> DataFrame:
    monthly_sales = daily_summary.groupBy("year", "month").agg(
        round_to_cents(F.sum("net_sales")).alias("net_sales")
    )
    return monthly_sales.orderBy("year", "month")


def net_sales_for_year(tables: Layers, year: int) -> DataFrame:
    """Return exact monthly net sales for ``year``, scanning only one column of that year's partitions."""
    by_month = (
        tables.read("fact_sales")
        .filter(F.col("partition_year") == year)
        .groupBy(*FACT_PARTITIONS)
    )
    return (
        by_month.agg(F.sum("line_amount"))
        .toDF("year", "month", "net_sales")
        .orderBy("month")
    )


def gross_sales_by_product(star: Star) -> DataFrame:
    product_sales = (
        star.fact_sales.filter(is_sale())
        .groupBy("product_key")
        .agg(F.sum("line_amount").alias("gross_sales"))
    )
    return star.dim_product.join(product_sales, "product_key")


def top_products(product_sales: DataFrame, count: int = 10) -> DataFrame:
    """Return the top products by rounded ``gross_sales``, excluding unsold ones. Ties sort by stock code."""
    sold_products = product_sales.dropna(subset="gross_sales")
    rounded_sales = sold_products.select(
        "stock_code", "description", round_to_cents("gross_sales").alias("gross_sales")
    )
    return rounded_sales.orderBy(F.desc("gross_sales"), "stock_code").limit(count)


def net_sales_by_customer(star: Star) -> DataFrame:
    customer_sales = star.fact_sales.groupBy("customer_key").agg(
        F.sum("line_amount").alias("net_sales")
    )
    return star.dim_customer.join(customer_sales, "customer_key")


def country_ranking(customer_sales: DataFrame) -> DataFrame:
    """Rank customers' home countries by ``net_sales``, highest first."""
    country_sales = customer_sales.groupBy("country").agg(
        round_to_cents(F.sum("net_sales")).alias("net_sales")
    )
    return country_sales.orderBy(F.desc("net_sales"), "country")


def sales_and_returns(fact: DataFrame) -> DataFrame:
    aggregations = (
        F.count("*").alias("lines"),
        round_to_cents(F.sum("line_amount")).alias("amount"),
    )
    return (
        fact.groupBy("transaction_type").agg(*aggregations).orderBy("transaction_type")
    )


def sales_date_range(fact: DataFrame) -> DataFrame:
    return fact.agg(
        F.min("invoice_ts").alias("first_ts"), F.max("invoice_ts").alias("last_ts")
    )


def dimension_counts(star: Star) -> DataFrame:
    """Count the rows in each dimension, including the Unknown customer."""
    dimension_names = ("product", "customer", "invoice", "date")
    return combine_single_rows(
        *(row_count(star.dimension(name), f"{name}s") for name in dimension_names)
    )


def unknown_customer_facts(fact: DataFrame) -> DataFrame:
    return row_count(
        fact.filter(F.col("customer_key") == UNKNOWN_CUSTOMER_KEY),
        "unknown_customer_facts",
    )


def outlier_counts(fact: DataFrame) -> DataFrame:
    """Count the fact rows with each outlier flag set. The counts are null for empty input."""
    flags = ("quantity_outlier", "price_outlier")
    return fact.agg(
        *(F.sum(F.col(flag).cast("int")).alias(f"{flag}s") for flag in flags)
    )


def inspection(star: Star) -> DataFrame:
    """Combine the four summaries above into one row. They scan disjoint fact columns, so none is read twice."""
    fact = star.fact_sales
    return combine_single_rows(
        sales_date_range(fact),
        dimension_counts(star),
        unknown_customer_facts(fact),
        outlier_counts(fact),
    )
