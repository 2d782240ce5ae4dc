"""Product, customer and basket analyses of the invoice feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans.cleaning.feed import (
    read_clean_feed,
    read_clean_sales,
    read_raw_feed,
    read_sales_with_duplicates,
)
from tallyhouse.plans.insights import baskets, customers, products
from tallyhouse.sources.scratch import stage


def product_return_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the return rate of each product."""
    return products.compute_return_rates(read_clean_feed(spark, data_dir))


def match_returns_to_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each return line to the customer's most recent purchase of that product as of the return."""
    lines = read_clean_feed(spark, data_dir).drop(
        "description", "unit_price", "country", "line_amount"
    )
    return products.match_returns(stage(lines))


def product_abc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all sold products by gross sales and assign ABC classes by cumulative share."""
    return products.assign_abc_classes(read_clean_sales(spark, data_dir))


def approx_frequent_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent stock codes in the raw feed without counting every product."""
    return products.estimate_frequent_products(read_raw_feed(spark, data_dir))


def customer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each known customer by recency, frequency and monetary value (RFM)."""
    return customers.compute_rfm_scores(
        customers.compute_rfm_measures(read_clean_sales(spark, data_dir))
    )


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly customer retention for each first-purchase cohort."""
    return customers.cohort_retention(read_clean_sales(spark, data_dir))


def basket_pairs(spark: SparkSession, data_dir: str, min_support: int = 5) -> DataFrame:
    """Find product pairs that are frequently bought together, with confidence and lift."""
    return baskets.find_frequent_pairs(_load_basket_items(spark, data_dir), min_support)


def frequent_product_sets(
    spark: SparkSession, data_dir: str, min_support: int = 20
) -> DataFrame:
    """Find frequent itemsets of two to four products bought on the same invoice."""
    return baskets.find_frequent_itemsets(
        _load_basket_items(spark, data_dir), min_support
    )


def _load_basket_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return baskets.stage_basket_items(read_sales_with_duplicates(spark, data_dir))
