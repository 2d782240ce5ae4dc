"""Model training and scoring jobs over the invoice feed and the product catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.calendar import timestamp_ntz_literal
from tallyhouse.plans.cleaning.feed import read_clean_sales, read_sales_with_duplicates
from tallyhouse.plans.insights.customers import compute_rfm_measures
from tallyhouse.plans.masterdata.products import get_current_products
from tallyhouse.plans.models import quantity_limits
from tallyhouse.plans.models.categories import propose_categories
from tallyhouse.plans.models.forecast import forecast_demand
from tallyhouse.plans.models.recommendations import recommend
from tallyhouse.plans.models.repurchase import score_repurchase
from tallyhouse.plans.models.segments import segment_customers
from tallyhouse.sources.inputs import read_input
from tallyhouse.sources.scratch import output_folder, stage
from tallyhouse.sources.table import Table


def learned_quantity_limits(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoff: str = "2011-07-01",
) -> DataFrame:
    """Fit and save quantity limits from sales before ``cutoff``, then flag subsequent sales that exceed them."""
    sales = stage(
        read_clean_sales(spark, data_dir).select(
            "source_row_number", "stock_code", "invoice_ts", "quantity"
        )
    )
    is_training = F.col("invoice_ts") < timestamp_ntz_literal(cutoff)
    model = Table(
        spark,
        f"{output_folder(spark, out_dir)}/models/quantity_limits",
        quantity_limits.LIMITS_SCHEMA,
    )
    model.replace(
        quantity_limits.fit_quantity_limits(
            sales.filter(is_training), _load_catalogue(spark, data_dir)
        )
    )
    return quantity_limits.flag_anomalies(sales.filter(~is_training), model.read())


def demand_forecast(
    spark: SparkSession, data_dir: str, first_month: str = "2011-10-01"
) -> DataFrame:
    """Forecast each product's monthly invoice count for the three months starting at ``first_month``."""
    return forecast_demand(
        read_sales_with_duplicates(spark, data_dir),
        _load_catalogue(spark, data_dir),
        first_month,
    )


def repurchase_scores(
    spark: SparkSession, data_dir: str, cutoff: str = "2011-10-01"
) -> DataFrame:
    """Score each known customer's likelihood of purchasing in the quarter starting at ``cutoff``."""
    return score_repurchase(read_sales_with_duplicates(spark, data_dir), cutoff)


def customer_segments(
    spark: SparkSession, data_dir: str, segments: int = 5
) -> DataFrame:
    """Segment known customers by recency, frequency and monetary value."""
    return segment_customers(
        compute_rfm_measures(read_clean_sales(spark, data_dir)), segments
    )


def category_from_description(
    spark: SparkSession, data_dir: str, trained_before: str = "2011-01-01"
) -> DataFrame:
    """Predict a category for each new or uncategorised product from its description."""
    return propose_categories(_load_catalogue(spark, data_dir), trained_before)


def product_recommendations(
    spark: SparkSession, data_dir: str, cutoff: str = "2011-10-01"
) -> DataFrame:
    """Recommend ten products to each known customer, excluding those they bought before ``cutoff``."""
    return recommend(read_sales_with_duplicates(spark, data_dir), cutoff)


def _load_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_current_products(read_input(spark, data_dir, "product_master"))
