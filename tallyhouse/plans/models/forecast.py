"""Monthly demand forecast per product, measured in invoices.

Most products sell too rarely to estimate their own seasonality, so the forecast is top-down. Each
category gets a seasonal naive forecast (the same month last year) scaled by overall year-over-year
growth, which is then allocated to products by their recent share of demand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.calendar import (
    month_index,
    month_start,
    timestamp_ntz_literal,
)
from tallyhouse.functions.numbers import stable_sum
from tallyhouse.functions.sales import value_if_else_zero
from tallyhouse.operators.grouping import totals
from tallyhouse.operators.joins import lookup
from tallyhouse.sources.scratch import stage

_RECENT_MONTHS = 3
_MONTHLY_DECAY = 0.85


def forecast_demand(
    sales: DataFrame, catalogue: DataFrame, first_month: str, horizon: int = 3
) -> DataFrame:
    """Forecast ``horizon`` months (at most twelve) starting at ``first_month`` for every product sold before it.

    Each row also includes a naive baseline (the mean of the last three months) and the actual demand.
    """
    if not 1 <= horizon <= 12:
        raise ValueError("The forecast reaches from one to twelve months ahead.")
    start = timestamp_ntz_literal(first_month)
    month_offset = F.col("ahead")
    demand = F.col("demand")
    by_product_month = sales.groupBy(
        "stock_code", (month_index("invoice_ts") - month_index(start)).alias("ahead")
    )
    invoice_counts = by_product_month.agg(
        F.count_distinct("invoice_no").alias("demand")
    )
    with_category = invoice_counts.join(
        catalogue.select("stock_code", "category"), "stock_code", "left"
    )
    weight = value_if_else_zero(month_offset < 0, F.pow(_MONTHLY_DECAY, -month_offset))
    monthly_demand = stage(
        with_category.fillna({"category": ""}).withColumn("weighted", weight * demand),
        "demand",
    )

    products = monthly_demand.groupBy("stock_code", "category").agg(
        F.min(month_offset).alias("first_sold"),
        stable_sum(F.col("weighted")).alias("weighted"),
        (
            F.sum(value_if_else_zero(month_offset.between(-_RECENT_MONTHS, -1), demand))
            / _RECENT_MONTHS
        ).alias("baseline_invoices"),
        F.array(
            *(
                F.sum(value_if_else_zero(month_offset == step, demand))
                for step in range(horizon)
            )
        ).alias("actual"),
    )
    category_forecast = _forecast_category_demand(
        monthly_demand.filter(month_offset < 0), horizon
    )
    joined = lookup(products, category_forecast, ["category", "first_sold"], "inner")
    share = F.coalesce(F.try_divide("weighted", "weighted_since"), F.lit(0.0))
    return joined.select(
        "*", F.posexplode("actual").alias("step", "actual_invoices")
    ).select(
        "stock_code",
        F.add_months(month_start(start), "step").alias("month_start"),
        (share * F.col("outlook")[F.col("step")]).alias("forecast_invoices"),
        "baseline_invoices",
        "actual_invoices",
    )


def _forecast_category_demand(history: DataFrame, horizon: int) -> DataFrame:
    """Compute each category's monthly forecasts (``outlook``) and its weighted demand since each ``first_sold`` month.

    A product's share is measured from its first sale, so earlier months do not dilute the share of a new product.
    """
    month_offset = F.col("ahead")
    demand = F.col("demand")
    recent, prior_year = (
        value_if_else_zero(
            month_offset.between(shift - _RECENT_MONTHS, shift - 1), demand
        )
        for shift in (0, -12)
    )
    has_prior_year = F.min(month_offset) <= -12 - _RECENT_MONTHS
    yoy_growth = history.select(
        F.when(has_prior_year, F.try_divide(F.sum(recent), F.sum(prior_year)))
    ).scalar()

    category_window = Window.partitionBy("category")
    series = totals(
        history.groupBy("category", "ahead"),
        "demand",
        weighted=F.col("weighted").cast("decimal(28,8)"),
    )
    recent_mean = F.sum(recent).over(category_window) / _RECENT_MONTHS
    seasonal_lags = (
        F.sum(F.when(month_offset == step - 12, demand)).over(category_window)
        for step in range(horizon)
    )
    return series.withColumn("growth", F.coalesce(yoy_growth, F.lit(1.0))).select(
        "category",
        month_offset.alias("first_sold"),
        F.sum("weighted")
        .over(category_window.orderBy(month_offset.desc()))
        .cast("double")
        .alias("weighted_since"),
        F.array(
            *(
                F.coalesce(lagged * F.col("growth"), recent_mean)
                for lagged in seasonal_lags
            )
        ).alias("outlook"),
    )
