"""Anomaly detection for order quantities, using an upper limit per product and month.

Log quantity is modelled as the sum of a category mean, the category's seasonal effect for that
calendar month, and a product offset. Each estimate is shrunk towards its parent level, so rare and
unseen products also get a reliable limit. The limit is the expected log quantity plus a margin
based on the chosen percentile of all residuals, converted back to units.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import stable_sum
from tallyhouse.functions.sales import value_if_else_zero, coalesce_zero
from tallyhouse.operators.grouping import union_all
from tallyhouse.operators.joins import lookup
from tallyhouse.sources.scratch import stage
from tallyhouse.sources.table import create_local_dataframe

LIMITS_SCHEMA = "stock_code string, monthly_limits array<double>"

# Shrinkage strength: the weight of the parent level in an estimate, as a pseudo-count of lines.
_CATEGORY_PRIOR = 10
_PRODUCT_PRIOR = 1
_NO_CATEGORY = ""


def fit_quantity_limits(
    sales: DataFrame, catalogue: DataFrame, percentile: float = 0.99
) -> DataFrame:
    """Fit twelve ``monthly_limits`` per sold or listed product, plus a fallback row with a null stock code."""
    line_count = F.col("count")
    log_quantity = F.col("size")
    counts = sales.groupBy(
        "stock_code",
        F.month("invoice_ts").alias("month"),
        F.log("quantity").alias("size"),
    ).count()
    histogram = stage(counts, "quantities")
    global_mean = histogram.select(
        coalesce_zero(stable_sum(line_count * log_quantity) / F.sum(line_count))
    ).first()[0]
    product_months = stage(
        _aggregate_product_months(
            histogram, catalogue.select("stock_code", "category")
        ),
        "months",
    )
    profiles = stage(
        _build_product_profiles(
            product_months, _build_category_profiles(product_months, global_mean)
        ),
        "centres",
    )

    # Rounding leaves few distinct residuals, which bounds the memory used by the exact percentile.
    residual = F.round(log_quantity - _value_for_month("centres"), 3)
    residual_quantile = (
        lookup(histogram, profiles, "stock_code")
        .select(coalesce_zero(F.percentile(residual, percentile, line_count)))
        .scalar()
    )
    margin = residual_quantile * F.sqrt(1 + 1 / (F.col("lines") + _PRODUCT_PRIOR))
    limits = F.transform(
        "centres",
        lambda mean: F.greatest(F.round(F.exp(mean + F.col("margin")), 3), F.lit(1.0)),
    )
    return profiles.withColumn("margin", margin).select(
        "stock_code", limits.alias("monthly_limits")
    )


def flag_anomalies(sales: DataFrame, limits: DataFrame) -> DataFrame:
    """Look up each sale line's quantity limit in the stored model and flag lines that exceed it."""
    fallback_limits = (
        limits.filter(F.col("stock_code").isNull()).select("monthly_limits").scalar()
    )
    lines = sales.select(
        "source_row_number",
        "stock_code",
        "quantity",
        F.month("invoice_ts").alias("month"),
    )
    limit = _value_for_month(F.coalesce("monthly_limits", fallback_limits))
    joined = lookup(lines, limits, "stock_code").select(
        "source_row_number", "quantity", limit.alias("quantity_limit")
    )
    return joined.withColumn("is_anomaly", F.col("quantity") > F.col("quantity_limit"))


def _aggregate_product_months(histogram: DataFrame, categories: DataFrame) -> DataFrame:
    """Compute the line count, log quantity sum (``total``) and seasonal deviation (``swing``) per product and month.

    The deviation is relative to the product's own mean, so a shift in the product mix is not mistaken
    for seasonality. Unsold products and the placeholder for unknown products get one zero-filled month.
    """
    line_count, total = F.col("lines"), F.col("total")
    monthly_totals = histogram.groupBy("stock_code", "month").agg(
        F.sum("count").alias("lines"),
        stable_sum(F.col("count") * F.col("size")).alias("total"),
    )
    placeholder = create_local_dataframe(
        histogram.sparkSession, [{"stock_code": None}], "stock_code string"
    )
    product_months = union_all(
        monthly_totals.join(categories, "stock_code", "full"), placeholder
    )
    product_months = product_months.fillna(
        {"category": _NO_CATEGORY, "month": 1, "lines": 0, "total": 0}
    )
    product_window = Window.partitionBy("stock_code")
    product_mean = F.try_divide(
        F.sum(total.cast("decimal(28,8)")).over(product_window),
        F.sum(line_count).over(product_window),
    )
    return product_months.withColumn(
        "swing", coalesce_zero(total - line_count * product_mean)
    )


def _build_category_profiles(
    product_months: DataFrame, global_mean: float
) -> DataFrame:
    """Build each category's ``profile``: the expected log quantity for each of the twelve months."""

    def seasonal_effect(month: int) -> Column:
        in_month = F.col("month") == month
        return stable_sum(value_if_else_zero(in_month, "swing")) / (
            F.sum(value_if_else_zero(in_month, "lines")) + _CATEGORY_PRIOR
        )

    category_mean = (stable_sum(F.col("total")) + _CATEGORY_PRIOR * global_mean) / (
        F.sum("lines") + _CATEGORY_PRIOR
    )
    return product_months.groupBy("category").agg(
        F.array(
            *(category_mean + seasonal_effect(month) for month in range(1, 13))
        ).alias("profile")
    )


def _build_product_profiles(
    product_months: DataFrame, category_profiles: DataFrame
) -> DataFrame:
    """Return each product's line count and its category profile shifted by the product offset."""
    line_count = F.col("lines")
    offset = stable_sum(F.col("total") - line_count * _value_for_month("profile")) / (
        F.sum(line_count) + _PRODUCT_PRIOR
    )
    by_product = lookup(product_months, category_profiles, "category").groupBy(
        "stock_code", "profile"
    )
    fitted = by_product.agg(F.sum(line_count).alias("lines"), offset.alias("offset"))
    return fitted.select(
        "stock_code",
        line_count,
        F.transform("profile", lambda mean: mean + F.col("offset")).alias("centres"),
    )


def _value_for_month(monthly_values: Column | str) -> Column:
    return F.element_at(monthly_values, F.col("month"))
