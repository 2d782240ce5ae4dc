"""Product sales and returns analytics."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.parsing import is_present, normalize_identifier
from tallyhouse.functions.sales import (
    is_return,
    is_sale,
    value_if_else_zero,
    abs_quantity,
)
from tallyhouse.operators.grouping import latest_per_key, totals
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.ordering import running_sums
from tallyhouse.operators.temporal import as_of_join

_SKETCH_GROUPS = 256


def compute_return_rates(lines: DataFrame) -> DataFrame:
    """Compute sold and returned units and amounts per product. The return rate is null if nothing was sold."""
    products = totals(
        lines.groupBy("stock_code"),
        sold_units=value_if_else_zero(is_sale(), abs_quantity()),
        returned_units=value_if_else_zero(is_return(), abs_quantity()),
        gross_sales=value_if_else_zero(is_sale()),
        returns=value_if_else_zero(is_return()),
    )
    return products.withColumn(
        "return_rate", F.try_divide("returned_units", "sold_units")
    )


def match_returns(lines: DataFrame) -> DataFrame:
    """As-of join each return in materialized ``lines`` to the customer's latest purchase of that product, if any."""
    join_keys = ["customer_id", "stock_code"]
    returns = lines.filter(is_return()).select(
        *join_keys, "source_row_number", "invoice_ts", "quantity"
    )
    sales = (
        lines.filter(is_sale())
        .dropna(subset=join_keys)
        .select(*returns.columns, "invoice_no")
    )
    candidate_sales = lookup(
        sales, returns.select(*join_keys).distinct(), join_keys, "left_semi"
    )
    purchases = latest_per_key(
        candidate_sales, [*join_keys, "invoice_ts"], ["source_row_number"]
    )
    return as_of_join(
        returns,
        purchases,
        join_keys,
        "invoice_ts",
        "invoice_ts",
        "source_row_number",
        "sale",
    ).select(
        F.col("source_row_number").alias("return_row_number"),
        F.col("sale.source_row_number").alias("sale_row_number"),
        F.col("sale.invoice_no").alias("sale_invoice_no"),
        F.datediff("invoice_ts", "sale.invoice_ts").alias("days_to_return"),
        (abs_quantity() > F.col("sale.quantity")).alias("exceeds_sale"),
    )


def assign_abc_classes(
    sales: DataFrame, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Rank products by gross sales and assign ABC classes by the cumulative share of higher-ranked products."""
    gross = F.col("gross_sales")
    products = totals(sales.groupBy("stock_code"), gross_sales="line_amount")
    ranked = running_sums(
        products,
        [],
        [gross.desc(), "stock_code"],
        sales_rank=F.lit(1),
        cumulative_sales=gross,
    )
    preceding_x100 = (F.col("cumulative_sales") - gross) * 100
    total = F.col("cumulative_sales_total")
    abc_class = (
        F.when(preceding_x100 < total * a_percent, "A")
        .when(preceding_x100 < total * b_percent, "B")
        .otherwise("C")
    )
    return ranked.select(
        "stock_code",
        gross,
        "sales_rank",
        "cumulative_sales",
        abc_class.alias("abc_class"),
    )


def estimate_frequent_products(
    raw: DataFrame, min_share: float = 0.004, error: float = 0.001
) -> DataFrame:
    """Find stock codes that appear on at least ``min_share`` of raw lines, in one pass with bounded memory.

    Counts come from a frequent-items sketch and are off by less than ``error`` times the total
    line count. Codes with a share below ``min_share - error`` are never returned.
    """
    # The sketch's worst-case error is under 3 / max_tracked of all lines, less than half the allowed error.
    max_tracked = math.ceil(8 / error)
    threshold = min_share - error / 2
    codes = raw.select(normalize_identifier("stock_code").alias("code")).filter(
        is_present("code")
    )
    # Merge sketches in two stages so that no single task has to merge one from every input split.
    sketches = codes.groupBy(F.spark_partition_id() % _SKETCH_GROUPS).agg(
        F.expr(f"approx_top_k_accumulate(code, {max_tracked})").alias("sketch"),
        F.count("*").alias("lines"),
    )
    top_k = F.expr(
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_tracked}), {math.ceil(1 / (min_share - error))})"
    )
    # Group by a constant: without a grouping key, Spark's sketch merge fails on empty partitions.
    merged = sketches.groupBy(F.lit("all")).agg(
        top_k.alias("top"), F.sum("lines").alias("total_lines")
    )
    estimates = merged.select(
        F.inline("top").alias("stock_code", "estimated_lines"), "total_lines"
    )
    return estimates.filter(
        F.col("estimated_lines") >= threshold * F.col("total_lines")
    )
