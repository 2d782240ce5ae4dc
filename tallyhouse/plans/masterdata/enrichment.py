"""Point-in-time enrichment of sales with master data, and customer identity resolution."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.parsing import parse_customer_id
from tallyhouse.functions.sales import coalesce_zero
from tallyhouse.operators.graphs import connected_components
from tallyhouse.operators.grouping import totals, union_all
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.temporal import join_periods
from tallyhouse.session import run_in_parallel
from tallyhouse.sources.scratch import stage


def enrich_point_in_time(
    lines: DataFrame, product_history: DataFrame, customer_history: DataFrame
) -> DataFrame:
    """Enrich cleaned lines with the product and customer attributes valid at invoice time, or nulls if unmatched."""
    line_cols = ["source_row_number", "stock_code", "customer_id", "invoice_ts"]
    period_cols = ["valid_from", "valid_to"]
    inputs = (
        lines.select(*line_cols, "unit_price"),
        product_history.select("stock_code", *period_cols, "category", "list_price"),
        customer_history.select(
            "customer_id",
            *period_cols,
            F.col("country").alias("master_country"),
            "segment",
        ),
    )
    lines, products, customers = run_in_parallel(
        lines.sparkSession, *(partial(stage, df) for df in inputs)
    )
    histories = {"stock_code": products, "customer_id": customers}
    enriched = join_periods(lines, "invoice_ts", "source_row_number", histories)
    price_gap = (F.col("unit_price") - F.col("list_price")).alias("price_gap")
    return enriched.select(
        *line_cols, "category", "list_price", price_gap, "master_country", "segment"
    )


def resolve_identities(customer_log: DataFrame, lines: DataFrame) -> DataFrame:
    """Group accounts connected by ``same_as`` links; return each with its group's lowest ID, size and net sales."""
    edges = customer_log.select(
        *(parse_customer_id(name).alias(name) for name in ("customer_id", "same_as"))
    )
    logged_ids = edges.select(F.explode(F.array(*edges.columns)).alias("customer_id"))
    account_rows = union_all(
        lines.select("customer_id", "line_amount"), logged_ids
    ).dropna(subset="customer_id")
    components, accounts = run_in_parallel(
        lines.sparkSession,
        lambda: connected_components(edges.dropna()),
        lambda: stage(
            totals(account_rows.groupBy("customer_id"), "line_amount"), "accounts"
        ),
    )
    members = accounts.join(
        components.toDF("customer_id", "buyer"), "customer_id", "left"
    )
    members = members.withColumn("buyer", F.coalesce("buyer", "customer_id"))
    buyers = members.groupBy("buyer").agg(
        F.min("customer_id").alias("master_id"),
        F.count("*").alias("accounts"),
        coalesce_zero(F.sum("line_amount")).alias("group_net_sales"),
    )
    return lookup(members.select("customer_id", "buyer"), buyers, "buyer").drop("buyer")
