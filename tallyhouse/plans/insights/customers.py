"""Customer purchase analytics over cleaned sale lines. Anonymous sales are excluded."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.calendar import cast_to_date, month_index, month_start
from tallyhouse.operators.grouping import totals
from tallyhouse.operators.joins import Lookup, lookup_all
from tallyhouse.operators.quantiles import cumulative_counts
from tallyhouse.sources.scratch import stage


def exclude_anonymous_sales(sales: DataFrame) -> DataFrame:
    return sales.filter(F.col("customer_id").isNotNull())


def compute_rfm_measures(sales: DataFrame) -> DataFrame:
    """Compute each customer's recency (days before the latest customer purchase), invoice count and total spend."""
    customers = (
        exclude_anonymous_sales(sales)
        .groupBy("customer_id")
        .agg(
            F.max(cast_to_date("invoice_ts")).alias("last_date"),
            F.count_distinct("invoice_no").alias("frequency"),
            F.sum("line_amount").alias("monetary"),
        )
    )
    customers = stage(customers, "customers")
    recency = F.datediff(customers.select(F.max("last_date")).scalar(), "last_date")
    return customers.select(
        "customer_id", recency.alias("recency_days"), "frequency", "monetary"
    )


def compute_rfm_scores(measures: DataFrame, num_buckets: int = 5) -> DataFrame:
    """Score each RFM measure from 1 to ``num_buckets`` by the fraction of customers ranked strictly lower."""
    rank_exprs = {
        "recency": -F.col("recency_days"),
        "frequency": F.col("frequency"),
        "monetary": F.col("monetary"),
    }
    value_cols = {
        f"{name}_value": expr.cast("decimal(38,4)") for name, expr in rank_exprs.items()
    }
    customers = measures.withColumns(value_cols)
    histogram = (
        customers.unpivot([], list(value_cols), "measure", "value")
        .groupBy("measure", "value")
        .count()
    )
    score = F.expr(f"1 + {num_buckets} * (upto - count) div upto_total").cast("int")
    scores = stage(
        cumulative_counts(histogram, ["measure"]).select(
            "measure", "value", score.alias("score")
        ),
        "scores",
    )
    score_lookups = [
        Lookup(
            scores.filter(F.col("measure") == value_col)
            .drop("measure")
            .toDF(value_col, f"{name}_score"),
            value_col,
        )
        for name, value_col in zip(rank_exprs, value_cols)
    ]
    return lookup_all(customers, *score_lookups).drop(*value_cols)


def cohort_retention(sales: DataFrame) -> DataFrame:
    """Compute monthly active customers, retention and gross sales for each first-purchase cohort.

    Both windows have at most one row per month in each partition, so partitions stay small.
    """
    by_customer_month = exclude_anonymous_sales(sales).groupBy(
        "customer_id", month_start("invoice_ts").alias("month")
    )
    monthly_sales = totals(by_customer_month, gross_sales="line_amount")
    with_cohort = monthly_sales.withColumn(
        "cohort_month", F.min("month").over(Window.partitionBy("customer_id"))
    )
    months_since = (month_index("month") - month_index("cohort_month")).alias(
        "months_since"
    )
    cohorts = totals(
        with_cohort.groupBy("cohort_month", months_since),
        "gross_sales",
        active_customers=F.lit(1),
    )
    # Every customer is active in their cohort's first month, so the maximum count is the cohort size.
    with_size = cohorts.withColumn(
        "cohort_size",
        F.max("active_customers").over(Window.partitionBy("cohort_month")),
    )
    retention = (F.col("active_customers") / F.col("cohort_size")).alias("retention")
    return with_size.select(
        "cohort_month",
        "months_since",
        "cohort_size",
        "active_customers",
        retention,
        "gross_sales",
    )
