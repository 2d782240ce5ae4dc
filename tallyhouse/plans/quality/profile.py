"""Profiling of the source's string columns, including data issues that no validation rule reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions import parsing
from tallyhouse.functions.calendar import format_period, to_utc_date
from tallyhouse.functions.sales import value_if_else_zero, coalesce_zero
from tallyhouse.operators.grouping import totals
from tallyhouse.sources.inputs import RAW_COLUMNS

_PARSERS = {
    "quantity": parsing.parse_quantity,
    "invoice_date": parsing.parse_invoice_ts,
    "unit_price": parsing.parse_unit_price,
    "customer_id": parsing.parse_customer_id,
}


def profile_columns(raw_df: DataFrame) -> DataFrame:
    """Profile missing, unparseable, distinct and most frequent values per column, by UTC arrival month and ``ALL``.

    Value counts are partially aggregated before the shuffle, and only distinct values are parsed.
    """
    value, frequency = F.col("value"), F.col("count")
    with_month_df = raw_df.select(
        format_period(to_utc_date("arrived_at"), "yyyy-MM").alias("month"), *RAW_COLUMNS
    )
    unpivoted_df = with_month_df.unpivot(
        "month", list(RAW_COLUMNS), "column_name", "value"
    )
    monthly_counts = unpivoted_df.groupBy(*unpivoted_df.columns).count()
    period_counts = monthly_counts.withColumn(
        "period", F.explode(F.array("month", F.lit("ALL")))
    )
    histogram = totals(period_counts.groupBy("period", "column_name", value), "count")

    is_non_blank = F.trim(value) != ""
    parse_failures = (
        F.when(F.col("column_name") == name, parse(value).isNull())
        for name, parse in _PARSERS.items()
    )
    most_frequent = F.min(F.when(is_non_blank, F.struct(-frequency, value, frequency)))
    return histogram.groupBy("period", "column_name").agg(
        F.sum(frequency).alias("total_rows"),
        F.sum(value_if_else_zero(value.isNull(), frequency)).alias("null_rows"),
        F.sum(value_if_else_zero(~is_non_blank, frequency)).alias("blank_rows"),
        F.sum(
            value_if_else_zero(is_non_blank & F.coalesce(*parse_failures), frequency)
        ).alias("unreadable_rows"),
        F.count_if(is_non_blank).alias("distinct_values"),
        most_frequent["value"].alias("top_value"),
        coalesce_zero(most_frequent["count"]).alias("top_rows"),
        F.max(F.when(is_non_blank, F.length(value))).alias("max_length"),
    )
