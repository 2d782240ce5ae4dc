"""Dimensions derived from clean invoice lines. Surrogate keys are dense and valid only within one source version.

Functions that accept ``sums`` also sum those expressions per dimension member in the same pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.calendar import calendar_attributes, date_key, cast_to_date
from tallyhouse.functions.parsing import UNKNOWN_COUNTRY
from tallyhouse.operators.grouping import most_frequent, union_all
from tallyhouse.operators.ordering import Merge, number_rows
from tallyhouse.sources.table import create_local_dataframe

UNKNOWN_PRODUCT = "UNKNOWN PRODUCT"
UNKNOWN_CUSTOMER_KEY = 0

PRODUCT_SCHEMA = "product_key bigint, stock_code string, description string"
CUSTOMER_SCHEMA = "customer_key bigint, customer_id bigint, country string"
DATE_SCHEMA = """date_key int, full_date date, year int, quarter int, month int, month_name string, day int,
    day_of_week int, day_name string, is_weekend boolean"""
INVOICE_SCHEMA = """invoice_key bigint, invoice_no string, invoice_ts timestamp_ntz, transaction_type string,
    customer_id bigint, country string"""


def resolve_product_descriptions(
    lines: DataFrame, /, weight: str | None = None, **sums: Column
) -> DataFrame:
    """Return the most frequent description per stock code. A missing description counts as a value too."""
    return most_frequent(
        lines, "stock_code", "description", UNKNOWN_PRODUCT, weight, **sums
    )


def resolve_customer_countries(
    lines: DataFrame, /, weight: str | None = None, **sums: Column
) -> DataFrame:
    """Return the most frequent country per customer. Anonymous lines are grouped into one ``Unknown`` row."""
    country = F.when(F.col("customer_id").isNull(), UNKNOWN_COUNTRY).otherwise(
        F.col("country")
    )
    return most_frequent(
        lines.withColumn("country", country),
        "customer_id",
        "country",
        weight=weight,
        **sums,
    )


def assign_surrogate_keys(
    members: DataFrame, business_key: str, key: str, merge: Merge | None = None
) -> DataFrame:
    """Assign sequential surrogate keys from 1 in business key order. For ``merge`` see :func:`number_rows`."""
    return number_rows(members, [business_key], key, merge=merge)


def add_unknown_member(customers: DataFrame) -> DataFrame:
    """Add the Unknown customer row that anonymous sales reference."""
    unknown_member = {"customer_key": UNKNOWN_CUSTOMER_KEY, "country": UNKNOWN_COUNTRY}
    return union_all(
        create_local_dataframe(
            customers.sparkSession, [unknown_member], CUSTOMER_SCHEMA
        ),
        customers,
    )


def dim_product(lines: DataFrame, **sums: Column) -> DataFrame:
    return assign_surrogate_keys(
        resolve_product_descriptions(lines, **sums), "stock_code", "product_key"
    )


def dim_customer(lines: DataFrame, **sums: Column) -> DataFrame:
    known_customers = resolve_customer_countries(
        lines.filter(F.col("customer_id").isNotNull()), **sums
    )
    return add_unknown_member(
        assign_surrogate_keys(known_customers, "customer_id", "customer_key")
    )


def dim_date(lines: DataFrame) -> DataFrame:
    """Build the date dimension from dates with a sale or return. Gaps are not filled."""
    dates = lines.select(cast_to_date("invoice_ts").alias("full_date")).distinct()
    with_keys = dates.select(date_key("full_date").alias("date_key"), "full_date")
    return with_keys.withColumns(calendar_attributes("full_date"))


def dim_invoice(lines: DataFrame, **sums: Column) -> DataFrame:
    return assign_surrogate_keys(
        _preaggregate_headers(lines, sums),
        "invoice_no",
        "invoice_key",
        lambda partial_headers: _merge_partial_headers(partial_headers, sums),
    )


def build_invoice_headers(lines: DataFrame, **sums: Column) -> DataFrame:
    """Return one row per invoice: earliest timestamp, largest customer ID, and its first line's type and country."""
    return _merge_partial_headers(_preaggregate_headers(lines, sums), sums)


def _preaggregate_headers(lines: DataFrame, sums: dict[str, Column]) -> DataFrame:
    """Hash-aggregate to about one row per invoice first, because ``min_by`` on strings requires a sort."""
    return lines.groupBy("invoice_no", "transaction_type", "country").agg(
        *(F.min(name).alias(name) for name in ("source_row_number", "invoice_ts")),
        F.max("customer_id").alias("customer_id"),
        *(F.sum(value).alias(name) for name, value in sums.items()),
    )


def _merge_partial_headers(
    partial_headers: DataFrame, sums: dict[str, Column]
) -> DataFrame:
    return partial_headers.groupBy("invoice_no").agg(
        F.min("invoice_ts").alias("invoice_ts"),
        F.min_by("transaction_type", "source_row_number").alias("transaction_type"),
        F.max("customer_id").alias("customer_id"),
        F.min_by("country", "source_row_number").alias("country"),
        *(F.sum(name).alias(name) for name in sums),
    )
