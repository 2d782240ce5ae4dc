"""The product catalogue as a slowly changing dimension (SCD), built from a change log of full row images."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.parsing import (
    is_present,
    normalize_description,
    normalize_identifier,
)
from tallyhouse.functions.sales import coalesce_zero
from tallyhouse.operators.grouping import latest_per_key
from tallyhouse.operators.ordering import running_sums
from tallyhouse.operators.temporal import build_validity_periods
from tallyhouse.plans.star.dimensions import resolve_product_descriptions

RECORDING_ORDER = ("recorded_at", "change_id")
HISTORY_SCHEMA = """stock_code string, version_number int, description string, category string,
    list_price decimal(18,4), valid_from timestamp_ntz, valid_to timestamp_ntz, is_current boolean"""

_ATTRIBUTES = ("description", "category", "list_price")


def is_valid_change() -> Column:
    """Return whether a change has a stock code and an effective timestamp."""
    return (
        is_present(normalize_identifier("stock_code"))
        & F.col("effective_at").isNotNull()
    )


def product_history(change_log: DataFrame) -> DataFrame:
    """Build gap-free, versioned SCD Type 2 history, keeping the last recorded change per product and effective time."""
    deduped = latest_per_key(
        _clean_changes(change_log), ["stock_code", "effective_at"], RECORDING_ORDER
    )
    periods = build_validity_periods(deduped, "stock_code", "effective_at", _ATTRIBUTES)
    return running_sums(
        periods, ["stock_code"], ["valid_from"], version_number=F.lit(1)
    ).select(
        "stock_code",
        F.col("version_number").cast("int"),
        *_ATTRIBUTES,
        "valid_from",
        "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
    )


def get_current_products(change_log: DataFrame) -> DataFrame:
    """Return each product's latest state and first listing time in one aggregation, without building its history."""
    order_by = ["effective_at", *RECORDING_ORDER]
    latest = latest_per_key(
        _clean_changes(change_log),
        ["stock_code"],
        order_by,
        listed_at=F.min("effective_at"),
    )
    return latest.select("stock_code", *_ATTRIBUTES, "listed_at")


def audit_catalogue(lines: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Reconcile descriptions inferred from cleaned lines with the current catalogue, reporting sales per product."""
    sold = resolve_product_descriptions(
        lines, lines=F.lit(1), net_sales=F.col("line_amount")
    )
    master = catalogue.select(
        "stock_code", F.col("description").alias("master_description"), "listed_at"
    )
    joined = sold.withColumnRenamed("description", "inferred_description").join(
        master, "stock_code", "full"
    )
    finding = (
        F.when(F.col("listed_at").isNull(), "NOT_IN_MASTER")
        .when(F.col("lines").isNull(), "NEVER_SOLD")
        .when(F.col("inferred_description") == F.col("master_description"), "MATCH")
        .otherwise("DIFFERS")
    )
    metrics = (coalesce_zero(name).alias(name) for name in ("lines", "net_sales"))
    return joined.select(
        "stock_code",
        finding.alias("finding"),
        "inferred_description",
        "master_description",
        *metrics,
    )


def _clean_changes(change_log: DataFrame) -> DataFrame:
    normalized = {
        "stock_code": normalize_identifier("stock_code"),
        "description": normalize_description("description"),
    }
    return change_log.filter(is_valid_change()).withColumns(normalized)
