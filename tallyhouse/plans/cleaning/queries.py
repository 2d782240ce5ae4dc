"""Cleaning jobs for the invoice feed, and previews of individual cleaning steps."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession

from tallyhouse.functions import parsing, sales
from tallyhouse.plans.cleaning import lines, outliers
from tallyhouse.plans.cleaning.feed import (
    read_clean_feed,
    read_raw_feed,
    read_typed_feed,
)
from tallyhouse.plans.cleaning.lines import ROW_NUMBER
from tallyhouse.plans.layers import Layers
from tallyhouse.sources.scratch import released_afterwards, stage


def typed_sales(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write all lines, parsed and normalised, with their transaction type and amount."""
    return Layers.for_output(spark, out_dir).write(
        "typed_sales", read_typed_feed(spark, data_dir)
    )


def invalid_sales(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Quarantine the lines that fail validation, with all their rejection reasons."""
    return Layers.for_output(spark, out_dir).write(
        "invalid_sales", lines.filter_invalid_lines(read_typed_feed(spark, data_dir))
    )


@released_afterwards()
def duplicate_sales(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Quarantine duplicates: all but the first occurrence of each valid line."""
    accepted_df = stage(
        lines.filter_accepted_lines(read_typed_feed(spark, data_dir)).select(
            ROW_NUMBER, *lines.BUSINESS_COLUMNS
        )
    )
    duplicate_counts_df = stage(
        lines.deduplicate_with_counts(accepted_df).filter("copies > 1"), "repeated"
    )
    return Layers.for_output(spark, out_dir).write(
        "duplicate_sales", lines.find_duplicate_lines(accepted_df, duplicate_counts_df)
    )


@released_afterwards()
def valid_sales(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the clean layer: valid, deduplicated lines with outlier flags."""
    flagged_df = outliers.flag_outliers(stage(read_clean_feed(spark, data_dir)))
    return Layers.for_output(spark, out_dir).write("valid_sales", flagged_df)


def layer_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the clean, rejected and duplicate lines that a load would produce (dry run)."""
    return lines.count_outcomes(
        lines.deduplicate_with_counts(read_typed_feed(spark, data_dir))
    )


def seasonal_product_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag quantities and prices that are unusual for their product and season."""
    lines_df = read_clean_feed(spark, data_dir).select(
        ROW_NUMBER, "stock_code", "invoice_ts", "quantity", "unit_price"
    )
    return outliers.flag_seasonal_outliers(stage(lines_df))


def approx_outlier_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly and overall outlier thresholds for drift monitoring."""
    return outliers.estimate_outlier_thresholds(read_clean_feed(spark, data_dir))


def normalize_identifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line's invoice number and stock code, trimmed and upper-cased."""
    identifiers = {
        name: parsing.normalize_identifier(name)
        for name in ("invoice_no", "stock_code")
    }
    return _preview_columns(spark, data_dir, **identifiers)


def normalize_description(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line's normalised description, or null if blank."""
    return _preview_columns(
        spark, data_dir, description=parsing.normalize_description("description")
    )


def parse_quantity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line's quantity as an integer, or null if it cannot be parsed."""
    return _preview_columns(
        spark, data_dir, quantity=parsing.parse_quantity("quantity")
    )


def parse_invoice_ts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line's timezone-naive timestamp, or null if its format or value is invalid."""
    return _preview_columns(
        spark, data_dir, invoice_ts=parsing.parse_invoice_ts("invoice_date")
    )


def parse_unit_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line's price to four decimal places, or null if it cannot be parsed."""
    return _preview_columns(
        spark, data_dir, unit_price=parsing.parse_unit_price("unit_price")
    )


def parse_customer_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line's customer id, or null (anonymous) if it cannot be parsed."""
    return _preview_columns(
        spark, data_dir, customer_id=parsing.parse_customer_id("customer_id")
    )


def default_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line's country, or ``Unknown`` if blank."""
    return _preview_columns(spark, data_dir, country=parsing.default_country("country"))


def classify_transaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each line as a sale or a return."""
    transaction_type = sales.classify_transaction(
        parsing.normalize_identifier("invoice_no"), parsing.parse_quantity("quantity")
    )
    return _preview_columns(spark, data_dir, transaction_type=transaction_type)


def line_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line's exact signed amount, or null if its quantity or price cannot be parsed."""
    amount = sales.line_amount(
        parsing.parse_quantity("quantity"), parsing.parse_unit_price("unit_price")
    )
    return _preview_columns(spark, data_dir, line_amount=amount)


def rejection_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation rules that each line fails, or an empty string for a valid line."""
    return read_typed_feed(spark, data_dir).select(
        ROW_NUMBER, lines.rejection_reasons().alias("rejection_reason")
    )


def exclude_quarantined(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typed lines that pass validation, including duplicates."""
    return lines.filter_accepted_lines(read_typed_feed(spark, data_dir)).select(
        ROW_NUMBER, *lines.LINE_COLUMNS
    )


def dedupe_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first occurrence of each line that passes validation."""
    return read_clean_feed(spark, data_dir)


def quantity_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag clean lines whose absolute quantity is above the 99th percentile."""
    return _flag_feed_outliers(spark, data_dir).select(
        ROW_NUMBER, "quantity", "quantity_outlier"
    )


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag clean lines whose price is above the 99th percentile."""
    return _flag_feed_outliers(spark, data_dir).select(
        ROW_NUMBER, "unit_price", "price_outlier"
    )


def _preview_columns(
    spark: SparkSession, data_dir: str, **columns: Column
) -> DataFrame:
    return (
        read_raw_feed(spark, data_dir).withColumns(columns).select(ROW_NUMBER, *columns)
    )


def _flag_feed_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    return outliers.flag_outliers(
        stage(
            read_clean_feed(spark, data_dir).select(
                ROW_NUMBER, "quantity", "unit_price"
            )
        )
    )
