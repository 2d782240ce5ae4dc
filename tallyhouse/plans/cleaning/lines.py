"""Parsing, validation and deduplication of invoice lines.

Every raw line has exactly one outcome: rejected by a validation rule, quarantined as a duplicate,
or clean. Identical invalid lines are all rejected and are not counted as duplicates.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import cache, reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions import parsing
from tallyhouse.functions.calendar import cast_to_date
from tallyhouse.functions.sales import classify_transaction, line_amount
from tallyhouse.operators.grouping import dedupe_keep_first
from tallyhouse.operators.joins import lookup_sparse, split_possible_duplicates
from tallyhouse.sources.inputs import RAW_COLUMNS
from tallyhouse.sources.scratch import stage

ROW_NUMBER = "source_row_number"

# Deduplication key: lines are duplicates when all of these parsed values are equal.
BUSINESS_COLUMNS = (
    "invoice_no",
    "stock_code",
    "description",
    "quantity",
    "invoice_ts",
    "unit_price",
    "customer_id",
    "country",
)
LINE_COLUMNS = (*BUSINESS_COLUMNS, "transaction_type", "line_amount")

# Natural key that identifies a line across loads; a correction has the same key with different values.
LINE_KEY = ("invoice_no", "stock_code", "invoice_ts")

LINE_SCHEMA = """invoice_no string, stock_code string, description string, quantity int, invoice_ts timestamp_ntz,
    unit_price decimal(18,4), customer_id bigint, country string, transaction_type string, line_amount decimal(29,4)"""
TYPED_SCHEMA = f"{ROW_NUMBER} bigint, {LINE_SCHEMA}"
INVALID_SCHEMA = f"{TYPED_SCHEMA}, rejection_reason string"
VALID_SCHEMA = f"{TYPED_SCHEMA}, quantity_outlier boolean, price_outlier boolean"


def parse_lines(raw_df: DataFrame) -> DataFrame:
    """Parse the eight raw columns and add the transaction type and amount. Other columns are kept and come first."""
    passthrough_cols = [name for name in raw_df.columns if name not in RAW_COLUMNS]
    return with_type_and_amount(
        raw_df.select(*passthrough_cols, *_typed_columns())
    ).select(*passthrough_cols, *LINE_COLUMNS)


def invoice_date() -> Column:
    return cast_to_date("invoice_ts")


def validation_rules() -> dict[str, Column]:
    """Return the rejection conditions for typed lines, keyed by rejection reason, in reporting order."""
    quantity = F.col("quantity")
    price = F.col("unit_price")
    return {
        "missing_invoice": ~parsing.is_present("invoice_no"),
        "missing_stock_code": ~parsing.is_present("stock_code"),
        "invalid_quantity": quantity.isNull(),
        "zero_quantity": quantity == 0,
        "invalid_invoice_date": F.col("invoice_ts").isNull(),
        "invalid_unit_price": price.isNull(),
        "negative_unit_price": price < 0,
    }


def is_rejected(rules: Mapping[str, Column] | None = None) -> Column:
    """Return whether a typed line fails any validation rule. Never null."""
    return F.coalesce(reduce(or_, (rules or validation_rules()).values()), F.lit(False))


def rejection_reasons(rules: Mapping[str, Column] | None = None) -> Column:
    """Return the semicolon-separated names of all failed rules, or an empty string for a valid line."""
    return F.concat_ws(
        ";",
        *(
            F.when(is_violated, name)
            for name, is_violated in (rules or validation_rules()).items()
        ),
    )


def filter_invalid_lines(
    typed_df: DataFrame, rules: Mapping[str, Column] | None = None
) -> DataFrame:
    """Return the lines to quarantine, each with its ``rejection_reason``."""
    return typed_df.filter(is_rejected(rules)).withColumn(
        "rejection_reason", rejection_reasons(rules)
    )


def filter_accepted_lines(
    typed_df: DataFrame, rules: Mapping[str, Column] | None = None
) -> DataFrame:
    """Return the lines that pass validation, including duplicates."""
    return typed_df.filter(~is_rejected(rules))


def deduplicate_lines(
    accepted_df: DataFrame, source_cols: Sequence[str] = ()
) -> DataFrame:
    """Keep the first occurrence of each line within its source, as identified by ``source_cols``."""
    keys = [*source_cols, *BUSINESS_COLUMNS]
    deduplicated_df = dedupe_keep_first(
        accepted_df.select(*source_cols, ROW_NUMBER, *BUSINESS_COLUMNS),
        keys,
        ROW_NUMBER,
    )
    return with_type_and_amount(deduplicated_df)


def deduplicate_with_counts(
    typed_df: DataFrame, source_cols: Sequence[str] = ()
) -> DataFrame:
    """Like :func:`deduplicate_lines`, but add each line's total occurrence count as ``copies``.

    For lines that occur two or three times, ``later_rows`` holds the row numbers of the duplicates.
    These are derived from fixed-size aggregates, so no group is ever collected in memory.
    """
    occurrences = F.count("*")
    first_row = F.min(ROW_NUMBER)
    last_row = F.max(ROW_NUMBER)
    middle_row = F.bit_xor(ROW_NUMBER).bitwiseXOR(first_row).bitwiseXOR(last_row)
    later_rows = F.when(occurrences == 2, F.array(last_row)).when(
        occurrences == 3, F.array(middle_row, last_row)
    )
    grouped = typed_df.groupBy(*source_cols, *BUSINESS_COLUMNS)
    return with_type_and_amount(
        grouped.agg(
            first_row.alias(ROW_NUMBER),
            occurrences.alias("copies"),
            later_rows.alias("later_rows"),
        )
    )


def deduplicate(accepted_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the deduplicated lines and a staged :func:`deduplicate_with_counts` result for all possible duplicates.

    Expects materialised input. Nearly all unique lines avoid being shuffled or staged again.
    """
    unique_df, candidates_df = split_possible_duplicates(
        accepted_df.select(ROW_NUMBER, *LINE_COLUMNS), BUSINESS_COLUMNS
    )
    counts_df = stage(deduplicate_with_counts(candidates_df), "counted")
    return unique_df.unionByName(counts_df.select(*unique_df.columns)), counts_df


def find_duplicate_lines(
    accepted_df: DataFrame, counts_df: DataFrame, source_cols: Sequence[str] = ()
) -> DataFrame:
    """Return all but the first occurrence of each line, given the :func:`deduplicate_with_counts` result.

    Both inputs should be materialised. ``later_rows`` already identifies most duplicates, so only
    lines that occur four or more times need a lookup.
    """
    line_struct = F.struct(*source_cols, *BUSINESS_COLUMNS).alias("_line")
    occurrences = F.col("copies")
    known_duplicates_df = counts_df.filter(occurrences.between(2, 3)).select(
        line_struct, F.explode("later_rows").alias(ROW_NUMBER)
    )
    frequent_df = counts_df.filter(occurrences > 3).select(
        line_struct, F.col(ROW_NUMBER).alias("_first")
    )
    is_duplicate = F.col(ROW_NUMBER) != F.col("_first")
    matched_duplicates_df = lookup_sparse(
        accepted_df.select(line_struct, ROW_NUMBER),
        frequent_df,
        "_line",
        condition=is_duplicate,
    ).drop("_first")
    return with_type_and_amount(
        known_duplicates_df.unionByName(matched_duplicates_df).select(
            ROW_NUMBER, "_line.*"
        )
    )


def count_outcomes(counts_df: DataFrame) -> DataFrame:
    """Summarise :func:`deduplicate_with_counts` output as one row of raw, clean, rejected and duplicate counts."""
    occurrences = F.col("copies")
    is_invalid = is_rejected()
    return counts_df.agg(
        F.sum(occurrences).alias("raw_rows"),
        F.count_if(~is_invalid).alias("clean_rows"),
        F.sum(F.when(is_invalid, occurrences)).alias("rejected_rows"),
        F.sum(F.when(~is_invalid, occurrences - 1)).alias("duplicate_rows"),
    ).fillna(0)


def with_type_and_amount(lines_df: DataFrame) -> DataFrame:
    """Derive ``transaction_type`` and ``line_amount`` from the business columns, so neither needs to be shuffled."""
    quantity = F.col("quantity")
    return lines_df.withColumns(
        {
            "transaction_type": classify_transaction(F.col("invoice_no"), quantity),
            "line_amount": line_amount(quantity, F.col("unit_price")),
        }
    )


@cache
def _typed_columns() -> tuple[Column, ...]:
    validated_cols = parsing.with_optimizer_barrier(
        invoice_no=parsing.normalize_identifier("invoice_no"),
        stock_code=parsing.normalize_identifier("stock_code"),
        quantity=parsing.parse_quantity("quantity"),
        invoice_ts=parsing.parse_invoice_ts("invoice_date"),
        unit_price=parsing.parse_unit_price("unit_price"),
    )
    return (
        validated_cols,
        parsing.normalize_description("description").alias("description"),
        parsing.parse_customer_id("customer_id").alias("customer_id"),
        parsing.default_country("country").alias("country"),
    )
