"""Builders for the fact table, the star schema and the daily summary."""

from __future__ import annotations

import math
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.calendar import cast_to_date, date_partition_keys, year_month
from tallyhouse.functions.hashing import pack_digest, unpack_digest
from tallyhouse.functions.sales import is_return, is_sale, value_if_else_zero, sales_key
from tallyhouse.operators.joins import Lookup, lookup_all, lookup_in_blocks
from tallyhouse.operators.sizing import get_shuffle_partitions
from tallyhouse.plans.cleaning.lines import ROW_NUMBER, with_type_and_amount
from tallyhouse.plans.cleaning.outliers import flag_outliers
from tallyhouse.plans.star import dimensions
from tallyhouse.session import run_in_parallel
from tallyhouse.sources.table import column_names, create_local_dataframe, zstd

FACT_SCHEMA = """sales_key string, invoice_key bigint, product_key bigint, customer_key bigint, date_key int,
    invoice_ts timestamp_ntz, quantity int, unit_price decimal(18,4), line_amount decimal(29,4),
    transaction_type string, quantity_outlier boolean, price_outlier boolean, partition_year int, partition_month int"""
FACT_PARTITIONS = ("partition_year", "partition_month")
FACT_ORDER = ("date_key", "invoice_ts", "invoice_key")
# Hash keys dominate the row size. Higher ZSTD levels find chance matches in them that cost more than they save.
FACT_ENCODING = zstd(
    1, plain=("sales_key", "invoice_key", "customer_key", "invoice_ts")
)
SUMMARY_SCHEMA = """full_date date, year int, month int, invoice_count bigint, gross_sales decimal(38,4),
    returns decimal(38,4), net_sales decimal(38,4)"""

# Maps each surrogate key to the business key used to look it up.
BUSINESS_KEYS = {
    "product_key": "stock_code",
    "customer_key": "customer_id",
    "invoice_key": "invoice_no",
}

# A task sorts a block and its dimension rows up to four times, and must hold two of these sorts in memory.
_BLOCK_LINES = 1 << 18
# Adjacent source rows tend to share an invoice and customer, so they are assigned to the same block.
_NEIGHBOURS = 1024


class Star(NamedTuple):
    fact_sales: DataFrame
    dim_product: DataFrame
    dim_customer: DataFrame
    dim_date: DataFrame
    dim_invoice: DataFrame

    def dimension(self, name: str) -> DataFrame:
        """Return the dimension keyed by ``<name>_key``."""
        return getattr(self, f"dim_{name}")


def derive_star(clean: DataFrame) -> tuple[DataFrame, Star]:
    """Add outlier flags to materialized clean lines, and return them with the star schema built from them."""
    valid_lines = flag_outliers(clean)
    return valid_lines, build_star(valid_lines)


def build_star(valid_lines: DataFrame, by_month: bool = False) -> Star:
    """Build the star schema from materialized lines with outlier flags. For ``by_month`` see :func:`fact_sales`."""
    builders = dimensions.dim_product, dimensions.dim_customer, dimensions.dim_invoice
    dims_with_counts = run_in_parallel(
        valid_lines.sparkSession,
        *(partial(build, valid_lines, line_count=F.lit(1)) for build in builders),
    )
    products, customers, invoices = (
        dimension.drop("line_count") for dimension in dims_with_counts
    )
    return Star(
        fact_sales(valid_lines, *dims_with_counts, by_month),
        products,
        customers,
        dimensions.dim_date(valid_lines),
        invoices,
    )


def lookup_keys(lines: DataFrame, *dimension_tables: DataFrame) -> DataFrame:
    """Add the surrogate key of each given dimension. Anonymous lines get the Unknown customer key.

    Lines with no matching product or invoice are dropped, which the reconciliation check reports.
    If a dimension has a ``line_count`` column, it is used to detect hot keys, saving a pass over the lines.
    """
    return _fill_unknown_customer_key(
        lookup_all(lines, *_key_lookups(*dimension_tables))
    )


def fact_sales(
    valid_lines: DataFrame,
    products: DataFrame,
    customers: DataFrame,
    invoices: DataFrame,
    by_month: bool = False,
) -> DataFrame:
    """Build one fact row per valid line. Timestamp, type and amount come from the line, not the invoice header.

    ``by_month`` clusters rows by month to match the storage layout and reuses that shuffle for all three lookups.
    """
    projected_lines = valid_lines.drop(
        "description", "country", "transaction_type", "line_amount"
    )
    if by_month:
        with_blocks, num_tasks = _assign_month_blocks(projected_lines)
        lookups = _key_lookups(invoices, customers, products)
        with_keys = _fill_unknown_customer_key(
            lookup_in_blocks(with_blocks, "_block", num_tasks, *lookups)
        )
    else:
        # This join order keeps an invoice's lines adjacent the longest, which compresses best.
        with_keys = lookup_keys(projected_lines, invoices, customers, products)
    facts = with_type_and_amount(with_keys).withColumns(
        {**date_partition_keys("invoice_ts"), "sales_key": sales_key()}
    )
    return facts.select(*column_names(FACT_SCHEMA))


def daily_summary(lines: DataFrame) -> DataFrame:
    """Aggregate invoice counts and amounts by date. Counts are non-additive, as an invoice can span several dates."""
    daily_totals = lines.groupBy(cast_to_date("invoice_ts").alias("full_date")).agg(
        F.count_distinct("invoice_no").alias("invoice_count"),
        F.sum(value_if_else_zero(is_sale())).alias("gross_sales"),
        F.sum(value_if_else_zero(is_return())).alias("returns"),
    )
    derived_cols = {
        "year": F.year("full_date"),
        "month": F.month("full_date"),
        "net_sales": F.col("gross_sales") + F.col("returns"),
    }
    return daily_totals.withColumns(derived_cols).select(*column_names(SUMMARY_SCHEMA))


def star_join(star: Star) -> DataFrame:
    """Denormalize the star schema by joining each fact row to its four dimensions."""
    measures = ["transaction_type", "quantity", "line_amount"]
    attributes = {
        "invoice": {"invoice_no": "invoice_no", "invoice_ts": "invoice_opened_ts"},
        "product": {"stock_code": "stock_code", "description": "description"},
        "customer": {"customer_id": "customer_id", "country": "customer_country"},
        "date": {
            "full_date": "full_date",
            "day_name": "day_name",
            "is_weekend": "is_weekend",
        },
    }

    def build_lookup(dimension_name: str) -> Lookup:
        join_key = f"{dimension_name}_key"
        aliases = attributes[dimension_name]
        return Lookup(
            star.dimension(dimension_name)
            .select(join_key, *aliases)
            .withColumnsRenamed(aliases),
            join_key,
        )

    # Descriptions are the widest attribute, so join products after the other large dimensions.
    lookups = [
        build_lookup(dimension_name)
        for dimension_name in ("invoice", "customer", "product", "date")
    ]
    facts = star.fact_sales.select(
        pack_digest("sales_key").alias("digest"),
        *(lookup.on for lookup in lookups),
        *measures,
    )
    denormalized = lookup_all(facts, *lookups).withColumn(
        "sales_key", unpack_digest("digest")
    )
    return denormalized.select(
        "sales_key",
        *(alias for aliases in attributes.values() for alias in aliases.values()),
        *measures,
    )


def _key_lookups(*dimension_tables: DataFrame) -> list[Lookup]:
    def build_lookup(dimension: DataFrame, surrogate_key: str) -> Lookup:
        join_key = BUSINESS_KEYS[surrogate_key]
        join_type = "left" if surrogate_key == "customer_key" else "inner"
        if "line_count" in dimension.columns:
            return Lookup(
                dimension.select(join_key, surrogate_key, "line_count"),
                join_key,
                join_type,
                uses="line_count",
            )
        return Lookup(dimension.select(join_key, surrogate_key), join_key, join_type)

    return [
        build_lookup(table, key)
        for table in dimension_tables
        for key in BUSINESS_KEYS
        if key in table.columns
    ]


def _fill_unknown_customer_key(df: DataFrame) -> DataFrame:
    return (
        df.fillna({"customer_key": dimensions.UNKNOWN_CUSTOMER_KEY})
        if "customer_key" in df.columns
        else df
    )


def _assign_month_blocks(lines: DataFrame) -> tuple[DataFrame, int]:
    """Split each month into blocks of bounded size. Return the lines with a ``_block`` ID, and the task count."""
    with_month = lines.withColumn("_month", year_month("invoice_ts"))
    block_ranges, num_blocks, total_rows = [], 0, 0
    for month, row_count in sorted(with_month.groupBy("_month").count().collect()):
        blocks_in_month = math.ceil(row_count / _BLOCK_LINES)
        block_ranges.append(
            {"_month": month, "_first": num_blocks, "_parts": blocks_in_month}
        )
        num_blocks = num_blocks + blocks_in_month
        total_rows = total_rows + row_count
    block_layout = create_local_dataframe(
        lines.sparkSession, block_ranges, "_month int, _first int, _parts int"
    )
    block_offset = F.pmod(F.hash(F.expr(f"{ROW_NUMBER} div {_NEIGHBOURS}")), "_parts")
    with_blocks = with_month.join(F.broadcast(block_layout), "_month").withColumn(
        "_block", F.col("_first") + block_offset
    )
    num_tasks = min(
        num_blocks, get_shuffle_partitions(lines) + 2 * total_rows // _BLOCK_LINES
    )
    return with_blocks.select(*lines.columns, "_block"), max(num_tasks, 1)
