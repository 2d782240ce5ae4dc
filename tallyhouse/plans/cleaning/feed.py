"""Readers for the invoice feed at each cleaning step, used as the input to most jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.sales import is_sale
from tallyhouse.operators.sizing import is_broadcastable
from tallyhouse.plans.cleaning.lines import (
    filter_accepted_lines,
    deduplicate,
    deduplicate_lines,
    parse_lines,
)
from tallyhouse.sources.inputs import read_input
from tallyhouse.sources.scratch import release, stage


def read_raw_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "invoice_feed")


def read_typed_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all lines as typed columns, including row number and arrival time."""
    return parse_lines(read_raw_feed(spark, data_dir))


def read_clean_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the first occurrence of each valid line, using one scan and one shuffle."""
    return deduplicate_lines(filter_accepted_lines(read_typed_feed(spark, data_dir)))


def stage_clean_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the same lines as :func:`read_clean_feed`. For large feeds, only possible duplicates are shuffled."""
    if is_broadcastable(read_raw_feed(spark, data_dir)):
        return stage(read_clean_feed(spark, data_dir))
    accepted_df = stage(
        filter_accepted_lines(read_typed_feed(spark, data_dir)).drop("arrived_at"),
        "accepted",
        "zstd",
    )
    clean_df = stage(deduplicate(accepted_df)[0], "clean", "zstd")
    release(accepted_df)
    return clean_df


def read_clean_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the clean lines, excluding returns."""
    return read_clean_feed(spark, data_dir).filter(is_sale())


def read_sales_with_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read valid sale lines without deduplicating. Saves a shuffle for jobs that only need distinct counts."""
    return filter_accepted_lines(read_typed_feed(spark, data_dir)).filter(is_sale())
