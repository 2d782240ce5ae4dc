"""Reduce to one row per key: deduplication, latest record and most frequent value.

All are aggregations. Spark partially aggregates before the shuffle, so even a heavily skewed key
shuffles only one row per task.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F


def dedupe_keep_first(
    rows: DataFrame, keys: Sequence[str], order_column: str
) -> DataFrame:
    """Deduplicate on ``keys`` (null-safe), keeping the row with the lowest ``order_column``."""
    other_columns = [name for name in rows.columns if name not in (*keys, order_column)]
    if not other_columns:
        return (
            rows.groupBy(*keys)
            .agg(F.min(order_column).alias(order_column))
            .select(*rows.columns)
        )
    first_rows = rows.groupBy(*keys).agg(
        F.min(F.struct(order_column, *other_columns)).alias("_first")
    )
    return first_rows.select(*keys, "_first.*").select(*rows.columns)


def latest_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], **totals: Column
) -> DataFrame:
    """Return the latest row per key by ``order``. ``totals`` adds or replaces columns with per-key aggregates."""
    other_columns = [
        name for name in rows.columns if name not in (*keys, *order, *totals)
    ]
    latest = F.max(F.struct(*order, *other_columns)).alias("_latest")
    aggregated_df = rows.groupBy(*keys).agg(
        latest, *(agg_expr.alias(name) for name, agg_expr in totals.items())
    )
    return aggregated_df.select(*keys, "_latest.*", *totals).select(
        *dict.fromkeys([*rows.columns, *totals])
    )


def most_frequent(
    rows: DataFrame,
    key: str,
    value_column: str,
    null_label: str | None = None,
    weight: str | None = None,
    **sums: Column,
) -> DataFrame:
    """Return the mode of ``value_column`` per key, breaking ties by the smallest value.

    Null counts as a separate value, reported and compared as ``null_label``. ``weight`` names the row
    count column of pre-aggregated input. ``sums`` are summed over all rows of the key in the same pass.
    """
    value_counts = totals(
        rows.groupBy(key, value_column), _votes=weight or F.lit(1), **sums
    )
    sort_key = F.struct(
        -F.col("_votes"), F.coalesce(value_column, F.lit(null_label)).alias("shown")
    )
    return value_counts.groupBy(key).agg(
        F.min(sort_key)["shown"].alias(value_column),
        *(F.sum(name).alias(name) for name in sums),
    )


def totals(
    grouped: GroupedData, *columns: str, **named_exprs: Column | str
) -> DataFrame:
    """Sum ``columns``, keeping their names, and ``named_exprs``, aliased by keyword."""
    exprs_by_name = {**dict(zip(columns, columns)), **named_exprs}
    return grouped.agg(
        *(F.sum(expr).alias(name) for name, expr in exprs_by_name.items())
    )


def union_all(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def combine_single_rows(*single_row_dfs: DataFrame) -> DataFrame:
    """Combine single-row DataFrames with different columns into one row, in a single query without a join."""
    unioned_df = union_all(*single_row_dfs)
    return unioned_df.agg(*(F.max(name).alias(name) for name in unioned_df.columns))


def row_count(rows: DataFrame, name: str) -> DataFrame:
    return rows.agg(F.count("*").alias(name))
