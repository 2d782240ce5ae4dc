"""The seven data quality checks for a load. A failed CRITICAL check blocks publication; a WARNING only alerts.

A single query computes one row of metrics across all tables, and each check is an expression over that row.
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.sales import coalesce_zero
from tallyhouse.operators.grouping import row_count, combine_single_rows
from tallyhouse.plans.layers import RAW_TABLE, Layers

CRITICAL = "CRITICAL"
WARNING = "WARNING"

# Listed in report order.
CHECK_NAMES = (
    "source_has_rows",
    "valid_rows_exist",
    "rejected_row_percentage",
    "duplicate_row_percentage",
    "product_referential_integrity",
    "date_referential_integrity",
    "fact_row_reconciliation",
)

_COMPARISONS = {">=": operator.ge, "<=": operator.le, "=": operator.eq}


@dataclass(frozen=True)
class Thresholds:
    maximum_rejected_percentage: float = 1.0
    maximum_duplicate_percentage: float = 1.0
    minimum_valid_rows: int = 1


def measure(read_table: Callable[[str], DataFrame]) -> DataFrame:
    """Compute one row of metrics for the checks, loading tables by name with ``read_table``."""
    fact = read_table("fact_sales")
    return combine_single_rows(
        row_count(read_table(RAW_TABLE), "raw_rows"),
        row_count(read_table("valid_sales"), "clean_rows"),
        row_count(read_table("invalid_sales"), "rejected_rows"),
        row_count(read_table("duplicate_sales"), "duplicate_rows"),
        row_count(fact, "fact_rows"),
        count_orphans(fact, read_table("dim_product"), "product"),
        count_orphans(fact, read_table("dim_date"), "date"),
    )


def count_orphans(fact: DataFrame, dimension: DataFrame, dim_name: str) -> DataFrame:
    """Count fact rows with no dimension match as ``<dim_name>_orphans``, aggregating by key before the join."""
    key = f"{dim_name}_key"
    unmatched = fact.groupBy(key).count().join(dimension.select(key), key, "left_anti")
    return unmatched.agg(coalesce_zero(F.sum("count")).alias(f"{dim_name}_orphans"))


def percentage_of_raw(count_col: str) -> Column:
    """Return ``count_col`` as a percentage of ``raw_rows``, or 100 if the source is empty."""
    return F.coalesce(F.try_divide(100.0 * F.col(count_col), "raw_rows"), F.lit(100.0))


def evaluate_checks(
    metrics: DataFrame,
    thresholds: Thresholds = Thresholds(),
    names: Sequence[str] = CHECK_NAMES,
) -> DataFrame:
    """Return one row per named check: ``check_name``, ``severity``, ``observed_value``, ``threshold`` and ``passed``."""
    return metrics.select(F.inline(_check_results_array(thresholds, names)))


def health(layers: Layers, thresholds: Thresholds = Thresholds()) -> DataFrame:
    """Rerun the checks on stored tables and add the overall ``status`` to each result. Read-only."""
    results = measure(layers.read).select(
        _check_results_array(thresholds, CHECK_NAMES).alias("results")
    )
    is_blocked = F.exists(
        "results", lambda result: blocks(result["severity"], result["passed"])
    )
    return results.select(F.inline("results"), verdict(is_blocked).alias("status"))


def blocks(severity: Column, passed: Column) -> Column:
    return (severity == CRITICAL) & ~passed


def verdict(is_blocked: Column) -> Column:
    return F.when(is_blocked, "FAIL").otherwise("PASS")


def _check_results_array(thresholds: Thresholds, names: Sequence[str]) -> Column:
    min_rows = (">=", thresholds.minimum_valid_rows)
    max_rejected_pct = ("<=", float(thresholds.maximum_rejected_percentage))
    max_duplicate_pct = ("<=", float(thresholds.maximum_duplicate_percentage))
    equals_zero = ("=", 0)
    checks = {
        "source_has_rows": (CRITICAL, F.col("raw_rows"), min_rows),
        "valid_rows_exist": (CRITICAL, F.col("clean_rows"), min_rows),
        "rejected_row_percentage": (
            WARNING,
            percentage_of_raw("rejected_rows"),
            max_rejected_pct,
        ),
        "duplicate_row_percentage": (
            WARNING,
            percentage_of_raw("duplicate_rows"),
            max_duplicate_pct,
        ),
        "product_referential_integrity": (
            CRITICAL,
            F.col("product_orphans"),
            equals_zero,
        ),
        "date_referential_integrity": (CRITICAL, F.col("date_orphans"), equals_zero),
        "fact_row_reconciliation": (
            CRITICAL,
            F.abs(F.col("fact_rows") - F.col("clean_rows")),
            equals_zero,
        ),
    }
    return F.array(*(_check_result_struct(name, *checks[name]) for name in names))


def _check_result_struct(
    name: str, severity: str, value: Column, constraint: tuple[str, float]
) -> Column:
    comparison, threshold = constraint
    return F.struct(
        F.lit(name).alias("check_name"),
        F.lit(severity).alias("severity"),
        value.cast("double").alias("observed_value"),
        F.lit(f"{comparison}{threshold}").alias("threshold"),
        _COMPARISONS[comparison](value, threshold).alias("passed"),
    )
