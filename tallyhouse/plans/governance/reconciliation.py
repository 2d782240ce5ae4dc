"""Reconciliation of loaded lines against the upstream control totals for each invoice."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.parsing import is_present, normalize_identifier
from tallyhouse.operators.grouping import latest_per_key, totals


def clean_control_totals(control_totals_df: DataFrame) -> DataFrame:
    """Normalise invoice numbers to match the invoice lines, and drop control totals without one."""
    return control_totals_df.withColumn(
        "invoice_no", normalize_identifier("invoice_no")
    ).filter(is_present("invoice_no"))


def matches_control_totals(count_col: str, amount_col: str) -> Column:
    """Return whether the line count and amount both match the control totals; false if any value is null."""
    is_match = (F.col(count_col) == F.col("declared_lines")) & (
        F.col(amount_col) == F.col("declared_amount")
    )
    return F.coalesce(is_match, F.lit(False))


def reconcile(lines_df: DataFrame, control_totals_df: DataFrame) -> DataFrame:
    """Return one reconciliation result per invoice in either input, using its latest control total."""
    declared_df = latest_per_key(
        clean_control_totals(control_totals_df), ["invoice_no"], ["sent_at", "total_id"]
    )
    loaded_df = totals(
        lines_df.groupBy("invoice_no"),
        loaded_lines=F.lit(1),
        loaded_amount="line_amount",
    )
    status = (
        F.when(F.col("total_id").isNull(), "NO_TOTAL")
        .when(F.col("loaded_lines").isNull(), "NO_LINES")
        .when(matches_control_totals("loaded_lines", "loaded_amount"), "MATCH")
        .otherwise("MISMATCH")
    )
    return declared_df.join(loaded_df, "invoice_no", "full").select(
        "invoice_no",
        "declared_lines",
        "declared_amount",
        "loaded_lines",
        "loaded_amount",
        (F.col("loaded_amount") - F.col("declared_amount")).alias("amount_gap"),
        status.alias("finding"),
    )
