"""Data retention for stored lines: purge expired months and erase the ids of deleted customers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.calendar import year_month
from tallyhouse.functions.sales import value_if_else_zero, coalesce_zero
from tallyhouse.operators.grouping import totals
from tallyhouse.operators.joins import lookup
from tallyhouse.plans.cleaning.lines import VALID_SCHEMA, invoice_date
from tallyhouse.sources.store import Store, StoredTable
from tallyhouse.sources.table import create_local_dataframe

RETAINED_LINES = StoredTable("lines", VALID_SCHEMA, invoice_date)

_MONTH = "year_month"


def erase_matching_values(
    df: DataFrame,
    column: str,
    ids_df: DataFrame,
    typed: Column | None = None,
    blank: object = None,
) -> DataFrame:
    """Set ``column`` to ``blank`` where its value is in ``ids_df``. If given, ``typed`` is the join key instead."""
    keyed_df = df.withColumn("_id", F.col(column) if typed is None else typed)
    flagged_df = lookup(
        keyed_df, ids_df.toDF("_id").withColumn("_erase", F.lit(True)), "_id"
    )
    return flagged_df.withColumn(
        column, F.when(F.col("_erase"), blank).otherwise(F.col(column))
    ).select(*df.columns)


def enforce_retention(
    store: Store, first_kept_month: int, deleted: DataFrame
) -> DataFrame:
    """Purge the months before ``first_kept_month`` (``yyyymm``) and erase ``deleted`` customer ids from the rest.

    Only months containing ids to erase are rewritten, so the purge is idempotent. Every replaced
    directory is passed to the store's ``remove`` callback; ``PermissionError`` is raised if any remain.
    Returns a monthly report of what was removed and retained.
    """
    is_expired = F.col(_MONTH) < first_kept_month
    should_erase = F.col("erase")
    customer_counts_df = (
        _read_lines_with_month(store)
        .groupBy(_MONTH, F.when(~is_expired, F.col("customer_id")).alias("customer_id"))
        .count()
    )
    purge_counts_df = totals(
        customer_counts_df.join(
            deleted.withColumn("erase", F.lit(True)), "customer_id", "left"
        ).groupBy(_MONTH),
        purged_lines=value_if_else_zero(is_expired, "count"),
        erased_lines=value_if_else_zero(should_erase, "count"),
    )
    monthly_counts = [row.asDict() for row in purge_counts_df.collect()]

    with store.revise() as revision:
        revision.replace(
            RETAINED_LINES,
            None,
            [row[_MONTH] for row in monthly_counts if row["purged_lines"]],
        )
        if affected_months := [
            row[_MONTH] for row in monthly_counts if row["erased_lines"]
        ]:
            anonymized_df = erase_matching_values(
                revision.read(RETAINED_LINES, affected_months), "customer_id", deleted
            )
            revision.replace(RETAINED_LINES, anonymized_df, affected_months)
    store.sweep()
    if stale_dirs := store.unused_folders():
        raise PermissionError(
            f"The table is purged, but {stale_dirs[0]} still holds old rows and was not made by this run."
        )
    return _build_retention_report(
        store,
        create_local_dataframe(
            store.spark, monthly_counts, purge_counts_df.schema.toDDL()
        ),
    )


def _read_lines_with_month(store: Store) -> DataFrame:
    return (
        store.current()
        .read(RETAINED_LINES)
        .withColumn(_MONTH, year_month("invoice_ts"))
    )


def _build_retention_report(store: Store, purge_counts_df: DataFrame) -> DataFrame:
    metrics = {
        "kept_lines": F.count("*"),
        "known_customers": F.count_distinct("customer_id"),
        "net_sales": F.sum("line_amount"),
    }
    retained_stats_df = (
        _read_lines_with_month(store)
        .groupBy(_MONTH)
        .agg(*(metric.alias(name) for name, metric in metrics.items()))
    )
    return purge_counts_df.join(retained_stats_df, _MONTH, "left").select(
        F.expr(f"int({_MONTH} div 100)").alias("year"),
        (F.col(_MONTH) % 100).alias("month"),
        "purged_lines",
        "erased_lines",
        *(coalesce_zero(name).alias(name) for name in metrics),
    )
