"""Incrementally maintain clean lines and their daily summary, with no cutoff for late-arriving data.

Duplicates share an invoice date, so each batch is deduplicated only against stored lines for the
dates it contains. Only new lines are added to the summary.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.sales import coalesce_zero
from tallyhouse.operators.grouping import union_all
from tallyhouse.operators.joins import bloom_semi_join
from tallyhouse.plans.cleaning.lines import (
    BUSINESS_COLUMNS,
    LINE_SCHEMA,
    invoice_date,
    with_type_and_amount,
)
from tallyhouse.plans.star.facts import SUMMARY_SCHEMA, daily_summary
from tallyhouse.sources.dated_tables import DatedLog, RunningTotals
from tallyhouse.sources.scratch import released_afterwards, stage
from tallyhouse.sources.store import collect_distinct_dates
from tallyhouse.sources.table import create_local_dataframe

_RESTATED_COLUMNS = ("invoice_count", "net_sales")


class DeduplicatedLines(DatedLog):
    """Table of distinct accepted lines that also serves as the deduplication state across batches."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, LINE_SCHEMA, invoice_date())

    @released_afterwards()
    def add(
        self, batch_id: int, accepted: DataFrame, stored: bool = False
    ) -> DataFrame:
        """Append the lines not seen in any earlier batch and return the written rows.

        Set ``stored`` to skip staging when the input is cheap to reread.
        """
        lines = accepted.select(*BUSINESS_COLUMNS)
        if self.exists():
            lines = lines if stored else stage(lines, "batch")
            existing = self.like(lines, BUSINESS_COLUMNS, before=batch_id).withColumn(
                "is_known", F.lit(True)
            )
            match_counts = (
                union_all(lines, existing)
                .groupBy(*BUSINESS_COLUMNS)
                .agg(F.count("is_known").alias("stored_copies"))
            )
            return self.write(
                batch_id,
                with_type_and_amount(match_counts.filter(F.col("stored_copies") == 0)),
            )
        return self.write(batch_id, with_type_and_amount(lines.distinct()))

    def like(
        self, lines: DataFrame, join_keys: Sequence[str], before: int | None = None
    ) -> DataFrame:
        """Return stored lines that match ``lines`` on date and ``join_keys``, plus any Bloom filter false positives.

        Other rows for those dates are never shuffled. ``before`` excludes that batch and all later ones.
        """
        dates = collect_distinct_dates(lines, invoice_date())
        stored = self.read_days(
            dates, None if before is None else F.col("batch") < before
        )
        stored, incoming = (
            df.withColumn("full_date", invoice_date()) for df in (stored, lines)
        )
        return bloom_semi_join(stored, incoming, ["full_date", *join_keys])

    def inventory(self) -> DataFrame:
        """Return the line count, invoice count, net sales and data file count for each stored month."""
        file_counts = [
            {
                "year": year_month // 100,
                "month": year_month % 100,
                "data_files": num_files,
            }
            for year_month, num_files in self.file_counts().items()
        ]
        by_month = self.read().groupBy(
            F.year("invoice_ts").alias("year"), F.month("invoice_ts").alias("month")
        )
        monthly_totals = by_month.agg(
            F.count("*").alias("lines"),
            F.count_distinct("invoice_no").alias("invoices"),
            F.sum("line_amount").alias("net_sales"),
        )
        file_counts_df = create_local_dataframe(
            self.store.spark, file_counts, "year int, month int, data_files bigint"
        )
        return monthly_totals.join(file_counts_df, ["year", "month"])


class IncrementalDailySummary:
    """Stores the daily summary and its underlying lines. Batches must arrive in ascending order and may be replayed."""

    def __init__(self, spark: SparkSession, folder: str):
        self.lines = DeduplicatedLines(spark, f"{folder}/staging/summarised_lines")
        path = f"{folder}/cache/live_daily_summary"
        keys = ("full_date", "year", "month")
        self.summary = RunningTotals(
            spark, path, SUMMARY_SCHEMA, keys, F.col("full_date")
        )

    def apply(self, batch_id: int, accepted: DataFrame) -> DataFrame:
        """Load a batch of accepted lines, update the summary and return the newly added lines."""
        new_lines = self.lines.add(batch_id, accepted)
        prior_invoices = self.lines.like(
            new_lines, ["invoice_no"], before=batch_id
        ).select("full_date", "invoice_no")
        batch_invoices = new_lines.select(
            invoice_date().alias("full_date"), "invoice_no"
        ).distinct()
        overlap_counts = (
            batch_invoices.join(
                prior_invoices.distinct(), prior_invoices.columns, "left_semi"
            )
            .groupBy("full_date")
            .count()
        )
        deltas = daily_summary(new_lines).join(overlap_counts, "full_date", "left")
        self.summary.add(
            batch_id,
            deltas.withColumn(
                "invoice_count", F.col("invoice_count") - coalesce_zero("count")
            ),
        )
        return new_lines

    def restate(self, batch_id: int, accepted: DataFrame) -> DataFrame:
        """Apply a batch and return the before and after metrics for each affected date."""

        def select_metrics(summary: DataFrame, suffix: str) -> DataFrame:
            return summary.select(
                "full_date",
                *(F.col(name).alias(f"{name}_{suffix}") for name in _RESTATED_COLUMNS),
            )

        new_lines_by_date = self.apply(batch_id, accepted).groupBy(
            invoice_date().alias("full_date")
        )
        comparison_cols = [
            f"{name}_{suffix}"
            for name in _RESTATED_COLUMNS
            for suffix in ("before", "after")
        ]
        return (
            new_lines_by_date.agg(F.count("*").alias("added_lines"))
            .join(
                select_metrics(self.summary.read(before=batch_id), "before"),
                "full_date",
                "left",
            )
            .join(select_metrics(self.summary.read(), "after"), "full_date")
            .select("full_date", "added_lines", *comparison_cols)
        )
