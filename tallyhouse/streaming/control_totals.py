"""Reconcile two streams to check that an invoice's lines arrive within a day of its control total."""

from __future__ import annotations

import math
from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tallyhouse.functions.calendar import MICROS_PER_HOUR, to_utc_date
from tallyhouse.functions.sales import coalesce_zero
from tallyhouse.operators.grouping import totals, union_all
from tallyhouse.operators.joins import bloom_semi_join
from tallyhouse.operators.ordering import running_sums
from tallyhouse.plans.cleaning.lines import filter_accepted_lines, parse_lines
from tallyhouse.plans.governance.reconciliation import (
    matches_control_totals,
    clean_control_totals,
)
from tallyhouse.session import run_in_parallel
from tallyhouse.sources.dated_tables import DatedLog
from tallyhouse.sources.keyed_table import KeyedTable
from tallyhouse.sources.scratch import stage
from tallyhouse.sources.store import collect_distinct_dates
from tallyhouse.sources.table import column_names
from tallyhouse.streaming.runner import build_batch_writer

_TOTAL_SCHEMA = "invoice_no string, at timestamp, total_id bigint, declared_lines bigint, declared_amount decimal(18,4)"
_ARRIVAL_SCHEMA = "invoice_no string, at timestamp, lines bigint, amount decimal(38,4)"
_MATCH_SCHEMA = """total_id bigint, invoice_no string, received_lines bigint, received_amount decimal(38,4),
    complete boolean"""


class ControlTotalStream:
    """Reconciles each control total with the lines that arrive up to ``window_hours`` before or after it was sent.

    Both streams are logged by date. Each micro-batch re-evaluates only the totals for its invoices on nearby dates.
    """

    def __init__(self, spark: SparkSession, folder: str, window_hours: int = 24):
        self.folder = folder
        self.window_hours = window_hours
        self.totals = DatedLog(
            spark, f"{folder}/staging/declared_totals", _TOTAL_SCHEMA, to_utc_date("at")
        )
        self.arrivals = DatedLog(
            spark,
            f"{folder}/staging/invoice_arrivals",
            _ARRIVAL_SCHEMA,
            to_utc_date("at"),
        )
        self.matches = KeyedTable.latest_wins(
            spark, f"{folder}/quality/matched_totals", _MATCH_SCHEMA, "total_id"
        )

    def writer(self, control_totals: DataFrame, raw_df: DataFrame) -> DataStreamWriter:
        declared_df = clean_control_totals(control_totals).withColumnRenamed(
            "sent_at", "at"
        )
        lines = filter_accepted_lines(parse_lines(raw_df)).select(
            "invoice_no", F.col("arrived_at").alias("at"), "line_amount"
        )
        return build_batch_writer(
            union_all(declared_df, lines), self.folder, "control_totals", self.apply
        )

    def apply(self, batch_id: int, batch_df: DataFrame) -> None:
        is_total = F.col("total_id").isNotNull()
        # Aggregate both streams in one pass: deduplicate totals, and sum lines by invoice and arrival time.
        aggregated_df = stage(
            totals(
                batch_df.groupBy(*column_names(_TOTAL_SCHEMA)),
                lines=F.lit(1),
                amount="line_amount",
            )
        )
        *_, dates = run_in_parallel(
            batch_df.sparkSession,
            lambda: self.totals.write(batch_id, aggregated_df.filter(is_total)),
            lambda: self.arrivals.write(batch_id, aggregated_df.filter(~is_total)),
            lambda: self._around(
                collect_distinct_dates(aggregated_df, to_utc_date("at"))
            ),
        )
        declared_df = bloom_semi_join(
            self.totals.read_days(dates), aggregated_df, ["invoice_no"]
        )
        arrivals_df = bloom_semi_join(
            self.arrivals.read_days(self._around(dates)), aggregated_df, ["invoice_no"]
        )
        self.matches.upsert(match_totals(declared_df, arrivals_df, self.window_hours))

    def read(self) -> DataFrame:
        return self.matches.read()

    def _around(self, dates: Collection[date]) -> set[date]:
        window_days = math.ceil(self.window_hours / 24)
        ordinals = {
            day.toordinal() + offset
            for day in dates
            for offset in range(-window_days, window_days + 1)
        }
        return {
            date.fromordinal(ordinal)
            for ordinal in ordinals
            if 0 < ordinal <= date.max.toordinal()
        }


def match_totals(
    declared_df: DataFrame, arrivals_df: DataFrame, window_hours: int
) -> DataFrame:
    """Compare each distinct control total with the lines received for its invoice within the time window.

    Received values are the difference between the invoice's running totals at the two window bounds,
    which avoids a many-to-many join for invoices with many totals and many arrivals.
    """
    edge = F.col("edge")
    window_bounds = declared_df.distinct().withColumn("edge", F.explode(F.lit([-1, 1])))
    events = union_all(window_bounds, arrivals_df.withColumn("edge", F.lit(0)))
    event_micros = F.unix_micros("at") + edge.cast("bigint") * (
        window_hours * MICROS_PER_HOUR
    )
    cumulative_df = running_sums(
        events,
        ["invoice_no"],
        [event_micros, "edge", "total_id"],
        lines_so_far=F.col("lines"),
        amount_so_far=F.col("amount"),
    )
    received_df = totals(
        cumulative_df.filter(edge != 0).groupBy(*declared_df.columns),
        received_lines=coalesce_zero("lines_so_far") * edge,
        received_amount=coalesce_zero("amount_so_far") * edge,
    )
    return received_df.withColumn(
        "complete", matches_control_totals("received_lines", "received_amount")
    )
