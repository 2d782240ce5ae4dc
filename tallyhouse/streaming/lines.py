"""Streams that load raw invoice lines into the clean, daily summary and hourly sales tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tallyhouse.functions.calendar import cast_to_date, hour_start, to_utc_timestamp_ntz
from tallyhouse.functions.sales import coalesce_zero
from tallyhouse.operators.grouping import union_all
from tallyhouse.operators.sizing import repartition_small_scan
from tallyhouse.plans.cleaning.lines import (
    INVALID_SCHEMA,
    ROW_NUMBER,
    TYPED_SCHEMA,
    filter_accepted_lines,
    filter_invalid_lines,
    parse_lines,
)
from tallyhouse.plans.incremental.restatement import (
    DeduplicatedLines,
    IncrementalDailySummary,
)
from tallyhouse.session import run_in_parallel
from tallyhouse.sources.batch_table import BatchTable
from tallyhouse.sources.dated_tables import DatedLog, RunningTotals
from tallyhouse.sources.scratch import released_afterwards, stage
from tallyhouse.streaming.runner import build_batch_writer

_HOURLY_SCHEMA = "hour_start timestamp_ntz, country string, lines bigint, net_sales decimal(38,4), late_lines bigint"


def parse_batch(raw_df: DataFrame) -> DataFrame:
    """Parse a micro-batch of raw lines, repartitioning so that even one small file uses all cores."""
    return parse_lines(repartition_small_scan(raw_df, ROW_NUMBER))


class CleanLineStream:
    """Appends deduplicated valid lines to ``clean`` and invalid lines to ``quarantine``."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.folder = base_dir
        self.clean = DeduplicatedLines(spark, f"{base_dir}/staging/streamed_lines")
        self.quarantine = BatchTable(
            spark, f"{base_dir}/quarantine/streamed_invalid_lines", INVALID_SCHEMA
        )

    def writer(self, raw_df: DataFrame) -> DataStreamWriter:
        return build_batch_writer(raw_df, self.folder, "clean_lines", self.apply)

    @released_afterwards()
    def apply(self, batch_id: int, raw_df: DataFrame) -> None:
        parsed_df = stage(parse_batch(raw_df), "batch")
        run_in_parallel(
            parsed_df.sparkSession,
            lambda: self.clean.add(
                batch_id, filter_accepted_lines(parsed_df), stored=True
            ),
            lambda: self.quarantine.write(batch_id, filter_invalid_lines(parsed_df)),
        )

    def read(self) -> DataFrame:
        return self.clean.read()


class DailySummaryStream:
    """Updates the daily summary incrementally, restating past days when late lines arrive."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.folder = base_dir
        self.live = IncrementalDailySummary(spark, f"{base_dir}/streamed")

    def writer(self, raw_df: DataFrame) -> DataStreamWriter:
        return build_batch_writer(raw_df, self.folder, "daily_summary", self.apply)

    def apply(self, batch_id: int, raw_df: DataFrame) -> None:
        self.live.apply(batch_id, filter_accepted_lines(parse_batch(raw_df)))

    def read(self) -> DataFrame:
        return self.live.summary.read()


class HourlySalesStream:
    """Aggregates on-time sales by hour and country. Late lines are counted and stored in ``late`` for backfill.

    A line is late if it arrived more than ``allowed_hours`` after its invoice time. Unlike a watermark,
    this rule is evaluated per row, so results do not depend on processing order or batch boundaries.
    """

    def __init__(self, spark: SparkSession, base_dir: str, allowed_hours: int = 48):
        self.folder = base_dir
        self.allowed_hours = allowed_hours
        self.timely = DeduplicatedLines(spark, f"{base_dir}/staging/timely_lines")
        late_schema = f"{TYPED_SCHEMA}, arrived_at timestamp"
        self.late = DatedLog(
            spark,
            f"{base_dir}/quarantine/late_lines",
            late_schema,
            cast_to_date("invoice_ts"),
        )
        keys = "hour_start", "country"
        self.hours = RunningTotals(
            spark,
            f"{base_dir}/cache/hourly_sales",
            _HOURLY_SCHEMA,
            keys,
            cast_to_date("hour_start"),
        )

    def writer(self, raw_df: DataFrame) -> DataStreamWriter:
        return build_batch_writer(raw_df, self.folder, "hourly_sales", self.apply)

    def apply(self, batch_id: int, raw_df: DataFrame) -> None:
        accepted_df = filter_accepted_lines(parse_batch(raw_df))
        is_late = to_utc_timestamp_ntz("arrived_at") > F.timestamp_add(
            "HOUR", F.lit(self.allowed_hours), "invoice_ts"
        )
        on_time_df, late_df = run_in_parallel(
            accepted_df.sparkSession,
            lambda: self.timely.add(batch_id, accepted_df.filter(~is_late)),
            lambda: self.late.write(batch_id, accepted_df.filter(is_late)),
        )
        self.hours.add(batch_id, _aggregate_hourly_sales(on_time_df, late_df))

    def read(self) -> DataFrame:
        return self.hours.read()


def _aggregate_hourly_sales(on_time_df: DataFrame, late_df: DataFrame) -> DataFrame:
    lines_df = union_all(
        on_time_df.select(
            "invoice_ts", "country", F.col("line_amount").alias("timely_amount")
        ),
        late_df.select("invoice_ts", "country", F.lit(True).alias("is_late")),
    )
    return lines_df.groupBy(
        hour_start("invoice_ts").alias("hour_start"), "country"
    ).agg(
        F.count("timely_amount").alias("lines"),
        coalesce_zero(F.sum("timely_amount")).alias("net_sales"),
        F.count("is_late").alias("late_lines"),
    )
