"""Gap-based sessionization of incoming invoice lines.

Spark's ``session_window`` needs a watermark, which would drop a late line that bridges two
sessions. Instead, sessions are stored as segments split at midnight, so a line affects only its own
invoice and day. The few segments near midnight are merged on read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tallyhouse.functions.calendar import cast_to_date
from tallyhouse.plans.cleaning.lines import filter_accepted_lines
from tallyhouse.plans.incremental.restatement import DeduplicatedLines
from tallyhouse.sources.keyed_table import KeyedTable
from tallyhouse.streaming.lines import parse_batch
from tallyhouse.streaming.runner import build_batch_writer

_SCHEMA = """invoice_no string, day date, pieces array<struct<first_ts: timestamp_ntz, last_ts: timestamp_ntz,
    lines: bigint, net_amount: decimal(38,4), customer_id: bigint>>"""


class InvoiceSessionStream:
    """Sessionizes each invoice's lines, starting a new session after a gap of more than ``pause_minutes``."""

    def __init__(self, spark: SparkSession, base_dir: str, pause_minutes: int = 30):
        self.folder = base_dir
        self.pause_minutes = pause_minutes
        self.lines = DeduplicatedLines(spark, f"{base_dir}/staging/session_lines")
        self.pieces = KeyedTable.latest_wins(
            spark, f"{base_dir}/cache/invoice_sessions", _SCHEMA, "invoice_no", "day"
        )

    def writer(self, raw_df: DataFrame) -> DataStreamWriter:
        return build_batch_writer(raw_df, self.folder, "invoice_sessions", self.apply)

    def apply(self, batch_id: int, raw_df: DataFrame) -> None:
        new_lines_df = self.lines.add(
            batch_id, filter_accepted_lines(parse_batch(raw_df))
        )
        segments_df = self._pieces_of(self.lines.like(new_lines_df, ["invoice_no"]))
        segment = F.struct(*segments_df.drop("invoice_no", "day").columns)
        self.pieces.upsert(
            segments_df.groupBy("invoice_no", "day").agg(
                F.collect_list(segment).alias("pieces")
            )
        )

    def read(self) -> DataFrame:
        """Return all sessions, including those that are still open."""
        segments_df = self.pieces.read().select("invoice_no", F.inline("pieces"))
        near_midnight = cast_to_date(self._shifted("first_ts", -1)) != cast_to_date(
            self._shifted("last_ts", 1)
        )
        # At most two segments per invoice and day qualify, so the number of days bounds each window partition.
        return segments_df.filter(~near_midnight).unionByName(
            self._join_close(segments_df.filter(near_midnight), "invoice_no")
        )

    def _pieces_of(self, lines_df: DataFrame) -> DataFrame:
        event_ts = F.col("invoice_ts")
        spans_df = lines_df.select(
            "*",
            event_ts.alias("first_ts"),
            event_ts.alias("last_ts"),
            F.lit(1).alias("lines"),
        )
        spans_df = spans_df.withColumnRenamed("line_amount", "net_amount")
        # Lines in a gap-sized time bucket share a session, so pre-aggregating bounds rows per day for any invoice size.
        bucket = F.floor(
            (F.hour(event_ts) * 60 + F.minute(event_ts)) / self.pause_minutes
        )
        buckets_df = _merge_spans(
            spans_df.groupBy("invoice_no", cast_to_date(event_ts).alias("day"), bucket)
        )
        return self._join_close(buckets_df, "invoice_no", "day")

    def _shifted(self, timestamp: Column | str, num_gaps: int) -> Column:
        return F.timestamp_add(
            "MINUTE", F.lit(num_gaps * self.pause_minutes), timestamp
        )

    def _join_close(self, spans_df: DataFrame, *group_cols: str) -> DataFrame:
        """Merge consecutive spans in each group that are within the session gap. Spans must not overlap."""
        window = Window.partitionBy(*group_cols).orderBy("first_ts")
        exceeds_gap = F.col("first_ts") > self._shifted(
            F.lag("last_ts").over(window), 1
        )
        sessions_df = spans_df.withColumn("resumed", exceeds_gap).withColumn(
            "session", F.count_if("resumed").over(window)
        )
        return _merge_spans(sessions_df.groupBy(*group_cols, "session")).drop("session")


def _merge_spans(grouped_spans: GroupedData) -> DataFrame:
    return grouped_spans.agg(
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
        F.sum("lines").alias("lines"),
        F.sum("net_amount").alias("net_amount"),
        F.max("customer_id").alias("customer_id"),
    )
