"""Streams that monitor ingestion: the daily rejection rate and the run ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tallyhouse.functions.calendar import to_utc_date
from tallyhouse.plans.cleaning.lines import is_rejected, parse_lines
from tallyhouse.plans.operations import ledger
from tallyhouse.plans.quality.checks import Thresholds, percentage_of_raw
from tallyhouse.sources.keyed_table import KeyedTable
from tallyhouse.sources.table import Table
from tallyhouse.streaming.runner import build_batch_writer

_RATE_SCHEMA = "arrival_date date, raw_rows bigint, rejected_rows bigint, rejected_percentage double, passed boolean"


class RejectionAlertStream:
    """Tracks the rejection rate per UTC arrival date and writes one alert for each date above the threshold.

    An alert is cleared if later arrivals bring the rate back within the threshold. The state and tables
    hold only one row per date, so they stay small and each batch overwrites the tables in full.
    """

    def __init__(
        self, spark: SparkSession, base_dir: str, thresholds: Thresholds = Thresholds()
    ):
        self.folder = base_dir
        self.limit = thresholds.maximum_rejected_percentage
        self.rates = Table(spark, f"{base_dir}/quality/rejection_rates", _RATE_SCHEMA)
        self.alerts = Table.json_lines(
            spark, f"{base_dir}/quality/rejection_alerts", _RATE_SCHEMA
        )

    def writer(self, raw_df: DataFrame) -> DataStreamWriter:
        by_date = parse_lines(raw_df).groupBy(
            to_utc_date("arrived_at").alias("arrival_date")
        )
        counts_df = by_date.agg(
            F.count("*").alias("raw_rows"),
            F.count_if(is_rejected()).alias("rejected_rows"),
        )
        rejected_pct = percentage_of_raw("rejected_rows")
        rates_df = counts_df.withColumns(
            {"rejected_percentage": rejected_pct, "passed": rejected_pct <= self.limit}
        )
        return build_batch_writer(
            rates_df, self.folder, "rejection_alerts", self.apply, mode="complete"
        )

    def apply(self, batch_id: int, rates_df: DataFrame) -> None:
        self.rates.replace(rates_df.repartition(1))
        self.alerts.replace(self.read().filter(~F.col("passed")))

    def read(self) -> DataFrame:
        return self.rates.read()


class RunLedgerStream:
    """Maintains the run ledger from start and end events, which may arrive out of order.

    Each batch upserts its run bounds, so the stream needs no state beyond the table itself.
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        self.folder = base_dir
        self.runs = KeyedTable(
            spark,
            f"{base_dir}/metadata/live_runs",
            ledger.BOUNDS_SCHEMA,
            _merge_run_bounds,
        )

    def writer(self, events_df: DataFrame) -> DataStreamWriter:
        return build_batch_writer(events_df, self.folder, "run_ledger", self.apply)

    def apply(self, batch_id: int, events_df: DataFrame) -> None:
        self.runs.upsert(ledger.get_run_bounds(events_df))

    def read(self) -> DataFrame:
        return ledger.to_run_records(self.runs.read())


def _merge_run_bounds(bounds: DataFrame) -> DataFrame:
    max_exprs = (F.max(name).alias(name) for name in ("finish", "revision"))
    return bounds.groupBy("run_id").agg(F.min("start").alias("start"), *max_exprs)
