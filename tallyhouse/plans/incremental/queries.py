"""Incremental loads of the invoice feed, batched by arrival time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans.cleaning.feed import read_raw_feed, read_typed_feed
from tallyhouse.plans.cleaning.lines import filter_accepted_lines
from tallyhouse.plans.incremental.quarantine_replay import CorrectableSalesStore
from tallyhouse.plans.incremental.restatement import IncrementalDailySummary
from tallyhouse.sources.inputs import read_input
from tallyhouse.sources.scratch import output_folder


def quarantine_replay(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, num_replays: int = 2
) -> DataFrame:
    """Apply manual corrections to the quarantined lines and return the outcome of each rejected line."""
    sales_store = CorrectableSalesStore(spark, output_folder(spark, out_dir))
    if not sales_store.exists():
        sales_store.load(read_raw_feed(spark, data_dir))
    for _ in range(num_replays):
        sales_store.replay(read_input(spark, data_dir, "line_corrections"))
    return sales_store.outcomes()
