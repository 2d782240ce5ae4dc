"""Helpers for building ``foreachBatch`` writers and running streaming queries."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tallyhouse.sources.scratch import released_afterwards

_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def build_batch_writer(
    stream_df: DataFrame,
    base_dir: str,
    name: str,
    batch_fn: Callable[[int, DataFrame], object],
    mode: str = "append",
) -> DataStreamWriter:
    """Build a writer that calls ``batch_fn`` with each micro-batch's ID and DataFrame.

    The checkpoint is stored alongside the tables because batch IDs are only meaningful for that checkpoint.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with released_afterwards():
            batch_fn(batch_id, batch_df)

    checkpoint_dir = f"{base_dir}/checkpoints/{name}"
    return (
        stream_df.writeStream.outputMode(mode)
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(process_batch)
    )


def start(spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
    """Start a streaming query, keeping state off-heap in RocksDB unless the session configures another provider."""
    if spark.conf.get(_STATE_STORE_PROVIDER_KEY, None):
        return writer.start()
    spark.conf.set(_STATE_STORE_PROVIDER_KEY, _ROCKSDB_PROVIDER)
    try:
        return writer.start()
    finally:
        spark.conf.unset(_STATE_STORE_PROVIDER_KEY)


def run_available_now(spark: SparkSession, writer: DataStreamWriter) -> None:
    """Process everything that has arrived since the last run, then stop."""
    start(spark, writer.trigger(availableNow=True)).awaitTermination()
