"""Uniform random shuffling into exactly sized shards, using a hypergeometric communication matrix (Gustedt, 2008)."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.columns import restore, stash_input_columns
from tallyhouse.llm.hypergeometric import sample_partition_counts, split_evenly
from tallyhouse.sources.scratch import stage

# ``monotonically_increasing_id`` stores the row offset in this many low bits, and the partition id in the high bits.
_ROW_OFFSET_BITS = 33


def shuffle_into_shards(df: DataFrame, num_shards: int, seed: int = 0) -> DataFrame:
    """Assign each row a random ``shard`` and a consecutively numbered ``slot`` within that shard.

    All permutations are equally likely, and shard sizes differ by at most one row.

    Each source partition is permuted and sends an exactly sampled number of rows to each target
    partition, which is then permuted too. Shards are split into segments about the size of an input
    partition, so no task has to hold a whole shard. The permuted partitions are materialized before
    they are counted, which makes all downstream tasks safe to retry.

    The result is deterministic for a given seed and input partitions. Column values are never
    inspected: null, empty, long and duplicate rows each get their own slot. All columns pass through,
    but an existing ``shard`` or ``slot`` is overwritten. With fewer rows than shards, the last shards
    are empty. Empty input returns an empty result.
    """
    if num_shards < 1:
        raise ValueError("shards must be at least 1")
    permuted_df = stash_input_columns(df).sortWithinPartitions(
        F.xxhash64(F.lit(seed), F.monotonically_increasing_id())
    )
    staged_df = stage(
        permuted_df.withColumn("serial", F.monotonically_increasing_id()), "permuted"
    )
    partition_counts = dict(
        staged_df.groupBy(F.shiftright("serial", _ROW_OFFSET_BITS)).count().collect()
    )
    source_sizes = np.array(
        [
            partition_counts.get(source, 0)
            for source in range(max(partition_counts, default=0) + 1)
        ]
    )

    shard_sizes = split_evenly(source_sizes.sum(), num_shards)
    segments_per_shard = max(1, -(-len(partition_counts) // num_shards))
    segment_size = int(-(-shard_sizes[0] // segments_per_shard))
    target_sizes = np.clip(
        shard_sizes[:, None] - segment_size * np.arange(segments_per_shard),
        0,
        segment_size,
    ).ravel()

    assigned_df = staged_df.withColumn(
        "receiver", _target_partition(F.col("serial"), source_sizes, target_sizes, seed)
    )
    repartitioned_df = assigned_df.repartitionById(len(target_sizes), "receiver")
    permutation_window = Window.partitionBy("receiver").orderBy(
        F.xxhash64(F.lit(seed), "receiver", "serial"), "serial"
    )
    first_slot = (F.col("receiver") % segments_per_shard).cast("bigint") * segment_size
    shard_columns = {
        "shard": F.expr(f"receiver div {segments_per_shard}").cast("int"),
        "slot": first_slot + F.row_number().over(permutation_window) - 1,
    }
    return restore(repartitioned_df.withColumns(shard_columns), df, *shard_columns)


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write a new directory per shard, with a sorted range of slots in each file. Requires no extra shuffle."""
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def _target_partition(
    row_id: Column, source_sizes: np.ndarray, target_sizes: np.ndarray, seed: int
) -> Column:
    """Return each row's target partition.

    A task samples only the matrix rows for its own source partitions, so the full matrix is never materialized.
    """

    def sample_cumulative_counts(source: int) -> np.ndarray:
        (counts,) = sample_partition_counts(
            target_sizes, source_sizes, seed, only=source
        )
        return np.cumsum(counts)

    @F.arrow_udf("int")
    def assign_targets(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        get_cumulative_counts = lru_cache(maxsize=2)(sample_cumulative_counts)
        for row_ids in batches:
            sources, row_offsets = np.divmod(row_ids.to_numpy(), 1 << _ROW_OFFSET_BITS)
            targets = np.empty(len(sources), np.int32)
            for source in np.unique(sources).tolist():
                mask = sources == source
                targets[mask] = np.searchsorted(
                    get_cumulative_counts(source), row_offsets[mask], side="right"
                )
            yield pa.array(targets)

    return assign_targets(row_id)
