import math
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tallyhouse.llm.hypergeometric import (
    sample_partition_counts,
    sample_hypergeometric,
    split_evenly,
)
from tallyhouse.llm.sharding import shuffle_into_shards, write_shards
from tests.comparison import assert_same_rows, to_sorted_tuples, to_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    documents,
    table,
    with_conflicting_columns,
)
from tests.support import configured, explain_plan


def test_samples_follow_hypergeometric_distribution():
    counts = np.array([3, 0, 5, 2])
    rng = np.random.default_rng(1)
    trials = 20_000
    for outcome, observed in Counter(
        tuple(sample_hypergeometric(counts, 4, rng)) for _ in range(trials)
    ).items():
        expected = (
            trials * math.prod(map(math.comb, counts, outcome)) / math.comb(10, 4)
        )
        assert sum(outcome) == 4 and abs(observed - expected) < 4.5 * math.sqrt(
            expected
        )


def test_large_count_matrix_has_exact_totals_and_supports_single_row_sampling():
    counts = np.array([3 * 10**12, 0, 7, 10**12 + 1])
    sizes = np.array([0, *split_evenly(counts.sum(), 6)])
    matrix = np.array(list(sample_partition_counts(counts, sizes, seed=5)))
    assert (
        (matrix >= 0).all()
        and (matrix.sum(axis=0) == counts).all()
        and (matrix.sum(axis=1) == sizes).all()
    )
    assert np.allclose(matrix[1:, 0], counts[0] / 6, rtol=1e-4)
    assert [
        next(sample_partition_counts(counts, sizes, 5, only=partition)).tolist()
        for partition in range(7)
    ] == matrix.tolist()


@pytest.mark.parametrize(
    "count, partitions, shards",
    [(1003, 1, 8), (1003, 20, 3), (5, 9, 8), (0, 2, 4), (7, 3, 1)],
)
def test_shards_have_exact_sizes_and_contiguous_slots(spark, count, partitions, shards):
    sharded_rows = to_tuples(
        shuffle_into_shards(spark.range(count, numPartitions=partitions), shards)
    )
    assert sorted(row[0] for row in sharded_rows) == list(range(count))
    expected_positions = [
        (shard, slot)
        for shard, size in enumerate(split_evenly(count, shards))
        for slot in range(size)
    ]
    assert sorted(row[1:] for row in sharded_rows) == expected_positions


def test_output_position_is_independent_of_input_position(spark):
    skewed_df = spark.range(16_000, numPartitions=1).union(
        spark.range(16_000, 24_000, numPartitions=11)
    )
    input_position, shard, slot = np.array(
        to_sorted_tuples(shuffle_into_shards(skewed_df, 4))
    ).T
    observed, _, _ = np.histogram2d(input_position, shard * 6000 + slot, bins=12)
    # The chi-squared statistic has 121 degrees of freedom, so its standard deviation is about 16.
    assert 60 < ((observed - observed.mean()) ** 2 / observed.mean()).sum() < 190
    assert abs(np.corrcoef(slot[:-1], slot[1:])[0, 1]) < 0.03


def test_shuffle_is_deterministic_per_seed_regardless_of_read_splits(spark):
    df = spark.range(3000, numPartitions=5)
    sharded_df = shuffle_into_shards(df, 4, seed=1)
    baseline = to_sorted_tuples(sharded_df)
    split_conf = {
        "spark.sql.files.minPartitionNum": "1",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "77",
    }
    with configured(spark, split_conf):
        assert (
            to_sorted_tuples(sharded_df.select("*"))
            == baseline
            == to_sorted_tuples(shuffle_into_shards(df, 4, seed=1))
        )
    assert to_sorted_tuples(shuffle_into_shards(df, 4, seed=2)) != baseline


def test_assigns_unique_slots_to_edge_case_and_duplicate_rows(spark):
    df = table(
        spark,
        [(None, text) for text in EDGE_CASE_TEXTS] * 2,
        "doc_id bigint, text string",
    )
    sharded_df = shuffle_into_shards(
        with_conflicting_columns(df).withColumn("Slot", F.lit("old")), 3
    )
    assert_columns_preserved(sharded_df)
    assert_same_rows(sharded_df.select("doc_id", "text"), df)
    assert sharded_df.select("shard", "slot").distinct().count() == 2 * len(
        EDGE_CASE_TEXTS
    )


def test_writes_shards_in_slot_order_with_single_exchange(spark, tmp_path):
    sharded_df = shuffle_into_shards(documents(spark, ["text"] * 100), 2)
    assert explain_plan(sharded_df, "simple").count("Exchange") == 1
    write_shards(sharded_df, str(tmp_path / "shards"))
    files = sorted(tmp_path.glob("shards/shard=1/*.parquet"))
    assert [
        slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
    ] == list(range(50))
