import math
from collections import Counter
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyhouse.llm import mixing
from tallyhouse.llm.mixing import assign_cyclic_weights, mix_sources
from tallyhouse.llm.splitting_tree import (
    allocate_shard_ranges,
    hypergeometric,
    permuted,
)
from tests.comparison import assert_same_rows, to_sorted_tuples, to_tuples
from tests.llm.corpus import assert_columns_preserved, table, with_conflicting_columns
from tests.support import explain_plan

DOC_SIZES_SCHEMA = "doc_id bigint, source string, words bigint"
WEIGHTS_SCHEMA = "source string, weight double"


def make_doc_size_rows():
    """Build rows for skewed sources: one dominant, some small, one null, one with a single huge document, one empty."""
    rng = Random(8)
    sources = rng.choices(
        ["web", "Books", "code", "é", "news", None], [12, 1, 3, 1, 6, 2], k=900
    )
    return [
        *((i, source, rng.randrange(80)) for i, source in enumerate(sources)),
        (900, "law", 5000),
        (901, "void", 0),
    ]


def compute_expected_targets(sizes, weights, scale, max_epochs):
    capped = set()
    while True:
        remaining_budget = scale * sum(sizes.values()) - sum(
            max_epochs * sizes[source] for source in capped
        )
        remaining_weight = sum(weights[source] for source in sizes.keys() - capped)
        targets = {
            source: remaining_budget * weights[source] / remaining_weight
            for source in sizes.keys() - capped
        }
        if not (
            over_cap := {
                source
                for source, target in targets.items()
                if target > max_epochs * sizes[source]
            }
        ):
            return targets | {source: max_epochs * sizes[source] for source in capped}
        capped |= over_cap


def test_weights_cycle_over_sources_in_code_point_order(spark):
    weights_df = assign_cyclic_weights(
        table(spark, make_doc_size_rows(), DOC_SIZES_SCHEMA), [5, 2, 1]
    )
    assert dict(to_tuples(weights_df)) == {
        "Books": 5,
        "code": 2,
        "law": 1,
        "news": 5,
        "void": 2,
        "web": 1,
        "é": 5,
        None: 2,
    }


@pytest.mark.parametrize("scale, max_epochs", [(1.5, 2), (0.3, 1), (9, 2.5)])
def test_each_source_is_sampled_to_its_target_size(
    spark, as_if_large, scale, max_epochs
):
    docs_df = table(spark, make_doc_size_rows(), DOC_SIZES_SCHEMA)
    sizes = Counter()
    for _, source, size in make_doc_size_rows():
        sizes[source] += size
    weights_df = assign_cyclic_weights(docs_df, [5, 2, 1])
    targets = compute_expected_targets(
        sizes, dict(to_tuples(weights_df)), scale, max_epochs
    )
    mixture = mix_sources(
        docs_df, weights_df, F.col("words"), scale, max_epochs, block_size=100
    )
    assert_same_rows(
        mixture.sources,
        [(source, sizes[source], float(target)) for source, target in targets.items()],
    )

    sample = to_tuples(
        mixture.rows.select("doc_id", "epoch", "source", "words", "taken")
    )
    sampled_sizes = Counter()
    for _, epoch, source, size, sampled_size in sample:
        assert 0 <= sampled_size <= size and epoch < max_epochs
        sampled_sizes[source] += sampled_size
    assert all(
        abs(sampled_sizes[source] - target) <= 0.5 for source, target in targets.items()
    )
    assert len({row[:2] for row in sample}) == len(sample)
    assert (
        max(
            Counter(
                source
                for _, _, source, size, sampled_size in sample
                if sampled_size < size
            ).values()
        )
        == 1
    )


@pytest.mark.parametrize(
    "tree_cells", [1 << 18, 16], ids=["an urn per source", "shared urns"]
)
def test_each_shard_is_shuffled_and_matches_source_weights(
    spark, monkeypatch, tree_cells
):
    monkeypatch.setattr(mixing, "_TREE_CELLS", tree_cells)
    docs_df = spark.range(30_000).selectExpr(
        "id AS doc_id", "string(id div 10000) AS source"
    )
    weights_df = table(spark, [("0", 5), ("1", 2), ("2", 1)], WEIGHTS_SCHEMA)
    mixed_df = mix_sources(docs_df, weights_df, F.lit(10), shards=8, block_size=20).rows
    shards, partitions, sources = np.array(
        to_tuples(
            mixed_df.select("shard", F.spark_partition_id(), F.expr("int(source)"))
        )
    ).T
    assert (shards == partitions).all() and len(shards) == 30_000
    for shard in range(8):
        assert np.bincount(sources[shards == shard]) / 3750 == pytest.approx(
            [5 / 8, 2 / 8, 1 / 8], abs=0.05
        )
    assert abs(np.corrcoef(sources[:-1], sources[1:])[0, 1]) < 0.03
    assert not any(
        node in explain_plan(mixed_df)
        for node in ("Python", "Arrow", "RDD", "Cartesian", "NestedLoop")
    )


def test_sample_depends_on_seed_but_not_partitioning(spark):
    docs_df = table(spark, make_doc_size_rows(), DOC_SIZES_SCHEMA)
    weights_df = table(spark, [("web", 1), (None, 1), ("law", 1)], WEIGHTS_SCHEMA)

    def collect_sample(df, **options):
        mixture = mix_sources(
            df, weights_df, F.col("words"), 0.3, whole_documents=True, **options
        )
        return to_sorted_tuples(mixture.rows.drop("shard"))

    baseline = collect_sample(docs_df, shards=2)
    assert (
        baseline
        == collect_sample(docs_df.repartition(7), shards=5)
        != collect_sample(docs_df, shards=2, seed=1)
    )
    assert {row[1] for row in baseline} == {"web", None, "law"} and all(
        row[2] == row[4] for row in baseline
    )


@pytest.mark.parametrize(
    "good, total, drawn", [(3, 10, 4), (9, 10, 7), (40, 400, 100), (0, 5, 2), (0, 0, 0)]
)
def test_samples_follow_hypergeometric_distribution(spark, good, total, drawn):
    outcome = hypergeometric(
        *(F.lit(number).cast("bigint") for number in (good, total, drawn)), F.col("id")
    )
    for k, observed in to_tuples(spark.range(20_000).groupBy(outcome).count()):
        expected = (
            20_000
            * math.comb(good, k)
            * math.comb(total - good, drawn - k)
            / math.comb(total, drawn)
        )
        assert expected > 0 and abs(observed - expected) < 4.5 * math.sqrt(expected) + 1


@pytest.mark.parametrize("shards", [1, 3, 200])
def test_shard_ranges_are_disjoint_with_exact_totals_and_expected_variance(
    spark, shards
):
    item_counts = [3 * 10**9, 7, 10**9 + 1]
    ranges_df = allocate_shard_ranges(
        table(spark, list(enumerate(item_counts)), "urn bigint, items bigint"),
        shards,
        seed=1,
    )
    allocated = np.zeros((shards, 3), np.int64)
    offsets = [0, 0, 0]
    for shard, urn, _, start, end in to_sorted_tuples(ranges_df):
        assert start == offsets[urn]
        allocated[shard, urn], offsets[urn] = end - start, end
    assert offsets == item_counts and np.ptp(allocated.sum(axis=1)) <= 1
    assert shards < 100 or allocated[:, 0].std() == pytest.approx(
        math.sqrt(sum(item_counts) / shards * 3 / 16), rel=0.2
    )


def test_block_order_is_a_permutation(spark):
    blocks_df = spark.range(1, 60).selectExpr(
        "id AS count", "explode(sequence(0L, id - 1)) AS index"
    )
    permuted_df = blocks_df.select(
        "count",
        "index",
        permuted(F.col("index"), F.col("count"), F.lit(3)).alias("turn"),
    )
    assert to_sorted_tuples(permuted_df.select("count", "turn")) == to_sorted_tuples(
        blocks_df
    )
    assert permuted_df.filter("index = turn").count() < 100


def test_handles_null_sizes_duplicate_ids_and_conflicting_columns(spark, either_plan):
    rows = [
        (1, "a", 10),
        (1, "a", 10),
        (None, "b", 30),
        (None, "b", 10),
        (2, "c", None),
        (3, "c", -5),
        (4, "d", 20),
    ]
    weights_df = table(
        spark,
        [("a", 1), ("a", 1), ("b", 1), ("c", 1), ("d", None), ("absent", 9)],
        WEIGHTS_SCHEMA,
    )
    mixture = mix_sources(
        with_conflicting_columns(table(spark, rows, DOC_SIZES_SCHEMA)),
        weights_df,
        F.col("words"),
        scale=0.25,
    )
    assert_columns_preserved(mixture.rows)
    assert_same_rows(
        mixture.sources,
        [("a", 20, 10.0), ("b", 40, 10.0), ("c", 0, 0.0), ("d", 20, 0.0)],
    )
    assert_same_rows(
        mixture.rows.select("doc_id", "taken"), [(1, 5), (1, 5), (None, 8), (None, 3)]
    )


@pytest.mark.parametrize("rows", [[], [(1, "a", 0)]], ids=["no rows", "no words"])
def test_empty_corpus_returns_empty_mixture(spark, rows):
    docs_df = table(spark, rows, DOC_SIZES_SCHEMA)
    mixture = mix_sources(docs_df, assign_cyclic_weights(docs_df, [1]), F.col("words"))
    assert (mixture.rows.count(), mixture.sources.count()) == (0, len(rows))
