"""Test the generic operators against brute-force results on skewed data."""

from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tallyhouse.operators import graphs, grouping, ordering, quantiles, temporal
from tallyhouse.operators.itemsets import mine_frequent_itemsets
from tallyhouse.operators.joins import (
    Lookup,
    join_many_to_many,
    lookup,
    lookup_all,
    lookup_sparse,
    bloom_semi_join,
)
from tallyhouse.sources.scratch import stage
from tallyhouse.sources.table import column_names, create_local_dataframe
from tests.comparison import assert_same_rows, to_tuples
from tests.support import configured, explain_plan


def table(spark, schema, rows):
    return create_local_dataframe(
        spark, [dict(zip(column_names(schema), row)) for row in rows], schema
    )


@pytest.fixture(scope="module")
def skewed():
    rng = Random(1)
    keys = ["hot"] * 6 + [None, None, "a", "b", "z"]
    return [
        (rng.choice(keys), row_id, rng.choice([None, *range(-5, 40)]))
        for row_id in rng.sample(range(900), 300)
    ]


@pytest.fixture
def rows(spark, skewed):
    return table(spark, "key string, id int, value int", skewed)


def max_partition_share(df):
    sizes = [size for _, size in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_lookup_matches_plain_join(spark, rows, either_plan, how):
    labels_df = table(
        spark,
        "key string, label string",
        [("hot", "x"), ("hot", "y"), ("a", None), (None, "n"), ("q", "q")],
    )
    assert_same_rows(
        lookup(rows, labels_df, "key", how), rows.join(labels_df, "key", how)
    )


@pytest.mark.parametrize("hot_key", [0, None])
def test_lookup_distributes_hot_key_across_partitions(spark, as_if_large, hot_key):
    fact_df = spark.range(60_000).withColumn(
        "key", F.when(F.col("id") % 3 == 0, hot_key).otherwise(F.col("id"))
    )
    labels_df = spark.range(60_000).toDF("key").withColumn("label", F.col("key") + 1)
    with configured(spark, {"spark.sql.shuffle.partitions": "16"}):
        assert max_partition_share(fact_df.join(labels_df, "key", "left")) > 0.33
        assert max_partition_share(lookup(fact_df, labels_df, "key")) < 0.15


@pytest.mark.parametrize("hot_key", [7, None])
def test_lookup_with_usage_counts_distributes_hot_and_null_keys(
    spark, as_if_large, hot_key
):
    fact_df = spark.range(60_000).withColumn(
        "key", F.when(F.col("id") % 3 == 0, hot_key).otherwise(F.col("id"))
    )
    labels_df = stage(
        fact_df.dropna().groupBy("key").count().withColumn("label", F.col("key") + 1)
    )
    with configured(spark, {"spark.sql.shuffle.partitions": "16"}):
        assert (
            max_partition_share(
                lookup_all(fact_df, Lookup(labels_df, "key", uses="count"))
            )
            < 0.15
        )


@pytest.mark.parametrize("uses", ["0", "NULL", "id * id"])
def test_incorrect_usage_counts_do_not_affect_lookup_results(spark, as_if_large, uses):
    fact_df = spark.range(300).selectExpr(
        "id", "nullif(id % 7, 3) AS key", "id % 2 AS parity"
    )
    labels_df = spark.range(5).selectExpr(
        "int(id) AS key", "-id AS label", f"bigint({uses}) AS uses"
    )
    parity_df = spark.range(1, 2).selectExpr("id AS parity", "'odd' AS kind")
    joined_df = lookup_all(
        fact_df, Lookup(labels_df, "key", uses="uses"), Lookup(parity_df, "parity")
    )
    labeled = [
        (row_id, key, parity, -key if key in range(5) else None)
        for row_id, key, parity in to_tuples(fact_df)
    ]
    assert_same_rows(joined_df, [(*row, "odd" if row[2] else None) for row in labeled])


def test_rows_are_numbered_without_gaps(rows, skewed, either_plan):
    result_df = ordering.number_rows(rows, [F.desc("id")], "number", start=10)
    assert_same_rows(
        result_df,
        [
            (i, *row)
            for i, row in enumerate(sorted(skewed, key=lambda row: -row[1]), start=10)
        ],
    )
    assert ordering.number_rows(rows.limit(0), ["id"], "number").isEmpty()


@pytest.mark.parametrize("group", [["key"], []])
@pytest.mark.parametrize(
    "operator, aggregate",
    [(ordering.running_sums, sum), (ordering.running_maxima, max)],
)
def test_running_aggregates_span_partitions(
    rows, skewed, either_plan, group, operator, aggregate
):
    def aggregate_up_to(key, max_id):
        values = [
            value
            for k, row_id, value in skewed
            if value is not None and row_id <= max_id and (k == key or not group)
        ]
        return aggregate(values) if values else None

    expected = [
        (k, row_id, value, aggregate_up_to(k, row_id), aggregate_up_to(k, 900))
        for k, row_id, value in skewed
    ]
    assert_same_rows(operator(rows, group, ["id"], figure=F.col("value")), expected)


def test_bounded_windows_span_block_boundaries(rows, either_plan, monkeypatch):
    monkeypatch.setattr(ordering, "BLOCK_ROWS", 5)
    columns = {
        "before": F.lag("value", 3).over,
        "after": F.lead("id").over,
        "around": lambda window: F.sum("value").over(window.rowsBetween(-3, 2)),
    }
    full_window = Window.partitionBy("key").orderBy("id")
    expected_df = rows.withColumns(
        {name: build(full_window) for name, build in columns.items()}
    )
    assert_same_rows(
        ordering.with_bounded_window_columns(rows, ["key"], ["id"], reach=3, **columns),
        expected_df,
    )


def test_percentiles_are_exact(rows, skewed, either_plan):
    fractions = [0, 0.5, 0.95, 1]
    counts_df = quantiles.cumulative_counts(
        rows.dropna(subset="value").groupBy("key", "value").count(), ["key"]
    )
    result_df = counts_df.groupBy("key").agg(
        *map(quantiles.lower_percentile, fractions),
        *map(quantiles.interpolated_percentile, fractions),
    )
    groups = {
        key: [value for k, _, value in skewed if k == key and value is not None]
        for key, _, _ in skewed
    }
    expected = [
        (
            key,
            *np.quantile(values, fractions, method="lower").tolist(),
            *np.quantile(values, fractions).tolist(),
        )
        for key, values in groups.items()
    ]
    assert_same_rows(result_df, expected)


def test_first_and_latest_per_key_preserve_entire_rows(rows, skewed):
    ordered = sorted(skewed, key=lambda row: row[1])
    assert_same_rows(
        grouping.latest_per_key(rows, ["key"], ["id"]),
        list({row[0]: row for row in ordered}.values()),
    )
    assert_same_rows(
        grouping.dedupe_keep_first(rows, ["key"], "id"),
        list({row[0]: row for row in ordered[::-1]}.values()),
    )


def test_most_frequent_counts_nulls_separately_from_null_label(spark):
    groups = {
        "tie": ["b", "a"],
        "blank": [None, None, "a"],
        "apart": [None, None, "none", "none", "z", "z", "z"],
    }
    df = table(
        spark,
        "key string, vote string",
        [(key, value) for key, values in groups.items() for value in values],
    )
    modes_df = grouping.most_frequent(df, "key", "vote", "none")
    assert dict(to_tuples(modes_df)) == {"tie": "a", "blank": "none", "apart": "z"}


@pytest.mark.parametrize("short_history", [64, 2])
def test_join_periods_matches_rows_to_validity_intervals(
    spark, rows, skewed, either_plan, monkeypatch, short_history
):
    monkeypatch.setattr(temporal, "SHORT_HISTORY", short_history)
    periods = [
        ("hot", 0, 5, "first"),
        ("hot", 5, 6, None),
        ("hot", 20, None, "open"),
        ("a", 3, 30, "only"),
    ]
    history_df = table(
        spark, "key string, valid_from int, valid_to int, state string", periods
    )

    def get_state_as_of(key, ts):
        matching_states = (
            state
            for k, start, end, state in periods
            if k == key and ts is not None and start <= ts < (end or 99)
        )
        return next(matching_states, None)

    expected = [(*row, get_state_as_of(row[0], row[2])) for row in skewed]
    assert_same_rows(
        temporal.join_periods(rows, "value", "id", {"key": history_df}), expected
    )


def test_connected_components_of_chains_rings_and_stars(spark):
    chain = list(range(120))
    ring = list(range(200, 210))
    star = list(range(300, 400))
    edges = [
        *zip(chain, chain[1:]),
        *zip(ring, ring[1:] + ring[:1]),
        *((leaf, 350) for leaf in star),
        (999, 999),
    ]
    components_df = graphs.connected_components(
        table(spark, "one bigint, other bigint", edges * 2)
    )
    groups_df = components_df.groupBy("component").agg(
        F.sort_array(F.collect_list("node"))
    )
    assert sorted(members for _, members in to_tuples(groups_df)) == [chain, ring, star]
    assert all(component in members for component, members in to_tuples(groups_df))


@pytest.mark.parametrize("depth, shortcuts_allowed", [(70, 10**6), (12, 60)])
def test_hop_counts_match_breadth_first_search(
    spark, monkeypatch, depth, shortcuts_allowed
):
    monkeypatch.setattr(graphs, "_SHORTCUTS_PER_EDGE", 0)
    monkeypatch.setattr(graphs, "_SHORTCUTS_ALWAYS_ALLOWED", shortcuts_allowed)
    edges = [(node, node + 1) for node in range(depth)]
    edges += [(2, 5), (7, 3), (-1, 4), (-1, 6), (0, 0), (100, 101), (101, 100)]
    edges += [(6, leaf) for leaf in range(200, 215)]
    expected = []
    for root in (0, -1):
        visited, frontier, hops = {root}, {root}, 0
        while (
            frontier := {target for source, target in edges if source in frontier}
            - visited
        ):
            visited, hops = visited | frontier, hops + 1
            expected += [(root, node, hops) for node in frontier]
    assert_same_rows(
        graphs.hops_from_roots(table(spark, "source int, target int", edges)), expected
    )


@pytest.mark.parametrize("block_items", [3, 8, 100])
def test_frequent_itemsets_are_exact_for_oversized_baskets(spark, block_items):
    rng, min_support = Random(2), 4
    sizes = [20, 19, 12, 11, 9, 9, *(rng.randrange(1, 6) for _ in range(60))]
    baskets = [sorted(rng.sample(range(22), size)) for size in sizes]
    items_df = table(
        spark,
        "basket int, item int",
        [(i, item) for i, items in enumerate(baskets) for item in items],
    )
    for size, itemsets_df in enumerate(
        mine_frequent_itemsets(items_df, min_support, 4, block_items), start=1
    ):
        counts = Counter(
            subset for items in baskets for subset in combinations(items, size)
        )
        expected = [
            (*subset, count) for subset, count in counts.items() if count >= min_support
        ]
        assert expected
        assert_same_rows(itemsets_df, expected)


def test_frequent_itemsets_avoid_pair_explosion_for_large_baskets(spark):
    items_df = spark.range(300_000).toDF("item")
    small_baskets_df = items_df.withColumn("basket", F.expr("item div 2"))
    large_baskets_df = items_df.withColumn("basket", F.expr("-1 - item div 50000"))
    _, pairs_df = mine_frequent_itemsets(
        small_baskets_df.union(large_baskets_df), support=2, largest=2
    )
    assert to_tuples(
        pairs_df.groupBy(F.col("item_2") - F.col("item_1"), "baskets").count()
    ) == [(1, 2, 150_000)]


@pytest.mark.parametrize("origins, targets", [(4000, 1), (1, 4000), (80, 50)])
def test_many_to_many_join_distributes_hot_key_across_partitions(
    spark, as_if_large, origins, targets
):
    def make_edges(hub_degree, endpoint_col):
        return stage(
            spark.range(-hub_degree, 4000).selectExpr(
                "greatest(id, -1) AS via", f"id AS {endpoint_col}"
            )
        )

    incoming_df = make_edges(origins, "origin")
    outgoing_df = make_edges(targets, "target")
    with configured(spark, {"spark.sql.shuffle.partitions": "16"}):
        paths_df = join_many_to_many(incoming_df, outgoing_df, "via")
        partition_sizes = Counter(to_tuples(paths_df.select(F.spark_partition_id())))
    assert (
        partition_sizes.total() == 8000 and max(partition_sizes.values()) < 0.15 * 8000
    )
    assert_same_rows(paths_df, incoming_df.join(outgoing_df, "via"))


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(
    spark, as_if_large
):
    df = spark.range(1_000_000).selectExpr("nullif(id, 0) AS key")
    keys_df = df.filter("key IS NULL OR key % 4 = 0")
    hits = dict(
        to_tuples(
            bloom_semi_join(df, keys_df, ["key"])
            .groupBy(F.expr("key IS NULL OR key % 4 = 0"))
            .count()
        )
    )
    assert hits[True] == 250_000 and hits.get(False, 0) < 100
    assert lookup_sparse(df, keys_df, "key").count() == 249_999


def test_lookup_against_large_table_does_not_broadcast_exploded_rows(spark):
    exploded_df = stage(spark.range(10)).select(
        F.explode(F.sequence(F.col("id") * 5000, F.col("id") * 5000 + 4999))
    )
    large_df = stage(
        spark.range(50_000).selectExpr("id AS col", "xxhash64(id) AS value")
    )
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "64k"}):
        joined_df = lookup(exploded_df, large_df, "col", "inner")
        assert (
            "BroadcastHashJoin" not in explain_plan(joined_df)
            and joined_df.count() == 50_000
        )
