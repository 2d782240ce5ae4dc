import string
from itertools import product
from random import Random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from tallyhouse.llm.hamming_join import (
    allocate_radii,
    choose_part_count,
    group_correlated_bits,
    find_spanning_edges,
)
from tallyhouse.llm.simhash import drop_near_duplicates, find_near_duplicates
from tests.comparison import assert_same_rows, to_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    documents,
    generate_text,
    table,
    with_conflicting_columns,
    words,
)


def fingerprint_by_hand(text, width=3):
    tokens = words(
        (text or "").translate(
            str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
        )
    )
    shingles = (
        [
            " ".join(tokens[i : i + width])
            for i in range(max(len(tokens) - width, 0) + 1)
        ]
        if tokens
        else []
    )
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), seed=42) for shingle in shingles],
        np.uint64,
    )
    bits = sum(
        1 << bit
        for bit in range(64)
        if 2 * int((hashes >> np.uint64(bit) & np.uint64(1)).sum()) > len(hashes)
    )
    return bits - (bits >> 63 << 64)


def compute_expected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def find_pairs_within_distance(fingerprints, max_distance):
    values = np.array(fingerprints, np.int64).view(np.uint64)
    return np.argwhere(
        np.triu(np.bitwise_count(values[:, None] ^ values) <= max_distance, 1)
    ).tolist()


def generate_clustered_fingerprints(seed):
    """Generate fingerprint chains and a dense cluster, with low-variance upper bits and two correlated bytes."""
    rng, fingerprints = Random(seed), set()

    def flip_random_bits(value, num_bits):
        return value ^ sum(1 << bit for bit in rng.sample(range(64), num_bits))

    for _ in range(250):
        value = rng.getrandbits(24) << 16 | 257 * rng.getrandbits(8)
        for _ in range(rng.randrange(1, 6)):
            fingerprints.add(value := flip_random_bits(value, rng.randrange(1, 8)))
    fingerprints.update(flip_random_bits(1 << 63, rng.randrange(6)) for _ in range(900))
    return [value - (value >> 63 << 64) for value in fingerprints]


@pytest.mark.parametrize(
    "max_distance, parts, tile_rows",
    [(3, None, 1024), (3, 2, 40), (3, 3, 40), (5, 7, 100), (1, 1, 9)],
)
def test_spanning_edges_produce_same_components_as_brute_force(
    spark, as_if_large, max_distance, parts, tile_rows
):
    fingerprints = generate_clustered_fingerprints(max_distance)
    df = table(spark, [(value,) for value in fingerprints], "fingerprint bigint")
    edges = to_tuples(find_spanning_edges(df, max_distance, parts, tile_rows))
    expected_pairs = [
        (fingerprints[left], fingerprints[right])
        for left, right in find_pairs_within_distance(fingerprints, max_distance)
    ]
    assert compute_expected_components(
        fingerprints, edges
    ) == compute_expected_components(fingerprints, expected_pairs)


def test_dense_cluster_produces_far_fewer_edges_than_pairs(spark):
    fingerprints = list({1 << i | 1 << j for i in range(63) for j in range(63)})
    edges_df = find_spanning_edges(
        table(spark, [(value,) for value in fingerprints], "fingerprint bigint"), 3
    )
    assert edges_df.count() < len(find_pairs_within_distance(fingerprints, 3)) / 8


def test_radius_allocation_has_minimum_cost_under_pigeonhole_constraint():
    marginal_costs = np.random.default_rng(1).exponential(size=(4, 5, 200)) ** 3
    costs = np.cumsum(marginal_costs, axis=1) - marginal_costs[:, :1]
    radii = allocate_radii(list(costs))
    assert ((radii + 1).sum(axis=0) == 4).all() and {-1, 0, 1, 2} <= set(radii.ravel())
    valid_allocations = [
        allocation for allocation in product(range(5), repeat=4) if sum(allocation) == 4
    ]
    min_costs = np.min(
        [costs[range(4), allocation].sum(axis=0) for allocation in valid_allocations],
        axis=0,
    )
    assert np.take_along_axis(costs, radii[:, None] + 1, axis=1).sum(
        axis=(0, 1)
    ) == pytest.approx(min_costs)


def test_groups_correlated_bits_and_uses_fewer_parts_for_larger_tables():
    group_ids = np.arange(64) % 4
    groups = group_correlated_bits(
        np.where(group_ids[:, None] == group_ids, -0.6, 0.01), 4
    )
    assert sorted(map(sorted, groups)) == [
        list(range(first_bit, 64, 4)) for first_bit in range(4)
    ]
    assert [choose_part_count(row_count, 3) for row_count in (10**5, 10**10)] == [4, 2]


def test_fingerprints_and_components_match_python_reference(spark, either_plan):
    rng = Random(7)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "a b c d",
        "A  B\nC D",
        generate_text(Random(0), 70_000),
    ]
    for _ in range(25):
        tokens = words(generate_text(rng, 400))
        for _ in range(rng.randrange(1, 7)):
            tokens[rng.randrange(400)] = "changed"
            texts.append(" ".join(tokens))
    rng.shuffle(texts)
    fingerprints = list(map(fingerprint_by_hand, texts))
    component_ids = compute_expected_components(
        range(len(texts)), find_pairs_within_distance(fingerprints, 3)
    )
    assert len(set(component_ids.values())) < len(set(fingerprints)) - 10
    expected = [
        (i, fingerprints[i], component_ids[i], component_ids[i] == i)
        for i in range(len(texts))
    ]
    assert_same_rows(
        find_near_duplicates(with_conflicting_columns(documents(spark, texts))),
        expected,
    )


def test_deduplication_keeps_exactly_one_row_per_group(spark, either_plan):
    text_a, text_b, text_c, text_d = (
        generate_text(Random(seed), 50) for seed in range(4)
    )
    expected_rows = [(1, text_a), (1, text_b), (3, None), (None, text_c), (9, text_d)]
    duplicate_rows = [
        (1, text_a),
        (2, text_a),
        (4, ""),
        (None, text_c),
        (None, text_d),
        (9, text_b),
    ]
    df = with_conflicting_columns(
        table(spark, expected_rows + duplicate_rows, "doc_id bigint, text string")
    )
    deduplicated_df = drop_near_duplicates(df.withColumn("fingerprint", F.lit("mine")))
    assert_columns_preserved(deduplicated_df)
    assert_same_rows(
        deduplicated_df.select("doc_id", "text", "fingerprint"),
        [(*row, "mine") for row in expected_rows],
    )


def test_supports_custom_shingle_size_and_empty_input(spark):
    text = generate_text(Random(1), 30)
    assert find_near_duplicates(
        documents(spark, [text]), 5
    ).first().fingerprint == fingerprint_by_hand(text, 5)
    assert drop_near_duplicates(documents(spark, [])).count() == 0
