from collections import defaultdict

import numpy as np
import pytest

from tallyhouse.llm.neighbours import (
    build_neighbour_graph,
    descent,
    measure_recall,
    search_neighbours,
    search_with_recall,
    seeding,
    vectors,
)
from tests.comparison import assert_same_rows, to_sorted_tuples, to_tuples
from tests.llm.corpus import table, with_conflicting_columns

EMBEDDINGS_SCHEMA = "vec_id bigint, embedding array<float>"


def find_top_k_brute_force(matrix, query, k, exclude_id=None):
    scores = (matrix.astype(float) * query).sum(axis=1)
    return [
        (int(i), scores[i])
        for i in np.argsort(-scores, kind="stable")
        if i != exclude_id
    ][:k]


def compute_recall(results_df, matrix, queries, k):
    hits_by_query = defaultdict(list)
    for query_id, rank, neighbour, score in to_sorted_tuples(results_df):
        assert rank == len(hits_by_query[query_id]) + 1 and neighbour != query_id
        assert score == pytest.approx(
            matrix[neighbour].astype(float) @ queries[query_id], abs=1e-12
        )
        hits_by_query[query_id].append((-score, neighbour))
    assert hits_by_query.keys() == queries.keys() and all(
        hits == sorted(hits) and len(hits) == k for hits in hits_by_query.values()
    )
    expected = {
        (query_id, i)
        for query_id, vector in queries.items()
        for i, _ in find_top_k_brute_force(matrix, vector, k, query_id)
    }
    return len(
        expected
        & {(query_id, i) for query_id, hits in hits_by_query.items() for _, i in hits}
    ) / len(expected)


@pytest.fixture(scope="module")
def indexed(spark):
    """Index random vectors of varying norm, of which a third are identical and some others are near-duplicates."""
    rng = np.random.default_rng(3)
    matrix = (rng.normal(size=(4500, 16)) * rng.uniform(0.7, 1.3, (4500, 1))).astype(
        np.float32
    )
    matrix[::3] = matrix[0]
    matrix[1:600:3] = matrix[1] + 0.01 * rng.normal(size=(200, 16))
    df = table(spark, list(enumerate(matrix.tolist())), EMBEDDINGS_SCHEMA)
    return matrix, df, build_neighbour_graph(with_conflicting_columns(df), degree=12)


def test_nn_descent_finds_most_true_neighbours(indexed):
    _, _, graph = indexed
    matrix = np.array(
        [
            vector
            for _, vector in to_sorted_tuples(graph.nodes.select("node", "original"))
        ]
    )
    adjacency = dict(to_tuples(graph.links))
    assert len(adjacency) == graph.size == 3001 and graph.members.count() == 4500
    assert max(map(len, adjacency.values())) <= 2 * 12 + 2
    hits = [
        i in adjacency[node]
        for node in range(300)
        for i, _ in find_top_k_brute_force(matrix, matrix[node], 5, node)
    ]
    assert np.mean(hits) >= 0.8


def test_large_graph_reaches_high_recall_within_two_iterations(spark, monkeypatch):
    calls, original_fn = [], descent._introductions
    monkeypatch.setattr(
        descent,
        "_introductions",
        lambda *args: calls.append(args) or original_fn(*args),
    )
    embeddings = np.random.default_rng(5).normal(size=(9000, 48)).astype(np.float32)
    graph = build_neighbour_graph(
        table(spark, list(enumerate(embeddings.tolist())), EMBEDDINGS_SCHEMA), degree=12
    )
    matrix = np.array(
        [
            vector
            for _, vector in to_sorted_tuples(graph.nodes.select("node", "original"))
        ]
    )
    adjacency = dict(to_tuples(graph.links))
    hits = [
        i in adjacency[node]
        for node in range(200)
        for i, _ in find_top_k_brute_force(matrix, matrix[node], 10, node)
    ]
    assert len(adjacency) == 9000 and 1 <= len(calls) <= 2 and np.mean(hits) >= 0.9


def test_oversized_cells_are_split_without_dropping_nodes(spark, monkeypatch):
    monkeypatch.setattr(seeding, "_CELL_NODES", 2)
    matrix = np.random.default_rng(6).normal(size=(60, 4)).astype(np.float32)
    nodes_df = table(
        spark, list(enumerate(matrix.tolist())), "node bigint, vector array<float>"
    )
    candidates = to_tuples(seeding.generate_seed_candidates(nodes_df, 60, 4))
    assert sorted(node for node, _, _ in candidates) == sorted([*range(60)] * 16)
    for node, neighbours, scores in candidates:
        assert node not in neighbours
        assert list(scores) == pytest.approx(
            list(matrix[list(neighbours)] @ matrix[node]), abs=1e-5
        )


def test_recall_for_indexed_vectors_across_many_small_tasks(
    indexed, as_if_large, monkeypatch
):
    monkeypatch.setattr(vectors, "_VECTOR_BYTES_PER_TASK", 1 << 20)
    matrix, df, graph = indexed
    queries_df = df.filter("vec_id % 20 = 0")
    results_df = search_neighbours(graph, queries_df, k=10, beam=48)
    recall = compute_recall(
        results_df, matrix, {i: matrix[i] for i in range(0, 4500, 20)}, 10
    )
    assert recall >= 0.95
    assert measure_recall(
        graph, queries_df, results_df, 10, sampled_queries=1000
    ) == pytest.approx(recall)
    assert measure_recall(
        graph, queries_df, results_df.filter("rank <= 5"), 10
    ) == pytest.approx(0.5, abs=0.02)


def test_beam_widens_until_unseen_queries_reach_min_recall(spark, indexed, caplog):
    matrix, _, graph = indexed
    queries = dict(
        enumerate(
            np.random.default_rng(4).normal(size=(60, 16)).astype(np.float32),
            start=10_000,
        )
    )
    queries_df = table(
        spark,
        [(query_id, vector.tolist()) for query_id, vector in queries.items()],
        EMBEDDINGS_SCHEMA,
    )
    with caplog.at_level("INFO", "tallyhouse"):
        assert (
            compute_recall(
                search_with_recall(graph, queries_df, k=10, min_recall=0.99, beam=22),
                matrix,
                queries,
                10,
            )
            >= 0.99
        )
    assert "A beam of 44" in caplog.text


def test_ignores_invalid_vectors_and_breaks_ties_by_lowest_id(spark):
    valid_rows = [
        (5, [1, 0]),
        (5, [1, 0]),
        (3, [1, 0]),
        (-4, [1, 9]),
        (7, [-2, 0]),
        (8, [2.0**120, 0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0, -0.0],
        [1, None],
        [float("nan"), 1],
        [1, float("-inf")],
        [1, 2, 3],
    ]
    df = table(
        spark,
        [*valid_rows, *enumerate(invalid_vectors, start=10), (None, [1, 1])],
        EMBEDDINGS_SCHEMA,
    )
    results_df = search_neighbours(
        build_neighbour_graph(df), df.filter("vec_id = 5 OR vec_id >= 10"), k=20
    )
    assert_same_rows(
        results_df,
        [(5, 1, 8, 2.0**120), (5, 2, -4, 1.0), (5, 3, 3, 1.0), (5, 4, 7, -2.0)],
    )


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]], ids=["no rows", "only the query"])
def test_search_without_candidates_returns_no_rows(spark, rows):
    graph = build_neighbour_graph(table(spark, rows, EMBEDDINGS_SCHEMA))
    queries_df = table(spark, [(0, [1.0])], EMBEDDINGS_SCHEMA)
    results_df = search_neighbours(graph, queries_df, k=3)
    assert (
        results_df.columns == ["query_id", "rank", "vec_id", "score"]
        and results_df.count() == 0
    )
    assert measure_recall(graph, queries_df, results_df, 3) == 1
