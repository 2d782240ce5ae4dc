"""Batched greedy beam search over a nearest-neighbour graph.

Each query keeps a beam of the best nodes seen so far. Each iteration expands the newly added nodes
of all queries in a single join. The graph is never broadcast or loaded into a single task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.batches import chunk_by_size
from tallyhouse.llm.neighbours.descent import NeighbourGraph
from tallyhouse.llm.neighbours.lists import (
    NODE_BITS,
    CANDIDATES_SCHEMA,
    to_list_table,
    select_top_candidates,
    init_neighbour_lists,
    flatten_lists,
    merge_candidates,
    score_threshold,
)
from tallyhouse.llm.neighbours.vectors import (
    VectorTable,
    fetch_vectors,
    scale_to_float32,
    max_abs_component,
    clean_vectors,
    vectors_per_task,
)
from tallyhouse.operators.grouping import union_all
from tallyhouse.operators.joins import lookup
from tallyhouse.sources.scratch import release, stage

BEAM_WIDTH = 128

_ENTRY_POINTS = 8
# Number of node slices. Each query group runs one task per slice, so it never fetches a vector twice.
_SLICES = 16
_PAIRS_PER_TASK = 1_500_000
_PAIRS_PER_BATCH = 4096


def search_neighbours(
    graph: NeighbourGraph,
    queries: DataFrame,
    k: int,
    beam: int = BEAM_WIDTH,
    convergence_threshold: float = 0.02,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Return the approximate top ``k`` rows per query: ``query_id``, 1-based ``rank``, row id and ``score``.

    The score is the inner product of the original vectors in double precision, and ties go to the
    smaller id. A search starts from a few random nodes. If the query's id is in the index, it also
    starts from that row, which is excluded from the results. It stops once an iteration updates at
    most ``convergence_threshold`` of the beams. A wider ``beam`` improves recall at a higher cost.

    Queries are validated like indexed rows, and invalid ones return no results. A query with fewer
    than ``k`` candidates returns them all. The result is empty if ``queries`` or the graph is empty.
    """
    if k < 1 or convergence_threshold < 0:
        raise ValueError("k must be positive, and settled_share not negative")
    beam = max(beam, 2 * (k + 1))
    valid_queries = clean_vectors(queries, id_column, vector_column).filter(
        F.size("original") == graph.dimension
    )
    with_scale = valid_queries.filter(F.lit(graph.size > 0)).withColumn(
        "scale", F.explode(F.array(max_abs_component("original")))
    )
    search_columns = {
        "node": F.monotonically_increasing_id(),
        "vector": scale_to_float32("original", F.col("scale")),
    }
    query_nodes = stage(with_scale.withColumns(search_columns), "queries")
    num_groups = _choose_query_group_count(graph, query_nodes.count(), beam)
    links = stage(graph.links.toDF("via", "members"), "links")

    beams = init_neighbour_lists(query_nodes)
    frontier = _select_entry_points(graph, query_nodes)
    update_rate = float("inf")
    while update_rate > convergence_threshold:
        query_state = query_nodes.select("node", "vector").join(
            beams.select("node", score_threshold(beam)), "node"
        )
        requests = stage(
            _build_vector_requests(lookup(frontier, links, "via", "inner"), num_groups),
            "requests",
        )
        beams, update_rate = merge_candidates(
            beams,
            _score_candidates(requests, query_state, graph.nodes, beam, num_groups),
            beam,
            num_groups,
        )
        release(requests)
        edges = beams.select("node", F.inline(F.arrays_zip("neighbours", "fresh")))
        frontier = edges.filter("fresh").select(
            "node", F.col("neighbours").alias("via")
        )
    return _rerank_top_k(graph, query_nodes, beams, k).withColumnRenamed(
        "id", id_column
    )


def _choose_query_group_count(
    graph: NeighbourGraph, num_queries: int, beam: int
) -> int:
    """Use as few query groups as task memory allows, since each group fetches the vectors again."""
    max_vectors = vectors_per_task(graph.dimension)
    pairs_per_task = (
        _PAIRS_PER_TASK
        if graph.size <= _SLICES * max_vectors
        else min(_PAIRS_PER_TASK, max_vectors)
    )
    return max(
        1, -(-num_queries * beam * 2 * (graph.degree + 1) // (_SLICES * pairs_per_task))
    )


def _select_entry_points(graph: NeighbourGraph, query_nodes: DataFrame) -> DataFrame:
    random_nodes = (
        F.pmod(F.xxhash64("id", F.lit(salt)), max(graph.size, 1))
        for salt in range(_ENTRY_POINTS)
    )
    with_own_node = query_nodes.select("id", "node").join(
        graph.members.withColumnRenamed("node", "own"), "id", "left"
    )
    return with_own_node.select(
        "node", F.explode(F.array_compact(F.array("own", *random_nodes))).alias("via")
    )


def _build_vector_requests(frontier_links: DataFrame, num_groups: int) -> DataFrame:
    """Return the distinct neighbours of the frontier for each query and slice."""

    def split_by_slice(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch["members"].value_lengths().to_numpy()
            for chunk in (
                batch[span] for span in chunk_by_size(sizes, _PAIRS_PER_TASK)
            ):
                row_idx = chunk["members"].value_parent_indices().to_numpy()
                members = chunk["members"].flatten().to_numpy()
                packed_keys = np.sort(
                    (row_idx * _SLICES + members % _SLICES) << NODE_BITS | members
                )
                request_idx, members = np.divmod(
                    packed_keys[np.diff(packed_keys, prepend=-1) != 0], 1 << NODE_BITS
                )
                lists = to_list_table(
                    np.repeat(chunk["node"].to_numpy(), _SLICES),
                    request_idx,
                    members=members,
                )
                yield from lists.append_column(
                    "slice", [np.tile(np.arange(_SLICES), len(chunk))]
                ).to_batches()

    # Repartition first to skip map-side aggregation: building and merging partial lists would not shrink the shuffle.
    by_query = (
        frontier_links.select("node", "members").repartition("node").groupBy("node")
    )
    candidates = by_query.agg(F.flatten(F.collect_list("members")).alias("members"))
    sliced = candidates.mapInArrow(
        split_by_slice, "node bigint, members array<bigint>, slice bigint"
    )
    return sliced.select(_task_id(num_groups), "node", "members")


def _task_id(num_groups: int) -> Column:
    return (F.pmod(F.xxhash64("node"), num_groups) * _SLICES + F.col("slice")).alias(
        "task"
    )


def _score_candidates(
    requests: DataFrame,
    query_state: DataFrame,
    nodes: DataFrame,
    beam: int,
    num_groups: int,
) -> DataFrame:
    """Score each query's requested nodes and return the best of those above the lowest score in its beam."""

    def score_task(task_inputs: pa.Table, fetched: pa.Table) -> pa.Table:
        queries = VectorTable(task_inputs.filter(pc.field("vector").is_valid()))
        results = [
            (np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.float32))
        ]
        if len(fetched):
            candidates = VectorTable(fetched)
            thresholds = queries.rows["to_beat"].to_numpy()
            row_idx, members = flatten_lists(task_inputs["members"])
            query_positions = queries.places(task_inputs["node"].to_numpy())
            for start in range(0, len(members), _PAIRS_PER_BATCH):
                span = slice(start, start + _PAIRS_PER_BATCH)
                query_idx = query_positions[row_idx[span]]
                candidate_idx = candidates.places(members[span])
                scores = np.einsum(
                    "ij,ij->i",
                    queries.vectors[query_idx],
                    candidates.vectors[candidate_idx],
                )
                is_better = scores > thresholds[query_idx]
                results.append(
                    (
                        query_idx[is_better],
                        candidates.nodes[candidate_idx[is_better]],
                        scores[is_better],
                    )
                )
        return select_top_candidates(queries.nodes, results, beam)

    replicated_state = query_state.withColumn(
        "slice", F.explode(F.sequence(F.lit(0), F.lit(_SLICES - 1)))
    )
    task_inputs = union_all(
        requests, replicated_state.select(_task_id(num_groups), *query_state.columns)
    )
    fetched = fetch_vectors(requests, nodes.select("node", "vector"))
    return (
        task_inputs.groupBy("task")
        .cogroup(fetched.groupBy("task"))
        .applyInArrow(score_task, CANDIDATES_SCHEMA)
    )


def _rerank_top_k(
    graph: NeighbourGraph, query_nodes: DataFrame, beams: DataFrame, k: int
) -> DataFrame:
    """Rerank the top nodes of each beam by exact score and map them back to row ids."""
    shortlist = beams.join(query_nodes, "node").select(
        F.col("id").alias("query_id"),
        F.col("original").alias("query"),
        F.explode(F.slice("neighbours", 1, 2 * (k + 1))).alias("node"),
    )
    products = F.zip_with(
        "query",
        "original",
        lambda left, right: left.cast("double") * right.cast("double"),
    )
    score = F.aggregate(
        products, F.lit(0.0), lambda total, product: total + product
    ).alias("score")
    scored = lookup(shortlist, graph.nodes.drop("vector"), "node", "inner").select(
        "query_id", "node", score
    )

    # Identical vectors tie, so only a node's k + 1 smallest ids can reach the top k (one may be the query's own).
    member_rank = F.row_number().over(Window.partitionBy("node").orderBy("id"))
    top_members = (
        graph.members.withColumn("turn", member_rank)
        .filter(F.col("turn") <= k + 1)
        .drop("turn")
    )
    candidates = lookup(
        stage(scored, "scored"),
        top_members,
        "node",
        "inner",
        F.col("id") != F.col("query_id"),
    )
    rank = (
        F.row_number()
        .over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
        .alias("rank")
    )
    return candidates.select("query_id", rank, "id", "score").filter(F.col("rank") <= k)
