"""Build a k-NN graph with NN-descent (Dong, Charikar and Li, 2011), using neighbours of neighbours as candidates.

Each iteration joins the graph with its reverse to form each node's neighbourhood, joins in the
members' vectors, and scores the members pairwise. Neighbourhood size is bounded, so an iteration is
linear in the number of nodes. Every iteration is materialised, so it survives executor loss.
Small graphs are initialised with random neighbours, and large ones with candidates from ``seeding``.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.neighbours.lists import (
    CANDIDATES_SCHEMA,
    select_top_candidates,
    init_neighbour_lists,
    flatten_lists,
    merge_candidates,
    score_threshold,
)
from tallyhouse.llm.neighbours.seeding import generate_seed_candidates
from tallyhouse.llm.neighbours.vectors import (
    VectorTable,
    fetch_vectors,
    scale_to_float32,
    max_abs_component,
    clean_vectors,
    vectors_per_task,
)
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.ordering import number_rows
from tallyhouse.sources.scratch import release, stage

_CANDIDATES_PER_LOCAL_JOIN = 4
_LOCAL_JOINS_PER_BATCH = 128
_MIN_NODES_PER_TASK = 1024
_MIN_NODES_FOR_SEEDING = 8192


@dataclass(frozen=True)
class NeighbourGraph:
    """A graph index in three tables. Identical vectors share a node, so duplicates cannot displace other neighbours.

    ``nodes``: each ``node`` from 0 to ``size - 1`` with its ``original`` and its scaled ``vector``.
    ``members``: maps each ``id`` to its ``node``. ``links``: each ``node`` with its adjacency list in ``members``.
    """

    nodes: DataFrame
    members: DataFrame
    links: DataFrame
    size: int
    dimension: int
    degree: int


def build_neighbour_graph(
    rows: DataFrame,
    degree: int = 32,
    settled_share: float = 0.1,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> NeighbourGraph:
    """Index all valid rows, refining lists of ``degree`` neighbours until at most ``settled_share`` of entries change.

    A row is excluded if its id or vector is null, or if the vector is zero, contains a null or
    non-finite value, or does not have the most common dimension. Rows are deduplicated by id. Other
    columns are ignored, and empty input produces an empty graph.
    """
    if degree < 1 or settled_share < 0:
        raise ValueError("degree must be positive, and settled_share not negative")
    valid_rows = stage(clean_vectors(rows, id_column, vector_column), "vectors")
    dimension_stats = valid_rows.groupBy(F.size("original").alias("dimension")).agg(
        F.count("*"), F.max(max_abs_component("original"))
    )
    dimension, _, scale = dimension_stats.orderBy(
        F.desc(dimension_stats[1]), "dimension"
    ).first() or (1, 0, 1.0)
    valid_rows = valid_rows.filter(F.size("original") == dimension).withColumn(
        "digest", F.xxhash64("original")
    )

    # Sorting by digest randomises the node order and avoids comparing whole vectors.
    vector_key = ["digest", "original"]
    numbered = number_rows(
        valid_rows.select(vector_key).distinct(), vector_key, "node", start=0
    )
    nodes = stage(
        numbered.select(
            "node",
            "original",
            scale_to_float32("original", F.lit(scale)).alias("vector"),
        )
    )
    members = stage(
        lookup(valid_rows, numbered, vector_key).select("id", "node"), "members"
    )
    size = nodes.count()
    parallelism = min(
        rows.sparkSession.sparkContext.defaultParallelism, size // _MIN_NODES_PER_TASK
    )
    tasks = max(
        1, parallelism, -(-size * (2 * degree + 1) // vectors_per_task(dimension))
    )

    lists = init_neighbour_lists(nodes)
    update_rate = float("inf")
    if size < _MIN_NODES_FOR_SEEDING:
        neighbourhoods = _init_random_neighbourhoods(nodes, size, degree)
    else:
        lists, _ = merge_candidates(
            lists, generate_seed_candidates(nodes, size, dimension), degree, tasks
        )
        neighbourhoods = stage(_build_neighbourhoods(lists, degree), "neighbourhoods")
    while update_rate > settled_share:
        node_vectors = nodes.select("node", "vector").join(
            lists.select("node", score_threshold(degree)), "node"
        )
        lists, update_rate = merge_candidates(
            lists,
            _introductions(neighbourhoods, node_vectors, degree, tasks),
            degree,
            tasks,
        )
        release(neighbourhoods)
        neighbourhoods = stage(_build_neighbourhoods(lists, degree), "neighbourhoods")
    release(lists)
    # Node ids are random, so linking to the next id adds a long-range edge. These edges form a ring through every node.
    links = F.array_union("members", F.array(_node_at_offset(1, size))).alias("members")
    return NeighbourGraph(
        nodes, members, neighbourhoods.select("node", links), size, dimension, degree
    )


def _node_at_offset(offset: int, size: int) -> Column:
    return (F.col("node") + offset) % max(size, 1)


def _init_random_neighbourhoods(nodes: DataFrame, size: int, degree: int) -> DataFrame:
    max_offset = max(size - 1, 0)
    offsets = [
        0,
        *(
            1
            + np.random.default_rng(0).choice(
                max_offset, min(max_offset, 2 * degree), replace=False
            )
        ).tolist(),
    ]
    members = F.array(*(_node_at_offset(offset, size) for offset in offsets))
    return nodes.select(
        "node",
        members.alias("members"),
        F.array_repeat(F.lit(True), len(offsets)).alias("fresh"),
    )


def _build_neighbourhoods(lists: DataFrame, degree: int) -> DataFrame:
    """Collect each node, its neighbours and up to ``degree`` reverse neighbours into ``members``."""
    edges = lists.select(
        F.col("node").alias("member"), F.inline(F.arrays_zip("neighbours", "fresh"))
    )
    reverse_edges = edges.withColumnRenamed("neighbours", "node")
    # Spark also applies this limit before the shuffle, so no single task receives all of a hub node's edges.
    rank = F.row_number().over(
        Window.partitionBy("node").orderBy(F.xxhash64("node", "member"))
    )
    sampled = reverse_edges.withColumn("turn", rank).filter(F.col("turn") <= degree)
    reverse_neighbours = sampled.groupBy("node").agg(
        F.collect_list(F.struct("member", "fresh")).alias("admirers")
    )
    return lists.join(reverse_neighbours, "node", "left").select(
        "node",
        F.concat(
            F.array("node"), "neighbours", F.coalesce("admirers.member", F.array())
        ).alias("members"),
        F.concat(
            F.array(F.lit(False)), "fresh", F.coalesce("admirers.fresh", F.array())
        ).alias("fresh"),
    )


def _introductions(
    meetings: DataFrame, known: DataFrame, degree: int, tasks: int
) -> DataFrame:
    """Run the local join: for each neighbourhood member, propose other members that outscore its worst neighbour.

    ``meetings`` holds the neighbourhoods, and ``known`` holds each node's vector and score threshold.
    """

    def run_local_join(meetings: pa.Table, fetched: pa.Table) -> pa.Table:
        vector_table = VectorTable(fetched)
        thresholds = vector_table.rows["to_beat"].to_numpy()
        sizes = meetings["members"].combine_chunks().value_lengths().to_numpy()
        is_member = (
            np.arange(max(sizes.max(), _CANDIDATES_PER_LOCAL_JOIN)) < sizes[:, None]
        )
        indices = np.zeros(is_member.shape, np.int64)
        is_new = np.zeros(is_member.shape, bool)
        indices[is_member], is_new[is_member] = (
            vector_table.places(flatten_lists(meetings["members"])[1]),
            flatten_lists(meetings["fresh"])[1],
        )
        # Pad short neighbourhoods with the centre node, which is always first.
        indices = np.where(is_member, indices, indices[:, :1])
        candidates = []
        for start in range(0, len(indices), _LOCAL_JOINS_PER_BATCH):
            batch = indices[start : start + _LOCAL_JOINS_PER_BATCH]
            batch_is_new = is_new[start : start + _LOCAL_JOINS_PER_BATCH]
            vectors = vector_table.vectors[batch]
            is_new_pair = (batch_is_new[:, :, None] | batch_is_new[:, None, :]) & (
                batch[:, :, None] != batch[:, None, :]
            )
            scores = np.where(
                is_new_pair, vectors @ vectors.transpose(0, 2, 1).copy(), -np.inf
            )
            top_k_cutoff = np.sort(scores, axis=2)[
                :, :, -_CANDIDATES_PER_LOCAL_JOIN, None
            ]
            row, src, dst = np.nonzero(
                (scores >= top_k_cutoff) & (scores > thresholds[batch][:, :, None])
            )
            candidates.append(
                (
                    batch[row, src],
                    vector_table.nodes[batch[row, dst]],
                    scores[row, src, dst],
                )
            )
        return select_top_candidates(vector_table.nodes, candidates, degree)

    requests = meetings.select(
        (F.col("node") % tasks).alias("task"), "members", "fresh"
    )
    fetched = fetch_vectors(requests, known)
    return (
        requests.groupBy("task")
        .cogroup(fetched.groupBy("task"))
        .applyInArrow(run_local_join, CANDIDATES_SCHEMA)
    )
