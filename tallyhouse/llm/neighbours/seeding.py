"""Seed each node's neighbour list so that the number of NN-descent iterations does not grow with the graph.

A sample of nodes serves as pivots. Each node is assigned to the cells of its most similar pivots by
direction, and its top matches in each become candidates. Cells per node and cell size are both bounded.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.neighbours.lists import CANDIDATES_SCHEMA, to_list_table
from tallyhouse.llm.neighbours.vectors import VectorTable
from tallyhouse.sources.scratch import stage

_CELLS_PER_NODE = 16
_CANDIDATES_PER_CELL = 12
_CELL_NODES = 4096
_MIN_PIVOTS = 1024
_PIVOT_BYTES = 8 << 20
_LANES = 256
_NODES_PER_BATCH = 128


def generate_seed_candidates(nodes: DataFrame, size: int, dimension: int) -> DataFrame:
    """For each of the ``size`` nodes, return the top candidates among the nodes that share a cell with it."""
    num_pivots = max(
        _MIN_PIVOTS,
        min(size * _CELLS_PER_NODE // _CELL_NODES, _PIVOT_BYTES // (4 * dimension)),
    )
    assigned = stage(_assign_cells(nodes.select("node", "vector"), num_pivots), "cells")
    cell_members = assigned.select("node", "vector", F.explode("cells").alias("cell"))
    # Salt oversized cells to limit skew. There is only one count per pivot, so they are safe to broadcast.
    part_counts = cell_members.groupBy("cell").agg(
        F.ceil(F.count("*") / (2 * _CELL_NODES)).alias("parts")
    )
    salted = cell_members.join(F.broadcast(part_counts), "cell").withColumn(
        "part", F.pmod(F.xxhash64("node", "cell"), "parts")
    )
    return (
        salted.drop("parts")
        .groupBy("cell", "part")
        .applyInArrow(_find_cell_candidates, CANDIDATES_SCHEMA)
    )


def _assign_cells(nodes: DataFrame, num_pivots: int) -> DataFrame:
    # Node ids are assigned randomly, so the lowest ids form a random sample.
    sample = VectorTable(nodes.filter(F.col("node") < num_pivots).toArrow()).vectors
    centroid = sample.mean(axis=0)
    norms = np.linalg.norm(sample - centroid, axis=1)
    directions = (sample - centroid).T / np.where(norms > 0, norms, 1)
    cells_per_node = min(_CELLS_PER_NODE, len(sample))

    def assign_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _NODES_PER_BATCH):
                chunk = batch[start : start + _NODES_PER_BATCH]
                projections = (
                    chunk["vector"].flatten().to_numpy().reshape(len(chunk), -1)
                    - centroid
                ) @ directions
                cells = np.argpartition(projections, -cells_per_node, axis=1)[
                    :, -cells_per_node:
                ].ravel()
                yield chunk.append_column(
                    "cells",
                    pa.ListArray.from_arrays(
                        np.arange(len(chunk) + 1) * cells_per_node, cells
                    ),
                )

    return nodes.mapInArrow(
        assign_partition, "node bigint, vector array<float>, cells array<bigint>"
    )


def _find_cell_candidates(cell: pa.Table) -> pa.Table:
    """Find each node's approximate top matches in a cell, ranking only per-lane maxima rather than every score."""
    members, size = VectorTable(cell), len(cell)
    num_lanes = min(_LANES, size)
    num_candidates = min(_CANDIDATES_PER_CELL, size - 1)
    padded_vectors = np.pad(members.vectors, ((0, -size % num_lanes), (0, 0))).T.copy()
    results = []
    for start in range(0, size, _NODES_PER_BATCH):
        scores = members.vectors[start : start + _NODES_PER_BATCH] @ padded_vectors
        row_idx = np.arange(len(scores))[:, None]
        scores[:, size:] = scores[row_idx, start + row_idx] = -np.inf
        lane_scores = scores.reshape(len(scores), -1, num_lanes)
        lane_maxima = lane_scores.max(axis=1)
        top_lanes = np.argpartition(-lane_maxima, num_candidates, axis=1)[
            :, :num_candidates
        ]
        results.append(
            (
                (
                    lane_scores[row_idx, :, top_lanes].argmax(axis=2) * num_lanes
                    + top_lanes
                ).ravel(),
                lane_maxima[row_idx, top_lanes].ravel(),
            )
        )
    indices, scores = map(np.concatenate, zip(*results))
    return to_list_table(
        members.nodes,
        np.repeat(np.arange(size), num_candidates),
        neighbours=members.nodes[indices],
        scores=scores,
    )
