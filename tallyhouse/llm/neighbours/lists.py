"""Running top-k neighbour lists, used for both graph nodes and queries.

Each row has a ``node``, its ``neighbours`` and their ``scores`` in descending score order, and a
``fresh`` flag per entry, set if the entry was added in the latest iteration and is not yet expanded.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.batches import sizes_to_offsets, concat_ranges
from tallyhouse.sources.scratch import release, stage

CANDIDATES_SCHEMA = "node bigint, neighbours array<bigint>, scores array<float>"
# Low bits of a packed sort key, holding a node id and a flag. The high bits hold the list's index within its task.
NODE_BITS = 41


def init_neighbour_lists(nodes: DataFrame) -> DataFrame:
    dtypes = {"neighbours": "bigint", "scores": "float", "fresh": "boolean"}
    return nodes.select(
        "node",
        *(
            F.array().cast(f"array<{dtype}>").alias(name)
            for name, dtype in dtypes.items()
        ),
    )


def score_threshold(k: int) -> Column:
    return F.coalesce(F.get("scores", k - 1), F.lit(float("-inf")).cast("float")).alias(
        "to_beat"
    )


def merge_candidates(
    lists: DataFrame, candidates: DataFrame, k: int, num_tasks: int
) -> tuple[DataFrame, float]:
    """Merge candidates into the top-``k`` lists. Return the staged lists and the fraction of entries that are new."""

    def merge(existing: pa.Table, incoming: pa.Table) -> pa.Table:
        nodes = np.sort(existing["node"].to_numpy())
        combined = pa.concat_tables(
            [existing.drop_columns("fresh"), incoming], promote_options="permissive"
        )
        row_indices, neighbours = flatten_lists(combined["neighbours"])
        list_indices = np.searchsorted(nodes, combined["node"].to_numpy())[row_indices]
        scores = flatten_lists(combined["scores"])[1]
        is_new = row_indices >= len(existing)
        top_k = top_k_indices(list_indices, neighbours, scores, k, is_new)
        return to_list_table(
            nodes,
            list_indices[top_k],
            neighbours=neighbours[top_k],
            scores=scores[top_k],
            fresh=is_new[top_k],
        )

    task = F.pmod(F.xxhash64("node"), num_tasks)
    cogrouped = (
        lists.withColumn("task", task)
        .groupBy("task")
        .cogroup(candidates.withColumn("task", task).groupBy("task"))
    )
    merged = stage(
        cogrouped.applyInArrow(merge, f"{CANDIDATES_SCHEMA}, fresh array<boolean>"),
        "lists",
    )
    release(lists)
    (update_rate,) = merged.agg(
        F.try_divide(
            F.sum(F.size(F.array_remove("fresh", False))), F.sum(F.size("fresh"))
        )
    ).first()
    return merged, update_rate or 0.0


def top_k_indices(
    list_indices: np.ndarray,
    neighbours: np.ndarray,
    scores: np.ndarray,
    k: int,
    is_new: np.ndarray | bool = False,
) -> np.ndarray:
    """Return the indices of each list's top ``k`` distinct neighbours, ordered by list and descending score.

    Deduplication keeps an existing entry over a new one.
    """
    pair_keys = list_indices << NODE_BITS | neighbours << 1 | is_new
    order = np.argsort(pair_keys)
    distinct = order[np.diff(pair_keys[order] >> 1, prepend=-1) != 0]
    score_bits = scores[distinct].view(np.int32).astype(np.int64)
    sortable_scores = np.where(score_bits < 0, -(score_bits & 0x7FFFFFFF), score_bits)
    ranked = distinct[np.argsort((list_indices[distinct] << 32) - sortable_scores)]
    counts = np.bincount(list_indices[ranked])
    return ranked[concat_ranges(sizes_to_offsets(counts)[:-1], np.minimum(counts, k))]


def select_top_candidates(
    nodes: np.ndarray, batches: list[tuple[np.ndarray, ...]], k: int
) -> pa.Table:
    """Reduce batches of (index into ``nodes``, neighbour, score) to the top ``k`` per node to limit shuffle size."""
    list_indices, neighbours, scores = map(np.concatenate, zip(*batches))
    top_k = top_k_indices(list_indices, neighbours, scores, k)
    node_indices, list_indices = np.unique(list_indices[top_k], return_inverse=True)
    return to_list_table(
        nodes[node_indices],
        list_indices,
        neighbours=neighbours[top_k],
        scores=scores[top_k],
    )


def to_list_table(
    nodes: np.ndarray, list_indices: np.ndarray, **columns: np.ndarray
) -> pa.Table:
    offsets = sizes_to_offsets(np.bincount(list_indices, minlength=len(nodes)))
    return pa.table(
        {
            "node": nodes,
            **{
                name: pa.ListArray.from_arrays(offsets, values)
                for name, values in columns.items()
            },
        }
    )


def flatten_lists(lists: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the parent row index and value of every list element."""
    combined = lists.combine_chunks()
    return combined.value_parent_indices().to_numpy(), combined.flatten().to_numpy(
        zero_copy_only=False
    )
