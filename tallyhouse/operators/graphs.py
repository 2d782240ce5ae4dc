"""Graph algorithms built on iterative joins. Each iteration is staged to truncate lineage and survive executor loss."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.grouping import union_all
from tallyhouse.operators.joins import (
    Lookup,
    join_many_to_many,
    lookup,
    lookup_all,
    bloom_semi_join,
)
from tallyhouse.operators.sizing import is_broadcastable
from tallyhouse.session import run_in_parallel
from tallyhouse.sources.scratch import stage

_SHORTCUTS_PER_EDGE = 8
_SHORTCUTS_ALWAYS_ALLOWED = 1_000_000


def connected_components(pairs: DataFrame) -> DataFrame:
    """Label each linked ``node`` in ``pairs`` with its ``component``, identified by one of the component's nodes.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): every node merges into the neighbour
    with the lowest hash, which shrinks both chains and stars by a constant factor per iteration.
    """
    edges = stage(_to_undirected_edges(pairs), "edges")
    merges: list[DataFrame] = []
    while not merges or not edges.isEmpty():
        min_endpoint = F.least(
            *(
                F.struct(
                    F.xxhash64(F.lit(len(merges)), endpoint),
                    F.col(endpoint).alias("node"),
                )
                for endpoint in "ab"
            )
        )
        candidates = edges.select(
            F.explode(F.array("a", "b")).alias("node"), min_endpoint.alias("choice")
        )
        merge_df = stage(
            candidates.groupBy("node").agg(F.min("choice")["node"].alias("component")),
            "merges",
        )
        merges.append(merge_df)
        relabelled_edges = lookup_all(
            edges,
            *(
                Lookup(merge_df.toDF(endpoint, f"new_{endpoint}"), endpoint)
                for endpoint in "ab"
            ),
        )
        edges = stage(
            _to_undirected_edges(relabelled_edges.select("new_a", "new_b")), "edges"
        )

    # Resolve the last (smallest) merges first so that each large table is joined only once.
    later_merges: list[DataFrame] = []
    for merge_df in reversed(merges[1:]):
        later_merges = (
            [merge_df, *later_merges]
            if is_broadcastable(merge_df)
            else [stage(_apply_merges(merge_df, later_merges), "merges")]
        )
    return stage(_apply_merges(merges[0], later_merges), "components")


def hops_from_roots(directed_edges: DataFrame) -> DataFrame:
    """Return the minimum ``hops`` from each ``root`` (a node with no incoming edges) to every reachable ``node``.

    Runs a breadth-first search that doubles its stride each iteration using a table of shortcut edges.
    That table can grow quadratically around high-degree nodes, so its next size is computed first and
    the stride stops doubling once that would exceed the row budget. There is no depth limit.
    """
    edges = stage(
        directed_edges.toDF("via", "node")
        .filter(F.col("via") != F.col("node"))
        .distinct(),
        "edges",
    )
    non_roots = (
        edges.select(F.col("node").alias("via"))
        .distinct()
        .withColumn("inner", F.lit(True))
    )
    edges = stage(lookup(edges, non_roots, "via").withColumn("hops", F.lit(1)), "edges")
    budget = max(_SHORTCUTS_PER_EDGE * edges.count(), _SHORTCUTS_ALWAYS_ALLOWED)

    frontier = edges.filter(F.col("inner").isNull()).select(
        F.col("via").alias("root"), "node", "hops"
    )
    shortcuts = edges.filter("inner").drop("inner")
    reached = [frontier]
    depth = 1
    stride = 1
    is_doubling = True
    while not frontier.isEmpty():
        newly_reached, next_shortcuts = run_in_parallel(
            directed_edges.sparkSession,
            partial(_advance_frontier, frontier, depth, shortcuts, reached),
            (
                partial(_double_shortcuts, shortcuts, stride, budget)
                if is_doubling
                else lambda: None
            ),
        )
        reached.append(newly_reached)
        depth += stride
        frontier = newly_reached.filter(F.col("hops") == depth)
        if is_doubling := next_shortcuts is not None:
            shortcuts, stride = next_shortcuts, 2 * stride
    return union_all(*reached)


def _to_undirected_edges(pairs: DataFrame) -> DataFrame:
    ordered_pairs = pairs.select(
        F.least(*pairs.columns).alias("a"), F.greatest(*pairs.columns).alias("b")
    )
    return ordered_pairs.filter(F.col("a") != F.col("b")).distinct()


def _apply_merges(labels: DataFrame, merges: Sequence[DataFrame]) -> DataFrame:
    for merge_df in merges:
        joined_df = lookup(labels, merge_df.toDF("component", "moved_to"), "component")
        labels = joined_df.select(
            "node", F.coalesce("moved_to", "component").alias("component")
        )
    return labels


def _extend_paths(paths: DataFrame, length: int, shortcuts: DataFrame) -> DataFrame:
    """Extend (start, end, hops) paths, all of the given ``length``, by every shortcut from their end node."""
    start_column, end_column, _ = paths.columns
    endpoints = paths.select(
        F.col(start_column).alias("start"), F.col(end_column).alias("via")
    )
    extended_paths = join_many_to_many(shortcuts, endpoints, "via")
    return extended_paths.select(
        F.col("start").alias(start_column),
        "node",
        (F.col("hops") + length).alias("hops"),
    )


def _advance_frontier(
    frontier: DataFrame, depth: int, shortcuts: DataFrame, reached: Sequence[DataFrame]
) -> DataFrame:
    candidates = _extend_paths(frontier, depth, shortcuts)
    visited = union_all(*reached)
    if not is_broadcastable(visited):
        # Shuffle only the visited rows that might match a candidate.
        candidates = stage(candidates, "candidates")
        visited = bloom_semi_join(visited, candidates, ["root", "node"])
    shortest_paths = (
        union_all(candidates, visited)
        .groupBy("root", "node")
        .agg(F.min("hops").alias("hops"))
    )
    return stage(shortest_paths.filter(F.col("hops") > depth), "reached")


def _double_shortcuts(
    shortcuts: DataFrame, stride: int, budget: int
) -> DataFrame | None:
    """Return the shortest paths of up to ``2 * stride`` hops, or None if the join would exceed ``budget`` rows."""
    longest_shortcuts = shortcuts.filter(F.col("hops") == stride)
    endpoints = union_all(
        longest_shortcuts.select(
            F.col("node").alias("via"), F.lit(1.0).alias("arriving")
        ),
        shortcuts.select("via", F.lit(1.0).alias("leaving")),
    )
    path_counts = endpoints.groupBy("via").agg(
        (F.sum("arriving") * F.sum("leaving")).alias("paths")
    )
    if (path_counts.agg(F.sum("paths")).first()[0] or 0) > budget:
        return None
    paths = union_all(
        shortcuts, _extend_paths(longest_shortcuts, stride, shortcuts)
    ).filter(F.col("via") != F.col("node"))
    return stage(
        paths.groupBy("via", "node").agg(F.min("hops").alias("hops")), "shortcuts"
    )
