"""Hamming distance self-join on 64-bit fingerprints, using the generalised pigeonhole principle (Qin et al., 2018).

Split the bits into parts and give part i a radius r(i) of -1 or more, such that the r(i) + 1 sum to
``max_distance + 1``. Two fingerprints within ``max_distance`` are then within r(i) in some part i.
Any such allocation finds all matches, so each fingerprint uses its cheapest one: it skips the
parts where its value is frequent and probes a larger radius in the others.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.batches import concat_ranges, chunk_by_size
from tallyhouse.llm.hypergeometric import split_evenly
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.sizing import get_shuffle_partitions
from tallyhouse.sources.scratch import stage

BITS = 64
# Shuffling one probe takes about as long as verifying this many candidates.
_PROBE_COST = 100
_HISTOGRAM_BITS = 16
_ROWS_PER_BATCH = 250_000
_PAIRS_PER_BATCH = 1_000_000


@dataclass(frozen=True)
class BitPartition:
    """A subset of bit positions, split into blocks small enough for a dense histogram.

    ``shells[block][distance, value]`` counts the fingerprints at exactly that Hamming distance from
    the value within that block.
    """

    blocks: Sequence[Sequence[int]]
    shells: Sequence[np.ndarray]

    @property
    def bits(self) -> list[int]:
        return [bit for block in self.blocks for bit in block]

    def costs(self, fingerprints: np.ndarray) -> np.ndarray:
        """Estimate probe plus verification cost as ``[radius + 1, fingerprint]``, assuming independent blocks."""
        counts, *other_blocks = (
            shells[:, _extract_bits(fingerprints, bits)]
            for bits, shells in zip(self.blocks, self.shells)
        )
        total = self.shells[0][0].sum()
        radii = range(len(counts))
        for block_counts in other_blocks:
            counts = (
                np.array(
                    [
                        (counts[: radius + 1] * block_counts[radius::-1]).sum(axis=0)
                        for radius in radii
                    ]
                )
                / total
            )
        probes = np.array(
            [[_hamming_ball_size(len(self.bits), radius)] for radius in radii], float
        )
        return np.vstack(
            [
                np.zeros(len(fingerprints)),
                np.cumsum(counts, axis=0) + _PROBE_COST * probes,
            ]
        )


def find_spanning_edges(
    fingerprints: DataFrame,
    max_distance: int,
    num_parts: int | None = None,
    tile_rows: int = 1024,
) -> DataFrame:
    """Return edges that span the connected components formed by fingerprints within ``max_distance``.

    The input must be a materialised table of distinct ``fingerprint`` values. Each task verifies
    its candidates and returns only their spanning forest, so a dense cluster yields about one row
    per member. A bucket with more than ``tile_rows`` index entries or probes is split into tiles
    that together cover all its candidate pairs. ``num_parts`` only affects performance; by
    default, larger tables use fewer, wider parts.
    """
    if not 0 <= max_distance < BITS:
        raise ValueError(f"max_distance must be between 0 and {BITS - 1}")
    count = fingerprints.count()
    if count < 2:
        return fingerprints.select(
            F.col("fingerprint").alias("a"), F.col("fingerprint").alias("b")
        )
    num_parts = num_parts or choose_part_count(count, max_distance)
    groups = group_correlated_bits(
        _compute_bit_correlations(fingerprints, count), num_parts
    )
    entries = stage(
        _build_index_and_probes(
            fingerprints, _build_bit_partitions(fingerprints, groups, max_distance)
        ),
        "probes",
    )
    num_tasks = max(get_shuffle_partitions(entries), entries.count() // _ROWS_PER_BATCH)

    def verify_candidates(cells: pa.Table) -> pa.Table:
        return _build_spanning_forest(cells, max_distance)

    return (
        _assign_cells(entries, tile_rows, num_tasks)
        .groupBy("task")
        .applyInArrow(verify_candidates, "a bigint, b bigint")
    )


def choose_part_count(count: int, max_distance: int) -> int:
    """Return the number of parts with the lowest estimated cost.

    More parts need fewer probes, but narrower parts produce more false positives per probe.
    """

    def estimate_cost(num_parts: int) -> float:
        allocations = zip(
            split_evenly(BITS, num_parts).tolist(),
            split_evenly(max_distance + 1, num_parts).tolist(),
        )
        return sum(
            _hamming_ball_size(width, budget - 1) * (_PROBE_COST + count / 2**width)
            for width, budget in allocations
        )

    return min(range(1, max_distance + 2), key=estimate_cost)


def group_correlated_bits(correlations: np.ndarray, num_parts: int) -> list[list[int]]:
    """Greedily group bit positions by absolute correlation.

    Each group starts with the bit most correlated with the unassigned bits, then repeatedly adds
    the bit most correlated with the group.
    """
    abs_correlations = np.abs(correlations)
    unassigned = list(range(BITS))
    groups = []
    for width in split_evenly(BITS, num_parts):
        group: list[int] = []
        while len(group) < width:
            group.append(
                unassigned.pop(
                    abs_correlations[np.ix_(unassigned, group or unassigned)]
                    .sum(axis=1)
                    .argmax()
                )
            )
        groups.append(group)
    return groups


def allocate_radii(costs: Sequence[np.ndarray]) -> np.ndarray:
    """Return minimum-cost radii as ``[part, fingerprint]``, by dynamic programming over parts and distance budget."""
    num_budgets, count = costs[0].shape
    min_costs, choices = costs[0], []
    for cost in costs[1:]:
        options = [
            cost[: budget + 1] + min_costs[budget::-1] for budget in range(num_budgets)
        ]
        choices.append(np.array([option.argmin(axis=0) for option in options]))
        min_costs = np.array([option.min(axis=0) for option in options])
    remaining = np.full(count, num_budgets - 1)
    allocations = []
    for choice in reversed(choices):
        allocations.append(choice[remaining, np.arange(count)])
        remaining = remaining - allocations[-1]
    return np.array([remaining, *reversed(allocations)]) - 1


def _compute_bit_correlations(fingerprints: DataFrame, count: int) -> np.ndarray:
    """Compute the correlation matrix of bit positions over all fingerprints."""

    def count_bit_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cooccurrences = np.zeros((BITS, BITS))
        for batch in batches:
            bits = (
                batch["fingerprint"].to_numpy()[:, None] >> np.arange(BITS) & 1
            ).astype(float)
            cooccurrences += bits.T @ bits
        yield pa.record_batch(
            {"pair": np.arange(BITS * BITS), "both": cooccurrences.ravel()}
        )

    counts = fingerprints.select("fingerprint").mapInArrow(
        count_bit_pairs, "pair bigint, both double"
    )
    joint_probs = (
        np.array(sorted(counts.groupBy("pair").sum("both").collect()))[:, 1].reshape(
            BITS, BITS
        )
        / count
    )
    means = joint_probs.diagonal()
    stddevs = np.sqrt(means * (1 - means)) + 1e-9
    return (joint_probs - np.outer(means, means)) / np.outer(stddevs, stddevs)


def _build_bit_partitions(
    fingerprints: DataFrame, groups: Sequence[Sequence[int]], max_distance: int
) -> list[BitPartition]:
    """Build a partition per bit group from block histograms, each with at most 65,536 bins regardless of input size."""
    layout = [
        [
            block.tolist()
            for block in np.array_split(bits, -(-len(bits) // _HISTOGRAM_BITS))
        ]
        for bits in groups
    ]
    masks = F.array(
        *(
            F.lit(int(_bit_mask(bits))).cast("bigint")
            for blocks in layout
            for bits in blocks
        )
    )
    masked = fingerprints.select("fingerprint", F.explode(masks).alias("mask"))
    histogram = masked.groupBy("mask", F.expr("fingerprint & mask")).count().toArrow()
    mask, value, count = (column.to_numpy() for column in histogram.columns)

    def count_by_distance(bits: Sequence[int]) -> np.ndarray:
        table = np.zeros((max_distance + 1, 1 << len(bits)), np.float32)
        in_block = mask == _bit_mask(bits)
        table[0, _extract_bits(value[in_block], bits)] = count[in_block]
        for flipped_bit in range(len(bits)):
            table[1:] += table[:-1, np.arange(table.shape[1]) ^ (1 << flipped_bit)]
        return table

    return [
        BitPartition(blocks, [count_by_distance(bits) for bits in blocks])
        for blocks in layout
    ]


def _build_index_and_probes(
    fingerprints: DataFrame, parts: Sequence[BitPartition]
) -> DataFrame:
    """For each fingerprint and part, emit an index entry for its ``key`` and a probe for every key within its radius."""

    def build_batch(
        part: int, keys: np.ndarray, values: np.ndarray, is_probe: bool
    ) -> pa.RecordBatch:
        constants = {
            "part": np.full(len(keys), part, np.int8),
            "is_probe": np.full(len(keys), is_probe),
        }
        return pa.record_batch({**constants, "key": keys, "fingerprint": values})

    def enumerate_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch["fingerprint"].to_numpy()
            radii = allocate_radii([part.costs(values) for part in parts])
            for index, part in enumerate(parts):
                mask = _bit_mask(part.bits)
                yield build_batch(index, values & mask, values, False)
                for distance in range(
                    min(radii[index].max(initial=-1), len(part.bits)) + 1
                ):
                    flip_masks = np.array(
                        [_bit_mask(bits) for bits in combinations(part.bits, distance)]
                    )
                    probe_values = values[radii[index] >= distance]
                    for chunk in chunk_by_size(
                        np.full(len(probe_values), len(flip_masks)), _ROWS_PER_BATCH
                    ):
                        keys = (probe_values[chunk, None] & mask) ^ flip_masks
                        yield build_batch(
                            index,
                            keys.ravel(),
                            np.repeat(probe_values[chunk], len(flip_masks)),
                            True,
                        )

    schema = "part tinyint, is_probe boolean, key bigint, fingerprint bigint"
    return fingerprints.select("fingerprint").mapInArrow(enumerate_keys, schema)


def _assign_cells(entries: DataFrame, tile_rows: int, num_tasks: int) -> DataFrame:
    """Assign rows to a comparison ``cell``: one per bucket, or one per tile of a skewed bucket."""
    is_probe = F.col("is_probe")
    split_counts = entries.groupBy("part", "key").agg(
        F.ceil(F.count_if(is_probe) / tile_rows).alias("probe_cuts"),
        F.ceil(F.count_if(~is_probe) / tile_rows).alias("index_cuts"),
    )
    with_splits = lookup(
        entries,
        split_counts.filter("probe_cuts > 1 OR index_cuts > 1"),
        ["part", "key"],
    )
    probe_splits, index_splits = (
        F.greatest(name, F.lit(1)) for name in ("probe_cuts", "index_cuts")
    )
    salt = F.pmod(
        F.xxhash64("fingerprint"),
        F.when(is_probe, probe_splits).otherwise(index_splits),
    )
    other_side_salts = F.sequence(
        F.lit(0), F.when(is_probe, index_splits).otherwise(probe_splits) - 1
    )
    tile = F.when(is_probe, F.array(salt, "across")).otherwise(F.array("across", salt))
    cell = F.xxhash64("part", "key", tile)
    # Batch small buckets into shared tasks, and give each tile of a skewed bucket its own task.
    task = F.when(probe_splits * index_splits > 1, cell).otherwise(
        F.pmod(cell, num_tasks)
    )
    tiled = with_splits.withColumn("across", F.explode(other_side_salts))
    return tiled.select(
        task.alias("task"), cell.alias("cell"), "is_probe", "fingerprint"
    )


def _build_spanning_forest(cells: pa.Table, max_distance: int) -> pa.Table:
    cell = cells["cell"].to_numpy()
    is_probe = cells["is_probe"].to_numpy()
    values, nodes = np.unique(cells["fingerprint"].to_numpy(), return_inverse=True)
    order = np.argsort(cell[~is_probe])
    indexed = nodes[~is_probe][order]
    indexed_cells = cell[~is_probe][order]
    probes = nodes[is_probe]
    starts = np.searchsorted(indexed_cells, cell[is_probe])
    sizes = np.searchsorted(indexed_cells, cell[is_probe], side="right") - starts
    roots = np.arange(len(values))
    for chunk in chunk_by_size(sizes, _PAIRS_PER_BATCH):
        probe_nodes = np.repeat(probes[chunk], sizes[chunk])
        candidates = indexed[concat_ranges(starts[chunk], sizes[chunk])]
        is_match = (
            np.bitwise_count((values[probe_nodes] ^ values[candidates]).view(np.uint64))
            <= max_distance
        )
        roots = _union_components(roots, probe_nodes[is_match], candidates[is_match])
    has_parent = roots != np.arange(len(values))
    return pa.table({"a": values[has_parent], "b": values[roots[has_parent]]})


def _union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Merge the components of the given pairs with union-find and return each node's root."""
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots


def _bit_mask(bits: Sequence[int]) -> np.int64:
    return np.uint64(sum(1 << bit for bit in bits)).view(np.int64)


def _extract_bits(values: np.ndarray, bits: Sequence[int]) -> np.ndarray:
    return sum((values >> bit & 1) << position for position, bit in enumerate(bits))


def _hamming_ball_size(width: int, radius: int) -> int:
    return sum(math.comb(width, distance) for distance in range(radius + 1))
