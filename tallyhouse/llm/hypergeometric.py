"""Exact sampling of contingency tables with fixed row and column totals of any size."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np


def sample_hypergeometric(
    counts: np.ndarray, size: int, generator: np.random.Generator
) -> np.ndarray:
    """Draw multivariate hypergeometric counts per category for ``size`` items sampled without replacement.

    NumPy's sampler is limited to a billion items, so this uses repeated Bernoulli sampling. An
    undersized draw is accepted and topped up from the remaining items; an oversized draw becomes
    the new population. Every step treats all items alike, so all subsets are equally likely.
    """
    population = counts
    sampled = np.zeros_like(counts)
    while size:
        draw = generator.binomial(population, size / population.sum())
        if draw.sum() > size:
            population = draw
        else:
            population = population - draw
            sampled = sampled + draw
            size = size - draw.sum()
    return sampled


def sample_partition_counts(
    counts: np.ndarray, partition_sizes: np.ndarray, seed: int, only: int | None = None
) -> Iterator[np.ndarray]:
    """Randomly split per-category ``counts`` across partitions of the given sizes and yield each partition's counts.

    A binary tree bisects the partitions, with one draw per node. Each draw is seeded by ``seed`` and
    the node's position, so a task can compute just partition ``only`` and stay consistent with all others.
    """

    def split(node_counts: np.ndarray, low: int, high: int) -> Iterator[np.ndarray]:
        if only is not None and not low <= only < high:
            return
        if high - low == 1:
            yield node_counts
            return
        middle = (low + high) // 2
        left_counts = sample_hypergeometric(
            node_counts,
            partition_sizes[low:middle].sum(),
            np.random.default_rng([seed, low, high]),
        )
        yield from split(left_counts, low, middle)
        yield from split(node_counts - left_counts, middle, high)

    return split(counts, 0, len(partition_sizes))


def split_evenly(total: int, num_parts: int) -> np.ndarray:
    """Split ``total`` into ``num_parts`` counts that differ by at most one."""
    return total // num_parts + (np.arange(num_parts) < total % num_parts)
