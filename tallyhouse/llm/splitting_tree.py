"""Random allocation of item counts to shards, using a tree of hypergeometric draws in built-in Spark functions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.expressions import let, record, uniform

_PERMUTATION_ROUNDS = 48
_LEVELS_PER_TASK = 6


def allocate_shard_ranges(urns_df: DataFrame, num_shards: int, seed: int) -> DataFrame:
    """Allocate the ``items`` of a small number of ``urn`` rows to shards whose sizes differ by at most one.

    Returns, per urn and ``shard``, the half-open range ``[run_start, run_end)`` of the urn's ``items``
    assigned to that shard. The root node holds all items. Each node splits its shard range in half, and
    a multivariate hypergeometric draw determines how many items of each urn go to the left child.
    """
    root_ranges = F.sort_array(
        F.collect_list(
            F.struct(
                "urn", "items", F.expr("0L AS run_start"), F.expr("items AS run_end")
            )
        )
    )
    nodes_df = urns_df.agg(
        F.lit(0).alias("low"),
        F.lit(num_shards).alias("high"),
        root_ranges.alias("runs"),
    )
    for level in range(1, (num_shards - 1).bit_length() + 1):
        nodes_df = nodes_df.select(F.inline(_split_node(seed))).filter("low < high")
        if level % _LEVELS_PER_TASK == 0:
            nodes_df = nodes_df.repartition(2**_LEVELS_PER_TASK, "low")
    return nodes_df.select(F.col("low").alias("shard"), F.inline("runs")).filter(
        "run_start < run_end"
    )


def hypergeometric(
    successes: Column, total: Column, draws: Column, key: Column
) -> Column:
    """Sample how many of the ``successes`` among ``total`` items appear in ``draws`` draws without replacement.

    Uses the Gumbel-max trick, seeded by ``key``: the outcome that maximizes log probability plus Gumbel
    noise has exactly this distribution. Outcomes more than ten standard deviations plus 20 from the
    mean are skipped, as their probability is negligible at double precision.
    """
    failures = total - successes
    safe_total = F.greatest(total, F.lit(1)).cast("double")
    mean = successes / safe_total * draws
    max_deviation = 10 * F.sqrt(mean * (failures / safe_total)) + 20
    lower_bound = F.greatest(F.floor(mean - max_deviation), draws - failures, F.lit(0))
    upper_bound = F.least(F.ceil(mean + max_deviation), successes, draws)

    def update_argmax(state: Column, count: Column) -> Column:
        perturbed_log_weight = state.weight - F.log(-F.log(uniform(key, count)))
        pmf_ratio = (
            (successes - count)
            / (count + 1)
            * ((draws - count) / (failures - draws + count + 1))
        )
        best = F.greatest(state.best, record(noisy=perturbed_log_weight, outcome=count))
        return record(weight=state.weight + F.log(pmf_ratio), best=best)

    initial_state = record(
        weight=F.lit(0.0), best=record(noisy=F.lit(float("-inf")), outcome=lower_bound)
    )
    return F.aggregate(
        F.sequence(lower_bound, upper_bound), initial_state, update_argmax
    ).best.outcome


def permuted(index: Column, count: Column, key: Column) -> Column:
    """Map ``index`` through a keyed permutation of ``0 .. count - 1``, using swap-or-not (Hoang et al., 2012)."""

    def swap_or_not(position: Column, round_number: Column) -> Column:
        partner = F.pmod(F.pmod(F.xxhash64(key, round_number), count) - position, count)
        return F.when(
            F.xxhash64(key, round_number, F.greatest(position, partner)) < 0, partner
        ).otherwise(position)

    return F.aggregate(
        F.sequence(F.lit(1), F.lit(_PERMUTATION_ROUNDS)), index, swap_or_not
    )


def _split_node(seed: int) -> Column:
    """Split a node into two children. The left child of a single-shard node is empty."""
    low = F.col("low")
    high = F.col("high")
    ranges = F.col("runs")
    middle = F.shiftright(low + high, 1)

    def sample_split_point(state: Column, item_range: Column) -> Column:
        size = item_range.run_end - item_range.run_start
        return let(
            hypergeometric(
                size,
                state.left_over,
                state.wanted,
                F.xxhash64(F.lit(seed), low, high, item_range.urn),
            ),
            lambda count: record(
                left_over=state.left_over - size,
                wanted=state.wanted - count,
                cuts=F.array_append(state.cuts, item_range.run_start + count),
            ),
        )

    def compute_split_points(total: Column) -> Column:
        items_per_shard = F.call_function("div", total, high - low)
        remainder = total % (high - low)
        left_size = items_per_shard * (middle - low) + F.least(remainder, middle - low)
        initial_state = record(
            left_over=total, wanted=left_size, cuts=F.array().cast("array<bigint>")
        )
        return F.aggregate(ranges, initial_state, sample_split_point).cuts

    def build_children(split_points: Column) -> Column:
        def replace_bound(field_name: str) -> Column:
            return F.zip_with(
                ranges,
                split_points,
                lambda item_range, point: item_range.withField(field_name, point),
            )

        left = replace_bound("run_end")
        right = replace_bound("run_start")
        return F.array(
            record(low=low, high=middle, runs=left),
            record(low=middle, high=high, runs=right),
        )

    total_items = F.aggregate(
        ranges,
        F.lit(0).cast("bigint"),
        lambda acc, item_range: acc + item_range.run_end - item_range.run_start,
    )
    return let(let(total_items, compute_split_points), build_children)
