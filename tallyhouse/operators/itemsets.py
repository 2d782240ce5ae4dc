"""Exact level-wise frequent itemset mining for baskets of any size.

Candidates are generated Apriori-style, by joining frequent itemsets that differ only in their last item.

A prefix filter avoids enumerating all pairs in oversized baskets. An itemset that occurs in ``support``
baskets still appears in the smallest of them after each item is withheld from its ``support - 1``
largest baskets. Withheld items therefore generate no candidates and are only used to verify candidates
from other baskets. This empties an oversized basket, except for items that also occur in many even
larger ones. Those items are split into blocks, and the block pairs are distributed across tasks.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.operators.grouping import totals, union_all
from tallyhouse.operators.joins import Lookup, lookup, lookup_all, lookup_sparse
from tallyhouse.operators.sizing import get_shuffle_partitions
from tallyhouse.session import run_in_parallel
from tallyhouse.sources.scratch import stage

BLOCK_ITEMS = 1024


def mine_frequent_itemsets(
    members: DataFrame, support: int, largest: int, block_size: int = BLOCK_ITEMS
) -> list[DataFrame]:
    """Find the itemsets in at least ``support`` baskets, given materialized, distinct ``basket`` and ``item`` rows.

    Returns one DataFrame per itemset size from 1 to ``largest``, with ascending ``item_1``, ``item_2``, ...
    and a ``baskets`` count. Baskets with more than ``block_size`` items are treated as oversized, which
    does not affect the result.
    """
    frequent_items = members.groupBy("item").count().filter(F.col("count") >= support)
    large_baskets = (
        members.groupBy("basket").count().filter(F.col("count") > block_size)
    )
    item_counts, basket_sizes = run_in_parallel(
        members.sparkSession,
        partial(stage, frequent_items),
        partial(stage, large_baskets),
    )
    levels = [item_counts.toDF("item_1", "baskets")]

    occurrences = lookup(members, item_counts.select("item"), "item", "left_semi")
    oversized = (
        None
        if basket_sizes.isEmpty()
        else _OversizedBaskets(occurrences, basket_sizes, support, block_size)
    )
    occurrences = (
        oversized.proposing()
        if oversized
        else occurrences.withColumns({"blocks": F.lit(1), "withheld": F.lit(0)})
    )
    for size in range(2, largest + 1):
        item_columns = [f"item_{position}" for position in range(1, size + 1)]
        candidates = _extend_itemsets(
            occurrences, item_columns, across_blocks=oversized is not None
        )
        candidate_counts = candidates.groupBy(*item_columns, "withheld").agg(
            F.count("*").alias("baskets")
        )
        itemsets = stage(
            candidate_counts.filter(F.col("baskets") + F.col("withheld") >= support),
            "sets",
        )
        if oversized:
            itemsets = stage(
                oversized.complete_counts(itemsets, item_columns).filter(
                    F.col("baskets") >= support
                ),
                "sets",
            )
        levels.append(itemsets.select(*item_columns, "baskets"))
        if size < largest:
            frequent_occurrences = lookup_sparse(
                candidates, itemsets.select(*item_columns), item_columns, "left_semi"
            )
            occurrences = stage(
                frequent_occurrences.withColumnRenamed(item_columns[-1], "item"),
                "occurrences",
            )
    return levels


class _OversizedBaskets:
    """Tracks the items that the prefix filter withholds from oversized baskets and corrects the support counts."""

    def __init__(
        self, members: DataFrame, basket_sizes: DataFrame, support: int, block_size: int
    ):
        members_with_size = lookup(
            members, basket_sizes.toDF("basket", "size"), "basket"
        )
        self._members = stage(
            members_with_size.withColumn(
                "blocks", F.coalesce(F.ceil(F.col("size") / block_size), F.lit(1))
            )
        )
        self._outsized = self._members.filter("blocks > 1")
        # Spark applies the per-item rank limit within each task before this window's shuffle.
        rank = F.row_number().over(
            Window.partitionBy("item").orderBy(F.desc("size"), "basket")
        )
        largest_baskets = self._outsized.withColumn("rank", rank).filter(
            F.col("rank") < support
        )
        self._withheld = stage(largest_baskets.select("basket", "item"), "withheld")

    def proposing(self) -> DataFrame:
        """Return the rows that pass the prefix filter, with the number of baskets each item is ``withheld`` from."""
        withheld_counts = self._withheld.groupBy("item").agg(
            F.count("*").alias("withheld")
        )
        lookups = Lookup(self._withheld, ["basket", "item"], "left_anti"), Lookup(
            withheld_counts, "item"
        )
        return lookup_all(self._members, *lookups).fillna({"withheld": 0})

    def complete_counts(
        self, candidates: DataFrame, item_columns: Sequence[str]
    ) -> DataFrame:
        """Add to each itemset's count the baskets that contain it but had one of its items withheld."""
        candidate_items = candidates.filter("withheld > 0").select(
            *item_columns, F.explode(F.array(*item_columns)).alias("item")
        )
        candidate_baskets = stage(
            lookup(candidate_items, self._withheld, "item", "inner")
            .drop("item")
            .distinct(),
            "suspected",
        )
        basket_items = self._outsized.select("basket", "item")
        membership_lookups = (
            Lookup(basket_items.toDF("basket", name), ["basket", name], "left_semi")
            for name in item_columns
        )
        missed_occurrences = lookup_all(
            candidate_baskets, *membership_lookups
        ).withColumn("baskets", F.lit(1))
        return totals(
            union_all(candidates, missed_occurrences).groupBy(*item_columns), "baskets"
        )


def _extend_itemsets(
    occurrences: DataFrame, item_columns: Sequence[str], across_blocks: bool
) -> DataFrame:
    """Generate candidates by combining itemsets in the same basket that differ only in their last ``item``."""
    *prefix_columns, left_column, right_column = item_columns
    group_keys = ["basket", "blocks", *prefix_columns]
    bucketed_df = occurrences.withColumn("block", F.pmod(F.xxhash64("item"), "blocks"))
    # Set the partition count explicitly, because this shuffle's small size understates the downstream work.
    grouped = bucketed_df.repartition(
        get_shuffle_partitions(occurrences), *group_keys, "block"
    ).groupBy(*group_keys, "block")
    blocks = grouped.agg(F.collect_list(F.struct("item", "withheld")).alias("lefts"))
    block_pairs = blocks.select(*group_keys, "lefts", F.col("lefts").alias("rights"))
    if across_blocks:
        block_pairs = block_pairs.unionByName(_pair_blocks(blocks, group_keys))
    item_pairs = block_pairs.withColumn("left", F.explode("lefts")).withColumn(
        "right", F.explode("rights")
    )
    return item_pairs.filter(F.col("left.item") < F.col("right.item")).select(
        *group_keys,
        F.col("left.item").alias(left_column),
        F.col("right.item").alias(right_column),
        # The max suffices: an item withheld from the smallest missed basket is also withheld from all larger ones.
        F.greatest("left.withheld", "right.withheld").alias("withheld"),
    )


def _pair_blocks(blocks: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Pair each block (``lefts``) with every other block in its basket (``rights``), one pair per row."""
    other_block = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    left_df = (
        blocks.filter("blocks > 1")
        .withColumn("other", other_block)
        .filter("block != other")
    )
    right_df = left_df.selectExpr(
        *group_keys, "other AS block", "block AS other", "lefts AS rights"
    )
    join_keys = [*group_keys, "block", "other"]
    num_partitions = get_shuffle_partitions(blocks)
    joined_df = left_df.repartition(num_partitions, *join_keys).join(
        right_df.repartition(num_partitions, *join_keys).hint("merge"), join_keys
    )
    return joined_df.drop("block", "other")
