"""Market basket analysis. A basket is the set of stock codes on an invoice's sale lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.grouping import union_all
from tallyhouse.operators.itemsets import mine_frequent_itemsets
from tallyhouse.operators.joins import Lookup, lookup_all
from tallyhouse.sources.scratch import stage


def stage_basket_items(sales: DataFrame) -> DataFrame:
    """Stage the distinct (``basket``, ``item``) pairs. ``sales`` does not need to be deduplicated first."""
    basket_items = sales.select(
        F.col("invoice_no").alias("basket"), F.col("stock_code").alias("item")
    )
    return stage(basket_items.distinct(), "baskets")


def find_frequent_pairs(basket_items: DataFrame, min_support: int = 5) -> DataFrame:
    """Return pairs in at least ``min_support`` baskets, with lift and confidence (the smaller code is the antecedent)."""
    item_counts, pair_counts = mine_frequent_itemsets(
        basket_items, min_support, largest=2
    )
    item_lookups = [
        Lookup(item_counts.toDF(f"code_{side}", f"baskets_{side}"), f"code_{side}")
        for side in "ab"
    ]
    total_baskets = basket_items.select(F.count_distinct("basket")).scalar()
    count_ab, count_a, count_b = (
        F.col(name).cast("double") for name in ("baskets", "baskets_a", "baskets_b")
    )
    pairs = lookup_all(pair_counts.toDF("code_a", "code_b", "baskets"), *item_lookups)
    return pairs.withColumns(
        {
            "confidence": count_ab / count_a,
            "lift": count_ab * total_baskets / (count_a * count_b),
        }
    )


def find_frequent_itemsets(
    basket_items: DataFrame, min_support: int = 20, max_size: int = 4
) -> DataFrame:
    """Return itemsets of two to ``max_size`` products that appear in at least ``min_support`` baskets."""
    return union_all(
        *(
            itemsets.select(
                F.array(*itemsets.columns[:size]).alias("stock_codes"),
                F.lit(size).alias("set_size"),
                "baskets",
            )
            for size, itemsets in enumerate(
                mine_frequent_itemsets(basket_items, min_support, max_size)[1:], start=2
            )
        )
    )
