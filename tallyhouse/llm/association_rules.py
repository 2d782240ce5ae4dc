"""Class association rules: minimal token sets that predict a label, and an index for matching them.

A baskets DataFrame has one row per ``basket`` of distinct tokens, with its number of ``examples``
and its ``support``: the number of those examples that are positive (have the label).
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.grouping import totals, union_all
from tallyhouse.operators.joins import lookup
from tallyhouse.sources.scratch import stage

_COPIES_PER_TASK = 100_000


def mine_rules(
    baskets: DataFrame, min_count: int, min_confidence: float, widest_basket: int = 12
) -> DataFrame:
    """Mine materialized baskets for every set of ``tokens`` that meets both thresholds while no proper subset does.

    Each rule has its ``support`` and ``confidence`` over all baskets, and its rarest token as ``anchor``.

    FP-growth enumerates every subset of a frequent basket, so it only runs on baskets with up to
    ``widest_basket`` candidate tokens. Itemsets in wider baskets are grown level-wise, one token
    at a time. Both methods are exact, so ``widest_basket`` only affects performance.
    """
    is_frequent = F.col("support") >= min_count
    is_confident = F.col("confidence") >= min_confidence
    frequent_tokens = stage(
        _aggregate_rule_metrics(
            baskets.withColumn("token", F.explode("basket")), "token"
        ).filter(is_frequent),
        "tokens",
    )
    single_token_rules = frequent_tokens.filter(is_confident).withColumns(
        {"tokens": F.array("token"), "anchor": F.col("token")}
    )

    # A token that is a rule by itself cannot be part of a larger minimal rule.
    candidate_tokens = frequent_tokens.filter(~is_confident)
    positive_baskets = stage(
        _prune_baskets(baskets.filter("support > 0"), candidate_tokens), "labelled"
    )
    is_wide = (F.size("basket") > widest_basket) & (F.col("support") > 0)
    candidates = _mine_frequent_itemsets(positive_baskets.filter(~is_wide), min_count)
    if not positive_baskets.filter(is_wide).isEmpty():
        wide_basket_tokens = (
            positive_baskets.filter(is_wide)
            .select(F.explode("basket").alias("token"))
            .distinct()
        )
        seeds = stage(
            candidate_tokens.join(wide_basket_tokens, "token", "left_semi"), "seeds"
        )
        candidates = union_all(
            candidates,
            *_grow_candidate_itemsets(
                baskets, seeds, is_wide, is_frequent, is_confident
            ),
        )

    metrics = _aggregate_rule_metrics(
        match_rules(
            baskets, stage(_with_anchor_token(candidates, candidate_tokens), "proposed")
        ),
        "tokens",
        "anchor",
    )
    multi_token_rules = _filter_minimal_rules(
        stage(metrics.filter(is_frequent & is_confident), "confident")
    )
    return stage(
        union_all(single_token_rules, multi_token_rules).select(
            "tokens", "anchor", "support", "confidence"
        ),
        "rules",
    )


def match_rules(baskets: DataFrame, rules: DataFrame) -> DataFrame:
    """Join each basket to the rules it satisfies, using the anchor as the join key and then checking all tokens."""
    probes = baskets.withColumn("anchor", F.explode("basket"))
    contains_all_tokens = F.size(F.array_except("tokens", "basket")) == 0
    return lookup(probes, rules, "anchor", "inner", contains_all_tokens)


def _counterexample_count() -> Column:
    return (F.col("examples") - F.col("support")).alias("counterexamples")


def _aggregate_rule_metrics(
    df: DataFrame, *keys: str, **extra_sums: Column
) -> DataFrame:
    aggregated_df = totals(df.groupBy(*keys), "examples", "support", **extra_sums)
    return aggregated_df.withColumn("confidence", F.col("support") / F.col("examples"))


def _prune_baskets(baskets: DataFrame, tokens: DataFrame) -> DataFrame:
    """Restrict each basket to the given ``tokens``, sorted by ascending counterexample count."""
    basket_id = F.sha2(F.to_json("basket"), 256).alias("basket_id")
    postings = baskets.select(
        basket_id, "examples", "support", F.explode("basket").alias("token")
    )
    matched_postings = lookup(
        postings, tokens.select("token", _counterexample_count()), "token", "inner"
    )
    sorted_tokens = F.sort_array(
        F.collect_list(F.struct("counterexamples", "token"))
    ).token
    return (
        matched_postings.groupBy("basket_id", "examples", "support")
        .agg(sorted_tokens.alias("basket"))
        .drop("basket_id")
    )


def _mine_frequent_itemsets(baskets: DataFrame, min_count: int) -> DataFrame:
    """Return the itemsets of two or more ``tokens`` that occur in at least ``min_count`` positive examples."""
    transactions = stage(
        _replicate_rows(baskets, "support").select(F.col("basket").alias("items")),
        "transactions",
    )
    num_transactions = transactions.count()
    if num_transactions < min_count:
        return transactions.toDF("tokens").filter(F.lit(False))
    # Spark rounds up when converting minSupport to a count, so subtract 0.5 to keep itemsets exactly at the threshold.
    model = FPGrowth(minSupport=(min_count - 0.5) / num_transactions).fit(transactions)
    return model.freqItemsets.filter("size(items) > 1").select(
        F.col("items").alias("tokens")
    )


def _replicate_rows(df: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row ``count_col`` times, since FP-growth takes no weights. Repartition in chunks to avoid skew."""
    chunks = df.withColumn(
        "lot", F.explode(F.expr(f"sequence(0, {count_col} - 1, {_COPIES_PER_TASK})"))
    )
    repartitioned_df = chunks.repartition(*chunks.columns)
    return repartitioned_df.withColumn(
        "copy",
        F.explode(F.expr(f"sequence(1, least({count_col} - lot, {_COPIES_PER_TASK}))")),
    )


def _grow_candidate_itemsets(
    baskets: DataFrame,
    seeds: DataFrame,
    is_wide: Column,
    is_frequent: Column,
    is_confident: Column,
) -> Iterator[DataFrame]:
    """Yield confident sets of ``tokens`` found in wide baskets, level by level, covering all rules in those baskets.

    An itemset is only extended by a token that eliminates a counterexample. Any other token can be dropped
    from a confident itemset without lowering its support or confidence, so it cannot be part of a minimal rule.
    """
    pruned_baskets = stage(
        totals(_prune_baskets(baskets, seeds).groupBy("basket"), "examples", "support"),
        "searched",
    )
    last_position = F.array_position("basket", F.element_at("tokens", -1)).cast("int")
    extension_token = F.explode(F.slice("basket", last_position + 1, F.size("basket")))
    is_candidate = (
        is_frequent
        & (F.col("wide") > 0)
        & (_counterexample_count() < F.col("counterexamples"))
    )

    frontier = seeds.select(
        F.array("token").alias("tokens"),
        F.col("token").alias("anchor"),
        _counterexample_count(),
    )
    while not frontier.isEmpty():
        extensions = match_rules(pruned_baskets, frontier).withColumn(
            "token", extension_token
        )
        extended_itemsets = extensions.withColumn(
            "tokens", F.array_append("tokens", F.col("token"))
        )
        metrics = _aggregate_rule_metrics(
            extended_itemsets,
            "tokens",
            "anchor",
            "counterexamples",
            wide=is_wide.cast("int"),
        )
        candidates = stage(metrics.filter(is_candidate), "grown")
        yield candidates.filter(is_confident).select("tokens")
        frontier = candidates.filter(~is_confident).select(
            "tokens", "anchor", _counterexample_count()
        )


def _with_anchor_token(itemsets: DataFrame, tokens: DataFrame) -> DataFrame:
    """Deduplicate itemsets by their sorted tokens, and add each one's rarest token as ``anchor``."""
    itemset_tokens = lookup(
        itemsets.withColumn("token", F.explode("tokens")), tokens, "token", "inner"
    )
    rarest_token = F.min(F.struct("examples", "token")).token
    return itemset_tokens.groupBy(F.sort_array("tokens").alias("tokens")).agg(
        rarest_token.alias("anchor")
    )


def _filter_minimal_rules(rules: DataFrame) -> DataFrame:
    """Drop rules that are proper supersets of another rule. Expects materialized input."""
    redundant_rules = match_rules(
        rules.select(F.col("tokens").alias("basket")), rules
    ).filter("size(tokens) < size(basket)")
    return rules.join(
        redundant_rules.select(F.col("basket").alias("tokens")), "tokens", "left_anti"
    )
