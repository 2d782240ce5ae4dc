from collections import Counter
from itertools import combinations
from random import Random

import pytest

from tallyhouse.llm.association_rules import mine_rules
from tallyhouse.sources.scratch import stage
from tests.llm.corpus import table


def generate_examples(seed):
    """Generate baskets of one to nine letters, labelled by three itemsets of different sizes with 3% label noise."""
    rng = Random(seed)
    baskets = [set(rng.sample("abcdefghi", rng.randint(1, 9))) for _ in range(400)]
    return [
        (
            basket,
            any(map(basket.issuperset, ("ab", "cde", "fghi"))) != (rng.random() < 0.03),
        )
        for basket in baskets
    ]


def collect_mined_rules(spark, examples, *thresholds, **options):
    basket_counts = Counter(tuple(sorted(basket)) for basket, _ in examples)
    positive_counts = Counter(
        tuple(sorted(basket)) for basket, label in examples if label
    )
    rows = [
        (list(basket), count, positive_counts[basket])
        for basket, count in basket_counts.items()
    ]
    baskets_df = stage(
        table(spark, rows, "basket array<string>, examples bigint, support bigint")
    )
    rules = mine_rules(baskets_df, *thresholds, **options).collect()
    return sorted((tuple(rule.tokens), rule.support, rule.confidence) for rule in rules)


def mine_rules_brute_force(examples, min_count, min_confidence):
    tokens = sorted(set().union(*(basket for basket, _ in examples)))
    rules = []
    for itemset in (
        itemset
        for size in range(1, len(tokens) + 1)
        for itemset in combinations(tokens, size)
    ):
        labels = [label for basket, label in examples if basket.issuperset(itemset)]
        is_minimal = not any(set(antecedent) < set(itemset) for antecedent, *_ in rules)
        if (
            is_minimal
            and sum(labels) >= min_count
            and sum(labels) / len(labels) >= min_confidence
        ):
            rules.append((itemset, sum(labels), sum(labels) / len(labels)))
    return sorted(rules)


@pytest.mark.parametrize("widest_basket", [0, 6, 9])
def test_rules_match_brute_force_for_any_basket_width_threshold(spark, widest_basket):
    examples = generate_examples(3)
    expected = mine_rules_brute_force(examples, 8, 0.95)
    assert {2, 3, 4} <= {len(itemset) for itemset, *_ in expected}
    assert (
        collect_mined_rules(spark, examples, 8, 0.95, widest_basket=widest_basket)
        == expected
    )


def test_support_is_summed_across_narrow_and_wide_baskets(spark, as_if_large):
    examples = (
        [(set("ab"), True)] * 2 + [(set("abcd"), True)] * 2 + [(set("cd"), True)] * 2
    )
    examples += [(set("acd"), False), (set("bcd"), False)]
    assert collect_mined_rules(spark, examples, 4, 1.0, widest_basket=3) == [
        (("a", "b"), 4, 1.0)
    ]


def test_tokens_that_imply_each_other_are_not_combined(spark):
    folders = [f"folder{depth:03d}" for depth in range(120)]
    nested = [({*folders[:depth]}, False) for depth in range(60, 120)] + [
        ({*folders}, False)
    ] * 5
    examples = [*nested, *[({"x"}, False)] * 5, *[({*folders, "x"}, True)] * 5]
    assert collect_mined_rules(spark, examples, 5, 0.9) == [
        ((folder, "x"), 5, 1.0) for folder in folders
    ]
