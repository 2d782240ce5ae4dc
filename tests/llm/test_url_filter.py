"""All URLs here are made up for the test."""

import re
from itertools import combinations, product
from random import Random

import pytest
from pyspark.sql import functions as F

from tallyhouse.llm.recipe import URL_LIST
from tallyhouse.llm.url_filter import apply_url_list, filter_urls, mine_block_rules
from tests.comparison import assert_same_rows, to_tuples
from tests.llm.corpus import (
    VOCABULARY,
    assert_columns_preserved,
    table,
    with_conflicting_columns,
)
from tests.support import explain_plan

LABELLED_URLS_SCHEMA = "url string, blocked boolean"


def tokens(url):
    parts = re.search(r"://([^/?#]*)([^?#]*)\??([^#]*)", url.lower()).groups()
    named_parts = zip(("host", "path", "query"), parts)
    return {
        f"{name}:{token}"
        for name, part in named_parts
        for token in re.findall("[a-z]+", part)
    }


def generate_labelled_urls(seed, count):
    random, rows = Random(seed), []
    for i in range(count):
        host = random.sample(["free", "casino", "news", "shop", "pills"], 2)
        path = random.choice(["win", "buy", "faq"])
        is_spam = "pills" in host or "casino" in host and path == "win"
        url = f"https://{'-'.join(host)}.example/{path}/{i}{random.choice(['', '?ref=7'])}"
        rows.append((url, is_spam != (random.random() < 0.02)))
    return rows


def compute_expected_rules(rows, min_support, min_confidence):
    baskets = [(tokens(url), blocked) for url, blocked in rows]
    strong_rules = {}
    candidates = {
        itemset
        for basket, _ in baskets
        for size in range(1, 6)
        for itemset in combinations(sorted(basket), size)
    }
    for itemset in candidates:
        labels = [blocked for basket, blocked in baskets if basket.issuperset(itemset)]
        if sum(labels) >= min_support and sum(labels) / len(labels) >= min_confidence:
            strong_rules[itemset] = sum(labels), sum(labels) / len(labels)
    return {
        itemset: metrics
        for itemset, metrics in strong_rules.items()
        if not any(set(other) < set(itemset) for other in strong_rules)
    }


@pytest.fixture(scope="module")
def rules(spark):
    return mine_block_rules(
        table(spark, generate_labelled_urls(1, 600), LABELLED_URLS_SCHEMA)
    )


def test_url_list_uses_longest_matching_entry(spark):
    expected = [
        (
            "https://WWW.Example.ORG/es/Á?x=/y#z",
            "www.example.org",
            "/es/Á",
            "example.org/es/",
            "block",
        ),
        (
            "http://example.org/en/12",
            "example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        ("http://example.org/ES/1", "example.org", "/ES/1", "org/", "allow"),
        ("http://notexample.org/es/", "notexample.org", "/es/", "org/", "allow"),
        ("http://example.org?/es/", "example.org", "", None, None),
        ("http://borg/", "borg", "/", None, None),
        ("x://com/de/://org/", "com", "/de/://org/", "com/de/", "block"),
        ("http://É.com:80/fr/\nx", "É.com:80", "/fr/\nx", None, None),
        ("example.org/es/", "", "", None, None),
        ("", "", "", None, None),
        (None, "", "", None, None),
    ]
    assert_same_rows(
        apply_url_list(table(spark, expected, "url string"), URL_LIST), expected
    )


def test_mined_rules_match_exhaustive_search(spark, either_plan):
    rows = generate_labelled_urls(1, 600)
    noisy_df = table(
        spark,
        [*rows, *rows[:50], (None, True), ("https://unlabelled.example/", None)],
        LABELLED_URLS_SCHEMA,
    )
    actual = {
        tuple(itemset): metrics
        for itemset, *metrics in to_tuples(mine_block_rules(noisy_df).drop("anchor"))
    }
    assert actual == {
        itemset: list(metrics)
        for itemset, metrics in compute_expected_rules(rows, 5, 0.9).items()
    }
    assert actual.keys() == {("host:pills",), ("host:casino", "path:win")}


def test_indexed_best_rule_lookup_matches_full_scan(spark, rules, either_plan):
    expected_rules = compute_expected_rules(generate_labelled_urls(1, 600), 5, 0.9)
    url_list = {"news-pills.example/": "allow"}
    expected = []
    for url, _ in generate_labelled_urls(2, 200):
        confidence = max(
            (
                metrics[1]
                for itemset, metrics in expected_rules.items()
                if tokens(url).issuperset(itemset)
            ),
            default=None,
        )
        expected.append(
            (
                url,
                "block" if confidence and "news-pills" not in url else "allow",
                confidence,
            )
        )
    result_df = filter_urls(table(spark, expected, "url string"), rules, url_list)
    assert_same_rows(result_df.select("url", "verdict", "confidence"), expected)
    assert not any(
        operator in explain_plan(result_df)
        for operator in ("Python", "Cartesian", "NestedLoop")
    )


def test_handles_edge_case_urls_and_conflicting_columns(spark, rules, either_plan):
    long_url = "https://casino.example/" + "/".join(VOCABULARY * 20) + "/win"
    urls = [
        (None, "allow"),
        ("", "allow"),
        ("pills", "allow"),
        (long_url, "block"),
        (long_url, "block"),
    ]
    result_df = filter_urls(
        with_conflicting_columns(table(spark, urls, "url string")).withColumn(
            "host", F.lit(1)
        ),
        rules,
    )
    assert_columns_preserved(result_df)
    assert_same_rows(result_df.select("url", "verdict"), urls)
    assert filter_urls(table(spark, [], "url string"), rules).count() == 0


def test_mining_scales_to_many_shared_tokens(spark):
    rows = [
        (f"https://spam.example/{'/'.join(VOCABULARY[:200])}/{i}", True)
        for i in range(10)
    ]
    labelled_df = table(
        spark,
        [*rows, *((f"https://fine.example/{i}", False) for i in range(10))],
        LABELLED_URLS_SCHEMA,
    )
    result_df = filter_urls(labelled_df, mine_block_rules(labelled_df))
    assert set(to_tuples(result_df.select("blocked", "verdict"))) == {
        (True, "block"),
        (False, "allow"),
    }


@pytest.mark.parametrize(
    "rows", [[], [("https://a.example/", True)], [("https://a.example/", False)] * 9]
)
def test_insufficient_support_yields_no_rules(spark, rows):
    rules_df = mine_block_rules(table(spark, rows, LABELLED_URLS_SCHEMA))
    assert rules_df.count() == 0
    assert (
        filter_urls(table(spark, [("https://a.example/",)], "url string"), rules_df)
        .first()
        .verdict
        == "allow"
    )


def test_mines_rules_from_least_informative_tokens_of_long_urls(spark):
    filler = "/".join(VOCABULARY[:20])
    rows = [(f"https://a.example/{filler}/casino/win/{i}", True) for i in range(10)]
    rows += [(f"https://a.example/{filler}/{i}", False) for i in range(5)]
    rows += [
        (f"https://a.example/{word}/{i}", False)
        for word in ("casino", "win")
        for i in range(30)
    ]
    rules_df = mine_block_rules(table(spark, rows, LABELLED_URLS_SCHEMA))
    pairs = [("casino", "win"), *product(VOCABULARY[:20], ("casino", "win"))]
    expected = [([f"path:{word}" for word in sorted(pair)], 10) for pair in pairs]
    assert sorted((rule.tokens, rule.support) for rule in rules_df.collect()) == sorted(
        expected
    )
