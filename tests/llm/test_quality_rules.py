from collections import Counter
from random import Random

import pytest
from pyspark.sql import functions as F

from tallyhouse.llm.quality_rules import clean_documents
from tests.comparison import assert_same_rows, to_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    documents,
    junk,
    generate_text,
    with_conflicting_columns,
    words,
)
from tests.support import explain_plan

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def compute_expected_counts(text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = [tuple(tokens[i : i + 8]) for i in range(len(tokens) - 7)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            i + offset
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(8)
        }
    )
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    base_failed = len(tokens) < 20 or 100 * n_repeat_words > 30 * len(tokens)
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_counts_match_python_reference(spark):
    rng = Random(2)
    small_vocab_texts = [
        "".join(rng.choices(["a ", "b\t", "a\n", "#\n"], [9, 2, 2, 1], k=size))
        for size in range(120)
    ]
    long_text = generate_text(rng, 60_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *small_vocab_texts,
        *(junk(rng, kind) for kind in range(8)),
        f"{long_text} x {long_text[:9000]}",
    ]
    metrics_df = clean_documents(documents(spark, texts)).select(
        "doc_id", *METRIC_COLUMNS
    )
    assert_same_rows(
        metrics_df,
        [(doc_id, *compute_expected_counts(text)) for doc_id, text in enumerate(texts)],
    )


def test_keeps_text_exactly_at_threshold(spark):
    def make_numbered_words(start, end):
        return " ".join(f"w{i}." for i in range(start, end))

    expected_kept = {
        make_numbered_words(0, 19): False,
        make_numbered_words(0, 20): True,
        f"{make_numbered_words(0, 85)} {make_numbered_words(0, 15)}": True,
        f"{make_numbered_words(0, 84)} {make_numbered_words(0, 15)}": False,
        f"{make_numbered_words(10, 30)}\n{'x' * 98}": True,
        f"{make_numbered_words(10, 30)}\n{'x' * 99}": False,
    }
    assert (
        dict(
            to_tuples(
                clean_documents(documents(spark, list(expected_kept))).select(
                    "text", "kept"
                )
            )
        )
        == expected_kept
    )


@pytest.mark.parametrize(
    "line, rule",
    [
        ("[ Read more... ]", "navigation_label"),
        ("Home > Garden > Tools, parts", "navigation_bar"),
        ("© 2020 Example Ltd. All Rights Reserved.", "boilerplate"),
        (
            "Buy cheap cheap cheap cheap pills pills pills pills now.",
            "keyword_stuffing",
        ),
        ("Latest posts", "no_punctuation"),
        ("WOW!! BEST!! DEAL!!", "repeated_punctuation"),
        ("$$$ win ### big ***.", "symbols"),
    ],
)
def test_removes_only_the_failing_line(spark, line, rule):
    before = generate_text(Random(1), 60)
    after = generate_text(Random(2), 60)
    (row,) = clean_documents(
        documents(spark, [f"{before}\n\n{line}\n{after}"])
    ).collect()
    assert row.kept and row.cleaned_text == f"{before}\n\n{after}"
    assert {name: count for name, count in row.removed_lines.items() if count} == {
        rule: 1
    }


def test_preserves_prose_and_rejects_low_quality_text(spark):
    rng = Random(3)
    policy_text = (
        "The privacy policy of a shop says what it does with data, "
        + generate_text(rng, 40).replace("\n", " ")
    )
    clean_texts = [
        policy_text,
        f"It costs $5, or 3% more & so on!\n{generate_text(rng, 30)}",
        generate_text(rng, 50).rstrip("."),
    ]
    clean_texts += [generate_text(rng, rng.randrange(20, 400)) for _ in range(50)]
    filtered_df = clean_documents(
        documents(spark, [*clean_texts, *(junk(rng, kind) for kind in range(40))])
    ).filter("kept")
    assert_same_rows(
        filtered_df.select("cleaned_text"), [(text,) for text in clean_texts]
    )


def test_custom_rules_replace_defaults(spark):
    df = documents(spark, ["keep\ndrop", None])
    cleaned_df = clean_documents(
        df, {"dropped": lambda line: line == "drop"}, max_lost_share=0.9, min_words=1
    )
    assert to_tuples(cleaned_df.select("cleaned_text", "kept")) == [
        ("keep", True),
        ("", False),
    ]
    assert clean_documents(df, {}).first().cleaned_text == "keep\ndrop"


def test_handles_edge_cases_and_empty_input(spark):
    df = with_conflicting_columns(documents(spark, EDGE_CASE_TEXTS)).withColumns(
        {"kept": F.lit(7), "n_words": F.lit("old")}
    )
    cleaned_df = clean_documents(df.union(df))
    assert_columns_preserved(cleaned_df)
    assert to_tuples(cleaned_df.select("kept")) == [(False,)] * 2 * len(EDGE_CASE_TEXTS)
    assert clean_documents(documents(spark, [])).count() == 0


def test_filter_on_kept_column_does_not_reevaluate_rules(spark):
    plan = explain_plan(
        clean_documents(spark.range(3).selectExpr("string(id) AS text")).filter("kept")
    )
    assert plan.count("lorem ipsum") == 1 and not any(
        operator in plan for operator in ("Exchange", "Python")
    )
