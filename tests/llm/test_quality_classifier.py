from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyhouse.llm.learning import SparseMatrix, fit_logistic, sigmoid
from tallyhouse.llm.quality_classifier import (
    Condition,
    RuleEnsemble,
    fit_quality_classifier,
)
from tests.comparison import to_sorted_tuples, to_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    documents,
    junk,
    generate_text,
    table,
    with_conflicting_columns,
)
from tests.support import explain_plan

LABELS_SCHEMA = "doc_id bigint, quality int"


@pytest.fixture(scope="module")
def corpus(spark):
    rng = Random(4)
    labels = [i % 5 > 0 for i in range(600)]
    texts = [
        generate_text(rng, rng.randrange(20, 200)) if is_high_quality else junk(rng, i)
        for i, is_high_quality in enumerate(labels)
    ]
    return (
        documents(spark, texts),
        table(spark, list(enumerate(map(int, labels[:400]))), LABELS_SCHEMA),
        labels,
    )


@pytest.fixture(scope="module")
def ensemble(corpus):
    return fit_quality_classifier(*corpus[:2])


def test_classifies_held_out_texts_accurately_with_few_rules(corpus, ensemble):
    df, _, labels = corpus
    scores = to_sorted_tuples(ensemble.score(df).select("doc_id", "score"))
    assert (
        np.mean([(score >= 0.5) == labels[doc_id] for doc_id, score in scores[400:]])
        >= 0.99
    )
    assert 0 < len(ensemble.weights) <= 15 and " if " in str(ensemble)


def test_fit_is_independent_of_partitioning_and_extra_columns(corpus, ensemble):
    df, labels_df, _ = corpus
    assert (
        fit_quality_classifier(
            with_conflicting_columns(df).repartition(5), labels_df.union(labels_df)
        )
        == ensemble
    )


def test_rules_compile_to_native_projection(spark):
    short_uppercase_rule = (
        Condition("words", False, 2),
        Condition("capital_share", True, 0.5),
    )
    model = RuleEnsemble(
        1.0, {short_uppercase_rule: -3.0, (Condition("digit_share", True, 0),): 0.5}
    )
    scored_df = model.score(
        documents(spark, ["AB CD", "AB CD EF", "ABcd", "A1BC", None]).repartition(1)
    )
    assert [
        score for (score,) in to_tuples(scored_df.orderBy("doc_id").select("score"))
    ] == pytest.approx(sigmoid(np.array([-2, 1, 1, -1.5, 1])))
    assert "Python" not in explain_plan(
        scored_df
    ) and "array_distinct" not in explain_plan(scored_df)


def test_lasso_solution_satisfies_optimality_conditions():
    rng = np.random.default_rng(1)
    dense = (rng.random((400, 12)) < 0.4).astype(float)
    labels = (rng.random(400) < sigmoid(3 * dense[:, 0] - 2 * dense[:, 1])).astype(
        float
    )
    features = SparseMatrix(*np.nonzero(dense), dense[dense > 0], dense.shape)
    weights, intercept = fit_logistic(features, labels, np.ones(400), lasso=10.0)
    gradient = dense.T @ (sigmoid(dense @ weights + intercept) - labels)
    assert np.flatnonzero(weights).tolist() == [0, 1]
    assert (
        gradient[:2] == pytest.approx([-10, 10], abs=0.01)
        and np.abs(gradient[2:]).max() <= 10
    )


def test_scores_edge_case_texts(spark, ensemble):
    df = with_conflicting_columns(
        documents(spark, [*EDGE_CASE_TEXTS, generate_text(Random(1), 100_000)])
    )
    scored_df = ensemble.score(df.withColumn("score", F.lit("old")))
    assert_columns_preserved(scored_df)
    scores = [
        score for _, score in to_sorted_tuples(scored_df.select("doc_id", "score"))
    ]
    assert all(0 <= score <= 1 for score in scores) and scores[0] == scores[1]


@pytest.mark.parametrize(
    "labels, low, high",
    [
        ([], 0.5, 0.5),
        ([(0, None), (None, 1), (1, 7), (99, 1)], 0.5, 0.5),
        ([(doc_id, 1) for doc_id in range(9)], 0.9, 1),
    ],
    ids=["none", "unusable", "one class"],
)
def test_insufficient_labels_produce_constant_score(spark, labels, low, high):
    df = documents(spark, EDGE_CASE_TEXTS)
    model = fit_quality_classifier(df, table(spark, labels, LABELS_SCHEMA))
    ((score,),) = to_tuples(model.score(df).select("score").distinct())
    assert low <= score <= high


def test_empty_input_returns_no_scores(spark, corpus):
    df = documents(spark, [])
    assert fit_quality_classifier(df, corpus[1]).score(df).count() == 0


def test_training_sample_is_capped_with_duplicate_ids(spark):
    df = spark.range(500).selectExpr("1L AS doc_id", "'text' AS text")
    model = fit_quality_classifier(
        df, table(spark, [(1, 1)], LABELS_SCHEMA), max_training_rows=4
    )
    assert sigmoid(model.intercept) == pytest.approx(4.5 / 5, abs=1e-3)
