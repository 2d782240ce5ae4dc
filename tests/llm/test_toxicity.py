"""The abusive texts here are made up for the test, as is the slang that no lexicon knows."""

from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyhouse.llm.toxicity import VOTERS, fit_toxicity_classifier
from tallyhouse.llm.toxicity.label_model import fit_label_model
from tallyhouse.llm.toxicity.terms import mine_terms
from tallyhouse.llm.toxicity.voters import ballot
from tests.comparison import to_sorted_tuples, to_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    documents,
    junk,
    generate_text,
    inject_words,
    table,
    with_conflicting_columns,
)

LABELS_SCHEMA = "doc_id bigint, toxic int"
INSULTS = ["idiot", "Moron,", "LOSER!", "stupid", "worthless"]
SLANG = [f"grox{suffix}" for suffix in ("a", "ell", "ish", "um", "ot", "y")]


def generate_corpus(size, with_slang):
    rng, texts, labels = Random(5), [], []
    for i in range(size):
        text = (
            junk(rng, 0) if i % 23 == 0 else generate_text(rng, rng.randrange(10, 300))
        )
        toxic_terms = {0: INSULTS, 1: SLANG if with_slang else INSULTS}.get(i % 12)
        texts.append(inject_words(rng, text, toxic_terms) if toxic_terms else text)
        labels.append(int(bool(toxic_terms)))
    return texts, np.array(labels)


def collect_scores(classifier, df):
    return np.array(
        [
            score
            for _, score in to_sorted_tuples(
                classifier.score(df).select("doc_id", "score")
            )
        ]
    )


@pytest.fixture(scope="module")
def fitted(spark):
    texts, labels = generate_corpus(900, with_slang=True)
    df = documents(spark, texts)
    labels_df = table(spark, list(enumerate(labels[:300].tolist())), LABELS_SCHEMA)
    return fit_toxicity_classifier(with_conflicting_columns(df), labels_df), df, labels


def test_classifies_unlabelled_texts_including_slang(fitted):
    classifier, df, labels = fitted
    assert ((collect_scores(classifier, df) >= 0.3) == labels)[300:].mean() >= 0.995


def test_label_model_identifies_reliable_labelling_functions(fitted):
    accuracy = dict(
        zip((lf.name for lf in fitted[0].voters), fitted[0].label_model.accuracies)
    )
    assert (
        accuracy["insults"] > 0.95
        and accuracy["mined_words"] > 0.95
        and accuracy["shouting"] < 0.4
    )


def test_labelling_functions_detect_known_abuse_without_valid_labels(spark):
    texts, labels = generate_corpus(400, with_slang=False)
    df = documents(spark, texts)
    classifier = fit_toxicity_classifier(
        df, table(spark, [(None, 1), (0, None), (5, 0), (5, 1)], LABELS_SCHEMA)
    )
    assert ((collect_scores(classifier, df) >= 0.3) == labels).mean() >= 0.99


def test_accuracies_and_correlations_are_recovered_without_labels():
    rng, size = np.random.default_rng(2), 60_000
    is_toxic = rng.random(size) < 0.2
    vote_rates = np.where(
        is_toxic[:, None], [0.8, 0.6, 0.7, 0.5, 0.5], [0.02, 0.05, 0.1, 0.01, 0.2]
    )
    votes = rng.random(vote_rates.shape) < vote_rates
    correlated_votes = votes[:, 4] ^ (rng.random(size) < 0.02)
    votes = np.column_stack([votes, correlated_votes])
    vote_masks, counts = np.unique(votes @ (1 << np.arange(6)), return_counts=True)

    model = fit_label_model(
        vote_masks, np.full(len(vote_masks), np.nan), counts, [0.5] * 6, steps=500
    )
    assert model.accuracies == pytest.approx(
        [is_toxic[fired].mean() for fired in votes.T], abs=0.08
    )
    assert model.recalls == pytest.approx(votes[is_toxic].mean(axis=0), abs=0.08)
    assert (
        model.correlations[4, 5] > 0.9 and np.abs(model.correlations[0, 1:]).max() < 0.1
    )
    assert model.parents[5] == 4 or model.parents[4] == 5
    correlated_posterior, independent_posterior = model.posterior(
        np.array([0b110000, 0b000011])
    )
    assert correlated_posterior < 0.2 and independent_posterior > 0.7


def test_labelling_functions_fire_on_expected_patterns(spark):
    expected = {
        "What a bunch of «Idiots».": {"insults"},
        "The trash is collected on Mondays. " + "More words here. " * 200: set(),
        "You are such a loser, and stupid too": {
            "insults",
            "contempt",
            "sustained_abuse",
            "name_calling",
        },
        "Quel CRÉTIN, shut up": {"foreign_insults", "dismissals"},
        "I will hurt you, m0ron": {"threats", "masked_words"},
        "THIS IS SO GREAT! no bullshit": {"shouting", "profanity"},
        "Scunthorpe has a closer clownfish.": set(),
        "": set(),
    }
    rows = to_tuples(
        documents(spark, list(expected)).select("text", ballot(F.col("text"), VOTERS))
    )
    actual = {
        text: {lf.name for bit, lf in enumerate(VOTERS) if vote_mask >> bit & 1}
        for text, vote_mask in rows
    }
    assert actual == expected


def test_term_mining_ignores_benign_words_in_duplicated_toxic_text(spark):
    rng = Random(6)
    duplicate_rows = [
        (f"{generate_text(Random(0), 30)} quartz {generate_text(Random(1), 30)}", 1.0)
    ] * 50
    toxic_rows = [
        (inject_words(rng, generate_text(rng, 60), ["grox"]), 1.0) for _ in range(10)
    ]
    clean_rows = [(generate_text(rng, 60), 0.0) for _ in range(200)]
    terms = mine_terms(
        table(
            spark, duplicate_rows + toxic_rows + clean_rows, "text string, label double"
        ),
        10,
        100,
    )
    assert "grox" in terms and not [term for term in terms if term.startswith("qua")]


def test_term_mining_reduces_rare_variants_to_longest_common_prefix(spark):
    rng = Random(7)
    toxic_rows = [
        (inject_words(rng, generate_text(rng, 60), [f"grox{i}"]), 1.0)
        for i in range(10)
    ]
    clean_rows = [(generate_text(rng, 60), 0.0) for _ in range(100)]
    assert list(
        mine_terms(
            table(spark, toxic_rows + clean_rows, "text string, label double"), 10, 100
        )
    ) == ["grox*"]


def test_scores_edge_cases_and_detects_abuse_at_end_of_long_text(spark, fitted):
    long_text = generate_text(Random(1), 100_000)
    df = with_conflicting_columns(
        documents(spark, [*EDGE_CASE_TEXTS, long_text, long_text + " idiot" * 3000])
    )
    assert_columns_preserved(fitted[0].score(df.withColumn("score", F.lit("old"))))
    scores = collect_scores(fitted[0], df)
    assert (
        (scores >= 0).all()
        and (scores[:-1] < 0.3).all()
        and 0.5 < scores[-1] <= 1
        and scores[0] == scores[1]
    )


@pytest.mark.parametrize(
    "texts",
    [[], [None, None], EDGE_CASE_TEXTS],
    ids=["no rows", "null texts", "odd texts"],
)
def test_fit_handles_edge_cases_and_empty_input(spark, texts):
    df = documents(spark, texts)
    classifier = fit_toxicity_classifier(
        df.union(df), table(spark, [(0, 1), (1, 0), (5, 1), (6, 0)], LABELS_SCHEMA)
    )
    scores = collect_scores(classifier, df)
    assert len(scores) == len(texts) and ((scores >= 0) & (scores <= 1)).all()
