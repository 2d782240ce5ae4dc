"""A linear classifier over term features, trained on the label model's posterior labels."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.batches import sizes_to_offsets, chunk_texts
from tallyhouse.llm.expressions import text_or_empty
from tallyhouse.llm.learning import (
    SparseMatrix,
    fit_logistic,
    sigmoid,
    sample_training_data,
    clean_labels,
)
from tallyhouse.llm.toxicity.label_model import LabelModel, fit_label_model
from tallyhouse.llm.toxicity.terms import TokenizedTexts, mine_terms
from tallyhouse.llm.toxicity.voters import (
    VOTERS,
    LexiconVoter,
    Voter,
    ballot,
    build_mined_voters,
)
from tallyhouse.sources.scratch import stage

# Including the three mined voters, this caps the table of distinct vote patterns at 2**18 rows per label.
MAX_VOTERS = 15
# Log-likelihood ratio thresholds for candidate terms, and for terms unlikely to be explained by chance.
_SOME_EVIDENCE, _STRONG_EVIDENCE = 6.0, 10.0
# Added to a text's word count so that a single word cannot dominate the score of a very short text.
_SMOOTHING_WORDS = 50
_TERM_RIDGE, _SHARED_RIDGE = 1.0, 0.01


@dataclass(frozen=True)
class TermFeaturizer:
    """Builds one feature per term and one per tier, so that rare terms share weight with others in their tier.

    Each word counts toward the first term that matches it. A text's features sum to the square root
    of its density of matched words.
    """

    terms: Sequence[str]
    tiers: np.ndarray

    @property
    def width(self) -> int:
        return len(self.terms) + int(self.tiers.max(initial=0)) + 1

    def of(self, texts: pa.Array) -> SparseMatrix:
        words = TokenizedTexts(texts)
        term_ids = words.matches(self.terms).min(axis=0)[words.code]
        text_ids = words.text[term_ids < len(self.terms)]
        term_ids = term_ids[term_ids < len(self.terms)].astype(np.int64)
        flat_indices = text_ids * self.width + np.array(
            [term_ids, len(self.terms) + self.tiers[term_ids]]
        )
        flat_indices, counts = np.unique(flat_indices, return_counts=True)
        rows, columns = np.divmod(flat_indices, self.width)
        scale = np.bincount(text_ids)[rows] * (
            words.per_text[rows] / _SMOOTHING_WORDS + 1
        )
        return SparseMatrix(
            rows, columns, counts / np.sqrt(scale), (len(texts), self.width)
        )


@dataclass(frozen=True)
class ToxicityClassifier:
    """A fitted classifier, with the voters and label model used to train it."""

    voters: Sequence[Voter]
    label_model: LabelModel
    features: TermFeaturizer
    weights: np.ndarray
    intercept: float

    def score(self, documents_df: DataFrame, text_column: str = "text") -> DataFrame:
        """Add a toxicity ``score`` between 0 and 1, computed solely from the row's full text.

        Null text is treated as empty and scored by the intercept alone. Identical texts get identical
        scores. Other columns pass through, but an existing ``score`` is overwritten. Empty input
        returns an empty result.
        """

        @F.arrow_udf("double")
        def predict_toxicity(texts: pa.Array) -> pa.Array:
            margins = [
                self.features.of(texts[chunk]).times(self.weights)
                for chunk in chunk_texts(texts)
            ]
            return pa.array(sigmoid(np.concatenate(margins) + self.intercept))

        return documents_df.withColumn(
            "score", predict_toxicity(text_or_empty(text_column))
        )


def fit_toxicity_classifier(
    documents_df: DataFrame,
    labels_df: DataFrame,
    label_column: str = "toxic",
    voters: Sequence[Voter] = VOTERS,
    max_training_rows: int = 50_000,
    max_terms: int = 2048,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> ToxicityClassifier:
    """Train a classifier from the ``voters`` and the 0/1 labels in ``labels_df``, which may be empty.

    1. Mine terms associated with texts labeled toxic, and use them as additional voters.
    2. Apply the voters to all documents, and fit the label model to the vote pattern counts.
    3. Assign each document its known label, falling back to its posterior label.
    4. Learn the classifier's terms and weights from those labels.

    Steps 1 and 4 use at most ``max_training_rows`` documents and mine at most ``max_terms`` terms.
    Null labels and ids are ignored, conflicting labels are treated as unknown, and duplicate rows
    each contribute votes. With no training documents, every text scores 0.5.
    """
    if not 0 < len(voters) <= MAX_VOTERS:
        raise ValueError(f"There must be between 1 and {MAX_VOTERS} voters.")
    texts_df = documents_df.select(
        F.col(id_column).alias("id"), text_or_empty(text_column).alias("text")
    )
    known_labels_df = stage(
        clean_labels(labels_df, id_column, label_column).filter("label IN (0, 1)"),
        "labels",
    )
    term_scores = mine_terms(
        sample_training_data(texts_df, known_labels_df, max_training_rows),
        _SOME_EVIDENCE,
        max_terms,
    )
    all_voters = [*voters, *build_mined_voters(term_scores, _STRONG_EVIDENCE)]

    label_model, posteriors_df = _infer_posterior_labels(
        texts_df, known_labels_df, all_voters
    )
    sample_df = sample_training_data(texts_df, posteriors_df, max_training_rows)
    featurizer = _select_features(
        mine_terms(sample_df, _SOME_EVIDENCE, max_terms), voters
    )
    return ToxicityClassifier(
        all_voters,
        label_model,
        featurizer,
        *_fit_weights(sample_df, featurizer, max_training_rows),
    )


def _infer_posterior_labels(
    texts_df: DataFrame, known_labels_df: DataFrame, voters: Sequence[Voter]
) -> tuple[LabelModel, DataFrame]:
    votes_df = stage(
        texts_df.select("id", ballot(F.col("text"), voters).alias("ballot")), "ballots"
    )
    vote_counts_df = stage(
        votes_df.groupBy("id", "ballot").count().join(known_labels_df, "id", "left"),
        "ballots",
    )
    pattern_counts = vote_counts_df.groupBy("ballot", "label").sum("count").toArrow()
    sorted_counts = pattern_counts.sort_by(
        [("ballot", "ascending"), ("label", "ascending")]
    )
    vote_masks, labels, counts = (column.to_numpy() for column in sorted_counts.columns)
    model = fit_label_model(
        vote_masks, labels, counts, [voter.trust for voter in voters]
    )

    vote_masks = np.unique(vote_masks)
    posteriors_df = texts_df.sparkSession.createDataFrame(
        pa.table({"ballot": vote_masks, "posterior": model.posterior(vote_masks)})
    )
    labeled_df = vote_counts_df.join(F.broadcast(posteriors_df), "ballot").withColumn(
        "label", F.coalesce("label", "posterior")
    )
    return model, clean_labels(labeled_df, "id", "label")


def _select_features(
    term_scores: dict[str, float], voters: Sequence[Voter]
) -> TermFeaturizer:
    """Build a featurizer with lexicon terms and strongly associated terms in tier 0, and weaker terms in tier 1."""
    tiers = {
        term: 0
        for voter in voters
        if isinstance(voter, LexiconVoter)
        for term in voter.terms
    }
    for term, score in term_scores.items():
        tiers.setdefault(term, int(score < _STRONG_EVIDENCE))
    terms_by_specificity = sorted(
        tiers, key=lambda term: (term.endswith("*"), -len(term), term)
    )
    return TermFeaturizer(
        terms_by_specificity,
        np.array([tiers[term] for term in terms_by_specificity], np.int64),
    )


def _fit_weights(
    sample_df: DataFrame, featurizer: TermFeaturizer, max_rows: int
) -> tuple[np.ndarray, float]:
    """Fit a logistic regression on the driver and return its weights and intercept.

    Only the sample's non-zero features are collected: a few per toxic text, and none for most others.
    """

    def featurize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in (batch[chunk] for chunk in chunk_texts(batch["text"])):
                matrix = featurizer.of(rows["text"])
                offsets = sizes_to_offsets(
                    np.bincount(matrix.rows, minlength=len(rows))
                )
                list_arrays = [
                    pa.ListArray.from_arrays(offsets, entries)
                    for entries in (matrix.columns, matrix.values)
                ]
                yield pa.record_batch(
                    [rows["id"], rows["label"], *list_arrays],
                    ["id", "label", "columns", "values"],
                )

    schema = f"id {dict(sample_df.dtypes)['id']}, label double, columns array<bigint>, values array<double>"
    features_df = sample_df.select("id", "text", "label").mapInArrow(
        featurize_batches, schema
    )
    table = (
        features_df.orderBy(F.xxhash64("id"), "columns", "values")
        .limit(max_rows)
        .toArrow()
    )
    columns = table["columns"].combine_chunks()
    values = table["values"].combine_chunks()
    entries = columns.value_parent_indices(), columns.flatten(), values.flatten()
    matrix = SparseMatrix(
        *(part.to_numpy() for part in entries), (len(table), featurizer.width)
    )
    ridge = np.where(
        np.arange(featurizer.width) < len(featurizer.terms), _TERM_RIDGE, _SHARED_RIDGE
    )
    return fit_logistic(
        matrix, table["label"].to_numpy(), np.ones(len(table)), ridge=ridge
    )
