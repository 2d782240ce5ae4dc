"""An interpretable text quality classifier based on a sparse rule ensemble (Friedman and Popescu, 2008).

Shallow boosted trees generate candidate rules over text statistics, and the lasso selects a few to compile
into one Spark expression. Scoring is therefore a plain projection that computes only the statistics it uses.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import reduce
from operator import and_
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.columns import with_struct_fields
from tallyhouse.llm.expressions import (
    count_matches,
    let,
    record,
    text_or_empty,
    split_words,
)
from tallyhouse.llm.learning import (
    SparseMatrix,
    fit_logistic,
    sigmoid,
    sample_training_data,
    clean_labels,
)
from tallyhouse.llm.text_statistics import (
    SYMBOL_PATTERN,
    count_duplicates,
    non_blank_lines,
)
from tallyhouse.sources.scratch import stage

_LEARNING_RATE = 0.3
_ROWS_PER_TREE = 5_000


def _safe_ratio(numerator: Column, denominator: Column) -> Column:
    return numerator / F.greatest(denominator, F.lit(1))


def _count_consecutive_repeats(words: Column) -> Column:
    return F.size(F.filter(words, lambda word, i: word == F.get(words, i - 1)))


# Each statistic is a function of a text and its words.
STATISTICS = {
    "words": lambda text, words: F.size(words),
    "characters_per_word": lambda text, words: _safe_ratio(
        F.length(text), F.size(words)
    ),
    "words_per_line": lambda text, words: _safe_ratio(
        F.size(words), F.size(non_blank_lines(text))
    ),
    "repeated_lines": lambda text, words: count_duplicates(non_blank_lines(text)),
    "repeated_word_share": lambda text, words: _safe_ratio(
        count_duplicates(words), F.size(words)
    ),
    "echoed_word_share": lambda text, words: _safe_ratio(
        _count_consecutive_repeats(words), F.size(words)
    ),
    "symbols_per_word": lambda text, words: _safe_ratio(
        count_matches(text, SYMBOL_PATTERN), F.size(words)
    ),
    "exclamations_per_word": lambda text, words: _safe_ratio(
        count_matches(text, "[!?]"), F.size(words)
    ),
    "stops_per_word": lambda text, words: _safe_ratio(
        count_matches(text, "[.,]"), F.size(words)
    ),
    "capital_share": lambda text, words: _safe_ratio(
        count_matches(text, r"\p{Lu}"), F.length(text)
    ),
    "digit_share": lambda text, words: _safe_ratio(
        count_matches(text, "[0-9]"), F.length(text)
    ),
}


class Condition(NamedTuple):
    statistic: str
    above: bool
    threshold: float

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


def evaluate_rule(rule: Rule, statistics):
    """Return whether all conditions hold, as a Column for a struct column or a mask for a mapping of arrays."""
    predicates = (
        statistics[name] > threshold if above else statistics[name] <= threshold
        for name, above, threshold in rule
    )
    return reduce(and_, predicates)


@dataclass(frozen=True)
class RuleEnsemble:
    """Models the log odds of good quality as the ``intercept`` plus the ``weights`` of all matching rules."""

    intercept: float
    weights: Mapping[Rule, float]

    def __str__(self) -> str:
        rules = (
            f"{weight:+.2f} if {' and '.join(map(str, rule))}"
            for rule, weight in self.weights.items()
        )
        return "\n".join([f"{self.intercept:+.2f}", *rules])

    def probability(self, text: Column) -> Column:
        def compute_margin(statistics: Column) -> Column:
            terms = (
                F.when(evaluate_rule(rule, statistics), weight).otherwise(0.0)
                for rule, weight in self.weights.items()
            )
            return F.aggregate(
                F.array(*terms), F.lit(self.intercept), lambda total, term: total + term
            )

        used_statistics = sorted(
            {condition.statistic for rule in self.weights for condition in rule}
        )
        log_odds = (
            let(_compute_statistics(text, used_statistics), compute_margin)
            if used_statistics
            else F.lit(self.intercept)
        )
        return 1 / (1 + F.exp(-log_odds))

    def score(self, documents: DataFrame, text_column: str = "text") -> DataFrame:
        """Add a ``score`` column between 0 and 1 that depends only on the document's full text.

        Null text is treated as empty, with all statistics 0. Identical texts get identical scores.
        An existing ``score`` is overwritten and other columns are preserved. Empty input returns no rows.
        """
        return with_struct_fields(
            documents, record(score=self.probability(text_or_empty(text_column)))
        )


def fit_quality_classifier(
    documents: DataFrame,
    labels: DataFrame,
    label_column: str = "quality",
    max_training_rows: int = 30_000,
    num_trees: int = 30,
    max_depth: int = 3,
    lasso: float = 1.0,
    seed: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> RuleEnsemble:
    """Fit a rule ensemble on the documents labelled 0 or 1, sampling if there are more than ``max_training_rows``.

    Only the sample's statistics are collected to the driver. Null labels and ids are ignored, and
    conflicting labels are averaged. Among rules that match the same rows, the shortest is kept. With no
    labels every text scores 0.5, and with labels of a single class that class is always predicted.
    """
    texts = documents.select(
        F.col(id_column).alias("id"), text_or_empty(text_column).alias("text")
    )
    sample = sample_training_data(
        texts, clean_labels(labels, id_column, label_column), max_training_rows
    )
    features = stage(
        with_struct_fields(
            sample, _compute_statistics(F.col("text"), list(STATISTICS))
        ).drop("text"),
        "statistics",
    )
    table = (
        features.orderBy(F.xxhash64("id"), *features.columns)
        .limit(max_training_rows)
        .toArrow()
    )
    statistics = {name: table[name].to_numpy() for name in STATISTICS}
    targets = table["label"].to_numpy()
    rules = _generate_boosted_rules(
        statistics, targets, num_trees, max_depth, np.random.default_rng(seed)
    )
    return _fit_rule_weights(
        sorted(set(rules), key=lambda rule: (len(rule), rule)),
        statistics,
        targets,
        lasso,
    )


def _compute_statistics(text: Column, names: list[str]) -> Column:
    def build_struct(words: Column) -> Column:
        return record(
            **{name: STATISTICS[name](text, words).cast("double") for name in names}
        )

    return let(split_words(text), build_struct)


def _generate_boosted_rules(
    statistics: Mapping[str, np.ndarray],
    targets: np.ndarray,
    num_trees: int,
    max_depth: int,
    rng: np.random.Generator,
) -> Iterator[Rule]:
    """Fit each tree to the residuals of the earlier ones and yield the path to every non-root node as a rule."""
    margins = np.full(
        len(targets), np.log((targets.sum() + 1) / (len(targets) - targets.sum() + 1))
    )

    def grow_tree(path: Rule, rows: np.ndarray) -> Iterator[Rule]:
        probabilities = sigmoid(margins[rows])
        residuals = targets[rows] - probabilities
        hessians = probabilities * (1 - probabilities)
        sampled_features = (
            rng.permutation(list(statistics))[: 2 * len(statistics) // 3]
            if len(path) < max_depth
            else []
        )
        splits = [
            (*_find_best_split(statistics[name][rows], residuals, hessians), str(name))
            for name in sampled_features
        ]
        gain, threshold, name = max(splits, default=(0.0, 0.0, ""))
        if gain > 1:
            for condition in (
                Condition(name, False, threshold),
                Condition(name, True, threshold),
            ):
                redundant = (
                    existing for existing in path if existing[:2] == condition[:2]
                )
                branch = tuple(sorted({*path, condition}.difference(redundant)))
                yield branch
                yield from grow_tree(
                    branch, rows[evaluate_rule((condition,), statistics)[rows]]
                )
        elif path:
            margins[evaluate_rule(path, statistics)] += (
                _LEARNING_RATE * residuals.sum() / (hessians.sum() + 1)
            )

    for _ in range(num_trees):
        yield from grow_tree(
            (),
            rng.permutation(len(targets))[
                : min(_ROWS_PER_TREE, 3 * len(targets) // 4 + 1)
            ],
        )


def _find_best_split(
    values: np.ndarray, residuals: np.ndarray, hessians: np.ndarray
) -> tuple[float, float]:
    """Return the best split's second-order gain and its threshold, the midpoint of two adjacent values."""
    unique_values, bin_idx = np.unique(values, return_inverse=True)
    if len(unique_values) < 2:
        return 0.0, 0.0
    cum_residual, cum_hessian = (
        np.cumsum(np.bincount(bin_idx, weights)) for weights in (residuals, hessians)
    )
    gains = cum_residual**2 / (cum_hessian + 1) + (
        cum_residual[-1] - cum_residual
    ) ** 2 / (cum_hessian[-1] - cum_hessian + 1)
    best = gains[:-1].argmax()
    return float(gains[best] - gains[-1]), float(unique_values[best : best + 2].mean())


def _fit_rule_weights(
    rules: list[Rule],
    statistics: Mapping[str, np.ndarray],
    targets: np.ndarray,
    lasso: float,
) -> RuleEnsemble:
    rules_by_mask: dict[bytes, Rule] = {}
    for rule in rules:
        rules_by_mask.setdefault(
            np.packbits(evaluate_rule(rule, statistics)).tobytes(), rule
        )
    rules = list(rules_by_mask.values())
    matches = (
        np.array([evaluate_rule(rule, statistics) for rule in rules], bool)
        .reshape(len(rules), len(targets))
        .T
    )
    # Collapse rows that match the same rules into one weighted sample.
    _, first_idx, group_idx = np.unique(
        np.packbits(matches, axis=1), axis=0, return_index=True, return_inverse=True
    )
    counts = np.bincount(group_idx)
    rows, columns = np.nonzero(matches[first_idx])
    features = SparseMatrix(
        rows, columns, np.ones(len(rows)), (len(first_idx), len(rules))
    )
    weights, intercept = fit_logistic(
        features, np.bincount(group_idx, targets) / counts, counts, lasso=lasso
    )
    return RuleEnsemble(
        intercept,
        {rule: float(weight) for rule, weight in zip(rules, weights) if weight},
    )
