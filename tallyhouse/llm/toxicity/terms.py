"""Match terms in texts and mine terms that predict a class. A term is a lowercase word or a stem like ``insul*``."""

from __future__ import annotations

import math
import string
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.batches import text_bytes, chunk_texts, texts_from_bytes
from tallyhouse.operators.joins import lookup
from tallyhouse.sources.scratch import stage

STEM_LENGTHS = (3, 4, 5, 6, 7)
# Non-ASCII quotes, dashes and other punctuation to trim from tokens.
_UNICODE_PUNCTUATION = "¡¿«»‘’‚“”„–—…"
# Expected fraction of a toxicity marker's occurrences that fall in toxic texts.
_MARKER_PURITY = 0.9

_SEPARATORS = (string.punctuation + string.whitespace).encode()
_NORMALIZATION_TABLE = bytes.maketrans(
    string.ascii_uppercase.encode() + _SEPARATORS,
    string.ascii_lowercase.encode() + b" " * len(_SEPARATORS),
)


class TokenizedTexts:
    """The tokens of a batch of texts, in order, each with a ``text`` index and a ``code`` into ``vocabulary``."""

    def __init__(self, texts: pa.Array):
        data, offsets = text_bytes(texts)
        normalized = texts_from_bytes(
            np.frombuffer(data.tobytes().translate(_NORMALIZATION_TABLE), np.uint8),
            offsets,
        )
        tokens = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(normalized))
        encoded = tokens.flatten().dictionary_encode()
        self.vocabulary = pc.utf8_lower(
            pc.utf8_trim(encoded.dictionary, _UNICODE_PUNCTUATION)
        )
        self.code = encoded.indices.to_numpy()
        self.text = tokens.value_parent_indices().to_numpy()
        self.per_text = tokens.value_lengths().to_numpy()

    def matches(self, terms: Sequence[str]) -> np.ndarray:
        """Return the index in ``terms`` of each vocabulary word and its stems, or ``len(terms)`` if absent.

        The result is indexed by ``[form, code]``, where form 0 is the whole word and the rest are stems.
        """
        whole_words = pa.array(
            [None if term.endswith("*") else term for term in terms], pa.large_string()
        )
        indices_by_form = [pc.index_in(self.vocabulary, whole_words)]
        for length in sorted({len(term) - 1 for term in terms if term.endswith("*")}):
            stems = [term[:-1] if term[length:] == "*" else None for term in terms]
            prefixes = pc.utf8_slice_codeunits(self.vocabulary, 0, length)
            indices_by_form.append(
                pc.index_in(prefixes, pa.array(stems, pa.large_string()))
            )
        return np.array(
            [indices.fill_null(len(terms)).to_numpy() for indices in indices_by_form]
        )


def mine_terms(
    labelled_df: DataFrame, min_evidence: float, max_terms: int
) -> dict[str, float]:
    """Return the terms in ``text`` that best predict a ``label`` above 0.5, with their evidence, strongest first.

    Evidence is the log-likelihood ratio of a term being a toxicity marker versus following the base
    rate. Toxic occurrences are deduplicated by their two neighbouring words, so a heavily duplicated
    text does not turn all its rare words into markers. A stem is scored only on words that no more
    specific term covers, and at least two of them must occur in toxic texts.
    """
    occurrences = labelled_df.select("text", "label").mapInArrow(
        _extract_word_occurrences, "word string, context bigint, clean bigint"
    )
    contexts = occurrences.groupBy("word", "context").agg(F.sum("clean").alias("clean"))
    count_exprs = F.count("context").alias("toxic"), F.sum("clean").alias("clean")
    word_counts = stage(contexts.groupBy("word").agg(*count_exprs), "words")
    toxic_count, clean_count = word_counts.agg(F.sum("toxic"), F.sum("clean")).first()
    if not (toxic_count and clean_count):
        return {}
    base_rate = toxic_count / (toxic_count + clean_count)
    purity = max(_MARKER_PURITY, (1 + base_rate) / 2)
    evidence = F.sum("toxic") * math.log(purity / base_rate) + F.sum(
        "clean"
    ) * math.log((1 - purity) / (1 - base_rate))
    has_support = (F.count_if(F.col("toxic") > 0) > 1) | ~F.col("term").endswith("*")

    def select_terms_by_evidence(df: DataFrame) -> DataFrame:
        scored_terms = df.groupBy("term").agg(
            F.when(has_support, evidence).alias("evidence")
        )
        return scored_terms.where(F.col("evidence") >= min_evidence)

    word = F.col("word")
    stems = (
        F.when(F.length(word) >= length, F.concat(word.substr(1, length), F.lit("*")))
        for length in STEM_LENGTHS
    )
    candidates = word_counts.select(
        "*", F.posexplode(F.array(*stems, word)).alias("closeness", "term")
    ).where("term != ''")
    most_specific_term = F.max_by("term", "closeness").alias("term")
    word_terms = (
        lookup(candidates, select_terms_by_evidence(candidates), "term", "inner")
        .groupBy(*word_counts.columns)
        .agg(most_specific_term)
    )
    return dict(
        select_terms_by_evidence(word_terms)
        .orderBy(F.desc("evidence"), "term")
        .limit(max_terms)
        .collect()
    )


def _extract_word_occurrences(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield a ``context`` hash per token in toxic texts, and a ``clean`` count per word in the other texts."""
    for batch in batches:
        for chunk in (batch[chunk_slice] for chunk_slice in chunk_texts(batch["text"])):
            tokens = TokenizedTexts(chunk["text"])
            vocab_hashes = pd.util.hash_array(
                tokens.vocabulary.to_numpy(zero_copy_only=False), categorize=False
            )
            token_hashes = vocab_hashes.view(np.int64)[tokens.code]
            same_text = tokens.text[1:] == tokens.text[:-1]
            context_hashes = token_hashes.copy()
            context_hashes[1:] += 3 * token_hashes[:-1] * same_text
            context_hashes[:-1] += 5 * token_hashes[1:] * same_text

            is_toxic = chunk["label"].to_numpy()[tokens.text] > 0.5
            clean_counts = np.bincount(tokens.code[~is_toxic])
            clean_codes = np.flatnonzero(clean_counts)
            yield _build_occurrence_batch(
                tokens,
                tokens.code[is_toxic],
                pa.array(context_hashes[is_toxic]),
                np.zeros(is_toxic.sum(), np.int64),
            )
            yield _build_occurrence_batch(
                tokens,
                clean_codes,
                pa.nulls(len(clean_codes), pa.int64()),
                clean_counts[clean_codes],
            )


def _build_occurrence_batch(
    tokens: TokenizedTexts,
    codes: np.ndarray,
    context_hashes: pa.Array,
    clean_counts: np.ndarray,
) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "word": tokens.vocabulary.take(codes).cast(pa.string()),
            "context": context_hashes,
            "clean": clean_counts,
        }
    )
