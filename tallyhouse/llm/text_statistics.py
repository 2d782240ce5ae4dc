"""Per-document text statistics, as column expressions that require no shuffle."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.llm.expressions import (
    WORD_PATTERN,
    count_matches,
    let,
    record,
    split_words,
)

SYMBOL_PATTERN = "[#*$%&|<>]"
WINDOW_WORDS = 8


def base_counts(text: Column) -> Column:
    """Return a struct of ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words``."""
    return let(
        split_words(text),
        lambda words: record(
            n_words=F.size(words).cast("bigint"),
            word_chars=F.length(F.array_join(words, "")).cast("bigint"),
            n_symbols=count_matches(text, SYMBOL_PATTERN),
            n_dup_lines=count_duplicates(non_blank_lines(text)),
            n_repeat_words=count_repeated_window_words(words),
        ),
    )


def non_blank_lines(text: Column) -> Column:
    return F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))


def count_duplicates(values: Column) -> Column:
    """Count the array elements that duplicate an earlier element."""
    return let(
        values, lambda array: F.size(array) - F.size(F.array_distinct(array))
    ).cast("bigint")


def count_repeated_window_words(words: Column) -> Column:
    """Count the words covered by any repeated eight-word window, including its first occurrence.

    A hash prefilter rules out most texts in linear time. For the rest, windows are sorted and
    compared as strings, so the count is exact.
    """
    num_windows = F.size(words) - (WINDOW_WORDS - 1)
    has_duplicate_hashes = (
        count_duplicates(F.slice(_window_hashes(words), 1, num_windows)) > 0
    )
    exact_count = let(
        _find_repeated_window_starts(words, num_windows), _count_covered_words
    )
    return (
        F.when(num_windows < 2, 0)
        .when(has_duplicate_hashes, exact_count)
        .otherwise(0)
        .cast("bigint")
    )


def _window_hashes(words: Column, width: int = WINDOW_WORDS) -> Column:
    """Hash the ``width``-word window at each position by recursively combining the hashes of its halves."""
    if width == 1:
        return words
    return let(
        _window_hashes(words, width // 2),
        lambda half_hashes: F.transform(
            half_hashes,
            lambda left, i: F.xxhash64(left, F.get(half_hashes, i + width // 2)),
        ),
    )


def _find_repeated_window_starts(words: Column, num_windows: Column) -> Column:
    def build_window(start: Column) -> Column:
        return record(
            text=F.array_join(F.slice(words, start, WINDOW_WORDS), " "), start=start
        )

    def find_duplicate_starts(sorted_windows: Column) -> Column:
        def is_duplicate(window: Column, index: Column) -> Column:
            return (F.get(sorted_windows, index - 1).text == window.text) | (
                F.get(sorted_windows, index + 1).text == window.text
            )

        return F.sort_array(F.filter(sorted_windows, is_duplicate).start)

    return let(
        F.sort_array(F.transform(F.sequence(F.lit(1), num_windows), build_window)),
        find_duplicate_starts,
    )


def _count_covered_words(starts: Column) -> Column:
    non_overlapping_counts = F.transform(
        starts,
        lambda start, i: F.least(F.get(starts, i + 1) - start, F.lit(WINDOW_WORDS)),
    )
    return F.aggregate(
        non_overlapping_counts, F.lit(0), lambda total, count: total + count
    )
