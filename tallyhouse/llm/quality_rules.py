"""Line-level quality filtering: remove non-prose lines, then reject documents that lost too much text.

The rules follow those published for C4 (Raffel et al., 2020) and RefinedWeb (Penedo et al., 2023).
Everything runs as a single projection of built-in Spark functions, without a shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.columns import with_struct_fields
from tallyhouse.llm.expressions import (
    WORD_PATTERN,
    count_matches,
    let,
    record,
    text_or_empty,
)
from tallyhouse.llm.text_statistics import base_counts

LineRule = Callable[[Column], Column]

# Sentence and clause punctuation in Latin, CJK, Arabic and Indic scripts.
_SENTENCE_MARK = "[.!?,;:…。！？，、؟،।]"
# Separators used in menus and breadcrumbs.
_MENU_SEPARATOR = "[|>»›·•]"
# Labels of links and buttons.
_MENU_LABELS = "home|menu|search|sign in|sign up|log in|log out|next page|previous page|read more|back to top|skip to content"
# Phrases from legal footers, consent banners and placeholder text.
_BOILERPLATE_PHRASES = (
    "all rights reserved|privacy policy|cookie policy|terms of use|terms of service|uses? cookies"
    "|enable javascript|subscribe to our newsletter|lorem ipsum"
)
# Longer lines containing a boilerplate phrase are assumed to be prose about that topic.
_MAX_BOILERPLATE_CHARS = 200


def _density_rule(pattern: str, min_density: float, at_least: int) -> LineRule:
    return lambda line: count_matches(line, pattern) >= F.greatest(
        F.length(line) * min_density, F.lit(at_least)
    )


# Each rule returns true if a line should be removed. A removal is attributed to the first matching rule.
LINE_RULES: Mapping[str, LineRule] = {
    "navigation_label": lambda line: line.rlike(
        rf"(?i)^[\s\p{{Punct}}]*+(?:{_MENU_LABELS})[\s\p{{Punct}}]*+$"
    ),
    "navigation_bar": _density_rule(_MENU_SEPARATOR, 0.04, at_least=2),
    "boilerplate": lambda line: (F.length(line) <= _MAX_BOILERPLATE_CHARS)
    & F.lower(line).rlike(_BOILERPLATE_PHRASES),
    "keyword_stuffing": _density_rule(r" (\S++)(?: \1(?!\S)){3}", 0.01, at_least=2),
    "no_punctuation": lambda line: ~line.rlike(_SENTENCE_MARK),
    "repeated_punctuation": _density_rule("[!?]{2,}", 0.04, at_least=2),
    "symbols": _density_rule("[#*$%&<>{}~^]", 0.15, at_least=3),
}


def clean_documents(
    documents: DataFrame,
    rules: Mapping[str, LineRule] = LINE_RULES,
    max_lost_share: float = 0.5,
    min_words: int = 20,
    max_repeat_percent: int = 30,
    text_column: str = "text",
) -> DataFrame:
    """Add the cleaned text, quality metrics and filter flags to each row.

    - ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``: counts for the original text.
    - ``base_failed``: fewer than ``min_words`` words, or more than ``max_repeat_percent`` of them in repeated n-grams.
    - ``cleaned_text``: the lines that pass every rule, unchanged. Blank lines are preserved.
    - ``removed_lines``: the number of lines removed per rule. ``lost_share``: the fraction of characters removed.
    - ``kept``: not ``base_failed``, with at most ``max_lost_share`` removed. Text exactly at a threshold is kept.

    Null text is treated as empty: all counts are 0 and it fails the length check. Long texts are not
    truncated. Rows are evaluated independently, so duplicates get the same result. Empty input returns
    no rows. Other columns are preserved, including nulls, unless an added column has the same name.
    """
    with_counts = with_struct_fields(documents, base_counts(text_or_empty(text_column)))
    cleaned = with_struct_fields(
        with_counts, _clean_lines(text_or_empty(text_column), rules)
    )
    word_count = F.col("n_words")
    base_failed = (word_count < min_words) | (
        100 * F.col("n_repeat_words") > max_repeat_percent * word_count
    )
    passes_filters = ~base_failed & (F.col("lost_share") <= max_lost_share)
    return cleaned.withColumns({"base_failed": base_failed, "kept": passes_filters})


def _clean_lines(text: Column, rules: Mapping[str, LineRule]) -> Column:
    def classify_line(line: Column) -> Column:
        failed_rule = F.when(~line.rlike(WORD_PATTERN), F.lit(None).cast("string"))
        for name, predicate in rules.items():
            failed_rule = failed_rule.when(predicate(line), name)
        return record(text=line, fault=failed_rule)

    def build_result(lines: Column) -> Column:
        rule_names = F.array(*map(F.lit, rules)).cast("array<string>")
        removed_counts = F.transform(
            rule_names,
            lambda name: F.size(F.filter(lines, lambda line: line.fault == name)),
        )
        return let(
            F.array_join(F.filter(lines, lambda line: line.fault.isNull()).text, "\n"),
            lambda cleaned_text: record(
                cleaned_text=cleaned_text,
                removed_lines=F.map_from_arrays(rule_names, removed_counts),
                lost_share=(F.length(text) - F.length(cleaned_text))
                / F.greatest(F.length(text), F.lit(1)),
            ),
        )

    return let(F.transform(F.split(text, "\n"), classify_line), build_result)
