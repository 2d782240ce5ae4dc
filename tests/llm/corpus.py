"""Small test corpora. All text, including the low-quality and toxic samples, is synthetic."""

from __future__ import annotations

import re
from collections.abc import Sequence
from itertools import product
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.sources.table import create_local_dataframe

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
VOCABULARY = [
    "".join(parts)
    for parts in product(
        ["ba", "de", "ki", "lo", "mu", "ré", "sa", "tü", "ne"], repeat=3
    )
]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "Two words",
    "ÉÇ İstanbul ΣΊΣΥΦΟΣ straße",
    "no\u00a0break and\u2003wide \u3000space\x85here\u2028too",
    "😀 outside 𝔘 the 😀😀 basic plane",
    "nul\x00inside\r\nwindows lines\r\nwindows lines\r\n",
    "it's  spaced   out ,  isn't it ?\n\n\n  <|endoftext|>  next\n",
    "x" * 5000,
]

# Column names that the operators use internally, plus some that need quoting.
CONFLICTING_COLUMN_NAMES = """id key size place serial receiver basket hashes fields label spans block turn missing urn through
    _salt _hash _pieces _input0 _input1 a.b tick`mark""".split()


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(rng: Random, num_words: int) -> str:
    """Generate sentences of synthetic words, with a few sentences per line."""
    separators = rng.choices(
        [" ", ", ", ". ", ".\n"], [40, 3, 4, 1], k=num_words - 1
    ) + ["."]
    return "".join(
        word + separator
        for word, separator in zip(rng.choices(VOCABULARY, k=num_words), separators)
    )


def junk(rng: Random, variant: int) -> str:
    """Generate one of four kinds of low-quality text: all caps, symbol-heavy, navigation menu or repeated words."""
    tokens = words(generate_text(rng, rng.randrange(40, 120)))
    return [
        " ".join(f"{word.upper()}!!" for word in tokens),
        " ".join(word + 3 * rng.choice("#*$%&") for word in tokens),
        " | ".join(tokens),
        " ".join(word for word in tokens[:12] for _ in range(6)),
    ][variant % 4]


def inject_words(rng: Random, text: str, extra_words: Sequence[str]) -> str:
    """Insert words from ``extra_words`` at random positions: two, plus about one per forty words of text."""
    tokens = text.split(" ")
    for _ in range(2 + len(tokens) // 40):
        tokens.insert(rng.randrange(len(tokens)), rng.choice(extra_words))
    return " ".join(tokens)


def table(spark: SparkSession, rows: Sequence[tuple], schema: str) -> DataFrame:
    column_names = [field.split()[0] for field in schema.split(", ")]
    return create_local_dataframe(
        spark, [dict(zip(column_names, row)) for row in rows], schema
    )


def documents(
    spark: SparkSession,
    texts: Sequence[str | None],
    sources: Sequence[str | None] = ("web",),
) -> DataFrame:
    rows = [
        (doc_id, text, "en", sources[doc_id % len(sources)], len(text or ""))
        for doc_id, text in enumerate(texts)
    ]
    return table(spark, rows, DOCUMENTS_SCHEMA)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    extra_cols = [
        F.lit(name).alias(name)
        for name in CONFLICTING_COLUMN_NAMES
        if name not in df.columns
    ]
    return df.select(
        "*", *extra_cols, F.create_map(F.lit("k"), F.lit(1)).alias("a map")
    )


def assert_columns_preserved(result_df: DataFrame, *replaced_cols: str) -> None:
    """Assert that the columns added by :func:`with_conflicting_columns` are unchanged, except ``replaced_cols``."""
    rows = result_df.toArrow().to_pylist()
    assert rows and len(set(result_df.columns)) == len(result_df.columns)
    for row in rows:
        assert all(
            row[name] == name
            for name in CONFLICTING_COLUMN_NAMES
            if name not in replaced_cols
        )
        assert row["a map"] == [("k", 1)]
