"""Filter URLs using a curated allow/block list and association rules mined from labelled URLs.

Rule mining uses Spark's FP-growth; everything else uses built-in Spark functions.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.association_rules import match_rules, mine_rules
from tallyhouse.llm.columns import restore, stash_input_columns
from tallyhouse.llm.expressions import ascii_lower, record, text_or_empty
from tallyhouse.operators.joins import lookup
from tallyhouse.sources.scratch import stage

ALLOW, BLOCK = "allow", "block"

_URL_PATTERN = r"://([^/?#]*)([^?#]*)\??([^#]*)"


def extract_host(url: Column) -> Column:
    return ascii_lower(F.regexp_extract(url, _URL_PATTERN, 1))


def extract_path(url: Column) -> Column:
    return F.regexp_extract(url, _URL_PATTERN, 2)


def tokenize_url(url: Column) -> Column:
    """Return sorted, distinct alphabetic tokens prefixed by URL component, e.g. ``host:casino`` or ``query:ref``."""

    def tokenize_component(component: str, group_index: int) -> Column:
        tokens = F.regexp_extract_all(
            F.lower(F.regexp_extract(url, _URL_PATTERN, group_index)),
            F.lit(r"\p{L}+"),
            0,
        )
        return F.transform(
            tokens, lambda token: F.concat(F.lit(f"{component}:"), token)
        )

    return F.sort_array(
        F.array_distinct(
            F.concat(
                tokenize_component("host", 1),
                tokenize_component("path", 2),
                tokenize_component("query", 3),
            )
        )
    )


def apply_url_list(
    pages: DataFrame, url_list: Mapping[str, str], url_column: str = "url"
) -> DataFrame:
    """Add ``host``, ``path``, and the longest matching ``rule`` with its ``verdict`` (both null if none matches).

    ``url_list`` maps entries like ``example.org/ads/`` to a verdict. An entry matches its host and all
    subdomains when its path is a prefix of the URL's path. Ties on entry length go to the longer host.
    A null URL, or one without ``://``, has an empty host and path.
    """
    url = text_or_empty(url_column)
    host = F.col("host")
    path = F.col("path")
    match_exprs = [F.lit(None).cast("struct<rule: string, verdict: string>")]
    for entry in sorted(
        url_list,
        key=lambda entry: (len(entry), len(entry.partition("/")[0])),
        reverse=True,
    ):
        domain = entry.partition("/")[0]
        is_match = ((host == domain) | host.endswith(f".{domain}")) & path.startswith(
            entry.removeprefix(domain)
        )
        match_exprs.append(
            F.when(is_match, record(rule=F.lit(entry), verdict=F.lit(url_list[entry])))
        )
    best_match = F.coalesce(*match_exprs)
    parsed_df = stash_input_columns(
        pages, host=extract_host(url), path=extract_path(url)
    )
    classified_df = parsed_df.withColumns(
        {"rule": best_match.rule, "verdict": best_match.verdict}
    )
    return restore(classified_df, pages, "host", "path", "rule", "verdict")


def mine_block_rules(
    labelled_df: DataFrame,
    min_support: float = 0.005,
    min_count: int = 5,
    min_confidence: float = 0.9,
) -> DataFrame:
    """Mine the sets of ``tokens`` that predict a block, with their metrics, from ``url`` and ``blocked`` rows.

    ``support`` is the number of blocked URLs containing all the tokens. It must reach both ``min_count``
    and the ``min_support`` fraction of labelled URLs. ``confidence`` is the fraction of URLs containing
    the tokens that are blocked. A rule is pruned if a proper subset of its tokens is also a rule.
    ``anchor`` is the rule's rarest token.

    Long URLs are not truncated, and thresholds are inclusive. URLs are deduplicated, and a URL counts
    as blocked if any of its rows is. Extra columns and rows with a null URL or label are ignored.
    Empty input produces no rules.
    """
    urls = (
        labelled_df.dropna(subset=["url", "blocked"])
        .groupBy("url")
        .agg(F.bool_or("blocked").alias("blocked"))
    )
    count_exprs = F.count("*").alias("examples"), F.count_if("blocked").alias("support")
    baskets = stage(
        urls.groupBy(tokenize_url(F.col("url")).alias("basket")).agg(*count_exprs),
        "baskets",
    )
    (url_count,) = baskets.agg(F.sum("examples")).first()
    return mine_rules(
        baskets,
        max(1, min_count, math.ceil(min_support * (url_count or 0))),
        min_confidence,
    )


def filter_urls(
    pages: DataFrame,
    rules: DataFrame,
    url_list: Mapping[str, str] | None = None,
    url_column: str = "url",
) -> DataFrame:
    """Classify each row: by ``url_list`` if an entry matches, else ``block`` if a mined rule does, else ``allow``.

    Adds the columns of :func:`apply_url_list`, plus the ``matched_tokens`` and ``confidence`` of the
    highest-confidence matching mined rule, breaking ties by token order. A null, empty or unparseable
    URL has no tokens and is allowed. Long URLs are not truncated, duplicate rows are kept, and empty
    input gives empty output. Input columns are preserved unless an added column has the same name.
    """
    tokenized_df = stash_input_columns(
        pages, url=F.col(url_column), basket=tokenize_url(text_or_empty(url_column))
    )
    best_rule = F.min(F.struct(-F.col("confidence"), "tokens", "confidence"))
    matches_by_basket = match_rules(
        tokenized_df.select("basket").distinct(), rules
    ).groupBy("basket")
    best_matches = matches_by_basket.agg(
        best_rule.tokens.alias("matched_tokens"),
        best_rule.confidence.alias("confidence"),
    )
    classified_df = apply_url_list(
        lookup(tokenized_df, stage(best_matches, "matched"), "basket"), url_list or {}
    )
    verdict = F.coalesce(
        "verdict", F.when(F.col("confidence").isNull(), ALLOW).otherwise(BLOCK)
    )
    output_columns = "host", "path", "rule", "verdict", "matched_tokens", "confidence"
    return restore(classified_df.withColumn("verdict", verdict), pages, *output_columns)
