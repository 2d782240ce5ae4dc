"""Incremental secret scanning, backed by a ledger so that each blob is scanned once per rule version.

Each version of each path is content-addressed by the SHA-256 of its text. The ledger has one row per
scanned (blob, rule version) pair, with its findings. It stores offsets only, never the secrets
themselves. The implementation uses only built-in Spark functions.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Sequence
from dataclasses import astuple, dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.columns import restore, stash_input_columns
from tallyhouse.llm.expressions import let, record, prefix_scan, text_or_empty
from tallyhouse.operators.joins import lookup_sparse
from tallyhouse.operators.sizing import is_broadcastable
from tallyhouse.sources import folders
from tallyhouse.sources.scratch import stage

_SPANS_TYPE = "array<struct<kind: string, start: int, end: int>>"
_LEDGER_SCHEMA = f"blob_id string, rule_version string, spans {_SPANS_TYPE}"


@dataclass(frozen=True)
class SecretRule:
    """A secret detection rule, defined by a Java regex that must not match the empty string.

    ``group`` is the capture group holding the secret and must end where the match ends. Matches are
    leftmost and non-overlapping, and secrets shorter than ``min_length`` are dropped. A span covers
    only the secret, or the entire match if ``whole_match`` is set.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    whole_match: bool = False

    @property
    def version(self) -> str:
        """An identifier hashed from all fields, so editing a rule triggers a rescan of all blobs."""
        return f"{self.kind}@{hashlib.sha256(json.dumps(astuple(self)).encode()).hexdigest()[:16]}"


# Password and key assignments, cloud access key ids, and long hexadecimal strings.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
    ),
    SecretRule("access", "AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", "[0-9a-f]{24,}"),
)
# The published formats of PEM private keys, GitHub and Slack tokens, JSON web tokens, and passwords in URLs.
FORMAT_RULES = (
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\s]+-----END [A-Z ]*PRIVATE KEY-----",
    ),
    SecretRule("github", "gh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("slack", "xox[abprs]-[A-Za-z0-9-]{20,}"),
    SecretRule("jwt", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    SecretRule("url_password", r"://[^\s/:@]++:([^\s/@]++)(?=@)", group=1),
)
RULES = BASE_RULES + FORMAT_RULES
# Reported spans include an assignment's variable name, whereas redaction preserves the name.
REPORTING_RULES = (
    *(replace(rule, whole_match=True) for rule in BASE_RULES),
    *FORMAT_RULES,
)


def scan_secrets(
    versions_df: DataFrame,
    ledger_path: str,
    rules: Sequence[SecretRule] = RULES,
    text_column: str = "text",
) -> DataFrame:
    """Update the ledger and add ``blob_id`` and the detected secret ``spans`` to each row.

    Each row represents one version of one path; the caller chooses the identifying columns. A span
    has a ``kind``, a ``start`` and an exclusive ``end``, in code points. Spans are sorted by start,
    with ties broken by the order of ``rules``. Spans from different rules may overlap.

    The ledger is append-only and its rows are self-contained, so after a crash the next call scans
    only what is missing. Null text is treated as the empty blob and has no spans. Long texts are not
    truncated. Duplicate rows and identical texts are scanned once and all receive the findings. Other
    columns pass through, nulls included, but an existing ``blob_id`` or ``spans`` is overwritten.
    Empty input returns an empty result.
    """
    if not rules:
        raise ValueError("There must be at least one rule.")
    spark = versions_df.sparkSession
    text = text_or_empty(text_column)
    rule_versions = F.lit(list(dict.fromkeys(rule.version for rule in rules)))

    def read_ledger() -> DataFrame:
        return (
            spark.read.schema(_LEDGER_SCHEMA)
            .parquet(ledger_path)
            .filter(F.array_contains(rule_versions, F.col("rule_version")))
        )

    blobs_df = versions_df.select(
        F.sha2(text, 256).alias("blob_id"), text.alias("text")
    )
    if folders.exists(spark, ledger_path):
        unscanned_df = _find_unscanned_blobs(blobs_df, read_ledger(), rule_versions)
    else:
        unscanned_df = blobs_df.dropDuplicates(["blob_id"]).withColumn(
            "missing", rule_versions
        )
    _scan_blobs(unscanned_df, rules).write.mode("append").parquet(ledger_path)

    keyed_df = stash_input_columns(versions_df, blob_id=F.sha2(text, 256))
    joined_df = lookup_sparse(
        keyed_df, _aggregate_findings(read_ledger(), rule_versions), "blob_id", "left"
    )
    spans = F.coalesce("spans", F.array().cast(_SPANS_TYPE))
    return restore(
        joined_df.withColumn("spans", spans), versions_df, "blob_id", "spans"
    )


def redact(text: Column, spans: Column, marker: str = "[SECRET]") -> Column:
    """Replace each group of overlapping spans with ``marker``. Text without spans, including null, is unchanged."""

    def replace_spans(characters: Column, max_ends: Column) -> Column:
        def substring(start: Column, end: Column) -> Column:
            return F.array_join(F.slice(characters, start + 1, end - start), "")

        def redact_segment(span: Column, index: Column) -> Column:
            previous_end = F.coalesce(F.get(max_ends, index - 1), F.lit(0))
            return F.when(
                span.start >= previous_end,
                F.concat(substring(previous_end, span.start), F.lit(marker)),
            )

        return F.concat(
            F.array_join(F.transform(spans, redact_segment), ""),
            substring(F.array_max(max_ends), F.size(characters)),
        )

    running_max_ends = prefix_scan(spans.end, F.greatest)
    redacted = let(
        F.split(text, ""),
        lambda characters: let(
            running_max_ends, lambda ends: replace_spans(characters, ends)
        ),
    )
    return F.when(F.size(spans) > 0, redacted).otherwise(text)


def _find_unscanned_blobs(
    blobs_df: DataFrame, ledger_df: DataFrame, rule_versions: Column
) -> DataFrame:
    """Return one row per blob that still needs scanning, with its text and ``missing`` rule versions."""
    scanned_df = ledger_df.groupBy("blob_id").agg(
        F.collect_set("rule_version").alias("seen")
    )
    status_df = (
        blobs_df.select("blob_id").distinct().join(scanned_df, "blob_id", "left")
    )
    missing = F.coalesce(F.array_except(rule_versions, "seen"), rule_versions).alias(
        "missing"
    )
    pending_df = stage(
        status_df.select("blob_id", missing).filter("size(missing) > 0"), "pending"
    )
    if is_broadcastable(pending_df):
        return blobs_df.join(F.broadcast(pending_df), "blob_id").dropDuplicates(
            ["blob_id"]
        )
    # Deduplicate first: duplicates are dropped before the shuffle, and the join reuses its partitioning.
    return blobs_df.dropDuplicates(["blob_id"]).join(pending_df, "blob_id")


def _scan_blobs(unscanned_df: DataFrame, rules: Sequence[SecretRule]) -> DataFrame:
    def build_ledger_entry(version: Column) -> Column:
        spans = F.coalesce(
            *(
                F.when(version == rule.version, _find_spans(F.col("text"), rule))
                for rule in rules
            )
        )
        return record(rule_version=version, spans=spans)

    return unscanned_df.select(
        "blob_id", F.inline(F.transform("missing", build_ledger_entry))
    )


def _find_spans(text: Column, rule: SecretRule) -> Column:
    """Find a rule's spans. Spark does not expose match offsets, so they are summed from match and gap lengths."""

    def get_lengths(parts: Column) -> Column:
        return F.transform(parts, lambda part: F.length(part))

    def get_match_lengths(group: int) -> Column:
        return get_lengths(F.regexp_extract_all(text, F.lit(rule.pattern), group))

    def build_spans(secret_lengths: Column) -> Column:
        gap_lengths = F.slice(
            get_lengths(F.split(text, rule.pattern)), 1, F.size(secret_lengths)
        )
        ends = prefix_scan(
            F.zip_with(
                gap_lengths, get_match_lengths(0), lambda gap, match: gap + match
            ),
            lambda acc, x: acc + x,
        )
        span_lengths = get_match_lengths(0) if rule.whole_match else secret_lengths
        spans = F.zip_with(
            ends,
            span_lengths,
            lambda end, length: record(
                kind=F.lit(rule.kind), start=end - length, end=end
            ),
        )
        valid_spans = F.filter(
            spans, lambda _, i: F.get(secret_lengths, i) >= rule.min_length
        )
        return F.when(F.size(secret_lengths) > 0, valid_spans).otherwise(
            F.array().cast(_SPANS_TYPE)
        )

    return let(get_match_lengths(rule.group), build_spans)


def _aggregate_findings(ledger_df: DataFrame, rule_versions: Column) -> DataFrame:
    """Collect sorted spans for each blob with findings, deduplicating entries written by more than one run."""
    rank = F.array_position(rule_versions, F.col("rule_version")).alias("rank")
    spans_df = ledger_df.select("blob_id", rank, F.explode("spans").alias("span"))
    sorted_findings = F.sort_array(
        F.collect_set(F.struct("span.start", "rank", "span"))
    )
    return spans_df.groupBy("blob_id").agg(sorted_findings.span.alias("spans"))
