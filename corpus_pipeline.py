"""From raw documents to training sequences: clean, deduplicate, redact, mix and pack.

Each stage takes the SparkSession, the previous stage's output, and the data directory. All but the
last preserve their input columns, including extra columns of any name and their null values.
Every stage processes long texts without truncation and returns an empty result for empty input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm import recipe
from tallyhouse.llm.columns import restore, stash_input_columns
from tallyhouse.llm.expressions import WORD_PATTERN, count_matches, text_or_empty
from tallyhouse.llm.mixing import assign_cyclic_weights, mix_sources
from tallyhouse.llm.packing import pack_documents
from tallyhouse.llm.quality_rules import clean_documents
from tallyhouse.llm.secret_scan import redact, scan_secrets
from tallyhouse.llm.simhash import drop_near_duplicates
from tallyhouse.sources.scratch import create_temp_folder, release, stage


def clean(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, and remove failing lines from the rest.

    Null and empty texts are rejected. Duplicate rows are either all kept or all dropped.
    """
    evaluated_df = clean_documents(stash_input_columns(docs, text=F.col("text")))
    return _replace_text(evaluated_df.filter("kept"), docs, F.col("cleaned_text"))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each group of near duplicates.

    Null and empty texts form one group, null ids sort last, and duplicate rows are reduced to one.
    """
    return drop_near_duplicates(docs, recipe.SHINGLE_WORDS, recipe.MAX_BIT_DISTANCE)


def redact_secrets(
    spark: SparkSession, docs: DataFrame, sf_dir: str, ledger_path: str | None = None
) -> DataFrame:
    """Replace each secret with a redaction marker, keeping every document.

    Null and empty texts and duplicate rows are preserved. A persistent ``ledger_path`` lets later runs reuse results.
    """
    ledger_path = ledger_path or f"{create_temp_folder(spark, 'secrets')}/ledger"
    scanned_df = scan_secrets(
        stash_input_columns(docs, text=F.col("text")), ledger_path
    )
    return _replace_text(scanned_df, docs, redact(F.col("text"), F.col("spans")))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample whole documents to match the target source weights. A document sampled twice yields two rows.

    Null counts as a separate source, null and empty texts have size zero, and rows sharing an id are sampled together.
    """
    sized_df = stash_input_columns(
        docs,
        doc_id=F.col("doc_id"),
        source=F.col("source"),
        size=count_matches(text_or_empty("text"), WORD_PATTERN),
    )
    weights = assign_cyclic_weights(docs, recipe.SOURCE_WEIGHTS)
    mixture = mix_sources(
        sized_df,
        weights,
        F.col("size"),
        recipe.MIXTURE_SCALE,
        recipe.MAX_EPOCHS,
        whole_documents=True,
    )
    return restore(mixture.rows, docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack the documents, returning one row per segment with its token ids and their checksum.

    A null or empty text yields only the EOS token, and duplicate rows are each packed.
    """
    segments_df = pack_documents(
        docs, recipe.tokenizer_file(), recipe.SEQUENCE_TOKENS, recipe.EOS_TOKEN_ID
    )
    return segments_df.withColumn("ids_crc32", F.crc32("token_ids"))


STAGES = [
    ("quality_rules", clean),
    ("simhash_near_dedup", deduplicate),
    ("secret_scans", redact_secrets),
    ("mixing_sources", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``. Each result is written as Parquet and read by the next stage."""
    docs = recipe.read_documents(spark, sf_dir)
    for stage_name, stage_fn in STAGES:
        staged_df = stage(stage_fn(spark, docs, sf_dir), stage_name)
        release(docs)
        docs = staged_df
    return docs


def _replace_text(
    processed_df: DataFrame, docs: DataFrame, new_text: Column
) -> DataFrame:
    """Restore the columns of ``docs`` with the new text. Recompute ``n_chars``, if present, where the text changed."""
    updated_df = processed_df.withColumn("new_text", F.explode(F.array(new_text)))
    is_unchanged = F.col("new_text").eqNullSafe(F.col("text"))
    replacements = {
        "text": lambda old_value: F.col("new_text"),
        "n_chars": lambda old_value: F.when(is_unchanged, old_value).otherwise(
            F.length("new_text")
        ),
    }
    return restore(updated_df, docs, **replacements)
