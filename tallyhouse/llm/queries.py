"""Queries that run each corpus operator on its full table with production settings and summarize the output."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm import recipe
from tallyhouse.llm.expressions import WORD_PATTERN, count_matches, text_or_empty
from tallyhouse.llm.mixing import assign_cyclic_weights, mix_sources
from tallyhouse.llm.neighbours import build_neighbour_graph, search_with_recall
from tallyhouse.llm.packing import pack_documents
from tallyhouse.llm.quality_classifier import fit_quality_classifier
from tallyhouse.llm.quality_rules import clean_documents
from tallyhouse.llm.recipe import read_documents, read_table
from tallyhouse.llm.secret_scan import BASE_RULES, REPORTING_RULES, scan_secrets
from tallyhouse.llm.sharding import shuffle_into_shards
from tallyhouse.llm.simhash import find_near_duplicates
from tallyhouse.llm.toxicity import fit_toxicity_classifier
from tallyhouse.llm.url_filter import (
    BLOCK,
    apply_url_list,
    filter_urls,
    mine_block_rules,
)
from tallyhouse.operators.grouping import union_all
from tallyhouse.operators.joins import lookup
from tallyhouse.sources.scratch import output_folder, stage


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into cost-balanced training sequences and return one row per piece with a token checksum."""
    documents = read_documents(spark, data_dir)
    tokenizer_path = recipe.tokenizer_file(tokenizer_dir)
    pieces = pack_documents(
        documents, tokenizer_path, recipe.SEQUENCE_TOKENS, recipe.EOS_TOKEN_ID
    )
    checksum = F.crc32("token_ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "cost",
    )


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shuffle all documents into shards of equal row counts and return each one's position, size and checksum."""
    sharded = shuffle_into_shards(
        read_documents(spark, data_dir).select("doc_id", "text"), recipe.SHARDS
    )
    content = text_or_empty("text").cast("binary")
    return sharded.select(
        "doc_id",
        (F.length(content).cast("bigint") + 1).alias("size"),
        F.crc32(content).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean each document line by line and return its counts, the fraction removed, and whether it is kept."""
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    cleaned = clean_documents(read_documents(spark, data_dir))
    return cleaned.select("doc_id", *count_columns, "base_failed", "kept", "lost_share")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, holding out a quarter of the labels for evaluation."""
    documents = read_documents(spark, data_dir)
    held_out = _assign_fold(4) == 2
    classifier = fit_toxicity_classifier(
        documents, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    return _select_predictions(
        classifier.score(documents), held_out, recipe.TOXICITY_THRESHOLD
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using the curated URL list, falling back to rules mined from the list's verdicts."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    labelled = apply_url_list(pages, recipe.URL_LIST).withColumn(
        "blocked", F.col("verdict") == BLOCK
    )
    classified = filter_urls(pages, mine_block_rules(labelled), recipe.URL_LIST)
    matched_tokens = F.array_join("matched_tokens", " ").alias("matched_tokens")
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", matched_tokens, "confidence"
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index all embeddings in a neighbour graph and find the nearest neighbours of every twentieth one."""
    embeddings = read_table(spark, data_dir, "embeddings")
    queries = embeddings.filter(F.col("vec_id") % recipe.QUERY_SAMPLE_INTERVAL == 0)
    return search_with_recall(
        build_neighbour_graph(embeddings), queries, recipe.NEIGHBOURS, recipe.MIN_RECALL
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the id of the first document in its near-duplicate group."""
    groups = find_near_duplicates(
        read_documents(spark, data_dir), recipe.SHINGLE_WORDS, recipe.MAX_BIT_DISTANCE
    )
    return groups.select(
        "doc_id",
        F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
        "component_id",
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix the sources by weight and return the number of words sampled from each document."""
    word_count = count_matches(text_or_empty("text"), WORD_PATTERN).alias("size")
    doc_sizes = stage(
        read_documents(spark, data_dir).select("doc_id", "source", word_count), "sized"
    )
    weights = assign_cyclic_weights(doc_sizes, recipe.SOURCE_WEIGHTS)
    mixture = mix_sources(
        doc_sizes, weights, F.col("size"), recipe.MIXTURE_SCALE, recipe.MAX_EPOCHS
    )

    join_key = F.struct("source").alias("key")
    samples = union_all(
        doc_sizes.withColumn("taken", F.lit(0)),
        mixture.rows.select(*doc_sizes.columns, "taken"),
    )
    doc_totals = samples.groupBy("doc_id", join_key, "size").agg(
        F.sum("taken").alias("taken")
    )
    enriched = lookup(
        doc_totals, mixture.sources.select(join_key, "source_size", "target"), "key"
    )
    return enriched.select("doc_id", "size", "source_size", "target", "taken")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for quality, holding out a third of the labels for evaluation."""
    documents = read_documents(spark, data_dir)
    held_out = _assign_fold(3) == 1
    ensemble = fit_quality_classifier(
        documents, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    return _select_predictions(
        ensemble.score(documents), held_out, recipe.QUALITY_THRESHOLD
    )


def secret_findings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Scan every document for secrets. Later calls with the same ``out_dir`` scan incrementally."""
    ledger_path = f"{output_folder(spark, out_dir)}/secret_ledger"
    scanned = scan_secrets(
        read_documents(spark, data_dir), ledger_path, REPORTING_RULES
    )

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    kinds = [rule.kind for rule in BASE_RULES]
    return scanned.select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in kinds
        ),
        F.sha2(format_spans(filter_spans(*kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def _assign_fold(num_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds


def _select_predictions(
    scored: DataFrame, held_out: Column, threshold: float
) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int")
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )
