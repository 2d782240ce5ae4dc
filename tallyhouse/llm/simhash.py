"""Near-duplicate detection with SimHash (Charikar, 2002): similar texts get fingerprints that differ in few bits."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.batches import sizes_to_offsets
from tallyhouse.llm.columns import restore, stash_input_columns
from tallyhouse.llm.expressions import ascii_lower, let, text_or_empty, split_words
from tallyhouse.llm.hamming_join import BITS, find_spanning_edges
from tallyhouse.operators.graphs import connected_components
from tallyhouse.operators.joins import lookup, lookup_sparse
from tallyhouse.sources.scratch import stage

# Maximum number of bit votes that can be summed without overflowing a 16-bit counter.
_VOTES_PER_BATCH = 65_535


def with_fingerprint(df: DataFrame, text: Column, shingle_words: int = 3) -> DataFrame:
    """Add a 64-bit ``fingerprint``: the strict bitwise majority of the XXH64 hashes of the text's shingles.

    ASCII letters are lowercased, and every occurrence of a shingle counts. A text with fewer than
    ``shingle_words`` words forms a single shingle, and a text with no words has fingerprint 0.
    """

    def hash_shingles(words: Column) -> Column:
        def hash_shingle_at(start: Column) -> Column:
            return F.xxhash64(
                F.concat_ws(
                    " ",
                    *(F.get(words, start + offset) for offset in range(shingle_words)),
                )
            )

        starts = F.sequence(
            F.lit(0), F.greatest(F.size(words) - shingle_words, F.lit(0))
        )
        return F.when(
            F.size(words) > 0, F.transform(starts, hash_shingle_at)
        ).otherwise(F.array())

    # Spark cannot plan a Python UDF whose argument contains nested lambdas, so a generator (explode) separates them.
    hashed_df = stash_input_columns(
        df,
        hashes=F.explode(F.array(let(split_words(ascii_lower(text)), hash_shingles))),
    )
    fingerprint = F.arrow_udf(_majority_bits, "bigint")("hashes")
    return restore(hashed_df.withColumn("fingerprint", fingerprint), df, "fingerprint")


def find_near_duplicates(
    documents_df: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Group near-duplicates, returning each row's id, ``fingerprint``, ``component_id`` and ``is_first``.

    Fingerprints within Hamming distance ``max_distance`` are linked, and each connected component
    is a group. ``component_id`` is the group's smallest id, and ``is_first`` flags that row.
    Fingerprints are deduplicated before the search, so exact duplicates add no search cost.

    Null and empty texts have fingerprint 0 and are linked like any other. Long texts are not
    truncated, and tied bits resolve to 0. Duplicate rows each get a result. Null ids sort last, so
    ``component_id`` is null only if every id in the group is null. Other columns are ignored.
    Empty input returns an empty result.
    """
    texts_df = documents_df.select(
        F.col(id_column).alias("id"), text_or_empty(text_column).alias("text")
    )
    fingerprints_df = stage(
        with_fingerprint(texts_df, F.col("text"), shingle_words).drop("text"),
        "fingerprints",
    )
    sort_key = F.struct(F.col("id").isNull().alias("unnamed"), "id", "fingerprint")
    distinct_df = stage(
        fingerprints_df.groupBy("fingerprint").agg(F.min(sort_key).alias("first")),
        "distinct",
    )

    components_df = connected_components(
        find_spanning_edges(distinct_df, max_distance)
    ).toDF("fingerprint", "component")
    canonical_df = (
        components_df.join(distinct_df, "fingerprint")
        .groupBy("component")
        .agg(F.min("first").alias("group_first"))
    )
    linked_df = lookup(components_df, canonical_df, "component")
    canonical_key = F.coalesce("group_first", "first").alias("first")
    resolved_df = lookup(
        fingerprints_df,
        distinct_df.join(linked_df, "fingerprint", "left").select(
            "fingerprint", canonical_key
        ),
        "fingerprint",
    )
    return resolved_df.select(
        F.col("id").alias(id_column),
        "fingerprint",
        F.col("first.id").alias("component_id"),
        (F.col("first") == sort_key).alias("is_first"),
    )


def drop_near_duplicates(
    documents_df: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep exactly one row with the smallest id per :func:`find_near_duplicates` group, preserving all columns."""
    # Wrap the id in a struct to make the join key null-safe.
    join_key = F.struct(F.col(id_column).alias("id"))
    groups_df = find_near_duplicates(
        documents_df, shingle_words, max_distance, id_column, text_column
    )
    groups_df = stage(
        groups_df.select(join_key.alias("key"), "fingerprint", "is_first"), "groups"
    )
    id_stats_df = groups_df.groupBy("key").agg(
        F.count("*").alias("rows"), F.bool_or("is_first").alias("leads")
    )
    drop_candidates_df = stage(id_stats_df.filter("rows > 1 OR NOT leads"), "contested")

    keyed_df = stash_input_columns(
        documents_df, key=join_key, text=text_or_empty(text_column)
    )
    retained_df = restore(
        lookup_sparse(
            keyed_df.drop("text"), drop_candidates_df.select("key"), "key", "left_anti"
        ),
        documents_df,
    )
    if (shared_ids_df := drop_candidates_df.filter("leads").select("key")).isEmpty():
        return retained_df
    # When rows share an id, only the fingerprint identifies a group's canonical row.
    canonical_df, ambiguous_df = (
        lookup_sparse(df, shared_ids_df, "key")
        for df in (groups_df.filter("is_first"), keyed_df)
    )
    fingerprinted_df = with_fingerprint(ambiguous_df, F.col("text"), shingle_words)
    resolved_df = lookup(
        fingerprinted_df, canonical_df.distinct(), ["key", "fingerprint"], "left_semi"
    ).dropDuplicates(["fingerprint"])
    return retained_df.union(restore(resolved_df, documents_df))


def _majority_bits(hashes: pa.Array) -> pa.Array:
    values = hashes.flatten().to_numpy()
    offsets = sizes_to_offsets(hashes.value_lengths().to_numpy())
    bit_counts = np.zeros((len(hashes), BITS), np.int64)
    for row_bit_counts, (start, end) in zip(bit_counts, pairwise(offsets.tolist())):
        for batch_start in range(start, end, _VOTES_PER_BATCH):
            bits = np.unpackbits(
                values[batch_start : min(end, batch_start + _VOTES_PER_BATCH)].view(
                    np.uint8
                )
            )
            row_bit_counts += bits.reshape(-1, BITS).sum(axis=0, dtype=np.uint16)
    return pa.array(
        np.packbits(2 * bit_counts > np.diff(offsets)[:, None]).view(np.int64)
    )
