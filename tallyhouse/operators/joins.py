"""Joins that handle key skew and minimize the number of shuffled rows."""

from __future__ import annotations

import json
import re
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.operators.grouping import totals, union_all
from tallyhouse.operators.sizing import (
    estimated_bytes,
    is_exploded,
    is_broadcastable,
    get_shuffle_partitions,
    with_known_size,
)
from tallyhouse.sources.scratch import stage

_SALT_BUCKETS_PER_TASK = 4
_BLOOM_FILTER_WORDS = 1 << 21
_BLOOM_FILTER_MAX_KEYS = 20 * _BLOOM_FILTER_WORDS
# With a billion keys, about one in a thousand has a hash collision at this width.
_REPEAT_HASH_BITS = 40
_UNHASHABLE_TYPE_PATTERN = re.compile(r"\bmap<|\bvariant\b")


@dataclass(frozen=True)
class Lookup:
    """A join specification: lookup table, join keys, join type and an optional extra condition.

    If the table has one row per key and a column counting the input rows with that key, ``uses`` names
    that column. It is excluded from the output and only saves counting the input for skew detection,
    so an inaccurate count never changes the result.
    """

    table: DataFrame
    on: str | Sequence[str]
    how: str = "left"
    condition: Column | None = None
    uses: str | None = None

    @property
    def keys(self) -> list[str]:
        return [self.on] if isinstance(self.on, str) else list(self.on)


def lookup(
    rows: DataFrame,
    table: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    condition: Column | None = None,
) -> DataFrame:
    """Run a skew-aware ``rows.join(table, on, how)`` for inner, left, semi and anti joins; see :func:`lookup_all`."""
    return lookup_all(rows, Lookup(table, on, how, condition))


def lookup_all(rows: DataFrame, *lookups: Lookup) -> DataFrame:
    """Join ``rows`` to several lookup tables. All join keys must already be columns of ``rows``.

    Small tables are broadcast; if a size estimate is unreliable, the table is staged to get its actual
    size. For the other tables, at most one pass over the join keys detects hot keys, including null.
    Only rows with hot keys are salted, and only the matching table rows are replicated. The salt is a
    hash of the whole row, so partitioning is deterministic across task retries. Exact duplicate rows
    get the same salt and should be aggregated first.
    """
    specs = [replace(spec, table=with_known_size(spec.table)) for spec in lookups]
    large_specs = {
        index: spec
        for index, spec in enumerate(specs)
        if not is_broadcastable(spec.table)
    }
    hot_keys = _find_hot_keys(rows, large_specs) if large_specs else {}
    row_hash = F.xxhash64(
        *(
            name
            for name, dtype in rows.dtypes
            if not _UNHASHABLE_TYPE_PATTERN.search(dtype)
        )
    )
    for index, spec in enumerate(specs):
        table = spec.table.drop(spec.uses) if spec.uses else spec.table
        aliases = {key: f"_table_{key}" for key in spec.keys}
        if index not in large_specs:
            table = F.broadcast(table)
        elif index in hot_keys:
            key_hash = _key_hash(rows, spec.keys)
            has_null_key = reduce(or_, map(F.isnull, spec.keys))
            # Null keys never match, so those rows can go to any partition.
            rows = _add_salt(
                rows,
                key_hash,
                hot_keys[index],
                F.when(has_null_key, row_hash).otherwise(F.pmod(row_hash, "_pieces")),
            )
            table = _add_salt(
                table,
                key_hash,
                hot_keys[index],
                F.explode(F.sequence(F.lit(0), F.col("_pieces") - 1)),
            )
            aliases["_salt"] = "_table_salt"
        if index in large_specs and spec.how == "inner" and is_exploded(rows):
            # Force a sort-merge join, or Spark would broadcast the rows based on their pre-explode size estimate.
            table = table.hint("merge")
        keys_match = reduce(
            and_, (F.col(key) == F.col(alias) for key, alias in aliases.items())
        )
        condition = (
            keys_match if spec.condition is None else keys_match & spec.condition
        )
        rows = rows.join(table.withColumnsRenamed(aliases), condition, spec.how).drop(
            "_salt", *aliases.values()
        )
    return rows


def lookup_in_blocks(
    rows: DataFrame, block: str, num_partitions: int, *lookups: Lookup
) -> DataFrame:
    """Run inner and left lookups with a single shuffle of the materialized ``rows``, partitioned by ``block`` ID.

    Every table must have one row per key. Rows of a large table are replicated to the blocks that
    reference them, where a window copies their values to the matching rows. Key skew cannot overload
    a task, but the caller must keep the blocks small enough.
    """
    specs = [replace(spec, table=with_known_size(spec.table)) for spec in lookups]
    large_specs = {
        index: spec
        for index, spec in enumerate(specs)
        if not is_broadcastable(spec.table)
    }
    tables = {
        index: spec.table.drop(spec.uses) if spec.uses else spec.table
        for index, spec in large_specs.items()
    }
    tagged_dfs = [rows.withColumn("_sender", F.lit(None).cast("int"))]
    for index, spec in large_specs.items():
        blocks_per_key = rows.groupBy(*spec.keys).agg(F.collect_set(block).alias(block))
        replicated_df = blocks_per_key.join(
            tables[index].hint("merge"), spec.keys
        ).withColumn(block, F.explode(block))
        tagged_dfs.append(replicated_df.withColumn("_sender", F.lit(index)))
    partitioned_df = union_all(*tagged_dfs).repartitionById(num_partitions, block)
    output_filter = F.isnull("_sender")
    output_columns = partitioned_df.drop("_sender").columns
    for index, spec in large_specs.items():
        key_window = Window.partitionBy(block, *spec.keys)
        lookup_values = {
            name: F.any_value(name, True).over(key_window)
            for name in tables[index].drop(*spec.keys).columns
        }
        has_match = F.bool_or(F.col("_sender") == index).over(key_window)
        partitioned_df = partitioned_df.withColumns(
            {**lookup_values, f"_found_{index}": has_match}
        )
        if spec.how == "inner":
            output_filter &= F.col(f"_found_{index}")
    small_specs = (spec for index, spec in enumerate(specs) if index not in large_specs)
    return lookup_all(
        partitioned_df.filter(output_filter).select(*output_columns), *small_specs
    )


def lookup_sparse(
    rows: DataFrame,
    table: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    condition: Column | None = None,
) -> DataFrame:
    """Run a :func:`lookup` optimized for a low match rate.

    If the table is too large to broadcast but its keys fit in a Bloom filter, most unmatched rows skip the shuffle.
    """
    spec = Lookup(with_known_size(table), on, how, condition)
    if is_broadcastable(spec.table) or spec.table.count() > _BLOOM_FILTER_MAX_KEYS:
        return lookup_all(rows, spec)
    joined_df = lookup_all(
        stage(bloom_semi_join(rows, spec.table, spec.keys), "narrowed"), spec
    )
    if how in ("inner", "left_semi"):
        return joined_df
    return union_all(
        joined_df, _apply_bloom_filter(rows, spec.table, spec.keys, passing=False)
    )


def bloom_semi_join(rows: DataFrame, keys: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return the rows whose key is in ``keys`` (null-safe), plus some false positives, without shuffling ``rows``.

    The Bloom filter is broadcast and capped at ``_BLOOM_FILTER_WORDS`` words regardless of the key
    count. Beyond roughly twenty million keys, its false positive rate rises steadily.
    """
    return _apply_bloom_filter(rows, keys, on, passing=True)


def split_possible_duplicates(
    rows: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split materialized rows into those known to be unique on ``keys`` (null-safe) and possible duplicates.

    Only key hashes are shuffled. The second DataFrame contains every row of each duplicated key, plus
    some unique rows, so grouping it alone gives exact results. If ``rows`` is small enough to broadcast,
    all rows are returned as possible duplicates.
    """
    if not is_broadcastable(rows):
        hashed_df = rows.withColumn(
            "_key", F.shiftrightunsigned(F.xxhash64(*keys), 64 - _REPEAT_HASH_BITS)
        )
        duplicate_hashes = stage(
            hashed_df.groupBy("_key").count().filter("count > 1").select("_key"),
            "repeats",
        )
        if duplicate_hashes.count() <= _BLOOM_FILTER_MAX_KEYS:
            unique_rows, possible_duplicates = (
                _apply_bloom_filter(
                    hashed_df, duplicate_hashes, ["_key"], passing
                ).drop("_key")
                for passing in (False, True)
            )
            return unique_rows, possible_duplicates
    return rows.limit(0), rows


def join_many_to_many(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Inner join two materialized DataFrames of distinct rows, handling key skew on either or both sides.

    If either side is small enough, it is broadcast. Otherwise each hot key is salted over a 2D grid:
    each side is hashed along one dimension and replicated along the other.
    """
    if is_broadcastable(left) or is_broadcastable(right):
        small_df, large_df = sorted((left, right), key=estimated_bytes)
        return large_df.join(F.broadcast(small_df), key)
    sides = left.select(key, F.lit(1.0).alias("left")), right.select(
        key, F.lit(1.0).alias("right")
    )
    key_counts = totals(union_all(*sides).groupBy(key), "left", "right").fillna(
        1.0, ["left", "right"]
    )
    pair_count = F.col("left") * F.col("right")
    num_cells = F.ceil(
        pair_count
        / key_counts.agg(
            F.sum(pair_count) / (_SALT_BUCKETS_PER_TASK * get_shuffle_partitions(left))
        ).scalar()
    )
    grid_rows = F.least(
        F.ceil(F.sqrt(F.col("cells") * F.col("left") / F.col("right"))), F.col("cells")
    )
    # Each hot key exceeds one salt bucket's share of the output, so there are fewer hot keys than buckets.
    hot_keys = (
        key_counts.withColumn("cells", num_cells)
        .filter("cells > 1")
        .withColumn("_rows", grid_rows)
    )
    grids = stage(
        hot_keys.select(
            key, "_rows", F.ceil(F.col("cells") / F.col("_rows")).alias("_columns")
        ),
        "grids",
    )

    def add_grid_salt(side: DataFrame, hash_dim: str, replicate_dim: str) -> DataFrame:
        with_grid_size = side.join(F.broadcast(grids), key, "left").fillna(
            1, [hash_dim, replicate_dim]
        )
        salted_df = with_grid_size.withColumn(
            hash_dim, F.pmod(F.xxhash64(*side.columns), hash_dim)
        )
        return salted_df.withColumn(
            replicate_dim, F.explode(F.sequence(F.lit(0), F.col(replicate_dim) - 1))
        )

    join_keys = [key, "_rows", "_columns"]
    return (
        add_grid_salt(left, "_rows", "_columns")
        .join(add_grid_salt(right, "_columns", "_rows"), join_keys)
        .drop(*join_keys[1:])
    )


def _apply_bloom_filter(
    rows: DataFrame, keys: DataFrame, on: Sequence[str], passing: bool
) -> DataFrame:
    word_index = F.pmod("_hash", F.lit(_BLOOM_FILTER_WORDS))
    bitmask = F.expr(
        " | ".join(
            f"shiftleft(1L, int(shiftrightunsigned(_hash, {shift}) & 63))"
            for shift in (40, 46, 52, 58)
        )
    )
    key_hashes = keys.select(_key_hash(rows, on).alias("_hash"))
    bloom_filter = key_hashes.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bitmask).alias("_bits")
    )
    probed_df = rows.withColumn("_hash", F.xxhash64(*on)).join(
        F.broadcast(bloom_filter), word_index == F.col("_word"), "left"
    )
    might_contain = bitmask.bitwiseAND(F.col("_bits")).eqNullSafe(bitmask)
    return probed_df.filter(might_contain if passing else ~might_contain).drop(
        "_hash", "_word", "_bits"
    )


def _key_hash(rows: DataFrame, keys: Sequence[str]) -> Column:
    """Hash the keys after casting them to their types in ``rows``, so both sides of a join hash identically."""
    dtypes = dict(rows.dtypes)
    return F.xxhash64(*(F.col(key).cast(dtypes[key]) for key in keys))


def _key_counts(rows: DataFrame, lookups: dict[int, Lookup]) -> DataFrame:
    """Return the row ``count`` per ``lookup`` and key ``_hash``. Only lookups without ``uses`` scan ``rows``."""
    count_dfs = [
        spec.table.select(F.lit(index), _key_hash(rows, spec.keys), spec.uses).toDF(
            "lookup", "_hash", "count"
        )
        for index, spec in lookups.items()
        if spec.uses
    ]
    if keys_to_count := {
        index: spec.keys for index, spec in lookups.items() if not spec.uses
    }:
        key_hashes = F.create_map(
            *(
                expr
                for index, keys in keys_to_count.items()
                for expr in (F.lit(index), F.xxhash64(*keys))
            )
        )
        count_dfs.append(
            rows.select(F.explode(key_hashes).alias("lookup", "_hash"))
            .groupBy("lookup", "_hash")
            .count()
        )
    return union_all(*count_dfs)


def _find_hot_keys(rows: DataFrame, lookups: dict[int, Lookup]) -> dict[int, DataFrame]:
    """Return the hot key hashes and their salt bucket counts for each lookup that needs salting.

    A hot key accounts for more than ``1 / num_buckets`` of the total count, so there are fewer than
    ``num_buckets`` hot keys regardless of data size.
    """
    num_buckets = len(lookups) * _SALT_BUCKETS_PER_TASK * get_shuffle_partitions(rows)
    key_counts = _key_counts(rows, lookups)
    rows_per_bucket = key_counts.agg(F.sum("count") / num_buckets).scalar()
    hot_keys = key_counts.withColumn(
        "_pieces", F.ceil(F.try_divide("count", rows_per_bucket))
    ).filter("_pieces > 1 AND count > 1")
    # Precomputed counts miss input rows with null keys, so lookups that supply them are always salted.
    keys_by_lookup = defaultdict(
        list, {index: [] for index, spec in lookups.items() if spec.uses}
    )
    for hot_key in hot_keys.collect():
        keys_by_lookup[hot_key.lookup].append(hot_key.asDict())
    single_row_df = rows.sparkSession.sql("SELECT 1")
    schema = "array<struct<_hash: bigint, _pieces: bigint>>"
    return {
        index: single_row_df.select(
            F.inline(F.from_json(F.lit(json.dumps(keys)), schema))
        )
        for index, keys in keys_by_lookup.items()
    }


def _add_salt(
    side: DataFrame, key_hash: Column, hot_keys: DataFrame, salt: Column
) -> DataFrame:
    with_bucket_count = side.join(
        F.broadcast(hot_keys), key_hash == F.col("_hash"), "left"
    ).fillna({"_pieces": 1})
    return with_bucket_count.withColumn("_salt", salt).drop("_hash", "_pieces")
