"""Mix sources to target weights using a multivariate hypergeometric splitting tree over their blocks.

Uses only built-in Spark functions and shuffles the documents once.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.columns import restore, stash_input_columns
from tallyhouse.llm.expressions import uniform
from tallyhouse.llm.splitting_tree import allocate_shard_ranges, permuted
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.ordering import number_rows, running_sums
from tallyhouse.operators.sizing import get_shuffle_partitions
from tallyhouse.sources.scratch import stage

# Limits on source buckets (the ``urn`` column) and on (bucket, shard) pairs, unless the shard count alone is larger.
# Sources in one bucket have their blocks permuted together, which gives the same distribution as a bucket per source.
_SOURCE_BUCKETS = 1024
_TREE_CELLS = 1 << 18


@dataclass(frozen=True)
class Mixture:
    """The sampled ``rows``, one partition per shard, and a ``sources`` summary (``source``, ``source_size``, ``target``)."""

    rows: DataFrame
    sources: DataFrame


def assign_cyclic_weights(
    documents: DataFrame, pattern: Sequence[float], source_column: str = "source"
) -> DataFrame:
    """Assign each ``source`` a ``weight`` by cycling through ``pattern``, in code point order with nulls last."""
    sources = documents.select(F.col(source_column).alias("source")).distinct()
    ranked = number_rows(sources, [F.asc_nulls_last("source")], "rank", start=0)
    weight = F.lit([float(weight) for weight in pattern])[
        (F.col("rank") % len(pattern)).cast("int")
    ]
    return ranked.select("source", weight.alias("weight"))


def mix_sources(
    documents: DataFrame,
    weights: DataFrame,
    size: Column,
    scale: float = 1.0,
    max_epochs: float = 2.0,
    whole_documents: bool = False,
    shards: int | None = None,
    block_size: int = 4096,
    seed: int = 0,
    id_column: str = "doc_id",
    source_column: str = "source",
) -> Mixture:
    """Sample ``scale`` times the total ``size``, allocated across sources by ``weights`` (``source``, ``weight``).

    Each source is capped at ``max_epochs`` times its size, and any shortfall is redistributed to
    the others by weight. Documents are sampled in a seeded order, epoch by epoch, until the rounded
    target is met. Output rows gain ``epoch``, ``taken`` (the row's size, or less for the document
    that crosses the target) and ``shard``. With ``whole_documents``, that last document is either
    included in full or dropped, whichever is closer to the target.

    Each epoch is split into blocks of about ``block_size``. The tree allocates each source's exact
    block count across the shards (by default one per shuffle partition). Shards receive disjoint
    ranges of the permuted blocks and shuffle them locally. Row selection depends only on data and seed.

    A null source is treated like any other, and sources without a positive weight contribute no
    rows. A null or negative size counts as 0. Rows of a source with the same id, including null,
    are sampled together and split a final partial allocation in proportion to size. Long documents
    are not split across rows. Other columns are preserved unless their names collide with the added
    columns. Empty input produces an empty mixture.
    """
    shards = get_shuffle_partitions(documents) if shards is None else shards
    if shards < 1 or block_size < 1 or scale < 0 or max_epochs < 0:
        raise ValueError(
            "shards and block_size must be positive, and scale and max_epochs not negative"
        )
    rows = stash_input_columns(
        documents,
        key=_null_safe_key(source_column),
        size=F.greatest(size.cast("bigint"), F.lit(0)),
        place=uniform(F.lit(seed), id_column),
    )
    sizes = stage(
        rows.groupBy("key", "place").agg(F.sum("size").alias("size")), "sizes"
    )
    sources = _with_targets(_join_source_weights(sizes, weights), scale, max_epochs)
    num_buckets = max(1, min(_SOURCE_BUCKETS, _TREE_CELLS // shards))
    quotas = _compute_block_quotas(
        sources, sizes, whole_documents, block_size, num_buckets
    )
    shard_ranges = stage(
        allocate_shard_ranges(
            quotas.groupBy("urn").agg(F.sum("blocks").alias("items")), shards, seed
        ),
        "runs",
    )

    sampled = _explode_epochs(lookup(rows, quotas, "key", "inner"))
    sharded = _with_shard(sampled, shard_ranges, shards, seed)
    shuffled = sharded.repartitionById(shards, "shard").sortWithinPartitions(
        F.xxhash64("place", "epoch")
    )
    summary = sources.select("key.source", "source_size", "target")
    return Mixture(restore(shuffled, documents, "epoch", "taken", "shard"), summary)


def _null_safe_key(source_column: str) -> Column:
    """Wrap the source in a struct to make a null-safe join key."""
    return F.struct(F.col(source_column).alias("source"))


def _join_source_weights(sizes: DataFrame, weights: DataFrame) -> DataFrame:
    source_weights = weights.groupBy(_null_safe_key("source").alias("key")).agg(
        F.max("weight").cast("double").alias("weight")
    )
    sources = (
        sizes.groupBy("key")
        .agg(F.sum("size").alias("source_size"))
        .join(source_weights, "key", "left")
    )
    return stage(
        sources.withColumn(
            "weight", F.greatest(F.nanvl("weight", F.lit(0.0)), F.lit(0.0))
        ),
        "sources",
    )


def _with_targets(sources: DataFrame, scale: float, max_epochs: float) -> DataFrame:
    """Add ``target`` and ``quota`` by water-filling: raise the size per unit weight until uncapped sources cover the rest."""
    limit = F.col("source_size") * float(max_epochs)
    level = 0.0
    while True:
        is_capped = limit <= F.col("weight") * level
        total_size, capped_size, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(F.when(is_capped, F.col("source_size")).otherwise(0)),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        next_level = (
            (scale * total_size - max_epochs * capped_size) / uncapped_weight
            if uncapped_weight
            else level
        )
        if next_level <= level:
            target = F.least(limit, F.col("weight") * level)
            quota = F.least(F.round(target).cast("bigint"), F.floor(limit))
            return sources.withColumns({"target": target, "quota": quota})
        level = next_level


def _compute_block_quotas(
    sources: DataFrame,
    sizes: DataFrame,
    whole_documents: bool,
    block_size: int,
    num_buckets: int,
) -> DataFrame:
    """Compute each source's full ``epochs``, the cutoff of its partial epoch, and its block range within its bucket."""
    source_epochs = sources.filter("quota > 0").select(
        "key",
        F.expr("quota div source_size").alias("epochs"),
        F.expr("quota % source_size").alias("rest"),
        F.ceil(F.col("source_size") / block_size).alias("epoch_blocks"),
    )
    cumulative_sizes = running_sums(sizes, ["key"], ["place"], through=F.col("size"))
    fraction = 1 - (F.col("through") - F.col("rest")) / F.col("size")
    cutoffs = lookup(
        cumulative_sizes,
        source_epochs,
        "key",
        "inner",
        F.expr("through - size < rest AND rest <= through"),
    ).select(
        "key",
        F.col("place").alias("last_place"),
        (F.round(fraction) if whole_documents else fraction).alias("last_share"),
    )
    partial_epoch_blocks = F.coalesce(
        F.floor(F.col("last_place") * F.col("epoch_blocks")) + 1, F.lit(0)
    )
    block_counts = source_epochs.join(cutoffs, "key", "left").withColumns(
        {
            "blocks": F.col("epochs") * F.col("epoch_blocks") + partial_epoch_blocks,
            "urn": F.pmod(F.xxhash64("key"), num_buckets),
        }
    )
    return stage(
        running_sums(
            stage(block_counts, "blocks"), ["urn"], ["key"], urn_blocks=F.col("blocks")
        ),
        "quotas",
    )


def _explode_epochs(rows: DataFrame) -> DataFrame:
    """Emit one row per document and epoch that samples it, with its ``block`` index within the bucket."""
    position = F.col("place")
    cutoff = F.col("last_place")
    epoch = F.col("epoch")
    last_fraction = (
        F.when(position < cutoff, 1.0)
        .when(position == cutoff, F.col("last_share"))
        .otherwise(0.0)
    )
    num_copies = F.col("epochs") + F.ceil(last_fraction)
    exploded = rows.withColumn(
        "epoch", F.explode(F.when(num_copies > 0, F.sequence(F.lit(0), num_copies - 1)))
    )
    sampled_size = F.when(epoch < F.col("epochs"), F.col("size")).otherwise(
        F.round(F.col("size") * last_fraction).cast("bigint")
    )
    block = F.expr(
        "urn_blocks - blocks + epoch * epoch_blocks + floor(place * epoch_blocks)"
    )
    return exploded.withColumns({"taken": sampled_size, "block": block})


def _with_shard(
    sampled: DataFrame, runs: DataFrame, shards: int, seed: int
) -> DataFrame:
    """Assign blocks to shards with a range join, implemented as an equi-join on bins about one shard range wide."""
    bins_sql = f"sequence(run_start div (items div {shards} + 1), (run_end - 1) div (items div {shards} + 1))"
    binned_ranges = runs.withColumn("stretch", F.explode(F.expr(bins_sql)))
    permuted_index = permuted(
        F.col("block"), F.col("urn_blocks_total"), F.xxhash64(F.lit(seed), "urn")
    )
    permuted_rows = sampled.withColumn("turn", F.explode(F.array(permuted_index)))
    binned_rows = permuted_rows.withColumn(
        "stretch", F.expr(f"turn div (urn_blocks_total div {shards} + 1)")
    )
    return binned_rows.join(F.broadcast(binned_ranges), ["urn", "stretch"]).filter(
        "run_start <= turn AND turn < run_end"
    )
