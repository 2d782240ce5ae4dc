"""Cost-balanced packing of documents into training sequences.

Attention is masked between the pieces of a sequence, so a piece of n tokens costs about
``linear * n + quadratic * n * n``. Sequences of equal length can therefore vary widely in cost, and
the most expensive one determines the duration of a training step.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.batches import (
    TEXT_BYTES_PER_CHUNK,
    sizes_to_offsets,
    concat_ranges,
    chunk_texts,
)
from tallyhouse.llm.expressions import text_or_empty
from tallyhouse.llm.tokens import Encoder

_ID_BYTES = 4
_SEQUENCES_PER_PARTITION = 1 << 33
_PIECE_FIELDS = """start bigint, length bigint, doc_tokens bigint, sequence_id bigint, offset bigint, cost double,
    token_ids binary"""


@dataclass(frozen=True)
class AttentionCostModel:
    """Compute cost per token and per token pair. The defaults model a causal transformer with hidden size 768."""

    linear: float = 1.0
    quadratic: float = 1 / (12 * 768)

    def of(self, num_tokens):
        return num_tokens * (self.linear + self.quadratic * num_tokens)


def pack_documents(
    documents: DataFrame,
    tokenizer_file: str,
    capacity: int = 1024,
    eos_token_id: int = 0,
    cost_model: AttentionCostModel = AttentionCostModel(),
    pool_bytes: int = TEXT_BYTES_PER_CHUNK,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize each document, append ``eos_token_id``, and assign each token to exactly one sequence.

    Returns one row per piece: the document id, the piece's ``start`` and ``length`` within the
    ``doc_tokens``, its ``sequence_id`` and ``offset`` in that sequence, its ``cost``, and its
    ``token_ids`` as little-endian unsigned 32-bit integers. Sequence ids are unique but not consecutive.

    No shuffle is needed. Each partition is packed in pools of about ``pool_bytes`` of text, with less
    than one sequence of padding per pool. Partitions are sorted first, so task retries are
    deterministic.

    Null or empty text yields only the EOS token, and long text spans multiple sequences. Every row is
    packed, even if its id is null or duplicated. Among documents of equal length, the smaller id is
    placed first. Other columns are ignored, and empty input returns no rows.
    """
    if capacity < 1:
        raise ValueError("capacity must be at least 1")
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, num_sequences = None, 0
        for batch in batches:
            encoder = encoder or Encoder(tokenizer_json)
            for pool in (
                batch[span] for span in chunk_texts(batch["text"], pool_bytes)
            ):
                token_ids, offsets = encoder.encode(pool["text"])
                token_ids = np.insert(token_ids, offsets[1:], eos_token_id)
                sizes = np.diff(offsets) + 1
                first_sequence_id = (
                    pool["partition"][0].as_py() * _SEQUENCES_PER_PARTITION
                    + num_sequences
                )
                yield _pieces(
                    pool["id"],
                    token_ids,
                    sizes,
                    first_sequence_id,
                    capacity,
                    cost_model,
                )
                num_sequences += -(-len(token_ids) // capacity)

    texts = documents.select(
        F.col(id_column).alias("id"), text_or_empty(text_column).alias("text")
    )
    ordered = texts.sortWithinPartitions("id", "text").withColumn(
        "partition", F.spark_partition_id()
    )
    pieces = ordered.mapInArrow(
        pack_partition,
        f"id {texts.schema['id'].dataType.simpleString()}, {_PIECE_FIELDS}",
    )
    return pieces.withColumnRenamed("id", id_column)


def assemble_sequences(
    pieces: DataFrame, capacity: int = 1024, padding_id: int = 0
) -> DataFrame:
    """Return one row per sequence, with ``token_ids`` padded to ``capacity`` and ``lengths`` for the attention mask."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "length", "token_ids"))
    )
    concatenated = F.aggregate(
        "pieces.token_ids", F.lit(b""), lambda acc, piece: F.concat(acc, piece)
    )
    padded = F.rpad(
        concatenated,
        _ID_BYTES * capacity,
        F.lit(padding_id.to_bytes(_ID_BYTES, "little")),
    )
    sequences = pieces.groupBy("sequence_id").agg(sorted_pieces.alias("pieces"))
    return sequences.select(
        "sequence_id",
        F.col("pieces.length").alias("lengths"),
        padded.alias("token_ids"),
    )


def place_by_cost(
    sizes: Sequence[int], capacity: int, cost_model: AttentionCostModel
) -> Iterator[tuple[int, int, int, int, int]]:
    """Yield (document, start, length, sequence, offset) placements using the minimum number of sequences.

    The longest remaining document goes to the lowest-cost sequence that can fit it. If none can, it
    fills the sequence with the most free space and the remainder is requeued.
    """
    queue = sorted((-size, doc_idx, 0) for doc_idx, size in enumerate(sizes))
    by_free_space = [
        (-capacity, 0.0, sequence_idx)
        for sequence_idx in range(-(-sum(sizes) // capacity))
    ]
    # Sizes are non-increasing, so a sequence that fits one document also fits any later one.
    eligible: list[tuple[float, int, int]] = []
    while queue:
        neg_size, doc_idx, start = heapq.heappop(queue)
        while by_free_space and (by_free_space[0][0] <= neg_size or not eligible):
            neg_free_space, sequence_cost, sequence_idx = heapq.heappop(by_free_space)
            heapq.heappush(eligible, (sequence_cost, sequence_idx, -neg_free_space))
        sequence_cost, sequence_idx, free_space = heapq.heappop(eligible)
        length = min(-neg_size, free_space)
        yield doc_idx, start, length, sequence_idx, capacity - free_space
        if length < free_space:
            heapq.heappush(
                by_free_space,
                (
                    length - free_space,
                    sequence_cost + cost_model.of(length),
                    sequence_idx,
                ),
            )
        if length < -neg_size:
            heapq.heappush(queue, (neg_size + length, doc_idx, start + length))


def _pieces(
    doc_ids: pa.Array,
    token_ids: np.ndarray,
    sizes: np.ndarray,
    first_sequence_id: int,
    capacity: int,
    cost_model: AttentionCostModel,
) -> pa.RecordBatch:
    placements = sorted(
        place_by_cost(sizes.tolist(), capacity, cost_model), key=lambda piece: piece[3:]
    )
    doc_idx, start, length, sequence_idx, offset = np.array(placements, np.int64).T
    packed = token_ids[
        concat_ranges(sizes_to_offsets(sizes)[doc_idx] + start, length)
    ].astype("<u4", copy=False)
    buffers = [
        None,
        pa.py_buffer(_ID_BYTES * sizes_to_offsets(length)),
        pa.py_buffer(packed),
    ]
    return pa.record_batch(
        {
            "id": doc_ids.take(doc_idx),
            "start": start,
            "length": length,
            "doc_tokens": sizes[doc_idx],
            "sequence_id": first_sequence_id + sequence_idx,
            "offset": offset,
            "cost": cost_model.of(length.astype(float)),
            "token_ids": pa.Array.from_buffers(
                pa.large_binary(), len(length), buffers
            ).cast(pa.binary()),
        }
    )
