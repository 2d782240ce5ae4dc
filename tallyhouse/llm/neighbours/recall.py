"""Measure search recall against brute force and tune the beam width to the dataset."""

from __future__ import annotations

import logging
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.neighbours.descent import NeighbourGraph
from tallyhouse.llm.neighbours.search import BEAM_WIDTH, search_neighbours
from tallyhouse.llm.neighbours.vectors import clean_vectors
from tallyhouse.operators.joins import lookup
from tallyhouse.sources.scratch import release, stage

logger = logging.getLogger(__name__)


def search_with_recall(
    graph: NeighbourGraph,
    queries: DataFrame,
    k: int,
    min_recall: float,
    beam: int = BEAM_WIDTH,
    **columns: str,
) -> DataFrame:
    """Run :func:`search_neighbours`, doubling the beam until recall reaches ``min_recall`` or the beam covers the graph."""
    while True:
        results = stage(search_neighbours(graph, queries, k, beam, **columns), "found")
        recall = measure_recall(graph, queries, results, k, **columns)
        logger.info("A beam of %d finds %.3f of the true neighbours", beam, recall)
        if recall >= min_recall or beam >= graph.size:
            return results
        release(results)
        beam *= 2


def measure_recall(
    graph: NeighbourGraph,
    queries: DataFrame,
    results: DataFrame,
    k: int,
    sampled_queries: int = 200,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> float:
    """Return recall@k of ``results`` on a sample of the queries, or 1 if there are no true neighbours.

    The sample is scored against every indexed row, and each batch emits only its top candidates.
    """
    valid_queries = clean_vectors(queries, id_column, vector_column).filter(
        F.size("original") == graph.dimension
    )
    sample = (
        valid_queries.orderBy(F.xxhash64("id"), "id").limit(sampled_queries).toArrow()
    )
    query_ids = sample["id"].combine_chunks()
    query_vectors = _to_matrix(sample["original"].combine_chunks(), graph.dimension)

    def select_batch_top_k(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for rows in (batch.sort_by("id") for batch in batches):
            scores = np.einsum(
                "qd,rd->qr",
                query_vectors,
                _to_matrix(rows["original"], query_vectors.shape[1]),
            )
            top_indices = np.argsort(-scores, axis=1, kind="stable")[:, : k + 1]
            query_indices = np.repeat(np.arange(len(top_indices)), top_indices.shape[1])
            row_indices = top_indices.ravel()
            columns = [
                query_ids.take(query_indices),
                rows["id"].take(row_indices),
                scores[query_indices, row_indices],
            ]
            yield pa.record_batch(columns, ["query_id", "id", "score"])

    indexed = lookup(
        graph.members, graph.nodes.select("node", "original"), "node"
    ).select("id", "original")
    schema = f"query_id {dict(valid_queries.dtypes)['id']}, id {dict(indexed.dtypes)['id']}, score double"
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    )
    ground_truth = (
        indexed.mapInArrow(select_batch_top_k, schema)
        .filter("id != query_id")
        .withColumn("rank", rank)
    )
    hits = results.select(
        "query_id", F.col(id_column).alias("id"), F.lit(1).alias("hit")
    )
    joined = ground_truth.filter(F.col("rank") <= k).join(
        hits, ["query_id", "id"], "left"
    )
    expected_count, hit_count = joined.agg(F.count("*"), F.count("hit")).first()
    return hit_count / expected_count if expected_count else 1.0


def _to_matrix(vectors: pa.Array, dimension: int) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(-1, dimension).astype(float)
