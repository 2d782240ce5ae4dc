"""Validate and scale vectors, and fetch them for the tasks that score them."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_VECTOR_BYTES_PER_TASK = 128 << 20


def clean_vectors(rows: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """Drop null ids and zero or non-finite vectors, then keep the minimum ``original`` vector per ``id``."""
    vector = F.col("original")
    is_finite = F.forall(
        vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))
    )
    renamed = rows.select(
        F.col(id_column).alias("id"), F.col(vector_column).alias("original")
    )
    valid_rows = renamed.filter(
        F.col("id").isNotNull() & is_finite & F.exists(vector, lambda x: x != 0)
    )
    return valid_rows.groupBy("id").agg(F.min(vector).alias("original"))


def max_abs_component(vector: str) -> Column:
    return F.greatest(F.array_max(vector), -F.array_min(vector)).cast("double")


def scale_to_float32(vector: str, scale: Column) -> Column:
    """Divide by ``scale`` and cast to float32. Scaling preserves inner product order and prevents overflow."""
    return F.transform(vector, lambda x: (x / scale).cast("float"))


def vectors_per_task(dimension: int) -> int:
    return max(1, _VECTOR_BYTES_PER_TASK // (4 * dimension))


def fetch_vectors(requests: DataFrame, nodes: DataFrame) -> DataFrame:
    """For each ``task``, return the rows of ``nodes`` listed in its requests' ``members``.

    Requests are deduplicated per task, so even a node with a very high in-degree does not become a hot join key.
    """
    requested_nodes = requests.select(
        "task", F.explode("members").alias("node")
    ).distinct()
    fetched = requested_nodes.join(nodes, "node")
    # Re-alias the columns to avoid ambiguous references when the result is cogrouped with the requests.
    return fetched.toDF(*fetched.columns)


class VectorTable:
    """A task's ``node`` and ``vector`` rows, sorted by node. ``places`` maps node ids to row indices."""

    def __init__(self, rows: pa.Table):
        self.rows = rows.sort_by("node")
        self.nodes = self.rows["node"].to_numpy()
        self.vectors = (
            self.rows["vector"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(len(rows), -1)
        )

    def places(self, nodes: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.nodes, nodes)
