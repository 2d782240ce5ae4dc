"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_MEASURES = ("recency_days", "frequency", "monetary")
_CELLS_PER_DEVIATION = 20
_GRID_PARTITIONS = 8


def segment_customers(
    customers: DataFrame, num_segments: int = 5, seed: int = 1
) -> DataFrame:
    """Add ``segment``, the index of the k-means centroid nearest to the customer's standardised log features.

    The model is fitted on a fine grid with cells weighted by customer count. The grid size does not
    grow with the number of customers, so one pass over them is enough for all iterations.
    """
    log_features = [F.log1p(name) for name in _MEASURES]
    stats = customers.select(
        *(
            F.array(F.round(F.avg(feature), 6), F.round(F.stddev_pop(feature), 6))
            for feature in log_features
        )
    ).first()
    if stats[0][0] is None:
        return customers.withColumn("segment", F.lit(0))
    scaled_features = [
        (feature - mean) / stddev if stddev else F.lit(0.0)
        for feature, (mean, stddev) in zip(log_features, stats)
    ]

    cell = F.array(
        *(
            F.round(feature * _CELLS_PER_DEVIATION) / _CELLS_PER_DEVIATION
            for feature in scaled_features
        )
    )
    grid = customers.select(cell.alias("features")).groupBy("features").count()
    # Initial centroids are sampled per partition, so fix the partitioning and order to reproduce them on any cluster.
    grid = grid.repartition(_GRID_PARTITIONS, "features").sortWithinPartitions(
        "features"
    )
    # The default solver fails when there are fewer cells than segments.
    k_means = KMeans(
        k=num_segments, seed=seed, weightCol="count", maxIter=50, tol=0.01, solver="row"
    )
    model = k_means.fit(grid.withColumn("features", array_to_vector(F.col("features"))))
    centroids = sorted(
        centroid.round(6).tolist() for centroid in model.clusterCenters()
    )
    return customers.withColumn(
        "segment", _nearest_centroid(scaled_features, centroids)
    )


def _nearest_centroid(features: list[Column], centroids: list[list[float]]) -> Column:
    squared_distances = (
        sum((feature - coord) ** 2 for feature, coord in zip(features, centroid))
        for centroid in centroids
    )
    indexed_distances = (
        F.struct(distance, F.lit(index).alias("number"))
        for index, distance in enumerate(squared_distances)
    )
    return F.array_min(F.array(*indexed_distances))["number"]
