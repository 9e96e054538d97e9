"""K-means clustering of embeddings (Lloyd's algorithm), using integer arithmetic for deterministic results.

The points are materialized once with their pivot distances. Each iteration scans that table and shuffles only each
task's partial sums per centroid, so a cluster that holds most of the rows does not become a hot key.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docketlake.llm.pivots import NearestCentroids, Pivots
from docketlake.llm.points import (
    EXACT_SUM_TYPE,
    to_decimal_array,
    quantize_embeddings,
    max_abs,
    to_padded_matrix,
    widen_integers,
)
from docketlake.workspace import scratch_table_with_metrics, scratch_table

logger = logging.getLogger(__name__)

SCALE = 64
# The centroids are sent to every task, so cap their size at 32 MB.
MAX_CENTROID_ENTRIES = 1 << 22

_MAX_BOUNDS_PER_CHUNK = 1 << 16


@dataclass(frozen=True)
class Clustering:
    """K-means result: the final ``centroids``, indexed by cluster id, and the cluster assignments.

    ``members`` has the columns ``vec_id``, ``cluster`` and squared ``distance``. ``inertia`` is the sum of squared
    distances, or null if it overflows a long.
    """

    centroids: np.ndarray
    members: DataFrame
    inertia: int | None

    def clusters(self) -> DataFrame:
        """Return one row per ``cluster`` with its ``centroid``, ``size`` and ``inertia``."""
        centroids = self.members.sparkSession.createDataFrame(
            pa.table(
                {
                    "cluster": range(len(self.centroids)),
                    "centroid": self.centroids.tolist(),
                }
            ),
            "cluster int, centroid array<long>",
        )
        cluster_stats = self.members.groupBy("cluster").agg(
            F.count("*").alias("size"), _inertia().alias("inertia")
        )
        zero_filled_columns = {
            name: F.when(F.isnull("size"), 0).otherwise(F.col(name))
            for name in ("size", "inertia")
        }
        return centroids.join(cluster_stats, "cluster", "left").withColumns(
            zero_filled_columns
        )


def cluster_embeddings(
    embeddings: DataFrame,
    k: int,
    dimension: int,
    *,
    iterations: int = 3,
    scale: int = SCALE,
    seed: int = 1,
    pivots: int = 16,
) -> Clustering:
    """Run k-means on the embeddings of the given ``dimension``, quantized by ``quantize_embeddings``.

    The initial centroids are the points with the smallest SHA-256 of ``<seed>:<vec_id>``. The first ``pivots`` of
    those also serve as pivots, which affect performance but never the result. Each iteration assigns every point to
    its nearest centroid, breaking ties by lowest cluster id, and updates each centroid to the floored mean of its
    points. Empty clusters keep their centroid. A final pass assigns the points to the resulting centroids.

    Null and non-finite vectors are excluded. Duplicate rows are each counted and returned. Rows with a null id are
    also returned, but rank last for initialization. With fewer than ``k`` rows there is one centroid per row, and
    empty input gives empty output. A distance that overflows a long is compared exactly but returned as null. Other
    columns are not read.
    """
    if min(k, dimension) < 1 or k * dimension > MAX_CENTROID_ENTRIES:
        raise ValueError(
            f"clusters and dimension must be positive, and their product at most {MAX_CENTROID_ENTRIES}."
        )
    points = quantize_embeddings(embeddings, scale).where(
        F.size("embedding") == dimension
    )
    id_hash = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    initial_rows = (
        points.withColumn("draw", id_hash)
        .orderBy(F.asc_nulls_last("draw"), "point")
        .limit(k)
        .collect()
    )
    centroids = np.array([row.point for row in initial_rows], np.int64).reshape(
        -1, dimension
    )

    fixed_pivots = Pivots.among(centroids[:pivots])
    cached_points = scratch_table(_with_pivot_distances(points, fixed_pivots))
    for _ in range(iterations if initial_rows else 0):
        centroids, previous_centroids = (
            _update_centroids(cached_points, fixed_pivots, centroids),
            centroids,
        )
        if np.array_equal(centroids, previous_centroids):
            break
    members, metrics = scratch_table_with_metrics(
        _compute_memberships(cached_points, fixed_pivots, centroids), inertia=_inertia()
    )
    return Clustering(centroids, members, metrics["inertia"])


def _inertia() -> Column:
    return F.when(F.count("distance") == F.count("*"), F.try_sum("distance"))


def _with_pivot_distances(points: DataFrame, pivots: Pivots) -> DataFrame:
    num_pivots, dimension = pivots.points.shape

    @F.arrow_udf("array<float>")
    def compute_distances(column: pa.Array) -> pa.Array:
        distances = pivots.distances(to_padded_matrix(column, dimension))
        return pa.ListArray.from_arrays(
            np.arange(len(column) + 1) * num_pivots, distances.ravel()
        )

    return points.withColumn("to_pivots", compute_distances("point"))


def _assign_clusters(
    batches: Iterator[pa.RecordBatch], pivots: Pivots, centroids: np.ndarray
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, NearestCentroids]]:
    """Yield rows, points and nearest centroids in chunks small enough for their distance bounds to fit in CPU cache."""
    chunk_size = max(_MAX_BOUNDS_PER_CHUNK // max(len(centroids), 1), 256)
    for batch in batches:
        for start in range(0, len(batch), chunk_size):
            chunk = batch.slice(start, chunk_size)
            points = to_padded_matrix(chunk["point"], centroids.shape[1])
            yield chunk, points, pivots.nearest(
                points,
                to_padded_matrix(chunk["to_pivots"], len(pivots.points)),
                centroids,
            )


def _update_centroids(
    cached_points: DataFrame, pivots: Pivots, centroids: np.ndarray
) -> np.ndarray:
    """Run one k-means iteration and return the updated centroids.

    Each task emits the coordinate sums and size of each cluster, plus a final cell counting the distances it computed.
    """
    k, dimension = centroids.shape

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((k, dimension + 1), object)
        distance_count = 0
        for _, points, nearest in _assign_clusters(batches, pivots, centroids):
            augmented = widen_integers(
                np.c_[points, np.ones(len(points), np.int64)],
                max_abs(points) * len(points),
            )
            for cluster in np.unique(nearest.clusters):
                sums[cluster] += augmented[nearest.clusters == cluster].sum(axis=0)
            distance_count += nearest.measured
        flat_stats = np.append(sums, distance_count)
        nonzero_indices = np.flatnonzero(flat_stats)
        yield pa.record_batch(
            {
                "cell": nonzero_indices,
                "value": to_decimal_array(flat_stats[nonzero_indices]),
            }
        )

    partial_sums = cached_points.drop("vec_id").mapInArrow(
        compute_partial_sums, f"cell long, value {EXACT_SUM_TYPE}"
    )
    totals = partial_sums.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    flat_stats = np.zeros(k * (dimension + 1) + 1, object)
    flat_stats[totals["cell"].to_numpy()] = [
        int(total) for total in totals["value"].to_pylist()
    ]

    sums, sizes = np.hsplit(flat_stats[:-1].reshape(k, -1), [dimension])
    logger.info(
        "The pivots left %d of %d distances to measure", flat_stats[-1], sizes.sum() * k
    )
    return np.where(sizes > 0, sums // np.maximum(sizes, 1), centroids).astype(np.int64)


def _compute_memberships(
    cached_points: DataFrame, pivots: Pivots, centroids: np.ndarray
) -> DataFrame:
    def label_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk, _, nearest in _assign_clusters(batches, pivots, centroids):
            fits_int64 = nearest.distances <= np.iinfo(np.int64).max
            distances = pa.array(
                np.where(fits_int64, nearest.distances, 0).astype(np.int64),
                mask=~fits_int64,
            )
            cluster_ids = pa.array(nearest.clusters, pa.int32())
            yield pa.record_batch(
                {
                    "vec_id": chunk["vec_id"],
                    "cluster": cluster_ids,
                    "distance": distances,
                }
            )

    return cached_points.mapInArrow(
        label_batches, "vec_id long, cluster int, distance long"
    )
