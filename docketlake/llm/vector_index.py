"""An inverted file (IVF) index that stores randomly rotated vectors in column blocks."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docketlake.llm.corpus import bounded_sample
from docketlake.workspace import scratch_table

TRAINING_ROWS = 32_768

_TRAINING_ROWS_PER_LIST = 16
_KMEANS_ITERATIONS = 10
_MATMUL_CHUNK_ROWS = 2048
_PART_SCHEMA = "part long, list_ids array<int>, ids array<long>, vectors binary, column_blocks array<binary>"


@dataclass(frozen=True)
class VectorIndex:
    """Inverted lists and the model that assigns vectors to them. Only the model, whose size is bounded, is broadcast.

    The lists are concatenated and split into ``parts`` of about ``part_rows`` vectors. This spreads a skewed list
    across tasks and lets a query scan several small lists at once. Each part is one row holding its vectors'
    ``list_ids`` and ``ids``, the original ``vectors`` as doubles, and the rotated unit vectors as ``column_blocks``.
    """

    vectors: DataFrame
    parts: DataFrame
    centroids: Broadcast
    rotation: Broadcast
    list_sizes: np.ndarray
    part_rows: int

    @property
    def dimension(self) -> int:
        return len(self.rotation.value)

    @property
    def list_parts(self) -> tuple[np.ndarray, np.ndarray]:
        """The first and last part spanned by each inverted list."""
        end_offsets = np.cumsum(self.list_sizes)
        return (end_offsets - self.list_sizes) // self.part_rows, (
            end_offsets - 1
        ) // self.part_rows


def build_index(
    embeddings: DataFrame,
    *,
    training_rows: int = TRAINING_ROWS,
    block_columns: int = 16,
    part_rows: int = 4096,
) -> VectorIndex:
    """Index the ``select_valid_vectors`` rows with the most common dimension, preferring the smaller one on a tie.

    Centroids are fitted with spherical k-means on at most ``training_rows`` vectors, sampled by id hash. The number of
    inverted lists is about the square root of the row count, capped at one list per 16 sampled vectors.
    """
    valid_vectors = scratch_table(select_valid_vectors(embeddings))
    length_counts = valid_vectors.groupBy(F.size("vector").alias("length")).count()
    dimension, num_rows = length_counts.orderBy(F.desc("count"), "length").first() or (
        1,
        0,
    )
    vectors = valid_vectors.where(F.size("vector") == dimension)

    sample = (
        bounded_sample(vectors, training_rows, F.col("vec_id"))
        .toArrow()
        .sort_by("vec_id")
    )
    num_lists = max(
        1, min(math.isqrt(num_rows), len(sample) // _TRAINING_ROWS_PER_LIST)
    )
    rng = np.random.default_rng(0)
    sc = embeddings.sparkSession.sparkContext
    centroids = sc.broadcast(
        _fit_centroids(
            normalize_rows(as_matrix(sample["vector"], dimension)), num_lists, rng
        )
    )
    rotation = sc.broadcast(np.linalg.qr(rng.standard_normal((dimension, dimension))).Q)

    @F.arrow_udf("int")
    def find_nearest_list(column: pa.Array) -> pa.Array:
        return pa.array(
            _nearest_centroids(
                normalize_rows(as_matrix(column, dimension)), centroids.value
            ),
            pa.int32(),
        )

    def pack_part(group: pa.Table) -> pa.Table:
        group = group.sort_by("list_id")
        originals = as_matrix(group["vector"], dimension)
        rotated = (normalize_rows(originals) @ rotation.value).astype(np.float32)
        blocks = [
            rotated[:, start : start + block_columns].tobytes()
            for start in range(0, dimension, block_columns)
        ]
        payload = {
            "ids": [group["vec_id"].to_numpy()],
            "vectors": [originals.tobytes()],
            "column_blocks": [blocks],
        }
        return pa.table(
            {
                "part": group["part"][:1],
                "list_ids": [group["list_id"].to_numpy()],
                **payload,
            }
        )

    assigned = scratch_table(vectors.withColumn("list_id", find_nearest_list("vector")))
    counts = dict(assigned.groupBy("list_id").count().collect())
    sizes = np.array([counts.get(list_id, 0) for list_id in range(num_lists)], np.int64)
    list_offset, list_size = (
        F.get(F.lit(values), "list_id") for values in (np.cumsum(sizes) - sizes, sizes)
    )
    part_id = F.floor(
        (list_offset + F.pmod(F.xxhash64("vec_id"), list_size)) / part_rows
    )
    parts = (
        assigned.withColumn("part", part_id)
        .groupBy("part")
        .applyInArrow(pack_part, _PART_SCHEMA)
    )
    return VectorIndex(
        vectors, scratch_table(parts), centroids, rotation, sizes, part_rows
    )


def select_valid_vectors(embeddings: DataFrame) -> DataFrame:
    """Select ``vec_id`` and ``embedding`` (as ``vector``) from rows with a non-null id and a valid vector.

    A vector is invalid if it is null, empty or all zeros, or has a null or non-finite component. Rows are
    deduplicated by id, keeping the vector that sorts first. Other columns are ignored.
    """
    vec_id = F.col("vec_id").cast("long")
    vector = F.col("embedding").cast("array<double>")
    is_finite = F.forall(vector, lambda component: F.abs(component) < math.inf)
    valid_rows = embeddings.where(
        vec_id.isNotNull()
        & is_finite
        & F.exists(vector, lambda component: component != 0)
    )
    return valid_rows.groupBy(vec_id.alias("vec_id")).agg(F.min(vector).alias("vector"))


def as_matrix(column: pa.Array | pa.ChunkedArray, dimension: int) -> np.ndarray:
    """Convert vectors to matrix rows, each scaled by a power of two to keep squares finite without changing cosines."""
    list_array = (
        column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    )
    matrix = list_array.flatten().to_numpy().reshape(-1, dimension)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """Scale each row to unit L2 norm."""
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _fit_centroids(
    sample: np.ndarray, num_lists: int, rng: np.random.Generator
) -> np.ndarray:
    if not len(sample):
        return np.ones((num_lists, sample.shape[1]))
    centroids = rng.choice(sample, num_lists, replace=False)
    for _ in range(_KMEANS_ITERATIONS):
        sums = np.zeros_like(centroids)
        np.add.at(sums, _nearest_centroids(sample, centroids), sample)
        has_members = np.linalg.norm(sums, axis=1) > 0
        centroids[has_members] = normalize_rows(sums[has_members])
    return centroids


def _nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    chunks = np.array_split(points, len(points) // _MATMUL_CHUNK_ROWS + 1)
    return np.concatenate([(chunk @ centroids.T).argmax(axis=1) for chunk in chunks])
