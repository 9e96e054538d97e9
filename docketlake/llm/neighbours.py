"""Cosine nearest-neighbour search with adaptive dimension sampling (ADSampling; Gao and Long, 2023).

After a random rotation, the leading dimensions of a difference vector are an unbiased sample of all dimensions. A
partial distance can therefore test whether a candidate can still enter the top k, and most are pruned early.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docketlake.llm.corpus import bounded_sample
from docketlake.llm.vector_index import (
    TRAINING_ROWS,
    VectorIndex,
    as_matrix,
    build_index,
    normalize_rows,
    select_valid_vectors,
)
from docketlake.operators.ordering import top_per_group
from docketlake.operators.relations import join_salted, union_all
from docketlake.workspace import scratch_table

logger = logging.getLogger(__name__)

_QUERIES_PER_BLOCK = 256
_ROUTING_BATCH_SIZE = 2048
# Rotated vectors are float32, so distances within this margin of a bound are rechecked using the original vectors.
_ROUNDING_MARGIN = 1e-4
_PROBE_SCHEMA = """
    first_part long, last_part long, first_list long, query_ids array<long>, queries binary, bounds array<double>,
    probed binary"""
_CANDIDATE_SCHEMA = "query_id long, vec_id long, score double, list_id int"


class Vectors(NamedTuple):
    """Vector ids and a float64 matrix with one row per id."""

    ids: np.ndarray
    matrix: np.ndarray


def search_embeddings(
    embeddings: DataFrame,
    queries: DataFrame,
    k: int = 5,
    probes: int | None = None,
    training_rows: int = TRAINING_ROWS,
) -> DataFrame:
    """Run ``nearest_neighbours`` for each valid query against the embeddings of the same dimension.

    Cosine similarity is undefined for vectors of different dimensions, so one index is built per query dimension.
    """
    dimensions = [
        dim
        for (dim,) in queries.select(F.array_size("embedding")).distinct().collect()
        if dim
    ]
    subsets = (
        embeddings.where(F.size("embedding") == dim)
        for dim in sorted(dimensions) or [0]
    )
    indexes = (build_index(subset, training_rows=training_rows) for subset in subsets)
    return union_all(
        nearest_neighbours(index, queries, k, probes=probes) for index in indexes
    )


def nearest_neighbours(
    index: VectorIndex,
    queries: DataFrame,
    k: int = 5,
    *,
    probes: int | None = None,
    epsilon: float = 2.1,
) -> DataFrame:
    """Return up to ``k`` approximate nearest neighbours per query as ``query_id``, ``rank``, ``vec_id``, ``score``.

    ``queries`` must have ``vec_id`` and ``embedding`` columns. Each query that passes ``select_valid_vectors`` and
    matches the index dimension is searched once, excluding its own id. ``score`` is the double-precision cosine
    similarity of the original vectors, with ties broken by ascending id. If there are fewer than ``k`` candidates,
    all are returned. The result is empty if the index or ``queries`` is empty.

    Each query scans its nearest ``probes`` inverted lists; the default comes from ``calibrate_probes``. The nearest
    eighth of those lists set a distance threshold. In the remaining lists, a candidate is pruned once its estimated
    distance exceeds the threshold by a relative margin of ``epsilon / sqrt(dimensions read)``.
    """
    queries = scratch_table(
        select_valid_vectors(queries).where(F.size("vector") == index.dimension)
    )
    probes = probes or calibrate_probes(index, queries, k)
    initial_probes = math.ceil(probes / 8)

    unbounded = queries.withColumn("bound", F.lit(-math.inf))
    initial_top_k = scratch_table(
        _select_top_k(_scan(index, unbounded, k, range(initial_probes), epsilon), k)
    )
    bounds = initial_top_k.where(F.col("rank") == k).select(
        F.col("query_id").alias("vec_id"), F.col("score").alias("bound")
    )
    # A query with fewer than k neighbours at this point has already scanned every list.
    candidates = _scan(
        index, queries.join(bounds, "vec_id"), k, range(initial_probes, probes), epsilon
    )
    return _select_top_k(initial_top_k.drop("rank").unionByName(candidates), k).select(
        "query_id", "rank", "vec_id", "score"
    )


def calibrate_probes(
    index: VectorIndex,
    queries: DataFrame,
    k: int,
    recall: float = 0.97,
    sample_queries: int = _QUERIES_PER_BLOCK,
) -> int:
    """Estimate the minimum number of lists to probe per query to reach the target ``recall``.

    Ground truth comes from a brute-force search of the whole index for at most ``sample_queries`` rows of ``queries``,
    the output of ``select_valid_vectors``. Clustered vectors need few lists; uniformly distributed ones need most.
    """
    sample = (
        bounded_sample(queries, sample_queries, F.col("vec_id"))
        .toArrow()
        .sort_by("vec_id")
    )
    query_vectors = Vectors(
        sample["vec_id"].to_numpy(), as_matrix(sample["vector"], index.dimension)
    )

    def search_brute_force(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for row in _iter_rows(batches):
            candidates = _unpack_vectors(row["ids"], row["vectors"])
            distances = (
                2
                - 2
                * normalize_rows(query_vectors.matrix)
                @ normalize_rows(candidates.matrix).T
            )
            yield _rerank_exact(
                query_vectors, candidates, distances, k, row["list_ids"].values
            )

    ground_truth = _select_top_k(
        index.parts.drop("column_blocks").mapInArrow(
            search_brute_force, _CANDIDATE_SCHEMA
        ),
        k,
    ).toArrow()
    if not len(ground_truth):
        return 1
    list_ranks = np.argsort(
        _rank_lists_by_similarity(query_vectors.matrix, index.centroids.value), axis=1
    )
    required_probes = (
        1
        + list_ranks[
            np.searchsorted(query_vectors.ids, ground_truth["query_id"].to_numpy()),
            ground_truth["list_id"].to_numpy(),
        ]
    )
    probes = int(np.quantile(required_probes, recall, method="higher"))
    logger.info(
        "%d of %d lists hold %.3f of the true neighbours",
        probes,
        list_ranks.shape[1],
        np.mean(required_probes <= probes),
    )
    return probes


def adaptive_distances(
    queries: np.ndarray,
    column_blocks: list[np.ndarray],
    limits: np.ndarray,
    epsilon: float,
) -> np.ndarray:
    """Compute squared distances from rotated queries to the vectors of an index part, with early pruning.

    Pairs estimated to exceed ``limits`` are pruned and get an infinite distance. Only the first column block is read
    for all pairs; each later block is read for the pairs that have not been pruned.
    """
    first_block, *remaining_blocks = column_blocks
    dimension = queries.shape[1]
    dims_read = first_block.shape[1]

    def compute_thresholds(num_dims: int) -> np.ndarray:
        slack = 1 if num_dims == dimension else (1 + epsilon / math.sqrt(num_dims)) ** 2
        return limits * min(1, slack * num_dims / dimension) + _ROUNDING_MARGIN

    query_prefix = queries[:, :dims_read]
    initial_distances = (
        np.square(query_prefix).sum(axis=1)[:, None]
        + np.square(first_block).sum(axis=1)
        - 2 * query_prefix @ first_block.T
    )
    query_idx, candidate_idx = np.nonzero(
        initial_distances <= compute_thresholds(dims_read)[:, None]
    )
    partial_distances = initial_distances[query_idx, candidate_idx]
    for block in remaining_blocks:
        differences = (
            queries[:, dims_read : dims_read + block.shape[1]][query_idx]
            - block[candidate_idx]
        )
        partial_distances += np.einsum("ij,ij->i", differences, differences)
        dims_read += block.shape[1]
        is_active = partial_distances <= compute_thresholds(dims_read)[query_idx]
        query_idx = query_idx[is_active]
        candidate_idx = candidate_idx[is_active]
        partial_distances = partial_distances[is_active]

    distances = np.full(initial_distances.shape, np.inf)
    distances[query_idx, candidate_idx] = partial_distances
    return distances


def _scan(
    index: VectorIndex, queries: DataFrame, k: int, probes: range, epsilon: float
) -> DataFrame:
    """Scan the probed lists for up to ``k`` candidates per query and part whose cosine meets the query's ``bound``."""
    rotation = index.rotation

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _iter_rows(batches):
            query_vectors, candidates = _unpack_vectors(
                row["query_ids"], row["queries"]
            ), _unpack_vectors(row["ids"], row["vectors"])
            rotated = (normalize_rows(query_vectors.matrix) @ rotation.value).astype(
                np.float32
            )
            limits = 2 - 2 * row["bounds"].values.to_numpy()
            list_ids = row["list_ids"].values
            blocks = [
                _decode_matrix(block, np.float32, len(candidates.ids))
                for block in row["column_blocks"]
            ]
            is_probed = _decode_matrix(row["probed"], bool, len(query_vectors.ids))

            distances = np.full((len(query_vectors.ids), len(candidates.ids)), np.inf)
            for list_id, start, size in zip(
                *np.unique(list_ids.to_numpy(), return_index=True, return_counts=True)
            ):
                query_mask, list_rows = is_probed[
                    :, list_id - row["first_list"].as_py()
                ], slice(start, start + size)
                list_blocks = [block[list_rows] for block in blocks]
                distances[query_mask, list_rows] = adaptive_distances(
                    rotated[query_mask], list_blocks, limits[query_mask], epsilon
                )
            yield _rerank_exact(query_vectors, candidates, distances, k, list_ids)

    routed_queries = scratch_table(_route_queries(index, queries, k, probes))
    routed_queries = routed_queries.withColumn(
        "part", F.explode(F.sequence("first_part", "last_part"))
    )
    return join_salted(routed_queries, index.parts, ["part"]).mapInArrow(
        scan_partition, _CANDIDATE_SCHEMA
    )


def _route_queries(
    index: VectorIndex, queries: DataFrame, k: int, probes: range
) -> DataFrame:
    """Group queries into blocks for each range of index parts containing a list they probe.

    ``probes`` is a range of list ranks by centroid similarity. The nearest lists are all treated as rank zero until
    they hold more than ``k`` rows in total, which extends a range starting at zero and shortens later ranges.
    """
    centroids = index.centroids
    sizes = index.list_sizes
    dimension = index.dimension
    first_parts, last_parts = index.list_parts
    # All parts between consecutive boundaries contain the same lists.
    boundaries = np.unique([first_parts, last_parts + 1])

    def route_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        ids = batch["vec_id"].to_numpy()
        bounds = batch["bound"].to_numpy()
        matrix = as_matrix(batch["vector"], dimension)
        order = _rank_lists_by_similarity(matrix, centroids.value)
        rows_before = np.cumsum(sizes[order], axis=1) - sizes[order]
        list_ranks = np.where(rows_before <= k, 0, np.arange(len(sizes)))
        is_probed = np.zeros(order.shape, bool)
        np.put_along_axis(
            is_probed,
            order,
            (probes.start <= list_ranks) & (list_ranks < probes.stop),
            axis=1,
        )

        for part, next_part in pairwise(boundaries):
            lists = slice(
                np.searchsorted(last_parts, part),
                np.searchsorted(first_parts, part, side="right"),
            )
            target = {
                "first_part": [part],
                "last_part": [next_part - 1],
                "first_list": [lists.start],
            }
            query_idx = np.flatnonzero(is_probed[:, lists].any(axis=1))
            for start in range(0, len(query_idx), _QUERIES_PER_BLOCK):
                block = query_idx[start : start + _QUERIES_PER_BLOCK]
                payload = {
                    "query_ids": [ids[block]],
                    "queries": [matrix[block].tobytes()],
                    "bounds": [bounds[block]],
                }
                yield pa.record_batch(
                    target | payload | {"probed": [is_probed[block, lists].tobytes()]}
                )

    def route_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _ROUTING_BATCH_SIZE):
                yield from route_batch(batch.slice(start, _ROUTING_BATCH_SIZE))

    return queries.mapInArrow(route_partition, _PROBE_SCHEMA)


def _rerank_exact(
    queries: Vectors,
    candidates: Vectors,
    distances: np.ndarray,
    k: int,
    list_ids: pa.Array,
) -> pa.RecordBatch:
    """Shortlist candidates by approximate distance and return the top ``k`` per query by exact cosine similarity."""
    distances[queries.ids[:, None] == candidates.ids] = np.inf
    kth = min(k, len(candidates.ids)) - 1
    cutoffs = np.partition(distances, kth, axis=1)[:, [kth]] + _ROUNDING_MARGIN
    query_idx, candidate_idx = np.nonzero(
        np.isfinite(distances) & (distances <= cutoffs)
    )

    # Sum column by column so that identical vectors get identical scores regardless of their position.
    dot_products = sum(
        left[query_idx] * right[candidate_idx]
        for left, right in zip(queries.matrix.T, candidates.matrix.T)
    )
    query_norms, candidate_norms = (
        np.sqrt(sum(np.square(vectors.matrix.T))) for vectors in (queries, candidates)
    )
    scores = dot_products / (query_norms[query_idx] * candidate_norms[candidate_idx])
    order = np.lexsort((candidates.ids[candidate_idx], -scores, query_idx))
    top_k = order[np.arange(len(order)) - np.searchsorted(query_idx, query_idx) < k]
    neighbours = {
        "query_id": queries.ids[query_idx[top_k]],
        "vec_id": candidates.ids[candidate_idx[top_k]],
        "score": scores[top_k],
    }
    return pa.record_batch(
        {**neighbours, "list_id": list_ids.take(candidate_idx[top_k])}
    )


def _select_top_k(candidates: DataFrame, k: int) -> DataFrame:
    return top_per_group(
        candidates, ["query_id"], [F.desc("score"), "vec_id"], k, "rank"
    )


def _rank_lists_by_similarity(matrix: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    # Unlike matmul, einsum gives a query the same ranking regardless of the other queries in its batch.
    return np.argsort(-np.einsum("qd,ld->ql", matrix, centroids), axis=1, kind="stable")


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.StructScalar]:
    return (row for batch in batches for row in batch.to_struct_array())


def _unpack_vectors(ids: pa.ListScalar, matrix: pa.BinaryScalar) -> Vectors:
    return Vectors(ids.values.to_numpy(), _decode_matrix(matrix, np.float64, len(ids)))


def _decode_matrix(data: pa.BinaryScalar, dtype: type, num_rows: int) -> np.ndarray:
    return np.frombuffer(data.as_buffer(), dtype).reshape(num_rows, -1)
