"""PCA whitening: project embeddings onto their principal components and scale each component to unit variance.

Vectors are first deduplicated and counted, so a heavily duplicated vector costs no more than any other. Tasks then
aggregate the distinct vectors into a mean and a covariance matrix, whose size depends only on the dimension. Each
distinct vector is whitened once, and the results are joined back to the input rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docketlake.llm.points import (
    EXACT_SUM_TYPE,
    to_decimal_array,
    quantize_embeddings,
    max_abs,
    to_padded_matrix,
    widen_integers,
)
from docketlake.operators.relations import KeyCounts, join_salted
from docketlake.workspace import scratch_table_with_metrics, scratch_table

SCALE = 256
# Each task holds a covariance matrix in memory; this limit caps it at 128 MB.
MAX_DIMENSION = 4096


@dataclass(frozen=True)
class Mean:
    """The exact mean of points with a total ``weight``, stored as ``whole + remainder / weight`` per dimension."""

    weight: int
    whole: np.ndarray
    remainder: np.ndarray

    def centre(self, points: np.ndarray) -> np.ndarray:
        """Subtract the mean, integer part first, to avoid losing precision when the points share a large offset."""
        return (points - self.whole) - self.remainder / self.weight

    def scaled_deviation(self, point: Column) -> Column:
        """Return the exact squared distance from the mean times the squared weight, or null if it overflows a long."""
        weight = F.lit(self.weight)
        remainder = F.lit(self.remainder)
        shifted = F.zip_with(
            point, F.lit(self.whole), lambda x, whole: F.coalesce(x, F.lit(0)) - whole
        )
        scaled = F.zip_with(
            shifted,
            remainder,
            lambda x, rem: F.try_subtract(F.try_multiply(x, weight), rem),
        )
        return F.aggregate(
            scaled,
            F.lit(0).cast("long"),
            lambda acc, x: F.try_add(acc, F.try_multiply(x, x)),
        )


@dataclass(frozen=True)
class WhiteningModel:
    """The ``mean``, the top components' ``variances``, and a ``projection`` matrix with one column per component."""

    mean: Mean
    variances: np.ndarray
    total_variance: float
    projection: np.ndarray

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / (self.total_variance or 1.0)

    def whiten(self, point: Column) -> Column:
        """Whiten a point quantized at the same scale as the training data. Unseen points are supported."""

        @F.arrow_udf("array<double>")
        def project(points: pa.Array) -> pa.Array:
            whitened = (
                self.mean.centre(to_padded_matrix(points, len(self.projection)))
                @ self.projection
            )
            return pa.ListArray.from_arrays(
                np.arange(len(points) + 1) * len(self.variances), whitened.ravel()
            )

        return project(point)


@dataclass(frozen=True)
class Whitening:
    """A fitted ``model``, and each ``distinct`` point with its ``count``, fit ``weight`` and ``whitened`` vector."""

    model: WhiteningModel
    distinct: DataFrame
    points: DataFrame
    sizes: KeyCounts

    def rows(self, *columns: Column) -> DataFrame:
        """Return each row's ``vec_id`` and ``whitened`` vector, plus ``columns`` computed once per distinct point."""
        rows = self.points.select("vec_id", _point_hash())
        results = self.distinct.select("digest", "whitened", *columns)
        return join_salted(rows, results, ["digest"], sizes=self.sizes).drop("digest")

    def identity_error(self) -> float:
        """Recompute the whitened vectors' covariance and return its maximum absolute deviation from the identity.

        Zero-variance components are compared with zero instead.
        """
        num_components = len(self.model.variances)
        weight = self.model.mean.weight
        cells = self.distinct.select(
            "weight", F.posexplode("whitened").alias("cell", "value")
        )
        sums = _collect_cell_sums(
            cells.withColumn("value", F.col("value") * F.col("weight")),
            np.zeros(num_components),
        )
        covariance = _compute_covariance(
            self.distinct, "whitened", Mean(weight, np.zeros(num_components), sums)
        )
        return float(
            np.abs(covariance - np.diag(self.model.variances > 0)).max(initial=0.0)
        )


def whiten_embeddings(
    embeddings: DataFrame,
    num_components: int | None = None,
    *,
    scale: int = SCALE,
    by_count: bool = False,
) -> Whitening:
    """Fit a whitening model on all the points from ``quantize_embeddings`` and apply it to them.

    Each distinct point has weight one, or its row count if ``by_count`` is set. The top ``num_components`` (default:
    all) are kept in descending order of variance, each signed so that its largest-magnitude entry is positive.
    Components with equal variance use an arbitrary orthogonal basis, and zero-variance components whiten to zero.

    Null and non-finite vectors are dropped. Shorter vectors, including empty ones, are zero-padded to the longest; a
    vector longer than ``MAX_DIMENSION`` raises ``ValueError``. Duplicate rows and rows with a null id are preserved.
    Other columns are ignored, and empty input returns an empty result.
    """
    points = quantize_embeddings(embeddings, scale)
    weight = F.col("count") if by_count else F.lit(1).cast("long")
    distinct_points, metrics = scratch_table_with_metrics(
        points.groupBy("point")
        .count()
        .select("*", _point_hash(), weight.alias("weight")),
        total=F.sum("count"),
        largest=F.max("count"),
        weight=F.sum("weight"),
        dimension=F.max(F.size("point")),
    )
    if (dimension := metrics["dimension"] or 0) > MAX_DIMENSION:
        raise ValueError(
            f"A vector has {dimension} entries, but at most {MAX_DIMENSION} can be whitened."
        )

    mean = _compute_mean(distinct_points, metrics["weight"] or 1, dimension)
    model = _fit_principal_components(
        mean, _compute_covariance(distinct_points, "point", mean), num_components
    )
    whitened = scratch_table(
        distinct_points.withColumn("whitened", model.whiten(F.col("point")))
    )
    return Whitening(
        model,
        whitened,
        points,
        KeyCounts(distinct_points, metrics["total"], metrics["largest"]),
    )


def _compute_mean(
    distinct_points: DataFrame, total_weight: int, dimension: int
) -> Mean:
    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(dimension, object)
        for batch in batches:
            points = to_padded_matrix(batch["point"], dimension)
            weights = batch["weight"].to_numpy()
            sums += weights @ widen_integers(
                points, max_abs(points) * int(weights.sum())
            )
        yield pa.record_batch(
            {"cell": np.arange(dimension), "value": to_decimal_array(sums)}
        )

    partials = distinct_points.select("point", "weight").mapInArrow(
        sum_partition, f"cell long, value {EXACT_SUM_TYPE}"
    )
    sums = np.array(
        [
            int(total)
            for total in _collect_cell_sums(partials, np.zeros(dimension, object))
        ],
        object,
    )
    return Mean(
        total_weight,
        (sums // total_weight).astype(np.int64),
        (sums % total_weight).astype(np.int64),
    )


def _compute_covariance(
    distinct_points: DataFrame, column: str, mean: Mean
) -> np.ndarray:
    """Compute the weighted covariance with one matrix product per batch. Tasks emit only their sum's lower triangle."""
    dimension = len(mean.whole)

    def sum_outer_products(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        scatter_matrix = np.zeros((dimension, dimension))
        for batch in batches:
            centred = mean.centre(to_padded_matrix(batch[column], dimension))
            scatter_matrix += (centred.T * batch["weight"].to_numpy()) @ centred
        lower_triangle = scatter_matrix[np.tril_indices(dimension)]
        nonzero_cells = np.flatnonzero(lower_triangle)
        yield pa.record_batch(
            {"cell": nonzero_cells, "value": lower_triangle[nonzero_cells]}
        )

    partials = distinct_points.select(column, "weight").mapInArrow(
        sum_outer_products, "cell long, value double"
    )
    covariance = np.zeros((dimension, dimension))
    lower = np.tril_indices(dimension)
    covariance[lower] = covariance.T[lower] = (
        _collect_cell_sums(partials, np.zeros(len(lower[0]))) / mean.weight
    )
    return covariance


def _collect_cell_sums(partials: DataFrame, out: np.ndarray) -> np.ndarray:
    """Sum ``value`` by ``cell`` into the zeroed array ``out``. Spark aggregates, so one row per cell is collected."""
    sums = partials.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    out[sums["cell"].to_numpy()] = sums["value"].to_numpy()
    return out


def _fit_principal_components(
    mean: Mean, covariance: np.ndarray, num_components: int | None
) -> WhiteningModel:
    eigenvalues, eigenvectors = np.linalg.eigh(covariance)
    variances, eigenvectors = (
        eigenvalues[::-1][:num_components],
        eigenvectors[:, ::-1][:, :num_components],
    )
    is_nonzero = (
        variances
        > eigenvalues.max(initial=0.0) * len(eigenvalues) * np.finfo(float).eps
    )
    signs = np.array(
        [np.sign(vector[np.abs(vector).argmax()]) for vector in eigenvectors.T]
    )
    scales = signs * is_nonzero / np.sqrt(np.where(is_nonzero, variances, 1.0))
    return WhiteningModel(
        mean,
        np.where(is_nonzero, variances, 0.0),
        float(covariance.trace()),
        eigenvectors * scales,
    )


def _point_hash() -> Column:
    """Hash the point into a join key to avoid shuffling the full vectors a second time."""
    return F.unhex(F.sha2(F.col("point").cast("string"), 256)).alias("digest")
