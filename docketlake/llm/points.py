"""Quantize embeddings to an integer grid so that sums are exact and independent of partitioning."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The difference of any two coordinates must fit in a long.
MAX_COORDINATE = 1 << 61
# Wide enough to sum MAX_COORDINATE over any possible row count without overflow.
EXACT_SUM_TYPE = "decimal(38, 0)"


def quantize_embeddings(embeddings: DataFrame, scale: int) -> DataFrame:
    """Return each row's ``vec_id`` and ``point``, its ``embedding`` multiplied by ``scale`` and floored to longs.

    Vectors that are null or contain a null or non-finite value are dropped. Out-of-range values are clamped to
    +/- ``MAX_COORDINATE``. Null ids and duplicate rows are preserved, and other columns are not read.
    """
    vector = F.col("embedding").cast("array<double>")
    limit = F.lit(float(MAX_COORDINATE))
    point = F.transform(
        vector, lambda x: F.floor(F.greatest(F.least(x * scale, limit), -limit))
    )
    valid_embeddings = embeddings.where(F.forall(vector, lambda x: F.abs(x) < math.inf))
    return valid_embeddings.select(
        F.col("vec_id").cast("long").alias("vec_id"), point.alias("point")
    )


def to_padded_matrix(lists: pa.Array, width: int) -> np.ndarray:
    """Convert lists of at most ``width`` numbers to matrix rows, zero-padding the shorter ones."""
    values = lists.flatten().to_numpy()
    lengths = lists.value_lengths().to_numpy()
    if len(values) == len(lists) * width:
        return values.reshape(len(lists), width)
    matrix = np.zeros((len(lists), width), values.dtype)
    matrix[np.arange(width) < lengths[:, None]] = values
    return matrix


def widen_integers(integers: np.ndarray, max_result: int) -> np.ndarray:
    """Cast to arbitrary-precision Python integers if ``max_result`` would overflow a long."""
    return integers if max_result < 1 << 63 else integers.astype(object)


def max_abs(integers: np.ndarray) -> int:
    """Return the largest absolute value, or zero for an empty array."""
    return int(np.abs(integers).max(initial=0))


def to_decimal_array(integers: np.ndarray) -> pa.Array:
    """Flatten integers of any width into an Arrow array matching ``EXACT_SUM_TYPE``."""
    return pa.array(integers.ravel().tolist(), pa.decimal128(38, 0))
