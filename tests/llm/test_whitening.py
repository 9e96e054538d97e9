import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from docketlake.llm import jobs, whitening
from docketlake.llm.points import MAX_COORDINATE, quantize_embeddings
from docketlake.llm.statements import WHITENING_DEVIATIONS
from docketlake.llm.whitening import whiten_embeddings
from tests.llm.support import embeddings_with_clashes, plan_has, invalid_vectors
from tests.support import assert_rows_equal, load, collect_rows, run_duckdb_query


def reference_whitening(vectors, num_components, by_count=False):
    """Compute the whitened vectors and explained variance ratios using singular value decomposition."""
    points = np.floor(256 * np.array(vectors, float))
    samples = points if by_count else np.unique(points, axis=0)
    _, stddevs, axes = np.linalg.svd(
        (samples - samples.mean(axis=0)) / math.sqrt(len(samples)), full_matrices=False
    )
    axes = np.array(
        [axis * np.sign(max(axis, key=abs)) for axis in axes[:num_components]]
    )
    whitened = (points - samples.mean(axis=0)) @ axes.T / stddevs[:num_components]
    return whitened, (stddevs**2 / np.sum(stddevs**2))[:num_components]


def in_order(fit):
    return np.array([whitened for _, whitened in sorted(collect_rows(fit.rows()))])


def test_job_matches_reference_svd_and_sql(spark, data_dir):
    rows = sorted(
        (row["vec_id"], row["embedding"])
        for row in load(data_dir, "embeddings")
        if row["embedding"]
    )
    whitened, explained = reference_whitening([vector for _, vector in rows], 4)
    df = jobs.whitened_embeddings(spark, data_dir)
    actual = df.toArrow().sort_by([("vec_id", "ascending"), ("component", "ascending")])

    assert [dtype for _, dtype in df.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "bigint",
        "double",
        "double",
        "double",
    ]
    assert actual["component"].to_pylist() == [1, 2, 3, 4] * len(rows)
    assert actual["whitened"].to_numpy() == pytest.approx(whitened.ravel(), abs=1e-9)
    assert actual["explained"].to_numpy() == pytest.approx(
        np.tile(explained, len(rows)), rel=1e-12
    )
    assert 0 < actual["identity_error"].to_numpy().max() < 1e-12
    deviations_df = df.where("component = 1").select("vec_id", "n", "deviation")
    assert_rows_equal(
        deviations_df, run_duckdb_query(WHITENING_DEVIATIONS, data_dir)[1]
    )


@pytest.mark.parametrize("by_count", [False, True])
def test_skewed_vector_is_salted_and_weighted_once_or_by_count(spark, by_count):
    rng = np.random.default_rng(11)
    vectors = rng.standard_normal((900, 6)) @ rng.standard_normal((6, 6))
    vectors[::3] = np.floor(256 * vectors[0]) / 256 + rng.random((300, 6)) / 300
    fit = whiten_embeddings(
        embeddings_with_clashes(spark, enumerate(vectors.tolist())), by_count=by_count
    )

    whitened, explained = reference_whitening(vectors, 6, by_count)
    assert fit.model.mean.weight == (900 if by_count else 601)
    assert fit.distinct.count() == 601
    assert in_order(fit) == pytest.approx(whitened, abs=1e-9)
    assert fit.model.explained == pytest.approx(explained)
    assert fit.identity_error() < 1e-10
    assert plan_has(fit.rows(), "_salt")


def test_large_offset_preserves_precision_and_model_applies_to_new_vectors(spark):
    vectors = np.random.default_rng(12).integers(-9, 9, (200, 3)) * [1.0, 2.0, 4.0]
    fit = whiten_embeddings(
        embeddings_with_clashes(spark, enumerate((vectors + 2.0**52).tolist()))
    )
    whitened, _ = reference_whitening(vectors, 3)
    assert in_order(fit) == pytest.approx(whitened, abs=1e-9)

    new_df = quantize_embeddings(
        embeddings_with_clashes(spark, [(1, (vectors[7] + 2.0**52).tolist())]),
        whitening.SCALE,
    )
    assert new_df.select(fit.model.whiten(F.col("point"))).first()[0] == pytest.approx(
        whitened[7], abs=1e-9
    )


def test_handles_edge_case_rows_and_zero_variance_components(spark):
    rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (None, [-1.0, -0.0]),
        (2, []),
        *invalid_vectors(2),
    ]
    fit = whiten_embeddings(embeddings_with_clashes(spark, rows), 4)
    deviation, x = (3 * 256) ** 2, math.sqrt(1.5)
    expected = [
        (1, [x, 0.0], deviation),
        (1, [x, 0.0], deviation),
        (None, [-x, 0.0], deviation),
        (2, [0.0, 0.0], 0),
    ]
    assert_rows_equal(
        fit.rows(fit.model.mean.scaled_deviation(F.col("point"))), expected
    )
    assert fit.model.explained.tolist() == [1.0, 0.0]
    assert fit.identity_error() < 1e-12


def test_single_vector_whitens_to_zero_and_tied_variances_give_identity_covariance(
    spark,
):
    single_vector_fit = whiten_embeddings(
        embeddings_with_clashes(spark, [(1, [3.0, 4.0]), (2, [3.0, 4.0])])
    )
    assert_rows_equal(single_vector_fit.rows(), [(1, [0.0, 0.0]), (2, [0.0, 0.0])])
    assert single_vector_fit.model.explained.tolist() == [0.0, 0.0]

    corners = enumerate([[1.0, 1.0], [1.0, -1.0], [-1.0, 1.0], [-1.0, -1.0]])
    whitened = in_order(whiten_embeddings(embeddings_with_clashes(spark, corners)))
    assert whitened.T @ whitened / 4 == pytest.approx(np.eye(2))


def test_extreme_values_are_clamped_and_have_null_deviation(spark):
    embeddings_df = embeddings_with_clashes(spark, [(1, [1e308]), (2, [-3e38])])
    assert_rows_equal(
        quantize_embeddings(embeddings_df, 256),
        [(1, [MAX_COORDINATE]), (2, [-MAX_COORDINATE])],
    )
    fit = whiten_embeddings(embeddings_df)
    assert_rows_equal(
        fit.rows(fit.model.mean.scaled_deviation(F.col("point"))),
        [(1, [1.0], None), (2, [-1.0], None)],
    )


def test_rejects_vectors_exceeding_covariance_dimension_limit(spark):
    with pytest.raises(ValueError, match="at most 4096"):
        whiten_embeddings(embeddings_with_clashes(spark, [(1, [0.0] * 5000)]))
