import hashlib
import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from docketlake.llm import jobs
from docketlake.llm.clustering import cluster_embeddings
from docketlake.llm.pivots import Pivots
from docketlake.llm.points import MAX_COORDINATE
from docketlake.llm.statements import EMBEDDING_CLUSTERS
from tests.llm.support import embeddings_with_clashes, invalid_vectors
from tests.support import assert_rows_equal, run_duckdb_query


def squared_distance(point, other):
    return sum((a - b) ** 2 for a, b in zip(point, other))


def reference_nearest_centroid(point, centroids):
    return min(
        (squared_distance(point, centroid), index)
        for index, centroid in enumerate(centroids)
    )[::-1]


def reference_clustering(rows, num_clusters, iterations):
    points = [
        (vec_id, [math.floor(64 * value) for value in vector])
        for vec_id, vector in rows
    ]
    candidates = sorted(
        (n is None, hashlib.sha256(f"1:{n}".encode()).hexdigest(), point)
        for n, point in points
    )
    centroids = [point for *_, point in candidates[:num_clusters]]
    for _ in range(iterations):
        members = [[] for _ in centroids]
        for _, point in points:
            members[reference_nearest_centroid(point, centroids)[0]].append(point)
        centroids = [
            [sum(axis) // len(group) for axis in zip(*group)] or old
            for group, old in zip(members, centroids)
        ]
    return centroids, [
        (vec_id, *reference_nearest_centroid(point, centroids))
        for vec_id, point in points
    ]


def test_job_matches_reference_sql(spark, data_dir):
    columns, expected = run_duckdb_query(EMBEDDING_CLUSTERS, data_dir)
    result_df = jobs.embedding_clusters(spark, data_dir)
    assert result_df.dtypes == list(
        zip(columns, ["bigint", "int", "bigint", "bigint", "bigint", "string"])
    )
    assert_rows_equal(result_df, expected)


# Small grids yield many collinear or equidistant points, where the triangle inequality is tight and rounding matters.
POINTS_2D = st.lists(
    st.tuples(st.integers(-3, 3), st.integers(-3, 3)), min_size=1, max_size=8
)


@settings(max_examples=600, deadline=None, database=None)
@given(
    POINTS_2D,
    POINTS_2D,
    POINTS_2D,
    st.sampled_from([1, 1001, 10**9 + 7, 10**17]),
    st.sampled_from([1, 10**6, 10**17]),
)
def test_lower_bounds_hold_and_search_matches_brute_force(
    points, centroids, pivots, scale, pivot_scale
):
    points, centroids = np.array(points) * scale, np.array(centroids) * scale
    pivots = Pivots.among(np.array(pivots) * pivot_scale)
    pivot_distances = pivots.distances(points)
    for point, bounds in zip(
        points.tolist(), pivots.lower_bounds(pivot_distances, centroids).tolist()
    ):
        assert all(
            bound <= squared_distance(point, centroid)
            for bound, centroid in zip(bounds, centroids.tolist())
        )
    nearest = pivots.nearest(points, pivot_distances, centroids)
    expected = [
        reference_nearest_centroid(point, centroids.tolist())
        for point in points.tolist()
    ]
    assert list(zip(nearest.clusters.tolist(), nearest.distances.tolist())) == expected


def test_pivots_prune_most_distance_computations_on_clustered_data():
    rng = np.random.default_rng(13)
    centroids = rng.integers(-64, 64, (16, 64))
    points = centroids[np.arange(2000) % 16] + rng.integers(-8, 8, (2000, 64))
    pivots = Pivots.among(points[:16])
    nearest = pivots.nearest(points, pivots.distances(points), centroids)
    assert nearest.clusters.tolist() == [n % 16 for n in range(2000)]
    assert nearest.measured < 0.1 * 16 * 2000


@pytest.mark.parametrize("pivots", [0, 2, 16])
def test_matches_reference_with_ties_skew_and_edge_cases_for_any_pivot_count(
    spark, pivots
):
    rng = np.random.default_rng(14)
    vectors = rng.integers(-4, 3, (900, 3)) / 64
    vectors[::3] = vectors[0]
    rows = [
        *enumerate(vectors.tolist(), -5),
        (7, [0.5, 0.0, -0.0]),
        (7, [0.5, 0.0, -0.0]),
        (None, [-0.001, 1.0, 1.0]),
    ]
    invalid_rows = [*invalid_vectors(3), (8000, []), (8001, [1.0] * 4)]
    fit = cluster_embeddings(
        embeddings_with_clashes(spark, rows + invalid_rows), 12, 3, pivots=pivots
    )

    centroids, members = reference_clustering(rows, 12, 3)
    assert fit.centroids.tolist() == centroids
    assert_rows_equal(fit.members, members)


def test_small_input_seeds_one_cluster_per_row_and_retains_empty_clusters(spark):
    fit = cluster_embeddings(
        embeddings_with_clashes(spark, [(1, [1.0]), (1, [1.0]), (None, [0.0])]), 16, 1
    )
    assert_rows_equal(fit.members, [(1, 0, 0), (1, 0, 0), (None, 2, 0)])
    assert_rows_equal(
        fit.clusters(), [(0, [64], 2, 0), (1, [64], 0, 0), (2, [0], 1, 0)]
    )


def test_extreme_values_sum_exactly_and_have_null_distance(spark):
    rows = [*((n, [3e38]) for n in range(15)), (15, [0.0])]
    fit = cluster_embeddings(embeddings_with_clashes(spark, rows), 1, 1)
    assert_rows_equal(fit.members, [(n, 0, None) for n in range(16)])
    assert_rows_equal(fit.clusters(), [(0, [MAX_COORDINATE * 15 // 16], 16, None)])


def test_rejects_centroids_exceeding_task_size_limit(spark):
    with pytest.raises(ValueError, match="their product"):
        cluster_embeddings(embeddings_with_clashes(spark, []), 1 << 20, 64)
