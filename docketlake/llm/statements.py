"""DuckDB reference queries for the corpus jobs with default options, covering the output that SQL can express."""

# Each recursive step stores all centroids in a single list, which the next iteration replaces.
EMBEDDING_CLUSTERS = """
WITH RECURSIVE points AS (
    SELECT vec_id, [floor(64 * entry::DOUBLE)::BIGINT FOR entry IN embedding] AS point
    FROM embeddings
    WHERE len(embedding) = 64 AND len([entry FOR entry IN embedding IF isfinite(entry)]) = 64
),
starts AS (SELECT sha256('1:' || vec_id) AS draw, point FROM points ORDER BY draw LIMIT 16),
steps(step, centroids) AS (
    SELECT 0, list(point ORDER BY draw) FROM starts
    UNION ALL
    SELECT step + 1, list(centroid ORDER BY place) FROM (
        SELECT step, place, list(coalesce((total - (total % size + size) % size) // size, old)::BIGINT ORDER BY axis)
               AS centroid
        FROM (
            SELECT step, place, axis, any_value(centroids[place][axis]) AS old,
                   sum(point[axis]) FILTER (place = nearest) AS total, count(*) FILTER (place = nearest) AS size
            FROM (
                SELECT *, [list_sum([(x - c[i]) * (x - c[i]) FOR x, i IN point]) FOR c IN centroids] AS distances,
                       list_position(distances, list_min(distances)) AS nearest
                FROM steps, points WHERE step < 3
            ), range(1, len(centroids) + 1) AS places(place), range(1, 65) AS axes(axis)
            GROUP BY step, place, axis
        )
        GROUP BY step, place
    )
    GROUP BY step
),
members AS (
    SELECT vec_id, [list_sum([(x - c[i]) * (x - c[i]) FOR x, i IN point]) FOR c IN centroids] AS distances,
           list_min(distances)::BIGINT AS distance, list_position(distances, distance) AS place,
           centroids[place] AS centroid
    FROM steps, points WHERE step = 3
)
SELECT vec_id, (place - 1)::INT AS cluster, distance,
       (sum(distance) OVER (PARTITION BY place))::BIGINT AS cluster_inertia, (sum(distance) OVER ())::BIGINT AS inertia,
       sha256(array_to_string(centroid, ',')) AS centroid_sha256
FROM members
"""

# Covers only the whitening columns that are computed exactly; the others require eigenvectors.
WHITENING_DEVIATIONS = """
WITH points AS (
    SELECT vec_id, [floor(256 * entry::DOUBLE)::BIGINT FOR entry IN embedding] AS point
    FROM embeddings
    WHERE len([entry FOR entry IN embedding IF isfinite(entry)]) = len(embedding)
),
entries AS (SELECT unnest(point) AS x, generate_subscripts(point, 1) AS axis FROM (SELECT DISTINCT point FROM points)),
fit AS (
    SELECT max(size) AS n, list(total ORDER BY axis) AS sums
    FROM (SELECT axis, count(*) AS size, sum(x) AS total FROM entries GROUP BY axis)
)
SELECT vec_id, n, list_sum([(n * x - sums[i]) * (n * x - sums[i]) FOR x, i IN point])::BIGINT AS deviation
FROM points, fit
"""

# Covers the licence scan columns determined by the three base licences matched by name (MIT, Apache and GPL).
BASE_LICENSE_NOTICES = r"""
WITH texts AS (
    SELECT doc_id,
           regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
           ) AS words
    FROM documents
),
words AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) - 1 AS place FROM texts),
notices AS (
    SELECT doc_id, place,
           CASE
               WHEN word IN ('mit', 'apache') AND lead(word) OVER in_order = 'license' THEN word
               WHEN word = 'general' AND lead(word) OVER in_order = 'public' AND lead(word, 2) OVER in_order = 'license'
                   THEN 'gpl'
           END AS label
    FROM words WINDOW in_order AS (PARTITION BY doc_id ORDER BY place) QUALIFY label IS NOT NULL
)
SELECT doc_id, len(words) AS n_words, count(place) AS n_base, min(place) AS first_word, max(place) AS last_word,
       coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM texts LEFT JOIN notices USING (doc_id)
GROUP BY doc_id, n_words
"""
