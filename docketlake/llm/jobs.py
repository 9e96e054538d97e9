"""Jobs that run the corpus operators on the ``documents``, ``labels``, ``benchmark`` and ``embeddings`` tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docketlake.llm import (
    clustering,
    decontamination,
    license_scan,
    line_dedup,
    neighbours,
    packing,
    quality,
    quotations,
    secret_scan,
    sharding,
    simhash,
    vector_index,
    whitening,
    wordpieces,
)
from docketlake.llm.corpus import read_vocabulary
from docketlake.sources.output import Output
from docketlake.sources.tables import read_for_parsing, read_table


def near_duplicates(
    spark: SparkSession, data_dir: str, *, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Compute each document's SimHash fingerprint and the smallest id in its near-duplicate group."""
    return simhash.near_duplicate_groups(
        _read_documents(spark, data_dir), shingle_words, max_distance
    )


def token_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    vocabulary: str = "piece_bpe_32k.model",
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Count each document's words and greedily matched subword tokens to estimate a training budget."""
    return wordpieces.count_tokens(
        _read_documents(spark, data_dir),
        wordpieces.load_automaton(vocabulary, tokenizer_dir),
    )


def secrets(
    spark: SparkSession,
    data_dir: str,
    *,
    threshold: float = secret_scan.THRESHOLD,
    training_rows: int = secret_scan.TRAINING_ROWS,
) -> DataFrame:
    """Scan documents for credentials, using a false-positive filter trained on the ``labelled_findings`` table."""
    docs = _read_documents(spark, data_dir)
    findings = read_table(spark, data_dir, "labelled_findings")
    model = secret_scan.fit_secret_filter(
        findings, secret_scan.build_corpus_dictionary(docs), training_rows=training_rows
    )
    return secret_scan.scan_secrets(docs, model, "source", threshold)


def shard_documents(
    spark: SparkSession,
    data_dir: str,
    *,
    shards: int = 64,
    slots: int = sharding.DEFAULT_SLOTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Write documents to balanced shards and return each document's shard and file name."""
    sharded_docs = sharding.assign_shards(
        read_table(spark, data_dir, "documents"), range(shards), slots=slots
    )
    output = Output.of(spark, "shard_documents", output_dir)
    with output.replacing("shards") as path:
        sharding.write_shards(sharded_docs, path)
    written_docs = spark.read.schema(
        sharded_docs.select("doc_id", "shard").schema
    ).parquet(output.path("shards"))
    return written_docs.select("doc_id", "shard", "_metadata.file_name")


def packed_pieces(
    spark: SparkSession,
    data_dir: str,
    *,
    tokenizer: str = "byte_bpe_50k.json",
    tokenizer_dir: str | None = None,
    end_id: int = 1,
    capacity: int = 2048,
    output_dir: str | None = None,
) -> DataFrame:
    """Pack documents into training sequences and list their pieces. Write the sequences if ``output_dir`` is set."""
    tokenizer_bytes = read_vocabulary(tokenizer, tokenizer_dir)
    sequences = packing.pack_documents(
        _read_documents(spark, data_dir), tokenizer_bytes, end_id, capacity
    )
    if output_dir:
        sequences = Output.of(spark, "packed_pieces", output_dir).store(
            sequences, "sequences"
        )
    return packing.list_pieces(sequences).drop("token_ids")


def chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Thread the ``messages`` table by quoted text and build transcripts in reply order with the quotes removed."""
    return quotations.render_chats(
        quotations.link_quotations(read_table(spark, data_dir, "messages"))
    )


def contamination(
    spark: SparkSession,
    data_dir: str,
    *,
    min_tile: int = decontamination.MIN_TILE,
    min_coverage: float = decontamination.MIN_COVERAGE,
    long_tile: int = decontamination.LONG_TILE,
) -> DataFrame:
    """Flag whether each document contains a long passage or large fraction of a benchmark item, and which item."""
    benchmark = read_table(spark, data_dir, "benchmark")
    return decontamination.flag_contamination(
        _read_documents(spark, data_dir), benchmark, min_tile, min_coverage, long_tile
    )


def quality_scores(
    spark: SparkSession,
    data_dir: str,
    *,
    threshold: float = quality.THRESHOLD,
    training_rows: int = quality.TRAINING_ROWS,
) -> DataFrame:
    """Score each document's quality, holding out the labels of 20% of the documents for model evaluation."""
    docs = _read_documents(spark, data_dir)
    labels = read_table(spark, data_dir, "labels")
    model = quality.fit_quality_rules(
        docs, labels.where(~quality.is_held_out()), training_rows=training_rows
    )
    scores = quality.score_quality(docs, model, threshold)
    return scores.select(
        "doc_id", quality.is_held_out().alias("held_out"), "score", "predicted"
    )


def similar_vectors(
    spark: SparkSession,
    data_dir: str,
    *,
    query_every: int = 50,
    k: int = 5,
    probes: int | None = None,
    training_rows: int = vector_index.TRAINING_ROWS,
) -> DataFrame:
    """Find the nearest neighbours by cosine similarity for each embedding whose id is divisible by ``query_every``."""
    embeddings = _read_embeddings(spark, data_dir)
    queries = embeddings.where(F.col("vec_id") % query_every == 0)
    return neighbours.search_embeddings(embeddings, queries, k, probes, training_rows)


def deduplicated_lines(
    spark: SparkSession,
    data_dir: str,
    *,
    min_words: int = line_dedup.MIN_WORDS,
    min_documents: int = line_dedup.MIN_DOCUMENTS,
    min_copies: int = line_dedup.MIN_COPIES,
) -> DataFrame:
    """Deduplicate each document's text by removing runs of lines that appear earlier in the corpus."""
    return line_dedup.dedupe_lines(
        _read_documents(spark, data_dir), min_words, min_documents, min_copies
    )


def whitened_embeddings(
    spark: SparkSession,
    data_dir: str,
    *,
    components: int = 4,
    scale: int = whitening.SCALE,
    by_count: bool = False,
) -> DataFrame:
    """Return each embedding's whitened coordinate on each leading component, with fit diagnostics.

    ``n`` is the total weight of the fit, by default the number of distinct vectors. ``deviation`` is the vector's
    squared distance from the mean times ``n`` squared. It is an exact long, or null on overflow, which for unit
    vectors happens when ``n`` is about twelve million. ``explained`` is the component's explained variance ratio, and
    ``identity_error`` is the largest elementwise difference between the output covariance and the identity matrix.
    """
    fit = whitening.whiten_embeddings(
        _read_embeddings(spark, data_dir), components, scale=scale, by_count=by_count
    )
    whitened_df = fit.rows(
        fit.model.mean.scaled_deviation(F.col("point")).alias("deviation")
    )
    return whitened_df.select(
        "vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened")
    ).select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(fit.model.mean.weight).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(F.lit(fit.model.explained), "place").alias("explained"),
        F.lit(fit.identity_error()).alias("identity_error"),
    )


def embedding_clusters(
    spark: SparkSession,
    data_dir: str,
    *,
    clusters: int = 16,
    dimension: int = 64,
    iterations: int = 3,
) -> DataFrame:
    """Return each embedding's k-means cluster and squared distance, with inertia metrics and a centroid hash.

    ``cluster_inertia`` sums the squared distances within the cluster and ``inertia`` sums them across all clusters.
    Either is null if it overflows a long.
    """
    fit = clustering.cluster_embeddings(
        _read_embeddings(spark, data_dir), clusters, dimension, iterations=iterations
    )
    centroid_text = F.array_join(F.col("centroid").cast("array<string>"), ",")
    summaries = fit.clusters().select(
        "cluster", "inertia", F.sha2(centroid_text, 256).alias("centroid_sha256")
    )
    # Safe to broadcast: there is one summary row per centroid, and cluster_embeddings caps the number of centroids.
    return fit.members.join(F.broadcast(summaries), "cluster").select(
        *fit.members.columns,
        F.col("inertia").alias("cluster_inertia"),
        F.lit(fit.inertia).cast("long").alias("inertia"),
        "centroid_sha256",
    )


def licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licenses mentioned in each document, with the resulting ``terms`` and a confidence score.

    ``n_base`` counts exact-phrase mentions of the MIT, Apache or General Public License. ``first_word`` and
    ``last_word`` are the start positions of the first and last mentions, and ``base_labels`` lists those licenses.
    """

    def format_labels(labels: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(labels)), ",")

    base_notices = F.filter(
        "notices", lambda notice: notice["phrase"].isin(*license_scan.BASE_NOTICES)
    )
    return (
        license_scan.scan_licenses(_read_documents(spark, data_dir))
        .withColumn("base", base_notices)
        .select(
            "doc_id",
            "n_words",
            F.size("base").cast("long").alias("n_base"),
            F.array_min("base.word").alias("first_word"),
            F.array_max("base.word").alias("last_word"),
            format_labels(F.col("base.label")).alias("base_labels"),
            format_labels(F.concat("base.label", "labels")).alias("labels"),
            "score",
            "terms",
        )
    )


def _read_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "embeddings")


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_for_parsing(spark, data_dir, "documents")
