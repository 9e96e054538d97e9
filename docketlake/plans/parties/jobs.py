"""Jobs on ``parties``, which has one row per case party with an upstream business-or-person prediction."""

from __future__ import annotations

from collections.abc import Collection, Mapping

from pyspark.ml.classification import NaiveBayesModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docketlake.operators import estimates, filers, labels
from docketlake.sources.output import Output
from docketlake.sources.tables import read_table, read_tables
from docketlake.workspace import checkpoint


def label_parties(
    spark: SparkSession,
    data_dir: str,
    *,
    terms: Mapping[float, Collection[str]] = labels.COMMERCIAL_TERMS,
) -> DataFrame:
    """Label each party as an entity or a person based on the commercial terms in its name."""
    labeled = labels.label_parties(read_table(spark, data_dir, "parties"), terms)
    return labeled.select(
        "case_key", "party_type", "party_name", "term_label", "term_score"
    )


def label_review_sample(
    spark: SparkSession, data_dir: str, *, size: int = 20, seed: int = 0
) -> DataFrame:
    """Return a reproducible random sample of names for manual review, stratified by label and confidence level."""
    return labels.sample_for_inspection(
        read_table(spark, data_dir, "parties"), size, seed=seed
    )


def learn_party_labels(
    spark: SparkSession,
    data_dir: str,
    *,
    model_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Train an entity-or-person classifier on party names and score every distinct name.

    Writes the ``model`` and per-label ``recall`` on held-out names. Pass a saved model as ``model_dir`` to score
    without training. If the training set is missing a label, scoring falls back to commercial term matching.
    """
    output = Output.of(spark, "learn_party_labels", output_dir)
    labeled_names = checkpoint(
        labels.build_labeled_dataset(read_table(spark, data_dir, "parties"))
    )
    if model_dir is not None:
        model = NaiveBayesModel.load(model_dir)
    elif model := labels.train_label_model(
        labeled_names.where(F.col("split") == "train")
    ):
        with output.replacing("model") as path:
            model.save(path)
    predictions = labels.predict_labels(labeled_names, model)
    output.export_csv(labels.held_out_recall(predictions), "recall")
    return predictions


def build_party_counts(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Count cases by name variant, role, address, case type and year for name resolution, and export by county."""
    party_counts = filers.build_party_counts(
        *read_tables(spark, data_dir, "parties", "court_cases")
    )
    output = Output.of(spark, "build_party_counts", output_dir)
    sort_order = [F.desc("party_count"), "party_name"]
    return output.deliver(
        party_counts, "tallies", order=sort_order, folder_per=["state", "county"]
    )


def cases_by_plaintiff(
    spark: SparkSession, data_dir: str, *, least_cases: int = 10
) -> DataFrame:
    """List the cases of high-volume plaintiffs in filing order, by normalized plaintiff name."""
    return filers.cases_by_plaintiff(
        *read_tables(spark, data_dir, "parties", "court_cases"), least_cases
    )


def frequent_plaintiffs(
    spark: SparkSession, data_dir: str, *, share: float = 0.002
) -> DataFrame:
    """Find the plaintiff name variants that account for a large share of filings, with approximate counts."""
    return estimates.frequent_plaintiffs(read_table(spark, data_dir, "parties"), share)


def approx_distinct_defendants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct eviction defendants per state and year, and across all years."""
    return estimates.distinct_defendants(
        *read_tables(spark, data_dir, "parties", "court_cases")
    )
