"""Classify party names as businesses or people using a term list or a trained model, and sample them for review."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence

from pyspark.ml.classification import NaiveBayes, NaiveBayesModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docketlake.operators.ordering import top_per_group

ENTITY = "entity"
PERSON = "person"

# Commercial terms keyed by confidence score: legal forms, industry words, and abbreviations that may also be initials.
COMMERCIAL_TERMS: Mapping[float, Collection[str]] = {
    0.99: "llc pllc inc ltd corp company corporation".split(),
    0.9: """apartment apartments bank capital credit financial group holdings homes insurance management properties
        property realty rental rentals service services""".split(),
    0.8: "co lp".split(),
}
PERSON_CERTAINTY = 0.9

SCORE_BANDS = (0, 50, 60, 70, 80, 90, 95)

# Tokens are hashed into this many features, which keeps the model size fixed regardless of vocabulary size.
_MODEL_FEATURES = 1 << 15


def label_parties(
    parties: DataFrame, terms: Mapping[float, Collection[str]] = COMMERCIAL_TERMS
) -> DataFrame:
    """Add ``term_label`` and ``term_score``, the highest confidence of any matched term; null if a name has no words."""
    words = F.col("_words")
    match_scores = [
        F.when(F.arrays_overlap(words, F.lit(list(terms[score]))), score)
        for score in sorted(terms, reverse=True)
    ]
    best_score = F.coalesce(*match_scores)
    has_words = F.size(words) > 0
    labels = {
        "term_label": F.when(best_score.isNotNull(), ENTITY).when(has_words, PERSON),
        "term_score": F.coalesce(best_score, F.when(has_words, PERSON_CERTAINTY)),
    }
    return (
        parties.withColumn("_words", _words(F.col("party_name")))
        .withColumns(labels)
        .drop("_words")
    )


def sample_for_inspection(
    parties: DataFrame,
    sample_size: int = 20,
    bands: Sequence[int] = SCORE_BANDS,
    seed: int = 0,
) -> DataFrame:
    """Draw a stratified sample of up to ``sample_size`` distinct names per label and score band.

    The names with the lowest hashes are selected, so each is equally likely regardless of its frequency, and the
    sample is deterministic.
    """
    score = F.col("party_label_score")
    stratum_keys = ["party_label", "score_band"]
    band = F.coalesce(
        *(F.when(score >= edge / 100, edge) for edge in sorted(bands, reverse=True))
    ).alias("score_band")
    scored = parties.where(
        F.isnotnull("party_name") & F.isnotnull("party_label") & score.between(0, 1)
    )
    names = scored.select("party_label", band, "party_name").distinct()
    sampled = top_per_group(
        names,
        stratum_keys,
        [F.xxhash64(F.lit(seed), *names.columns), "party_name"],
        sample_size,
        "sample_no",
    )
    stratum_sizes = names.groupBy(*stratum_keys).agg(
        F.count("*").alias("stratum_names")
    )
    return sampled.join(stratum_sizes, stratum_keys).select(
        *stratum_keys, "sample_no", "party_name", "stratum_names"
    )


def build_labeled_dataset(parties: DataFrame, test_every: int = 5) -> DataFrame:
    """Label each name by majority vote and assign it to the ``train`` or ``test`` split."""
    label = F.col("party_label")
    names = (
        parties.where(F.isnotnull("party_name"))
        .groupBy("party_name")
        .agg(
            (F.count_if(label == ENTITY) - F.count_if(label == PERSON)).alias("lead"),
            F.min("case_key").alias("first_case"),
        )
    )
    vote_margin = F.col("lead")
    split = (
        F.when(vote_margin == 0, "unlabelled")
        .when(F.col("first_case") % test_every == 0, "test")
        .otherwise("train")
    )
    majority_label = F.when(vote_margin > 0, ENTITY).when(vote_margin < 0, PERSON)
    return names.select(
        "party_name", majority_label.alias("known_label"), split.alias("split")
    )


def train_label_model(names: DataFrame) -> NaiveBayesModel | None:
    """Fit a naive Bayes model, or return None if either label is absent.

    Fitting only sums integer counts, so the model does not depend on row order or partitioning.
    """
    if names.select("known_label").distinct().count() < 2:
        return None
    examples = _with_features(names).withColumn(
        "label", (F.col("known_label") == ENTITY).cast("double")
    )
    return NaiveBayes(modelType="multinomial").fit(examples)


def predict_labels(names: DataFrame, model: NaiveBayesModel | None) -> DataFrame:
    """Add ``entity_probability`` and ``predicted_label``, falling back to the commercial terms if there is no model."""
    if model is None:
        confidence = F.coalesce("term_score", F.lit(PERSON_CERTAINTY))
        probability = F.when(F.col("term_label") == ENTITY, confidence).otherwise(
            1 - confidence
        )
        scored = label_parties(names)
    else:
        probability = vector_to_array(F.col("probability"))[1]
        scored = model.transform(_with_features(names))
    predictions = scored.select(*names.columns, probability.alias("entity_probability"))
    return predictions.withColumn(
        "predicted_label",
        F.when(F.col("entity_probability") >= 0.5, ENTITY).otherwise(PERSON),
    )


def held_out_recall(predictions: DataFrame) -> DataFrame:
    """Compute the recall for each label on the test split."""
    correct_count = F.count_if(F.col("predicted_label") == F.col("known_label"))
    test_set = predictions.where(F.col("split") == "test")
    return test_set.groupBy("known_label").agg(
        F.count("*").alias("names"), (correct_count / F.count("*")).alias("recall")
    )


def _words(name: Column) -> Column:
    """Tokenize a name into lowercase alphanumeric words; ``L.L.C.`` is one token."""
    return F.regexp_extract_all(
        F.replace(F.lower(name), F.lit(".")), F.lit(r"[\p{L}\p{Nd}]+"), 0
    )


def _with_features(names: DataFrame) -> DataFrame:
    """Add hashed features for each name's tokens and word shape: ``Doe, Jane Q.`` has the shape ``w, w i.``."""
    name = F.col("party_name")
    shape = F.regexp_replace(
        F.regexp_replace(F.regexp_replace(name, r"\p{L}", "i"), "ii+", "w"),
        "[0-9]+",
        "0",
    )
    tokenized = names.withColumn(
        "terms", F.array_append(_words(name), F.concat(F.lit("shape:"), shape))
    )
    return HashingTF(
        inputCol="terms", outputCol="features", numFeatures=_MODEL_FEATURES, binary=True
    ).transform(tokenized)
