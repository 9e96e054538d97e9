"""Finding credentials in texts: a generous pattern proposes candidates, and a random forest removes false positives.

A finding is a ``value``, the text ``before`` and ``after`` it on its line, and the ``path`` of its document. Scanning
uses built-in functions only; the fitted forest is compiled into one of them.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docketlake.llm.corpus import bounded_sample, document_key, text_or_empty
from docketlake.llm.forests import TrainingSet, Tree, fit_forest, mean_vote
from docketlake.operators.relations import filter_without_pushdown, join_salted
from docketlake.workspace import scratch_table

THRESHOLD = 0.5
TRAINING_ROWS = 20_000
FINDING_COLUMNS = ("path", "before", "value", "after")

_CONTEXT_CHARACTERS = 48
_LONG_TOKEN = r"(?<![\w+/-])[\w+/-]{16,}+={0,2}"
_ASSIGNED_VALUE = (
    r"""(?<=[=:"' ])(?<=[=:][ "']{0,3})(?<=(?i:password|passwd|pwd|secret|token|key)["']? {0,2}[=:] {0,2}["']?)"""
    r"""[^\s"',;]++"""
)
_URL_PASSWORD = r"(?<=:)(?<=://[^\s:/@]{0,128}:)[^\s/@]++(?=@)"
_CANDIDATE = f"{_URL_PASSWORD}|{_ASSIGNED_VALUE}|{_LONG_TOKEN}"
_WORD_IN_VALUE = r"\p{Lu}?\p{Ll}{3,}+|\p{Lu}\p{Ll}{2}|\p{Lu}{3,}(?!\p{Ll})"

# Words that announce a credential, and words that announce a harmless identifier or a specimen.
_CREDENTIAL_WORDS = "access api auth authorization bearer credential key passwd password private pwd secret token"
_HARMLESS_WORDS = "checksum commit digest dummy etag example hash id md placeholder revision sample sha uuid version"
# Words that make a key one that unlocks nothing.
_NON_SECRET_KEY_WORDS = "cache dedup foreign idempotency lookup partition primary public routing row shard sort"
# Words in the paths of files that hold settings, specimens and generated content.
_CONFIG_PATHS = "conf config credential deploy env ini production properties secret setting toml yaml yml"
_EXAMPLE_PATHS = "doc example fixture md mock readme sample spec test tutorial"
_GENERATED_PATHS = "build dist lock log min sum vendor"


@dataclass(frozen=True)
class SecretFilter:
    """A fitted forest, and the ``dictionary`` (one column, ``word``) that its features were measured with."""

    forest: Sequence[Tree]
    dictionary: DataFrame

    def score(self, findings: DataFrame) -> DataFrame:
        """Add ``score``, the probability that a finding is a credential. Null parts of a finding read as empty."""
        features = _with_features(findings.drop("score"), self.dictionary)
        return features.select("row.*", mean_vote(self.forest).alias("score"))


def scan_secrets(
    docs: DataFrame,
    model: SecretFilter,
    path: str | None = None,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """The ``find_candidates`` that score at least ``threshold``, in a form that does not spread them further.

    Returns ``doc_id``, ``path``, ``start``, ``length``, ``preview`` (the first characters), ``sha256`` and ``score``.
    """
    secrets = filter_without_pushdown(
        model.score(find_candidates(docs, path)), F.col("score") >= threshold
    )
    length = F.length("value")
    preview = F.concat(
        F.left("value", F.least(F.lit(4), (length / 4).cast("int"))), F.lit("…")
    )
    described = {"length": length, "preview": preview, "sha256": F.sha2("value", 256)}
    return secrets.withColumns(described).select(
        "doc_id", "path", "start", *described, "score"
    )


def find_candidates(docs: DataFrame, path: str | None = None) -> DataFrame:
    """Every long token, password in a URL and value given to a name like "password", however short, as a finding.

    It has its ``doc_id``, and ``start`` counts the characters before the value. ``path`` names the column that says
    where a document comes from; without it, or where it is null, the path is empty. Whole texts are searched, and a
    null or empty one has no candidates. Rows equal in id, path and text count once, a null id is an id like any other,
    other columns are not read, and no rows give no rows.
    """
    origin = F.coalesce(F.col(path).cast("string"), F.lit("")) if path else F.lit("")
    texts = docs.select(document_key(), origin.alias("path"), text_or_empty()).where(
        F.col("text").rlike(_CANDIDATE)
    )
    split = texts.withColumn("gaps", F.split("text", _CANDIDATE))
    parts = F.arrays_zip(
        F.col("gaps").alias("gap"),
        F.regexp_extract_all("text", F.lit(_CANDIDATE), 0).alias("value"),
        F.slice("gaps", 2, F.size("gaps")).alias("next_gap"),
    )
    width = F.lit(_CONTEXT_CHARACTERS)
    candidates = (
        split.select("document", "path", F.posexplode(parts).alias("number", "part"))
        .where(F.col("part.value").isNotNull())
        .select(
            "document",
            "path",
            "number",
            F.length("part.gap").alias("skipped"),
            F.substring_index(F.right("part.gap", width), "\n", -1).alias("before"),
            "part.value",
            F.substring_index(F.left("part.next_gap", width), "\n", 1).alias("after"),
        )
        .distinct()
    )
    end = F.sum(F.col("skipped") + F.length("value")).over(
        Window.partitionBy("document", "path").orderBy("number")
    )
    return candidates.select(
        "document.doc_id", (end - F.length("value")).alias("start"), *FINDING_COLUMNS
    )


def build_corpus_dictionary(docs: DataFrame, min_documents: int = 3) -> DataFrame:
    """The lower-case words of three or more letters that occur in at least ``min_documents`` rows, in any language."""
    words = F.array_distinct(
        F.regexp_extract_all(
            text_or_empty(), F.lit(r"(?<![\p{L}\p{N}])\p{L}{3,}+(?!\p{N})"), 0
        )
    )
    folded = F.array_distinct(F.transform(words, lambda word: F.lower(word)))
    counts = docs.select(F.explode(folded).alias("word")).groupBy("word").count()
    return counts.where(F.col("count") >= min_documents).select("word")


def fit_secret_filter(
    findings: DataFrame,
    dictionary: DataFrame,
    *,
    training_rows: int = TRAINING_ROWS,
    trees: int = 32,
    depth: int = 8,
) -> SecretFilter:
    """Learn from findings that someone has labelled with the boolean ``is_secret``.

    It learns from at most ``training_rows`` of them, chosen by hash. Findings without a label are ignored and repeats
    count once. Without both labels, every candidate gets the smoothed share of secrets; with no labels that is one
    half, so that nothing is dismissed.
    """
    dictionary = scratch_table(dictionary.select("word").distinct())
    label = F.col("is_secret").cast("double").alias("label")
    labelled = (
        findings.where(F.col("is_secret").isNotNull())
        .select(*FINDING_COLUMNS, label)
        .distinct()
    )
    sample = bounded_sample(
        scratch_table(labelled), training_rows, F.struct(*FINDING_COLUMNS, "label")
    )
    examples = (
        _with_features(sample, dictionary)
        .withColumn("label", F.col("row.label"))
        .drop("row")
    )
    return SecretFilter(fit_forest(TrainingSet.of(examples), trees, depth), dictionary)


def _with_features(findings: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Each finding as the struct ``row``, beside one double per feature."""
    parts = [
        F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
        for name in FINDING_COLUMNS
    ]
    numbered = findings.select(
        F.struct("*").alias("row"), *parts, F.monotonically_increasing_id().alias("id")
    )
    rows = scratch_table(numbered)
    words = rows.select(
        "id", F.posexplode(F.regexp_extract_all("value", F.lit(_WORD_IN_VALUE), 0))
    )
    known = join_salted(
        words.select("id", "pos", F.lower("col").alias("word")),
        dictionary,
        ["word"],
        "left_semi",
    )
    covered = known.groupBy("id").agg(F.sum(F.length("word")).alias("covered"))
    features = (
        column.cast("double").alias(name) for name, column in _feature_columns().items()
    )
    return rows.join(covered, "id", "left").select(
        "row", F.inline(F.array(F.struct(*features)))
    )


def _feature_columns() -> dict[str, Column]:
    length = F.length("value")

    def rate(pattern: str) -> Column:
        return F.regexp_count("value", F.lit(pattern)) / F.greatest(length, F.lit(1))

    def mentions(text: Column | str, words: str) -> Column:
        spaced = F.lower(F.regexp_replace(text, "(?<=[a-z])(?=[A-Z])", " "))
        return F.regexp_count(
            spaced, F.lit(rf"(?<!\p{{L}})(?:{words.replace(' ', '|')})s?(?!\p{{L}})")
        )

    nearest_word = F.regexp_extract("before", r"([\p{L}\p{N}_]+)[^\p{L}\p{N}]*$", 1)
    nearest_words = F.substring_index(
        F.regexp_replace("before", r"[^\p{L}\p{N}]+$", ""), " ", -2
    )
    return {
        "characters": length,
        "digit_share": rate(r"\d"),
        "letter_digit_transitions": rate(r"[A-Za-z](?=\d)|\d(?=[A-Za-z])"),
        "case_transitions": rate("[a-z](?=[A-Z])|[A-Z](?=[a-z])"),
        "vowel_transitions": rate(
            "(?i)[aeiou](?=[a-z&&[^aeiou]])|[a-z&&[^aeiou]](?=[aeiou])"
        ),
        "symbol_transitions": rate(r"\p{Alnum}(?=\P{Alnum})|\P{Alnum}(?=\p{Alnum})"),
        "repeat_transitions": rate(r"(.)(?=\1)"),
        "dictionary_coverage": F.coalesce("covered", F.lit(0))
        / F.greatest(length, F.lit(1)),
        "settings_path": mentions("path", _CONFIG_PATHS),
        "specimen_path": mentions("path", _EXAMPLE_PATHS),
        "generated_path": mentions("path", _GENERATED_PATHS),
        "named_as_credential": mentions(nearest_word, _CREDENTIAL_WORDS),
        "named_as_harmless": mentions(nearest_word, _HARMLESS_WORDS),
        "named_as_plain_key": mentions(nearest_words, _NON_SECRET_KEY_WORDS),
        "is_in_url": F.col("before").contains("://") & F.col("after").startswith("@"),
        "credential_neighbours": mentions(
            F.concat_ws(" ", "before", "after"), _CREDENTIAL_WORDS
        ),
        "harmless_neighbours": mentions(
            F.concat_ws(" ", "before", "after"), _HARMLESS_WORDS
        ),
        "is_assigned": F.col("before").rlike(r"""[=:]\s*["']?$"""),
    }
