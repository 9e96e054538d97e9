"""Entity resolution jobs that match a landlord's name variants (typos, abbreviations, legal suffixes) to one party.

Unless noted otherwise, they read ``party_counts`` and match names within each jurisdiction.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docketlake.functions.names import ABBREVIATIONS, STOPWORDS
from docketlake.functions.similarity import (
    EDIT,
    GESTALT,
    similarity_ratio,
    similarity_percent,
)
from docketlake.operators import filers, name_bands, resolution, similar_names
from docketlake.operators.name_signatures import BANDING, Banding
from docketlake.operators.resolution import JURISDICTION, NAME, RULES, NameRules
from docketlake.sources.output import Output
from docketlake.sources.party_index import PartyIndex
from docketlake.sources.state import Versions
from docketlake.sources.tables import read_for_parsing, read_tables
from docketlake.workspace import checkpoint, run_concurrently


def resolve_parties(
    spark: SparkSession,
    data_dir: str,
    *,
    abbreviations: Mapping[str, str] = ABBREVIATIONS,
    stopwords: Collection[str] = STOPWORDS,
    remove_digits: bool = True,
    scorer: str = EDIT,
    output_dir: str | None = None,
) -> DataFrame:
    """Cluster name variants into parties, each with its aliases, attributes and case count.

    Writes the parties as CSV, and the number of rows merged by exact and fuzzy matching to ``merges``.
    """
    rules = NameRules(abbreviations, stopwords, remove_digits, scorer)
    names = resolution.merge_exact_names(_load_cleaned_names(spark, data_dir, rules))
    return _resolve(
        names, scorer, Output.of(spark, "resolve_parties", output_dir) / scorer
    )


def resolve_parties_gestalt(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Run ``resolve_parties`` with the Ratcliff/Obershelp scorer, which is slightly stricter."""
    return resolve_parties(spark, data_dir, scorer=GESTALT, output_dir=output_dir)


def resolve_case_parties(
    spark: SparkSession,
    data_dir: str,
    *,
    rules: NameRules = RULES,
    output_dir: str | None = None,
) -> DataFrame:
    """Resolve parties per county directly from ``parties`` and ``court_cases``, without an intermediate export."""
    party_counts = filers.build_party_counts(
        *read_tables(spark, data_dir, "parties", "court_cases")
    )
    names = resolution.merge_exact_names(
        resolution.clean_party_names(filers.as_party_rows(party_counts), rules)
    )
    return _resolve(
        resolution.renumber(names),
        rules.scorer,
        Output.of(spark, "resolve_case_parties", output_dir),
    )


def clean_party_names(
    spark: SparkSession, data_dir: str, *, rules: NameRules = RULES
) -> DataFrame:
    """Normalize names for matching: strip punctuation, digits and legal suffixes, and abbreviate business terms."""
    return _load_cleaned_names(spark, data_dir, rules).select("row_id", *NAME)


def merge_exact_names(
    spark: SparkSession, data_dir: str, *, rules: NameRules = RULES
) -> DataFrame:
    """Merge rows with identical cleaned names and sum their case counts."""
    return resolution.merge_exact_names(_load_cleaned_names(spark, data_dir, rules))


def count_band_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate matching cost by counting the later names within each name's comparison band."""
    return name_bands.count_band_candidates(_load_distinct_names(spark, data_dir))


def name_matching_effort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cost of a matching run in advance, as shuffled rows and candidate pairs per jurisdiction.

    ``met_pairs`` counts pairs co-located by the shuffle; ``screened_pairs`` counts those that pass the in-task filters.
    """
    return similar_names.search_effort(
        _load_distinct_names(spark, data_dir), JURISDICTION
    )


def fit_position_weight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit the comparison band's weight by regressing letter sum on name length."""
    return name_bands.fit_position_weight(
        _load_cleaned_names(spark, data_dir).select(*NAME).distinct()
    )


def similar_names_edit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all name pairs with an edit similarity score of at least 80."""
    return _with_edit_score(
        similar_names.similar_names(
            _load_distinct_names(spark, data_dir), JURISDICTION, EDIT
        )
    )


def similar_names_gestalt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all name pairs with a Ratcliff/Obershelp score of at least 0.8."""
    pairs = similar_names.similar_names(
        _load_distinct_names(spark, data_dir), JURISDICTION, GESTALT
    )
    score = similarity_ratio(F.col("matched"), F.col("total_length"))
    return pairs.select(
        *JURISDICTION, "earlier_name", "later_name", score.alias("score")
    )


def similar_names_blocked(
    spark: SparkSession,
    data_dir: str,
    *,
    bands: int = BANDING.bands,
    hashes_per_band: int = BANDING.hashes_per_band,
) -> DataFrame:
    """Use LSH blocking to find nearly all ``similar_names_edit`` pairs, at much lower cost for large jurisdictions.

    Whether a pair is found depends only on its two names and the banding parameters. For millions of names in a
    jurisdiction, 64 bands of 4 hashes give the same recall with fewer comparisons.
    """
    names = _load_distinct_names(spark, data_dir)
    banding = Banding(bands, hashes_per_band)
    return _with_edit_score(
        similar_names.similar_names_blocked(names, JURISDICTION, banding=banding)
    )


def assign_leaders(
    spark: SparkSession, data_dir: str, *, rules: NameRules = RULES
) -> DataFrame:
    """Map each party row to its cluster leader (canonical name), as a crosswalk for downstream joins."""
    labelled = resolution.label_rows(
        _load_cleaned_names(spark, data_dir, rules), rules.scorer
    )
    return labelled.select("row_id", *NAME, "leader_name", "leader_row_id")


def resolution_stats(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: Mapping[str, NameRules] = resolution.SETTINGS,
) -> DataFrame:
    """Compare name cleaning and scoring settings by the number of rows merged by exact and fuzzy matching."""
    return resolution.compare_settings(
        read_for_parsing(spark, data_dir, "party_counts"), settings
    )


def extend_party_resolution(
    spark: SparkSession,
    data_dir: str,
    *,
    new_from_year: int = 2020,
    output_dir: str | None = None,
) -> DataFrame:
    """Resolve and store rows before ``new_from_year``, then add the rest incrementally, keeping existing assignments.

    Each later run with the same ``output_dir`` adds any unprocessed rows as a new incremental load.
    The stored parties are indexed, so a small load reads and shuffles only the parties it could affect.
    """
    output = Output.of(spark, "extend_party_resolution", output_dir)
    loaded_row_ids = Versions(output / "rows", "row_id bigint")
    party_index = PartyIndex(output / "parties")
    cleaned = _load_cleaned_names(spark, data_dir)
    loaded_row_ids.write_once(
        1, cleaned.where(F.col("year") < new_from_year).select("row_id")
    )
    new_row_ids = cleaned.select("row_id").join(
        loaded_row_ids.read_all(), "row_id", "left_anti"
    )
    if not new_row_ids.isEmpty():
        loaded_row_ids.write_next(new_row_ids)

    # A load's row IDs are committed before it is resolved, so a load interrupted between the two is completed first.
    for load_id in sorted(set(loaded_row_ids.numbers()) - set(party_index.loads())):
        rows = checkpoint(
            cleaned.join(loaded_row_ids.read([load_id]), "row_id", "left_semi")
        )
        party_index.add(
            resolution.resolve_load(party_index.relevant_to(rows), rows, load_id),
            load_id,
        )
    return (
        party_index.read()
        .groupBy(*NAME, "first_load", "leader_name")
        .agg(F.sum("party_count").alias("party_count"))
    )


def name_chain_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group matching names into connected components to show where resolution may have split a single party."""
    return resolution.chain_groups(_load_distinct_names(spark, data_dir))


def top_resolved_filers(
    spark: SparkSession, data_dir: str, *, top_n: int = 10
) -> DataFrame:
    """Return the top eviction filers in each jurisdiction after resolving name variants into parties."""
    return filers.top_filers(
        resolution.label_rows(_load_cleaned_names(spark, data_dir)), top_n
    )


def link_filers_across_jurisdictions(
    spark: SparkSession,
    data_dir: str,
    *,
    bands: int = BANDING.bands,
    hashes_per_band: int = BANDING.hashes_per_band,
) -> DataFrame:
    """Find plaintiffs that also file in another jurisdiction under the same or a similar name."""
    return filers.link_filers(
        _load_cleaned_names(spark, data_dir), banding=Banding(bands, hashes_per_band)
    )


def _resolve(names: DataFrame, scorer: str, output: Output) -> DataFrame:
    assignments = resolution.assign_leaders(checkpoint(names), scorer=scorer)
    parties, _ = run_concurrently(
        output.spark,
        [
            lambda: output.deliver(resolution.roll_up_parties(assignments), "parties"),
            lambda: output.export_csv(
                resolution.resolution_stats(assignments), "merges"
            ),
        ],
    )
    return parties


def _load_cleaned_names(
    spark: SparkSession, data_dir: str, rules: NameRules = RULES
) -> DataFrame:
    return resolution.clean_party_names(
        read_for_parsing(spark, data_dir, "party_counts"), rules
    )


def _load_distinct_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return resolution.distinct_names(_load_cleaned_names(spark, data_dir))


def _with_edit_score(pairs: DataFrame) -> DataFrame:
    score = similarity_percent(F.col("matched"), F.col("total_length"))
    return pairs.select(
        *JURISDICTION, "earlier_name", "later_name", score.alias("score")
    )
