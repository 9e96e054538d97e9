"""Entity resolution of party names using leader clustering.

Names are processed in order of first occurrence; exports list the highest case counts first. Each name is assigned
to the earliest leader it matches, or becomes the leader of a new party. Matching is not transitive, so a chain of
small typos cannot merge unrelated parties.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator, Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docketlake.functions.names import ABBREVIATIONS, STOPWORDS, clean_name
from docketlake.functions.similarity import EDIT, GESTALT
from docketlake.operators.graphs import claim_in_order, connected_components
from docketlake.operators.limits import LIMITS, GroupSizes, Limits, measure_groups
from docketlake.operators.ordering import number_rows
from docketlake.operators.relations import join_lookup, prepare_lookup_table, union_all
from docketlake.operators.similar_names import (
    ORDER,
    NameSearch,
    SharedSearch,
    similar_names,
    similar_names_between,
)
from docketlake.workspace import checkpoint

JURISDICTION = ("jurisdiction",)
NAME = ("jurisdiction", "clean_name")

# Maps each party attribute to the array column that collects its values for a resolved party.
ATTRIBUTE_LISTS = {
    "party_type": "party_types",
    "party_address": "addresses",
    "case_type": "case_types",
    "year": "years",
}


@dataclass(frozen=True)
class NameRules:
    """Configuration for name normalization and similarity scoring."""

    abbreviations: Mapping[str, str] = field(default_factory=ABBREVIATIONS.copy)
    stopwords: Collection[str] = STOPWORDS
    remove_digits: bool = True
    scorer: str = EDIT

    def __post_init__(self) -> None:
        if self.scorer not in (EDIT, GESTALT):
            raise ValueError(
                f"Unknown scorer {self.scorer!r}; use {EDIT!r} or {GESTALT!r}."
            )

    def clean(self, name: Column) -> Column:
        """Normalize ``name`` for matching using these rules."""
        return clean_name(name, self.abbreviations, self.stopwords, self.remove_digits)


RULES = NameRules()

# A to D apply progressively less normalization; E uses the alternative scorer.
SETTINGS = {
    "A": RULES,
    "B": NameRules(abbreviations={}),
    "C": NameRules(abbreviations={}, stopwords=()),
    "D": NameRules(abbreviations={}, stopwords=(), remove_digits=False),
    "E": NameRules(scorer=GESTALT),
}


def clean_party_names(parties: DataFrame, rules: NameRules = RULES) -> DataFrame:
    """Drop rows with a null ``party_name`` and add the normalized ``clean_name``."""
    return parties.where(F.isnotnull("party_name")).withColumn(
        "clean_name", rules.clean(F.col("party_name"))
    )


def merge_exact_names(
    cleaned: DataFrame, keys: Sequence[str] = JURISDICTION
) -> DataFrame:
    """Deduplicate names within each group, totaling case and row counts and keeping the first row's attributes."""
    merged = cleaned.groupBy(*keys, "clean_name").agg(
        F.min("row_id").alias(ORDER),
        F.min_by(F.struct(*ATTRIBUTE_LISTS), "row_id").alias("first"),
        F.sum(F.coalesce("party_count", F.lit(0))).alias("party_count"),
        F.count("*").alias("source_rows"),
    )
    return merged.select(
        *keys, "clean_name", ORDER, "first.*", "party_count", "source_rows"
    )


def distinct_names(cleaned: DataFrame) -> DataFrame:
    """Return each jurisdiction's distinct names and their sort keys, checkpointed for reuse across joins."""
    return checkpoint(merge_exact_names(cleaned).select(*NAME, ORDER))


def renumber(names: DataFrame) -> DataFrame:
    """Replace a sort key of any type with each distinct name's row number within its jurisdiction."""
    return (
        number_rows(names, JURISDICTION, [ORDER], "_place")
        .withColumn(ORDER, F.col("_place"))
        .drop("_place")
    )


def assign_leaders(
    names: DataFrame,
    keys: Sequence[str] = JURISDICTION,
    scorer: str = EDIT,
    limits: Limits = LIMITS,
) -> DataFrame:
    """Add ``leader_name`` and ``leader_row_id`` to distinct names.

    Large groups are resolved in batches (waves) of increasing size. Each batch is matched against existing leaders
    first, and only unmatched names are compared with each other. This avoids pairwise comparison of a known filer's
    thousands of spelling variants.
    """
    return _assign_in_waves(names, NameSearch(keys, scorer, limits))


def label_rows(
    cleaned: DataFrame, scorer: str = EDIT, limits: Limits = LIMITS
) -> DataFrame:
    """Join each cleaned party row to the leader assigned to its name."""
    assigned = assign_leaders(distinct_names(cleaned), JURISDICTION, scorer, limits)
    return join_lookup(cleaned, assigned.drop(ORDER), NAME)


def roll_up_parties(assigned: DataFrame) -> DataFrame:
    """Aggregate to one row per leader, with its aliases, distinct attributes in first-seen order, and case count.

    Values are deduplicated to their first occurrence before being collected into arrays, and that step is partitioned
    by value. A leader's aggregation state therefore holds only its output, however many aliases share attributes.
    """
    party_keys = ["jurisdiction", "leader_name"]
    array_columns = {"clean_name": "names", **ATTRIBUTE_LISTS}
    source_column = F.coalesce(
        *(F.when(F.grouping(column) == 0, column) for column in array_columns)
    ).alias("listed")
    distinct_values = assigned.groupingSets(
        [[*party_keys, column] for column in array_columns], *party_keys, *array_columns
    ).agg(
        source_column,
        F.min(ORDER).alias(ORDER),
        F.sum("party_count").alias("party_count"),
    )

    def collect_ordered(column: str) -> Column:
        return F.sort_array(
            F.collect_list(F.when(F.col("listed") == column, F.struct(ORDER, column)))
        )[column]

    parties = distinct_values.groupBy(*party_keys).agg(
        *(
            collect_ordered(column).alias(name)
            for column, name in array_columns.items()
        ),
        F.sum(F.when(F.col("listed") == "clean_name", F.col("party_count"))).alias(
            "party_count"
        ),
    )
    name_columns = F.col("leader_name").alias("party_name"), F.slice(
        "names", 2, F.size("names")
    ).alias("aliases")
    return parties.select(
        "jurisdiction", *name_columns, *ATTRIBUTE_LISTS.values(), "party_count"
    )


def resolution_stats(
    assigned: DataFrame, keys: Sequence[str] = JURISDICTION
) -> DataFrame:
    """Count input rows, exact duplicates, fuzzy matches and resolved parties per group."""
    is_leader = F.col("leader_row_id") == F.col(ORDER)
    return assigned.groupBy(*keys).agg(
        F.sum("source_rows").alias("input_rows"),
        (F.sum("source_rows") - F.count("*")).alias("dropped_duplicates_count"),
        F.count_if(~is_leader).alias("fuzzy_match_count"),
        F.count_if(is_leader).alias("resolved_parties"),
    )


def compare_settings(
    parties: DataFrame,
    settings: Mapping[str, NameRules] = SETTINGS,
    limits: Limits = LIMITS,
) -> DataFrame:
    """Compute ``resolution_stats`` for each of ``settings``, using a shared search that scores each name pair once."""
    cleaning_rules = [replace(rules, scorer=EDIT) for rules in settings.values()]
    name_variants = [
        F.struct(
            F.lit(index).alias("cleaning"),
            F.lit(
                [
                    setting
                    for setting, setting_rules in zip(settings, cleaning_rules)
                    if setting_rules == rules
                ]
            ).alias("settings"),
            rules.clean(F.col("party_name")).alias("clean_name"),
        )
        for index, rules in enumerate(cleaning_rules)
        if cleaning_rules.index(rules) == index
    ]
    cleaned = parties.where(F.isnotnull("party_name")).select(
        "*", F.inline(F.array(*name_variants))
    )
    merged = merge_exact_names(cleaned, ["cleaning", "settings", *JURISDICTION])
    names = checkpoint(
        merged.select(
            F.explode("settings").alias("setting"), *NAME, ORDER, "source_rows"
        )
    )
    keys = ["setting", *JURISDICTION]
    scorers = {setting: rules.scorer for setting, rules in settings.items()}
    return resolution_stats(
        _assign_in_waves(names, SharedSearch(keys, scorers, limits)), keys
    )


def resolve_load(
    stored: DataFrame | None, cleaned: DataFrame, load_id: int, limits: Limits = LIMITS
) -> DataFrame:
    """Incrementally resolve a load's names against ``stored`` results, leaving earlier assignments unchanged.

    Returns the rows to append: the load's names with their ``first_load``, ``first_row_id`` and ``leader_name``, and
    the ``party_count`` for this load only. ``stored`` only needs to contain the rows for this load's names and for
    their candidate leaders.
    """
    names = checkpoint(
        merge_exact_names(cleaned).select(
            *NAME, F.lit(load_id).alias("first_load"), ORDER, "party_count"
        )
    )
    columns = [*names.columns, "leader_name"]
    if stored is None:
        return assign_leaders(names, limits=limits).select(columns)

    stored_names = stored.drop("party_count").distinct()
    existing_names = names.select(*NAME, "party_count").join(stored_names, list(NAME))
    sort_key = F.struct("first_load", ORDER)
    new_names = checkpoint(
        names.join(stored, list(NAME), "left_anti").withColumn("seniority", sort_key)
    )
    stored_leaders = stored_names.where(
        F.col("leader_name") == F.col("clean_name")
    ).withColumn("seniority", sort_key)
    leaders = _filter_to_active_groups(new_names, stored_leaders, JURISDICTION)
    matches = similar_names_between(
        leaders, new_names, JURISDICTION, EDIT, limits, order="seniority"
    )
    assignments = checkpoint(_assign_earliest_match(matches, JURISDICTION))
    new_clusters = assign_leaders(
        checkpoint(_filter_unassigned(new_names, assignments, JURISDICTION)),
        limits=limits,
    )
    return union_all(
        df.select(columns)
        for df in (
            existing_names,
            new_names.join(assignments, list(NAME)),
            new_clusters,
        )
    )


def chain_groups(names: DataFrame, limits: Limits = LIMITS) -> DataFrame:
    """Return each name's connected component in the match graph, with its size and number of resolved parties."""
    edges = checkpoint(
        similar_names(names, JURISDICTION, EDIT, limits).select(
            *JURISDICTION, "earlier", "later"
        )
    )
    components = connected_components(edges, JURISDICTION, limits.local_links)
    assignments = claim_in_order(
        edges, JURISDICTION, limits.local_links
    ).withColumnRenamed("later", "node")
    nodes = checkpoint(
        names.withColumnRenamed(ORDER, "node")
        .join(components, [*JURISDICTION, "node"], "left")
        .join(assignments, [*JURISDICTION, "node"], "left")
        .withColumns(
            {"component": F.coalesce("component", "node"), "leads": F.isnull("earlier")}
        )
    )
    component_stats = nodes.groupBy(*JURISDICTION, "component").agg(
        F.min_by("clean_name", "node").alias("group_name"),
        F.count("*").alias("group_size"),
        F.count_if("leads").alias("group_leaders"),
    )
    enriched = join_lookup(nodes, component_stats, [*JURISDICTION, "component"])
    return enriched.select(*NAME, "group_name", "group_size", "group_leaders")


def _assign_in_waves(names: DataFrame, search: NameSearch | SharedSearch) -> DataFrame:
    keys = search.keys
    limits = search.limits
    assignments = []
    leaders = []
    for batch, sizes in _split_into_waves(
        names.select(*keys, "clean_name", ORDER), keys, limits
    ):
        if leaders:
            matches = search.between(
                _filter_to_active_groups(batch, union_all(leaders), keys), batch
            )
            assignments.append(checkpoint(_assign_earliest_match(matches, keys)))
            batch = checkpoint(_filter_unassigned(batch, assignments[-1], keys))
        edges = search.within(batch, sizes).drop("matched", "total_length")
        assignments.append(
            checkpoint(
                _to_assignments(claim_in_order(edges, keys, limits.local_links), keys)
            )
        )
        leaders.append(_filter_unassigned(batch, assignments[-1], keys))
    return names.join(
        union_all(assignments), [*keys, "clean_name"], "left"
    ).withColumns(
        {
            "leader_name": F.coalesce("leader_name", "clean_name"),
            "leader_row_id": F.coalesce("leader_row_id", ORDER),
        }
    )


def _split_into_waves(
    names: DataFrame, keys: Sequence[str], limits: Limits
) -> Iterator[tuple[DataFrame, GroupSizes | None]]:
    """Split each group's names into consecutive batches, yielding each batch with its group sizes if known."""
    sizes = measure_groups(names, keys)
    if sizes.largest <= limits.first_wave:
        yield names, sizes
        return
    ranked = checkpoint(number_rows(names, keys, [ORDER], "_place"))
    offset, end = 0, limits.first_wave
    while offset < sizes.largest:
        yield ranked.where(F.col("_place").between(offset + 1, end)).drop(
            "_place"
        ), None
        offset, end = end, end * limits.wave_growth


def _filter_to_active_groups(
    new_names: DataFrame, leaders: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Filter ``leaders`` to the groups in ``new_names``. Most groups are fully resolved after the first batch."""
    return checkpoint(
        leaders.join(
            prepare_lookup_table(new_names.select(*keys).distinct()),
            list(keys),
            "left_semi",
        )
    )


def _to_assignments(edges: DataFrame, keys: Sequence[str]) -> DataFrame:
    column_mapping = {
        "later_name": "clean_name",
        "earlier_name": "leader_name",
        "earlier": "leader_row_id",
    }
    return edges.select(*keys, *column_mapping).withColumnsRenamed(column_mapping)


def _assign_earliest_match(matches: DataFrame, keys: Sequence[str]) -> DataFrame:
    earliest = matches.groupBy(*keys, "later_name").agg(
        F.min(F.struct("earlier", "earlier_name")).alias("first")
    )
    return _to_assignments(earliest.select("*", "first.*"), keys)


def _filter_unassigned(
    names: DataFrame, assignments: DataFrame, keys: Sequence[str]
) -> DataFrame:
    return names.join(assignments, [*keys, "clean_name"], "left_anti")
