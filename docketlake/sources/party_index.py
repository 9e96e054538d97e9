"""An index of resolved names that limits each incremental load to its candidate matches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docketlake.functions.names import blocking_range, name_blocking_key
from docketlake.operators.name_signatures import (
    band_classes,
    letter_tallies,
    position_class,
    tallies_allow_match,
)
from docketlake.operators.relations import broadcast_if_small, prepare_lookup_table
from docketlake.operators.resolution import NAME
from docketlake.sources.ledger import Ledger
from docketlake.sources.output import Output
from docketlake.workspace import checkpoint

_COLUMNS = (*NAME, "first_load", "first_row_id", "party_count", "leader_name")
_BUCKET_KEYS = ("jurisdiction", "position_class")
_SCHEMA = """
    jurisdiction string, clean_name string, first_load int, first_row_id bigint, party_count bigint, leader_name string,
    position_class bigint, signature struct<position bigint, tallies struct<length bigint, low bigint, high bigint>>"""


class PartyIndex:
    """A ledger of ``resolve_load`` results, bucketed by jurisdiction and by position in the blocking range.

    Each cluster leader is stored once with its ``signature``: a blocking key and letter counts, which rule out nearly
    all non-matching names. A small load is broadcast to the buckets in its blocking range, so leaders are filtered
    map-side and only the few remaining candidates are shuffled.
    """

    def __init__(self, folder: Output) -> None:
        self._ledger = Ledger(folder, _SCHEMA, _BUCKET_KEYS)

    def loads(self) -> list[int]:
        """Return the IDs of the stored loads."""
        return self._ledger.batches()

    def read(self) -> DataFrame:
        """Read the rows from all loads."""
        return self._ledger.read().select(*_COLUMNS)

    def add(self, resolved: DataFrame, load_id: int) -> None:
        """Store a load's resolved names. Does nothing if the load is already stored."""
        is_new_leader = (F.col("leader_name") == F.col("clean_name")) & (
            F.col("first_load") == load_id
        )
        entries = _with_signatures(resolved).withColumn(
            "signature", F.when(is_new_leader, F.col("signature"))
        )
        self._ledger.apply(entries, load_id)

    def relevant_to(self, cleaned: DataFrame) -> DataFrame | None:
        """Return the stored rows for a load's names and their candidate leaders, or None if no loads are stored."""
        if not self.loads():
            return None
        names = checkpoint(_with_signatures(cleaned.select(*NAME).distinct()))
        probes = names.withColumn(
            "position_class", F.explode(band_classes(F.col("signature.position")))
        )
        candidates = self._ledger.buckets_of(probes)
        exact_matches = candidates.join(
            prepare_lookup_table(names.select(*NAME)), list(NAME), "left_semi"
        )

        leaders = candidates.where(F.isnotnull("signature"))
        if (
            broadcast_probes := broadcast_if_small(
                probes.select(F.struct(*_BUCKET_KEYS).alias("cell"), "signature.*")
            )
        ) is not None:
            in_range = F.col("position").between(
                *blocking_range(F.col("signature.position"))
            )
            may_match = in_range & tallies_allow_match(
                F.col("signature.tallies"), F.col("tallies")
            )
            leaders = leaders.join(
                broadcast_probes,
                (F.struct(*_BUCKET_KEYS) == F.col("cell")) & may_match,
                "left_semi",
            )
        return checkpoint(exact_matches.unionByName(leaders).select(*_COLUMNS))


def _with_signatures(names: DataFrame) -> DataFrame:
    name = F.col("clean_name")
    signature = F.struct(
        name_blocking_key(name).alias("position"), letter_tallies(name).alias("tallies")
    )
    with_signature = names.withColumn("signature", signature)
    return with_signature.withColumn(
        "position_class", position_class(F.col("signature.position"))
    )
