"""Extract parties from scraped records into the party table schema."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docketlake.functions.json_text import is_json_object, parse_json
from docketlake.functions.text import empty_as_null
from docketlake.operators.labels import label_parties
from docketlake.operators.ordering import latest_per_key
from docketlake.operators.scrapes import LAYOUTS

# Delimiter between the plaintiff and the defendant in a case title.
_VERSUS_PATTERN = r" v\. "


def latest_party_lists(records: DataFrame) -> DataFrame:
    """Return the latest valid record for each case, with its ``parties``."""
    valid_records = records.where(
        F.col("source").isin(*LAYOUTS) & is_json_object(F.col("payload"))
    )
    party_lists = with_party_lists(valid_records).select(
        "case_key", "record_id", "source", "scraped_at", "parties"
    )
    return latest_per_key(party_lists, ["case_key"], ["scraped_at", "record_id"])


def with_party_lists(records: DataFrame) -> DataFrame:
    """Add a ``parties`` array to each record, preserving source order and dropping unnamed parties.

    Portal records list their parties, docket parties are parsed from the case title, and other sources have none.
    """
    source = F.col("source")
    payload = F.col("payload")
    portal_parties = parse_json(
        payload, "parties array<struct<type string, name string>>"
    )["parties"]
    title_parts = F.when(
        source == "docket",
        F.split(parse_json(payload, "Style string")["Style"], _VERSUS_PATTERN, 2),
    )
    docket_parties = F.zip_with(
        F.lit(["plaintiff", "defendant"]), "_sides", _party_struct
    )
    parties = F.when(F.size("_sides") == 2, docket_parties).when(
        source == "portal",
        F.transform(
            portal_parties, lambda party: _party_struct(party["type"], party["name"])
        ),
    )
    named_parties = F.coalesce(
        F.filter(parties, lambda party: party["party_name"].isNotNull()), F.array()
    )
    return (
        records.withColumn("_sides", title_parts)
        .withColumn("parties", named_parties)
        .drop("_sides")
    )


def standard_parties(party_lists: DataFrame) -> DataFrame:
    """Explode ``latest_party_lists`` to one row per party, numbered per case and type, labeled by commercial terms."""
    parties = party_lists.select(
        "case_key", "record_id", F.posexplode("parties")
    ).select("*", "col.*")
    row_number = F.row_number().over(
        Window.partitionBy("case_key", "party_type").orderBy("pos")
    )
    return label_parties(parties).select(
        "case_key",
        "party_type",
        row_number.alias("ordinality_in_party_type"),
        "party_name",
        F.col("term_label").alias("party_label"),
        F.col("term_score").alias("party_label_score"),
        "record_id",
    )


def _party_struct(side: Column, name: Column) -> Column:
    party_type = empty_as_null(F.lower(F.trim(side)))
    party_name = empty_as_null(F.trim(name))
    return F.struct(party_type.alias("party_type"), party_name.alias("party_name"))
