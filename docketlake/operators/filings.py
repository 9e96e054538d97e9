"""Extract eviction filings from county docket exports using state-specific parsing rules."""

from __future__ import annotations

import operator
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docketlake.functions.dates import try_make_date, utc_date, weekday_on_or_after

COUNTY_KEY_COLUMNS = ("state", "county")


@dataclass(frozen=True)
class DocketProfile:
    """Rules for identifying evictions and extracting case IDs from one state's docket text.

    If ``courts`` is set, only rows with one of those codes at the 1-based ``court_position`` match.
    """

    column: str
    marker: str
    identifier: str
    courts: Sequence[str] = ()
    court_position: int = 11

    def in_wanted_court(self) -> Column:
        """Return whether the row is from one of the profile's courts; always true if ``courts`` is empty."""
        conditions = [
            F.substring(self.column, self.court_position, len(court)) == court
            for court in self.courts
        ]
        return reduce(operator.or_, conditions) if conditions else F.lit(True)

    def has_marker(self) -> Column:
        """Return whether the docket text contains the eviction marker."""
        return F.col(self.column).contains(self.marker)

    def case_id(self) -> Column:
        """Extract the text between the first ``identifier`` and the next comma; null if ``identifier`` is absent."""
        start = F.instr(self.column, self.identifier)
        return F.when(
            start > 0,
            F.substring_index(
                F.substr(self.column, start + len(self.identifier)), ",", 1
            ),
        )


Profiles = Mapping[str, DocketProfile]

# The text column, eviction marker, case ID prefix and court codes for each state's export.
PROFILES: Profiles = {
    "DE": DocketProfile(
        "case_description",
        "61 - JP LANDLORD TENANT",
        "case_id=",
        courts=("JP13", "JP9"),
    ),
    "SC": DocketProfile("case_information", "Rule to Vacate", "case_number="),
}


def filter_courts(filings: DataFrame, profiles: Profiles = PROFILES) -> DataFrame:
    """Filter to filings of any case type from the states and courts in ``profiles``."""
    return filings.where(
        _matches_state_profile(profiles, DocketProfile.in_wanted_court)
    )


def extract_filings(filings: DataFrame, profiles: Profiles = PROFILES) -> DataFrame:
    """Filter to evictions and add ``case_id`` and ``filing_date``, each null if it cannot be parsed."""
    case_ids = [
        F.when(F.col("state") == state, profile.case_id())
        for state, profile in profiles.items()
    ]
    evictions = filings.where(_is_eviction(profiles))
    return evictions.withColumns(
        {"case_id": F.coalesce(*case_ids), "filing_date": _filing_date()}
    )


def daily_counts(evictions: DataFrame, cutoff: date | None = None) -> DataFrame:
    """Count eviction filings per county and day, up to and including ``cutoff``. Case IDs are not deduplicated."""
    filing_date = F.col("filing_date")
    filtered = evictions.where(
        filing_date.isNotNull() if cutoff is None else filing_date <= F.lit(cutoff)
    )
    return filtered.groupBy(*COUNTY_KEY_COLUMNS, "filing_date").agg(
        F.count("*").alias("filings")
    )


def aggregate_dockets(filings: DataFrame, profiles: Profiles = PROFILES) -> DataFrame:
    """Aggregate exports to one row per county and raw date, as input to all downstream time series and checks.

    ``rows`` counts all filings, ``filings`` counts only evictions, and ``covered`` indicates whether the
    state has a profile.
    """
    counts = filings.groupBy(*COUNTY_KEY_COLUMNS, "year", "month", "day").agg(
        F.count("*").alias("rows"), F.count_if(_is_eviction(profiles)).alias("filings")
    )
    has_profile = F.col("state").isin(*profiles).alias("covered")
    return counts.select(
        *COUNTY_KEY_COLUMNS,
        "year",
        _filing_date().alias("filing_date"),
        has_profile,
        "rows",
        "filings",
    )


def uncounted_rows(docket_counts: DataFrame) -> DataFrame:
    """Count rows excluded from all time series per county: those from states without a profile, and undated evictions."""
    has_profile = F.col("covered")
    excluded = docket_counts.where(
        ~has_profile | (F.isnull("filing_date") & (F.col("filings") > 0))
    )
    reason = (
        F.when(has_profile, "eviction_with_bad_date")
        .otherwise("state_without_profile")
        .alias("problem")
    )
    excluded_count = F.when(has_profile, F.col("filings")).otherwise(F.col("rows"))
    return excluded.groupBy(*COUNTY_KEY_COLUMNS, reason).agg(
        F.sum(excluded_count).alias("rows")
    )


def posting_lag(filings: DataFrame, load_weekday: str = "Thu") -> DataFrame:
    """Compute median and p90 days from filing to posting per county, and count filings that missed their weekly load."""
    postings = filings.select(
        *COUNTY_KEY_COLUMNS,
        _filing_date().alias("filed"),
        utc_date(F.col("posted_at")).alias("posted"),
    )
    lag_percentiles = F.percentile(F.datediff("posted", "filed"), [0.5, 0.9])
    per_county = postings.groupBy(*COUNTY_KEY_COLUMNS).agg(
        F.count("filed").alias("filings"),
        lag_percentiles[0].alias("median_lag"),
        lag_percentiles[1].alias("p90_lag"),
        F.count_if(
            F.col("posted") > weekday_on_or_after(F.col("filed"), load_weekday)
        ).alias("missed_load"),
    )
    return per_county.where(F.col("filings") > 0)


def _is_eviction(profiles: Profiles) -> Column:
    return _matches_state_profile(
        profiles, DocketProfile.has_marker
    ) & _matches_state_profile(profiles, DocketProfile.in_wanted_court)


def _matches_state_profile(
    profiles: Profiles, predicate: Callable[[DocketProfile], Column]
) -> Column:
    """Return whether the row satisfies ``predicate`` for its state's profile."""
    return reduce(
        operator.or_,
        (
            (F.col("state") == state) & predicate(profile)
            for state, profile in profiles.items()
        ),
    )


def _filing_date() -> Column:
    return try_make_date(F.col("year"), F.col("month"), F.col("day"))
