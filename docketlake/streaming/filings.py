"""Daily eviction counts, updated incrementally as courts post filings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from docketlake.operators.filings import (
    COUNTY_KEY_COLUMNS,
    PROFILES,
    Profiles,
    extract_filings,
)
from docketlake.sources.output import Output
from docketlake.sources.state import ChangeTable
from docketlake.streaming.runner import start_query

_DAY = (*COUNTY_KEY_COLUMNS, "filing_date")
_SCHEMA = "state string, county string, filing_date date, filings bigint, last_posted_at timestamp"


class DailyFilingCounts:
    """Counts evictions by filing date, including all late-arriving data. State holds one row per county and day."""

    def __init__(
        self, output: Output, profiles: Profiles = PROFILES, generation: int = 0
    ) -> None:
        self._output = output
        self._generation = generation
        self._profiles = profiles
        # Filings have no deduplication key, so each generation that reprocesses them must count from zero.
        self._table = ChangeTable(
            output / f"counts-{generation}", _SCHEMA, _get_latest_counts
        )

    def start(self, filings: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start aggregating a stream of docket rows, writing the updated counts after each batch."""
        evictions = extract_filings(filings, self._profiles).where(
            F.isnotnull("filing_date")
        )
        counts = evictions.groupBy(*_DAY).agg(
            F.count("*").alias("filings"), F.max("posted_at").alias("last_posted_at")
        )
        return start_query(
            counts, self._table.apply, self._output, interval, self._generation
        )

    def counts(self) -> DataFrame:
        """Return the current counts."""
        return self._table.read()


def _get_latest_counts(counts: DataFrame) -> DataFrame:
    """Return the latest counts per county and day. Values never decrease, so the maximum is the latest."""
    return counts.groupBy(*_DAY).agg(
        *(F.max(column).alias(column) for column in ("filings", "last_posted_at"))
    )
