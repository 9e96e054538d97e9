"""Persistent state and commit order for the weekly scrape-to-delivery pipeline."""

from __future__ import annotations

from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docketlake.operators import scraped_evictions as evictions
from docketlake.operators.deliveries import flatten_for_delivery
from docketlake.operators.relations import prepare_lookup_table
from docketlake.operators.scraped_parties import standard_parties
from docketlake.operators.scrapes import CASE_SCHEMA
from docketlake.sources.ledger import Ledger
from docketlake.sources.output import Output
from docketlake.sources.recipients import export_by_delivery_date
from docketlake.sources.state import ChangeTable, Versions
from docketlake.workspace import checkpoint, run_concurrently, scratch_table

_VERSION_SCHEMA = (
    f"{CASE_SCHEMA}, parties array<struct<party_type string, party_name string>>"
)
_WEEK_SCHEMA = "delivery_date date, records bigint, checksum decimal(30, 0)"
_SENT_SCHEMA = """
    case_key bigint, delivery_date date, record_id bigint, state string, county string, case_number string,
    date_filed date, defendants array<string>"""


class WeeklyCycle:
    """Maintains the ``cases`` and ``parties`` tables, the CSV ``deliveries``, and the ``sent`` ledger.

    The ledger is the sole source of truth for deliveries, so the input and both tables can be rebuilt at any time.
    A run parses only the weeks whose records changed since the previous run. It commits those weeks last, and every
    earlier step is idempotent, so an interrupted run can safely be retried.
    """

    def __init__(self, output: Output) -> None:
        self._output = output
        # Each ledger batch holds one run's deliveries. Its ID is the ordinal of the last delivery date.
        self._sent = Ledger(output / "sent", _SENT_SCHEMA, ["case_key"])
        self._latest = ChangeTable(
            output / "latest_records", _VERSION_SCHEMA, evictions.latest_versions
        )
        self._weeks = Versions(output / "weeks_seen", _WEEK_SCHEMA)

    def catch_up(self, records: DataFrame, end_date: date | None = None) -> None:
        """Process all pending deliveries through ``end_date``, or for all records if it is omitted.

        Completed deliveries are immutable. A late-arriving record that belonged to one is included in the next
        delivery instead.
        """
        delivered_dates = [
            date.fromordinal(batch_id) for batch_id in self._sent.batches()[-1:]
        ]
        for delivery_date in delivered_dates:
            self._export(delivery_date)
        next_date = delivered_dates[0] + timedelta(weeks=1) if delivered_dates else None
        if end_date and next_date and end_date < next_date:
            return

        weeks = evictions.summarize_weeks(records)
        weeks = checkpoint(
            weeks.where(F.col("delivery_date") <= F.lit(end_date))
            if end_date
            else weeks
        )
        changed_weeks = weeks.join(self._weeks.latest(), weeks.columns, "left_anti")
        min_date, max_date = changed_weeks.agg(
            F.min("delivery_date"), F.max("delivery_date")
        ).first()
        if min_date:
            parsed = evictions.parse_with_parties(
                evictions.filter_by_delivery_dates(records, min_date, max_date),
                next_date,
            )
            valid_records = (self._output / "records").store_with_quarantine(
                parsed, f"{min_date}-to-{max_date}"
            )
            self._deliver(
                scratch_table(evictions.weekly_versions(valid_records)),
                max_date,
                next_date,
            )
            self._weeks.write_next(weeks)

    def sent(self) -> DataFrame:
        """Return all delivered cases with their values at delivery time."""
        return self._sent.read()

    def _deliver(
        self, versions: DataFrame, max_date: date, next_date: date | None
    ) -> None:
        existing = self._latest.read()
        changes = evictions.latest_versions(versions).select(existing.columns)
        latest = evictions.latest_versions(existing.unionByName(changes))
        pending, *_ = run_concurrently(
            self._output.spark,
            [
                lambda: checkpoint(
                    self._unsent_evictions(versions, existing, next_date)
                ),
                partial(self._output.store, latest.drop("parties"), "cases"),
                partial(self._output.store, standard_parties(latest), "parties"),
            ],
        )
        through_date = max(max_date, next_date or max_date)
        if through_date == max_date or not pending.isEmpty():
            self._sent.apply(pending, through_date.toordinal())
            self._export(through_date)
        self._latest.append(changes)

    def _unsent_evictions(
        self, versions: DataFrame, existing: DataFrame, next_date: date | None
    ) -> DataFrame:
        """Return undelivered evictions among cases with new ``versions``, which ``existing`` records may supersede."""
        if not self._sent.batches():
            return evictions.first_evictions(versions)
        changed_keys = prepare_lookup_table(versions.select("case_key").distinct())
        previous = existing.join(changed_keys, "case_key", "left_semi").withColumn(
            "delivery_date", F.lit(next_date)
        )
        candidates = evictions.first_evictions(
            previous.unionByName(versions.select(previous.columns))
        )
        return candidates.join(
            self._sent.look_up(changed_keys), "case_key", "left_anti"
        )

    def _export(self, through_date: date) -> None:
        batch_df = self._sent.read_batch(through_date.toordinal())
        flattened_df = flatten_for_delivery(batch_df, batch_df.columns)
        export_by_delivery_date(
            flattened_df, self._output / "deliveries", f"through-{through_date}"
        )
