"""Summary tables with one row per instrument and year, so the nightly job need not scan older year partitions."""

import json
from collections import Counter
from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daymark.model import INSTRUMENT_KEY, MEASURES
from daymark.storage.layout import Partition
from daymark.storage.tables import Table
from daymark.storage.warehouse import Warehouse


@dataclass(frozen=True)
class YearlySummary:
    """A summary of ``source`` materialized in ``store`` and labelled with the source version it was built from.

    For summaries that depend on the calendar, ``sessions`` maps each year to its session count. Sessions are never
    removed, so the count is enough to detect a change in a year's calendar.
    """

    source: Table
    store: Table
    summarize: Callable[[DataFrame], DataFrame]
    sessions: Mapping[int, int] = field(default_factory=dict)

    def refresh(self) -> None:
        """Recompute and write stale year partitions, except for the latest year, which changes every night."""
        label = json.dumps([self.source.version(), sorted(self.sessions.items())])
        stale = self._stale_years()
        latest_year = max((part.year for part in self.source.years()), default=0)
        if closed_years := {part for part in stale if part.year < latest_year}:
            self.store.replace_parts(
                self.summarize(self.source.read(closed_years)), stale, [label]
            )

    def read(self, years: Collection[Partition]) -> DataFrame:
        """Return the up-to-date summary of ``years``, computing any stale partitions from the source."""
        stale = self._stale_years() & set(years)
        computed = self.summarize(self.source.read(stale))
        return (
            computed.unionByName(self.store.read(set(years) - stale))
            if self.store.exists()
            else computed
        )

    def _stale_years(self) -> set[Partition]:
        labels = self.store.labels()
        years = self.source.years()
        version, stored_counts = json.loads(labels[-1]) if labels else (0, [])
        count_changed = {
            part
            for part in years
            if dict(stored_counts).get(part.year) != self.sessions.get(part.year)
        }
        return (
            self.source.years(written_after=version)
            | count_changed
            | (years - self.store.years())
        )


def last_quotes(warehouse: Warehouse) -> YearlySummary:
    """Return a summary of the processed archive's last row per instrument and year, used to forward-fill gaps."""

    def summarize(quotes: DataFrame) -> DataFrame:
        last_values = (
            F.max_by(name, "quote_date").alias(name)
            for name in ("quote_date", *MEASURES)
        )
        return (
            quotes.groupBy(*INSTRUMENT_KEY, F.year("quote_date").alias("year"))
            .agg(*last_values)
            .drop("year")
        )

    return YearlySummary(
        warehouse.processed_archive,
        warehouse.quotes("summaries/last_quotes"),
        summarize,
    )


def history_totals(warehouse: Warehouse, sessions: DataFrame) -> YearlySummary:
    """Return a summary of the history's last positive price and total trading-day volume per instrument and year."""

    def summarize(quotes: DataFrame) -> DataFrame:
        positive_price_date = F.when(F.col("nav") > 0, F.col("quote_date"))
        return (
            quotes.join(
                F.broadcast(sessions.withColumn("is_session", F.lit(True))),
                "quote_date",
                "left",
            )
            .groupBy(*INSTRUMENT_KEY, F.year("quote_date").alias("year"))
            .agg(
                F.coalesce(F.max(positive_price_date), F.max("quote_date")).alias(
                    "quote_date"
                ),
                F.max_by("nav", positive_price_date).alias("nav"),
                F.sum(
                    F.when(F.col("is_session"), F.col("volume").cast("decimal(20,0)"))
                ).alias("session_volume"),
            )
            .drop("year")
        )

    sessions_per_year = Counter(day.year for (day,) in sessions.collect())
    return YearlySummary(
        warehouse.history,
        warehouse.quotes("summaries/history_totals"),
        summarize,
        sessions_per_year,
    )
