"""Catalog of the warehouse tables and their storage locations."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import SparkSession

from daymark.model import (
    HISTORY_CHANGE_TYPES,
    HOUSE_TYPES,
    MASTER_TYPES,
    PROCESSED_QUOTE_TYPES,
    QUOTE_KEY,
    RUN_QUOTE_TYPES,
    TRADE_TYPES,
)
from daymark.storage.files import Folder
from daymark.storage.scratch import create_scratch_folder
from daymark.storage.tables import Table


class Warehouse:
    """Named tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/")

    @classmethod
    def temporary(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in shared scratch space that is removed when the application ends."""
        return cls(spark, create_scratch_folder(spark, "warehouse"))

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def name_of(self, table: Table) -> str:
        return table.path.removeprefix(self.path(""))

    def table(
        self,
        name: str,
        dated_by: str | None = None,
        columns: dict[str, str] | None = None,
    ) -> Table:
        return Table(self.spark, self.path(name), dated_by, columns)

    def quotes(self, name: str, columns: dict[str, str] | None = None) -> Table:
        """Return a quote table partitioned by market and year."""
        return self.table(name, "quote_date", columns)

    def monthly_quotes(self, name: str, columns: dict[str, str] | None = None) -> Table:
        """Return a quote table for use as a merge target, partitioned by market, year and month."""
        return Table(
            self.spark,
            self.path(name),
            "quote_date",
            columns,
            by_month=True,
            key=QUOTE_KEY,
        )

    def quarantine(self, name: str) -> Table:
        """Return a table of rejected input records, with their raw text and rejection reason."""
        return self.table(f"quarantine/{name}")

    def report(self, name: str) -> Table:
        return self.table(f"reports/{name}")

    def instrument_list(self, name: str) -> Table:
        """Return the table holding the latest delivery of a published instrument list, parsed into typed columns."""
        return self.table(f"lists/{name}", columns=MASTER_TYPES)

    def superseded(self, subfolder: str = "") -> Iterator[str]:
        """Yield the paths of data folders that are no longer referenced by any table."""
        root = Folder(self.spark, self.root)
        names = root.names(subfolder)
        if "commits" in names and "data" in names:
            yield from self.table(subfolder).superseded()
            return
        for child in (f"{subfolder}/{name}".lstrip("/") for name in names):
            if child != "checkpoints" and root.is_folder(child):
                yield from self.superseded(child)

    @property
    def raw_archive(self) -> Table:
        """The latest version of every observed quote, including those on non-trading days."""
        return self.monthly_quotes("archive/raw", RUN_QUOTE_TYPES)

    @property
    def processed_archive(self) -> Table:
        """Observed quotes plus gap fills for missing sessions, each with its ``origin`` and source run."""
        return self.monthly_quotes("archive/processed", PROCESSED_QUOTE_TYPES)

    @property
    def increment(self) -> Table:
        """The quotes produced by the latest conversion."""
        return self.quotes("increment")

    @property
    def filled_increment(self) -> Table:
        """The latest increment together with its gap fills."""
        return self.quotes("filled_increment")

    @property
    def fills(self) -> Table:
        """The gap fills generated for each market's latest increment."""
        return self.quotes("fills")

    @property
    def run_fills(self) -> Table:
        """The gap fills generated by each numbered run."""
        return self.table("run_fills")

    @property
    def history(self) -> Table:
        """The price history used by reports."""
        return self.monthly_quotes("history")

    @property
    def history_changes(self) -> Table:
        """Change feed for downstream tables: every insert, update and delete in the history since its initial load."""
        return self.table("history_changes", columns=HISTORY_CHANGE_TYPES)

    @property
    def replica(self) -> Table:
        """A replica of an upstream price history, with an ``is_filled`` flag on each quote."""
        return self.monthly_quotes("followed/replica")

    @property
    def monthly_bars(self) -> Table:
        """Monthly bars aggregated from the replica's observed quotes."""
        return Table(
            self.spark, self.path("followed/monthly_bars"), "month_start", by_month=True
        )

    @property
    def scale_jumps(self) -> Table:
        """The decimal shift errors that are corrected in the history."""
        return self.report("scale_jumps")

    @property
    def outranked_quotes(self) -> Table:
        """Late-arriving quotes that were discarded, each with the ``stored`` quote that took precedence."""
        return self.report("outranked_quotes")

    @property
    def quote_fates(self) -> Table:
        """The outcome of each quote in the most recently reconciled runs."""
        return self.report("quote_fates")

    @property
    def zero_prices(self) -> Table:
        """The quotes excluded from the history during cleaning."""
        return self.quotes("reports/zero_prices")

    @property
    def fund_houses(self) -> Table:
        return self.table("lists/fund_houses", columns=HOUSE_TYPES)

    @property
    def derivative_codes(self) -> Table:
        return self.table("lists/derivatives", columns={"code": "string"})

    @property
    def statements(self) -> Table:
        """The trades from the latest statements of each ``feed``."""
        return self.table(
            "statements/standing", columns={"feed": "string", **TRADE_TYPES}
        )

    @property
    def calendar(self) -> Table:
        return self.table("calendar")

    @property
    def master(self) -> Table:
        """The instruments retained by the last pruning, plus those listed since. Trades are resolved against it."""
        return self.table("master")

    @property
    def pruned_master(self) -> Table:
        """The instrument master without inactive instruments."""
        return self.table("pruned_master")

    @property
    def portfolio(self) -> Table:
        return self.table("portfolio")
