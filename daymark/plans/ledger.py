"""The single source of truth for what has been loaded into the archives, shared by every job that loads quotes.

A delivery consists of *market batches*, one per run and market, each identified by a content checksum. A batch already
in the ledger is never reapplied, regardless of which job delivers it. Any other batch is applied, even if its run has
been seen before (late-arriving data). A load is committed as soon as it is recorded, before either archive is
modified. If it is interrupted after that point, opening the ledger completes it.
"""

from collections.abc import Iterable
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daymark.model import RUN
from daymark.operators.revisions import upsert_history
from daymark.plans.quarantine import order_independent_checksum
from daymark.storage.journal import Journal
from daymark.storage.tables import Table
from daymark.storage.warehouse import Warehouse


class MarketBatch(NamedTuple):
    """Metadata for one market's rows in a delivery. ``run_no`` is set only when ``source`` is ``RUN``."""

    source: str
    run_no: int | None
    market: str
    row_count: int
    digest: str


class Ledger:
    """Tracks the batches of every load, oldest first. Only a ``read_only`` ledger may be open while another job runs."""

    def __init__(self, warehouse: Warehouse, read_only: bool = False):
        targets = {
            warehouse.raw_archive: upsert_history,
            warehouse.processed_archive: upsert_history,
            warehouse.run_fills: None,
            warehouse.outranked_quotes: None,
        }
        self._journal = Journal(warehouse, "loads", targets, state=[])
        if not read_only:
            self._journal.complete()

    @property
    def loads(self) -> list[list[MarketBatch]]:
        return [[MarketBatch(*batch) for batch in load] for load in self._journal.state]

    @property
    def pieces(self) -> set[MarketBatch]:
        return {batch for load in self.loads for batch in load}

    def unknown(self, batches: Iterable[MarketBatch]) -> list[MarketBatch]:
        return sorted(set(batches) - self.pieces)

    def newest_runs(self) -> dict[str, int]:
        """Return the highest run number that loaded quotes for each market."""
        run_batches = sorted(batch for batch in self.pieces if batch.source == RUN)
        return {batch.market: batch.run_no for batch in run_batches}

    def stage(self, table: Table, df: DataFrame) -> DataFrame:
        """Stage the rows to apply to ``table`` in the next load and return them."""
        return self._journal.stage(table, df)

    def enter(self, batches: list[MarketBatch]) -> None:
        """Commit a load and apply its staged rows to the target tables."""
        self._journal.commit([*self.loads, batches])


def collect_market_batches(df: DataFrame, source: str = RUN) -> list[MarketBatch]:
    run_no = F.col("run_no") if source == RUN else F.lit(None).cast("bigint")
    batch_stats = df.groupBy(run_no, "market").agg(
        F.count("*"), order_independent_checksum(df)
    )
    return sorted(MarketBatch(source, *row) for row in batch_stats.collect())


def filter_to_market_batches(df: DataFrame, batches: list[MarketBatch]) -> DataFrame:
    """Filter a delivery to the rows that belong to ``batches``."""
    conditions = []
    for market in sorted({batch.market for batch in batches}):
        run_nos = [
            batch.run_no
            for batch in batches
            if batch.market == market and batch.source == RUN
        ]
        conditions.append(
            (F.col("market") == market)
            & (F.col("run_no").isin(run_nos) if run_nos else F.lit(True))
        )
    return df.filter(reduce(or_, conditions, F.lit(False)))
