"""The nightly job, which updates the archives, history, calendar, master and portfolio from one delivery of raw files.

Lists, fund houses, derivative codes and statements are optional inputs. Each is retained until a later delivery
replaces it; a header-only file clears it.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass, fields
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daymark.model import FUNDS, STORED
from daymark.operators.cleaning import clean_quotes
from daymark.operators.gaps import append_fills, compute_gap_fills, with_origin
from daymark.operators.revisions import collect_run_numbers, upsert_history
from daymark.operators.sessions import number_sessions
from daymark.plans import archive, loads, master, portfolio, prices
from daymark.runtime import run_concurrently
from daymark.sources.inputs import read_optional_inputs
from daymark.storage.scratch import materialize, scratch_scope
from daymark.storage.warehouse import Warehouse

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Delivery:
    """The input tables for one nightly run. Any of them may be empty."""

    price_lines: DataFrame
    list_lines: DataFrame
    broker_lines: DataFrame
    house_pages: DataFrame
    derivative_codes: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, input_dir: str) -> Delivery:
        return cls(
            *read_optional_inputs(
                spark, input_dir, *(field.name for field in fields(cls))
            )
        )

    def by_run(self) -> list[Delivery]:
        """Split into one delivery per run of the price lines, oldest first. Only the first includes the other inputs."""
        other_inputs = [getattr(self, field.name) for field in fields(self)[1:]]
        empty_inputs = [df.limit(0) for df in other_inputs]
        return [
            Delivery(
                self.price_lines.filter(F.col("run_no") == run_no),
                *(empty_inputs if index else other_inputs),
            )
            for index, run_no in enumerate(collect_run_numbers(self.price_lines))
        ]


def initialize(warehouse: Warehouse, quotes: DataFrame, instruments: DataFrame) -> None:
    """Bootstrap the warehouse from an existing history and master, loaded as is. Existing tables are left unchanged."""
    run_concurrently(
        warehouse.spark,
        lambda: archive.run_initial_load(warehouse, quotes),
        lambda: warehouse.master.create(instruments),
    )


def run_nightly(warehouse: Warehouse, inputs: Delivery) -> DataFrame:
    """Apply a delivery for all four markets to a new or existing warehouse and return the cleaned history.

    A nightly run is identified by the highest run number in its price lines, which also labels its final commit. The
    latest night can be rerun, e.g. to recover from a failure. For an earlier night, only the price lines are loaded, to
    avoid restoring stale lists and statements. New lines are merged without overwriting prices from later runs.
    """
    completed_runs = warehouse.pruned_master.labels()
    price_lines = inputs.price_lines
    labels = [str(run_no) for run_no in collect_run_numbers(price_lines)[-1:]]
    load_prices = partial(loads.load_price_lines, warehouse, price_lines, readmit=False)
    if completed_runs and labels and int(labels[0]) < int(completed_runs[-1]):
        _log.info(
            "run %s comes after night %s, so only its price lines are taken",
            labels[0],
            completed_runs[-1],
        )
        load_prices()
        return warehouse.history.read()
    if completed_runs and labels and labels != completed_runs[-1:]:
        master.drop_removed_instruments(warehouse, after=completed_runs[-1])
    master.store_delivered_lists(warehouse, inputs.list_lines, inputs.house_pages)

    def update_master_and_portfolio() -> None:
        instruments, _ = run_concurrently(
            warehouse.spark,
            lambda: master.update_master(
                warehouse, price_lines, inputs.derivative_codes
            ),
            lambda: portfolio.store_delivered_statements(
                warehouse, inputs.broker_lines
            ),
        )
        portfolio.resolve_statements(warehouse, instruments)

    run_concurrently(warehouse.spark, load_prices, update_master_and_portfolio)
    master.prune_stored_master(warehouse, labels)
    return warehouse.history.read()


def update_master_only(
    warehouse: Warehouse,
    quotes: DataFrame,
    price_lines: DataFrame,
    list_lines: DataFrame,
    derivative_codes: DataFrame,
) -> DataFrame:
    """Refresh, tag and prune the master as the nightly job would, without modifying the archives or history.

    Pruning uses the history that would result from merging the delivered lines into ``quotes``.
    """
    master.store_delivered_lists(warehouse, list_lines)
    instruments, conversion = run_concurrently(
        warehouse.spark,
        lambda: master.update_master(warehouse, price_lines, derivative_codes),
        lambda: prices.build_increment(
            warehouse, price_lines, warehouse.instrument_list(FUNDS).read(), quotes
        ),
    )
    with scratch_scope():
        gap_fills = materialize(
            compute_gap_fills(quotes, conversion.increment, conversion.sessions),
            "fills",
        )
        merged = upsert_history(
            with_origin(quotes, STORED), append_fills(conversion.increment, gap_fills)
        )
        cleaned = clean_quotes(merged, number_sessions(conversion.sessions))
        return master.prune_master(warehouse, instruments, cleaned, conversion.sessions)
