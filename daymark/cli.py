"""Command-line interface with one subcommand per schedulable job."""

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from daymark.model import FUNDS, INDEX, LISTED_MARKETS, MARKETS
from daymark.plans import (
    fetching,
    loads,
    master,
    nightly,
    portfolio,
    prices,
    reconciling,
    reports,
    transfer,
)
from daymark.plans.downstream import sync_downstream
from daymark.plans.ledger import Ledger
from daymark.queries.catalog import all_queries
from daymark.runtime import get_session
from daymark.sources.inputs import read_optional_inputs, read_inputs, stream_input
from daymark.storage.warehouse import Warehouse
from daymark.streaming import boards, gate, quotes, runs, trades

# Maps each stream name to (job, streaming input, *static inputs), with inputs in the job's argument order.
_STREAMS = {
    "refresh-history": (runs.refresh_history, "quote_batches", "quote_history"),
    "convert-prices": (quotes.convert_prices, "price_lines", "list_lines"),
    "distinct-quotes": (quotes.distinct_quotes, "quote_batches"),
    "session-gate": (gate.session_gate, "quote_batches", "quote_history"),
    "latest-quotes": (boards.latest_quotes, "quote_batches", "quote_history"),
    "weekly-bars": (boards.weekly_bars, "quote_batches"),
    "jump-alerts": (boards.jump_alerts, "quote_batches", "quote_history"),
    "positions": (trades.positions, "trades"),
    "fifo-returns": (trades.fifo_returns, "trades"),
}

_ARGUMENTS = {
    "--inputs": dict(required=True, help="folder of input tables"),
    "--warehouse": dict(required=True, help="root folder of the stored tables"),
    "--downloads": dict(required=True, help="folder of downloaded files"),
    "--output": dict(required=True, help="new folder to write"),
    "--backup": dict(
        required=True, help="folder of canonical files, as the export writes it"
    ),
    "--downstream": dict(
        required=True, help="root folder of the tables that follow the warehouse"
    ),
    "--run-no": dict(
        required=True,
        type=int,
        help="number of this run; later runs have higher numbers",
    ),
    "--as-of": dict(
        required=True,
        type=date.fromisoformat,
        help="last day to plan for, as YYYY-MM-DD",
    ),
    "--market": dict(
        action="append", choices=MARKETS, help="may be repeated; all markets by default"
    ),
    "--files-per-arrival": dict(
        type=int, help="most files to take in one step; all by default"
    ),
    "--await-markers": dict(
        action="store_true",
        help="let refresh-history hold each run until its marker is met",
    ),
    "--one-by-one": dict(
        action="store_true",
        help="update the history and log its changes after every run",
    ),
    "stream": dict(choices=_STREAMS),
    "query": dict(choices=all_queries(), metavar="QUERY", help="see list-queries"),
}


class _Commands:
    """Subcommand handlers that share a SparkSession and the parsed arguments."""

    def __init__(self, args: argparse.Namespace):
        self.args = args

    @cached_property
    def spark(self) -> SparkSession:
        return get_session()

    @property
    def warehouse(self) -> Warehouse:
        return Warehouse(self.spark, self.args.warehouse)

    def inputs(self, *names: str) -> list[DataFrame]:
        return read_inputs(self.spark, self.args.inputs, *names)

    def delivered(self, *names: str) -> list[DataFrame]:
        return read_optional_inputs(self.spark, self.args.inputs, *names)

    def load(self, job: Callable[..., object], *job_args: object) -> None:
        job(self.warehouse, *job_args)
        reports.refresh_stored_views(self.warehouse)

    def land(self) -> None:
        """Ingest a folder of downloaded files into input tables."""
        transfer.land_downloads(
            self.spark, self.args.downloads, self.args.inputs, self.args.run_no
        )

    def init(self) -> None:
        """Initialize a warehouse from an existing quote history and instrument master."""
        nightly.initialize(self.warehouse, *self.inputs("quote_history", "instruments"))

    def nightly(self) -> None:
        """Run the whole nightly job and refresh the reporting views."""
        self.load(
            nightly.run_nightly, nightly.Delivery.read(self.spark, self.args.inputs)
        )

    def convert(self) -> None:
        """Convert price files into increments without merging them."""
        warehouse = self.warehouse
        master.store_delivered_lists(warehouse, *self.delivered("list_lines"))
        reference_data = warehouse.instrument_list(
            FUNDS
        ).read(), warehouse.processed_archive.read(market=INDEX)
        prices.build_increment(
            warehouse,
            *self.inputs("price_lines"),
            *reference_data,
            self.args.market or MARKETS,
        )

    def update_market(self) -> None:
        """Merge price lines from any run for all or selected markets, e.g. when a feed is late."""
        master.store_delivered_lists(self.warehouse, *self.delivered("list_lines"))
        self.load(
            loads.load_price_lines,
            *self.inputs("price_lines"),
            self.args.market or MARKETS,
        )

    def backfill(self) -> None:
        """Backfill the history from anchor-and-offset files and zipped daily files."""
        offset_files, zip_files = self.delivered("offset_files", "feed_zips")
        for job, files in (
            (loads.load_offset_files, offset_files),
            (loads.load_zipped_files, zip_files),
        ):
            if not files.isEmpty():
                self.load(job, files)

    def apply_runs(self) -> None:
        """Apply runs of typed quotes that are not yet archived, including late-arriving rows from earlier runs."""
        self.load(
            loads.load_runs_in_turn if self.args.one_by_one else loads.load_runs,
            *self.inputs("quote_batches"),
        )

    def reconcile(self) -> None:
        """Reconcile the input runs against the archives and fail if any quotes are missing."""
        warehouse = self.warehouse
        totals = reconciling.reconcile_runs(warehouse, *self.inputs("quote_batches"))
        warehouse.report("fate_totals").overwrite(totals)
        if missing_count := reconciling.read_missing_quotes(warehouse).count():
            raise SystemExit(
                f"the archives lack {missing_count} delivered quotes; see {warehouse.quote_fates.path}"
            )

    def load_master(self) -> None:
        """Refresh instrument lists and upsert them into the master."""
        lines = self.delivered("list_lines", "price_lines")
        master.load_master(self.warehouse, *lines, self.args.market or LISTED_MARKETS)

    def load_history(self) -> None:
        """Load staged canonical files: a full load for a new market, otherwise an incremental load."""
        self.load(
            loads.load_staged,
            *self.delivered("staged_lines"),
            self.args.market or MARKETS,
        )

    def reload_portfolio(self) -> None:
        """Fully reload the portfolio from broker statements and report control totals."""
        warehouse = self.warehouse
        totals = portfolio.reload_portfolio(
            warehouse, *self.inputs("broker_lines"), warehouse.master.read()
        )
        warehouse.report("portfolio_totals").replace(totals)

    def plan_fetch(self) -> None:
        """Write the lists of daily files and date ranges to download for a new or existing warehouse."""
        master.store_delivered_lists(
            self.warehouse, *self.delivered("list_lines", "house_pages")
        )
        fetching.plan_fetch(
            self.warehouse, *self.delivered("price_lines"), self.args.as_of
        )

    def export(self) -> None:
        """Export history, increment, fills, master, calendar and derivative codes as canonical text."""
        transfer.export_warehouse(self.warehouse, self.args.output)

    def restore(self) -> None:
        """Restore an export into an empty warehouse."""
        transfer.restore_warehouse(self.warehouse, self.args.backup)

    def follow(self) -> None:
        """Sync a replica of the history and its monthly bars from the change log."""
        sync_downstream(self.warehouse, Warehouse(self.spark, self.args.downstream))

    def list_loads(self) -> None:
        """Print each ledger entry's load number, source, run, market, row count and digest."""
        for load_no, entries in enumerate(
            Ledger(self.warehouse, read_only=True).loads, start=1
        ):
            for entry in entries:
                print(
                    load_no,
                    *("" if value is None else value for value in entry),
                    sep="\t",
                )

    def list_superseded(self) -> None:
        """Print the data folders that a retention policy may remove while no job is running."""
        for path in self.warehouse.superseded():
            print(path)

    def stream(self) -> None:
        """Run a streaming job on the files that have arrived since its last run."""
        job, streaming_input, *static_inputs = _STREAMS[self.args.stream]
        stream_df = stream_input(
            self.spark, self.args.inputs, streaming_input, self.args.files_per_arrival
        )
        if job is runs.refresh_history:
            markers = self.delivered("run_markers") if self.args.await_markers else []
            self.load(job, stream_df, *self.inputs(*static_inputs), *markers)
        else:
            job(self.warehouse, stream_df, *self.inputs(*static_inputs))

    def list_queries(self) -> None:
        """Print each query's name and description."""
        for name, query in all_queries().items():
            print(f"{name:28}{query.__doc__}")

    def query(self) -> None:
        """Run a query on a folder of input tables and write its result as Parquet."""
        all_queries()[self.args.query](self.spark, self.args.inputs).write.parquet(
            self.args.output
        )


_JOB = ("--inputs", "--warehouse")
_SUBCOMMANDS: dict[Callable[[_Commands], None], Sequence[str]] = {
    _Commands.land: ("--downloads", "--inputs", "--run-no"),
    _Commands.init: _JOB,
    _Commands.nightly: _JOB,
    _Commands.convert: (*_JOB, "--market"),
    _Commands.update_market: (*_JOB, "--market"),
    _Commands.backfill: _JOB,
    _Commands.apply_runs: (*_JOB, "--one-by-one"),
    _Commands.reconcile: _JOB,
    _Commands.load_master: (*_JOB, "--market"),
    _Commands.load_history: (*_JOB, "--market"),
    _Commands.reload_portfolio: _JOB,
    _Commands.plan_fetch: (*_JOB, "--as-of"),
    _Commands.export: ("--warehouse", "--output"),
    _Commands.restore: ("--backup", "--warehouse"),
    _Commands.follow: ("--warehouse", "--downstream"),
    _Commands.list_loads: ("--warehouse",),
    _Commands.list_superseded: ("--warehouse",),
    _Commands.stream: ("stream", *_JOB, "--files-per-arrival", "--await-markers"),
    _Commands.list_queries: (),
    _Commands.query: ("query", "--inputs", "--output"),
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="daymark", description="End-of-day market data on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command, arguments in _SUBCOMMANDS.items():
        subparser = subparsers.add_parser(
            command.__name__.replace("_", "-"), help=command.__doc__
        )
        subparser.set_defaults(command=command)
        for name in arguments:
            subparser.add_argument(name, **_ARGUMENTS[name])
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("daymark").setLevel(logging.INFO)
    args.command(_Commands(args))
