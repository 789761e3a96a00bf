"""Queries that archive, gap-fill, clean and export the price history."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daymark.analytics import coverage, versions
from daymark.analytics.summaries import (
    TABLE_TOTAL_TYPES,
    archive_totals,
    fill_totals,
    table_totals,
)
from daymark.functions.choices import relabel
from daymark.model import BSE, FUNDS, INDEX, NSE, QUOTE_COLUMNS
from daymark.operators import cleaning, gaps, revisions
from daymark.operators.sessions import (
    filter_trading_days,
    build_numbered_sessions,
    to_local_relation,
    session_dates,
)
from daymark.plans import (
    archive,
    downstream,
    history,
    loads,
    master,
    nightly,
    reconciling,
)
from daymark.plans.reports import run_steps_with_totals
from daymark.sources import canonical
from daymark.sources.inputs import read_input, read_inputs
from daymark.sources.lists import FUND_LIST
from daymark.storage.warehouse import Warehouse


def daily_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full nightly job and return the cleaned history."""
    warehouse = Warehouse.temporary(spark)
    nightly.initialize(
        warehouse, *read_inputs(spark, data_dir, "quote_history", "instruments")
    )
    return gaps.with_fill_flag(
        nightly.run_nightly(warehouse, nightly.Delivery.read(spark, data_dir))
    )


def consecutive_nights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return history, master and portfolio control totals after each nightly run and after replaying the first."""
    warehouse = Warehouse.temporary(spark)
    nightly.initialize(
        warehouse, *read_inputs(spark, data_dir, "quote_history", "instruments")
    )
    run_inputs = nightly.Delivery.read(spark, data_dir).by_run()
    return run_steps_with_totals(
        warehouse.table(
            "reports/nights", columns={"night_no": "int", **TABLE_TOTAL_TYPES}
        ),
        "night_no",
        (
            partial(nightly.run_nightly, warehouse, inputs)
            for inputs in run_inputs + run_inputs[:1]
        ),
        lambda: table_totals(
            warehouse.history.read(),
            warehouse.pruned_master.read(),
            warehouse.portfolio.read(),
        ),
    )


def update_by_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load one market at a time, NSE last, and return the processed archive's control totals after each load."""
    price_lines, list_lines, quotes = read_inputs(
        spark, data_dir, "price_lines", "list_lines", "quote_history"
    )
    warehouse = Warehouse.temporary(spark)
    archive.run_initial_load(warehouse, quotes)
    master.refresh_list(warehouse, list_lines, FUND_LIST)

    def load_market(market: str) -> None:
        loads.archive_price_lines(
            warehouse, price_lines.filter(F.col("market") == market), [market]
        )

    steps = (partial(load_market, market) for market in (INDEX, BSE, FUNDS, NSE))
    report = warehouse.report("market_steps")
    return run_steps_with_totals(
        report,
        "step_no",
        steps,
        lambda: fill_totals(warehouse.processed_archive.read()),
    )


def consolidate_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load backfills, staged files and daily runs, and return the cleaned history with origin and session number."""
    warehouse = Warehouse.temporary(spark)
    archive.run_initial_load(warehouse, read_input(spark, data_dir, "quote_history"))
    loads.load_offset_files(warehouse, read_input(spark, data_dir, "offset_files"))
    loads.load_zipped_files(warehouse, read_input(spark, data_dir, "feed_zips"))
    loads.load_staged(warehouse, read_input(spark, data_dir, "staged_lines"))
    loads.load_runs(warehouse, read_input(spark, data_dir, "quote_batches"))
    cleaned = warehouse.history.read()
    calendar = warehouse.calendar.read().withColumnRenamed("cal_date", "quote_date")
    origin = relabel(F.col("origin"), {"ful": "staged", "inc": "staged"})
    return cleaned.join(F.broadcast(calendar), "quote_date", "left").select(
        *QUOTE_COLUMNS, origin.alias("origin"), "seq"
    )


def archive_first_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return control totals of the raw and processed archives after the initial load."""
    warehouse = Warehouse.temporary(spark)
    quotes = read_input(spark, data_dir, "quote_history")
    archive.run_initial_load(warehouse, quotes, session_dates(quotes))
    raw, processed = (
        archive_totals(table.read()).select(F.lit(name).alias("archive_name"), "*")
        for name, table in (
            ("raw", warehouse.raw_archive),
            ("processed", warehouse.processed_archive),
        )
    )
    return raw.union(processed)


def archive_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw archive after upserting new, revised and late-arriving quotes."""
    quotes, batches = read_inputs(spark, data_dir, "quote_history", "quote_batches")
    warehouse = Warehouse.temporary(spark)
    archive.load_raw_archive(warehouse, quotes)
    return archive.upsert_archive(warehouse, batches)


def refresh_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the processed archive after applying each run in order and filling its gaps."""
    quotes, batches = read_inputs(spark, data_dir, "quote_history", "quote_batches")
    warehouse = Warehouse.temporary(spark)
    archive.run_initial_load(warehouse, quotes, session_dates(quotes))
    archive.apply_runs(warehouse, batches)
    return gaps.with_fill_flag(warehouse.processed_archive.read())


def reconcile_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all runs and return reconciliation totals per run and market that account for every key."""
    quotes, batches = read_inputs(spark, data_dir, "quote_history", "quote_batches")
    warehouse = Warehouse.temporary(spark)
    archive.run_initial_load(warehouse, quotes, session_dates(quotes))
    archive.apply_runs(warehouse, batches)
    return reconciling.reconcile_runs(warehouse, batches)


def apply_history_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply each run in order and return the cleaned history's change log of inserts, updates and deletes."""
    quotes, batches = read_inputs(spark, data_dir, "quote_history", "quote_batches")
    warehouse = Warehouse.temporary(spark)
    archive.run_initial_load(warehouse, quotes, session_dates(quotes))
    loads.load_runs_in_turn(warehouse, batches)
    return warehouse.history_changes.read().drop("update_no")


def follow_history_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly bars of a downstream warehouse that receives the runs only through the change log."""
    quotes, batches = read_inputs(spark, data_dir, "quote_history", "quote_batches")
    source = Warehouse.temporary(spark)
    target = Warehouse.temporary(spark)
    archive.run_initial_load(source, quotes, session_dates(quotes))
    history.refresh(source)
    downstream.sync_downstream(source, target)
    loads.load_runs(source, batches)
    downstream.sync_downstream(source, target)
    return target.monthly_bars.read()


def fill_increment_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gap fills generated when all pending runs are merged as one increment."""
    quotes, batches = read_inputs(spark, data_dir, "quote_history", "quote_batches")
    warehouse = Warehouse.temporary(spark)
    sessions = to_local_relation(session_dates(quotes, batches))
    archive.load_processed_archive(warehouse, quotes, sessions)
    increment = revisions.get_latest_quotes(
        filter_trading_days(revisions.select_run_quote_columns(batches), sessions)
    )
    return archive.apply_increment(
        warehouse, warehouse.increment.replace(increment), sessions
    )


def find_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the keys expected in the pending increment but never delivered, whether or not they can be filled."""
    quotes, batches = read_inputs(spark, data_dir, "quote_history", "quote_batches")
    sessions = session_dates(quotes, batches)
    return gaps.find_gaps(quotes, filter_trading_days(batches, sessions), sessions)


def fill_full_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a price for every instrument on every trading day, filling the days on which it did not trade."""
    filled = gaps.fill_full_history(read_input(spark, data_dir, "quote_history"))
    return Warehouse.temporary(spark).quotes("filled_history").replace(filled)


def session_gap_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each range of consecutive sessions in which an instrument has no quote."""
    quotes = read_input(spark, data_dir, "quote_history")
    return coverage.gap_spans(quotes, build_numbered_sessions(quotes))


def restate_fills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gap fills made obsolete by late-arriving or revised quotes."""
    quotes, batches = read_inputs(spark, data_dir, "quote_history", "quote_batches")
    return coverage.obsolete_fills(
        quotes, revisions.get_latest_quotes(revisions.select_run_quote_columns(batches))
    )


def quote_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each refetched quote, with the range of runs in which it was current."""
    versioned = versions.quote_versions(
        *read_inputs(spark, data_dir, "quote_history", "quote_batches")
    )
    return Warehouse.temporary(spark).table("quote_versions").replace(versioned)


def revision_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts of new, revised, duplicate and late-arriving quotes per run and market."""
    return versions.revision_counts(
        *read_inputs(spark, data_dir, "quote_history", "quote_batches")
    )


def rebuild_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every calendar day, with trading sessions numbered from the most recent."""
    sessions = session_dates(
        *read_inputs(spark, data_dir, "quote_history", "quote_batches")
    )
    return history.rebuild_calendar(Warehouse.temporary(spark), sessions)


def clean_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history with zero prices dropped and decimal shifts in fund NAVs corrected."""
    return history.clean_history(
        Warehouse.temporary(spark), read_input(spark, data_dir, "quote_history")
    )


def detect_scale_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return suspected decimal shifts in fund NAVs, for review before they are corrected."""
    quotes = read_input(spark, data_dir, "quote_history")
    return cleaning.detect_scale_jumps(quotes, build_numbered_sessions(quotes))


def quote_consistency_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored quotes that are internally inconsistent or conflict with the trading calendar."""
    quotes = read_input(spark, data_dir, "quote_history")
    violations = cleaning.quote_faults(quotes, session_dates(quotes))
    return Warehouse.temporary(spark).report("quote_faults").replace(violations)


def export_history_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each market's history as sorted canonical CSV, and return the lines read back from the files."""
    path = Warehouse.temporary(spark).path("exports/history")
    canonical.export_canonical_csv(
        read_input(spark, data_dir, "quote_history"), path, canonical.QUOTES
    )
    return canonical.number_exported_lines(
        canonical.scan_canonical_csv(spark, path, canonical.QUOTES)
    )
