"""Jobs that derive the calendar and the cleaned history from the processed archive, for use by reports.

The history is built once and then updated incrementally. A row's cleaned value depends only on the row itself and on
its fund's scale jumps, which are stored in a small table. An update therefore reads only the days affected by loads,
plus the funds that gained or lost a jump. If a load only patched a month, the update reads the corrected quotes
instead of entire days. Changed rows are merged into the history and recorded in the change log.
"""

from collections import Counter
from collections.abc import Callable
from datetime import date
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daymark.functions.dates import is_in_dates
from daymark.model import FUNDS, INDEX
from daymark.operators import cleaning
from daymark.operators.changes import apply_changes, build_change_log, row_changes
from daymark.operators.sessions import (
    build_calendar,
    number_sessions,
    build_numbered_sessions,
    to_local_relation,
    session_dates,
)
from daymark.operators.skew import fits_broadcast
from daymark.plans.ledger import Ledger
from daymark.plans.summaries import history_totals, last_quotes
from daymark.runtime import run_concurrently
from daymark.storage.journal import Journal
from daymark.storage.layout import MarketDay, count_rows_by_day
from daymark.storage.patches import with_keys, exclude_keys
from daymark.storage.tables import Table
from daymark.storage.warehouse import Warehouse

# The history journal stores the processed archive version that the history reflects, or this sentinel if there is none.
_NO_ARCHIVE_VERSION = -1


def refresh(warehouse: Warehouse, only_if_changed: bool = False) -> None:
    """Refresh all tables derived from the processed archive. This is the final step of every load."""
    latest_load = [[], *Ledger(warehouse).loads][-1]
    run_no = latest_load[-1].run_no if latest_load else None
    sessions = to_local_relation(
        session_dates(warehouse.processed_archive.read(market=INDEX))
    )
    run_concurrently(
        warehouse.spark,
        lambda: update_history(warehouse, sessions, run_no, only_if_changed),
        lambda: rebuild_calendar(warehouse, sessions),
        last_quotes(warehouse).refresh,
    )
    history_totals(warehouse, sessions).refresh()


def is_history_stale(warehouse: Warehouse) -> bool:
    """Complete any interrupted load, then return whether the history is missing or behind the processed archive."""
    Ledger(warehouse)
    return (
        not warehouse.history.exists()
        or _journal(warehouse).state != warehouse.processed_archive.version()
    )


def rebuild_calendar(warehouse: Warehouse, sessions: DataFrame) -> DataFrame:
    """Overwrite the calendar with every day in the date range of ``sessions``."""
    return warehouse.calendar.replace(build_calendar(number_sessions(sessions)))


def read_stored_sessions(warehouse: Warehouse) -> DataFrame:
    """Read the session dates from the stored calendar."""
    return (
        warehouse.calendar.read()
        .dropna(subset="seq")
        .select(F.col("cal_date").alias("quote_date"))
    )


def read_condensed_history(
    warehouse: Warehouse, sessions: DataFrame, since: date
) -> DataFrame:
    """Read history quotes from the year of ``since`` onward, plus ``history_totals`` aggregates for earlier years."""
    year_partitions = warehouse.history.years()
    older_partitions = {
        partition for partition in year_partitions if partition.year < since.year
    }
    recent_quotes = warehouse.history.read(year_partitions - older_partitions)
    return recent_quotes.unionByName(
        history_totals(warehouse, sessions).read(older_partitions),
        allowMissingColumns=True,
    )


def clean_history(warehouse: Warehouse, quotes: DataFrame) -> DataFrame:
    """Overwrite the history with cleaned ``quotes`` and report the dropped zero-price rows."""
    _journal(warehouse).commit(_NO_ARCHIVE_VERSION)
    _store_cleaned(
        warehouse, quotes, build_numbered_sessions(quotes), count_rows_by_day(quotes)
    )
    return warehouse.history.read()


def update_history(
    warehouse: Warehouse,
    sessions: DataFrame,
    run_no: int | None = None,
    only_if_changed: bool = False,
) -> None:
    """Sync the history with the processed archive and log the changes under ``run_no``.

    Repairs are never written back to the archive, so a late correction of a bad value also reverts its repair. A quote
    reloaded with the same values gets a new ``origin`` but is not logged. With ``only_if_changed``, such rows are
    deferred until an update has changes to log.
    """
    archive = warehouse.processed_archive
    journal = _journal(warehouse)
    archive_version = archive.version()
    changed_days = (
        None
        if journal.state == _NO_ARCHIVE_VERSION
        else archive.merged_days(after=journal.state)
    )
    if changed_days is None:
        quotes = archive.read().drop("run_no")
        numbered_sessions = number_sessions(sessions)
        expected = (
            count_rows_by_day(quotes)
            if archive.has_large_part(archive.parts())
            else None
        )
        run_concurrently(
            warehouse.spark,
            lambda: _store_cleaned(warehouse, quotes, numbered_sessions, expected),
            lambda: warehouse.scale_jumps.overwrite(
                cleaning.detect_scale_jumps(quotes, numbered_sessions)
            ),
        )
        journal.commit(archive_version)
    elif changed_days:
        log_ids = dict(update_no=journal.number + 1, run_no=run_no)
        change_log = build_change_log(
            _stage_changes(warehouse, journal, sessions, changed_days)
        )
        log_with_ids = change_log.select(
            *(
                F.lit(value).cast("bigint").alias(name)
                for name, value in log_ids.items()
            ),
            "*"
        )
        staged_log = journal.stage(warehouse.history_changes, log_with_ids)
        if not (only_if_changed and staged_log.isEmpty()):
            journal.commit(archive_version)


def read_change_log_since(
    warehouse: Warehouse, update_no: int
) -> tuple[int, DataFrame | None]:
    """Return the latest completed update number and the change log after ``update_no``, up to and including that update.

    A full rebuild logs no changes, so the log is None if one occurred in that range. It is also None if ``update_no``
    is not an update of this history (e.g. 0). This function is read-only and safe to run concurrently with a load.
    """
    journal = _journal(warehouse, read_only=True)
    latest = journal.number if journal.is_complete() else journal.number - 1
    new_updates = range(update_no + 1, latest + 1)
    if not (
        0 < update_no <= latest
        and all(journal.has_staged(n, warehouse.history_changes) for n in new_updates)
    ):
        return latest, None
    return latest, warehouse.history_changes.read().filter(
        F.col("update_no").between(update_no + 1, latest)
    )


def _journal(warehouse: Warehouse, read_only: bool = False) -> Journal:
    targets = {
        warehouse.history: apply_changes,
        warehouse.zero_prices: apply_changes,
        warehouse.scale_jumps: lambda _, jumps: jumps,
        warehouse.history_changes: None,
    }
    journal = Journal(warehouse, "history", targets, _NO_ARCHIVE_VERSION)
    if not read_only:
        journal.complete()
    return journal


def _store_cleaned(
    warehouse: Warehouse,
    quotes: DataFrame,
    numbered_sessions: DataFrame,
    expected: Counter[MarketDay] | None,
) -> None:
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.history.overwrite(
            cleaning.clean_quotes(quotes, numbered_sessions), expected=expected
        ),
        lambda: warehouse.zero_prices.overwrite(cleaning.zero_prices(quotes)),
    )


def _stage_changes(
    warehouse: Warehouse, journal: Journal, sessions: DataFrame, days: set[MarketDay]
) -> DataFrame:
    """Stage the updates caused by archive changes on ``days`` and return the history's ``row_changes``."""
    archive = warehouse.processed_archive
    history = warehouse.history
    zero_prices = warehouse.zero_prices

    def stage_history() -> DataFrame:
        jumps, read_affected_rows = _stage_jumps(warehouse, journal, sessions, days)
        cleaned = cleaning.repair_known_jumps(
            cleaning.drop_zero_prices(read_affected_rows(archive).drop("run_no")), jumps
        )
        return journal.stage(history, row_changes(read_affected_rows(history), cleaned))

    def stage_zero_prices() -> None:
        zero_price_rows = cleaning.zero_prices(archive.read_days(days).drop("run_no"))
        journal.stage(
            zero_prices, row_changes(zero_prices.read_days(days), zero_price_rows)
        )

    return run_concurrently(warehouse.spark, stage_history, stage_zero_prices)[0]


def _stage_jumps(
    warehouse: Warehouse, journal: Journal, sessions: DataFrame, days: set[MarketDay]
) -> tuple[DataFrame, Callable[[Table], DataFrame]]:
    """Recompute and stage scale jumps for consecutive session pairs that include a changed fund value or a new session.

    Returns all jumps and a function that reads the rows of a table whose cleaned values may have changed.
    """
    archive = warehouse.processed_archive
    old_jumps = warehouse.scale_jumps.read()
    numbered_sessions = number_sessions(sessions)
    # Index days are reprocessed in full: a single index quote can create a session, which affects every fund.
    patched_days = {
        (market, day)
        for market, day in archive.patched_days(after=journal.state)
        if market != INDEX
    }
    full_days = days - patched_days
    patched_keys = archive.patched_keys(patched_days) if patched_days else None

    def read_loaded_rows(table: Table) -> DataFrame:
        df = table.read_days(full_days)
        return (
            df.unionByName(with_keys(table.read_days(patched_days), patched_keys))
            if patched_days
            else df
        )

    changed_dates = {day for market, day in full_days if market in (INDEX, FUNDS)}
    session_pairs = [
        pair
        for pair in pairwise(sorted(day for (day,) in sessions.collect()))
        if changed_dates.intersection(pair)
    ]
    has_patched_funds = any(market == FUNDS for market, _ in patched_days)
    if not (session_pairs or has_patched_funds):
        return old_jumps, read_loaded_rows

    fund_quotes = archive.read_days(
        {(FUNDS, day) for pair in session_pairs for day in pair}
    )
    is_recomputed = is_in_dates({end_date for _, end_date in session_pairs})
    updated_jumps = old_jumps.filter(~is_recomputed).unionByName(
        cleaning.detect_scale_jumps(fund_quotes, numbered_sessions).filter(
            is_recomputed
        )
    )
    if has_patched_funds:
        patched_codes = patched_keys.filter(F.col("market") == FUNDS).select("code")
        recomputed_jumps = cleaning.detect_scale_jumps(
            with_keys(archive.read(market=FUNDS), patched_codes), numbered_sessions
        )
        updated_jumps = exclude_keys(updated_jumps, patched_codes).unionByName(
            recomputed_jumps
        )
    staged_jumps = journal.stage(warehouse.scale_jumps, updated_jumps.hint("rebalance"))
    changed_funds = cleaning.find_funds_with_changed_jumps(old_jumps, staged_jumps)
    (min_date,), can_broadcast = run_concurrently(
        warehouse.spark,
        changed_funds.agg(F.min("after")).first,
        lambda: fits_broadcast(changed_funds),
    )

    def read_affected_rows(table: Table) -> DataFrame:
        if min_date is None:
            return read_loaded_rows(table)
        candidates = table.read(market=FUNDS, since=min_date).filter(
            ~is_in_dates({day for market, day in full_days if market == FUNDS})
        )
        joined = candidates.join(
            F.broadcast(changed_funds) if can_broadcast else changed_funds, "code"
        )
        affected = joined.filter(F.col("quote_date") > F.col("after")).drop("after")
        return read_loaded_rows(table).unionByName(
            exclude_keys(affected, patched_keys) if patched_days else affected
        )

    return staged_jumps, read_affected_rows
