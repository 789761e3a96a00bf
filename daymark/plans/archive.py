"""Jobs that maintain the raw and processed archives.

Each load is recorded in the ledger, which makes it idempotent and lets runs arrive in partial batches and out of order.
"""

import math
from collections import Counter
from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daymark.model import FILL, INDEX, MARKETS, QUOTE_COLUMNS, QUOTE_KEY, STORED
from daymark.operators.gaps import (
    append_fills,
    compute_gap_fills,
    compute_gap_fills_by_run,
    with_origin,
)
from daymark.operators.revisions import (
    compare_with_stored,
    with_null_run_no,
    deduplicate_quotes,
    get_latest_quotes,
    upsert,
    upsert_newest,
    select_run_quote_columns,
)
from daymark.operators.sessions import (
    date_bounds,
    filter_trading_days,
    to_local_relation,
    session_dates,
)
from daymark.plans.ledger import (
    Ledger,
    MarketBatch,
    collect_market_batches,
    filter_to_market_batches,
)
from daymark.plans.summaries import last_quotes
from daymark.runtime import run_concurrently
from daymark.storage.layout import MarketDay, Partition, count_rows_by_day
from daymark.storage.tables import LARGE_PART_ROWS, Table
from daymark.storage.warehouse import Warehouse

# Each run in a pass adds a sort to the query plan, and each pass rewrites the month partitions it touches.
RUNS_PER_PASS = 8


def run_initial_load(
    warehouse: Warehouse, quotes: DataFrame, sessions: DataFrame | None = None
) -> None:
    """Create both archives, filtering the processed archive to ``sessions`` if given.

    When month partitions are large enough for a job each, the quotes are shuffled and sorted only once, for the
    raw archive. The processed archive is then written from the raw archive's files.
    """
    archives_exist = (
        warehouse.raw_archive.exists(),
        warehouse.processed_archive.exists(),
    )
    if all(archives_exist):
        return
    daily_counts = count_rows_by_day(quotes)
    if not any(archives_exist) and daily_counts.total() > LARGE_PART_ROWS * len(
        _get_month_partitions(daily_counts)
    ):
        load_raw_archive(warehouse, quotes, daily_counts)
        _process_raw_archive(warehouse, sessions, daily_counts)
    else:
        run_concurrently(
            warehouse.spark,
            lambda: load_raw_archive(warehouse, quotes, daily_counts),
            lambda: load_processed_archive(warehouse, quotes, sessions, daily_counts),
        )


def load_raw_archive(
    warehouse: Warehouse,
    quotes: DataFrame,
    daily_counts: Counter[MarketDay] | None = None,
) -> None:
    """Create the raw archive unless it exists."""
    warehouse.raw_archive.create(
        with_null_run_no(quotes), daily_counts or count_rows_by_day(quotes)
    )


def load_processed_archive(
    warehouse: Warehouse,
    quotes: DataFrame,
    sessions: DataFrame | None = None,
    daily_counts: Counter[MarketDay] | None = None,
) -> None:
    """Create the processed archive unless it exists."""
    warehouse.processed_archive.create(
        _to_processed_rows(quotes, sessions), daily_counts or count_rows_by_day(quotes)
    )


def upsert_archive(warehouse: Warehouse, batches: DataFrame) -> DataFrame:
    """Upsert ``batches`` into the raw archive only, keeping the latest version of each key, and return the archive."""
    warehouse.raw_archive.merge(select_run_quote_columns(batches), upsert_newest)
    return warehouse.raw_archive.read()


def merge_quotes(
    warehouse: Warehouse, quotes: DataFrame, readmit: bool = False
) -> None:
    """Merge quotes from any runs into both archives as a single increment, and fill its gaps.

    A quote is upserted if it ranks above the stored one, by run and then by precedence, and is recorded as outranked
    if it ranks below. Quotes on non-trading days stay in the raw archive only. They are promoted when an index quote
    makes their date a session, provided that the index quote is from the same or an earlier run (any run with
    ``readmit``). Only the gap fills depend on how runs were split into deliveries.
    """
    ledger = Ledger(warehouse)
    incoming = select_run_quote_columns(quotes)
    if market_batches := ledger.unknown(collect_market_batches(incoming)):
        _merge_market_batches(warehouse, ledger, incoming, market_batches, readmit)


def apply_increment(
    warehouse: Warehouse, increment: DataFrame, sessions: DataFrame
) -> DataFrame:
    """Merge an increment of all markets and its gap fills into the processed archive only, and return the fills."""
    ledger = Ledger(warehouse)
    market_batches = collect_market_batches(increment, "increment")
    if not market_batches or ledger.unknown(market_batches):
        _stage_with_fills(warehouse, ledger, increment, sessions, MARKETS)
        ledger.enter(market_batches)
    return warehouse.fills.read()


def get_market_partitions(table: Table, markets: Iterable[str]) -> set[Partition]:
    """Return the partitions for ``markets``. Passing all four selects the whole table, including unknown markets."""
    return {
        partition
        for partition in table.parts()
        if partition.market in markets or set(markets) >= set(MARKETS)
    }


def overwrite_markets(
    table: Table, rows: DataFrame, markets: Iterable[str]
) -> DataFrame:
    """Overwrite the partitions for ``markets`` with ``rows``, and return the stored rows."""
    table.replace_parts(rows, get_market_partitions(table, markets))
    return table.read(get_market_partitions(table, markets))


def apply_run(warehouse: Warehouse, batches: DataFrame, run_no: int) -> None:
    """Apply a single run of ``batches``."""
    apply_runs(warehouse, batches.filter(F.col("run_no") == run_no))


def apply_runs(warehouse: Warehouse, batches: DataFrame) -> None:
    """Update the archives as if each new run in ``batches`` were applied sequentially.

    Batches already in the ledger are skipped. Remaining rows from runs up to the latest applied one are
    late-arriving and are merged first, as in ``merge_quotes``.
    """
    ledger = Ledger(warehouse)
    incoming = select_run_quote_columns(batches)
    market_batches = ledger.unknown(collect_market_batches(incoming))
    latest_run_no = max(ledger.newest_runs().values(), default=-math.inf)
    if late_batches := [
        batch for batch in market_batches if batch.run_no <= latest_run_no
    ]:
        _merge_market_batches(warehouse, ledger, incoming, late_batches, readmit=False)
    pending_runs = sorted(
        {batch.run_no for batch in market_batches if batch.run_no > latest_run_no}
    )
    for start in range(0, len(pending_runs), RUNS_PER_PASS):
        run_nos = pending_runs[start : start + RUNS_PER_PASS]
        _apply_pass(
            warehouse,
            ledger,
            incoming,
            [batch for batch in market_batches if batch.run_no in run_nos],
        )


def _to_processed_rows(quotes: DataFrame, sessions: DataFrame | None) -> DataFrame:
    filtered_quotes = (
        quotes if sessions is None else filter_trading_days(quotes, sessions)
    )
    return with_null_run_no(with_origin(filtered_quotes, STORED), "origin")


def _get_month_partitions(market_days: Iterable[MarketDay]) -> set[Partition]:
    return {Partition.month_of(*market_day) for market_day in market_days}


def _process_raw_archive(
    warehouse: Warehouse, sessions: DataFrame | None, market_days: Iterable[MarketDay]
) -> None:
    """Create the processed archive from a newly created raw archive with quotes on ``market_days``."""
    if sessions is not None:
        sessions = to_local_relation(sessions)
        trading_dates = {session.quote_date for session in sessions.collect()}
        market_days = [
            (market, day) for market, day in market_days if day in trading_dates
        ]
    transform = partial(_to_processed_rows, sessions=sessions)
    warehouse.processed_archive.create_from(
        warehouse.raw_archive, _get_month_partitions(market_days), transform
    )


def _merge_market_batches(
    warehouse: Warehouse,
    ledger: Ledger,
    incoming: DataFrame,
    market_batches: list[MarketBatch],
    readmit: bool,
) -> None:
    raw_upserts = _stage_raw_upserts(
        warehouse,
        ledger,
        filter_to_market_batches(incoming, market_batches),
        market_batches,
    )
    index_quotes = warehouse.processed_archive.read(market=INDEX)
    sessions = to_local_relation(session_dates(index_quotes, raw_upserts))
    increment, markets = filter_trading_days(raw_upserts, sessions), {
        batch.market for batch in market_batches
    }

    first_index_run = min(
        (batch.run_no for batch in market_batches if batch.market == INDEX),
        default=None,
    )
    if first_index_run is not None and any(
        readmit or run_no >= first_index_run for run_no in ledger.newest_runs().values()
    ):
        new_sessions = (
            session_dates(raw_upserts).subtract(session_dates(index_quotes)).collect()
        )
        market_days = {
            (market, day) for market in ledger.newest_runs() for (day,) in new_sessions
        }
        is_eligible = (
            F.col("run_no").isNotNull()
            if readmit
            else F.col("run_no") >= first_index_run
        )
        deferred_quotes = warehouse.raw_archive.read_days(market_days).filter(
            is_eligible
        )
        markets |= {market for market, _ in count_rows_by_day(deferred_quotes)}
        increment = upsert(deferred_quotes, increment, QUOTE_KEY)

    run_concurrently(
        warehouse.spark,
        lambda: overwrite_markets(warehouse.increment, increment, markets),
        lambda: _stage_with_fills(warehouse, ledger, increment, sessions, markets),
    )
    ledger.enter(market_batches)


def _stage_raw_upserts(
    warehouse: Warehouse,
    ledger: Ledger,
    incoming: DataFrame,
    market_batches: list[MarketBatch],
) -> DataFrame:
    """Stage upserts for the raw archive. Only runs that are late for their market need comparing with stored quotes."""
    raw_archive = warehouse.raw_archive
    latest_quotes = get_latest_quotes(incoming)
    latest_runs = ledger.newest_runs()
    late_batches = [
        batch
        for batch in market_batches
        if batch.run_no <= latest_runs.get(batch.market, -math.inf)
    ]
    if not late_batches:
        return ledger.stage(raw_archive, latest_quotes)
    stored = raw_archive.read_days(
        count_rows_by_day(filter_to_market_batches(incoming, late_batches))
    ).filter(F.col("run_no") >= late_batches[0].run_no)
    upserts, outranked = compare_with_stored(latest_quotes, stored)
    staged, _ = run_concurrently(
        warehouse.spark,
        lambda: ledger.stage(raw_archive, upserts),
        lambda: ledger.stage(warehouse.outranked_quotes, outranked),
    )
    return staged


def _stage_with_fills(
    warehouse: Warehouse,
    ledger: Ledger,
    increment: DataFrame,
    sessions: DataFrame,
    markets: Iterable[str],
) -> None:
    """Stage the gap-filled increment, also writing it as the nightly load file and the fills to their own table."""
    fills = compute_gap_fills(
        _read_fill_sources(warehouse, increment), increment, sessions
    )
    changes = append_fills(
        increment,
        with_null_run_no(overwrite_markets(warehouse.fills, fills, markets)),
        "run_no",
    )
    run_concurrently(
        warehouse.spark,
        lambda: overwrite_markets(warehouse.filled_increment, changes, markets),
        lambda: ledger.stage(warehouse.processed_archive, changes),
    )


def _apply_pass(
    warehouse: Warehouse,
    ledger: Ledger,
    quotes: DataFrame,
    market_batches: list[MarketBatch],
) -> None:
    archive = warehouse.processed_archive
    incoming = filter_to_market_batches(quotes, market_batches)
    run_no = F.col("run_no")
    sessions = to_local_relation(
        _get_sessions_with_first_run(
            archive.read(market=INDEX).withColumn(
                "run_no", F.lit(market_batches[0].run_no)
            ),
            incoming,
        )
    )
    session_quotes = select_run_quote_columns(
        filter_trading_days(incoming, sessions).filter(F.col("since_run") <= run_no)
    )
    quotes_by_run = deduplicate_quotes(session_quotes, [*QUOTE_KEY, "run_no"])
    fills, _ = run_concurrently(
        warehouse.spark,
        lambda: ledger.stage(
            warehouse.run_fills,
            compute_gap_fills_by_run(
                _read_fill_sources(warehouse, session_quotes), quotes_by_run, sessions
            ),
        ),
        lambda: ledger.stage(warehouse.raw_archive, get_latest_quotes(incoming)),
    )
    changes = get_latest_quotes(append_fills(session_quotes, fills, "run_no"))
    ledger.stage(
        archive, changes.withColumn("run_no", F.when(F.col("origin") != FILL, run_no))
    )
    ledger.enter(market_batches)


def _read_fill_sources(warehouse: Warehouse, incoming: DataFrame) -> DataFrame:
    """Read the archive years that ``incoming`` spans per market, plus each instrument's last row from earlier years."""
    archive = warehouse.processed_archive
    spans = {
        span.market: span
        for span in date_bounds(incoming.filter(F.col("market") != INDEX)).collect()
    }
    market_years = {
        partition for partition in archive.years() if partition.market in spans
    }
    earlier_years = {
        partition
        for partition in market_years
        if partition.year < spans[partition.market].first_date.year
    }
    spanned_years = {
        partition
        for partition in market_years - earlier_years
        if partition.year <= spans[partition.market].last_date.year
    }
    return (
        archive.read(spanned_years)
        .select(QUOTE_COLUMNS)
        .unionByName(last_quotes(warehouse).read(earlier_years))
    )


def _get_sessions_with_first_run(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return each session with ``since_run``, the first run in which it appears."""
    columns = ["market", "quote_date", "run_no"]
    index_quotes = (
        stored.select(columns)
        .union(incoming.select(columns))
        .filter(F.col("market") == INDEX)
    )
    return index_quotes.groupBy("quote_date").agg(F.min("run_no").alias("since_run"))
