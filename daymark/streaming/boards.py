"""Streaming jobs that incrementally maintain derived tables.

Each job stores the current version of every quote it depends on and recomputes only the rows that a micro-batch
may affect. Superseded quotes therefore never affect the result, even if versions arrive out of order.
"""

from collections.abc import Collection
from datetime import date, timedelta
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daymark.analytics import trends
from daymark.functions.dates import is_in_dates
from daymark.model import (
    FUNDS,
    INDEX,
    INSTRUMENT_KEY,
    PRICE_TYPE,
    QUOTE_KEY,
    RUN_QUOTE_TYPES,
)
from daymark.operators.asof import get_latest_prices
from daymark.operators.cleaning import detect_scale_jumps
from daymark.operators.pruning import DEFAULT_RULES
from daymark.operators.revisions import (
    with_null_run_no,
    upsert,
    upsert_newest,
    select_run_quote_columns,
)
from daymark.operators.sessions import (
    filter_trading_days,
    number_sessions,
    session_dates,
)
from daymark.runtime import run_concurrently
from daymark.storage.warehouse import Warehouse
from daymark.streaming.arrivals import (
    collect_quote_dates,
    process_arrivals,
    read_rows_for_dates,
)

_ALERT_TYPES = {
    "code": "string",
    "quote_date": "date",
    "nav": PRICE_TYPE,
    "prev_date": "date",
    "prev_nav": PRICE_TYPE,
}


def weekly_bars(warehouse: Warehouse, stream_df: DataFrame) -> DataFrame:
    """Maintain one bar per instrument and week. A correction recomputes its week, however late it arrives."""
    quotes_table = warehouse.monthly_quotes("live/bars/quotes")
    bars_table = warehouse.table("live/bars/weekly", "week_start")
    quotes_table.declare(RUN_QUOTE_TYPES)
    bars_table.declare(dict(trends.weekly_bars(quotes_table.read()).dtypes))
    bar_key = [*INSTRUMENT_KEY, "week_start"]

    def process_batch(batch_df: DataFrame, _: str) -> None:
        quotes_table.merge(select_run_quote_columns(batch_df), upsert_newest)
        week_dates = {
            day + timedelta(n - day.weekday())
            for day in collect_quote_dates(batch_df)
            for n in range(7)
        }

        def recompute_bars(existing_df: DataFrame, weeks_df: DataFrame) -> DataFrame:
            quotes_df = trends.with_week(
                read_rows_for_dates(quotes_table, week_dates)
            ).join(weeks_df, bar_key, "left_semi")
            return existing_df.join(weeks_df, bar_key, "left_anti").unionByName(
                trends.weekly_bars(quotes_df)
            )

        bars_table.merge(
            trends.with_week(batch_df).select(bar_key).distinct(), recompute_bars
        )

    process_arrivals(warehouse, "weekly_bars", stream_df, process_batch)
    return bars_table.read()


def latest_quotes(
    warehouse: Warehouse, stream_df: DataFrame, history: DataFrame
) -> DataFrame:
    """Maintain a table of each instrument's latest positive trading-day quote and its staleness in sessions."""
    current_quotes = _CurrentQuotes(warehouse, "live/board", history)
    board_table = warehouse.table("live/board/latest")
    columns = [*QUOTE_KEY, "nav", "volume"]

    def build_board(candidates_df: DataFrame) -> DataFrame:
        sessions_df = number_sessions(current_quotes.sessions())
        latest_df = get_latest_prices(
            filter_trading_days(candidates_df, sessions_df), ["nav", "volume", "seq"]
        )
        sessions_behind = F.col("seq") - 1
        is_stale = sessions_behind >= DEFAULT_RULES.stale_sessions
        return latest_df.select(
            *columns,
            sessions_behind.alias("sessions_behind"),
            is_stale.alias("is_stale"),
        )

    def process_batch(batch_df: DataFrame, _: str) -> None:
        current_quotes.add(batch_df)
        batch_dates = collect_quote_dates(batch_df)
        board_df = board_table.read().select(columns)
        updates_df = current_quotes.on(batch_dates).select(columns)
        candidates_df = board_df.filter(~is_in_dates(batch_dates)).union(updates_df)
        # An instrument's older history is only needed when its price on the board is retracted.
        retracted_df = board_df.join(
            updates_df.filter(F.col("nav") <= 0), QUOTE_KEY, "left_semi"
        )
        if not retracted_df.isEmpty():
            candidates_df = candidates_df.union(
                current_quotes.all()
                .join(retracted_df, INSTRUMENT_KEY, "left_semi")
                .select(columns)
            )
        board_table.replace(build_board(candidates_df))

    board_table.create(build_board(history))
    process_arrivals(warehouse, "latest_quotes", stream_df, process_batch)
    return board_table.read()


def jump_alerts(
    warehouse: Warehouse, stream_df: DataFrame, history: DataFrame
) -> DataFrame:
    """Maintain the active alerts for decimal shifts that involve a streamed fund NAV.

    A micro-batch can affect any pair of consecutive sessions that starts or ends on one of its dates. Those
    pairs are re-evaluated, which raises new alerts and clears corrected ones.
    """
    current_quotes = _CurrentQuotes(warehouse, "live/alerts", history)
    alerts_table = warehouse.table("live/alerts/standing")

    def find_alerts(quotes_df: DataFrame) -> DataFrame:
        jumps_df = detect_scale_jumps(
            quotes_df, number_sessions(current_quotes.sessions()), carry=["run_no"]
        )
        streamed_jumps_df = jumps_df.filter(
            F.coalesce("run_no", "prev_run_no").isNotNull()
        )
        return streamed_jumps_df.select(*_ALERT_TYPES)

    def process_batch(batch_df: DataFrame, _: str) -> None:
        current_quotes.add(batch_df.filter(F.col("market").isin(INDEX, FUNDS)))
        batch_dates = collect_quote_dates(batch_df)
        sessions = sorted(collect_quote_dates(current_quotes.sessions()))
        affected_pairs = [
            pair for pair in pairwise(sessions) if batch_dates.intersection(pair)
        ]
        is_affected = is_in_dates({end_date for _, end_date in affected_pairs})
        new_alerts_df = find_alerts(
            current_quotes.on({day for pair in affected_pairs for day in pair})
        ).filter(is_affected)
        alerts_table.replace(
            alerts_table.read().filter(~is_affected).unionByName(new_alerts_df)
        )

    alerts_table.declare(_ALERT_TYPES)
    process_arrivals(warehouse, "jump_alerts", stream_df, process_batch)
    return alerts_table.read()


class _CurrentQuotes:
    """A static history merged on read with the latest streamed quotes. The history's quotes are not copied."""

    def __init__(self, warehouse: Warehouse, table_prefix: str, history: DataFrame):
        self._history = with_null_run_no(history)
        self._streamed = warehouse.monthly_quotes(f"{table_prefix}/quotes")
        self._streamed.declare(RUN_QUOTE_TYPES)
        self._sessions = warehouse.table(f"{table_prefix}/sessions")
        self._sessions.create(session_dates(history))

    def add(self, batch_df: DataFrame) -> None:
        run_concurrently(
            self._streamed.spark,
            lambda: self._streamed.merge(
                select_run_quote_columns(batch_df), upsert_newest
            ),
            lambda: self._sessions.merge(
                session_dates(batch_df),
                lambda existing_df, new_df: existing_df.union(new_df).distinct(),
            ),
        )

    def sessions(self) -> DataFrame:
        return self._sessions.read()

    def all(self) -> DataFrame:
        """Return all current quotes. Rows from the history have a null ``run_no``."""
        return upsert(self._history, self._streamed.read(), QUOTE_KEY)

    def on(self, dates: Collection[date]) -> DataFrame:
        return upsert(
            self._history.filter(is_in_dates(dates)),
            read_rows_for_dates(self._streamed, dates),
            QUOTE_KEY,
        )
