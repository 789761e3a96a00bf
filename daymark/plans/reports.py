"""Jobs that maintain report tables."""

from collections.abc import Callable, Iterable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daymark.analytics.rankings import RECENT_SESSIONS, recent_snapshot
from daymark.analytics.splits import SUSPICIOUS, adjust_for_splits
from daymark.analytics.summaries import active_instruments, monthly_activity
from daymark.analytics.valuation import value_holdings
from daymark.model import INSTRUMENT_KEY
from daymark.operators.sessions import (
    last_n_sessions,
    number_sessions,
    to_local_relation,
)
from daymark.plans.history import read_condensed_history, read_stored_sessions
from daymark.storage.tables import Table
from daymark.storage.warehouse import Warehouse


def refresh_views(
    warehouse: Warehouse,
    cleaned: DataFrame,
    sessions: DataFrame,
    master: DataFrame,
    trades: DataFrame,
) -> DataFrame:
    """Overwrite the two daily reporting views, and return ``assets``.

    ``recent_history`` holds the last five closes of every listed instrument. ``assets`` holds every open
    position with its market value, its ``total_gain`` over the net amount invested, and its five-session change.
    """
    recent = warehouse.report("recent_history").replace(
        recent_snapshot(cleaned, master, number_sessions(sessions))
    )
    assets = (
        value_holdings(trades, cleaned, master)
        .withColumn(
            "total_gain", F.col("market_value") - F.col("net_invested").cast("double")
        )
        .join(
            recent.select(
                *INSTRUMENT_KEY, F.col("change_pct").alias("recent_change_pct")
            ),
            INSTRUMENT_KEY,
            "left",
        )
    )
    return warehouse.report("assets").replace(assets)


def refresh_stored_views(warehouse: Warehouse) -> None:
    """Refresh the views from the nightly job's tables, if they exist. Older year partitions are not scanned."""
    if warehouse.pruned_master.exists() and warehouse.portfolio.exists():
        sessions = to_local_relation(read_stored_sessions(warehouse))
        start_date = (
            last_n_sessions(number_sessions(sessions), RECENT_SESSIONS)
            .agg(F.min("quote_date"))
            .first()[0]
        )
        quotes = read_condensed_history(warehouse, sessions, start_date or date.min)
        refresh_views(
            warehouse,
            quotes,
            sessions,
            warehouse.pruned_master.read(),
            warehouse.portfolio.read(),
        )


def run_steps_with_totals(
    table: Table,
    step_col: str,
    steps: Iterable[Callable],
    get_totals: Callable[[], DataFrame],
) -> DataFrame:
    """Run ``steps`` in order, append the totals after each with its 1-based step number, and return the table."""
    for step_no, step in enumerate(steps, start=1):
        step()
        table.append(get_totals().select(F.lit(step_no).alias(step_col), "*"))
    return table.read()


def report_splits(
    warehouse: Warehouse, quotes: DataFrame, corporate_actions: DataFrame
) -> DataFrame:
    """Write split-adjusted equity quotes to their own table, and report moves that don't match corporate actions."""
    adjusted = warehouse.quotes("adjusted_history").replace(
        adjust_for_splits(quotes, corporate_actions)
    )
    warehouse.report("suspicious_splits").replace(
        adjusted.filter(F.col("verdict").isin(*SUSPICIOUS))
    )
    return adjusted


def report_active_instruments(warehouse: Warehouse, quotes: DataFrame) -> DataFrame:
    """Write cardinality sketches per market and month, and use them to estimate active instruments per period."""
    return active_instruments(
        warehouse.report("monthly_activity").replace(monthly_activity(quotes))
    )
