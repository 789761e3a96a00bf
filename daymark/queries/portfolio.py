"""Queries for broker statement parsing, lot matching and position valuation."""

from pyspark.sql import DataFrame, SparkSession

from daymark.analytics import gains, risk, valuation
from daymark.operators import lots, trades
from daymark.operators.sessions import session_dates
from daymark.plans import portfolio
from daymark.plans.history import clean_history
from daymark.plans.reports import refresh_views
from daymark.sources.inputs import read_input, read_inputs
from daymark.storage.warehouse import Warehouse


def parse_watchlist_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse trades from manually maintained watchlists."""
    return _read_feed(spark, data_dir, "watchlist")


def parse_bank_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse trades from the bank broker's equity and fund statements."""
    return _read_feed(spark, data_dir, "bank")


def parse_discount_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse trades from the discount broker's statements, excluding bonus entries."""
    return _read_feed(spark, data_dir, "discount")


def rebuild_portfolio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all statement trades, with identifiers resolved and zero prices replaced by a default."""
    inputs = read_inputs(spark, data_dir, "broker_lines", "instruments")
    return portfolio.rebuild_portfolio(Warehouse.temporary(spark), *inputs)


def reload_portfolio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload the portfolio with the original statement prices and return its control totals."""
    inputs = read_inputs(spark, data_dir, "broker_lines", "instruments")
    return portfolio.reload_portfolio(Warehouse.temporary(spark), *inputs)


def statements_to_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute realized returns per security from raw statements, across brokers and exchanges."""
    inputs = read_inputs(spark, data_dir, "broker_lines", "instruments")
    return portfolio.statements_to_returns(Warehouse.temporary(spark), *inputs)


def resolve_trade_identifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each ledger trade's code and ISIN against the instrument master and report how they matched."""
    resolved_df = trades.resolve_identifiers(
        *read_inputs(spark, data_dir, "trades", "instruments")
    )
    return resolved_df.select(
        "trade_id", "market", "old_code", "code", "isin", "isin_source", "is_matched"
    )


def repeated_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find suspected duplicate trades."""
    return trades.repeated_trades(read_input(spark, data_dir, "trades"))


def fifo_lot_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-lot returns by matching sells to open buys in FIFO order."""
    lots_df = lots.fifo_match(read_input(spark, data_dir, "trades"))
    return (
        Warehouse.temporary(spark)
        .table("lots")
        .replace(lots_df)
        .drop("buy_price", "sell_price")
    )


def split_adjusted_lots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-lot returns, adjusting the quantity and cost of open buys for stock splits."""
    inputs = read_inputs(
        spark, data_dir, "trades", "quote_history", "corporate_actions"
    )
    return portfolio.match_split_adjusted_lots(Warehouse.temporary(spark), *inputs)


def fifo_unmatched_quantities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the buys that are still open and the sells that exceeded the quantity held."""
    return lots.unmatched_quantities(
        lots.build_ledger(read_input(spark, data_dir, "trades"))
    )


def average_cost_basis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each instrument's position and moving-average cost basis."""
    return lots.average_cost(lots.build_ledger(read_input(spark, data_dir, "trades")))


def realized_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate realized gains by instrument, year of sale and holding term."""
    return gains.realized_gains(lots.fifo_match(read_input(spark, data_dir, "trades")))


def returns_against_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare realized proceeds with an equivalent investment in the benchmark index."""
    return gains.returns_against_index(
        *read_inputs(spark, data_dir, "trades", "quote_history")
    )


def money_weighted_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the annualized money-weighted return of each open position."""
    return gains.money_weighted_returns(
        *read_inputs(spark, data_dir, "trades", "quote_history")
    )


def holdings_valuation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value each channel's current holdings at the latest available price."""
    holdings_df = valuation.value_holdings(
        *read_inputs(spark, data_dir, "trades", "quote_history", "instruments")
    )
    return (
        Warehouse.temporary(spark)
        .report("holdings")
        .replace(holdings_df.drop("net_invested"))
    )


def portfolio_daily_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute market value and net investment per channel and trading day."""
    return valuation.portfolio_daily_value(
        *read_inputs(spark, data_dir, "trades", "quote_history")
    )


def portfolio_value_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each channel's one-day historical value at risk (VaR) from all past trading sessions."""
    return risk.value_at_risk(*read_inputs(spark, data_dir, "trades", "quote_history"))


def trade_price_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each trade's price against the latest quote as of the trade date."""
    return valuation.check_trade_prices(
        *read_inputs(spark, data_dir, "trades", "quote_history")
    )


def refresh_reporting_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the quote history, refresh both reporting views from it and return the assets view."""
    quotes_df, instruments_df, trades_df = read_inputs(
        spark, data_dir, "quote_history", "instruments", "trades"
    )
    warehouse = Warehouse.temporary(spark)
    return refresh_views(
        warehouse,
        clean_history(warehouse, quotes_df),
        session_dates(quotes_df),
        instruments_df,
        trades_df,
    )


def _read_feed(spark: SparkSession, data_dir: str, feed: str) -> DataFrame:
    lines_df = read_input(spark, data_dir, "broker_lines")
    return portfolio.ingest_statements(Warehouse.temporary(spark), lines_df, [feed])
