"""Statistics, rankings and models computed from the price history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daymark.analytics import (
    breadth,
    listings,
    momentum,
    neighbours,
    rankings,
    returns,
    summaries,
    trends,
)
from daymark.learning.factors import principal_factors
from daymark.model import FUNDS, INDEX
from daymark.operators.sessions import build_numbered_sessions
from daymark.plans import models
from daymark.plans.reports import report_active_instruments, report_splits
from daymark.sources.inputs import read_input, read_inputs
from daymark.storage.warehouse import Warehouse


def rolling_return_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily returns and their rolling 20-session volatility."""
    return returns.rolling_volatility(_daily_returns(spark, data_dir))


def index_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the beta and correlation of each share and fund against the benchmark."""
    return returns.index_exposure(_daily_returns(spark, data_dir))


def return_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each instrument's outlier returns using iterative sigma clipping."""
    return returns.find_return_outliers(_daily_returns(spark, data_dir))


def top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten gainers and losers per market and session."""
    return rankings.top_movers(_daily_returns(spark, data_dir))


def market_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count advances, declines and new 52-week highs and lows per market and session."""
    return breadth.market_breadth(_history(spark, data_dir))


def adjust_for_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjust share closing prices and volumes for announced splits confirmed by the price data."""
    inputs = read_inputs(spark, data_dir, "quote_history", "corporate_actions")
    return report_splits(Warehouse.temporary(spark), *inputs)


def backtest_momentum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest momentum quintiles against the benchmark, rebalancing monthly."""
    return momentum.backtest_momentum(
        *read_inputs(spark, data_dir, "quote_history", "corporate_actions")
    )


def monthly_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate quotes into monthly open, high, low, close and volume (OHLCV) bars."""
    return trends.monthly_bars(_history(spark, data_dir))


def moving_average_crossings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find crossovers between the 20-session and 50-session moving averages of each price."""
    return trends.moving_average_crossings(_history(spark, data_dir))


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each instrument's maximum drawdown and recovery date."""
    return trends.max_drawdown(_history(spark, data_dir))


def cross_exchange_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the daily closing prices of securities listed on both exchanges."""
    return listings.cross_exchange_spread(
        *read_inputs(spark, data_dir, "quote_history", "instruments")
    )


def recent_session_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listed instrument's closing prices for the latest five sessions."""
    quotes, instruments = read_inputs(spark, data_dir, "quote_history", "instruments")
    snapshot = rankings.recent_snapshot(
        quotes, instruments, build_numbered_sessions(quotes)
    )
    return Warehouse.temporary(spark).report("recent_history").replace(snapshot)


def growth_fund_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank open-ended growth funds by trailing return."""
    return rankings.growth_fund_ranking(
        *read_inputs(spark, data_dir, "quote_history", "instruments")
    )


def approx_return_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the tail quantiles and median of daily returns per market and month."""
    return summaries.return_quantiles(_daily_returns(spark, data_dir))


def approx_active_instruments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of active instruments per market by month, by year and overall."""
    return report_active_instruments(
        Warehouse.temporary(spark), _history(spark, data_dir)
    )


def approx_most_traded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most traded instruments (heavy hitters) by share of their market's trade count."""
    return summaries.most_traded(read_input(spark, data_dir, "trades"))


def similar_funds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each fund's five nearest neighbours by correlation of recent returns."""
    quotes = _history(spark, data_dir)
    fund_quotes = quotes.filter(F.col("market") == FUNDS)
    return neighbours.find_most_correlated(
        returns.recent_return_series(fund_quotes, build_numbered_sessions(quotes))
    )


def return_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the top three principal components of recent share and fund returns."""
    quotes = _history(spark, data_dir)
    sessions = build_numbered_sessions(quotes)
    return_series = returns.recent_return_series(
        quotes.filter(F.col("market") != INDEX), sessions
    )
    return principal_factors(return_series, sessions)


def cluster_risk_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster shares and funds into five risk classes."""
    return models.cluster_risk_profiles(
        Warehouse.temporary(spark), _history(spark, data_dir)
    )


def classify_fund_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each fund's category from its prices and return it with the label from the master."""
    inputs = read_inputs(spark, data_dir, "quote_history", "instruments")
    return models.classify_funds(Warehouse.temporary(spark), *inputs)


def forecast_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual log volumes of shares for the latest 20 sessions."""
    return models.forecast_volumes(
        Warehouse.temporary(spark), _history(spark, data_dir)
    )


def score_quote_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an anomaly score for each incoming quote from its price and volume."""
    inputs = read_inputs(spark, data_dir, "quote_history", "quote_batches")
    return models.score_incoming_quotes(Warehouse.temporary(spark), *inputs)


def _history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "quote_history")


def _daily_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    return returns.daily_returns(_history(spark, data_dir))
