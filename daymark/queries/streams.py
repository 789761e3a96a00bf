"""Streaming queries, each run until all available input has been processed."""

from pyspark.sql import DataFrame, SparkSession

from daymark.sources.inputs import read_input, stream_input
from daymark.storage.warehouse import Warehouse
from daymark.streaming import boards, gate, quotes, runs, trades


def stream_refresh_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process all landed runs and return the gap-filled quote history."""
    return runs.refresh_history(
        Warehouse.temporary(spark), *_read_batches_and_history(spark, data_dir)
    )


def stream_convert_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the landed price lines and return the latest version of each quote."""
    price_lines_df = stream_input(spark, data_dir, "price_lines")
    list_lines_df = read_input(spark, data_dir, "list_lines")
    return quotes.convert_prices(
        Warehouse.temporary(spark), price_lines_df, list_lines_df
    )


def stream_distinct_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate streamed quotes, keeping the first occurrence of each."""
    return quotes.distinct_quotes(
        Warehouse.temporary(spark), stream_input(spark, data_dir, "quote_batches")
    )


def stream_session_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each streamed quote key and, if an index quote has confirmed its date, the run that released it."""
    return gate.session_gate(
        Warehouse.temporary(spark), *_read_batches_and_history(spark, data_dir)
    )


def stream_latest_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each instrument's latest price with a staleness flag."""
    return boards.latest_quotes(
        Warehouse.temporary(spark), *_read_batches_and_history(spark, data_dir)
    )


def stream_weekly_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the latest versions of the streamed quotes into weekly bars."""
    return boards.weekly_bars(
        Warehouse.temporary(spark), stream_input(spark, data_dir, "quote_batches")
    )


def stream_jump_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for decimal shifts in fund NAVs, excluding those retracted by a correction."""
    return boards.jump_alerts(
        Warehouse.temporary(spark), *_read_batches_and_history(spark, data_dir)
    )


def stream_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate all booked trades into positions and cash flow per channel."""
    return trades.positions(
        Warehouse.temporary(spark), stream_input(spark, data_dir, "trades")
    )


def stream_fifo_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the FIFO lot returns emitted as each sell was booked."""
    return trades.fifo_returns(
        Warehouse.temporary(spark), stream_input(spark, data_dir, "trades")
    )


def _read_batches_and_history(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return stream_input(spark, data_dir, "quote_batches"), read_input(
        spark, data_dir, "quote_history"
    )
