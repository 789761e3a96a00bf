"""The trading calendar, derived from index quotes.

Calendar DataFrames have one row per date, so their size is independent of the number of instruments.
This makes them safe to broadcast and to number with an unpartitioned window.
"""

from collections.abc import Sequence
from datetime import date
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from daymark.functions.dates import date_literal
from daymark.model import INDEX


def session_dates(*quotes: DataFrame) -> DataFrame:
    """Return each ``quote_date`` that has an index quote in any input, regardless of its value."""
    dates = (df.filter(F.col("market") == INDEX).select("quote_date") for df in quotes)
    return reduce(DataFrame.union, dates).distinct().coalesce(1)


def to_local_relation(df: DataFrame) -> DataFrame:
    """Collect a calendar-sized DataFrame and embed its rows in the query plan to avoid recomputation."""
    return df.sparkSession.createDataFrame(df.toArrow(), df.schema)


def number_sessions(sessions: DataFrame) -> DataFrame:
    """Add ``seq``: 1 for the latest session, 2 for the previous one, and so on."""
    return sessions.withColumn(
        "seq", F.row_number().over(Window.orderBy(F.desc("quote_date"))).cast("bigint")
    )


def build_numbered_sessions(*quotes: DataFrame) -> DataFrame:
    """Return the trading sessions in the inputs as (``quote_date``, ``seq``)."""
    return number_sessions(session_dates(*quotes))


def last_n_sessions(numbered_sessions: DataFrame, count: int) -> DataFrame:
    return numbered_sessions.filter(F.col("seq") <= count)


def filter_since_first_session(quotes: DataFrame, sessions: DataFrame) -> DataFrame:
    """Keep quotes on or after the earliest session. Unlike a join, this filter lets the scan skip older files."""
    return quotes.filter(
        F.col("quote_date")
        >= date_literal(sessions.agg(F.min("quote_date")).first()[0])
    )


def get_latest_session_date(sessions: DataFrame) -> date | None:
    return sessions.agg(F.max("quote_date")).first()[0]


def build_calendar(numbered_sessions: DataFrame) -> DataFrame:
    """Return every ``cal_date`` from the first session to the last, with a null ``seq`` on non-trading days."""
    session_date = F.col("quote_date")
    day_before_next_session = F.date_sub(
        F.lead(session_date).over(Window.orderBy(session_date)), 1
    )
    spans = numbered_sessions.withColumn(
        "until", F.coalesce(day_before_next_session, session_date)
    )
    days = spans.withColumn("cal_date", F.explode(F.sequence(session_date, "until")))
    return days.select(
        "cal_date", F.when(F.col("cal_date") == session_date, F.col("seq")).alias("seq")
    )


def filter_trading_days(quotes: DataFrame, sessions: DataFrame) -> DataFrame:
    """Keep quotes dated on a trading session and append any extra columns from ``sessions``."""
    extra_columns = [name for name in sessions.columns if name != "quote_date"]
    return quotes.join(F.broadcast(sessions), "quote_date").select(
        *quotes.columns, *extra_columns
    )


def date_bounds(
    quotes: DataFrame, group_keys: Sequence[str] = ("market",), *extra_aggs: Column
) -> DataFrame:
    """Compute ``first_date``, ``last_date`` and any ``extra_aggs`` for each group of quotes."""
    return quotes.groupBy(*group_keys).agg(
        F.min("quote_date").alias("first_date"),
        F.max("quote_date").alias("last_date"),
        *extra_aggs
    )


def build_span_predicates(spans: list[Row]) -> tuple[Column, Column]:
    """Build pushdown predicates for quotes before and within the collected ``date_bounds`` of their market."""
    market = F.col("market")
    quote_date = F.col("quote_date")
    before_span = [F.lit(False)]
    within_span = [F.lit(False)]
    for name in sorted({span.market for span in spans}):
        first_date = date_literal(
            min(span.first_date for span in spans if span.market == name)
        )
        last_date = date_literal(
            max(span.last_date for span in spans if span.market == name)
        )
        before_span.append((market == name) & (quote_date < first_date))
        within_span.append((market == name) & quote_date.between(first_date, last_date))
    return reduce(or_, before_span), reduce(or_, within_span)
