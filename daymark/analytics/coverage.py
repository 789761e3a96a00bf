"""Reports on gaps in the price history and on obsolete forward fills."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daymark.model import INDEX, INSTRUMENT_KEY, QUOTE_KEY
from daymark.operators.asof import get_history_for_changes
from daymark.operators.sessions import (
    filter_trading_days,
    to_local_relation,
    session_dates,
)


def history_coverage(quotes: DataFrame, master: DataFrame) -> DataFrame:
    """Return the quote date range and missed session count for every listed or quoted instrument."""
    is_session = F.col("is_session")
    later_sessions = F.col("later_sessions")
    later_dates_window = Window.orderBy(F.desc("quote_date")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    dates = (
        quotes.groupBy("quote_date")
        .agg(F.bool_or(F.col("market") == INDEX).alias("is_session"))
        .withColumn(
            "later_sessions", F.count(F.when(is_session, 1)).over(later_dates_window)
        )
    )
    sessions_spanned = F.max(later_sessions + is_session.cast("int")) - F.min(
        later_sessions
    )
    coverage = (
        quotes.join(F.broadcast(dates), "quote_date")
        .groupBy(INSTRUMENT_KEY)
        .agg(
            F.count("*").alias("quote_count"),
            F.count_if(~is_session).alias("off_session_count"),
            F.min("quote_date").alias("first_date"),
            F.max("quote_date").alias("last_date"),
            (sessions_spanned - F.count_if(is_session)).alias("missed_sessions"),
            F.min(later_sessions).alias("sessions_behind"),
        )
    )
    listings = master.select(*INSTRUMENT_KEY, F.lit(True).alias("in_master"))
    return listings.join(coverage, INSTRUMENT_KEY, "full").fillna(
        {"in_master": False, "quote_count": 0, "off_session_count": 0}
    )


def gap_spans(quotes: DataFrame, numbered_sessions: DataFrame) -> DataFrame:
    """Return each run of consecutive sessions that an instrument missed after its first quote."""
    newest_first = Window.orderBy("seq")
    sessions = numbered_sessions.withColumns(
        {
            "session_after": F.lag("quote_date").over(newest_first),
            "session_before": F.lead("quote_date").over(newest_first),
            "newest": F.first("quote_date").over(newest_first),
        }
    )
    session_quotes = filter_trading_days(
        quotes.filter(F.col("market") != INDEX).select(QUOTE_KEY), sessions
    )
    instrument_window = Window.partitionBy(INSTRUMENT_KEY).orderBy("quote_date")
    next_quote_seq = F.lead("seq").over(instrument_window)
    gaps = session_quotes.select(
        *INSTRUMENT_KEY,
        F.col("session_after").alias("gap_start"),
        F.coalesce(F.lead("session_before").over(instrument_window), "newest").alias(
            "gap_end"
        ),
        (F.col("seq") - F.coalesce(next_quote_seq, F.lit(0)) - 1).alias("missed"),
        next_quote_seq.isNull().alias("is_open"),
    )
    return gaps.filter(F.col("missed") > 0)


def obsolete_fills(history: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the forward fills of ``history`` that ``changes`` (one row per key) would replace or restate."""
    quote_date = F.col("quote_date")
    sessions = to_local_relation(session_dates(history))
    changes = filter_trading_days(changes.filter(F.col("market") != INDEX), sessions)
    existing = get_history_for_changes(changes, filter_trading_days(history, sessions))
    combined = existing.select(*QUOTE_KEY, F.col("nav").alias("stored")).unionByName(
        changes.select(*QUOTE_KEY, F.col("nav").alias("sent")), allowMissingColumns=True
    )
    sessions_with_latest = sessions.withColumn(
        "newest", F.max(quote_date).over(Window.partitionBy())
    )
    session_quotes = filter_trading_days(combined, sessions_with_latest)

    # On the same date, the existing row sorts first. Only an incoming row can change the fills up to the next row.
    instrument_window = Window.partitionBy(INSTRUMENT_KEY).orderBy(
        quote_date, F.col("stored").isNull()
    )
    cumulative_window = instrument_window.rowsBetween(Window.unboundedPreceding, 0)
    is_update = F.lag(quote_date).over(instrument_window) == quote_date
    affected_ranges = session_quotes.select(
        *INSTRUMENT_KEY,
        F.last("stored", ignorenulls=True).over(cumulative_window).alias("old_nav"),
        F.col("sent").alias("new_nav"),
        quote_date.alias("source_date"),
        F.when(is_update, F.date_add(quote_date, 1))
        .otherwise(quote_date)
        .alias("start"),
        F.coalesce(
            F.date_sub(F.lead(quote_date).over(instrument_window), 1), "newest"
        ).alias("end"),
    ).filter(
        F.col("old_nav").isNotNull()
        & F.col("new_nav").isNotNull()
        & (F.col("start") <= F.col("end"))
    )

    fills = filter_trading_days(
        affected_ranges.withColumn("quote_date", F.explode(F.sequence("start", "end"))),
        sessions,
    )
    outcome = F.when(quote_date == F.col("source_date"), "replaced").when(
        F.col("new_nav") != F.col("old_nav"), "restated"
    )
    classified = fills.select(
        *QUOTE_KEY, "old_nav", "new_nav", "source_date", outcome.alias("outcome")
    )
    return classified.filter(F.col("outcome").isNotNull())
