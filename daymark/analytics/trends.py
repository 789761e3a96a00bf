"""Per-instrument price bars, moving averages and drawdowns."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daymark.analytics.returns import session_prices
from daymark.functions.numbers import (
    TICKS_PER_UNIT,
    from_ticks,
    percent_ticks,
    to_ticks,
)
from daymark.model import INSTRUMENT_KEY, PERCENT_TYPE, QUOTE_KEY
from daymark.operators.asof import priced
from daymark.operators.sessions import (
    filter_trading_days,
    build_numbered_sessions,
    session_dates,
)

BAR_KEY = [*INSTRUMENT_KEY, "month_start"]


def monthly_bars(quotes: DataFrame) -> DataFrame:
    """Apply ``bars_by_month`` to the quotes on trading days."""
    return bars_by_month(filter_trading_days(quotes, session_dates(quotes)))


def with_month(quotes: DataFrame) -> DataFrame:
    """Add ``month_start``, the first day of each quote's month."""
    return quotes.withColumn("month_start", F.trunc("quote_date", "month"))


def bars_by_month(quotes: DataFrame) -> DataFrame:
    """Aggregate positive-price quotes into monthly OHLCV bars. Null prices default to that day's close."""
    open_px, high_px, low_px = (
        F.coalesce(name, "nav") for name in ("open_px", "high_px", "low_px")
    )
    return (
        with_month(priced(quotes))
        .groupBy(BAR_KEY)
        .agg(
            F.min_by(open_px, "quote_date").alias("open_px"),
            F.max(high_px).alias("high_px"),
            F.min(low_px).alias("low_px"),
            F.max_by("nav", "quote_date").alias("nav"),
            F.sum("volume").alias("volume"),
            F.count("*").alias("quote_count"),
        )
    )


def with_week(quotes: DataFrame) -> DataFrame:
    """Add ``week_start``, the Monday on or before each quote."""
    return quotes.withColumn("week_start", F.trunc("quote_date", "week"))


def weekly_bars(quotes: DataFrame) -> DataFrame:
    """Compute the first, last, lowest and highest positive close per week, including non-trading days."""
    return (
        with_week(priced(quotes))
        .groupBy(*INSTRUMENT_KEY, "week_start")
        .agg(
            F.min_by("nav", "quote_date").alias("first_nav"),
            F.max_by("nav", "quote_date").alias("last_nav"),
            F.min("nav").alias("min_nav"),
            F.max("nav").alias("max_nav"),
            F.sum("volume").alias("volume"),
            F.count("*").alias("day_count"),
        )
    )


def moving_average_crossings(
    quotes: DataFrame, short_period: int = 20, long_period: int = 50
) -> DataFrame:
    """Find the sessions where the short and long moving averages of the forward-filled price cross.

    Both averages come from one running total of integer ticks, so the cost is independent of the period
    and the comparison is exact.
    """
    calendar = build_numbered_sessions(quotes)
    window = Window.partitionBy(INSTRUMENT_KEY).orderBy(F.desc("seq"))
    end_seq = F.coalesce(F.lead("seq").over(window) + 1, "seq")
    intervals = session_prices(quotes, calendar).withColumn("until", end_seq)
    filled_prices = intervals.select(
        *INSTRUMENT_KEY, "nav", F.explode(F.sequence("seq", "until")).alias("seq")
    )

    total = F.col("total")
    running_totals = filled_prices.withColumn(
        "total",
        F.sum(to_ticks(F.col("nav"))).over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        ),
    )
    rolling_sums = running_totals.withColumns(
        {
            "short_sum": total - F.lag(total, short_period, 0).over(window),
            "long_sum": total - F.lag(total, long_period, 0).over(window),
            "age": F.row_number().over(window),
        }
    ).filter(F.col("age") >= long_period)

    is_above = F.col("short_sum") * long_period > F.col("long_sum") * short_period
    crossings = rolling_sums.withColumn(
        "crosses", is_above != F.lag(is_above).over(window)
    ).filter("crosses")
    return crossings.join(F.broadcast(calendar), "seq").select(
        *QUOTE_KEY,
        F.when(is_above, "up").otherwise("down").alias("direction"),
        (F.col("short_sum") / (short_period * TICKS_PER_UNIT)).alias("short_avg"),
        (F.col("long_sum") / (long_period * TICKS_PER_UNIT)).alias("long_avg"),
    )


def max_drawdown(quotes: DataFrame) -> DataFrame:
    """Compute each instrument's maximum drawdown, with its peak, trough and recovery dates."""
    quote_date = F.col("quote_date")
    nav = F.col("nav")
    trough = F.col("worst")
    instrument_window = Window.partitionBy(INSTRUMENT_KEY)
    # Older sessions have a higher ``seq``, so both struct maxima break ties by earliest date.
    peak = F.max(F.struct(nav, "seq", quote_date)).over(
        instrument_window.orderBy(quote_date).rowsBetween(Window.unboundedPreceding, 0)
    )
    drawdown = -percent_ticks(F.col("peak.nav"), nav)
    drawdowns = (
        session_prices(quotes)
        .withColumn("peak", peak)
        .withColumn(
            "worst",
            F.max(F.struct(drawdown.alias("fall"), "seq", quote_date, "peak")).over(
                instrument_window
            ),
        )
    )
    has_drawdown = trough.fall > 0
    has_recovered = (
        has_drawdown & (quote_date > trough.quote_date) & (nav >= trough.peak.nav)
    )
    return drawdowns.groupBy(INSTRUMENT_KEY).agg(
        from_ticks(F.max(trough.fall), PERCENT_TYPE).alias("drawdown_pct"),
        F.max(F.when(has_drawdown, trough.peak.quote_date)).alias("peak_date"),
        F.max(F.when(has_drawdown, trough.quote_date)).alias("trough_date"),
        F.min(F.when(has_recovered, quote_date)).alias("recovery_date"),
    )
