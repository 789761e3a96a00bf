"""Monthly momentum backtest that compares past winners with past losers and the benchmark.

Daily prices are first aggregated to one row per instrument and month, so every as-of lookup is a small window. Bucket
assignment uses only prices up to the rebalance date, which avoids look-ahead bias. An instrument that is delisted
afterwards stays in its bucket at its last price, which avoids survivorship bias.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daymark.analytics.splits import adjust_for_splits
from daymark.model import BENCHMARK, FUNDS, INDEX, INSTRUMENT_KEY, QUOTE_KEY
from daymark.operators.asof import priced
from daymark.operators.cleaning import clean_quotes
from daymark.operators.ordered import SUM, OrderedGroups
from daymark.operators.sessions import (
    filter_trading_days,
    number_sessions,
    to_local_relation,
    session_dates,
)
from daymark.runtime import in_bounded_tasks
from daymark.storage.scratch import materialize

# Round past growth to this many decimals so that floating-point noise from split factors doesn't break ties.
_RANKED_DECIMALS = 9


def backtest_momentum(
    quotes: DataFrame, actions: DataFrame, lookback: int = 3, num_buckets: int = 5
) -> DataFrame:
    """Return the mean next-month ``growth`` and cumulative ``wealth`` per market, month-end and bucket.

    An instrument is eligible if it is quoted on the month-end and has a price as of ``lookback`` month-ends earlier.
    These are split into ``num_buckets`` near-equal buckets by growth since then, highest first, ties broken by code.
    """
    sessions = to_local_relation(session_dates(quotes))
    calendar = to_local_relation(_sessions_with_month_end(sessions))
    closes = materialize(
        _month_end_prices(adjusted_prices(quotes, actions, sessions), calendar),
        "month-ends",
    )

    def price_as_of(offset: int) -> Column:
        window = (
            Window.partitionBy(INSTRUMENT_KEY)
            .orderBy("month_no")
            .rangeBetween(Window.unboundedPreceding, offset)
        )
        return F.last("price").over(window)

    price = F.col("price")
    scored = in_bounded_tasks(
        closes.filter(F.col("market") != INDEX), INSTRUMENT_KEY, closes.count()
    ).withColumns(
        {
            "weakness": -F.round(price / price_as_of(-lookback), _RANKED_DECIMALS),
            "growth": price_as_of(1) / price,
        }
    )
    eligible = materialize(
        scored.filter(F.col("is_quoted") & F.col("weakness").isNotNull()), "members"
    )
    bucket_returns = (
        _assign_buckets(eligible, num_buckets)
        .groupBy("market", "month_no", "bucket")
        .agg(F.count("*").alias("member_count"), F.avg("growth").alias("growth"))
    )
    wealth = F.product("growth").over(
        Window.partitionBy("market", "bucket").orderBy("month_no")
    )
    return bucket_returns.join(
        F.broadcast(_holding_periods(closes, calendar)), "month_no"
    ).select(
        "market",
        "rebalance_date",
        "bucket",
        "member_count",
        "growth",
        "index_growth",
        wealth.alias("wealth"),
    )


def adjusted_prices(
    quotes: DataFrame, actions: DataFrame, sessions: DataFrame
) -> DataFrame:
    """Return a positive ``price`` per quote, with shares adjusted for splits and funds corrected for decimal shifts."""
    shares = adjust_for_splits(quotes, actions).select(
        *QUOTE_KEY, F.col("adjusted_nav").alias("price")
    )
    non_shares = priced(
        clean_quotes(
            quotes.filter(F.col("market").isin(FUNDS, INDEX)), number_sessions(sessions)
        )
    )
    return shares.union(non_shares.select(*QUOTE_KEY, F.col("nav").cast("double")))


def _sessions_with_month_end(sessions: DataFrame) -> DataFrame:
    """Add ``month_end`` (the month's last session) and ``month_no`` (the month's dense rank) to each session."""
    month = F.trunc("quote_date", "month")
    month_end = F.max("quote_date").over(Window.orderBy(month))
    month_no = F.dense_rank().over(Window.orderBy(month))
    return sessions.withColumns({"month_end": month_end, "month_no": month_no})


def _month_end_prices(prices: DataFrame, calendar: DataFrame) -> DataFrame:
    is_quoted = F.max(F.col("quote_date") == F.col("month_end"))
    by_month = filter_trading_days(prices, calendar).groupBy(
        *INSTRUMENT_KEY, "month_no"
    )
    return by_month.agg(
        F.max_by("price", "quote_date").alias("price"), is_quoted.alias("is_quoted")
    )


def _assign_buckets(eligible: DataFrame, num_buckets: int) -> DataFrame:
    """Assign momentum buckets per market and month. A group can span a whole market, so large ones rank in blocks."""
    groups = OrderedGroups.of(eligible, ["market", "month_no"], ["weakness", "code"])
    ranked = groups.preceding(SUM, place=F.lit(1)).overall(SUM, size=F.lit(1)).rows()
    bucket = (
        F.call_function("div", num_buckets * F.zeroifnull("place"), F.col("size")) + 1
    )
    return ranked.withColumn("bucket", bucket.cast("int"))


def _holding_periods(closes: DataFrame, calendar: DataFrame) -> DataFrame:
    """Return the ``rebalance_date`` and benchmark growth until the next rebalance, for every month but the last."""
    benchmark = closes.filter((F.col("market") == INDEX) & (F.col("code") == BENCHMARK))
    month_window = Window.orderBy("month_no")
    index_levels = (
        calendar.select("month_no", "month_end")
        .distinct()
        .join(benchmark, "month_no", "left")
    )
    periods = index_levels.withColumn(
        "level", F.last("price", ignorenulls=True).over(month_window)
    ).select(
        "month_no",
        F.col("month_end").alias("rebalance_date"),
        F.lead("month_end").over(month_window).alias("held_until"),
        (F.lead("level").over(month_window) / F.col("level")).alias("index_growth"),
    )
    return periods.dropna(subset="held_until")
