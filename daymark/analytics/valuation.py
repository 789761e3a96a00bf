"""Mark-to-market valuation of positions and validation of trade prices."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daymark.functions.numbers import percent_change
from daymark.model import INDEX, INSTRUMENT_KEY
from daymark.operators.asof import get_latest_prices, priced, asof_join_quotes
from daymark.operators.trades import POSITION_KEY, net_positions
from daymark.storage.scratch import materialize


def value_holdings(
    trades: DataFrame, quotes: DataFrame, master: DataFrame
) -> DataFrame:
    """Value each channel's open positions, including shorts, at the latest known price."""
    positions = net_positions(trades).filter(F.col("net_qty") != 0)
    names = master.select(*INSTRUMENT_KEY, "inst_name")
    instruments = get_latest_prices(quotes).join(names, INSTRUMENT_KEY, "full")
    return positions.join(instruments, INSTRUMENT_KEY, "left").select(
        *POSITION_KEY,
        "inst_name",
        "net_qty",
        F.col("quote_date").alias("price_date"),
        "nav",
        (F.col("net_qty").cast("double") * F.col("nav").cast("double")).alias(
            "market_value"
        ),
        "net_invested",
    )


def check_trade_prices(trades: DataFrame, quotes: DataFrame) -> DataFrame:
    """Validate each trade's price against the quote as of its trade date and assign a ``verdict``."""
    price = F.col("price")
    low = F.col("low_px")
    high = F.col("high_px")
    verdict = (
        F.when(F.col("quote_date").isNull(), "no_quote")
        .when(price.isNull(), "no_price")
        .when(F.col("quote_date") < F.col("trade_date"), "old_quote")
        .when(low.isNull() | high.isNull(), "no_range")
        .when(price.between(low, high), "inside")
        .otherwise("outside")
    )
    trade_prices = trades.select("trade_id", *INSTRUMENT_KEY, "trade_date", price)
    return asof_join_quotes(
        trade_prices, "trade_date", quotes, ["nav", "low_px", "high_px"]
    ).select(
        "trade_id",
        "quote_date",
        "nav",
        percent_change(F.col("nav"), price).alias("deviation_pct"),
        verdict.alias("verdict"),
    )


def portfolio_daily_value(trades: DataFrame, quotes: DataFrame) -> DataFrame:
    """Compute each channel's holdings, market value and net investment for every session since its first trade.

    Trades are netted per session first, so even a heavily traded instrument has at most one constant-quantity
    interval per channel and session. Each interval is joined to its instrument's price array, exploded into
    sessions within the task, and partially aggregated before the next shuffle.
    """
    calendar = materialize(_effective_sessions(trades, quotes), "days")
    session_trades = trades.join(
        F.broadcast(calendar.withColumnRenamed("day", "trade_date")), "trade_date"
    )
    holding_intervals = _running_total_intervals(
        session_trades, POSITION_KEY, "net_qty"
    ).filter(F.col("net_qty") > 0)
    holding_intervals = holding_intervals.withColumn(
        "net_qty", F.col("net_qty").cast("double")
    )
    price = F.get("prices", F.col("seq") - 1)
    daily_values = (
        _explode_sessions(
            holding_intervals.join(
                _price_series(quotes, calendar), INSTRUMENT_KEY, "left"
            )
        )
        .groupBy("channel", "seq")
        .agg(
            F.count("*").alias("held_count"),
            F.count_if(price.isNull()).alias("unpriced_count"),
            F.sum(F.col("net_qty") * price).alias("market_value"),
        )
    )
    sessions = calendar.filter("is_session").select(
        "seq", F.col("day").alias("session_date")
    )
    return (
        _explode_sessions(
            _running_total_intervals(session_trades, ["channel"], "net_invested")
        )
        .join(daily_values, ["channel", "seq"], "left")
        .fillna(0, ["held_count", "unpriced_count", "market_value"])
        .join(F.broadcast(sessions), "seq")
        .select(
            "channel",
            "session_date",
            "held_count",
            "unpriced_count",
            "market_value",
            "net_invested",
        )
    )


def _effective_sessions(trades: DataFrame, quotes: DataFrame) -> DataFrame:
    """Map each trade or quote ``day`` to the ``seq`` of the first session on or after it, dropping days with none."""
    quote_dates = quotes.select(
        F.col("quote_date").alias("day"), (F.col("market") == INDEX).alias("is_session")
    )
    all_dates = quote_dates.union(trades.select("trade_date", F.lit(False)).dropna())
    seq = F.count(F.when(F.col("is_session"), 1)).over(Window.orderBy(F.desc("day")))
    distinct_dates = all_dates.groupBy("day").agg(
        F.bool_or("is_session").alias("is_session")
    )
    return distinct_dates.withColumn("seq", seq.cast("int")).filter(F.col("seq") > 0)


def _running_total_intervals(
    trades: DataFrame, keys: list[str], amount_col: str
) -> DataFrame:
    """Compute running totals of ``amount_col``, each valid from session ``seq`` down to ``until``, inclusive."""
    window = Window.partitionBy(keys).orderBy(F.desc("seq"))
    running_total = F.sum(amount_col).over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
    end_seq = F.lead("seq", 1, 0).over(window) + 1
    return net_positions(trades, [*keys, "seq"]).select(
        *keys, "seq", end_seq.alias("until"), running_total.alias(amount_col)
    )


def _explode_sessions(intervals: DataFrame) -> DataFrame:
    return intervals.withColumn("seq", F.explode(F.sequence("until", "seq")))


def _price_series(quotes: DataFrame, calendar: DataFrame) -> DataFrame:
    """Build each instrument's forward-filled ``prices`` array for all sessions since its first quote, newest first."""
    session_quotes = priced(quotes).join(
        F.broadcast(calendar.withColumnRenamed("day", "quote_date")), "quote_date"
    )
    next_seq = F.lead("seq", 1, 0).over(
        Window.partitionBy(INSTRUMENT_KEY).orderBy("quote_date")
    )
    segment = F.struct(
        "seq",
        F.array_repeat(F.col("nav").cast("double"), F.col("seq") - next_seq).alias(
            "prices"
        ),
    )
    prices = F.flatten(F.sort_array(F.collect_list("stretch"))["prices"])
    return (
        session_quotes.withColumn("stretch", segment)
        .groupBy(INSTRUMENT_KEY)
        .agg(prices.alias("prices"))
    )
