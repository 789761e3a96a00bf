"""FIFO lot matching using cumulative quantity intervals instead of a queue.

A holding's buys form consecutive intervals of cumulative quantity, which sells consume in order. Each trade
therefore maps to an interval, and the quantity matched between a sell and a buy is their overlap. The
intervals are derived from running sums and a running minimum, all of which can be computed in blocks, so
even a heavily skewed instrument is matched in parallel across many tasks.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daymark.functions.numbers import TICKS_PER_UNIT, from_ticks, percent_change
from daymark.model import BUY, INSTRUMENT_KEY, QUANTITY_TYPE, SELL, TOTAL_QUANTITY_TYPE
from daymark.operators.ordered import LAST_NON_NULL, MIN, SUM, OrderedGroups
from daymark.operators.trades import filter_valid_trades

# "Buy" sorts before "Sell", so a sell can match a same-day buy regardless of their ids.
TRADING_ORDER = ("trade_date", "side", "trade_id")


def quantity_units() -> Column:
    """Return ``qty`` as a whole number of ten-thousandths, in a type wide enough to sum without overflow."""
    return (F.col("qty") * TICKS_PER_UNIT).cast("decimal(38,0)").alias("units")


def build_ledger(
    trades: DataFrame, keys: Sequence[str] = INSTRUMENT_KEY
) -> OrderedGroups:
    """Return each holding's valid trades in trading order, with their cumulative quantity intervals."""
    valid_trades = filter_valid_trades(trades, keys).select(
        *keys, *TRADING_ORDER, "price", quantity_units()
    )
    return with_cumulative_intervals(
        OrderedGroups.of(valid_trades, keys, TRADING_ORDER)
    )


def with_cumulative_intervals(trades: OrderedGroups) -> OrderedGroups:
    """Add each trade's interval from ``start`` to ``end``, and the units ``held`` just before the trade.

    Oversold quantity is ignored, so the position is the running net quantity minus its running minimum
    whenever that minimum is negative.
    """
    units = F.col("units")
    held = F.col("held")
    is_buy = F.col("side") == BUY
    bought = F.zeroifnull("bought")
    net = F.zeroifnull("net")
    signed_units = F.when(is_buy, units).otherwise(-units)

    def add_interval_bounds(df: DataFrame) -> DataFrame:
        return (
            df.withColumn("held", net - F.least("lowest_net", F.lit(0)))
            .withColumn("start", F.when(is_buy, bought).otherwise(bought - held))
            .withColumn(
                "end",
                F.col("start") + F.when(is_buy, units).otherwise(F.least(units, held)),
            )
            .drop("bought", "net", "lowest_net")
        )

    running_totals = trades.preceding(
        SUM, bought=F.when(is_buy, units), net=signed_units
    )
    return running_totals.preceding(MIN, lowest_net=net + signed_units).transform(
        add_interval_bounds
    )


def match_overlapping_intervals(
    ledger: OrderedGroups, *extra_columns: str
) -> DataFrame:
    """Return overlapping ``sell`` and ``buy`` pairs with matched ``units``, ids, dates, prices and ``extra_columns``.

    Every overlap begins at the start of a buy or sell interval, so each trade only needs the latest trade
    on the opposite side, ordered by ``start``.
    """
    trade = F.struct("trade_id", "trade_date", "price", "end", *extra_columns)
    buy_struct, sell_struct = (
        F.when(F.col("side") == side, trade) for side in (BUY, SELL)
    )
    pairs = (
        ledger.transform(lambda df: df.filter(F.col("end") > F.col("start")))
        .reorder(["start", "side"])
        .preceding(LAST_NON_NULL, buy=buy_struct, sell=sell_struct)
        .rows()
        .withColumns(
            {
                "buy": F.coalesce(buy_struct, "buy"),
                "sell": F.coalesce(sell_struct, "sell"),
            }
        )
    )
    buy = F.col("buy")
    sell = F.col("sell")
    start = F.col("start")
    return pairs.filter((buy.end > start) & (sell.end > start)).select(
        sell.trade_id.alias("sell_id"),
        buy.trade_id.alias("buy_id"),
        *ledger.keys,
        sell.trade_date.alias("sell_date"),
        buy.trade_date.alias("buy_date"),
        (F.least(buy.end, sell.end) - start).alias("units"),
        buy,
        sell,
    )


def matched_lots(ledger: OrderedGroups) -> DataFrame:
    """Return one row per matched sell and buy, with the matched quantity and both trades' ids, dates and prices."""
    prices = dict(buy_price=F.col("buy.price"), sell_price=F.col("sell.price"))
    values = dict(
        qty=from_ticks(F.col("units"), QUANTITY_TYPE),
        return_pct=percent_change(*prices.values()),
    )
    return (
        match_overlapping_intervals(ledger)
        .withColumns(values | prices)
        .drop("units", "buy", "sell")
    )


def fifo_match(trades: DataFrame, keys: Sequence[str] = INSTRUMENT_KEY) -> DataFrame:
    """Match each sell to the oldest open buys of the same ``keys`` dated on or before it."""
    return matched_lots(build_ledger(trades, keys))


def unmatched_units(ledger: OrderedGroups) -> DataFrame:
    """Return open buys and sells that exceeded the position, with their unmatched units in ``left``."""
    units = F.col("units")
    is_buy = F.col("side") == BUY
    length = F.col("end") - F.col("start")
    remaining = F.when(is_buy, F.least(units, F.col("end") - F.col("sold"))).otherwise(
        units - length
    )
    with_totals = ledger.overall(SUM, sold=F.when(is_buy, 0).otherwise(length)).rows()
    return with_totals.filter(remaining > 0).withColumn("left", remaining)


def unmatched_quantities(ledger: OrderedGroups) -> DataFrame:
    """Return the unmatched trades with their original ``qty`` and remaining ``left_qty``."""
    quantities = dict(
        qty=from_ticks(F.col("units"), QUANTITY_TYPE),
        left_qty=from_ticks(F.col("left"), QUANTITY_TYPE),
    )
    unmatched = unmatched_units(ledger).withColumns(quantities)
    return unmatched.select(
        "trade_id", *ledger.keys, "side", "trade_date", "qty", "price", "left_qty"
    )


def average_cost(ledger: OrderedGroups) -> DataFrame:
    """Return each holding's final quantity, moving average cost and cost of units sold.

    A sell retains the same fraction of every earlier buy's cost. A buy's remaining fraction is thus the product
    of the fractions retained by all later sells, computed as a running sum of logarithms in reverse order.
    """
    is_buy = F.col("side") == BUY
    length = F.col("end") - F.col("start")
    # log(after / before), in a form that is numerically stable for both tiny and near-total sells.
    sold_to_retained = F.try_divide(
        length.cast("double"), (F.col("held") - length).cast("double")
    )
    log_retained = F.when(
        ~is_buy & (length > 0),
        F.coalesce(-F.log1p(sold_to_retained), F.lit(float("-inf"))),
    )
    rows = ledger.following_sum(log_kept=log_retained).rows().fillna({"log_kept": 0.0})

    cost = F.when(
        is_buy, F.col("units").cast("double") * F.col("price").cast("double")
    ).otherwise(0.0)
    totals = rows.groupBy(*ledger.keys).agg(
        F.sum(F.when(is_buy, length).otherwise(-length)).alias("held"),
        F.sum(cost * F.exp("log_kept")).alias("held_cost"),
        F.sum(cost * -F.expm1("log_kept")).alias("sold_cost"),
    )
    return totals.select(
        *ledger.keys,
        from_ticks(F.col("held"), TOTAL_QUANTITY_TYPE).alias("held_qty"),
        F.try_divide("held_cost", F.col("held").cast("double")).alias("avg_cost"),
        (F.col("sold_cost") / TICKS_PER_UNIT).alias("sold_cost"),
    )
