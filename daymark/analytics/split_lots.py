"""Split-adjusted lot matching.

Instead of restating open lots sequentially at each split, quantities are normalized to a split-invariant unit,
chosen so that a share is a whole number of units before and after every split. Trades can then be matched as if there
were no splits: exactly, and in parallel even for a heavily traded instrument. A trade's ``weight`` is the number of
units per share on its trade date.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daymark.functions.numbers import TICKS_PER_UNIT, to_ticks
from daymark.model import BUY, INSTRUMENT_KEY
from daymark.operators.lots import (
    TRADING_ORDER,
    with_cumulative_intervals,
    quantity_units,
    match_overlapping_intervals,
    unmatched_units,
)
from daymark.operators.ordered import OrderedGroups
from daymark.operators.skew import lookup_join
from daymark.operators.trades import filter_valid_trades

# Larger weights are scaled down to this cap and rounded, losing exactness, so that totals fit in 38 digits.
_MAX_WEIGHT = 1e14


def build_split_adjusted_ledger(trades: DataFrame, splits: DataFrame) -> OrderedGroups:
    """Build a ledger of valid trades in split-invariant units. A split applies before the trades on its ex-date."""
    applied_split_count = F.size(
        F.filter("bases", lambda basis: basis["ex_date"] <= F.col("trade_date"))
    )
    weight_cols = {
        "weight": F.coalesce(
            F.get("bases", applied_split_count - 1)["weight"], "first_weight", F.lit(1)
        ),
        "last_weight": F.coalesce(
            F.try_element_at("bases", F.lit(-1))["weight"], F.lit(1)
        ),
    }
    weighted_trades = lookup_join(
        filter_valid_trades(trades), _split_weights(splits), INSTRUMENT_KEY
    ).withColumns(weight_cols)
    units = (quantity_units() * F.col("weight")).alias("units")
    normalized_trades = weighted_trades.select(
        *INSTRUMENT_KEY, *TRADING_ORDER, "price", *weight_cols, units
    )
    return with_cumulative_intervals(
        OrderedGroups.of(normalized_trades, INSTRUMENT_KEY, TRADING_ORDER)
    )


def split_adjusted_matches(ledger: OrderedGroups) -> DataFrame:
    """Return matched lots, split-adjusted to the sell date. Matches of 0.00005 shares or less are dropped."""
    buy, sell = F.col("buy"), F.col("sell")
    split_factor = buy.weight / sell.weight
    cost = to_ticks(buy.price) * sell.weight.cast("double")
    proceeds = to_ticks(sell.price) * buy.weight.cast("double")
    adjusted_cols = {
        "qty": F.col("units").cast("double") / sell.weight / TICKS_PER_UNIT,
        "split_factor": split_factor,
        "unit_cost": buy.price / split_factor,
        "return_pct": F.try_divide((proceeds - cost) * 100, cost),
    }
    matches = match_overlapping_intervals(ledger, "weight").filter(
        2 * F.col("units") > sell.weight
    )
    return matches.withColumns(adjusted_cols).drop("units", "buy", "sell")


def split_adjusted_open_lots(ledger: OrderedGroups) -> DataFrame:
    """Return the unsold portion of each buy, adjusted through the instrument's latest split."""
    split_factor = F.col("weight") / F.col("last_weight")
    return (
        unmatched_units(ledger)
        .filter(F.col("side") == BUY)
        .select(
            F.col("trade_id").alias("buy_id"),
            *INSTRUMENT_KEY,
            F.col("trade_date").alias("buy_date"),
            (
                F.col("left").cast("double") / F.col("last_weight") / TICKS_PER_UNIT
            ).alias("qty"),
            split_factor.alias("split_factor"),
            (F.col("price") / split_factor).alias("unit_cost"),
        )
    )


def _split_weights(splits: DataFrame) -> DataFrame:
    """Compute each instrument's ``first_weight`` and an array of the weights effective from each ex-date.

    The array size is bounded by the number of calendar dates.
    """
    instrument_window = Window.partitionBy(INSTRUMENT_KEY)
    cumulative_ratio = F.product(F.col("shares_before") / F.col("shares_after")).over(
        instrument_window.orderBy("ex_date")
    )
    exact_weight = F.product("shares_after").over(instrument_window)
    first_weight = F.least(
        exact_weight,
        _MAX_WEIGHT / F.greatest(F.max("shrunk").over(instrument_window), F.lit(1.0)),
    )
    weight_cols = {
        name: F.greatest(F.round(weight), F.lit(1.0)).cast("bigint")
        for name, weight in dict(
            first_weight=first_weight, weight=first_weight * F.col("shrunk")
        ).items()
    }
    grouped = (
        splits.withColumn("shrunk", cumulative_ratio)
        .withColumns(weight_cols)
        .groupBy(*INSTRUMENT_KEY, "first_weight")
    )
    return grouped.agg(
        F.sort_array(F.collect_list(F.struct("ex_date", "weight"))).alias("bases")
    )
