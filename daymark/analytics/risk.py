"""One-day value at risk (VaR) by historical simulation."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daymark.analytics.returns import daily_returns, filter_plausible_returns
from daymark.model import INSTRUMENT_KEY
from daymark.operators.asof import get_latest_prices
from daymark.operators.sessions import build_numbered_sessions, to_local_relation
from daymark.operators.skew import salted_join
from daymark.operators.trades import POSITION_KEY, net_positions
from daymark.storage.scratch import materialize


def value_at_risk(
    trades: DataFrame, quotes: DataFrame, exceedance_period: int = 20
) -> DataFrame:
    """Compute each channel's VaR by applying every past session's returns to its current priced positions.

    ``value_at_risk`` is the loss reached once per ``exceedance_period`` sessions, and ``expected_shortfall`` is the
    mean loss in that tail. Missing or implausible returns count as 0. Losses are summed per channel and session
    before ``collect_list``, so each channel's array is bounded by the number of sessions.
    """
    calendar = to_local_relation(build_numbered_sessions(quotes))
    scenario_count = max(calendar.count() - 1, 0)
    market_value = F.col("net_qty").cast("double") * F.col("nav").cast("double")
    open_positions = (
        net_positions(trades)
        .filter(F.col("net_qty") != 0)
        .join(get_latest_prices(quotes), INSTRUMENT_KEY)
    )
    positions = materialize(
        open_positions.select(*POSITION_KEY, market_value.alias("market_value")),
        "positions",
    )

    returns = filter_plausible_returns(daily_returns(quotes, calendar)).select(
        *INSTRUMENT_KEY, "seq", "day_return"
    )
    losses = (
        salted_join(positions, returns, INSTRUMENT_KEY, "inner", positions.count())
        .groupBy("channel", "seq")
        .agg((0.0 - F.sum(F.col("market_value") * F.col("day_return"))).alias("loss"))
        .groupBy("channel")
        .agg(F.collect_list("loss").alias("losses"))
    )
    scenario_losses = F.coalesce("losses", F.array().cast("array<double>"))
    padded_losses = F.concat(
        scenario_losses,
        F.array_repeat(F.lit(0.0), scenario_count - F.size(scenario_losses)),
    )
    tail = F.slice(
        F.sort_array(padded_losses, asc=False),
        1,
        math.ceil(scenario_count / exceedance_period),
    )
    tail_sum = F.aggregate("tail", F.lit(0.0), lambda total, loss: total + loss)
    return (
        positions.groupBy("channel")
        .agg(
            F.count("*").alias("position_count"),
            F.sum("market_value").alias("net_value"),
        )
        .join(losses, "channel", "left")
        .withColumn("tail", tail)
        .select(
            "channel",
            "position_count",
            "net_value",
            F.lit(scenario_count).cast("bigint").alias("scenario_count"),
            F.array_min("tail").alias("value_at_risk"),
            F.try_divide(tail_sum, F.size("tail")).alias("expected_shortfall"),
            F.array_max("tail").alias("worst_loss"),
        )
    )
