"""Trading performance: realized gains on matched lots and money-weighted returns on open positions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daymark.analytics.returns import filter_benchmark
from daymark.model import BENCHMARK, INDEX, INSTRUMENT_KEY, TOTAL_QUANTITY_TYPE
from daymark.operators.asof import get_latest_prices, asof_join_quotes
from daymark.operators.lots import fifo_match
from daymark.operators.trades import net_positions

DAYS_PER_YEAR = 365

# Search bounds for the annual money-weighted return, and the bisection steps needed for a precision of 1e-7.
RATE_BOUNDS = (-0.99, 10.0)
_BISECTION_STEPS = 26

# A net sum of cash flows below this fraction of the gross sum is floating-point error and is treated as zero.
_RELATIVE_TOLERANCE = 1e-13


def _amounts() -> list[Column]:
    return [
        F.sum(F.col("qty") * F.col("buy_price")).alias("buy_amount"),
        F.sum(F.col("qty") * F.col("sell_price")).alias("sell_amount"),
    ]


def _gain() -> Column:
    # Sum the per-lot gains, because subtracting two 38-digit totals would lose a decimal place.
    return F.sum(F.col("qty") * (F.col("sell_price") - F.col("buy_price")))


def realized_gains(lots: DataFrame, short_term_days: int = DAYS_PER_YEAR) -> DataFrame:
    """Return exact totals of matched lots per instrument, year of sale and holding term."""
    term = F.when(
        F.datediff("sell_date", "buy_date") > short_term_days, "long"
    ).otherwise("short")
    return lots.groupBy(
        *INSTRUMENT_KEY,
        F.year("sell_date").alias("sell_year"),
        term.alias("holding_term"),
    ).agg(
        F.count("*").alias("lot_count"),
        F.sum("qty").alias("matched_qty"),
        *_amounts(),
        _gain().alias("gain"),
    )


def returns_by_security(lots: DataFrame) -> DataFrame:
    """Compute the realized return of each ISIN across all its matched lots."""
    totals = lots.groupBy("isin").agg(
        F.sum("qty").alias("matched_qty"), *_amounts(), _gain().alias("gain")
    )
    return_pct = F.try_divide(
        F.col("gain").cast("double") * 100, F.col("buy_amount").cast("double")
    )
    return totals.withColumn("return_pct", return_pct).drop("gain")


def returns_against_index(
    trades: DataFrame, quotes: DataFrame, benchmark: str = BENCHMARK
) -> DataFrame:
    """Compare each instrument's matched-lot proceeds with the result of investing the same cost in the index."""
    trade_dates = trades.select(
        F.lit(INDEX).alias("market"), F.lit(benchmark).alias("code"), "trade_date"
    )
    asof_quotes = asof_join_quotes(
        trade_dates.distinct(), "trade_date", filter_benchmark(quotes, benchmark)
    )
    # One row per date, so this is small enough to broadcast.
    index_levels = asof_quotes.select("trade_date", "nav").dropna()
    lots = fifo_match(trades).filter(F.col("buy_price") > 0)
    for side in ("buy", "sell"):
        lots = lots.join(
            F.broadcast(index_levels.toDF(f"{side}_date", f"{side}_level")),
            f"{side}_date",
        )
    index_growth = F.col("sell_level").cast("double") / F.col("buy_level").cast(
        "double"
    )
    index_amount = F.sum(
        (F.col("qty") * F.col("buy_price")).cast("double") * index_growth
    )
    totals = lots.groupBy(INSTRUMENT_KEY).agg(
        *_amounts(), index_amount.alias("index_amount")
    )
    return totals.withColumn(
        "wealth_ratio", F.col("sell_amount").cast("double") / F.col("index_amount")
    )


def money_weighted_returns(trades: DataFrame, quotes: DataFrame) -> DataFrame:
    """Compute each open position's annual internal rate of return (XIRR) from its cash flows and market value.

    Cash flows are netted per day first, so each position's array is bounded by the number of days rather than
    the number of trades. The rate is null unless the net future value changes sign between ``RATE_BOUNDS``.
    """
    cash_flow = F.struct(
        "trade_date", (-F.col("net_invested").cast("double")).alias("amount")
    )
    positions = (
        net_positions(trades, [*INSTRUMENT_KEY, "trade_date"])
        .groupBy(INSTRUMENT_KEY)
        .agg(
            F.sum("net_qty").cast(TOTAL_QUANTITY_TYPE).alias("net_qty"),
            F.max("trade_date").alias("last_trade_date"),
            F.sort_array(F.collect_list(cash_flow)).alias("flows"),
        )
        .filter(F.col("net_qty") > 0)
        .join(get_latest_prices(quotes), INSTRUMENT_KEY)
        .withColumn("end_date", F.greatest("last_trade_date", "quote_date"))
        .withColumn(
            "end_value", F.col("net_qty").cast("double") * F.col("nav").cast("double")
        )
    )
    terminal_flow = F.struct(
        F.col("end_date").alias("trade_date"), F.col("end_value").alias("amount")
    )
    cash_flows = F.transform(
        F.array_append("flows", terminal_flow),
        lambda flow: F.struct(
            flow.amount.alias("amount"),
            (F.datediff("end_date", flow.trade_date) / DAYS_PER_YEAR).alias("years"),
        ),
    )
    min_rate, max_rate = map(F.lit, RATE_BOUNDS)
    bracketed = positions.withColumn("flows", cash_flows).withColumns(
        {
            "low_sign": _future_value_sign(min_rate),
            "high_sign": _future_value_sign(max_rate),
        }
    )
    rate = F.when(F.col("low_sign") * F.col("high_sign") < 0, _bisect())
    return bracketed.select(
        *INSTRUMENT_KEY, "net_qty", "end_date", "end_value", rate.alias("annual_rate")
    )


def _future_value(rate: Column, gross: bool = False) -> Column:
    def add_compounded_flow(acc: Column, flow: Column) -> Column:
        return acc + (F.abs(flow.amount) if gross else flow.amount) * F.pow(
            1 + rate, flow.years
        )

    return F.aggregate("flows", F.lit(0.0), add_compounded_flow)


def _future_value_sign(rate: Column) -> Column:
    value = _future_value(rate)
    return F.when(
        F.abs(value) < _RELATIVE_TOLERANCE * _future_value(rate, gross=True), 0.0
    ).otherwise(F.signum(value))


def _bisect() -> Column:
    min_rate, max_rate = RATE_BOUNDS
    steps = [(max_rate - min_rate) / 2**n for n in range(1, _BISECTION_STEPS + 1)]

    def update_lower_bound(rate: Column, step: Column) -> Column:
        return F.when(
            F.signum(_future_value(rate + step)) == F.col("low_sign"), rate + step
        ).otherwise(rate)

    return (
        F.aggregate(F.lit(steps), F.lit(min_rate), update_lower_bound) + steps[-1] / 2
    )
