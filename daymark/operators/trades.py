"""Trade normalization against the instrument master, and trade aggregates."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daymark.model import (
    BSE,
    BUY,
    INSTRUMENT_KEY,
    NSE,
    PRICE_TYPE,
    SELL,
    TOTAL_QUANTITY_TYPE,
)
from daymark.operators.master import filter_known_isins
from daymark.operators.ordered import MIN, SUM, OrderedGroups
from daymark.operators.skew import lookup_join

POSITION_KEY = ["channel", *INSTRUMENT_KEY]
UNKNOWN_CHANNEL = "unknown"

# The price booked for shares that have a zero price on a statement.
NOMINAL_PRICE = Decimal(10)


def resolve_isin(trades: DataFrame, master: DataFrame) -> DataFrame:
    """Fill null ISINs by code lookup and record the source of each in ``isin_source``.

    One broker identifies shares by BSE code wherever they were traded, so BSE listings take precedence
    over NSE listings regardless of the trade's market.
    """
    exchanges = (BSE, NSE)
    isins_by_code = (
        filter_known_isins(master.filter(F.col("market").isin(*exchanges)))
        .groupBy("code")
        .agg(
            *(
                F.min(F.when(F.col("market") == name, F.col("isin"))).alias(name)
                for name in exchanges
            )
        )
    )
    sources = {"own": F.col("isin"), **{name: F.col(name) for name in exchanges}}
    isin_source = F.coalesce(
        *(F.when(isin.isNotNull(), name) for name, isin in sources.items()),
        F.lit("none")
    )
    joined = lookup_join(trades, isins_by_code, ["code"])
    return joined.withColumns(
        {"isin": F.coalesce(*sources.values()), "isin_source": isin_source}
    ).select(*trades.columns, "isin_source")


def canonicalize_code(trades: DataFrame, master: DataFrame) -> DataFrame:
    """Use the master's smallest code for each trade's market and ISIN, flagging matches in ``is_matched``."""
    join_keys = ["market", "isin"]
    canonical_codes = (
        filter_known_isins(master)
        .groupBy(join_keys)
        .agg(F.min("code").alias("listed_code"))
    )
    joined = lookup_join(trades, canonical_codes, join_keys).withColumn(
        "code", F.coalesce("listed_code", "code")
    )
    return joined.select(
        *trades.columns, F.col("listed_code").isNotNull().alias("is_matched")
    )


def resolve_identifiers(trades: DataFrame, master: DataFrame) -> DataFrame:
    """Resolve ISINs and then codes, keeping the original as ``old_code``. No trade is dropped or duplicated."""
    return canonicalize_code(
        resolve_isin(trades.withColumn("old_code", F.col("code")), master), master
    )


def replace_zero_prices(trades: DataFrame, price: Decimal = NOMINAL_PRICE) -> DataFrame:
    original_price = F.col("price")
    return trades.withColumn(
        "price",
        F.when(original_price == 0, F.lit(price).cast(PRICE_TYPE)).otherwise(
            original_price
        ),
    )


def filter_valid_trades(
    trades: DataFrame, keys: Sequence[str] = INSTRUMENT_KEY
) -> DataFrame:
    """Keep buys and sells with a positive quantity and non-null ``keys``, price and date."""
    complete_trades = trades.dropna(subset=[*keys, "price", "trade_date"])
    return complete_trades.filter((F.col("qty") > 0) & F.col("side").isin(BUY, SELL))


def signed_qty() -> Column:
    """Return the signed quantity of a valid trade: positive for buys, negative for sells."""
    return F.when(F.col("side") == BUY, F.col("qty")).otherwise(-F.col("qty"))


def net_positions(
    trades: DataFrame, group_keys: Sequence[str] = POSITION_KEY
) -> DataFrame:
    """Aggregate valid trades into net positions (buys minus sells). Supports batch and streaming input."""
    return (
        filter_valid_trades(trades)
        .fillna({"channel": UNKNOWN_CHANNEL})
        .groupBy(*group_keys)
        .agg(
            F.count("*").alias("trade_count"),
            F.sum(signed_qty()).alias("net_qty"),
            F.sum(signed_qty() * F.col("price")).alias("net_invested"),
            F.max("trade_date").alias("last_trade_date"),
        )
    )


def control_totals(trades: DataFrame) -> DataFrame:
    """Compute counts and quantities of all trades per channel and instrument, to reconcile against statements."""

    def sum_quantity(side: str) -> Column:
        return F.coalesce(
            F.sum(F.when(F.col("side") == side, F.col("qty"))),
            F.lit(0).cast(TOTAL_QUANTITY_TYPE),
        )

    return trades.groupBy(POSITION_KEY).agg(
        F.count("*").alias("trade_count"),
        F.count_if(F.col("isin").isNull()).alias("no_isin"),
        F.count_if(F.col("price") == 0).alias("zero_priced"),
        sum_quantity(BUY).alias("buy_qty"),
        sum_quantity(SELL).alias("sell_qty"),
    )


def repeated_trades(trades: DataFrame) -> DataFrame:
    """Return trades that duplicate an earlier one, ignoring id and ISIN, along with the original's id."""
    match_keys = ["channel", *INSTRUMENT_KEY, "side", "qty", "price", "trade_date"]
    # The hash only speeds up the sort; equality is determined by the key columns themselves.
    hashed = trades.select(
        "trade_id", *match_keys, F.xxhash64(*match_keys).alias("terms_hash")
    )
    groups = OrderedGroups.of(hashed, [*match_keys, "terms_hash"], ["trade_id"])
    with_group_stats = (
        groups.overall(MIN, first_trade_id=F.col("trade_id"))
        .overall(SUM, group_size=F.lit(1))
        .rows()
    )
    return with_group_stats.filter(F.col("trade_id") != F.col("first_trade_id")).drop(
        *match_keys, "terms_hash"
    )
