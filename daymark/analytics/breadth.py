"""Market breadth: how many instruments participate in a market move."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daymark.analytics.returns import session_prices
from daymark.functions.numbers import to_ticks
from daymark.model import INSTRUMENT_KEY, QUOTE_KEY


def market_breadth(quotes: DataFrame, lookback_days: int = 364) -> DataFrame:
    """Count advances and declines against the previous session, and new highs and lows, per market and session.

    A new high exceeds all of the instrument's closes in the preceding ``lookback_days`` and requires at least one.
    ``advance_line`` is the cumulative sum of advances minus declines. No metric depends on future quotes.
    """
    price = F.col("price")
    instrument_window = Window.partitionBy(INSTRUMENT_KEY).orderBy("day_no")
    lookback_window = instrument_window.rangeBetween(-lookback_days, -1)
    with_prior_prices = (
        session_prices(quotes)
        .select(
            *QUOTE_KEY,
            "seq",
            F.unix_date("quote_date").alias("day_no"),
            to_ticks(F.col("nav")).alias("price")
        )
        .withColumns(
            {
                "previous": F.when(
                    F.lag("seq").over(instrument_window) == F.col("seq") + 1,
                    F.lag(price).over(instrument_window),
                ),
                "high": F.max(price).over(lookback_window),
                "low": F.min(price).over(lookback_window),
            }
        )
    )
    counts = with_prior_prices.groupBy("market", "quote_date").agg(
        F.count("*").alias("quote_count"),
        F.count_if(price > F.col("previous")).alias("advances"),
        F.count_if(price < F.col("previous")).alias("declines"),
        F.count_if(price == F.col("previous")).alias("unchanged"),
        F.count_if(price > F.col("high")).alias("new_highs"),
        F.count_if(price < F.col("low")).alias("new_lows"),
    )
    cumulative_window = Window.partitionBy("market").orderBy("quote_date")
    return counts.withColumn(
        "advance_line",
        F.sum(F.col("advances") - F.col("declines")).over(cumulative_window),
    )
