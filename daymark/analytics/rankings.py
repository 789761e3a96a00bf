"""Performance rankings and snapshots of recent prices."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daymark.analytics.returns import session_prices
from daymark.functions.numbers import from_ticks, percent_change, percent_ticks
from daymark.model import INSTRUMENT_KEY, PERCENT_TYPE
from daymark.operators.master import select_growth_funds
from daymark.operators.ordered import LAST_NON_NULL, SUM, OrderedGroups
from daymark.operators.pruning import DEFAULT_RULES
from daymark.operators.sessions import last_n_sessions, filter_since_first_session
from daymark.storage.scratch import materialize

# Approximate number of trading sessions in a month, a quarter and a year.
TRAILING_SESSIONS = (20, 60, 250)

# Default number of sessions in a snapshot.
RECENT_SESSIONS = 5


def top_movers(returns: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the top gainers and losers per market and session, breaking ties by code."""
    change = F.col("change")
    moves = returns.withColumn("change", percent_ticks(F.col("prev_nav"), F.col("nav")))
    moves = moves.withColumn(
        "direction", F.when(change > 0, "up").when(change < 0, "down")
    )
    partition_cols = ["market", "quote_date", "direction"]
    # Spark applies the rank limit per task before the shuffle, so no task sorts all rows for a market and date.
    rank = F.row_number().over(
        Window.partitionBy(partition_cols).orderBy(F.abs(change).desc(), "code")
    )
    top_moves = (
        moves.withColumn("place", rank)
        .filter(F.col("place") <= top_n)
        .filter(change != 0)
    )
    return top_moves.select(
        *partition_cols,
        "place",
        "code",
        from_ticks(change, PERCENT_TYPE).alias("change_pct"),
    )


def recent_snapshot(
    quotes: DataFrame,
    master: DataFrame,
    numbered_sessions: DataFrame,
    sessions: int = RECENT_SESSIONS,
) -> DataFrame:
    """Pivot each listed instrument's closes for the most recent sessions into columns, with ``nav_1`` the latest."""
    navs = [
        F.max(F.when(F.col("seq") == seq, F.col("nav"))).alias(f"nav_{seq}")
        for seq in range(1, sessions + 1)
    ]
    recent_sessions = last_n_sessions(numbered_sessions, sessions)
    closes = (
        session_prices(
            filter_since_first_session(quotes, recent_sessions), recent_sessions
        )
        .groupBy(INSTRUMENT_KEY)
        .agg(*navs, F.sum("volume").alias("volume_sum"))
        .withColumn(
            "change_pct", percent_change(F.col(f"nav_{sessions}"), F.col("nav_1"))
        )
    )
    return master.select(*INSTRUMENT_KEY, "inst_name").join(closes, INSTRUMENT_KEY)


def growth_fund_ranking(quotes: DataFrame, master: DataFrame) -> DataFrame:
    """Compute trailing returns for recently quoted growth funds and rank them by trailing quarterly return."""

    def price_as_of(seq: int) -> Column:
        return F.min_by("nav", F.when(F.col("seq") >= seq, F.col("seq")))

    return_cols = (
        from_ticks(
            percent_ticks(price_as_of(period + 1), price_as_of(1)), PERCENT_TYPE
        ).alias(f"pct_{period}")
        for period in TRAILING_SESSIONS
    )
    trailing_returns = (
        session_prices(quotes)
        .groupBy(INSTRUMENT_KEY)
        .agg(
            F.min("seq").alias("newest_seq"), price_as_of(1).alias("nav"), *return_cols
        )
        .filter(F.col("newest_seq") <= DEFAULT_RULES.stale_sessions)
        .drop("newest_seq")
    )
    funds = (
        select_growth_funds(master)
        .select(*INSTRUMENT_KEY, "inst_name")
        .join(trailing_returns, INSTRUMENT_KEY)
    )
    return _with_rank(materialize(funds, "trailing-returns"), "pct_60").drop("market")


def _with_rank(df: DataFrame, score_col: str) -> DataFrame:
    """Rank rows within each market by descending ``score_col``. Ties share a rank; null scores get a null rank."""
    row_number = F.coalesce("ahead", F.lit(0)) + 1
    rank_if_new_score = F.when(
        ~F.col(score_col).eqNullSafe(F.col("previous")), row_number
    )
    with_sort_keys = df.withColumns(
        {"unscored": F.col(score_col).isNull(), "deficit": -F.col(score_col)}
    )
    ranked = (
        OrderedGroups.of(with_sort_keys, ["market"], ["unscored", "deficit", "code"])
        .preceding(SUM, ahead=F.lit(1))
        .preceding(LAST_NON_NULL, previous=F.col(score_col))
        .preceding(LAST_NON_NULL, shared_place=rank_if_new_score)
        .rows()
    )
    rank = F.when(~F.col("unscored"), F.coalesce(rank_if_new_score, "shared_place"))
    return ranked.select(*df.columns, rank.alias("place"))
