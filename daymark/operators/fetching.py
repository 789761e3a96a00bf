"""Incremental fetch planning. ``as_of`` is always passed in, never read from the system clock."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daymark.model import BSE, FUNDS, INDEX, MARKETS, NSE
from daymark.operators.revisions import REFETCH_DAYS
from daymark.operators.sessions import date_bounds, filter_trading_days

# The markets that publish one file per day. Funds are requested per fund house and date range.
DAILY_FILE_MARKETS = (INDEX, NSE, BSE)

# The lookback for a market without recent quotes, and the maximum date range per fund house request.
FIRST_LOAD_YEARS = 11
MONTHS_PER_REQUEST = 6
# The maximum number of days to catch up using daily files.
DAILY_CATCH_UP_DAYS = 183


def get_resume_window(as_of: date) -> tuple[date, date]:
    """Return the inclusive date range in which a stored quote lets its market resume: this year and last year."""
    return date(as_of.year - 1, 1, 1), date(as_of.year, 12, 31)


def resume_dates(
    quotes: DataFrame, as_of: date, overlap_days: int = REFETCH_DAYS
) -> DataFrame:
    """Return one row per market with the ``from_date`` of its next fetch and the ``span_days`` up to ``as_of``.

    A market resumes shortly before its ``last_date`` in the current or previous year, to pick up revisions.
    Without such a date it falls back to a full initial load.
    """
    is_recent = F.col("quote_date").between(*get_resume_window(as_of))
    last_dates = date_bounds(quotes.filter(is_recent & F.col("market").isin(*MARKETS)))
    markets = quotes.sparkSession.range(1).select(
        F.explode(F.lit(list(MARKETS))).alias("market")
    )
    initial_load_start = F.lit(date(as_of.year - FIRST_LOAD_YEARS, 1, 1))
    from_date = F.coalesce(F.date_sub("last_date", overlap_days), initial_load_start)
    span_days = F.greatest(F.datediff(F.lit(as_of), from_date) + 1, F.lit(0))
    return markets.join(F.broadcast(last_dates), "market", "left").select(
        "market",
        "last_date",
        from_date.alias("from_date"),
        span_days.alias("span_days"),
    )


def backfill_ranges(
    fund_houses: DataFrame, resume_points: DataFrame, as_of: date
) -> DataFrame:
    """Return the date ranges to request from each fund house: one, or calendar half-years after a long gap."""
    start = F.col("from_date")
    end = F.lit(as_of)
    half_start = F.col("half")
    first_half_start = F.make_date(
        F.year(start), F.when(F.month(start) <= 6, 1).otherwise(7), F.lit(1)
    )
    half_starts = F.sequence(
        first_half_start, end, F.make_ym_interval(months=F.lit(MONTHS_PER_REQUEST))
    )
    needs_split = F.add_months(start, MONTHS_PER_REQUEST) < end
    ranges = (
        resume_points.filter(start <= end)
        .withColumn("half", F.explode_outer(F.when(needs_split, half_starts)))
        .select(
            "market",
            F.greatest(half_start, start).alias("from_date"),
            F.least(
                F.date_sub(F.add_months(half_start, MONTHS_PER_REQUEST), 1), end
            ).alias("to_date"),
        )
    )
    # Safe to broadcast: at most two ranges per year for twelve years and four markets.
    return (
        fund_houses.select("market", "house_id")
        .distinct()
        .join(F.broadcast(ranges), "market")
        .drop("market")
    )


def exceeds_daily_catch_up_limit() -> Column:
    """Return a predicate on ``resume_dates`` for markets that have daily files but are too far behind to use them."""
    return F.col("market").isin(*DAILY_FILE_MARKETS) & (
        F.col("span_days") > DAILY_CATCH_UP_DAYS
    )


def range_requests(
    shares: DataFrame, fund_houses: DataFrame, resume_points: DataFrame, as_of: date
) -> DataFrame:
    """Return the ranges to request per ``source_id``: fund houses, and shares in markets past the catch-up limit."""
    codes = shares.select("market", F.col("code").alias("source_id")).distinct()
    stale_markets = resume_points.filter(exceeds_daily_catch_up_limit()).select(
        "market", "from_date", F.lit(as_of).alias("to_date")
    )
    funds = backfill_ranges(fund_houses, resume_points, as_of).select(
        F.lit(FUNDS), "house_id", "from_date", "to_date"
    )
    range_label = F.concat_ws(
        "_", *(F.date_format(name, "yyyyMMdd") for name in ("from_date", "to_date"))
    )
    file_name = F.concat_ws(".", "market", "source_id", range_label, F.lit("out"))
    return (
        codes.join(F.broadcast(stale_markets), "market")
        .union(funds)
        .withColumn("file_name", file_name)
    )


def missing_feed_days(
    resume_points: DataFrame, sessions: DataFrame, received: DataFrame, as_of: date
) -> DataFrame:
    """Return the market and date of each expected daily file that is not in ``received``.

    Index files determine the sessions, so they are expected every day. Exchange files are expected on sessions.
    """
    spans = resume_points.filter(
        F.col("market").isin(*DAILY_FILE_MARKETS) & (F.col("from_date") <= as_of)
    )
    days = spans.select(
        "market", F.explode(F.sequence("from_date", F.lit(as_of))).alias("quote_date")
    )
    is_index = F.col("market") == INDEX
    expected = days.filter(is_index).unionByName(
        filter_trading_days(days.filter(~is_index), sessions)
    )
    missing = expected.join(received, ["market", "quote_date"], "left_anti")
    return missing.withColumnRenamed("quote_date", "missing_date")
