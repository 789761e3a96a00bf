"""Jobs that write the request lists for a downloader."""

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daymark.model import INDEX, NSE
from daymark.operators.fetching import (
    DAILY_FILE_MARKETS,
    backfill_ranges,
    exceeds_daily_catch_up_limit,
    missing_feed_days,
    range_requests,
    resume_dates,
    get_resume_window,
)
from daymark.operators.revisions import REFETCH_DAYS
from daymark.operators.sessions import to_local_relation, session_dates
from daymark.runtime import cached, run_concurrently
from daymark.sources.lists import BSE_LISTING, BSE_SCRIP, ingest_fund_houses
from daymark.sources.prices import get_delivered_dates
from daymark.storage.warehouse import Warehouse


def plan_fetch(
    warehouse: Warehouse,
    price_lines: DataFrame,
    as_of: date,
    overlap_days: int = REFETCH_DAYS,
) -> DataFrame:
    """Write all requests needed to bring a new or existing warehouse up to ``as_of``, and return the range requests.

    Share markets that lag too far behind for daily files get a request per code in the stored lists. Indices have
    no such source. The ``markets_behind`` report lists all lagging markets with a ``can_catch_up`` flag.
    """
    archive, (since, until) = warehouse.raw_archive, get_resume_window(as_of)
    resume_points = to_local_relation(
        resume_dates(archive.read(since=since, until=until), as_of, overlap_days)
    )
    lagging_markets = resume_points.filter(exceeds_daily_catch_up_limit()).withColumn(
        "can_catch_up", F.col("market") != INDEX
    )
    shares = reduce(
        DataFrame.union,
        (
            warehouse.instrument_list(name).read()
            for name in (NSE, BSE_SCRIP, BSE_LISTING)
        ),
    )
    ranges = range_requests(shares, warehouse.fund_houses.read(), resume_points, as_of)
    daily_resume_points = resume_points.filter(~exceeds_daily_catch_up_limit())
    index_quotes = archive.read(market=INDEX)
    stored_ranges, *_ = run_concurrently(
        warehouse.spark,
        lambda: warehouse.table("requests/ranges").replace(ranges),
        lambda: warehouse.report("markets_behind").replace(lagging_markets),
        lambda: _store_daily_requests(
            warehouse, daily_resume_points, index_quotes, price_lines, as_of
        ),
    )
    return stored_ranges


def plan_fund_requests(
    warehouse: Warehouse,
    quotes: DataFrame,
    fund_house_pages: DataFrame,
    as_of: date,
    overlap_days: int = REFETCH_DAYS,
) -> DataFrame:
    """Write the date ranges to request from each fund house."""
    ranges = backfill_ranges(
        ingest_fund_houses(fund_house_pages),
        resume_dates(quotes, as_of, overlap_days),
        as_of,
    )
    return warehouse.table("requests/fund_ranges").replace(ranges)


def plan_daily_requests(
    warehouse: Warehouse,
    quotes: DataFrame,
    price_lines: DataFrame,
    as_of: date,
    overlap_days: int = REFETCH_DAYS,
) -> DataFrame:
    """Write the markets and dates whose daily files are due but missing from ``price_lines``."""
    return _store_daily_requests(
        warehouse, resume_dates(quotes, as_of, overlap_days), quotes, price_lines, as_of
    )


def _store_daily_requests(
    warehouse: Warehouse,
    resume_points: DataFrame,
    quotes: DataFrame,
    price_lines: DataFrame,
    as_of: date,
) -> DataFrame:
    with cached(
        get_delivered_dates(price_lines, DAILY_FILE_MARKETS)
    ) as delivered_dates:
        missing_dates = missing_feed_days(
            resume_points,
            session_dates(quotes, delivered_dates),
            delivered_dates,
            as_of,
        )
        return warehouse.table("requests/daily_files").replace(missing_dates)
