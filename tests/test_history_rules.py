"""Example-based tests for the trading calendar, gap fills, revisions, price repairs and fetch planning."""

from datetime import date

import pytest

from daymark.analytics.versions import quotes_as_of_run, quote_versions
from daymark.operators.cleaning import clean_quotes
from daymark.operators.fetching import backfill_ranges, resume_dates
from daymark.operators.gaps import compute_gap_fills, find_gaps, with_fill_flag
from daymark.operators.revisions import get_latest_quotes
from daymark.operators.sessions import (
    build_calendar,
    build_numbered_sessions,
    session_dates,
)
from daymark.plans.archive import apply_runs, run_initial_load
from tests.support import day, make_df, make_index_quotes, quote, make_quotes_df, values

SESSIONS = (22, 23, 24, 25, 29)


def test_calendar_numbers_sessions_newest_first(spark):
    quotes = make_quotes_df(
        spark, [*make_index_quotes(*SESSIONS), quote("mf", "A", 27, 10)]
    )
    session_numbers = dict(values(build_calendar(build_numbered_sessions(quotes))))
    assert session_numbers == {
        22: 5,
        23: 4,
        24: 3,
        25: 2,
        26: None,
        27: None,
        28: None,
        29: 1,
    }


def test_gaps_are_forward_filled_from_latest_prior_quote(spark):
    history = make_quotes_df(
        spark,
        [
            *make_index_quotes(*SESSIONS),
            quote("nse", "ABSENT", 2, 7),
            quote("nse", "OLD", 2, 8),
        ],
    )
    increment = make_quotes_df(
        spark,
        [
            quote("nse", "A", 22, 10, open_px=9, volume=5),
            quote("nse", "A", 24, 11),
            quote("nse", "LATE", 25, 20),
            quote("nse", "OLD", 23, 9),
        ],
    )
    sessions = session_dates(history)
    fills = compute_gap_fills(history, increment, sessions)
    assert values(
        fills, "code", "quote_date", "open_px", "nav", "volume", "source_date"
    ) == [
        ("A", 23, 9, 10, 0, 22),
        ("A", 25, None, 11, 0, 24),
        ("OLD", 22, None, 8, 0, 2),
        ("OLD", 24, None, 9, 0, 23),
        ("OLD", 25, None, 9, 0, 23),
    ]
    unfillable = find_gaps(history, increment, sessions).subtract(
        fills.select("market", "code", "quote_date")
    )
    assert values(unfillable, "code", "quote_date") == [
        ("LATE", 22),
        ("LATE", 23),
        ("LATE", 24),
    ]


def test_fill_ignores_source_revision_but_is_replaced_by_real_quote(spark, warehouse):
    run_initial_load(warehouse, make_quotes_df(spark, make_index_quotes(*SESSIONS)))
    rows_by_run = {
        1: [("A", 22, 10), ("B", 24, 1)],
        2: [("A", 22, 11), ("B", 25, 1)],
        3: [("A", 23, 12)],
    }
    rows = [
        quote("nse", *row, run_no=run_no)
        for run_no, run_rows in rows_by_run.items()
        for row in run_rows
    ]
    apply_runs(warehouse, make_quotes_df(spark, rows))
    archived_quotes = with_fill_flag(warehouse.processed_archive.read()).filter(
        "code = 'A'"
    )
    assert values(archived_quotes, "quote_date", "nav", "is_filled") == [
        (22, 11, False),
        (23, 12, False),
        (24, 10, True),
        (25, 10, True),
    ]
    assert values(warehouse.run_fills.read(), "run_no", "quote_date") == [
        (1, 23),
        (1, 24),
        (2, 25),
    ]


def test_deduplication_prefers_latest_run_then_highest_volume(spark):
    duplicates = [(1, 900, 30), (2, None, 20), (2, 5, 10), (2, 5, 9)]
    rows = [
        quote("nse", "A", 22, nav, run_no=run_no, volume=volume)
        for run_no, volume, nav in duplicates
    ]
    assert values(
        get_latest_quotes(make_quotes_df(spark, rows)), "run_no", "volume", "nav"
    ) == [(2, 5, 10)]


def test_history_can_be_queried_as_of_any_run(spark):
    history = make_quotes_df(spark, [quote("nse", "A", 22, 10)])
    incoming_rows = [
        quote("nse", "A", 22, nav, run_no=run_no)
        for run_no, nav in {1: 10, 2: 11, 4: 10}.items()
    ]
    versions = quote_versions(history, make_quotes_df(spark, incoming_rows))
    assert values(versions, "version_no", "from_run", "to_run") == [
        (1, 0, 2),
        (2, 2, 4),
        (3, 4, None),
    ]
    assert [
        values(quotes_as_of_run(versions, run_no), "nav") for run_no in (1, 3, 4)
    ] == [[(10,)], [(11,)], [(10,)]]


def test_decimal_shifts_are_repaired(spark):
    cases = {
        (10, 100.1, 100.2): [10, 10.01, 10.02],
        (10, 70): [10, 70],
        (10, 104): [10, 10.4],
        (10, 105): [10, 1.05],
        (10, 1000): [10, 10],
        (10, 100, 1000): [10, 10, 10],
        (10, 100, 10): [10, 10, 1],
        (10, 0, 100): [10, 100],
    }
    rows = [
        quote("mf", str(navs), day_no, nav)
        for navs in cases
        for day_no, nav in zip(SESSIONS, navs)
    ]
    quotes = make_quotes_df(spark, [*rows, *make_index_quotes(*SESSIONS)])
    cleaned = values(
        clean_quotes(quotes, build_numbered_sessions(quotes)),
        "code",
        "quote_date",
        "nav",
    )
    assert {
        navs: [nav for code, _, nav in cleaned if code == str(navs)] for navs in cases
    } == cases


def test_decimal_shift_repair_applies_to_weekend_navs_but_not_equities(spark):
    price_series = [(25, 10), (27, 100), (29, 101)]
    rows = [
        quote(market, "A", *point) for market in ("mf", "nse") for point in price_series
    ]
    quotes = make_quotes_df(spark, [*rows, *make_index_quotes(*SESSIONS)])
    cleaned = clean_quotes(quotes, build_numbered_sessions(quotes)).filter("code = 'A'")
    assert [nav for *_, nav in values(cleaned, "market", "quote_date", "nav")] == [
        10,
        10,
        10.1,
        10,
        100,
        101,
    ]


def test_market_without_recent_quotes_resumes_from_default_start_date(spark):
    quotes = make_quotes_df(
        spark,
        [
            quote("nse", "A", 22, 1),
            quote("bse", "A", 1, 1, quote_date=date(2016, 12, 31)),
        ],
    )
    start_dates = {
        row.market: row.from_date for row in resume_dates(quotes, day(25)).collect()
    }
    assert start_dates == {
        "nse": day(19),
        **dict.fromkeys(["idx", "bse", "mf"], date(2007, 1, 1)),
    }


@pytest.mark.parametrize(
    ("as_of", "expected"),
    [
        ("2018-01-18", []),
        ("2018-07-19", [("2018-01-19", "2018-07-19")]),
        ("2018-07-20", [("2018-01-19", "2018-06-30"), ("2018-07-01", "2018-07-20")]),
        (
            "2019-01-01",
            [
                ("2018-01-19", "2018-06-30"),
                ("2018-07-01", "2018-12-31"),
                ("2019-01-01",) * 2,
            ],
        ),
    ],
)
def test_long_backfills_are_split_into_half_year_ranges(spark, as_of, expected):
    as_of = date.fromisoformat(as_of)
    fund_houses = make_df(
        spark, {"market": "string", "house_id": "string"}, [("mf", "7"), ("mf", "7")]
    )
    ranges = backfill_ranges(
        fund_houses,
        resume_dates(make_quotes_df(spark, [quote("mf", "A", 22, 1)]), as_of),
        as_of,
    )
    assert (
        sorted((str(row.from_date), str(row.to_date)) for row in ranges.collect())
        == expected
    )
