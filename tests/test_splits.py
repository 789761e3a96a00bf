"""Tests for lot matching and backtests across stock splits."""

from datetime import date

import pytest

from daymark.plans.portfolio import match_split_adjusted_lots
from daymark.queries.markets_sql import CONFIRMED_SPLITS
from daymark.sources.inputs import read_inputs
from tests.brute_force import restate_a_queue, trades_by_instrument
from tests.support import (
    QUERIES,
    assert_rows_equal,
    day,
    quote,
    run_sql,
    values,
    write_inputs,
)


def assert_lots_match_reference(warehouse, input_dir: str):
    inputs = read_inputs(
        warehouse.spark, input_dir, "trades", "quote_history", "corporate_actions"
    )
    matched_lots = match_split_adjusted_lots(warehouse, *inputs)
    expected = restate_a_queue(
        trades_by_instrument(input_dir),
        run_sql(CONFIRMED_SPLITS, input_dir).to_pylist(),
    )
    assert_rows_equal(matched_lots, expected[0])
    assert_rows_equal(warehouse.table("split_lots/open").read(), expected[1])
    return matched_lots


def write_single_share_inputs(
    input_dir, navs: dict[int, float], splits: list[tuple], trades: list[tuple]
) -> str:
    """Write input tables from closes by day, splits (day, *share counts) and trades (side, quantity, price, day)."""
    instrument = ("nse", "A")
    tables = {
        "quote_history": [
            quote(*instrument, *day_and_nav) for day_and_nav in navs.items()
        ],
        "corporate_actions": [
            (n, *instrument, day(day_no), *ratio, "announced")
            for n, (day_no, *ratio) in enumerate(splits)
        ],
        "trades": [
            (n, "bank", *instrument, None, *trade, day(day_no))
            for n, (*trade, day_no) in enumerate(trades, start=1)
        ],
    }
    return write_inputs(input_dir, tables)


def test_sample_lots_match_split_adjusted_fifo_reference(warehouse, sample_dir):
    assert (
        not assert_lots_match_reference(warehouse, sample_dir)
        .filter("split_factor <> 1")
        .isEmpty()
    )


@pytest.mark.usefixtures("any_size")
def test_fractional_splits_leave_no_residual_and_use_their_own_ex_dates(
    warehouse, tmp_path
):
    navs = {1: 90, 8: 135, 9: 135}
    splits = [(3, 3, 1), (6, 1, 2), (9, 1, 10)]
    trades = [
        *[("Buy", 1, 90, 2)] * 3,
        ("Buy", 0.0001, 90, 2),
        ("Buy", 2, 0, 3),
        ("Sell", 1, 297, 3),
        ("Sell", 1, 9, 9),
    ]
    matched_lots = assert_lots_match_reference(
        warehouse, write_single_share_inputs(tmp_path, navs, splits, trades)
    )
    assert values(matched_lots, "sell_id", "buy_id", "split_factor") == [
        *((6, buy_id, 1 / 3) for buy_id in (1, 2, 3)),
        (7, 4, 2 / 3),
        (7, 5, 2),
    ]


def test_share_counts_beyond_exact_precision_stay_accurate(warehouse, tmp_path):
    navs = {day_no: 1024 / 2**day_no for day_no in range(1, 6)}
    splits = [(day_no, 10**18 + day_no, 2 * 10**18 + 1) for day_no in range(2, 6)]
    trades = [("Buy", 10**13, 500, 1), ("Buy", 7, 100, 3), ("Sell", 3, 40, 5)]
    assert_lots_match_reference(
        warehouse, write_single_share_inputs(tmp_path, navs, splits, trades)
    )


def test_backtest_adjusts_for_splits_and_decimal_shifts_and_keeps_delisted_instruments(
    spark, tmp_path
):
    monthly_navs = {
        ("idx", "BROAD50"): [100, 100, 100, 100, 110, 99],
        ("nse", "SPLIT"): [100, 110, 60, 70, 84, 84],
        ("nse", "GONE"): [100, 100, 100, 110],
        ("nse", "YOUNG"): [None, 10, 10, 10, 10, 12],
        ("mf", "SHIFTED"): [10, 10, 10, 10, 100, 120],
    }
    quotes = [
        quote(*instrument, 1, nav, quote_date=date(2018, month, 28))
        for instrument, navs in monthly_navs.items()
        for month, nav in enumerate(navs, start=1)
        if nav
    ]
    split = (1, "nse", "SPLIT", date(2018, 3, 1), 1, 2, "announced")
    input_dir = write_inputs(
        tmp_path, {"quote_history": quotes, "corporate_actions": [split]}
    )
    actual = values(QUERIES["backtest_momentum"](spark, input_dir))
    assert [
        (market, period.month, *(round(value, 9) for value in rest))
        for market, period, *rest in actual
    ] == [
        ("mf", 4, 1, 1, 1, 1.1, 1),
        ("mf", 5, 1, 1, 1.2, 0.9, 1.2),
        ("nse", 4, 1, 1, 1.2, 1.1, 1.2),
        ("nse", 4, 3, 1, 1, 1.1, 1),
        ("nse", 5, 1, 1, 1, 0.9, 1.2),
        ("nse", 5, 3, 1, 1.2, 0.9, 1.2),
    ]
