"""Tests for lot matching, average cost and rates of return."""

import random
from datetime import date, timedelta
from decimal import Decimal

import pytest

from daymark.model import TRADE_TYPES
from daymark.operators import booking
from daymark.operators.lots import fifo_match, matched_lots
from tests.brute_force import (
    compute_running_average_cost,
    match_fifo_lots,
    trades_by_instrument,
)
from tests.support import (
    QUERIES,
    assert_rows_equal,
    day,
    make_df,
    quote,
    run_sql,
    make_trades_df,
    values,
    write_inputs,
)


@pytest.mark.parametrize(
    ("deals", "expected"),
    [
        pytest.param(
            [
                ("Buy", 10, 100, 22),
                ("Buy", 5, 120, 23),
                ("Sell", 12, 150, 24),
                ("Sell", 3, 90, 25),
            ],
            [(24, 2, 25), (24, 10, 50), (25, 3, -25)],
            id="lots are split",
        ),
        pytest.param(
            [("Sell", 2, 110, 22), ("Buy", 2, 100, 22)],
            [(22, 2, 10)],
            id="a same-day buy counts",
        ),
        pytest.param(
            [
                ("Buy", 5, 100, 22),
                ("Sell", 8, 110, 23),
                ("Buy", 4, 50, 24),
                ("Sell", 4, 60, 25),
            ],
            [(23, 5, 10), (25, 4, 20)],
            id="an excess never takes later buys",
        ),
        pytest.param(
            [("Buy", 1, 0, 22), ("Sell", 1, 5, 23)],
            [(23, 1, None)],
            id="free shares have no return",
        ),
    ],
)
def test_fifo_match_returns_expected_lots(spark, deals, expected):
    assert (
        values(
            fifo_match(make_trades_df(spark, *deals)), "sell_date", "qty", "return_pct"
        )
        == expected
    )


def check_against_brute_force(spark, input_dir):
    trades = trades_by_instrument(input_dir)
    assert_rows_equal(
        QUERIES["fifo_lot_returns"](spark, input_dir), match_fifo_lots(trades)
    )
    assert_rows_equal(
        QUERIES["average_cost_basis"](spark, input_dir),
        compute_running_average_cost(trades),
    )
    booking_order_lots = match_fifo_lots(trades_by_instrument(input_dir, "trade_id"))
    assert_rows_equal(
        QUERIES["stream_fifo_returns"](spark, input_dir),
        booking_order_lots.drop_columns("buy_date"),
    )


def test_sample_trades_match_brute_force(spark, sample_dir):
    check_against_brute_force(spark, sample_dir)


@pytest.mark.usefixtures("any_size")
def test_edge_case_trades_match_brute_force(spark, awkward_dir):
    check_against_brute_force(spark, awkward_dir)


@pytest.mark.usefixtures("any_size")
def test_quantities_that_overflow_int64_stay_exact(spark, tmp_path):
    max_qty = Decimal("99999999999999.9999")
    trade_specs = [("Buy", max_qty)] * 30 + [("Sell", max_qty - Decimal("0.0001"))] * 25
    trades = [
        (n, None, "nse", "A", None, side, qty, n + 1, day(1))
        for n, (side, qty) in enumerate(trade_specs)
    ]
    check_against_brute_force(spark, write_inputs(tmp_path, {"trades": trades}))


@pytest.fixture
def walks(monkeypatch) -> list[list]:
    """Record the instrument codes of the trades sent to each sequential matching pass in Python."""
    codes_per_call = []
    original_draws = booking._draws

    def spy(steps):
        codes_per_call.append(
            [
                code
                for (code,) in steps.dropna(subset="trade_id").select("code").collect()
            ]
        )
        return original_draws(steps)

    monkeypatch.setattr(booking, "_draws", spy)
    return codes_per_call


def test_only_instruments_with_late_bookings_are_matched_in_python(spark, walks):
    trade_specs = [
        ("ORDERLY", "Buy", 1),
        ("ORDERLY", "Sell", 3),
        ("ORDERLY", "Sell", 2),
    ]
    trade_specs += [("LATE", "Buy", 5), ("LATE", "Buy", 1), ("LATE", "Sell", 6)]
    rows = [
        (n, None, "nse", code, None, side, 1, 10, day(day_no))
        for n, (code, side, day_no) in enumerate(trade_specs)
    ]
    trades = make_df(spark, TRADE_TYPES, rows)
    ledger = booking.build_booking_order_ledger(
        trades.select(booking.LOT_COLUMNS).limit(0), trades
    )
    assert values(matched_lots(ledger), "sell_id", "buy_id") == [(1, 0), (5, 4)]
    assert walks == [["LATE"] * 3]


@pytest.mark.usefixtures("as_if_huge")
def test_late_bookings_near_zero_position_match_brute_force(spark, tmp_path, walks):
    rng, trades = random.Random(1), []
    for trade_id in range(6000):
        code, side = (
            ("ONLYSOLD", "Sell")
            if trade_id % 3 == 0
            else ("BUSY", rng.choice(["Buy", "Sell"]))
        )
        trade_date = day(1) + timedelta(
            trade_id // 60 - rng.choice([0, 0, 0, 0, 1, 2, 5])
        )
        trades.append(
            (
                trade_id,
                None,
                "nse",
                code,
                None,
                side,
                rng.randint(1, 99),
                10,
                trade_date,
            )
        )
    for trade_id, side, trade_date in [
        (6000, "Buy", date(2019, 1, 1)),
        (6001, "Sell", day(1)),
    ]:
        trades.append(
            (trade_id, None, "nse", "ONLYSOLD", None, side, 1, 10, trade_date)
        )
    input_dir = write_inputs(tmp_path, {"trades": trades})
    expected = match_fifo_lots(
        trades_by_instrument(input_dir, "trade_id")
    ).drop_columns("buy_date")
    assert_rows_equal(QUERIES["stream_fifo_returns"](spark, input_dir), expected)
    assert (
        2000 < sum(codes.count("ONLYSOLD") for codes in walks) < 2100
    ), "blocks whose stock stands are walked once"


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_money_weighted_rates_are_roots_of_cash_flow_future_value(
    spark, request, tables
):
    input_dir = request.getfixturevalue(tables)
    quotes = run_sql(
        "FROM quote_history WHERE nav > 0 ORDER BY quote_date", input_dir
    ).to_pylist()
    latest_quotes = {(row["market"], row["code"]): row for row in quotes}
    results = {
        (row.market, row.code): row
        for row in QUERIES["money_weighted_return"](spark, input_dir).collect()
    }
    assert any(row.annual_rate is not None for row in results.values())

    for key, trades in trades_by_instrument(input_dir).items():
        net_qty = sum(trade["signed_qty"] for trade in trades)
        if net_qty <= 0 or key not in latest_quotes:
            continue
        row, end_date = results.pop(key), max(
            latest_quotes[key]["quote_date"], trades[-1]["trade_date"]
        )
        end_value = net_qty * latest_quotes[key]["nav"]
        assert (row.net_qty, row.end_date, row.end_value) == (
            net_qty,
            end_date,
            pytest.approx(float(end_value)),
        )
        cash_flows = [
            (
                -trade["signed_qty"] * trade["price"],
                (end_date - trade["trade_date"]).days,
            )
            for trade in trades
        ]
        cash_flows.append((end_value, 0))
        if future_value(cash_flows, -0.99) * future_value(cash_flows, 10) < 0:
            assert (
                future_value(cash_flows, row.annual_rate - 1e-6)
                * future_value(cash_flows, row.annual_rate + 1e-6)
                <= 0
            )
        else:
            assert row.annual_rate is None
    assert not results


def future_value(cash_flows, rate):
    return sum(
        float(amount) * (1 + rate) ** (days / 365) for amount, days in cash_flows
    )


def test_rate_is_null_at_search_bounds_or_for_zero_holding_period(spark, tmp_path):
    navs = {"TENTH": 110, "TOP": 1100, "BOTTOM": 1, "TODAY": 100}
    buy_dates = {code: day(1) if code == "TODAY" else date(2017, 1, 1) for code in navs}
    tables = {
        "quote_history": [quote("nse", code, 1, nav) for code, nav in navs.items()],
        "trades": [
            (n, None, "nse", code, None, "Buy", 0.3, 100, buy_dates[code])
            for n, code in enumerate(navs)
        ],
    }
    rates = QUERIES["money_weighted_return"](spark, write_inputs(tmp_path, tables))
    expected = dict.fromkeys(navs) | {"TENTH": pytest.approx(0.1, abs=1e-6)}
    assert dict(values(rates, "code", "annual_rate")) == expected
