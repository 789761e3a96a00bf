"""Brute-force reference implementations of lot accounting, used to verify the distributed versions."""

from collections import defaultdict
from fractions import Fraction

import pyarrow as pa

from daymark.queries.shared_sql import USABLE_TRADES
from tests.support import run_sql


def trades_by_instrument(
    data_dir: str, order_by: str = "trade_date, side, trade_id"
) -> dict[tuple, list[dict]]:
    grouped = defaultdict(list)
    for trade in run_sql(f"{USABLE_TRADES} ORDER BY {order_by}", data_dir).to_pylist():
        grouped[trade["market"], trade["code"]].append(trade)
    return grouped


def match_fifo_lots(trades: dict[tuple, list[dict]]) -> pa.Table:
    """Process each instrument's trades in input order, matching each sell to the oldest lots dated on or before it."""
    matches = []
    for (market, code), instrument_trades in trades.items():
        lots = []
        for trade in map(dict, instrument_trades):
            if trade["side"] == "Buy":
                lots.append(trade)
                continue
            lots = sorted(
                (lot for lot in lots if lot["qty"]),
                key=lambda lot: (lot["trade_date"], lot["trade_id"]),
            )
            for lot in lots:
                if not trade["qty"] or lot["trade_date"] > trade["trade_date"]:
                    break
                qty = min(lot["qty"], trade["qty"])
                lot["qty"] -= qty
                trade["qty"] -= qty
                return_pct = (
                    float((trade["price"] - lot["price"]) * 100 / lot["price"])
                    if lot["price"]
                    else None
                )
                matches.append(
                    dict(
                        sell_id=trade["trade_id"],
                        buy_id=lot["trade_id"],
                        market=market,
                        code=code,
                    )
                    | dict(
                        sell_date=trade["trade_date"],
                        buy_date=lot["trade_date"],
                        qty=qty,
                        return_pct=return_pct,
                    )
                )
    return pa.Table.from_pylist(matches)


def restate_a_queue(
    trades: dict[tuple, list[dict]], splits: list[dict]
) -> tuple[pa.Table, pa.Table]:
    """Return the matched and open FIFO lots, adjusting open lots for each stock split using exact fractions."""
    matches, open_lots = [], []

    def get_split_adjusted_fields(lot: dict, qty: Fraction) -> dict:
        unit_cost = Fraction(lot["price"]) / lot["factor"]
        basis = dict(
            qty=float(qty),
            split_factor=float(lot["factor"]),
            unit_cost=float(unit_cost),
        )
        return dict(buy_date=lot["trade_date"]) | basis

    for (market, code), instrument_trades in trades.items():
        lots, instrument_splits = [], [
            split
            for split in splits
            if (split["market"], split["code"]) == (market, code)
        ]
        for event in sorted(
            instrument_splits + instrument_trades,
            key=lambda event: event.get("ex_date") or event["trade_date"],
        ):
            if "ex_date" in event:
                ratio = Fraction(event["shares_after"], event["shares_before"])
                lots = [
                    lot | dict(qty=lot["qty"] * ratio, factor=lot["factor"] * ratio)
                    for lot in lots
                ]
                continue
            remaining_qty = Fraction(event["qty"])
            if event["side"] == "Buy":
                lots.append(event | dict(qty=remaining_qty, factor=1))
            while event["side"] == "Sell" and remaining_qty and lots:
                lot, qty = lots[0], min(lots[0]["qty"], remaining_qty)
                cost = Fraction(lot["price"]) / lot["factor"]
                return_pct = (
                    float((Fraction(event["price"]) - cost) * 100 / cost)
                    if cost
                    else None
                )
                if qty > Fraction(1, 20_000):
                    ids = dict(
                        sell_id=event["trade_id"],
                        buy_id=lot["trade_id"],
                        market=market,
                        code=code,
                    )
                    matches.append(
                        ids
                        | dict(
                            sell_date=event["trade_date"],
                            **get_split_adjusted_fields(lot, qty),
                            return_pct=return_pct,
                        )
                    )
                lot["qty"], remaining_qty = lot["qty"] - qty, remaining_qty - qty
                lots = lots if lot["qty"] else lots[1:]
        for lot in lots:
            open_lots.append(
                dict(buy_id=lot["trade_id"], market=market, code=code)
                | get_split_adjusted_fields(lot, lot["qty"])
            )
    return pa.Table.from_pylist(matches), pa.Table.from_pylist(open_lots)


def compute_running_average_cost(trades: dict[tuple, list[dict]]) -> pa.Table:
    rows = []
    for (market, code), instrument_trades in trades.items():
        held_qty = 0 * instrument_trades[0]["qty"]
        avg_cost = 0.0
        sold_cost = 0.0
        for trade in instrument_trades:
            if trade["side"] == "Buy":
                weight = float(
                    Fraction(trade["qty"]) / Fraction(held_qty + trade["qty"])
                )
                avg_cost = avg_cost * (1 - weight) + float(trade["price"]) * weight
                held_qty += trade["qty"]
            else:
                sold_qty = min(held_qty, trade["qty"])
                sold_cost += float(sold_qty) * avg_cost
                held_qty -= sold_qty
        rows.append(
            dict(
                market=market,
                code=code,
                held_qty=held_qty,
                avg_cost=avg_cost if held_qty else None,
            )
        )
        rows[-1]["sold_cost"] = sold_cost
    return pa.Table.from_pylist(rows)
