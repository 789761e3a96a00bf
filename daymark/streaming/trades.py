"""Streaming queries over booked trades."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daymark.model import BUY, QUANTITY_TYPE, TRADE_TYPES
from daymark.operators.booking import LOT_COLUMNS, build_booking_order_ledger
from daymark.operators.lots import matched_lots, unmatched_quantities
from daymark.operators.revisions import upsert
from daymark.operators.trades import POSITION_KEY, net_positions
from daymark.runtime import cached
from daymark.storage.warehouse import Warehouse
from daymark.streaming.arrivals import process_arrivals

# Prefix of the commit label that records the open lots' high-water mark: the highest trade id processed.
_BOOKED_LABEL = "booked-through-"

_MATCH_TYPES = {
    "sell_id": "bigint",
    "buy_id": "bigint",
    "market": "string",
    "code": "string",
    "sell_date": "date",
    "qty": QUANTITY_TYPE,
    "return_pct": "double",
}


def positions(warehouse: Warehouse, trades: DataFrame) -> DataFrame:
    """Incrementally update each channel's positions and cash flow.

    Running totals are kept in Spark's state store, which counts each trade exactly once. The totals that change
    in a micro-batch are upserted into the positions table.
    """
    table = warehouse.table("live/positions")
    running_totals = net_positions(trades)
    table.declare(dict(running_totals.dtypes))

    def upsert_batch(batch_df: DataFrame, _: str) -> None:
        with cached(batch_df):
            table.merge(
                batch_df,
                lambda existing, updates: upsert(existing, updates, POSITION_KEY),
            )

    process_arrivals(
        warehouse, "positions", running_totals, upsert_batch, output_mode="update"
    )
    return table.read()


def fifo_returns(warehouse: Warehouse, trades: DataFrame) -> DataFrame:
    """Match each incoming sell in FIFO order to open lots booked before it and dated on or before its trade date.

    Matches are final, so a late-booked buy only matches subsequent sells, and a micro-batch that arrives out of
    ``trade_id`` order is rejected. Open lots are stored in a table, so their number per instrument is not limited.
    """
    matches = warehouse.table("live/lots/matched")
    open_lots = warehouse.table("live/lots/open")
    matches.declare(_MATCH_TYPES)
    open_lots.declare({name: TRADE_TYPES[name] for name in LOT_COLUMNS})

    def match_batch(batch_df: DataFrame, label: str) -> None:
        labels = open_lots.labels()
        min_trade_id, max_trade_id = batch_df.agg(
            F.min("trade_id"), F.max("trade_id")
        ).first()
        if label in labels or min_trade_id is None:
            return
        if labels and min_trade_id <= (
            high_water_mark := int(labels[-1].removeprefix(_BOOKED_LABEL))
        ):
            raise ValueError(
                f"trade {min_trade_id} arrived after trade {high_water_mark} was matched"
            )
        ledger = build_booking_order_ledger(open_lots.read(), batch_df)
        # Write matches before open lots, so that after a crash in between the batch is replayed against the same lots.
        matches.append_once(matched_lots(ledger).select(*_MATCH_TYPES), label)
        remaining_lots = (
            unmatched_quantities(ledger)
            .filter(F.col("side") == BUY)
            .withColumn("qty", F.col("left_qty"))
        )
        open_lots.replace(
            remaining_lots.select(LOT_COLUMNS),
            [label, f"{_BOOKED_LABEL}{max_trade_id}"],
        )

    process_arrivals(warehouse, "fifo_returns", trades, match_batch)
    return matches.read()
