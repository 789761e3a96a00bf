"""FIFO lot matching in booking order, where later bookings never revise a match.

A sell consumes the oldest lots that were booked before it and are not dated after it. If no trade is dated
before a previously booked buy, this is the standard FIFO matching of ``lots`` in booking order. Backdated
trades break that order, so instruments that have any are processed in two steps:

1. Scan the bookings, tracking only the total inventory per lot date, and record the units *allocated* to each
   sell from each date.
2. Standard FIFO applies within a lot date, so match the allocations to individual lots as in ``lots``.

The scan is sequential. A skewed instrument is split into blocks that are scanned in parallel, each from an
opening inventory that is refined iteratively until it is exact.
"""

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daymark.model import BUY, INSTRUMENT_KEY, SELL
from daymark.operators.lots import with_cumulative_intervals, quantity_units
from daymark.operators.ordered import MAX, MIN, OrderedGroups
from daymark.operators.trades import filter_valid_trades
from daymark.storage.scratch import materialize

LOT_COLUMNS = [*INSTRUMENT_KEY, "trade_id", "side", "trade_date", "qty", "price"]

_BLOCK = [*INSTRUMENT_KEY, "block"]
_STOCK = [*_BLOCK, "lot_date", "units"]

# A single task computes an instrument's opening inventory, which has one row per block and lot date.
_MAX_BLOCKS = 1024


def build_booking_order_ledger(
    open_lots: DataFrame, trades: DataFrame
) -> OrderedGroups:
    """Build a ledger for the ``lots`` functions from the open lots and the newly booked ``trades``."""
    new_trades = filter_valid_trades(trades).select(
        *LOT_COLUMNS, F.lit(True).alias("is_new")
    )
    rows = new_trades.union(open_lots.withColumn("is_new", F.lit(False)))
    # Derive units after materializing, because their wide type is slow to shuffle and store.
    flagged = (
        materialize(_with_in_order_flag(rows), "bookings")
        .withColumn("units", quantity_units())
        .drop("qty")
    )
    in_order = flagged.filter("is_in_order").withColumn(
        "lot_date", F.lit(None).cast("date")
    )
    queues = in_order.drop("is_new", "is_in_order").unionByName(
        _queues_by_lot_date(flagged.filter("not is_in_order"))
    )
    return with_cumulative_intervals(
        OrderedGroups.of(queues, ["lot_date", *INSTRUMENT_KEY], ["trade_id"])
    )


def _with_in_order_flag(rows: DataFrame) -> DataFrame:
    """Add ``is_in_order``, true if none of the instrument's trades is dated before a previously booked buy."""
    trade_date = F.col("trade_date")
    return (
        OrderedGroups.of(rows, INSTRUMENT_KEY, ["trade_id"])
        .preceding(MAX, newest_lot=F.when(F.col("side") == BUY, trade_date))
        .overall(
            MIN, is_in_order=F.coalesce(trade_date >= F.col("newest_lot"), F.lit(True))
        )
        .rows()
        .drop("newest_lot")
    )


def _queues_by_lot_date(flagged: DataFrame) -> DataFrame:
    """Return all buy lots and the sell allocations against them, each with its ``lot_date``."""
    dated = flagged.drop("is_in_order").withColumn("lot_date", F.col("trade_date"))
    inventory = (
        dated.filter("not is_new")
        .groupBy(*INSTRUMENT_KEY, "lot_date")
        .agg(F.sum("units").alias("units"))
    )
    new_trades = dated.filter("is_new").drop("is_new")
    groups = OrderedGroups.of(
        _prepend_opening_inventory(inventory, new_trades),
        INSTRUMENT_KEY,
        ["trade_id"],
        _MAX_BLOCKS,
    )
    allocations = materialize(
        _draws(groups.ordinary.withColumn("block", F.lit(0))), "draws"
    )
    if groups.blocks is not None:
        allocations = allocations.unionByName(_allocate_sells_by_block(groups.blocks))
    return (
        dated.filter(F.col("side") == BUY)
        .drop("is_new")
        .unionByName(allocations.drop("block"))
    )


def _prepend_opening_inventory(inventory: DataFrame, trades: DataFrame) -> DataFrame:
    """Add the opening inventory as buys with a null id, so that it sorts before the trades."""
    return trades.unionByName(
        inventory.withColumn("side", F.lit(BUY)), allowMissingColumns=True
    )


def _draws(trades: DataFrame) -> DataFrame:
    """Split each block's sells into the ``units`` allocated from each ``lot_date``."""
    sorted_trades = trades.repartition(*_BLOCK).sortWithinPartitions(
        "code", "market", "block", "trade_id"
    )
    return sorted_trades.mapInArrow(_allocate_sells_in_partition, trades.schema)


def _allocate_sells_by_block(blocks: DataFrame) -> DataFrame:
    """Allocate sells in consecutive blocks, each starting from the previous block's closing inventory.

    Consider the cumulative inventory up to a lot date. If it is exhausted during a block, it closes as if
    the block had started empty. Otherwise it closes at its opening value plus buys, minus all units
    allocated to the block's sells. The closing value is always the greater of the two, so each block has
    one unknown: its total allocated units. This starts at the full sell quantity and is recomputed until
    it converges. Each iteration finalizes at least one more block, and a few usually finalize all. Only
    blocks whose opening inventory changed are recomputed.
    """
    units, side = F.col("units"), F.col("side")

    def sum_sold_by_block(sells: DataFrame) -> DataFrame:
        return sells.groupBy(_BLOCK).agg(F.sum(units).alias("sold"))

    allocations = materialize(_draws(blocks), "draws")
    by_lot_date = (
        blocks.filter(side == BUY).union(allocations).groupBy(*_BLOCK, "lot_date")
    )
    bought = F.when(side == BUY, units)
    signed_units = F.when(side == BUY, units).otherwise(-units)
    totals = materialize(
        by_lot_date.agg(
            F.sum(bought).alias("bought"), F.sum(signed_units).alias("left")
        ),
        "effects",
    )

    prev_inventory = blocks.select(_STOCK).limit(0)
    prev_sold = sum_sold_by_block(blocks.filter(side == SELL))
    while True:
        summaries = totals.unionByName(prev_sold, allowMissingColumns=True).groupBy(
            INSTRUMENT_KEY
        )
        inventory = materialize(
            summaries.applyInArrow(_compute_opening_inventory, prev_inventory.schema),
            "stocks",
        )
        # Safe to broadcast: at most ``_MAX_BLOCKS`` + 1 rows per skewed instrument.
        changed = F.broadcast(
            materialize(
                _symmetric_difference(inventory, prev_inventory)
                .select(_BLOCK)
                .distinct(),
                "changed",
            )
        )
        recomputed = materialize(
            _draws(
                _prepend_opening_inventory(inventory, blocks).join(
                    changed, _BLOCK, "left_semi"
                )
            ),
            "draws",
        )
        allocations = allocations.join(changed, _BLOCK, "left_anti").unionByName(
            recomputed
        )
        sold = materialize(sum_sold_by_block(allocations), "sold")
        if _symmetric_difference(sold, prev_sold).isEmpty():
            return allocations
        prev_inventory, prev_sold = inventory, sold


def _symmetric_difference(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return the rows present in exactly one DataFrame. Neither input may contain duplicates."""
    return left.union(right).groupBy(left.columns).count().filter("count = 1")


def _compute_opening_inventory(summary: pa.Table) -> pa.Table:
    """Compute one instrument's opening inventory for each block, tracking cumulative totals by lot date."""
    schema = summary.select([*_BLOCK, "lot_date", "left"]).rename_columns(_STOCK).schema
    dates = sorted(summary["lot_date"].unique().drop_null().to_pylist())
    date_index = {day: index for index, day in enumerate(dates)}
    inventory, opening_tables = np.zeros(len(dates), object), []
    for block_id in sorted(summary["block"].unique().to_pylist()):
        block = summary.filter(pc.field("block") == block_id).to_pylist()
        held = [
            (day, units)
            for day, units in zip(dates, np.diff(inventory, prepend=0))
            if units
        ]
        opening_tables.append(
            pa.Table.from_pylist(
                [dict(block[0], lot_date=day, units=n) for day, n in held], schema
            )
        )
        bought = np.zeros_like(inventory)
        remaining = np.zeros_like(inventory)
        sold = 0
        for row in block:
            if row["lot_date"] is None:
                sold = int(row["sold"])
            else:
                bought[date_index[row["lot_date"]]] = int(row["bought"] or 0)
                remaining[date_index[row["lot_date"]]] = int(row["left"])
        inventory = np.maximum(inventory + bought.cumsum() - sold, remaining.cumsum())
    return pa.concat_tables(opening_tables)


def _allocate_sells_in_partition(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    current_key, date_heap, inventory = None, [], {}
    for batch in batches:
        columns = (
            *(batch[name] for name in _BLOCK),
            pc.equal(batch["side"], BUY),
            batch["lot_date"].cast(pa.int32()),
        )
        *key_columns, buys, days = (
            column.to_numpy(zero_copy_only=False).tolist() for column in columns
        )
        row_indices = []
        lot_days = []
        allocated_units = []
        for index, (key, is_buy, day, units) in enumerate(
            zip(zip(*key_columns), buys, days, _to_ints(batch["units"]))
        ):
            if key != current_key:
                current_key, date_heap, inventory = key, [], {}
            if is_buy:
                if day not in inventory:
                    heapq.heappush(date_heap, day)
                inventory[day] = inventory.get(day, 0) + units
                continue
            while units and date_heap and date_heap[0] <= day:
                oldest_day = date_heap[0]
                allocated = min(units, inventory[oldest_day])
                row_indices.append(index)
                lot_days.append(oldest_day)
                allocated_units.append(allocated)
                units -= allocated
                inventory[oldest_day] -= allocated
                if not inventory[oldest_day]:
                    del inventory[heapq.heappop(date_heap)]
        if row_indices:
            lot_dates = pa.array(lot_days, pa.int32()).cast(pa.date32())
            decimal_units = _to_decimals(allocated_units, batch["units"].type)
            sells = dict(zip(batch.schema.names, batch.take(row_indices).columns))
            yield pa.record_batch(
                {**sells, "lot_date": lot_dates, "units": decimal_units},
                schema=batch.schema,
            )


def _to_ints(units: pa.Array) -> list[int]:
    """Convert whole decimals to integers, falling back to per-element conversion if any exceeds 64 bits."""
    try:
        return units.cast(pa.int64()).to_numpy().tolist()
    except pa.ArrowInvalid:
        return list(map(int, units.to_pylist()))


def _to_decimals(units: list[int], kind: pa.DataType) -> pa.Array:
    """Convert allocated units to decimals. An allocation is at most one sell's units, so it fits in 64 bits."""
    return pa.array(units, pa.int64()).cast(kind)
