"""Tests that the data each task sorts and holds in memory stays bounded as tables grow."""

import re

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from daymark.analytics.momentum import adjusted_prices
from daymark.model import MEASURES, QUOTE_TYPES
from daymark.operators import booking, changes, cleaning, fates, gaps, revisions
from daymark.operators.sessions import build_numbered_sessions, session_dates
from daymark.plans import downstream
from daymark.sources import canonical
from daymark.sources.inputs import INPUT_TYPES
from daymark.storage.layout import count_rows_by_day
from daymark.storage.tables import Table
from daymark.streaming import runs
from tests.support import (
    collect_multiset,
    day,
    make_df,
    make_index_quotes,
    quote,
    make_quotes_df,
    make_trades_df,
    values,
)

ROWS, TASK_ROWS = 12_000, 600


@pytest.fixture
def small_tasks(monkeypatch) -> None:
    monkeypatch.setattr("daymark.runtime.MOST_TASK_ROWS", TASK_ROWS)


def make_large_quotes_df(spark, market: str):
    """Build ``ROWS`` quotes for one market, two per instrument, dated January 1 and January 3."""
    row_id = F.col("id")
    return spark.range(ROWS, numPartitions=2).select(
        # Avoid a literal, which Spark would optimize out of the shuffle keys.
        F.when(row_id >= 0, market).alias("market"),
        F.floor(row_id / 2).cast("string").alias("code"),
        F.date_add(F.lit(day(1)), (row_id % 2 * 2).cast("int")).alias("quote_date"),
        *((row_id + 100).cast(QUOTE_TYPES[name]).alias(name) for name in MEASURES),
    )


def assert_partition_sizes_bounded(df, expected_count: int) -> None:
    sizes = (
        df.withColumn("task", F.spark_partition_id())
        .toArrow()["task"]
        .to_pandas()
        .value_counts()
    )
    assert sizes.sum() == expected_count and sizes.max() < 1.3 * TASK_ROWS


def test_gap_fill_skips_quotes_followed_only_by_weekend_gap(spark, monkeypatch):
    def spy_add_fills(df, *args):
        captured_dates.extend(values(df, "quote_date"))
        return original_add_fills(df, *args)

    captured_dates = []
    original_add_fills = gaps._add_fills
    monkeypatch.setattr(gaps, "_add_fills", spy_add_fills)
    sessions = session_dates(
        make_quotes_df(spark, make_index_quotes(4, 5, 8, 12, 15, 16))
    )
    existing = make_quotes_df(
        spark, [quote("nse", "A", day_no, day_no) for day_no in (5, 8, 12)]
    )
    incoming = make_quotes_df(
        spark, [quote("nse", "A", day_no, day_no) for day_no in (4, 16)]
    )
    assert values(
        gaps.compute_gap_fills(existing, incoming, sessions), "quote_date", "nav"
    ) == [(15, 12)]
    assert captured_dates == [(4,), (12,), (16,)]


def test_quotes_are_sorted_by_code_before_market(spark, as_if_huge, capsys):
    old, new = (
        make_quotes_df(spark, [*make_index_quotes(1), quote("mf", "A", 1, nav)])
        for nav in (1, 2)
    )
    revisions.upsert_history(old, revisions.deduplicate_quotes(new)).explain()
    changes.apply_changes(old, changes.row_changes(old, new)).explain()
    cleaning.clean_quotes(old, build_numbered_sessions(old)).explain()
    assert set(re.findall(r"Sort \[(code|market)#", capsys.readouterr().out)) == {
        "code"
    }


@pytest.mark.parametrize("market", ["nse", "mf"])
def test_price_adjustment_and_repair_bound_partition_sizes(spark, small_tasks, market):
    sessions = session_dates(make_quotes_df(spark, make_index_quotes(1, 3)))
    actions = make_df(spark, INPUT_TYPES["corporate_actions"], [])
    assert_partition_sizes_bounded(
        adjusted_prices(make_large_quotes_df(spark, market), actions, sessions), ROWS
    )


@pytest.mark.parametrize("few_quotes", [0, ROWS])
def test_gap_fill_bounds_partition_sizes(spark, small_tasks, monkeypatch, few_quotes):
    monkeypatch.setattr(gaps, "_FEW_QUOTES", few_quotes)
    quotes = make_large_quotes_df(spark, "mf")
    sessions = session_dates(make_quotes_df(spark, make_index_quotes(1, 2, 3)))
    assert_partition_sizes_bounded(
        gaps.compute_gap_fills(quotes, quotes, sessions), ROWS // 2
    )


def test_quote_reconciliation_bounds_partition_sizes(spark, small_tasks):
    incoming = make_large_quotes_df(spark, "nse").withColumn("run_no", F.lit(1))
    reconciled = fates.quote_fates(
        incoming, incoming, gaps.with_origin(incoming, "run", "run_no"), F.lit(True)
    )
    assert_partition_sizes_bounded(
        reconciled.where(F.col("fate") == fates.ARCHIVED), ROWS
    )


def test_history_write_and_merge_bound_partition_sizes(
    spark, warehouse, small_tasks, monkeypatch
):
    def upsert_with_size_check(existing, incoming):
        assert_partition_sizes_bounded(existing, ROWS)
        return revisions.upsert_history(existing, incoming)

    monkeypatch.setattr("daymark.storage.layout.LEAST_TASK_ROWS", 1)
    monkeypatch.setattr("daymark.storage.tables.LARGE_PART_ROWS", 1)
    table = warehouse.history
    quotes = make_large_quotes_df(spark, "nse")
    files = table.replace(quotes, expected=count_rows_by_day(quotes)).inputFiles()
    assert (
        max(pq.read_metadata(uri.removeprefix("file://")).num_rows for uri in files)
        < 1.3 * TASK_ROWS
    )
    revised = quotes.withColumn("volume", F.col("volume") + 1)
    table.merge(revised, upsert_with_size_check)
    assert collect_multiset(table.read()) == collect_multiset(revised)


def test_downstream_update_partially_aggregates_bars_before_shuffle(
    spark, warehouse, as_if_huge, monkeypatch, capsys
):
    def spy_store(table, df, *args, **kwargs):
        if table.path == warehouse.monthly_bars.path:
            df.explain()
        return original_store(table, df, *args, **kwargs)

    def make_snapshot(nav: int):
        rows = [quote("nse", "A", 1, nav), quote("nse", "B", 1, 5)]
        return make_quotes_df(spark, rows).withColumn("is_filled", F.lit(False))

    original_store = Table._store
    downstream._write_full_snapshot(make_snapshot(1), warehouse, "first")
    monkeypatch.setattr(Table, "_store", spy_store)
    downstream._apply_incremental_changes(
        changes.row_changes(make_snapshot(1), make_snapshot(2)), warehouse, "second"
    )
    assert re.search(
        r"partial_min_by((?!Exchange).)*FileScan", capsys.readouterr().out, re.DOTALL
    )
    assert values(warehouse.monthly_bars.read(), "code", "nav") == [("A", 2), ("B", 5)]


def test_export_sorting_and_line_numbering_bound_partition_sizes(
    spark, small_tasks, monkeypatch, tmp_path
):
    monkeypatch.setattr("daymark.sources.records._STRETCH", 2)
    quotes = make_large_quotes_df(spark, "nse")
    path = str(tmp_path / "export")
    canonical.export_canonical_csv(quotes, path, canonical.QUOTES)
    assert (
        max(file.read_text().count("\n") for file in tmp_path.glob("export/*/*.txt"))
        < 2 * TASK_ROWS
    )
    numbered = canonical.number_exported_lines(
        canonical.scan_canonical_csv(spark, path, canonical.QUOTES)
    )
    assert_partition_sizes_bounded(numbered, ROWS)
    lines = (
        quotes.orderBy("code", "quote_date")
        .select(canonical.format_canonical_line(canonical.QUOTES))
        .collect()
    )
    assert values(numbered, "line_no", "csv_line") == [
        (line_no, line) for line_no, (line,) in enumerate(lines, start=1)
    ]


def test_buffered_run_deduplication_bounds_partition_sizes(spark, small_tasks):
    incoming = make_large_quotes_df(spark, "nse").withColumn("run_no", F.lit(1))
    assert_partition_sizes_bounded(
        runs._deduplicate_batches(incoming.union(incoming)), ROWS
    )
    assert values(runs.run_markers(incoming.union(incoming))) == [(1, ROWS)]


def test_bookings_are_materialized_without_wide_decimals(spark, monkeypatch):
    def spy_materialize(df, purpose):
        captured_dtypes[purpose] = dict(df.dtypes).values()
        return original_materialize(df, purpose)

    captured_dtypes = {}
    original_materialize = booking.materialize
    monkeypatch.setattr(booking, "materialize", spy_materialize)
    trades = make_trades_df(spark, ("Buy", 10, 100, 22), ("Sell", 4, 150, 24))
    ledger = booking.build_booking_order_ledger(
        trades.select(booking.LOT_COLUMNS).limit(0), trades
    )
    assert (
        values(ledger.rows(), "units") == [(40_000,), (100_000,)]
        and "decimal(38,0)" not in captured_dtypes["bookings"]
    )


@pytest.mark.parametrize(("stock", "drawn"), [(7, 7), (10**30, 10**18 - 1)])
def test_sell_allocation_is_exact_for_any_lot_size(stock, drawn):
    columns = dict(
        market=["nse"] * 2,
        code=["A"] * 2,
        block=[0, 0],
        side=["Buy", "Sell"],
        lot_date=[day(1), day(2)],
    )
    (allocations,) = booking._allocate_sells_in_partition(
        [
            pa.record_batch(
                columns | dict(units=pa.array([stock, 10**18 - 1], pa.decimal128(38)))
            )
        ]
    )
    assert allocations.select(["lot_date", "units"]).to_pylist() == [
        dict(lot_date=day(1), units=drawn)
    ]
