"""Tests for syncing downstream tables from the history change log."""

from datetime import date

import pytest

from daymark.analytics.trends import bars_by_month
from daymark.cli import main
from daymark.model import HISTORY_CHANGE_TYPES
from daymark.operators.changes import compact_change_log
from daymark.operators.gaps import with_fill_flag
from daymark.plans import archive, history, loads
from daymark.plans.downstream import sync_downstream
from daymark.storage.tables import Table
from daymark.storage.warehouse import Warehouse
from tests.support import (
    collect_multiset,
    make_df,
    make_index_quotes,
    quote,
    make_quotes_df,
    values,
)

DECEMBER = dict(quote_date=date(2017, 12, 29))
STORED_QUOTES = [
    *make_index_quotes(1, 2, 3),
    *make_index_quotes(1, **DECEMBER),
    quote("nse", "A", 1, 4, **DECEMBER),
    *(quote("nse", "A", day_no, nav) for day_no, nav in ((1, 5), (2, 9), (3, 6))),
    quote("nse", "B", 1, 7),
    *(quote("mf", "F", day_no, 100) for day_no in (1, 2, 3)),
]


def init_warehouse(warehouse: Warehouse, initial_rows: list[dict]) -> Warehouse:
    archive.run_initial_load(warehouse, make_quotes_df(warehouse.spark, initial_rows))
    history.refresh(warehouse)
    return warehouse


@pytest.fixture
def downstream(spark, warehouse, tmp_path) -> Warehouse:
    target = Warehouse(spark, tmp_path / "downstream")
    sync_downstream(init_warehouse(warehouse, STORED_QUOTES), target)
    return target


def assert_downstream_in_sync(source: Warehouse, downstream: Warehouse) -> None:
    quotes = with_fill_flag(source.history.read())
    assert collect_multiset(downstream.replica.read()) == collect_multiset(quotes)
    assert collect_multiset(downstream.monthly_bars.read()) == collect_multiset(
        bars_by_month(quotes.filter("not is_filled"))
    )


def test_compaction_keeps_latest_change_regardless_of_run_number(spark):
    def make_change(
        code: str, update_no: int, change_kind: str, nav: float | None
    ) -> dict:
        return quote(
            "nse",
            code,
            1,
            nav,
            update_no=update_no,
            run_no=9 - update_no,
            change_kind=change_kind,
        )

    change_log = [make_change("A", 3, "insert", 7), make_change("A", 2, "delete", None)]
    change_log += [
        make_change("B", 2, "insert", 5),
        make_change("B", 3, "delete", None),
    ]
    compacted = compact_change_log(make_df(spark, HISTORY_CHANGE_TYPES, change_log))
    assert values(compacted.selectExpr("code", "new is null", "new.nav")) == [
        ("A", False, 7),
        ("B", True, None),
    ]


def test_sync_applies_pending_updates_in_one_batch_and_is_crash_safe(
    spark, warehouse, downstream, survives_any_stop
):
    scale_jump = quote("mf", "F", 1, 10)
    high_deletion = quote("nse", "A", 2, 0)
    bar_deletion = quote("nse", "B", 1, 0)
    rows_with_gap = [quote("bse", "C", day_no, day_no) for day_no in (1, 3)]
    rows_by_run = {1: [scale_jump, high_deletion], 2: [bar_deletion, *rows_with_gap]}
    incoming_rows = [
        row | dict(run_no=run_no)
        for run_no, rows in rows_by_run.items()
        for row in rows
    ]
    loads.load_runs_in_turn(warehouse, make_quotes_df(spark, incoming_rows))
    survives_any_stop(
        downstream,
        lambda target: sync_downstream(warehouse, target),
        "replica",
        "monthly_bars",
    )

    assert_downstream_in_sync(warehouse, downstream)
    january_bars = downstream.monthly_bars.read(since=date(2018, 1, 1)).filter(
        "market <> 'idx'"
    )
    assert values(january_bars, "code", "high_px", "quote_count") == [
        ("A", 6, 2),
        ("C", 3, 2),
        ("F", 10, 3),
    ]
    main(["follow", "--warehouse", warehouse.root, "--downstream", downstream.root])
    for table in (downstream.replica, downstream.monthly_bars):
        assert table.version() == 2
        assert table.parts(written_after=1) == {
            (market, 2018, 1) for market in ("nse", "bse", "mf")
        }


def test_sync_does_not_skip_update_after_change_log_write_failure(
    spark, warehouse, downstream, monkeypatch
):
    def fail_append(*_) -> None:
        raise OSError("made up for the test")

    loads.load_runs(
        warehouse, make_quotes_df(spark, [quote("nse", "A", 3, 8, run_no=1)])
    )
    archive.apply_runs(
        warehouse, make_quotes_df(spark, [quote("nse", "A", 3, 2, run_no=2)])
    )
    with monkeypatch.context() as patch, pytest.raises(OSError, match="made up"):
        patch.setattr(Table, "append", fail_append)
        history.refresh(warehouse)
    sync_downstream(warehouse, downstream)
    assert values(
        downstream.replica.read(market="nse", since=date(2018, 1, 3)), "nav"
    ) == [(8,)]
    assert warehouse.history_changes.version() == 1

    history.refresh(warehouse)
    sync_downstream(warehouse, downstream)
    assert_downstream_in_sync(warehouse, downstream)


def test_new_source_or_rebuilt_history_triggers_full_resync(
    spark, warehouse, downstream, tmp_path
):
    new_source = init_warehouse(
        Warehouse(spark, tmp_path / "other"), make_index_quotes(4)
    )
    sync_downstream(new_source, downstream)
    assert_downstream_in_sync(new_source, downstream)

    new_source.processed_archive.overwrite(warehouse.processed_archive.read())
    history.refresh(new_source)
    assert new_source.history_changes.read().isEmpty()
    sync_downstream(new_source, downstream)
    assert_downstream_in_sync(new_source, downstream)
