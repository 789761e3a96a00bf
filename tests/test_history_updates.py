"""Tests for incremental, row-level updates to the cleaned history."""

from datetime import date

from daymark.operators.cleaning import clean_quotes, detect_scale_jumps, zero_prices
from daymark.operators.gaps import with_origin
from daymark.operators.revisions import with_null_run_no, upsert_history
from daymark.operators.sessions import number_sessions, to_local_relation, session_dates
from daymark.plans import archive, history, loads, nightly
from daymark.plans.summaries import history_totals
from daymark.storage.layout import Partition
from tests.support import (
    collect_multiset,
    make_delivery,
    make_index_quotes,
    make_master_df,
    price_lines,
    quote,
    make_quotes_df,
    values,
)


def on(iso_date: str, market: str, nav: float, code: str = "A", **overrides) -> dict:
    return quote(
        market, code, 1, nav, quote_date=date.fromisoformat(iso_date), **overrides
    )


def test_incremental_update_matches_full_recompute(spark, warehouse):
    nav_by_year = {2013: 1, 2014: 10, 2015: 100, 2016: 1000, 2017: 1000, 2018: 1000}
    initial_rows = [
        on(f"{year}-12-29", market, nav)
        for year, nav in nav_by_year.items()
        for market in ("idx", "nse", "mf")
    ]
    initial_rows += [
        on("2015-12-31", "mf", 1000),
        on("2016-12-31", "mf", 1000),
        on("2018-03-01", "mf", 5, "STEADY"),
    ]
    changes_and_rewrite_counts = [
        (initial_rows, 19),
        ([on("2018-12-29", "nse", 0)], 1),
        ([on("2017-12-29", "mf", 10000)], 3),
        ([on("2017-06-01", "idx", 10), on("2017-06-02", "idx", 0)], 4),
        ([on("2014-12-29", "mf", 2)], 1),
        ([on("2013-12-29", "mf", 0.2)], 6),
        ([on("2014-12-29", "mf", 0), on("2018-12-29", "nse", 7)], 6),
        ([on("2016-12-29", "idx", 5)], 1),
        ([], 0),
    ]
    for changes, expected_partition_rewrites in changes_and_rewrite_counts:
        updates = with_null_run_no(
            with_origin(make_quotes_df(spark, changes), "zip"), "origin"
        )
        warehouse.processed_archive.merge(updates, upsert_history)
        quotes = warehouse.processed_archive.read().drop("run_no")
        version = warehouse.history.version()
        sessions = to_local_relation(session_dates(quotes))
        history.update_history(warehouse, sessions)
        assert collect_multiset(warehouse.history.read()) == collect_multiset(
            clean_quotes(quotes, number_sessions(sessions))
        )
        assert collect_multiset(warehouse.scale_jumps.read()) == collect_multiset(
            detect_scale_jumps(quotes, number_sessions(sessions))
        )
        assert collect_multiset(warehouse.zero_prices.read()) == collect_multiset(
            zero_prices(quotes)
        )
        assert (
            len(warehouse.history.parts(written_after=version))
            == expected_partition_rewrites
        ), changes


def test_adding_and_reverting_scale_jump_logs_indirectly_changed_rows(spark, warehouse):
    initial_rows = [
        *make_index_quotes(1, 2, 3),
        quote("mf", "F", 1, 100),
        *(quote("mf", "F", n, 100) for n in (2, 3)),
    ]
    incoming_rows = [
        quote("mf", "F", 1, nav, run_no=run_no)
        for run_no, nav in enumerate([10, 0, 90], start=1)
    ]
    archive.run_initial_load(warehouse, make_quotes_df(spark, initial_rows))
    loads.load_runs_in_turn(warehouse, make_quotes_df(spark, incoming_rows))
    assert values(
        warehouse.history_changes.read(),
        "run_no",
        "quote_date",
        "change_kind",
        "old_nav",
        "nav",
    ) == [
        *((1, day_no, "update", 100, 10) for day_no in (1, 2, 3)),
        (2, 1, "delete", 10, None),
        *((2, day_no, "update", 10, 100) for day_no in (2, 3)),
        (3, 1, "insert", None, 90),
    ]


def test_run_with_unchanged_quotes_does_not_rewrite_history(spark, warehouse):
    initial_rows = [
        *make_index_quotes(1, 2),
        quote("mf", "F", 1, 10),
        quote("mf", "F", 2, 100),
    ]
    batches = make_quotes_df(
        spark,
        [
            *(row | dict(run_no=1) for row in initial_rows),
            quote("nse", "A", 1, 5, run_no=2),
        ],
    )
    archive.run_initial_load(warehouse, make_quotes_df(spark, initial_rows))
    loads.load_runs_in_turn(warehouse, batches.filter("run_no = 1"))
    assert (
        warehouse.history.version() == 1 and warehouse.history_changes.read().isEmpty()
    )
    loads.load_run(warehouse, batches, 2)
    assert values(warehouse.history_changes.read(), "run_no", "code") == [(2, "A")]
    assert set(values(warehouse.history.read(), "origin")) == {("run",)}


def test_changes_are_logged_exactly_once_after_any_crash(
    spark, warehouse, survives_any_stop
):
    initial_rows = [
        *make_index_quotes(1, 2),
        quote("nse", "A", 1, 5),
        *(quote("mf", "F", n, 100) for n in (1, 2)),
    ]
    archive.run_initial_load(warehouse, make_quotes_df(spark, initial_rows))
    history.refresh(warehouse)
    batches = make_quotes_df(
        spark, [quote("mf", "F", 1, 10, run_no=1), quote("nse", "A", 1, 0, run_no=1)]
    )
    tables = "history", "history_changes", "scale_jumps", "zero_prices"
    survives_any_stop(
        warehouse, lambda target: loads.load_run(target, batches, 1), *tables
    )
    logged_changes = values(warehouse.history_changes.read(), "code", "change_kind")
    assert logged_changes == [("A", "delete"), ("F", "update"), ("F", "update")]


def test_nightly_run_rewrites_only_affected_monthly_partitions(spark, warehouse):
    iso_dates = [
        f"{year}-{month:02}-02" for year in (2017, 2018) for month in (1, 2, 7)
    ]
    initial_rows = [
        on(iso_date, market, 5)
        for iso_date in iso_dates
        for market in ("idx", "nse", "bse", "mf")
    ]
    nightly.initialize(
        warehouse, make_quotes_df(spark, initial_rows), make_master_df(spark)
    )
    history.refresh(warehouse)
    nightly.run_nightly(
        warehouse,
        make_delivery(
            spark, price_lines(spark, 1, ("idx", "A", 3, 6), ("nse", "A", 3, 6))
        ),
    )
    for table in (
        warehouse.raw_archive,
        warehouse.processed_archive,
        warehouse.history,
    ):
        assert table.parts(written_after=1) == {("idx", 2018, 1), ("nse", 2018, 1)}


def test_new_session_invalidates_yearly_totals_without_row_changes(spark, warehouse):
    archive.run_initial_load(
        warehouse,
        make_quotes_df(
            spark, [*make_index_quotes(1), on("2017-05-02", "nse", 5, volume=9)]
        ),
    )
    history.refresh(warehouse)
    loads.load_runs(
        warehouse, make_quotes_df(spark, [on("2017-05-02", "idx", 0, run_no=1)])
    )
    totals = history_totals(warehouse, history.read_stored_sessions(warehouse))
    assert warehouse.history.version() == 1
    assert values(totals.store.read([Partition("nse", 2017)]), "session_volume") == [
        (9,)
    ]


def test_first_merge_repartitions_yearly_archive_by_month(spark, warehouse):
    initial_rows = [
        on(iso_date, "nse", 5, run_no=1)
        for iso_date in ("2017-05-02", "2018-01-02", "2018-02-02")
    ]
    warehouse.quotes("archive/raw").overwrite(
        make_quotes_df(spark, initial_rows), ["earlier"]
    )
    raw_archive = warehouse.raw_archive
    merged = archive.upsert_archive(
        warehouse, make_quotes_df(spark, [on("2018-01-02", "nse", 6, run_no=2)])
    )
    assert values(merged, "nav", "run_no") == [(5, 1), (5, 1), (6, 2)]
    assert raw_archive.parts() == {("nse", 2017, 5), ("nse", 2018, 1), ("nse", 2018, 2)}
    assert raw_archive.parts(written_after=2) == {
        ("nse", 2018, 1)
    } and raw_archive.labels() == ["earlier"]
