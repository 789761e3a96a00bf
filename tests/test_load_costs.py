"""Tests that large loads avoid unnecessary shuffles, sorts and scans, and store the same rows as small loads."""

from datetime import date

import pytest

from daymark.operators import gaps
from daymark.operators.revisions import upsert_history
from daymark.operators.sessions import session_dates
from daymark.plans import archive
from daymark.storage import tables
from daymark.storage.patches import with_keys, exclude_keys
from daymark.storage.warehouse import Warehouse
from tests.support import (
    collect_multiset,
    make_index_quotes,
    quote,
    make_quotes_df,
    read_stored_rows,
    values,
)


@pytest.fixture
def large_months(monkeypatch) -> None:
    monkeypatch.setattr(tables, "LARGE_PART_ROWS", 0)
    monkeypatch.setattr(archive, "LARGE_PART_ROWS", 0, raising=False)


def spy_on_first_arg(monkeypatch, module, func_name: str) -> list:
    """Patch a function and return a list that records the first argument of each call."""
    captured_dfs = []
    original_func = getattr(module, func_name)

    def spy(df, *args):
        captured_dfs.append(df)
        return original_func(df, *args)

    monkeypatch.setattr(module, func_name, spy)
    return captured_dfs


@pytest.mark.parametrize("only_sessions", [False, True])
def test_large_initial_load_shuffles_once(
    spark, warehouse, tmp_path, monkeypatch, large_months, only_sessions
):
    off_calendar = [
        quote("mf", "A", 6, 7),
        quote("mf", "A", 1, 8, quote_date=date(2017, 12, 31)),
    ]
    edge_cases = [
        quote("", "A", 2, 1),
        quote("a/b=c", None, 2, 2),
        quote("nse", "A", 3, 3),
        quote("nse", "A", 3, 3),
    ]
    quotes = make_quotes_df(
        spark,
        [*make_index_quotes(2, 3), quote("mf", "A", 2, 6), *off_calendar, *edge_cases],
    )
    sessions = session_dates(quotes) if only_sessions else None
    reference_warehouse = Warehouse(spark, tmp_path / "apart")
    archive.load_raw_archive(reference_warehouse, quotes)
    archive.load_processed_archive(reference_warehouse, quotes, sessions)

    shuffled_dfs = spy_on_first_arg(monkeypatch, tables, "clustered")
    archive.run_initial_load(warehouse, quotes, sessions)
    assert len(shuffled_dfs) == 1
    for name in ("raw_archive", "processed_archive"):
        table = getattr(warehouse, name)
        expected = getattr(reference_warehouse, name)
        assert table.parts() == expected.parts() and not table.superseded()
        assert table.read().dtypes == expected.read().dtypes and collect_multiset(
            table.read()
        ) == collect_multiset(expected.read())


def test_initial_load_ignores_existing_raw_archive(spark, warehouse, large_months):
    archive.load_raw_archive(
        warehouse, make_quotes_df(spark, [quote("nse", "OLD", 2, 1)])
    )
    rows_before = read_stored_rows(warehouse.raw_archive)
    archive.run_initial_load(
        warehouse, make_quotes_df(spark, [quote("nse", "NEW", 2, 1)])
    )
    assert values(warehouse.processed_archive.read(), "code") == [("NEW",)]
    assert read_stored_rows(warehouse.raw_archive) == rows_before


def test_quotes_for_new_dates_are_not_shuffled_by_key(
    spark, warehouse, monkeypatch, large_months
):
    archive.run_initial_load(warehouse, make_quotes_df(spark, make_index_quotes(2, 3)))
    shuffled_dfs = spy_on_first_arg(monkeypatch, tables, "in_bounded_tasks")
    archive.merge_quotes(
        warehouse, make_quotes_df(spark, make_index_quotes(3, 4, 5, run_no=1))
    )
    assert {row for df in shuffled_dfs for row in values(df, "quote_date")} == {(3,)}
    for table in (warehouse.raw_archive, warehouse.processed_archive):
        assert values(table.read(), "quote_date", "run_no") == [
            (2, None),
            (3, 1),
            (4, 1),
            (5, 1),
        ]


def test_date_stored_only_in_patch_is_not_treated_as_new(
    spark, warehouse, large_months, eager_patches
):
    table = warehouse.history
    table.overwrite(make_quotes_df(spark, make_index_quotes(2, 3)))
    table.merge(
        make_quotes_df(spark, make_index_quotes(4, volume=1)),
        upsert_history,
        replacing=True,
    )
    assert table.patched_days(after=1)
    table.merge(
        make_quotes_df(spark, make_index_quotes(4, 5, volume=2)),
        upsert_history,
        replacing=True,
    )
    assert values(table.read(), "quote_date", "volume") == [
        (2, None),
        (3, None),
        (4, 2),
        (5, 2),
    ]


def test_correction_is_patched_without_key_lookup_in_month_partition(
    spark, warehouse, monkeypatch, eager_patches
):
    archive.run_initial_load(
        warehouse, make_quotes_df(spark, make_index_quotes(2, 3, 4))
    )
    scanned_dfs = spy_on_first_arg(monkeypatch, tables, "with_keys")
    archive.merge_quotes(
        warehouse, make_quotes_df(spark, make_index_quotes(3, run_no=1))
    )
    assert not any(df.inputFiles() for df in scanned_dfs)
    for table in (warehouse.raw_archive, warehouse.processed_archive):
        assert table.patched_days(after=1)
        assert values(table.read(), "quote_date", "run_no") == [
            (2, None),
            (3, 1),
            (4, None),
        ]


def test_key_filters_handle_hash_collisions(spark):
    # Hashing skips nulls, so these two keys collide.
    quotes = make_quotes_df(spark, [quote("A", None, 2, 1), quote(None, "A", 2, 2)])
    keys = quotes.filter("nav = 1").select("market", "code")
    assert values(with_keys(quotes, keys), "nav") == [(1,)] and values(
        exclude_keys(quotes, keys), "nav"
    ) == [(2,)]


def test_older_quotes_are_aggregated_only_for_gap_fill_candidates(spark, monkeypatch):
    monkeypatch.setattr(gaps, "_FEW_QUOTES", 0)
    aggregation_inputs = spy_on_first_arg(monkeypatch, gaps, "last_rows")
    stored = make_quotes_df(
        spark,
        [quote("nse", "A", 2, 1), quote("nse", "A", 3, 2), quote("nse", "B", 2, 3)],
    )
    incoming = make_quotes_df(
        spark, [quote("nse", "C", 3, 4), *(quote("nse", code, 5, 5) for code in "ABC")]
    )
    fills = gaps.compute_gap_fills(
        stored,
        incoming,
        session_dates(make_quotes_df(spark, make_index_quotes(2, 3, 4, 5))),
    )
    assert values(fills, "code", "quote_date", "nav") == [
        ("A", 4, 2),
        ("B", 3, 3),
        ("B", 4, 3),
        ("C", 4, 4),
    ]
    assert [values(df, "code") for df in aggregation_inputs] == [[("B",)]]
