"""Tests that the cost of late corrections scales with the changed rows, not the size of the month partition."""

from collections import Counter

import pytest

from daymark.operators.changes import apply_changes, row_changes
from daymark.operators.cleaning import clean_quotes, detect_scale_jumps
from daymark.operators.gaps import with_origin
from daymark.operators.revisions import with_null_run_no, upsert_history
from daymark.operators.sessions import number_sessions, to_local_relation, session_dates
from daymark.plans import archive, history, loads
from daymark.storage.layout import Partition
from daymark.storage.patches import MAX_PATCHED_KEYS, choose_patches
from tests.support import (
    collect_multiset,
    make_index_quotes,
    price_lines,
    quote,
    make_quotes_df,
    values,
)

pytestmark = pytest.mark.usefixtures("eager_patches")


def test_small_changes_are_patched_until_compaction_threshold(spark, warehouse):
    def make_snapshot(navs: dict):
        return make_quotes_df(
            spark, [quote("nse", code, 2, nav) for code, nav in navs.items() if nav]
        )

    table, navs = warehouse.history, dict.fromkeys("ABCDEFGHIJ", 1)
    base_files = set(table.replace(make_snapshot(navs)).inputFiles())
    for updates, is_patched in [
        (dict(A=2, B=None, NEW=3), True),
        (dict(A=None, B=4), True),
        (dict(C=5), False),
    ]:
        version = table.version()
        table.merge(
            row_changes(make_snapshot(navs), make_snapshot(navs | updates)),
            apply_changes,
        )
        navs |= updates
        active_files = table.read().inputFiles()
        assert (
            collect_multiset(table.read()) == collect_multiset(make_snapshot(navs))
            and base_files.issubset(active_files) == is_patched
        )
        assert table.parts(written_after=version) == {Partition("nse", 2018, 1)}
        assert not any(
            folder in path for folder in table.superseded() for path in active_files
        )
    assert len(active_files) == 1


def test_patch_preserves_null_keys_duplicates_and_appended_rows(spark, warehouse):
    table = warehouse.history
    stored = table.replace(
        make_quotes_df(
            spark,
            [quote("nse", code, 2, 1) for code in (None, "A", "A", "B", "B", "C")],
        )
    )
    changes = make_quotes_df(
        spark,
        [quote("nse", None, 2, 2), quote("nse", "A", 2, 2), quote("bse", "A", 2, 2)],
    )
    table.merge(changes, upsert_history)
    assert table.patched_days(after=1) and collect_multiset(
        table.read()
    ) == collect_multiset(upsert_history(stored, changes))
    table.append(make_quotes_df(spark, [quote("nse", "A", 2, 3)]))
    assert values(table.read(market="nse").filter("code = 'A'"), "nav") == [(2,), (3,)]


def test_total_patched_keys_stay_within_broadcast_limit():
    small, large, untouched = (Partition("mf", 2018, month) for month in (1, 2, 3))
    changed_counts = Counter({small: 10, large: 11})
    stored_counts = Counter({small: 10**9, large: 10**9})
    assert choose_patches(
        changed_counts, stored_counts, Counter({untouched: MAX_PATCHED_KEYS - 20})
    ) == {small: 10}


def test_only_corrected_and_repaired_quotes_are_reprocessed(
    spark, warehouse, monkeypatch
):
    def load_quotes(rows: list[dict]) -> None:
        archived = with_null_run_no(
            with_origin(make_quotes_df(spark, rows), "zip"), "origin"
        )
        warehouse.processed_archive.merge(archived, upsert_history)
        history.update_history(warehouse, sessions)

    def spy_row_changes(old_df, new_df):
        compared_codes.update(code for (code,) in new_df.select("code").collect())
        return row_changes(old_df, new_df)

    stored = [
        quote(market, code, n, 100)
        for market in ("idx", "nse", "mf")
        for code in "ABC"
        for n in (1, 2, 3)
    ]
    sessions = to_local_relation(session_dates(make_quotes_df(spark, stored)))
    compared_codes = set()
    load_quotes(stored)
    monkeypatch.setattr(history, "row_changes", spy_row_changes)
    scale_jump_corrections = [
        quote("mf", "A", 1, 10),
        quote("mf", "A", 3, 101),
        quote("nse", "A", 2, 5),
    ]
    for corrections in (scale_jump_corrections, [quote("mf", "A", 1, 0)]):
        load_quotes(corrections)
        quotes = warehouse.processed_archive.read().drop("run_no")
        assert collect_multiset(warehouse.history.read()) == collect_multiset(
            clean_quotes(quotes, number_sessions(sessions))
        )
        assert collect_multiset(warehouse.scale_jumps.read()) == collect_multiset(
            detect_scale_jumps(quotes, number_sessions(sessions))
        )
    assert compared_codes == {"A"}


def test_late_price_line_does_not_rewrite_archive_files(spark, warehouse):
    archive.run_initial_load(
        warehouse,
        make_quotes_df(
            spark,
            [*make_index_quotes(3), *(quote("nse", code, 3, 5) for code in "ABC")],
        ),
    )
    tables = warehouse.raw_archive, warehouse.processed_archive
    files_before = [set(table.read().inputFiles()) for table in tables]
    loads.archive_price_lines(
        warehouse, price_lines(spark, 1, ("nse", "A", 3, 6)), ["nse"]
    )
    for table, files in zip(tables, files_before):
        assert files < set(table.read().inputFiles())
        assert values(table.read(market="nse"), "code", "nav") == [
            ("A", 6),
            ("B", 5),
            ("C", 5),
        ]
