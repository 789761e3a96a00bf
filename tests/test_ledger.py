"""Tests for late, duplicate and partial runs across jobs, and for recovery from interrupted loads."""

from functools import partial

import pytest

from daymark.plans import archive, loads, nightly
from daymark.plans.ledger import Ledger
from daymark.runtime import run_concurrently
from daymark.sources.inputs import INPUT_TYPES, stream_input
from daymark.sources.prices import get_valid_quotes, parse_price_lines
from daymark.storage.warehouse import Warehouse
from daymark.streaming.runs import refresh_history
from tests.support import (
    make_delivery,
    make_df,
    make_index_quotes,
    price_lines,
    quote,
    make_quotes_df,
    values,
)


def parse_quotes(lines):
    return get_valid_quotes(parse_price_lines(lines), "run_no", "landed_at")


def stream(warehouse, lines):
    parse_quotes(lines).write.mode("append").parquet(
        warehouse.path("landing/quote_batches.parquet")
    )
    quote_stream = stream_input(
        warehouse.spark, warehouse.path("landing"), "quote_batches"
    )
    refresh_history(warehouse, quote_stream, make_quotes_df(warehouse.spark, []))


JOBS = {
    "nightly": lambda warehouse, lines: nightly.run_nightly(
        warehouse, make_delivery(warehouse.spark, lines)
    ),
    "update-market": loads.load_price_lines,
    "apply-runs": lambda warehouse, lines: loads.load_runs(
        warehouse, parse_quotes(lines)
    ),
    "stream": stream,
}


def read_nse_quotes(table, *extra_columns):
    return values(table.read(market="nse"), "code", "quote_date", "nav", *extra_columns)


def test_out_of_order_runs_across_jobs_add_rows_without_overwriting_newer_quotes(
    spark, tmp_path
):
    def check_job_pair(first_job: str, second_job: str) -> None:
        warehouse = Warehouse(spark, tmp_path / f"{first_job}-{second_job}")
        JOBS[first_job](
            warehouse, price_lines(spark, 2, ("idx", "I", 1, 1), ("nse", "A", 1, 13))
        )
        JOBS[second_job](
            warehouse, price_lines(spark, 1, ("nse", "A", 1, 14), ("nse", "B", 1, 5))
        )
        for table in (
            warehouse.raw_archive,
            warehouse.processed_archive,
            warehouse.history,
        ):
            assert read_nse_quotes(table) == [("A", 1, 13), ("B", 1, 5)], warehouse.root
        assert values(
            warehouse.outranked_quotes.read(), "run_no", "nav", "stored.run_no"
        ) == [(1, 14, 2)]

    job_pairs = [
        *zip(JOBS, ["apply-runs", "nightly", "stream", "update-market"]),
        ("nightly", "nightly"),
    ]
    run_concurrently(
        spark, *(partial(check_job_pair, *job_pair) for job_pair in job_pairs)
    )


def test_late_arriving_lines_of_applied_run_load_in_next_nightly_run(spark, warehouse):
    JOBS["nightly"](
        warehouse, price_lines(spark, 1, ("idx", "I", 1, 1), ("nse", "A", 1, 10))
    )
    late_lines = price_lines(spark, 1, ("nse", "B", 1, 5), ("nse", "C", 1, "N.A."))
    JOBS["nightly"](
        warehouse,
        late_lines.union(
            price_lines(spark, 2, ("idx", "I", 2, 1), ("nse", "A", 2, 11))
        ),
    )
    assert read_nse_quotes(warehouse.history) == [
        ("A", 1, 10),
        ("A", 2, 11),
        ("B", 1, 5),
        ("B", 2, 5),
    ]
    assert values(
        warehouse.quarantine("price_lines/all").read(), "run_no", "reason"
    ) == [(1, "bad_price")]


def test_ledger_deduplicates_batches_by_content_across_jobs(spark, warehouse):
    incoming_rows = [("idx", "I", 1, 1), ("nse", "A", 1, 10), ("nse", "B", 1, 5)]
    loads.archive_price_lines(warehouse, price_lines(spark, 1, *incoming_rows))
    archive.apply_runs(
        warehouse, parse_quotes(price_lines(spark, 1, *reversed(incoming_rows)))
    )
    assert warehouse.raw_archive.version() == warehouse.processed_archive.version() == 1
    archive.apply_runs(
        warehouse,
        parse_quotes(price_lines(spark, 1, *incoming_rows[:2], ("nse", "B", 1, 6))),
    )
    ledger_entries = [
        [(entry.market, entry.row_count) for entry in load]
        for load in Ledger(warehouse).loads
    ]
    assert ledger_entries == [[("idx", 1), ("nse", 2)], [("nse", 2)]]
    assert read_nse_quotes(warehouse.increment) == [("B", 1, 6)]


def test_overlapping_deliveries_quarantine_each_line_once(spark, warehouse):
    lines = price_lines(spark, 1, *[("nse", "A", 1, "N.A.")] * 3)
    for predicate in ("line_id = 0", "line_id = 1", "line_id < 3"):
        loads.archive_price_lines(warehouse, lines.filter(predicate), ["nse"])
    assert values(warehouse.quarantine("price_lines/all").read(), "line_id") == [
        (0,),
        (1,),
        (2,),
    ]


@pytest.mark.parametrize(("readmit", "entered"), [(True, "ABC"), (False, "BC")])
def test_quotes_are_held_in_raw_archive_until_index_quote_arrives(
    spark, warehouse, readmit, entered
):
    pending_rows = [
        quote("nse", code, 2, 10, run_no=run_no)
        for code, run_no in zip("ABC", (1, 2, 2))
    ]
    archive.merge_quotes(warehouse, make_quotes_df(spark, pending_rows))
    assert read_nse_quotes(warehouse.processed_archive) == []
    incoming_rows = [
        *make_index_quotes(2, run_no=2),
        quote("nse", "C", 2, 11, run_no=2),
    ]
    archive.merge_quotes(
        warehouse, make_quotes_df(spark, incoming_rows), readmit=readmit
    )
    assert read_nse_quotes(warehouse.processed_archive) == [
        (code, 2, 11 if code == "C" else 10) for code in entered
    ]


def test_interrupted_load_is_recovered_before_next_load(
    spark, warehouse, stop_after_commit
):
    quotes = make_quotes_df(
        spark, [*make_index_quotes(1, run_no=2), quote("nse", "A", 1, 13, run_no=2)]
    )
    with stop_after_commit(5):
        archive.apply_runs(warehouse, quotes)
    assert not (warehouse.raw_archive.exists() and warehouse.processed_archive.exists())
    archive.merge_quotes(
        warehouse, make_quotes_df(spark, [quote("nse", "A", 1, 14, run_no=1)])
    )
    assert (
        read_nse_quotes(warehouse.raw_archive)
        == read_nse_quotes(warehouse.processed_archive)
        == [("A", 1, 13)]
    )


def test_merging_late_arriving_quotes_is_crash_safe(
    spark, warehouse, survives_any_stop
):
    initial_rows = [
        *make_index_quotes(1, 2, run_no=2),
        quote("nse", "A", 1, 13, run_no=2),
        quote("nse", "W", 3, 7, run_no=2),
    ]
    archive.merge_quotes(warehouse, make_quotes_df(spark, initial_rows))
    late_quotes = make_quotes_df(
        spark,
        [
            *make_index_quotes(3, run_no=1),
            *(quote("nse", code, 1, 5, run_no=1) for code in "AB"),
        ],
    )
    tables = (
        "raw_archive",
        "processed_archive",
        "increment",
        "fills",
        "outranked_quotes",
    )
    survives_any_stop(
        warehouse,
        lambda target: archive.merge_quotes(target, late_quotes, readmit=True),
        *tables,
    )
    assert read_nse_quotes(warehouse.processed_archive, "run_no") == [
        ("A", 1, 13, 2),
        ("B", 1, 5, 1),
        ("B", 2, 5, None),
        ("B", 3, 5, None),
        ("W", 3, 7, 2),
    ]


def test_initial_market_load_is_crash_safe(spark, warehouse, survives_any_stop):
    lines = [("ful", 1, 3), ("ful", 2, 3), ("ful", 3, 3), ("inc", 3, 4)]
    rows = [
        (n, f"bse.{file_type}.txt", f"bse,B,2018-01-0{day},1,1,1,{nav},1,1")
        for n, (file_type, day, nav) in enumerate(lines)
    ]
    staged_lines = make_df(spark, INPUT_TYPES["staged_lines"], rows)
    tables = "raw_archive", "processed_archive", "history"
    survives_any_stop(
        warehouse,
        lambda target: loads.load_staged(target, staged_lines, ["bse"]),
        *tables,
    )
    assert values(warehouse.history.read(), "nav", "origin") == [(3, "ful")] * 3
