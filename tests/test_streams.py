"""Tests for streaming jobs across multiple micro-batches, including restarts and batch replay."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from daymark.sources.inputs import INPUT_TYPES, read_inputs, stream_input
from daymark.streaming import boards, gate, quotes, runs, trades
from tests.brute_force import match_fifo_lots, trades_by_instrument
from tests.support import (
    assert_rows_equal,
    day,
    make_df,
    make_index_quotes,
    quote,
    make_quotes_df,
    run_sql,
    get_query_sql,
    to_arrow,
    values,
)


class LandingFolder:
    """Landing directory for the Parquet files of one input table."""

    def __init__(self, spark, folder: Path, table: str):
        self.spark = spark
        self.folder = folder
        self.table = table
        self.files = folder / f"{table}.parquet"
        self.files.mkdir()

    def add(self, rows: pa.Table | list):
        """Write ``rows`` to a new file and return a streaming DataFrame over all files."""
        rows = (
            rows
            if isinstance(rows, pa.Table)
            else to_arrow(INPUT_TYPES[self.table], rows)
        )
        pq.write_table(rows, self.files / f"{len(list(self.files.iterdir()))}.parquet")
        return stream_input(self.spark, str(self.folder), self.table)


def feed(job, warehouse, landing, batches, static_inputs, stop_after_commit):
    """Run ``job`` after each batch lands. On the second batch, interrupt it after one commit, then after two."""
    for batch_index, batch in enumerate(batches):
        stream = landing.add(batch)
        for commits in (1, 2) if batch_index == 1 else ():
            with stop_after_commit(commits) as interruption:
                try:
                    job(warehouse, stream, *static_inputs)
                except StreamingQueryException:
                    assert interruption.has_happened
            assert interruption.has_happened or commits > 1
        result = job(warehouse, stream, *static_inputs)
    return result


def split_into_thirds(rows: pa.Table) -> list[pa.Table]:
    size = len(rows) // 3 + 1
    return [rows.slice(start, size) for start in range(0, len(rows), size)]


@pytest.mark.parametrize(
    ("query", "job", "streamed", "static"),
    [
        ("stream_convert_prices", quotes.convert_prices, "price_lines", ["list_lines"]),
        ("stream_distinct_quotes", quotes.distinct_quotes, "quote_batches", []),
        ("stream_session_gate", gate.session_gate, "quote_batches", ["quote_history"]),
        (
            "stream_latest_quotes",
            boards.latest_quotes,
            "quote_batches",
            ["quote_history"],
        ),
        ("stream_weekly_bars", boards.weekly_bars, "quote_batches", []),
        ("stream_jump_alerts", boards.jump_alerts, "quote_batches", ["quote_history"]),
        ("stream_positions", trades.positions, "trades", []),
    ],
)
def test_result_is_independent_of_arrival_order_and_batching(
    spark,
    warehouse,
    awkward_dir,
    tmp_path,
    stop_after_commit,
    query,
    job,
    streamed,
    static,
):
    rows = pq.read_table(f"{awkward_dir}/{streamed}.parquet")
    shuffled = rows.take(random.Random(1).sample(range(len(rows)), len(rows)))
    landing = LandingFolder(spark, tmp_path, streamed)
    static_inputs = read_inputs(spark, awkward_dir, *static)
    result = feed(
        job,
        warehouse,
        landing,
        split_into_thirds(shuffled),
        static_inputs,
        stop_after_commit,
    )
    assert_rows_equal(result, run_sql(get_query_sql(query), awkward_dir))


def test_history_is_independent_of_run_batching(
    spark, warehouse, awkward_dir, tmp_path, stop_after_commit
):
    rows = pq.read_table(f"{awkward_dir}/quote_batches.parquet")
    run_no = pc.field("run_no")
    batches = map(
        rows.filter,
        [run_no <= 2, (run_no >= 2) & (run_no <= 8), run_no == 9, run_no > 9],
    )
    landing = LandingFolder(spark, tmp_path, "quote_batches")
    history = read_inputs(spark, awkward_dir, "quote_history")
    result = feed(
        runs.refresh_history, warehouse, landing, batches, history, stop_after_commit
    )
    assert_rows_equal(result, run_sql(get_query_sql("refresh_history"), awkward_dir))
    assert_rows_equal(
        warehouse.raw_archive.read(),
        run_sql(get_query_sql("archive_upsert"), awkward_dir),
    )


def make_three_file_run(run_no: int) -> list[list[dict]]:
    """Build one run as three files. Applied separately, they would not gap-fill A on days added only by B's file."""
    share_files = [
        [quote("nse", code, day_no, 10 * run_no, run_no=run_no)]
        for code, day_no in (("A", 1), ("B", 3))
    ]
    return [make_index_quotes(1, 2, 3, run_no=run_no), *share_files]


EXPECTED_COMPLETE_RUN = [
    ("A", 1, False),
    ("A", 2, True),
    ("A", 3, True),
    ("B", 3, False),
]


def test_multi_file_run_is_applied_as_a_unit_after_stream_catches_up(
    spark, warehouse, tmp_path
):
    landing = LandingFolder(spark, tmp_path, "quote_batches")
    for rows in make_three_file_run(1):
        landing.add(rows)
    stream = stream_input(spark, str(tmp_path), "quote_batches", files_per_arrival=1)
    result = runs.refresh_history(warehouse, stream, make_quotes_df(spark, []))
    assert (
        values(result.filter("market = 'nse'"), "code", "quote_date", "is_filled")
        == EXPECTED_COMPLETE_RUN
    )


def test_run_is_buffered_until_marker_all_rows_and_earlier_runs_arrive(
    spark, warehouse, tmp_path
):
    landing, (index_quotes, a_quotes, b_quotes) = LandingFolder(
        spark, tmp_path, "quote_batches"
    ), make_three_file_run(1)

    def ingest_and_get_nse_history(rows, *markers):
        markers_df = make_df(spark, INPUT_TYPES["run_markers"], markers)
        result = runs.refresh_history(
            warehouse, landing.add(rows), make_quotes_df(spark, []), markers_df
        )
        return values(
            result.filter("market = 'nse'"), "code", "quote_date", "is_filled"
        )

    assert ingest_and_get_nse_history(index_quotes + a_quotes) == []
    assert (
        ingest_and_get_nse_history(
            [*a_quotes, quote("nse", "C", 3, 5, run_no=2)], (1, 5), (2, 1)
        )
        == []
    )
    assert ingest_and_get_nse_history(b_quotes, (1, 5), (2, 1)) == [
        *EXPECTED_COMPLETE_RUN,
        ("C", 3, False),
    ]
    late_and_unmarked = [
        quote("nse", "D", 3, 5, run_no=1),
        quote("nse", "E", 3, 5, run_no=3),
    ]
    assert ingest_and_get_nse_history(late_and_unmarked, (1, 5), (2, 1)) == [
        *EXPECTED_COMPLETE_RUN,
        ("C", 3, False),
        ("D", 3, False),
    ]
    assert values(runs.held_runs(warehouse).read(), "code") == [("E",)]


def test_open_lots_persist_across_restarts(
    spark, warehouse, awkward_dir, tmp_path, stop_after_commit
):
    sorted_trades = pq.read_table(f"{awkward_dir}/trades.parquet").sort_by("trade_id")
    landing = LandingFolder(spark, tmp_path, "trades")
    result = feed(
        trades.fifo_returns,
        warehouse,
        landing,
        split_into_thirds(sorted_trades),
        [],
        stop_after_commit,
    )
    assert_rows_equal(
        result,
        match_fifo_lots(trades_by_instrument(awkward_dir, "trade_id")).drop_columns(
            "buy_date"
        ),
    )


def test_out_of_order_trade_raises(spark, warehouse, tmp_path):
    landing = LandingFolder(spark, tmp_path, "trades")
    trade_fields = ("bank", "nse", "A", None, "Buy", 1, 10, day(1))
    trades.fifo_returns(warehouse, landing.add([(7, *trade_fields)]))
    with pytest.raises(StreamingQueryException, match="trade 5 arrived after trade 7"):
        trades.fifo_returns(
            warehouse, landing.add([(5, *trade_fields), (8, *trade_fields)])
        )


def test_jump_alerts_are_raised_and_retracted(spark, warehouse, tmp_path):
    history = make_quotes_df(
        spark,
        [*make_index_quotes(22), quote("mf", "A", 22, 10), quote("mf", "B", 22, 10)],
    )
    landing = LandingFolder(spark, tmp_path, "quote_batches")

    def ingest_and_get_alerts(rows):
        return [
            code
            for (code,) in values(
                boards.jump_alerts(warehouse, landing.add(rows), history), "code"
            )
        ]

    assert (
        ingest_and_get_alerts([quote("mf", code, 24, 100, run_no=1) for code in "AB"])
        == []
    )
    assert ingest_and_get_alerts(make_index_quotes(24, run_no=2)) == ["A", "B"]
    assert ingest_and_get_alerts([quote("mf", "A", 24, 10, run_no=3)]) == ["B"]
    assert ingest_and_get_alerts(make_index_quotes(23, run_no=4)) == []


def test_retracted_price_falls_back_to_previous_quote(spark, warehouse, tmp_path):
    history = make_quotes_df(
        spark, [*make_index_quotes(*range(1, 13)), quote("nse", "A", 2, 10)]
    )
    landing = LandingFolder(spark, tmp_path, "quote_batches")

    def ingest_and_get_latest_quote(nav, run_no):
        latest_quotes = boards.latest_quotes(
            warehouse, landing.add([quote("nse", "A", 3, nav, run_no=run_no)]), history
        )
        return values(
            latest_quotes.filter("code = 'A'"),
            "quote_date",
            "nav",
            "sessions_behind",
            "is_stale",
        )

    assert ingest_and_get_latest_quote(11, run_no=1) == [(3, 11, 9, False)]
    assert ingest_and_get_latest_quote(0, run_no=3) == [(2, 10, 10, True)]
    assert ingest_and_get_latest_quote(12, run_no=2) == [(2, 10, 10, True)]


def test_weekly_bar_is_deleted_when_its_only_quote_is_retracted(
    spark, warehouse, tmp_path
):
    landing = LandingFolder(spark, tmp_path, "quote_batches")
    bars = boards.weekly_bars(
        warehouse, landing.add([quote("nse", "A", 7, 10, run_no=1)])
    )
    assert values(bars, "week_start", "last_nav") == [(1, 10)]
    assert boards.weekly_bars(
        warehouse, landing.add([quote("nse", "A", 7, 0, run_no=2)])
    ).isEmpty()
