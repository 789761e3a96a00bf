"""Tests for consecutive nightly runs and all load types against a single warehouse."""

from datetime import date
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc

from daymark.model import QUOTE_COLUMNS
from daymark.plans import archive, history, loads, nightly, reports
from daymark.queries.history_sql import NIGHTLY_CTES, apply_runs_sql
from daymark.queries.shared_sql import (
    QUOTE_TIEBREAK_ORDER,
    QUOTE_KEY_COLUMNS,
    QUOTE,
    clean_quotes_sql,
    sessions_sql,
)
from daymark.sources.inputs import INPUT_TYPES
from tests.support import (
    QUERIES,
    assert_rows_equal,
    day,
    make_delivery,
    make_df,
    make_index_quotes,
    make_master_df,
    price_lines,
    quote,
    make_quotes_df,
    run_sql,
    get_query_sql,
    values,
)

CONTROL_TOTALS_SQL = """
    SELECT {night}::INTEGER AS night_no, table_name, coalesce(market, 'unknown') AS market, count(*) AS row_count,
           count(DISTINCT code) AS code_count, count(*) FILTER (is_filled) AS fill_count, sum(nav) AS total
    FROM (
        SELECT 'history' AS table_name, market, code, is_filled, nav FROM history
        UNION ALL SELECT 'master', market, code, false, NULL FROM master
        UNION ALL SELECT 'portfolio', market, code, false, qty FROM portfolio
    )
    GROUP BY ALL
"""


def test_consecutive_nights_match_nightly_sql_applied_sequentially(spark, awkward_dir):
    lines = run_sql("FROM price_lines", awkward_dir)
    portfolio_sql = get_query_sql("rebuild_portfolio").replace(
        "FROM instruments", f"FROM ({get_query_sql('load_master')})"
    )
    statements = dict(
        history=get_query_sql("daily_update"),
        master=get_query_sql("daily_master_update"),
        portfolio=portfolio_sql,
    )
    previous_state, snapshots = {}, []
    for run_no in sorted(set(lines["run_no"].to_pylist())):
        inputs = dict(
            previous_state, price_lines=lines.filter(pc.field("run_no") == run_no)
        )
        snapshot = {
            name: run_sql(sql, awkward_dir, **inputs)
            for name, sql in statements.items()
        }
        filled = run_sql(f"WITH {NIGHTLY_CTES} FROM filled", awkward_dir, **inputs)
        if snapshots:
            preserve_fill_flags_sql = f"""
                SELECT new.* REPLACE (new.is_filled OR coalesce(old.is_filled, false) AS is_filled)
                FROM new LEFT JOIN (FROM old ANTI JOIN ({get_query_sql("build_increment")}) USING ({QUOTE_KEY_COLUMNS})) old USING ({QUOTE_KEY_COLUMNS})
            """
            histories = dict(new=snapshot["history"], old=snapshots[-1]["history"])
            snapshot["history"] = run_sql(
                preserve_fill_flags_sql, awkward_dir, **inputs, **histories
            )
        snapshots.append(snapshot)
        previous_state = dict(
            quote_history=filled.select(QUOTE_COLUMNS), instruments=snapshot["master"]
        )

    numbered_snapshots = enumerate(snapshots + snapshots[-1:], start=1)
    expected = pa.concat_tables(
        run_sql(CONTROL_TOTALS_SQL.format(night=n), awkward_dir, **snapshot)
        for n, snapshot in numbered_snapshots
    )
    assert len(snapshots) > 1
    assert_rows_equal(QUERIES["consecutive_nights"](spark, awkward_dir), expected)


def test_all_load_types_consolidate_into_one_history(spark, awkward_dir):
    staged_sql = f"FROM ({get_query_sql('validate_staged_quotes')}) WHERE verdict = 'ok' AND file_name = market || '.inc.txt'"
    sources = {
        "stored": "quote_history",
        "offset": f"({get_query_sql('convert_offset_quotes')})",
        "zip": "zipped",
    }
    union_sql = " UNION ALL ".join(
        f"SELECT {QUOTE}, '{origin}' AS origin, {load_order} AS turn FROM {relation}"
        for load_order, (origin, relation) in enumerate(
            {**sources, "staged": f"({staged_sql})"}.items()
        )
    )
    initial_history_sql = f"""
        SELECT * EXCLUDE (turn) FROM ({union_sql}) WHERE turn = 0 OR market IN ('idx', 'nse', 'bse', 'mf')
        QUALIFY row_number() OVER (PARTITION BY {QUOTE_KEY_COLUMNS} ORDER BY turn DESC, {QUOTE_TIEBREAK_ORDER}) = 1
    """
    expected_sql = f"""
        WITH final AS ({apply_runs_sql(initial_history_sql)}), sessions AS ({sessions_sql("final")})
        SELECT {QUOTE}, origin, seq FROM ({clean_quotes_sql("final", "sessions")}) LEFT JOIN sessions USING (quote_date)
    """
    zipped = QUERIES["convert_zipped_quotes"](spark, awkward_dir).toArrow()
    assert_rows_equal(
        QUERIES["consolidate_history"](spark, awkward_dir),
        run_sql(expected_sql, awkward_dir, zipped=zipped),
    )


def test_staged_load_is_full_for_new_market_and_incremental_for_existing(
    spark, warehouse
):
    archive.run_initial_load(
        warehouse,
        make_quotes_df(spark, [quote("nse", "A", n, 1, volume=5) for n in (1, 2)]),
    )
    lines = [
        ("nse.ful.txt", "nse,A,2018-01-01,NULL,NULL,NULL,9,NULL,NULL"),
        ("nse.inc.txt", "nse,A,2018-01-02,NULL,NULL,NULL,2,NULL,NULL"),
        ("nse.inc.txt", "nse,A,2018-01-03,NULL,NULL,NULL,NULL,NULL,NULL"),
        ("bse.ful.txt", "bse,B,2018-01-01,NULL,NULL,NULL,3,NULL,NULL"),
        ("bse.inc.txt", "bse,B,2018-01-01,NULL,NULL,NULL,4,NULL,NULL"),
    ]
    staged = make_df(
        spark, INPUT_TYPES["staged_lines"], [(n, *line) for n, line in enumerate(lines)]
    )

    def load_and_read_history(*markets):
        loads.load_staged(warehouse, staged, markets)
        return values(warehouse.history.read(), "nav", "volume", "origin")

    nse_rows = [(1, 5, "stored"), (2, None, "inc")]
    assert load_and_read_history("nse") == load_and_read_history("nse") == nse_rows
    assert values(
        warehouse.quarantine("staged_lines/nse").read(), "line_id", "verdict"
    ) == [(2, "bad_nav")]
    assert load_and_read_history("bse") == [*nse_rows, (3, None, "ful")]
    assert load_and_read_history("bse", "mf") == [*nse_rows, (4, None, "inc")]
    assert values(warehouse.report("absent_files/bse-mf").read()) == [("mf.ful.txt",)]


def test_late_feed_updates_only_its_market_without_overwriting_later_runs(
    spark, warehouse
):
    archive.run_initial_load(
        warehouse,
        make_quotes_df(
            spark, [*make_index_quotes(1, 2, 3, 4), quote("bse", "B", 1, 5)]
        ),
    )
    loads.archive_price_lines(
        warehouse, price_lines(spark, 2, ("nse", "A", 4, 13)), ["nse"]
    )
    loads.archive_price_lines(
        warehouse,
        price_lines(spark, 1, *(("nse", "A", n, 12) for n in (1, 3, 4))),
        ["nse"],
    )
    stored = values(
        warehouse.processed_archive.read(market="nse"), "quote_date", "nav", "origin"
    )
    assert stored == [(1, 12, "run"), (2, 12, "fill"), (3, 12, "run"), (4, 13, "run")]
    for table in (warehouse.raw_archive, warehouse.processed_archive):
        assert table.parts(written_after=1) == {("nse", 2018, 1)}


def test_nightly_run_is_correct_without_reading_old_equity_or_fund_partitions(
    spark, warehouse
):
    def make_year_end_quote(year, market, code, nav, volume=0):
        return quote(market, code, 1, nav, quote_date=date(year, 12, 29), volume=volume)

    years = range(2008, 2018)
    fund = ("mf", "100001", "Fund", "")
    stored = [
        make_year_end_quote(year, "idx", "I", 1) for year in years
    ] + make_index_quotes(*range(1, 22))
    stored += [
        make_year_end_quote(year, *fund[:2], 2 if year < 2010 else 20, None)
        for year in years
    ]
    stored += [make_year_end_quote(year, "nse", "IDLE", 5) for year in years] + [
        make_year_end_quote(2009, "nse", "PAUSED", 7, volume=100)
    ]
    equities = [("nse", code, code, "") for code in ("IDLE", "PAUSED")]
    nightly.initialize(
        warehouse, make_quotes_df(spark, stored), make_master_df(spark, *equities)
    )
    warehouse.instrument_list("mf").replace(make_master_df(spark, fund))
    history.refresh(warehouse)
    for table in (
        warehouse.raw_archive,
        warehouse.processed_archive,
        warehouse.history,
    ):
        for path in Path(table.path).rglob("*.parquet"):
            if "market=idx" not in path.parts and path.parents[1].name < "year=2017":
                path.write_text(
                    "deliberately corrupted, so that reading this year fails the test"
                )

    incoming = [
        ("idx", "I", 22, 1),
        ("idx", "I", 23, 1),
        ("nse", "PAUSED", 23, 8),
        ("mf", "100001", 23, 21),
    ]
    lines = price_lines(
        spark, 1, *incoming, ("nse", "IDLE", 22, 5), ("nse", "IDLE", 23, 6)
    )
    nightly.run_nightly(warehouse, make_delivery(spark, lines))
    reports.refresh_stored_views(warehouse)

    new_quotes = warehouse.history.read(since=day(22)).filter(
        "code in ('PAUSED', '100001')"
    )
    assert values(new_quotes, "quote_date", "nav", "origin") == [
        (22, 7, "fill"),
        (23, 2.1, "run"),
        (23, 8, "run"),
    ]
    removed = warehouse.report("removed_instruments").read().filter("market = 'nse'")
    assert values(removed, "code", "reason") == [("IDLE", "zero_volume")]
