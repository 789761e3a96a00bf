"""Tests for batch job side outputs, crash recovery and idempotency."""

from daymark.model import QUOTE_COLUMNS
from daymark.operators.gaps import with_fill_flag
from daymark.operators.sessions import session_dates
from daymark.plans import archive, master, nightly, portfolio, prices
from daymark.plans.ledger import Ledger
from daymark.queries.feeds_sql import CONVERTED_QUOTES
from daymark.queries.shared_sql import QUOTE_KEY_COLUMNS, QUOTE, latest_quotes_sql
from daymark.sources.inputs import read_inputs
from tests.support import (
    QUERIES,
    assert_rows_equal,
    collect_multiset,
    day,
    make_index_quotes,
    make_master_df,
    quote,
    run_sql,
    get_query_sql,
    values,
    write_inputs,
)


def test_nightly_job_recovers_from_crash_and_is_idempotent(
    spark, warehouse, awkward_dir, stop_after_commit
):
    nightly.initialize(
        warehouse, *read_inputs(spark, awkward_dir, "quote_history", "instruments")
    )
    nightly_inputs = nightly.Delivery.read(spark, awkward_dir)
    with stop_after_commit(17) as crash:
        nightly.run_nightly(warehouse, nightly_inputs)
    assert crash.has_happened

    raw_archive_sql = f"""
        WITH converted AS ({CONVERTED_QUOTES})
        SELECT {QUOTE} FROM ({latest_quotes_sql("converted")})
        UNION ALL SELECT * FROM quote_history ANTI JOIN converted USING ({QUOTE_KEY_COLUMNS})
    """
    portfolio_sql = get_query_sql("rebuild_portfolio").replace(
        "FROM instruments", f"FROM ({get_query_sql('load_master')})"
    )
    for _ in range(2):
        cleaned = nightly.run_nightly(warehouse, nightly_inputs)
        assert_rows_equal(
            with_fill_flag(cleaned), run_sql(get_query_sql("daily_update"), awkward_dir)
        )
        for table, sql in [
            (warehouse.raw_archive, raw_archive_sql),
            (warehouse.pruned_master, get_query_sql("daily_master_update")),
            (warehouse.portfolio, portfolio_sql),
            (warehouse.fund_houses, get_query_sql("refresh_fund_houses")),
        ]:
            assert_rows_equal(table.read().drop("run_no"), run_sql(sql, awkward_dir))
        archived_fills = collect_multiset(
            warehouse.processed_archive.read()
            .filter("origin = 'fill'")
            .select(QUOTE_COLUMNS)
        )
        assert (
            archived_fills
            and collect_multiset(warehouse.fills.read().select(QUOTE_COLUMNS))
            == archived_fills
        )
        assert (
            collect_multiset(
                warehouse.filled_increment.read()
                .filter("origin = 'fill'")
                .select(QUOTE_COLUMNS)
            )
            == archived_fills
        )
        assert (
            warehouse.quarantine("price_lines/all")
            .read()
            .groupBy("line_id")
            .count()
            .filter("count > 1")
            .isEmpty()
        )

    removed = warehouse.report("removed_instruments").read().drop("reason").distinct()
    assert collect_multiset(removed) + collect_multiset(
        warehouse.pruned_master.read()
    ) == collect_multiset(warehouse.master.read())


def test_interrupted_run_is_applied_exactly_once(
    spark, warehouse, sample_dir, stop_after_commit
):
    quotes, batches = read_inputs(spark, sample_dir, "quote_history", "quote_batches")
    archive.run_initial_load(warehouse, quotes, session_dates(quotes))
    archive.apply_run(warehouse, batches, 1)
    for commit_count, expected_latest_run in [(2, 1), (5, 2)]:
        with stop_after_commit(commit_count):
            archive.apply_run(warehouse, batches, 2)
        assert set(Ledger(warehouse, read_only=True).newest_runs().values()) == {
            expected_latest_run
        }
    archive.apply_runs(warehouse, batches)
    archive.apply_run(warehouse, batches, 5)

    assert_rows_equal(
        with_fill_flag(warehouse.processed_archive.read()),
        run_sql(get_query_sql("refresh_history"), sample_dir),
    )
    assert_rows_equal(
        warehouse.raw_archive.read(),
        run_sql(get_query_sql("archive_upsert"), sample_dir),
    )
    logged_fills = collect_multiset(warehouse.run_fills.read().select(QUOTE_COLUMNS))
    assert max(logged_fills.values()) == 1
    assert (
        collect_multiset(
            warehouse.processed_archive.read()
            .filter("origin = 'fill'")
            .select(QUOTE_COLUMNS)
        )
        <= logged_fills
    )


def test_bse_codes_missing_from_priority_sources_are_reported(spark, warehouse):
    for list_name, codes in {
        "bse_scrip": "A",
        "bse_daily": "AB",
        "bse_listing": "BC",
    }.items():
        warehouse.instrument_list(list_name).replace(
            make_master_df(spark, *(("bse", code) for code in codes))
        )
    merged = master.merge_bse_lists(warehouse, priority=["bse_scrip", "bse_daily"])
    assert values(merged, "code", "list_name") == [
        ("A", "bse_scrip"),
        ("B", "bse_daily"),
    ]
    assert values(warehouse.report("unmatched_bse_codes").read()) == [("bse", "C")]
    master.merge_bse_lists(warehouse)
    assert values(warehouse.report("unmatched_bse_codes").read()) == []


def test_removal_audit_appends_once_per_date(spark, warehouse, awkward_dir):
    inputs = read_inputs(spark, awkward_dir, "instruments", "quote_history")
    counts = [
        master.audit_removals(warehouse, *inputs, as_of).count()
        for as_of in (None, None, day(1))
    ]
    assert warehouse.table("removal_audit").read().count() == counts[0] + counts[2]


def test_quarantine_counts_match_rejected_lines(spark, warehouse, awkward_dir):
    inputs = read_inputs(spark, awkward_dir, "price_lines", "list_lines")
    rejected = prices.quarantine_price_lines(warehouse, *inputs)
    assert collect_multiset(rejected.drop("reason")) <= collect_multiset(inputs[0])
    counts = {
        row[:3]: row.line_count
        for row in warehouse.report("rejected_line_counts").read().collect()
    }
    assert counts == collect_multiset(rejected.select("run_no", "market", "reason"))


def test_trades_without_an_isin_are_reported(spark, warehouse, awkward_dir):
    portfolio.statements_to_returns(
        warehouse, *read_inputs(spark, awkward_dir, "broker_lines", "instruments")
    )
    expected_sql = f"FROM ({get_query_sql('rebuild_portfolio')}) WHERE coalesce(isin, '') IN ('', 'NA')"
    assert_rows_equal(
        warehouse.report("trades_without_isin").read(),
        run_sql(expected_sql, awkward_dir),
    )


def test_assets_view_uses_repaired_prices(spark, tmp_path):
    nav_by_day = dict(zip(range(1, 6), [10, 10, 100, 110, 120]))
    tables = {
        "quote_history": [
            *make_index_quotes(*nav_by_day),
            *(quote("mf", "A", *point) for point in nav_by_day.items()),
        ],
        "instruments": [("mf", "A", "Alpha", "ZZ")],
        "trades": [(1, "bank", "mf", "A", None, "Buy", 5, 10, day(1))],
    }
    assets = QUERIES["refresh_reporting_views"](spark, write_inputs(tmp_path, tables))
    assert values(
        assets, "inst_name", "nav", "market_value", "total_gain", "recent_change_pct"
    ) == [("Alpha", 12, 60, 10, 20)]
