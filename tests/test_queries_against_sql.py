"""Compare each query with its reference SQL, where one exists, on sample, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.awkward import make_boundary_value_tables
from tests.support import (
    QUERIES,
    assert_rows_equal,
    run_sql,
    get_query_sql,
    write_inputs,
)

QUERIES_WITH_SQL = [name for name in QUERIES if get_query_sql(name)]

# Queries whose plan changes when a key is hot or a lookup table is too large to broadcast.
SIZE_SENSITIVE = [
    "backtest_momentum",
    "convert_offset_quotes",
    "daily_master_update",
    "export_history_csv",
    "fifo_lot_returns",
    "fifo_unmatched_quantities",
    "fill_full_history",
    "find_gaps",
    "growth_fund_ranking",
    "quarantine_price_lines",
    "repeated_trades",
    "resolve_trade_identifiers",
    "returns_against_index",
    "security_identity_groups",
    "split_adjusted_lots",
    "statements_to_returns",
    "trade_price_check",
]


def compare(spark, name, input_dir):
    """Assert that a query matches its reference SQL and return the row count."""
    expected = run_sql(get_query_sql(name), input_dir)
    assert_rows_equal(QUERIES[name](spark, input_dir), expected)
    return expected.num_rows


@pytest.fixture(scope="module")
def comparisons(spark, request):
    """Yield futures for the selected comparisons, run concurrently because each leaves most cores idle."""
    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (name, tables): pool.submit(
            compare, spark, name, request.getfixturevalue(tables)
        )
        for name, tables in ((case["name"], case["tables"]) for case in selected_cases)
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir", "empty_dir"])
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(comparisons, name, tables):
    row_count = comparisons[name, tables].result()
    assert (
        row_count or tables == "empty_dir"
    ), "the tables must give the query something to find"


@pytest.mark.usefixtures("as_if_huge")
@pytest.mark.parametrize("name", SIZE_SENSITIVE)
def test_hot_key_splitting_preserves_results(spark, awkward_dir, name):
    compare(spark, name, awkward_dir)


@pytest.mark.parametrize(
    "name",
    [
        "refresh_history",
        "clean_history",
        "top_movers",
        "realized_gains",
        "stream_weekly_bars",
    ],
)
def test_query_matches_reference_sql_on_boundary_values(spark, tmp_path, name):
    assert compare(spark, name, write_inputs(tmp_path, make_boundary_value_tables()))


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name not in QUERIES_WITH_SQL]
)
def test_query_without_reference_sql_returns_no_rows_on_empty_input(
    spark, empty_dir, name
):
    assert QUERIES[name](spark, empty_dir).collect() == []
