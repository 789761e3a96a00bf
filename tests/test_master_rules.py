"""Example-based tests for merging, pruning and reconciling instruments."""

import pytest

from daymark.analytics.listings import group_listings_by_isin
from daymark.analytics.names import match_listings_by_name
from daymark.model import TRADE_TYPES
from daymark.operators.master import (
    dedupe_master,
    merge_masters_by_priority,
    union_source_lists,
)
from daymark.operators.pruning import find_removal_reasons
from daymark.operators.sessions import build_numbered_sessions
from daymark.operators.trades import resolve_identifiers
from daymark.queries.master_sql import ALL_SIMILAR_NAMES
from tests.support import (
    QUERIES,
    day,
    make_df,
    make_index_quotes,
    make_master_df,
    quote,
    make_quotes_df,
    run_sql,
    values,
)


def test_merge_takes_whole_rows_from_highest_priority_source(spark):
    primary = make_master_df(spark, ("bse", "1", ""), ("bse", "1", "Other"))
    secondary = make_master_df(spark, ("bse", "1", "Fuller"), ("bse", "2", "Only"))
    merged = merge_masters_by_priority(
        union_source_lists({"b": secondary, "a": primary}), ["a", "b"]
    )
    expected = [("1", "a", ""), ("1", "a", "Other"), ("2", "b", "Only")]
    assert values(merged, "code", "list_name", "inst_name") == expected


def test_dedupe_master_keeps_max_series(spark):
    master = make_master_df(
        spark,
        *(("nse", "A", "Name", "ZZ", series) for series in ("BE", None, "EQ", "BZ")),
    )
    assert values(dedupe_master(master), "inst_type") == [("EQ",)]


def test_pruning_rule_boundaries(spark):
    rows = [
        quote("nse", "IDLE", 25, 1, volume=0),
        quote("nse", "IDLE", 26, 2, volume=9),
        quote("nse", "UNREPORTED", 25, 1),
        quote("nse", "UNREPORTED", 26, 2),
        quote("mf", "FRESH", 18, 1, volume=0),
        quote("mf", "FRESH", 20, 2, volume=0),
        quote("mf", "STALE", 18, 1),
        quote("mf", "STALE", 19, 2),
        quote("mf", "FLAT", 17, 1),
        quote("mf", "FLAT", 29, 2),
    ]
    quotes = make_quotes_df(spark, [*rows, *make_index_quotes(*range(10, 30))])
    listings = {(row["market"], row["code"], "Name") for row in rows}
    master = make_master_df(spark, *listings, ("mf", "NEVER", "An UNclaimed plan"))
    assert values(
        find_removal_reasons(master, quotes, build_numbered_sessions(quotes), day(29)),
        "code",
        "reason",
    ) == [
        ("FLAT", "flat_price"),
        ("IDLE", "zero_volume"),
        ("NEVER", "stale"),
        ("NEVER", "unclaimed"),
        ("STALE", "stale"),
    ]


def test_nse_trade_with_bse_code_resolves_to_nse_code(spark):
    master = make_master_df(
        spark,
        ("bse", "500001", "", "ZZ1"),
        ("nse", "ACME", "", "ZZ1"),
        ("nse", "OLDACME", "", "ZZ1"),
    )
    trades = make_df(spark, TRADE_TYPES, [(1, "discount", "nse", "500001")])
    assert values(
        resolve_identifiers(trades, master), "code", "isin", "isin_source"
    ) == [("ACME", "ZZ1", "bse")]


def test_long_chains_and_hot_isins_each_form_one_connected_component(spark):
    chain_rows = [
        ("nse", f"C{n:03d}", f"ZZ{n + offset}") for n in range(120) for offset in (0, 1)
    ]
    hot_isin_rows = [("bse", f"S{n:03d}", "CROWD") for n in range(200)]
    isolated_rows = [("mf", "C000", "NA"), ("mf", "X", "NA")]
    trades = make_df(
        spark,
        TRADE_TYPES,
        [
            (n, None, *row)
            for n, row in enumerate(chain_rows + hot_isin_rows + isolated_rows)
        ],
    )
    groups = (
        group_listings_by_isin(make_master_df(spark), trades)
        .groupBy("group_market", "group_code", "group_size")
        .count()
    )
    assert values(groups) == [
        ("bse", "S000", 200, 200),
        ("mf", "C000", 1, 1),
        ("mf", "X", 1, 1),
        ("nse", "C000", 120, 120),
    ]


@pytest.mark.parametrize("tables", ["large_dir", "awkward_dir"])
def test_name_matching_has_high_recall_and_no_false_positives(spark, request, tables):
    input_dir = request.getfixturevalue(tables)
    expected = set(zip(*run_sql(ALL_SIMILAR_NAMES, input_dir).to_pydict().values()))
    actual = values(QUERIES["match_listings_by_name"](spark, input_dir))
    assert set(actual) <= expected
    assert len(set(actual)) == len(actual) >= 0.95 * len(expected) > 0


@pytest.mark.usefixtures("as_if_huge")
def test_name_matching_finds_all_pairs_for_hot_key(spark):
    same_name_rows = [("nse", str(n), "Acme and Sons Ltd.", "NA") for n in range(300)]
    stopword_only_rows = [(market, "X", "Ltd", "NA") for market in ("nse", "bse")]
    master = make_master_df(
        spark,
        *same_name_rows,
        *stopword_only_rows,
        ("bse", "1", "ACME SONS LIMITED", "NA"),
    )
    assert (
        values(match_listings_by_name(master), "similarity", "same_isin")
        == [(1, False)] * 300
    )
