"""Tests for query plan properties that determine scalability on large, skewed data."""

import re

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from daymark.analytics.rankings import recent_snapshot
from daymark.operators.asof import get_history_for_changes
from daymark.operators.ordered import LAST_NON_NULL, MIN, SUM, OrderedGroups
from daymark.operators.sessions import build_numbered_sessions
from daymark.operators.skew import (
    two_sided_salted_join,
    find_hot_keys,
    lookup_join,
    salt_hot_keys,
    salted_join,
)
from daymark.sources.inputs import read_inputs
from tests.support import QUERIES, collect_multiset, quote, make_quotes_df, values

ROWS = 300_000

# Queries that return their full query plan instead of reading back a table they have written.
READ_ONLY_QUERIES = [
    "cross_exchange_spread",
    "find_gaps",
    "history_coverage",
    "index_beta",
    "market_breadth",
    "max_drawdown",
    "money_weighted_return",
    "moving_average_crossings",
    "portfolio_daily_value",
    "portfolio_value_at_risk",
    "realized_gains",
    "repeated_trades",
    "restate_fills",
    "revision_report",
    "trade_price_check",
]


def get_query_plan(df, capsys) -> str:
    df.explain()
    return capsys.readouterr().out


def make_skewed_df(spark, num_rows, hot_key):
    """Build a DataFrame with a third of its rows on one hot key, hashed positions and some null amounts."""
    row_id = F.col("id")
    return spark.range(num_rows).select(
        F.when(row_id % 3 == 0, F.lit(hot_key)).otherwise(row_id % 50).alias("key"),
        F.xxhash64(row_id).alias("position"),
        F.when(row_id % 7 < 2, F.hash(row_id) % 100).alias("amount"),
    )


@pytest.mark.parametrize("hot_key", [-1, None])
def test_hot_key_rows_are_distributed_evenly(spark, hot_key):
    df = make_skewed_df(spark, ROWS, hot_key)
    running_totals = (
        OrderedGroups.of(df, ["key"], ["position"])
        .preceding(SUM, total=F.col("amount"))
        .rows()
    )
    hot_key_df = running_totals.withColumn("task", F.spark_partition_id()).where(
        F.col("key").eqNullSafe(hot_key)
    )
    hot_rows_per_task = hot_key_df.toPandas().task.value_counts()
    assert hot_rows_per_task.sum() == ROWS / 3 and hot_rows_per_task.max() < ROWS / 30
    salted_facts, _, join_keys = salt_hot_keys(df, df.select("key").distinct(), ["key"])
    assert (
        salted_facts.groupBy(join_keys).count().agg(F.max("count")).first()[0]
        < ROWS / 30
    )


def test_uniform_distribution_has_no_hot_keys(spark):
    assert (
        find_hot_keys(
            spark.range(2 * ROWS).select((F.col("id") % 10).alias("key")), ["key"]
        )
        is None
    )


@pytest.mark.usefixtures("as_if_huge")
def test_blockwise_aggregates_match_single_window(spark):
    df = make_skewed_df(spark, 120, None)
    amount = F.col("amount")
    groups = (
        OrderedGroups.of(df, ["key"], ["position"])
        .preceding(SUM, total=amount)
        .preceding(MIN, lowest=amount)
        .preceding(LAST_NON_NULL, last=amount)
        .following_sum(rest=amount)
        .overall(SUM, whole=amount)
    )
    key_window = Window.partitionBy("key")
    preceding_window = key_window.orderBy("position").rowsBetween(
        Window.unboundedPreceding, -1
    )
    following_window = key_window.orderBy("position").rowsBetween(
        1, Window.unboundedFollowing
    )
    preceding_aggs = (
        agg.over(preceding_window)
        for agg in (F.sum(amount), F.min(amount), F.last(amount, ignorenulls=True))
    )
    assert groups.blocks is not None
    assert collect_multiset(groups.rows()) == collect_multiset(
        df.select(
            "*",
            *preceding_aggs,
            F.sum(amount).over(following_window),
            F.sum(amount).over(key_window),
        )
    )


@pytest.mark.usefixtures("as_if_huge")
@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(spark, how):
    facts = make_skewed_df(spark, 300, 1)
    lookup = spark.range(40).select((F.col("id") % 20).alias("key"), "id")
    assert collect_multiset(
        salted_join(facts, lookup, ["key"], how)
    ) == collect_multiset(facts.join(lookup, ["key"], how))


@pytest.mark.usefixtures("as_if_huge")
@pytest.mark.parametrize("other_hot_key", [1, 2])
def test_two_sided_salted_join_matches_plain_join(spark, other_hot_key):
    left = make_skewed_df(spark, 90, 1)
    right = make_skewed_df(spark, 60, other_hot_key).toDF("key", "other", "more")
    assert collect_multiset(
        two_sided_salted_join(left, right, ["key"])
    ) == collect_multiset(left.join(right, "key"))


@pytest.mark.usefixtures("as_if_huge")
def test_oversized_lookup_table_is_not_broadcast(spark, capsys):
    assert "Broadcast" not in get_query_plan(
        lookup_join(make_skewed_df(spark, 300, 1), spark.range(9).toDF("key"), ["key"]),
        capsys,
    )


@pytest.mark.parametrize("name", READ_ONLY_QUERIES)
def test_plans_avoid_python_udfs_and_use_only_equi_joins(
    spark, sample_dir, capsys, name
):
    assert not re.search(
        "Python|Arrow|Cartesian|NestedLoop",
        get_query_plan(QUERIES[name](spark, sample_dir), capsys),
    )


def test_lots_are_matched_and_aggregated_in_one_shuffle(spark, sample_dir, capsys):
    assert (
        get_query_plan(QUERIES["realized_gains"](spark, sample_dir), capsys).count(
            "Exchange"
        )
        == 1
    )


def test_ranking_applies_partial_top_n_before_shuffle(spark, sample_dir, capsys):
    assert re.search(
        "WindowGroupLimit .*Partial",
        get_query_plan(QUERIES["top_movers"](spark, sample_dir), capsys),
    )


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, sample_dir, capsys):
    plan = get_query_plan(QUERIES["detect_scale_jumps"](spark, sample_dir), capsys)
    assert "EqualTo(market,mf)" in plan and "open_px" not in plan


def test_recent_snapshot_pushes_down_date_filter(spark, sample_dir, capsys):
    quotes, master = read_inputs(spark, sample_dir, "quote_history", "instruments")
    recent_snapshot(quotes, master, build_numbered_sessions(quotes)).explain(
        "formatted"
    )
    assert "GreaterThanOrEqual(quote_date," in capsys.readouterr().out


def test_find_gaps_scans_only_increment_date_range(spark, sample_dir, capsys):
    QUERIES["find_gaps"](spark, sample_dir).explain("formatted")
    scans = re.findall(
        r"quote_history.parquet\]\nPushedFilters: (.*)", capsys.readouterr().out
    )
    assert any("GreaterThanOrEqual(quote_date" in scan for scan in scans)
    assert all(
        "GreaterThanOrEqual(quote_date" in scan or "EqualTo(market,idx)" in scan
        for scan in scans
    )


@pytest.mark.usefixtures("any_size")
def test_history_for_changes_keeps_latest_prior_row_using_partial_aggregation(
    spark, warehouse, capsys
):
    rows = [
        quote("nse", code, day_no, day_no)
        for code in "ABC"
        for day_no in (1, 2, 3, 5, 6, 7)
    ]
    changes = make_quotes_df(
        spark,
        [quote("nse", "A", 4, 9), quote("nse", "B", 7, 9), quote("nse", "NEW", 7, 9)],
    )
    history_df = get_history_for_changes(
        changes, warehouse.table("quotes").replace(make_quotes_df(spark, rows))
    )
    assert re.search(
        r"partial_max_by((?!Exchange).)*quote_date#\d+ < 2018-01-04",
        get_query_plan(history_df, capsys),
        re.DOTALL,
    )
    assert values(history_df, "code", "nav") == [
        ("A", 3),
        ("A", 5),
        ("A", 6),
        ("A", 7),
        ("B", 6),
        ("B", 7),
    ]


def test_single_market_read_uses_partition_pruning(
    spark, warehouse, sample_dir, capsys
):
    stored = warehouse.history.replace(*read_inputs(spark, sample_dir, "quote_history"))
    build_numbered_sessions(stored).explain("formatted")
    assert re.search(r"PartitionFilters: .*market.*idx", capsys.readouterr().out)
