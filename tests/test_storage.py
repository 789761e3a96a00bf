"""Tests for warehouse tables and scratch storage."""

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from daymark.operators.revisions import upsert_history
from daymark.runtime import run_concurrently
from daymark.storage.journal import Journal
from daymark.storage.layout import Partition, count_rows_by_day
from daymark.storage.scratch import materialize, scratch_scope
from daymark.storage.warehouse import Warehouse
from tests.support import quote, make_quotes_df, values


def test_upsert_rewrites_only_affected_partitions(spark, warehouse):
    table = warehouse.history
    unaffected_quotes = [
        quote("nse", "A", 1, 1, quote_date=date(year, 6, 1)) for year in (2017, 2018)
    ]
    before = table.replace(
        make_quotes_df(
            spark,
            [
                *unaffected_quotes,
                quote("nse", "A", 2, 2, volume=9),
                quote("bse", "A", 2, 3),
            ],
        )
    )
    for changes in ([quote("nse", "A", 2, 4)], []):
        table.merge(make_quotes_df(spark, changes), upsert_history)
    after = table.read()

    assert values(after, "nav", "volume") == [
        (1, None),
        (1, None),
        (3, None),
        (4, None),
    ]
    rewritten_files = set(before.inputFiles()) ^ set(after.inputFiles())
    assert rewritten_files and all(
        "market=nse/year=2018/month=1/" in path for path in rewritten_files
    )
    assert [path.split("/")[-3:] for path in warehouse.superseded()] == [
        ["market=nse", "year=2018", "month=1"]
    ]
    assert (
        values(table.read([Partition("nse", 2017)]), "nav")
        == values(table.read([Partition("nse", 2018, 6)]), "nav")
        == [(1,)]
    )
    assert values(before, "nav") == [(1,), (1,), (2,), (3,)]
    assert table.version() == 2 and table.merged_days(after=1) == {
        ("nse", date(2018, 1, 2))
    }
    assert table.merged_days(after=0) is None


def test_table_without_month_partitions_merges_by_year(spark, warehouse):
    table = warehouse.quotes("yearly")
    june_quote = quote("nse", "A", 1, 1, quote_date=date(2018, 6, 1))
    table.create(make_quotes_df(spark, [june_quote, quote("nse", "A", 2, 2)]))
    table.merge(make_quotes_df(spark, [quote("nse", "A", 2, 4)]), upsert_history)
    assert values(table.read(), "nav") == [(1,), (4,)] and table.parts() == {
        Partition("nse", 2018)
    }
    assert values(table.read_days({("nse", date(2018, 1, 2))}), "nav") == [(4,)]


def make_unclustered_quotes(spark, num_rows: int):
    """Build a year of quotes for two markets, with both markets and most dates in each of 16 Spark partitions."""
    row_id = F.col("id")
    return spark.range(num_rows, numPartitions=16).select(
        F.when(row_id % 10 == 0, "bse").otherwise("nse").alias("market"),
        row_id.cast("string").alias("code"),
        F.date_add(F.lit(date(2018, 1, 1)), (row_id % 359).cast("int")).alias(
            "quote_date"
        ),
    )


def test_file_count_matches_partition_count_regardless_of_tasks_or_upserts(
    spark, warehouse
):
    table = warehouse.history
    quotes = make_unclustered_quotes(spark, 2000)
    file_counts = [len(table.replace(quotes).inputFiles())]
    for i in range(10):
        table.merge(quotes.filter(F.col("code") % 11 == i), upsert_history)
        file_counts.append(len(table.read().inputFiles()))
    assert file_counts == [len(table.parts())] * 11 == [24] * 11


def test_large_partition_is_split_into_files_by_date_range(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("daymark.storage.tables.LARGE_PART_BYTES", 100_000)
    quotes = make_unclustered_quotes(spark, 3_000_000).filter("month(quote_date) = 1")
    table = Warehouse(spark, tmp_path).history
    table.overwrite(quotes, expected=count_rows_by_day(quotes))
    for _ in range(2):
        paths = (
            uri.removeprefix("file://") for uri in table.read(market="nse").inputFiles()
        )
        dates_per_file = sorted(
            pq.read_table(path)["quote_date"].to_pylist() for path in paths
        )
        dates = [day for file_dates in dates_per_file for day in file_dates]
        assert len(dates_per_file) > 4 and dates == sorted(dates)
        table.merge(quotes.filter("code = '1'"), upsert_history)


def test_write_splits_skewed_day_and_keeps_days_missing_from_row_counts(
    spark, warehouse
):
    is_hot_key = F.col("code") % 3 > 0
    quotes = make_unclustered_quotes(spark, 300_000)
    quotes = quotes.withColumn(
        "quote_date",
        F.when(is_hot_key, date(2018, 3, 5)).otherwise(F.col("quote_date")),
    )
    stored = warehouse.history.replace(
        quotes, expected=count_rows_by_day(quotes.filter("month(quote_date) < 10"))
    )
    rows_per_file = [
        pq.read_metadata(uri.removeprefix("file://")).num_rows
        for uri in stored.inputFiles()
    ]
    assert sum(rows_per_file) == 300_000 and max(rows_per_file) < 300_000 / 7


@pytest.mark.parametrize("is_counted", [False, True])
def test_date_partitioned_write_evaluates_input_once(spark, warehouse, is_counted):
    quotes = make_unclustered_quotes(spark, 100_000)
    rows_evaluated = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_evaluated.add(len(batch))
            yield batch

    daily_counts = count_rows_by_day(quotes) if is_counted else None
    stored = warehouse.history.replace(
        quotes.mapInArrow(count_rows, quotes.schema), expected=daily_counts
    )
    assert (
        rows_evaluated.value == stored.count() == 100_000
        and len(stored.inputFiles()) == 24
    )


def test_date_range_read_prunes_other_years(spark, warehouse):
    days = [date(year, month, 1) for year in (2016, 2017, 2018) for month in (3, 9)]
    warehouse.history.replace(
        make_quotes_df(spark, [quote("nse", "A", 1, 1, quote_date=day) for day in days])
    )
    result = warehouse.history.read(since=date(2017, 6, 1), until=date(2017, 12, 1))
    assert values(result, "quote_date") == [(date(2017, 9, 1),)]
    assert all("year=2017" in path for path in result.inputFiles())


def test_put_overwrites_only_rows_with_same_key(spark, warehouse):
    table = warehouse.table("log")
    assert [
        table.put(spark.range(size), key).count()
        for size, key in [(1, "a"), (2, "b"), (4, "a")]
    ] == [1, 2, 4]
    assert table.read().count() == 6


def test_failed_write_leaves_table_unchanged(spark, warehouse):
    table = warehouse.portfolio
    table.replace(spark.range(3))
    failing_df = spark.range(100).filter(
        F.when(F.col("id") == 99, F.raise_error("disk full")).isNull()
    )
    with pytest.raises(SparkRuntimeException, match="disk full"):
        table.replace(failing_df)
    assert table.read().count() == 3
    assert table.replace(spark.range(5)).count() == 5


def test_append_once_is_idempotent_per_label(spark, warehouse):
    table = warehouse.table("log")
    for label, expected_count in zip("aba", [2, 4, 4]):
        table.append_once(spark.range(2), label)
        assert table.read().count() == expected_count


@pytest.mark.parametrize("commits", range(1, 7))
def test_journal_commits_tables_atomically(
    spark, warehouse, stop_after_commit, commits
):
    log, total = (
        warehouse.table(name, columns={"id": "bigint"}) for name in ("log", "total")
    )
    targets = {
        log: None,
        total: lambda existing, incoming: existing.union(incoming).agg(
            F.sum("id").alias("id")
        ),
    }
    with stop_after_commit(commits) as interruption:
        journal = Journal(warehouse, "test", targets, state="before")
        for table in targets:
            journal.stage(table, spark.range(2, 4))
        journal.commit("after")
    reopened = Journal(warehouse, "test", targets, state="before")
    reopened.complete()
    expected = ("after", [(2,), (3,)], [(5,)]) if commits >= 3 else ("before", [], [])
    assert (
        interruption.has_happened
        and (reopened.state, values(log.read()), values(total.read())) == expected
    )


def test_merge_detects_concurrent_write(spark, warehouse):
    table = warehouse.table("contested")
    table.replace(spark.range(1))

    def merge_with_concurrent_write(existing, incoming):
        warehouse.table("contested").replace(spark.range(7))
        return existing.union(incoming)

    with pytest.raises(FileExistsError):
        table.merge(spark.range(1), merge_with_concurrent_write)
    assert table.read().count() == 7


def test_rejects_hive_default_partition_as_market_name(spark, warehouse):
    with pytest.raises(SparkRuntimeException, match="read back as empty"):
        warehouse.history.replace(
            make_quotes_df(spark, [quote("__HIVE_DEFAULT_PARTITION__", "A", 1, 1)])
        )


def test_reading_missing_table_raises(warehouse):
    with pytest.raises(FileNotFoundError):
        warehouse.master.read()


def test_scratch_tables_use_session_checkpoint_dir(spark, tmp_path: Path):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set("spark.checkpoint.dir", str(tmp_path))
    materialized = materialize(session.range(3), "test")
    assert materialized.count() == 3
    assert all(str(tmp_path) in path for path in materialized.inputFiles())


def test_scratch_scope_cleans_up_only_its_own_tables(spark):
    def exists(df) -> bool:
        return Path(df.inputFiles()[0].removeprefix("file://")).exists()

    outer = materialize(spark.range(1), "test")
    with scratch_scope():
        inner = [
            materialize(spark.range(1), "test"),
            *run_concurrently(spark, lambda: materialize(spark.range(1), "test")),
        ]
        assert all(map(exists, inner))
    assert exists(outer) and not any(map(exists, inner))
