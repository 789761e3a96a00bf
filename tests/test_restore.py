"""Tests for reading canonical CSV files of any size and restoring a warehouse from them."""

import random
from collections import Counter

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from daymark.plans import archive, transfer
from daymark.sources import canonical
from tests.support import (
    collect_multiset,
    make_df,
    make_index_quotes,
    make_master_df,
    quote,
    make_quotes_df,
    values,
)


@pytest.fixture
def small_splits(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    return session


def master_line(code: str, name: str) -> str:
    return '"nse","{}","{}",,,'.format(code, name.replace('"', '""'))


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
@pytest.mark.parametrize(
    "pieces",
    [["a", ",", '"'], ["a", ",", '"', "\n", "\r", "é😀"]],
    ids=["plain", "broken"],
)
def test_scan_reads_all_splits_of_file_without_trailing_newline(
    small_splits, tmp_path, line_end, pieces
):
    rng = random.Random(1)
    names = {
        str(n): "".join(rng.choices(pieces, k=3000 if n == 7 else rng.randrange(20)))
        for n in range(400)
    }
    (tmp_path / "large.txt").write_bytes(
        line_end.join(master_line(*row) for row in names.items()).encode()
    )
    (tmp_path / "small.txt").write_text(master_line("last", "no line end"))
    (tmp_path / "empty.txt").touch()

    scanned = canonical.scan_canonical_csv(
        small_splits, str(tmp_path), canonical.MASTER
    )
    assert collect_multiset(scanned.select("code", "inst_name")) == Counter(
        [*names.items(), ("last", "no line end")]
    )
    assert scanned.agg(F.count_distinct("split_start")).first()[0] > 10


def test_files_without_quoted_line_breaks_are_not_shuffled(spark, tmp_path, capsys):
    (tmp_path / "list.txt").write_text(master_line("A", 'the "A", Ltd'))
    canonical.scan_canonical_csv(spark, str(tmp_path), canonical.MASTER).explain()
    assert "Exchange" not in capsys.readouterr().out


def test_lines_are_numbered_across_splits_and_quoted_line_breaks(
    small_splits, tmp_path
):
    codes = [f"{n:03}" + "\n" * (n % 3) for n in range(300)]
    quotes = make_quotes_df(small_splits, [quote("nse", code, 1, 1) for code in codes])
    path = str(tmp_path / "export")
    canonical.export_canonical_csv(quotes, path, canonical.QUOTES, lines_per_file=200)
    numbered_lines = canonical.number_exported_lines(
        canonical.scan_canonical_csv(small_splits, path, canonical.QUOTES)
    )
    actual = [
        (line_no, line.split(",")[1].strip('"'))
        for line_no, line in values(numbered_lines, "line_no", "csv_line")
    ]
    assert actual == list(enumerate(codes, start=1))


@pytest.mark.parametrize(
    ("text", "error", "message"),
    [
        ('nse,"A\n,2018-01-01', ValueError, "never closed in .*cut.txt"),
        ("nse,A", SparkRuntimeException, "malformed"),
    ],
)
def test_restore_rejects_corrupt_backup_before_loading(
    warehouse, tmp_path, text, error, message
):
    # The file is deliberately truncated.
    (tmp_path / "full").mkdir()
    (tmp_path / "full/cut.txt").write_text(text)
    with pytest.raises(error, match=message):
        transfer.restore_warehouse(warehouse, str(tmp_path))
    assert not warehouse.raw_archive.exists()


@pytest.fixture
def backup(spark, tmp_path) -> str:
    quotes = [
        *make_index_quotes(1, 2),
        quote("mf", "F", 1, 1),
        quote("mf", "F", 2, 10),
        quote("nse", "DEAD", 2, 0),
    ]
    transfer.export_tables(
        str(tmp_path / "backup"),
        full=make_quotes_df(spark, quotes),
        master=make_master_df(
            spark, ("mf", "F", "A\nfund", ""), ("nse", "DEAD", " Dead ")
        ),
        derivatives=make_df(
            spark, {"code": "string"}, [("DEAD",), ("",), ('a "b",\n',)]
        ),
    )
    return str(tmp_path / "backup")


def test_restore_recovers_from_interruption_at_any_step(
    warehouse, backup, survives_any_stop
):
    tables = "raw_archive processed_archive history zero_prices calendar master pruned_master derivative_codes".split()
    survives_any_stop(
        warehouse, lambda target: transfer.restore_warehouse(target, backup), *tables
    )
    assert values(warehouse.history.read(market="mf"), "nav") == [(1,), (1,)]
    assert values(warehouse.pruned_master.read(), "inst_name", "isin", "inst_type") == [
        ("A\nfund", "", None)
    ]
    removed = values(
        warehouse.report("removed_instruments").read(),
        "inst_name",
        "category",
        "reason",
    )
    assert removed == [(" Dead ", "FNO", "stale")]
    assert values(warehouse.derivative_codes.read()) == [
        ("",),
        ("DEAD",),
        ('a "b",\n',),
    ]


def test_restore_rejects_warehouse_containing_other_data(spark, warehouse, backup):
    archive.run_initial_load(warehouse, make_quotes_df(spark, make_index_quotes(9)))
    with pytest.raises(FileExistsError, match="holds other data"):
        transfer.restore_warehouse(warehouse, backup)
