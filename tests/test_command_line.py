"""End-to-end CLI tests, from synthetic downloads to exports, invoking jobs as a scheduler would."""

from pathlib import Path

import pytest

from daymark.cli import main
from daymark.sources.canonical import CALENDAR, scan_canonical_csv
from daymark.sources.landing import read_text_lines
from daymark.storage.layout import Partition
from daymark.storage.warehouse import Warehouse
from tests.awkward import zipped
from tests.support import (
    QUERIES,
    assert_rows_equal,
    day,
    quote,
    run_sql,
    get_query_sql,
    values,
    write_inputs,
)

SHARE_LINE = "{},EQ,10,12,9,{},11.05,x,700,x,{}-JAN-2018\r\n"

DOWNLOADS = {
    "prices/idx.2018.csv": "".join(
        f"Broad 50,{day}-01-2018,1,1,1,{day},x,x,5\n" for day in (22, 23, 25)
    ),
    "prices/nse.22.zip": zipped({"day.csv": SHARE_LINE.format("ACME", 11, 22)}),
    "prices/nse.23.zip": b"<html>Not found</html>",
    "prices/nse.25.csv": SHARE_LINE.format("ACME", 12, 25),
    "prices/mf.7.out": "100001;Alpha;20;;;22-Jan-2018\r\n100001;Alpha;201;;;23-Jan-2018\r\n",
    "lists/nse.csv": "ACME,Acme Café’s Ltd,EQ,x,x,x,ZZE01\n".encode("cp1252"),
    "lists/fund.csv": "x,100001,x,Open Ended,Growth,Alpha Société,x,x,x,\n",
    "lists/bse_scrip.zip": zipped(
        {"SCRIP_1.TXT": "500001|x|x|Acme|x|E|A|||||||||||ZZE01\n", "OTHER": "9|||||E"}
    ),
    "statements/watchlist.txt": "header\nwatch,nse,ACME,,note,Buy,5,0,2018-01-22\n",
    "statements/discount.1.txt": '"25/01/2018","NSE CM","500001",x,x,x,x,x,x,"S","4.0000","12.00"\n',
    "houses/form.html": '<option value="7">Alpha Mutual Fund</option>\n',
    "derivatives/nse.txt": "ACME\r\n",
}
PRICES_ONLY = {
    "prices/nse.25.csv": SHARE_LINE.format("ACME", 13, 25) + "cut short\n",
    "prices/mf.7.out": "100001;Alpha;202;;;25-Jan-2018\r\n",
}


def run(*args):
    main([str(arg) for arg in args])


def read_lines(directory: Path) -> list[str]:
    return [
        line
        for path in sorted(directory.glob("*.txt"))
        for line in path.read_text().splitlines()
    ]


@pytest.fixture
def land(spark, warehouse, tmp_path):
    """Return a function that lands downloaded files as a run and returns the CLI arguments for downstream jobs."""

    def land_files(run_no: int, files: dict) -> list:
        for name, content in files.items():
            path = tmp_path / f"downloads/{run_no}/{name}"
            path.parent.mkdir(parents=True, exist_ok=True)
            path.write_bytes(content.encode() if isinstance(content, str) else content)
        path_args = [
            "--inputs",
            tmp_path / f"inputs/{run_no}",
            "--warehouse",
            warehouse.root,
        ]
        run(
            "land",
            "--downloads",
            tmp_path / f"downloads/{run_no}",
            *path_args[:2],
            "--run-no",
            run_no,
        )
        return path_args

    return land_files


def test_two_nightly_runs_and_replay_end_to_end(
    spark, warehouse, tmp_path, land, capsys
):
    path_args = land(1, DOWNLOADS)
    run("nightly", *path_args)
    run("export", *path_args[2:], "--output", tmp_path / "export")

    assert read_lines(tmp_path / "export/full/market=nse") == [
        "nse,ACME,2018-01-22,10.0000,12.0000,9.0000,11.0000,700,11.0500",
        "nse,ACME,2018-01-23,10.0000,12.0000,9.0000,11.0000,0,11.0500",
        "nse,ACME,2018-01-25,10.0000,12.0000,9.0000,12.0000,700,11.0500",
    ]
    assert read_lines(tmp_path / "export/master/market=nse") == [
        '"nse","ACME","Acme Cafe\'s Ltd","ZZE01","EQ","FNO"'
    ]
    calendar = scan_canonical_csv(spark, str(tmp_path / "export/calendar"), CALENDAR)
    assert values(calendar, "cal_date", "seq") == [
        (22, 3),
        (23, 2),
        (24, None),
        (25, 1),
    ]
    assert values(warehouse.history.read().filter("market = 'mf'"), "nav") == [
        (20,),
        (20.1,),
    ]
    assert values(warehouse.pruned_master.read(), "inst_name") == [
        ("Acme Cafe's Ltd",),
        ("Alpha Société",),
    ]
    assert values(warehouse.portfolio.read(), "code", "price") == [
        ("ACME", 10),
        ("ACME", 12),
    ]
    assert values(warehouse.report("assets").read(), "channel", "market_value") == [
        ("upstox", -48),
        ("watch", 60),
    ]
    assert values(warehouse.quarantine("price_lines/all").read(), "file_name") == [
        ("nse.23.zip",)
    ]

    run(
        "restore", "--backup", tmp_path / "export", "--warehouse", tmp_path / "restored"
    )
    restored = Warehouse(spark, tmp_path / "restored")
    assert values(restored.history.read().drop("origin")) == values(
        warehouse.history.read().drop("origin")
    )
    assert values(restored.pruned_master.read()) == values(
        warehouse.pruned_master.read()
    )
    capsys.readouterr()
    run("list-loads", *path_args[2:])
    loads = [line.split("\t")[:5] for line in capsys.readouterr().out.splitlines()]
    assert loads == [
        ["1", "run", "1", market, count]
        for market, count in dict(idx="3", mf="2", nse="2").items()
    ]

    run("plan-fetch", *path_args, "--as-of", "2018-01-25")
    assert values(
        warehouse.table("requests/daily_files").read().filter("market = 'nse'")
    ) == [("nse", 23)]
    ranges = warehouse.table("requests/ranges").read()
    assert values(ranges, "file_name") == [
        ("bse.500001.20070101_20180125.out",),
        ("mf.7.20180120_20180125.out",),
    ]

    for nightly_args in (land(2, PRICES_ONLY), path_args):
        run("nightly", *nightly_args)
        latest_quotes = warehouse.history.read(since=day(25))
        assert values(latest_quotes, "market", "nav") == [
            ("idx", 25),
            ("mf", 20.2),
            ("nse", 13),
        ]
        assert values(warehouse.raw_archive.read(market="nse"), "nav", "run_no") == [
            (11, 1),
            (13, 2),
        ]
        assert values(warehouse.portfolio.read(), "code", "price") == [
            ("ACME", 10),
            ("ACME", 12),
        ]
        assert values(warehouse.pruned_master.read(), "code", "category") == [
            ("100001", "Growth"),
            ("ACME", "FNO"),
        ]
        assert values(warehouse.fund_houses.read(), "house_id") == [("7",)]
        assert values(warehouse.quarantine("price_lines/all").read(), "run_no") == [
            (1,),
            (2,),
        ]

    run("reload-portfolio", *path_args)
    assert values(warehouse.portfolio.read(), "price") == [(0,), (12,)]


def test_backfills_accumulate_in_history_and_export(spark, warehouse, tmp_path, land):
    line = "a1514800800,11,12,9,10,700\n"
    first = {
        "offsets/nse.ACME.out": line + "99999999,1,1,1,1,1\n",
        "offsets/otc.X.out": line,
    }
    second = {
        "offsets/nse.BOLT.out": line,
        "archives/nse.2.zip": zipped({"2.csv": SHARE_LINE.format("ACME", 12, 2)}),
    }
    for run_no, files in enumerate([first, second]):
        run("backfill", *land(run_no, files))
    expected = [("ACME", 1, "offset"), ("ACME", 2, "zip"), ("BOLT", 1, "offset")]
    assert values(warehouse.history.read(), "code", "quote_date", "origin") == expected
    assert values(warehouse.quarantine("offset_lines").read(), "raw_line") == [
        ("99999999,1,1,1,1,1",)
    ]
    assert values(warehouse.quarantine("offset_files").read(), "file_name") == [
        ("otc.X.out",)
    ]
    run("export", "--warehouse", warehouse.root, "--output", tmp_path / "export")
    assert len(read_lines(tmp_path / "export/full/market=nse")) == 3


def test_plan_fetch_and_convert_run_without_archive(spark, warehouse, land):
    path_args = land(
        1,
        {
            name: content
            for name, content in DOWNLOADS.items()
            if name.startswith(("lists", "prices"))
        },
    )
    run("plan-fetch", *path_args, "--as-of", "2018-01-25")
    assert values(warehouse.table("requests/ranges").read(), "source_id") == [
        ("500001",),
        ("ACME",),
    ]
    lagging_markets = warehouse.report("markets_behind").read()
    assert values(lagging_markets, "market", "can_catch_up") == [
        ("bse", True),
        ("idx", False),
        ("nse", True),
    ]
    run("convert", *path_args)
    assert {partition.market for partition in warehouse.increment.parts()} == {
        "idx",
        "nse",
        "mf",
    }


def test_nightly_raises_on_missing_input_directory(spark, warehouse, tmp_path):
    with pytest.raises(FileNotFoundError):
        run("nightly", "--inputs", tmp_path / "nowhere", "--warehouse", warehouse.root)


def test_jobs_run_per_market_on_existing_history(spark, warehouse, awkward_dir, capsys):
    path_args = ["--inputs", awkward_dir, "--warehouse", warehouse.root]
    run("init", *path_args)
    for market in ("nse", "bse", "mf"):
        run("load-master", *path_args, "--market", market)
    assert_rows_equal(
        warehouse.master.read(),
        run_sql(get_query_sql("load_master"), awkward_dir).drop_columns("outcome"),
    )
    run("convert", *path_args, "--market", "bse")
    assert warehouse.increment.parts() == {
        Partition("bse", 2023),
        Partition("bse", 2024),
    }

    capsys.readouterr()
    run("list-superseded", *path_args[2:])
    tables = [
        Path(line).relative_to(warehouse.root).parts[0]
        for line in capsys.readouterr().out.splitlines()
    ]
    assert set(tables) == {"lists", "master"} and tables.count("master") == 3

    run("load-history", *path_args, "--market", "bse")
    assert set(values(warehouse.history.read(market="bse"), "origin")) == {
        ("inc",),
        ("stored",),
    }


def test_streams_and_queries_run_by_name(spark, warehouse, awkward_dir, tmp_path):
    run(
        "stream",
        "positions",
        "--inputs",
        awkward_dir,
        "--warehouse",
        warehouse.root,
        "--files-per-arrival",
        1,
    )
    assert_rows_equal(
        warehouse.table("live/positions").read(),
        run_sql(get_query_sql("stream_positions"), awkward_dir),
    )
    run("query", "monthly_bars", "--inputs", awkward_dir, "--output", tmp_path / "bars")
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "bars")),
        run_sql(get_query_sql("monthly_bars"), awkward_dir),
    )


def test_runs_are_logged_individually_and_stream_awaits_markers(
    spark, warehouse, tmp_path
):
    def write_runs(name: str, run_nos: list[int], *markers: tuple) -> list:
        (tmp_path / name).mkdir()
        batches = [quote("idx", "I", 1, run_no, run_no=run_no) for run_no in run_nos]
        input_dir = write_inputs(
            tmp_path / name, dict(quote_batches=batches, run_markers=markers)
        )
        return ["--inputs", input_dir, "--warehouse", warehouse.root]

    run("apply-runs", *write_runs("batch", [1, 2]), "--one-by-one")
    run(
        "stream",
        "refresh-history",
        *write_runs("stream", [3, 4], (3, 1)),
        "--await-markers",
    )
    changes = values(warehouse.history_changes.read(), "run_no", "change_kind", "nav")
    assert changes == [(1, "insert", 1), (2, "update", 2), (3, "update", 3)]


def test_every_query_is_listed_with_a_description(capsys):
    run("list-queries")
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions == {name: query.__doc__ for name, query in QUERIES.items()}


def test_rejects_unknown_market(capsys):
    with pytest.raises(SystemExit):
        run("convert", "--inputs", "in", "--warehouse", "out", "--market", "otc")
    assert "invalid choice" in capsys.readouterr().err


def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path):
    for name in "ab":
        (tmp_path / f"{name}.txt").write_text(
            "".join(f"{name}{n}\n" for n in range(1, 2001))
        )
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    actual = values(
        read_text_lines(session, str(tmp_path)), "line_id", "line_no", "raw_line"
    )
    expected = [(n, f"{name}{n}") for name in "ab" for n in range(1, 2001)]
    assert actual == [
        (line_id, *line) for line_id, line in enumerate(expected, start=1)
    ]
