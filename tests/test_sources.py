"""Tests for parsing each source feed, using synthetic valid and malformed lines."""

import io
import zipfile
from collections import Counter
from datetime import date

import pytest
from pyspark.sql import functions as F

from daymark.model import QUOTE_COLUMNS, TRADE_COLUMNS
from daymark.plans.prices import build_increment, convert_market, convert_zipped_files
from daymark.queries.feeds_sql import CONVERT_BSE_QUOTES, CONVERT_NSE_QUOTES
from daymark.queries.master_sql import PARSE_BSE_LISTS
from daymark.sources import canonical, lists
from daymark.sources.inputs import INPUT_TYPES, read_input, read_inputs
from daymark.sources.landing import scan_zipped_feeds
from daymark.sources.offsets import (
    decode_offset_files,
    get_valid_offset_quotes,
    get_rejected_offset_lines,
)
from daymark.sources.prices import (
    get_valid_quotes,
    parse_price_lines,
    get_rejected_lines,
)
from daymark.sources.statements import (
    get_valid_trades,
    parse_statements,
    get_rejected_statement_lines,
)
from daymark.sources.zips import expand_archives
from tests.awkward import zipped
from tests.support import (
    QUERIES,
    assert_rows_equal,
    collect_multiset,
    make_df,
    make_master_df,
    run_sql,
    get_query_sql,
    values,
    write_inputs,
)

BSE_LINE = (
    "500001,A&B LTD  ,A ,Q,10.00,12.00,9.00,11.00,11.05,x,x,300,x,x,ZZE01,22-Jan-18"
)


def price_lines(spark, market, *lines):
    rows = [
        (line_id, 1, None, market, "file", line) for line_id, line in enumerate(lines)
    ]
    return make_df(spark, INPUT_TYPES["price_lines"], rows)


def list_lines(spark, list_name, *lines):
    return make_df(
        spark,
        INPUT_TYPES["list_lines"],
        [(n, list_name, line) for n, line in enumerate(lines)],
    )


@pytest.mark.parametrize(
    ("market", "line", "expected"),
    [
        (
            "idx",
            "Demo 50,22-01-2018,100,102,99,101,x,x,5000",
            ("DEMO50", 22, 100, 102, 99, 101, 5000, 101),
        ),
        (
            "idx",
            "Bond,22-01-2018,-,-,-,-1.5,x,x,-",
            ("BOND", 22, None, None, None, -1.5, None, -1.5),
        ),
        (
            "nse",
            "ACME,EQ,10,12,9,11,11.05,x,700,x,22-JAN-2018",
            ("ACME", 22, 10, 12, 9, 11, 700, 11.05),
        ),
        ("bse", BSE_LINE, ("500001", 22, 10, 12, 9, 11, 300, 11.05)),
        (
            "mf",
            "100001;A; B;1,234.5;;;22-Jan-2018\r",
            ("100001", 22, None, None, None, 1234.5, None, None),
        ),
    ],
)
def test_parses_price_line_into_quote(spark, market, line, expected):
    assert values(
        get_valid_quotes(parse_price_lines(price_lines(spark, market, line)))
    ) == [(market, *expected)]


def test_rejected_fund_lines_keep_raw_text_and_first_rejection_reason(spark):
    expected_reasons = {
        "Alpha Mutual Fund": "noise",
        "100001;A;12": "short",
        "10001;A;N.A.;;;never": "bad_code",
        "100001;A;N.A.;;;30-Feb-2018": "bad_date",
        "100001;A;0.9500;;;22-Jan-2018": "bad_price",
        "999999;A;12;;;22-Jan-2018": "unknown_fund",
    }
    parsed = parse_price_lines(
        price_lines(spark, "mf", *expected_reasons),
        funds=make_master_df(spark, ("mf", "100001")),
    )
    assert (
        dict(values(get_rejected_lines(parsed), "raw_line", "reason"))
        == expected_reasons
    )
    assert get_valid_quotes(parsed).isEmpty()


def test_every_rejected_line_has_a_reason(spark, awkward_dir):
    parsed = parse_price_lines(read_input(spark, awkward_dir, "price_lines"))
    assert parsed.where("not is_quote and reason is null").isEmpty()


def test_unknown_market_raises(spark, warehouse):
    with pytest.raises(ValueError, match="expected markets"):
        convert_market(warehouse, price_lines(spark, "otc"), "otc")


def test_markets_can_be_converted_independently(spark, warehouse, awkward_dir):
    price_lines_df, list_lines_df, quotes = read_inputs(
        spark, awkward_dir, "price_lines", "list_lines", "quote_history"
    )
    inputs = price_lines_df, lists.ingest_fund_master(list_lines_df), quotes
    for markets in (["nse"], ["mf", "bse"], ["idx", "nse"]):
        increment = build_increment(warehouse, *inputs, markets).increment
        assert {row.market for row in increment.collect()} == set(markets)
    assert_rows_equal(
        warehouse.increment.read(),
        run_sql(get_query_sql("build_increment"), awkward_dir),
    )


@pytest.mark.parametrize(
    ("read", "list_name", "line", "expected"),
    [
        (
            lists.ingest_fund_master,
            "fund",
            "x,100002,x,Open Ended,Income,Beta Fund,x,x,x,",
            ("mf", "100002", "Beta Fund", "100002", "Open Ended", "Income"),
        ),
        (
            lists.ingest_nse_master,
            "nse",
            "ACME,Acme Café Ltd,EQ,x,x,x,ZZE01",
            ("nse", "ACME", "Acme Cafe Ltd", "ZZE01", "EQ", ""),
        ),
        (
            lists.ingest_bse_scrip_master,
            "bse_scrip",
            "500001|x|x|Acme Ltd|x|E|A|x|x|x|x|x|x|x|x|x|x|ZZE01",
            ("bse", "500001", "Acme Ltd", "ZZE01", "A", ""),
        ),
        (
            lists.ingest_bse_listing,
            "bse_listing",
            "500002,x,Nut &amp; Bolt Ltd-$,x,X T,x,ZZE02",
            ("bse", "500002", "Nut & Bolt Ltd", "ZZE02", "XT", ""),
        ),
    ],
)
def test_parses_and_deduplicates_list_lines_into_master_rows(
    spark, read, list_name, line, expected
):
    assert values(read(list_lines(spark, list_name, line, line, ""))) == [expected]


def test_bse_daily_master_uses_chronologically_latest_date(spark):
    older_line = BSE_LINE.replace("500001", "500002").replace("22-Jan-18", "29-Dec-17")
    master = lists.ingest_bse_daily_master(
        price_lines(spark, "bse", older_line, BSE_LINE)
    )
    assert values(master) == [("bse", "500001", "AB LTD", "ZZE01", "A", "Q")]


@pytest.mark.usefixtures("any_size")
def test_offsets_are_relative_to_latest_anchor_timestamp(spark):
    lines = [
        "5,1,1,1,1,1",
        "a1514800800,11,12,9,10,700",
        "1,0,12,9,10,100",
        "1,77,12,9,10,100",
        "3,13,14,11,12,200",
        "ZONE=330",
        "a1515060000,99,99,99,99,1",
        "1,14,15,12,13,300",
        f"{10**30},5,5,5,5,5",
        "1,6,6,6,6,6",
        "a1515405600123,7,7,7,7,7",
        "2915357,8,8,8,8,8",
        "2915358,9,9,9,9,9",
    ]
    files = make_df(
        spark,
        INPUT_TYPES["offset_files"],
        [(1, "nse.ACME.2018.out", "\r\n".join(lines))],
    )
    decoded = decode_offset_files(files)
    assert values(
        get_rejected_offset_lines(decoded), "line_no", "raw_line", "reason"
    ) == [(line_no, lines[line_no - 1], "past_year_9999") for line_no in (9, 13)]
    assert values(
        get_valid_offset_quotes(decoded).where("nav <> 8"), *QUOTE_COLUMNS
    ) == [
        ("nse", "ACME", 1, 10, 12, 9, 11, 700, 11),
        ("nse", "ACME", 4, 12, 14, 11, 13, 200, 13),
        ("nse", "ACME", 5, 6, 6, 6, 6, 6, 6),
        ("nse", "ACME", 5, 13, 15, 12, 14, 300, 14),
        ("nse", "ACME", 8, 7, 7, 7, 7, 7, 7),
    ]
    assert (
        get_valid_offset_quotes(decoded).where("nav = 8").first().quote_date == date.max
    )


def test_parses_statements_from_all_feeds_into_trades(spark):
    lines = [
        ("watchlist", "watch,nse,ACME,ZZE01,x,Buy,5,10.00,2018-01-22"),
        ("bank", "ACMLTD,x,ZZE01,Buy,10,,x,x,x,x,x,x,22-Jan-2018,NSE"),
        ("discount", '"24/01/2018","NSE CM","XBSE",x,x,x,x,x,x,"S","4.0000","120.00"'),
        (
            "discount",
            '"24/01/2018","NSE CM","XBSE",BONUS,x,x,x,x,x,"B","4.0000","0.00"',
        ),
        ("bank", "ACMLTD,x,ZZE01,Buy,ten,100,x,x,x,x,x,x,22-Jan-2018,NSE"),
    ]
    rows = [
        (line_id, feed, "file", 2, line) for line_id, (feed, line) in enumerate(lines)
    ]
    parsed = parse_statements(make_df(spark, INPUT_TYPES["broker_lines"], rows))
    assert values(get_valid_trades(parsed), *TRADE_COLUMNS) == [
        (0, "watch", "nse", "ACME", "ZZE01", "Buy", 5, 10, 22),
        (1, "icici", "nse", "ACMLTD", "ZZE01", "Buy", 10, None, 22),
        (2, "upstox", "nse", "XBSE", None, "Sell", 4, 120, 24),
    ]
    assert values(get_rejected_statement_lines(parsed), "raw_line", "reason") == [
        (lines[4][1], "bad_qty")
    ]


def reference_unzip(input_dir):
    """Yield (file ID, file name, member name, line number, text) for each line of every readable archive."""
    for file_id, file_name, content in zip(
        *run_sql("FROM feed_zips", input_dir).to_pydict().values()
    ):
        try:
            archive = zipfile.ZipFile(io.BytesIO(content))
            members = {
                name: archive.read(name).decode(errors="replace")
                for name in archive.namelist()
            }
        except zipfile.BadZipFile:
            continue
        for name, text in members.items():
            for line_no, line in enumerate(
                text.removesuffix("\n").split("\n") if text else [], start=1
            ):
                yield file_id, file_name, name, line_no, line.removesuffix("\r")


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_zipped_input_matches_uncompressed_input(spark, request, tables, tmp_path):
    input_dir = request.getfixturevalue(tables)
    lines = list(reference_unzip(input_dir))
    assert collect_multiset(QUERIES["unzip_feed_lines"](spark, input_dir)) == Counter(
        (row[0], *row[2:]) for row in lines
    )

    unzipped_tables = {"price_lines": [], "list_lines": []}
    for line_id, (_, file_name, member, _, line) in enumerate(lines):
        if member.lower().endswith(".csv"):
            unzipped_tables["price_lines"].append(
                (line_id, 1, None, file_name.split(".")[0], file_name, line)
            )
        if "SCRIP_" in member:
            unzipped_tables["list_lines"].append((line_id, "bse_scrip", line))
    unzipped_dir = write_inputs(tmp_path, unzipped_tables)
    quotes_sql = f"SELECT * EXCLUDE (run_no) FROM (({CONVERT_NSE_QUOTES}) UNION ({CONVERT_BSE_QUOTES}))"
    assert_rows_equal(
        QUERIES["convert_zipped_quotes"](spark, input_dir),
        run_sql(quotes_sql, unzipped_dir),
    )
    scrips_sql = f"SELECT * EXCLUDE (list_name) FROM ({PARSE_BSE_LISTS})"
    assert_rows_equal(
        QUERIES["unzip_scrip_master"](spark, input_dir),
        run_sql(scrips_sql, unzipped_dir),
    )


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_per_member_extraction_matches_whole_archive_extraction(spark, request, tables):
    archives = read_input(spark, request.getfixturevalue(tables), "feed_zips")
    by_archive, by_member = (
        expand_archives(archives, suffix=".csv", large_bytes=size)
        for size in (2**30, 20)
    )
    assert collect_multiset(by_member) == collect_multiset(by_archive)


@pytest.mark.parametrize(
    "method", [zipfile.ZIP_STORED, zipfile.ZIP_DEFLATED, zipfile.ZIP_LZMA]
)
def test_large_landed_archive_is_extracted_by_multiple_tasks(spark, tmp_path, method):
    members = {f"day/{n}.csv": f"{n}\n" * 100 for n in range(40)}
    (tmp_path / "nse.zip").write_bytes(
        b"a stub before the archive" + zipped(members, method)
    )
    extracted = scan_zipped_feeds(spark, str(tmp_path), large_bytes=1000).withColumn(
        "task", F.spark_partition_id()
    )
    actual = extracted.toPandas()
    assert Counter(zip(actual.member_name, actual.raw_line)) == {
        (f"day/{n}.csv", str(n)): 100 for n in range(40)
    }
    assert actual.task.nunique() > 4


def test_reports_corrupt_archives(spark, warehouse, awkward_dir):
    convert_zipped_files(warehouse, read_input(spark, awkward_dir, "feed_zips"))
    reported_files = {
        row.file_name
        for row in warehouse.report("unreadable_archives").read().collect()
    }
    assert reported_files == {
        "nse.cut.zip",
        "nse.checksum.zip",
        "nse.empty.zip",
        "nse.page.zip",
    }
    assert not warehouse.quarantine("zipped_lines").read().isEmpty()


@pytest.mark.parametrize(
    ("table", "relation"),
    [("quote_history", canonical.QUOTES), ("instruments", canonical.MASTER)],
)
def test_csv_export_round_trip_is_lossless(
    spark, awkward_dir, tmp_path, table, relation
):
    df = read_input(spark, awkward_dir, table)
    path = str(tmp_path / "export")
    canonical.export_canonical_csv(df, path, relation)
    assert collect_multiset(
        canonical.scan_canonical_csv(spark, path, relation).select(*relation.types)
    ) == collect_multiset(df)


def test_only_unquoted_empty_field_is_read_as_null(spark, tmp_path):
    names = [None, "", "NULL", "\x01no value\x01", '"', '","\n"', "x" * 100_000]
    master = make_master_df(
        spark, *(("nse", str(i), name) for i, name in enumerate(names))
    )
    canonical.export_canonical_csv(master, str(tmp_path / "export"), canonical.MASTER)
    actual = (
        canonical.scan_canonical_csv(spark, str(tmp_path / "export"), canonical.MASTER)
        .orderBy("code")
        .collect()
    )
    assert [row.inst_name for row in actual] == names
    exported_text = "".join(
        path.read_text() for path in sorted(tmp_path.glob("export/*/*.txt"))
    )
    assert "".join(f"{row.csv_line}\n" for row in actual) == exported_text


def test_export_is_sorted_across_files(spark, awkward_dir, tmp_path):
    path = str(tmp_path / "export")
    canonical.export_canonical_csv(
        read_input(spark, awkward_dir, "quote_history"), path, canonical.QUOTES, 100
    )
    assert len(list(tmp_path.glob("export/market=nse/*.txt"))) > 5
    exported = canonical.scan_canonical_csv(spark, path, canonical.QUOTES)
    lines = canonical.number_exported_lines(exported)
    assert_rows_equal(lines, run_sql(get_query_sql("export_history_csv"), awkward_dir))
