"""Small input tables packed with odd rows. Everything here, the corrupted text too, is made up for the tests."""

import io
import random
import zipfile
from datetime import date, datetime, timedelta, timezone

FIRST_DAY = date(2023, 9, 1)
LAST_STORED_DAY = date(2023, 12, 22)
LANDED_AT = datetime(2024, 1, 20, tzinfo=timezone.utc)

SHARES = [
    "ACME",
    "BOLT",
    "NULL",
    "",
    'A"B',
    "A,B",
    "TWO\r\nLINES",
    " PAD ",
    "É\\",
    "500001",
    "FLAT",
    "IDLE",
    "DEAD",
]
FUNDS = [f"10000{digit}" for digit in range(8)]
INSTRUMENTS = [
    ("idx", "BROAD50"),
    ("idx", "MID,CAP"),
    *(("nse", code) for code in SHARES),
    *(("bse", code) for code in ("500001", "500002", "ACME", "BROAD50")),
    *(("mf", code) for code in FUNDS),
    ("", "NOWHERE"),
    ("o/t=c %", "007"),
    ("NSE", "ACME"),
]
ISINS = ["ZZ01", "ZZ02", "ZZ03", "ZZ04", "ZZ05", "ZZ06", "", "NA"]

# Values substituted for valid fields when fuzzing a raw line.
EDGE_CASE_FIELDS = [
    *(
        "",
        " ",
        "-",
        "NULL",
        "null",
        "N.A.",
        "0",
        "0.00",
        "-0",
        "-1.5",
        "0.5",
        "007",
        "+1",
        "1e3",
        "1.",
        ".5",
    ),
    *(
        "1.23455",
        "-1.23455",
        "99999999.9999",
        "99999999.99995",
        "100000000",
        "700.00",
        "700.5",
        "9" * 45,
    ),
    *(
        "9223372036854775807",
        "9223372036854775808",
        "1." + "1" * 45,
        "١٢",
        "1\t",
        " 12 ",
        '" 12 "',
        "1,234.5",
    ),
    *(
        '"1,234.5"',
        '"open',
        'mid"quote',
        '"a""b"',
        ' "a,b" ',
        '"a"b',
        '""',
        "x;y",
        "&",
        " ",
        "BONUS",
    ),
    *(
        "31-Feb-2024",
        "29-feb-24",
        "1-JAN-2024",
        "01-01-2024",
        "2024-1-2",
        "2024-01-02",
        "00-Jan-2024",
    ),
    *("02-Foo-2024", "2/01/2024", "31/04/2024", "Scheme Code;", "SC_CODE,SC_NAME"),
]
EDGE_CASE_NAMES = [
    "Café ‘Ünï’ – “Ltd” ®",
    "Nut &amp; Bolt-$-$",
    "Ørsted Łódź ß 𝄞 ệ",
    "A & B",
    "--$$",
    "Unclaimed",
]


def make_edge_case_tables(seed: int = 1) -> dict[str, list]:
    rng = random.Random(seed)
    history = _history(rng)
    return {
        "quote_history": history + _make_older_month_ends(random.Random(seed)),
        "quote_batches": _make_batches(rng, history),
        "instruments": _make_instruments(rng),
        "trades": _make_trades(rng),
        "derivative_codes": [
            (code,) for code in ("ACME", "ACME", "bolt", "500001", "", "UNKNOWN")
        ],
        "price_lines": _add_row_ids(_make_price_lines(rng)),
        "staged_lines": _add_row_ids(_make_staged_lines(rng)),
        "list_lines": _add_row_ids(_make_list_lines(rng)),
        "broker_lines": _add_row_ids(_make_broker_lines(rng)),
        "feed_zips": _add_row_ids(_make_zip_archives(rng)),
        "offset_files": _add_row_ids(_make_offset_files(rng)),
        "house_pages": _add_row_ids(_make_fund_house_pages()),
        "corporate_actions": _add_row_ids(_make_corporate_actions(rng)),
    }


def make_boundary_value_tables() -> dict[str, list]:
    """Build tables of boundary values: mistyped years, extreme prices and market names that are unsafe in paths."""
    days = [
        date(24, 1, 2),
        date(24, 1, 3),
        date(1582, 10, 10),
        date(2023, 12, 21),
        date(2023, 12, 22),
    ]
    navs = ["0.0001", "99999999.9999", "0.0001", "-99999999.9999", "99999999.9999"]
    markets = ["idx", "mf", "nse", "a}b*[c]:", "_hidden", "börse"]
    rows = [
        (market, "BROAD50", day, nav, nav, nav, nav, 1, nav)
        for market in markets
        for day, nav in zip(days, navs)
    ]
    batch_rows = [
        (1, LANDED_AT, market, "NEW", *rest)
        for market, _, *rest in rows
        if rest[0] in (days[0], days[2])
    ]
    trades = zip(["Buy", "Buy", "Sell", "Buy", "Sell"], navs, days)
    return {
        "quote_history": rows,
        "quote_batches": batch_rows,
        "trades": [
            (n, "x", "nse", "BROAD50", None, side, 10**13, *price_and_date)
            for n, (side, *price_and_date) in enumerate(trades)
        ],
    }


def zipped(
    members: dict[str, str | bytes], compression: int = zipfile.ZIP_DEFLATED
) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", compression) as archive:
        for name, content in members.items():
            archive.writestr(name, content)
    return buffer.getvalue()


def _add_row_ids(rows: list[tuple]) -> list[tuple]:
    return [(row_id, *row) for row_id, row in enumerate(rows)]


def _date_range(start_date: date, end_date: date) -> list[date]:
    return [
        start_date + timedelta(offset)
        for offset in range((end_date - start_date).days + 1)
    ]


def _is_trading_day(day: date) -> bool:
    return (day.weekday() < 5 and day.day != 15) or day == date(2023, 11, 12)


def _make_measures(rng: random.Random, market: str, code: str, nav: float) -> tuple:
    if market == "mf":
        return None, None, None, nav, None, None
    prices = [rng.choice([None, nav, nav + 1, nav - 1, nav + 2]) for _ in range(4)]
    volume = (
        0 if code == "IDLE" else rng.choice([None, 0, -5, 100, 200, 300, 5000, 10**15])
    )
    return *prices[:3], nav, volume, prices[3]


def _history(rng: random.Random) -> list[tuple]:
    rows = []
    for market, code in INSTRUMENTS:
        price = rng.choice([0.01, 10, 20, 500])
        end_date = date(2023, 10, 20) if code == "DEAD" else LAST_STORED_DAY
        for day in _date_range(
            FIRST_DAY
            + timedelta(0 if market == "idx" else rng.choice([-3, 0, 0, 0, 40])),
            end_date,
        ):
            if rng.random() > (
                0.97 if _is_trading_day(day) else 0 if market == "idx" else 0.3
            ):
                continue
            if market == "mf" and rng.random() < 0.03 and price < 10**4:
                price *= rng.choice([7, 7.0001, 10, 10.4, 10.5, 100, 1.5, 0.5])
            elif code != "FLAT" and rng.random() < 0.8:
                price = max(round(price * rng.uniform(0.95, 1.05), 2), 0.01)
            nav = (
                price
                if code == "FLAT" or rng.random() < 0.98
                else rng.choice([0, 0, -price])
            )
            rows.append((market, code, day, *_make_measures(rng, market, code, nav)))
    rows += [
        ("mf", "MINUS", date(2023, 10, 2 + n), None, None, None, -(10**n), None, None)
        for n in range(3)
    ]
    rng.shuffle(rows)
    return rows


def _make_older_month_ends(rng: random.Random) -> list[tuple]:
    """Build three month-end sessions followed by an empty month, with many tied prices and some missing instruments."""
    return [
        (
            market,
            code,
            day,
            *_make_measures(rng, market, code, rng.choice([10, 10, 12, 0])),
        )
        for market, code in INSTRUMENTS
        for day in (date(2023, 5, 31), date(2023, 6, 30), date(2023, 7, 31))
        if market == "idx" or rng.random() < 0.8
    ]


def _make_batches(rng: random.Random, history: list[tuple]) -> list[tuple]:
    rows = []
    for run_index, run_no in enumerate([1, 2, 3, 5, 8, 9, 10, 11, 20, 10**12]):
        end_date = LAST_STORED_DAY + timedelta(2 * run_index + 2)
        batch_rows = rng.sample(history, 3)
        for market, code in rng.sample(
            [*INSTRUMENTS, ("nse", "NEW"), ("new", "NEW")], 20
        ):
            days = [
                day
                for day in _date_range(end_date - timedelta(4), end_date)
                if rng.random() < 0.6
            ]
            if rng.random() < (0.6 if market == "idx" else 0.15):
                days.append(FIRST_DAY + timedelta(rng.randrange(120)))
            for day in days + days[:1]:
                batch_rows.append(
                    (
                        market,
                        code,
                        day,
                        *_make_measures(
                            rng, market, code, rng.choice([0, 10, 10, 11, 150])
                        ),
                    )
                )
        rows += [(run_no, LANDED_AT, *row) for row in batch_rows + batch_rows[:5]]
    rng.shuffle(rows)
    return rows


def _make_instruments(rng: random.Random) -> list[tuple]:
    names = [
        *EDGE_CASE_NAMES,
        "Acme Motors Ltd",
        "ACME MOTORS LIMITED",
        "Acme Motor",
        "",
        'a,"b"\r\nc\\',
        " x ",
        "Ltd",
    ]
    rows = []
    for market, code in [*INSTRUMENTS[1:], ("nse", "NEVER"), ("mf", "MINUS")]:
        kinds = (
            ["Open Ended", "OPEN ended", "Open Ended"]
            if market == "mf"
            else ["EQ", "", None]
        )
        categories = (
            ["Growth", "growth", "Growth", " Growth", "Income"]
            if market == "mf"
            else ["", None, "FNO"]
        )
        isin = "ZZ01" if code in ("ACME", "BOLT") else rng.choice(ISINS)
        name = "Acme Motors" if code == "ACME" else rng.choice(names)
        rows.append(
            (market, code, name, isin, rng.choice(kinds), rng.choice(categories))
        )
    return rows


def _make_trades(rng: random.Random) -> list[tuple]:
    rows = []
    for _ in range(700):
        market, code = (
            ("nse", "ACME")
            if rng.random() < 0.5
            else rng.choice([*INSTRUMENTS, ("nse", "NEVER")])
        )
        row = (
            rng.choice(["bank", "watch", "unknown", ""]),
            market,
            code,
            rng.choice(
                [
                    None,
                    "NA",
                    f"Y{code}",
                    rng.choice(ISINS) if rng.random() < 0.05 else None,
                ]
            ),
            rng.choice(["Buy"] * 10 + ["Sell"] * 9 + ["BUY"]),
            rng.choice([1, 1, 2, 5, 10, 0.0001, 2.5, 0, -1, 40]),
            rng.choice([0, 10, 10, 11, 20.5, 499.9999, -3]),
            FIRST_DAY
            + timedelta(
                rng.choice([-366, -365, 0, 0, *[rng.randrange(-10, 125)] * 12])
            ),
        )
        rows.append(tuple(None if rng.random() < 0.02 else value for value in row))
    rows += [(None, "nse", "ACME", None, "Buy", 1, 10, date(2023, 11, 1))] * 120
    return [
        (trade_id, *row)
        for trade_id, row in zip(rng.sample(range(-(10**15), 10**15), len(rows)), rows)
    ]


def _make_fuzzed_line(rng: random.Random, fields: list, separator: str = ",") -> str:
    """Join the fields into a delimited line, corrupting it about half of the time."""
    raw_fields = [str(value) for value in fields]
    for _ in range(rng.choice([0, 0, 1, 2])):
        raw_fields[rng.randrange(len(raw_fields))] = rng.choice(EDGE_CASE_FIELDS)
    if rng.random() < 0.1:
        raw_fields = [
            f'"{field}"' if separator == "," else f" {field} " for field in raw_fields
        ]
    if rng.random() < 0.08:
        raw_fields = raw_fields[: rng.randrange(len(raw_fields))]
    return separator.join(raw_fields) + rng.choice(
        ["", "", "", "\r", "\r", " \r", separator]
    )


def _make_price_line(rng: random.Random, market: str) -> str:
    day = rng.choice(_date_range(date(2023, 12, 18), date(2024, 1, 10)))
    prices = [rng.choice(["10.50", "11", "120.25", "0.00"]) for _ in range(5)]
    volume = rng.choice([100, 200])
    name = rng.choice(EDGE_CASE_NAMES)
    if market == "idx":
        code = rng.choice(["Broad 50", "broad  50", '"Mid, Cap"', "é ß"])
        return _make_fuzzed_line(
            rng, [code, f"{day:%d-%m-%Y}", *prices[:4], "x", "x", volume]
        )
    if market == "bse":
        code = rng.choice(["500001", "500002", "500003", "5&4"])
        return _make_fuzzed_line(
            rng,
            [
                code,
                name,
                "A ",
                "Q",
                *prices,
                "x",
                "x",
                volume,
                "x",
                "",
                "ZZ01",
                f"{day:%d-%b-%y}",
            ],
        )
    if market == "mf":
        nav = rng.choice([*prices, "1,234.5678", "1,000,000", "0.95", ",12"])
        return _make_fuzzed_line(
            rng,
            [rng.choice([*FUNDS, "12345"]), name, nav, "", "", f"{day:%d-%b-%Y}"],
            ";",
        )
    series = rng.choice(["EQ", "EQ", "BE", "BZ", "eq"])
    return _make_fuzzed_line(
        rng,
        [
            rng.choice(SHARES[:5]),
            series,
            *prices,
            "x",
            volume,
            "x",
            f"{day.day}-{day:%b-%Y}".upper(),
        ],
    )


def _make_price_lines(rng: random.Random) -> list[tuple]:
    non_data_lines = [
        "",
        "  ",
        "\r",
        "Index Name,Index Date,Open Index Value",
        "SYMBOL,SERIES,OPEN",
        '"' + "<p>," * 9000,
    ]
    rows = []
    for market, count in {
        "idx": 60,
        "nse": 300,
        "bse": 300,
        "mf": 300,
        "otc": 5,
        "NSE": 5,
    }.items():
        lines = non_data_lines + [_make_price_line(rng, market) for _ in range(count)]
        rows += [
            (rng.randint(1, 3), LANDED_AT, market, f"{market}.csv", line)
            for line in lines + lines[:30]
        ]
    return rows


def _make_staged_lines(rng: random.Random) -> list[tuple]:
    rows = []
    for _ in range(500):
        market, code = rng.choice(INSTRUMENTS)
        day = LAST_STORED_DAY + timedelta(rng.randint(-2, 12))
        measures = [
            "NULL" if value is None else value
            for value in _make_measures(rng, market, code, rng.randint(0, 3))
        ]
        file_name = (
            f"{rng.choice([market] * 9 + ['mf'])}.{rng.choice(['ful', 'inc'])}.txt"
        )
        rows.append((file_name, _make_fuzzed_line(rng, [market, code, day, *measures])))
    return rows


def _make_scrip_line(rng: random.Random) -> str:
    code = rng.choice(["500001", "500004", "500005"])
    segment = rng.choice("EED")
    return _make_fuzzed_line(
        rng,
        [
            code,
            1,
            "x",
            rng.choice(EDGE_CASE_NAMES),
            "N",
            segment,
            "A",
            *"xxxxxxxxxx",
            rng.choice(ISINS),
        ],
        "|",
    )


def _make_list_lines(rng: random.Random) -> list[tuple]:
    rows = [
        ("bse_listing", "Security Code,x,Name,x,Group,x,ISIN"),
        ("other", "1,2,EQ,Open Ended"),
        ("fund", ""),
    ]
    for _ in range(40):
        name = rng.choice(EDGE_CASE_NAMES)
        isin = rng.choice(ISINS)
        kind = rng.choice(["Open Ended"] * 3 + ["open ended"])
        series = rng.choice(["EQ", "BE", "BZ", "N1"])
        rows += [
            (
                "fund",
                _make_fuzzed_line(
                    rng,
                    [
                        "x",
                        rng.choice(FUNDS[:6]),
                        "x",
                        kind,
                        "Growth",
                        name,
                        "x",
                        "x",
                        "x",
                        isin,
                    ],
                ),
            ),
            (
                "nse",
                _make_fuzzed_line(
                    rng,
                    [
                        rng.choice(["ACME", "BOLT", "FRESH"]),
                        name,
                        series,
                        "x",
                        "x",
                        "x",
                        isin,
                    ],
                ),
            ),
            ("bse_scrip", _make_scrip_line(rng)),
            (
                "bse_listing",
                _make_fuzzed_line(
                    rng, [f"50000{rng.randrange(8)}", "x", name, "x", "X T", "x", isin]
                ),
            ),
        ]
    return rows + rows[:20]


def _make_broker_lines(rng: random.Random) -> list[tuple]:
    rows = [
        ("bank", "b", 7, "Stock Symbol,Company Name,ISIN Code,Action"),
        ("discount", "d", 1, '"","","",x,x,x,x,x,x,"","",""'),
        ("discount", "d", 2, "Day,Venue,Scrip Code"),
        ("watchlist", "w", 2, ",,,,"),
        ("other", "o", 2, "watch,nse,ACME,,x,Buy,1,1,2024-01-01"),
    ]
    for index in range(200):
        day = FIRST_DAY + timedelta(rng.randrange(20))
        code = rng.choice(["ACME", "500001", "BOLT", "XBSE", "FLAT"])
        isin = rng.choice(ISINS)
        side = rng.choice(["Buy", "Buy", "Sell"])
        market = rng.choice(["NSE", "BSE", "nse", "mf", "NSE CM", "BSE CM"])
        qty_and_price = [
            rng.choice(["1", "2.5000", "10"]),
            rng.choice(["0", "10.00", "12.5"]),
        ]
        date_str = day.strftime(rng.choice(["%Y-%m-%d", "%d-%b-%Y", "%d-%b-%y"]))
        fields_by_feed = {
            "watchlist": [
                "watch",
                market,
                code,
                isin,
                '"a, note"',
                side,
                *qty_and_price,
                date_str,
            ],
            "bank": [
                code,
                "x",
                isin,
                side,
                *qty_and_price,
                *"xxxxxx",
                date_str,
                market,
            ],
            "discount": [
                f"{day:%d/%m/%Y}",
                market,
                code,
                *"xxxxxx",
                side[0],
                *qty_and_price,
            ],
        }
        rows += [
            (
                feed,
                f"{feed}.{index // 50}",
                index % 50 + 1,
                _make_fuzzed_line(rng, fields),
            )
            for feed, fields in fields_by_feed.items()
        ]
    return rows


def _make_zip_archives(rng: random.Random) -> list[tuple]:
    nse, bse = (
        "\n".join(_make_price_line(rng, market) for _ in range(80))
        for market in ("nse", "bse")
    )
    valid_zip = zipped(
        {"day.csv": nse, "notes/": "", "notes/empty.csv": "", "notes/readme.txt": bse}
    )
    zip_to_corrupt = zipped(
        {"day.csv": nse.replace("ACME", "LOST"), "b.txt": "intact"}, zipfile.ZIP_STORED
    )
    return [
        ("nse.1.zip", valid_zip),
        ("nse.again.zip", valid_zip),
        (
            "bse.1.zip",
            zipped(
                {
                    "DAY.CSV": bse + "\n",
                    "odd.txt": b"a\xff\xe2\x82\r\r\n\n\rb\x0b\xc2\x85c\r",
                }
            ),
        ),
        (
            "bse.scrip.zip",
            zipped(
                {"x/SCRIP_1.TXT": "\n".join(_make_scrip_line(rng) for _ in range(20))}
            ),
        ),
        ("nsex.1.zip", zipped({"day.csv": nse.replace("ACME", "ELSEWHERE")})),
        ("nse.cut.zip", valid_zip[:-30]),
        ("nse.checksum.zip", zip_to_corrupt.replace(b"intact", b"broken")),
        ("nse.empty.zip", b""),
        ("nse.page.zip", b"<html>Not found</html>"),
        ("nse.hollow.zip", zipped({})),
    ]


def _make_corporate_actions(rng: random.Random) -> list[tuple]:
    days = [
        None,
        *_date_range(FIRST_DAY - timedelta(5), LAST_STORED_DAY + timedelta(5)),
    ]
    share_counts = [1, 1, 2, 5, 7, 10, 10, 14, 0, None]
    statuses = ["announced"] * 5 + ["withdrawn", "Announced", None]
    return [
        (
            *rng.choice(INSTRUMENTS),
            rng.choice(days),
            *rng.choices(share_counts, k=2),
            rng.choice(statuses),
        )
        for _ in range(1500)
    ]


def _make_offset_files(rng: random.Random) -> list[tuple]:
    rows = [("nse.EMPTY.out", ""), ("nse.UNANCHORED.out", "1,10,11,9,10,100\n")]
    for file_name in ("nse.ACME.a.out", "nse.ACME.b.out", "bse.500001.out", "nameless"):
        lines = ["COLUMNS=DATE,CLOSE"]
        for _ in range(60):
            anchor = f"a{1_650_000_000 + 1800 * rng.randrange(200)}"
            time = rng.choice(
                [
                    anchor,
                    anchor,
                    "0",
                    "1",
                    "1",
                    "2",
                    " 3 ",
                    '"4"',
                    "a",
                    "-1",
                    "1.0",
                    "ZONE=330",
                ]
            )
            lines.append(
                f"{time},{_make_fuzzed_line(rng, [rng.choice([0, 10, 11.5]), 12, 9, 10, 700])}"
            )
        rows.append((file_name, "\n".join(lines)))
    return rows


def _make_fund_house_pages() -> list[tuple]:
    lines = [
        '<select id="NavDownMFName"><option value="0">All</option>',
        '<option value="7"> Alpha &amp; Co </option><option value="07">Société</option>\r',
        '<option value="">None</option><option value="8"></option><OPTION value="9">Loud</OPTION>',
        '<option value="1">Open Ended Schemes</option>',
        '<option value="2">email Fund</option><option value="3"><b>Bold</b></option>',
    ]
    return [("\n".join(lines),), ('<option value="7">Renamed</option>',), ("",)]
