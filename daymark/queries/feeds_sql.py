"""DuckDB reference SQL for the conversion and fetch-planning queries."""

from daymark.queries.shared_sql import (
    QUOTE,
    day,
    latest_quotes_sql,
    number,
    sessions_sql,
    split,
    upper,
    volume,
)


def _market_lines_sql(market: str) -> str:
    return split(
        f"price_lines WHERE market = '{market}'", ";" if market == "mf" else ","
    )


def _convert_quotes_sql(
    market: str,
    code_expr: str,
    date_expr: str,
    price_positions: list[int],
    volume_position: int,
    predicate: str,
) -> str:
    open_px, high_px, low_px, nav, adjclose = (
        number(f"f[{position}]") for position in price_positions
    )
    return f"""
        SELECT DISTINCT run_no, market, {code_expr} AS code, {date_expr} AS quote_date, {open_px} AS open_px,
               {high_px} AS high_px, {low_px} AS low_px, {nav} AS nav,
               {volume(f"f[{volume_position}]")} AS volume, {adjclose} AS adjclose
        FROM ({_market_lines_sql(market)})
        WHERE {predicate} AND code <> '' AND quote_date IS NOT NULL AND nav IS NOT NULL
    """


_DATE_EXPRS = {
    "idx": day("f[2]", "d-MM-yyyy"),
    "nse": day("f[11]", "d-MMM-yyyy"),
    "bse": day("f[16]", "d-MMM-yy"),
    "mf": day("f[field_count]", "d-MMM-yyyy"),
}
_FUND_NAV_TEXT = "replace(f[field_count - 3], ',', '')"
_FUND_NAV = (
    f"if({_FUND_NAV_TEXT}[1] BETWEEN '1' AND '9', {number(_FUND_NAV_TEXT)}, NULL)"
)
_FUND_LIST = split("list_lines WHERE list_name = 'fund'")
_KNOWN_FUNDS = f"SELECT f[2] FROM ({_FUND_LIST}) WHERE f[4] = 'Open Ended'"

CONVERT_INDEX_CLOSES = _convert_quotes_sql(
    "idx",
    upper("replace(f[1], ' ', '')"),
    _DATE_EXPRS["idx"],
    [3, 4, 5, 6, 6],
    9,
    "NOT contains(line, 'Index Name,Index Date,Open Index Value')",
)

CONVERT_NSE_QUOTES = _convert_quotes_sql(
    "nse", "f[1]", _DATE_EXPRS["nse"], [3, 4, 5, 6, 7], 9, "f[2] IN ('EQ', 'BE')"
)

CONVERT_BSE_QUOTES = _convert_quotes_sql(
    "bse",
    "f[1]",
    _DATE_EXPRS["bse"],
    [5, 6, 7, 8, 9],
    12,
    "NOT contains(line, 'SC_CODE,SC_NAME')",
)

CONVERT_FUND_NAVS = f"""
    SELECT DISTINCT run_no, market, f[1] AS code, {_DATE_EXPRS["mf"]} AS quote_date,
           NULL::DECIMAL(12,4) AS open_px, NULL::DECIMAL(12,4) AS high_px, NULL::DECIMAL(12,4) AS low_px,
           {_FUND_NAV} AS nav, NULL::BIGINT AS volume, NULL::DECIMAL(12,4) AS adjclose
    FROM ({_market_lines_sql("mf")})
    WHERE field_count >= 6 AND regexp_full_match(code, '\\d{{6}}') AND quote_date IS NOT NULL
      AND nav IS NOT NULL AND code IN ({_KNOWN_FUNDS})
"""

CONVERTED_QUOTES = " UNION ALL ".join(
    f"({query})"
    for query in (
        CONVERT_INDEX_CLOSES,
        CONVERT_NSE_QUOTES,
        CONVERT_BSE_QUOTES,
        CONVERT_FUND_NAVS,
    )
)

BUILD_INCREMENT = f"""
    WITH converted AS ({CONVERTED_QUOTES})
    SELECT * FROM ({latest_quotes_sql("converted")})
    SEMI JOIN ({sessions_sql("quote_history", "converted")}) USING (quote_date)
"""


def _reject_reasons_sql(market: str, min_fields: int, close_expr: str) -> str:
    return f"""
        SELECT line_id, run_no, market, file_name, CASE
            WHEN trim(line, ' ') = '' OR market = 'mf' AND NOT contains(line, ';')
              OR regexp_matches(line, 'Index Name,Index Date|SYMBOL,SERIES,OPEN|SC_CODE,SC_NAME|Scheme Code;')
              THEN 'noise'
            WHEN field_count < {min_fields} THEN 'short'
            WHEN market = 'nse' AND f[2] NOT IN ('EQ', 'BE') THEN 'other_series'
            WHEN f[1] = '' OR market = 'mf' AND NOT regexp_full_match(f[1], '\\d{{6}}') THEN 'bad_code'
            WHEN {_DATE_EXPRS[market]} IS NULL THEN 'bad_date'
            WHEN {close_expr} IS NULL THEN 'bad_price'
            WHEN market = 'mf' AND f[1] NOT IN ({_KNOWN_FUNDS}) THEN 'unknown_fund'
        END AS reason
        FROM ({_market_lines_sql(market)})
    """


QUARANTINE_PRICE_LINES = f"""
    SELECT * FROM (
        {_reject_reasons_sql("idx", 6, number("f[6]"))} UNION ALL {_reject_reasons_sql("nse", 11, number("f[6]"))}
        UNION ALL {_reject_reasons_sql("bse", 16, number("f[8]"))} UNION ALL {_reject_reasons_sql("mf", 6, _FUND_NAV)}
        UNION ALL SELECT line_id, run_no, market, file_name, 'unknown_market' FROM price_lines
        WHERE market NOT IN ('idx', 'nse', 'bse', 'mf')
    ) WHERE reason IS NOT NULL
"""

CONVERT_OFFSET_QUOTES = f"""
    WITH file_lines AS (
        SELECT file_id, file_name, unnest(pieces) AS raw_line, generate_subscripts(pieces, 1) AS line_no
        FROM (SELECT *, string_split(file_text, chr(10)) AS pieces FROM offset_files)
    ), timed AS (
        SELECT *, if(f[1][1] = 'a', 0, least(f[1]::DOUBLE, 1e7)::BIGINT * 86400)
                  + last_value(if(f[1][1] = 'a', f[1][2:11], NULL)::BIGINT IGNORE NULLS)
                    OVER (PARTITION BY file_id ORDER BY line_no) AS epoch_seconds
        FROM ({split("file_lines")}) WHERE regexp_full_match(f[1], 'a?\\d+')
    ), dated AS (
        SELECT *, DATE '1970-01-01' + ((epoch_seconds + 19800) // 86400)::INTEGER AS quote_date
        FROM timed WHERE epoch_seconds IS NOT NULL
        QUALIFY quote_date IS DISTINCT FROM lag(quote_date) OVER (PARTITION BY file_id ORDER BY line_no)
    )
    SELECT file_id, split_part(file_name, '.', 1) AS market, split_part(file_name, '.', 2) AS code, quote_date,
           {number("f[5]")} AS open_px, {number("f[3]")} AS high_px, {number("f[4]")} AS low_px,
           {number("f[2]")} AS nav, {volume("f[6]")} AS volume, nav AS adjclose
    FROM dated WHERE nav <> 0 AND year(quote_date) <= 9999
"""

_HAS_INVALID_STAGED_MEASURE = " OR ".join(
    f"f[{position}] <> 'NULL' AND {name} IS NULL"
    for position, name in (
        (4, "open_px"),
        (5, "high_px"),
        (6, "low_px"),
        (8, "volume"),
        (9, "adjclose"),
    )
)

VALIDATE_STAGED_QUOTES = f"""
    WITH judged AS (
        SELECT line_id, file_name, f[1] AS market, f[2] AS code, {day("f[3]", "yyyy-MM-dd")} AS quote_date,
               {number("f[4]")} AS open_px, {number("f[5]")} AS high_px, {number("f[6]")} AS low_px,
               {number("f[7]")} AS nav, {volume("f[8]")} AS volume, {number("f[9]")} AS adjclose,
               CASE WHEN field_count <> 9 THEN 'field_count'
                    WHEN market <> split_part(file_name, '.', 1) THEN 'bad_market'
                    WHEN code IN ('', 'NULL') THEN 'bad_code'
                    WHEN quote_date IS NULL THEN 'bad_date'
                    WHEN nav IS NULL THEN 'bad_nav'
                    WHEN {_HAS_INVALID_STAGED_MEASURE} THEN 'bad_measure'
                    ELSE 'ok' END AS verdict
        FROM ({split("staged_lines")})
    )
    SELECT * FROM (SELECT line_id, file_name, verdict FROM judged)
    LEFT JOIN (SELECT line_id, {QUOTE} FROM judged WHERE verdict = 'ok') USING (line_id)
"""


def _resume_dates_sql(as_of: str) -> str:
    return f"""
        SELECT m.market, max(quote_date) AS last_date,
               coalesce(last_date - 3, make_date(year({as_of}) - 11, 1, 1)) AS from_date,
               greatest({as_of} - from_date + 1, 0)::INTEGER AS span_days
        FROM (VALUES ('idx'), ('nse'), ('bse'), ('mf')) m(market)
        LEFT JOIN quote_history q ON q.market = m.market AND year({as_of}) - year(quote_date) IN (0, 1)
        GROUP BY m.market
    """


RESUME_DATES = _resume_dates_sql("DATE '2024-01-19'")

FUND_HOUSES = """
    SELECT DISTINCT 'mf' AS market, split_part(tag, '"', 2) AS house_id,
           trim(regexp_extract(tag, '^[^"]*"[^"]*">([^<]*)', 1), ' ') AS house_name
    FROM (
        SELECT unnest(regexp_extract_all(line, '<option value="[^"]+">[^<]*</option>')) AS tag
        FROM (SELECT unnest(string_split(html, chr(10))) AS line FROM house_pages)
        WHERE NOT regexp_matches(line, 'Ended Schemes|Interval Fund|Hard Copy|Email|NavDownMFName|NavDownType')
    )
"""

PLAN_FUND_BACKFILL = f"""
    WITH days AS (
        SELECT unnest(generate_series(from_date, DATE '2024-08-15', INTERVAL 1 DAY))::DATE AS wanted,
               from_date + INTERVAL 6 MONTH < DATE '2024-08-15' AS is_cut
        FROM ({_resume_dates_sql("DATE '2024-08-15'")}) WHERE market = 'mf'
    )
    SELECT house_id, min(wanted) AS from_date, max(wanted) AS to_date
    FROM ({FUND_HOUSES}), days
    GROUP BY house_id, if(is_cut, 2 * year(wanted) + (month(wanted) > 6)::INTEGER, 0)
"""


def _listed_codes_sql(list_name: str, separator: str, predicate: str) -> str:
    lines = split(f"list_lines WHERE list_name = '{list_name}'", separator)
    return f"SELECT '{list_name[:3]}' AS market, f[1] AS source_id FROM ({lines}) WHERE f[1] <> '' AND {predicate}"


PLAN_FIRST_FETCH = f"""
    WITH days AS (
        SELECT unnest(generate_series(DATE '2013-01-01', DATE '2024-01-19', INTERVAL 1 DAY))::DATE AS wanted
    ), sources AS (
        {_listed_codes_sql("nse", ",", "f[3] IN ('EQ', 'BE', 'BZ')")}
        UNION {_listed_codes_sql("bse_scrip", "|", "f[6] = 'E'")}
        UNION {_listed_codes_sql("bse_listing", ",", "NOT contains(line, 'Security Code')")}
        UNION SELECT market, house_id FROM ({FUND_HOUSES})
    )
    SELECT market, source_id, min(wanted) AS from_date, max(wanted) AS to_date,
           market || '.' || source_id || strftime(from_date, '.%Y%m%d_') || strftime(to_date, '%Y%m%d.out') AS file_name
    FROM sources, days
    GROUP BY market, source_id, if(market = 'mf', 2 * year(wanted) + (month(wanted) > 6)::INTEGER, 0)
"""

_RECEIVED_FEED_DAYS = " UNION ".join(
    f"SELECT market, {_DATE_EXPRS[market]} AS quote_date FROM ({_market_lines_sql(market)})"
    for market in ("idx", "nse", "bse")
)

MISSING_FEED_DAYS = f"""
    WITH received AS ({_RECEIVED_FEED_DAYS})
    SELECT * FROM (
        SELECT market, unnest(generate_series(from_date, DATE '2024-01-19', INTERVAL 1 DAY))::DATE AS missing_date
        FROM ({RESUME_DATES}) WHERE market <> 'mf'
    )
    WHERE market = 'idx' OR missing_date IN (SELECT quote_date FROM ({sessions_sql("quote_history", "received")}))
    EXCEPT SELECT * FROM received
"""
