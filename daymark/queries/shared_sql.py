"""Shared DuckDB SQL fragments used to build the queries."""

QUOTE_KEY_COLUMNS = "market, code, quote_date"
MEASURES = "open_px, high_px, low_px, nav, volume, adjclose"
QUOTE = f"{QUOTE_KEY_COLUMNS}, {MEASURES}"
MASTER_COLUMNS = "market, code, inst_name, isin, inst_type, category"

# DuckDB sorts nulls last in either direction.
QUOTE_TIEBREAK_ORDER = (
    "volume DESC, nav DESC, open_px DESC, high_px DESC, low_px DESC, adjclose DESC"
)

USABLE_TRADES = """
    SELECT * REPLACE (coalesce(channel, 'unknown') AS channel), if(side = 'Buy', qty, -qty) AS signed_qty
    FROM trades
    WHERE market IS NOT NULL AND code IS NOT NULL AND price IS NOT NULL AND trade_date IS NOT NULL
      AND qty > 0 AND side IN ('Buy', 'Sell')
"""

_DATE_FORMATS = {
    "yyyy-MM-dd": (r"\d{4}-\d\d-\d\d", "%Y-%m-%d"),
    "d-MM-yyyy": (r"\d\d?-\d\d-\d{4}", "%d-%m-%Y"),
    "dd/MM/yyyy": (r"\d\d/\d\d/\d{4}", "%d/%m/%Y"),
    "d-MMM-yyyy": (r"\d\d?-[A-Za-z]{3}-\d{4}", "%d-%b-%Y"),
    "d-MMM-yy": (r"\d\d?-[A-Za-z]{3}-\d\d", "%d-%b-%Y"),
}


def sessions_sql(*tables: str) -> str:
    dates_sql = " UNION ".join(
        f"SELECT DISTINCT quote_date FROM {table} WHERE market = 'idx'"
        for table in tables
    )
    return f"SELECT quote_date, row_number() OVER (ORDER BY quote_date DESC) AS seq FROM ({dates_sql})"


def latest_quotes_sql(table: str) -> str:
    return f"""
        SELECT {QUOTE}, run_no FROM {table}
        QUALIFY row_number() OVER (PARTITION BY {QUOTE_KEY_COLUMNS} ORDER BY run_no DESC, {QUOTE_TIEBREAK_ORDER}) = 1
    """


def split(source: str, separator: str = ",") -> str:
    """Build SQL that adds ``line`` and ``f``, its trimmed fields padded with empty strings, to ``source``."""
    fields_expr = f"string_split(line, '{separator}')"
    if separator == ",":
        quoted_pattern = '^ *"((?:[^"]|"")*)"?((?s).*)'
        fields_expr = f"""[
            if(starts_with(ltrim(p, ' '), '"'),
               replace(regexp_extract(p, '{quoted_pattern}', 1), '""', '"') || regexp_extract(p, '{quoted_pattern}', 2), p)
            FOR p IN regexp_extract_all(',' || line, ',( *"(?:[^"]|"")*"?[^,]*|[^,]*)', 1)
        ]"""
    return f"""
        SELECT * EXCLUDE (pieces), len(pieces) AS field_count,
               [trim(p, ' ') FOR p IN pieces] || ['' FOR n IN range(20)] AS f
        FROM (SELECT *, {fields_expr} AS pieces
              FROM (SELECT *, regexp_replace(raw_line, '\\r\\z', '') AS line FROM {source}))
    """


def number(expr: str, data_type: str = "DECIMAL(12,4)") -> str:
    return f"if(regexp_full_match({expr}, '-?\\d+(\\.\\d+)?'), TRY_CAST({expr} AS {data_type}), NULL)"


def volume(expr: str) -> str:
    decimal_expr = number(expr, "DECIMAL(38,4)")
    return f"if({decimal_expr} = floor({decimal_expr}), TRY_CAST({decimal_expr} AS BIGINT), NULL)"


def day(expr: str, *date_formats: str) -> str:
    parse_exprs = []
    for date_format in date_formats:
        pattern, strptime_format = _DATE_FORMATS[date_format]
        normalized_expr = (
            f"{expr}[:-3] || '20' || {expr}[-2:]" if date_format == "d-MMM-yy" else expr
        )
        parse_exprs.append(
            f"if(regexp_full_match({expr}, '{pattern}'), try_strptime({normalized_expr}, '{strptime_format}')::DATE, NULL)"
        )
    return f"coalesce({', '.join(parse_exprs)})"


def upper(expr: str) -> str:
    return (
        f"translate({expr}, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')"
    )


def percent_change_sql(old_price: str, new_price: str) -> str:
    """Build SQL for the percent change from a positive price, rounded to four decimals using integer arithmetic."""
    base = f"({old_price} * 10000)::HUGEINT"
    change = f"(({new_price} - {old_price}) * 10000)::HUGEINT"
    scaled_pct = (
        f"sign({change}) * ((abs({change}) * 2000000 + {base}) // (2 * {base}))"
    )
    return f"(({scaled_pct})::DECIMAL(20,0) * 0.0001)::DECIMAL(20,4)"


def amount(qty: str, price: str) -> str:
    return f"({qty})::DECIMAL(26,4) * {price}"


def gap_fills_sql(history: str, increment: str, sessions: str) -> str:
    """Build SQL that forward-fills the gaps in ``increment``, which must already be merged into ``history``."""
    return f"""
        SELECT gap.market, gap.code, gap.quote_date, open_px, high_px, low_px, nav, 0::BIGINT AS volume,
               adjclose, source_date
        FROM (
            SELECT {QUOTE_KEY_COLUMNS}, max(quoted_on) OVER (PARTITION BY market, code ORDER BY quote_date) AS source_date
            FROM (
                SELECT {QUOTE_KEY_COLUMNS}, quote_date AS quoted_on FROM {history}
                UNION ALL SELECT *, NULL FROM ({gaps_sql(history, increment, sessions)})
            )
        ) gap
        JOIN {history} h ON h.market = gap.market AND h.code = gap.code AND h.quote_date = source_date
        WHERE source_date < gap.quote_date
    """


def gaps_sql(history: str, increment: str, sessions: str) -> str:
    return f"""
        SELECT {QUOTE_KEY_COLUMNS}
        FROM (SELECT DISTINCT market, code FROM {increment} WHERE market <> 'idx')
        JOIN (SELECT market, min(quote_date) AS lo, max(quote_date) AS hi FROM {increment} GROUP BY ALL)
          USING (market)
        JOIN {sessions} ON quote_date BETWEEN lo AND hi
        EXCEPT SELECT {QUOTE_KEY_COLUMNS} FROM {history}
    """


def price_jumps_sql(quotes: str, sessions: str) -> str:
    fund_quotes_sql = f"SELECT * FROM {quotes} JOIN {sessions} USING (quote_date) WHERE market = 'mf' AND nav <> 0"
    return f"""
        SELECT b.code, b.quote_date, b.nav, a.quote_date AS prev_date, a.nav AS prev_nav,
               ((b.nav - a.nav) * 10000)::BIGINT / (a.nav * 10000)::BIGINT AS rise,
               length(round(rise)::BIGINT::VARCHAR)::INTEGER AS shift_digits
        FROM ({fund_quotes_sql}) a JOIN ({fund_quotes_sql}) b ON a.code = b.code AND a.seq = b.seq + 1
        WHERE (b.nav - 7 * a.nav) * sign(a.nav) > 0
    """


def monthly_bars_sql(prices: str) -> str:
    return f"""
        SELECT market, code, date_trunc('month', quote_date)::DATE AS month_start,
               first(coalesce(open_px, nav) ORDER BY quote_date) AS open_px, max(coalesce(high_px, nav)) AS high_px,
               min(coalesce(low_px, nav)) AS low_px, last(nav ORDER BY quote_date) AS nav,
               sum(volume)::BIGINT AS volume, count(*) AS quote_count
        FROM {prices} GROUP BY ALL
    """


def clean_quotes_sql(quotes: str, sessions: str) -> str:
    rounded_ticks = "(abs(ticks) * 2 + divisor) // (2 * divisor)"
    return f"""
        SELECT * EXCLUDE (ticks, divisor)
               REPLACE (((sign(ticks) * ({rounded_ticks}))::BIGINT * 0.0001)::DECIMAL(12,4) AS nav)
        FROM (
            SELECT q.*, coalesce(sum(j.shift_digits), 0)::INTEGER AS shift_digits,
                   (q.nav * 10000)::HUGEINT AS ticks,
                   ('1' || repeat('0', least(coalesce(sum(j.shift_digits), 0), 30)::INTEGER))::HUGEINT AS divisor
            FROM {quotes} q
            LEFT JOIN ({price_jumps_sql(quotes, sessions)}) j
              ON q.market = 'mf' AND q.code = j.code AND j.prev_date < q.quote_date
            WHERE q.nav <> 0
            GROUP BY ALL
        )
    """
