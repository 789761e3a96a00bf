"""DuckDB statements of the instrument master queries."""

from daymark.queries.feeds_sql import FUND_HOUSES
from daymark.queries.history_sql import CLEAN_HISTORY, NIGHTLY_CTES
from daymark.queries.shared_sql import (
    QUOTE_KEY_COLUMNS,
    MASTER_COLUMNS,
    day,
    sessions_sql,
    split,
    upper,
)


def _list_fields_sql(name: str, separator: str = ",") -> str:
    return split(f"list_lines WHERE list_name = '{name}'", separator)


def _ascii_fold_sql(text: str) -> str:
    return f"""coalesce(array_to_string([
        CASE WHEN unicode(c) < 128 THEN c
             WHEN regexp_full_match(strip_accents(c), '[A-Za-z]') THEN strip_accents(c)
             WHEN c IN ('‘', '’') THEN '''' WHEN c IN ('“', '”') THEN '"' WHEN c IN ('–', '—') THEN '-'
             ELSE '?' END
        FOR c IN regexp_extract_all({text}, '(?s).')
    ], ''), '')"""


REFRESH_FUND_HOUSES = FUND_HOUSES

REFRESH_FUND_MASTER = f"""
    SELECT DISTINCT 'mf' AS market, f[2] AS code, f[6] AS inst_name, if(f[10] = '', f[2], f[10]) AS isin,
           f[4] AS inst_type, f[5] AS category
    FROM ({_list_fields_sql("fund")}) WHERE f[4] = 'Open Ended' AND f[2] <> ''
"""

REFRESH_NSE_MASTER = f"""
    SELECT DISTINCT 'nse' AS market, f[1] AS code, {_ascii_fold_sql("f[2]")} AS inst_name, f[7] AS isin,
           f[3] AS inst_type, '' AS category
    FROM ({_list_fields_sql("nse")}) WHERE f[3] IN ('EQ', 'BE', 'BZ') AND f[1] <> ''
"""

PARSE_BSE_LISTS = f"""
    SELECT list_name, 'bse' AS market, f[1] AS code, f[4] AS inst_name, f[18] AS isin, f[7] AS inst_type,
           '' AS category
    FROM ({_list_fields_sql("bse_scrip", "|")}) WHERE f[6] = 'E' AND f[1] <> ''
    UNION
    SELECT list_name, 'bse', f[1], replace(replace({_ascii_fold_sql("f[3]")}, '&amp;', '&'), '-$', ''), f[7],
           replace(f[5], ' ', ''), ''
    FROM ({_list_fields_sql("bse_listing")}) WHERE NOT contains(line, 'Security Code') AND f[1] <> ''
"""

BSE_DAILY_MASTER = f"""
    SELECT DISTINCT market, replace(f[1], '&', '') AS code, replace(f[2], '&', '') AS inst_name,
           replace(f[15], '&', '') AS isin, replace(f[3], '&', '') AS inst_type,
           replace(f[4], '&', '') AS category
    FROM (SELECT *, {day("f[16]", "d-MMM-yy")} AS dated FROM ({split("price_lines WHERE market = 'bse'")}))
    WHERE f[1] <> '' QUALIFY dated = max(dated) OVER ()
"""

REFRESH_BSE_MASTER = f"""
    SELECT * FROM (({PARSE_BSE_LISTS}) UNION ALL SELECT 'bse_daily', * FROM ({BSE_DAILY_MASTER}))
    QUALIFY rank() OVER (
        PARTITION BY code ORDER BY list_position(['bse_scrip', 'bse_daily', 'bse_listing'], list_name)
    ) = 1
"""

LOAD_MASTER = f"""
    WITH incoming AS (
        SELECT * FROM (
            ({REFRESH_FUND_MASTER}) UNION ALL ({REFRESH_NSE_MASTER})
            UNION ALL SELECT {MASTER_COLUMNS} FROM ({REFRESH_BSE_MASTER})
        )
        QUALIFY row_number() OVER (PARTITION BY market, code ORDER BY inst_type DESC, inst_name, isin, category) = 1
    )
    SELECT n.*, CASE WHEN o.code IS NULL THEN 'added'
                     WHEN n.inst_name = o.inst_name AND n.isin = o.isin AND n.inst_type = o.inst_type
                          AND n.category = o.category THEN 'same'
                     ELSE 'changed' END AS outcome
    FROM incoming n LEFT JOIN instruments o ON n.market = o.market AND n.code = o.code
    UNION ALL SELECT *, 'unlisted' FROM instruments ANTI JOIN incoming USING (market, code)
"""


def _tag_derivatives_sql(master: str) -> str:
    return f"""
        SELECT market, code, inst_name, isin, inst_type,
               if(market = 'nse' AND code IN (SELECT code FROM derivative_codes), 'FNO', category) AS category
        FROM {master}
    """


def _removals_sql(master: str, quotes: str) -> str:
    on_sessions = f"{quotes} JOIN sessions USING (quote_date)"
    return f"""
        SELECT 'zero_volume' AS reason, market, code FROM {on_sessions} WHERE market <> 'mf' AND seq >= 5
        GROUP BY market, code HAVING sum(volume) = 0
        UNION ALL
        SELECT 'flat_price', market, code FROM {quotes}
        WHERE quote_date > (SELECT max(quote_date) FROM sessions) - 12
        GROUP BY market, code HAVING count(DISTINCT nav) = 1
        UNION ALL
        SELECT 'stale', market, code FROM {master}
        ANTI JOIN (SELECT * FROM {on_sessions} WHERE seq <= 10) USING (market, code)
        UNION ALL
        SELECT 'unclaimed', market, code FROM {master} WHERE contains({upper("inst_name")}, 'UNCLAIMED')
    """


TAG_DERIVATIVES = _tag_derivatives_sql("instruments")

_PRICED_QUOTES_CTES = f"sessions AS ({sessions_sql('quote_history')}), priced AS (FROM quote_history WHERE nav <> 0)"

PRUNE_MASTER = f"""
    WITH {_PRICED_QUOTES_CTES}
    SELECT * FROM instruments ANTI JOIN ({_removals_sql("instruments", "priced")}) USING (market, code)
"""

RESTORE_WAREHOUSE = f"""
    WITH {_PRICED_QUOTES_CTES},
    listed AS (
        SELECT tagged.*, if(kept.code IS NULL, 'pruned', 'kept') AS judged
        FROM ({TAG_DERIVATIVES}) tagged LEFT JOIN ({PRUNE_MASTER}) kept USING (market, code)
    ),
    totals AS (
        SELECT market, code, count(*) AS quotes, sum(nav)::DECIMAL(28,4) AS nav_sum, sum(volume)::BIGINT AS volume_sum,
               min(seq) AS last_seq
        FROM ({CLEAN_HISTORY}) LEFT JOIN sessions USING (quote_date) GROUP BY ALL
    )
    SELECT market, code, coalesce(judged, 'unlisted') AS status, inst_name, isin, inst_type, category,
           coalesce(quotes, 0) AS quote_count, nav_sum, volume_sum, last_seq
    FROM listed FULL JOIN totals USING (market, code)
"""

REMOVAL_AUDIT = f"""
    WITH {_PRICED_QUOTES_CTES}
    SELECT 'zero_price' AS reason, {QUOTE_KEY_COLUMNS} FROM quote_history WHERE nav = 0
    UNION ALL SELECT *, NULL FROM ({_removals_sql("instruments", "priced")})
"""

DAILY_MASTER_UPDATE = f"""
    WITH {NIGHTLY_CTES}, tagged AS ({_tag_derivatives_sql(f"({LOAD_MASTER})")})
    SELECT * FROM tagged ANTI JOIN ({_removals_sql("tagged", "nightly_history")}) USING (market, code)
"""

_QUOTED_FIELDS = ", ".join(
    f"""coalesce('"' || replace({name}, '"', '""') || '"', '')"""
    for name in MASTER_COLUMNS.split(", ")
)

EXPORT_MASTER_CSV = f"SELECT market, code, concat_ws(',', {_QUOTED_FIELDS}) AS csv_line FROM instruments"

SELECT_GROWTH_FUNDS = f"""
    SELECT * FROM instruments
    WHERE market = 'mf' AND {upper("inst_type")} = 'OPEN ENDED' AND {upper("category")} = 'GROWTH'
"""

HISTORY_COVERAGE = f"""
    WITH sessions AS ({sessions_sql("quote_history")}),
    quoted AS (
        SELECT market, code, count(*) AS quotes, count(seq) AS on_sessions, min(quote_date) AS first_date,
               max(quote_date) AS last_date
        FROM quote_history LEFT JOIN sessions USING (quote_date) GROUP BY ALL
    ), spans AS (
        SELECT *,
               (SELECT count(*) FROM sessions WHERE quote_date BETWEEN first_date AND last_date) AS spanned,
               (SELECT count(*) FROM sessions WHERE quote_date > last_date) AS sessions_behind
        FROM quoted
    )
    SELECT market, code, inst_name IS NOT NULL AS in_master, coalesce(quotes, 0) AS quote_count,
           coalesce(quotes - on_sessions, 0) AS off_session_count, first_date, last_date,
           spanned - on_sessions AS missed_sessions, sessions_behind
    FROM instruments FULL JOIN spans USING (market, code)
"""

SECURITY_IDENTITY_GROUPS = """
    WITH RECURSIVE sightings AS (
        SELECT market, code, isin FROM instruments
        UNION SELECT market, code, isin FROM trades WHERE market IS NOT NULL AND code IS NOT NULL
    ), reached AS (
        SELECT DISTINCT market, code, market AS to_market, code AS to_code FROM sightings
        UNION
        SELECT r.market, r.code, b.market, b.code
        FROM reached r
        JOIN sightings a ON a.market = r.to_market AND a.code = r.to_code
        JOIN sightings b ON a.isin = b.isin AND a.isin NOT IN ('', 'NA')
    )
    SELECT market, code, min(to_market) AS group_market, first(to_code ORDER BY to_market, to_code) AS group_code,
           count(*) AS group_size
    FROM reached GROUP BY ALL
"""

# Every qualifying pair, by brute force. The query itself may overlook a few.
ALL_SIMILAR_NAMES = f"""
    WITH named AS (
        SELECT market, code, isin, array_to_string([
            word FOR word IN regexp_extract_all({upper("inst_name")}, '[A-Z0-9]+')
            IF word NOT IN ('LTD', 'LIMITED', 'AND')
        ], ' ') AS words
        FROM instruments
    ), sets AS (
        SELECT *, list_distinct([words[n:n + 2] FOR n IN range(1, length(words) - 1)]) AS grams
        FROM named WHERE length(words) >= 3
    )
    SELECT n.code AS nse_code, b.code AS bse_code,
           len(list_intersect(n.grams, b.grams)) / len(list_distinct(n.grams || b.grams)) AS similarity,
           n.isin = b.isin AND n.isin NOT IN ('', 'NA') AS same_isin
    FROM sets n, sets b WHERE n.market = 'nse' AND b.market = 'bse' AND similarity >= 0.7
"""
