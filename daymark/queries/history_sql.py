"""DuckDB SQL for the quote history queries."""

from daymark.queries.feeds_sql import BUILD_INCREMENT
from daymark.queries.shared_sql import (
    QUOTE_TIEBREAK_ORDER,
    QUOTE_KEY_COLUMNS,
    MEASURES,
    QUOTE,
    monthly_bars_sql,
    clean_quotes_sql,
    gap_fills_sql,
    gaps_sql,
    price_jumps_sql,
    latest_quotes_sql,
    sessions_sql,
)

_SESSIONS_CTE = f"sessions AS ({sessions_sql('quote_history')})"

_DEDUPLICATED_RUN_QUOTES = f"""
    SELECT {QUOTE}, run_no FROM quote_batches
    QUALIFY row_number() OVER (PARTITION BY {QUOTE_KEY_COLUMNS}, run_no ORDER BY {QUOTE_TIEBREAK_ORDER}) = 1
"""

NIGHTLY_CTES = f"""
    increment AS ({BUILD_INCREMENT}),
    merged AS (
        SELECT {QUOTE} FROM increment UNION ALL SELECT * FROM quote_history ANTI JOIN increment USING ({QUOTE_KEY_COLUMNS})
    ),
    sessions AS ({sessions_sql("merged")}),
    filled AS (
        SELECT *, false AS is_filled FROM merged
        UNION ALL SELECT {QUOTE}, true FROM ({gap_fills_sql("merged", "increment", "sessions")})
    ),
    nightly_history AS ({clean_quotes_sql("filled", "sessions")})
"""

DAILY_UPDATE = f"WITH {NIGHTLY_CTES} SELECT {QUOTE}, is_filled FROM nightly_history"

UPDATE_BY_MARKET = f"""
    WITH {NIGHTLY_CTES},
    steps AS (SELECT range::INTEGER AS step_no, ['idx', 'bse', 'mf', 'nse'][:range] AS landed FROM range(1, 5))
    SELECT step_no, market, year(quote_date)::INTEGER AS quote_year, count(*) AS row_count,
           count(*) FILTER (is_filled) AS fill_count, max(quote_date) AS last_date, sum(nav)::DECIMAL(28,4) AS nav_sum
    FROM (SELECT *, true AS is_new FROM filled UNION ALL SELECT *, false, false FROM quote_history), steps
    WHERE is_new = list_contains(landed, market)
    GROUP BY ALL
"""

ARCHIVE_FIRST_LOAD = f"""
    WITH {_SESSIONS_CTE}
    SELECT archive_name, market, year(quote_date)::INTEGER AS quote_year, count(*) AS row_count,
           count(DISTINCT code) AS code_count, min(quote_date) AS first_date, max(quote_date) AS last_date,
           sum(nav)::DECIMAL(28,4) AS nav_sum, sum(volume)::BIGINT AS volume_sum
    FROM (
        SELECT 'raw' AS archive_name, * FROM quote_history
        UNION ALL SELECT 'processed', * FROM quote_history SEMI JOIN sessions USING (quote_date)
    )
    GROUP BY ALL
"""

ARCHIVE_UPSERT = f"""
    ({latest_quotes_sql("quote_batches")})
    UNION ALL SELECT *, NULL FROM quote_history ANTI JOIN quote_batches USING ({QUOTE_KEY_COLUMNS})
"""


def _run_snapshots_sql(initial_state_sql: str) -> str:
    """Build a recursive query that snapshots the table after each run, with ``origin`` and ``step`` columns."""
    return f"""
        WITH RECURSIVE sent AS (SELECT *, dense_rank() OVER (ORDER BY run_no) AS step FROM ({_DEDUPLICATED_RUN_QUOTES})),
        archive AS (
            SELECT *, 0::BIGINT AS step FROM ({initial_state_sql})
            UNION ALL (
                WITH arrived AS (SELECT * FROM sent WHERE step = (SELECT max(step) + 1 FROM archive)),
                known AS ({sessions_sql("archive", "arrived")}),
                kept AS (SELECT * FROM arrived SEMI JOIN known USING (quote_date)),
                merged AS (
                    SELECT {QUOTE}, 'run' AS origin FROM kept
                    UNION ALL SELECT {QUOTE}, origin FROM archive ANTI JOIN kept USING ({QUOTE_KEY_COLUMNS})
                )
                SELECT * FROM (
                    SELECT * FROM merged UNION ALL SELECT {QUOTE}, 'fill' FROM ({gap_fills_sql("merged", "kept", "known")})
                ), (SELECT DISTINCT step FROM arrived)
            )
        )
        FROM archive
    """


def apply_runs_sql(initial_state_sql: str) -> str:
    return f"SELECT {QUOTE}, origin FROM ({_run_snapshots_sql(initial_state_sql)}) QUALIFY step = max(step) OVER ()"


_HISTORY_ON_SESSIONS = f"""
    SELECT *, 'stored' AS origin FROM quote_history SEMI JOIN ({sessions_sql("quote_history")}) USING (quote_date)
"""

REFRESH_HISTORY = f"SELECT {QUOTE}, origin = 'fill' AS is_filled FROM ({apply_runs_sql(_HISTORY_ON_SESSIONS)})"

RECONCILE_RUNS = f"""
    WITH sent AS (
        SELECT DISTINCT {QUOTE_KEY_COLUMNS}, run_no, run_no = max(run_no) OVER (PARTITION BY {QUOTE_KEY_COLUMNS}) AS is_newest FROM quote_batches
    ), dated AS (
        SELECT *, quote_date IN (SELECT quote_date FROM quote_history WHERE market = 'idx')
                  OR quote_date IN (SELECT quote_date FROM sent WHERE market = 'idx' AND run_no <= own.run_no)
                  AS on_session
        FROM sent own
    )
    SELECT run_no, market, count(*) FILTER (is_newest AND on_session) AS archived_keys,
           count(*) FILTER (is_newest AND NOT on_session) AS waiting_keys,
           count(*) FILTER (NOT is_newest) AS superseded_keys, 0::BIGINT AS replaced_keys, 0::BIGINT AS missing_keys
    FROM dated GROUP BY run_no, market
"""

APPLY_HISTORY_CHANGES = f"""
    WITH RECURSIVE states AS MATERIALIZED ({_run_snapshots_sql(_HISTORY_ON_SESSIONS)}),
    runs AS (SELECT DISTINCT run_no, dense_rank() OVER (ORDER BY run_no) AS step FROM quote_batches),
    histories (step, quotes) AS (
        SELECT -1::BIGINT, (SELECT list(quote) FROM (SELECT {QUOTE}, true AS is_filled FROM states LIMIT 0) quote)
        UNION ALL (
            WITH state AS (FROM states WHERE step = (SELECT step + 1 FROM histories)),
            known AS ({sessions_sql("state")}),
            quote AS (SELECT {QUOTE}, origin = 'fill' AS is_filled FROM ({clean_quotes_sql("state", "known")}))
            SELECT step + 1, (SELECT list(quote) FROM quote) FROM histories WHERE step < (SELECT max(step) FROM runs)
        )
    ),
    later AS (SELECT step, unnest(quotes, recursive := true) FROM histories),
    earlier AS (SELECT step + 1 AS step, {QUOTE_KEY_COLUMNS}, row({MEASURES}, is_filled) AS old, nav AS old_nav FROM later)
    SELECT run_no, {QUOTE_KEY_COLUMNS}, if(old_nav IS NULL, 'insert', if(nav IS NULL, 'delete', 'update')) AS change_kind,
           {MEASURES}, is_filled, old_nav
    FROM later FULL JOIN earlier USING (step, {QUOTE_KEY_COLUMNS}) JOIN runs USING (step)
    WHERE row({MEASURES}, is_filled) IS DISTINCT FROM old
"""

FOLLOW_HISTORY_CHANGES = f"""
    WITH state AS MATERIALIZED ({REFRESH_HISTORY}),
    sessions AS ({sessions_sql("state")}),
    observed AS (FROM ({clean_quotes_sql("state", "sessions")}) WHERE nav > 0 AND NOT is_filled)
    {monthly_bars_sql("observed")}
"""

_PENDING_INCREMENT_CTES = f"""
    sessions AS ({sessions_sql("quote_history", "quote_batches")}),
    increment AS (SELECT * FROM ({latest_quotes_sql("quote_batches")}) SEMI JOIN sessions USING (quote_date)),
    merged AS (SELECT * FROM ({ARCHIVE_UPSERT}) SEMI JOIN sessions USING (quote_date))
"""

FILL_INCREMENT_GAPS = (
    f"WITH {_PENDING_INCREMENT_CTES} {gap_fills_sql('merged', 'increment', 'sessions')}"
)

FIND_GAPS = (
    f"WITH {_PENDING_INCREMENT_CTES} {gaps_sql('merged', 'increment', 'sessions')}"
)

FILL_FULL_HISTORY = f"""
    WITH {_SESSIONS_CTE},
    observed AS (SELECT * FROM quote_history SEMI JOIN sessions USING (quote_date) WHERE market <> 'idx')
    SELECT *, false AS is_filled, quote_date AS source_date FROM observed
    UNION ALL SELECT {QUOTE}, true, source_date FROM ({gap_fills_sql("observed", "observed", "sessions")})
"""

SESSION_GAP_SPANS = f"""
    WITH {_SESSIONS_CTE},
    observed AS (SELECT {QUOTE_KEY_COLUMNS}, seq FROM quote_history JOIN sessions USING (quote_date) WHERE market <> 'idx'),
    missing AS (
        SELECT {QUOTE_KEY_COLUMNS}, seq
        FROM (SELECT market, code, max(seq) AS first_seq FROM observed GROUP BY ALL)
        JOIN sessions ON seq <= first_seq
        EXCEPT SELECT * FROM observed
    )
    SELECT market, code, min(quote_date) AS gap_start, max(quote_date) AS gap_end, count(*) AS missed,
           min(seq) = 1 AS is_open
    FROM (SELECT *, seq - row_number() OVER (PARTITION BY market, code ORDER BY seq) AS stretch FROM missing)
    GROUP BY market, code, stretch
"""

RESTATE_FILLS = f"""
    WITH {_SESSIONS_CTE},
    observed AS (SELECT * FROM quote_history SEMI JOIN sessions USING (quote_date) WHERE market <> 'idx'),
    merged AS (
        SELECT *, quote_date AS source_date FROM ({ARCHIVE_UPSERT}) SEMI JOIN sessions USING (quote_date)
    ),
    fills AS (
        SELECT {QUOTE_KEY_COLUMNS}, nav AS old_nav
        FROM (
            SELECT {QUOTE_KEY_COLUMNS} FROM (SELECT DISTINCT market, code FROM observed), sessions
            EXCEPT SELECT {QUOTE_KEY_COLUMNS} FROM observed
        ) ASOF JOIN observed USING ({QUOTE_KEY_COLUMNS})
    )
    SELECT {QUOTE_KEY_COLUMNS}, old_nav, nav AS new_nav, source_date,
           if(source_date = quote_date, 'replaced', 'restated') AS outcome
    FROM fills ASOF JOIN merged USING ({QUOTE_KEY_COLUMNS})
    WHERE source_date = quote_date OR nav <> old_nav
"""

QUOTE_VERSIONS = f"""
    WITH deliveries AS (
        SELECT *, true AS is_sent FROM ({_DEDUPLICATED_RUN_QUOTES})
        UNION ALL SELECT *, 0, false FROM quote_history SEMI JOIN quote_batches USING ({QUOTE_KEY_COLUMNS})
    ), changes AS (
        SELECT * FROM deliveries
        QUALIFY row({MEASURES}) IS DISTINCT FROM
                lag(row({MEASURES})) OVER (PARTITION BY {QUOTE_KEY_COLUMNS} ORDER BY is_sent, run_no)
    )
    SELECT {QUOTE_KEY_COLUMNS}, (row_number() OVER runs)::INTEGER AS version_no, run_no AS from_run,
           lead(run_no) OVER runs AS to_run, {MEASURES}
    FROM changes WINDOW runs AS (PARTITION BY {QUOTE_KEY_COLUMNS} ORDER BY is_sent, run_no)
"""

REVISION_REPORT = f"""
    WITH counted AS (
        SELECT run_no, {QUOTE_KEY_COLUMNS}, count(*) AS copies, count(DISTINCT row({MEASURES})) AS variants
        FROM quote_batches GROUP BY ALL
    ), compared AS (
        SELECT run_no, {QUOTE_KEY_COLUMNS}, row({MEASURES})::VARCHAR AS sent,
               coalesce(lag(sent) OVER (PARTITION BY {QUOTE_KEY_COLUMNS} ORDER BY run_no), kept) AS earlier
        FROM ({_DEDUPLICATED_RUN_QUOTES})
        LEFT JOIN (SELECT {QUOTE_KEY_COLUMNS}, row({MEASURES})::VARCHAR AS kept FROM quote_history) USING ({QUOTE_KEY_COLUMNS})
    ), horizons AS (
        SELECT run_no, market, greatest(
            (SELECT max(quote_date) FROM quote_history h WHERE h.market = r.market),
            (SELECT max(quote_date) FROM quote_batches b WHERE b.market = r.market AND b.run_no < r.run_no)
        ) AS newest
        FROM (SELECT DISTINCT run_no, market FROM quote_batches) r
    )
    SELECT run_no, market, sum(copies)::BIGINT AS row_count, count(*) AS key_count,
           count(*) FILTER (variants > 1) AS conflict_keys, count(*) FILTER (earlier IS NULL) AS new_keys,
           count(*) FILTER (sent <> earlier) AS revised_keys, count(*) FILTER (sent = earlier) AS same_keys,
           count(*) FILTER (quote_date < newest - 3) AS late_keys
    FROM counted JOIN compared USING (run_no, {QUOTE_KEY_COLUMNS}) JOIN horizons USING (run_no, market)
    GROUP BY ALL
"""

REBUILD_CALENDAR = f"""
    WITH sessions AS ({sessions_sql("quote_history", "quote_batches")})
    SELECT cal_date, seq
    FROM (
        SELECT unnest(generate_series(min(quote_date), max(quote_date), INTERVAL 1 DAY))::DATE AS cal_date
        FROM sessions
    ) LEFT JOIN sessions ON cal_date = quote_date
"""

CLEAN_HISTORY = f"WITH {_SESSIONS_CTE} {clean_quotes_sql('quote_history', 'sessions')}"

DETECT_SCALE_JUMPS = (
    f"WITH {_SESSIONS_CTE} {price_jumps_sql('quote_history', 'sessions')}"
)

QUOTE_CONSISTENCY_CHECK = " UNION ALL ".join(
    f"SELECT {QUOTE_KEY_COLUMNS}, '{fault}' AS fault FROM quote_history WHERE {predicate}"
    for fault, predicate in {
        "off_session": "quote_date NOT IN (SELECT quote_date FROM quote_history WHERE market = 'idx')",
        "nav_not_positive": "nav <= 0",
        "high_below_low": "high_px < low_px",
        "nav_outside_range": "low_px <= high_px AND (nav < low_px OR nav > high_px)",
        "open_outside_range": "low_px <= high_px AND (open_px < low_px OR open_px > high_px)",
        "negative_volume": "volume < 0",
    }.items()
)

_EXPORTED_FIELDS = ", ".join(
    f"""if(regexp_matches({field_expr}, '[,"\\r\\n]'), '"' || replace({field_expr}, '"', '""') || '"', {field_expr})"""
    for field_expr in (
        f"coalesce({column}::VARCHAR, 'NULL')" for column in QUOTE.split(", ")
    )
)

EXPORT_HISTORY_CSV = f"""
    SELECT market, row_number() OVER (PARTITION BY market ORDER BY code, quote_date) AS line_no,
           concat_ws(',', {_EXPORTED_FIELDS}) AS csv_line
    FROM quote_history
"""
