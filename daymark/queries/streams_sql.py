"""DuckDB SQL for the results of the streaming queries after all input has been processed."""

from daymark.queries.feeds_sql import CONVERTED_QUOTES
from daymark.queries.history_sql import ARCHIVE_UPSERT, REFRESH_HISTORY
from daymark.queries.shared_sql import (
    QUOTE_KEY_COLUMNS,
    QUOTE,
    USABLE_TRADES,
    amount,
    price_jumps_sql,
    latest_quotes_sql,
    sessions_sql,
)

_CURRENT_QUOTES_CTES = f"sessions AS ({sessions_sql('quote_history', 'quote_batches')}), merged AS ({ARCHIVE_UPSERT})"

STREAM_REFRESH_HISTORY = REFRESH_HISTORY

STREAM_CONVERT_PRICES = latest_quotes_sql(f"({CONVERTED_QUOTES})")

STREAM_DISTINCT_QUOTES = f"SELECT DISTINCT {QUOTE} FROM quote_batches"

STREAM_SESSION_GATE = f"""
    SELECT {QUOTE_KEY_COLUMNS}, first_run,
           CASE WHEN quote_date IN (SELECT quote_date FROM quote_history WHERE market = 'idx') THEN first_run
                WHEN index_run IS NOT NULL THEN greatest(first_run, index_run) END AS released_run
    FROM (SELECT {QUOTE_KEY_COLUMNS}, min(run_no) AS first_run FROM quote_batches WHERE market <> 'idx' GROUP BY ALL)
    LEFT JOIN (SELECT quote_date, min(run_no) AS index_run FROM quote_batches WHERE market = 'idx' GROUP BY ALL)
      USING (quote_date)
"""

STREAM_LATEST_QUOTES = f"""
    WITH {_CURRENT_QUOTES_CTES}
    SELECT {QUOTE_KEY_COLUMNS}, nav, volume, seq - 1 AS sessions_behind, seq > 10 AS is_stale
    FROM merged JOIN sessions USING (quote_date) WHERE nav > 0
    QUALIFY seq = min(seq) OVER (PARTITION BY market, code)
"""

STREAM_WEEKLY_BARS = f"""
    SELECT market, code, date_trunc('week', quote_date)::DATE AS week_start,
           first(nav ORDER BY quote_date) AS first_nav, last(nav ORDER BY quote_date) AS last_nav,
           min(nav) AS min_nav, max(nav) AS max_nav, sum(volume)::BIGINT AS volume, count(*) AS day_count
    FROM ({latest_quotes_sql("quote_batches")}) WHERE nav > 0 GROUP BY ALL
"""

STREAM_JUMP_ALERTS = f"""
    WITH {_CURRENT_QUOTES_CTES}
    SELECT code, quote_date, nav, prev_date, prev_nav FROM ({price_jumps_sql("merged", "sessions")}) j
    WHERE EXISTS (
        FROM quote_batches b
        WHERE b.market = 'mf' AND b.code = j.code AND b.quote_date IN (j.quote_date, j.prev_date)
    )
"""

STREAM_POSITIONS = f"""
    SELECT channel, market, code, count(*) AS trade_count, sum(signed_qty)::DECIMAL(28,4) AS net_qty,
           sum({amount("signed_qty", "price")}) AS net_invested, max(trade_date) AS last_trade_date
    FROM ({USABLE_TRADES}) GROUP BY ALL
"""
