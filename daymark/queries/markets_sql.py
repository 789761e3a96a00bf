"""DuckDB SQL for the price statistics queries."""

from daymark.queries.history_sql import CLEAN_HISTORY
from daymark.queries.master_sql import SELECT_GROWTH_FUNDS
from daymark.queries.shared_sql import (
    QUOTE_KEY_COLUMNS,
    monthly_bars_sql,
    percent_change_sql,
    sessions_sql,
)

_PRICE_CTES = f"""
    sessions AS ({sessions_sql("quote_history")}),
    prices AS (FROM quote_history JOIN sessions USING (quote_date) WHERE nav > 0),
    returns AS (
        SELECT b.market, b.code, b.quote_date, b.seq, b.nav, a.nav AS prev_nav,
               ((b.nav - a.nav) * 10000)::BIGINT / (a.nav * 10000)::BIGINT AS day_return
        FROM prices a JOIN prices b ON a.market = b.market AND a.code = b.code AND a.seq = b.seq + 1
    )
"""

DAILY_RETURNS = f"WITH {_PRICE_CTES} FROM returns"

ROLLING_RETURN_STATS = f"""
    WITH {_PRICE_CTES}
    SELECT {QUOTE_KEY_COLUMNS}, day_return, count(*) OVER recent AS return_count,
           stddev_samp(day_return) OVER recent AS volatility
    FROM returns
    WINDOW recent AS (PARTITION BY market, code ORDER BY seq RANGE BETWEEN CURRENT ROW AND 19 FOLLOWING)
"""

INDEX_BETA = f"""
    WITH {_PRICE_CTES}, plausible AS (FROM returns WHERE 2 * abs(nav - prev_nav) < prev_nav)
    SELECT r.market, r.code, count(*) AS pair_count, stddev_samp(r.day_return) AS volatility,
           if(count(DISTINCT i.day_return) > 1, regr_slope(r.day_return, i.day_return), NULL) AS beta,
           if(count(DISTINCT i.day_return) > 1 AND count(DISTINCT r.day_return) > 1,
              corr(r.day_return, i.day_return), NULL) AS correlation
    FROM plausible r JOIN plausible i USING (quote_date)
    WHERE r.market <> 'idx' AND i.market = 'idx' AND i.code = 'BROAD50'
    GROUP BY r.market, r.code HAVING pair_count >= 20
"""

RETURN_OUTLIERS = f"""
    WITH RECURSIVE {_PRICE_CTES},
    clipped AS (
        SELECT {QUOTE_KEY_COLUMNS}, day_return, 0 AS round_no, false AS is_out, true AS goes_on FROM returns
        UNION ALL
        SELECT *, bool_or(is_out) OVER (PARTITION BY market, code)
        FROM (
            SELECT {QUOTE_KEY_COLUMNS}, day_return, round_no + 1,
                   count(*) OVER own >= 20 AND min(day_return) OVER own < max(day_return) OVER own
                   AND abs(day_return - avg(day_return) OVER own) > 4 * stddev_samp(day_return) OVER own AS is_out
            FROM clipped c WHERE goes_on AND NOT c.is_out WINDOW own AS (PARTITION BY market, code)
        )
    )
    SELECT {QUOTE_KEY_COLUMNS}, day_return, round_no FROM clipped WHERE is_out
"""

TOP_MOVERS = f"""
    WITH {_PRICE_CTES}, moves AS (SELECT {QUOTE_KEY_COLUMNS}, {percent_change_sql("prev_nav", "nav")} AS change_pct FROM returns)
    SELECT market, quote_date, if(change_pct > 0, 'up', 'down') AS direction,
           (row_number() OVER (PARTITION BY market, quote_date, direction ORDER BY abs(change_pct) DESC, code))
           ::INTEGER AS place,
           code, change_pct
    FROM moves WHERE change_pct <> 0 QUALIFY place <= 10
"""

MONTHLY_BARS = f"WITH {_PRICE_CTES} {monthly_bars_sql('prices')}"

MOVING_AVERAGE_CROSSINGS = f"""
    WITH {_PRICE_CTES},
    filled AS (
        SELECT {QUOTE_KEY_COLUMNS}, nav
        FROM (
            SELECT {QUOTE_KEY_COLUMNS}
            FROM (SELECT market, code, min(quote_date) AS lo, max(quote_date) AS hi FROM prices GROUP BY ALL)
            JOIN sessions ON quote_date BETWEEN lo AND hi
        ) ASOF JOIN prices USING ({QUOTE_KEY_COLUMNS})
    ), averaged AS (
        SELECT {QUOTE_KEY_COLUMNS}, sum(nav) OVER (own ROWS 19 PRECEDING) AS short_sum,
               sum(nav) OVER (own ROWS 49 PRECEDING) AS long_sum, short_sum * 5 > long_sum * 2 AS is_above
        FROM filled WINDOW own AS (PARTITION BY market, code ORDER BY quote_date)
        QUALIFY row_number() OVER own >= 50
    )
    SELECT {QUOTE_KEY_COLUMNS}, if(is_above, 'up', 'down') AS direction, short_sum / 20 AS short_avg, long_sum / 50 AS long_avg
    FROM averaged QUALIFY is_above <> lag(is_above) OVER (PARTITION BY market, code ORDER BY quote_date)
"""

MAX_DRAWDOWN = f"""
    WITH {_PRICE_CTES},
    peaks AS (SELECT *, max(nav) OVER (PARTITION BY market, code ORDER BY quote_date) AS peak FROM prices),
    troughs AS (
        SELECT market, code, quote_date AS trough, peak, -{percent_change_sql("peak", "nav")} AS fall FROM peaks
        QUALIFY row_number() OVER (PARTITION BY market, code ORDER BY fall DESC, quote_date) = 1
    )
    SELECT market, code, fall AS drawdown_pct, min(quote_date) FILTER (fall > 0 AND nav = peak) AS peak_date,
           min(trough) FILTER (fall > 0) AS trough_date,
           min(quote_date) FILTER (fall > 0 AND quote_date > trough AND nav >= peak) AS recovery_date
    FROM troughs JOIN prices USING (market, code) GROUP BY ALL
"""

CROSS_EXCHANGE_SPREAD = """
    SELECT isin, n.quote_date, nse_code, bse_code, n.nav AS nse_nav, b.nav AS bse_nav,
           (b.nav - n.nav) * 100 / n.nav AS spread_pct,
           if(coalesce(b.volume, 0) > coalesce(n.volume, 0), 'bse', 'nse') AS busier_market
    FROM (
        SELECT isin, min(code) FILTER (market = 'nse') AS nse_code, min(code) FILTER (market = 'bse') AS bse_code
        FROM instruments WHERE isin NOT IN ('', 'NA') GROUP BY ALL
    )
    JOIN quote_history n ON n.market = 'nse' AND n.code = nse_code AND n.nav > 0
    JOIN quote_history b ON b.market = 'bse' AND b.code = bse_code AND b.nav > 0 AND b.quote_date = n.quote_date
"""

RECENT_SESSION_SNAPSHOT = f"""
    WITH {_PRICE_CTES}
    SELECT market, code, inst_name,
           {", ".join(f"max(nav) FILTER (seq = {seq}) AS nav_{seq}" for seq in range(1, 6))},
           sum(volume)::BIGINT AS volume_sum, (nav_1 - nav_5) * 100 / nav_5 AS change_pct
    FROM instruments JOIN prices USING (market, code) WHERE seq <= 5 GROUP BY market, code, inst_name
"""

GROWTH_FUND_RANKING = f"""
    WITH {_PRICE_CTES},
    levels AS (
        SELECT code, inst_name,
               {", ".join(f"arg_min(nav, seq) FILTER (seq >= {seq}) AS at_{seq}" for seq in (1, 21, 61, 251))}
        FROM ({SELECT_GROWTH_FUNDS}) JOIN prices USING (market, code) GROUP BY ALL HAVING min(seq) <= 10
    )
    SELECT code, inst_name, at_1 AS nav, {percent_change_sql("at_21", "at_1")} AS pct_20,
           {percent_change_sql("at_61", "at_1")} AS pct_60, {percent_change_sql("at_251", "at_1")} AS pct_250,
           if(pct_60 IS NOT NULL, rank() OVER (ORDER BY pct_60 DESC), NULL) AS place
    FROM levels
"""

# Expected rows and exact columns for the two queries whose last column is a model prediction.
FUND_LABELS = """
    SELECT code, nullif(upper(trim(category, ' ')), '') AS label, code[-1] IN ('0', '1') AS is_held_out
    FROM instruments JOIN quote_history USING (market, code)
    WHERE market = 'mf' AND nav > 0 GROUP BY code, category HAVING count(*) >= 20
"""

RECENT_LOG_VOLUMES = f"""
    SELECT {QUOTE_KEY_COLUMNS}, ln(volume) AS log_volume, ln(lag(volume) OVER own) AS baseline
    FROM quote_history JOIN ({sessions_sql("quote_history")}) USING (quote_date)
    WHERE market IN ('nse', 'bse') AND volume > 0
    WINDOW own AS (PARTITION BY market, code ORDER BY quote_date) QUALIFY seq <= 20 AND row_number() OVER own > 5
"""

# Exact reference values used to validate the approximate queries.
ACTIVE_INSTRUMENTS = """
    SELECT market, period_name, count(*) AS quote_count, count(DISTINCT code) AS active_codes
    FROM (
        SELECT *, unnest([strftime(quote_date, '%Y-%m'), strftime(quote_date, '%Y'), 'all']) AS period_name
        FROM quote_history WHERE nav > 0 AND coalesce(volume, 1) > 0
    )
    GROUP BY ALL
"""

SORTED_MONTHLY_RETURNS = f"""
    SELECT market, date_trunc('month', quote_date)::DATE AS month_start, list_sort(list(day_return)) AS day_returns
    FROM ({DAILY_RETURNS}) GROUP BY ALL
"""

MOST_TRADED = """
    SELECT market, code, count(*) AS trade_count,
           (sum(trade_count) OVER (PARTITION BY market))::BIGINT AS market_trades
    FROM trades WHERE market IS NOT NULL AND code IS NOT NULL GROUP BY market, code
    QUALIFY trade_count * 500 >= market_trades
"""

RECENT_RETURNS = f"""
    SELECT market, code, list(seq) AS sessions, list(day_return) AS day_returns FROM ({DAILY_RETURNS})
    WHERE seq <= 60 AND abs(day_return) < 0.5 GROUP BY market, code HAVING count(*) >= 50
"""

MARKET_BREADTH = f"""
    WITH {_PRICE_CTES},
    compared AS (
        SELECT market, quote_date, prices.nav, prev_nav,
               max(prices.nav) OVER past AS high, min(prices.nav) OVER past AS low
        FROM prices LEFT JOIN returns USING ({QUOTE_KEY_COLUMNS})
        WINDOW past AS (
            PARTITION BY market, code ORDER BY quote_date - DATE '1970-01-01'
            RANGE BETWEEN 364 PRECEDING AND 1 PRECEDING
        )
    )
    SELECT *, sum(advances - declines) OVER (PARTITION BY market ORDER BY quote_date)::BIGINT AS advance_line
    FROM (
        SELECT market, quote_date, count(*) AS quote_count, count(*) FILTER (nav > prev_nav) AS advances,
               count(*) FILTER (nav < prev_nav) AS declines, count(*) FILTER (nav = prev_nav) AS unchanged,
               count(*) FILTER (nav > high) AS new_highs, count(*) FILTER (nav < low) AS new_lows
        FROM compared GROUP BY ALL
    )
"""

_CLASSIFIED_PRICE_MOVES = f"""
    notices AS (
        FROM (FROM corporate_actions QUALIFY notice_id = max(notice_id) OVER (PARTITION BY market, code, ex_date))
        WHERE status = 'announced' AND shares_before > 0 AND shares_after > 0
    ), shares AS (
        SELECT {QUOTE_KEY_COLUMNS}, nav, volume, lag(quote_date) OVER by_date AS prev_date, lag(nav) OVER by_date AS prev_nav
        FROM quote_history WHERE market IN ('nse', 'bse') AND nav > 0
        WINDOW by_date AS (PARTITION BY market, code ORDER BY quote_date)
    ), noticed AS (
        SELECT s.*, count(notice_id) > 0 AS has_notice, coalesce(product(shares_after), 1)::HUGEINT AS gained,
               coalesce(product(shares_before), 1)::HUGEINT AS given
        FROM shares s
        LEFT JOIN notices n ON s.market = n.market AND s.code = n.code AND ex_date > prev_date AND ex_date <= quote_date
        GROUP BY ALL
    ), judged AS (
        SELECT *, gained / given AS ratio, (prev_nav * 10000)::HUGEINT * given AS old,
               coalesce((nav * 10000)::HUGEINT * gained * 10 BETWEEN 7 * old AND 14 * old, true) AS fits,
               if(has_notice, if(fits, 'split', 'contradicted'), if(fits, 'none', 'unexplained')) AS verdict
        FROM noticed
    )
"""

CONFIRMED_SPLITS = f"""
    WITH {_CLASSIFIED_PRICE_MOVES}
    SELECT market, code, ex_date, shares_before, shares_after FROM notices JOIN judged USING (market, code)
    WHERE verdict = 'split' AND ex_date > prev_date AND ex_date <= quote_date
"""

ADJUST_FOR_SPLITS = f"""
    WITH {_CLASSIFIED_PRICE_MOVES}
    SELECT {QUOTE_KEY_COLUMNS}, nav, ratio, verdict, coalesce(product(if(verdict = 'split', ratio, 1)) OVER later, 1) AS split_factor,
           nav / split_factor AS adjusted_nav, volume * split_factor AS adjusted_volume
    FROM judged
    WINDOW later AS (PARTITION BY market, code ORDER BY quote_date ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)
"""

BACKTEST_MOMENTUM = f"""
    WITH sessions AS ({sessions_sql("quote_history")}),
    prices AS MATERIALIZED (
        FROM (
            SELECT {QUOTE_KEY_COLUMNS}, adjusted_nav AS price FROM ({ADJUST_FOR_SPLITS})
            UNION ALL SELECT {QUOTE_KEY_COLUMNS}, nav FROM ({CLEAN_HISTORY}) WHERE market IN ('mf', 'idx') AND nav > 0
        ) SEMI JOIN sessions USING (quote_date)
    ),
    periods AS (
        SELECT *, lag(rebalance_date, 3) OVER in_order AS since, lead(rebalance_date) OVER in_order AS until
        FROM (SELECT max(quote_date) AS rebalance_date FROM sessions GROUP BY year(quote_date), month(quote_date))
        WINDOW in_order AS (ORDER BY rebalance_date) QUALIFY since < until
    ),
    held AS (
        SELECT market, code, rebalance_date, bool_or(quote_date = rebalance_date) AS is_quoted,
               arg_max(price, quote_date) FILTER (quote_date <= since) AS earlier,
               arg_max(price, quote_date) FILTER (quote_date <= rebalance_date) AS present,
               arg_max(price, quote_date) AS later
        FROM prices JOIN periods ON quote_date <= until GROUP BY ALL
    ),
    members AS (
        SELECT *, row_number() OVER (peers ORDER BY round(present / earlier, 9) DESC, code) - 1 AS place,
               (5 * place // count(*) OVER peers + 1)::INTEGER AS bucket
        FROM held WHERE market <> 'idx' AND is_quoted AND earlier IS NOT NULL
        WINDOW peers AS (PARTITION BY market, rebalance_date)
    )
    SELECT *, product(growth) OVER (PARTITION BY market, bucket ORDER BY rebalance_date) AS wealth
    FROM (
        SELECT market, rebalance_date, bucket, count(*) AS member_count, avg(later / present) AS growth
        FROM members GROUP BY ALL
    ) LEFT JOIN (
        SELECT rebalance_date, later / present AS index_growth FROM held WHERE market = 'idx' AND code = 'BROAD50'
    ) USING (rebalance_date)
"""
