"""DuckDB SQL equivalents of the portfolio queries."""

from daymark.queries.markets_sql import CONFIRMED_SPLITS
from daymark.queries.shared_sql import (
    USABLE_TRADES,
    amount,
    clean_quotes_sql,
    day,
    number,
    sessions_sql,
    split,
)

_TRADE_DATE_FORMATS = ("yyyy-MM-dd", "d-MMM-yyyy", "d-MMM-yy")


def _parse_statement_sql(
    feed: str,
    text_exprs: list[str],
    field_positions: list[int],
    date_formats: tuple[str, ...],
    skip_condition: str,
) -> str:
    channel, market, code, isin, side = (f"nullif({expr}, '')" for expr in text_exprs)
    qty, price, date = (f"f[{position}]" for position in field_positions)
    lines_sql = split(f"broker_lines WHERE feed = '{feed}'")
    return f"""
        SELECT line_id AS trade_id, {channel} AS channel, {market} AS market, {code} AS code, {isin} AS isin,
               {side} AS side, {number(qty, "DECIMAL(18,4)")} AS qty, {number(price)} AS price,
               {day(date, *date_formats)} AS trade_date
        FROM ({lines_sql})
        WHERE trim(line, ' ') <> '' AND NOT ({skip_condition}) AND ({qty} = '' OR qty IS NOT NULL)
          AND ({price} = '' OR price IS NOT NULL) AND ({date} = '' OR trade_date IS NOT NULL)
    """


PARSE_WATCHLIST_TRADES = _parse_statement_sql(
    "watchlist",
    ["f[1]", "f[2]", "f[3]", "f[4]", "f[6]"],
    [7, 8, 9],
    _TRADE_DATE_FORMATS,
    "line_no = 1",
)

PARSE_BANK_TRADES = _parse_statement_sql(
    "bank",
    [
        "'icici'",
        "if(f[14] IN ('NSE', 'BSE'), lower(f[14]), f[14])",
        "f[1]",
        "f[3]",
        "f[4]",
    ],
    [5, 6, 13],
    _TRADE_DATE_FORMATS,
    "contains(line, 'Stock Symbol,Company Name,ISIN Code,')",
)

PARSE_DISCOUNT_TRADES = _parse_statement_sql(
    "discount",
    [
        "'upstox'",
        "if(f[2] IN ('NSE', 'BSE', 'NSE CM', 'BSE CM'), lower(f[2][:3]), f[2])",
        "f[3]",
        "''",
        "CASE f[10] WHEN 'B' THEN 'Buy' WHEN 'S' THEN 'Sell' ELSE f[10] END",
    ],
    [11, 12, 1],
    ("dd/MM/yyyy",),
    "regexp_matches(line, 'Scrip Code|BONUS') OR f[1] || f[2] || f[3] || f[10] || f[11] || f[12] = ''",
)


def _resolve_identifiers_sql(trades: str) -> str:
    return f"""
        WITH identified AS (FROM instruments WHERE isin NOT IN ('', 'NA')),
        found AS (
            SELECT t.* REPLACE (coalesce(t.isin, b.isin, n.isin) AS isin), t.code AS old_code,
                   coalesce(if(t.isin IS NOT NULL, 'own', NULL), b.market, n.market, 'none') AS isin_source
            FROM {trades} t
            LEFT JOIN identified b ON b.market = 'bse' AND b.code = t.code
            LEFT JOIN identified n ON n.market = 'nse' AND n.code = t.code
        )
        SELECT * REPLACE (coalesce(listed, code) AS code), listed IS NOT NULL AS is_matched
        FROM (
            SELECT *, (SELECT min(code) FROM identified i WHERE i.market = t.market AND i.isin = t.isin) AS listed
            FROM found t
        )
    """


_STATEMENT_TRADES = _resolve_identifiers_sql(
    f"(({PARSE_WATCHLIST_TRADES}) UNION ALL ({PARSE_BANK_TRADES}) UNION ALL ({PARSE_DISCOUNT_TRADES}))"
)

REBUILD_PORTFOLIO = f"""
    SELECT trade_id, channel, market, code, isin, side, qty, if(price = 0, 10, price)::DECIMAL(12,4) AS price,
           trade_date
    FROM ({_STATEMENT_TRADES})
"""

RELOAD_PORTFOLIO = f"""
    SELECT channel, market, code, count(*) AS trade_count, count(*) FILTER (isin IS NULL) AS no_isin,
           count(*) FILTER (price = 0) AS zero_priced,
           coalesce(sum(qty) FILTER (side = 'Buy'), 0)::DECIMAL(28,4) AS buy_qty,
           coalesce(sum(qty) FILTER (side = 'Sell'), 0)::DECIMAL(28,4) AS sell_qty
    FROM ({_STATEMENT_TRADES}) GROUP BY ALL
"""

RESOLVE_TRADE_IDENTIFIERS = f"""
    SELECT trade_id, market, old_code, code, isin, isin_source, is_matched FROM ({_resolve_identifiers_sql("trades")})
"""

REPEATED_TRADES = """
    SELECT trade_id, min(trade_id) OVER alike AS first_trade_id, count(*) OVER alike AS group_size
    FROM trades WINDOW alike AS (PARTITION BY channel, market, code, side, qty, price, trade_date)
    QUALIFY trade_id <> first_trade_id
"""


def _fifo_lots_sql(
    trades_sql: str, partition_keys: str, qty_type: str = "DECIMAL(18,4)"
) -> str:
    """Build the ``used`` and ``lots`` CTEs. ``lots`` joins sells to buys on overlapping cumulative quantity ranges."""
    return f"""
        used AS ({trades_sql}),
        totals AS (
            SELECT *, sum(if(side = 'Buy', qty, 0)) OVER so_far AS bought,
                   sum(if(side = 'Sell', qty, 0)) OVER so_far AS sold
            FROM used WINDOW so_far AS (PARTITION BY {partition_keys} ORDER BY trade_date, side, trade_id)
        ),
        covered AS (
            SELECT *, sold + least(0, min(bought - sold) OVER (PARTITION BY {partition_keys} ORDER BY sold)) AS hi
            FROM totals WHERE side = 'Sell'
        ),
        sells AS (SELECT *, lag(hi, 1, 0) OVER (PARTITION BY {partition_keys} ORDER BY sold) AS lo FROM covered),
        lots AS (
            SELECT s.trade_id AS sell_id, b.trade_id AS buy_id, {partition_keys}, s.trade_date AS sell_date,
                   b.trade_date AS buy_date,
                   (least(hi, b.bought) - greatest(lo, b.bought - b.qty))::{qty_type} AS qty,
                   (s.price - b.price) * 100 / nullif(b.price, 0) AS return_pct,
                   b.price AS buy_price, s.price AS sell_price
            FROM sells s JOIN totals b USING ({partition_keys})
            WHERE b.side = 'Buy' AND lo < hi AND lo < b.bought AND b.bought - b.qty < hi
        )
    """


_LOTS = _fifo_lots_sql(USABLE_TRADES, "market, code")
_AMOUNTS = f"sum({amount('qty', 'buy_price')}) AS buy_amount, sum({amount('qty', 'sell_price')}) AS sell_amount"

FIFO_LOT_RETURNS = f"WITH {_LOTS} SELECT * EXCLUDE (buy_price, sell_price) FROM lots"

SPLIT_ADJUSTED_LOTS = f"""
    WITH weighted AS (
        SELECT t.*, coalesce(product(if(ex_date > trade_date, shares_after, shares_before)), 1)::HUGEINT AS weight
        FROM ({USABLE_TRADES}) t LEFT JOIN ({CONFIRMED_SPLITS}) USING (market, code) GROUP BY ALL
    ),
    {_fifo_lots_sql("SELECT * REPLACE (qty::DECIMAL(38,4) * weight AS qty) FROM weighted", "market, code", "DOUBLE")}
    SELECT sell_id, buy_id, lots.market, lots.code, sell_date, buy_date, lots.qty / s.weight AS qty,
           b.weight / s.weight AS split_factor, buy_price / split_factor AS unit_cost,
           (sell_price - unit_cost) * 100 / nullif(unit_cost, 0) AS return_pct
    FROM lots JOIN weighted s ON s.trade_id = sell_id JOIN weighted b ON b.trade_id = buy_id
    WHERE round(lots.qty * 20000) > s.weight
"""

FIFO_UNMATCHED_QUANTITIES = f"""
    WITH {_LOTS},
    matched AS (
        SELECT trade_id, sum(qty) AS taken FROM (SELECT unnest([sell_id, buy_id]) AS trade_id, qty FROM lots)
        GROUP BY ALL
    )
    SELECT trade_id, market, code, side, trade_date, qty, price,
           (qty - coalesce(taken, 0))::DECIMAL(18,4) AS left_qty
    FROM used LEFT JOIN matched USING (trade_id) WHERE left_qty > 0
"""

REALIZED_GAINS = f"""
    WITH {_LOTS}
    SELECT market, code, year(sell_date)::INTEGER AS sell_year,
           if(sell_date - buy_date > 365, 'long', 'short') AS holding_term, count(*) AS lot_count,
           sum(qty)::DECIMAL(28,4) AS matched_qty, {_AMOUNTS}, sell_amount - buy_amount AS gain
    FROM lots GROUP BY market, code, sell_year, holding_term
"""

RETURNS_AGAINST_INDEX = f"""
    WITH {_LOTS},
    levels AS (SELECT quote_date, nav FROM quote_history WHERE market = 'idx' AND code = 'BROAD50' AND nav > 0)
    SELECT market, code, {_AMOUNTS},
           sum(qty::DOUBLE * buy_price * at_sell.nav / at_buy.nav) AS index_amount,
           sell_amount / index_amount AS wealth_ratio
    FROM lots
    ASOF JOIN levels at_buy ON buy_date >= at_buy.quote_date
    ASOF JOIN levels at_sell ON sell_date >= at_sell.quote_date
    WHERE buy_price > 0 GROUP BY market, code
"""

_IDENTIFIED_TRADES = f"""
    FROM ({REBUILD_PORTFOLIO})
    WHERE price IS NOT NULL AND trade_date IS NOT NULL AND isin NOT IN ('', 'NA') AND qty > 0
      AND side IN ('Buy', 'Sell')
"""

STATEMENTS_TO_RETURNS = f"""
    WITH {_fifo_lots_sql(_IDENTIFIED_TRADES, "isin")}
    SELECT isin, sum(qty)::DECIMAL(28,4) AS matched_qty, {_AMOUNTS},
           (sell_amount - buy_amount)::DOUBLE * 100 / nullif(buy_amount, 0) AS return_pct
    FROM lots GROUP BY isin
"""

_LATEST_PRICES = """
    SELECT market, code, max(quote_date) AS price_date, arg_max(nav, quote_date) AS nav
    FROM quote_history WHERE nav > 0 GROUP BY ALL
"""

HOLDINGS_VALUATION = f"""
    SELECT channel, market, code, inst_name, net_qty, price_date, nav, net_qty::DOUBLE * nav AS market_value
    FROM (
        SELECT channel, market, code, sum(signed_qty)::DECIMAL(28,4) AS net_qty FROM ({USABLE_TRADES})
        GROUP BY ALL HAVING net_qty <> 0
    )
    LEFT JOIN ({_LATEST_PRICES}) USING (market, code) LEFT JOIN instruments USING (market, code)
"""

REFRESH_REPORTING_VIEWS = f"""
    WITH sessions AS ({sessions_sql("quote_history")}),
    prices AS (
        SELECT market, code, max(quote_date) AS price_date, arg_max(nav, quote_date) AS latest,
               max(nav) FILTER (seq = 1) AS nav_1, max(nav) FILTER (seq = 5) AS nav_5
        FROM ({clean_quotes_sql("quote_history", "sessions")}) LEFT JOIN sessions USING (quote_date)
        WHERE nav > 0 GROUP BY ALL
    ), positions AS (
        SELECT channel, market, code, sum(signed_qty)::DECIMAL(28,4) AS net_qty,
               sum({amount("signed_qty", "price")}) AS net_invested
        FROM ({USABLE_TRADES}) GROUP BY ALL HAVING net_qty <> 0
    )
    SELECT market, code, channel, inst_name, net_qty, price_date, latest AS nav,
           net_qty::DOUBLE * latest AS market_value, net_invested, market_value - net_invested AS total_gain,
           if(inst_name IS NOT NULL, (nav_1 - nav_5) * 100 / nav_5, NULL) AS recent_change_pct
    FROM positions LEFT JOIN prices USING (market, code) LEFT JOIN instruments USING (market, code)
"""

PORTFOLIO_DAILY_VALUE = f"""
    WITH daily AS (
        SELECT channel, market, code, trade_date, sum(signed_qty) AS qty,
               sum({amount("signed_qty", "price")}) AS paid
        FROM ({USABLE_TRADES}) GROUP BY ALL
    ), positions AS (
        SELECT channel, market, code, quote_date, sum(qty) AS qty, sum(paid) AS paid
        FROM daily JOIN ({sessions_sql("quote_history")}) ON trade_date <= quote_date GROUP BY ALL
    )
    SELECT channel, quote_date AS session_date, count(*) FILTER (qty > 0) AS held_count,
           count(*) FILTER (qty > 0 AND nav IS NULL) AS unpriced_count,
           coalesce(sum(qty::DOUBLE * nav) FILTER (qty > 0), 0) AS market_value, sum(paid) AS net_invested
    FROM positions ASOF LEFT JOIN (FROM quote_history WHERE nav > 0) USING (market, code, quote_date)
    GROUP BY ALL
"""

TRADE_PRICE_CHECK = """
    SELECT trade_id, quote_date, nav, (price - nav) * 100 / nav AS deviation_pct,
           CASE WHEN nav IS NULL THEN 'no_quote'
                WHEN price IS NULL THEN 'no_price'
                WHEN quote_date < trade_date THEN 'old_quote'
                WHEN low_px IS NULL OR high_px IS NULL THEN 'no_range'
                WHEN price < low_px OR price > high_px THEN 'outside'
                ELSE 'inside' END AS verdict
    FROM trades t ASOF LEFT JOIN (FROM quote_history WHERE nav > 0) q
      ON t.market = q.market AND t.code = q.code AND t.trade_date >= q.quote_date
"""

PORTFOLIO_VALUE_AT_RISK = f"""
    WITH positions AS (FROM ({HOLDINGS_VALUATION}) WHERE market_value IS NOT NULL),
    sessions AS ({sessions_sql("quote_history")}),
    scenarios AS (FROM sessions QUALIFY seq < max(seq) OVER ()),
    prices AS (FROM quote_history JOIN sessions USING (quote_date) WHERE nav > 0),
    returns AS (
        SELECT b.market, b.code, b.seq, ((b.nav - a.nav) * 10000)::BIGINT / (a.nav * 10000)::BIGINT AS day_return
        FROM prices a JOIN prices b ON a.market = b.market AND a.code = b.code AND a.seq = b.seq + 1
        WHERE abs(day_return) < 0.5
    ), losses AS (
        SELECT channel, -sum(market_value * coalesce(day_return, 0)) AS loss
        FROM (SELECT positions.*, seq FROM positions, scenarios) LEFT JOIN returns USING (market, code, seq)
        GROUP BY channel, seq
    ), tails AS (
        SELECT channel, min(loss) AS value_at_risk, avg(loss) AS expected_shortfall, max(loss) AS worst_loss
        FROM (
            FROM losses QUALIFY row_number() OVER (PARTITION BY channel ORDER BY loss DESC)
                                <= ceil(count(*) OVER (PARTITION BY channel) / 20)
        )
        GROUP BY channel
    )
    FROM (
        SELECT channel, count(*) AS position_count, sum(market_value) AS net_value,
               (SELECT count(*) FROM scenarios) AS scenario_count
        FROM positions GROUP BY channel
    ) LEFT JOIN tails USING (channel)
"""
