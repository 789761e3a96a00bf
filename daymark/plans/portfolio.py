"""Jobs that build the portfolio from broker statements and compute its returns."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daymark.analytics.gains import returns_by_security
from daymark.analytics.split_lots import (
    build_split_adjusted_ledger,
    split_adjusted_matches,
    split_adjusted_open_lots,
)
from daymark.analytics.splits import confirmed_splits
from daymark.model import PLACEHOLDER_ISINS, TRADE_COLUMNS
from daymark.operators.lots import fifo_match
from daymark.operators.master import filter_known_isins
from daymark.operators.trades import (
    NOMINAL_PRICE,
    control_totals,
    replace_zero_prices,
    resolve_identifiers,
)
from daymark.plans.quarantine import store_rejects_if_absent
from daymark.runtime import cached, run_concurrently
from daymark.sources.statements import (
    FEEDS,
    get_valid_trades,
    parse_statements,
    get_rejected_statement_lines,
)
from daymark.storage.warehouse import Warehouse


def ingest_statements(
    warehouse: Warehouse, broker_lines: DataFrame, feeds: Sequence[str] = FEEDS
) -> DataFrame:
    """Overwrite the stored trades for ``feeds`` with the parsed trades and return them. Quarantine malformed lines."""
    is_selected_feed = F.col("feed").isin(list(feeds))
    retained_trades = warehouse.statements.read().filter(~is_selected_feed)
    with cached(parse_statements(broker_lines, feeds)) as parsed:
        trades, _ = run_concurrently(
            warehouse.spark,
            lambda: warehouse.statements.replace(
                retained_trades.unionByName(get_valid_trades(parsed, "feed"))
            ),
            lambda: store_rejects_if_absent(
                warehouse.quarantine("broker_lines"),
                get_rejected_statement_lines(parsed),
            ),
        )
    return trades.filter(is_selected_feed).drop("feed")


def store_delivered_statements(warehouse: Warehouse, broker_lines: DataFrame) -> None:
    """Ingest the feeds present in ``broker_lines``. Statements from other feeds are left unchanged."""
    delivered_feeds = (
        broker_lines.filter(F.col("feed").isin(*FEEDS)).select("feed").distinct()
    )
    if feeds := sorted(feed for (feed,) in delivered_feeds.collect()):
        ingest_statements(warehouse, broker_lines, feeds)


def resolve_statements(
    warehouse: Warehouse, master: DataFrame, zero_price: Decimal | None = NOMINAL_PRICE
) -> DataFrame:
    """Resolve all stored statement trades to master codes and overwrite the portfolio in a single commit.

    Zero prices are replaced with ``zero_price``, unless it is None.
    """
    trades = resolve_identifiers(
        warehouse.statements.read().drop("feed"), master
    ).select(TRADE_COLUMNS)
    return warehouse.portfolio.replace(
        trades if zero_price is None else replace_zero_prices(trades, zero_price)
    )


def rebuild_portfolio(
    warehouse: Warehouse,
    broker_lines: DataFrame,
    master: DataFrame,
    zero_price: Decimal | None = NOMINAL_PRICE,
) -> DataFrame:
    """Overwrite the statements for all feeds with ``broker_lines`` and rebuild the portfolio from them."""
    ingest_statements(warehouse, broker_lines)
    return resolve_statements(warehouse, master, zero_price)


def reload_portfolio(
    warehouse: Warehouse, broker_lines: DataFrame, master: DataFrame
) -> DataFrame:
    """Rebuild the portfolio on demand, keeping the original prices, and return control totals for the stored trades."""
    return control_totals(
        rebuild_portfolio(warehouse, broker_lines, master, zero_price=None)
    )


def statements_to_returns(
    warehouse: Warehouse, broker_lines: DataFrame, master: DataFrame
) -> DataFrame:
    """Rebuild the portfolio and compute returns, keying lots by ISIN so that buys and sells match across exchanges."""
    portfolio = rebuild_portfolio(warehouse, broker_lines, master)
    trades_without_isin = portfolio.filter(
        F.col("isin").isNull() | F.col("isin").isin(*PLACEHOLDER_ISINS)
    )
    lots, _ = run_concurrently(
        warehouse.spark,
        lambda: warehouse.table("lots_by_security").replace(
            fifo_match(filter_known_isins(portfolio), ["isin"])
        ),
        lambda: warehouse.report("trades_without_isin").replace(trades_without_isin),
    )
    return returns_by_security(lots)


def match_split_adjusted_lots(
    warehouse: Warehouse, trades: DataFrame, quotes: DataFrame, actions: DataFrame
) -> DataFrame:
    """Store the splits confirmed by price data, along with the split-adjusted matched and open lots.

    Returns the matched lots. The original trades are not modified.
    """
    splits = warehouse.table("split_lots/splits").replace(
        confirmed_splits(quotes, actions)
    )
    ledger = build_split_adjusted_ledger(trades, splits)
    matched_lots, _ = run_concurrently(
        warehouse.spark,
        lambda: warehouse.table("split_lots/matched").replace(
            split_adjusted_matches(ledger)
        ),
        lambda: warehouse.table("split_lots/open").overwrite(
            split_adjusted_open_lots(ledger)
        ),
    )
    return matched_lots
