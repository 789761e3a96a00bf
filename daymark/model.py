"""Constants, keys and schemas shared by all jobs.

An *instrument* is identified by a market and a code. A *quote* holds an instrument's prices on one date, where ``nav``
is a fund's net asset value or any other instrument's closing price. A *session* is a date on which at least one index
was quoted.
"""

from collections.abc import Iterable, Sequence

INDEX, NSE, BSE, FUNDS = "idx", "nse", "bse", "mf"
MARKETS = (INDEX, NSE, BSE, FUNDS)
LISTED_MARKETS = (NSE, BSE, FUNDS)

# Origin of a row in the processed archive. Rows from staged files use the file kind instead, ``ful`` or ``inc``.
STORED = "stored"
OFFSET = "offset"
ZIP = "zip"
RUN = "run"
FILL = "fill"

BENCHMARK = "BROAD50"
OPEN_ENDED = "Open Ended"
BUY, SELL = "Buy", "Sell"

# Placeholder values used in lists and statements when a security has no ISIN.
PLACEHOLDER_ISINS = ("", "NA")

PRICE_TYPE = "decimal(12,4)"
QUANTITY_TYPE = "decimal(18,4)"
TOTAL_QUANTITY_TYPE = "decimal(28,4)"
PERCENT_TYPE = "decimal(20,4)"

INSTRUMENT_KEY = ["market", "code"]
QUOTE_KEY = [*INSTRUMENT_KEY, "quote_date"]
MEASURES = ["open_px", "high_px", "low_px", "nav", "volume", "adjclose"]

QUOTE_TYPES = {
    "market": "string",
    "code": "string",
    "quote_date": "date",
    "open_px": PRICE_TYPE,
    "high_px": PRICE_TYPE,
    "low_px": PRICE_TYPE,
    "nav": PRICE_TYPE,
    "volume": "bigint",
    "adjclose": PRICE_TYPE,
}
RUN_QUOTE_TYPES = {**QUOTE_TYPES, "run_no": "bigint"}
PROCESSED_QUOTE_TYPES = {**QUOTE_TYPES, "origin": "string", "run_no": "bigint"}
HISTORY_CHANGE_TYPES = {
    "update_no": "bigint",
    "run_no": "bigint",
    **{name: QUOTE_TYPES[name] for name in QUOTE_KEY},
    "change_kind": "string",
    **{name: QUOTE_TYPES[name] for name in MEASURES},
    "is_filled": "boolean",
    "old_nav": PRICE_TYPE,
}
MASTER_TYPES = dict.fromkeys(
    [*INSTRUMENT_KEY, "inst_name", "isin", "inst_type", "category"], "string"
)
HOUSE_TYPES = dict.fromkeys(["market", "house_id", "house_name"], "string")
TRADE_TYPES = {
    "trade_id": "bigint",
    "channel": "string",
    "market": "string",
    "code": "string",
    "isin": "string",
    "side": "string",
    "qty": QUANTITY_TYPE,
    "price": PRICE_TYPE,
    "trade_date": "date",
}

QUOTE_COLUMNS = list(QUOTE_TYPES)
MASTER_COLUMNS = list(MASTER_TYPES)
TRADE_COLUMNS = list(TRADE_TYPES)


def to_ddl(column_types: dict[str, str]) -> str:
    """Build a DDL schema string from a mapping of column names to types."""
    return ", ".join(f"{name} {data_type}" for name, data_type in column_types.items())


def order_keys_code_first(keys: Iterable[str]) -> list[str]:
    """Reorder join or grouping ``keys`` so that ``code`` comes first.

    Spark sorts fastest when the leading column has high cardinality, which ``code`` has and ``market`` does not.
    """
    return sorted(keys, key=lambda name: name != "code")


def validate_markets(
    markets: Iterable[str], supported: Sequence[str] = MARKETS
) -> list[str]:
    """Return the distinct ``markets``, raising ``ValueError`` if there are none or any is unsupported."""
    distinct_markets = list(dict.fromkeys(markets))
    if not distinct_markets or not set(distinct_markets) <= set(supported):
        raise ValueError(
            f"expected markets among {', '.join(supported)}; got {distinct_markets}"
        )
    return distinct_markets


def scope_name(markets: Sequence[str]) -> str:
    """Return a directory name for a set of markets, so jobs for different markets write to separate paths."""
    return "all" if set(markets) == set(MARKETS) else "-".join(sorted(markets))
