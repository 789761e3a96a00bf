"""Parse two brokers' trade statements and manually maintained watchlists into typed trades in a single pass."""

import dataclasses
from collections.abc import Callable, Iterable, Mapping
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daymark.functions.choices import choose, relabel
from daymark.functions.dates import ISO_DATE, parse_date
from daymark.functions.fields import contains_any, field, is_blank
from daymark.functions.numbers import parse_number
from daymark.functions.text import empty_to_null
from daymark.model import BSE, BUY, NSE, PRICE_TYPE, QUANTITY_TYPE, SELL, TRADE_COLUMNS
from daymark.sources.lines import (
    clear_valid_raw_lines,
    add_pushdown_barrier,
    with_fields,
)


@dataclasses.dataclass(frozen=True)
class StatementLayout:
    """A feed's field positions, market and side label mappings, and rules for skipping non-trade lines."""

    positions: Mapping[str, int]
    date_formats: tuple[str, ...]
    channel: str | None = None
    labels: Mapping[str, Mapping[str, str]] = dataclasses.field(default_factory=dict)
    skip_markers: tuple[str, ...] = ()
    skip_first_line: bool = False
    skip_empty_records: bool = False

    def spelled(self, name: str) -> Column:
        """Normalize an extracted trade column to its canonical values."""
        if name == "channel" and self.channel:
            return F.lit(self.channel)
        return relabel(F.col(name), self.labels.get(name, {}))

    def is_skipped(self) -> Column:
        should_skip = is_blank(F.col("line")) | contains_any(
            F.col("line"), self.skip_markers
        )
        if self.skip_first_line:
            should_skip |= F.col("line_no") == 1
        if self.skip_empty_records:
            should_skip |= F.concat(*self.positions) == ""
        return should_skip


_TRADE_DATE_FORMATS = (ISO_DATE, "d-MMM-yyyy", "d-MMM-yy")
_EXCHANGES = {"NSE": NSE, "BSE": BSE}

# Field positions, channel names, label mappings and skip markers of the three feeds.
STATEMENT_LAYOUTS = {
    "watchlist": StatementLayout(
        dict(channel=1, market=2, code=3, isin=4, side=6, qty=7, price=8, trade_date=9),
        date_formats=_TRADE_DATE_FORMATS,
        skip_first_line=True,
    ),
    "bank": StatementLayout(
        dict(code=1, isin=3, side=4, qty=5, price=6, trade_date=13, market=14),
        date_formats=_TRADE_DATE_FORMATS,
        channel="icici",
        labels={"market": _EXCHANGES},
        skip_markers=("Stock Symbol,Company Name,ISIN Code,",),
    ),
    "discount": StatementLayout(
        dict(trade_date=1, market=2, code=3, side=10, qty=11, price=12),
        date_formats=("dd/MM/yyyy",),
        channel="upstox",
        labels={
            "market": {**_EXCHANGES, "NSE CM": NSE, "BSE CM": BSE},
            "side": {"B": BUY, "S": SELL},
        },
        skip_markers=("Scrip Code", "BONUS"),
        skip_empty_records=True,
    ),
}
FEEDS = tuple(STATEMENT_LAYOUTS)

_STATEMENT_COLUMNS = [name for name in TRADE_COLUMNS if name != "trade_id"]


def parse_statements(
    broker_lines: DataFrame, feeds: Iterable[str] = FEEDS
) -> DataFrame:
    """Return the trade lines of ``feeds`` with the parsed trade columns added.

    Empty fields become null. A non-empty but unparseable quantity, price or date gives the line a
    rejection ``reason``, since booking a partially parsed trade would misstate a position.
    """
    layouts = {feed: STATEMENT_LAYOUTS[feed] for feed in feeds}

    def dispatch_by_feed(build_expr: Callable[[StatementLayout], Any]) -> Column:
        return choose(
            F.col("feed"),
            {feed: build_expr(layout) for feed, layout in layouts.items()},
        )

    def extract_field(name: str) -> Column:
        return field(
            dispatch_by_feed(lambda layout: layout.positions.get(name)).cast("int")
        ).alias(name)

    def normalize_field(name: str) -> Column:
        return dispatch_by_feed(lambda layout: layout.spelled(name)).alias(name)

    lines = with_fields(broker_lines.filter(F.col("feed").isin(*layouts)))
    extracted_df = add_pushdown_barrier(
        lines.select(
            *broker_lines.columns, "line", *map(extract_field, _STATEMENT_COLUMNS)
        )
    )
    trade_lines = extracted_df.filter(~dispatch_by_feed(StatementLayout.is_skipped))
    trade_lines = add_pushdown_barrier(
        trade_lines.select(
            *broker_lines.columns, *map(normalize_field, _STATEMENT_COLUMNS)
        )
    )

    parse_exprs = {
        "qty": parse_number(F.col("qty"), QUANTITY_TYPE),
        "price": parse_number(F.col("price"), PRICE_TYPE),
        "trade_date": _parse_trade_date(layouts),
    }
    typed_df = trade_lines.select(
        *broker_lines.columns,
        *(
            parse_exprs.get(name, empty_to_null(F.col(name))).alias(name)
            for name in _STATEMENT_COLUMNS
        ),
        *((F.col(name) != "").alias(f"has_{name}") for name in parse_exprs),
    )
    parse_errors = (
        F.when(F.col(f"has_{name}") & F.col(name).isNull(), f"bad_{name}")
        for name in parse_exprs
    )
    return clear_valid_raw_lines(
        add_pushdown_barrier(typed_df).select(
            *trade_lines.columns, F.coalesce(*parse_errors).alias("reason")
        )
    )


def get_valid_trades(parsed_df: DataFrame, *lineage_columns: str) -> DataFrame:
    """Return one trade per valid line, keyed by its line id, with ``lineage_columns`` first. Duplicates are kept."""
    return parsed_df.filter(F.col("reason").isNull()).select(
        *lineage_columns, F.col("line_id").alias("trade_id"), *_STATEMENT_COLUMNS
    )


def get_rejected_statement_lines(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.filter(F.col("reason").isNotNull()).drop(*_STATEMENT_COLUMNS)


def _parse_trade_date(layouts: Mapping[str, StatementLayout]) -> Column:
    date_exprs = []
    for formats in sorted({layout.date_formats for layout in layouts.values()}):
        feeds = [
            feed for feed, layout in layouts.items() if layout.date_formats == formats
        ]
        date_exprs.append(
            F.when(F.col("feed").isin(feeds), parse_date(F.col("trade_date"), *formats))
        )
    return F.coalesce(*date_exprs)
