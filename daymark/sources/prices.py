"""Parse the daily price files of the four markets into typed quotes in a single pass."""

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daymark.functions.choices import choose
from daymark.functions.dates import parse_date
from daymark.functions.fields import (
    contains_any,
    field,
    is_blank,
    line_content,
    split_fields,
)
from daymark.functions.numbers import parse_number, parse_volume
from daymark.functions.text import ascii_upper, remove_substring
from daymark.model import (
    BSE,
    FUNDS,
    INDEX,
    INSTRUMENT_KEY,
    MARKETS,
    MEASURES,
    NSE,
    QUOTE_COLUMNS,
    validate_markets,
)
from daymark.operators.skew import lookup_join
from daymark.sources.lines import clear_valid_raw_lines, add_pushdown_barrier


@dataclass(frozen=True)
class PriceLayout:
    """Field layout of a market's price file. Positions are 1-based; negative positions count from the end."""

    positions: dict[str, int]
    date_format: str
    min_fields: int
    separator: str = ","
    headers: tuple[str, ...] = ()


# For shares, ``adjclose`` is the last traded price. Fund names may contain the separator, so the fields
# after the name are indexed from the end.
PRICE_LAYOUTS = {
    INDEX: PriceLayout(
        dict(
            code=1,
            quote_date=2,
            open_px=3,
            high_px=4,
            low_px=5,
            nav=6,
            adjclose=6,
            volume=9,
        ),
        date_format="d-MM-yyyy",
        min_fields=6,
        headers=("Index Name,Index Date,Open Index Value",),
    ),
    NSE: PriceLayout(
        dict(
            code=1,
            series=2,
            open_px=3,
            high_px=4,
            low_px=5,
            nav=6,
            adjclose=7,
            volume=9,
            quote_date=11,
        ),
        date_format="d-MMM-yyyy",
        min_fields=11,
    ),
    BSE: PriceLayout(
        dict(
            code=1,
            open_px=5,
            high_px=6,
            low_px=7,
            nav=8,
            adjclose=9,
            volume=12,
            quote_date=16,
        ),
        date_format="d-MMM-yy",
        min_fields=16,
        headers=("SC_CODE,SC_NAME",),
    ),
    FUNDS: PriceLayout(
        dict(code=1, nav=-4, quote_date=-1),
        date_format="d-MMM-yyyy",
        min_fields=6,
        separator=";",
    ),
}

# NSE series codes for ordinary shares.
SHARE_SERIES = ("EQ", "BE")

# Substrings that identify the header lines of the four feeds as noise in the quarantine.
NOISE_MARKERS = (
    "Index Name,Index Date",
    "SYMBOL,SERIES,OPEN",
    "SC_CODE,SC_NAME",
    "Scheme Code;",
)


def parse_price_lines(
    lines: DataFrame, markets: Iterable[str] = MARKETS, funds: DataFrame | None = None
) -> DataFrame:
    """Parse each line using the layout of its ``market``, without dropping any rows.

    The result has the columns of ``lines`` plus the quote columns. ``is_quote`` flags valid quotes, and
    ``reason`` names the first failed validation. Lines outside ``markets`` produce no quote. If the master
    rows ``funds`` are given, lines for funds missing from them produce no quote either.
    """
    markets = validate_markets(markets)
    market, line, code, nav = map(F.col, ("market", "line", "code", "nav"))
    is_fund = market == FUNDS

    extracted_df = _extract_fields(
        lines, markets, ["code", "series", "quote_date", *MEASURES]
    ).withColumns(
        {
            "is_short": F.size("fields")
            < _by_layout(markets, lambda layout: layout.min_fields),
            "is_noise": is_blank(line)
            | contains_any(line, NOISE_MARKERS)
            | (is_fund & ~line.contains(";")),
            "is_header": _by_layout(
                markets, lambda layout: contains_any(line, layout.headers)
            ),
        }
    )
    # Fund NAVs use commas as thousands separators. Zeros and values below 1 are placeholders, not prices.
    fund_nav = F.when(nav.rlike(r"\A,*[1-9]"), remove_substring(nav, ","))
    cleaned_df = add_pushdown_barrier(extracted_df.drop("line", "fields")).withColumns(
        {
            "code": F.when(
                market == INDEX, ascii_upper(remove_substring(code, " "))
            ).otherwise(code),
            "nav": F.when(is_fund, fund_nav).otherwise(nav),
        }
    )
    typed_df = add_pushdown_barrier(
        cleaned_df.withColumns(
            {"quote_date": _parse_quote_date(markets), **parse_measures()}
        )
    )
    rejection_reason = (
        F.when(F.col("is_short"), "short")
        .when((market == NSE) & ~F.col("series").isin(*SHARE_SERIES), "other_series")
        .when((code == "") | (is_fund & ~code.rlike(r"\A[0-9]{6}\z")), "bad_code")
        .when(F.col("quote_date").isNull(), "bad_date")
        .when(nav.isNull(), "bad_price")
    )
    if funds is not None and FUNDS in markets:
        listed_funds = (
            funds.select(*INSTRUMENT_KEY)
            .distinct()
            .withColumn("is_listed", F.lit(True))
        )
        typed_df = lookup_join(typed_df, listed_funds, INSTRUMENT_KEY)
        rejection_reason = rejection_reason.when(
            is_fund & F.col("is_listed").isNull(), "unknown_fund"
        )

    is_known_market = market.isin(markets)
    parsed_df = typed_df.select(
        *dict.fromkeys([*lines.columns, *QUOTE_COLUMNS]),
        (is_known_market & ~F.col("is_header") & rejection_reason.isNull()).alias(
            "is_quote"
        ),
        F.when(~is_known_market, "unknown_market")
        .when(F.col("is_noise"), "noise")
        .otherwise(rejection_reason)
        .alias("reason"),
    )
    return clear_valid_raw_lines(parsed_df)


def get_valid_quotes(parsed_df: DataFrame, *lineage_columns: str) -> DataFrame:
    """Return the valid quotes, including duplicates, with ``lineage_columns`` first."""
    return parsed_df.filter("is_quote").select(*lineage_columns, *QUOTE_COLUMNS)


def get_rejected_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the rejected lines with their original columns and the rejection ``reason``."""
    return parsed_df.filter(F.col("reason").isNotNull()).drop(
        "code", "quote_date", *MEASURES, "is_quote"
    )


def get_delivered_dates(lines: DataFrame, markets: Iterable[str]) -> DataFrame:
    """Return the distinct (``market``, ``quote_date``) pairs, including those of otherwise invalid lines."""
    markets = validate_markets(markets)
    extracted_df = _extract_fields(
        lines.filter(F.col("market").isin(markets)), markets, ["quote_date"]
    )
    dates_df = add_pushdown_barrier(
        extracted_df.select("market", _parse_quote_date(markets).alias("quote_date"))
    )
    return dates_df.filter(F.col("quote_date").isNotNull()).distinct()


def parse_measures() -> dict[str, Column]:
    """Return expressions that parse the six measure columns from strings. Unparseable values become null."""
    return {
        name: (parse_volume if name == "volume" else parse_number)(F.col(name))
        for name in MEASURES
    }


def _by_layout(markets: list[str], build_expr: Callable[[PriceLayout], Any]) -> Column:
    return choose(
        F.col("market"),
        {market: build_expr(PRICE_LAYOUTS[market]) for market in markets},
    )


def _extract_fields(
    lines: DataFrame, markets: list[str], field_names: list[str]
) -> DataFrame:
    separators = sorted({PRICE_LAYOUTS[market].separator for market in markets})
    fields = choose(
        _by_layout(markets, lambda layout: layout.separator),
        {separator: split_fields(F.col("line"), separator) for separator in separators},
    )

    def extract_field(name: str) -> Column:
        return field(
            _by_layout(markets, lambda layout: layout.positions.get(name)).cast("int")
        )

    split_df = lines.withColumn("line", line_content(F.col("raw_line"))).withColumn(
        "fields", fields
    )
    return split_df.withColumns({name: extract_field(name) for name in field_names})


def _parse_quote_date(markets: list[str]) -> Column:
    return _by_layout(
        markets, lambda layout: parse_date(F.col("quote_date"), layout.date_format)
    )
