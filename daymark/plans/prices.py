"""Jobs that convert landed price files into typed quotes."""

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from typing import TypeVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daymark.model import BSE, FUNDS, INDEX, MARKETS, NSE, validate_markets
from daymark.operators.revisions import (
    get_latest_quotes,
    collect_run_numbers,
    select_run_quote_columns,
)
from daymark.operators.sessions import (
    filter_trading_days,
    to_local_relation,
    session_dates,
)
from daymark.plans.archive import overwrite_markets
from daymark.plans.quarantine import append_rejected_lines, store_rejects_if_absent
from daymark.runtime import cached, run_concurrently
from daymark.sources.lines import file_name_part
from daymark.sources.lists import ingest_fund_master
from daymark.sources.offsets import (
    EXCHANGE_ZONE,
    decode_offset_files,
    get_valid_offset_quotes,
    get_rejected_offset_lines,
)
from daymark.sources.prices import (
    get_valid_quotes,
    parse_price_lines,
    get_rejected_lines,
)
from daymark.sources.zips import (
    expand_archives,
    get_valid_member_lines,
    unreadable_archives,
)
from daymark.storage.warehouse import Warehouse

_Result = TypeVar("_Result")


@dataclass(frozen=True)
class ConversionResult:
    """Output of a price line conversion: the latest version of each trading-day quote, and the session dates."""

    increment: DataFrame
    sessions: DataFrame


def convert_market(
    warehouse: Warehouse,
    price_lines: DataFrame,
    market: str,
    list_lines: DataFrame | None = None,
) -> DataFrame:
    """Write one market's quotes, deduplicated per run, and quarantine its rejected lines.

    The funds market requires the fund list in ``list_lines``.
    """
    validate_markets([market])
    if market == FUNDS and list_lines is None:
        raise ValueError("fund values cannot be converted without the fund list")
    fund_master = ingest_fund_master(list_lines) if market == FUNDS else None
    lines = price_lines.filter(F.col("market") == market)
    quarantine = warehouse.quarantine(f"price_lines/{market}")
    with cached(parse_price_lines(lines, [market], fund_master)) as parsed:
        quotes, _ = run_concurrently(
            warehouse.spark,
            lambda: warehouse.table(f"converted/{market}").replace(
                get_valid_quotes(parsed, "run_no").distinct()
            ),
            lambda: append_rejected_lines(
                quarantine, get_rejected_lines(parsed), collect_run_numbers(lines)
            ),
        )
    return quotes


def build_increment(
    warehouse: Warehouse,
    price_lines: DataFrame,
    fund_master: DataFrame,
    history: DataFrame,
    markets: Iterable[str] = MARKETS,
) -> ConversionResult:
    """Convert a batch of price lines, quarantine the rejected lines and overwrite the increments of ``markets``.

    Index lines are always read, because they determine which of the new dates are trading sessions.
    """
    markets = validate_markets(markets)

    def write_increment(quotes: DataFrame) -> ConversionResult:
        sessions = to_local_relation(session_dates(history, quotes))
        increment = get_latest_quotes(
            filter_trading_days(quotes.filter(F.col("market").isin(markets)), sessions)
        )
        return ConversionResult(
            overwrite_markets(warehouse.increment, increment, markets), sessions
        )

    return convert_lines(warehouse, price_lines, fund_master, markets, write_increment)


def convert_lines(
    warehouse: Warehouse,
    price_lines: DataFrame,
    fund_master: DataFrame,
    markets: list[str],
    process_quotes: Callable[[DataFrame], _Result],
) -> _Result:
    """Parse the lines of ``markets`` and the index lines once, and pass the valid quotes to ``process_quotes``.

    Rejected lines of ``markets`` are quarantined concurrently. If all markets are selected, lines from unknown
    markets are quarantined too.
    """
    is_selected = (
        F.lit(True) if set(markets) == set(MARKETS) else F.col("market").isin(markets)
    )
    lines = price_lines.filter(is_selected | (F.col("market") == INDEX))
    quarantine = warehouse.quarantine("price_lines/all")
    with cached(parse_price_lines(lines, [*markets, INDEX], fund_master)) as parsed:
        result, _ = run_concurrently(
            warehouse.spark,
            lambda: process_quotes(
                select_run_quote_columns(get_valid_quotes(parsed, "run_no"))
            ),
            lambda: append_rejected_lines(
                quarantine,
                get_rejected_lines(parsed.filter(is_selected)),
                collect_run_numbers(lines),
            ),
        )
    return result


def quarantine_price_lines(
    warehouse: Warehouse, price_lines: DataFrame, list_lines: DataFrame
) -> DataFrame:
    """Quarantine rejected lines with their raw text and reason, and write counts per run, market and reason."""
    parsed = parse_price_lines(price_lines, funds=ingest_fund_master(list_lines))
    quarantine = warehouse.quarantine("price_lines/all")
    run_nos = collect_run_numbers(price_lines)
    append_rejected_lines(quarantine, get_rejected_lines(parsed), run_nos)
    rejected = quarantine.read().filter(F.col("run_no").isin(run_nos))
    counts = rejected.groupBy("run_no", "market", "reason").agg(
        F.count("*").alias("line_count")
    )
    warehouse.report("rejected_line_counts").replace(counts)
    return rejected


def unzip_archives(
    warehouse: Warehouse, archives: DataFrame, name_contains: str = ""
) -> DataFrame:
    """Write the lines of zip members whose names contain ``name_contains``, and report unreadable archives."""
    extracted = warehouse.table("unzipped").replace(
        expand_archives(archives, name_contains)
    )
    store_rejects_if_absent(
        warehouse.report("unreadable_archives"), unreadable_archives(extracted)
    )
    return get_valid_member_lines(extracted)


def convert_zipped_files(warehouse: Warehouse, archives: DataFrame) -> DataFrame:
    """Write deduplicated equity quotes from daily zip files named ``<market>.*``, partitioned by market and year."""
    file_name = F.col("file_name")
    exchange_files = archives.filter(
        file_name.startswith(f"{NSE}.") | file_name.startswith(f"{BSE}.")
    )
    extracted = expand_archives(exchange_files, suffix=".csv").withColumn(
        "market", file_name_part(1)
    )
    with cached(parse_price_lines(extracted, [NSE, BSE])) as parsed:
        lines = get_valid_member_lines(parsed)
        quotes, *_ = run_concurrently(
            warehouse.spark,
            lambda: warehouse.quotes("converted/zipped").replace(
                get_valid_quotes(lines).distinct()
            ),
            lambda: store_rejects_if_absent(
                warehouse.quarantine("zipped_lines"), get_rejected_lines(lines)
            ),
            lambda: store_rejects_if_absent(
                warehouse.report("unreadable_archives"), unreadable_archives(parsed)
            ),
        )
    return quotes


def convert_offset_files(
    warehouse: Warehouse, files: DataFrame, time_zone: str = EXCHANGE_ZONE
) -> DataFrame:
    """Write quotes from anchor-and-offset files, partitioned by market and year, and quarantine undated lines."""
    with cached(decode_offset_files(files, time_zone)) as decoded:
        quotes, _ = run_concurrently(
            warehouse.spark,
            lambda: warehouse.quotes("converted/offsets").replace(
                get_valid_offset_quotes(decoded)
            ),
            lambda: store_rejects_if_absent(
                warehouse.quarantine("offset_lines"), get_rejected_offset_lines(decoded)
            ),
        )
    return quotes
