"""Streaming jobs that ingest quotes as they arrive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daymark.model import (
    MEASURES,
    QUOTE_COLUMNS,
    QUOTE_KEY,
    QUOTE_TYPES,
    RUN_QUOTE_TYPES,
)
from daymark.operators.revisions import upsert_newest, select_run_quote_columns
from daymark.runtime import cached, run_concurrently
from daymark.sources.lists import ingest_fund_master
from daymark.sources.prices import (
    get_valid_quotes,
    parse_price_lines,
    get_rejected_lines,
)
from daymark.storage.warehouse import Warehouse
from daymark.streaming.arrivals import (
    collect_quote_dates,
    process_arrivals,
    read_rows_for_dates,
)


def convert_prices(
    warehouse: Warehouse, price_lines: DataFrame, list_lines: DataFrame
) -> DataFrame:
    """Parse streamed price lines and upsert the latest version of each quote, even if runs arrive out of order."""
    quotes_table = warehouse.monthly_quotes("live/converted")
    quarantine_table = warehouse.quarantine("price_lines/streamed")
    quotes_table.declare(RUN_QUOTE_TYPES)
    funds_df = ingest_fund_master(list_lines)

    def process_batch(batch_df: DataFrame, label: str) -> None:
        with cached(parse_price_lines(batch_df, funds=funds_df)) as parsed_df:
            run_concurrently(
                warehouse.spark,
                lambda: quotes_table.merge(
                    select_run_quote_columns(get_valid_quotes(parsed_df, "run_no")),
                    upsert_newest,
                ),
                lambda: quarantine_table.append_once(
                    get_rejected_lines(parsed_df), label
                ),
            )

    process_arrivals(warehouse, "convert_prices", price_lines, process_batch)
    return quotes_table.read()


def distinct_quotes(warehouse: Warehouse, stream_df: DataFrame) -> DataFrame:
    """Deduplicate streamed quotes into an append-only table, keeping the first occurrence of each.

    Duplicates within a micro-batch are dropped before any shuffle. The output table serves as the deduplication
    state, so a duplicate is detected however late it arrives.
    """
    quotes_table = warehouse.monthly_quotes("live/distinct")
    quotes_table.declare(QUOTE_TYPES)

    def pack_measures(quotes_df: DataFrame) -> DataFrame:
        # Comparing the measures as a struct makes the comparison null-safe.
        return quotes_df.select(*QUOTE_KEY, F.struct(*MEASURES).alias("measures"))

    def process_batch(batch_df: DataFrame, label: str) -> None:
        incoming_df = batch_df.select(QUOTE_COLUMNS).distinct()
        existing_df = read_rows_for_dates(quotes_table, collect_quote_dates(batch_df))
        new_df = pack_measures(incoming_df).join(
            pack_measures(existing_df), [*QUOTE_KEY, "measures"], "left_anti"
        )
        quotes_table.append_once(new_df.select(*QUOTE_KEY, "measures.*"), label)

    process_arrivals(warehouse, "distinct_quotes", stream_df, process_batch)
    return quotes_table.read()
