"""Queries that convert raw price files and plan fetch requests."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from daymark.model import BSE, FUNDS, INDEX, NSE
from daymark.operators import fetching
from daymark.operators.revisions import REFETCH_DAYS
from daymark.plans import prices
from daymark.plans.fetching import plan_daily_requests, plan_fetch, plan_fund_requests
from daymark.plans.loads import validate_staged
from daymark.plans.master import store_delivered_lists
from daymark.runtime import create_empty_df
from daymark.sources.inputs import INPUT_TYPES, read_input, read_inputs
from daymark.sources.lists import ingest_fund_master
from daymark.storage.warehouse import Warehouse


def convert_index_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed quotes from the daily index files, deduplicated per run."""
    return prices.convert_market(
        Warehouse.temporary(spark), read_input(spark, data_dir, "price_lines"), INDEX
    )


def convert_nse_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed quotes for ordinary shares from the daily NSE files, deduplicated per run."""
    return prices.convert_market(
        Warehouse.temporary(spark), read_input(spark, data_dir, "price_lines"), NSE
    )


def convert_bse_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed quotes from the daily BSE files, deduplicated per run."""
    return prices.convert_market(
        Warehouse.temporary(spark), read_input(spark, data_dir, "price_lines"), BSE
    )


def convert_fund_navs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed NAVs of listed open-ended funds from the fund house reports, deduplicated per run."""
    price_lines, list_lines = read_inputs(spark, data_dir, "price_lines", "list_lines")
    return prices.convert_market(
        Warehouse.temporary(spark), price_lines, FUNDS, list_lines
    )


def build_increment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of every trading-day quote in the landed files of all markets."""
    price_lines, list_lines, quotes = read_inputs(
        spark, data_dir, "price_lines", "list_lines", "quote_history"
    )
    return prices.build_increment(
        Warehouse.temporary(spark), price_lines, ingest_fund_master(list_lines), quotes
    ).increment


def quarantine_price_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every rejected price line with its rejection reason."""
    inputs = read_inputs(spark, data_dir, "price_lines", "list_lines")
    return prices.quarantine_price_lines(Warehouse.temporary(spark), *inputs).drop(
        "landed_at", "raw_line"
    )


def convert_offset_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed quotes from per-instrument files that encode dates as anchor timestamps and day offsets."""
    files = read_input(spark, data_dir, "offset_files")
    return prices.convert_offset_files(Warehouse.temporary(spark), files)


def unzip_feed_lines(
    spark: SparkSession, data_dir: str, name_contains: str = ""
) -> DataFrame:
    """Return the numbered lines of the matching members of all readable zip archives."""
    archives = read_input(spark, data_dir, "feed_zips")
    return prices.unzip_archives(
        Warehouse.temporary(spark), archives, name_contains
    ).drop("file_name")


def convert_zipped_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated equity quotes from the daily zip files."""
    return prices.convert_zipped_files(
        Warehouse.temporary(spark), read_input(spark, data_dir, "feed_zips")
    )


def validate_staged_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation result of every staged canonical line, with the typed quote for valid lines."""
    valid, rejected = validate_staged(
        Warehouse.temporary(spark), read_input(spark, data_dir, "staged_lines")
    )
    return valid.unionByName(rejected.drop("raw_line"), allowMissingColumns=True)


def resume_dates(
    spark: SparkSession,
    data_dir: str,
    as_of: date = date(2024, 1, 19),
    overlap_days: int = REFETCH_DAYS,
) -> DataFrame:
    """Return the start date of the next fetch for each market."""
    return fetching.resume_dates(
        read_input(spark, data_dir, "quote_history"), as_of, overlap_days
    )


def plan_fund_backfill(
    spark: SparkSession, data_dir: str, as_of: date = date(2024, 8, 15)
) -> DataFrame:
    """Return the date ranges to request from each fund house."""
    inputs = read_inputs(spark, data_dir, "quote_history", "house_pages")
    return plan_fund_requests(Warehouse.temporary(spark), *inputs, as_of)


def missing_feed_days(
    spark: SparkSession, data_dir: str, as_of: date = date(2024, 1, 19)
) -> DataFrame:
    """Return the daily files that were expected since the last run but did not arrive."""
    inputs = read_inputs(spark, data_dir, "quote_history", "price_lines")
    return plan_daily_requests(Warehouse.temporary(spark), *inputs, as_of)


def plan_first_fetch(
    spark: SparkSession, data_dir: str, as_of: date = date(2024, 1, 19)
) -> DataFrame:
    """Return the requests for a new warehouse's initial backfill, based only on the published lists."""
    warehouse = Warehouse.temporary(spark)
    store_delivered_lists(
        warehouse, *read_inputs(spark, data_dir, "list_lines", "house_pages")
    )
    return plan_fetch(
        warehouse, create_empty_df(spark, INPUT_TYPES["price_lines"]), as_of
    )
