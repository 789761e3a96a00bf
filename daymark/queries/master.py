"""Queries that refresh, prune and reconcile the instrument master."""

from pyspark.sql import DataFrame, SparkSession

from daymark.analytics import coverage, listings, names, summaries
from daymark.model import INSTRUMENT_KEY
from daymark.operators import master as rules
from daymark.operators.cleaning import drop_zero_prices
from daymark.operators.sessions import session_dates
from daymark.plans import master, nightly, transfer
from daymark.sources import canonical
from daymark.sources.inputs import read_input, read_inputs
from daymark.sources.lists import FUND_LIST, NSE_LIST
from daymark.storage.scratch import create_scratch_folder
from daymark.storage.warehouse import Warehouse


def refresh_fund_houses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the fund houses from saved copies of the download form."""
    return master.refresh_fund_houses(
        Warehouse.temporary(spark), read_input(spark, data_dir, "house_pages")
    )


def refresh_fund_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the open-ended funds from the scheme list."""
    return master.refresh_list(
        Warehouse.temporary(spark), read_input(spark, data_dir, "list_lines"), FUND_LIST
    )


def refresh_nse_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the shares from the NSE list, normalizing names to ASCII."""
    return master.refresh_list(
        Warehouse.temporary(spark), read_input(spark, data_dir, "list_lines"), NSE_LIST
    )


def parse_bse_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the two published BSE lists."""
    lines = read_input(spark, data_dir, "list_lines")
    return master.refresh_published_bse_lists(Warehouse.temporary(spark), lines)


def unzip_scrip_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the BSE shares from the zipped scrip files."""
    archives = read_input(spark, data_dir, "feed_zips")
    return master.refresh_zipped_scrip_list(Warehouse.temporary(spark), archives)


def bse_daily_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the instruments from the latest daily BSE price file."""
    return master.refresh_daily_bse_list(
        Warehouse.temporary(spark), read_input(spark, data_dir, "price_lines")
    )


def refresh_bse_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each BSE code's records from its highest-priority source."""
    inputs = read_inputs(spark, data_dir, "list_lines", "price_lines")
    return master.refresh_bse_list(Warehouse.temporary(spark), *inputs)


def load_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all refreshed lists into the master and return it with each row's load outcome."""
    warehouse = _create_warehouse_with_master(spark, data_dir)
    previous_master = warehouse.master.read()
    incoming = master.load_master(
        warehouse, *read_inputs(spark, data_dir, "list_lines", "price_lines")
    )
    return rules.with_load_outcome(previous_master, warehouse.master.read(), incoming)


def tag_derivatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag the NSE instruments that have futures and options and return the updated master."""
    return master.tag_master(
        _create_warehouse_with_master(spark, data_dir),
        read_input(spark, data_dir, "derivative_codes"),
    )


def prune_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove zero-volume, stale, flat-price and unclaimed instruments from the master."""
    instruments, quotes = read_inputs(spark, data_dir, "instruments", "quote_history")
    warehouse = Warehouse.temporary(spark)
    return master.prune_master(
        warehouse, instruments, drop_zero_prices(quotes), session_dates(quotes)
    )


def removal_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every quote and instrument that a cleaning rule would remove, with the matching rule."""
    inputs = read_inputs(spark, data_dir, "instruments", "quote_history")
    return master.audit_removals(Warehouse.temporary(spark), *inputs)


def daily_master_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the nightly master update: refresh, tag and prune against the updated history."""
    inputs = read_inputs(
        spark,
        data_dir,
        "quote_history",
        "price_lines",
        "list_lines",
        "derivative_codes",
    )
    return nightly.update_master_only(
        _create_warehouse_with_master(spark, data_dir), *inputs
    )


def export_master_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the master as fully quoted CSV and read back each instrument's line."""
    path = Warehouse.temporary(spark).path("exports/master")
    canonical.export_canonical_csv(
        read_input(spark, data_dir, "instruments"), path, canonical.MASTER
    )
    return canonical.scan_canonical_csv(spark, path, canonical.MASTER).select(
        *INSTRUMENT_KEY, "csv_line"
    )


def restore_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore a warehouse from a canonical CSV backup and return control totals per instrument."""
    quotes, instruments, derivative_codes = read_inputs(
        spark, data_dir, "quote_history", "instruments", "derivative_codes"
    )
    backup_dir = create_scratch_folder(spark, "backup")
    warehouse = Warehouse.temporary(spark)
    transfer.export_tables(
        backup_dir, full=quotes, master=instruments, derivatives=derivative_codes
    )
    transfer.restore_warehouse(warehouse, backup_dir)
    restored_tables = (
        warehouse.history,
        warehouse.calendar,
        warehouse.master,
        warehouse.pruned_master,
    )
    return summaries.instrument_totals(*(table.read() for table in restored_tables))


def select_growth_funds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the master to open-ended growth funds."""
    return rules.select_growth_funds(read_input(spark, data_dir, "instruments"))


def history_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the date range and completeness of the history for each listed or quoted instrument."""
    return coverage.history_coverage(
        *read_inputs(spark, data_dir, "quote_history", "instruments")
    )


def security_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the codes that identify the same security across exchanges, symbol renames and ISIN changes."""
    return listings.group_listings_by_isin(
        *read_inputs(spark, data_dir, "instruments", "trades")
    )


def match_listings_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match NSE and BSE listings by name and flag whether their ISINs match."""
    return names.match_listings_by_name(read_input(spark, data_dir, "instruments"))


def _create_warehouse_with_master(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse = Warehouse.temporary(spark)
    warehouse.master.create(read_input(spark, data_dir, "instruments"))
    return warehouse
