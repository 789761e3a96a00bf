"""Jobs that refresh the instrument lists and maintain the instrument master."""

from collections.abc import Callable, Iterable, Sequence
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daymark.functions.dates import date_literal
from daymark.model import (
    BSE,
    FUNDS,
    LISTED_MARKETS,
    MASTER_COLUMNS,
    NSE,
    validate_markets,
    scope_name,
)
from daymark.operators import pruning
from daymark.operators.cleaning import drop_zero_prices
from daymark.operators.master import (
    get_distinct_instruments,
    dedupe_master,
    merge_masters_by_priority,
    union_source_lists,
    tag_derivatives,
    find_unmatched_codes,
    upsert_master,
)
from daymark.operators.pruning import DEFAULT_RULES, PruningRules
from daymark.operators.sessions import (
    get_latest_session_date,
    number_sessions,
    to_local_relation,
    session_dates,
)
from daymark.plans.history import read_condensed_history, read_stored_sessions
from daymark.plans.prices import unzip_archives
from daymark.runtime import run_concurrently
from daymark.sources import lists
from daymark.storage.warehouse import Warehouse

BSE_PRIORITY = (lists.BSE_SCRIP, lists.BSE_DAILY, lists.BSE_LISTING)

# Maps each published list to its table name and ingest function.
_PUBLISHED_LIST_SOURCES = {
    lists.FUND_LIST: (FUNDS, lists.ingest_fund_master),
    lists.NSE_LIST: (NSE, lists.ingest_nse_master),
    lists.BSE_SCRIP: (lists.BSE_SCRIP, lists.ingest_bse_scrip_master),
    lists.BSE_LISTING: (lists.BSE_LISTING, lists.ingest_bse_listing),
}
_BSE_PUBLISHED_LISTS = (lists.BSE_SCRIP, lists.BSE_LISTING)


def refresh_fund_houses(warehouse: Warehouse, pages: DataFrame) -> DataFrame:
    return warehouse.fund_houses.replace(lists.ingest_fund_houses(pages))


def refresh_list(
    warehouse: Warehouse, list_lines: DataFrame, list_name: str
) -> DataFrame:
    """Ingest one published list and overwrite its table."""
    table_name, ingest_fn = _PUBLISHED_LIST_SOURCES[list_name]
    return warehouse.instrument_list(table_name).replace(ingest_fn(list_lines))


def store_delivered_lists(
    warehouse: Warehouse, list_lines: DataFrame, house_pages: DataFrame | None = None
) -> None:
    """Refresh the published lists and fund houses. Tables with no input rows are left unchanged."""

    def refresh_if_nonempty(
        df: DataFrame, refresh_fn: Callable[[Warehouse, DataFrame], DataFrame]
    ) -> None:
        if not df.isEmpty():
            refresh_fn(warehouse, df)

    tasks = [
        partial(
            refresh_if_nonempty,
            list_lines.filter(F.col("list_name") == name),
            partial(refresh_list, list_name=name),
        )
        for name in _PUBLISHED_LIST_SOURCES
    ]
    if house_pages is not None:
        tasks.append(partial(refresh_if_nonempty, house_pages, refresh_fund_houses))
    run_concurrently(warehouse.spark, *tasks)


def refresh_published_bse_lists(
    warehouse: Warehouse, list_lines: DataFrame
) -> DataFrame:
    """Refresh the BSE scrip file and web listing, and return their union tagged with ``list_name``."""
    tasks = (
        partial(refresh_list, warehouse, list_lines, name)
        for name in _BSE_PUBLISHED_LISTS
    )
    return union_source_lists(
        dict(zip(_BSE_PUBLISHED_LISTS, run_concurrently(warehouse.spark, *tasks)))
    )


def refresh_zipped_scrip_list(warehouse: Warehouse, archives: DataFrame) -> DataFrame:
    """Refresh the BSE scrip list directly from its published zip archives."""
    lines = unzip_archives(warehouse, archives, lists.SCRIP_MEMBER).withColumn(
        "list_name", F.lit(lists.BSE_SCRIP)
    )
    return warehouse.instrument_list(lists.BSE_SCRIP).replace(
        lists.ingest_bse_scrip_master(lines)
    )


def refresh_daily_bse_list(warehouse: Warehouse, price_lines: DataFrame) -> DataFrame:
    return warehouse.instrument_list(lists.BSE_DAILY).replace(
        lists.ingest_bse_daily_master(price_lines)
    )


def refresh_bse_list(
    warehouse: Warehouse, list_lines: DataFrame, price_lines: DataFrame
) -> DataFrame:
    """Refresh the three BSE source lists and the merged list."""
    run_concurrently(
        warehouse.spark,
        lambda: refresh_published_bse_lists(warehouse, list_lines),
        lambda: refresh_daily_bse_list(warehouse, price_lines),
    )
    return merge_bse_lists(warehouse)


def merge_bse_lists(
    warehouse: Warehouse, priority: Sequence[str] = BSE_PRIORITY
) -> DataFrame:
    """Merge the stored BSE sources. Codes found only in sources outside ``priority`` are reported as unmatched."""
    sources = union_source_lists(
        {name: warehouse.instrument_list(name).read() for name in BSE_PRIORITY}
    )
    merged = warehouse.instrument_list(BSE).replace(
        merge_masters_by_priority(sources, priority)
    )
    warehouse.report("unmatched_bse_codes").replace(
        find_unmatched_codes(get_distinct_instruments(sources), merged)
    )
    return merged


def load_master(
    warehouse: Warehouse,
    list_lines: DataFrame,
    price_lines: DataFrame,
    markets: Iterable[str] = LISTED_MARKETS,
) -> DataFrame:
    """Store the delivered lists, upsert those for ``markets`` into the master in one commit, and return those rows."""
    markets = validate_markets(markets, LISTED_MARKETS)
    tasks = (
        [partial(refresh_daily_bse_list, warehouse, price_lines)]
        if BSE in markets
        else []
    )
    run_concurrently(
        warehouse.spark, partial(store_delivered_lists, warehouse, list_lines), *tasks
    )
    incoming = warehouse.instrument_list(f"incoming/{scope_name(markets)}").replace(
        _read_listed_instruments(warehouse, markets)
    )
    warehouse.master.merge(incoming, upsert_master)
    return incoming


def update_master(
    warehouse: Warehouse, price_lines: DataFrame, derivative_codes: DataFrame
) -> DataFrame:
    """Upsert the stored lists and the refreshed daily BSE list into the master, tag derivatives, and return the master.

    If ``derivative_codes`` is empty, the most recently delivered codes are used.
    """

    def refresh_derivative_codes() -> DataFrame:
        table = warehouse.derivative_codes
        return (
            table.read()
            if derivative_codes.isEmpty()
            else table.replace(derivative_codes)
        )

    codes, _ = run_concurrently(
        warehouse.spark,
        refresh_derivative_codes,
        lambda: refresh_daily_bse_list(warehouse, price_lines),
    )
    incoming = _read_listed_instruments(warehouse, LISTED_MARKETS)
    warehouse.master.merge(
        incoming,
        lambda existing, updates: tag_derivatives(
            upsert_master(existing, updates), codes
        ),
    )
    return warehouse.master.read()


def tag_master(warehouse: Warehouse, derivative_codes: DataFrame) -> DataFrame:
    """Flag the stored instruments that have futures and options, and return the master."""
    return warehouse.master.replace(
        tag_derivatives(warehouse.master.read(), derivative_codes)
    )


def prune_master(
    warehouse: Warehouse,
    master: DataFrame,
    quotes: DataFrame,
    sessions: DataFrame,
    as_of: date | None = None,
    rules: PruningRules = DEFAULT_RULES,
    labels: Sequence[str] = (),
) -> DataFrame:
    """Store the active instruments in ``master``, based on cleaned ``quotes``, and report the rest with removal reasons.

    ``as_of`` defaults to the latest session date.
    """
    as_of = as_of or get_latest_session_date(sessions)
    reasons = pruning.find_removal_reasons(
        master, quotes, number_sessions(sessions), as_of, rules
    )
    removed = warehouse.report("removed_instruments").replace(
        pruning.removed_instruments(master, reasons)
    )
    return warehouse.pruned_master.replace(
        pruning.prune_master(master, removed), labels
    )


def prune_stored_master(
    warehouse: Warehouse,
    labels: Sequence[str] = (),
    rules: PruningRules = DEFAULT_RULES,
) -> DataFrame:
    """Prune the stored master using the stored history, reading only aggregates for older years."""
    sessions = to_local_relation(read_stored_sessions(warehouse))
    days = sorted(day for (day,) in sessions.collect())
    quotes = read_condensed_history(warehouse, sessions, rules.first_day(days))
    return prune_master(
        warehouse,
        warehouse.master.read(),
        quotes,
        sessions,
        max(days, default=None),
        rules,
        labels,
    )


def drop_removed_instruments(warehouse: Warehouse, after: str) -> None:
    """Apply the removals from the pruning run labelled ``after`` to the master, unless already applied."""
    if after not in warehouse.master.labels():
        removed = warehouse.report("removed_instruments").read()
        warehouse.master.replace(
            pruning.prune_master(warehouse.master.read(), removed), [after]
        )


def audit_removals(
    warehouse: Warehouse,
    master: DataFrame,
    quotes: DataFrame,
    as_of: date | None = None,
    rules: PruningRules = DEFAULT_RULES,
) -> DataFrame:
    """Append the records the cleaning rules would remove to the audit table, once per ``as_of``, and return them."""
    sessions = session_dates(quotes)
    as_of = as_of or get_latest_session_date(sessions)
    reasons = pruning.find_removal_reasons(
        master, drop_zero_prices(quotes), number_sessions(sessions), as_of, rules
    )
    as_of_col = date_literal(as_of)
    removals = pruning.audit_removals(quotes, reasons).withColumn("as_of", as_of_col)
    audit_table = warehouse.table("removal_audit")
    audit_table.append_once(removals, label=str(as_of))
    return audit_table.read().filter(F.col("as_of").eqNullSafe(as_of_col)).drop("as_of")


def _read_listed_instruments(warehouse: Warehouse, markets: Iterable[str]) -> DataFrame:
    """Union the stored lists for ``markets`` and deduplicate to one row per instrument."""
    list_dfs = (
        (
            merge_bse_lists(warehouse)
            if name == BSE
            else warehouse.instrument_list(name).read()
        )
        for name in markets
    )
    return dedupe_master(
        reduce(DataFrame.union, (df.select(MASTER_COLUMNS) for df in list_dfs))
    )
