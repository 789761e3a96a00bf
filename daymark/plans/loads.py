"""Jobs that load quotes into a warehouse.

All loads write to the same two archives through a shared ledger, then refresh the calendar and history. Loads are
idempotent: an interrupted load can simply be rerun, and a duplicate delivery is a no-op.
"""

import logging
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daymark.model import (
    FUNDS,
    MARKETS,
    OFFSET,
    QUOTE_COLUMNS,
    ZIP,
    validate_markets,
    scope_name,
)
from daymark.operators.gaps import with_origin
from daymark.operators.revisions import (
    with_null_run_no,
    deduplicate_quotes,
    collect_run_numbers,
)
from daymark.plans import archive, history, prices
from daymark.plans.ledger import (
    Ledger,
    MarketBatch,
    collect_market_batches,
    filter_to_market_batches,
)
from daymark.plans.quarantine import store_rejects_if_absent
from daymark.runtime import cached, run_concurrently
from daymark.sources.canonical import validate_quote_lines
from daymark.sources.lines import file_name_part
from daymark.storage.tables import Table
from daymark.storage.warehouse import Warehouse

_log = logging.getLogger(__name__)


def load_price_lines(
    warehouse: Warehouse,
    price_lines: DataFrame,
    markets: Iterable[str] = MARKETS,
    readmit: bool = True,
) -> None:
    """Archive the price files for ``markets`` and update the history."""
    archive_price_lines(warehouse, price_lines, markets, readmit)
    history.refresh(warehouse)


def archive_price_lines(
    warehouse: Warehouse,
    price_lines: DataFrame,
    markets: Iterable[str] = MARKETS,
    readmit: bool = True,
) -> None:
    """Convert the price lines for ``markets``, from any runs, and merge them using ``archive.merge_quotes``.

    A late-arriving feed can be merged on its own. Other markets change only if they have quotes pending on that feed's
    index quotes. Fund values are converted using the stored fund list.
    """
    markets = validate_markets(markets)

    def merge_into_archive(quotes: DataFrame) -> None:
        archive.merge_quotes(
            warehouse, quotes.filter(F.col("market").isin(markets)), readmit
        )

    prices.convert_lines(
        warehouse,
        price_lines,
        warehouse.instrument_list(FUNDS).read(),
        markets,
        merge_into_archive,
    )


def load_runs(warehouse: Warehouse, batches: DataFrame) -> None:
    """Apply the typed quotes that are not yet archived, then update the history once for all their runs."""
    archive.apply_runs(warehouse, batches)
    history.refresh(warehouse)


def load_run(warehouse: Warehouse, batches: DataFrame, run_no: int) -> None:
    """Apply one run and log its changes to the history. Skip the history write if nothing changed."""
    if history.is_history_stale(warehouse):
        history.refresh(warehouse, only_if_changed=True)
    archive.apply_run(warehouse, batches, run_no)
    history.refresh(warehouse, only_if_changed=True)


def load_runs_in_turn(warehouse: Warehouse, batches: DataFrame) -> None:
    """Apply the runs sequentially so that each gets its own change log entries."""
    for run_no in collect_run_numbers(batches):
        load_run(warehouse, batches, run_no)


def load_offset_files(warehouse: Warehouse, files: DataFrame) -> None:
    """Backfill from anchor-and-offset files. Files for unknown markets are quarantined."""
    is_known_market = file_name_part(1).isin(*MARKETS)
    rejected_files = files.filter(~is_known_market).withColumn(
        "reason", F.lit("unknown_market")
    )
    quotes, _ = run_concurrently(
        warehouse.spark,
        lambda: prices.convert_offset_files(warehouse, files.filter(is_known_market)),
        lambda: store_rejects_if_absent(
            warehouse.quarantine("offset_files"), rejected_files
        ),
    )
    _backfill(warehouse, quotes, OFFSET)


def load_zipped_files(warehouse: Warehouse, archives: DataFrame) -> None:
    """Backfill from the zipped daily files of both exchanges."""
    _backfill(warehouse, prices.convert_zipped_files(warehouse, archives), ZIP)


def load_staged(
    warehouse: Warehouse, staged_lines: DataFrame, markets: Iterable[str] = MARKETS
) -> None:
    """Load the canonical files required for ``markets`` and report any that are missing.

    The ledger identifies the load by all of a market's staged lines, not just the selected file. This prevents a
    rerun from applying the incremental file to a market that the same load initialized from its full snapshot.
    """
    markets, ledger = validate_markets(markets), Ledger(warehouse)
    scope = scope_name(markets)
    delivered_lines = staged_lines.drop("line_id").withColumn(
        "market", file_name_part(1)
    )
    batches = collect_market_batches(
        delivered_lines.filter(F.col("market").isin(markets)), f"staged/{scope}"
    )
    new_batches = ledger.unknown(batches)
    if new_batches or not batches:
        loaded_markets = {batch.market for batch in batches if batch not in new_batches}
        required_files = select_load_files(
            warehouse.processed_archive,
            [name for name in markets if name not in loaded_markets],
        )
        _upsert_backfill_quotes(
            warehouse,
            ledger,
            _read_staged(warehouse, staged_lines, required_files, scope),
            new_batches,
        )
    history.refresh(warehouse)


def validate_staged(
    warehouse: Warehouse, lines: DataFrame, scope: str = "all"
) -> tuple[DataFrame, DataFrame]:
    """Store valid staged lines as typed rows and quarantine the rest. Return the valid and rejected rows."""
    is_valid = F.col("verdict") == "ok"
    quarantine = warehouse.quarantine(f"staged_lines/{scope}")
    with cached(validate_quote_lines(lines)) as validated:
        valid_quotes, rejected_lines = run_concurrently(
            warehouse.spark,
            lambda: warehouse.table(f"staged/{scope}").replace(
                validated.filter(is_valid).drop("raw_line")
            ),
            lambda: store_rejects_if_absent(
                quarantine, validated.filter(~is_valid).drop(*QUOTE_COLUMNS)
            ),
        )
    return valid_quotes, rejected_lines


def select_load_files(target: Table, markets: Iterable[str]) -> list[str]:
    """Return each market's staged file name: the incremental file if it is in ``target``, else the full snapshot."""
    existing_markets = {partition.market for partition in target.parts()}
    return [
        f"{market}.{'inc' if market in existing_markets else 'ful'}.txt"
        for market in markets
    ]


def _read_staged(
    warehouse: Warehouse, staged_lines: DataFrame, required_files: list[str], scope: str
) -> DataFrame:
    lines = staged_lines.filter(F.col("file_name").isin(required_files))
    required_df = warehouse.spark.range(1).select(
        F.explode(F.lit(required_files)).alias("file_name")
    )
    (valid_quotes, _), missing_files = run_concurrently(
        warehouse.spark,
        lambda: validate_staged(warehouse, lines, scope),
        lambda: warehouse.report(f"absent_files/{scope}").replace(
            required_df.subtract(lines.select("file_name").distinct())
        ),
    )
    for (file_name,) in missing_files.collect():
        _log.warning("the staged file %s is needed but was not delivered", file_name)
    return with_origin(valid_quotes, file_name_part(2))


def _backfill(warehouse: Warehouse, converted_quotes: DataFrame, origin: str) -> None:
    ledger = Ledger(warehouse)
    quotes = with_origin(converted_quotes, origin)
    if new_batches := ledger.unknown(collect_market_batches(quotes, origin)):
        _upsert_backfill_quotes(
            warehouse,
            ledger,
            filter_to_market_batches(quotes, new_batches),
            new_batches,
        )
    history.refresh(warehouse)


def _upsert_backfill_quotes(
    warehouse: Warehouse, ledger: Ledger, quotes: DataFrame, batches: list[MarketBatch]
) -> None:
    """Deduplicate quotes that have no run number and upsert them into both archives."""
    changes = ledger.stage(
        warehouse.processed_archive,
        with_null_run_no(deduplicate_quotes(quotes), "origin"),
    )
    ledger.stage(warehouse.raw_archive, changes.drop("origin"))
    ledger.enter(batches)
