"""Jobs that land downloaded files, export the warehouse and restore it from an export."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daymark.model import NSE
from daymark.operators.cleaning import drop_zero_prices
from daymark.operators.master import tag_derivatives
from daymark.operators.sessions import to_local_relation
from daymark.plans import archive, history, master
from daymark.plans.ledger import Ledger, collect_market_batches
from daymark.runtime import run_concurrently, create_empty_df
from daymark.sources.canonical import (
    CALENDAR,
    DERIVATIVES,
    MASTER,
    QUOTES,
    export_canonical_csv,
    scan_canonical_csv,
)
from daymark.sources.landing import read_downloads
from daymark.storage.files import Folder
from daymark.storage.scratch import materialize, scratch_scope
from daymark.storage.warehouse import Warehouse

# Maps each export subdirectory to its canonical schema.
_RELATIONS = dict(
    full=QUOTES,
    increment=QUOTES,
    fills=QUOTES,
    master=MASTER,
    calendar=CALENDAR,
    derivatives=DERIVATIVES,
)


def land_downloads(
    spark: SparkSession, download_dir: str, input_dir: str, run_no: int
) -> None:
    """Write one run's downloaded files as Parquet input tables. The tables must not already exist in ``input_dir``."""
    tables = read_downloads(spark, download_dir, run_no)
    if not tables:
        raise FileNotFoundError(f"nothing has been downloaded to {download_dir}")
    run_concurrently(
        spark,
        *(
            partial(df.write.parquet, f"{input_dir}/{name}.parquet")
            for name, df in tables.items()
        ),
    )


def export_warehouse(warehouse: Warehouse, export_dir: str) -> None:
    """Export the tables needed by downstream systems or a restore as canonical CSV files."""
    tables = dict(
        full=warehouse.processed_archive,
        increment=warehouse.filled_increment,
        fills=warehouse.fills,
        master=warehouse.master,
        calendar=warehouse.calendar,
        derivatives=warehouse.derivative_codes,
    )
    export_tables(
        export_dir,
        **{name: table.read() for name, table in tables.items() if table.exists()},
    )


def export_tables(export_dir: str, **tables: DataFrame) -> None:
    """Export each table to a new subdirectory named after it."""
    for name, df in tables.items():
        export_canonical_csv(df, f"{export_dir}/{name}", _RELATIONS[name])


def restore_warehouse(warehouse: Warehouse, export_dir: str) -> None:
    """Restore an empty warehouse from the canonical files in ``full``, ``master`` and ``derivatives``.

    ``master`` and ``derivatives`` are optional. The restore loads the archives and the master, tags derivatives in
    the master, derives the calendar and cleaned history, and prunes the master using the loaded quotes. The files do
    not flag filled rows, so every row is treated as a stored quote rather than a fill.

    The files' content is recorded in the ledger before any table is written. This lets a retry distinguish an
    interrupted restore, which it completes, from a warehouse with different data, which raises ``FileExistsError``.
    """
    ledger, spark = Ledger(warehouse), warehouse.spark
    with scratch_scope():
        names = ("full", "master", "derivatives")
        quotes, instruments, codes = run_concurrently(
            spark,
            *(partial(_read_exported_table, spark, export_dir, name) for name in names),
        )
        named_dfs = zip(
            names, (quotes, instruments, codes.withColumn("market", F.lit(NSE)))
        )
        batches = [
            batch
            for name, df in named_dfs
            for batch in collect_market_batches(df, f"restore/{name}")
        ]
        if ledger.loads[:1] != [batches]:
            tables = (
                warehouse.raw_archive,
                warehouse.processed_archive,
                warehouse.master,
            )
            if ledger.loads or any(table.exists() for table in tables):
                raise FileExistsError(
                    f"the warehouse at {warehouse.root} holds other data than {export_dir}"
                )
            ledger.enter(batches)
        if not warehouse.pruned_master.exists():
            _rebuild_warehouse(warehouse, quotes, instruments, codes)


def _read_exported_table(spark: SparkSession, export_dir: str, name: str) -> DataFrame:
    """Read and materialize an exported table, so that malformed files are detected before anything is loaded."""
    relation = _RELATIONS[name]
    if relation is not QUOTES and not Folder(spark, export_dir).exists(name):
        return create_empty_df(spark, relation.types)
    return materialize(
        scan_canonical_csv(spark, f"{export_dir}/{name}", relation).select(
            *relation.types
        ),
        name,
    )


def _rebuild_warehouse(
    warehouse: Warehouse, quotes: DataFrame, instruments: DataFrame, codes: DataFrame
) -> None:
    run_concurrently(
        warehouse.spark,
        lambda: archive.run_initial_load(warehouse, quotes),
        lambda: warehouse.derivative_codes.create(codes),
        lambda: warehouse.master.create(tag_derivatives(instruments, codes)),
    )
    history.refresh(warehouse)
    sessions = to_local_relation(history.read_stored_sessions(warehouse))
    master.prune_master(
        warehouse, warehouse.master.read(), drop_zero_prices(quotes), sessions
    )
