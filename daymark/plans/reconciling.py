"""Reconciliation of the archives against the delivered runs.

The ledger records which batches were applied, but cannot detect a batch that never reached a job. Reconciliation is
row-level, so the result does not depend on how the runs were split into deliveries.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daymark.model import RUN
from daymark.operators.fates import MISSING, fate_totals, quote_fates
from daymark.operators.revisions import select_run_quote_columns
from daymark.plans.ledger import Ledger
from daymark.storage.layout import count_rows_by_day
from daymark.storage.warehouse import Warehouse


def reconcile_runs(warehouse: Warehouse, batches: DataFrame) -> DataFrame:
    """Write the reconciliation status of each quote in ``batches``, and return the totals per run and market.

    Only the delivered dates are read from the archives. Any interrupted load is completed first.
    """
    ledger = Ledger(warehouse)
    delivered = select_run_quote_columns(batches)
    day_counts = count_rows_by_day(delivered)
    archives = (
        table.read_days(day_counts)
        for table in (warehouse.raw_archive, warehouse.processed_archive)
    )
    return fate_totals(
        warehouse.quote_fates.replace(
            quote_fates(delivered, *archives, _was_applied(ledger))
        )
    )


def read_missing_quotes(warehouse: Warehouse) -> DataFrame:
    """Return the quotes flagged as missing by the latest reconciliation, as runs that can be applied."""
    return select_run_quote_columns(
        warehouse.quote_fates.read().filter(F.col("fate") == MISSING)
    )


def _was_applied(ledger: Ledger) -> Column:
    applied = sorted(
        {(batch.market, batch.run_no) for batch in ledger.pieces if batch.source == RUN}
    )
    conditions = (
        (F.col("market") == name)
        & F.col("run_no").isin([run_no for market, run_no in applied if market == name])
        for name in ledger.newest_runs()
    )
    return reduce(or_, conditions, F.lit(False))
