"""Helpers for processing a stream in micro-batches.

Corrections can arrive months late, so no watermark could safely evict state. The jobs keep their state in
warehouse tables instead. Spark may replay a micro-batch after a restart, so every job is written to be
idempotent.
"""

from collections.abc import Callable, Collection
from datetime import date

from pyspark.sql import DataFrame

from daymark.storage.scratch import scratch_scope
from daymark.storage.tables import Table
from daymark.storage.warehouse import Warehouse


def process_arrivals(
    warehouse: Warehouse,
    checkpoint_name: str,
    stream_df: DataFrame,
    batch_fn: Callable[[DataFrame, str], object],
    output_mode: str = "append",
) -> None:
    """Call ``batch_fn(batch_df, label)`` for each micro-batch of data received since the last call, then return.

    A replayed micro-batch gets the same label. Checkpoints are stored in the warehouse.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            batch_fn(batch_df, f"arrival-{batch_id}")

    query = (
        stream_df.writeStream.outputMode(output_mode)
        .foreachBatch(process_batch)
        .option("checkpointLocation", warehouse.path(f"checkpoints/{checkpoint_name}"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def collect_quote_dates(df: DataFrame) -> set[date]:
    """Collect the distinct quote dates to the driver, which is safe because dates have low cardinality."""
    return {row.quote_date for row in df.select("quote_date").distinct().collect()}


def read_rows_for_dates(table: Table, dates: Collection[date]) -> DataFrame:
    """Read the rows of a quote table for ``dates``, pruning other partitions."""
    return table.read_days(
        {(partition.market, day) for partition in table.years() for day in dates}
    )
