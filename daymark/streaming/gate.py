"""Buffer streamed quotes until an index quote confirms that their date was a trading session."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daymark.model import INDEX, QUOTE_KEY, QUOTE_TYPES
from daymark.operators.revisions import upsert_history
from daymark.operators.sessions import session_dates
from daymark.storage.scratch import materialize
from daymark.storage.warehouse import Warehouse
from daymark.streaming.arrivals import (
    collect_quote_dates,
    process_arrivals,
    read_rows_for_dates,
)

_GATE_TYPES = {
    **{name: QUOTE_TYPES[name] for name in QUOTE_KEY},
    "first_run": "bigint",
    "released_run": "bigint",
}


def session_gate(
    warehouse: Warehouse, stream_df: DataFrame, history: DataFrame
) -> DataFrame:
    """Maintain released and pending quote keys in separate tables, and return their union.

    Each key has the ``first_run`` that delivered it and a ``released_run``, which is null while it is pending.
    """
    index_dates_table = warehouse.table("live/gate/index_dates")
    pending_table = warehouse.table("live/gate/held")
    released_table = warehouse.monthly_quotes("live/gate/released")
    pending_table.declare(_GATE_TYPES)
    released_table.declare(_GATE_TYPES)
    is_index = F.col("market") == INDEX
    is_released = F.col("released_run").isNotNull()

    def process_batch(batch_df: DataFrame, _: str) -> None:
        batch_keys_df = batch_df.select(*QUOTE_KEY, F.col("run_no").alias("first_run"))
        index_dates_table.merge(
            batch_keys_df.filter(is_index).select("quote_date", "first_run"),
            lambda existing_df, new_df: _deduplicate_by_first_run(
                existing_df.union(new_df)
            ),
        )
        # Runs can arrive out of order, so re-evaluate the keys already released for this batch's dates.
        existing_keys_df = (
            pending_table.read()
            .union(read_rows_for_dates(released_table, collect_quote_dates(batch_df)))
            .drop("released_run")
        )
        keys_df = _deduplicate_by_first_run(
            batch_keys_df.filter(~is_index).union(existing_keys_df)
        )
        status_df = materialize(
            _with_released_run(
                keys_df, session_dates(history), index_dates_table.read()
            ),
            "gate",
        )
        # Commit released keys first, so that a failure between the two writes cannot lose a key.
        released_table.merge(status_df.filter(is_released), upsert_history)
        pending_table.replace(status_df.filter(~is_released))

    process_arrivals(warehouse, "session_gate", stream_df, process_batch)
    return released_table.read().unionByName(pending_table.read())


def _deduplicate_by_first_run(df: DataFrame) -> DataFrame:
    return df.groupBy(df.drop("first_run").columns).agg(
        F.min("first_run").alias("first_run")
    )


def _with_released_run(
    keys_df: DataFrame, stored_sessions_df: DataFrame, streamed_sessions_df: DataFrame
) -> DataFrame:
    released_run = F.when(F.col("was_known"), F.col("first_run")).when(
        F.col("index_run").isNotNull(), F.greatest("first_run", "index_run")
    )
    return (
        keys_df.join(
            F.broadcast(stored_sessions_df.withColumn("was_known", F.lit(True))),
            "quote_date",
            "left",
        )
        .join(
            F.broadcast(
                streamed_sessions_df.withColumnRenamed("first_run", "index_run")
            ),
            "quote_date",
            "left",
        )
        .select(*QUOTE_KEY, "first_run", released_run.alias("released_run"))
    )
