"""Incrementally update the history from a stream of runs, each of which may arrive in several files.

Gap filling depends on all of a run's rows, so each run is buffered in a table until it is complete. The producer
signals completion with a *marker*: the run number and its distinct row count. Without markers, a run is considered
complete once the stream has processed all available files.
"""

import logging
from itertools import takewhile

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daymark.model import QUOTE_KEY, RUN_QUOTE_TYPES
from daymark.operators.gaps import with_fill_flag
from daymark.operators.revisions import collect_run_numbers, select_run_quote_columns
from daymark.operators.sessions import session_dates
from daymark.plans.archive import run_initial_load
from daymark.plans.loads import load_runs
from daymark.runtime import in_bounded_tasks
from daymark.storage.tables import Table
from daymark.storage.warehouse import Warehouse
from daymark.streaming.arrivals import process_arrivals

_log = logging.getLogger(__name__)

# Prefix of the commit labels that record which runs have been released from the buffer table.
_RELEASED_LABEL = "released-"


def refresh_history(
    warehouse: Warehouse,
    batches: DataFrame,
    history: DataFrame,
    markers: DataFrame | None = None,
) -> DataFrame:
    """Apply complete runs in order to archives initialized from ``history``, and return the processed archive.

    With ``markers``, a run stays buffered across calls until its marker and all expected rows have arrived and every
    earlier run with a marker or any rows is complete. Rows that arrive after their run was released are merged as
    late data. The calendar and the cleaned history are updated whenever runs are applied.
    """
    run_initial_load(warehouse, history, session_dates(history))
    buffer_table = held_runs(warehouse)
    process_arrivals(
        warehouse,
        "refresh_history",
        batches,
        lambda batch_df, label: buffer_table.append_once(
            select_run_quote_columns(batch_df), label
        ),
    )

    buffered_df = buffer_table.read()
    run_no = F.col("run_no")
    if complete_runs := (
        collect_run_numbers(buffered_df)
        if markers is None
        else _get_complete_runs(buffer_table, markers)
    ):
        # Load before removing from the buffer, so a crash in between loses no data. The ledger records the loaded runs.
        load_runs(warehouse, buffered_df.filter(run_no.isin(complete_runs)))
        buffer_table.overwrite(
            buffered_df.filter(~run_no.isin(complete_runs)),
            [f"{_RELEASED_LABEL}{number}" for number in complete_runs],
        )
    return with_fill_flag(warehouse.processed_archive.read())


def held_runs(warehouse: Warehouse) -> Table:
    """Return the table that buffers streamed quotes until their runs are applied."""
    return warehouse.table("live/held_runs", columns=RUN_QUOTE_TYPES)


def run_markers(batches: DataFrame) -> DataFrame:
    """Build a completion marker for each run. Only distinct rows count, so a redelivered file cannot complete a run."""
    return (
        _deduplicate_batches(batches)
        .groupBy("run_no")
        .agg(F.count("*").alias("row_count"))
    )


def _deduplicate_batches(batches: DataFrame) -> DataFrame:
    return in_bounded_tasks(
        select_run_quote_columns(batches), QUOTE_KEY, batches.count()
    ).distinct()


def _get_complete_runs(buffer_table: Table, markers: DataFrame) -> list[int]:
    received_counts = dict(run_markers(buffer_table.read()).collect())
    expected_counts = dict(
        markers.dropna().groupBy("run_no").max("row_count").collect()
    )
    labels = (
        label for label in buffer_table.labels() if label.startswith(_RELEASED_LABEL)
    )
    released_runs = {int(label.removeprefix(_RELEASED_LABEL)) for label in labels}

    pending_runs = sorted(
        (received_counts.keys() | expected_counts.keys()) - released_runs
    )
    complete_runs = list(
        takewhile(
            lambda run_no: run_no in expected_counts
            and received_counts.get(run_no, 0) >= expected_counts[run_no],
            pending_runs,
        )
    )
    for run_no in pending_runs[len(complete_runs) :]:
        _log.info(
            "holding run %d, which has %d rows of %s",
            run_no,
            received_counts.get(run_no, 0),
            expected_counts.get(run_no, "?"),
        )
    return sorted(received_counts.keys() & released_runs) + complete_runs
