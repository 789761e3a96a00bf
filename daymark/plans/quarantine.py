"""Idempotent writes of rejected records to quarantine tables. Redelivered records are not duplicated."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daymark.storage.tables import Table

_LINE_KEY = ["run_no", "file_name", "line_id", "raw_line"]


def append_rejected_lines(
    table: Table, rejected: DataFrame, run_nos: list[int]
) -> None:
    """Append the rejected lines of the given runs, skipping those written by an earlier batch or attempt."""
    labels = {f"run-{run_no}" for run_no in run_nos}
    existing_labels = labels.intersection(table.labels())
    if existing_labels:
        existing_lines = table.read().filter(F.col("run_no").isin(run_nos))
        rejected = rejected.join(existing_lines, _LINE_KEY, "left_anti").select(
            rejected.columns
        )
    table.append(rejected, sorted(labels - existing_labels))


def store_rejects_if_absent(table: Table, rejected: DataFrame) -> DataFrame:
    """Write and return the rejects of a load with no run number, skipping the write if their checksum exists."""
    return table.put(rejected, f"load-{checksum(rejected)}")


def checksum(df: DataFrame) -> str:
    return str(df.agg(order_independent_checksum(df)).first()[0])


def order_independent_checksum(df: DataFrame) -> Column:
    """Return an aggregate checksum expression that is independent of row order."""
    # xxhash64 skips nulls, so include null flags to detect a value that moved to an adjacent column.
    row_hash = F.xxhash64(*df.columns, *(F.isnull(name) for name in df.columns))
    return F.sum(row_hash.cast("decimal(28,0)")).cast("string")
