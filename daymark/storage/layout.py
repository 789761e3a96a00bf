"""Partition and file layout for date-partitioned tables.

Spark's range partitioning samples its input, which would compute the rows twice. Dates have low cardinality, however,
and a writer can count rows per date in its source tables by scanning a single column. Those counts are used to
assign date ranges to tasks.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from datetime import date
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daymark.runtime import get_partition_count

# Minimum row count that justifies a separate task and output file.
LEAST_TASK_ROWS = 25_000

# The placeholder Spark uses in partition directory names for null or empty values.
EMPTY_FOLDER_VALUE = "__HIVE_DEFAULT_PARTITION__"

MarketDay = tuple[str, date]


class Partition(NamedTuple):
    """A table partition covering one market for a month or a whole year."""

    market: str
    year: int
    month: int | None = None

    @classmethod
    def month_of(cls, market: str, day: date) -> Partition:
        return cls(market, day.year, day.month)

    @property
    def whole_year(self) -> Partition:
        return Partition(self.market, self.year)

    def overlaps(self, start_date: date, end_date: date) -> bool:
        first_month = (self.year, self.month or 1)
        last_month = (self.year, self.month or 12)
        return (start_date.year, start_date.month) <= last_month and first_month <= (
            end_date.year,
            end_date.month,
        )


def count_rows_by_day(
    df: DataFrame, date_column: str = "quote_date"
) -> Counter[MarketDay]:
    """Count rows per market and date."""
    counts = df.groupBy("market", date_column).count().collect()
    return Counter({(market, day): count for market, day, count in counts})


def clustered(
    df: DataFrame, date_column: str, expected_counts: Counter[MarketDay] | None
) -> DataFrame:
    """Add ``year`` and ``month``, then repartition and sort by date within partitions, in a single pass.

    A small month goes to one task. A large month is split into date ranges using ``expected_counts``, and a large day
    is split by code. Approximate or incomplete counts only affect load balance. Without counts, large months are split
    by measured shuffle size, so their files may overlap in dates. Row order within a day is unspecified: readers skip
    data by date only, and sorting on a task's few distinct dates is much faster than fully ordering its rows.
    """
    partition_columns = ["market", "year", "month"]
    hash_columns = [*{"code"} & set(df.columns)]
    reserved_name_error = F.raise_error(
        f"a market called {EMPTY_FOLDER_VALUE} would be read back as empty"
    )
    year = F.when(F.col("market") == EMPTY_FOLDER_VALUE, reserved_name_error).otherwise(
        F.year(date_column)
    )
    with_year_month = df.withColumns({"year": year, "month": F.month(date_column)})
    if expected_counts:
        rows_per_task = max(
            expected_counts.total()
            / get_partition_count(df.sparkSession, expected_counts.total()),
            LEAST_TASK_ROWS,
        )
        repartitioned_df = _repartition_by_task_ranges(
            with_year_month,
            date_column,
            list(_assign_task_ranges(expected_counts, rows_per_task)),
            hash_columns or df.columns,
        )
    else:
        repartitioned_df = with_year_month.hint("rebalance", *partition_columns)
    return repartitioned_df.sortWithinPartitions(*partition_columns, date_column)


def _assign_task_ranges(
    expected_counts: Counter[MarketDay], rows_per_task: float
) -> Iterator[tuple[str, date, int, int]]:
    """Yield (market, day, first task id, task count) tuples, giving each task about ``rows_per_task`` rows."""
    month_counts = Counter()
    for market_day, count in expected_counts.items():
        month_counts[Partition.month_of(*market_day)] += count
    task_id, task_rows, previous_month = 0, 0, None
    for (market, day), count in sorted(expected_counts.items()):
        month = Partition.month_of(market, day)
        task_count = math.ceil(count / rows_per_task)
        can_split = month != previous_month or month_counts[month] > rows_per_task
        if can_split and (task_rows >= rows_per_task or (task_rows and task_count > 1)):
            task_id, task_rows = task_id + 1, 0
        yield market, day, task_id, task_count
        task_id = task_id + task_count - 1
        task_rows = task_rows + count
        previous_month = month


def _repartition_by_task_ranges(
    df: DataFrame, date_column: str, task_ranges: list[tuple], hash_columns: list[str]
) -> DataFrame:
    task_count = sum(task_ranges[-1][2:])
    if task_count == 1:
        return df.repartition(1)
    ranges_table = pa.table(
        dict(zip(["market", date_column, "first_task", "tasks"], zip(*task_ranges)))
    )
    with_ranges = df.join(
        F.broadcast(df.sparkSession.createDataFrame(ranges_table)),
        ["market", date_column],
        "left",
    )
    planned_task_id = F.col("first_task") + F.pmod(
        F.hash(*hash_columns), F.col("tasks")
    )
    task_id = F.coalesce(
        planned_task_id, F.pmod(F.hash("market", "year", "month"), task_count)
    )
    return with_ranges.repartitionById(task_count, task_id.cast("int")).select(
        df.columns
    )
