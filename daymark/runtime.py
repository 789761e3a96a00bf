"""Spark session setup and helpers for partitioning, caching and running steps concurrently."""

import math
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

# Approximate row limit per sort or aggregation task, to bound memory usage.
MOST_TASK_ROWS = 500_000


def get_session(app_name: str = "daymark") -> SparkSession:
    """Get or create a SparkSession tuned for these jobs. Master and resource settings come from ``spark-submit``."""
    return (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.forceOptimizeSkewedJoin", "true")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def exceeds_task_row_limit(row_count: int) -> bool:
    return row_count > MOST_TASK_ROWS


def get_partition_count(spark: SparkSession, row_count: int) -> int:
    """Return the shuffle partition count, increased if needed to stay within the per-task row limit."""
    return max(get_shuffle_partitions(spark), math.ceil(row_count / MOST_TASK_ROWS))


def in_bounded_tasks(df: DataFrame, keys: Sequence[str], row_count: int) -> DataFrame:
    """Repartition ``df`` by ``keys`` if its estimated ``row_count`` exceeds the per-task row limit.

    The session's shuffle partition count is fixed, so partitions would otherwise grow with the table.
    Downstream operations on the same keys reuse this partitioning.
    """
    return (
        df.repartition(get_partition_count(df.sparkSession, row_count), *keys)
        if exceeds_task_row_limit(row_count)
        else df
    )


def create_empty_df(spark: SparkSession, column_types: dict[str, str]) -> DataFrame:
    """Create an empty DataFrame from a mapping of column names to data types."""
    return (
        spark.range(0)
        .limit(0)
        .selectExpr(
            *(
                f"cast(null as {data_type}) {name}"
                for name, data_type in column_types.items()
            )
        )
    )


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist ``df`` within a ``with`` block. Lineage is preserved, so it can be recomputed after executor loss."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently and return their results in submission order.

    Waits for all steps before raising the first failure, so no writes are still running when it propagates.
    """
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
    return [future.result() for future in futures]
