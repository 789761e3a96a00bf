"""Compute global row positions from sorted runs, avoiding a single-partition sort."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daymark.runtime import get_shuffle_partitions
from daymark.storage.scratch import materialize

# ``monotonically_increasing_id`` stores the row index within a partition in its lower 33 bits.
_ROW_INDEX_MASK = 2**33 - 1


def sorted_runs(df: DataFrame, *order_by: Column | str) -> DataFrame:
    """Range-partition and sort the rows, adding ``run`` (the partition id) and ``place`` (the row index within it).

    Range bounds are sampled, so the result is materialized to ensure that all consumers see the same runs.
    """
    runs = df.repartitionByRange(
        get_shuffle_partitions(df.sparkSession), *order_by
    ).sortWithinPartitions(*order_by)
    row_index = F.monotonically_increasing_id().bitwiseAND(_ROW_INDEX_MASK)
    return materialize(
        runs.withColumns({"run": F.spark_partition_id(), "place": row_index}), "runs"
    )


def partition_by_run(runs: DataFrame) -> DataFrame:
    """Repartition materialized runs so that windows partitioned by ``run`` need no further shuffle."""
    return runs.repartitionById(get_shuffle_partitions(runs.sparkSession), "run")


def with_position(df: DataFrame, *order_by: Column | str) -> DataFrame:
    """Add ``position``, the zero-based row index in the global sort order."""
    runs = sorted_runs(df, *order_by)
    return _with_run_offsets(runs, runs.groupBy("run").agg(F.count("*").alias("total")))


def with_weighted_position(
    df: DataFrame, weight_col: str, *order_by: Column | str
) -> DataFrame:
    """Add ``position``, the cumulative sum of ``weight_col`` over all preceding rows."""
    runs = sorted_runs(df, *order_by)
    running_window = (
        Window.partitionBy("run")
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    weighted = partition_by_run(runs).withColumn(
        "place", F.sum(weight_col).over(running_window) - F.col(weight_col)
    )
    return _with_run_offsets(
        weighted, runs.groupBy("run").agg(F.sum(weight_col).alias("total"))
    )


def _with_run_offsets(runs: DataFrame, totals: DataFrame) -> DataFrame:
    """Add each run's start offset. A global window is safe as ``totals`` has at most one row per shuffle partition."""
    run_start = F.sum("total").over(Window.orderBy("run")) - F.col("total")
    joined = runs.join(
        F.broadcast(totals.select("run", run_start.alias("run_start"))), "run"
    )
    return joined.withColumn("position", F.col("run_start") + F.col("place")).drop(
        "run", "run_start", "place"
    )
