"""Transformations shared by all raw line readers."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daymark.functions.fields import contains_any, line_content, split_fields
from daymark.operators.skew import lookup_join
from daymark.storage.scratch import materialize


def file_name_part(position: int) -> Column:
    """Return the dot-separated part of ``file_name`` at ``position``, or an empty string if out of range."""
    return F.split_part("file_name", F.lit("."), F.lit(position))


def with_fields(lines: DataFrame, separator: str = ",") -> DataFrame:
    """Add ``line`` (the content of ``raw_line``) and ``fields`` (that content split on ``separator``)."""
    content_df = lines.withColumn("line", line_content(F.col("raw_line")))
    return content_df.withColumn("fields", split_fields(F.col("line"), separator))


def drop_noise_rows(lines: DataFrame, markers: Iterable[str]) -> DataFrame:
    """Drop the lines that contain any of ``markers``, such as repeated headers."""
    return lines.filter(~contains_any(F.col("raw_line"), markers))


def add_pushdown_barrier(df: DataFrame) -> DataFrame:
    """Return the same rows behind an optimizer barrier, so their columns are evaluated only once.

    Predicate pushdown inlines column expressions into filters, which would split and parse each line again
    for every predicate. Whole-stage codegen also fuses consecutive operators into one method, which quickly
    grows too large for the JVM to compile. Passing each row through a generator prevents both.
    """
    return df.selectExpr("inline(array(struct(*)))")


def clear_valid_raw_lines(parsed_df: DataFrame) -> DataFrame:
    """Null out ``raw_line`` where ``reason`` is null. It dominates row size and only the quarantine needs it."""
    return parsed_df.withColumn(
        "raw_line", F.when(F.col("reason").isNotNull(), F.col("raw_line"))
    )


def add_scan_row_numbers(
    scan_df: DataFrame, split_keys: Sequence[str], **row_number_specs: Sequence[str]
) -> DataFrame:
    """Add 1-based row numbers to a file scan. Each keyword maps a new column to its partition columns.

    ``split_keys`` identify and order the files or splits that a task reads contiguously. Rows within a split
    get consecutive ids, which are materialized because a rescan might assign different ones. Each split's
    ids are then offset by the row counts of the preceding splits.
    """
    with_ids = materialize(
        scan_df.withColumn("read_id", F.monotonically_increasing_id()), "lines"
    )
    split_stats = with_ids.groupBy(*split_keys).agg(
        F.count("*").alias("length"), F.max("read_id").alias("last_id")
    )
    offsets = (
        (
            F.sum("length").over(Window.partitionBy(*partition_by).orderBy(*split_keys))
            - F.col("last_id")
        ).alias(name)
        for name, partition_by in row_number_specs.items()
    )
    with_offsets = lookup_join(
        with_ids, split_stats.select(*split_keys, *offsets), split_keys
    )
    return with_offsets.withColumns(
        {name: F.col(name) + F.col("read_id") for name in row_number_specs}
    ).drop("read_id")
