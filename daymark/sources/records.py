"""Splittable reader for CSV files of any size whose quoted fields may contain line breaks.

A line break is inside a field if and only if an odd number of quotes precede it in its file. A line with an odd
quote count therefore opens or closes a multiline record, and a running count of such lines maps each line to its
record. The count is computed per split and offset by earlier splits. Files with no such line are never shuffled.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daymark.functions.fields import line_content
from daymark.operators.skew import lookup_join
from daymark.runtime import in_bounded_tasks
from daymark.storage.scratch import materialize

# Columns that identify and order file splits.
SPLIT = ["file_path", "split_start"]

# Splits are aggregated in chunks of this many ``place`` values, small enough to hash-partition evenly across tasks.
_STRETCH = 2**14


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read each ``record`` under ``path``, with the ``SPLIT`` it starts in and an increasing ``place`` in that split.

    Records end at LF, CRLF or end of file, and empty lines are skipped. An unclosed quote raises ``ValueError``.
    Quotes may only enclose fields or appear doubled inside quoted fields.
    """
    lines = spark.read.text(path, lineSep="\n", recursiveFileLookup=True).select(
        "_metadata.file_path",
        F.col("_metadata.file_block_start").alias("split_start"),
        F.monotonically_increasing_id().alias("place"),
        F.col("value").alias("record"),
    )
    odd_line_counts = materialize(
        lines.filter(_has_odd_quotes()).groupBy("file_path").count(), "open-quotes"
    )
    if candidate_file := odd_line_counts.orderBy(
        (F.col("count") % 2).desc(), "file_path"
    ).first():
        if candidate_file["count"] % 2:
            raise ValueError(f"a quote is never closed in {candidate_file.file_path}")
        single_line_df, multiline_df = (
            lookup_join(lines, odd_line_counts, ["file_path"], how)
            for how in ("left_anti", "left_semi")
        )
        # Materialize because a rescan might use different split boundaries.
        lines = single_line_df.unionByName(
            _merge_multiline_records(materialize(multiline_df, "lines"))
        )
    return lines.withColumn("record", line_content(F.col("record"))).filter(
        F.col("record") != ""
    )


def add_running_total(
    materialized_df: DataFrame,
    name: str,
    amount: Column,
    group_key: str,
    order_by: list[Column | str],
) -> DataFrame:
    """Add the sum of ``amount`` over the preceding rows of each ``group_key`` group, ordering splits by ``order_by``.

    A window partition holds at most one chunk of a split's rows, or one row per chunk of a group.
    """
    chunked_df = materialized_df.withColumn(
        "stretch", F.call_function("div", F.col("place"), F.lit(_STRETCH))
    )
    chunk_keys = list(dict.fromkeys(["stretch", group_key, *SPLIT]))
    preceding_chunks = (
        Window.partitionBy(group_key)
        .orderBy(*order_by, "stretch")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_rows = (
        Window.partitionBy(chunk_keys)
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    chunk_totals = chunked_df.groupBy(chunk_keys).agg(F.sum(amount).alias(name))
    chunk_offsets = chunk_totals.withColumn(
        name, F.zeroifnull(F.sum(name).over(preceding_chunks))
    )
    with_offsets = lookup_join(
        in_bounded_tasks(chunked_df, chunk_keys, materialized_df.count()),
        chunk_offsets,
        chunk_keys,
    )
    return with_offsets.withColumn(
        name, F.col(name) + F.zeroifnull(F.sum(amount).over(preceding_rows))
    ).drop("stretch")


def _merge_multiline_records(lines: DataFrame) -> DataFrame:
    with_counts = add_running_total(
        lines, "odd_before", _has_odd_quotes().cast("int"), "file_path", ["split_start"]
    )
    is_complete_record = (F.col("odd_before") % 2 == 0) & ~_has_odd_quotes()
    fragments = F.sort_array(F.collect_list(F.struct("split_start", "place", "record")))
    merged_df = (
        with_counts.filter(~is_complete_record)
        .groupBy("file_path", F.floor(F.col("odd_before") / 2))
        .agg(
            *(fragments[0][name].alias(name) for name in ("split_start", "place")),
            F.array_join(fragments["record"], "\n").alias("record"),
        )
    )
    return (
        with_counts.filter(is_complete_record)
        .select(lines.columns)
        .union(merged_df.select(lines.columns))
    )


def _has_odd_quotes() -> Column:
    return (
        F.octet_length("record") - F.octet_length(F.replace("record", F.lit('"')))
    ) % 2 == 1
