"""Deduplicate boilerplate lines, such as menus and legal notices, across documents using only built-in functions.

Only line hashes are sorted. They are range-partitioned by hash and then by document to avoid skew: a line
that occurs in a third of the corpus is spread over many tasks. The result is a *keep bitmap* per document:
a map from the index of each 64-line group to a bitmask with one bit per line. Groups with no dropped lines
are omitted.
"""

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daymark.llm.documents import ascii_lower, bind, deduplicate_by_id, null_to_empty
from daymark.llm.ordering import partition_by_run, sorted_runs
from daymark.storage.scratch import materialize

_GROUP_SHIFT, _GROUP_LINES = 6, 64
_KEEP_ALL = -1


def keep_bitmaps(
    docs_df: DataFrame, min_length: int = 20, min_documents: int = 3
) -> DataFrame:
    """Return ``doc_id`` and the ``keep`` bitmap for each document with at least one line to drop.

    Lines are split on LF and compared by a 128-bit hash of their *key*: the line with surrounding whitespace
    trimmed and ASCII letters lowercased. If a key has at least ``min_length`` code points and occurs in at least
    ``min_documents`` documents, it is kept only in the document with the largest ID, which retains all occurrences.

    Null or empty text counts as one empty line. Missing and duplicate IDs are handled by ``deduplicate_by_id``,
    and other columns are ignored. Text is never truncated, and empty input yields empty output.
    """
    line_hashes_df = materialize(
        _hashed_lines(deduplicate_by_id(docs_df, "text"), min_length), "lines"
    )
    runs_df = sorted_runs(line_hashes_df, "hash", F.desc("doc_id"))
    line_stats_df = _with_first_document(runs_df)
    dropped_df = line_stats_df.filter(
        (F.col("holders") >= min_documents) & (F.col("doc_id") != F.col("first_holder"))
    )
    line_mask = F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), F.col("line_no") % _GROUP_LINES
    )
    return (
        dropped_df.groupBy(
            "doc_id", F.shiftright("line_no", _GROUP_SHIFT).alias("group")
        )
        .agg(F.bitwise_not(F.bit_or(line_mask)).alias("bits"))
        .groupBy("doc_id")
        .agg(
            F.map_from_entries(
                F.sort_array(F.collect_list(F.struct("group", "bits")))
            ).alias("keep")
        )
    )


def apply_keep_bitmaps(docs_df: DataFrame, bitmaps_df: DataFrame) -> DataFrame:
    """Return each document's ``doc_id``, filtered ``text``, original line count ``n_lines`` and ``n_dropped``."""
    joined_df = deduplicate_by_id(docs_df, "text").join(bitmaps_df, "doc_id", "left")
    lines_df = joined_df.select("doc_id", "keep", _split_lines().alias("lines"))
    kept_lines = F.when(F.col("keep").isNull(), F.col("lines")).otherwise(
        _filter_lines(F.col("lines"), F.col("keep"))
    )
    return lines_df.select(
        "doc_id",
        F.size("lines").cast("bigint").alias("n_lines"),
        kept_lines.alias("kept"),
    ).select(
        "doc_id",
        F.array_join("kept", "\n").alias("text"),
        "n_lines",
        (F.col("n_lines") - F.size("kept")).alias("n_dropped"),
    )


def _split_lines() -> Column:
    return F.split(null_to_empty("text"), "\n")


def _hashed_lines(docs_df: DataFrame, min_length: int) -> DataFrame:
    trimmed_line = F.btrim("line", F.lit(string.whitespace))
    return (
        docs_df.select("doc_id", F.posexplode(_split_lines()).alias("line_no", "line"))
        .filter(F.length(trimmed_line) >= min_length)
        .select(
            F.unhex(F.md5(ascii_lower(trimmed_line))).alias("hash"), "doc_id", "line_no"
        )
    )


def _with_first_document(runs_df: DataFrame) -> DataFrame:
    """Add each hash's first document in sort order (``first_holder``) and its document frequency (``holders``).

    Only the first and last hash of a run can span multiple runs. Their aggregates are broadcast, at most two
    rows per shuffle partition. Rows with the same hash and document are never split across runs.
    """
    run_bounds_df = runs_df.groupBy("run").agg(
        F.array(F.min("hash"), F.max("hash")).alias("ends")
    )
    boundary_stats_df = (
        runs_df.join(
            F.broadcast(run_bounds_df.select(F.explode("ends").alias("hash"))),
            "hash",
            "left_semi",
        )
        .groupBy("hash")
        .agg(
            F.max("doc_id").alias("first_holder"),
            F.count_distinct("doc_id").alias("holders"),
        )
    )
    ordered_window = Window.partitionBy("hash", "run").orderBy(
        F.desc("doc_id"), "line_no"
    )
    unbounded_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    is_new_document = ~F.col("doc_id").eqNullSafe(F.lag("doc_id").over(ordered_window))
    run_stats_df = (
        partition_by_run(runs_df)
        .withColumn("opens_document", is_new_document)
        .withColumn("first_in_run", F.first("doc_id").over(unbounded_window))
        .withColumn(
            "holders_in_run", F.count_if("opens_document").over(unbounded_window)
        )
    )
    return run_stats_df.join(F.broadcast(boundary_stats_df), "hash", "left").select(
        "doc_id",
        "line_no",
        F.coalesce("first_holder", "first_in_run").alias("first_holder"),
        F.coalesce("holders", "holders_in_run").alias("holders"),
    )


def _filter_lines(lines: Column, keep_bitmap: Column) -> Column:
    groups = F.sequence(F.lit(0), F.shiftright(F.size(lines), _GROUP_SHIFT))
    dense_bitmap = F.transform(
        groups,
        lambda group: F.coalesce(
            F.try_element_at(keep_bitmap, group), F.lit(_KEEP_ALL)
        ),
    )

    def is_kept(bits: Column, line_no: Column) -> Column:
        return (
            F.bit_get(bits[F.shiftright(line_no, _GROUP_SHIFT)], line_no % _GROUP_LINES)
            == 1
        )

    return bind(
        dense_bitmap,
        lambda bits: F.filter(lines, lambda _, line_no: is_kept(bits, line_no)),
    )
