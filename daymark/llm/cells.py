"""Blocking for rows that overlap heavily without being near-duplicates, such as pages built from one template.

Each such row shares a prefix column with some row in almost every block, so almost all blocks would be multiplied.
This module groups rows by the columns instead. A *cell* holds the rows whose first shared columns with a matching
row could be a given sequence. Large cells are split on the next shared column. Skipping an entry consumes part of
the mismatch budget allowed by the size bound, so each row is replicated to few child cells, and each child holds a
fraction of the rows. Two matching rows stay in the same cell along their shared columns, so no match is missed.
"""

from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daymark.operators.skew import lookup_join
from daymark.storage.scratch import materialize

_ENTRY_COLUMNS = ["columns", "weights", "remaining"]

# A cell is split only if no child cell gets more than this fraction of its rows, which bounds the number of levels.
_MAX_BRANCH_FRACTION = 3 / 4
# Maximum ratio of total child pairs to parent pairs for a split. A first split may add pairs that later ones prune.
_MAX_PAIR_RATIO = 2


def cell_rows(
    rows: DataFrame, roots: DataFrame, threshold: Fraction, block_rows: int
) -> DataFrame:
    """Build matrix rows so that any matching pair whose first shared ``column`` is in ``roots`` shares an ``anchor``.

    Each input row yields one output row per cell it belongs to. The cell is both the anchor and the entire prefix: a
    single column with the total weight of the cell's sequence. Skipped entries are dropped, so the overlap is never
    overestimated, and it is exact in the cell for the columns that the pair actually shares.
    """
    prefixes = rows.select(
        "doc_id", F.explode(F.slice("columns", 1, F.col("prefix"))).alias("column")
    )
    candidates = rows.join(
        lookup_join(prefixes, roots, ["column"], "left_semi")
        .select("doc_id")
        .distinct(),
        "doc_id",
    )
    initial_cols = dict.fromkeys(
        ["cell", "matched", "least_size"], F.lit(0).cast("bigint")
    )
    root_cell = _merge_duplicate_columns(
        materialize(candidates, "involved")
    ).withColumns(initial_cols)
    members = lookup_join(
        _expand_to_next_level(root_cell, threshold), roots, ["column"], "left_semi"
    )
    leaves = []
    while True:
        members = materialize(members.drop("column"), "members")
        cells = _plan_cell_splits(members, threshold, block_rows)
        joined = lookup_join(members, cells, ["cell"], "inner")
        leaves.append(_as_matrix_rows(joined.filter(~F.col("is_split")), block_rows))
        if cells.filter("is_split").isEmpty():
            return materialize(reduce(DataFrame.unionByName, leaves), "cell-rows")
        members = _expand_to_next_level(joined.filter("is_split"), threshold)


def _merge_duplicate_columns(rows: DataFrame) -> DataFrame:
    """Merge columns that occur in the same set of rows into the first one, and drop those found in only one row.

    Each hot shingle has its own column, so without merging, the same cell split would be repeated many times.
    """
    zipped = F.posexplode(F.arrays_zip("columns", "weights")).alias("place", "entry")
    entries = (
        rows.select("doc_id", "size", "centre", zipped)
        .select("*", "entry.*")
        .drop("entry")
    )
    column_stats = entries.groupBy("columns", "weights").agg(
        F.bit_xor(F.xxhash64("doc_id")).alias("holders"),
        F.count("*").alias("rows"),
        F.sum("place").alias("places"),
    )
    merged = (
        column_stats.filter(F.col("rows") > 1)
        .groupBy("holders", "rows")
        .agg(
            F.min_by("columns", "places").alias("columns"),
            F.sum("weights").alias("weights"),
        )
    )
    deduped = lookup_join(
        entries.drop("weights"),
        materialize(merged.drop("holders", "rows"), "merged"),
        ["columns"],
        "inner",
    )
    return (
        deduped.withColumn(
            "remaining",
            F.sum("weights").over(
                Window.partitionBy("doc_id").orderBy(F.desc("place"))
            ),
        )
        .groupBy("doc_id", "size", "centre")
        .agg(
            F.sort_array(F.collect_list(F.struct("place", *_ENTRY_COLUMNS))).alias(
                "entries"
            )
        )
        .select(
            "doc_id",
            "size",
            "centre",
            *(F.col("entries")[name].alias(name) for name in _ENTRY_COLUMNS),
        )
    )


def _next_columns(threshold: Fraction) -> Column:
    """Return the columns at which a member has enough weight remaining to match a row of at least ``least_size``."""
    ratio = threshold / (1 + threshold)

    def can_reach_threshold(remaining: Column) -> Column:
        max_overlap = F.col("matched") + remaining
        size = F.col("size")
        meets_cell_bound = (
            max_overlap * ratio.denominator
            >= (size + F.col("least_size")) * ratio.numerator
        )
        return meets_cell_bound & (
            max_overlap * threshold.denominator >= size * threshold.numerator
        )

    return F.slice("columns", 1, F.size(F.filter("remaining", can_reach_threshold)))


def _expand_to_next_level(members: DataFrame, threshold: Fraction) -> DataFrame:
    """Explode members into their child cells, keeping the ``column`` split on and the entries after it."""
    return members.select(
        "*", F.posexplode(_next_columns(threshold)).alias("place", "column")
    ).select(
        "doc_id",
        "size",
        "centre",
        "column",
        F.xxhash64("cell", "column").alias("cell"),
        (F.col("matched") + F.get("weights", "place")).alias("matched"),
        *(
            F.slice(name, F.col("place") + 2, F.size(name)).alias(name)
            for name in _ENTRY_COLUMNS
        ),
    )


def _plan_cell_splits(
    members: DataFrame, threshold: Fraction, block_rows: int
) -> DataFrame:
    """Return each ``cell`` that has candidate pairs, with its ``rows``, ``least_size`` and ``is_split`` flag.

    A cell is not split if its sequence alone is enough for two rows to match, since they may share no further
    column, or if multiplying its blocks replicates fewer rows than splitting would.
    """
    group = F.coalesce("centre", "doc_id")
    ratio = 2 * threshold / (1 + threshold)
    row_count = F.col("rows")
    cell_stats = members.groupBy("cell").agg(
        F.count("*").alias("rows"),
        F.min("size").alias("least_size"),
        (F.min(group) < F.max(group)).alias("is_mixed"),
    )
    cells = materialize(cell_stats.filter("is_mixed").drop("is_mixed"), "cells")
    branch_counts = (
        lookup_join(members, cells.filter(row_count > block_rows), ["cell"], "inner")
        .filter(
            F.col("matched") * ratio.denominator < F.col("least_size") * ratio.numerator
        )
        .select("cell", "rows", F.explode(_next_columns(threshold)).alias("next"))
        .groupBy("cell", "rows", "next")
        .count()
    )
    fraction = F.col("count") / row_count
    within_limits = (F.max(fraction) <= _MAX_BRANCH_FRACTION) & (
        F.sum(fraction * fraction) <= _MAX_PAIR_RATIO
    )
    should_split = within_limits & (
        F.sum(fraction) <= F.ceil(F.first(row_count) / block_rows)
    )
    split_flags = branch_counts.groupBy("cell").agg(should_split.alias("is_split"))
    return materialize(
        cells.join(split_flags, "cell", "left").fillna({"is_split": False}), "verdicts"
    )


def _as_matrix_rows(members: DataFrame, block_rows: int) -> DataFrame:
    """Convert members to matrix rows. Only multi-block cells keep centres, rehashed so no block spans two cells."""
    keeps_centre = F.col("centre").isNotNull() & (F.col("rows") > block_rows)
    return members.select(
        "doc_id",
        "size",
        F.col("cell").alias("anchor"),
        F.when(keeps_centre, F.xxhash64("cell", "centre")).alias("centre"),
        F.array_prepend("columns", F.col("cell")).alias("columns"),
        F.array_prepend("weights", F.col("matched")).alias("weights"),
        F.array(F.col("matched") + F.zeroifnull(F.get("remaining", 0))).alias(
            "remaining"
        ),
        F.lit(1).alias("prefix"),
    )
