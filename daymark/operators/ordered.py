"""Skew-tolerant running aggregates over ordered groups.

A window function processes each group in one task, which fails when a single instrument holds a third of a ledger.
Non-skewed groups use a regular window, while rows with hot keys are range-partitioned into *blocks*.
Each block is aggregated independently and then merged with the carry-over aggregate of the preceding blocks.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from daymark.operators.skew import find_hot_keys
from daymark.storage.scratch import materialize


@dataclass(frozen=True)
class MergeableAggregate:
    """An aggregate that can be computed by merging partial results."""

    over_window: Callable[[Column], Column]
    over_block: Callable[[Column, Column], Column]
    chain: Callable[[Column, Column], Column]


SUM = MergeableAggregate(
    over_window=F.sum,
    over_block=lambda value, sort_key: F.sum(value),
    chain=lambda earlier, later: F.coalesce(earlier + later, earlier, later),
)
MIN = MergeableAggregate(
    over_window=F.min, over_block=lambda value, sort_key: F.min(value), chain=F.least
)
MAX = MergeableAggregate(
    over_window=F.max, over_block=lambda value, sort_key: F.max(value), chain=F.greatest
)
LAST_NON_NULL = MergeableAggregate(
    over_window=lambda value: F.last(value, ignorenulls=True),
    over_block=lambda value, sort_key: F.max_by(
        value, F.when(value.isNotNull(), sort_key)
    ),
    chain=lambda earlier, later: F.coalesce(later, earlier),
)


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by ``keys`` and sorted ascending by ``order``, which must be unique within a group."""

    keys: Sequence[str]
    order: Sequence[str]
    ordinary: DataFrame
    blocks: DataFrame | None = None
    block_count: int = 0
    is_one_block_per_task: bool = False

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        max_blocks: float = math.inf,
        max_group_rows: float = math.inf,
    ) -> OrderedGroups:
        """Detect hot keys and split their rows into blocks. A low ``max_group_rows`` skips the detection."""
        hot_keys = find_hot_keys(rows, keys, max_group_rows)
        if hot_keys is None:
            return cls(keys, order, rows)
        block_count = min(hot_keys.pieces, max_blocks)
        blocks = _range_partition_into_blocks(
            rows.filter(hot_keys.is_hot), [*keys, *order], block_count
        )
        return cls(keys, order, rows.filter(~hot_keys.is_hot), blocks, block_count)

    def preceding(
        self, aggregate: MergeableAggregate, **values: Column
    ) -> OrderedGroups:
        """Add columns aggregating each value over the group's preceding rows; null on its first row."""
        return self._running(aggregate, values, F.asc)

    def following_sum(self, **values: Column) -> OrderedGroups:
        """Add columns summing each value over the group's following rows; null on its last row."""
        return self._running(SUM, values, F.desc)

    def overall(self, aggregate: MergeableAggregate, **values: Column) -> OrderedGroups:
        """Add columns aggregating each value over the whole group."""
        non_skewed = self.ordinary.withColumns(
            {
                name: aggregate.over_window(value).over(_partition_window(self.keys))
                for name, value in values.items()
            }
        )
        if self.blocks is None:
            return replace(self, ordinary=non_skewed)
        with_totals = _join_carry_totals(
            self.blocks, self._totals(aggregate, self.keys, values), self.keys
        )
        blocks = with_totals.withColumns(
            {name: F.col("carry")[name] for name in values}
        ).drop("carry")
        return replace(self, ordinary=non_skewed, blocks=blocks)

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> OrderedGroups:
        """Apply a transformation that filters rows or adds columns."""
        blocks = None if self.blocks is None else func(self.blocks)
        return replace(self, ordinary=func(self.ordinary), blocks=blocks)

    def reorder(self, order: Sequence[str]) -> OrderedGroups:
        """Change the sort order. Non-skewed groups are sorted within their partitions, without a shuffle."""
        blocks = (
            None
            if self.blocks is None
            else _range_partition_into_blocks(
                self.blocks, [*self.keys, *order], self.block_count
            )
        )
        return replace(self, order=order, blocks=blocks, is_one_block_per_task=False)

    def rows(self) -> DataFrame:
        return (
            self.ordinary
            if self.blocks is None
            else self.ordinary.unionByName(self.blocks.drop("block"))
        )

    def _running(
        self,
        aggregate: MergeableAggregate,
        values: dict[str, Column],
        direction: Callable[[str], Column],
    ) -> OrderedGroups:
        def build_preceding_window(
            keys: Sequence[str], order: Sequence[str]
        ) -> WindowSpec:
            return (
                _partition_window(keys)
                .orderBy(*map(direction, order))
                .rowsBetween(Window.unboundedPreceding, -1)
            )

        group_window = build_preceding_window(self.keys, self.order)
        non_skewed = self.ordinary.withColumns(
            {
                name: aggregate.over_window(value).over(group_window)
                for name, value in values.items()
            }
        )
        if self.blocks is None:
            return replace(self, ordinary=non_skewed)

        block_key = [*self.keys, "block"]
        carry_window = build_preceding_window(self.keys, ["block"])
        block_window = build_preceding_window(block_key, self.order)
        carry_totals = self._totals(aggregate, block_key, values).withColumns(
            {
                name: aggregate.over_window(F.col(name)).over(carry_window)
                for name in values
            }
        )
        running_columns = {}
        for name, value in values.items():
            merged = aggregate.chain(
                F.col("carry")[name], aggregate.over_window(value).over(block_window)
            )
            running_columns[name] = merged.cast(
                non_skewed.schema[name].dataType.simpleString()
            )
        # Repartition explicitly, or Spark would coalesce highly compressible blocks into a single task.
        partitioned = (
            self.blocks
            if self.is_one_block_per_task
            else self.blocks.repartitionById(self.block_count, "block")
        )
        blocks = (
            _join_carry_totals(partitioned, carry_totals, block_key)
            .withColumns(running_columns)
            .drop("carry")
        )
        return replace(
            self, ordinary=non_skewed, blocks=blocks, is_one_block_per_task=True
        )

    def _totals(
        self,
        aggregate: MergeableAggregate,
        group_keys: Sequence[str],
        values: dict[str, Column],
    ) -> DataFrame:
        sort_key = F.struct(*self.order)
        totals = (
            aggregate.over_block(value, sort_key).alias(name)
            for name, value in values.items()
        )
        return self.blocks.groupBy(*group_keys).agg(*totals)


def _partition_window(keys: Sequence[str]) -> WindowSpec:
    # Spark sorts fastest on the leading column, so start with the last key, which has the highest cardinality.
    return Window.partitionBy(*reversed(keys))


def _join_carry_totals(
    blocks: DataFrame, totals: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Attach each row's totals as ``carry``, using a struct key to make the join null-safe.

    The broadcast has at most one total per block plus one per hot key, and the shuffle partition count bounds both.
    """
    join_key = F.struct(*keys)
    carry_totals = totals.select(
        join_key.alias("carry_key"),
        F.struct(*totals.drop(*keys).columns).alias("carry"),
    )
    return blocks.join(F.broadcast(carry_totals), join_key == F.col("carry_key")).drop(
        "carry_key"
    )


def _range_partition_into_blocks(
    rows: DataFrame, order: Sequence[str], block_count: int
) -> DataFrame:
    """Split rows into consecutive blocks of similar size. Range bounds are sampled, so the result is materialized."""
    partitioned = rows.repartitionByRange(block_count, *order).sortWithinPartitions(
        *order
    )
    return materialize(
        partitioned.withColumn("block", F.spark_partition_id()), "blocks"
    )
