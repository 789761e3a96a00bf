"""Shards that follow a Hilbert curve through several metadata columns. Built-in functions only.

Neighbours on the curve are close in every dimension. A shard is one run of the curve, so it covers a small
box of values, and a reader that filters on any of the columns can skip most files by their statistics.
"""

from collections.abc import Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daymark.llm.documents import bind
from daymark.llm.ordering import with_position, with_weighted_position
from daymark.runtime import run_concurrently, get_shuffle_partitions

_MAX_CURVE_BITS = 62


def assign_shards(
    docs: DataFrame, dimensions: Sequence[str], shards: int, bits: int = 6
) -> DataFrame:
    """All rows and columns, with ``curve_index``, ``shard`` and the ``slot`` in it; counts differ by one at most.

    Each dimension, of any sortable type, is cut into ``2**bits`` cells by its exact quantiles; null is the lowest
    value. Rows in one cell are ordered by ``doc_id``, nulls first, and then by a hash of their content, so a hot
    source or cell just fills several shards. Repeated rows each get a slot. Input columns that have the name of
    an added column are replaced. Values of any length are carried unchanged, and no rows give none.
    """
    if shards < 1 or not 0 < bits * len(dimensions) <= _MAX_CURVE_BITS:
        raise ValueError(
            f"expected at least one shard and 1 to {_MAX_CURVE_BITS} bits over all dimensions"
        )
    total = docs.count()
    quantisers = (
        lambda name=name: _range_bucket_id(docs, name, total, 2**bits)
        for name in dimensions
    )
    cells = run_concurrently(docs.sparkSession, *quantisers)
    carried = F.struct(
        *(
            docs[f"`{name}`"]
            for name in docs.drop("curve_index", "shard", "slot").columns
        )
    )
    indexed = docs.select(
        carried.alias("row"), hilbert_index(cells, bits).alias("curve_index")
    )
    placed = with_position(
        indexed, "curve_index", "row.doc_id", F.xxhash64(F.col("row").cast("string"))
    )

    shard = _integer_divide(F.col("position") * shards, max(total, 1))
    first_position = _integer_divide(shard * total + shards - 1, shards)
    slot = F.col("position") - first_position
    return placed.select(
        "row.*", "curve_index", shard.cast("int").alias("shard"), slot.alias("slot")
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write a new folder with a subfolder per shard, in slot order. A large shard takes several tasks and files."""
    ranged = sharded.repartitionByRange(
        get_shuffle_partitions(sharded.sparkSession), "shard", "slot"
    )
    ranged.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def hilbert_index(cells: Sequence[Column], bits: int) -> Column:
    """The position on the Hilbert curve of a point with coordinates below ``2**bits`` (Skilling, 2004)."""
    axes = len(cells)
    steps = F.transform(
        F.sequence(F.lit(0), F.lit(axes * bits - 1)),
        lambda step: F.struct(
            (step % axes).alias("axis"),
            F.call_function(
                "shiftright",
                F.lit(2 ** (bits - 1)),
                _integer_divide(step, axes).cast("int"),
            ).alias("bit"),
        ),
    )

    def has_bit(point: Column, step: Column) -> Column:
        return point[step["axis"]].bitwiseAND(step["bit"]) != 0

    def turn(point: Column, step: Column) -> Column:
        """Invert the lower bits of the first axis, or exchange them with those of the step's axis."""
        lower = step["bit"] - 1
        differing = point[0].bitwiseXOR(point[step["axis"]]).bitwiseAND(lower)
        return F.transform(
            point,
            lambda value, axis: value.bitwiseXOR(
                F.when(has_bit(point, step), F.when(axis == 0, lower).otherwise(0))
                .when((axis == 0) | (axis == step["axis"]), differing)
                .otherwise(0)
            ),
        )

    def interleave(point: Column) -> Column:
        zero = F.lit(0).cast("bigint")
        return F.aggregate(
            steps,
            zero,
            lambda code, step: code * 2 + has_bit(point, step).cast("bigint"),
        )

    gray_code = bind(
        F.aggregate(steps, F.array(*cells).cast("array<bigint>"), turn), interleave
    )
    shifts = F.lit([2**power for power in range(_MAX_CURVE_BITS.bit_length())])
    return F.aggregate(
        shifts,
        gray_code,
        lambda code, shift: code.bitwiseXOR(F.call_function("shiftright", code, shift)),
    )


def _range_bucket_id(docs: DataFrame, name: str, total: int, cells: int) -> Column:
    """A value's cell: how far through the sorted rows its middle lies. One bound per cell is collected."""
    counts = docs.groupBy(F.col(name).alias("value")).agg(F.count("*").alias("rows"))
    placed = with_weighted_position(counts, "rows", "value").filter(
        F.col("value").isNotNull()
    )
    cell = _integer_divide(
        (F.col("position") * 2 + F.col("rows")) * cells, 2 * max(total, 1)
    )
    bounds = placed.groupBy(cell.alias("cell")).agg(F.min("value")).collect()
    return _binary_search_bucket(F.col(name), [(0, None), *sorted(bounds)])


def _binary_search_bucket(value: Column, bounds: list[tuple[int, Any]]) -> Column:
    """A binary search for the last cell whose least value is at most ``value``. Null gets the first cell."""
    if len(bounds) == 1:
        return F.lit(bounds[0][0])
    middle = len(bounds) // 2
    is_upper = value >= F.lit(bounds[middle][1])
    return F.when(is_upper, _binary_search_bucket(value, bounds[middle:])).otherwise(
        _binary_search_bucket(value, bounds[:middle])
    )


def _integer_divide(dividend: Column, divisor: int) -> Column:
    return F.call_function("div", dividend, F.lit(divisor))
