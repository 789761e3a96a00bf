"""Pack per-word numeric values into binary columns to reduce shuffle size.

A shuffled row costs several times the eight bytes of a hash, so each task emits a single row per *bucket*,
with all of its values for that bucket packed into binary columns.

As the bucket count grows, each row has less redundancy and compresses worse. Counts are therefore encoded as
*varints* (seven bits per byte) and sorted ids as delta-encoded varints, which stay small at any scale.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from daymark.llm.arrays import lengths_to_offsets, run_offsets
from daymark.runtime import get_shuffle_partitions

Packer = Callable[[np.ndarray, np.ndarray], pa.Array]

# The varint continuation bit and the number of payload bits per byte.
_MORE, _DIGIT_BITS = 0x80, 7


def bucket_count(spark: SparkSession, total: int, per_bucket: int) -> int:
    """Choose a bucket count so that each fits in task memory, every core gets one and all tasks get the same number."""
    min_buckets = max(
        math.ceil(total / per_bucket), spark.sparkContext.defaultParallelism
    )
    num_tasks = min(min_buckets, get_shuffle_partitions(spark))
    return math.ceil(min_buckets / num_tasks) * num_tasks


class Buckets:
    """Rows grouped by a bucket id below ``count``. Buckets go to tasks round-robin, for less skew than hashing."""

    def __init__(self, rows: DataFrame, bucket_col: str, count: int):
        self._groups = rows.repartitionById(
            min(count, get_shuffle_partitions(rows.sparkSession)), bucket_col
        ).groupBy(bucket_col)

    def apply(self, func: Callable[[pa.Table], pa.Table], schema: str) -> DataFrame:
        return self._groups.applyInArrow(lambda bucket: func(bucket), schema)

    def apply_with(
        self,
        other: Buckets,
        func: Callable[[pa.Table, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Cogroup with ``other`` by bucket id and apply ``func`` to each pair. Either side may be empty."""
        return self._groups.cogroup(other._groups).applyInArrow(
            lambda left, right: func(left, right), schema
        )


def packed(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each segment of ``values`` into one binary value."""
    byte_offsets = pa.py_buffer((offsets * values.itemsize).astype(np.int32))
    return pa.Array.from_buffers(
        pa.binary(),
        len(offsets) - 1,
        [None, byte_offsets, pa.py_buffer(values.tobytes())],
    )


def unpack_column(column: pa.ChunkedArray, dtype: type) -> np.ndarray:
    """Unpack a binary column into a flat numeric array, in row order."""
    return np.frombuffer(b"".join(column.to_pylist()), dtype)


def packed_varints(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Like ``packed``, but encode 64-bit integers as varints: one byte for 0 to 127, and at most ten bytes."""
    remaining = values.view(np.uint64)
    lengths = np.ones(len(values), np.int64)
    for bits in range(
        _DIGIT_BITS, int(remaining.max(initial=0)).bit_length(), _DIGIT_BITS
    ):
        lengths += remaining >= np.uint64(1 << bits)
    starts = lengths_to_offsets(lengths)
    encoded = np.empty(starts[-1], np.uint8)
    positions = starts[:-1]
    while len(remaining):
        has_more = remaining >= _MORE
        encoded[positions] = remaining.astype(np.uint8) | has_more * np.uint8(_MORE)
        remaining = remaining[has_more] >> np.uint64(_DIGIT_BITS)
        positions = positions[has_more] + 1
    return packed(encoded, starts[offsets])


def unpacked_varints(column: pa.ChunkedArray) -> np.ndarray:
    return _decode_varints(column)[0]


def packed_gaps(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Delta-encode each segment of ``ids`` as varints. Any order round-trips, but ascending is the most compact."""
    deltas = np.diff(ids, prepend=0)
    segment_starts = offsets[:-1][np.diff(offsets) > 0]
    deltas[segment_starts] = ids[segment_starts]
    return packed_varints(deltas, offsets)


def unpacked_gaps(column: pa.ChunkedArray) -> np.ndarray:
    deltas, offsets = _decode_varints(column)
    prefix_sums = lengths_to_offsets(deltas)
    return prefix_sums[1:] - np.repeat(prefix_sums[offsets[:-1]], np.diff(offsets))


def pack_by_bucket(
    buckets: np.ndarray, **columns: tuple[Packer, np.ndarray]
) -> pa.RecordBatch:
    """Return one row per non-empty ``bucket``, encoding each column's values with its packer in their input order."""
    order = np.argsort(buckets, kind="stable")
    offsets = run_offsets(buckets[order])
    packed_columns = {
        name: pack(values[order], offsets) for name, (pack, values) in columns.items()
    }
    return pa.record_batch(
        {"bucket": buckets[order[offsets[:-1]]].astype(np.int32), **packed_columns}
    )


def _decode_varints(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Decode a varint column into a flat array of values and each row's offsets into it."""
    encoded = unpack_column(column, np.uint8)
    starts = np.append(0, np.flatnonzero(encoded < _MORE) + 1)
    values = (encoded[starts[:-1]] % _MORE).astype(np.uint64)
    byte_index = 0
    pending = np.flatnonzero(np.diff(starts) > 1)
    while len(pending):
        byte_index += 1
        next_bytes = encoded[starts[pending] + byte_index]
        values[pending] |= (next_bytes % _MORE).astype(np.uint64) << np.uint64(
            _DIGIT_BITS * byte_index
        )
        pending = pending[next_bytes >= _MORE]
    return values.view(np.int64), np.searchsorted(
        starts, lengths_to_offsets(pc.binary_length(column).to_numpy())
    )
