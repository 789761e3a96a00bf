"""Find duplicate digests in a corpus, with bounded fan-in and fan-out per task.

The corpus is split into *partitions*, and digests are range-partitioned into *shards*. In an all-to-all shuffle,
both counts would grow with the corpus until each row held a single digest, and a digest present in every partition
would become a hot key. Requests are therefore routed through a butterfly network. Each *relay* receives one range
from a few senders, sums the counts per digest and forwards requests to a few narrower ranges. Responses, one bit
per digest, follow the same path in reverse.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from daymark.llm.arrays import (
    hash_bucket,
    lengths_to_offsets,
    segment_ids,
    run_offsets,
    segment_sums,
)
from daymark.llm.parcels import (
    Buckets,
    packed,
    packed_gaps,
    unpack_column,
    unpacked_gaps,
)

# Counts are capped at this value, since they only need to distinguish unique digests from duplicates.
REPEATED = 2

# Each row covers a contiguous run of the sender's digests. A request flags the digests to look up, and the response
# clears the flags of those that are not duplicates.
_ROUTING_COLUMNS = ["sender", "receiver", "digests"]
_RESPONSE_SCHEMA = "sender int, receiver int, digests bigint, flags binary"
REQUEST_SCHEMA = f"{_RESPONSE_SCHEMA}, high binary, low binary, counts binary"


@dataclass(frozen=True)
class DigestCounts:
    """Digests, split into high and low 64-bit halves, with their occurrence counts."""

    high: np.ndarray
    low: np.ndarray
    counts: np.ndarray

    def summed(self) -> tuple[DigestCounts, np.ndarray]:
        """Return the sorted distinct digests with their capped totals, and each input digest's index among them."""
        order, offsets = group_digests(self.high, self.low)
        unique_indexes = order[offsets[:-1]]
        inverse = np.empty_like(order)
        inverse[order] = segment_ids(offsets)
        totals = np.minimum(segment_sums(self.counts[order], offsets), REPEATED).astype(
            np.uint8
        )
        return (
            DigestCounts(self.high[unique_indexes], self.low[unique_indexes], totals),
            inverse,
        )


@dataclass(frozen=True)
class DigestLookup:
    """One request/response round trip to the shards. Sends only a digest's leading ``bits``: 32 to 64, or all 128.

    ``judge`` flags the duplicates among the digests that reach a shard. Each partition or relay sends at most
    ``fan_out`` rows. Up to that many shards are queried directly, and each further power of it adds one relay level.
    """

    shards: int
    fan_out: int
    judge: Callable[[DigestCounts], np.ndarray]
    bits: int = 128

    def questions(
        self, partition_id: int, digests: DigestCounts, mask: np.ndarray | None = None
    ) -> pa.Table:
        """Build the request rows for a partition's sorted, distinct digests, optionally filtered by ``mask``."""
        return self._sent(partition_id, self._strides()[0], digests, mask)

    def answers(self, requests: DataFrame) -> DataFrame:
        """Return one response row per request. Use ``verdicts`` to decode the responses for a single ``sender``."""
        return self._answers(requests, *self._strides())

    def _strides(self) -> list[int]:
        """Return each hop's stride: the number of shards in a range, which is also its number of receivers."""
        if self.fan_out < 2:
            raise ValueError(f"expected a fan-out of at least 2; got {self.fan_out}")
        hops = next(hops for hops in count(1) if self.fan_out**hops >= self.shards)
        radix = next(radix for radix in count(1) if radix**hops >= self.shards)
        return [radix**hop for hop in reversed(range(hops))]

    def _answers(
        self, requests: DataFrame, stride: int, *remaining_strides: int
    ) -> DataFrame:
        num_receivers = math.ceil(self.shards / stride) * stride
        request_buckets = Buckets(requests, "receiver", num_receivers)
        if not remaining_strides:
            return request_buckets.apply(self._judged, _RESPONSE_SCHEMA)
        forwarded = request_buckets.apply(
            partial(self._passed_on, remaining_strides[0]), REQUEST_SCHEMA
        )
        response_buckets = Buckets(
            self._answers(forwarded, *remaining_strides), "sender", num_receivers
        )
        return request_buckets.apply_with(
            response_buckets, self._passed_back, _RESPONSE_SCHEMA
        )

    def _judged(self, requests: pa.Table) -> pa.Table:
        return _build_responses(requests, self.judge(self._received(requests)))

    def _passed_on(self, stride: int, requests: pa.Table) -> pa.Table:
        return self._sent(
            requests["receiver"][0].as_py(),
            stride,
            self._received(requests).summed()[0],
        )

    def _passed_back(self, requests: pa.Table, responses: pa.Table) -> pa.Table:
        return _build_responses(
            requests, verdicts(responses)[self._received(requests).summed()[1]]
        )

    @property
    def _unsent_bits(self) -> np.uint64:
        return np.uint64(max(64 - self.bits, 0))

    def _sent(
        self,
        sender: int,
        stride: int,
        digests: DigestCounts,
        mask: np.ndarray | None = None,
    ) -> pa.Table:
        mask = np.ones(len(digests.high), bool) if mask is None else mask
        range_ids = hash_bucket(digests.high, self.shards).astype(np.int32) // stride
        offsets = run_offsets(range_ids)
        request_offsets = lengths_to_offsets(segment_sums(mask, offsets))
        return pa.table(
            {
                "sender": np.full(len(offsets) - 1, sender, np.int32),
                "receiver": range_ids[offsets[:-1]] * stride + sender % stride,
                "digests": np.diff(offsets),
                "flags": _pack_bitmaps(mask, offsets),
                "high": packed_gaps(
                    (digests.high[mask] >> self._unsent_bits).view(np.int64),
                    request_offsets,
                ),
                "low": (
                    packed(digests.low[mask], request_offsets)
                    if self.bits > 64
                    else pa.nulls(len(request_offsets) - 1, pa.binary())
                ),
                "counts": packed(digests.counts[mask], request_offsets),
            }
        )

    def _received(self, requests: pa.Table) -> DigestCounts:
        high = unpacked_gaps(requests["high"]).view(np.uint64) << self._unsent_bits
        low = (
            unpack_column(requests["low"], np.uint64)
            if self.bits > 64
            else np.zeros_like(high)
        )
        return DigestCounts(high, low, unpack_column(requests["counts"], np.uint8))


def verdicts(responses: pa.Table) -> np.ndarray:
    """Return a boolean mask over a sender's digests, in order, marking those requested and found to be duplicates."""
    return _unpack_flags(responses.sort_by("receiver"))


def group_digests(high: np.ndarray, low: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indexes that sort the digests and the offsets of each run of equal digests in that order."""
    order = np.argsort(high)
    sorted_high = high[order]
    offsets = run_offsets(sorted_high, low[order])
    if len(offsets) > len(run_offsets(sorted_high)):
        # Distinct digests collide on the high half, so fall back to the slower sort on both halves.
        order = np.lexsort((low, high))
        offsets = run_offsets(sorted_high, low[order])
    return order, offsets


def _build_responses(requests: pa.Table, is_duplicate: np.ndarray) -> pa.Table:
    flags = _unpack_flags(requests)
    flags[np.flatnonzero(flags)] = is_duplicate
    bitmaps = _pack_bitmaps(flags, lengths_to_offsets(requests["digests"].to_numpy()))
    return requests.select(_ROUTING_COLUMNS).append_column("flags", bitmaps)


def _pack_bitmaps(flags: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.array(
        [np.packbits(flags[start:end]).tobytes() for start, end in pairwise(offsets)],
        pa.binary(),
    )


def _unpack_flags(table: pa.Table) -> np.ndarray:
    bitmaps = zip(table["flags"].to_pylist(), table["digests"].to_pylist())
    bits = [
        np.unpackbits(np.frombuffer(bitmap, np.uint8), count=length)
        for bitmap, length in bitmaps
    ]
    return np.concatenate([np.zeros(0, np.uint8), *bits]).view(bool)
