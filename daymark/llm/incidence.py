"""Build a compressed document-shingle incidence matrix for similarity joins.

A shingle that occurs in only one document cannot contribute to an overlap, so it only counts towards the set size.
Shingles with identical posting lists, such as those of a shared passage, are merged into one *column* whose *weight*
is the number of merged shingles. This preserves overlaps and shrinks a typical row from hundreds of entries to a few.
Throughout this module, ``holders`` is the document frequency of a shingle or column.

Shingles and columns are identified by 64-bit hashes. For two sets of n shingles, the probability of a miscount
due to a hash collision is about n^2 / 2^64.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daymark.llm.arrays import (
    GOLDEN_GAMMA,
    find_sorted,
    hash_bucket,
    lengths_to_offsets,
    segment_ids,
    run_offsets,
    mix64,
    segment_sums,
)
from daymark.llm.parcels import (
    Buckets,
    bucket_count,
    packed,
    packed_gaps,
    packed_varints,
    pack_by_bucket,
    unpack_column,
    unpacked_gaps,
    unpacked_varints,
)
from daymark.llm.words import (
    TokenizedTexts,
    split_batches_by_bytes,
    window_hashes,
    window_starts,
)
from daymark.operators.skew import salted_join
from daymark.storage.scratch import materialize

# A shingle is hot if it alone would fill this fraction of a bucket, counting only the chunks in which it recurs.
_HOT_FRACTION = 1 / 8
_MIN_COPIES_IN_CHUNK = 3
# Maximum number of hot shingles sent to each task, at 16 bytes each. Any others are joined to their postings.
_SENT_HOT_SHINGLES = 2**20

# ``holders`` is only populated for postings of hot shingles.
_POSTINGS_SCHEMA = "bucket int, shingles binary, doc_ids binary, holders binary"

# A row's rarest entries vary the most between near-duplicates, so they are excluded from anchor selection.
_ANCHOR_FRACTION = 0.75


def shingle_sets(docs: DataFrame, width: int) -> DataFrame:
    """Materialize each ``doc_id`` with the ``size`` and 128-bit ``digest`` of its shingle set.

    The first row of each chunk also lists the chunk's frequent shingles in ``recurring``.
    """

    def summarize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches_by_bytes(batches):
            shingles, offsets = _distinct_shingles(chunk["text"], width)
            digest_parts = [
                segment_sums(values, offsets).view(np.int64)
                for values in (shingles, mix64(shingles))
            ]
            unique_shingles, counts = np.unique(shingles, return_counts=True)
            is_recurring = counts >= _MIN_COPIES_IN_CHUNK
            recurring = pa.StructArray.from_arrays(
                [unique_shingles[is_recurring].view(np.int64), counts[is_recurring]],
                ["shingle", "copies"],
            )
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "size": np.diff(offsets),
                    "digest": pa.StructArray.from_arrays(digest_parts, ["high", "low"]),
                    "recurring": pa.ListArray.from_arrays(
                        [0] + [len(recurring)] * len(chunk), recurring
                    ),
                }
            )

    schema = """doc_id bigint, size bigint, digest struct<high:bigint,low:bigint>,
        recurring array<struct<shingle:bigint,copies:bigint>>"""
    return materialize(docs.mapInArrow(summarize_batches, schema), "sets")


def incidence_rows(
    docs: DataFrame, sets: DataFrame, width: int, bucket_entries: int
) -> DataFrame:
    """Return a matrix row for each document that shares a shingle with another document.

    ``columns`` follow a global order, rarest first. ``weights`` is aligned with them, and ``remaining`` holds the
    suffix sums of the weights. ``anchor`` is a weighted MinHash, which near-duplicates tend to share, and
    ``commonness`` is the sum of the shingles' log document frequencies.
    """
    total_entries = sets.agg(F.sum("size")).first()[0] or 0
    num_buckets = bucket_count(docs.sparkSession, total_entries, bucket_entries)
    shingle_counts = (
        sets.select(F.inline("recurring"))
        .groupBy("shingle")
        .agg(F.sum("copies").alias("copies"))
    )
    hot_shingles = shingle_counts.filter(
        F.col("copies") >= bucket_entries * _HOT_FRACTION
    )
    top_shingles = (
        hot_shingles.orderBy(F.desc("copies")).limit(_SENT_HOT_SHINGLES).toArrow()
    )
    transposition = _Transposition(
        width,
        num_buckets,
        _HotShingles.of(top_shingles["shingle"], top_shingles["copies"]),
    )
    postings = docs.mapInArrow(transposition.post, _POSTINGS_SCHEMA)
    if len(top_shingles) == _SENT_HOT_SHINGLES:
        postings = transposition.spread_by_join(
            materialize(postings, "postings"), hot_shingles
        )
    entries = Buckets(postings, "bucket", num_buckets).apply(
        transposition.merge_columns,
        "bucket int, doc_ids binary, columns binary, holders binary, weights binary",
    )
    return Buckets(entries, "bucket", num_buckets).apply(
        _assemble_rows,
        """doc_id bigint, columns array<bigint>, weights array<bigint>, remaining array<bigint>,
        anchor bigint, commonness double""",
    )


def _distinct_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes and their offsets. Short texts are padded to one shingle."""
    words = TokenizedTexts.of(texts, fold_case=True)
    padding = np.where(words.counts > 0, np.maximum(width - words.counts, 0), 0)
    word_hashes = np.insert(words.hashes(), np.repeat(words.offsets[1:], padding), 0)
    shingles = window_hashes(word_hashes, width)[
        window_starts(lengths_to_offsets(words.counts + padding), width)
    ]
    offsets = lengths_to_offsets(np.maximum(words.counts + padding - width + 1, 0))
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    run_starts = run_offsets(shingles, segment_ids(offsets))[:-1]
    return shingles[run_starts], np.searchsorted(run_starts, offsets)


@dataclass(frozen=True)
class _HotShingles:
    """Sorted hashes of hot shingles, each with a lower bound on its document frequency."""

    shingles: np.ndarray
    holders: np.ndarray

    @classmethod
    def of(cls, shingles: pa.Array, holders: pa.Array) -> _HotShingles:
        unique_shingles, indices = np.unique(
            shingles.to_numpy().view(np.uint64), return_index=True
        )
        return cls(unique_shingles, holders.to_numpy()[indices])


@dataclass(frozen=True)
class _Transposition:
    """Builds an inverted index of shingles, then transposes it back into each document's matrix entries."""

    width: int
    buckets: int
    hot: _HotShingles

    def post(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches_by_bytes(batches):
            sorted_chunk = chunk.sort_by("doc_id")
            shingles, offsets = _distinct_shingles(sorted_chunk["text"], self.width)
            yield from self._route(
                shingles,
                np.repeat(sorted_chunk["doc_id"].to_numpy(), np.diff(offsets)),
                self.hot,
            )

    def spread_by_join(self, postings: DataFrame, hot_shingles: DataFrame) -> DataFrame:
        """Redistribute the postings of hot shingles using a join on the bucket.

        Each packed row receives only the few hot shingles in its bucket, so their total number is not limited.
        """

        def reroute_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                hot_lookup = _HotShingles.of(*batch["hot"].flatten().flatten())
                yield from self._route(
                    unpack_column(batch["shingles"], np.uint64),
                    unpacked_gaps(batch["doc_ids"]),
                    hot_lookup,
                )

        bucket = (
            F.shiftright(F.shiftrightunsigned("shingle", 32) * self.buckets, 32)
            .cast("int")
            .alias("bucket")
        )
        hot_by_bucket = hot_shingles.groupBy(bucket).agg(
            F.collect_list(F.struct("shingle", "copies")).alias("hot")
        )
        is_redistributed = F.length("holders") > 0
        joined = salted_join(
            postings.filter(~is_redistributed), hot_by_bucket, ["bucket"]
        )
        return postings.filter(is_redistributed).union(
            joined.mapInArrow(reroute_batches, _POSTINGS_SCHEMA)
        )

    def _route(
        self, shingles: np.ndarray, doc_ids: np.ndarray, hot_lookup: _HotShingles
    ) -> Iterator[pa.RecordBatch]:
        """Bucket postings by shingle hash. Hot shingles are bucketed by document ID instead, to avoid skew."""
        hot_indices, lookup_indices = find_sorted(hot_lookup.shingles, shingles)
        cold_indices = np.delete(np.arange(len(shingles)), hot_indices)
        for indices, hashes, holders in (
            (
                cold_indices,
                shingles[cold_indices],
                (_pack_empty_segments, cold_indices),
            ),
            (
                hot_indices,
                _id_hashes(doc_ids[hot_indices]),
                (packed_varints, hot_lookup.holders[lookup_indices]),
            ),
        ):
            payload = dict(
                shingles=(packed, shingles[indices]),
                doc_ids=(packed_gaps, doc_ids[indices]),
            )
            yield pack_by_bucket(
                hash_bucket(hashes, self.buckets), **payload, holders=holders
            )

    def merge_columns(self, postings: pa.Table) -> pa.Table:
        """Merge shared shingles into columns keyed by a hash of their posting list.

        Hot shingles keep their own hash as the key, because their postings are split across buckets.
        """
        is_hot = pc.greater(pc.binary_length(postings["holders"]), 0)
        hot_first = pa.concat_tables(
            [postings.filter(is_hot), postings.filter(pc.invert(is_hot))]
        )
        shingles = unpack_column(hot_first["shingles"], np.uint64)
        hot_freqs = unpacked_varints(hot_first["holders"])
        order = np.argsort(shingles)
        shingles = shingles[order]
        doc_ids = unpacked_gaps(hot_first["doc_ids"])[order]
        offsets = run_offsets(shingles)
        columns = mix64(segment_sums(_id_hashes(doc_ids), offsets))
        doc_freqs = np.diff(offsets)
        hot_indices = np.flatnonzero(order[offsets[:-1]] < len(hot_freqs))
        columns[hot_indices], doc_freqs[hot_indices] = (
            shingles[offsets[hot_indices]],
            hot_freqs[order[offsets[hot_indices]]],
        )

        shingle_indices = segment_ids(offsets)
        is_shared = doc_freqs[shingle_indices] > 1
        shared_indices = shingle_indices[is_shared]
        doc_ids, columns, doc_freqs, weights = _sum_entry_weights(
            doc_ids[is_shared],
            columns[shared_indices],
            doc_freqs[shared_indices],
            np.ones(len(shared_indices), np.int64),
        )
        entries = pack_by_bucket(
            hash_bucket(_id_hashes(doc_ids), self.buckets),
            doc_ids=(packed_gaps, doc_ids),
            columns=(packed, columns),
            holders=(packed_varints, doc_freqs),
            weights=(packed_varints, weights),
        )
        return pa.table(entries)


def _pack_empty_segments(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return packed(values[:0], np.zeros_like(offsets))


def _id_hashes(doc_ids: np.ndarray) -> np.ndarray:
    return mix64(doc_ids.view(np.uint64) + GOLDEN_GAMMA)


def _sum_entry_weights(
    doc_ids: np.ndarray, columns: np.ndarray, holders: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Sum weights per document and column. Results are sorted by document, then by ascending document frequency."""
    order = np.lexsort((columns, holders, doc_ids))
    offsets = run_offsets(doc_ids[order], columns[order])
    first_indices = order[offsets[:-1]]
    weights = segment_sums(weights[order], offsets)
    return (
        doc_ids[first_indices],
        columns[first_indices],
        holders[first_indices],
        weights,
    )


def _assemble_rows(packed_entries: pa.Table) -> pa.Table:
    doc_ids, columns, doc_freqs, weights = _sum_entry_weights(
        unpacked_gaps(packed_entries["doc_ids"]),
        unpack_column(packed_entries["columns"], np.int64),
        unpacked_varints(packed_entries["holders"]),
        unpacked_varints(packed_entries["weights"]),
    )
    offsets = run_offsets(doc_ids)
    row_indices = segment_ids(offsets)
    cumulative_weights = lengths_to_offsets(weights)
    remaining = cumulative_weights[offsets[row_indices + 1]] - cumulative_weights[:-1]

    minhash_keys = -np.log((mix64(columns) + 1.0) / 2.0**64) / weights
    minhash_keys[
        remaining - weights >= _ANCHOR_FRACTION * remaining[offsets[row_indices]]
    ] = np.inf
    return pa.table(
        {
            "doc_id": doc_ids[offsets[:-1]],
            "columns": pa.ListArray.from_arrays(offsets, columns),
            "weights": pa.ListArray.from_arrays(offsets, weights),
            "remaining": pa.ListArray.from_arrays(offsets, remaining),
            "anchor": columns[np.lexsort((minhash_keys, row_indices))[offsets[:-1]]],
            "commonness": np.bincount(row_indices, weights * np.log(doc_freqs)),
        }
    )
