"""Remove duplicate passages from a corpus, using a count-min sketch as a prefilter.

Texts are shuffled once into partitions (*parts*) of a few megabytes, and each is processed in three passes:

1. Sketch its windows. The corpus-wide sketch is split by hash range into *shards*, each merged by one task, so it
   scales with the corpus and is never broadcast. A shard returns one bit per window, flagging candidate duplicates.
2. Send the 128-bit digests of only those candidates for exact grouping. The sketch can only overestimate,
   so there are no false negatives, and the grouping clears the bits of the false positives.
3. Remove the words covered by the confirmed duplicate windows.

Both lookups go through ``relays``, which pre-aggregate identical windows. This keeps shuffle rows densely packed as
the corpus grows, and a passage shared by millions of documents costs a task at most one entry from each of its few
senders.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daymark.llm.arrays import coverage_mask, hash_bucket, mix64, segment_sums
from daymark.llm.documents import deduplicate_by_id
from daymark.llm.parcels import Buckets, bucket_count
from daymark.llm.relays import (
    REQUEST_SCHEMA,
    REPEATED,
    DigestLookup,
    DigestCounts,
    group_digests,
    verdicts,
)
from daymark.llm.words import SPANS_TYPE, TokenizedTexts, window_hashes, window_starts

_PARTS_PER_SHARD = 2

# Number of digest bits used as a window's sketch key, following the bits that select its shard.
_KEY_BITS = 32


@dataclass(frozen=True)
class CountMinConfig:
    """Dimensions of one count-min sketch shard: ``depth`` rows of ``width`` counters."""

    width: int = 2**23
    depth: int = 3

    def estimate(self, keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Merge sparse sketches, given as keys and counts, and estimate the total count of each key."""
        estimates = np.full(len(keys), np.iinfo(np.uint32).max, np.uint32)
        for row in range(self.depth):
            buckets = hash_bucket(
                mix64(keys.astype(np.uint64) + np.uint64(row << 32)), self.width
            )
            counters = np.zeros(self.width, np.uint32)
            np.add.at(counters, buckets, counts.astype(np.uint32))
            np.minimum(estimates, counters[buckets], out=estimates)
        return estimates


def remove_repeated_passages(
    docs: DataFrame,
    window: int = 35,
    sketch: CountMinConfig = CountMinConfig(),
    part_bytes: int = 2**22,
    fan_out: int = 2**12,
) -> DataFrame:
    """Return each document's ``doc_id``, deduplicated ``text``, ``n_words``, ``n_removed`` and ``removed`` spans.

    A word is removed if it belongs to a sequence of ``window`` words that also occurs elsewhere, in the same document
    or another; every occurrence is removed. Remaining words are joined by single spaces. A null or empty text has no
    words and yields an empty string. Missing and duplicate ids are handled as in ``deduplicate_by_id``; other columns
    are ignored. ``sketch``, ``part_bytes`` and ``fan_out`` trade memory against shuffle size and never change the
    result. With the defaults, relays are used from 32 GiB of text, and one relay level handles up to 128 TiB. A text
    larger than a partition is still processed whole, and empty input gives empty output.
    """
    docs = deduplicate_by_id(docs, "text")
    total_bytes = (
        docs.agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 1)).first()[0]
        or 0
    )
    num_parts = bucket_count(docs.sparkSession, total_bytes, part_bytes)
    num_shards = bucket_count(
        docs.sparkSession, total_bytes, part_bytes * _PARTS_PER_SHARD
    )
    text_buckets = Buckets(
        docs.withColumn("part", F.pmod(F.hash("doc_id"), F.lit(num_parts))),
        "part",
        num_parts,
    )
    passes = _DedupPasses(
        window,
        _build_sketch_query(num_shards, fan_out, sketch),
        DigestLookup(num_shards, fan_out, _exact_duplicate_mask),
    )

    estimates_df = passes.estimation.answers(
        text_buckets.apply(passes.sketch_part, REQUEST_SCHEMA)
    )
    candidates_df = text_buckets.apply_with(
        Buckets(estimates_df, "sender", num_parts),
        passes.digest_suspects,
        REQUEST_SCHEMA,
    )
    confirmed_df = passes.grouping.answers(candidates_df)
    output_schema = f"doc_id {dict(docs.dtypes)['doc_id']}, text string, n_words bigint, n_removed bigint, removed {SPANS_TYPE}"
    return text_buckets.apply_with(
        Buckets(confirmed_df, "sender", num_parts), passes.cut, output_schema
    )


def _build_sketch_query(
    num_shards: int, fan_out: int, sketch: CountMinConfig
) -> DigestLookup:
    prefix_bits = _KEY_BITS + (num_shards - 1).bit_length()

    def merge_sketches(digest_counts: DigestCounts) -> np.ndarray:
        keys = (digest_counts.high >> np.uint64(64 - prefix_bits)).astype(np.uint32)
        return sketch.estimate(keys, digest_counts.counts) >= REPEATED

    return DigestLookup(num_shards, fan_out, merge_sketches, prefix_bits)


def _exact_duplicate_mask(digest_counts: DigestCounts) -> np.ndarray:
    totals, group_indices = digest_counts.summed()
    return totals.counts[group_indices] >= REPEATED


@dataclass(frozen=True)
class _WindowIndex:
    """A partition's distinct windows, sorted by digest. ``offsets`` delimits each window's positions in ``starts``."""

    words: TokenizedTexts
    tally: DigestCounts
    starts: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, part: pa.Table, width: int) -> _WindowIndex:
        words = TokenizedTexts.of(part["text"])
        starts = window_starts(words.offsets, width)
        high, low = (
            window_hashes(words.hashes(seed), width)[starts] for seed in (0, 1)
        )
        order, offsets = group_digests(high, low)
        first_indices = order[offsets[:-1]]
        counts = np.minimum(np.diff(offsets), REPEATED).astype(np.uint8)
        return cls(
            words,
            DigestCounts(high[first_indices], low[first_indices], counts),
            starts[order],
            offsets,
        )


@dataclass(frozen=True)
class _DedupPasses:
    """The three deduplication passes applied to each partition."""

    window: int
    estimation: DigestLookup
    grouping: DigestLookup

    def sketch_part(self, part: pa.Table) -> pa.Table:
        """Build the partition's sparse sketch: counts by the keys that select their counters."""
        return self.estimation.questions(
            part["part"][0].as_py(), _WindowIndex.of(part, self.window).tally
        )

    def digest_suspects(self, part: pa.Table, responses: pa.Table) -> pa.Table:
        return self.grouping.questions(
            part["part"][0].as_py(),
            _WindowIndex.of(part, self.window).tally,
            verdicts(responses),
        )

    def cut(self, part: pa.Table, responses: pa.Table) -> pa.Table:
        window_index = _WindowIndex.of(part, self.window)
        words = window_index.words
        starts = window_index.starts[
            np.repeat(verdicts(responses), np.diff(window_index.offsets))
        ]
        is_removed = coverage_mask(starts, starts + self.window, len(words))
        return pa.table(
            {
                "doc_id": part["doc_id"],
                "text": _join_kept_words(words, ~is_removed),
                "n_words": words.counts,
                "n_removed": segment_sums(is_removed, words.offsets),
                "removed": words.spans(is_removed),
            }
        )


def _join_kept_words(words: TokenizedTexts, keep_mask: np.ndarray) -> pa.Array:
    """Join the retained words of each text with single spaces."""
    texts = []
    for word_offset, spans in zip(words.offsets, words.spans(keep_mask).to_pylist()):
        segments = (
            words.data[
                words.starts[word_offset + span["start"]] : words.ends[
                    word_offset + span["end"] - 1
                ]
            ]
            for span in spans
        )
        texts.append(b" ".join(b" ".join(segments).split()))
    return pa.array(texts, pa.binary()).view(pa.string())
