"""Detect benchmark contamination in a corpus, so that a model is not evaluated on its training data.

The three stages of a Wu-Manber search are distributed so that the corpus is scanned once, regardless of benchmark size:

1. Build: tasks add the benchmark patterns to shift tables, which are then merged. Only these size-bounded tables
   are broadcast to the executors.
2. Scan: each task scans its own documents and emits the few candidate windows that the tables cannot rule out.
3. Verify: candidates are joined to the patterns in the same suffix-hash bucket and compared word for word.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daymark.llm.arrays import coverage_mask, lengths_to_offsets, segment_ids
from daymark.llm.documents import bind, deduplicate_by_id
from daymark.llm.parcels import Buckets, packed, unpack_column
from daymark.llm.words import (
    SPANS_TYPE,
    TokenizedTexts,
    split_batches_by_bytes,
    window_starts,
)
from daymark.llm.wu_manber import WuManberTables, bucket_keys
from daymark.operators.skew import two_sided_salted_join, lookup_join, salted_join
from daymark.storage.scratch import materialize

# Every non-alphanumeric ASCII character is a word separator.
_SEPARATORS = bytes(
    code for code in range(128) if chr(code) not in string.ascii_letters + string.digits
)

_WINDOW_SCHEMA = "start bigint, end bigint, bucket bigint, words binary"
_PATTERN_KEY = ["bucket", "words"]
_WINDOWS_PER_BATCH = 2**16

# Each build task fills full-size tables. These are merged in _MAX_BUILD_TASKS separate segments,
# so no task holds more than one set of tables in memory.
_MAX_BUILD_TASKS = 32
_WORDS_PER_BUILDER = 2**19


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_size: int = 13,
    min_hit_percent: int = 5,
    table_bytes: int = 2**27,
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_hit``, ``hits`` (spans), ``item_ids`` and ``contaminated`` per document.

    Words are runs of letters, digits and non-ASCII characters, with A-Z lowercased. The patterns are all n-grams of
    ``window_size`` words in a benchmark item, or the entire item if it is shorter. A word is a hit if a pattern match
    covers it. A document is contaminated if it has hits and they make up at least ``min_hit_percent`` of its words.
    ``item_ids`` lists the distinct ids of the matching items, sorted as strings.

    Null and empty texts have no words in either input. An item with a null id produces hits but is not listed, and
    duplicate item ids are listed once. Null and duplicate document ids are handled by ``deduplicate_by_id``, and other
    columns are ignored. ``table_bytes`` limits the broadcast size and never affects the result; below roughly two
    bytes per benchmark word, many more false-positive windows have to be verified. Texts are never truncated.
    An empty corpus returns no rows, and an empty benchmark produces no hits.
    """
    items = benchmark.select(F.col("item_id").cast("string"), "text")
    scanned = _scan_candidates(
        deduplicate_by_id(docs, "text"),
        *_build_search_tables(items, window_size, table_bytes),
    )
    spans, item_ids = _verify_candidates(
        scanned.filter(F.col("bucket").isNotNull()),
        _extract_patterns(items, window_size),
    )
    word_counts = scanned.filter(F.col("bucket").isNull()).select(
        "doc_id", F.col("end").alias("n_words")
    )
    joined = word_counts.join(spans, "doc_id", "left").join(item_ids, "doc_id", "left")
    filled = joined.withColumns(
        {
            "hits": F.coalesce("hits", F.array().cast(SPANS_TYPE)),
            "item_ids": F.coalesce("item_ids", F.array()),
        }
    )
    n_hit = F.aggregate(
        "hits",
        F.lit(0).cast("bigint"),
        lambda total, span: total + span["end"] - span["start"],
    )
    is_contaminated = (F.col("n_hit") > 0) & (
        F.col("n_hit") * 100 >= F.col("n_words") * min_hit_percent
    )
    doc_stats = filled.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), "hits", "item_ids"
    )
    return doc_stats.withColumn("contaminated", is_contaminated)


def _build_search_tables(
    items: DataFrame, window_size: int, table_bytes: int
) -> tuple[WuManberTables, list[int]]:
    """Build the Wu-Manber tables for all benchmark patterns and return them with the distinct pattern lengths."""

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, words in _tokenize_batches(batches):
            yield pa.record_batch({"n_words": words.counts})

    def build_partial_tables(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        tables = WuManberTables.empty(total_words, table_bytes)
        for _, words in _tokenize_batches(batches):
            hashes = words.hashes()
            for length, starts in _pattern_starts(words, window_size):
                tables.add(hashes, starts, length)
        offsets = (
            np.arange(_MAX_BUILD_TASKS + 1) * len(tables.shifts) // _MAX_BUILD_TASKS
        )
        columns = {
            "shifts": packed(tables.shifts, offsets),
            "occupied": packed(tables.occupied, offsets),
        }
        yield pa.record_batch(
            {"segment": np.arange(_MAX_BUILD_TASKS, dtype=np.int32), **columns}
        )

    counts = items.mapInArrow(count_words, "n_words bigint").filter(
        F.col("n_words") > 0
    )
    pattern_length = F.least("n_words", F.lit(window_size))
    total_words, pattern_lengths = counts.agg(
        F.zeroifnull(F.sum("n_words")), F.collect_set(pattern_length)
    ).first()
    num_tasks = min(math.ceil((total_words + 1) / _WORDS_PER_BUILDER), _MAX_BUILD_TASKS)
    schema = "segment int, shifts binary, occupied binary"
    segments = Buckets(
        items.repartition(num_tasks).mapInArrow(build_partial_tables, schema),
        "segment",
        _MAX_BUILD_TASKS,
    )
    merged = segments.apply(_merge_segment, schema).toArrow().sort_by("segment")
    return (
        WuManberTables(
            unpack_column(merged["shifts"], np.uint8),
            unpack_column(merged["occupied"], np.uint8),
        ),
        pattern_lengths,
    )


def _merge_segment(partials: pa.Table) -> pa.Table:
    def merge_column(name: str, reducer: np.ufunc) -> pa.Array:
        merged = reducer.reduce(
            [np.frombuffer(buffer, np.uint8) for buffer in partials[name].to_pylist()]
        )
        return pa.array([merged.tobytes()], pa.binary())

    shifts = merge_column("shifts", np.minimum)
    occupied = merge_column("occupied", np.bitwise_or)
    return pa.table(
        {"segment": partials["segment"][:1], "shifts": shifts, "occupied": occupied}
    )


def _scan_candidates(
    docs: DataFrame, tables: WuManberTables, pattern_lengths: list[int]
) -> DataFrame:
    """Materialize one row per candidate window, plus one whole-document row with a null ``bucket`` per document."""
    broadcast_tables = docs.sparkSession.sparkContext.broadcast(tables)

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk, words in _tokenize_batches(batches):
            hashes = words.hashes()
            text_indices = segment_ids(words.offsets)
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "start": np.zeros_like(words.counts),
                    "end": words.counts,
                    "bucket": pa.nulls(len(chunk), pa.int64()),
                    "words": pa.nulls(len(chunk), pa.binary()),
                }
            )
            for length in pattern_lengths:
                starts = broadcast_tables.value.candidates(hashes, length)
                valid_starts = starts[
                    text_indices[starts] == text_indices[starts + length - 1]
                ]
                yield from _build_window_batches(
                    chunk, "doc_id", words, hashes, valid_starts, length
                )

    scanned = materialize(
        docs.mapInArrow(
            scan_partition, f"doc_id {dict(docs.dtypes)['doc_id']}, {_WINDOW_SCHEMA}"
        ),
        "windows",
    )
    broadcast_tables.destroy()
    return scanned


def _extract_patterns(items: DataFrame, window_size: int) -> DataFrame:
    def generate_patterns(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk, words in _tokenize_batches(batches):
            hashes = words.hashes()
            for length, starts in _pattern_starts(words, window_size):
                yield from _build_window_batches(
                    chunk, "item_id", words, hashes, starts, length
                )

    return items.mapInArrow(
        generate_patterns, f"item_id string, {_WINDOW_SCHEMA}"
    ).select(*_PATTERN_KEY, "item_id")


def _verify_candidates(
    candidates: DataFrame, patterns: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return ``hits`` and ``item_ids`` for documents with a candidate that exactly matches a pattern in its bucket.

    Join inputs are deduplicated to limit fan-out: an occurrence joins its pattern once, however many items contain
    it, and a document joins those items once, however often the pattern occurs in the document.
    """
    buckets = materialize(candidates.select("bucket").distinct(), "buckets")
    item_patterns = materialize(
        lookup_join(patterns, buckets, ["bucket"], "left_semi").distinct(), "patterns"
    )
    max_rows = max(candidates.count(), item_patterns.count())
    matches = salted_join(
        candidates,
        item_patterns.select(*_PATTERN_KEY).distinct(),
        _PATTERN_KEY,
        "left_semi",
        max_rows,
    )
    spans = matches.groupBy("doc_id").agg(
        _merge_spans(F.collect_list(F.struct("start", "end"))).alias("hits")
    )
    doc_candidates = materialize(
        candidates.select("doc_id", *_PATTERN_KEY).distinct(), "sightings"
    )
    matched_items = two_sided_salted_join(
        doc_candidates, item_patterns, _PATTERN_KEY, max_rows
    )
    return spans, matched_items.groupBy("doc_id").agg(
        F.sort_array(F.collect_set("item_id")).alias("item_ids")
    )


def _tokenize_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, TokenizedTexts]]:
    for chunk in split_batches_by_bytes(batches):
        yield chunk, TokenizedTexts.of(chunk["text"], _SEPARATORS, fold_case=True)


def _pattern_starts(
    words: TokenizedTexts, window_size: int
) -> Iterator[tuple[int, np.ndarray]]:
    for length in range(1, window_size):
        yield length, words.offsets[:-1][words.counts == length]
    yield window_size, window_starts(words.offsets, window_size)


def _build_window_batches(
    chunk: pa.RecordBatch,
    id_column: str,
    words: TokenizedTexts,
    hashes: np.ndarray,
    starts: np.ndarray,
    length: int,
) -> Iterator[pa.RecordBatch]:
    """Yield batches with one row per window: text id, span within the text, ``bucket`` and space-joined ``words``."""
    if not len(starts):
        return
    covered = np.flatnonzero(coverage_mask(starts, starts + length, len(words)))
    joined = b" ".join(words.spelled(covered))
    byte_offsets = lengths_to_offsets(words.ends[covered] - words.starts[covered] + 1)
    for batch in np.array_split(starts, math.ceil(len(starts) / _WINDOWS_PER_BATCH)):
        text_indices = np.searchsorted(words.offsets, batch, side="right") - 1
        start_indices = np.searchsorted(covered, batch)
        byte_ranges = zip(
            byte_offsets[start_indices].tolist(),
            (byte_offsets[start_indices + length] - 1).tolist(),
        )
        yield pa.record_batch(
            {
                id_column: chunk[id_column].take(text_indices),
                "start": batch - words.offsets[text_indices],
                "end": batch - words.offsets[text_indices] + length,
                "bucket": bucket_keys(hashes, batch, length).view(np.int64),
                "words": pa.array(
                    [joined[start:end] for start, end in byte_ranges], pa.binary()
                ),
            }
        )


def _merge_spans(spans: Column) -> Column:
    """Merge overlapping and adjacent spans into sorted, disjoint spans that cover the same words.

    Starts and ends are sorted independently, and a new span begins wherever a start exceeds the previous end.
    """

    def merge_sorted_bounds(bounds: Column) -> Column:
        starts, ends = bounds["starts"], bounds["ends"]
        merged_starts = F.filter(
            starts,
            lambda start, index: F.coalesce(
                start > F.get(ends, index - 1), F.lit(True)
            ),
        )
        merged_ends = F.filter(
            ends,
            lambda end, index: F.coalesce(end < F.get(starts, index + 1), F.lit(True)),
        )
        return F.arrays_zip(merged_starts.alias("start"), merged_ends.alias("end"))

    return bind(
        F.struct(
            F.sort_array(spans["start"]).alias("starts"),
            F.sort_array(spans["end"]).alias("ends"),
        ),
        merge_sorted_bounds,
    )
