"""Vectorised tokenization and hashing of words and word windows in a batch of texts, with no per-word Python loop."""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from daymark.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    run_offsets,
    mix64,
    segment_sums,
)

WHITE_SPACE = string.whitespace.encode()

# Half-open ranges of word indices, zero-based within each text.
SPANS_TYPE = "array<struct<start:bigint,end:bigint>>"

_CHUNK_BYTES = 8
_LOW_BYTE_MASKS = np.array(
    [2 ** (8 * count) - 1 for count in range(_CHUNK_BYTES + 1)], np.uint64
)


@dataclass(frozen=True)
class TokenizedTexts:
    """Words indexed across a batch of texts: their byte ranges in ``data`` and each text's first word index."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(
        cls, texts: pa.Array, separators: bytes = WHITE_SPACE, fold_case: bool = False
    ) -> TokenizedTexts:
        """Split texts on ASCII ``separators``, which must include the space character. A null text has no words."""
        encoded = encode_utf8(texts)
        data = b" ".join([b"", *encoded, b" " * _CHUNK_BYTES])
        data = data.lower() if fold_case else data
        in_word = np.frombuffer(
            data.translate(bytes(code not in separators for code in range(256))), bool
        )
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        starts = boundaries[::2].copy()
        ends = boundaries[1::2].copy()
        return cls(
            data,
            starts,
            ends,
            np.searchsorted(
                starts, lengths_to_offsets([len(text) + 1 for text in encoded])
            ),
        )

    def __len__(self) -> int:
        return len(self.starts)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def spelled(self, indices: np.ndarray) -> list[bytes]:
        return [
            self.data[start:end]
            for start, end in zip(
                self.starts[indices].tolist(), self.ends[indices].tolist()
            )
        ]

    def hashes(self, seed: int = 0) -> np.ndarray:
        """Return a 64-bit hash per word: the sum of its 8-byte chunks, each mixed with its distance from the end."""
        chunks = np.ndarray(
            len(self.data) - _CHUNK_BYTES + 1, "<u8", self.data, strides=(1,)
        )
        key = mix64(np.array([seed + 1]))[0] | np.uint64(1)

        def hash_chunks(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
            remaining_bytes = ends - starts
            return mix64(
                (
                    chunks[starts]
                    & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, _CHUNK_BYTES)]
                )
                ^ remaining_bytes.view(np.uint64) * key
            )

        hashes = hash_chunks(self.starts, self.ends)
        long_words = np.flatnonzero(self.ends - self.starts > _CHUNK_BYTES)
        extra_chunks = (
            self.ends[long_words] - self.starts[long_words] - 1
        ) // _CHUNK_BYTES
        chunk_starts = np.repeat(
            self.starts[long_words], extra_chunks
        ) + _CHUNK_BYTES * concat_ranges(np.ones_like(extra_chunks), extra_chunks)
        hashes[long_words] += segment_sums(
            hash_chunks(chunk_starts, np.repeat(self.ends[long_words], extra_chunks)),
            lengths_to_offsets(extra_chunks),
        )
        return hashes

    def spans(self, mask: np.ndarray) -> pa.ListArray:
        """Return each text's runs of consecutive words selected by ``mask``, as ``SPANS_TYPE``."""
        text_ids = segment_ids(self.offsets)
        boundaries = run_offsets(text_ids, mask)
        selected_runs = np.flatnonzero(mask[boundaries[:-1]])
        starts = boundaries[selected_runs]
        ends = boundaries[selected_runs + 1]
        text_offsets = self.offsets[text_ids[starts]]
        spans = pa.StructArray.from_arrays(
            [starts - text_offsets, ends - text_offsets], ["start", "end"]
        )
        return pa.ListArray.from_arrays(np.searchsorted(starts, self.offsets), spans)


def encode_utf8(texts: pa.Array) -> list[bytes]:
    """Return the UTF-8 bytes of each text, or empty bytes for a null."""
    return [text or b"" for text in texts.cast(pa.large_binary()).to_pylist()]


def window_hashes(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of ``width`` words by repeatedly doubling the window size."""
    hashes, current_width = word_hashes, 1
    while current_width < width:
        step = min(current_width, width - current_width)
        hashes = mix64(hashes[:-step] * GOLDEN_GAMMA + hashes[step:])
        current_width += step
    return hashes


def window_starts(offsets: np.ndarray, width: int) -> np.ndarray:
    """Return the start positions of all windows of ``width`` words that fit within a single text."""
    return concat_ranges(offsets[:-1], np.maximum(np.diff(offsets) - width + 1, 0))


def slice_texts_by_bytes(texts: pa.Array, max_bytes: int) -> Iterator[slice]:
    """Split a batch into slices that exceed ``max_bytes`` by less than one text, to bound task memory."""
    lengths = pc.binary_length(texts).fill_null(0).to_numpy()
    for start, end in pairwise(
        run_offsets(lengths_to_offsets(lengths)[:-1] // max_bytes).tolist()
    ):
        yield slice(start, end)


def split_batches_by_bytes(
    batches: Iterable[pa.RecordBatch], max_bytes: int = 2**22
) -> Iterator[pa.RecordBatch]:
    """Split record batches so that each holds at most roughly ``max_bytes`` of ``text``."""
    for batch in batches:
        for row_slice in slice_texts_by_bytes(batch["text"], max_bytes):
            yield batch[row_slice]
