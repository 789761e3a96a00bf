"""Word-level Wu-Manber (1994) multi-pattern search, vectorised over a batch of texts."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from daymark.llm.arrays import GOLDEN_GAMMA, hash_bucket, mix64

_BLOCK_WORDS = 2
_CELLS_PER_WORD = 16
_MAX_SHIFT = 255
_BITS_PER_BUCKET = 4

# The text is split into lanes of this many words, which are scanned together in one vectorised loop.
_LANE_WORDS = 128

_HALF_HASH_BITS = np.uint64(32)


@dataclass(frozen=True)
class WuManberTables:
    """Lookup tables for finding candidate match positions. They do not store the patterns, so they can be any size.

    ``shifts`` maps the hash of a word block to how far the search can skip when that block ends the current window.
    ``occupied`` is a Bloom filter of the buckets that contain a pattern. Smaller tables give shorter shifts and more
    candidates, but no false negatives. Equal-sized tables merge by taking the minimum shift and OR-ing the bits.
    """

    shifts: np.ndarray
    occupied: np.ndarray

    @classmethod
    def empty(cls, num_pattern_words: int, max_bytes: int) -> WuManberTables:
        """Create empty tables of at most ``max_bytes``, sized for patterns drawn from ``num_pattern_words`` words."""
        table_size = max(min(_CELLS_PER_WORD * num_pattern_words, max_bytes // 2), 1)
        return cls(
            np.full(table_size, _MAX_SHIFT, np.uint8), np.zeros(table_size, np.uint8)
        )

    def add(self, hashes: np.ndarray, starts: np.ndarray, length: int) -> None:
        """Add the patterns of ``length`` words that begin at ``starts`` in a sequence of word hashes."""
        for shift in range(_max_shift(length)):
            np.minimum.at(
                self.shifts,
                self._cells(hashes, starts - shift, length),
                np.uint8(shift),
            )
        buckets = bucket_keys(hashes, starts, length)
        for probe in range(_BITS_PER_BUCKET):
            np.bitwise_or.at(self.occupied, *self._bits(buckets, probe))

    def candidates(self, hashes: np.ndarray, length: int) -> np.ndarray:
        """Return sorted candidate start positions for patterns of ``length`` words. Callers must verify each match."""
        starts = self.unshifted(hashes, length)
        buckets = bucket_keys(hashes, starts, length)
        for probe in range(_BITS_PER_BUCKET):
            byte_indices, bit_masks = self._bits(buckets, probe)
            is_set = self.occupied[byte_indices] & bit_masks > 0
            starts, buckets = starts[is_set], buckets[is_set]
        return np.sort(starts)

    def unshifted(self, hashes: np.ndarray, length: int) -> np.ndarray:
        """Return the window positions that the shift table cannot rule out."""
        num_windows = len(hashes) - length + 1
        cursors = np.arange(0, num_windows, _LANE_WORDS)
        lane_ends = np.minimum(cursors + _LANE_WORDS, num_windows)
        candidate_starts = [cursors[:0]]
        while len(cursors):
            shifts = self.shifts[self._cells(hashes, cursors, length)]
            candidate_starts.append(cursors[shifts == 0])
            cursors = cursors + np.clip(shifts, 1, _max_shift(length))
            is_active = cursors < lane_ends
            cursors = cursors[is_active]
            lane_ends = lane_ends[is_active]
        return np.concatenate(candidate_starts)

    def _cells(self, hashes: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
        """Hash each window's last block to a table index, seeded by length so short patterns don't slow the others."""
        block_size = min(_BLOCK_WORDS, length)
        return hash_bucket(
            _hash_windows_at(
                hashes, starts + length - block_size, block_size, seed=length
            ),
            len(self.shifts),
        )

    def _bits(self, buckets: np.ndarray, probe: int) -> tuple[np.ndarray, np.ndarray]:
        probe_hashes = mix64(buckets + np.uint64(probe))
        return (
            hash_bucket(probe_hashes, len(self.occupied)),
            np.uint8(1) << probe_hashes.astype(np.uint8) % 8,
        )


def bucket_keys(hashes: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Return each window's bucket key: its last block's hash in the high bits and its prefix hash in the low bits."""
    prefix_length = length - min(_BLOCK_WORDS, length)
    suffixes = _hash_windows_at(hashes, starts + prefix_length, length - prefix_length)
    prefixes = _hash_windows_at(hashes, starts, prefix_length)
    return (suffixes << _HALF_HASH_BITS) | (prefixes >> _HALF_HASH_BITS)


def _max_shift(length: int) -> int:
    return min(length - min(_BLOCK_WORDS, length) + 1, _MAX_SHIFT)


def _hash_windows_at(
    hashes: np.ndarray, starts: np.ndarray, num_words: int, seed: int = 0
) -> np.ndarray:
    combined = np.full(len(starts), seed, np.uint64)
    for offset in range(num_words):
        combined = combined * GOLDEN_GAMMA + hashes[starts + offset]
    return mix64(combined)
