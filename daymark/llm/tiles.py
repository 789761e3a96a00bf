"""Compute one tile of the product of an incidence matrix and its transpose from two blocks of rows."""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa

from daymark.llm.arrays import find_sorted

# Number of shared columns multiplied at a time, which limits the dense slices to a few megabytes.
_CHUNK_SIZE = 1024


@dataclass(frozen=True)
class CooBlock:
    """Matrix rows in coordinate (COO) format: ``rows``, ``columns`` and ``weights`` hold one element per entry."""

    doc_ids: np.ndarray
    sizes: np.ndarray
    rows: np.ndarray
    columns: np.ndarray
    weights: np.ndarray

    @classmethod
    def of(cls, members: pa.StructArray) -> CooBlock:
        columns = members.field("columns")
        weights = members.field("weights")
        rows = np.repeat(np.arange(len(members)), columns.value_lengths().to_numpy())
        doc_ids = members.field("doc_id").to_numpy()
        sizes = members.field("size").to_numpy()
        return cls(
            doc_ids,
            sizes,
            rows,
            columns.flatten().to_numpy(),
            weights.flatten().to_numpy(),
        )

    def within(self, shared_columns: np.ndarray, threshold: Fraction) -> CooBlock:
        """Restrict the block to ``shared_columns``, prune rows that cannot reach ``threshold``, and reindex."""
        entries, columns = find_sorted(shared_columns, self.columns)
        max_overlap = np.bincount(
            self.rows[entries], self.weights[entries], len(self.sizes)
        )
        is_candidate = (
            max_overlap * threshold.denominator >= self.sizes * threshold.numerator
        )
        entry_mask = is_candidate[self.rows[entries]]
        rows = (np.cumsum(is_candidate) - 1)[self.rows[entries[entry_mask]]]
        return CooBlock(
            self.doc_ids[is_candidate],
            self.sizes[is_candidate],
            rows,
            columns[entry_mask],
            self.weights[entries[entry_mask]],
        )

    def slab(self, start: int, end: int) -> np.ndarray:
        """Return the weights in columns ``[start, end)`` as a dense matrix."""
        in_range = (self.columns >= start) & (self.columns < end)
        dense = np.zeros((len(self.sizes), end - start))
        dense[self.rows[in_range], self.columns[in_range] - start] = self.weights[
            in_range
        ]
        return dense


def find_similar_pairs(
    left: CooBlock, right: CooBlock, threshold: Fraction
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the left ids, right ids and Jaccard similarities of all pairs at or above ``threshold``."""
    shared_columns = np.intersect1d(left.columns, right.columns)
    left = left.within(shared_columns, threshold)
    right = right.within(shared_columns, threshold)
    overlaps = np.zeros((len(left.sizes), len(right.sizes)))
    for start in range(0, len(shared_columns) if overlaps.size else 0, _CHUNK_SIZE):
        end = min(start + _CHUNK_SIZE, len(shared_columns))
        overlaps += left.slab(start, end) @ np.sign(right.slab(start, end)).T
    unions = left.sizes[:, None] + right.sizes - overlaps
    pairs = np.nonzero(overlaps * threshold.denominator >= unions * threshold.numerator)
    return (
        left.doc_ids[pairs[0]],
        right.doc_ids[pairs[1]],
        overlaps[pairs] / unions[pairs],
    )


def local_components(
    left_ids: np.ndarray, right_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct ids in the pairs and, for each, the smallest id in its connected component."""
    ids = np.union1d(left_ids, right_ids)
    left = np.searchsorted(ids, left_ids)
    right = np.searchsorted(ids, right_ids)
    roots = np.arange(len(ids))
    while (needs_merge := roots[left] != roots[right]).any():
        left = roots[left[needs_merge]]
        right = roots[right[needs_merge]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return ids, ids[roots]
