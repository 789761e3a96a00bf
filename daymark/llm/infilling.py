"""Fill-in-the-middle (FIM) transformation for training left-to-right models on infilling (Bavarian et al., 2022).

Each text is split at two points and every segment is prefixed with a sentinel: ``<P>prefix<M>middle<S>suffix``. A
single rotation then moves the suffix before the middle (form ``psm``) or before both other segments (``spm``). The
rotation is done in place with three reversals, and the inverse rotation restores the buffer byte for byte.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256
from itertools import permutations, product
from struct import unpack_from
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from daymark.llm.words import slice_texts_by_bytes, encode_utf8

PLAIN = "plain"
PREFIX_FIRST = "psm"
SUFFIX_FIRST = "spm"
LINE, CHARACTER = "line", "character"

# Number of bytes swapped per step of a reversal, which bounds its working memory.
_SWAP_BYTES = 2**16
_CHUNK_BYTES = 2**20

_SAMPLE_TYPE = pa.struct(
    dict(
        units=pa.int64(),
        form=pa.string(),
        prefix_chars=pa.int64(),
        middle_chars=pa.int64(),
        rearranged=pa.binary(),
    )
)


class Sample(NamedTuple):
    """The FIM result for one text. Segment lengths are in code points, and are ``None`` for plain texts."""

    units: int
    form: str
    prefix_chars: int | None
    middle_chars: int | None
    rearranged: bytes | bytearray


@dataclass(frozen=True)
class Infilling:
    """A FIM transformation, with its split settings and sentinels.

    ``rate`` percent of the documents are transformed, and ``suffix_first_rate`` percent of those use form ``spm``.
    Split points fall on ``unit`` boundaries. All random choices are derived from ``seed`` and the document ID, so
    task retries are deterministic. Use a different seed for each epoch.
    """

    seed: int = 0
    rate: int = 50
    suffix_first_rate: int = 50
    unit: str = LINE
    prefix: bytes = b"<P>"
    middle: bytes = b"<M>"
    suffix: bytes = b"<S>"

    def __post_init__(self):
        if self.unit not in (LINE, CHARACTER):
            raise ValueError(
                f"texts are cut by {LINE} or by {CHARACTER}, not by {self.unit}"
            )
        are_nested = any(
            left in right for left, right in permutations(self.sentinels, 2)
        )
        pairs = product(self.sentinels, repeat=2)
        if are_nested or any(
            right.startswith(left[i:])
            for left, right in pairs
            for i in range(1, len(left))
        ):
            raise ValueError(
                "sentinels that can overlap could not be told from the text beside them"
            )

    @property
    def sentinels(self) -> tuple[bytes, bytes, bytes]:
        return self.prefix, self.middle, self.suffix

    def rearrange(self, doc_id: object, text: bytes) -> Sample:
        boundaries = _unit_boundaries(text, self.unit)
        hash_a, hash_b, rate_hash, form_hash = unpack_from(
            ">4I", sha256(f"{self.seed}:{doc_id}".encode()).digest()
        )
        if (
            doc_id is None
            or not text
            or rate_hash % 100 >= self.rate
            or any(token in text for token in self.sentinels)
        ):
            return Sample(len(boundaries) - 1, PLAIN, None, None, text)
        middle_start, suffix_start = sorted(
            int(boundaries[h % len(boundaries)]) for h in (hash_a, hash_b)
        )
        lengths = _count_code_points(text, 0, middle_start), _count_code_points(
            text, middle_start, suffix_start
        )

        buffer = bytearray(text)
        for offset, sentinel in (
            (suffix_start, self.suffix),
            (middle_start, self.middle),
            (0, self.prefix),
        ):
            buffer[offset:offset] = sentinel
        form = (
            SUFFIX_FIRST if form_hash % 100 < self.suffix_first_rate else PREFIX_FIRST
        )
        start = 0 if form == SUFFIX_FIRST else len(self.prefix) + middle_start
        rotate(buffer, start, len(self.prefix) + len(self.middle) + suffix_start)
        return Sample(len(boundaries) - 1, form, *lengths, buffer)

    def restore(self, rearranged: bytes, form: str) -> bytes | bytearray:
        if form == PLAIN:
            return rearranged
        buffer = bytearray(rearranged)
        rotate(
            buffer,
            buffer.index(self.suffix),
            buffer.index(self.prefix if form == SUFFIX_FIRST else self.middle),
        )
        for sentinel in reversed(self.sentinels):
            offset = buffer.index(sentinel)
            del buffer[offset : offset + len(sentinel)]
        return buffer


def fill_in_middle(docs: DataFrame, infilling: Infilling) -> DataFrame:
    """Apply FIM to each text and add the ``Sample`` fields as columns, replacing any with the same names.

    Rows are processed independently, without a shuffle. Duplicate rows produce identical results, and empty input
    produces empty output. Null text is treated as empty. A text stays ``plain`` if it is empty, contains a sentinel
    or has a null ``doc_id``. If the two split points coincide, the middle is empty. Texts are never truncated, and
    each needs a few times its size in memory.
    """

    @F.arrow_udf(from_arrow_type(_SAMPLE_TYPE))
    def rearrange_udf(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for texts, doc_ids in _iter_chunks(batches):
            yield pa.array(list(map(infilling.rearrange, doc_ids, texts)), _SAMPLE_TYPE)

    transformed = docs.drop(*Sample._fields).select(
        "*", F.inline(F.array(rearrange_udf("text", "doc_id")))
    )
    return transformed.withColumn("rearranged", F.col("rearranged").cast("string"))


def restore_text(
    infilling: Infilling, rearranged_col: str = "rearranged", form_col: str = "form"
) -> Column:
    """Reconstruct the original text using only ``rearranged_col`` and ``form_col``."""

    @F.arrow_udf("binary")
    def restore_udf(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, forms in _iter_chunks(batches):
            yield pa.array(list(map(infilling.restore, texts, forms)), pa.binary())

    return restore_udf(rearranged_col, form_col).cast("string")


def rotate(buffer: bytearray, start: int, pivot: int) -> None:
    """Swap ``buffer[start:pivot]`` and ``buffer[pivot:]`` in place."""
    _reverse(buffer, start, pivot)
    _reverse(buffer, pivot, len(buffer))
    _reverse(buffer, start, len(buffer))


def _reverse(buffer: bytearray, start: int, end: int) -> None:
    while end - start > 2 * _SWAP_BYTES:
        head = slice(start, start + _SWAP_BYTES)
        tail = slice(end - _SWAP_BYTES, end)
        buffer[head], buffer[tail] = buffer[tail][::-1], buffer[head][::-1]
        start, end = head.stop, tail.start
    buffer[start:end] = buffer[start:end][::-1]


def _iter_chunks(
    batches: Iterator[tuple[pa.Array, pa.Array]],
) -> Iterator[tuple[list[bytes], list]]:
    """Yield texts and a second column as Python lists, in small chunks to avoid copying a whole batch."""
    for texts, values in batches:
        for chunk in slice_texts_by_bytes(texts, _CHUNK_BYTES):
            yield encode_utf8(texts[chunk]), values[chunk].to_pylist()


def _unit_boundaries(text: bytes, unit: str) -> np.ndarray:
    """Return the byte offsets of all line or character boundaries, including both ends of the text."""
    data = np.frombuffer(text, np.uint8)
    is_boundary = np.ones(len(text) + 1, bool)
    is_boundary[1:-1] = (
        data[:-1] == ord("\n") if unit == LINE else _starts_code_point(data[1:])
    )
    return np.flatnonzero(is_boundary)


def _count_code_points(text: bytes, start: int, end: int) -> int:
    return int(
        np.count_nonzero(_starts_code_point(np.frombuffer(text, np.uint8)[start:end]))
    )


def _starts_code_point(data: np.ndarray) -> np.ndarray:
    return data & 0xC0 != 0x80
