"""Detect licenses declared in documents using ordered signature rules.

Text is normalized and tokenized, so matching ignores case, punctuation, comment markers and line breaks. Each
signature has a required keyword that acts as a prefilter: its regex runs only if the text contains that keyword, so
most texts need no regex matching. A notice usually matches several signatures, and the strongest match is kept.
"""

import re
import string
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from daymark.llm.license_signatures import SIGNATURES, TERMS, Signature

# Words are sequences of ASCII letters, digits and non-ASCII bytes.
_WORD_BYTES = {*(string.ascii_letters + string.digits).encode(), *range(128, 256)}
_NORMALIZATION_TABLE = bytes(
    code if code in _WORD_BYTES else ord(" ") for code in range(256)
).lower()

_DETECTION_TYPE = pa.struct(
    dict(
        rule=pa.string(),
        label=pa.string(),
        terms=pa.string(),
        confidence=pa.float64(),
        start=pa.int64(),
        end=pa.int64(),
        words=pa.string(),
        suppressed_by=pa.string(),
    )
)
_SCAN_RESULT_TYPE = pa.struct(
    dict(n_words=pa.int64(), detections=pa.list_(_DETECTION_TYPE))
)


@dataclass
class Detection:
    """A signature match over word offsets ``[start, end)``. ``place`` is the signature's index in the rule list."""

    signature: Signature
    place: int
    start: int
    end: int
    words: bytes
    suppressed_by: str | None = None

    @property
    def priority(self) -> int:
        return self.signature.evidence.priority

    def as_row(self) -> tuple:
        rule = self.signature
        match = (self.start, self.end, self.words.decode(errors="replace"))
        return (
            rule.name,
            rule.label,
            rule.terms,
            rule.evidence.confidence,
            *match,
            self.suppressed_by,
        )


class Scanner:
    """Match text against compiled signatures indexed by keyword."""

    def __init__(self, signatures: Sequence[Signature] = SIGNATURES):
        self._gated = defaultdict(list)
        for rule_index, signature in enumerate(signatures):
            regex = re.compile(f" (?:{signature.pattern})(?= )".encode())
            self._gated[signature.keyword.encode()].append(
                (signature, rule_index, regex)
            )
        self._keywords = frozenset(self._gated)

    def scan(self, text: bytes) -> tuple[int, list[Detection]]:
        """Return the word count and all detections, including suppressed ones, sorted by position."""
        words = text.translate(_NORMALIZATION_TABLE).split()
        keywords = self._keywords.intersection(words)
        if not keywords:
            return len(words), []
        normalized_text = b" ".join([b"", *words, b""])
        space_offsets = np.flatnonzero(
            np.frombuffer(normalized_text, np.uint8) == ord(" ")
        )
        detections = [
            Detection(
                signature,
                rule_index,
                *space_offsets.searchsorted(match.span()).tolist(),
                match[0][1:],
            )
            for keyword in keywords
            for signature, rule_index, regex in self._gated[keyword]
            for match in regex.finditer(normalized_text)
        ]
        detections.sort(
            key=lambda detection: (
                detection.start,
                -detection.end,
                -detection.priority,
                detection.place,
            )
        )
        _suppress_contained(detections)
        _suppress_lower_priority(
            [detection for detection in detections if not detection.suppressed_by]
        )
        return len(words), detections


def scan_licenses(
    docs_df: DataFrame, signatures: Sequence[Signature] = SIGNATURES
) -> DataFrame:
    """Scan ``text`` for licenses and add the result columns, replacing existing columns with the same names.

    ``n_words`` is the word count. ``detections`` lists every match with its ``words``, its word offsets and the rule
    it is ``suppressed_by``, if any. Unsuppressed license matches determine ``labels`` (sorted distinct licenses),
    ``terms`` (the most restrictive of ``TERMS``) and ``score`` (the highest confidence). Null, empty or unmatched text
    yields no labels, null terms and a score of 0. For the same span and priority, the earlier rule takes precedence.

    Rows are processed independently, with no shuffle. Duplicate rows and nulls in other columns are preserved, and
    empty input yields empty output. Text is never truncated; time and memory are linear in its length.
    """

    @F.arrow_udf(from_arrow_type(_SCAN_RESULT_TYPE))
    def scan_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scanner = Scanner(signatures)
        for texts in batches:
            results = (
                scanner.scan(text.as_py() or b"")
                for text in texts.cast(pa.large_binary())
            )
            yield pa.array(
                [
                    (n_words, [detection.as_row() for detection in detections])
                    for n_words, detections in results
                ],
                _SCAN_RESULT_TYPE,
            )

    active_detections = F.filter(
        "detections", lambda d: d["suppressed_by"].isNull() & d["label"].isNotNull()
    )
    strictness_ranks = F.transform(
        active_detections["terms"],
        lambda terms: F.array_position(F.lit(list(TERMS)), terms),
    )
    return (
        docs_df.drop(*_SCAN_RESULT_TYPE.names)
        .select("*", F.inline(F.array(scan_udf("text"))))
        .withColumns(
            {
                "labels": distinct_labels(active_detections),
                "terms": F.try_element_at(
                    F.lit(list(TERMS)), F.array_max(strictness_ranks).cast("int")
                ),
                "score": F.zeroifnull(F.array_max(active_detections["confidence"])),
            }
        )
    )


def distinct_labels(detections: Column) -> Column:
    return F.sort_array(F.array_distinct(detections["label"]))


def _suppress_contained(detections: list[Detection]) -> None:
    """Suppress detections contained in one of equal or higher priority. Enclosing spans must be sorted first."""
    rightmost_by_priority: dict[int, Detection] = {}
    for detection in detections:
        candidates = [
            outer
            for outer in rightmost_by_priority.values()
            if outer.priority >= detection.priority
        ]
        if outer := next(
            (outer for outer in candidates if outer.end >= detection.end), None
        ):
            detection.suppressed_by = outer.signature.name
        else:
            rightmost_by_priority[detection.priority] = detection


def _suppress_lower_priority(detections: list[Detection]) -> None:
    """Suppress detections that overlap an unsuppressed detection of higher priority."""
    detection_by_offset: dict[int, Detection] = {}
    for detection in sorted(detections, key=lambda detection: -detection.priority):
        word_offsets = range(detection.start, detection.end)
        overlapping = (
            detection_by_offset[offset]
            for offset in word_offsets
            if offset in detection_by_offset
        )
        if suppressor := next(
            (other for other in overlapping if other.priority > detection.priority),
            None,
        ):
            detection.suppressed_by = suppressor.signature.name
        else:
            detection_by_offset.update(dict.fromkeys(word_offsets, detection))
