"""Extract zip archives into numbered lines on the executors.

A small archive is decompressed by the task that reads it. For a large one, that task only parses the central directory
and slices out the compressed members. These are then repartitioned across tasks for verification and decompression.
"""

import io
import lzma
import struct
import zipfile
import zlib
from collections.abc import Callable, Iterable, Iterator
from itertools import islice
from typing import IO

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from daymark.operators.skew import lookup_join
from daymark.runtime import get_shuffle_partitions
from daymark.storage.scratch import materialize

# Above this archive size, processing members in parallel justifies a shuffle.
LARGE_ARCHIVE_BYTES = 2**24

_SOURCE_FIELDS = dict(
    file_id=pa.int64(), file_name=pa.string(), member_name=pa.string()
)
_EXPANDED_SCHEMA = pa.schema(
    dict(_SOURCE_FIELDS, line_no=pa.int64(), raw_line=pa.string(), error=pa.string())
)
# A member's central directory metadata, named after the ``zipfile.ZipInfo`` attributes.
_ZIP_ENTRY_FIELDS = dict.fromkeys(
    ["compress_type", "compress_size", "file_size", "CRC"], pa.int64()
)
_COMPRESSED_SCHEMA = pa.schema(
    dict(_SOURCE_FIELDS, packed=pa.binary(), **_ZIP_ENTRY_FIELDS, error=pa.string())
)

_LINES_PER_BATCH = 20_000
_MEMBERS_PER_BATCH = 16

# The local file header that precedes a member's data. Only the file name and extra field lengths are needed.
_LOCAL_HEADER_FORMAT = "<26xHH"

# Exceptions the standard library raises for truncated, corrupt, encrypted and unsupported archives.
_CORRUPT_ARCHIVE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    EOFError,
    OSError,
    RuntimeError,
    ValueError,
)

_MemberFilter = Callable[[str], bool]


def expand_archives(
    archives: DataFrame,
    name_contains: str = "",
    suffix: str = "",
    large_bytes: int = LARGE_ARCHIVE_BYTES,
) -> DataFrame:
    """Extract the lines of the matching members of each archive (``file_id``, ``file_name``, ``zip_bytes``).

    A member matches if its path contains ``name_contains`` (case-sensitive) and ends with ``suffix``
    (case-insensitive). An archive that cannot be fully read produces a single ``error`` row and no lines.
    Decompression is streamed, so only one batch of lines is held in memory regardless of member size.
    """

    def is_selected(name: str) -> bool:
        return (
            not name.endswith("/")
            and name_contains in name
            and name.lower().endswith(suffix.lower())
        )

    zip_df = archives.select("file_id", "file_name", "zip_bytes")
    is_large = F.length("zip_bytes") > large_bytes
    if zip_df.where(is_large).isEmpty():
        return _expand_by_archive(zip_df, is_selected)
    return _expand_by_archive(zip_df.where(~is_large), is_selected).union(
        _expand_by_member(zip_df.where(is_large), is_selected)
    )


def get_valid_member_lines(expanded_df: DataFrame) -> DataFrame:
    return expanded_df.where(F.col("error").isNull()).drop("error")


def unreadable_archives(expanded_df: DataFrame) -> DataFrame:
    return expanded_df.where(F.col("error").isNotNull()).select(
        "file_id", "file_name", "error"
    )


def _expand_by_archive(archives: DataFrame, is_selected: _MemberFilter) -> DataFrame:
    def expand_archive(zip_bytes: bytes) -> Iterator[tuple]:
        archive = zipfile.ZipFile(io.BytesIO(zip_bytes))
        for member in archive.infolist():
            _verify_checksum(archive.open(member))
        for member in archive.infolist():
            if is_selected(member.filename):
                yield from _iter_lines(member.filename, archive.open(member))

    return _flat_map(archives, expand_archive, _EXPANDED_SCHEMA, _LINES_PER_BATCH)


def _expand_by_member(archives: DataFrame, is_selected: _MemberFilter) -> DataFrame:
    def verify_member(*member_fields) -> tuple:
        _verify_checksum(_open_compressed_member(*member_fields))
        return ()

    def expand_member(name: str, *member_fields) -> Iterable[tuple]:
        return (
            _iter_lines(name, _open_compressed_member(name, *member_fields))
            if is_selected(name)
            else ()
        )

    def flat_map_members(
        df: DataFrame, func: Callable[..., Iterable[tuple]]
    ) -> DataFrame:
        repartitioned_df = df.repartition(
            get_shuffle_partitions(df.sparkSession), "file_id", "member_name"
        )
        return _flat_map(repartitioned_df, func, _EXPANDED_SCHEMA, _LINES_PER_BATCH)

    members = materialize(
        _flat_map(
            archives, _iter_compressed_members, _COMPRESSED_SCHEMA, _MEMBERS_PER_BATCH
        ),
        "members",
    )
    errors = unreadable_archives(members).union(
        unreadable_archives(
            flat_map_members(get_valid_member_lines(members), verify_member)
        )
    )
    corrupt_archives = materialize(
        errors.groupBy("file_id", "file_name").agg(F.min("error").alias("error")),
        "broken",
    )
    valid_members = lookup_join(
        get_valid_member_lines(members),
        corrupt_archives.select("file_id"),
        ["file_id"],
        "left_anti",
    )
    return flat_map_members(valid_members, expand_member).unionByName(
        corrupt_archives, allowMissingColumns=True
    )


def _flat_map(
    df: DataFrame,
    func: Callable[..., Iterable[tuple]],
    schema: pa.Schema,
    batch_size: int,
) -> DataFrame:
    """Flat-map ``func`` over each row's values after the file id and name. Archive errors become ``error`` rows."""

    def process_row(file_id: int, file_name: str, *values) -> Iterator[tuple]:
        try:
            for result in func(*values):
                yield file_id, file_name, *result, None
        except _CORRUPT_ARCHIVE_ERRORS as error:
            yield file_id, file_name, *[None] * (
                len(schema) - 3
            ), f"{type(error).__name__}: {error}"

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        input_rows = (
            [value.as_py() for value in row]
            for batch in batches
            for row in zip(*batch.columns)
        )
        output_rows = (result for row in input_rows for result in process_row(*row))
        while chunk := list(islice(output_rows, batch_size)):
            yield pa.record_batch(list(zip(*chunk)), schema=schema)

    return df.mapInArrow(process_batches, from_arrow_schema(schema))


def _iter_compressed_members(zip_bytes: bytes) -> Iterator[tuple]:
    archive = zipfile.ZipFile(io.BytesIO(zip_bytes))
    for member in archive.infolist():
        # Opening a member validates its local header against the central directory without decompressing it.
        archive.open(member).close()
        header_offset = member.header_offset
        data_offset = (
            header_offset
            + struct.calcsize(_LOCAL_HEADER_FORMAT)
            + sum(struct.unpack_from(_LOCAL_HEADER_FORMAT, zip_bytes, header_offset))
        )
        compressed_bytes = zip_bytes[data_offset : data_offset + member.compress_size]
        yield member.filename, compressed_bytes, *(
            getattr(member, field) for field in _ZIP_ENTRY_FIELDS
        )


def _open_compressed_member(
    name: str, compressed_bytes: bytes, *entry_values: int
) -> IO[bytes]:
    member = zipfile.ZipInfo(name)
    for field, value in zip(_ZIP_ENTRY_FIELDS, entry_values):
        setattr(member, field, value)
    return zipfile.ZipExtFile(io.BytesIO(compressed_bytes), "r", member)


def _verify_checksum(stream: IO[bytes]) -> None:
    """Read a member to EOF to trigger its CRC check."""
    with stream:
        while stream.read(2**20):
            pass


def _iter_lines(name: str, stream: IO[bytes]) -> Iterator[tuple]:
    with io.TextIOWrapper(stream, "utf-8", errors="replace", newline="\n") as reader:
        for line_no, line in enumerate(reader, start=1):
            yield name, line_no, line.removesuffix("\n").removesuffix("\r")
