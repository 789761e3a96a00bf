"""Readers that load downloaded files into the input tables.

The download directory has one optional subdirectory per source type::

    prices/<market>.<anything>          daily price files and fund reports, plain or .zip
    lists/<list name>.<anything>        fund, nse, bse_scrip and bse_listing, plain or .zip
    statements/<feed>.<anything>        watchlist, bank and discount
    houses/<anything>                   saved copies of the fund download form
    derivatives/<anything>              one NSE code per line
    staged/<market>.<ful|inc>.txt       canonical quote files
    offsets/<market>.<code>.<anything>  anchor-and-offset files
    archives/<market>.<anything>.zip    historical daily files for backfills
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daymark.functions.fields import line_content, split_fields
from daymark.functions.text import decode_windows_1252
from daymark.sources.inputs import INPUT_TYPES
from daymark.sources.lines import file_name_part, add_scan_row_numbers
from daymark.sources.lists import SCRIP_MEMBER
from daymark.sources.zips import LARGE_ARCHIVE_BYTES, expand_archives
from daymark.storage.files import Folder

_ZIP = ".zip"


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read lines from the non-zip files under ``path``, adding a per-file ``line_no`` and a global ``line_id``.

    IDs are ordered by file path, then by line position. Large files are read in splits.
    """
    lines_df = spark.read.text(path, lineSep="\n").select(
        "_metadata.file_path",
        "_metadata.file_name",
        "_metadata.file_block_start",
        F.col("value").alias("raw_line"),
    )
    non_zip_df = lines_df.filter(~F.col("file_name").endswith(_ZIP))
    numbered_df = add_scan_row_numbers(
        non_zip_df, ["file_path", "file_block_start"], line_id=[], line_no=["file_path"]
    )
    return numbered_df.select("line_id", "file_name", "line_no", "raw_line")


def read_whole_files(
    spark: SparkSession, path: str, glob_pattern: str = "*"
) -> DataFrame:
    """Read each matching file under ``path`` as one row with ``file_id``, ``file_name`` and binary ``content``."""
    files_df = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", glob_pattern)
        .load(path)
    )
    return files_df.select(
        F.monotonically_increasing_id().alias("file_id"),
        "_metadata.file_name",
        "content",
    )


def scan_zipped_feeds(
    spark: SparkSession,
    path: str,
    name_contains: str = "",
    suffix: str = "",
    large_bytes: int = LARGE_ARCHIVE_BYTES,
) -> DataFrame:
    """Read lines from matching members of the zip archives under ``path`` using ``expand_archives``."""
    archives_df = read_whole_files(spark, path, f"*{_ZIP}").withColumnRenamed(
        "content", "zip_bytes"
    )
    return expand_archives(archives_df, name_contains, suffix, large_bytes)


def read_downloads(
    spark: SparkSession, download_dir: str, run_no: int
) -> dict[str, DataFrame]:
    """Read a download directory into DataFrames keyed by input table name, omitting sources with no files."""
    file_prefix = file_name_part(1)
    utf8_line = F.make_valid_utf8("raw_line")
    utf8_content = F.make_valid_utf8("content")
    run_metadata = {
        "run_no": F.lit(run_no).cast("bigint"),
        "landed_at": F.current_timestamp(),
    }
    # One exchange publishes its list in Windows-1252, whose accented letters are not valid UTF-8.
    list_line = F.coalesce(
        F.try_validate_utf8("raw_line"), decode_windows_1252(F.col("raw_line"))
    )
    read_price_files = partial(_read_plain_and_zipped_lines, suffix=".csv")
    read_list_files = partial(_read_plain_and_zipped_lines, name_contains=SCRIP_MEMBER)
    sources = {
        "price_lines": (
            "prices",
            read_price_files,
            {"market": file_prefix, "raw_line": utf8_line, **run_metadata},
        ),
        "list_lines": (
            "lists",
            read_list_files,
            {"list_name": file_prefix, "raw_line": list_line},
        ),
        "broker_lines": (
            "statements",
            read_text_lines,
            {"feed": file_prefix, "raw_line": utf8_line},
        ),
        "house_pages": (
            "houses",
            read_whole_files,
            {"page_id": F.col("file_id"), "html": utf8_content},
        ),
        "derivative_codes": (
            "derivatives",
            read_text_lines,
            {"code": split_fields(line_content(utf8_line))[0]},
        ),
        "staged_lines": ("staged", read_text_lines, {"raw_line": utf8_line}),
        "offset_files": ("offsets", read_whole_files, {"file_text": utf8_content}),
        "feed_zips": ("archives", read_whole_files, {"zip_bytes": F.col("content")}),
    }
    return {
        table: reader(spark, f"{download_dir}/{subdir}")
        .withColumns(columns)
        .select(*INPUT_TYPES[table])
        for table, (subdir, reader, columns) in sources.items()
        if Folder(spark, download_dir).names(subdir)
    }


def _read_plain_and_zipped_lines(
    spark: SparkSession, path: str, name_contains: str = "", suffix: str = ""
) -> DataFrame:
    """Union the lines from plain and zipped files, assigning negative IDs to zipped lines.

    A corrupt archive yields a single line containing the error message, so it can be quarantined.
    """
    zipped_lines_df = scan_zipped_feeds(spark, path, name_contains, suffix).select(
        (-1 - F.monotonically_increasing_id()).alias("line_id"),
        "file_name",
        "line_no",
        F.coalesce("raw_line", "error").alias("raw_line"),
    )
    return read_text_lines(spark, path).unionByName(zipped_lines_df)
