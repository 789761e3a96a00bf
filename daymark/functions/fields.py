"""Helpers for splitting raw lines into fields.

Feeds can contain malformed lines: truncated, with extra fields or with an unclosed quote. Fields are
therefore parsed into a string array and accessed by position, so that no line fails before it can be
assigned a rejection reason.
"""

import re
from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

# A comma, optional quoted text (group 1) and unquoted text (group 2). Possessive, so long fields never backtrack.
_COMMA_FIELD = r',(?: *+"((?:[^"]++|"")*+)"?+)?+([^,]*+)'


def line_content(raw_line: Column) -> Column:
    """Strip the trailing carriage return left by a CRLF line ending."""
    return F.when(
        raw_line.endswith("\r"), F.left(raw_line, F.length(raw_line) - 1)
    ).otherwise(raw_line)


def is_blank(line: Column) -> Column:
    return F.trim(line) == ""


def contains_any(line: Column, markers: Iterable[str]) -> Column:
    return reduce(or_, (line.contains(marker) for marker in markers), F.lit(False))


def split_fields(line: Column, separator: str = ",") -> Column:
    """Split a line into an array of fields.

    Quoting applies only to comma-separated files: a quoted field may contain commas and doubled quotes,
    and extends to the end of the line if unclosed. With other separators, quotes are literal characters.
    """
    raw_fields = F.split(line, re.escape(separator))
    if separator != ",":
        return raw_fields
    quoted, unquoted = (
        F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_COMMA_FIELD), group)
        for group in (1, 2)
    )
    csv_fields = F.zip_with(
        quoted,
        unquoted,
        lambda inner, rest: F.concat(F.replace(inner, F.lit('""'), F.lit('"')), rest),
    )
    return F.when(line.contains('"'), csv_fields).otherwise(raw_fields)


def field(position: int | Column, fields_col: str = "fields") -> Column:
    """Return the trimmed field at a 1-based position (negative counts from the end), or an empty string if missing."""
    return F.trim(F.coalesce(F.try_element_at(fields_col, F.lit(position)), F.lit("")))
