"""Date expressions that are independent of the session time zone and parser policy."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from daymark.functions.text import ascii_upper

ISO_DATE = "yyyy-MM-dd"
SECONDS_PER_DAY = 86_400

_MONTH_NAMES = "JAN,FEB,MAR,APR,MAY,JUN,JUL,AUG,SEP,OCT,NOV,DEC"
_PART_PATTERNS = {
    "d": "[0-9]{1,2}",
    "dd": "[0-9]{2}",
    "MM": "[0-9]{2}",
    "MMM": "[A-Za-z]{3}",
    "yy": "[0-9]{2}",
    "yyyy": "(?!0000)[0-9]{4}",
}
# Far beyond the year 9999, but small enough not to overflow Spark's microsecond timestamps.
_MAX_EPOCH_SECONDS = 10**12
_GREGORIAN_CUTOVER_GAP = {date(1582, 10, day) for day in range(5, 15)}


def parse_date(text: Column, *formats: str) -> Column:
    """Parse ``text`` with the first matching format. Return null if none matches or the date is invalid.

    A format consists of three tokens from ``d``, ``dd``, ``MM``, ``MMM`` (case-insensitive English month),
    ``yy`` (interpreted as 20yy) and ``yyyy``, separated by ``-`` or ``/``.
    """
    return F.coalesce(
        *(_as_iso_text(text, date_format) for date_format in formats)
    ).try_cast("date")


def epoch_to_date(seconds: Column, time_zone: str) -> Column:
    """Convert epoch seconds to a date in ``time_zone``. Return null if negative or beyond the year 9999."""
    local_seconds = F.unix_seconds(
        F.from_utc_timestamp(F.timestamp_seconds(seconds), time_zone)
    )
    day = F.date_from_unix_date(F.floor(local_seconds / SECONDS_PER_DAY).cast("int"))
    return F.when(
        seconds.between(0, _MAX_EPOCH_SECONDS),
        F.when(day <= date_literal(date.max), day),
    )


def date_literal(day: date | None) -> Column:
    """Build a literal for a date read from the data. PySpark's own conversion fails before the year 1000."""
    return F.lit(day and day.isoformat()).cast("date")


def is_in_dates(dates: Collection[date], column: str = "quote_date") -> Column:
    """Build an IN predicate for ``dates``. Uses SQL because building hundreds of literals one by one is slow."""
    if any(day in _GREGORIAN_CUTOVER_GAP for day in dates):
        # Compare as strings: predicate pushdown would rebase dates in the Gregorian cutover gap to other dates.
        return F.col(column).cast("string").isin([day.isoformat() for day in dates])
    literals = ", ".join(f"date '{day}'" for day in sorted(dates))
    return F.expr(f"{column} in ({literals})") if dates else F.lit(False)


def _as_iso_text(text: Column, date_format: str) -> Column:
    separator = "/" if "/" in date_format else "-"
    tokens = date_format.split(separator)
    parts = {}
    for position, token in enumerate(tokens, start=1):
        part = F.substring_index(
            F.substring_index(text, separator, position), separator, -1
        )
        if token == "MMM":
            part = F.find_in_set(ascii_upper(part), F.lit(_MONTH_NAMES)).cast("string")
        elif token == "yy":
            part = F.concat(F.lit("20"), part)
        parts[token[0]] = part
    pattern = separator.join(_PART_PATTERNS[token] for token in tokens)
    return F.when(
        text.rlike(rf"\A{pattern}\z"),
        F.concat_ws("-", parts["y"], parts["M"], parts["d"]),
    )
