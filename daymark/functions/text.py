"""Locale-independent text normalization."""

import string
import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII equivalents of typographic punctuation: curly quotes, then the en and em dash.
_ASCII_PUNCTUATION_MAP = {"‘": "'", "’": "'", "“": '"', "”": '"', "–": "-", "—": "-"}

# All precomposed Latin letters lie below this code point.
_END_OF_LATIN = 0x2200


def ascii_upper(text: Column) -> Column:
    """Convert ASCII letters to uppercase, leaving other characters unchanged."""
    return F.translate(text, string.ascii_lowercase, string.ascii_uppercase)


def remove_substring(text: Column, substring: str) -> Column:
    return F.replace(text, F.lit(substring), F.lit(""))


def empty_to_null(text: Column) -> Column:
    return F.when(text != "", text)


def decode_windows_1252(raw_bytes: Column) -> Column:
    """Decode bytes as Windows-1252, which Spark does not support. It matches Latin-1 except for 0x80 to 0x9F."""
    c1_bytes = bytes(range(0x80, 0xA0))
    as_latin_1 = F.decode(raw_bytes.cast("binary"), "ISO-8859-1")
    return F.translate(
        as_latin_1,
        c1_bytes.decode("latin-1"),
        c1_bytes.decode("cp1252", errors="replace"),
    )


def fold_to_ascii(text: Column) -> Column:
    """Strip accents, normalize quotes and dashes, and replace any other non-ASCII character with ``?``."""
    folding_table = _build_folding_table()
    folded = F.translate(text, "".join(folding_table), "".join(folding_table.values()))
    return F.regexp_replace(folded, r"[^\x00-\x7F]", "?")


@cache
def _build_folding_table() -> dict[str, str]:
    table = dict(_ASCII_PUNCTUATION_MAP)
    for letter in map(chr, range(0x80, _END_OF_LATIN)):
        base, *accents = unicodedata.normalize("NFD", letter)
        if accents and base in string.ascii_letters:
            table[letter] = base
    return table
