"""Numeric parsing and price arithmetic shared across jobs."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from daymark.model import PRICE_TYPE

TICKS_PER_UNIT = 10_000

_PLAIN_NUMBER = r"\A-?[0-9]++(?:\.[0-9]++)?\z"

# A price has twelve digits, so a shift by thirteen or more always yields zero.
_MAX_SHIFT_DIGITS = 13


def parse_number(text: Column, kind: str = PRICE_TYPE) -> Column:
    """Cast a plain decimal string to type ``kind``. Return null on overflow or other input, e.g. ``-`` or ``1e3``."""
    return F.when(text.rlike(_PLAIN_NUMBER), text.try_cast(kind))


def parse_volume(text: Column) -> Column:
    """Parse an integer, which feeds may format with decimals (``700.00``). Return null for anything else."""
    number = text.try_cast("decimal(23,4)")
    from_decimal = F.when(number % 1 == 0, number.try_cast("bigint"))
    volume = F.when(text.contains("."), from_decimal).otherwise(text.try_cast("bigint"))
    return F.when(text.rlike(_PLAIN_NUMBER), volume)


def to_ticks(price: Column) -> Column:
    """Convert a price to integer ticks (ten-thousandths) for exact arithmetic that is cheaper than decimals."""
    return F.rint(price.cast("double") * TICKS_PER_UNIT).cast("bigint")


def percent_change(old: Column, new: Column) -> Column:
    """Return the percentage change between two prices, or null if the old price is zero."""
    return F.try_divide((to_ticks(new) - to_ticks(old)) * 100, to_ticks(old))


def percent_ticks(old: Column, new: Column) -> Column:
    """Return the change from a positive price in ten-thousandths of a percent, rounded half away from zero."""
    base = to_ticks(old)
    change = to_ticks(new) - to_ticks(old)
    rounding_offset = F.when(new < old, -base).otherwise(base)
    return F.call_function(
        "div", 2 * 100 * TICKS_PER_UNIT * change + rounding_offset, 2 * base
    )


def from_ticks(ticks: Column, kind: str) -> Column:
    """Convert integer ticks (ten-thousandths) to a decimal of type ``kind``."""
    return (ticks.cast("decimal(28,0)") * F.lit(Decimal(1) / TICKS_PER_UNIT)).cast(kind)


def digit_count(ratio: Column) -> Column:
    """Count the digits of a positive ratio after rounding to an integer: 9.4 has one and 9.5 has two."""
    return F.length(F.round(ratio).cast("bigint").cast("string"))


def shift_right(price: Column, digits: Column) -> Column:
    """Divide a price by ``10 ** digits`` exactly, then round to the price type."""
    factors = F.array(
        *(F.lit(Decimal(1).scaleb(-power)) for power in range(_MAX_SHIFT_DIGITS + 1))
    )
    shifted = price * factors[F.least(digits, F.lit(_MAX_SHIFT_DIGITS))]
    return F.when(digits == 0, price).otherwise(shifted.cast(PRICE_TYPE))
