"""Detection and repair of invalid prices."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daymark.functions.choices import true_condition_names
from daymark.functions.numbers import digit_count, shift_right, to_ticks
from daymark.model import FUNDS, INSTRUMENT_KEY, QUOTE_KEY, order_keys_code_first
from daymark.operators.sessions import filter_trading_days
from daymark.runtime import in_bounded_tasks

# A relative NAV increase above this between consecutive sessions indicates a misplaced decimal point.
JUMP_THRESHOLD = 6


def drop_zero_prices(quotes: DataFrame) -> DataFrame:
    return quotes.filter(F.col("nav") != 0)


def zero_prices(quotes: DataFrame) -> DataFrame:
    return quotes.filter(F.col("nav") == 0)


def detect_scale_jumps(
    quotes: DataFrame,
    numbered_sessions: DataFrame,
    threshold: float = JUMP_THRESHOLD,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Return the fund NAVs whose relative ``rise`` from the previous session exceeds ``threshold``.

    ``shift_digits`` is the inferred decimal point shift. It is the digit count of the rounded rise, so a
    NAV 10.4 times the previous one gives 1, while 10.5 times gives 2.
    Columns in ``carry`` are included for both rows, prefixed with ``prev_`` for the earlier one.
    """
    fund_quotes = quotes.filter(F.col("market") == FUNDS)
    funds = in_bounded_tasks(
        filter_trading_days(drop_zero_prices(fund_quotes), numbered_sessions),
        ["code"],
        fund_quotes.count(),
    )
    by_date = Window.partitionBy("code").orderBy("quote_date")
    pairs = funds.select(
        "code",
        "quote_date",
        "nav",
        F.lag("quote_date").over(by_date).alias("prev_date"),
        F.when(
            F.lag("seq").over(by_date) == F.col("seq") + 1, F.lag("nav").over(by_date)
        ).alias("prev_nav"),
        *carry,
        *(F.lag(name).over(by_date).alias(f"prev_{name}") for name in carry),
    )
    jumps = pairs.withColumn(
        "rise", _relative_change(F.col("prev_nav"), F.col("nav"))
    ).filter(F.col("rise") > threshold)
    return jumps.withColumn("shift_digits", digit_count(F.col("rise")))


def repair_scale_jumps(
    quotes: DataFrame, numbered_sessions: DataFrame, threshold: float = JUMP_THRESHOLD
) -> DataFrame:
    """Undo the decimal point shift in all of a fund's NAVs after a jump, and add ``shift_digits``.

    Jumps are defined as in ``detect_scale_jumps``, and multiple jumps compound. Only ``nav`` is modified.
    Detection and repair share a single shuffle of the fund rows only.
    """
    is_fund = F.col("market") == FUNDS
    funds = quotes.filter(is_fund).join(
        F.broadcast(numbered_sessions), "quote_date", "left"
    )
    funds = in_bounded_tasks(
        funds, order_keys_code_first(INSTRUMENT_KEY), quotes.filter(is_fund).count()
    )
    funds = funds.withColumn(
        "on_session", F.when(F.col("seq").isNotNull(), F.struct("seq", "nav"))
    )
    funds = funds.withColumn(
        "next",
        F.expr(
            "lead(on_session) ignore nulls over (partition by code, market order by quote_date)"
        ),
    )
    rise = F.when(
        F.col("next.seq") == F.col("seq") - 1,
        _relative_change(F.col("nav"), F.col("next.nav")),
    )
    by_date = Window.partitionBy(order_keys_code_first(INSTRUMENT_KEY)).orderBy(
        "quote_date"
    )
    preceding_rows = by_date.rowsBetween(Window.unboundedPreceding, -1)
    digits = F.zeroifnull(
        F.sum(F.when(rise > threshold, digit_count(rise))).over(preceding_rows)
    )
    shifted = funds.select(*quotes.columns, digits.cast("int").alias("shift_digits"))
    shifted = shifted.withColumn(
        "nav", shift_right(F.col("nav"), F.col("shift_digits"))
    )
    return (
        quotes.filter(~is_fund)
        .withColumn("shift_digits", F.lit(0))
        .unionByName(shifted)
    )


def repair_known_jumps(quotes: DataFrame, jumps: DataFrame) -> DataFrame:
    """Repair any subset of quotes as ``repair_scale_jumps`` would, using ``jumps`` detected in the full dataset."""

    def add_if_earlier(acc: Column, jump: Column) -> Column:
        return acc + F.when(
            jump["prev_date"] < F.col("quote_date"), jump["shift_digits"]
        ).otherwise(0)

    # A fund has at most one jump per session, so the session count bounds the size of these arrays.
    jumps_by_fund = jumps.groupBy("code").agg(
        F.collect_list(F.struct("prev_date", "shift_digits")).alias("jumps")
    )
    digits = F.zeroifnull(F.aggregate("jumps", F.lit(0), add_if_earlier)).alias(
        "shift_digits"
    )
    joined = quotes.join(
        jumps_by_fund.withColumn("market", F.lit(FUNDS)), INSTRUMENT_KEY, "left"
    ).select(*quotes.columns, digits)
    return joined.withColumn("nav", shift_right(F.col("nav"), F.col("shift_digits")))


def find_funds_with_changed_jumps(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return each ``code`` whose jumps changed, with the date ``after`` which its repairs are affected."""
    jump_columns = ["code", "prev_date", "shift_digits"]
    changed = (
        old.select(jump_columns)
        .union(new.select(jump_columns))
        .groupBy(jump_columns)
        .count()
        .filter(F.col("count") == 1)
    )
    return changed.groupBy("code").agg(F.min("prev_date").alias("after"))


def clean_quotes(quotes: DataFrame, numbered_sessions: DataFrame) -> DataFrame:
    """Drop zero prices, then repair decimal shifts."""
    return repair_scale_jumps(drop_zero_prices(quotes), numbered_sessions)


def _relative_change(old: Column, new: Column) -> Column:
    # Use a single division of whole ticks so that a change of exactly 6 or 9.5 has no rounding error.
    return F.try_divide(to_ticks(new) - to_ticks(old), to_ticks(old))


def quote_faults(quotes: DataFrame, sessions: DataFrame) -> DataFrame:
    """Return one row per quote and failed consistency or calendar check, named in ``fault``."""
    low, high = F.col("low_px"), F.col("high_px")
    fault_conditions = {
        "off_session": F.col("is_session").isNull(),
        "nav_not_positive": F.col("nav") <= 0,
        "high_below_low": high < low,
        "nav_outside_range": (low <= high) & ~F.col("nav").between(low, high),
        "open_outside_range": (low <= high) & ~F.col("open_px").between(low, high),
        "negative_volume": F.col("volume") < 0,
    }
    joined = quotes.join(
        F.broadcast(sessions.withColumn("is_session", F.lit(True))),
        "quote_date",
        "left",
    )
    faults = joined.select(
        *QUOTE_KEY, F.explode(true_condition_names(fault_conditions)).alias("fault")
    )
    return faults.filter(F.col("fault").isNotNull())
