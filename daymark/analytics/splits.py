"""Distinguish share splits from price errors using exchange notices, and split-adjust the price history."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daymark.functions.numbers import to_ticks
from daymark.model import BSE, INSTRUMENT_KEY, NSE, QUOTE_KEY, order_keys_code_first
from daymark.operators.asof import priced
from daymark.runtime import in_bounded_tasks

ANNOUNCED = "announced"
# Verdicts that need manual review: a notice without a matching price move, and a price jump without a notice.
SUSPICIOUS = ("contradicted", "unexplained")

# Tolerance bounds for a close on the pre-split basis, in tenths of the previous close.
_LEAST_TENTHS, _MOST_TENTHS = 7, 14

_SHARE_KEY = order_keys_code_first(INSTRUMENT_KEY)


def get_active_notices(actions: DataFrame) -> DataFrame:
    """Return the latest notice per instrument and ``ex_date``, unless it is withdrawn or lacks a share count."""
    terms = F.max_by(F.struct("shares_before", "shares_after", "status"), "notice_id")
    latest_notices = (
        actions.dropna(subset="ex_date")
        .groupBy(*INSTRUMENT_KEY, "ex_date")
        .agg(terms.alias("terms"))
    )
    is_valid = (
        (F.col("status") == ANNOUNCED)
        & (F.col("shares_before") > 0)
        & (F.col("shares_after") > 0)
    )
    return (
        latest_notices.select(*INSTRUMENT_KEY, "ex_date", "terms.*")
        .filter(is_valid)
        .drop("status")
    )


def adjust_for_splits(quotes: DataFrame, actions: DataFrame) -> DataFrame:
    """Return positive-price share quotes with a price move ``verdict`` and split-adjusted close and volume.

    A notice applies to the first quote on or after its ex-date, and is a ``split`` only if the price move confirms it.
    ``split_factor`` is the product of all later split ratios.
    """
    later_quotes_window = (
        Window.partitionBy(_SHARE_KEY)
        .orderBy(F.desc("quote_date"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    split_factor = F.coalesce(
        F.product(F.when(F.col("verdict") == "split", F.col("ratio"))).over(
            later_quotes_window
        ),
        F.lit(1.0),
    )
    return (
        _classify_price_moves(quotes, actions)
        .withColumn("split_factor", split_factor)
        .select(
            *QUOTE_KEY,
            "nav",
            "ratio",
            "verdict",
            "split_factor",
            (F.col("nav") / F.col("split_factor")).alias("adjusted_nav"),
            (F.col("volume") * F.col("split_factor")).alias("adjusted_volume"),
        )
    )


def confirmed_splits(quotes: DataFrame, actions: DataFrame) -> DataFrame:
    """Return the active notices confirmed by a matching price move."""
    confirmed = _classify_price_moves(quotes, actions).filter(
        F.col("verdict") == "split"
    )
    return confirmed.select(*INSTRUMENT_KEY, F.inline("notices"))


def _classify_price_moves(quotes: DataFrame, actions: DataFrame) -> DataFrame:
    """Classify each price move against the active split notices.

    Quotes and notices share one shuffle by instrument. An instrument has at most one of each per date.
    """
    share_quotes = priced(quotes.filter(F.col("market").isin(NSE, BSE))).select(
        *QUOTE_KEY, "nav", "volume"
    )
    timeline = share_quotes.unionByName(
        get_active_notices(actions), allowMissingColumns=True
    )
    timeline = in_bounded_tasks(timeline, _SHARE_KEY, share_quotes.count())
    timeline_window = Window.partitionBy(_SHARE_KEY).orderBy(
        F.coalesce("quote_date", "ex_date").desc()
    )
    notice = F.struct("ex_date", "shares_before", "shares_after")
    quotes_with_notices = (
        timeline.withColumn("quote_date", F.min("quote_date").over(timeline_window))
        .dropna(subset="quote_date")
        .groupBy(order_keys_code_first(QUOTE_KEY))
        .agg(
            *(F.max(name).alias(name) for name in ("nav", "volume")),
            *(
                F.product(name).alias(name)
                for name in ("shares_before", "shares_after")
            ),
            F.collect_list(F.when(F.col("ex_date").isNotNull(), notice)).alias(
                "notices"
            ),
        )
    )

    quote_window = Window.partitionBy(_SHARE_KEY).orderBy(F.desc("quote_date"))
    prev_ticks = F.col("previous")
    has_notice = prev_ticks.isNotNull() & F.col("shares_before").isNotNull()
    shares_before, shares_after = (
        F.when(has_notice, F.col(name)).otherwise(1.0)
        for name in ("shares_before", "shares_after")
    )
    # Cross-multiply whole numbers so that a close exactly on a bound is within tolerance.
    bounds = (
        prev_ticks * shares_before * tenths for tenths in (_LEAST_TENTHS, _MOST_TENTHS)
    )
    in_tolerance = prev_ticks.isNull() | (
        to_ticks(F.col("nav")) * shares_after * 10
    ).between(*bounds)
    verdict = (
        F.when(has_notice & in_tolerance, "split")
        .when(has_notice, "contradicted")
        .when(in_tolerance, "none")
    )
    return quotes_with_notices.withColumn(
        "previous", to_ticks(F.lead("nav").over(quote_window))
    ).withColumns(
        {
            "ratio": shares_after / shares_before,
            "verdict": verdict.otherwise("unexplained"),
        }
    )
