"""As-of price lookups: the latest positive quote on or before a date, with no age limit or session requirement."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daymark.model import INSTRUMENT_KEY, QUOTE_KEY
from daymark.operators.sessions import date_bounds, build_span_predicates
from daymark.operators.skew import lookup_join, salt_hot_keys


def priced(quotes: DataFrame) -> DataFrame:
    return quotes.filter(F.col("nav") > 0)


def get_latest_prices(
    quotes: DataFrame, measures: Sequence[str] = ("nav",)
) -> DataFrame:
    """Return the ``quote_date`` and ``measures`` of each instrument's latest positive quote."""
    return last_rows(priced(quotes), measures)


def last_rows(
    quotes: DataFrame,
    measures: Sequence[str],
    group_keys: Sequence[str] = INSTRUMENT_KEY,
) -> DataFrame:
    """Return the ``quote_date`` and ``measures`` of each group's latest quote. Each task shuffles one row per group."""
    latest_measures = (F.max_by(name, "quote_date").alias(name) for name in measures)
    return quotes.groupBy(*group_keys).agg(
        F.max("quote_date").alias("quote_date"), *latest_measures
    )


def get_history_for_changes(
    changes: DataFrame, history: DataFrame, measures: Sequence[str] = ("nav",)
) -> DataFrame:
    """Return each changed instrument's history from its first changed date onward, plus the latest row before it.

    Rows older than their market's earliest change are aggregated map-side, regardless of how many instruments changed.
    """
    date_ranges = date_bounds(changes).collect()
    is_earlier, _ = build_span_predicates(date_ranges)
    market_history_df = history.filter(
        F.col("market").isin([date_range.market for date_range in date_ranges])
    ).select(*QUOTE_KEY, *measures)
    pruned_df = market_history_df.filter(~is_earlier).unionByName(
        last_rows(market_history_df.filter(is_earlier), measures)
    )
    changed_df = lookup_join(
        pruned_df, date_bounds(changes, INSTRUMENT_KEY), INSTRUMENT_KEY, "inner"
    )
    group_date = F.when(F.col("quote_date") >= F.col("first_date"), F.col("quote_date"))
    return last_rows(
        changed_df.withColumn("day", group_date), measures, [*INSTRUMENT_KEY, "day"]
    ).drop("day")


def asof_join_quotes(
    df: DataFrame,
    date_column: str,
    quotes: DataFrame,
    measures: Sequence[str] = ("nav",),
) -> DataFrame:
    """Add the ``quote_date`` and ``measures`` of the instrument's latest positive quote as of each row's date.

    Rows and quotes are unioned and sorted per instrument in a single shuffle. A hot instrument is salted across
    many window partitions, each with a subset of its rows and a copy of its few quotes.
    """
    right_df = priced(quotes).select(
        *INSTRUMENT_KEY,
        F.col("quote_date").alias(date_column),
        F.struct("quote_date", *measures).alias("quote")
    )
    left_df, right_df, join_keys = salt_hot_keys(df, right_df, INSTRUMENT_KEY[::-1])
    is_left_row = F.col("quote").isNull()
    asof_window = (
        Window.partitionBy(join_keys)
        .orderBy(date_column, is_left_row)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    filled_df = right_df.unionByName(left_df, allowMissingColumns=True).withColumn(
        "in_force", F.last("quote", ignorenulls=True).over(asof_window)
    )
    return filled_df.filter(is_left_row).select(*df.columns, "in_force.*")
