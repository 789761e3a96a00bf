"""Daily returns and derived statistics.

Only positive prices on trading sessions are used. Windows are partitioned by instrument, with one quote per date.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daymark.functions.numbers import to_ticks
from daymark.model import BENCHMARK, INDEX, INSTRUMENT_KEY, QUOTE_KEY
from daymark.operators.asof import priced
from daymark.operators.sessions import (
    filter_trading_days,
    last_n_sessions,
    build_numbered_sessions,
    filter_since_first_session,
)

# A daily return of this magnitude or more is treated as a price error or a split.
IMPLAUSIBLE_RETURN = 0.5

# Minimum number of returns needed to estimate an instrument's standard deviation.
MIN_RETURNS = 20


def session_prices(quotes: DataFrame, calendar: DataFrame | None = None) -> DataFrame:
    """Return positive-price quotes with their session ``seq``. The calendar is derived from ``quotes`` by default."""
    return filter_trading_days(
        priced(quotes),
        build_numbered_sessions(quotes) if calendar is None else calendar,
    )


def daily_returns(quotes: DataFrame, calendar: DataFrame | None = None) -> DataFrame:
    """Compute each instrument's ``day_return`` between consecutive sessions, dated at the later session."""
    window = Window.partitionBy(INSTRUMENT_KEY).orderBy(F.desc("seq"))
    prev_nav = F.when(
        F.lag("seq").over(window) == F.col("seq") + 1, F.lag("nav").over(window)
    )
    pairs = session_prices(quotes, calendar).select(
        *QUOTE_KEY, "seq", "nav", prev_nav.alias("prev_nav")
    )
    # Use a single division of integer ticks so that equal ratios produce identical doubles.
    prev_ticks = to_ticks(F.col("prev_nav"))
    curr_ticks = to_ticks(F.col("nav"))
    return pairs.filter(F.col("prev_nav").isNotNull()).withColumn(
        "day_return", (curr_ticks - prev_ticks) / prev_ticks
    )


def filter_plausible_returns(returns: DataFrame) -> DataFrame:
    return returns.filter(F.abs("day_return") < IMPLAUSIBLE_RETURN)


def filter_benchmark(df: DataFrame, benchmark: str = BENCHMARK) -> DataFrame:
    """Filter to the benchmark index. The result has one row per date, so it is safe to broadcast."""
    return df.filter((F.col("market") == INDEX) & (F.col("code") == benchmark))


def with_index_return(
    returns: DataFrame, how: str = "inner", benchmark: str = BENCHMARK
) -> DataFrame:
    """Join share and fund returns to the benchmark's ``index_return`` by date."""
    index_returns = filter_benchmark(returns, benchmark).select(
        "quote_date", F.col("day_return").alias("index_return")
    )
    return returns.filter(F.col("market") != INDEX).join(
        F.broadcast(index_returns), "quote_date", how
    )


def rolling_volatility(returns: DataFrame, sessions: int = 20) -> DataFrame:
    """Compute each instrument's rolling return count and sample standard deviation over ``sessions`` sessions."""
    rolling_window = (
        Window.partitionBy(INSTRUMENT_KEY)
        .orderBy(F.desc("seq"))
        .rangeBetween(1 - sessions, 0)
    )
    return returns.select(
        *QUOTE_KEY,
        "day_return",
        F.count("*").over(rolling_window).alias("return_count"),
        F.stddev_samp("day_return").over(rolling_window).alias("volatility"),
    )


def index_exposure(
    returns: DataFrame, benchmark: str = BENCHMARK, min_pairs: int = MIN_RETURNS
) -> DataFrame:
    """Compute volatility, beta and correlation against the benchmark. Ratios with a zero denominator are null."""
    day_return = F.col("day_return")
    index_return = F.col("index_return")
    covariance = F.covar_samp(day_return, index_return)
    index_varies = F.min(index_return) < F.max(index_return)
    instrument_varies = F.min(day_return) < F.max(day_return)
    return (
        with_index_return(filter_plausible_returns(returns), benchmark=benchmark)
        .groupBy(INSTRUMENT_KEY)
        .agg(
            F.count("*").alias("pair_count"),
            F.stddev_samp(day_return).alias("volatility"),
            F.when(
                index_varies, F.try_divide(covariance, F.var_samp(index_return))
            ).alias("beta"),
            F.when(
                index_varies & instrument_varies,
                F.try_divide(
                    covariance, F.stddev_samp(day_return) * F.stddev_samp(index_return)
                ),
            ).alias("correlation"),
        )
        .filter(F.col("pair_count") >= min_pairs)
    )


def recent_return_series(
    quotes: DataFrame, calendar: DataFrame, sessions: int = 60, min_returns: int = 50
) -> DataFrame:
    """Collect each instrument's recent plausible returns into a ``series`` array, newest first.

    Missing returns are filled with 0. Instruments with fewer than ``min_returns`` returns are dropped.
    """
    recent_sessions = last_n_sessions(calendar, sessions + 1)
    length = F.least(F.max("seq").over(Window.partitionBy()), F.lit(sessions))
    lengths = recent_sessions.select("quote_date", length.alias("length"))
    returns = filter_trading_days(
        filter_plausible_returns(
            daily_returns(
                filter_since_first_session(quotes, recent_sessions), recent_sessions
            )
        ),
        lengths,
    )
    returns_by_session = returns.groupBy(*INSTRUMENT_KEY, "length").agg(
        F.map_from_entries(F.collect_list(F.struct("seq", "day_return"))).alias(
            "returns"
        )
    )
    series = F.transform(
        F.sequence(F.lit(1), "length"),
        lambda seq: F.coalesce(F.try_element_at("returns", seq), F.lit(0.0)),
    )
    return returns_by_session.filter(F.size("returns") >= min_returns).select(
        *INSTRUMENT_KEY, series.alias("series")
    )


def find_return_outliers(
    returns: DataFrame, num_stddevs: float = 4, min_returns: int = MIN_RETURNS
) -> DataFrame:
    """Find outlier returns by iterative sigma clipping. ``round_no`` is the iteration that flagged each one.

    A large outlier inflates the standard deviation and masks smaller ones, so clipping repeats until none are found.
    """

    @F.arrow_udf("array<int>")
    def sigma_clip_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            clip_rounds = [
                _sigma_clip(series.values.to_numpy(), num_stddevs, min_returns)
                for series in batch
            ]
            yield pa.array(clip_rounds, pa.list_(pa.int32()))

    series = returns.groupBy(INSTRUMENT_KEY).agg(
        F.sort_array(F.collect_list(F.struct("quote_date", "day_return"))).alias("day")
    )
    flagged = series.withColumn("round_no", sigma_clip_udf("day.day_return"))
    exploded = flagged.select(
        *INSTRUMENT_KEY, F.inline(F.arrays_zip("day", "round_no"))
    )
    return exploded.filter(F.col("round_no") > 0).select(
        *INSTRUMENT_KEY, "day.*", "round_no"
    )


def _sigma_clip(values: np.ndarray, num_stddevs: float, min_count: int) -> np.ndarray:
    """Return the iteration in which each value was clipped, or 0 if it was not."""
    clip_rounds = np.zeros(len(values), np.int32)
    while True:
        inliers = values[clip_rounds == 0]
        if len(inliers) < min_count or inliers.min() == inliers.max():
            return clip_rounds
        is_outlier = np.abs(values - inliers.mean()) > num_stddevs * inliers.std(ddof=1)
        is_new_outlier = is_outlier & (clip_rounds == 0)
        if not is_new_outlier.any():
            return clip_rounds
        clip_rounds[is_new_outlier] = clip_rounds.max() + 1
