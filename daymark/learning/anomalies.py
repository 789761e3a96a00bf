"""Anomaly detection for incoming quotes using per-instrument robust z-scores.

The model is a table of *profiles*. Each holds the centre and spread of an instrument's log returns
and log volumes, estimated from quantiles to be robust to errors in the history. Spreads are shrunk
towards a market-level prior, more strongly for instruments with fewer observations.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daymark.functions.dates import date_literal
from daymark.model import INSTRUMENT_KEY, QUOTE_KEY
from daymark.operators.asof import get_history_for_changes, priced
from daymark.operators.revisions import (
    get_latest_quotes,
    upsert,
    select_run_quote_columns,
)
from daymark.operators.sessions import (
    build_calendar,
    number_sessions,
    to_local_relation,
    session_dates,
)
from daymark.operators.skew import lookup_join
from daymark.storage.scratch import materialize

# Quotes whose absolute z-score exceeds this threshold are flagged for review.
REVIEW_SCORE = 6.0

# The cap on all scores, also assigned to quotes with a non-positive price.
MAX_SCORE = 1000.0

# Lower bounds on the spreads, so the first change in a constant price or volume doesn't get an infinite z-score.
_MIN_SPREAD = {"move": 0.0005, "log_volume": 0.1}

# The weight of the prior (the market's median spread), as an equivalent number of observations.
_PRIOR_WEIGHT = 5

# The distance between the 10th and 90th percentile of a standard normal distribution.
_DECILE_RANGE = 2.563


def fit_profiles(history: DataFrame) -> DataFrame:
    """Fit one profile for each instrument with at least one positive price."""
    agg_exprs = []
    for name in _MIN_SPREAD:
        deciles = F.percentile(name, [0.1, 0.5, 0.9])
        agg_exprs += [
            F.count(name).alias(f"{name}_count"),
            deciles[1].alias(f"{name}_centre"),
            ((deciles[2] - deciles[0]) / _DECILE_RANGE).alias(f"{name}_spread"),
        ]
    features = priced(_with_features(history, session_dates(history)))
    stats = materialize(features.groupBy(INSTRUMENT_KEY).agg(*agg_exprs), "profiles")
    market_priors = stats.groupBy("market").agg(
        *(
            F.percentile_approx(f"{name}_spread", 0.5).alias(f"{name}_prior")
            for name in _MIN_SPREAD
        )
    )

    def shrink_spread(name: str) -> Column:
        count, spread, prior = (
            F.col(f"{name}_{suffix}") for suffix in ("count", "spread", "prior")
        )
        pooled = (count * F.zeroifnull(spread) + _PRIOR_WEIGHT * prior) / (
            count + _PRIOR_WEIGHT
        )
        return F.when(prior.isNotNull(), F.greatest(pooled, F.lit(_MIN_SPREAD[name])))

    joined = lookup_join(stats, market_priors, ["market"])
    return joined.withColumns(
        {f"{name}_spread": shrink_spread(name) for name in _MIN_SPREAD}
    ).select(stats.columns)


def score_quotes(
    batches: DataFrame, history: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Score the latest incoming version of each key and flag anomalies with ``needs_review`` and a ``reason``.

    ``price_z`` is the z-score of the return since ``prev_nav``, the last preceding positive price, whether stored
    or incoming. ``volume_z`` is the z-score of the log volume. ``score`` is the larger absolute value, or null
    when there is no baseline, e.g. for a new instrument.
    """
    incoming = materialize(
        get_latest_quotes(select_run_quote_columns(batches)).select(
            *QUOTE_KEY, "nav", "volume", "run_no"
        ),
        "incoming",
    )
    stored = incoming.limit(0).unionByName(
        get_history_for_changes(incoming, priced(history)), allowMissingColumns=True
    )
    features = _with_features(
        upsert(stored, incoming, QUOTE_KEY), session_dates(history, incoming)
    )
    with_profiles = features.filter(F.col("run_no").isNotNull()).join(
        profiles, INSTRUMENT_KEY, "left"
    )

    price_z = (F.col("move") - F.zeroifnull("move_centre")) / F.col("move_spread")
    volume_z = (F.col("log_volume") - F.col("log_volume_centre")) / F.col(
        "log_volume_spread"
    )
    is_unpriced = F.col("nav") <= 0
    max_abs_z = F.greatest(F.abs(price_z), F.abs(volume_z))
    reason = (
        F.when(is_unpriced, "not_positive")
        .when(F.abs(price_z) > REVIEW_SCORE, "price_move")
        .when(F.abs(volume_z) > REVIEW_SCORE, "volume")
    )
    return with_profiles.select(
        *QUOTE_KEY,
        "run_no",
        "nav",
        "prev_nav",
        "volume",
        price_z.alias("price_z"),
        volume_z.alias("volume_z"),
        F.when(is_unpriced | (max_abs_z > MAX_SCORE), MAX_SCORE)
        .otherwise(max_abs_z)
        .alias("score"),
        reason.isNotNull().alias("needs_review"),
        reason.alias("reason"),
    )


def _with_features(quotes: DataFrame, sessions: DataFrame) -> DataFrame:
    """Add ``prev_nav``, ``log_volume`` and ``move``, the log return scaled to one session assuming a random walk."""
    sessions = to_local_relation(sessions)
    session_count, latest_date = sessions.agg(F.count("*"), F.max("quote_date")).first()
    days = build_calendar(number_sessions(sessions)).select(
        F.col("cal_date").alias("quote_date"),
        F.count("seq").over(Window.orderBy("cal_date")).alias("elapsed"),
    )
    elapsed = F.coalesce(
        "elapsed",
        F.when(
            F.col("quote_date") > date_literal(latest_date), session_count
        ).otherwise(0),
    )
    nav = F.col("nav")
    preceding = (
        Window.partitionBy(INSTRUMENT_KEY)
        .orderBy("quote_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    lag_cols = {
        f"prev_{name}": F.last(F.when(nav > 0, F.col(name)), ignorenulls=True).over(
            preceding
        )
        for name in ("nav", "elapsed")
    }
    session_gap = F.greatest(F.col("elapsed") - F.col("prev_elapsed"), F.lit(1))
    scaled_return = (F.log(nav) - F.log("prev_nav")) / F.sqrt(session_gap)
    lagged = (
        quotes.join(F.broadcast(days), "quote_date", "left")
        .withColumn("elapsed", elapsed)
        .withColumns(lag_cols)
    )
    return lagged.withColumns({"move": scaled_return, "log_volume": F.log("volume")})
