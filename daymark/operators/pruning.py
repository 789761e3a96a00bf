"""Rules for removing inactive instruments from the master. Their quotes are always retained."""

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daymark.functions.choices import true_condition_names
from daymark.functions.dates import date_literal
from daymark.functions.text import ascii_upper
from daymark.model import FUNDS, INSTRUMENT_KEY, QUOTE_KEY
from daymark.operators.cleaning import zero_prices


@dataclass(frozen=True)
class PruningRules:
    """The four pruning predicates and their thresholds, evaluated on one activity row per instrument."""

    volume_from_session: int = 5
    stale_sessions: int = 10
    flat_days: int = 12
    dead_name: str = "unclaimed"

    def first_day(self, sessions: list[date]) -> date:
        """Return the start of the lookback period that needs individual quotes. ``sessions`` must be ascending."""
        recent = sessions[-max(self.volume_from_session, self.stale_sessions) :]
        return (
            min(recent[0], recent[-1] - timedelta(self.flat_days))
            if recent
            else date.min
        )

    def flag_zero_volume(self) -> Column:
        """Flag instruments with zero volume before the latest few sessions. Funds report no volume and are exempt."""
        return (F.col("market") != FUNDS) & (F.col("settled_volume") == 0)

    def flag_stale(self) -> Column:
        """Flag listed instruments with no quote in the latest ``stale_sessions`` sessions."""
        is_fresh = F.coalesce(F.col("newest_seq") <= self.stale_sessions, F.lit(False))
        return F.col("is_listed") & ~is_fresh

    def flag_flat_prices(self) -> Column:
        """Flag instruments whose price is unchanged over the last ``flat_days`` days. A single quote counts as flat."""
        return F.col("recent_low") == F.col("recent_high")

    def flag_by_name(self) -> Column:
        return ascii_upper(F.col("inst_name")).contains(
            ascii_upper(F.lit(self.dead_name))
        )


DEFAULT_RULES = PruningRules()


def find_removal_reasons(
    master: DataFrame,
    quotes: DataFrame,
    numbered_sessions: DataFrame,
    as_of: date | None,
    rules: PruningRules = DEFAULT_RULES,
) -> DataFrame:
    """Return one (``reason``, ``market``, ``code``) row per rule match, in a single pass over cleaned quotes.

    The volume and price rules also report quoted instruments missing from ``master``. Quotes before
    ``rules.first_day`` contribute only their volume, so they may be pre-aggregated into ``session_volume``.
    """
    preaggregated_volume = (
        F.col("session_volume") if "session_volume" in quotes.columns else F.lit(None)
    )
    is_recent = F.datediff(date_literal(as_of), "quote_date") < rules.flat_days
    settled_volume = F.when(
        F.col("seq") >= rules.volume_from_session, F.col("volume").cast("decimal(20,0)")
    )
    activity = (
        quotes.join(F.broadcast(numbered_sessions), "quote_date", "left")
        .groupBy(INSTRUMENT_KEY)
        .agg(
            F.sum(F.coalesce(preaggregated_volume, settled_volume)).alias(
                "settled_volume"
            ),
            F.min("seq").alias("newest_seq"),
            F.min(F.when(is_recent, F.col("nav"))).alias("recent_low"),
            F.max(F.when(is_recent, F.col("nav"))).alias("recent_high"),
        )
    )
    listed = master.select(*INSTRUMENT_KEY, "inst_name", F.lit(True).alias("is_listed"))
    conditions = {
        "zero_volume": rules.flag_zero_volume(),
        "stale": rules.flag_stale(),
        "flat_price": rules.flag_flat_prices(),
        "unclaimed": rules.flag_by_name(),
    }
    candidates = activity.join(listed, INSTRUMENT_KEY, "full")
    return candidates.select(
        F.explode(true_condition_names(conditions)).alias("reason"), *INSTRUMENT_KEY
    ).dropna(subset="reason")


def removed_instruments(master: DataFrame, reasons: DataFrame) -> DataFrame:
    """Return the master rows flagged for removal, once per ``reason``."""
    return master.join(reasons, INSTRUMENT_KEY)


def prune_master(master: DataFrame, reasons: DataFrame) -> DataFrame:
    return master.join(reasons, INSTRUMENT_KEY, "left_anti")


def audit_removals(quotes: DataFrame, reasons: DataFrame) -> DataFrame:
    """List everything removed by cleaning: instruments by rule, and zero-priced quotes with their date."""
    dropped_quotes = zero_prices(quotes).select(
        F.lit("zero_price").alias("reason"), *QUOTE_KEY
    )
    return dropped_quotes.unionByName(reasons, allowMissingColumns=True)
