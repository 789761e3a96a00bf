"""Reconciliation of delivered quotes against the current archives."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daymark.model import FILL, QUOTE_KEY, RUN, STORED, order_keys_code_first
from daymark.operators.revisions import PRECEDENCE, deduplicate_quotes
from daymark.runtime import in_bounded_tasks

QUOTE_STATUSES = ARCHIVED, WAITING, SUPERSEDED, REPLACED, MISSING = (
    "archived",
    "waiting",
    "superseded",
    "replaced",
    "missing",
)


def quote_fates(
    delivered: DataFrame, raw: DataFrame, processed: DataFrame, was_applied: Column
) -> DataFrame:
    """Return the highest-precedence quote per run and key, with its reconciliation status in ``fate``.

    A quote is ``archived`` if it is in both archives, and ``waiting`` if only in the raw one, e.g. on a non-trading
    day. It is ``superseded`` if the stored quote takes precedence, and ``replaced`` if its run ``was_applied`` and a
    backfill or staged file supplies its key. Otherwise it is ``missing``: the archives have no row or an older one.
    """
    rank = F.struct("run_no", *PRECEDENCE)
    raw_rank = F.col("in_raw")
    keys = order_keys_code_first(QUOTE_KEY)
    row_count = sum(df.count() for df in (delivered, raw, processed))
    delivered, raw, processed = (
        in_bounded_tasks(df, keys, row_count) for df in (delivered, raw, processed)
    )
    joined = (
        deduplicate_quotes(delivered, [*QUOTE_KEY, "run_no"])
        .join(raw.select(*QUOTE_KEY, rank.alias("in_raw")), keys, "left")
        .join(
            processed.select(*QUOTE_KEY, rank.alias("in_processed"), "origin"),
            keys,
            "left",
        )
    )
    status = (
        F.when(
            raw_rank == rank,
            F.when(F.col("in_processed") == rank, ARCHIVED).otherwise(WAITING),
        )
        .when(raw_rank > rank, SUPERSEDED)
        .when(was_applied & ~F.col("origin").isin(STORED, RUN, FILL), REPLACED)
        .otherwise(MISSING)
    )
    return joined.select(*delivered.columns, status.alias("fate"))


def fate_totals(statuses: DataFrame) -> DataFrame:
    """Count the keys in each status per run and market."""
    counts = (
        F.count_if(F.col("fate") == status).alias(f"{status}_keys")
        for status in QUOTE_STATUSES
    )
    return statuses.groupBy("run_no", "market").agg(*counts)
