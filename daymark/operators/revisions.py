"""Quote deduplication and upserts into stored rows.

Every run refetches the last few days, so the same key arrives many times. Deduplication uses aggregates,
which combine duplicates before the shuffle and do not depend on row order.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daymark.model import QUOTE_COLUMNS, QUOTE_KEY, order_keys_code_first

# Tie-breakers for rows with the same key and run, starting with volume. The greatest wins and nulls rank lowest.
PRECEDENCE = ("volume", "nav", "open_px", "high_px", "low_px", "adjclose")

# Number of calendar days that each run refetches.
REFETCH_DAYS = 3


def deduplicate_quotes(
    quotes: DataFrame, keys: Sequence[str] = QUOTE_KEY, first: Sequence[str] = ()
) -> DataFrame:
    """Keep the highest-ranked row per key, ranking by the ``first`` columns and then by ``PRECEDENCE``."""
    rank_columns = [*first, *PRECEDENCE]
    other_columns = [
        name for name in quotes.columns if name not in (*keys, *rank_columns)
    ]
    deduplicated = quotes.groupBy(order_keys_code_first(keys)).agg(
        F.max(F.struct(*rank_columns, *other_columns)).alias("best")
    )
    return deduplicated.select(*keys, "best.*").select(quotes.columns)


def get_latest_quotes(quotes: DataFrame) -> DataFrame:
    """Return each key's highest-ranked row from its latest ``run_no``. A null run ranks lowest."""
    return deduplicate_quotes(quotes, first=["run_no"])


def compare_with_stored(
    incoming: DataFrame, stored: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split incoming quotes into upserts (new or higher-ranked) and outranked rows, with the stored rank as ``stored``.

    Keys must be unique in both inputs. Duplicates of the stored quote appear in neither result.
    """
    rank = F.struct("run_no", *PRECEDENCE)
    joined = incoming.join(
        stored.select(*QUOTE_KEY, rank.alias("stored")),
        order_keys_code_first(QUOTE_KEY),
        "left",
    )
    compared = joined.select(*QUOTE_KEY, *joined.columns[len(QUOTE_KEY) :])
    upserts = compared.filter(F.col("stored").isNull() | (rank > F.col("stored")))
    return upserts.select(incoming.columns), compared.filter(rank < F.col("stored"))


def collect_run_numbers(df: DataFrame) -> list[int]:
    """Collect the distinct run numbers, oldest first. There is only about one run per day."""
    return sorted(run_no for (run_no,) in df.select("run_no").distinct().collect())


def select_run_quote_columns(batches: DataFrame) -> DataFrame:
    """Select the quote columns and ``run_no``."""
    return batches.select(*QUOTE_COLUMNS, "run_no")


def with_null_run_no(stored: DataFrame, *extra_columns: str) -> DataFrame:
    """Return stored quotes with a null ``run_no``, which sorts before every run."""
    return stored.select(
        *QUOTE_COLUMNS, *extra_columns, F.lit(None).cast("bigint").alias("run_no")
    )


def upsert(stored: DataFrame, changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Replace matching rows in full, nulls included, and insert new ones. Keys must be unique in ``changes``."""
    return (
        stored.join(changes, order_keys_code_first(keys), "left_anti")
        .select(changes.columns)
        .unionByName(changes)
    )


def upsert_history(stored: DataFrame, changes: DataFrame) -> DataFrame:
    """Upsert quotes on ``QUOTE_KEY``."""
    return upsert(stored, changes, QUOTE_KEY)


def upsert_newest(stored: DataFrame, changes: DataFrame) -> DataFrame:
    """Upsert quotes, keeping the latest version of each key. Tolerates duplicate and out-of-order rows."""
    return get_latest_quotes(changes.unionByName(stored))


def filter_to_changed_days(stored: DataFrame, changes: DataFrame) -> DataFrame:
    """Keep stored quotes whose market and date appear in ``changes``. The calendar bounds the broadcast size."""
    join_keys = ["market", "quote_date"]
    return stored.join(
        F.broadcast(changes.select(join_keys).distinct()), join_keys, "left_semi"
    )
