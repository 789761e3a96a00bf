"""Hot key detection and skew-tolerant joins.

Two session settings control them:

``spark.daymark.hotKeyRows``
    The row count at or below which a key is not worth splitting.
``spark.daymark.broadcastBytes``
    The maximum measured size at which a lookup table is broadcast.
"""

import logging
import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daymark.runtime import get_shuffle_partitions

_log = logging.getLogger(__name__)

HOT_KEY_ROWS_CONF = "spark.daymark.hotKeyRows"
BROADCAST_BYTES_CONF = "spark.daymark.broadcastBytes"

_DEFAULTS = {HOT_KEY_ROWS_CONF: 50_000, BROADCAST_BYTES_CONF: 32 * 2**20}
_BYTES_PER_VALUE = 16

# Salt buckets are hash-partitioned, so they are kept smaller than a partition to even out collisions.
_SALT_BUCKETS_PER_PARTITION = 8

# Target number of sampled rows for the smallest hot key, which makes its count accurate to about 3%.
_SAMPLED_ROWS = 1000


@dataclass(frozen=True)
class HotKeys:
    """A predicate matching rows with hot keys, and the number of buckets to split those rows into."""

    is_hot: Column
    pieces: int

    def deal(self, facts: DataFrame, salt_column: str) -> DataFrame:
        """Add a salt column that distributes hot-key rows across the buckets.

        The salt is a hash of the whole row, so it is deterministic across task retries. Rows need a
        column that distinguishes duplicates, such as an id.
        """
        return facts.withColumn(
            salt_column, F.pmod(F.hash(*facts.columns), self._salts())
        )

    def repeat(self, lookup: DataFrame, salt_column: str) -> DataFrame:
        """Replicate hot-key rows once per salt value, so that every bucket can join to them."""
        return lookup.withColumn(
            salt_column, F.explode(F.sequence(F.lit(0), self._salts() - 1))
        )

    def _salts(self) -> Column:
        return F.when(self.is_hot, self.pieces).otherwise(1)


def find_hot_keys(
    df: DataFrame,
    keys: Sequence[str],
    max_rows: float = math.inf,
    least_rows: float = math.inf,
) -> HotKeys | None:
    """Find keys with more rows than an average shuffle partition, or return None if there are none.

    By that definition there are fewer hot keys than shuffle partitions. They are identified by hash from a
    sample; misclassifying one affects performance slightly but never the result. A hot key must also exceed
    the session's row threshold, which ``least_rows`` can lower when rows are large. Counting is skipped if
    ``max_rows``, a known upper bound on the row count, does not exceed that threshold.
    """
    least_rows = max(min(least_rows, _get_int_conf(df, HOT_KEY_ROWS_CONF)), 1)
    num_partitions = get_shuffle_partitions(df.sparkSession)
    if max_rows <= least_rows:
        return None
    fraction = min(1.0, _SAMPLED_ROWS / least_rows)
    key_hash = F.xxhash64(*keys)
    counts = (
        df.sample(fraction, seed=0)
        .select(key_hash.alias("key_hash"))
        .rollup("key_hash")
        .count()
    )
    top_counts = dict(
        counts.orderBy(F.desc("count")).limit(num_partitions + 1).collect()
    )
    threshold = max(least_rows * fraction, top_counts.pop(None, 0) / num_partitions)
    hot_counts = {
        hash_value: count
        for hash_value, count in top_counts.items()
        if count > threshold
    }
    if not hot_counts:
        return None
    num_buckets = math.ceil(
        _SALT_BUCKETS_PER_PARTITION * sum(hot_counts.values()) / threshold
    )
    _log.info(
        "splitting %d hot value(s) of %s into %d pieces",
        len(hot_counts),
        ", ".join(keys),
        num_buckets,
    )
    return HotKeys(key_hash.isin(*hot_counts), num_buckets)


def salt_hot_keys(
    facts: DataFrame, lookup: DataFrame, keys: Sequence[str], max_rows: float = math.inf
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Return both DataFrames and their join keys, adding a ``salt`` column if ``facts`` has hot keys."""
    _require_same_types(facts, lookup, keys)
    hot_keys = find_hot_keys(facts, keys, max_rows)
    if hot_keys is None:
        return facts, lookup, list(keys)
    return (
        hot_keys.deal(facts, "salt"),
        hot_keys.repeat(lookup, "salt"),
        [*keys, "salt"],
    )


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    max_rows: float = math.inf,
) -> DataFrame:
    """Perform a left, inner, semi or anti join, salting hot keys in ``facts`` to distribute them across tasks."""
    facts, lookup, keys = salt_hot_keys(facts, lookup, keys, max_rows)
    return facts.join(lookup, keys, how).drop("salt")


def two_sided_salted_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], max_rows: float = math.inf
) -> DataFrame:
    """Perform an inner join, salting hot keys on either side."""
    _require_same_types(left, right, keys)
    left_hot_keys, right_hot_keys = (
        find_hot_keys(side, keys, max_rows) for side in (left, right)
    )
    salt_columns = []
    if left_hot_keys:
        salt_columns.append("left_salt")
        left, right = left_hot_keys.deal(left, "left_salt"), left_hot_keys.repeat(
            right, "left_salt"
        )
    if right_hot_keys:
        salt_columns.append("right_salt")
        left, right = right_hot_keys.repeat(left, "right_salt"), right_hot_keys.deal(
            right, "right_salt"
        )
    return left.join(right, [*keys, *salt_columns]).drop(*salt_columns)


def fits_broadcast(df: DataFrame) -> bool:
    """Scan ``df`` to check whether its estimated size is within ``spark.daymark.broadcastBytes``."""
    row_text = F.concat_ws("", *(F.col(name).cast("string") for name in df.columns))
    size_bytes = df.agg(
        F.sum(F.octet_length(row_text) + _BYTES_PER_VALUE * len(df.columns))
    ).first()[0]
    return (size_bytes or 0) <= _get_int_conf(df, BROADCAST_BYTES_CONF)


def lookup_join(
    facts: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join facts to a typically small lookup table, using a broadcast join if it fits and a salted join otherwise."""
    if fits_broadcast(lookup):
        return facts.join(F.broadcast(lookup), list(keys), how)
    return salted_join(facts, lookup, keys, how)


def _get_int_conf(df: DataFrame, name: str) -> int:
    return int(df.sparkSession.conf.get(name, str(_DEFAULTS[name])))


def _require_same_types(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> None:
    if left.select(*keys).dtypes != right.select(*keys).dtypes:
        raise TypeError(
            f"keys {keys} must have the same types on both sides, or their hashes would differ"
        )
