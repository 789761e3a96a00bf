"""Keeping a few corrections beside a large part of a table, instead of rewriting the part for them.

A part's *patch* holds a marker for each corrected key, and the rows that those keys now have, if any. Readers drop
the marked keys from the part and add the patch's rows. A patch that grows too large is folded into its part.
"""

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daymark.storage.layout import Partition

PATCH_MARKER_COLUMN = "is_patch_marker"

# Readers broadcast the marked keys, so all patches of a table together have at most this many.
MAX_PATCHED_KEYS = 200_000
# A part has at least this many rows for each key in its patch.
LEAST_ROWS_PER_KEY = 50
# Rewriting fewer rows than this is cheaper than the joins that patches cost their readers.
LEAST_SPARED_ROWS = 250_000


def choose_patches(
    changed: Counter[Partition], stored: Counter[Partition], patched: Counter[Partition]
) -> dict[Partition, int]:
    """The ``changed`` parts that are better patched than rewritten, each with the most keys its patch then has."""
    sizes, chosen = changed + patched, {}
    room = MAX_PATCHED_KEYS - sum(
        count for part, count in patched.items() if part not in changed
    )
    for part in sorted(changed, key=lambda part: (sizes[part], part)):
        if (
            sizes[part] <= room
            and part in stored
            and sizes[part] * LEAST_ROWS_PER_KEY <= stored[part]
        ):
            chosen[part], room = sizes[part], room - sizes[part]
    return chosen if sum(stored[part] for part in chosen) >= LEAST_SPARED_ROWS else {}


def get_patched_keys(patch: DataFrame, key: Sequence[str]) -> DataFrame:
    return patch.filter(F.col(PATCH_MARKER_COLUMN)).select(*key)


def with_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """The rows that have one of a few ``keys``. Null equals null."""
    return _join_keys(rows, keys, "left_semi")


def exclude_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """The rows that have none of a few ``keys``. Null equals null."""
    return _join_keys(rows, keys, "left_anti")


def apply_patch(rows: DataFrame, patch: DataFrame, key: Sequence[str]) -> DataFrame:
    return exclude_keys(rows, get_patched_keys(patch, key)).unionByName(
        patch.filter(~F.col(PATCH_MARKER_COLUMN)).drop(PATCH_MARKER_COLUMN)
    )


def extend_patch(patch: DataFrame, keys: DataFrame, rows: DataFrame) -> DataFrame:
    """The patch by which ``keys`` have just the given ``rows``, and all others what they had."""
    added = rows.withColumn(PATCH_MARKER_COLUMN, F.lit(False))
    marked = added.unionByName(
        keys.distinct().withColumn(PATCH_MARKER_COLUMN, F.lit(True)),
        allowMissingColumns=True,
    )
    return marked.unionByName(exclude_keys(patch, keys))


def _join_keys(rows: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """Nearly all rows have none of the keys. So they are looked up by a hash, and only a hit is compared in full."""
    types = dict(rows.dtypes)
    renamed = keys.select(
        *(F.col(name).cast(types[name]).alias(f"key_{name}") for name in keys.columns)
    )
    # Joined by "and", the comparisons would become part of the lookup key again.
    is_same = F.least(
        F.lit(True),
        *(F.col(name).eqNullSafe(F.col(f"key_{name}")) for name in keys.columns),
    )
    return rows.join(
        F.broadcast(renamed),
        (F.xxhash64(*keys.columns) == F.xxhash64(*renamed.columns)) & is_same,
        how,
    )
