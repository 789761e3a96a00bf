"""Row-level change data capture between two snapshots of a quote table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daymark.model import FILL, MEASURES, QUOTE_KEY, order_keys_code_first


def row_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return each changed key with its non-key columns as ``old`` and ``new`` structs, null where it is absent."""
    values = F.struct(*(name for name in new.columns if name not in QUOTE_KEY))
    before = old.select(*QUOTE_KEY, values.alias("old"))
    after = new.select(*QUOTE_KEY, values.alias("new"))
    joined = before.join(after, order_keys_code_first(QUOTE_KEY), "full").select(
        *QUOTE_KEY, "old", "new"
    )
    return joined.filter(~F.col("old").eqNullSafe(F.col("new")))


def apply_changes(stored: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply the upserts and deletes from ``row_changes`` to ``stored``. This is idempotent."""
    upserts = changes.filter(F.col("new").isNotNull()).select(*QUOTE_KEY, "new.*")
    return upserts.unionByName(
        stored.join(changes, order_keys_code_first(QUOTE_KEY), "left_anti")
    )


def build_change_log(changes: DataFrame) -> DataFrame:
    """Return the inserts, updates and deletes that affect the measures or ``is_filled``.

    Each entry has the new values (null for a delete) and ``old_nav`` (null for an insert).
    """

    def select_tracked_fields(row: Column) -> Column:
        values = F.struct(
            *(row[name].alias(name) for name in MEASURES),
            (row["origin"] == FILL).alias("is_filled")
        )
        return F.when(row.isNotNull(), values)

    old, new = F.col("old"), F.col("new")
    changed = changes.withColumns(
        {"old": select_tracked_fields(old), "new": select_tracked_fields(new)}
    ).filter(~old.eqNullSafe(new))
    change_kind = (
        F.when(old.isNull(), "insert").when(new.isNull(), "delete").otherwise("update")
    )
    return changed.select(
        *QUOTE_KEY,
        change_kind.alias("change_kind"),
        "new.*",
        old["nav"].alias("old_nav")
    )


def compact_change_log(log: DataFrame) -> DataFrame:
    """Compact the ``build_change_log`` entries of several updates into net changes for ``apply_changes``.

    Each entry holds the full new row, so only the entry with the highest ``update_no`` per key is needed.
    """
    new = F.when(F.col("change_kind") != "delete", F.struct(*MEASURES, "is_filled"))
    return log.groupBy(QUOTE_KEY).agg(F.max_by(new, "update_no").alias("new"))
