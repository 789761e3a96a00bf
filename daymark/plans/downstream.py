"""Downstream tables, such as those of a reporting team, synced from the change log of a warehouse's history.

They consist of a *replica* of the cleaned history and its monthly bars, under any root folder. After the initial
snapshot, only the change log is read from the source, and nothing is ever written to it. Any number of consumers can
therefore sync independently, even while a load is running.
"""

import json
import logging

from pyspark.sql import DataFrame

from daymark.analytics.trends import BAR_KEY, bars_by_month, with_month
from daymark.operators.changes import apply_changes, compact_change_log
from daymark.operators.gaps import with_fill_flag
from daymark.plans import history
from daymark.storage.layout import Partition, count_rows_by_day
from daymark.storage.scratch import materialize, scratch_scope
from daymark.storage.warehouse import Warehouse

_log = logging.getLogger(__name__)


def sync_downstream(source: Warehouse, downstream: Warehouse) -> None:
    """Sync the ``replica`` and ``monthly_bars`` of ``downstream`` to the latest complete update of ``source``.

    All updates since the last sync are compacted into one change per quote. Only affected months are rewritten,
    and only the changed instruments' bars are recomputed. If the change log cannot be applied, because the history
    was rebuilt or comes from a different warehouse, a full snapshot is copied instead.

    The checkpoint is committed last, together with the bars. Applying changes is idempotent, so an interrupted
    sync can safely be retried.
    """
    update_no, change_log = history.read_change_log_since(
        source, _get_last_synced_update(source, downstream)
    )
    checkpoint = json.dumps([source.root, update_no])
    if change_log is None:
        _log.info("copying the history of %s as of update %d", source.root, update_no)
        _write_full_snapshot(
            with_fill_flag(source.history.read()), downstream, checkpoint
        )
    else:
        with scratch_scope():
            _apply_incremental_changes(
                materialize(compact_change_log(change_log), "changes"),
                downstream,
                checkpoint,
            )


def _get_last_synced_update(source: Warehouse, downstream: Warehouse) -> int:
    checkpoints = downstream.monthly_bars.labels()
    root, update_no = json.loads(checkpoints[-1]) if checkpoints else (None, 0)
    return update_no if root == source.root else 0


def _write_full_snapshot(
    quotes: DataFrame, downstream: Warehouse, checkpoint: str
) -> None:
    snapshot = downstream.replica.replace(quotes, expected=count_rows_by_day(quotes))
    downstream.monthly_bars.overwrite(_build_observed_bars(snapshot), [checkpoint])


def _apply_incremental_changes(
    changes: DataFrame, downstream: Warehouse, checkpoint: str
) -> None:
    downstream.replica.merge(changes, apply_changes)
    # A deleted high or low cannot be retracted from a bar, so recompute each stale bar from its quotes.
    stale_keys = with_month(changes).select(BAR_KEY).distinct()
    month_quotes = downstream.replica.read(
        {Partition.month_of(*market_day) for market_day in count_rows_by_day(changes)}
    )
    # Semi-join the bars rather than the quotes, so that quotes are aggregated map-side and never shuffled.
    bars = _build_observed_bars(month_quotes).join(stale_keys, BAR_KEY, "left_semi")
    downstream.monthly_bars.merge(
        stale_keys,
        lambda stored, keys: bars.unionByName(stored.join(keys, BAR_KEY, "left_anti")),
        [checkpoint],
    )


def _build_observed_bars(quotes: DataFrame) -> DataFrame:
    """Build monthly bars, excluding gap fills because they can carry prices forward from an earlier month."""
    return bars_by_month(quotes.filter("not is_filled"))
