"""Versioned Parquet tables with atomic commits.

Overwriting a Parquet folder deletes the old data before the new data is durable. Instead, every write goes to
a new subfolder and then publishes a small commit file listing the folders that make up the table. Readers use
the latest commit, so they never see a partial write. Nothing is deleted; ``Table.superseded`` lists the
folders that a retention policy may expire. A table supports only one writer at a time.
"""

import json
import logging
import uuid
from collections import Counter
from collections.abc import Callable, Collection, Sequence
from dataclasses import asdict, dataclass, field
from datetime import date
from functools import partial, reduce
from operator import or_
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daymark.functions.dates import date_literal, is_in_dates
from daymark.model import order_keys_code_first, to_ddl
from daymark.runtime import run_concurrently, in_bounded_tasks, create_empty_df
from daymark.storage.files import Folder
from daymark.storage.layout import (
    EMPTY_FOLDER_VALUE,
    MarketDay,
    Partition,
    clustered,
    count_rows_by_day,
)
from daymark.storage.patches import (
    PATCH_MARKER_COLUMN,
    apply_patch,
    choose_patches,
    extend_patch,
    get_patched_keys,
    with_keys,
)

_log = logging.getLogger(__name__)

# Partitions up to these sizes can be written as a single file.
LARGE_PART_BYTES, LARGE_PART_ROWS = 2**23, 250_000

# Number of partitions copied concurrently. Each copy uses as many tasks as its input files require.
_COPIES_AT_ONCE = 16

_WRITE = "data/write_id=w"


@dataclass(frozen=True)
class _Commit:
    version: int = 0
    columns: dict[str, str] = field(default_factory=dict)
    folders: list[str] = field(default_factory=list)
    labels: list[str] = field(default_factory=list)
    merged_days: list[tuple[str, str]] | None = None
    # Maps each partition's patch folder to an upper bound on its key count.
    patches: dict[str, int] = field(default_factory=dict)

    @property
    def live(self) -> set[str]:
        return {*self.folders, *self.patches}


class Table:
    """A versioned table. If ``dated_by`` names a date column, it is partitioned by market and that date's year.

    Merge targets are also partitioned ``by_month``, since a merge rewrites every affected partition.
    If merges handle each ``key`` independently, small changes to large partitions are stored as ``patches`` instead.
    A write can include *labels*, such as a run number. They are committed atomically with the data, so a
    restarted job can check which writes have already completed.
    If ``columns`` (a mapping of name to type) is given, the table reads as empty until its first write.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        dated_by: str | None = None,
        columns: dict[str, str] | None = None,
        by_month: bool = False,
        key: Sequence[str] = (),
    ):
        self.spark = spark
        self._key = key
        self._columns = columns or {}
        self.dated_by = dated_by
        self._levels = Partition._fields if by_month else Partition._fields[:-1]
        self._folder = Folder(spark, path)
        self.path = self._folder.path

    def version(self) -> int:
        """Return the current version, which is the number of commits so far."""
        return self._folder.highest_number("commits")

    def exists(self) -> bool:
        return self.version() > 0

    def labels(self) -> list[str]:
        return self._commit().labels

    def parts(self, written_after: int = 0) -> set[Partition]:
        """Return the non-empty partitions, or only those written or emptied since version ``written_after``."""
        return set(
            map(
                _parse_partition, self._commit().live ^ self._commit(written_after).live
            )
        )

    def years(self, written_after: int = 0) -> set[Partition]:
        return {partition.whole_year for partition in self.parts(written_after)}

    def merged_days(self, after: int) -> set[MarketDay] | None:
        """Return the market days merged since version ``after``, or None if a later commit was not a dated merge."""
        commits = [
            self._commit(version + 1) for version in range(after, self.version())
        ]
        if any(commit.merged_days is None for commit in commits):
            return None
        return {
            (market, date.fromisoformat(day))
            for commit in commits
            for market, day in commit.merged_days
        }

    def patched_days(self, after: int) -> set[MarketDay]:
        """Return the ``merged_days`` on which only the ``patched_keys`` may have changed since version ``after``."""
        commit = self._commit()
        rewritten_partitions = set(
            map(
                _parse_partition, set(commit.folders) ^ set(self._commit(after).folders)
            )
        )
        patched_partitions = (
            set(map(_parse_partition, commit.patches)) - rewritten_partitions
        )
        return {
            day
            for day in self.merged_days(after) or ()
            if self._part_with(day) in patched_partitions
        }

    def patched_keys(self, days: Collection[MarketDay]) -> DataFrame:
        """Return the keys overridden by patches on ``days``. The result is small enough to broadcast."""
        commit = self._commit()
        patch_df = self._scan_patches(commit, self._parts_with(days), commit.columns)
        return get_patched_keys(patch_df, self._key).filter(self._is_on(days))

    def read(
        self,
        parts: Collection[Partition] | None = None,
        market: str | None = None,
        since: date = date.min,
        until: date = date.max,
    ) -> DataFrame:
        """Read the current snapshot of the table. Later writes are not visible in the result.

        A partitioned table can be filtered by month or year partitions, market and date range. Partitions that do not
        match are pruned.
        """
        commit = self._commit()
        if not commit.columns:
            raise FileNotFoundError(f"no table has been written at {self.path}")
        if not self.dated_by:
            return self._scan(commit.folders, commit.columns)

        def matches_filters(partition: Partition) -> bool:
            return market in (None, partition.market) and partition.overlaps(
                since, until
            )

        folders = (
            commit.folders if parts is None else _get_partition_folders(commit, parts)
        )
        df = self._scan_parts(
            commit,
            set(filter(matches_filters, map(_parse_partition, folders))),
            commit.columns,
        )
        if since > date.min:
            df = df.filter(F.col(self.dated_by) >= date_literal(since))
        return (
            df.filter(F.col(self.dated_by) <= date_literal(until))
            if until < date.max
            else df
        )

    def read_days(self, days: Collection[MarketDay]) -> DataFrame:
        """Read the rows for the given market days, pruning other partitions and skipping other files."""
        return self.read(self._parts_with(days)).filter(self._is_on(days))

    def declare(self, columns: dict[str, str]) -> None:
        """Create an empty table with ``columns`` (a mapping of name to type) if it does not exist."""
        if not self.exists():
            self._publish(_Commit(1, columns))

    def create(
        self, rows: DataFrame, expected: Counter[MarketDay] | None = None
    ) -> None:
        """Create the table from ``rows`` if it does not exist."""
        if not self.exists():
            self.overwrite(rows, expected=expected)

    def create_from(
        self,
        source: "Table",
        parts: Collection[Partition],
        transform_fn: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Create the table, if it does not exist, from the given partitions of an identically partitioned table.

        ``transform_fn`` may drop rows and change columns, but must not move rows between partitions. The source is
        already clustered, so the copy needs no shuffle or sort. Each partition runs as a separate Spark job.
        """
        if self.exists():
            return
        commit = source._commit()
        folder = f"{_WRITE}{uuid.uuid4().hex}"
        target_folders = sorted(
            {
                f"{folder}/{name.split('/', 2)[2]}"
                for name in _get_partition_folders(commit, parts)
            }
        )

        def copy_partitions(folders: list[str]) -> None:
            for name in folders:
                df = transform_fn(
                    source._scan_parts(commit, {_parse_partition(name)}, commit.columns)
                )
                df.drop("market").write.parquet(f"{self.path}/{name}")

        run_concurrently(
            self.spark,
            *(
                partial(copy_partitions, target_folders[offset::_COPIES_AT_ONCE])
                for offset in range(_COPIES_AT_ONCE)
            ),
        )
        self._publish(
            _Commit(
                1,
                dict(transform_fn(create_empty_df(self.spark, commit.columns)).dtypes),
                target_folders,
            )
        )

    def overwrite(
        self,
        rows: DataFrame,
        labels: Sequence[str] = (),
        expected: Counter[MarketDay] | None = None,
    ) -> None:
        """Overwrite the table with ``rows``. The ``expected`` daily row counts help split large partitions by date."""
        self._write(rows, self._commit(), [], labels, expected)

    def replace(
        self,
        rows: DataFrame,
        labels: Sequence[str] = (),
        expected: Counter[MarketDay] | None = None,
    ) -> DataFrame:
        """Overwrite the table and read it back."""
        self.overwrite(rows, labels, expected)
        return self.read()

    def replace_parts(
        self, rows: DataFrame, parts: Collection[Partition], labels: Sequence[str] = ()
    ) -> None:
        """Overwrite the given partitions with ``rows``."""
        parent = self._commit()
        self._write(
            rows,
            parent,
            sorted(set(parent.folders) - set(_get_partition_folders(parent, parts))),
            labels,
        )

    def append(self, rows: DataFrame, labels: Sequence[str] = ()) -> None:
        parent = self._commit_without_patches()
        self._write(rows, parent, parent.folders, labels)

    def append_once(self, rows: DataFrame, label: str) -> None:
        """Append ``rows`` idempotently, skipping the write if ``label`` is already committed."""
        if label not in self.labels():
            self.append(rows, [label])

    def put(self, rows: DataFrame, key: str) -> DataFrame:
        """Write ``rows``, replacing any earlier ``put`` with the same ``key``, and return only the new rows."""
        parent = self._commit_without_patches()
        prefix = f"{_WRITE}{uuid.uuid5(uuid.NAMESPACE_OID, key).hex}-"
        retained_folders = [
            name for name in parent.folders if not name.startswith(prefix)
        ]
        new_folders = self._store(rows, prefix)
        self._publish(
            _Commit(
                parent.version + 1,
                dict(rows.dtypes),
                [*retained_folders, *new_folders],
                parent.labels,
            )
        )
        return self._scan(new_folders, dict(rows.dtypes))

    def merge(
        self,
        changes_df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        labels: Sequence[str] = (),
        replacing: bool = False,
    ) -> None:
        """Replace the existing rows with ``merge_fn(existing_df, changes_df)``.

        In a partitioned table, ``existing_df`` covers only the market days in ``changes_df``, so other rows are never
        joined. Unaffected partitions are neither read nor written, and an empty ``changes_df`` is a no-op.
        If the partitioning has changed from yearly to monthly or vice versa, the table is first rewritten once.
        Set ``replacing`` if the changes are unique by key and the new rows do not depend on the existing ones. Changes
        on new days then skip the shuffle by key, and patches are built without scanning the base partition.
        """
        parent = self._commit()
        if (
            self.dated_by
            and parent.folders
            and not self._has_own_levels(parent.folders[0])
        ):
            self.overwrite(
                self.read(), expected=count_rows_by_day(self.read(), self.dated_by)
            )
            parent = self._commit()
        columns = parent.columns or dict(changes_df.dtypes)
        if not self.dated_by:
            self._write(
                merge_fn(self._scan(parent.folders, columns), changes_df),
                parent,
                [],
                labels,
            )
        elif change_counts := count_rows_by_day(changes_df, self.dated_by):
            self._merge_days(
                parent, columns, changes_df, change_counts, merge_fn, labels, replacing
            )

    def has_large_part(self, parts: Collection[Partition]) -> bool:
        """Return whether any given partition is large enough to justify counting rows per day to split it by date."""
        return any(
            self._folder.size(name) > LARGE_PART_BYTES
            for name in _get_partition_folders(self._commit(), parts)
        )

    def superseded(self) -> list[str]:
        """Return the paths of unreferenced data folders, left by replaced data and uncommitted writes."""
        live_folders = self._commit().live

        def find_unreferenced(folder: str) -> list[str]:
            if not any(name.startswith(f"{folder}/") for name in live_folders):
                return [] if folder in live_folders else [f"{self.path}/{folder}"]
            return [
                path
                for child in self._children(folder)
                for path in find_unreferenced(child)
            ]

        return [
            path
            for write_folder in self._children("data")
            for path in find_unreferenced(write_folder)
        ]

    def _commit(self, version: int | None = None) -> _Commit:
        version = self.version() if version is None else version
        empty_commit = _Commit(columns=self._columns)
        return (
            _Commit(**json.loads(self._folder.read_text(f"commits/{version}.json")))
            if version
            else empty_commit
        )

    def _commit_without_patches(self) -> _Commit:
        """Compact all patches and return the latest commit. Patches would mask appended rows with the same keys."""
        if patched_partitions := set(
            map(_parse_partition, (commit := self._commit()).patches)
        ):
            self.replace_parts(self.read(patched_partitions), patched_partitions)
            return self._commit()
        return commit

    def _publish(self, commit: _Commit) -> None:
        self._folder.publish_text(
            f"commits/{commit.version}.json", json.dumps(asdict(commit))
        )
        _log.info("committed version %d of %s", commit.version, self.path)

    def _write(
        self,
        rows: DataFrame,
        parent: _Commit,
        retained_folders: list[str],
        labels: Sequence[str],
        expected: Counter[MarketDay] | None = None,
    ) -> None:
        folders = [*retained_folders, *self._store(rows, expected=expected)]
        labels = [*parent.labels, *labels]
        self._publish(
            _Commit(
                parent.version + 1,
                dict(rows.dtypes),
                folders,
                labels,
                None,
                _get_folder_patches(parent, retained_folders),
            )
        )

    def _merge_days(
        self,
        parent: _Commit,
        columns: dict[str, str],
        changes_df: DataFrame,
        change_counts: Counter[MarketDay],
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        labels: Sequence[str],
        replacing: bool,
    ) -> None:
        """Rewrite or patch each partition that contains a changed day, in a single commit."""
        affected_folders = _get_partition_folders(
            parent, self._parts_with(change_counts)
        )
        is_large = (
            change_counts.total() > LARGE_PART_ROWS
            or sum(map(self._folder.size, affected_folders)) > LARGE_PART_BYTES
        )
        stored_counts = (
            count_rows_by_day(self._scan(affected_folders, columns), self.dated_by)
            if is_large
            else Counter()
        )
        existing_patches = Counter(
            {_parse_partition(name): count for name, count in parent.patches.items()}
        )
        planned_patches = (
            choose_patches(
                self._by_part(change_counts),
                self._by_part(stored_counts),
                existing_patches,
            )
            if self._key
            else {}
        )
        patch_days = {
            day for day in change_counts if self._part_with(day) in planned_patches
        }
        is_large_keyed_merge = (
            bool(self._key) and change_counts.total() > LARGE_PART_ROWS
        )
        insert_days = set()
        if is_large_keyed_merge and replacing:
            # An existing patch may contain rows for days that are missing from its base partition.
            insert_days = {
                day
                for day in change_counts.keys() - patch_days - stored_counts.keys()
                if self._part_with(day) not in existing_patches
            }
        merge_days = change_counts.keys() - patch_days - insert_days
        is_patch_day = self._is_on(patch_days)
        is_merge_day = self._is_on(merge_days)

        existing_df = self._scan_parts(
            parent, self._parts_with(change_counts) - planned_patches.keys(), columns
        )
        merge_inputs = [
            existing_df.filter(is_merge_day),
            (
                changes_df.filter(is_merge_day)
                if planned_patches or insert_days
                else changes_df
            ),
        ]
        if is_large_keyed_merge:
            row_count = sum(
                change_counts[day] + stored_counts[day] for day in merge_days
            )
            merge_inputs = [
                in_bounded_tasks(df, order_keys_code_first(self._key), row_count)
                for df in merge_inputs
            ]
        merged_df = merge_fn(*merge_inputs).unionByName(
            existing_df.filter(~is_merge_day)
        )
        if insert_days:
            merged_df = merged_df.unionByName(
                merge_fn(
                    create_empty_df(self.spark, columns),
                    changes_df.filter(self._is_on(insert_days)),
                )
            )

        def rewrite_partitions() -> list[str]:
            expected = Counter(
                {
                    day: n
                    for day, n in (change_counts | stored_counts).items()
                    if self._part_with(day) not in planned_patches
                }
            )
            return (
                self._store(merged_df, expected=expected if is_large else None)
                if expected
                else []
            )

        def write_patches() -> dict[str, int]:
            patch_changes_df = changes_df.filter(is_patch_day)
            keys_df = changes_df.filter(is_patch_day).select(*self._key)
            target_df = self._scan_parts(
                parent, () if replacing else planned_patches, columns
            )
            updates_df = merge_fn(
                with_keys(target_df.filter(is_patch_day), keys_df), patch_changes_df
            )
            new_folders = self._store(
                extend_patch(
                    self._scan_patches(parent, planned_patches, columns),
                    keys_df,
                    updates_df,
                )
            )
            return {
                name: planned_patches[_parse_partition(name)] for name in new_folders
            }

        rewritten_folders, new_patches = (
            run_concurrently(self.spark, rewrite_partitions, write_patches)
            if planned_patches
            else (rewrite_partitions(), {})
        )
        unaffected_folders = sorted(set(parent.folders) - set(affected_folders))
        self._publish(
            _Commit(
                parent.version + 1,
                dict(merged_df.dtypes),
                [
                    *unaffected_folders,
                    *_get_partition_folders(parent, planned_patches),
                    *rewritten_folders,
                ],
                [*parent.labels, *labels],
                [(market, day.isoformat()) for market, day in sorted(change_counts)],
                _get_folder_patches(parent, unaffected_folders) | new_patches,
            )
        )

    def _store(
        self,
        rows: DataFrame,
        prefix: str = _WRITE,
        expected: Counter[MarketDay] | None = None,
    ) -> list[str]:
        """Write rows to new folders and return their names.

        A small partition is written as one file. A large one is written by many tasks, with few dates per file, so
        that date filters can skip most of the files.
        """
        folder = f"{prefix}{uuid.uuid4().hex}"
        if not self.dated_by:
            rows.write.parquet(f"{self.path}/{folder}")
            return [folder]
        clustered(rows, self.dated_by, expected).write.partitionBy(
            *self._levels
        ).parquet(f"{self.path}/{folder}")
        folders = [folder]
        for _ in self._levels:
            folders = [child for name in folders for child in self._children(name)]
        return folders

    def _has_own_levels(self, folder: str) -> bool:
        return (_parse_partition(folder).month is not None) == ("month" in self._levels)

    def _part_with(self, day: MarketDay) -> Partition:
        return Partition(*Partition.month_of(*day)[: len(self._levels)])

    def _parts_with(self, days: Collection[MarketDay]) -> set[Partition]:
        return set(map(self._part_with, days))

    def _by_part(self, day_counts: Counter[MarketDay]) -> Counter[Partition]:
        partition_counts = Counter()
        for day, count in day_counts.items():
            partition_counts[self._part_with(day)] += count
        return partition_counts

    def _is_on(self, days: Collection[MarketDay]) -> Column:
        predicates = (
            (F.col("market") == name)
            & is_in_dates(
                [day for market, day in days if market == name], self.dated_by
            )
            for name in sorted({market for market, _ in days})
        )
        return reduce(or_, predicates, F.lit(False))

    def _children(self, folder: str) -> list[str]:
        return [f"{folder}/{name}" for name in self._folder.names(folder)]

    def _scan_parts(
        self, commit: _Commit, parts: Collection[Partition], columns: dict[str, str]
    ) -> DataFrame:
        """Read the given partitions with their patches applied. Unpatched partitions skip the join."""
        patched_partitions = set(map(_parse_partition, commit.patches)).intersection(
            parts
        )
        unpatched_df = self._scan(
            _get_partition_folders(commit, set(parts) - patched_partitions), columns
        )
        if not patched_partitions:
            return unpatched_df
        base_df = self._scan(
            _get_partition_folders(commit, patched_partitions), columns
        )
        return unpatched_df.unionByName(
            apply_patch(
                base_df,
                self._scan_patches(commit, patched_partitions, columns),
                self._key,
            )
        )

    def _scan_patches(
        self, commit: _Commit, parts: Collection[Partition], columns: dict[str, str]
    ) -> DataFrame:
        return self._scan(
            [name for name in commit.patches if _parse_partition(name) in parts],
            {**columns, PATCH_MARKER_COLUMN: "boolean"},
        )

    def _scan(self, folders: list[str], columns: dict[str, str]) -> DataFrame:
        if not folders:
            return create_empty_df(self.spark, columns)
        paths = [f"{self.path}/{name}" for name in folders]
        df = (
            self.spark.read.schema(to_ddl(columns))
            .option("basePath", f"{self.path}/data")
            .parquet(*paths)
        )
        # Partition paths encode empty strings and nulls identically. Markets are never null, so restore the empty string.
        column_overrides = (
            {"market": "coalesce(market, '') as market"} if self.dated_by else {}
        )
        return df.selectExpr(*(column_overrides.get(name, name) for name in columns))


def _parse_partition(folder: str) -> Partition:
    market, *date_values = (
        unquote(segment.split("=", 1)[1]) for segment in folder.split("/")[2:]
    )
    return Partition(
        "" if market == EMPTY_FOLDER_VALUE else market, *map(int, date_values)
    )


def _get_partition_folders(commit: _Commit, parts: Collection[Partition]) -> list[str]:
    return [
        name
        for name in commit.folders
        if (partition := _parse_partition(name)) in parts
        or partition.whole_year in parts
    ]


def _get_folder_patches(commit: _Commit, folders: list[str]) -> dict[str, int]:
    partitions = set(map(_parse_partition, folders)) if commit.patches else set()
    return {
        name: count
        for name, count in commit.patches.items()
        if _parse_partition(name) in partitions
    }
