"""A table store with atomic multi-table commits.

Data files are immutable. New rows go to a new folder, and a small commit record, written last, lists
the live folders. Readers use the latest commit, so a job that fails before committing
leaves the tables unchanged. Concurrent writers are not supported. ::

    commits/<number>.json
    <table>/<write id>/[year_month=<yyyymm>/]part-*.parquet
"""

from __future__ import annotations

import json
import uuid
from collections import defaultdict
from collections.abc import Callable, Collection, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date
from functools import partial
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.calendar import year_month, year_month_of
from tallyhouse.operators.sizing import is_broadcastable
from tallyhouse.sources import folders, scratch
from tallyhouse.sources.commits import CommitLog
from tallyhouse.sources.table import ZSTD, Table, column_names, create_local_dataframe

DAY_COLUMN = "stored_date"
_MONTH = "year_month"
# Once a partition or unpartitioned table has this many folders, the next append first compacts the newest ones.
COMPACTION_THRESHOLD = 8

RemoveCallback = Callable[[str], None]
RowFilter = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class StoredTable:
    """A table definition. With ``day``, rows are partitioned by month and sorted by date for data skipping.

    With ``fold``, appends act as upserts. The function must reduce rows to one per key regardless of
    input order or grouping, and is applied on read and during compaction.
    """

    name: str
    schema: str
    day: Callable[[], Column] | None = None
    fold: Callable[[DataFrame], DataFrame] | None = None

    @property
    def columns(self) -> tuple[str, ...]:
        return column_names(self.schema)


class Store:
    """Versioned tables. ``remove`` gets each unreferenced folder; the default deletes only those from this run."""

    def __init__(
        self, spark: SparkSession, folder: str, remove: RemoveCallback | None = None
    ):
        self.spark = spark
        self.folder = folder
        self.commits = CommitLog(spark, f"{folder}/commits")
        self._remove = remove or partial(scratch.remove_if_own, spark)

    def current(self) -> Revision:
        number, record = self.commits.latest()
        return Revision(self, number, record.get("tables", {}), record.get("notes", {}))

    @contextmanager
    def revise(self) -> Iterator[Revision]:
        """Yield the next revision, and commit it if the block succeeds and has made changes."""
        revision = self.current()
        revision.number += 1
        previous_record = json.dumps(revision.record())
        previous_paths = revision.live_paths()
        try:
            yield revision
        except Exception:
            self._discard(revision.written, previous_paths)
            raise
        if json.dumps(revision.record()) != previous_record:
            self.commits.add(revision.number, revision.record())
        self._discard(previous_paths | revision.written, revision.live_paths())

    def unused_folders(self) -> list[str]:
        """List folders left by superseded or aborted writes. The store's owner may delete these between runs."""
        revision = self.current()
        table_names = (
            name
            for name in folders.children(self.spark, self.folder)
            if name != "commits"
        )
        write_paths = [
            path
            for name in table_names
            for path in self._subfolders(f"{self.folder}/{name}")
        ]
        partition_paths = (
            path for write_path in write_paths for path in self._subfolders(write_path)
        )
        return _find_unreferenced_folders(
            {*write_paths, *partition_paths}, revision.live_paths()
        )

    def sweep(self) -> None:
        """Call the ``remove`` callback on every unreferenced folder."""
        for path in self.unused_folders():
            self._remove(path)

    def _subfolders(self, path: str) -> list[str]:
        return [f"{path}/{name}" for name in folders.children(self.spark, path)]

    def _discard(self, candidates: set[str], live_paths: set[str]) -> None:
        for path in _find_unreferenced_folders(candidates, live_paths):
            self._remove(path)


class Revision:
    """A snapshot of a store's tables. ``notes`` holds a small amount of metadata committed with them."""

    def __init__(
        self, store: Store, number: int, tables: dict[str, list[str]], notes: dict
    ):
        self.number = number
        self.notes = notes
        self.written: set[str] = set()
        self._spark = store.spark
        self._root = store.folder
        self._tables = tables

    def record(self) -> dict:
        return {
            "tables": {name: paths for name, paths in self._tables.items() if paths},
            "notes": self.notes,
        }

    def live_paths(self) -> set[str]:
        return {
            f"{self._root}/{folder}"
            for paths in self._tables.values()
            for folder in paths
        }

    def months(self, table: StoredTable) -> dict[int, list[str]]:
        """Return the live folders of each month, oldest first. An unpartitioned table uses the key 0."""
        folders_by_month = defaultdict(list)
        for folder in self._tables.get(table.name, []):
            folders_by_month[int(folder.partition(f"/{_MONTH}=")[2] or 0)].append(
                folder
            )
        return dict(folders_by_month)

    def file_counts(self, table: StoredTable) -> dict[int, int]:
        return {
            month: sum(len(self._sizes(folder)) for folder in paths)
            for month, paths in self.months(table).items()
        }

    def read(
        self,
        table: StoredTable,
        months: Collection[int] | None = None,
        narrow: RowFilter | None = None,
    ) -> DataFrame:
        """Read the whole table or the given months. ``narrow`` filters rows by key before any shuffle."""
        return self._load(table, self._folders(table, months), narrow)

    def read_days(self, table: StoredTable, dates: Collection[date]) -> DataFrame:
        return self.read(
            table,
            set(map(year_month_of, dates)),
            lambda df: df.filter(_is_on_dates(dates)),
        )

    def append(
        self, table: StoredTable, df: DataFrame, folded: bool = False
    ) -> DataFrame:
        """Append or upsert ``df`` at a cost proportional to its size, and return only the newly written rows.

        Set ``folded`` if ``df`` already has one row per key, to skip the shuffle by key.
        """
        fragmented_partitions = (
            paths
            for paths in self.months(table).values()
            if len(paths) >= COMPACTION_THRESHOLD
        )
        if to_compact := [
            folder
            for paths in fragmented_partitions
            for folder in self._newest_tier(paths)
        ]:
            merged_df = self._load(table, to_compact)
            # Partitioned writes already rebalance, which merges small files.
            self._swap(
                table,
                to_compact,
                self._write(
                    table, merged_df if table.day else merged_df.hint("rebalance")
                ),
            )
        if table.fold and not folded:
            df = (
                table.fold(df).coalesce(1)
                if not table.day and is_broadcastable(df)
                else table.fold(df)
            )
        new_folders = self._write(table, df)
        self._swap(table, [], new_folders)
        return self._load(table, new_folders)

    def replace(
        self,
        table: StoredTable,
        df: DataFrame | None,
        months: Collection[int] | None = None,
    ) -> None:
        """Overwrite the whole table or the given months with ``df``, or clear them if it is ``None``."""
        self._swap(
            table,
            self._folders(table, months),
            [] if df is None else self._write(table, df),
        )

    def replace_days(
        self, table: StoredTable, dates: Collection[date], df: DataFrame
    ) -> None:
        """Overwrite the given dates with ``df``, rewriting only the affected month partitions."""
        months = set(map(year_month_of, dates))
        retained_df = self.read(
            table, months, lambda existing_df: existing_df.filter(~_is_on_dates(dates))
        )
        self.replace(table, retained_df.unionByName(df.select(*table.columns)), months)

    def compact(self, table: StoredTable, target_bytes: int) -> None:
        """Compact each month's small files into as few files of about ``target_bytes`` as possible."""
        while plans := {
            month: plan
            for month, paths in self.months(table).items()
            if (plan := self._merge_plan(paths, target_bytes))
        }:
            to_compact = [folder for paths, _ in plans.values() for folder in paths]
            file_counts = [count for _, count in plans.values()]
            df = self._placed(table, self._load(table, to_compact))
            month_index = (
                F.array_position(
                    F.lit(list(plans)), F.col(_MONTH) if table.day else F.lit(0)
                ).cast("int")
                - 1
            )
            file_id = F.lit([0, *accumulate(file_counts)])[month_index] + F.pmod(
                F.xxhash64(*table.columns), F.lit(file_counts)[month_index]
            )
            self._swap(
                table,
                to_compact,
                self._write(
                    table,
                    df.repartitionById(sum(file_counts), file_id.cast("int")),
                    True,
                ),
            )

    def _merge_plan(
        self, paths: list[str], target_bytes: int
    ) -> tuple[list[str], int] | None:
        """Return the folders to compact and the target file count, or ``None`` if the count would not decrease."""
        sizes_by_folder = {folder: self._sizes(folder) for folder in paths}
        fits_one_file = sum(map(sum, sizes_by_folder.values())) <= target_bytes
        to_compact = [
            name
            for name, sizes in sizes_by_folder.items()
            if fits_one_file or 2 * sum(sizes) < target_bytes * len(sizes)
        ]
        sizes = [size for folder in to_compact for size in sizes_by_folder[folder]]
        target_file_count = -(-sum(sizes) // target_bytes)
        return (
            (to_compact, target_file_count) if target_file_count < len(sizes) else None
        )

    def _newest_tier(self, paths: list[str]) -> list[str]:
        """Select the newer half of the folders, plus older ones no larger than the selection so far.

        This size-tiered strategy limits write amplification.
        """
        sizes = [sum(self._sizes(folder)) for folder in paths]
        start = len(paths) // 2
        while start and sizes[start - 1] <= sum(sizes[start:]):
            start -= 1
        return paths[start:]

    def _sizes(self, folder: str) -> list[int]:
        return folders.file_sizes(self._spark, f"{self._root}/{folder}")

    def _folders(self, table: StoredTable, months: Collection[int] | None) -> list[str]:
        return [
            name
            for month, paths in self.months(table).items()
            if months is None or month in months
            for name in paths
        ]

    def _load(
        self, table: StoredTable, paths: list[str], narrow: RowFilter | None = None
    ) -> DataFrame:
        if not paths:
            return create_local_dataframe(self._spark, [], table.schema)
        schema = f"{table.schema}, {DAY_COLUMN} date" if table.day else table.schema
        df = self._spark.read.schema(schema).parquet(
            *(f"{self._root}/{folder}" for folder in paths)
        )
        df = (narrow(df) if narrow else df).select(*table.columns)
        has_multiple_writes = len(set(map(_get_write_root, paths))) > 1
        return (
            table.fold(df).select(*table.columns)
            if table.fold and has_multiple_writes
            else df
        )

    def _placed(self, table: StoredTable, df: DataFrame) -> DataFrame:
        df = df.select(*table.columns)
        return (
            df.withColumn(DAY_COLUMN, table.day()).withColumn(
                _MONTH, year_month(DAY_COLUMN)
            )
            if table.day
            else df
        )

    def _write(
        self, table: StoredTable, df: DataFrame, clustered: bool = False
    ) -> list[str]:
        folder = f"{table.name}/{self.number}-{uuid.uuid4().hex[:12]}"
        path = scratch.ensure_folder(self._spark, f"{self._root}/{folder}")
        self.written.add(path)
        if not table.day:
            Table(self._spark, path, table.schema, options=ZSTD).append(df)
            return [folder]
        schema = f"{table.schema}, {DAY_COLUMN} date, {_MONTH} int"
        partitioned_table = Table(
            self._spark, path, schema, (_MONTH,), (DAY_COLUMN,), options=ZSTD
        )
        partitioned_table.append(self._placed(table, df), clustered)
        partition_folders = [
            f"{folder}/{partition}" for partition in folders.children(self._spark, path)
        ]
        self.written.update(
            f"{self._root}/{partition}" for partition in partition_folders
        )
        return partition_folders

    def _swap(self, table: StoredTable, old: Collection[str], new: list[str]) -> None:
        removed = set(old)
        self._tables[table.name] = [
            folder
            for folder in self._tables.get(table.name, [])
            if folder not in removed
        ] + new


def collect_distinct_dates(df: DataFrame, date_col: Column) -> set[date]:
    """Collect the distinct dates to the driver. The result is small, with at most one value per calendar day."""
    return set(df.select(date_col).distinct().toArrow()[0].to_pylist())


def _is_on_dates(dates: Collection[date]) -> Column:
    """Build a predicate matching ``dates``: a range filter for data skipping, plus a per-day mask within the range."""
    if not dates:
        return F.lit(False)
    min_date, max_date = min(dates), max(dates)
    mask = bytearray((max_date - min_date).days + 1)
    for day in dates:
        mask[(day - min_date).days] = 1
    start, end = (F.lit(day.isoformat()).cast("date") for day in (min_date, max_date))
    in_mask = F.lit(bytes(mask)).substr(
        F.datediff(DAY_COLUMN, start) + 1, F.lit(1)
    ) == F.lit(b"\1")
    return F.col(DAY_COLUMN).between(start, end) & in_mask


def _get_write_root(folder: str) -> str:
    return folder.partition(f"/{_MONTH}=")[0]


def _find_unreferenced_folders(candidates: set[str], live_paths: set[str]) -> list[str]:
    """Return the candidates that are not live. A write with no live partitions is reported by its root folder only."""
    live_roots = set(map(_get_write_root, live_paths))
    unreferenced = candidates - live_paths - live_roots
    return sorted(
        {
            path if _get_write_root(path) in live_roots else _get_write_root(path)
            for path in unreferenced
        }
    )
