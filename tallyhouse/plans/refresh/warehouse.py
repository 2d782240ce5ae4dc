"""Warehouse storage layout under a single root directory.

::

    archive/snapshots/<version>/   immutable raw records of each source version
    archive/files/                 raw bytes of delivered files, deduplicated by content
    builds/a/, builds/b/           two build slots, each with one run's data tables by layer
    builds/commits/                commit log mapping each slot to its run
    exports/sales/version=<v>/     published fact table of each version
    metadata/, quality/            run events, versions, lineage, checks, reports and alerts

Publishing is blue-green: a run overwrites the tables in the inactive slot, and its ``SUCCESS``
event publishes them atomically. Readers never see a partial or rejected build, and at most two
builds are stored.
"""

from __future__ import annotations

import time
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.hashing import VERSION_LENGTH
from tallyhouse.plans.ingest.archive import FileArchive, SnapshotStore
from tallyhouse.plans.ingest.deliveries import REJECTED_FILES_SCHEMA
from tallyhouse.plans.layers import TABLE_LAYOUTS, Layers
from tallyhouse.plans.operations.ledger import (
    SUCCESS,
    aggregate_run_events,
    runs_sql,
    summarise_runs,
)
from tallyhouse.plans.operations.lineage import lineage_table
from tallyhouse.plans.operations.versions import registry_sql, version_registry
from tallyhouse.plans.quality.history import QualityLog
from tallyhouse.plans.refresh.catalog import parquet_sql, register_views, table_sql
from tallyhouse.plans.star.export import SalesExport
from tallyhouse.sources import folders
from tallyhouse.sources.commits import CommitLog
from tallyhouse.sources.inputs import SCHEMAS
from tallyhouse.sources.scratch import ensure_folder
from tallyhouse.sources.table import Table, create_local_dataframe

_SLOTS = ("a", "b")


class Warehouse:
    """A handle to a warehouse root directory. Constructing it performs no I/O."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.snapshots = SnapshotStore(spark, f"{root}/archive/snapshots")
        self.files = FileArchive(spark, f"{root}/archive/files")
        self.export = SalesExport(spark, f"{root}/exports")
        self.quality = QualityLog(spark, f"{root}/quality")
        self.events = Table(spark, f"{root}/metadata/run_events", SCHEMAS["run_events"])
        self.refused_files = Table(
            spark,
            f"{root}/metadata/refused_files",
            f"run_id string, {REJECTED_FILES_SCHEMA}",
        )
        self.versions = version_registry(spark, f"{root}/metadata")
        self.lineage = lineage_table(spark, f"{root}/metadata")
        self._slots = CommitLog(spark, f"{root}/builds/commits")
        self._is_registered = False

    def runs(self) -> DataFrame:
        """Return the current state of every run."""
        return aggregate_run_events(self.events.read())

    def summaries(self) -> DataFrame:
        """Return the status, row counts and duration of every run."""
        return summarise_runs(self.runs())

    def find_run(self, run_id: str | None = None) -> Row | None:
        """Return the record for ``run_id``, defaulting to the published (latest successful) run, or ``None``."""
        predicate = F.col("run_id") == run_id if run_id else F.col("status") == SUCCESS
        return (
            self.runs().filter(predicate).orderBy(F.desc("completed_at")).first()
            if self.events.exists()
            else None
        )

    def log_event(
        self, run_id: str, status: str, event_at: datetime, **details: object
    ) -> None:
        event = {
            "event_id": time.time_ns(),
            "run_id": run_id,
            "status": status,
            "event_at": event_at,
            **details,
        }
        self.events.append(
            create_local_dataframe(self.spark, [event], self.events.schema)
        )

    def tables(self, run_id: str | None = None) -> Layers:
        """Return the published tables, or those of ``run_id`` as long as no later run has reused its slot."""
        run = self.find_run(run_id)
        for slot, build in self._slots.latest()[1].items():
            if run and build["run_id"] == run.run_id:
                return self._layers(slot, build["snapshot"])
        raise FileNotFoundError(
            f"{self.root} has no tables of {run_id or 'a successful run'}."
        )

    def exported(self, run_id: str | None = None) -> DataFrame:
        """Return the exported fact rows for the source version loaded by ``run_id``, defaulting to the published run."""
        run = self.find_run(run_id)
        if not (run and run.source_hash):
            raise FileNotFoundError(
                f"{self.root} has no export of {run_id or 'a successful run'}."
            )
        return self.export.read().filter(
            F.col("version") == run.source_hash[:VERSION_LENGTH]
        )

    @contextmanager
    def new_build(self, run_id: str, snapshot: str | None) -> Iterator[Layers]:
        """Yield the inactive slot's tables and commit them to ``run_id`` on success. The caller must overwrite them all.

        ``snapshot`` is the hash of the source version used as the raw table, unless one is written explicitly.
        """
        slot, (commit_number, builds) = self._spare_slot(), self._slots.latest()
        other_builds = {name: build for name, build in builds.items() if name != slot}
        self._slots.add(commit_number + 1, other_builds)
        ensure_folder(self.spark, self._slot_folder(slot))
        yield self._layers(slot, snapshot)
        other_builds = {
            name: build
            for name, build in other_builds.items()
            if build["run_id"] != run_id
        }
        self._slots.add(
            commit_number + 2,
            {**other_builds, slot: {"run_id": run_id, "snapshot": snapshot}},
        )

    def spare_folder(self) -> str:
        """Return the path of the inactive slot, which holds the most recently superseded or rejected build."""
        return self._slot_folder(self._spare_slot())

    def build_folders(self) -> list[str]:
        """Return the paths of the slot directories that exist."""
        return [
            path
            for path in map(self._slot_folder, _SLOTS)
            if folders.exists(self.spark, path)
        ]

    def register(self) -> list[str]:
        """Register every table as a SQL view named ``<layer>.<table>`` and return the view names.

        Loads through this instance refresh the views automatically. Call this again after any other load.
        """
        published_tables = self.tables() if self.find_run() else None
        data_views = {
            f"{layer}.{name}": (
                table_sql(published_tables.table(name))
                if published_tables
                else parquet_sql(self.spark, [], schema)
            )
            for name, (layer, schema, *_) in TABLE_LAYOUTS.items()
        }
        upserts_sql = parquet_sql(
            self.spark,
            sorted(self.versions.store.current().live_paths()),
            self.versions.schema,
        )
        history_views = {
            "metadata.etl_runs": runs_sql(f"({table_sql(self.events)})"),
            "metadata.dataset_versions": registry_sql(f"({upserts_sql})"),
            "metadata.data_lineage": table_sql(self.lineage),
            "quality.check_results": table_sql(self.quality.results),
        }
        register_views(self.spark, f"{self.root}/catalog", data_views | history_views)
        self._is_registered = True
        return [*data_views, *history_views]

    def update_names(self) -> None:
        """Refresh the SQL views if this instance has registered them."""
        if self._is_registered:
            self.register()

    def _spare_slot(self) -> str:
        builds = self._slots.latest()[1]
        published_run = self.find_run() if builds else None
        active_slots = [
            slot
            for slot, build in builds.items()
            if published_run and build["run_id"] == published_run.run_id
        ]
        return next(slot for slot in _SLOTS if slot not in active_slots)

    def _slot_folder(self, slot: str) -> str:
        return f"{self.root}/builds/{slot}"

    def _layers(self, slot: str, snapshot: str | None) -> Layers:
        return Layers(
            self.spark,
            self._slot_folder(slot),
            snapshot and self.snapshots.records(snapshot).path,
        )
