"""Customer master data built from a change log of upserts and deletes that may arrive late and out of order."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.parsing import default_country, parse_customer_id
from tallyhouse.operators.grouping import latest_per_key
from tallyhouse.operators.joins import lookup_sparse
from tallyhouse.operators.temporal import build_validity_periods
from tallyhouse.plans.incremental.loads import IncrementalTable, each_row_once
from tallyhouse.plans.masterdata.products import RECORDING_ORDER
from tallyhouse.session import run_in_parallel
from tallyhouse.sources.inputs import SCHEMAS
from tallyhouse.sources.scratch import stage
from tallyhouse.sources.store import Revision, StoredTable

_CUSTOMER_ID = "customer_id"
_STATE_COLUMNS = ("country", "segment", "is_deleted")
_STATE_SCHEMA = (
    f"{_CUSTOMER_ID} bigint, country string, segment string, is_deleted boolean"
)
_CHANGE_SCHEMA = f"{_STATE_SCHEMA}, effective_at timestamp_ntz, recorded_at timestamp, change_id bigint"


def is_valid_change() -> Column:
    """Return whether a change has a valid customer ID and an effective timestamp."""
    return (
        parse_customer_id(_CUSTOMER_ID).isNotNull() & F.col("effective_at").isNotNull()
    )


def parse_changes(change_log: DataFrame) -> DataFrame:
    """Parse the valid changes. Deletes become tombstones with null attributes."""
    is_deleted = F.col("change_type") == "DELETE"
    return change_log.filter(is_valid_change()).select(
        parse_customer_id(_CUSTOMER_ID).alias(_CUSTOMER_ID),
        F.when(~is_deleted, default_country("country")).alias("country"),
        F.when(~is_deleted, F.col("segment")).alias("segment"),
        is_deleted.alias("is_deleted"),
        "effective_at",
        *RECORDING_ORDER,
    )


def deciding_changes(changes: DataFrame) -> DataFrame:
    """Return each customer's latest change by effective time, breaking ties by recording order."""
    return latest_per_key(changes, [_CUSTOMER_ID], ["effective_at", *RECORDING_ORDER])


def get_deleted_customers(change_log: DataFrame) -> DataFrame:
    return (
        deciding_changes(parse_changes(change_log))
        .filter("is_deleted")
        .select(_CUSTOMER_ID)
    )


def customer_history(change_log: DataFrame) -> DataFrame:
    """Build SCD Type 2 history from the full change log, omitting periods in which a customer was deleted."""
    return _to_history_rows(
        _build_validity_periods(_deduplicate_changes(parse_changes(change_log)))
    )


class CurrentCustomers(IncrementalTable):
    """Current state of each customer. Deletes are kept as tombstones so that an older change cannot undo them."""

    _STATES = StoredTable("states", _CHANGE_SCHEMA, fold=deciding_changes)

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, f"{folder}/master/current_customers", "recorded_at")

    def read(self) -> DataFrame:
        active_customers = (
            self.store.current().read(self._STATES).filter(~F.col("is_deleted"))
        )
        return active_customers.select(
            _CUSTOMER_ID, "country", "segment", "effective_at", "change_id"
        )

    def _merge(self, revision: Revision, load_number: int, batch: DataFrame) -> None:
        revision.append(self._STATES, parse_changes(batch))


class StoredCustomerHistory(IncrementalTable):
    """Incrementally maintained customer history. Each load rebuilds validity periods for affected customers only.

    Every deduplicated change is stored with the period it starts, if any. No-op changes are kept
    because they can start a period once a backdated change is inserted before them.
    """

    _CHANGES = StoredTable(
        "changes",
        f"{_CHANGE_SCHEMA}, valid_from timestamp_ntz, valid_to timestamp_ntz, revision int",
        fold=partial(
            latest_per_key, keys=[_CUSTOMER_ID, "effective_at"], order=["revision"]
        ),
    )
    _UNUSABLE = StoredTable(
        "unusable_changes", SCHEMAS["customer_master"], fold=each_row_once
    )

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, f"{folder}/master/customer_history", "recorded_at")

    def read(self) -> DataFrame:
        return _to_history_rows(
            self.store.current().read(self._CHANGES).dropna(subset="valid_from")
        )

    def unusable(self) -> DataFrame:
        return self.store.current().read(self._UNUSABLE)

    def _merge(self, revision: Revision, load_number: int, batch: DataFrame) -> None:
        changes = parse_changes(batch)
        affected_ids = changes.select(_CUSTOMER_ID).distinct()
        existing = revision.read(
            self._CHANGES,
            narrow=lambda df: lookup_sparse(df, affected_ids, _CUSTOMER_ID),
        )
        deduped = stage(
            _deduplicate_changes(
                existing.select(*changes.columns).unionByName(changes)
            ),
            "standing",
        )
        periods = _build_validity_periods(deduped).select(
            _CUSTOMER_ID,
            F.col("valid_from").alias("effective_at"),
            "valid_from",
            "valid_to",
        )
        rebuilt = deduped.join(
            periods, [_CUSTOMER_ID, "effective_at"], "left"
        ).withColumn("revision", F.lit(revision.number))
        run_in_parallel(
            self.spark,
            lambda: revision.append(self._CHANGES, rebuilt),
            lambda: revision.append(self._UNUSABLE, batch.filter(~is_valid_change())),
        )


def _deduplicate_changes(changes: DataFrame) -> DataFrame:
    return latest_per_key(changes, [_CUSTOMER_ID, "effective_at"], RECORDING_ORDER)


def _build_validity_periods(deduped_changes: DataFrame) -> DataFrame:
    return build_validity_periods(
        deduped_changes, _CUSTOMER_ID, "effective_at", _STATE_COLUMNS
    )


def _to_history_rows(periods: DataFrame) -> DataFrame:
    is_current = F.col("valid_to").isNull().alias("is_current")
    return periods.filter(~F.col("is_deleted")).select(
        _CUSTOMER_ID, "valid_from", "valid_to", "country", "segment", is_current
    )
