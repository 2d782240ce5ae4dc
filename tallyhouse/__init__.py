"""Tallyhouse: a sales warehouse on Apache Spark, from raw invoice lines to a validated star schema and reports."""

from tallyhouse.errors import DataQualityError
from tallyhouse.plans.governance.warehouse_purge import purge_warehouse
from tallyhouse.plans.quality.checks import Thresholds, health
from tallyhouse.plans.refresh.job import RunSummary, refresh
from tallyhouse.plans.refresh.sources import (
    ArchivedVersion,
    CsvSource,
    DeliveredFiles,
    TableSource,
)
from tallyhouse.plans.refresh.warehouse import Warehouse

__all__ = [
    "ArchivedVersion",
    "CsvSource",
    "DataQualityError",
    "DeliveredFiles",
    "RunSummary",
    "TableSource",
    "Thresholds",
    "Warehouse",
    "health",
    "purge_warehouse",
    "refresh",
]
