"""Registry of read-only reports and audits for a published warehouse."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from tallyhouse.plans.layers import Layers
from tallyhouse.plans.quality import audits, history
from tallyhouse.plans.refresh.warehouse import Warehouse
from tallyhouse.plans.reports import standard

TABLE_REPORTS: dict[str, Callable[[Layers], DataFrame]] = {
    "monthly_net_sales": lambda tables: standard.monthly_net_sales(
        tables.read("daily_sales_summary")
    ),
    "top_products": lambda tables: standard.top_products(
        standard.gross_sales_by_product(tables.read_star())
    ),
    "country_ranking": lambda tables: standard.country_ranking(
        standard.net_sales_by_customer(tables.read_star())
    ),
    "sales_and_returns": lambda tables: standard.sales_and_returns(
        tables.read("fact_sales")
    ),
    "inspection": lambda tables: standard.inspection(tables.read_star()),
    "acceptance": lambda tables: audits.acceptance(
        tables.read("valid_sales"), tables.read_star()
    ),
    "orphan_facts": lambda tables: audits.orphan_facts(tables.read_star()),
}

WAREHOUSE_REPORTS: dict[str, Callable[[Warehouse], DataFrame]] = {
    "runs": lambda warehouse: warehouse.runs().orderBy("started_at", ascending=False),
    "versions": lambda warehouse: warehouse.versions.read(),
    "lineage": lambda warehouse: warehouse.lineage.read(),
    "quality_trend": lambda warehouse: history.get_check_trend(
        warehouse.quality.results.read(), warehouse.runs()
    ),
    "critical_failures": lambda warehouse: history.critical_failures(
        warehouse.quality.results.read()
    ),
    "reconciliation": lambda warehouse: audits.reconcile_layers(
        warehouse.tables(), warehouse.exported()
    ),
}


def report(warehouse: Warehouse, name: str, run_id: str | None = None) -> DataFrame:
    """Return the named report. Table reports read the published tables, or those of ``run_id`` if given."""
    if name in WAREHOUSE_REPORTS:
        return WAREHOUSE_REPORTS[name](warehouse)
    return TABLE_REPORTS[name](warehouse.tables(run_id))
