"""Warehouse operations: the run ledger, the version registry, lineage, and monitoring of past loads."""
