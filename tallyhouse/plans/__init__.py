"""Batch jobs for the sales warehouse, with one package per subject area.

Each package implements its logic as DataFrame transformations. ``queries`` applies them to a
directory of input tables, and ``sql`` provides the equivalent plain SQL for the tests.
"""
