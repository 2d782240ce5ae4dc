"""Nightly full refresh: load a source, validate and publish the warehouse, and record run history."""
