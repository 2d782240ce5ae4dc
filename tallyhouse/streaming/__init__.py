"""Structured Streaming jobs that update stored tables as data arrives.

These tables accept arbitrarily late lines and events, so a watermark could not bound the state
without dropping data. Only daily aggregates are kept in Spark's state store. State that grows
with the data is kept in tables, from which each micro-batch reads only the dates it affects.

Every write is idempotent, so a stopped stream resumes from its checkpoint without data loss or
duplicates. Each job is a class whose ``writer`` can be started with any trigger.
"""
