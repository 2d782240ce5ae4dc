"""Intermediate tables in the cluster's shared checkpoint folder.

A result used by several downstream steps is materialized once as Parquet. Unlike a cache, it survives
executor loss, supports column pruning, and gives the planner accurate size statistics.

Temporary folders have unique random names and are deleted when the application exits. This module
can delete only folders created by the current process.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.sources import folders

_own_folders: set[str] = set()
_staged_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_scope: ContextVar[ExitStack | None] = ContextVar("scope", default=None)


def get_checkpoint_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may go without one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tallyhouse-"))
    return sc.getCheckpointDir()


def create_temp_folder(spark: SparkSession, label: str) -> str:
    """Create an empty temporary folder that is deleted when the application exits."""
    path = ensure_folder(
        spark, f"{get_checkpoint_folder(spark)}/tallyhouse-{label}-{uuid.uuid4().hex}"
    )
    fs, hadoop_path = folders.resolve(spark, path)
    fs.deleteOnExit(hadoop_path)
    return path


def ensure_folder(spark: SparkSession, path: str) -> str:
    """Create a folder if it does not exist. Only a newly created folder is registered as removable."""
    fs, hadoop_path = folders.resolve(spark, path)
    if not fs.exists(hadoop_path):
        fs.mkdirs(hadoop_path)
        _own_folders.add(path)
    return path


def output_folder(spark: SparkSession, out_dir: str | None) -> str:
    """Return a job's output folder: ``out_dir`` if given, otherwise a new temporary folder."""
    return out_dir or create_temp_folder(spark, "output")


def stage(
    rows: DataFrame, label: str = "staged", compression: str | None = None
) -> DataFrame:
    """Materialize ``rows`` as Parquet and return a scan of it. ``compression`` overrides the session's codec."""
    spark = rows.sparkSession
    path = create_temp_folder(spark, label)
    if (scope := _scope.get()) is not None:
        scope.callback(remove_if_own, spark, path)
    rows.write.mode("append").parquet(path, compression=compression)
    staged_df = spark.read.schema(rows.schema).parquet(path)
    _staged_paths[staged_df] = path
    return staged_df


def release(*dfs: DataFrame) -> None:
    """Delete the files of :func:`stage` results that will not be read again. Other DataFrames are ignored."""
    for df in dfs:
        if df in _staged_paths:
            remove_if_own(df.sparkSession, _staged_paths.pop(df))


@contextmanager
def released_afterwards() -> Iterator[None]:
    """Delete data staged in a block or decorated function on exit. All results must be written by then."""
    with ExitStack() as scope:
        scope.callback(_scope.reset, _scope.set(scope))
        yield


def is_owned_path(path: str) -> bool:
    """Return whether a path is, or is inside, a folder created by this process."""
    parts = path.split("/")
    ancestors = {
        "/".join(parts[: depth + 1])
        for depth in range(len(parts))
        if ".." not in parts[depth + 1 :]
    }
    return not ancestors.isdisjoint(_own_folders)


def remove(spark: SparkSession, path: str) -> None:
    """Delete a folder created by this process, or a path inside one. Raises ``PermissionError`` for other paths."""
    if not is_owned_path(path):
        raise PermissionError(f"{path} was not made by this run and is left alone.")
    fs, hadoop_path = folders.resolve(spark, path)
    fs.delete(hadoop_path, True)
    fs.cancelDeleteOnExit(hadoop_path)
    _own_folders.discard(path)


def remove_if_own(spark: SparkSession, path: str) -> None:
    if is_owned_path(path):
        remove(spark, path)
