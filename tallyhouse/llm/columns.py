"""Helpers for passing input columns through an operator without name collisions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def stash_input_columns(input_df: DataFrame, **working_cols: Column) -> DataFrame:
    """Rename all input columns to positional aliases and append ``working_cols``."""
    return input_df.select("*", *working_cols.values()).toDF(
        *map(_input_alias, range(len(input_df.columns))), *working_cols
    )


def restore(
    stashed_df: DataFrame,
    original_df: DataFrame,
    *result_cols: str,
    **updates: Callable[[Column], Column],
) -> DataFrame:
    """Select the columns stashed from ``original_df``, followed by ``result_cols``, which replace any of the same name.

    ``updates`` maps column names to functions that compute the new value from the old. Unknown names are ignored.
    """
    restored_cols = []
    for index, name in enumerate(original_df.columns):
        if name.lower() not in result_cols:
            value = F.col(_input_alias(index))
            restored_cols.append(
                (updates[name](value) if name in updates else value).alias(name)
            )
    return stashed_df.select(*restored_cols, *result_cols)


def with_struct_fields(input_df: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of a struct as columns.

    The struct passes through a generator, which prevents the optimizer from inlining an expensive
    expression into every downstream filter and projection.
    """
    stashed_df = stash_input_columns(input_df, fields=F.explode(F.array(struct_col)))
    return restore(
        stashed_df.select("*", "fields.*"),
        input_df,
        *stashed_df.schema["fields"].dataType.names,
    )


def _input_alias(index: int) -> str:
    return f"_input{index}"
