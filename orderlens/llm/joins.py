"""Helpers for joining computed results back to input rows, handling column name collisions and key skew."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.operators.salting import salted_join, unique_column_name

# At 128 MB per task, this many tasks cover 140 TB of input.
MAX_BROADCAST_TASKS = 1 << 20


def annotate_from_lookup(
    rows: DataFrame,
    keys: Mapping[str, Column],
    lookup: DataFrame,
    build_columns: Callable[[Column], Mapping[str, Column]],
    size: str | None = None,
) -> DataFrame:
    """Left join ``lookup`` and add the columns ``build_columns`` derives from the matched struct (null if unmatched).

    ``keys`` maps the join key columns of ``lookup`` to expressions on ``rows``. They are evaluated before the shuffle,
    so text is shuffled only if the caller reads it. For skewed keys, set ``size`` to the ``lookup`` column that
    holds the row count per key to enable a salted join.
    """
    match_col = unique_column_name(rows, "fact")
    key_aliases = {name: unique_column_name(rows, f"key_{name}") for name in keys}
    rows = rows.withColumns({key_aliases[name]: key for name, key in keys.items()})
    lookup = lookup.select(
        F.struct("*").alias(match_col),
        *(F.col(name).alias(key_aliases[name]) for name in keys),
    )
    join_keys = list(key_aliases.values())
    joined = (
        salted_join(rows, lookup, join_keys, F.col(match_col)[size], "left")
        if size
        else rows.join(lookup, join_keys, "left")
    )
    return joined.withColumns(dict(build_columns(F.col(match_col)))).drop(
        match_col, *join_keys
    )


def join_task_metadata(rows: DataFrame, metadata: DataFrame, task: str) -> DataFrame:
    """Join ``rows`` on the ``task`` column to a materialized table with one small metadata row per writer task.

    The metadata is broadcast if it has at most ``MAX_BROADCAST_TASKS`` rows, to avoid shuffling the corpus-sized
    ``rows``. Larger tables use a shuffle join, where skew is bounded because each key holds only one task's output.
    """
    return rows.join(
        F.broadcast(metadata) if metadata.count() <= MAX_BROADCAST_TASKS else metadata,
        task,
    )
