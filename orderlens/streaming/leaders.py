"""Streaming top-N over sliding windows, with totals held in Spark's state store as integer arrays."""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from orderlens.model import to_ddl_schema
from orderlens.streaming.state import SIGN_COLUMN, compress_bytes, decompress_bytes

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def top_n_changes(
    changes_df: DataFrame,
    id_column: str,
    measures: Sequence[str],
    days: int,
    n: int,
    num_shards: int,
) -> DataFrame:
    """Emit a signed changelog of the top ``n`` IDs per shard and sliding window (``period``) of ``days`` days.

    IDs are ranked by the sum of the first measure, descending, with ties going to the lowest ID. The ``day``,
    ``id_column`` and ``measures`` columns must be non-null integers whose sums fit in 64 bits. Each task
    pre-aggregates its rows by day before they are exploded into windows, and only the top rows are emitted from state.
    """
    num_columns = 1 + len(measures)
    output_types = {SIGN_COLUMN: "int", "period": "int"} | dict.fromkeys(
        [id_column, *measures], "long"
    )

    def serialize(totals: np.ndarray) -> bytes:
        return compress_bytes(totals.T.astype("<i8").tobytes())

    def deserialize(payload: bytes) -> np.ndarray:
        return (
            np.frombuffer(decompress_bytes(payload), "<i8").reshape(num_columns, -1).T
        )

    def select_top_n(totals: np.ndarray) -> set[tuple]:
        return set(
            map(tuple, totals[np.argsort(-totals[:, 1], kind="stable")[:n]].tolist())
        )

    def pre_aggregate(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            totals = _sum_by_key(pdf.to_numpy(np.int64), keys=3)
            groups = np.split(totals, _group_start_indices(totals[:, :2]))[1:]
            if groups:
                partial_aggregates = [
                    (*group[0, :2], serialize(group[:, 2:])) for group in groups
                ]
                yield pd.DataFrame(
                    partial_aggregates, columns=["day", "shard", "offers"]
                )

    def update_state(
        key: tuple, batches: Iterable[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        totals = (
            deserialize(state.get[0])
            if state.exists
            else np.empty((0, num_columns), np.int64)
        )
        old_top_n = select_top_n(totals)
        for pdf in batches:
            totals = _sum_by_key(
                np.concatenate([totals, *map(deserialize, pdf["offers"].tolist())]),
                keys=1,
            )
        state.update((serialize(totals),))
        new_top_n = select_top_n(totals)
        if old_top_n != new_top_n:
            changes = [
                (1 if row in new_top_n else -1, key[0], *row)
                for row in old_top_n ^ new_top_n
            ]
            yield pd.DataFrame(changes, columns=list(output_types))

    signed_measures = (
        (F.col(measure).cast("long") * F.col(SIGN_COLUMN)).alias(measure)
        for measure in measures
    )
    return (
        changes_df.select(
            "day",
            F.pmod(F.xxhash64(id_column), F.lit(num_shards)).alias("shard"),
            id_column,
            *signed_measures,
        )
        .mapInPandas(pre_aggregate, "day int, shard int, offers binary")
        .select(
            F.explode(F.sequence(F.col("day") - (days - 1), "day")).alias("period"),
            "shard",
            "offers",
        )
        .groupBy("period", "shard")
        .applyInPandasWithState(
            update_state,
            to_ddl_schema(output_types),
            "totals binary",
            "append",
            GroupStateTimeout.NoTimeout,
        )
    )


def _sum_by_key(rows: np.ndarray, keys: int) -> np.ndarray:
    """Sort and group by the first ``keys`` columns and sum the rest, dropping groups whose sums are all zero."""
    rows = rows[np.lexsort(rows[:, :keys].T[::-1])]
    start_indices = _group_start_indices(rows[:, :keys])
    sums = np.add.reduceat(rows[:, keys:], start_indices)
    return np.hstack([rows[start_indices, :keys], sums])[sums.any(axis=1)]


def _group_start_indices(keys: np.ndarray) -> np.ndarray:
    """Return the start index of each group of consecutive equal rows."""
    is_group_start = np.ones(len(keys), bool)
    is_group_start[1:] = (keys[1:] != keys[:-1]).any(axis=1)
    return np.flatnonzero(is_group_start)
