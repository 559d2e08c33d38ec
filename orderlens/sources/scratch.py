"""Intermediate tables materialized on shared storage so that they survive executor loss."""

from __future__ import annotations

import tempfile
import threading
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from orderlens.sources.files import ManagedFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_app_scratch_folders: dict[str, str] = {}
_app_scratch_folders_lock = threading.Lock()
_materialized_folders: WeakKeyDictionary[DataFrame, ManagedFolder] = WeakKeyDictionary()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the configured checkpoint directory. Only local sessions fall back to the temp directory."""
    configured_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if spark.sparkContext.master.startswith("local"):
        return tempfile.gettempdir()
    raise RuntimeError(
        f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
    )


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in this application's scratch directory, which is deleted on exit."""
    checkpoint_dir = get_checkpoint_dir(spark)
    with _app_scratch_folders_lock:
        if checkpoint_dir not in _app_scratch_folders:
            app_folder = ManagedFolder(
                spark, f"{checkpoint_dir}/orderlens-{uuid4().hex}"
            )
            app_folder.remove_at_exit()
            _app_scratch_folders[checkpoint_dir] = app_folder.path
    return f"{_app_scratch_folders[checkpoint_dir]}/{prefix}-{uuid4().hex[:12]}"


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Compute a DataFrame once, write it to scratch storage and read it back.

    This truncates the lineage and gives Spark accurate size statistics for planning downstream joins.
    """
    folder = ManagedFolder(df.sparkSession, new_scratch_path(df.sparkSession, prefix))
    df.write.parquet(folder.path, mode="append")
    materialized_df = df.sparkSession.read.schema(df.schema).parquet(folder.path)
    _materialized_folders[materialized_df] = folder
    return materialized_df


def drop_materialized(*dfs: DataFrame) -> None:
    """Delete the files backing DataFrames returned by ``materialize``. They must not be read afterwards."""
    for df in dfs:
        _materialized_folders.pop(df).remove()
