"""Atomic publishing of multiple Parquet tables.

Overwriting directories in place leaves a mix of old, new and partially written tables if a job fails.
Instead, a job writes to a new directory and then commits a small manifest, which makes all of its
tables current at once::

    output/
        _releases/00000002.json         the highest number is current
        00000002-9f1c2a7e/orders/       plain Parquet
        00000001-03bd55c4/orders/       superseded

A ``ReleasePublisher`` deletes only its own superseded releases. Data from earlier runs is never modified or deleted;
``list_superseded_folders`` lists what a retention policy may remove. An output directory supports one writer at a time.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from orderlens.sources.files import StoragePath, ManagedFile, ManagedFolder

MANIFEST_DIR = "_releases"
MANIFEST_NAME_PATTERN = re.compile(r"(\d{8})\.json")
DATA_FOLDER_PATTERN = re.compile(r"(\d{8})-[0-9a-f]{8}")


@dataclass(eq=False)
class Release:
    """A snapshot of the tables in an output directory after one run. Release 0 is the initial, empty state."""

    spark: SparkSession
    root: str
    number: int = 0
    tables: dict[str, dict] = field(default_factory=dict)
    notes: dict[str, int | str] = field(default_factory=dict)

    def __contains__(self, name: str) -> bool:
        return name in self.tables

    def path(self, name: str) -> str:
        """Return the path of the table's Parquet directory."""
        if name not in self:
            raise FileNotFoundError(
                f"no table {name} has been published in {self.root}"
            )
        return f"{self.root}/{self.tables[name]['folder']}"

    def read(self, name: str) -> DataFrame:
        path = self.path(name)
        return self.spark.read.schema(
            StructType.fromJson(self.tables[name]["schema"])
        ).parquet(path)

    def folders(self) -> set[str]:
        """Return the names of the top-level directories that this release references."""
        return {table["folder"].split("/")[0] for table in self.tables.values()}


class DraftRelease(Release):
    """An uncommitted release that inherits the tables of ``previous`` and is visible only to its writer."""

    def __init__(self, previous: Release):
        tables = dict(previous.tables)
        notes = dict(previous.notes)
        super().__init__(
            previous.spark, previous.root, previous.number + 1, tables, notes
        )
        self.own_folder = f"{self.number:08d}-{uuid4().hex[:8]}"
        self.manifest: ManagedFile | None = None
        self.write_options: dict[str, str] = {}
        self._data = ManagedFolder(self.spark, f"{self.root}/{self.own_folder}")

    def new_path(self, name: str, schema: StructType) -> str:
        """Register a new directory for the table and return its path for the caller to write to."""
        self.tables[name] = {
            "schema": schema.jsonValue(),
            "folder": f"{self.own_folder}/{name}",
        }
        return self.path(name)

    def replace(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Replace the table's contents with ``df`` and return the written table."""
        writer = df.write.options(**self.write_options)
        writer.parquet(
            self.new_path(name, df.schema), partitionBy=list(partition_by) or None
        )
        return self.read(name)

    def attach(self, name: str, schema: StructType) -> None:
        """Register a table that a stream appends to, stored in the subdirectory ``name``."""
        self.tables[name] = {"schema": schema.jsonValue(), "folder": name}
        StoragePath(self.spark, self.path(name)).create_folder()

    def drop(self, name: str) -> None:
        self.tables.pop(name, None)

    def commit(self) -> None:
        """Make the draft the current release. Fails if another writer has published in the meantime."""
        content = json.dumps(
            {"number": self.number, "tables": self.tables, "notes": self.notes}
        )
        self.manifest = ManagedFile(
            self.spark,
            _manifest_path(self.root, self.number),
            content,
            staging=self._data,
        )

    def withdraw(self) -> None:
        """Delete this draft's files, manifest first, so that readers never find a release with missing data."""
        if self.manifest:
            self.manifest.remove()
        self._data.remove()


class ReleasePublisher:
    """Publishes successive releases and deletes its own unreferenced ones, retaining the latest ``keep``."""

    def __init__(self, spark: SparkSession, root: str, keep: int):
        if keep < 1:
            raise ValueError("at least one release must be kept")
        self._spark = spark
        self._root = root
        self._keep = keep
        self._published: list[DraftRelease] = []

    @contextmanager
    def publish(self) -> Iterator[DraftRelease]:
        with publish(self._spark, self._root) as draft:
            yield draft
        self._published.append(draft)
        # Re-read the current release so that nothing is deleted before its successor is visible to all readers.
        retained_releases = [
            current_release(self._spark, self._root),
            *self._published[-self._keep :],
        ]
        referenced_folders = set().union(
            *(release.folders() for release in retained_releases)
        )
        for old_release in self._published[: -self._keep]:
            if old_release.own_folder not in referenced_folders:
                old_release.withdraw()
                self._published.remove(old_release)


def list_release_numbers(spark: SparkSession, root: str) -> list[int]:
    """List the release numbers in an output directory in ascending order."""
    matches = map(
        MANIFEST_NAME_PATTERN.fullmatch,
        StoragePath(spark, f"{root}/{MANIFEST_DIR}").names(),
    )
    return [int(match[1]) for match in matches if match]


def read_release(spark: SparkSession, root: str, number: int) -> Release:
    content = (
        json.loads(StoragePath(spark, _manifest_path(root, number)).read_text())
        if number
        else {}
    )
    return Release(spark, str(root), **content)


def current_release(spark: SparkSession, root: str) -> Release:
    """Return the latest committed release in an output directory."""
    return read_release(spark, root, max(list_release_numbers(spark, root), default=0))


@contextmanager
def publish(spark: SparkSession, root: str) -> Iterator[DraftRelease]:
    """Yield a draft release, committing it if the block succeeds and rolling it back otherwise."""
    draft = DraftRelease(current_release(spark, root))
    try:
        yield draft
        draft.commit()
    finally:
        if not draft.manifest:
            draft.withdraw()


def publish_table(
    df: DataFrame, root: str, name: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Replace one table in an output directory and return the written table."""
    with publish(df.sparkSession, root) as draft:
        return draft.replace(name, df, partition_by)


def list_superseded_folders(spark: SparkSession, root: str) -> list[str]:
    """List the directories left by earlier or killed runs that the current release does not reference."""
    release = current_release(spark, root)
    referenced_folders = release.folders()
    matches = filter(
        None, map(DATA_FOLDER_PATTERN.fullmatch, StoragePath(spark, root).names())
    )
    return [
        f"{root}/{match[0]}"
        for match in matches
        if match[0] not in referenced_folders and int(match[1]) <= release.number
    ]


def _manifest_path(root: str, number: int) -> str:
    return f"{root}/{MANIFEST_DIR}/{number:08d}.json"
