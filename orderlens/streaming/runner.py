"""Sources and sinks for a streaming job, which is a chain of individually checkpointed queries."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from orderlens.feeds.validation import valid_rows
from orderlens.model import TableSpec, to_ddl_schema
from orderlens.operators.frames import union_by_name
from orderlens.session import session_settings
from orderlens.sources.files import StoragePath
from orderlens.sources.parquet import feed_path, stored_path, verify_schema
from orderlens.sources.releases import ReleasePublisher, Release, current_release

# By default, Spark skips files that are more than a week older than the newest file.
MAX_FILE_AGE = "36500d"
# Spark flags an aggregation after a custom stateful operator because a watermark could drop rows.
# These jobs use no watermark, so the check can be disabled.
CHAINED_STATEFUL_SETTINGS = {
    "spark.sql.streaming.statefulOperator.checkCorrectness.enabled": "false"
}


class FeedStream:
    """Manage the sources, sinks and trigger of one streaming job.

    With a trigger interval ``every``, such as "5 minutes", the job's queries run concurrently until stopped.
    Otherwise they run sequentially, each processing the available files and then terminating. Both modes resume
    from checkpoints. Of the releases published during a run, only the latest ``keep`` are retained.
    """

    def __init__(
        self,
        spark: SparkSession,
        feed_dir: str,
        output_dir: str,
        stored_dir: str | None = None,
        every: str | None = None,
        files_per_batch: int = 1000,
        keep: int = 10,
    ):
        self.spark = spark
        self.feed_dir = feed_dir
        self.output_dir = output_dir
        self.stored_dir = stored_dir or feed_dir
        self.queries: list[StreamingQuery] = []
        self._every = every
        self._files_per_batch = files_per_batch
        self._publisher = ReleasePublisher(spark, output_dir, keep)
        self._checkpoints = StoragePath(spark, f"{output_dir}/_checkpoints")
        self._job = ""
        self._has_input = False

    def claim(self, job: str) -> None:
        """Register the job's name and parameters so that it never resumes from another job's state."""
        release = self.tables()
        if release.number and not (
            self._checkpoints.exists() and release.notes.get("job") == job
        ):
            raise FileExistsError(
                f"{self.output_dir} holds tables but no checkpoint of '{job}'; use a new folder"
            )
        self._job = job

    def feed(self, table: TableSpec) -> DataFrame:
        """Stream a feed's raw rows from a directory or a single file."""
        return self._files(
            feed_path(self.feed_dir, table),
            table.feed_types,
            maxFilesPerTrigger=self._files_per_batch,
        )

    def stored(self, table: TableSpec) -> DataFrame:
        """Stream a stored table. It is read once, in full, in the first micro-batch, even without feed data."""
        return self._files(
            stored_path(self.spark, self.stored_dir, table),
            table.types,
            recursiveFileLookup=True,
        )

    def versions(self, table: TableSpec, with_stored: bool = False) -> DataFrame:
        """Stream a feed's valid rows, optionally unioned with the stored rows, which have no ``changed_at``."""
        valid_df = valid_rows(table, self.feed(table))
        return (
            union_by_name([valid_df, self.stored(table)]) if with_stored else valid_df
        )

    def append(self, name: str, df: DataFrame) -> DataFrame:
        """Append rows to a table exactly once, and return that table as a stream for the next query."""
        path = f"{self.output_dir}/{name}"
        self._start(name, df.writeStream.format("parquet").option("path", path), df)
        return (
            self.spark.readStream.schema(df.schema)
            .option("maxFileAge", MAX_FILE_AGE)
            .parquet(path)
        )

    def append_updates(self, name: str, df: DataFrame) -> None:
        """Append an aggregation's updated rows to a table at least once. A restart may write duplicates."""

        def append_batch(batch_df: DataFrame, _: int) -> None:
            batch_df.write.parquet(f"{self.output_dir}/{name}", mode="append")

        self._start(
            name, df.writeStream.outputMode("update").foreachBatch(append_batch), df
        )

    def publish(
        self,
        name: str,
        totals_df: DataFrame,
        build_report: Callable[[DataFrame], DataFrame],
    ) -> None:
        """After each micro-batch, overwrite a table with ``build_report`` applied to a small aggregate."""

        def publish_batch(batch_df: DataFrame, _: int) -> None:
            with self._publisher.publish() as draft:
                draft.notes["job"] = self._job
                # Write the batch first: evaluating it updates the state, so it must be evaluated once and in full.
                draft.replace(
                    name, build_report(draft.replace(f"{name}_totals", batch_df))
                )

        if not self._has_input and name not in self.tables():
            self._checkpoints.create_folder()
            publish_batch(self.spark.createDataFrame([], totals_df.schema), -1)
        self._start(
            name,
            totals_df.writeStream.outputMode("complete").foreachBatch(publish_batch),
        )

    def tables(self) -> Release:
        """Return the current release of the job's tables."""
        return current_release(self.spark, self.output_dir)

    def catch_up(self) -> None:
        """Block until the running queries have processed all available files."""
        for query in self.queries:
            query.processAllAvailable()

    def wait(self) -> None:
        """Block until any query terminates, and raise its error if it failed."""
        while not any(query.awaitTermination(1) for query in self.queries):
            pass

    def stop(self) -> None:
        for query in self.queries:
            query.stop()

    def _files(
        self, path: str, column_types: dict[str, str], **options: int
    ) -> DataFrame:
        location = StoragePath(self.spark, path)
        is_empty_dir = location.exists() and all(
            name.startswith(("_", ".")) for name in location.names()
        )
        if not is_empty_dir:
            verify_schema(self.spark, path, column_types)
            self._has_input = True
        reader = self.spark.readStream.schema(to_ddl_schema(column_types)).options(
            maxFileAge=MAX_FILE_AGE, **options
        )
        # The file source accepts a single file only when its path is a glob pattern.
        parent_dir, name = path.rsplit("/", 1)
        return reader.parquet(f"{parent_dir}/{{{name}}}")

    def _start(
        self, name: str, writer: DataStreamWriter, appended_df: DataFrame | None = None
    ) -> None:
        if appended_df is not None and name not in self.tables():
            self._checkpoints.create_folder()
            with self._publisher.publish() as draft:
                draft.notes["job"] = self._job
                draft.attach(name, appended_df.schema)
        trigger = (
            {"processingTime": self._every} if self._every else {"availableNow": True}
        )
        with session_settings(self.spark, CHAINED_STATEFUL_SETTINGS):
            self.queries.append(
                writer.trigger(**trigger).start(
                    checkpointLocation=(self._checkpoints / name).path
                )
            )
        if not self._every:
            self.queries[-1].awaitTermination()
