"""File operations that Spark's readers and writers do not provide, for any Hadoop file system."""

from __future__ import annotations

from py4j.java_gateway import JavaClass
from pyspark.sql import SparkSession


class StoragePath:
    """A file or directory on storage that is accessible to the cluster."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self.path = str(path)
        self._path = self._java("org.apache.hadoop.fs.Path")(self.path)
        self._settings = spark._jsc.hadoopConfiguration()
        self._files = self._path.getFileSystem(self._settings)

    def __truediv__(self, name: str) -> StoragePath:
        return StoragePath(self._spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def names(self) -> list[str]:
        """Return the sorted names of the directory's entries, or an empty list if it does not exist."""
        entries = self._files.listStatus(self._path) if self.exists() else []
        return sorted(entry.getPath().getName() for entry in entries)

    def read_text(self) -> str:
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create(self, text: str) -> None:
        """Write a new file, failing if it already exists."""
        stream = self._files.create(self._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def create_folder(self) -> None:
        self._files.mkdirs(self._path)

    def parquet_columns(self) -> list[str]:
        """Read the column names from the first data file's footer without running a Spark job.

        Returns an empty list if there are no data files under this path.
        """
        if self._files.isDirectory(self._path):
            names = (
                entry.getPath().getName()
                for entry in self._files.listStatus(self._path)
            )
            child_columns = (
                (self / name).parquet_columns()
                for name in names
                if not name.startswith(("_", "."))
            )
            return next(filter(None, child_columns), [])
        input_file = self._java(
            "org.apache.parquet.hadoop.util.HadoopInputFile"
        ).fromPath(self._path, self._settings)
        options = (
            self._java("org.apache.parquet.HadoopReadOptions")
            .builder(self._settings)
            .build()
        )
        reader = self._java("org.apache.parquet.hadoop.ParquetFileReader")(
            input_file, options
        )
        try:
            return [
                field.getName()
                for field in reader.getFileMetaData().getSchema().getFields().toArray()
            ]
        finally:
            reader.close()

    def _java(self, class_name: str) -> JavaClass:
        return getattr(self._spark._jvm, class_name)


class ManagedFolder(StoragePath):
    """A directory created and owned by this object. The library only deletes paths that it created."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        if self.exists():
            raise FileExistsError(self.path)
        self.create_folder()

    def remove(self) -> None:
        self._files.delete(self._path, True)

    def remove_at_exit(self) -> None:
        self._files.deleteOnExit(self._path)


class ManagedFile(StoragePath):
    """A file owned by this object, created atomically by writing it to ``staging`` and renaming it."""

    def __init__(
        self, spark: SparkSession, path: str, text: str, staging: ManagedFolder
    ):
        super().__init__(spark, path)
        staged_file = staging / self._path.getName()
        staged_file.create(text)
        self._files.mkdirs(self._path.getParent())
        if self.exists() or not self._files.rename(staged_file._path, self._path):
            raise FileExistsError(self.path)

    def remove(self) -> None:
        self._files.delete(self._path, False)
