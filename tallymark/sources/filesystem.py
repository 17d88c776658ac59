"""File system operations that the DataFrame API does not provide.

These use the Hadoop FileSystem API, so they accept the same paths and credentials as
``spark.read``. They handle paths and small metadata files, never table rows.
"""

import json
import uuid
from collections.abc import Iterator, Sequence
from contextlib import closing
from typing import Any
from urllib.parse import unquote

from pyspark.sql import SparkSession


class Location:
    """A file or folder on any storage that Spark can read."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
        self._fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._fs.makeQualified(hadoop_path)
        self.uri: str = self._path.toString()

    @staticmethod
    def from_uri(spark: SparkSession, uri: str) -> "Location":
        """Create a location from a percent-encoded URI, as returned by ``DataFrame.inputFiles``."""
        return Location(spark, unquote(uri))

    def __truediv__(self, name: str) -> "Location":
        return Location(self._spark, f"{self.uri}/{name}")

    def exists(self) -> bool:
        """Return whether a file or folder exists at this path."""
        return self._fs.exists(self._path)

    def matches(self) -> list["Location"]:
        """Return the existing locations that match this path, which may be a glob."""
        statuses = self._glob(self.uri)
        return [
            Location(self._spark, status.getPath().toString()) for status in statuses
        ]

    def is_file(self) -> bool:
        """Return whether this path is an existing file."""
        return self.exists() and self._fs.getFileStatus(self._path).isFile()

    def holds(self, other: "Location") -> bool:
        """Return whether ``other`` is this location or one of its descendants."""
        return f"{other.uri}/".startswith(f"{self.uri.rstrip('/')}/")

    def names(self) -> list[str]:
        """Return this folder's sorted entry names, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        )

    def file_sizes(self) -> Iterator[int]:
        """Yield the size of each data file at or under this location, listing folders lazily."""
        return (status.getLen() for status in self._data_files())

    def parquet_columns(self) -> list[str] | None:
        """Return the column names from one data file's footer, or None if there are no files."""
        for status in self._data_files():
            parquet = self._spark._jvm.org.apache.parquet.hadoop
            input_file = parquet.util.HadoopInputFile.fromStatus(
                status, self._fs.getConf()
            )
            with closing(parquet.ParquetFileReader.open(input_file)) as reader:
                schema = reader.getFileMetaData().getSchema()
                return [
                    schema.getFieldName(index)
                    for index in range(schema.getFieldCount())
                ]
        return None

    def hidden_entries(self) -> Iterator[str]:
        """Yield the hidden paths Spark skips under this folder, excluding its own marker files."""
        parent_glob = self.uri
        while self._glob(f"{parent_glob}/*"):
            for status in self._glob(f"{parent_glob}/[_.]*"):
                path = status.getPath().toString()
                if not path.endswith(("/_SUCCESS", ".crc")):
                    yield path
            parent_glob += "/[^_.]*"

    def sibling(self, name: str) -> "Location":
        """Return the location of ``name`` in the same parent folder."""
        return Location(self._spark, f"{self._path.getParent()}/{name}")

    def move_to(self, target: "Location") -> None:
        """Rename this file or folder, failing if ``target`` already exists."""
        if target.exists() or not self._fs.rename(self._path, target._path):
            raise FileExistsError(f"{target.uri} exists already")

    def make_folder(self) -> None:
        """Create this folder and its parents if they are missing."""
        self._fs.mkdirs(self._path)

    def read_json(self) -> Any:
        """Read and parse a small JSON file."""
        stream = self._fs.open(self._path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def create_json(self, content: Any) -> None:
        """Atomically create a small JSON file, failing if it already exists."""
        temp_file = self.sibling(f".{uuid.uuid4().hex}.draft")
        stream = self._fs.create(temp_file._path, False)
        try:
            stream.write(json.dumps(content).encode())
        finally:
            stream.close()
        temp_file.move_to(self)

    def _glob(self, pattern: str) -> Sequence:
        return self._fs.globStatus(Location(self._spark, pattern)._path) or ()

    def _data_files(self) -> Iterator:
        pending = [self._path]
        while pending:
            for status in self._fs.listStatus(pending.pop()):
                if status.getPath().getName().startswith(("_", ".")):
                    continue
                if status.isDirectory():
                    pending.append(status.getPath())
                else:
                    yield status


class ManagedFolder(Location):
    """A folder with a unique random name. The library never deletes any other kind of path."""

    def __init__(self, parent: Location, prefix: str = "") -> None:
        self.name = prefix + uuid.uuid4().hex
        super().__init__(parent._spark, f"{parent.uri}/{self.name}")

    def remove(self) -> None:
        """Recursively delete the folder."""
        self._fs.delete(self._path, True)
