"""File operations that the DataFrame API lacks, implemented with the session's Hadoop file system."""

import json
from collections.abc import Iterator
from hashlib import sha256
from typing import Any

from pyspark.sql import SparkSession


class SharedPath:
    """A file or folder on any Hadoop-compatible file system, identified by its URI."""

    def __init__(self, spark: SparkSession, uri: str):
        self.spark = spark
        self.uri = str(uri).rstrip("/")

    def __truediv__(self, name: str) -> "SharedPath":
        return SharedPath(self.spark, f"{self.uri}/{name}")

    def __str__(self) -> str:
        return self.uri

    def hadoop(self) -> tuple[Any, Any]:
        """Return the underlying Hadoop ``FileSystem`` and ``Path``."""
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.uri)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def exists(self) -> bool:
        fs, path = self.hadoop()
        return fs.exists(path)

    def is_folder(self) -> bool:
        fs, path = self.hadoop()
        return fs.isDirectory(path)

    def absolute(self) -> str:
        """Return the fully qualified URI, which resolves to the same location in every session."""
        fs, path = self.hadoop()
        return fs.makeQualified(path).toString()

    def children(self) -> list[str]:
        """Return the entry names in this folder, or an empty list if it doesn't exist."""
        fs, path = self.hadoop()
        return (
            [status.getPath().getName() for status in fs.listStatus(path)]
            if fs.exists(path)
            else []
        )

    def subfolders(self) -> list[str]:
        fs, path = self.hadoop()
        return [
            status.getPath().getName()
            for status in fs.listStatus(path)
            if status.isDirectory()
        ]

    def fingerprint(self) -> str:
        """Hash the name, size and modification time of every data file under this path, recursively."""
        return sha256("\n".join(sorted(self._data_files())).encode()).hexdigest()

    def write_bytes(self, content: bytes) -> None:
        fs, path = self.hadoop()
        stream = fs.create(path, True)
        try:
            stream.write(content)
        finally:
            stream.close()

    def write_json(self, value: Any) -> None:
        self.write_bytes(json.dumps(value).encode())

    def read_json(self) -> Any:
        """Return the parsed JSON value, or None if the file is missing or only partially written."""
        fs, path = self.hadoop()
        if not fs.exists(path):
            return None
        stream = fs.open(path)
        try:
            return json.loads(stream.readAllBytes())
        except json.JSONDecodeError:
            return None
        finally:
            stream.close()

    def _data_files(self) -> Iterator[str]:
        fs, path = self.hadoop()
        for status in fs.listStatus(path):
            name = status.getPath().getName()
            if is_hidden(name):
                continue
            if status.isDirectory():
                yield from (f"{name}/{file}" for file in (self / name)._data_files())
            else:
                yield f"{name}:{status.getLen()}:{status.getModificationTime()}"


def is_hidden(name: str) -> bool:
    """Return whether Spark ignores a file or folder with this name when reading a table."""
    return name.startswith(".") or (name.startswith("_") and "=" not in name)
