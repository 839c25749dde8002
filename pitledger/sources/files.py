"""Read and write small text files on any Hadoop-compatible file system."""

from __future__ import annotations

import uuid

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def get_file_system(
    spark: SparkSession, location: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop `FileSystem` and `Path` for a location, using the session's config."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), path


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the location as a fully qualified path, including its scheme."""
    fs, path = get_file_system(spark, location)
    return fs.makeQualified(path).toString()


def list_partition_folders(spark: SparkSession, folder: str) -> list[str]:
    """Return an output folder's partition names, or `[""]` if it directly contains data files."""
    fs, path = get_file_system(spark, folder)
    partition_names = []
    for status in fs.listStatus(path):
        if not (name := status.getPath().getName()).startswith(("_", ".")):
            if status.isFile():
                return [""]
            partition_names.append(name)
    return partition_names


class TextFolder:
    """A folder of small, immutable text files that are created atomically."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._fs, self._folder = get_file_system(spark, path)

    def _file(self, name: str) -> JavaObject:
        return self._folder.suffix(f"/{name}")

    def exists(self, name: str) -> bool:
        return self._fs.exists(self._file(name))

    def read(self, name: str) -> str:
        stream = self._fs.open(self._file(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create(self, name: str, text: str) -> None:
        """Write a hidden temp file, then rename it. Raise `FileExistsError` if `name` exists."""
        temp_path = self._file(f".{uuid.uuid4().hex}")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        if self.exists(name) or not self._fs.rename(temp_path, self._file(name)):
            raise FileExistsError(self._file(name).toString())
