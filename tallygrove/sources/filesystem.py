"""Directory listing and small-file I/O on any file system that Spark can access."""

from __future__ import annotations

import re
import uuid

import pyarrow as pa
from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class Location:
    """A path on the local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path)
        self._jvm = spark._jvm
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._handle = self._hadoop_path(self.path)
        self._fs = self._handle.getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def name(self) -> str:
        """The final component of the absolute path."""
        return self._fs.makeQualified(self._handle).getName()

    def uri(self) -> str:
        """Return the fully qualified, URL-encoded URI."""
        return self._fs.makeQualified(self._handle).toUri().toString()

    def exists(self) -> bool:
        return self._fs.exists(self._handle)

    def files(self) -> pa.Table:
        """List the ``name`` and ``size`` of the files directly inside this folder. Empty if the folder is missing.

        Entries are mapped and concatenated in the JVM, so the number of Py4J calls doesn't grow with the file count.
        """
        commons = self._jvm.org.apache.commons

        def map_getter(objects: JavaObject, getter: str) -> JavaObject:
            transformer = commons.collections4.TransformerUtils.invokerTransformer(
                getter
            )
            return commons.collections4.CollectionUtils.collect(objects, transformer)

        def to_strings(objects: JavaObject) -> pa.Array:
            joined = commons.lang3.StringUtils.join(objects, "//")
            return pa.array(joined.split("//") if joined else [], pa.string())

        iterators = commons.collections4.IteratorUtils
        entries = iterators.toList(
            iterators.getIterator(
                self._fs.listStatus(self._handle) if self.exists() else None
            )
        )
        names = to_strings(map_getter(map_getter(entries, "getPath"), "getName"))
        sizes = to_strings(map_getter(entries, "getLen"))
        return pa.table({"name": names, "size": sizes.cast(pa.int64())}).filter(
            to_strings(map_getter(entries, "isFile")).cast("bool")
        )

    def last_name(self, pattern: str) -> str | None:
        """Return the lexicographically last name in this folder matching the glob, without fetching the others."""
        entries = self._fs.globStatus(
            self._hadoop_path(f"{escape_glob(self.path)}/{pattern}")
        )
        return entries[len(entries) - 1].getPath().getName() if entries else None

    def read_text(self) -> str:
        stream = self._fs.open(self._handle)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        self.create_bytes(text.encode())

    def create_bytes(self, content: bytes) -> None:
        """Create this file atomically. Raise ``FileExistsError`` if it already exists."""
        temp_path = self._hadoop_path(f"{self.path}.{uuid.uuid4().hex}.pending")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self.exists() or not self._fs.rename(temp_path, self._handle):
            raise FileExistsError(f"{self.path} was written by another run")


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)
