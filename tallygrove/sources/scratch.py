"""Intermediate tables in the cluster's shared storage, where they survive executor loss."""

from __future__ import annotations

import atexit
import hashlib
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from pathlib import Path
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallygrove.sources.filesystem import Location, escape_glob

# A row group is the smallest unit a task can read. These tables compress so well that Parquet's default
# byte-based limit would put millions of rows in one.
ROWS_PER_ROW_GROUP = 100_000

_scope_copies: ContextVar[list[_ScratchCopy] | None] = ContextVar(
    "made_in_scope", default=None
)
_copy_by_dataframe: WeakKeyDictionary[DataFrame, _ScratchCopy] = WeakKeyDictionary()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """An unused path under ``spark.checkpoint.dir``. Only a local session may leave that setting unset."""
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not root:
        if not context.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach"
            )
        root = Path(_get_local_scratch_root().name).as_uri()
    return f"{root.rstrip('/')}/tallygrove-{label}-{uuid.uuid4().hex}"


def write_parquet(rows: DataFrame, path: str, *partition_by: str) -> None:
    """Write the rows as Parquet. The path must not already exist."""
    writer = rows.write.option("parquet.block.row.count.limit", ROWS_PER_ROW_GROUP)
    writer.parquet(path, partitionBy=partition_by or None)


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write the rows as Parquet and read them back.

    This truncates the lineage, lets several consumers share one computation and gives the planner accurate size
    statistics. The copy is deleted when the application, or the enclosing :func:`scratch_scope`, exits.
    """
    copy = _create_scoped_copy(rows, label)
    materialized = rows.sparkSession.read.schema(rows.schema).parquet(
        escape_glob(copy.path)
    )
    _copy_by_dataframe[materialized] = copy
    return materialized


class PartitionedCopy:
    """A scratch copy like :func:`materialize` creates, partitioned by the string column ``key``."""

    def __init__(self, rows: DataFrame, key: str, label: str):
        self._spark = rows.sparkSession
        self._schema = rows.schema
        self._path = _create_scoped_copy(
            rows.withColumn("_group", F.sha2(key, 256)), label, "_group"
        ).path

    def whole(self) -> DataFrame:
        return self._read(self._path).drop("_group")

    def group(self, text: str) -> DataFrame:
        """Read only the partition whose key equals ``text``, so the planner sees that partition's size."""
        return self._read(
            f"{self._path}/_group={hashlib.sha256(text.encode()).hexdigest()}"
        )

    def _read(self, path: str) -> DataFrame:
        paths = [escape_glob(path)] if Location(self._spark, path).exists() else []
        return self._spark.read.schema(self._schema).parquet(*paths)


def write_shared_file(spark: SparkSession, name: str, content: bytes) -> str:
    """Write a file that every executor can fetch, and return its path. It is deleted when the application exits."""
    folder = _ScratchCopy(
        spark,
        "file",
        lambda path: Location(spark, f"{path}/{name}").create_bytes(content),
    )
    return f"{folder.uri()}/{name}"


@contextmanager
def scratch_folder(
    spark: SparkSession, label: str, fill: Callable[[str], None]
) -> Iterator[str]:
    """Yield the path of a temporary folder populated by ``fill``, and delete it on exit."""
    folder = _ScratchCopy(spark, label, fill)
    try:
        yield folder.path
    finally:
        folder.remove()


def drop_materialized(*tables: DataFrame) -> None:
    """Delete tables returned by :func:`materialize` so they don't accumulate in loops. Other tables are ignored."""
    for table in tables:
        if copy := _copy_by_dataframe.pop(table, None):
            copy.remove()


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Track the copies that :func:`materialize` creates inside the context, and delete them on exit."""
    copies: list[_ScratchCopy] = []
    token = _scope_copies.set(copies)
    try:
        yield
    finally:
        _scope_copies.reset(token)
        for copy in copies:
            copy.remove()


def _create_scoped_copy(
    rows: DataFrame, label: str, *partition_by: str
) -> _ScratchCopy:
    copy = _ScratchCopy(
        rows.sparkSession, label, lambda path: write_parquet(rows, path, *partition_by)
    )
    if (scope := _scope_copies.get()) is not None:
        scope.append(copy)
    return copy


@cache
def _get_local_scratch_root() -> tempfile.TemporaryDirectory:
    """Return a per-process temporary directory that is deleted when the process exits."""
    root = tempfile.TemporaryDirectory(prefix="tallygrove-", ignore_cleanup_errors=True)
    atexit.register(root.cleanup)
    return root


class _ScratchCopy(Location):
    """A scratch folder created and populated by this run. Cleanup only ever deletes these folders."""

    def __init__(self, spark: SparkSession, label: str, fill: Callable[[str], None]):
        super().__init__(spark, new_scratch_path(spark, label))
        fill(self.path)
        self._fs.deleteOnExit(self._handle)

    def remove(self) -> None:
        self._fs.cancelDeleteOnExit(self._handle)
        self._fs.delete(self._handle, True)
