"""A versioned store of Parquet tables with atomic multi-table commits.

A job writes new Parquet folders and then a small JSON manifest that lists each table's parts. Readers use the
latest manifest, so an interrupted job leaves either the old version or the new one, never a mix.
Nothing is overwritten or deleted. A store supports a single writer at a time.

    <root>/tables/<name>/<version>-<id>/*.parquet
    <root>/versions/<version>.json
"""

from __future__ import annotations

import copy
import json
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallygrove.concurrency import run_concurrently
from tallygrove.errors import ArtifactNotFoundError
from tallygrove.operators.skew import SOURCE_TASK, materialize_unless_small, skew_join
from tallygrove.sources.filesystem import Location, escape_glob
from tallygrove.sources.scratch import write_parquet

# This many parts of one generation are compacted into a single part of the next. This keeps the part count low
# as a table grows, and each row is rewritten only a logarithmic number of times.
PARTS_PER_MERGE = 8


class _Version:
    """A snapshot of a store's tables and commit metadata (``notes``) at one version."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        version: int,
        tables: dict[str, dict],
        notes: dict,
    ):
        self.spark = spark
        self.root = root
        self.version = version
        self.tables = tables
        self.notes = notes

    def read(self, name: str, default: DataFrame | None = None) -> DataFrame:
        """Read the named table. If it is missing, return ``default`` if given, or raise ``ArtifactNotFoundError``."""
        if name in self.tables:
            table = self.tables[name]
            df = self._scan(table, table["parts"])
            return df.filter(table["keep"]).drop("_version") if table["key"] else df
        if default is None:
            raise ArtifactNotFoundError(
                f"{self.root} has no table {name!r}; it has {sorted(self.tables)}"
            )
        return default

    def _files(self, table: dict, parts: list[dict]) -> DataFrame:
        paths = [escape_glob(f"{self.root}/{part['path']}") for part in parts]
        return self.spark.read.schema(StructType.fromJson(table["schema"])).parquet(
            *paths
        )

    def _scan(self, table: dict, parts: list[dict]) -> DataFrame:
        df = self._files(table, parts)
        if not table["key"] or len(parts) == 1:
            return df
        if table["additive"]:
            measure_cols = [name for name in df.columns if name not in table["key"]]
            return df.groupBy(*table["key"]).agg(
                *(F.sum(name).alias(name) for name in measure_cols)
            )
        if table.get("grouped"):
            return _resolve_latest_groups(
                self._files(table, parts[:-1]),
                self._files(table, parts[-1:]),
                table["key"],
            )
        version_window = Window.partitionBy(*table["key"]).orderBy(F.desc("_version"))
        return (
            df.withColumn("_age", F.rank().over(version_window))
            .filter("_age = 1")
            .drop("_age")
        )


class Store(_Version):
    """A store opened at the given version, or the latest by default. A missing folder is treated as an empty store."""

    def __init__(self, spark: SparkSession, root: str, version: int | None = None):
        root = str(root).rstrip("/")
        if version is None:
            latest_file = Location(spark, f"{root}/versions").last_name("*.json")
            version = int(latest_file.removesuffix(".json")) if latest_file else 0
        manifest = (
            json.loads(_get_version_file(spark, root, version).read_text())
            if version
            else {}
        )
        super().__init__(
            spark, root, version, manifest.get("tables", {}), manifest.get("notes", {})
        )

    def was_started(self) -> bool:
        """Return whether any job has written to this store, even if it never committed."""
        return self.version > 0 or Location(self.spark, f"{self.root}/tables").exists()

    @contextmanager
    def commit(self, **notes: object) -> Iterator[Draft]:
        """Yield a draft and commit it on exit, with ``notes``, as the next version. Nothing is committed on error."""
        draft = Draft(
            self.spark,
            self.root,
            self.version + 1,
            copy.deepcopy(self.tables),
            self.notes | notes,
        )
        yield draft
        if draft.is_abandoned:
            return
        manifest = json.dumps({"tables": draft.tables, "notes": draft.notes})
        _get_version_file(self.spark, self.root, draft.version).create_text(manifest)
        self.version, self.tables, self.notes = draft.version, draft.tables, draft.notes


class Draft(_Version):
    """The uncommitted next version of a store. The store itself reads the previous version until the commit."""

    is_abandoned = False

    def abandon(self) -> None:
        """Abort the commit so that no new version is published."""
        self.is_abandoned = True

    def clear(self) -> None:
        """Drop all existing tables from this version."""
        self.tables.clear()

    def replace(self, **tables: DataFrame) -> dict[str, DataFrame]:
        """Replace the contents of each named table, and return the written rows."""
        for name in tables:
            self.tables.pop(name, None)
        return self.append(**tables)

    def append(self, **tables: DataFrame) -> dict[str, DataFrame]:
        """Append to the named tables concurrently, and return the written rows."""
        writes = [partial(self._add, name, df) for name, df in tables.items()]
        return dict(zip(tables, run_concurrently(self.spark, writes)))

    def upsert(
        self,
        name: str,
        df: DataFrame,
        key: Sequence[str],
        additive: bool = False,
        keep: str = "true",
        grouped: bool = False,
    ) -> DataFrame:
        """Upsert by ``key``, writing only the incoming rows, and return the written rows.

        Incoming rows replace all stored rows with the same key. With ``additive``, each key has one row, whose values
        are added to the stored ones. A merged row that fails the SQL predicate ``keep`` is treated as deleted. Set
        ``grouped`` when a key has many rows: reads then resolve the latest versions from the keys alone first.
        """
        updates = df if additive else df.withColumn("_version", F.lit(self.version))
        return self._add(
            name, updates, list(key), additive=additive, keep=keep, grouped=grouped
        ).drop("_version")

    def new_part(self, name: str) -> str:
        """Return a unique path for a new part of this version, relative to the store root."""
        return f"tables/{name}/{self.version:09d}-{uuid.uuid4().hex[:12]}"

    def _add(
        self,
        name: str,
        df: DataFrame,
        key: list[str] | None = None,
        **merge_options: object,
    ) -> DataFrame:
        table = self.tables.setdefault(
            name,
            {"schema": df.schema.jsonValue(), "key": key, "parts": [], **merge_options},
        )
        if table["key"] != key:
            raise ValueError(
                f"Table {name!r} of {self.root} has the key {table['key']}, not {key}"
            )
        part = self._write(name, df, key, generation=0)
        table["parts"].append(part)
        self._merge_newest_parts(name, table)
        return self._scan(table, [part])

    def _write(
        self, name: str, df: DataFrame, key: list[str] | None, generation: int
    ) -> dict:
        """Write a part, sorting each file by the key so that readers can skip pages using Parquet statistics."""
        path = self.new_part(name)
        write_parquet(
            df.sortWithinPartitions(*key) if key else df, f"{self.root}/{path}"
        )
        return {"path": path, "generation": generation}

    def _merge_newest_parts(self, name: str, table: dict) -> None:
        parts = table["parts"]
        while len(parts) >= PARTS_PER_MERGE:
            newest_parts = parts[-PARTS_PER_MERGE:]
            generation = newest_parts[-1]["generation"]
            if newest_parts[0]["generation"] != generation:
                return
            df = self._scan(table, newest_parts)
            key = table["key"]
            merged_part = self._write(
                name, df.repartitionByRange(*key) if key else df, key, generation + 1
            )
            parts[-PARTS_PER_MERGE:] = [merged_part]


def publish(spark: SparkSession, root: str, **tables: DataFrame) -> Store:
    """Replace the named tables of the store at ``root`` in one commit."""
    store = Store(spark, root)
    with store.commit() as draft:
        draft.replace(**tables)
    return store


def _resolve_latest_groups(
    older_df: DataFrame, newest_df: DataFrame, key: list[str]
) -> DataFrame:
    """Return all rows of the newest part, plus the rows of older parts that no later version supersedes."""
    versions = older_df.selectExpr(*key, "_version", "_version AS _older").unionByName(
        newest_df.select(*key, "_version"), allowMissingColumns=True
    )
    latest_versions = versions.groupBy(*key).agg(
        F.expr("max(_version) AS _version"), F.expr("max(_older) AS _older")
    )
    retained_keys = materialize_unless_small(
        latest_versions.filter("_version = _older").drop("_older"), "standing-keys"
    )
    return newest_df.unionByName(
        skew_join(
            older_df, retained_keys, [*key, "_version"], [SOURCE_TASK], null_safe=True
        )
    )


def _get_version_file(spark: SparkSession, root: str, version: int) -> Location:
    return Location(spark, f"{root}/versions/{version:09d}.json")
