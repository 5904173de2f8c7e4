"""Test helpers for reading and writing small tables, injecting failures and comparing results."""

from __future__ import annotations

import itertools
import math
from collections import Counter
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession

from tallygrove.sources.filesystem import Location
from tallygrove.sources.tables import Table

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
    "array<array<string>>": pa.list_(pa.list_(pa.string())),
}


class Tables(dict):
    """The tables in a data directory, lazily loaded as lists of dicts."""

    def __init__(self, data_dir: str):
        self.data_dir = data_dir

    def __missing__(self, name: str) -> list[dict]:
        self[name] = pq.read_table(f"{self.data_dir}/{name}.parquet").to_pylist()
        return self[name]

    def sql(self, statement: str) -> tuple[list[str], list[tuple]]:
        """Run a SQL statement against these tables in DuckDB and return the column names and rows."""
        with duckdb.connect() as connection:
            for path in Path(self.data_dir).glob("*.parquet"):
                connection.read_parquet(str(path)).create_view(path.stem)
            result = connection.sql(statement)
            return result.columns, result.fetchall()


class SimulatedCrash(Exception):
    """Raised by a test to simulate a job crashing at a specific point."""


@contextmanager
def stopping_at_commit(
    monkeypatch, after: bool = False, commits_allowed: int = 0
) -> Iterator[None]:
    """Allow ``commits_allowed`` commits, then simulate a crash just before or just after the next one."""
    original_create_text = Location.create_text
    call_counter = itertools.count()

    def create_text_with_crash(location: Location, text: str) -> None:
        should_crash = next(call_counter) >= commits_allowed
        if after or not should_crash:
            original_create_text(location, text)
        if should_crash:
            raise SimulatedCrash("stopped by the test")

    with monkeypatch.context() as patch, pytest.raises(
        (SimulatedCrash, StreamingQueryException), match="stopped by the test"
    ):
        patch.setattr(Location, "create_text", create_text_with_crash)
        yield


@contextmanager
def session_settings(spark: SparkSession, settings: dict) -> Iterator[None]:
    original_settings = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


def write_rows(path: Path, table: Table, rows: Iterable[tuple | dict]) -> str:
    """Write rows to a single Parquet file with the table's schema. Missing columns are filled with null."""
    schema = pa.schema(
        (name, ARROW_TYPES[dtype])
        for name, dtype in map(str.split, table.schema.split(", "))
    )
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, schema), path)
    return str(path)


def write_table(data_dir: Path, table: Table, rows: Iterable[tuple | dict]) -> str:
    return write_rows(Path(table.path(data_dir)), table, rows)


def write_files(folder: Path, files: dict[str, str]) -> str:
    for name, text in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(text.encode())
    return str(folder)


def collect_rows(result: DataFrame | Iterable[tuple]) -> list[tuple]:
    return [
        tuple(row)
        for row in (result.collect() if isinstance(result, DataFrame) else result)
    ]


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: DataFrame | Iterable[tuple]
) -> None:
    """Assert that the rows match, including duplicates, in any order. Floats use an absolute tolerance of 1e-9."""

    def sort_key(row: tuple) -> tuple:
        non_floats = [repr(value) for value in row if not isinstance(value, float)]
        return non_floats, [
            (i, value) for i, value in enumerate(row) if isinstance(value, float)
        ]

    def values_match(a: object, b: object) -> bool:
        if isinstance(a, float) and isinstance(b, float):
            return math.isclose(a, b, rel_tol=0, abs_tol=1e-9)
        return a == b and type(a) is type(b)

    actual_rows = sorted(collect_rows(actual), key=sort_key)
    expected_rows = sorted(collect_rows(expected), key=sort_key)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert len(actual_row) == len(expected_row) and all(
            map(values_match, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row}; {len(actual_rows)} rows against {len(expected_rows)}"
    assert len(actual_rows) == len(expected_rows)


def relative_error(pairs: list[tuple[float, float]]) -> float:
    """Return the RMSE of ``(actual, predicted)`` pairs divided by the standard deviation of the actual values."""
    actual, predicted = np.array(pairs).T
    return math.sqrt(np.mean((predicted - actual) ** 2)) / actual.std()


def accuracy_lift(pairs: list[tuple[str, str]]) -> float:
    """Return the accuracy of ``(actual, predicted)`` pairs minus the majority-class baseline accuracy."""
    n_correct = sum(actual == predicted for actual, predicted in pairs)
    return (n_correct - max(Counter(actual for actual, _ in pairs).values())) / len(
        pairs
    )
