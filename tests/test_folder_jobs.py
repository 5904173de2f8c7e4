"""Tests for jobs that read CSV files from disk. All file contents are synthetic."""

import time

import pandas as pd
import pytest
from py4j.clientserver import ClientServerConnection
from tallygrove.sources.csv_files import list_csv_files, read_files
from tallygrove.sources.tables import CSV_LINES
from tests.brute_force import csv_folders as brute_force
from tests.brute_force.games import grouped
from tests.support import assert_same_rows, session_settings, write_files


@pytest.fixture(scope="module")
def texts(odd):
    lines = sorted({tuple(row.values()) for row in odd["csv_lines"]})
    return {
        path: "\n".join(line[2] for line in rows)
        for path, rows in grouped(lines, lambda line: line[0]).items()
    }


@pytest.fixture(scope="module")
def root(texts, tmp_path_factory):
    return write_files(tmp_path_factory.mktemp("files"), texts)


@pytest.fixture(scope="module")
def model_path(tmp_path_factory):
    return tmp_path_factory.mktemp("model")


def filter_by_folder(rows, folder):
    return [row for row in rows if row[0].rpartition("/")[0] == folder]


def expected_scoring(tables, folder):
    folders = brute_force.load_folders(tables)
    training_folder = folders["data"]
    for file in folders[folder].files:
        for line_no, record in file.records.items():
            is_scored = None not in file.features(
                record, training_folder.numeric, training_folder.categorical
            )
            yield file.path, line_no // 2 + 1, brute_force.number(
                record.get("score")
            ), is_scored, is_scored


def actual_scoring(reports):
    return reports.read("scored").selectExpr(
        "file_path", "line_no", "actual", "scored", "prediction IS NOT NULL"
    )


@pytest.mark.parametrize("is_whole_folder", [True, False])
def test_line_numbers_span_splits_with_special_characters_in_paths(
    spark, tmp_path, as_if_large, is_whole_folder
):
    lines = ["" if n % 7 == 0 else f"line {n}" for n in range(1, 3000)]
    names = [
        "plain.csv",
        "_hidden {1}.csv",
        "é 100%+.csv",
        "export 10:30 [2].csv",
        "_at 10:45.csv",
    ]
    other_files = {
        "empty.csv": "",
        "year=2025/inner.csv": "a\n1",
        "notes 11:00.txt": "a\n1",
    }
    folder = write_files(
        tmp_path / "in [x]", dict.fromkeys(names, "\n".join(lines)) | other_files
    )
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": 4096}):
        csv = read_files(spark, folder, list_csv_files(spark, folder), is_whole_folder)
    expected = [
        (f"in [x]/{name}", n, [line])
        for name in names
        for n, line in enumerate(lines, 1)
        if line and n > 1
    ]
    assert_same_rows(csv.records.select("file_path", "line_no", "values"), expected)
    expected_headers = [
        *((f"in [x]/{name}", ["line 1"]) for name in names),
        ("in [x]/empty.csv", []),
    ]
    assert_same_rows(csv.headers.select("file_path", "column_names"), expected_headers)


def test_listing_jvm_calls_do_not_scale_with_file_count(spark, tmp_path, monkeypatch):
    original_send = ClientServerConnection.send_command
    calls = []
    monkeypatch.setattr(
        ClientServerConnection,
        "send_command",
        lambda conn, cmd: calls.append(cmd[0]) or original_send(conn, cmd),
    )

    def count_jvm_calls(n_files):
        folder = write_files(
            tmp_path / str(n_files), {f"{n}.csv": "a" for n in range(n_files)}
        )
        calls.clear()
        assert len(list_csv_files(spark, folder)) == n_files
        return calls.count("c")

    assert count_jvm_calls(300) <= count_jvm_calls(1) + 20
