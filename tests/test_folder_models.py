"""Tests for per-folder model training and scoring."""

from collections import Counter
from math import sqrt
from statistics import pstdev

import pytest
from tallygrove.queries.csv_folders import model_per_folder
from tallygrove.sources.tables import CSV_LINES
from tests.brute_force.csv_folders import load_folders, csv_bad_lines
from tests.support import assert_same_rows


def expected_plans(tables):
    for name, folder in load_folders(tables).items():
        labels = list(map(folder.label, folder.training))
        if folder.task == "regression":
            yield name, folder.task, len(labels), pstdev(labels)
        elif folder.task == "classification":
            yield name, folder.task, len(labels), 1 - max(
                Counter(labels).values()
            ) / len(labels)
        elif folder.task:
            yield name, folder.task, len(labels), None


def check_summary(tables, summary_df):
    rows = summary_df.collect()
    assert_same_rows([row[:4] for row in rows], expected_plans(tables))
    assert all(
        row.model_error < row.baseline_error
        for row in rows
        if row.n_training >= 100 and row.baseline_error
    )
    return {
        row.folder
        for row in rows
        if row.baseline_error is not None and row.model_error is None
    }


def test_every_trainable_folder_has_model_that_outperforms_baseline(spark, odd):
    assert not check_summary(odd, model_per_folder(spark, odd.data_dir))
