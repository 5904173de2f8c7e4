"""Reference implementations of the profiling and encoding queries on the typed tables."""

import math
from collections import Counter
from datetime import date

from tests.brute_force.games import grouped

NUMBERS = ["hours", "attendance", "absences", "prior_grade"]
CATEGORIES = ["school", "programme", "tutored"]
ALL_NUMBERS = ["record_id", *NUMBERS, "forecast_score", "score"]
ALL_CATEGORIES = ["sheet", *CATEGORIES, "mentor", "forecast_standing", "standing"]


def has(row, *columns):
    return all(
        row[c] is not None and (not isinstance(row[c], float) or math.isfinite(row[c]))
        for c in columns
    )


def compute_histogram(values):
    lo, hi = (float(min(values)), float(max(values))) if values else (0.0, 1.0)
    if lo == hi:
        lo, hi = lo - 0.5, hi + 0.5
    edges = [lo + i * ((hi - lo) / 30) for i in range(30)] + [hi]
    for i in range(30):
        yield i, edges[i], edges[i + 1], sum(
            edges[i] <= v < edges[i + 1] or (i == 29 and v == hi) for v in values
        )


def rank_by_frequency(values):
    ranked = sorted(Counter(values).items(), key=lambda item: (-item[1], item[0]))
    return [(rank, value, count) for rank, (value, count) in enumerate(ranked, 1)]


def scorable(tables):
    return [row for row in tables["student_records"] if has(row, *NUMBERS, *CATEGORIES)]


def order_total_histogram(tables):
    totals = [
        row["o_totalprice"]
        for row in tables["orders"]
        if has(row, *(row.keys() - {"o_orderdate"}))
    ]
    return [("o_totalprice", *row) for row in compute_histogram(totals)]


def numeric_histogram(tables):
    for column in ALL_NUMBERS:
        values = [row[column] for row in tables["student_records"] if has(row, column)]
        yield from ((column, *row) for row in compute_histogram(values))


def top_categories(tables):
    for column in ALL_CATEGORIES:
        values = [
            str(row[column]) for row in tables["student_records"] if has(row, column)
        ]
        yield from ((column, *row) for row in rank_by_frequency(values)[:10])


def table_column_profile(tables):
    rows = tables["student_records"]
    missing_by_row = [
        [column for column in ALL_NUMBERS + ALL_CATEGORIES if not has(row, column)]
        for row in rows
    ]
    for ordinal, column in enumerate(rows[0]):
        role = (
            "numeric"
            if column in ALL_NUMBERS
            else "categorical" if column in ALL_CATEGORIES else "other"
        )
        yield column, ordinal, role, column == "score", sum(
            not has(row, column) for row in rows
        ), missing_by_row.count([column])


def complete_cases(tables):
    for row in scorable(tables):
        features = (row[column] for column in NUMBERS + CATEGORIES)
        yield row["record_id"], *features, (
            row["score"] if has(row, "score") else None
        ), has(row, "score")


def label_encode(tables):
    rows = [row for row in scorable(tables) if has(row, "standing")]
    classes = sorted({row["standing"] for row in rows})
    return [
        (row["record_id"], row["standing"], classes.index(row["standing"]))
        for row in rows
    ]


def is_early(row):
    return row["recorded_on"] is not None and row["recorded_on"] < date(2025, 3, 24)


def feature_encode(tables):
    rows = scorable(tables)
    feature_names = list(NUMBERS)
    for column in CATEGORIES:
        feature_names += sorted(
            {f"{column}={row[column]}" for row in rows if is_early(row)}
        )
    for row in rows:
        values = {column: float(row[column]) for column in NUMBERS} | {
            f"{column}={row[column]}": 1.0 for column in CATEGORIES
        }
        for feature, value in values.items():
            if value and feature in feature_names:
                yield row["record_id"], feature_names.index(feature), feature, value


def prediction_residuals(tables):
    for row in tables["student_records"]:
        if has(row, "score", "forecast_score"):
            actual = row["score"]
            predicted = row["forecast_score"]
            yield row["record_id"], row["sheet"], actual, predicted, predicted - actual


def group_residuals_by_sheet(tables):
    return grouped(prediction_residuals(tables), lambda record: record[1])


def residual_histogram(tables):
    for sheet, records in group_residuals_by_sheet(tables).items():
        yield from (
            (sheet, *row)
            for row in compute_histogram([record[4] for record in records])
        )


def prediction_distribution(tables):
    for sheet, rows in grouped(
        tables["student_records"], lambda row: row["sheet"]
    ).items():
        forecasts = [
            row["forecast_standing"] for row in rows if has(row, "forecast_standing")
        ]
        yield from (
            (sheet, value, count, rank)
            for rank, value, count in rank_by_frequency(forecasts)
        )
