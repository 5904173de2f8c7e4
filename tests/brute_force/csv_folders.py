"""Reference implementations of the CSV queries, using a character-by-character parser."""

import itertools
import math
import re

from pandas._libs.parsers import STR_NA_VALUES

from tests.brute_force.games import grouped
from tests.brute_force.typed_tables import rank_by_frequency, compute_histogram

NUMBERS = ["student_no", "hours", "attendance", "absences", "prior_grade"]
CATEGORIES = ["school", "programme", "tutored", "transport"]


def split(line):
    """Split a CSV line into fields, or return None if its quoting is malformed."""
    fields, state = [[]], "start"
    for char in line:
        if char == "," and state != "quoted":
            fields, state = [*fields, []], "start"
        elif char == '"' and state in ("start", "quoted"):
            state = "quoted" if state == "start" else "closed"
        elif (char == '"') != (state == "closed"):
            return None
        else:
            fields[-1].append(char)
            state = "quoted" if state in ("quoted", "closed") else "plain"
    return None if state == "quoted" else ["".join(field) for field in fields]


def number(text):
    if text is not None and re.fullmatch(
        r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *", text
    ):
        return float(text) if math.isfinite(float(text)) else None


def folded(text):
    return (
        text.capitalize()
        if text is not None and text.lower() in ("true", "false")
        else text
    )


def role(column_type):
    return "numeric" if column_type in ("long", "double") else "categorical"


class File:
    def __init__(self, path, lines):
        self.path = path
        self.folder = path.rpartition("/")[0]
        self.n_lines = len(lines)
        self.names = []
        self.records = {}
        self.bad_lines = []
        non_blank_lines = [
            (line_no, text) for line_no, text in sorted(lines) if text.strip(" ")
        ]
        for position, (line_no, text) in enumerate(non_blank_lines):
            fields = split(text)
            if position and not self.names:
                self.bad_lines.append((line_no, text, "header"))
            elif fields is None or (position and len(fields) > len(self.names)):
                self.bad_lines.append(
                    (line_no, text, "too_many_fields" if fields else "quoting")
                )
            elif position:
                self.records[line_no] = {
                    n: v for n, v in zip(self.names, fields) if v not in STR_NA_VALUES
                }
            else:
                self.name_columns(
                    [field or f"Unnamed: {i}" for i, field in enumerate(fields)]
                )
        self.types = {name: self.type_of(self.values(name)) for name in self.names}

    def name_columns(self, header):
        for name in header:
            if name in self.names:
                candidates = (f"{name}.{n}" for n in itertools.count(1))
                name = next(
                    candidate
                    for candidate in candidates
                    if candidate not in header + self.names
                )
            self.names.append(name)

    def values(self, name):
        return [record[name] for record in self.records.values() if name in record]

    def type_of(self, values):
        if not values:
            return "double" if self.records else "string"
        if all(
            re.fullmatch(r" *[+-]?[0-9]+ *", v) and -(2**63) <= int(v) < 2**63
            for v in values
        ):
            return "long"
        if all(number(value) is not None for value in values):
            return "double"
        return (
            "boolean"
            if all(value.lower() in ("true", "false") for value in values)
            else "string"
        )

    def with_role(self, column_role):
        return [name for name in self.names if role(self.types[name]) == column_role]

    def features(self, record, numeric, categorical):
        numeric_values = [
            number(record.get(name)) if name in self.names else 0.0 for name in numeric
        ]
        return numeric_values + [
            record.get(name) if name in self.names else "missing"
            for name in categorical
        ]


class Folder:
    def __init__(self, files):
        self.files = files
        self.names = list(dict.fromkeys(name for file in files for name in file.names))
        self.records = [record for file in files for record in file.records.values()]
        self.training = [
            record for record in self.records if len(record) == len(self.names)
        ]
        self.types = {
            name: self.widen({f.types[name] for f in files if f.values(name)})
            for name in self.names
        }
        numeric = [name for name in self.names if role(self.types[name]) == "numeric"]
        explicit_targets = [
            name for name in self.names if name.strip().lower() == "target"
        ]
        self.target = [*explicit_targets, *numeric[::-1], *self.names[::-1], None][0]
        self.numeric = [name for name in numeric if name != self.target]
        self.categorical = [
            name for name in self.names if name not in numeric and name != self.target
        ]

    @staticmethod
    def widen(types):
        return (
            min(types)
            if len(types) == 1
            else "double" if types <= {"long", "double"} else "string"
        )

    def label(self, record):
        dtype = self.types[self.target]
        text = record.get(self.target)
        return (
            number(text)
            if role(dtype) == "numeric"
            else folded(text) if dtype == "boolean" else text
        )

    @property
    def task(self):
        if len(self.names) <= 1:
            return "no_features" if self.names else None
        if not self.training:
            return "no_rows"
        is_numeric = role(self.types[self.target]) == "numeric"
        return (
            "regression"
            if is_numeric and len(set(map(self.label, self.training))) > 10
            else "classification"
        )


def iter_files(tables):
    for path, rows in sorted(
        grouped(tables["csv_lines"], lambda row: row["file_path"]).items()
    ):
        if path.endswith(".csv") and not path.rpartition("/")[2].startswith("."):
            yield File(path, {(row["line_no"], row["line_text"]) for row in rows})


def load_folders(tables):
    return {
        name: Folder(files)
        for name, files in grouped(iter_files(tables), lambda file: file.folder).items()
    }


def csv_discover(tables):
    for name, folder in load_folders(tables).items():
        yield from (
            (file.path, name, rank, file.n_lines)
            for rank, file in enumerate(folder.files, 1)
        )


def csv_bad_lines(tables):
    return [
        (file.path, *line) for file in iter_files(tables) for line in file.bad_lines
    ]


def csv_schema_inference(tables):
    for file in iter_files(tables):
        for ordinal, (name, dtype) in enumerate(file.types.items()):
            yield file.path, ordinal, name, dtype, role(dtype), len(file.values(name))


def folder_schema_union(tables):
    for path, folder in load_folders(tables).items():
        for ordinal, (name, dtype) in enumerate(folder.types.items()):
            n_files = sum(name in file.names for file in folder.files)
            yield path, name, ordinal, dtype, role(dtype), n_files, sum(
                name not in r for r in folder.records
            )


def folder_training_plan(tables):
    for path, folder in load_folders(tables).items():
        if folder.names:
            features = ", ".join(folder.numeric), ", ".join(folder.categorical)
            yield path, folder.target, *features, len(folder.records), len(
                folder.training
            ), folder.task


def file_overview(tables):
    for folder in load_folders(tables).values():
        task = folder.task
        for file in folder.files:
            columns = (
                ", ".join(file.with_role(column_role)) or "(none)"
                for column_role in ("numeric", "categorical")
            )
            yield file.path, len(
                file.records
            ), task, folder.target, *columns, folder.target in file.names


def file_completeness(tables):
    for folder in load_folders(tables).values():
        features = set(folder.numeric + folder.categorical)
        for file in folder.files:
            records = file.records.values()
            n_training = sum(len(record) == len(folder.names) for record in records)
            n_scorable = sum(
                features.intersection(file.names) <= record.keys() for record in records
            )
            yield file.path, len(records), len(
                features.difference(file.names)
            ), n_training, n_scorable


def file_histograms(tables):
    for file in iter_files(tables):
        for name in file.with_role("numeric")[:4]:
            yield from (
                (file.path, name, *row)
                for row in compute_histogram(list(map(number, file.values(name))))
            )


def file_top_categories(tables):
    for file in iter_files(tables):
        for name in file.with_role("categorical")[:3]:
            values = map(
                folded if file.types[name] == "boolean" else str, file.values(name)
            )
            yield from (
                (file.path, name, *row) for row in rank_by_frequency(values)[:10]
            )


def column_cardinality(tables):
    for path, folder in load_folders(tables).items():
        for name, dtype in folder.types.items():
            if role(dtype) == "categorical":
                values = [value for file in folder.files for value in file.values(name)]
                yield path, name, len(values), len(
                    set(map(folded if dtype == "boolean" else str, values))
                )


def schema_align(tables):
    for file in load_folders(tables)["intake"].files:
        for line_no, record in file.records.items():
            normalized = {
                name: folded(v) if file.types[name] == "boolean" else v
                for name, v in record.items()
            }
            features = file.features(normalized, NUMBERS, CATEGORIES)
            yield file.path, line_no, *features, None not in features


def schema_drift(tables):
    folders = load_folders(tables)
    baseline = folders["data"]
    training_values = {
        name: {folded(record[name]) for record in baseline.training}
        for name in baseline.names
    }
    for file in folders["intake"].files:
        for name in {*file.names, *baseline.names}:
            if name not in file.names or name not in baseline.names:
                yield file.path, name, "extra" if name in file.names else "absent", None
            elif not file.values(name) or role(file.types[name]) != role(
                baseline.types[name]
            ):
                yield file.path, name, (
                    "role_changed" if file.values(name) else "empty"
                ), None
            else:
                n_unseen = sum(
                    folded(value) not in training_values[name]
                    for value in file.values(name)
                )
                yield file.path, name, "same", (
                    n_unseen if role(file.types[name]) == "categorical" else None
                )
