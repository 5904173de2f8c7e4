"""Parse lines from many CSV files into headers, records, malformed lines and inferred column types.

Each record is an array of strings in its file's header order. Column names are stored as data, so the query plan
doesn't depend on the number of headers, and names may differ only by case or contain any character.
"""

from __future__ import annotations

from functools import cached_property, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallygrove.functions.csv_fields import (
    BYTE_ORDER_MARK,
    parse_number,
    normalise_fields,
    parent_folder,
    is_boolean,
    is_integer,
    has_valid_quoting,
    split_fields,
    deduplicate_column_names,
)
from tallygrove.functions.evaluation import prevent_filter_pushdown
from tallygrove.functions.missing import has_no_nulls
from tallygrove.operators.skew import (
    SOURCE_TASK,
    is_broadcastable,
    materialize_unless_small,
    repartition_across_cores,
    skew_join,
)
from tallygrove.sources.scratch import materialize

ROLE_FROM_TYPE_SQL = "if(column_type IN ('long', 'double'), 'numeric', 'categorical')"
IS_BLANK_BEFORE_HEADER = f"trim(BOTH ' {BYTE_ORDER_MARK}' FROM {{}}) = ''"


class CsvFiles:
    """CSV files parsed from distinct ``(file_path, line_no, line_text)`` rows.

    Each table is computed on first access and materialized in shared scratch space. Set ``keep_lines=False`` to skip
    materializing the parsed lines when they are read only once. Set ``keep_line_text`` to retain ``line_text`` on
    valid records. ``first_lines`` is an optional input that is cheaper to scan for headers. It may contain duplicates,
    but must include each file's first non-blank line, or a blank line if the file has no other.
    """

    def __init__(
        self,
        lines: DataFrame,
        keep_lines: bool = True,
        keep_line_text: bool = False,
        first_lines: DataFrame | None = None,
    ):
        self._lines = lines
        self._first_lines = lines if first_lines is None else first_lines
        self._keep_lines = keep_lines
        self._keep_text = keep_line_text

    @cached_property
    def headers(self) -> DataFrame:
        """One row per file: its ``folder``, the ``header_line`` number and the ``column_names``.

        The header is the first non-blank line. A file whose header is missing or has invalid quoting has no
        columns. A leading byte order mark is stripped.
        """
        is_blank = IS_BLANK_BEFORE_HEADER.format("line_text")
        first_lines = (
            self._first_lines.groupBy("file_path")
            .agg(
                F.expr(
                    f"min(if({is_blank}, NULL, struct(line_no, line_text))) AS header"
                )
            )
            .withColumn("text", F.ltrim("header.line_text", F.lit(BYTE_ORDER_MARK)))
            .withColumn(
                "fields", F.when(has_valid_quoting("text"), split_fields("text"))
            )
        )
        headers = first_lines.select(
            "file_path",
            parent_folder("file_path").alias("folder"),
            F.expr("header.line_no AS header_line"),
            F.coalesce(deduplicate_column_names("fields"), F.array()).alias(
                "column_names"
            ),
        )
        return materialize(headers, "headers")

    @cached_property
    def parsed_lines(self) -> DataFrame:
        """All data lines. Valid records have ``values``; malformed lines have ``line_text`` and a ``reason``."""
        header_info = self.headers.selectExpr(
            "file_path", "header_line", "size(column_names) AS width"
        )
        lines = self.join_files(
            repartition_across_cores(self._lines.filter("trim(line_text) != ''")),
            header_info,
        )
        reason = """CASE WHEN width = 0 AND line_no > header_line THEN 'header'
                         WHEN fields IS NULL THEN 'quoting'
                         WHEN size(fields) > width THEN 'too_many_fields' END"""
        with_fields = lines.filter(
            "line_no > header_line OR (width = 0 AND line_no = header_line)"
        ).withColumn(
            "fields", F.when(has_valid_quoting("line_text"), split_fields("line_text"))
        )
        parsed = (
            prevent_filter_pushdown(with_fields, "fields")
            .withColumn("reason", F.expr(reason))
            .select(
                "file_path",
                "line_no",
                "reason",
                F.expr(
                    f"if(reason IS NOT NULL OR {self._keep_text}, line_text, NULL) AS line_text"
                ),
                F.when(F.isnull("reason"), normalise_fields("fields", "width")).alias(
                    "values"
                ),
            )
        )
        return materialize(parsed, "parsed-lines") if self._keep_lines else parsed

    def parse_now(self) -> DataFrame:
        """Compute :attr:`parsed_lines` eagerly so the input is not read again, provided ``keep_lines`` is set."""
        return self.parsed_lines

    @property
    def records(self) -> DataFrame:
        """The valid records. ``values`` has one element per column of the file, with null for missing values."""
        return self.parsed_lines.filter("reason IS NULL").select(
            "file_path",
            "line_no",
            "line_text",
            "values",
            has_no_nulls("values").alias("is_complete"),
        )

    @property
    def bad_lines(self) -> DataFrame:
        """The malformed lines, each with a ``reason`` of ``quoting``, ``too_many_fields`` or ``header``."""
        return self.parsed_lines.filter("reason IS NOT NULL").select(
            "file_path", "line_no", "line_text", "reason"
        )

    @cached_property
    def columns(self) -> DataFrame:
        """One row per file and column, with the type inferred from all of that column's values.

        Includes ``ordinal``, ``column_name``, ``column_type``, ``role``, ``n_values``, the numeric range ``lo`` to
        ``hi``, and the file's record counts ``n_records`` and ``n_complete``.
        """
        cells = self.records.selectExpr(
            "file_path", "is_complete", "posexplode_outer(values) AS (ordinal, value)"
        )
        column_stats = (
            cells.withColumn("number", parse_number("value"))
            .groupBy("file_path", "ordinal")
            .agg(
                F.expr("count(*) AS n_records"),
                F.expr("count_if(is_complete) AS n_complete"),
                F.expr("count(value) AS n_values"),
                F.expr("count(number) AS n_numbers"),
                F.count_if(F.isnotnull("number") & is_integer("value")).alias(
                    "n_integers"
                ),
                F.count_if(F.isnull("number") & is_boolean("value")).alias(
                    "n_booleans"
                ),
                F.expr("min(number) AS lo"),
                F.expr("max(number) AS hi"),
            )
        )
        column_type = """CASE n_values WHEN 0 THEN 'double'
                                       WHEN n_integers THEN 'long'
                                       WHEN n_numbers THEN 'double'
                                       WHEN n_booleans THEN 'boolean'
                                       ELSE 'string' END"""
        names = self.headers.selectExpr(
            "file_path", "folder", "posexplode(column_names) AS (ordinal, column_name)"
        )
        columns = (
            names.join(column_stats, ["file_path", "ordinal"], "left")
            .withColumn("column_type", F.expr(column_type))
            .withColumn("role", F.expr(ROLE_FROM_TYPE_SQL))
            .drop("n_numbers", "n_integers", "n_booleans")
            .fillna(0, ["n_records", "n_complete", "n_values"])
        )
        return materialize(columns, "columns")

    def values_of(self, columns: DataFrame) -> DataFrame:
        """Return each non-null ``value`` for the selected rows of :attr:`columns`, along with those rows' fields.

        ``is_complete`` is true if the value's record has no missing values.
        """
        return extract_selected_values(
            self.join_files(self.records, collect_columns_by_file(columns))
        )

    def records_with(self, *metadata_tables: DataFrame) -> list[DataFrame]:
        """Join the records to each per-file table like :meth:`join_files`, shuffling the records at most once."""
        names = [f"facts{index}" for index in range(len(metadata_tables))]
        struct_tables = (
            table.select(
                "file_path", F.struct(*table.drop("file_path").columns).alias(name)
            )
            for name, table in zip(names, metadata_tables)
        )
        metadata = materialize_unless_small(
            reduce(lambda a, b: a.join(b, "file_path", "full"), struct_tables),
            "per-file",
        )
        joined = skew_join(self.records, metadata, ["file_path"], ["line_no"])
        if not is_broadcastable(metadata):
            joined = materialize(joined, "records-with-facts")
        return [
            joined.filter(F.isnotnull(name)).select(*self.records.columns, f"{name}.*")
            for name in names
        ]

    @staticmethod
    def join_files(lines: DataFrame, metadata: DataFrame) -> DataFrame:
        """Join lines to one metadata row per file, using a skew join to spread large files across tasks."""
        return skew_join(
            lines,
            materialize_unless_small(metadata, "per-file"),
            ["file_path"],
            spread_by=["line_no", SOURCE_TASK],
        )


def collect_columns_by_file(columns: DataFrame) -> DataFrame:
    """Collect the selected rows of :attr:`CsvFiles.columns` into one ``wanted`` array per file."""
    metadata_cols = columns.drop("file_path").columns
    return columns.groupBy("file_path").agg(
        F.collect_list(F.struct(*metadata_cols)).alias("wanted")
    )


def extract_selected_values(records: DataFrame) -> DataFrame:
    """Extract values like :meth:`CsvFiles.values_of` from records already joined to their ``wanted`` array."""
    cells = records.selectExpr(
        "file_path", "line_no", "is_complete", "values", "inline(wanted)"
    )
    return (
        cells.withColumn("value", F.expr("values[ordinal]"))
        .drop("values")
        .filter("value IS NOT NULL")
    )


def summarise_files(lines: DataFrame) -> DataFrame:
    """Return each file's folder and line count."""
    line_counts = lines.groupBy("file_path").agg(F.expr("count(line_no) AS n_lines"))
    return line_counts.withColumn("folder", parent_folder("file_path"))
