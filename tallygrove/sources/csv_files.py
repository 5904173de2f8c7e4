"""Read CSV files as ``(file_path, line_no, line_text)`` rows, from a folder or from a table of lines."""

from __future__ import annotations

import json
import uuid
from functools import reduce
from operator import or_
from urllib.parse import quote, urlsplit

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tallygrove.functions.csv_fields import (
    closes_quoted_field,
    continues_quoted_field,
    parent_folder,
    opens_quoted_field,
)
from tallygrove.operators.csv_parsing import IS_BLANK_BEFORE_HEADER, CsvFiles
from tallygrove.operators.ordered import with_row_number, with_running_maxima
from tallygrove.operators.skew import (
    materialize_unless_small,
    repartition_across_cores,
    skew_join,
)
from tallygrove.session import default_settings
from tallygrove.sources.filesystem import Location
from tallygrove.sources.scratch import materialize
from tallygrove.sources.tables import CSV_LINES

# Recursive lookup disables partition discovery on subfolders. Files in subfolders are filtered out later.
CSV_LISTING_OPTIONS = {"pathGlobFilter": "*.csv", "recursiveFileLookup": "true"}
TEXT_OPTIONS = {
    "lineSep": "\n",
    # Treat paths as literals, not glob patterns.
    "__globPaths__": "false",
    # Bypass Hadoop's local checksum files, which don't support file names containing a colon.
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}

# Multiline records are merged in blocks of about this many lines.
LINES_PER_BLOCK = 2_048

# Opening a file costs about as much as parsing this many bytes. With Spark's 4 MB default, tasks get equal file counts.
# The largest files are assigned first, so a few tasks get most of the lines and the skew persists downstream.
FILE_OPEN_COST_BYTES = 16 * 1024

_LINE_KEY = ["file_path", "line_no"]
_STRIP_TRAILING_CR_SQL = (
    r"if(endswith(line_text, '\r'), left(line_text, length(line_text) - 1), line_text)"
)


def filter_csv_lines(lines: DataFrame, *folders: str) -> DataFrame:
    """Filter a table of lines to non-hidden ``*.csv`` files, optionally restricted to the given folders."""
    csv_lines = lines.filter(
        "endswith(file_path, '.csv') AND NOT startswith(substring_index(file_path, '/', -1), '.')"
    )
    if folders:
        # The prefix filter is redundant, but unlike the exact match it is pushed down to the Parquet scan.
        has_prefix = reduce(
            or_, (F.col("file_path").startswith(folder) for folder in folders)
        )
        csv_lines = csv_lines.filter(
            has_prefix & parent_folder("file_path").isin(*folders)
        )
    return csv_lines


def load_csv_lines(
    lines: DataFrame, *folders: str, keep_lines: bool = True, keep_text: bool = False
) -> CsvFiles:
    """Build :class:`CsvFiles` from the deduplicated output of :func:`filter_csv_lines`."""
    csv_lines = filter_csv_lines(lines, *folders)
    return CsvFiles(csv_lines.distinct(), keep_lines, keep_text, first_lines=csv_lines)


def list_csv_files(spark: SparkSession, folder: str) -> pa.Table:
    """List the ``name`` and ``size`` of the non-hidden ``*.csv`` files directly inside a folder."""
    name = pc.field("name")
    return (
        Location(spark, folder)
        .files()
        .filter(pc.ends_with(name, ".csv") & ~pc.starts_with(name, "."))
    )


def is_direct_child(spark: SparkSession, folder: str, uri_col: str) -> Column:
    """Return whether the file in ``uri_col`` is directly inside ``folder``. Assumes it is somewhere under it."""
    depth = F.regexp_count(
        F.regexp_replace(uri_col, "^[^/]*(//[^/]*)?", ""), F.lit("/")
    )
    return (
        depth <= urlsplit(Location(spark, folder).uri()).path.rstrip("/").count("/") + 1
    )


def read_files(
    spark: SparkSession, folder: str, files: pa.Table, is_whole_folder: bool = True
) -> CsvFiles:
    """Parse files from :func:`list_csv_files`, setting ``file_path`` to ``<folder name>/<file name>``.

    Large files are read in parallel splits, and lines are materialized only after parsing. Lines are split on LF; a
    preceding CR is dropped unless it is quoted. An empty file has no columns, but still gets a report.
    """
    prefix = F.lit(f"{Location(spark, folder).name}/")
    empty_file_lines = spark.createDataFrame(
        files.filter(pc.field("size") == 0)
    ).select(
        F.concat(prefix, "name").alias("file_path"),
        F.expr("bigint(NULL) AS line_no"),
        F.expr("'' AS line_text"),
    )
    files = files.filter(pc.field("size") > 0)
    if not len(files):
        return CsvFiles(CSV_LINES.empty(spark), first_lines=empty_file_lines)

    # Every scan must produce the same splits, even if executors are added or removed between scans.
    n_cores = spark.sparkContext.defaultParallelism
    scan_settings = {
        "spark.sql.files.minPartitionNum": n_cores,
        "spark.sql.files.openCostInBytes": FILE_OPEN_COST_BYTES,
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": n_cores,
    }
    with default_settings(spark, scan_settings):
        splits = _read_splits(spark, str(folder), files["name"], is_whole_folder)
        splits = splits.withColumn("file_path", F.concat(prefix, "name"))
        offsets, may_span_lines = _compute_split_offsets(splits)
        lines = _number_lines(repartition_across_cores(splits), offsets)
        first_lines = _number_lines(splits, offsets).filter("line_no <= header_line")
        if (
            may_span_lines
            and (spans := _find_multiline_spans(lines.filter("may_span_lines")))
            is not None
        ):
            lines = _merge_multiline_records(lines, spans)
            first_lines = _merge_multiline_headers(
                _number_lines(splits, offsets), spans, offsets
            )
        lines, first_lines = (
            df.selectExpr(*_LINE_KEY, f"{_STRIP_TRAILING_CR_SQL} AS line_text")
            for df in (lines, first_lines)
        )
        csv_files = CsvFiles(lines, first_lines=first_lines.union(empty_file_lines))
        csv_files.parse_now()
    return csv_files


def _read_splits(
    spark: SparkSession, folder: str, names: pa.ChunkedArray, is_whole_folder: bool
) -> DataFrame:
    """Read lines with their file ``name``, their ``split`` and a sequential ``position`` within the split."""
    # Spark skips files whose names start with an underscore, so mount them under aliases with Hadoop ViewFs.
    view_id = uuid.uuid4().hex
    is_hidden = pc.starts_with(names, "_")
    aliases = {
        f"{view_id}{index}.csv": name
        for index, name in enumerate(names.filter(is_hidden).to_pylist())
    }
    folder_uri = Location(spark, folder).uri()
    mount_options = {
        f"fs.viewfs.mounttable.{view_id}.link./{alias}": f"{folder_uri}/{quote(name)}"
        for alias, name in aliases.items()
    }
    paths = (
        [folder]
        if is_whole_folder
        else [f"{folder}/{name}" for name in names.filter(pc.invert(is_hidden))]
    )
    paths += [f"viewfs://{view_id}/{alias}" for alias in aliases]
    raw_lines = spark.read.options(
        **CSV_LISTING_OPTIONS, **TEXT_OPTIONS, **mount_options
    ).text(paths)

    name = F.expr(
        "url_decode(replace(substring_index(_metadata.file_path, '/', -1), '+', '%2B'))"
    )
    if aliases:
        original_names = F.from_json(F.lit(json.dumps(aliases)), "map<string,string>")
        name = F.when(
            name.startswith(view_id), F.try_element_at(original_names, name)
        ).otherwise(name)
    return raw_lines.filter(
        is_direct_child(spark, folder, "_metadata.file_path")
    ).select(
        name.alias("name"),
        F.expr("_metadata.file_block_start AS split"),
        F.expr("monotonically_increasing_id() AS position"),
        F.expr("value AS line_text"),
    )


def _compute_split_offsets(splits: DataFrame) -> tuple[DataFrame, bool]:
    """Return per-split offsets for numbering lines without sorting the file, and whether any record may span lines."""
    split_stats = splits.groupBy("file_path", "split").agg(
        F.expr("min(position) AS first_position"),
        F.expr(
            f"min(if({IS_BLANK_BEFORE_HEADER.format(_STRIP_TRAILING_CR_SQL)}, NULL, position)) AS first_filled"
        ),
        F.expr("count(*) AS n_lines"),
        F.bool_or(opens_quoted_field("line_text")).alias("opens"),
        F.bool_or(closes_quoted_field(_STRIP_TRAILING_CR_SQL)).alias("closes"),
    )
    file_window = "OVER (PARTITION BY file_path)"
    n_preceding_lines = (
        "sum(n_lines) OVER (PARTITION BY file_path ORDER BY split) - n_lines"
    )
    offsets = split_stats.withColumn(
        "shift", F.expr(f"{n_preceding_lines} + 1 - first_position")
    ).selectExpr(
        "file_path",
        "split",
        "shift",
        f"coalesce(min(first_filled + shift) {file_window}, 1) AS header_line",
        f"bool_or(opens) {file_window} AND bool_or(closes) {file_window} AS may_span_lines",
    )
    observation = Observation()
    offsets = materialize(
        offsets.observe(observation, F.count_if("may_span_lines").alias("n_splits")),
        "split-offsets",
    )
    return offsets, observation.get["n_splits"] > 0


def _number_lines(splits: DataFrame, offsets: DataFrame) -> DataFrame:
    joined = skew_join(splits, offsets, ["file_path", "split"], ["position"])
    return joined.selectExpr(
        "file_path",
        "position + shift AS line_no",
        "line_text",
        "header_line",
        "may_span_lines",
    )


def _find_multiline_spans(lines: DataFrame) -> DataFrame | None:
    """Return the ``first_line`` and ``last_line`` of each multiline record, or None if there are none.

    A multiline record starts on a line that leaves a quoted field open. It ends on the next line that doesn't just
    continue the field, provided that line closes it properly. Otherwise the first line is treated as a truncated
    record and the following lines are parsed independently. Unlike Spark's ``multiLine`` option, this keeps files
    splittable.
    """
    boundaries = lines.filter(~continues_quoted_field("line_text")).select(
        *_LINE_KEY,
        opens_quoted_field("line_text").alias("opens"),
        closes_quoted_field(_STRIP_TRAILING_CR_SQL).alias("closes"),
    )
    boundaries = with_row_number(
        materialize(boundaries, "quoted-lines"), ["file_path"], ["line_no"], "nth"
    )
    starts = boundaries.filter("opens").selectExpr(
        "file_path", "nth", "line_no AS first_line"
    )
    ends = boundaries.filter("closes").selectExpr(
        "file_path", "nth - 1 AS nth", "line_no AS last_line"
    )
    spans = materialize(starts.join(ends, ["file_path", "nth"]), "spans")
    if spans.isEmpty():
        return None
    # A line such as a lone quote matches as both an end and a start. In a chain of such spans, keep every other one.
    successors = spans.selectExpr("file_path", "nth + 1 AS nth", "true AS is_chained")
    chained = materialize_unless_small(
        spans.join(successors, ["file_path", "nth"], "left"), "chained-spans"
    )
    chained = with_running_maxima(
        chained, ["file_path"], ["nth"], head=F.expr("if(is_chained, NULL, nth)")
    )
    valid_spans = chained.filter("(nth - head) % 2 = 0")
    return materialize(
        valid_spans.select("file_path", "first_line", "last_line"), "record-spans"
    )


def _merge_multiline_records(lines: DataFrame, spans: DataFrame) -> DataFrame:
    """Merge each multiline record into a single row, numbered by its first line.

    The text is shuffled once. Lines and spans are partitioned by the block in which their record starts, and each span
    sorts just before its lines. Only spans that cross into a later block, at most one per block, need a join.
    """
    first_block, last_block, line_block = (
        f"{column} DIV {LINES_PER_BLOCK}"
        for column in ("first_line", "last_line", "line_no")
    )
    crossing = spans.filter(f"{first_block} < {last_block}").selectExpr(
        "*", f"explode(sequence({first_block} + 1, {last_block})) AS block"
    )
    block_lines = lines.selectExpr(*_LINE_KEY, "line_text", f"{line_block} AS block")
    joined = skew_join(
        block_lines,
        materialize(crossing, "crossing-spans"),
        ["file_path", "block"],
        _LINE_KEY,
        "left",
    )
    reassigned = joined.selectExpr(
        *_LINE_KEY,
        "line_text",
        f"if(line_no <= last_line, {first_block}, block) AS block",
    )
    span_starts = spans.selectExpr(
        "*", "first_line AS line_no", f"{first_block} AS block"
    )
    window = "OVER (PARTITION BY file_path, block ORDER BY line_no, first_line NULLS LAST ROWS UNBOUNDED PRECEDING)"
    record_start = F.expr(
        f"if(line_no <= max(last_line) {window}, max(first_line) {window}, line_no)"
    )
    record_lines = reassigned.unionByName(
        span_starts, allowMissingColumns=True
    ).withColumn("record", record_start)
    return _concat_record_lines(record_lines.filter("first_line IS NULL"), "block")


def _merge_multiline_headers(
    lines: DataFrame, spans: DataFrame, offsets: DataFrame
) -> DataFrame:
    """Like :func:`_merge_multiline_records`, but stop after each file's header to avoid shuffling the rest."""
    header_starts = offsets.selectExpr("file_path", "header_line AS first_line")
    header_spans = materialize(
        spans.join(header_starts, ["file_path", "first_line"], "left_semi"),
        "header-spans",
    )
    first_lines = skew_join(lines, header_spans, ["file_path"], _LINE_KEY, "left")
    first_lines = first_lines.filter("line_no <= coalesce(last_line, header_line)")
    return _concat_record_lines(
        first_lines.withColumn("record", F.least("line_no", "header_line"))
    )


def _concat_record_lines(record_lines: DataFrame, *extra_group_cols: str) -> DataFrame:
    """Concatenate lines in order, grouped by ``record`` (the record's first line number)."""
    text = F.expr(
        r"array_join(sort_array(collect_list(struct(line_no, line_text))).line_text, '\n') AS line_text"
    )
    records = record_lines.groupBy("file_path", *extra_group_cols, "record").agg(text)
    return records.selectExpr("file_path", "record AS line_no", "line_text")
