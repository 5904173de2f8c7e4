"""Shared column expressions, and helpers that pass input columns through an operator without name collisions."""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


def null_to_empty(text: Column | str) -> Column:
    return F.coalesce(text, F.lit(""))


def encode_utf8(text: Column | str) -> Column:
    """Encode text as UTF-8 bytes, treating null as an empty string."""
    return null_to_empty(text).cast("binary")


def split_words(text: Column | str) -> Column:
    """Split text into words on ASCII whitespace. Null yields an empty array."""
    return F.regexp_extract_all(null_to_empty(text), F.lit(WORD_PATTERN), 0)


def url_host(url: Column | str) -> Column:
    """Extract the host, from the first ``://`` to ``/``, ``?`` or ``#``, and lowercase A-Z. Empty without ``://``."""
    return F.translate(
        F.regexp_extract(null_to_empty(url), HOST_AND_PATH_PATTERN, 1),
        string.ascii_uppercase,
        string.ascii_lowercase,
    )


def url_path(url: Column | str) -> Column:
    """Extract the path, from the end of the host to ``?`` or ``#``. Empty without ``://``."""
    return F.regexp_extract(null_to_empty(url), HOST_AND_PATH_PATTERN, 2)


def is_held_out(doc_id: str = "doc_id", n_folds: int = 5) -> Column:
    """Return whether an id is in the holdout fold used for model evaluation. Null ids are never held out."""
    return (F.crc32(encode_utf8(F.col(doc_id).cast("string"))) % n_folds == 0) & F.col(
        doc_id
    ).isNotNull()


def parquet_row_order(df: DataFrame) -> Column:
    """Return an increasing, non-consecutive sort key that restores the order in which Spark wrote the rows to Parquet.

    Spark reads a directory's largest files first, so a sorted table's order can only be recovered from the part file
    numbers and row indexes. Rows that aren't read directly from files are numbered in their current order.
    """
    try:
        metadata = df.metadataColumn("_metadata")
    except AnalysisException:
        return F.monotonically_increasing_id()
    file_number = F.regexp_extract(metadata["file_name"], r"^part-(\d+)", 1).try_cast(
        "bigint"
    )
    return F.shiftleft(F.coalesce(file_number, F.lit(0)), 33) + metadata["row_index"]


def pack_columns(
    df: DataFrame, carry: Sequence[str] | None = None, **working_cols: Column
) -> DataFrame:
    """Pack the ``carry`` columns (default: all) into a ``row`` struct so they can't collide with working columns."""
    row = F.struct("*") if carry is None else F.struct(*carry)
    return df.select(
        row.alias("row"), *(value.alias(name) for name, value in working_cols.items())
    )


def unpack_columns(df: DataFrame, *result_cols: str) -> DataFrame:
    """Reverse :func:`pack_columns` and append ``result_cols``, which replace input columns of the same name."""
    input_cols = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in result_cols
    ]
    return df.select(
        *(F.col("row")[name].alias(name) for name in input_cols), *result_cols
    )
