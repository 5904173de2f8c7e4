"""Strict parsing of untrusted JSON into Spark's variant type. Arguments are column names or SQL expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallygrove.functions.evaluation import prevent_filter_pushdown


def with_parsed_json(df: DataFrame, text: str) -> DataFrame:
    """Add a ``document`` column with the parsed text, or null unless the text is exactly one valid JSON value.

    Duplicate keys resolve to the last value, provided that the plan runs under
    :data:`tallygrove.session.JSON_SETTINGS`. Spark exposes this behaviour only through configuration.
    """
    # Spark ignores content after the first value. In "[text,hash]" the hash is second only if there is none.
    sentinel = f"string(xxhash64({text}))"
    wrapped_df = df.withColumn(
        "_sealed", F.expr(f"try_parse_json(concat('[', {text}, ',', {sentinel}, ']'))")
    )
    is_valid = f"try_variant_get(_sealed, '$[1]', 'string') = {sentinel}"
    parsed_df = wrapped_df.withColumn(
        "document", F.expr(f"if({is_valid}, try_variant_get(_sealed, '$[0]'), NULL)")
    )
    return prevent_filter_pushdown(parsed_df.drop("_sealed"), "document")


def json_text(document: str, path: str) -> Column:
    """Return the value at ``path`` as compact JSON, or null if the path does not exist."""
    return F.expr(f"to_json(try_variant_get({document}, '{path}'))")


def json_string(document: str, path: str = "$") -> Column:
    """Return the decoded string at ``path``, or null for any other type."""
    return _get_typed_value(document, path, "STRING", "string")


def json_number(document: str, path: str) -> Column:
    """Return the number at ``path``, or null for any other type, including quoted numbers."""
    return _get_typed_value(document, path, "BIGINT|DECIMAL|DOUBLE", "double")


def json_integer(document: str, path: str) -> Column:
    """Return the 64-bit integer at ``path``, or null if the value has a decimal point, an exponent or another type."""
    return _get_typed_value(document, path, "BIGINT", "bigint")


def _get_typed_value(
    document: str, path: str, type_pattern: str, sql_type: str
) -> Column:
    type_matches = f"schema_of_variant(try_variant_get({document}, '{path}')) RLIKE '^(?:{type_pattern})'"
    return F.expr(
        f"if({type_matches}, try_variant_get({document}, '{path}', '{sql_type}'), NULL)"
    )
