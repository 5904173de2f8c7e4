"""Parse fields, column names and value types from CSV lines with RFC 4180 quoting.

Spark's built-in CSV reader matches columns by position across files, repairs malformed quotes and supports only one
missing-value marker. These expressions work on raw lines instead, so files with different headers can share one
scan. The patterns use possessive quantifiers to match in linear time on lines of any length. Arguments
are column names or SQL expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Values treated as missing: the empty string and the default pandas NA markers.
MISSING_MARKERS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

BYTE_ORDER_MARK = "\ufeff"

_FIELD_PATTERN = '"[^"]*+(?:""[^"]*+)*+"|[^",]*+'
_LINE_PATTERN = rf"\A(?:{_FIELD_PATTERN})(?:,(?:{_FIELD_PATTERN}))*+\z"
_NUMBER_PATTERN = (
    r"\A *+[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+ *+\z"
)


def parent_folder(path: str) -> Column:
    """Return the path before its last slash, or an empty string if it has no slash."""
    return F.regexp_extract(path, "(?s)^(.*)/", 1)


def has_valid_quoting(line: str) -> Column:
    """Return false if a quote is unclosed, appears in an unquoted field, or closes before the end of its field."""
    return F.expr(f"""NOT contains({line}, '"') OR {line} RLIKE r'{_LINE_PATTERN}'""")


def opens_quoted_field(line: str) -> Column:
    """Check whether the line starts a record with valid quoting and ends inside a quoted field."""
    return F.expr(f"""contains({line}, '"')""") & has_valid_quoting(
        f"""concat({line}, '"')"""
    )


def continues_quoted_field(line: str) -> Column:
    """Check whether a line that starts inside a quoted field has valid quoting and also ends inside one."""
    return F.expr(f"""NOT contains({line}, '"')""") | has_valid_quoting(
        f"""concat('"', {line}, '"')"""
    )


def closes_quoted_field(line: str) -> Column:
    """Check whether a line that starts inside a quoted field ends its record with valid quoting."""
    return F.expr(f"""contains({line}, '"')""") & has_valid_quoting(
        f"""concat('"', {line})"""
    )


def split_fields(line: str) -> Column:
    """Split a line with valid quoting into unquoted fields."""
    unquoted = """if(startswith(field, '"'), replace(substr(field, 2, length(field) - 2), '""', '"'), field)"""
    regex_split = f"transform(regexp_extract_all(concat(',', {line}), ',({_FIELD_PATTERN})'), field -> {unquoted})"
    return F.expr(f"""if(contains({line}, '"'), {regex_split}, split({line}, ','))""")


def normalise_fields(fields: str, width: str) -> Column:
    """Pad the fields to ``width`` with nulls and replace missing-value markers with null."""
    markers = ", ".join(f"'{marker}'" for marker in MISSING_MARKERS)
    n_missing = f"{width} - size({fields})"
    padded = f"if({n_missing} > 0, concat({fields}, array_repeat('', {n_missing})), {fields})"
    return F.expr(
        f"transform({padded}, field -> if(field IN ({markers}), NULL, field))"
    )


def deduplicate_column_names(fields: str) -> Column:
    """Build unique column names from header fields.

    An empty field becomes ``Unnamed: <position>``. A duplicate gets the first suffix (``.1``, ``.2``, ...)
    that makes it unique within the header.
    """
    filled_names = f"transform({fields}, (field, i) -> if(field = '', concat('Unnamed: ', i), field))"
    n_earlier = "(i - size(array_remove(slice(names, 1, i), name)))"
    unused_names = "array_except(transform(sequence(1, size(names)), n -> concat(name, '.', n)), names)"
    rename_lambda = f"(name, i) -> if(array_position(names, name) = i + 1, name, {unused_names}[{n_earlier} - 1])"
    return F.expr(
        f"transform(array({filled_names}), names -> transform(names, {rename_lambda}))[0]"
    )


def parse_number(value: str) -> Column:
    """Parse a finite number in decimal or scientific notation as a double. Return null for anything else."""
    return F.expr(parse_number_sql(value))


def is_integer(number: str) -> Column:
    """Check whether a numeric string has no decimal point or exponent and fits in 64 bits."""
    is_integral = " AND ".join(f"NOT contains({number}, '{char}')" for char in ".eE")
    return F.expr(
        f"{is_integral} AND (octet_length({number}) < 19 OR try_cast({number} AS bigint) IS NOT NULL)"
    )


def is_boolean(value: str) -> Column:
    return F.expr(_is_boolean_sql(value))


def normalise_boolean(value: str) -> Column:
    """Normalise case-insensitive boolean strings to ``True`` or ``False``. Other text is unchanged."""
    return F.expr(normalise_boolean_sql(value))


def parse_number_sql(value: str) -> str:
    """Return :func:`parse_number` as a SQL string, for use inside a lambda.

    Numbers start with a character that sorts before the colon, so most non-numeric strings skip the regex. Only
    values with an exponent or hundreds of digits can overflow.
    """
    may_overflow = f"contains({value}, 'e') OR contains({value}, 'E') OR octet_length({value}) > 300"
    is_finite = f"NOT ({may_overflow}) OR abs(double({value})) < double('inf')"
    return f"if({value} < ':' AND {value} RLIKE r'{_NUMBER_PATTERN}' AND ({is_finite}), double({value}), NULL)"


def normalise_boolean_sql(value: str) -> str:
    """Return :func:`normalise_boolean` as a SQL string, for use inside a lambda."""
    return f"if({_is_boolean_sql(value)}, if(octet_length({value}) = 4, 'True', 'False'), {value})"


def _is_boolean_sql(value: str) -> str:
    return (
        rf"octet_length({value}) IN (4, 5) AND {value} RLIKE r'(?i)\A(?:true|false)\z'"
    )
