"""Missing-value handling for typed columns. Null, NaN and infinite values all count as missing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, FloatType, StructField


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier so that dots, spaces and backticks are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def finite(name: str) -> Column:
    """Cast a numeric column to double, replacing NaN and infinity with null."""
    number = f"double({quoted(name)})"
    return F.expr(f"if(abs({number}) < double('inf'), {number}, NULL)")


def is_present(field: StructField) -> Column:
    """Check that the value is not missing, using simple comparisons that can be pushed down to Parquet scans."""
    name = quoted(field.name)
    if isinstance(field.dataType, (DoubleType, FloatType)):
        return F.expr(
            f"{name} IS NOT NULL AND {name} > double('-inf') AND {name} < double('inf')"
        )
    return F.expr(f"{name} IS NOT NULL")


def has_no_nulls(array: str) -> Column:
    """Check that the array has no nulls. Sorting puts nulls first and, unlike a lambda, allows whole-stage codegen."""
    return F.expr(f"size({array}) = 0 OR get(sort_array({array}), 0) IS NOT NULL")


def to_category_string(field: StructField) -> Column:
    """Cast the column to string. Booleans become ``True`` and ``False`` to match the CSV reports."""
    name = quoted(field.name)
    if isinstance(field.dataType, BooleanType):
        return F.expr(f"CASE {name} WHEN true THEN 'True' WHEN false THEN 'False' END")
    return F.expr(f"string({name})")
