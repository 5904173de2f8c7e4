"""Expressions for parsing letters, masking words and truncating text. Lengths are measured in code points."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE_SPACE = r"\p{IsWhite_Space}"
ELLIPSIS = "..."


def parse_single_letter(text: str) -> Column:
    """Trim and upper-case the text. Return null unless the result is exactly one Unicode letter."""
    is_ascii_letter = f"octet_length({text}) = 1 AND ({text} BETWEEN 'a' AND 'z' OR {text} BETWEEN 'A' AND 'Z')"
    character = rf"regexp_extract({text}, r'(?s)\A{WHITE_SPACE}*+(.){WHITE_SPACE}*+\z')"
    letter = rf"get(regexp_extract_all(upper({character}), r'\A\p{{L}}\z', 0), 0)"
    return F.expr(f"if({is_ascii_letter}, upper({text}), {letter})")


def upper_or_empty(text: Column | str) -> Column:
    return F.coalesce(F.upper(text), F.lit(""))


def split_characters(text: Column | str) -> Column:
    """Split the text into an array of single characters. Empty text gives an empty array."""
    return F.array_remove(F.split(text, ""), "")


def mask_secret(secret: Column | str, revealed: Column | str) -> Column:
    """Join the secret's characters with spaces, masking those not in the ``revealed`` array with ``_``."""
    characters = F.transform(
        split_characters(secret),
        lambda char: F.when(F.array_contains(revealed, char), char).otherwise("_"),
    )
    return F.array_join(characters, " ")


def sort_and_join(items: Column | str, separator: str = ", ") -> Column:
    """Sort the items by code point and join them into one string."""
    return F.array_join(F.sort_array(items), separator)


def string_array_literal(values: Iterable[str]) -> Column:
    """Build an array literal that is typed as ``array<string>`` even when empty."""
    return F.lit(list(values)).cast("array<string>")


def truncate_text(text: Column, limit: int) -> Column:
    """Truncate text longer than ``limit`` characters, adding an ellipsis that counts towards the limit."""
    truncated = F.concat(F.substring(text, 1, limit - len(ELLIPSIS)), F.lit(ELLIPSIS))
    return F.when(F.length(text) > limit, truncated).otherwise(text)
