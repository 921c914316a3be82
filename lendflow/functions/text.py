"""Text column expressions with the source system's string semantics.

The source database treats an empty string as NULL, concatenation skips NULL
operands, and a slice taken from the end that is longer than the text yields
NULL. These helpers reproduce that with Spark built-ins, so every expression
stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def blank_to_null(col: Column) -> Column:
    """Empty text counts as NULL."""
    return F.nullif(col, F.lit(""))


def concat_text(*parts: Column) -> Column:
    """Concatenate, letting NULL or empty operands add nothing; an empty result is NULL."""
    return blank_to_null(F.concat_ws("", *parts))


def head_chars(col: Column, k: int) -> Column:
    """The first ``k`` characters (fewer if the text is shorter); NULL for NULL or empty text."""
    return blank_to_null(F.substring(blank_to_null(col), 1, k))


def tail_chars(col: Column, k: int) -> Column:
    """The last ``k`` characters, or NULL when the text has fewer than ``k``."""
    text = blank_to_null(col)
    return F.when(F.length(text) >= k, F.substring(text, -k, k))


def char_at(col: Column, pos: int) -> Column:
    """The character at 1-based ``pos``, or NULL when the text is shorter."""
    return blank_to_null(F.substring(blank_to_null(col), pos, 1))


def digits(col: Column) -> Column:
    """An integer column as plain digits (no grouping, no exponent)."""
    return col.cast("bigint").cast("string")


def spaced_name(*parts: Column) -> Column:
    """Name parts joined by single spaces; a missing part adds nothing but keeps its space."""
    pieces: list[Column] = []
    for index, part in enumerate(parts):
        if index:
            pieces.append(F.lit(" "))
        pieces.append(blank_to_null(part))
    return F.concat_ws("", *pieces)
