"""Keyed lookups that must find exactly one row.

A single-row lookup in the source system either finds one row, finds none
(an error) or finds several (another error). Here every input row is kept
once and tagged with the outcome; the lookup side is first reduced to one row
per key, so duplicate keys never multiply input rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendflow.operators.running import CROWDED_ROWS, crowded_keys

OK, NOT_FOUND, AMBIGUOUS = "ok", "not_found", "ambiguous"


def dimension(df: DataFrame, max_rows: int = 200_000) -> DataFrame:
    """Broadcast a catalog table only after checking it is small; larger ones are joined by shuffle."""
    rows = df.count()
    return F.broadcast(df) if rows <= max_rows else df


def lookup_status(matches) -> F.Column:
    return F.when(matches == 1, F.lit(OK)).when(matches == 0, F.lit(NOT_FOUND)).otherwise(F.lit(AMBIGUOUS))


def lookup_one(rows: DataFrame, lookup: DataFrame, row_key: str, lookup_key: str, value: str, out_value: str) -> DataFrame:
    """Add ``matches``, ``estado`` and ``out_value`` (the match, only when exactly one) to every row.

    The lookup side is aggregated to (key, count, value) before the join, so
    a key held by many lookup rows costs one row, and the join cannot add rows.
    A NULL key matches nothing.
    """
    per_key = (
        lookup.where(F.col(lookup_key).isNotNull())
        .groupBy(F.col(lookup_key).alias("__key"))
        .agg(F.count(F.lit(1)).alias("__matches"), F.min(value).alias("__value"))
    )
    joined = rows.join(per_key, rows[row_key] == per_key["__key"], "left")
    matches = F.coalesce(F.col("__matches"), F.lit(0)).cast("bigint")
    return joined.select(
        *[rows[c] for c in rows.columns],
        matches.alias("matches"),
        lookup_status(matches).alias("estado"),
        F.when(matches == 1, F.col("__value")).alias(out_value),
    )


def look_up(rows: DataFrame, key: str, table: DataFrame, least: int = CROWDED_ROWS) -> DataFrame:
    """``rows`` with the columns that ``table``, unique in ``key``, has for their key; null where it has none.

    A shuffled join would send all rows of one key to one task. Keys that very
    many rows share are few, so their part of ``table`` is broadcast instead.
    ``rows`` are read more than once then.
    """
    crowded = crowded_keys(rows, [key], least)
    if crowded is None:
        return rows.join(table, key, "left")
    busy = rows.join(crowded, key, "left_semi").join(F.broadcast(table.join(crowded, key, "left_semi")), key, "left")
    return rows.join(crowded, key, "left_anti").join(table, key, "left").unionByName(busy)
