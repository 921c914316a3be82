"""Row-level changes to immutable tables, written as DataFrame transformations.

Parquet tables cannot be updated in place, so each change produces the next
snapshot of the table; :mod:`lendflow.sources.versioned` publishes it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def conform(rows: DataFrame, like: DataFrame) -> DataFrame:
    """``rows`` with exactly the columns and types of ``like``; missing columns become NULL."""
    present = set(rows.columns)
    return rows.select(
        [
            (F.col(f.name) if f.name in present else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in like.schema.fields
        ]
    )


def delete_by_key(target: DataFrame, keys: DataFrame, key: Sequence[str]) -> DataFrame:
    """Rows of ``target`` whose key is not among ``keys``; repeated or absent keys are harmless."""
    return target.join(keys.select(*key), list(key), "left_anti")


def upsert_by_key(target: DataFrame, rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Replace rows of ``target`` by key with ``rows`` (delete, then insert); applying it twice changes nothing."""
    rows = conform(rows, target)
    return delete_by_key(target, rows, key).unionByName(rows)


def append_rows(target: DataFrame, rows: DataFrame) -> DataFrame:
    """``target`` plus ``rows``; columns ``rows`` lacks are NULL."""
    return target.unionByName(conform(rows, target))


def update_by_key(target: DataFrame, changes: DataFrame, key: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Set ``columns`` from ``changes`` on the rows whose key matches, even to NULL.

    ``changes`` must hold at most one row per key. A matched flag, not
    ``coalesce``, decides which value wins, so a change can set a NULL. The row
    count never changes.
    """
    marked = changes.select(
        *[F.col(k) for k in key],
        *[F.col(c).alias(f"__new_{c}") for c in columns],
        F.lit(True).alias("__matched"),
    )
    joined = target.join(marked, list(key), "left")
    out = []
    for f in target.schema.fields:
        if f.name in columns:
            out.append(
                F.when(F.col("__matched"), F.col(f"__new_{f.name}")).otherwise(F.col(f.name)).cast(f.dataType).alias(f.name)
            )
        else:
            out.append(F.col(f.name))
    return joined.select(out)


def update_within(target: DataFrame, changes: DataFrame, key: Sequence[str], columns: Sequence[str], within: Sequence[str]) -> DataFrame:
    """``update_by_key`` for a large table with many changes that is written in folders: it is shuffled and sorted only once.

    ``within`` are columns of both sides that follow from the key. They deal out
    the rows, which come back sorted by them, so that a writer that wants the
    rows of each value of the first column together need not sort again.
    """
    new = F.struct(*[F.col(c).cast(target.schema[c].dataType).alias(c) for c in columns])
    rows = target.withColumn("__stored", F.lit(True)).unionByName(changes.select(*within, *key, new.alias("__new")), allowMissingColumns=True)
    same_key = Window.partitionBy(*within, *key)
    met = rows.repartition(*within).withColumn("__change", F.max("__new").over(same_key)).where("__stored")
    changed = F.col("__change").isNotNull()
    return met.select([F.when(changed, F.col(f"__change.{c}")).otherwise(F.col(c)).alias(c) if c in columns else F.col(c) for c in target.columns])
