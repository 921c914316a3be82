"""Running totals within a key, also where one key holds a large share of all rows.

A window gives each key to one task. That is right for a customer or a loan of
ordinary size; a key with very many rows is cut into spans instead. Each span
starts from the total of the spans before it, so its rows can be summed up in a
task of their own.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# A key is crowded if it has more rows than this and is among the MOST_CROWDED keys with the most rows. Any other key has
# at most one part in MOST_CROWDED of all rows, and the list of crowded keys stays small enough to broadcast at any size.
CROWDED_ROWS = 10_000
MOST_CROWDED = 10_000


def crowded_keys(rows: DataFrame, key: list[str], least: int = CROWDED_ROWS) -> DataFrame | None:
    """The keys with so many rows that one task should not handle them alone; ``None`` if there are none."""
    counts = rows.groupBy(*key).agg(F.count(F.lit(1)).alias("__rows")).where(F.col("__rows") > least)
    found = counts.orderBy(F.col("__rows").desc()).limit(MOST_CROWDED).select(*key)
    keys = found.collect()
    return F.broadcast(rows.sparkSession.createDataFrame(keys, found.schema)) if keys else None


def with_running(
    rows: DataFrame,
    key: list[str],
    span: Column,
    order: list[Column],
    totals: dict[str, tuple[Callable[[Column], Column], Column]],
    peers: bool = False,
    descending: bool = False,
    least: int = CROWDED_ROWS,
) -> DataFrame:
    """``rows`` with a column for each of ``totals``: an aggregate over the key's rows up to and including this one, in ``order``.

    ``totals`` maps a name to an aggregate function and its argument. The
    function must give the same whether rows are combined at once or in parts
    (sum, min, max, bit_xor). ``span`` cuts crowded keys: it is never null and
    follows ``order``, downwards if ``descending``. With ``peers``, rows equal in
    ``order`` count for each other. Keys are never null. ``rows`` are read more
    than once, so they should be a table or cheap to derive from one.
    """
    frame = "rangeBetween" if peers else "rowsBetween"
    crowded = crowded_keys(rows, key, least)
    if crowded is None:
        so_far = getattr(Window.partitionBy(*key).orderBy(*order), frame)(Window.unboundedPreceding, Window.currentRow)
        return rows.select("*", *[f(value).over(so_far).alias(name) for name, (f, value) in totals.items()])

    marked = rows.join(crowded.withColumn("__crowded", F.lit(True)), key, "left").withColumn("__span", F.when(F.col("__crowded"), span)).drop("__crowded")
    marked = marked.select("*", F.lit(1).alias("__row"), *[value.alias(f"__{name}") for name, (_, value) in totals.items()])

    spans = marked.where(F.col("__span").isNotNull()).groupBy(*key, "__span").agg(*[f(F.col(f"__{name}")).alias(f"__{name}") for name, (f, _) in totals.items()])
    at = F.col("__span").desc() if descending else F.col("__span").asc()
    before = Window.partitionBy(*key).orderBy(at).rowsBetween(Window.unboundedPreceding, -1)
    openings = spans.select(*key, "__span", F.lit(0).alias("__row"), *[f(F.col(f"__{name}")).over(before).alias(f"__{name}") for name, (f, _) in totals.items()])

    so_far = getattr(Window.partitionBy(*key, "__span").orderBy("__row", *order), frame)(Window.unboundedPreceding, Window.currentRow)
    types = {f.name: f.dataType for f in marked.schema.fields}
    openings = openings.select(*[F.col(c).cast(types[c]) if c in openings.columns else F.lit(None).cast(types[c]).alias(c) for c in marked.columns])
    summed = marked.unionByName(openings).select("*", *[f(F.col(f"__{name}")).over(so_far).alias(f"__sum_{name}") for name, (f, _) in totals.items()])
    return summed.where("__row = 1").select(*rows.columns, *[F.col(f"__sum_{name}").alias(name) for name in totals])
