"""Groups of ids that are tied to each other, directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendflow.operators.lookups import look_up
from lendflow.session import ensure_checkpoint_dir


def tied_groups(ties: DataFrame) -> DataFrame:
    """``id`` and ``grupo``, the lowest id of its group, for every id in ``ties`` (columns ``a`` and ``b``, bigint).

    In each round every id is merged into the neighbour that a hash ranks first,
    and the ties are redrawn between what is left. The hash changes from round
    to round, so a long chain shrinks by a constant share each time instead of by
    one link. Only ties and labels are kept, in checkpoints; an id with very many
    ties is reduced before the shuffle and looked up by broadcast.
    """
    ensure_checkpoint_dir(ties.sparkSession)
    open_ties = ties.where("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct().checkpoint()
    merged = open_ties.select(F.explode(F.array("a", "b")).alias("id")).distinct().withColumn("label", F.col("id"))
    turn = 0
    while not open_ties.isEmpty():
        turn += 1
        both = open_ties.unionByName(open_ties.select(F.col("b").alias("a"), F.col("a").alias("b")))
        rank = F.struct(F.xxhash64("b", F.lit(turn)), F.col("b").alias("id"))
        own = F.struct(F.xxhash64("a", F.lit(turn)), F.col("a").alias("id"))
        first = both.groupBy("a").agg(F.min(F.least(rank, own)).alias("first")).select("a", F.col("first.id").alias("into")).checkpoint()
        moved = look_up(open_ties, "a", first).select("b", F.col("into").alias("c"))
        moved = look_up(moved, "b", first.withColumnRenamed("a", "b")).select(F.least("c", "into").alias("a"), F.greatest("c", "into").alias("b"))
        merged = look_up(merged, "label", first.withColumnRenamed("a", "label")).select("id", F.coalesce("into", "label").alias("label")).checkpoint()
        open_ties = moved.where("a != b").distinct().checkpoint()
    lowest = merged.groupBy("label").agg(F.min("id").alias("grupo"))
    return look_up(merged, "label", lowest).select("id", "grupo")
