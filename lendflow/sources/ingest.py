"""Ingesting the request feeds: declared schema, resent copies collapsed, bad rows quarantined.

The feeds may deliver the same request more than once (identical rows that
share ``id_solicitud``) and out of time order. Ingest keeps one row per id and
splits off rows that cannot be requests, naming the missing column, so they
can be inspected instead of silently dropped.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendflow.functions.text import blank_to_null

DEFERRAL_REQUIRED = ("nro_solic_credito", "numrun", "cuotas_post")
LOYALTY_REQUIRED = ("numrun",)


@dataclass
class Ingested:
    kept: DataFrame
    quarantined: DataFrame
    distinct: DataFrame
    raw: DataFrame
    required: tuple[str, ...] = ()

    def counts(self) -> DataFrame:
        """One row: rows read, resent copies collapsed, rows quarantined and rows kept."""
        per_id = self.raw.groupBy("id_solicitud").agg(
            F.count(F.lit(1)).alias("__copies"),
            F.max(_missing_column(self.required).isNotNull().cast("int")).alias("__bad"),
        )
        totals = per_id.agg(
            F.sum("__copies").alias("leidas"),
            F.count(F.lit(1)).alias("__distinct"),
            F.sum("__bad").alias("cuarentena"),
        )
        return totals.select(
            F.coalesce(F.col("leidas"), F.lit(0)).cast("bigint").alias("leidas"),
            F.coalesce(F.col("leidas") - F.col("__distinct"), F.lit(0)).cast("bigint").alias("repetidas"),
            F.coalesce(F.col("cuarentena"), F.lit(0)).cast("bigint").alias("cuarentena"),
            F.coalesce(F.col("__distinct") - F.col("cuarentena"), F.lit(0)).cast("bigint").alias("conservadas"),
        )


def _missing_column(required: tuple[str, ...]):
    """Name of the first required column that is NULL, or NULL when all are present."""
    expr = F.lit(None).cast("string")
    for name in reversed(required):
        expr = F.when(F.col(name).isNull(), F.lit(name)).otherwise(expr)
    return expr


def _ingest(feed: DataFrame, required: tuple[str, ...]) -> Ingested:
    distinct = feed.dropDuplicates(["id_solicitud"]).withColumn("__missing", _missing_column(required))
    kept = distinct.where(F.col("__missing").isNull()).drop("__missing")
    quarantined = distinct.where(F.col("__missing").isNotNull()).withColumnRenamed("__missing", "columna_nula")
    return Ingested(kept=kept, quarantined=quarantined, distinct=distinct, raw=feed, required=required)


def ingest_deferral_feed(feed: DataFrame) -> Ingested:
    """Deferral requests: valid when loan, RUN and installment count are all present."""
    return _ingest(feed, DEFERRAL_REQUIRED)


def ingest_loyalty_feed(feed: DataFrame) -> Ingested:
    """Loyalty requests: valid when the RUN is present; the channel is normalized."""
    result = _ingest(feed, LOYALTY_REQUIRED)
    kept = result.kept.select(
        "id_solicitud",
        "numrun",
        blank_to_null(F.lower(F.regexp_replace(F.col("canal"), r"^\s+|\s+$", ""))).alias("canal_norm"),
        "recibida_en",
    )
    return Ingested(kept=kept, quarantined=result.quarantined, distinct=result.distinct, raw=result.raw, required=result.required)
