"""Requests per hour of receipt, counted continuously from both feeds.

Both feeds are read as streams and unioned. Each micro-batch drops the request
ids already counted (a ledger of (feed, id) published with the counts) and counts
the rest per feed and tumbling UTC hour. Counts of hours that the watermark (a
fixed delay behind the latest receipt time seen) hasn't passed are kept as state,
which stays small however long the history is. Once an hour is final, its count is
appended to the table, and no later batch reads or rewrites it. A request that
arrives after that is not dropped: it is appended as a correction, a further row
that adds to its hour. At the end of the input every hour is final. So the sums by
hour do not depend on how the feeds are cut into batches. State, counts, ledger and
batch progress are published together, so a restart never counts a batch twice.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from lendflow.sources.versioned import MAIN, VersionedTable
from lendflow.streaming.feeds import PROGRESS, batch_max_time, last_progress, read_feed_stream, run_available

FEEDS = {"postergacion": "solicitud_postergacion", "puntos": "solicitud_puntos"}

VOLUME_SCHEMA = StructType(
    [
        StructField("feed", StringType()),
        StructField("hora", TimestampType()),
        StructField("solicitudes", LongType()),
    ]
)
# Counts of the hours that can still change.
OPEN = "open"

SEEN_SCHEMA = StructType([StructField("feed", StringType()), StructField("id_solicitud", LongType())])


def both_feeds(spark: SparkSession, tables_dir: str, files_per_trigger: int | None = None) -> DataFrame:
    streams = [
        read_feed_stream(spark, tables_dir, table, files_per_trigger).select(
            F.lit(feed).alias("feed"), "id_solicitud", "recibida_en"
        )
        for feed, table in FEEDS.items()
    ]
    return streams[0].unionByName(streams[1])


def hourly(requests: DataFrame) -> DataFrame:
    """Requests per feed and tumbling hour (start of the hour, UTC)."""
    return requests.groupBy("feed", F.window("recibida_en", "1 hour").start.alias("hora")).agg(
        F.count(F.lit(1)).alias("solicitudes")
    )


def open_hours(store: VersionedTable) -> DataFrame:
    """Counts not yet appended to the table."""
    state = store.read(OPEN, schema=VOLUME_SCHEMA)
    return store.spark.createDataFrame([], VOLUME_SCHEMA) if state is None else state


def merge_counts(spark: SparkSession, store: VersionedTable, delay: dt.timedelta):
    """A ``foreachBatch`` function that counts one micro-batch's new requests and appends the hours that became final."""

    def apply(batch: DataFrame, batch_id: int, stream: str) -> None:
        progress = last_progress(store)
        if progress.includes(stream, batch_id):
            return
        counted = store.history("ledger", SEEN_SCHEMA)
        fresh = batch.dropDuplicates(["feed", "id_solicitud"]).join(counted, ["feed", "id_solicitud"], "left_anti").cache()
        counts = open_hours(store).unionByName(hourly(fresh)).groupBy("feed", "hora").agg(F.sum("solicitudes").cast("bigint").alias("solicitudes"))
        progress = progress.after(stream, batch_id, batch_max_time(batch))
        final = F.lit(False) if progress.latest is None else F.col("hora") + F.expr("INTERVAL 1 HOUR") <= F.lit(progress.latest - delay)
        store.publish(
            {
                MAIN: counts.where(final),
                OPEN: counts.where(~final),
                "ledger": fresh.select("feed", "id_solicitud"),
                PROGRESS: progress.frame(spark),
            }
        )
        fresh.unpersist()

    return apply


def close_hours(store: VersionedTable) -> None:
    """Append the counts of all hours still open; without any, nothing is published."""
    remaining = open_hours(store)
    if not remaining.isEmpty():
        store.publish({MAIN: remaining, OPEN: remaining.limit(0), PROGRESS: last_progress(store).frame(store.spark)})


def run_volume_stream(spark: SparkSession, tables_dir: str, store_root: str, checkpoint: str, delay: str = "30 days", files_per_trigger: int | None = None) -> DataFrame:
    """Count both feeds available now; rerunning with the same checkpoint continues without double counting."""
    amount, unit = delay.split()
    window = dt.timedelta(**{f"{unit.rstrip('s')}s": int(amount)})
    store = VersionedTable(spark, store_root)
    run_available(both_feeds(spark, tables_dir, files_per_trigger), merge_counts(spark, store, window), checkpoint)
    close_hours(store)
    return store.history(MAIN, VOLUME_SCHEMA).groupBy("feed", "hora").agg(F.sum("solicitudes").cast("bigint").alias("solicitudes"))
