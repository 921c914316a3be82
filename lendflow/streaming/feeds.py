"""Reading the request feeds as streams, and the exactly-once batch bookkeeping.

The file source reads a folder. A feed stored as a single Parquet file is read
from its folder with a file-name filter, so new files of the same name
pattern in that folder are picked up as they land.

Batches are applied with ``foreachBatch`` to a :class:`VersionedTable`. Each
published version records the stream and the id of its last micro-batch; a batch
of the same stream whose id is not above that is skipped. Spark replays a batch
after a failure with the same id, so a restart neither loses nor repeats effects.
A new checkpoint makes a new stream, which reads the feed from its start; the
tables' ledgers keep it from repeating what an earlier stream did.
"""

from __future__ import annotations

import datetime as dt
import os
from concurrent.futures import Future
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from lendflow.sources import schemas
from lendflow.sources.tables import table_path
from lendflow.sources.versioned import VersionedTable

PROGRESS = "progress"
PROGRESS_SCHEMA = StructType(
    [StructField("last_batch", LongType()), StructField("max_event_time", TimestampType()), StructField("stream", StringType())]
)


def read_feed_stream(spark: SparkSession, tables_dir: str, name: str, files_per_trigger: int | None = None) -> DataFrame:
    """The feed ``name`` of ``tables_dir`` as a streaming DataFrame with its declared schema."""
    path = table_path(tables_dir, name)
    reader = spark.readStream.schema(schemas.TABLES[name])
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    if "://" not in path and os.path.isfile(path):
        return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))
    return reader.parquet(path)


@dataclass(frozen=True)
class Progress:
    """The last micro-batch applied to a store, the stream it belongs to, and the latest receipt time seen."""

    stream: str | None = None
    batch: int = -1
    latest: dt.datetime | None = None

    def includes(self, stream: str, batch_id: int) -> bool:
        return stream == self.stream and batch_id <= self.batch

    def after(self, stream: str, batch_id: int, newest: dt.datetime | None) -> Progress:
        return Progress(stream, batch_id, max((x for x in (self.latest, newest) if x is not None), default=None))

    def frame(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame([(self.batch, self.latest, self.stream)], PROGRESS_SCHEMA)


def last_progress(store: VersionedTable) -> Progress:
    stored = store.read(PROGRESS, schema=PROGRESS_SCHEMA)
    row = None if stored is None else stored.first()
    return Progress() if row is None else Progress(row.stream, row.last_batch, row.max_event_time)


def run_available(stream: DataFrame, apply_batch, checkpoint: str) -> None:
    """Process everything available now through ``apply_batch(batch, batch id, stream id)`` and stop; progress lives in ``checkpoint``."""
    stream_id: Future[str] = Future()  # known once the stream has started, and the same after a restart
    query = (
        stream.writeStream.foreachBatch(lambda batch, batch_id: apply_batch(batch, batch_id, stream_id.result()))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    stream_id.set_result(query.id)
    query.awaitTermination()


def batch_max_time(batch: DataFrame):
    """Latest ``recibida_en`` of a micro-batch (one small aggregate)."""
    return batch.agg(F.max("recibida_en").alias("m")).first().m
