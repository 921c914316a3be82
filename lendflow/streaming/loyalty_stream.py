"""The loyalty job run continuously over the request feed.

Every micro-batch resolves its new request ids (ids already handled are in a
ledger kept with the table), computes points for the customers they resolve
to, upserts them and records the rejects; ledger, rejects and audit rows are added,
never written again. Points depend only on the customer
tables and the fixed process date, so the final table does not depend on how
the feed is cut into batches, on arrival order or on restarts.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendflow.functions.money import LoyaltyRates
from lendflow.operators import dml
from lendflow.plans import loyalty as loy
from lendflow.sources import schemas
from lendflow.sources.tables import Tables
from lendflow.sources.versioned import MAIN, VersionedTable
from lendflow.streaming.feeds import PROGRESS, batch_max_time, last_progress, read_feed_stream, run_available


def apply_loyalty_batch(t: Tables, store: VersionedTable, process_date: dt.date, rates: LoyaltyRates = LoyaltyRates()):
    """A ``foreachBatch`` function that applies one micro-batch of loyalty requests to ``store``."""
    def apply(batch: DataFrame, batch_id: int, stream: str) -> None:
        progress = last_progress(store)
        if progress.includes(stream, batch_id):
            return
        handled = store.history("ledger", schemas.REQUEST_IDS)
        fresh = batch.dropDuplicates(["id_solicitud"]).join(handled, "id_solicitud", "left_anti").cache()
        resolved = loy.resolve_customer(t, requests=fresh)
        rows = loy.loyalty_rows(t, process_date, rates, customers=loy.resolved_customers(resolved))
        current = store.read(MAIN, schema=schemas.CLIENTE_TODOSUMA)
        base = t.cliente_todosuma if current is None else current
        store.publish(
            {
                MAIN: dml.upsert_by_key(base, rows, ["nro_cliente"]),
                "ledger": fresh.select("id_solicitud"),
                "rejects": loy.loyalty_rejects(resolved),
                "audit": loy.loyalty_audit(rows, process_date).withColumn("batch", F.lit(batch_id)),
                PROGRESS: progress.after(stream, batch_id, batch_max_time(batch)).frame(t.spark),
            }
        )
        fresh.unpersist()

    return apply


def run_loyalty_stream(spark: SparkSession, tables_dir: str, store_root: str, checkpoint: str, process_date: dt.date, files_per_trigger: int | None = None) -> DataFrame:
    """Process all feed files available now; rerunning with the same checkpoint resumes where it stopped."""
    t = Tables(spark, tables_dir)
    store = VersionedTable(spark, store_root)
    stream = read_feed_stream(spark, tables_dir, "solicitud_puntos", files_per_trigger)
    run_available(stream, apply_loyalty_batch(t, store, process_date), checkpoint)
    table = store.read(MAIN, schema=schemas.CLIENTE_TODOSUMA)
    return t.cliente_todosuma if table is None else table
