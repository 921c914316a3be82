"""Deferral requests applied continuously, in event-time order per loan, exactly once.

Requests are held until the event-time watermark (a fixed delay behind the
latest ``recibida_en`` seen in earlier batches) passes them; then all held
requests below the watermark are applied with the sequential deferral, each
loan's in order of receipt time and id. A request stamped behind the
watermark when it arrives could no longer be ordered among requests already
applied, so it is quarantined as late and changes nothing. At the end of the
input every held request is applied.

The installments table, the ledger of handled ids, the held requests, the
rejects and the batch progress are published together as one version per
micro-batch, so a restart resumes from the last published batch. A version holds
only its own new ledger, reject and audit rows; all versions together hold all.

The installments table is stored split into hash buckets of the loan number
(``bucket`` folders). A micro-batch reads and rewrites only the buckets that
hold a loan it applies requests to; a small ``layout`` dataset (one row per
bucket) names the version folder holding each bucket's current rows, so
untouched buckets are shared with earlier versions instead of copied. The
first version writes every bucket once.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from lendflow.operators import dml
from lendflow.plans import deferral as dfr
from lendflow.sources import schemas
from lendflow.sources.tables import Tables
from lendflow.sources.versioned import MAIN, VersionedTable
from lendflow.streaming.feeds import PROGRESS, Progress, batch_max_time, last_progress, read_feed_stream, run_available

PENDING = "pending"
LEDGER = "ledger"
REJECTS = "rejects"
AUDIT = "audit"
LAYOUT = "layout"
BUCKET = "bucket"
REJECT_COLUMNS = dfr.REQUEST_COLUMNS + ["etapa", "motivo"]
# bucket -> version folder holding its rows; NULL means the version the layout belongs to.
LAYOUT_SCHEMA = StructType([StructField(BUCKET, IntegerType(), False), StructField("version", IntegerType())])
STORED_SCHEMA = StructType(schemas.CUOTA_CREDITO_CLIENTE.fields + [StructField(BUCKET, IntegerType())])
DEFAULT_BUCKETS = 32
# Buckets are rewritten in slices. Up to SLICE_RUN installments of a loan stay together; a loan with very many is spread over all slices.
SLICE = "slice"
SLICES = 16
SLICE_RUN = 100


def loan_bucket(loan, buckets: int):
    """Hash bucket of a loan number, the unit a micro-batch rewrites."""
    return F.pmod(F.xxhash64(loan), F.lit(buckets)).cast("int")


def _parse_delay(delay: str) -> dt.timedelta:
    amount, unit = delay.split()
    unit = unit.rstrip("s")
    return dt.timedelta(**{f"{unit}s": int(amount)})


class DeferralStreamState:
    """Reads and publishes the versioned state of the deferral stream."""

    def __init__(self, t: Tables, store: VersionedTable, buckets: int = DEFAULT_BUCKETS):
        self.t = t
        self.store = store
        self.buckets = buckets

    def layout(self) -> dict[int, int] | None:
        """Version folder of each bucket's current rows (one row per bucket), or None before the first version."""
        version = self.store.current_version()
        frame = self.store.read(LAYOUT, schema=LAYOUT_SCHEMA, version=version)
        if frame is None:
            return None
        return {row.bucket: version if row.version is None else row.version for row in frame.collect()}

    def stored(self, buckets: set[int] | None = None) -> DataFrame:
        """Current installments of ``buckets`` (all when None) with their ``bucket`` column."""
        layout = self.layout()
        if layout is None:
            # No bucketed version yet: start from the published whole table, if any, else the source table.
            whole = self.store.read(MAIN, schema=schemas.CUOTA_CREDITO_CLIENTE)
            whole = self.t.cuota_credito_cliente if whole is None else whole
            base = whole.withColumn(BUCKET, loan_bucket(F.col("nro_solic_credito"), self.buckets))
            return base if buckets is None else base.where(F.col(BUCKET).isin(sorted(buckets)))
        by_version: dict[int, list[int]] = {}
        for bucket, version in layout.items():
            if buckets is None or bucket in buckets:
                by_version.setdefault(version, []).append(bucket)
        empty = self.t.spark.createDataFrame([], STORED_SCHEMA)
        # Each read prunes its version's folder to the listed bucket folders.
        frames = [
            self.store.read(MAIN, schema=STORED_SCHEMA, version=version).where(F.col(BUCKET).isin(sorted(listed)))
            for version, listed in sorted(by_version.items())
        ]
        return reduce(DataFrame.unionByName, frames, empty)

    def installments(self) -> DataFrame:
        return self.stored().drop(BUCKET)

    def part(self, name: str, schema) -> DataFrame | None:
        return self.store.read(name, schema=schema)

    def dealt(self, rows: DataFrame) -> DataFrame:
        """``rows`` with their bucket and the slice of it that one task rewrites."""
        loan, number = F.col("nro_solic_credito"), F.col("nro_cuota")
        part = F.pmod(F.xxhash64(loan, F.floor(number / SLICE_RUN)), F.lit(SLICES)).cast("int")
        return rows.withColumn(BUCKET, loan_bucket(loan, self.buckets)).withColumn(SLICE, part)

    def apply(self, ready: DataFrame, held: DataFrame, late: DataFrame, handled: DataFrame, progress: Progress) -> None:
        """Apply ``ready`` requests and publish the new state in one version.

        Only the buckets holding a requested loan are read and rewritten; the
        requested loans' buckets are a set of at most ``buckets`` numbers.
        """
        layout = self.layout()
        if layout is None:
            touched = None
        else:
            bucket_rows = ready.select(loan_bucket(F.col("nro_solic_credito"), self.buckets).alias(BUCKET)).distinct().collect()
            touched = {row[BUCKET] for row in bucket_rows}
        current = self.stored(touched).drop(BUCKET)
        t = self.t.with_table("cuota_credito_cliente", current)
        result = dfr.run_deferral(t, requests=ready, sequential=True, materialize=True)
        grown, forgiven = (self.dealt(rows) for rows in (result.grown, result.forgiven))
        rewritten = dml.update_within(grown, forgiven, ["nro_solic_credito", "nro_cuota"], ["fecha_pago_cuota", "monto_pagado"], [BUCKET, SLICE]).drop(SLICE)
        if touched is None:
            new_layout = [(bucket, None) for bucket in range(self.buckets)]
        else:
            new_layout = [(bucket, None if bucket in touched else version) for bucket, version in sorted(layout.items())]
        self.store.publish(
            {
                MAIN: rewritten,
                LAYOUT: self.t.spark.createDataFrame(new_layout, LAYOUT_SCHEMA),
                LEDGER: handled,
                PENDING: held,
                REJECTS: result.rejects().unionByName(late).select(*REJECT_COLUMNS),
                AUDIT: result.audit(dfr.forgivable(current, result.new_rows)),
                PROGRESS: progress.frame(self.t.spark),
            },
            partition_by=[BUCKET],
        )


def apply_deferral_batch(state: DeferralStreamState, delay: dt.timedelta):
    """A ``foreachBatch`` function applying one micro-batch of deferral requests."""

    def apply(batch: DataFrame, batch_id: int, stream: str) -> None:
        progress = last_progress(state.store)
        if progress.includes(stream, batch_id):
            return
        pending = state.part(PENDING, schemas.SOLICITUD_POSTERGACION)
        incoming = batch.select(*dfr.REQUEST_COLUMNS).dropDuplicates(["id_solicitud"])
        incoming = incoming.join(state.store.history(LEDGER, schemas.REQUEST_IDS), "id_solicitud", "left_anti")
        if pending is not None:
            incoming = incoming.join(pending.select("id_solicitud"), "id_solicitud", "left_anti")
        incoming = incoming.cache()
        watermark = None if progress.latest is None else progress.latest - delay
        if watermark is None:
            late_rows = incoming.where(F.lit(False))
            on_time = incoming
        else:
            late_rows = incoming.where(F.col("recibida_en") < F.lit(watermark))
            on_time = incoming.where(F.col("recibida_en") >= F.lit(watermark))
        progress = progress.after(stream, batch_id, batch_max_time(batch))
        new_watermark = None if progress.latest is None else progress.latest - delay
        held = on_time if pending is None else pending.unionByName(on_time)
        if new_watermark is None:
            ready, still = held.where(F.lit(False)), held
        else:
            ready = held.where(F.col("recibida_en") < F.lit(new_watermark))
            still = held.where(F.col("recibida_en") >= F.lit(new_watermark))
        late = late_rows.select(*dfr.REQUEST_COLUMNS, F.lit("watermark").alias("etapa"), F.lit("late").alias("motivo"))
        handled = ready.select("id_solicitud").unionByName(late_rows.select("id_solicitud"))
        state.apply(ready, still, late, handled, progress)
        incoming.unpersist()

    return apply


def flush_held(state: DeferralStreamState) -> None:
    """At the end of the input, apply every request still held."""
    pending = state.part(PENDING, schemas.SOLICITUD_POSTERGACION)
    if pending is None:
        return
    empty_late = pending.where(F.lit(False)).select(*dfr.REQUEST_COLUMNS, F.lit("watermark").alias("etapa"), F.lit("late").alias("motivo"))
    state.apply(pending, pending.where(F.lit(False)), empty_late, pending.select("id_solicitud"), last_progress(state.store))


def run_deferral_stream(
    spark: SparkSession,
    tables_dir: str,
    store_root: str,
    checkpoint: str,
    delay: str = "30 days",
    files_per_trigger: int | None = None,
    end_of_input: bool = True,
    buckets: int = DEFAULT_BUCKETS,
) -> DataFrame:
    """Process the deferral feed available now; with ``end_of_input`` the held requests are applied too.

    ``buckets`` is fixed when the store is created: it sets how finely the
    installments table is split, so a batch of k requests rewrites about
    ``1 - (1 - 1/buckets) ** k`` of it.
    """
    t = Tables(spark, tables_dir)
    state = DeferralStreamState(t, VersionedTable(spark, store_root), buckets)
    stream = read_feed_stream(spark, tables_dir, "solicitud_postergacion", files_per_trigger)
    run_available(stream, apply_deferral_batch(state, _parse_delay(delay)), checkpoint)
    if end_of_input:
        flush_held(state)
    return state.installments()
