"""Streaming jobs: the result must not depend on batch boundaries, stops or restarts."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from comparing import normalized, spark_rows, table_folder
from lendflow import jobs
from lendflow.operators import dml
from lendflow.plans import deferral as dfr
from lendflow.sources.schemas import TABLES
from lendflow.sources.tables import Tables
from lendflow.sources.versioned import VersionedTable
from lendflow.streaming.deferral_stream import DEFAULT_BUCKETS, loan_bucket, run_deferral_stream
from lendflow.streaming.loyalty_stream import run_loyalty_stream
from lendflow.streaming.volume import run_volume_stream


REJECTED = "id_solicitud bigint, motivo string"


def _split_feed(src_dir: str, dst_dir: str, feed: str, parts: int, keep: int | None = None) -> None:
    """Copy the tables, with ``feed`` cut into ``parts`` files in file order (only the first ``keep`` written)."""
    os.makedirs(dst_dir, exist_ok=True)
    for name in TABLES:
        if name == feed:
            continue
        link = os.path.join(dst_dir, f"{name}.parquet")
        if not os.path.exists(link):
            os.symlink(os.path.join(src_dir, f"{name}.parquet"), link)
    table = pq.read_table(os.path.join(src_dir, f"{feed}.parquet"))
    folder = os.path.join(dst_dir, f"{feed}.parquet")
    os.makedirs(folder, exist_ok=True)
    size = -(-table.num_rows // parts)
    for i in range(parts if keep is None else keep):
        pq.write_table(table.slice(i * size, size), os.path.join(folder, f"part-{i:03d}.parquet"))


@pytest.fixture(params=["sf0.001", "odd"])
def source(request):
    return table_folder(request.param)


def test_loyalty_stream_with_restart_equals_batch(spark, source, tmp_path):
    feed_dir = str(tmp_path / "tables")
    _split_feed(source, feed_dir, "solicitud_puntos", parts=4, keep=2)
    store, ckpt = str(tmp_path / "store"), str(tmp_path / "ckpt")
    run_loyalty_stream(spark, feed_dir, store, ckpt, jobs.P, files_per_trigger=1)
    _split_feed(source, feed_dir, "solicitud_puntos", parts=4)
    streamed = run_loyalty_stream(spark, feed_dir, store, ckpt, jobs.P, files_per_trigger=1)
    batch = jobs.loyalty_points_requests(spark, source)
    assert normalized(spark_rows(streamed)) == normalized(spark_rows(batch))
    assert VersionedTable(spark, store).current_version() == 4


def test_deferral_stream_equals_sequential_batch(spark, source, tmp_path):
    feed_dir = str(tmp_path / "tables")
    _split_feed(source, feed_dir, "solicitud_postergacion", parts=3, keep=1)
    store, ckpt = str(tmp_path / "store"), str(tmp_path / "ckpt")
    run_deferral_stream(spark, feed_dir, store, ckpt, files_per_trigger=1, end_of_input=False)
    _split_feed(source, feed_dir, "solicitud_postergacion", parts=3)
    streamed = run_deferral_stream(spark, feed_dir, store, ckpt, files_per_trigger=1)
    late = VersionedTable(spark, store).history("rejects", REJECTED).where("motivo = 'late'").select("id_solicitud")
    requests = spark.read.schema(TABLES["solicitud_postergacion"]).parquet(os.path.join(source, "solicitud_postergacion.parquet"))
    kept = requests.join(late, "id_solicitud", "left_anti")
    batch = dfr.run_deferral(Tables(spark, source), requests=kept, sequential=True).table
    assert normalized(spark_rows(streamed)) == normalized(spark_rows(batch))
    _assert_only_requested_buckets_rewritten(spark, store, requests, streamed)


def _assert_only_requested_buckets_rewritten(spark, store: str, requests, streamed) -> None:
    """Later versions write only buckets of requested loans, and the layout points at the folder holding each bucket."""
    table = VersionedTable(spark, store)
    versions = table.versions()
    assert len(versions) > 1
    requested = {row.b for row in requests.select(loan_bucket(F.col("nro_solic_credito"), DEFAULT_BUCKETS).alias("b")).distinct().collect()}

    def written(version: int) -> set[int]:
        folder = os.path.join(store, f"v={version:08d}", "table")
        return {int(name.split("=")[1]) for name in os.listdir(folder) if name.startswith("bucket=")}

    for version in versions[1:]:
        own = {row.bucket for row in table.read("layout", version=version).collect() if row.version is None}
        assert written(version) <= own <= requested
    last = versions[-1]
    layout = {row.bucket: last if row.version is None else row.version for row in table.read("layout", version=last).collect()}
    assert sorted(layout) == list(range(DEFAULT_BUCKETS))
    holding = {row.b for row in streamed.select(loan_bucket(F.col("nro_solic_credito"), DEFAULT_BUCKETS).alias("b")).distinct().collect()}
    for bucket in holding:
        assert bucket in written(layout[bucket])


def test_rewritten_buckets_are_shuffled_and_sorted_once(spark):
    table = spark.createDataFrame([(i % 3, i, 10 * i, i) for i in range(50)], "bucket int, id int, paid int, kept int")
    changes = spark.createDataFrame([(1, 4, None), (2, 5, 7), (0, 60, 1)], "bucket int, id int, paid int")
    updated = dml.update_within(table, changes, ["id"], ["paid"], ["bucket"])
    ordered = updated.sortWithinPartitions("bucket")
    assert normalized(spark_rows(ordered)) == normalized(spark_rows(dml.update_by_key(table, changes, ["id"], ["paid"]).select(table.columns)))
    plan = ordered._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert plan.count("Exchange hashpartitioning") == 1 and plan.count("Sort [") == 1


def test_audit_of_forgivable_installments_equals_that_of_the_whole_table(spark, sf001):
    t = Tables(spark, sf001)
    result = dfr.run_deferral(t, sequential=True, materialize=True)
    few = dfr.forgivable(t.cuota_credito_cliente, result.new_rows)
    assert normalized(spark_rows(result.audit(few))) == normalized(spark_rows(result.audit()))


def test_volume_stream_counts_each_request_once(spark, source, tmp_path):
    feed_dir = str(tmp_path / "tables")
    _split_feed(source, feed_dir, "solicitud_puntos", parts=3)
    got = run_volume_stream(spark, feed_dir, str(tmp_path / "store"), str(tmp_path / "ckpt"), files_per_trigger=1)
    got = {(r.feed, r.hora): r.solicitudes for r in got.collect()}
    from pyspark.sql import functions as F

    want = {}
    for feed, table in (("postergacion", "solicitud_postergacion"), ("puntos", "solicitud_puntos")):
        frame = spark.read.schema(TABLES[table]).parquet(os.path.join(source, f"{table}.parquet")).dropDuplicates(["id_solicitud"])
        for r in frame.groupBy(F.date_trunc("hour", "recibida_en").alias("h")).count().collect():
            want[(feed, r.h)] = r["count"]
    assert got == want


def test_volume_stream_appends_final_hours_and_corrections(spark, tmp_path):
    first, later = dt.datetime(2025, 1, 5, 10), dt.datetime(2025, 3, 5, 10)
    # Made-up requests: the third delivery brings one for an hour that is final by then, and repeats one.
    deliveries = [[(1, first), (2, first + dt.timedelta(minutes=59))], [(3, later)], [(4, first), (1, first), (5, later)]]
    feeds = {"solicitud_puntos": deliveries, "solicitud_postergacion": [[]]}
    for feed, files in feeds.items():
        os.makedirs(tmp_path / "tables" / f"{feed}.parquet")
        for i, rows in enumerate(files):
            path = tmp_path / "tables" / f"{feed}.parquet" / f"part-{i}.parquet"
            times = pa.array([t for _, t in rows], pa.timestamp("us", tz="UTC"))
            pq.write_table(pa.table({"id_solicitud": pa.array([n for n, _ in rows], pa.int64()), "recibida_en": times}), path)
            os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
    store = VersionedTable(spark, str(tmp_path / "store"))
    totals = run_volume_stream(spark, str(tmp_path / "tables"), store.root, str(tmp_path / "ckpt"), files_per_trigger=1)
    appended = [[(r.month, r.solicitudes) for r in store.read(version=v).selectExpr("month(hora) AS month", "solicitudes").collect()] for v in store.versions()]
    assert appended == [[], [(1, 2)], [(1, 1)], [(3, 2)]]
    assert sorted((r.feed, r.solicitudes) for r in totals.collect()) == [("puntos", 2), ("puntos", 3)]
    run_volume_stream(spark, str(tmp_path / "tables"), store.root, str(tmp_path / "ckpt"))
    assert len(store.versions()) == 4


@pytest.mark.parametrize(
    "feed,stream,batch",
    [
        ("solicitud_puntos", jobs.loyalty_request_stream, jobs.loyalty_points_requests),
        ("solicitud_puntos", jobs.request_volume_stream, jobs.request_volume_stream),
        ("solicitud_postergacion", jobs.request_volume_stream, jobs.request_volume_stream),
    ],
)
@pytest.mark.parametrize("fresh_checkpoint", [False, True])
def test_second_run_on_a_kept_store_handles_new_files(spark, sf001, tmp_path, feed, stream, batch, fresh_checkpoint):
    feed_dir, store = str(tmp_path / "tables"), str(tmp_path / "store")
    _split_feed(sf001, feed_dir, feed, parts=2, keep=1)
    stream(spark, feed_dir, store_root=store)
    _split_feed(sf001, feed_dir, feed, parts=2)
    again = stream(spark, feed_dir, store_root=store, checkpoint=str(tmp_path / "other") if fresh_checkpoint else None)
    assert normalized(spark_rows(again)) == normalized(spark_rows(batch(spark, sf001)))


@pytest.mark.parametrize("fresh_checkpoint", [False, True])
def test_deferral_stream_applies_requests_of_a_second_run(spark, sf001, tmp_path, fresh_checkpoint):
    feed_dir, store = str(tmp_path / "tables"), str(tmp_path / "store")
    _split_feed(sf001, feed_dir, "solicitud_postergacion", parts=2, keep=1)
    jobs.deferral_request_stream(spark, feed_dir, store_root=store)
    _split_feed(sf001, feed_dir, "solicitud_postergacion", parts=2)
    jobs.deferral_request_stream(spark, feed_dir, store_root=store, checkpoint=str(tmp_path / "other") if fresh_checkpoint else None)
    handled = [r.id_solicitud for r in VersionedTable(spark, store).history("ledger", "id_solicitud bigint").collect()]
    requests = pq.read_table(os.path.join(sf001, "solicitud_postergacion.parquet"), columns=["id_solicitud"])
    assert sorted(handled) == sorted(set(requests["id_solicitud"].to_pylist()))
