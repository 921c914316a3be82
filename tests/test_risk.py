"""Learned and forecast views: held-out quality of the risk model, exact trend arithmetic of the forecast."""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from comparing import table_folder
from lendflow.plans import risk
from lendflow.sources import schemas
from lendflow.sources.tables import Tables


def test_risk_finds_late_payers_among_hidden_payments(spark):
    """A fifth of the payments of repayment plans are hidden before anything is learned, then compared with their scores."""
    t = Tables(spark, table_folder("sf0.01"))
    plans = spark.read.parquet(f"{t.base_dir}/cuota_convenio.parquet").where("fecha_pago_cuota IS NOT NULL AND fecha_venc_cuota IS NOT NULL")
    hidden = F.pmod(F.xxhash64("id_cuota"), F.lit(5)) == 0
    known = plans.withColumn("fecha_pago_cuota", F.when(~hidden, F.col("fecha_pago_cuota")))
    scored = risk.late_payment_risk(t.with_table("cuota_credito_cliente", known))
    truth = plans.where(hidden).select("nro_solic_credito", "nro_cuota", (F.col("fecha_pago_cuota") > F.col("fecha_venc_cuota")).cast("double").alias("label"))
    judged = scored.join(truth, ["nro_solic_credito", "nro_cuota"]).select("label", "prob_tardio").cache()
    predicted, observed = judged.agg(F.avg("prob_tardio"), F.avg("label")).first()
    assert abs(predicted - observed) < 0.03
    assert BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="prob_tardio", metricName="areaUnderROC").evaluate(judged) > 0.6


def test_risk_scores_every_unpaid_installment_once(spark):
    t = Tables(spark, table_folder("sf0.001"))
    scored = risk.late_payment_risk(t)
    unpaid = t.cuota_credito_cliente.where("fecha_pago_cuota IS NULL").count()
    assert scored.count() == unpaid
    assert scored.select("nro_solic_credito", "nro_cuota").distinct().count() == unpaid
    assert scored.where((F.col("prob_tardio") < 0) | (F.col("prob_tardio") > 1)).count() == 0


def test_no_task_learns_from_all_installments_of_a_busy_loan(spark):
    # Made-up installments, all of one loan and read by one task.
    numbers = {"nro_solic_credito": "7L", "nro_cuota": "int(id)", "clase": "'auto'", "tipo": "'x'", "label": "double(id % 2)"} | {c: "rand(1)" for c in risk.NUMERIC}
    features = spark.range(0, 20_000, 1, 1).selectExpr(*[f"{value} AS {name}" for name, value in numbers.items()])
    small = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k", "spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k"}
    for name, value in small.items():
        spark.conf.set(name, value)
    try:
        sizes = risk.training_rows(features).groupBy(F.spark_partition_id()).count().collect()
    finally:
        for name in small:
            spark.conf.unset(name)
    assert sum(r["count"] for r in sizes) == 20_000
    assert max(r["count"] for r in sizes) < 10_000


def test_forecast_is_least_squares_trend(spark):
    # Made-up requests: class consumer gets 3, 5, 0 and 10 requests in four consecutive months.
    counts = {dt.datetime(2025, 10, 3): 3, dt.datetime(2025, 11, 3): 5, dt.datetime(2026, 1, 3): 10}
    requests, next_id = [], 1
    for stamp, n in counts.items():
        for _ in range(n):
            requests.append((next_id, 10, 11, 1, stamp))
            next_id += 1
    t = Tables(
        spark,
        "/nonexistent",
        {
            "solicitud_postergacion": spark.createDataFrame(requests + requests[:2], schemas.SOLICITUD_POSTERGACION),
            "credito_cliente": spark.createDataFrame([(10, 1, 2, None, None, 1, 1)], schemas.CREDITO_CLIENTE),
            "credito": spark.createDataFrame([(2, "Crédito de Consumo")], schemas.CREDITO),
        },
    )
    [row] = risk.deferral_demand_forecast(t).collect()
    slope, intercept = np.polyfit([-3, -2, -1, 0], [3, 5, 0, 10], 1)
    assert row.clase == "consumer"
    assert row.mes == dt.date(2026, 2, 1)
    assert abs(row.pronostico - round(max(intercept + slope, 0), 2)) < 1e-9
    assert row.ultimo_mes == 10 and row.meses == 4
