"""Learned and forecast views: late-payment risk of open installments, next month's deferral demand.

Late-payment risk is a logistic regression trained with Spark ML on the paid
installments (label: paid after the due date) and applied to every unpaid
one. Features are the product class, the customer type, the amount, the
installment number, the due month, and how often the same loan and the same
customer paid late. Those two rates are leave-one-out rates built from grouped
counts (a map-side partial aggregate and a join), so a training row never sees
its own label and the busy credit line is never gathered in one task.

The demand forecast fits a least-squares line through each product class's
monthly request counts with Spark's regression aggregates and extends it one
month.

The forecast of cash receipts counts money by due and payment month once and
works on those few sums: how much of what was still owed came in at each age.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendflow.functions.money import credit_class
from lendflow.sources.tables import Tables

UNKNOWN = "unknown"
NUMERIC = ["log_valor", "nro_cuota_f", "mes_venc", "tasa_credito", "tasa_cliente", "pagadas_credito"]


def installment_features(t: Tables) -> DataFrame:
    """Every installment with its label (NULL while unpaid) and model features."""
    products = t.dimension("credito", t.credito.select("cod_credito", credit_class(F.col("nombre_credito")).alias("clase")))
    types = t.dimension("tipo_cliente")
    late = F.when(
        F.col("fecha_pago_cuota").isNotNull() & F.col("fecha_venc_cuota").isNotNull(),
        (F.col("fecha_pago_cuota") > F.col("fecha_venc_cuota")).cast("double"),
    )
    # Everything known about a loan is gathered on one row before the installments are joined once.
    per_loan = t.cuota_credito_cliente.groupBy("nro_solic_credito").agg(F.sum(late).alias("__late_l"), F.count(late).alias("__paid_l"))
    loans = (
        per_loan.join(t.credito_cliente.select("nro_solic_credito", "nro_cliente", "cod_credito"), "nro_solic_credito", "left")
        .join(products, "cod_credito", "left")
        .join(t.cliente.select("nro_cliente", "cod_tipo_cliente"), "nro_cliente", "left")
        .join(types, "cod_tipo_cliente", "left")
        .select(
            "nro_solic_credito",
            F.coalesce("nro_cliente", F.lit(-1)).alias("nro_cliente"),
            F.coalesce("clase", F.lit(UNKNOWN)).alias("clase"),
            F.coalesce("nombre_tipo_cliente", F.lit(UNKNOWN)).alias("tipo"),
            "__late_l",
            "__paid_l",
        )
    )
    per_customer = loans.groupBy("nro_cliente").agg(F.sum("__late_l").alias("__late_c"), F.sum("__paid_l").alias("__paid_c"))
    known = loans.join(per_customer, "nro_cliente")
    rows = t.cuota_credito_cliente.withColumn("label", late).join(known, "nro_solic_credito")
    own = F.coalesce(F.col("label"), F.lit(0.0))
    counted = F.col("label").isNotNull().cast("double")

    def leave_one_out(late: str, paid: str):
        others = F.coalesce(F.col(paid), F.lit(0)) - counted
        return F.when(others > 0, (F.coalesce(F.col(late), F.lit(0.0)) - own) / others).otherwise(F.lit(-1.0))

    return rows.select(
        "nro_solic_credito",
        "nro_cuota",
        "fecha_venc_cuota",
        "valor_cuota",
        "clase",
        "tipo",
        "label",
        F.col("fecha_pago_cuota").isNull().alias("abierta"),
        F.log1p(F.greatest(F.coalesce(F.col("valor_cuota").cast("double"), F.lit(0.0)), F.lit(0.0))).alias("log_valor"),
        F.col("nro_cuota").cast("double").alias("nro_cuota_f"),
        F.coalesce(F.month("fecha_venc_cuota"), F.lit(0)).cast("double").alias("mes_venc"),
        leave_one_out("__late_l", "__paid_l").alias("tasa_credito"),
        leave_one_out("__late_c", "__paid_c").alias("tasa_cliente"),
        F.log1p(F.coalesce(F.col("__paid_l"), F.lit(0)).cast("double") - counted).alias("pagadas_credito"),
    )


def risk_pipeline() -> Pipeline:
    stages = [
        StringIndexer(inputCols=["clase", "tipo"], outputCols=["clase_i", "tipo_i"], handleInvalid="keep"),
        OneHotEncoder(inputCols=["clase_i", "tipo_i"], outputCols=["clase_v", "tipo_v"], handleInvalid="keep"),
        VectorAssembler(inputCols=["clase_v", "tipo_v", *NUMERIC], outputCol="features", handleInvalid="keep"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01, standardization=True),
    ]
    return Pipeline(stages=stages)


def training_rows(features: DataFrame) -> DataFrame:
    """Installments with a known label, dealt out into parts of even size.

    The regression keeps its rows in memory and reads them again in every step,
    so no task may hold all rows of a loan with a large share of them.
    """
    known = features.where(F.col("label").isNotNull()).select("nro_solic_credito", "nro_cuota", "clase", "tipo", *NUMERIC, "label")
    return known.hint("rebalance", "nro_solic_credito", "nro_cuota")


def fit_risk_model(features: DataFrame):
    rows = training_rows(features).persist()  # each stage of the pipeline reads them
    try:
        return risk_pipeline().fit(rows)
    finally:
        rows.unpersist()


def score(model, features: DataFrame) -> DataFrame:
    """``features`` with ``prob_tardio``, the fitted model's probability of a late payment.

    The feature stages run as fitted; the logistic function is applied to the
    fitted coefficients with built-in array expressions, so scoring needs no
    model object on the executors.
    """
    prepared = features
    for stage in model.stages[:-1]:
        prepared = stage.transform(prepared)
    regression = model.stages[-1]
    weights = F.array(*[F.lit(float(w)) for w in regression.coefficients.toArray()])
    margin = F.aggregate(
        F.zip_with(vector_to_array("features"), weights, lambda x, w: x * w),
        F.lit(float(regression.intercept)),
        lambda acc, v: acc + v,
    )
    return prepared.withColumn("prob_tardio", F.lit(1.0) / (F.lit(1.0) + F.exp(-margin)))


def late_payment_risk(t: Tables) -> DataFrame:
    """Probability that each unpaid installment will be paid late, from a model fitted on paid ones."""
    features = installment_features(t)
    model = fit_risk_model(features)
    scored = score(model, features.where("abierta"))
    probability = F.col("prob_tardio")
    return scored.select(
        "nro_solic_credito",
        "nro_cuota",
        "fecha_venc_cuota",
        "valor_cuota",
        "clase",
        probability,
        F.when(probability >= 0.5, F.lit("alto")).when(probability >= 0.2, F.lit("medio")).otherwise(F.lit("bajo")).alias("riesgo"),
    )


def monthly_requests(t: Tables) -> DataFrame:
    """Distinct deferral requests per product class and month of receipt."""
    requests = t.solicitud_postergacion.dropDuplicates(["id_solicitud"])
    products = t.dimension("credito", t.credito.select("cod_credito", credit_class(F.col("nombre_credito")).alias("__clase")))
    loans = t.credito_cliente.select("nro_solic_credito", "cod_credito").join(products, "cod_credito", "left")
    rows = requests.join(loans, "nro_solic_credito", "left")
    return rows.groupBy(
        F.coalesce(F.col("__clase"), F.lit(UNKNOWN)).alias("clase"),
        F.trunc(F.to_date("recibida_en"), "month").alias("mes"),
    ).agg(F.count(F.lit(1)).alias("solicitudes"))


def deferral_demand_forecast(t: Tables) -> DataFrame:
    """Next month's requests per class: a least-squares trend over the monthly counts, floored at zero.

    Months with no requests count as zero between a class's first month and
    the last month of the feed. Also given: last month's count and the mean.
    """
    monthly = monthly_requests(t)
    last = monthly.agg(F.max("mes").alias("last")).first().last
    if last is None:
        last = F.lit(None).cast("date")
    else:
        last = F.lit(last)
    classes = monthly.groupBy("clase").agg(F.min("mes").alias("__from"))
    grid = classes.select("clase", F.explode(F.sequence("__from", last, F.expr("INTERVAL 1 MONTH"))).alias("mes"))
    filled = grid.join(monthly, ["clase", "mes"], "left").select(
        "clase", "mes", F.coalesce("solicitudes", F.lit(0)).cast("double").alias("y")
    )
    indexed = filled.select("clase", "mes", "y", F.months_between("mes", last).cast("double").alias("x"))
    fitted = indexed.groupBy("clase").agg(
        F.regr_slope("y", "x").alias("slope"),
        F.regr_intercept("y", "x").alias("intercept"),
        F.avg("y").alias("promedio"),
        F.max(F.when(F.col("x") == 0, F.col("y"))).alias("ultimo_mes"),
        F.count(F.lit(1)).alias("meses"),
    )
    trend = F.coalesce(F.col("intercept") + F.col("slope"), F.col("promedio"))
    return fitted.select(
        "clase",
        F.add_months(last, 1).alias("mes"),
        F.round(F.greatest(trend, F.lit(0.0)), 2).alias("pronostico"),
        F.col("ultimo_mes").cast("bigint").alias("ultimo_mes"),
        F.round("promedio", 2).alias("promedio"),
        F.col("meses").cast("int").alias("meses"),
    )


def cash_receipts_forecast(t: Tables, known_until: dt.date, months: int = 6) -> DataFrame:
    """Money expected from installments in each of the ``months`` after ``known_until``, a month end; later payments are not looked at.

    Age is the number of months since an installment fell due, below zero before
    that. For every age the past tells which share of the money owed was settled
    then, and how much was paid for it. Open installments pass through these
    shares month by month. ``por_vencer`` is what falls due in the month.
    """

    def month(day: Column) -> Column:
        return F.months_between(F.trunc(day, "month"), F.lit(known_until.replace(day=1))).cast("int")

    paid = F.col("fecha_pago_cuota") <= F.lit(known_until)
    sums = t.cuota_credito_cliente.where("fecha_venc_cuota IS NOT NULL").groupBy(month(F.col("fecha_venc_cuota")).alias("vence"), F.when(paid, month(F.col("fecha_pago_cuota"))).alias("pago")).agg(
        F.coalesce(F.sum("valor_cuota"), F.lit(0)).alias("valor"), F.coalesce(F.sum(F.when(paid, F.col("monto_pagado"))), F.lit(0)).alias("pagado")
    )
    cells = sums.withColumn("inicio", F.min("pago").over(Window.partitionBy()))
    owed = cells.where("inicio <= coalesce(pago, 0)").select("*", F.explode(F.sequence("inicio", F.coalesce("pago", F.lit(0)))).alias("mes"))
    here = F.col("mes") == F.col("pago")
    by_age = owed.groupBy((F.col("mes") - F.col("vence")).alias("edad")).agg(F.sum("valor").alias("debido"), F.sum(F.when(here, F.col("valor"))).alias("saldado"), F.sum(F.when(here, F.col("pagado"))).alias("pagado"))
    shares = by_age.where("debido > 0").select("edad", F.coalesce(F.col("saldado") / F.col("debido"), F.lit(0.0)).alias("salda"), F.coalesce(F.col("pagado") / F.col("debido"), F.lit(0.0)).alias("paga"))

    ahead = t.spark.range(1, months + 1).select(F.col("id").cast("int").alias("k"))
    unpaid = cells.where("pago IS NULL").select("vence", "valor", F.explode(F.sequence(F.lit(1), F.lit(months))).alias("k"))
    aged = unpaid.withColumn("edad", F.col("k") - F.col("vence")).join(shares, "edad", "left").fillna(0.0, ["salda", "paga"])
    before = Window.partitionBy("vence").orderBy("k").rowsBetween(Window.unboundedPreceding, -1)
    flows = aged.withColumn("queda", F.coalesce(F.product(1 - F.col("salda")).over(before), F.lit(1.0)))
    monthly = flows.groupBy("k").agg(F.sum(F.when(F.col("vence") == F.col("k"), F.col("valor"))).alias("por_vencer"), F.sum(F.col("valor") * F.col("queda") * F.col("paga")).alias("esperado"))
    first = F.add_months(F.lit(known_until.replace(day=1)), F.col("k"))
    return ahead.join(monthly, "k", "left").select(first.alias("mes"), F.coalesce("por_vencer", F.lit(0)).alias("por_vencer"), F.coalesce("esperado", F.lit(0.0)).alias("esperado"))
