"""Accounts of single loans: their ledger, what payments settle, their yearly cost, and days in arrears on two schedules.

Each plan reads the installments once or twice and treats every loan alike. A
loan's rows meet in one task only after they are summed up by day, or in spans
of its history (see :mod:`lendflow.operators.running`), so the busy credit line
is spread over many tasks.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendflow.operators.running import CROWDED_ROWS, with_running
from lendflow.sources.tables import Tables

LOAN = "nro_solic_credito"


def loan_ledger(t: Tables, crowded: int = CROWDED_ROWS) -> DataFrame:
    """Every charge ('cargo') and payment ('abono') of each loan by date, with the balance after it.

    A posting without date or amount is left out. On one day charges come first,
    then lower installment numbers. A balance below zero is a credit.
    """
    charge = F.struct(F.lit("cargo").alias("tipo"), F.col("fecha_venc_cuota").alias("fecha"), F.col("valor_cuota").alias("monto"))
    payment = F.struct(F.lit("abono").alias("tipo"), F.col("fecha_pago_cuota").alias("fecha"), F.col("monto_pagado").alias("monto"))
    postings = t.cuota_credito_cliente.select(LOAN, "nro_cuota", F.inline(F.array(charge, payment))).where("fecha IS NOT NULL AND monto IS NOT NULL")
    signed = F.when(F.col("tipo") == "cargo", F.col("monto")).otherwise(-F.col("monto"))
    order = [F.col("fecha"), F.col("tipo").desc(), F.col("nro_cuota")]
    return with_running(postings, [LOAN], F.col("fecha"), order, {"saldo": (F.sum, signed)}, least=crowded)


# Pesos of a loan's running total that form one span of a crowded loan in the allocation of payments.
SPAN_PESOS = 1_000_000_000

_END = (1 << 63) - 1


def payment_allocation(t: Tables, crowded: int = CROWDED_ROWS) -> DataFrame:
    """Which payment settled which charge of a loan, if each payment goes to the oldest charges still open.

    Charges and payments are laid end to end, each as the stretch of its loan's
    running total that it covers. Where two stretches overlap, that payment
    settles that charge. Every end of a stretch closes one overlap, which belongs
    to the first charge and the first payment that end there or later. What lies
    beyond all charges is credit, with ``cuota_cargo`` and ``dias`` null.
    """
    rows = t.cuota_credito_cliente

    def stretches(date: str, amount: str) -> DataFrame:
        valid = rows.where(F.col(date).isNotNull() & (F.col(amount) > 0)).select(LOAN, "nro_cuota", F.col(date).alias("fecha"), F.col(amount).alias("monto"))
        placed = with_running(valid, [LOAN], F.col("fecha"), [F.col("fecha"), F.col("nro_cuota")], {"hasta": (F.sum, F.col("monto"))}, least=crowded)
        return placed.select(LOAN, "hasta", F.struct("hasta", (F.col("hasta") - F.col("monto")).alias("desde"), "nro_cuota", "fecha").alias("tramo"))

    charges, payments = stretches("fecha_venc_cuota", "valor_cuota"), stretches("fecha_pago_cuota", "monto_pagado")
    charged = F.coalesce(F.sum(F.when(F.col("fecha_venc_cuota").isNotNull() & (F.col("valor_cuota") > 0), F.col("valor_cuota"))), F.lit(0)).alias("desde")
    beyond = rows.groupBy(LOAN).agg(charged).select(
        LOAN,
        F.lit(_END).alias("hasta"),
        F.struct(F.lit(_END).alias("hasta"), "desde", F.lit(None).cast("int").alias("nro_cuota"), F.lit(None).cast("date").alias("fecha")).alias("tramo"),
    )
    ends = charges.unionByName(beyond).withColumnRenamed("tramo", "cargo").unionByName(payments.withColumnRenamed("tramo", "pago"), allowMissingColumns=True)
    ends = ends.withColumn("de_cargo", F.col("cargo").isNotNull()).withColumnsRenamed({"cargo": "un_cargo", "pago": "un_pago"})
    met = with_running(
        ends,
        [LOAN],
        F.floor(F.col("hasta") / SPAN_PESOS),
        [F.col("hasta").desc()],
        {"cargo": (F.min, F.col("un_cargo")), "pago": (F.min, F.col("un_pago"))},
        peers=True,
        descending=True,
        least=crowded,
    )
    once = ~F.col("de_cargo") | (F.col("pago.hasta") != F.col("hasta"))  # a charge and a payment that end together close one overlap
    return met.where(F.col("pago").isNotNull() & once).select(
        LOAN,
        F.col("pago.nro_cuota").alias("cuota_pago"),
        F.col("cargo.nro_cuota").alias("cuota_cargo"),
        (F.col("hasta") - F.greatest("cargo.desde", "pago.desde")).alias("monto"),
        F.datediff("pago.fecha", "cargo.fecha").alias("dias"),
    )


def yearly_factor(principal: pa.Array, due: pa.Array) -> pa.Array:
    """The factor f with sum(amount / f ** (days / 365)) = principal, for all rows of a batch at once.

    ``due`` lists each row's (days, amount), all above zero. The logarithm of the
    discounted sum is convex and falls in log(f), so Newton's steps reach the
    only root from any start. Null where ``principal`` is null or f fits no double.
    """
    wanted = np.flatnonzero(np.asarray(principal.is_valid()))
    factors = np.full(len(principal), np.nan)
    if len(wanted):
        lists = due.take(pa.array(wanted))
        parts = lists.flatten()
        first = np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy())])[:-1].astype(np.int64)
        size = np.diff(np.append(first, len(parts)))
        years = parts.field("dias").to_numpy() / 365.0
        share = np.log(parts.field("monto").to_numpy().astype(float)) - np.repeat(np.log(principal.take(pa.array(wanted)).to_numpy().astype(float)), size)
        root, moving, started = np.zeros(len(wanted)), np.ones(len(wanted), bool), False
        while moving.any():
            term = share - np.repeat(root, size) * years
            top = np.maximum.reduceat(term, first)
            weight = np.exp(term - np.repeat(top, size))
            total = np.add.reduceat(weight, first)
            step = (top + np.log(total)) * total / np.add.reduceat(weight * years, first)
            root += np.where(moving, step, 0)
            moving &= (step > 1e-15 * np.maximum(1, np.abs(root))) | (not started)  # only the first step may go down
            started = True
        with np.errstate(over="ignore", under="ignore"):
            factors[wanted] = np.exp(root)
    return pa.array(factors, mask=~np.isfinite(factors) | (factors == 0))


def loan_effective_cost(t: Tables) -> DataFrame:
    """Each loan's yearly cost: the factor by which money must grow so that the installments just repay the amount requested.

    Installments are summed up by loan and due date first, so a loan brings at
    most one entry per day of the calendar, however many installments it has.
    The factor is null unless the loan has an amount above zero, a grant date,
    and installments that all have an amount above zero and fall due later.
    """
    valid = (F.col("valor_cuota") > 0) & F.col("fecha_venc_cuota").isNotNull()
    by_day = t.cuota_credito_cliente.groupBy(LOAN, "fecha_venc_cuota").agg(
        F.count(F.lit(1)).alias("filas"), F.count(F.when(valid, F.lit(1))).alias("validas"), F.coalesce(F.sum("valor_cuota"), F.lit(0)).alias("monto")
    )
    by_loan = by_day.groupBy(LOAN).agg(
        F.sum("filas").alias("cuotas"),
        F.sum("monto").alias("total"),
        F.sum("validas").alias("validas"),
        F.min("fecha_venc_cuota").alias("primera"),
        F.collect_list(F.struct("fecha_venc_cuota", "monto")).alias("por_dia"),
    )
    loans = t.credito_cliente.select(LOAN, "monto_solicitado", "fecha_otorga_cred").join(by_loan, LOAN, "left")
    solvable = (F.col("monto_solicitado") > 0) & (F.col("validas") == F.col("cuotas")) & (F.col("primera") > F.col("fecha_otorga_cred"))
    due = F.transform("por_dia", lambda x: F.struct(F.datediff(x.fecha_venc_cuota, "fecha_otorga_cred").alias("dias"), x.monto.alias("monto")))
    factor = F.arrow_udf(yearly_factor, "double")(F.when(solvable, F.col("monto_solicitado")), F.when(solvable, due))
    return loans.select(LOAN, F.coalesce("cuotas", F.lit(0)).alias("cuotas"), F.coalesce("total", F.lit(0)).alias("total"), factor.alias("factor_anual"))


def plan_overlap_exposure(t: Tables, last_day: dt.date) -> DataFrame:
    """Loans that were overdue on their own schedule and on their repayment plan at once, up to ``last_day``.

    An installment adds its amount on the day after it falls due and takes it
    back on the day after it is paid. These changes are summed up by loan and
    day; between two changes nothing moves, so the days are never listed.
    """
    until = F.least(F.coalesce("fecha_pago_cuota", F.lit(last_day)), F.lit(last_day))

    def changes(table: DataFrame, own: int) -> DataFrame:
        late = table.where(F.col("fecha_venc_cuota") < until).select(LOAN, "fecha_venc_cuota", F.coalesce("valor_cuota", F.lit(0)).alias("monto"), until.alias("hasta"))

        def change(day: str, sign: int):
            return F.struct(F.date_add(day, 1).alias("dia"), F.lit(sign * own).alias("propias"), F.lit(sign * (1 - own)).alias("convenio"), (F.col("monto") * sign).alias("monto"))

        return late.select(LOAN, F.inline(F.array(change("fecha_venc_cuota", 1), change("hasta", -1))))

    names = ["propias", "convenio", "monto"]
    moves = changes(t.cuota_credito_cliente, 1).unionByName(changes(t.cuota_convenio, 0))
    by_day = moves.groupBy(LOAN, "dia").agg(*[F.sum(c).alias(c) for c in names])
    loan = Window.partitionBy(LOAN).orderBy("dia")
    levels = by_day.select(LOAN, "dia", F.lead("dia").over(loan).alias("siguiente"), *[F.sum(c).over(loan).alias(c) for c in names])
    return levels.where("propias > 0 AND convenio > 0").groupBy(LOAN).agg(
        F.sum(F.datediff("siguiente", "dia")).alias("dias"),
        F.min("dia").alias("primer_dia"),
        F.date_sub(F.max("siguiente"), 1).alias("ultimo_dia"),
        F.max("monto").alias("maximo"),
    )


# Reference SQL (DuckDB, over the input tables as views) for the default parameters: last day 2026-01-10.

LOAN_LEDGER_SQL = """
WITH p AS (
  SELECT nro_solic_credito, nro_cuota, 'cargo' AS tipo, fecha_venc_cuota AS fecha, valor_cuota AS monto, valor_cuota AS signo FROM cuota_credito_cliente
  UNION ALL
  SELECT nro_solic_credito, nro_cuota, 'abono', fecha_pago_cuota, monto_pagado, -monto_pagado FROM cuota_credito_cliente
)
SELECT nro_solic_credito, nro_cuota, tipo, fecha, monto,
       CAST(sum(signo) OVER (PARTITION BY nro_solic_credito ORDER BY fecha, tipo DESC, nro_cuota ROWS UNBOUNDED PRECEDING) AS BIGINT) AS saldo
FROM p WHERE fecha IS NOT NULL AND monto IS NOT NULL
"""

PAYMENT_ALLOCATION_SQL = """
WITH c AS (
  SELECT nro_solic_credito, nro_cuota, fecha_venc_cuota AS fecha, hasta, hasta - valor_cuota AS desde FROM (
    SELECT *, sum(valor_cuota) OVER (PARTITION BY nro_solic_credito ORDER BY fecha_venc_cuota, nro_cuota ROWS UNBOUNDED PRECEDING) AS hasta
    FROM cuota_credito_cliente WHERE fecha_venc_cuota IS NOT NULL AND valor_cuota > 0)
), p AS (
  SELECT nro_solic_credito, nro_cuota, fecha_pago_cuota AS fecha, hasta, hasta - monto_pagado AS desde FROM (
    SELECT *, sum(monto_pagado) OVER (PARTITION BY nro_solic_credito ORDER BY fecha_pago_cuota, nro_cuota ROWS UNBOUNDED PRECEDING) AS hasta
    FROM cuota_credito_cliente WHERE fecha_pago_cuota IS NOT NULL AND monto_pagado > 0)
), cargado AS (SELECT nro_solic_credito, max(hasta) AS total FROM c GROUP BY 1)
SELECT p.nro_solic_credito, p.nro_cuota AS cuota_pago, c.nro_cuota AS cuota_cargo,
       CAST(least(p.hasta, c.hasta) - greatest(p.desde, c.desde) AS BIGINT) AS monto, CAST(p.fecha - c.fecha AS INTEGER) AS dias
FROM p JOIN c ON c.nro_solic_credito = p.nro_solic_credito AND c.desde < p.hasta AND p.desde < c.hasta
UNION ALL
SELECT p.nro_solic_credito, p.nro_cuota, NULL, CAST(p.hasta - greatest(p.desde, coalesce(total, 0)) AS BIGINT), NULL
FROM p LEFT JOIN cargado USING (nro_solic_credito) WHERE p.hasta > coalesce(total, 0)
"""

PLAN_OVERLAP_EXPOSURE_SQL = """
WITH q AS (
  SELECT nro_solic_credito, fecha_venc_cuota, fecha_pago_cuota, valor_cuota, true AS propia FROM cuota_credito_cliente
  UNION ALL
  SELECT nro_solic_credito, fecha_venc_cuota, fecha_pago_cuota, valor_cuota, false FROM cuota_convenio
), d AS (
  SELECT nro_solic_credito, propia, coalesce(valor_cuota, 0) AS monto,
         unnest(range(fecha_venc_cuota + 1, least(coalesce(fecha_pago_cuota, DATE '2026-01-10'), DATE '2026-01-10') + 1, INTERVAL 1 DAY)) AS dia
  FROM q WHERE nro_solic_credito IN (SELECT nro_solic_credito FROM cuota_convenio)
), x AS (
  SELECT nro_solic_credito, dia, sum(monto) AS monto FROM d GROUP BY ALL HAVING bool_or(propia) AND NOT bool_and(propia)
)
SELECT nro_solic_credito, count(*) AS dias, CAST(min(dia) AS DATE) AS primer_dia, CAST(max(dia) AS DATE) AS ultimo_dia, CAST(max(monto) AS BIGINT) AS maximo
FROM x GROUP BY 1
"""
