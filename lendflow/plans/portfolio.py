"""Portfolio reports over loans and installments.

All of these are grouped aggregates. Spark computes each as a map-side
partial aggregate followed by a shuffle of one row per group and task, so the
busy credit line and the busy customer never concentrate raw rows in one task.
Where a report needs the product class, the installments are joined to the
loan table on its unique key (adaptive execution splits the busy loan's
partition) and to the small product catalog by broadcast.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendflow.functions.money import credit_class
from lendflow.functions.text import digits, spaced_name
from lendflow.sources.tables import Tables

UNKNOWN = "unknown"


def _zero_sum(col: str):
    return F.coalesce(F.sum(col), F.lit(0)).cast("bigint")


def installment_class(t: Tables, installments: DataFrame | None = None) -> DataFrame:
    """Installments with the class of their loan's product; 'unknown' when the loan or product is missing."""
    installments = t.cuota_credito_cliente if installments is None else installments
    products = t.dimension("credito", t.credito.select("cod_credito", credit_class(F.col("nombre_credito")).alias("__clase")))
    loans = t.credito_cliente.select("nro_solic_credito", "cod_credito").join(products, "cod_credito", "left")
    joined = installments.join(loans.select("nro_solic_credito", "__clase"), "nro_solic_credito", "left")
    return joined.withColumn("clase", F.coalesce(F.col("__clase"), F.lit(UNKNOWN))).drop("__clase")


def monthly_due_totals(t: Tables) -> DataFrame:
    rows = t.cuota_credito_cliente
    return rows.groupBy(F.trunc("fecha_venc_cuota", "month").alias("mes")).agg(
        F.count(F.lit(1)).alias("cuotas"),
        _zero_sum("valor_cuota").alias("vencido"),
        _zero_sum("monto_pagado").alias("pagado"),
        F.count(F.when(F.col("fecha_pago_cuota").isNull(), F.lit(1))).alias("pendientes"),
    )


def aging_bucket(days):
    return (
        F.when(days <= 30, F.lit("1-30"))
        .when(days <= 60, F.lit("31-60"))
        .when(days <= 90, F.lit("61-90"))
        .otherwise(F.lit("90+"))
    )


def loan_class(t: Tables) -> DataFrame:
    """(nro_solic_credito, clase) for every loan; 'unknown' when the product is missing."""
    products = t.dimension("credito", t.credito.select("cod_credito", credit_class(F.col("nombre_credito")).alias("__clase")))
    return t.credito_cliente.select("nro_solic_credito", "cod_credito").join(products, "cod_credito", "left").select(
        "nro_solic_credito", F.coalesce(F.col("__clase"), F.lit(UNKNOWN)).alias("clase")
    )


def _with_loan_class(t: Tables, per_loan: DataFrame) -> DataFrame:
    """Per-loan partial results with the loan's class ('unknown' for loans missing from the loan table)."""
    joined = per_loan.join(loan_class(t), "nro_solic_credito", "left")
    return joined.withColumn("clase", F.coalesce(F.col("clase"), F.lit(UNKNOWN)))


def overdue_aging(t: Tables, cutoff: dt.date) -> DataFrame:
    """Unpaid installments past due at ``cutoff``, by product class and aging bucket.

    Overdue installments are first summed per loan and bucket (combined
    map-side), then classed through the loan table, so the join sees one row
    per loan and bucket instead of every installment.
    """
    overdue = t.cuota_credito_cliente.where(
        F.col("fecha_pago_cuota").isNull() & (F.col("fecha_venc_cuota") < F.lit(cutoff))
    )
    days = F.datediff(F.lit(cutoff), F.col("fecha_venc_cuota"))
    per_loan = overdue.groupBy("nro_solic_credito", aging_bucket(days).alias("tramo")).agg(
        F.count(F.lit(1)).alias("__cuotas"), F.sum("valor_cuota").alias("__monto")
    )
    return _with_loan_class(t, per_loan).groupBy("clase", "tramo").agg(
        F.sum("__cuotas").cast("bigint").alias("cuotas"),
        F.coalesce(F.sum("__monto"), F.lit(0)).cast("bigint").alias("monto"),
        F.count(F.lit(1)).cast("bigint").alias("creditos"),
    )


def portfolio_by_product_year(t: Tables) -> DataFrame:
    loans = t.credito_cliente.join(t.dimension("credito"), "cod_credito", "left")
    return loans.groupBy("nombre_credito", F.year("fecha_solic_cred").cast("int").alias("anio")).agg(
        F.count(F.lit(1)).alias("creditos"),
        _zero_sum("monto_solicitado").alias("monto"),
        F.countDistinct("nro_cliente").alias("clientes"),
    )


def loan_open_balance(t: Tables) -> DataFrame:
    """Per loan: billed, paid and still open (unpaid amounts plus balances left on paid rows)."""
    rows = t.cuota_credito_cliente
    open_part = F.when(F.col("fecha_pago_cuota").isNull(), F.col("valor_cuota")).otherwise(F.col("saldo_por_pagar"))
    return rows.groupBy("nro_solic_credito").agg(
        F.count(F.lit(1)).alias("cuotas"),
        _zero_sum("valor_cuota").alias("facturado"),
        _zero_sum("monto_pagado").alias("pagado"),
        F.coalesce(F.sum(open_part), F.lit(0)).cast("bigint").alias("abierto"),
    )


def customer_credit_rollup(t: Tables) -> DataFrame:
    """Per customer: loans, amount requested, installments, due, paid and pending amounts.

    Installments are first reduced to one row per loan, then loans to one row
    per customer, so no join sees raw installment rows.
    """
    per_loan = t.cuota_credito_cliente.groupBy("nro_solic_credito").agg(
        F.count(F.lit(1)).alias("__cuotas"),
        F.sum("valor_cuota").alias("__vencido"),
        F.sum("monto_pagado").alias("__pagado"),
        F.sum(F.when(F.col("fecha_pago_cuota").isNull(), F.col("valor_cuota"))).alias("__pendiente"),
    )
    loans = t.credito_cliente.select("nro_solic_credito", "nro_cliente", "monto_solicitado").join(
        per_loan, "nro_solic_credito", "left"
    )
    per_customer = loans.groupBy("nro_cliente").agg(
        F.count(F.lit(1)).alias("creditos"),
        F.sum("monto_solicitado").alias("monto_solicitado"),
        F.sum("__cuotas").alias("cuotas"),
        F.sum("__vencido").alias("vencido"),
        F.sum("__pagado").alias("pagado"),
        F.sum("__pendiente").alias("pendiente"),
    )
    out = t.cliente.select("nro_cliente").join(per_customer, "nro_cliente", "left")
    return out.select(
        "nro_cliente",
        *[
            F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
            for c in ["creditos", "monto_solicitado", "cuotas", "vencido", "pagado", "pendiente"]
        ],
    )


def top_borrowers(t: Tables, year: int, k: int) -> DataFrame:
    """The ``k`` customers with the largest total requested in ``year``; a top-k report.

    Totals are aggregated per customer first; the ranking then runs over one
    row per customer and Spark keeps only ``k`` rows per partition before the
    final sort (a top-k, not a global sort of all customers).
    """
    start, end = dt.date(year, 1, 1), dt.date(year + 1, 1, 1)
    sums = (
        t.credito_cliente.where((F.col("fecha_solic_cred") >= F.lit(start)) & (F.col("fecha_solic_cred") < F.lit(end)))
        .where(F.col("monto_solicitado").isNotNull())
        .groupBy("nro_cliente")
        .agg(F.sum("monto_solicitado").cast("bigint").alias("total"))
    )
    known = sums.join(t.cliente.select("nro_cliente"), "nro_cliente", "left_semi").where(F.col("total") != 0)
    top = known.orderBy(F.col("total").desc(), F.col("nro_cliente").asc()).limit(k)
    ranked = top.withColumn("rango", F.row_number().over(Window.orderBy(F.col("total").desc(), F.col("nro_cliente").asc())))
    return ranked.select(F.col("rango").cast("int"), "nro_cliente", "total")


def payment_method_mix(t: Tables) -> DataFrame:
    paid = t.cuota_credito_cliente.where(F.col("fecha_pago_cuota").isNotNull())
    grouped = paid.groupBy("cod_forma_pago", F.year("fecha_pago_cuota").cast("int").alias("anio")).agg(
        F.count(F.lit(1)).alias("cuotas"), _zero_sum("monto_pagado").alias("pagado")
    )
    per_year = Window.partitionBy("anio")
    return grouped.select(
        "cod_forma_pago", "anio", "cuotas", "pagado", (F.col("cuotas") / F.sum("cuotas").over(per_year)).alias("participacion")
    )


def late_payment_rate(t: Tables) -> DataFrame:
    """Share of paid installments paid after their due date, per product class and due year.

    Counts are taken per loan and year first (map-side), then classed through
    the loan table and summed.
    """
    paid = t.cuota_credito_cliente.where(F.col("fecha_pago_cuota").isNotNull() & F.col("fecha_venc_cuota").isNotNull())
    late = F.col("fecha_pago_cuota") > F.col("fecha_venc_cuota")
    per_loan = paid.groupBy("nro_solic_credito", F.year("fecha_venc_cuota").cast("int").alias("anio")).agg(
        F.count(F.lit(1)).alias("__paid"),
        F.count(F.when(late, F.lit(1))).alias("__late"),
        F.sum(F.when(late, F.datediff("fecha_pago_cuota", "fecha_venc_cuota"))).alias("__days"),
    )
    grouped = _with_loan_class(t, per_loan).groupBy("clase", "anio").agg(
        F.sum("__paid").cast("bigint").alias("pagadas"),
        F.sum("__late").cast("bigint").alias("tardias"),
        F.sum("__days").alias("__days"),
    )
    return grouped.select(
        "clase",
        "anio",
        "pagadas",
        "tardias",
        (F.col("tardias") / F.col("pagadas")).alias("tasa"),
        F.when(F.col("tardias") > 0, F.col("__days") / F.col("tardias")).alias("atraso_medio"),
    )


def repeat_borrower_share(t: Tables) -> DataFrame:
    counts = t.credito_cliente.where(F.col("nro_cliente").isNotNull()).groupBy("nro_cliente").agg(
        F.count(F.lit(1)).alias("creditos")
    )
    customers = t.cliente.select("nro_cliente", "cod_tipo_cliente").join(
        t.dimension("tipo_cliente"), "cod_tipo_cliente", "left"
    )
    rows = customers.join(counts, "nro_cliente", "left")
    n = F.coalesce(F.col("creditos"), F.lit(0))
    return rows.groupBy(F.col("nombre_tipo_cliente").alias("tipo_cliente")).agg(
        F.count(F.lit(1)).alias("clientes"),
        F.count(F.when(n > 1, F.lit(1))).alias("recurrentes"),
        F.count(F.when(n == 0, F.lit(1))).alias("sin_credito"),
        (F.count(F.when(n > 1, F.lit(1))) / F.count(F.lit(1))).alias("participacion"),
    )


def next_due_installment(t: Tables) -> DataFrame:
    """Per loan with unpaid installments, the unpaid one with the lowest number.

    A grouped ``min`` over (number, due date, amount) is combined map-side, so
    the busy credit line is reduced before the shuffle instead of being sorted
    in one task as a window would.
    """
    unpaid = t.cuota_credito_cliente.where(F.col("fecha_pago_cuota").isNull())
    first = unpaid.groupBy("nro_solic_credito").agg(
        F.min(F.struct("nro_cuota", "fecha_venc_cuota", "valor_cuota")).alias("__first"),
        F.count(F.lit(1)).alias("pendientes"),
    )
    return first.select(
        "nro_solic_credito",
        F.col("__first.nro_cuota").alias("nro_cuota"),
        F.col("__first.fecha_venc_cuota").alias("fecha_venc_cuota"),
        F.col("__first.valor_cuota").alias("valor_cuota"),
        "pendientes",
    )


def due_soon_notice(t: Tables, start: dt.date, days: int) -> DataFrame:
    """Unpaid installments due in [start, start + days), with the borrower's RUN and name."""
    end = start + dt.timedelta(days=days)
    due = t.cuota_credito_cliente.where(
        F.col("fecha_pago_cuota").isNull()
        & (F.col("fecha_venc_cuota") >= F.lit(start))
        & (F.col("fecha_venc_cuota") < F.lit(end))
    )
    loans = t.credito_cliente.select("nro_solic_credito", "nro_cliente")
    customers = t.cliente.select(
        "nro_cliente",
        F.concat_ws("", digits(F.col("numrun")), F.lit("-"), F.col("dvrun")).alias("run_cliente"),
        spaced_name(F.col("pnombre"), F.col("appaterno"), F.col("apmaterno")).alias("nombre_cliente"),
    )
    return due.join(loans, "nro_solic_credito", "inner").join(customers, "nro_cliente", "inner").select(
        "nro_solic_credito", "nro_cuota", "fecha_venc_cuota", "valor_cuota", "nro_cliente", "run_cliente", "nombre_cliente"
    )


def approx_distinct_borrowers(t: Tables, relative_error: float = 0.01) -> DataFrame:
    """Distinct borrowers per application month, estimated with HyperLogLog++ (mergeable across tasks)."""
    loans = t.credito_cliente.where(F.col("fecha_solic_cred").isNotNull())
    return loans.groupBy(F.trunc("fecha_solic_cred", "month").alias("mes")).agg(
        F.approx_count_distinct("nro_cliente", rsd=relative_error).alias("prestatarios")
    )


def approx_amount_quantiles(t: Tables, accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile of requested amounts per class, from mergeable quantile sketches."""
    products = t.dimension("credito", t.credito.select("cod_credito", credit_class(F.col("nombre_credito")).alias("__clase")))
    loans = t.credito_cliente.where(F.col("monto_solicitado").isNotNull()).join(products, "cod_credito", "left")
    clase = F.coalesce(F.col("__clase"), F.lit(UNKNOWN))
    q = F.percentile_approx("monto_solicitado", [0.5, 0.9, 0.99], accuracy)
    grouped = loans.groupBy(clase.alias("clase")).agg(F.count(F.lit(1)).alias("n"), q.alias("__q"))
    return grouped.select(
        "clase",
        "n",
        F.col("__q")[0].cast("bigint").alias("p50"),
        F.col("__q")[1].cast("bigint").alias("p90"),
        F.col("__q")[2].cast("bigint").alias("p99"),
    )


def installment_sample_audit(t: Tables, fraction: float, seed: int) -> DataFrame:
    """A reproducible Bernoulli sample of installments with their product class.

    Each row is kept when a hash of its key and the seed falls under the
    fraction, so the sample does not depend on partitioning or file order.
    """
    key_hash = F.xxhash64(F.col("nro_solic_credito"), F.col("nro_cuota"), F.lit(seed))
    uniform = (F.pmod(key_hash, F.lit(1 << 53)).cast("double")) / float(1 << 53)
    sampled = t.cuota_credito_cliente.where(uniform < F.lit(fraction))
    rows = installment_class(t, sampled)
    return rows.select("nro_solic_credito", "nro_cuota", "clase", "fecha_venc_cuota", "valor_cuota")


# Reference SQL (DuckDB, over the input tables as views) for the default
# parameters: cut-off 2026-01-31, 30-day notice window, top 100 of 2025.

_INSTALLMENT_CLASS = """
cls AS (
  SELECT l.nro_solic_credito,
         CASE WHEN c.nombre_credito LIKE '%Hipotecario%' THEN 'mortgage' WHEN c.nombre_credito LIKE '%Consumo%' THEN 'consumer'
              WHEN c.nombre_credito LIKE '%Automotriz%' THEN 'auto' WHEN c.cod_credito IS NOT NULL THEN 'other' END AS clase
  FROM credito_cliente l LEFT JOIN credito c ON c.cod_credito = l.cod_credito
)"""

MONTHLY_DUE_TOTALS_SQL = """
SELECT CAST(date_trunc('month', fecha_venc_cuota) AS DATE) AS mes, count(*) AS cuotas,
       CAST(coalesce(sum(valor_cuota), 0) AS BIGINT) AS vencido, CAST(coalesce(sum(monto_pagado), 0) AS BIGINT) AS pagado,
       count(*) FILTER (WHERE fecha_pago_cuota IS NULL) AS pendientes
FROM cuota_credito_cliente GROUP BY 1
"""

OVERDUE_AGING_SQL = "WITH " + _INSTALLMENT_CLASS + """
SELECT coalesce(cls.clase, 'unknown') AS clase,
       CASE WHEN DATE '2026-01-31' - q.fecha_venc_cuota <= 30 THEN '1-30' WHEN DATE '2026-01-31' - q.fecha_venc_cuota <= 60 THEN '31-60'
            WHEN DATE '2026-01-31' - q.fecha_venc_cuota <= 90 THEN '61-90' ELSE '90+' END AS tramo,
       count(*) AS cuotas, CAST(coalesce(sum(q.valor_cuota), 0) AS BIGINT) AS monto, count(DISTINCT q.nro_solic_credito) AS creditos
FROM cuota_credito_cliente q LEFT JOIN cls USING (nro_solic_credito)
WHERE q.fecha_pago_cuota IS NULL AND q.fecha_venc_cuota < DATE '2026-01-31'
GROUP BY ALL
"""

PORTFOLIO_BY_PRODUCT_YEAR_SQL = """
SELECT c.nombre_credito, CAST(year(l.fecha_solic_cred) AS INTEGER) AS anio, count(*) AS creditos,
       CAST(coalesce(sum(l.monto_solicitado), 0) AS BIGINT) AS monto, count(DISTINCT l.nro_cliente) AS clientes
FROM credito_cliente l LEFT JOIN credito c ON c.cod_credito = l.cod_credito GROUP BY ALL
"""

LOAN_OPEN_BALANCE_SQL = """
SELECT nro_solic_credito, count(*) AS cuotas, CAST(coalesce(sum(valor_cuota), 0) AS BIGINT) AS facturado,
       CAST(coalesce(sum(monto_pagado), 0) AS BIGINT) AS pagado,
       CAST(coalesce(sum(CASE WHEN fecha_pago_cuota IS NULL THEN valor_cuota ELSE saldo_por_pagar END), 0) AS BIGINT) AS abierto
FROM cuota_credito_cliente GROUP BY 1
"""

CUSTOMER_CREDIT_ROLLUP_SQL = """
WITH loans AS (
  SELECT l.nro_cliente, count(*) AS creditos, sum(l.monto_solicitado) AS monto_solicitado FROM credito_cliente l GROUP BY 1
), inst AS (
  SELECT l.nro_cliente, count(*) AS cuotas, sum(q.valor_cuota) AS vencido, sum(q.monto_pagado) AS pagado,
         sum(CASE WHEN q.fecha_pago_cuota IS NULL THEN q.valor_cuota END) AS pendiente
  FROM cuota_credito_cliente q JOIN credito_cliente l USING (nro_solic_credito) GROUP BY 1
)
SELECT c.nro_cliente, CAST(coalesce(l.creditos, 0) AS BIGINT), CAST(coalesce(l.monto_solicitado, 0) AS BIGINT),
       CAST(coalesce(i.cuotas, 0) AS BIGINT), CAST(coalesce(i.vencido, 0) AS BIGINT), CAST(coalesce(i.pagado, 0) AS BIGINT),
       CAST(coalesce(i.pendiente, 0) AS BIGINT)
FROM cliente c LEFT JOIN loans l USING (nro_cliente) LEFT JOIN inst i USING (nro_cliente)
"""

TOP_BORROWERS_SQL = """
WITH t AS (
  SELECT l.nro_cliente, CAST(sum(l.monto_solicitado) AS BIGINT) AS total
  FROM credito_cliente l JOIN cliente c USING (nro_cliente)
  WHERE year(l.fecha_solic_cred) = 2025 GROUP BY 1
)
SELECT CAST(row_number() OVER (ORDER BY total DESC, nro_cliente) AS INTEGER) AS rango, nro_cliente, total
FROM t WHERE total IS NOT NULL AND total <> 0
QUALIFY rango <= 100
"""

PAYMENT_METHOD_MIX_SQL = """
WITH g AS (
  SELECT cod_forma_pago, CAST(year(fecha_pago_cuota) AS INTEGER) AS anio, count(*) AS cuotas,
         CAST(coalesce(sum(monto_pagado), 0) AS BIGINT) AS pagado
  FROM cuota_credito_cliente WHERE fecha_pago_cuota IS NOT NULL GROUP BY ALL
)
SELECT *, cuotas / sum(cuotas) OVER (PARTITION BY anio) AS participacion FROM g
"""

LATE_PAYMENT_RATE_SQL = "WITH " + _INSTALLMENT_CLASS + """
SELECT coalesce(cls.clase, 'unknown') AS clase, CAST(year(q.fecha_venc_cuota) AS INTEGER) AS anio, count(*) AS pagadas,
       count(*) FILTER (WHERE q.fecha_pago_cuota > q.fecha_venc_cuota) AS tardias,
       count(*) FILTER (WHERE q.fecha_pago_cuota > q.fecha_venc_cuota) / count(*) AS tasa,
       avg(CASE WHEN q.fecha_pago_cuota > q.fecha_venc_cuota THEN q.fecha_pago_cuota - q.fecha_venc_cuota END) AS atraso_medio
FROM cuota_credito_cliente q LEFT JOIN cls USING (nro_solic_credito)
WHERE q.fecha_pago_cuota IS NOT NULL AND q.fecha_venc_cuota IS NOT NULL
GROUP BY ALL
"""

REPEAT_BORROWER_SHARE_SQL = """
WITH n AS (SELECT nro_cliente, count(*) AS creditos FROM credito_cliente GROUP BY 1)
SELECT t.nombre_tipo_cliente AS tipo_cliente, count(*) AS clientes,
       count(*) FILTER (WHERE coalesce(n.creditos, 0) > 1) AS recurrentes,
       count(*) FILTER (WHERE coalesce(n.creditos, 0) = 0) AS sin_credito,
       count(*) FILTER (WHERE coalesce(n.creditos, 0) > 1) / count(*) AS participacion
FROM cliente c LEFT JOIN tipo_cliente t ON t.cod_tipo_cliente = c.cod_tipo_cliente LEFT JOIN n USING (nro_cliente)
GROUP BY 1
"""

NEXT_DUE_INSTALLMENT_SQL = """
SELECT nro_solic_credito, nro_cuota, fecha_venc_cuota, valor_cuota, pendientes FROM (
  SELECT *, count(*) OVER (PARTITION BY nro_solic_credito) AS pendientes,
         row_number() OVER (PARTITION BY nro_solic_credito ORDER BY nro_cuota, fecha_venc_cuota, valor_cuota) AS k
  FROM cuota_credito_cliente WHERE fecha_pago_cuota IS NULL
) WHERE k = 1
"""

DUE_SOON_NOTICE_SQL = """
SELECT q.nro_solic_credito, q.nro_cuota, q.fecha_venc_cuota, q.valor_cuota, c.nro_cliente,
       concat_ws('', CAST(c.numrun AS VARCHAR), '-', c.dvrun) AS run_cliente,
       concat_ws('', nullif(c.pnombre, ''), ' ', nullif(c.appaterno, ''), ' ', nullif(c.apmaterno, '')) AS nombre_cliente
FROM cuota_credito_cliente q JOIN credito_cliente l USING (nro_solic_credito) JOIN cliente c ON c.nro_cliente = l.nro_cliente
WHERE q.fecha_pago_cuota IS NULL AND q.fecha_venc_cuota >= DATE '2026-01-31' AND q.fecha_venc_cuota < DATE '2026-03-02'
"""
