"""Data-quality checks over the lending tables.

Each check returns only the offending rows, with the reason, so it can run on
whole tables as part of a load and feed a quarantine or a report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendflow.functions.runcheck import check_is_wrong, expected_check
from lendflow.operators.running import CROWDED_ROWS, with_running
from lendflow.sources.tables import Tables


def installment_integrity(t: Tables) -> DataFrame:
    """Loans with installments of an unknown loan, no installments, numbering gaps or a count mismatch."""
    per_loan = t.cuota_credito_cliente.groupBy("nro_solic_credito").agg(
        F.count(F.lit(1)).alias("cuotas"),
        F.min("nro_cuota").alias("minima"),
        F.max("nro_cuota").alias("maxima"),
    )
    loans = t.credito_cliente.select(
        "nro_solic_credito", F.col("total_cuotas_credito").alias("planificadas"), F.lit(True).alias("__known")
    )
    both = loans.join(per_loan, "nro_solic_credito", "full_outer")
    cuotas = F.coalesce(F.col("cuotas"), F.lit(0)).cast("bigint")
    huecos = F.when(F.col("cuotas").isNull(), F.lit(0)).otherwise(
        F.col("maxima").cast("bigint") - F.col("minima").cast("bigint") + 1 - F.col("cuotas")
    )
    problema = (
        F.when(F.col("__known").isNull(), F.lit("no_loan"))
        .when(F.col("cuotas").isNull(), F.lit("no_installments"))
        .when(huecos > 0, F.lit("gaps"))
        .when(F.col("planificadas").isNotNull() & (cuotas != F.col("planificadas")), F.lit("count_mismatch"))
    )
    return both.select(
        "nro_solic_credito",
        cuotas.alias("cuotas"),
        F.col("minima").cast("int"),
        F.col("maxima").cast("int"),
        huecos.cast("bigint").alias("huecos"),
        F.col("planificadas").cast("int"),
        problema.alias("problema"),
    ).where(F.col("problema").isNotNull())


def orphan_loans(t: Tables) -> DataFrame:
    """Loans whose borrower or product is missing from its table (a NULL never matches)."""
    customers = t.cliente.select("nro_cliente").distinct().withColumn("__c", F.lit(True))
    products = t.credito.select("cod_credito").distinct().withColumn("__p", F.lit(True))
    rows = t.credito_cliente.select("nro_solic_credito", "nro_cliente", "cod_credito")
    joined = rows.join(customers, "nro_cliente", "left").join(t.dimension("credito", products), "cod_credito", "left")
    return joined.select(
        "nro_solic_credito",
        "nro_cliente",
        "cod_credito",
        F.col("__c").isNull().alias("falta_cliente"),
        F.col("__p").isNull().alias("falta_producto"),
    ).where(F.col("falta_cliente") | F.col("falta_producto"))


def shared_run_customers(t: Tables) -> DataFrame:
    """RUN numbers held by more than one customer, with their ids ascending."""
    customers = t.cliente.where(F.col("numrun").isNotNull())
    shared = customers.groupBy("numrun").agg(F.count(F.lit(1)).alias("clientes")).where(F.col("clientes") >= 2)
    return (
        customers.join(shared, "numrun")
        .groupBy("numrun", "clientes")
        .agg(F.sort_array(F.collect_list("nro_cliente")).alias("ids"))
    )


def payment_consistency(t: Tables) -> DataFrame:
    """Installments whose payment columns contradict each other; the first problem found is reported."""
    c = F.col
    problema = (
        F.when(c("fecha_pago_cuota").isNotNull() & c("monto_pagado").isNull(), F.lit("paid_without_amount"))
        .when(c("monto_pagado").isNotNull() & c("fecha_pago_cuota").isNull(), F.lit("amount_without_date"))
        .when(
            c("valor_cuota").isNotNull()
            & c("monto_pagado").isNotNull()
            & c("saldo_por_pagar").isNotNull()
            & (c("saldo_por_pagar") != c("valor_cuota") - c("monto_pagado")),
            F.lit("balance_mismatch"),
        )
        .when(c("monto_pagado") > c("valor_cuota"), F.lit("overpaid"))
    )
    return t.cuota_credito_cliente.select("nro_solic_credito", "nro_cuota", problema.alias("problema")).where(
        F.col("problema").isNotNull()
    )


def run_check_validation(t: Tables) -> DataFrame:
    """Customers and employees whose stored RUN check character does not match their RUN number."""
    customers = t.cliente.select(
        F.lit("cliente").alias("origen"),
        F.col("nro_cliente").alias("id"),
        "numrun",
        F.col("dvrun").alias("dv_guardado"),
    )
    employees = t.empleado.select(
        F.lit("empleado").alias("origen"),
        F.col("id_emp").alias("id"),
        F.col("numrun_emp").alias("numrun"),
        F.col("dvrun_emp").alias("dv_guardado"),
    )
    rows = customers.unionByName(employees)
    return rows.select("*", expected_check(F.col("numrun")).alias("dv_esperado")).where(
        check_is_wrong(F.col("numrun"), F.col("dv_guardado"))
    )


def _late_rows(feed: DataFrame, name: str) -> DataFrame:
    """Rows of one feed stamped earlier than some row before them in arrival order.

    Files arrive in order of modification time, then name, and rows in their
    order within the file. The latest stamp seen before each row is the greater
    of the running maximum within its block of the file and the maximum of all
    earlier blocks (one row per block), so no step gathers the whole feed in one
    task.
    """
    block = ["_metadata.file_modification_time", "_metadata.file_path", "_metadata.file_block_start"]
    positioned = feed.select("id_solicitud", "recibida_en", F.struct(*block).alias("__block"), F.col("_metadata.row_index").alias("posicion"))
    before = positioned.groupBy("__block").agg(F.max("recibida_en").alias("__latest")).select(
        "__block", F.max("__latest").over(Window.orderBy("__block").rowsBetween(Window.unboundedPreceding, -1)).alias("__earlier")
    )
    within = Window.partitionBy("__block").orderBy("posicion").rowsBetween(Window.unboundedPreceding, -1)
    rows = positioned.withColumn("__within", F.max("recibida_en").over(within)).join(before, "__block")
    latest_before = F.greatest(F.col("__within"), F.col("__earlier"))
    return rows.select(
        F.lit(name).alias("feed"),
        "id_solicitud",
        F.element_at(F.split("__block.file_path", "/"), -1).alias("archivo"),
        "posicion",
        "recibida_en",
        latest_before.alias("ultima_previa"),
        (latest_before.cast("long") - F.col("recibida_en").cast("long")).alias("atraso_segundos"),
    ).where(F.col("recibida_en") < latest_before)


def late_arrivals(t: Tables) -> DataFrame:
    """Requests of both feeds that arrived behind requests stamped later, and by how much."""
    return _late_rows(t.solicitud_postergacion, "postergacion").unionByName(_late_rows(t.solicitud_puntos, "puntos"))


def _deliveries(t: Tables) -> DataFrame:
    """The delivery log with the feed and request that each delivery names; a delivery that names none drops out."""
    named = F.array(F.struct(F.lit("postergacion").alias("feed"), F.col("id_postergacion").alias("id_solicitud")), F.struct(F.lit("puntos").alias("feed"), F.col("id_puntos").alias("id_solicitud")))
    return t.entrega_solicitud.select("id_entrega", "entregada_en", F.inline(named)).where("id_solicitud IS NOT NULL")


def _feed_rows(t: Tables) -> DataFrame:
    feeds = {"postergacion": t.solicitud_postergacion, "puntos": t.solicitud_puntos}
    first, second = [feed.select(F.lit(name).alias("feed"), "id_solicitud", "recibida_en") for name, feed in feeds.items()]
    return first.unionByName(second)


def delivery_reconciliation(t: Tables) -> DataFrame:
    """Requests whose deliveries and rows in their feed differ in number: lost on the way, never logged, or miscounted."""
    logged = _deliveries(t).select("feed", "id_solicitud", F.lit(1).alias("entrega"), F.lit(0).alias("fila"))
    stored = _feed_rows(t).select("feed", "id_solicitud", F.lit(0).alias("entrega"), F.lit(1).alias("fila"))
    counts = logged.unionByName(stored).groupBy("feed", "id_solicitud").agg(F.sum("entrega").alias("entregas"), F.sum("fila").alias("filas"))
    problem = F.when(F.col("filas") == 0, "lost").when(F.col("entregas") == 0, "unlogged").otherwise("count_mismatch")
    return counts.where("entregas <> filas").withColumn("problema", problem)


def delivery_order_delay(t: Tables, crowded: int = CROWDED_ROWS) -> DataFrame:
    """Deliveries that came after a delivery of the same feed stamped later, with that stamp and the seconds between the two.

    Unlike the order of files, the delivery log says what really came first.
    Deliveries of one instant follow their ids. The latest stamp so far is carried
    from hour to hour, so a feed's history is spread over many tasks.
    """
    stamps = _feed_rows(t).groupBy("feed", "id_solicitud").agg(F.min("recibida_en").alias("recibida_en"))
    delivered = _deliveries(t).join(stamps, ["feed", "id_solicitud"])
    order = [F.col("entregada_en"), F.col("id_entrega")]
    followed = with_running(delivered, ["feed"], F.date_trunc("hour", "entregada_en"), order, {"ultima_previa": (F.max, F.col("recibida_en"))}, least=crowded)
    delay = F.unix_micros("ultima_previa") - F.unix_micros("recibida_en")
    return followed.where(delay > 0).select("feed", "id_entrega", "id_solicitud", "entregada_en", "recibida_en", "ultima_previa", (delay / 1e6).alias("atraso_segundos"))


# Reference SQL (DuckDB, over the input tables as views).

_DELIVERIES = """
d AS (
  SELECT 'postergacion' AS feed, id_postergacion AS id_solicitud, id_entrega, entregada_en FROM entrega_solicitud WHERE id_postergacion IS NOT NULL
  UNION ALL SELECT 'puntos', id_puntos, id_entrega, entregada_en FROM entrega_solicitud WHERE id_puntos IS NOT NULL
), f AS (
  SELECT 'postergacion' AS feed, id_solicitud, recibida_en FROM solicitud_postergacion
  UNION ALL SELECT 'puntos', id_solicitud, recibida_en FROM solicitud_puntos
)"""

DELIVERY_RECONCILIATION_SQL = "WITH " + _DELIVERIES + """,
e AS (SELECT feed, id_solicitud, count(*) AS n FROM d GROUP BY ALL), r AS (SELECT feed, id_solicitud, count(*) AS n FROM f GROUP BY ALL)
SELECT feed, id_solicitud, coalesce(e.n, 0) AS entregas, coalesce(r.n, 0) AS filas,
       CASE WHEN r.n IS NULL THEN 'lost' WHEN e.n IS NULL THEN 'unlogged' ELSE 'count_mismatch' END AS problema
FROM e FULL JOIN r USING (feed, id_solicitud) WHERE coalesce(e.n, 0) <> coalesce(r.n, 0)
"""

DELIVERY_ORDER_DELAY_SQL = "WITH " + _DELIVERIES + """,
s AS (SELECT feed, id_solicitud, min(recibida_en) AS recibida_en FROM f GROUP BY ALL),
x AS (
  SELECT feed, id_entrega, id_solicitud, entregada_en, recibida_en,
         max(recibida_en) OVER (PARTITION BY feed ORDER BY entregada_en, id_entrega ROWS UNBOUNDED PRECEDING) AS ultima_previa
  FROM d JOIN s USING (feed, id_solicitud)
)
SELECT *, (epoch_us(ultima_previa) - epoch_us(recibida_en)) / 1e6 AS atraso_segundos FROM x WHERE recibida_en < ultima_previa
"""

INSTALLMENT_INTEGRITY_SQL = """
WITH q AS (SELECT nro_solic_credito, count(*) AS cuotas, min(nro_cuota) AS minima, max(nro_cuota) AS maxima
           FROM cuota_credito_cliente GROUP BY 1),
b AS (
  SELECT coalesce(l.nro_solic_credito, q.nro_solic_credito) AS nro_solic_credito, CAST(coalesce(q.cuotas, 0) AS BIGINT) AS cuotas,
         q.minima, q.maxima, CAST(coalesce(q.maxima - q.minima + 1 - q.cuotas, 0) AS BIGINT) AS huecos,
         l.total_cuotas_credito AS planificadas, l.nro_solic_credito IS NOT NULL AS known
  FROM credito_cliente l FULL OUTER JOIN q ON q.nro_solic_credito = l.nro_solic_credito
)
SELECT nro_solic_credito, cuotas, minima, maxima, huecos, planificadas,
       CASE WHEN NOT known THEN 'no_loan' WHEN cuotas = 0 THEN 'no_installments' WHEN huecos > 0 THEN 'gaps'
            WHEN planificadas IS NOT NULL AND cuotas <> planificadas THEN 'count_mismatch' END AS problema
FROM b WHERE problema IS NOT NULL
"""

ORPHAN_LOANS_SQL = """
SELECT l.nro_solic_credito, l.nro_cliente, l.cod_credito,
       NOT EXISTS (SELECT 1 FROM cliente c WHERE c.nro_cliente = l.nro_cliente) AS falta_cliente,
       NOT EXISTS (SELECT 1 FROM credito p WHERE p.cod_credito = l.cod_credito) AS falta_producto
FROM credito_cliente l WHERE falta_cliente OR falta_producto
"""

SHARED_RUN_CUSTOMERS_SQL = """
SELECT numrun, count(*) AS clientes, list_sort(list(nro_cliente)) AS ids
FROM cliente WHERE numrun IS NOT NULL GROUP BY 1 HAVING count(*) >= 2
"""

PAYMENT_CONSISTENCY_SQL = """
SELECT nro_solic_credito, nro_cuota,
       CASE WHEN fecha_pago_cuota IS NOT NULL AND monto_pagado IS NULL THEN 'paid_without_amount'
            WHEN monto_pagado IS NOT NULL AND fecha_pago_cuota IS NULL THEN 'amount_without_date'
            WHEN saldo_por_pagar <> valor_cuota - monto_pagado THEN 'balance_mismatch'
            WHEN monto_pagado > valor_cuota THEN 'overpaid' END AS problema
FROM cuota_credito_cliente WHERE problema IS NOT NULL
"""
