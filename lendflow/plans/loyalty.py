"""Loyalty points ("pesos TODOSUMA") from last year's loans.

For each processed customer: the total amount requested in the calendar year
before the process date, its whole 100,000-peso units, and points of
``units * (base + bonus)``, where only independent workers get a bonus that
depends on the tier of the total. Results are upserted into the loyalty table
by customer id, so a rerun leaves the table as it was.

Plan shape: the year filter is a date range pushed into the loan scan; loans
are summed per customer with a partial aggregate before any shuffle (so the
busy customer costs one row per map task); the per-customer totals then join
the customers, and the small customer-type catalog is broadcast after a size
check.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendflow.functions.dates import prior_year_bounds
from lendflow.functions.money import LoyaltyRates, units_of
from lendflow.functions.text import digits, spaced_name
from lendflow.operators import dml
from lendflow.operators.lookups import OK, dimension, lookup_one
from lendflow.sources.tables import Tables

LOYALTY_COLUMNS = [
    "nro_cliente",
    "run_cliente",
    "nombre_cliente",
    "tipo_cliente",
    "monto_solic_creditos",
    "monto_pesos_todosuma",
]


def identity_columns() -> list:
    """RUN label ``number-check`` and the untrimmed three-part name, as the loyalty table shows them."""
    return [
        F.concat_ws("", digits(F.col("numrun")), F.lit("-"), F.col("dvrun")).alias("run_cliente"),
        spaced_name(F.col("pnombre"), F.col("appaterno"), F.col("apmaterno")).alias("nombre_cliente"),
    ]


def customer_identity(cliente: DataFrame) -> DataFrame:
    return cliente.select("nro_cliente", *identity_columns())


def customer_type_join(cliente: DataFrame, tipo_cliente: DataFrame) -> DataFrame:
    """Customers with their type label; customers of a NULL or unknown type drop out."""
    return cliente.join(dimension(tipo_cliente), "cod_tipo_cliente", "inner").select(
        "nro_cliente", "numrun", "cod_tipo_cliente", "nombre_tipo_cliente"
    )


def filter_prior_year(loans: DataFrame, process_date: dt.date) -> DataFrame:
    """Loans applied for in the calendar year before ``process_date`` (a pushed-down date range)."""
    start, end = prior_year_bounds(process_date)
    return loans.where((F.col("fecha_solic_cred") >= F.lit(start)) & (F.col("fecha_solic_cred") < F.lit(end)))


def prior_year_sums(loans: DataFrame, process_date: dt.date) -> DataFrame:
    """(nro_cliente, total) for customers with at least one counted amount in the prior year."""
    return (
        filter_prior_year(loans, process_date)
        .where(F.col("monto_solicitado").isNotNull())
        .groupBy("nro_cliente")
        .agg(F.sum("monto_solicitado").cast("bigint").alias("total"))
    )


def annual_credit_total(cliente: DataFrame, loans: DataFrame, process_date: dt.date) -> DataFrame:
    """Prior-year total per customer, 0 for customers without counted loans."""
    sums = prior_year_sums(loans, process_date)
    return cliente.select("nro_cliente").join(sums, "nro_cliente", "left").select(
        "nro_cliente", F.coalesce(F.col("total"), F.lit(0)).cast("bigint").alias("total")
    )


def base_points(totals: DataFrame, rates: LoyaltyRates = LoyaltyRates()) -> DataFrame:
    """Whole units of each total and the base points they earn."""
    units = units_of(F.col("total"), rates.unit)
    return totals.select(
        "nro_cliente",
        "total",
        units.alias("unidades"),
        (units * F.lit(rates.base_points)).cast("bigint").alias("puntos_base"),
    )


def bonus_rate(total, type_label, rates: LoyaltyRates = LoyaltyRates()):
    """Bonus points per unit: only for the exact independent-worker label, by inclusive tier ceilings."""
    tier = (
        F.when(total <= rates.ceiling_low, F.lit(rates.bonus_low))
        .when(total <= rates.ceiling_mid, F.lit(rates.bonus_mid))
        .otherwise(F.lit(rates.bonus_high))
    )
    return F.when(type_label == F.lit(rates.bonus_type), tier).otherwise(F.lit(0)).cast("int")


def typed_totals(t: Tables, process_date: dt.date) -> DataFrame:
    """Processed customers (known type) with type label and prior-year total."""
    typed = t.cliente.join(t.dimension("tipo_cliente"), "cod_tipo_cliente", "inner")
    sums = prior_year_sums(t.credito_cliente, process_date)
    return typed.join(sums, "nro_cliente", "left").withColumn(
        "total", F.coalesce(F.col("total"), F.lit(0)).cast("bigint")
    )


def tier_bonus_points(t: Tables, process_date: dt.date, rates: LoyaltyRates = LoyaltyRates()) -> DataFrame:
    rows = typed_totals(t, process_date)
    rate = bonus_rate(F.col("total"), F.col("nombre_tipo_cliente"), rates)
    return rows.select(
        "nro_cliente",
        rate.alias("tasa"),
        (units_of(F.col("total"), rates.unit) * rate).cast("bigint").alias("puntos_extra"),
    )


def points_expr(total, type_label, rates: LoyaltyRates = LoyaltyRates()):
    return (units_of(total, rates.unit) * (F.lit(rates.base_points) + bonus_rate(total, type_label, rates))).cast("bigint")


def loyalty_rows(t: Tables, process_date: dt.date, rates: LoyaltyRates = LoyaltyRates(), customers: DataFrame | None = None) -> DataFrame:
    """Loyalty-table rows for every customer of a known type, or only for ``customers`` (a nro_cliente column)."""
    base = typed_totals(t, process_date)
    if customers is not None:
        base = base.join(customers.select("nro_cliente"), "nro_cliente", "left_semi")
    return base.select(
        "nro_cliente",
        *identity_columns(),
        F.col("nombre_tipo_cliente").alias("tipo_cliente"),
        F.col("total").alias("monto_solic_creditos"),
        points_expr(F.col("total"), F.col("nombre_tipo_cliente"), rates).alias("monto_pesos_todosuma"),
    )


def loyalty_points(t: Tables, process_date: dt.date, rates: LoyaltyRates = LoyaltyRates()) -> DataFrame:
    """The loyalty table after upserting every processed customer's row."""
    return dml.upsert_by_key(t.cliente_todosuma, loyalty_rows(t, process_date, rates), ["nro_cliente"])


def loyalty_full_refresh(t: Tables, process_date: dt.date, rates: LoyaltyRates = LoyaltyRates()) -> DataFrame:
    """A whole new loyalty table: one row per customer of a known type, nothing kept from before."""
    return loyalty_rows(t, process_date, rates)


def distinct_requests(requests: DataFrame) -> DataFrame:
    """Resent copies of a request share its id; keep one row per id."""
    return requests.dropDuplicates(["id_solicitud"])


def resolve_customer(t: Tables, requests: DataFrame | None = None) -> DataFrame:
    """Each distinct loyalty request with its RUN lookup among customers of a known type."""
    requests = distinct_requests(t.solicitud_puntos if requests is None else requests)
    candidates = t.cliente.join(t.dimension("tipo_cliente", t.tipo_cliente.select("cod_tipo_cliente")), "cod_tipo_cliente", "left_semi")
    return lookup_one(requests, candidates, "numrun", "numrun", "nro_cliente", "nro_cliente")


def resolved_customers(resolved: DataFrame) -> DataFrame:
    """Distinct customer ids of the requests whose lookup found exactly one customer."""
    return resolved.where(F.col("estado") == OK).select("nro_cliente").distinct()


def loyalty_points_requests(t: Tables, process_date: dt.date, rates: LoyaltyRates = LoyaltyRates(), requests: DataFrame | None = None) -> DataFrame:
    """The loyalty table after upserting the customers the request feed resolves to."""
    rows = loyalty_rows(t, process_date, rates, customers=resolved_customers(resolve_customer(t, requests)))
    return dml.upsert_by_key(t.cliente_todosuma, rows, ["nro_cliente"])


def loyalty_audit(rows: DataFrame, process_date: dt.date) -> DataFrame:
    """One audit line per processed customer: name, year, total and points."""
    return rows.select(
        "nro_cliente",
        "nombre_cliente",
        F.lit(process_date.year - 1).cast("int").alias("anio"),
        "monto_solic_creditos",
        "monto_pesos_todosuma",
    )


def loyalty_request_audit(t: Tables, process_date: dt.date, rates: LoyaltyRates = LoyaltyRates()) -> DataFrame:
    rows = loyalty_rows(t, process_date, rates, customers=resolved_customers(resolve_customer(t)))
    return loyalty_audit(rows, process_date)


def loyalty_rejects(resolved: DataFrame) -> DataFrame:
    """Requests whose RUN lookup failed, with stage and reason."""
    return resolved.where(F.col("estado") != OK).select(
        "id_solicitud",
        "numrun",
        "canal",
        "recibida_en",
        F.lit("customer").alias("etapa"),
        F.col("estado").alias("motivo"),
    )


def loyalty_points_by_year(t: Tables, rates: LoyaltyRates = LoyaltyRates()) -> DataFrame:
    """Points per customer of a known type and per calendar year with loans."""
    per_year = (
        t.credito_cliente.where(F.col("fecha_solic_cred").isNotNull())
        .groupBy("nro_cliente", F.year("fecha_solic_cred").alias("anio"))
        .agg(F.coalesce(F.sum("monto_solicitado"), F.lit(0)).cast("bigint").alias("total"))
    )
    typed = t.cliente.join(t.dimension("tipo_cliente"), "cod_tipo_cliente", "inner").select("nro_cliente", "nombre_tipo_cliente")
    return per_year.join(typed, "nro_cliente", "inner").select(
        "nro_cliente",
        F.col("anio").cast("int").alias("anio"),
        "total",
        points_expr(F.col("total"), F.col("nombre_tipo_cliente"), rates).alias("puntos"),
    )


def amount_tier(total, rates: LoyaltyRates = LoyaltyRates()):
    return (
        F.when(total == 0, F.lit("none"))
        .when(total <= rates.ceiling_low, F.lit("low"))
        .when(total <= rates.ceiling_mid, F.lit("mid"))
        .otherwise(F.lit("high"))
    )


def loyalty_tier_summary(t: Tables, process_date: dt.date, rates: LoyaltyRates = LoyaltyRates()) -> DataFrame:
    """Customers, amounts and points per type label and amount tier."""
    rows = loyalty_full_refresh(t, process_date, rates)
    return rows.groupBy("tipo_cliente", amount_tier(F.col("monto_solic_creditos"), rates).alias("tramo")).agg(
        F.count(F.lit(1)).alias("clientes"),
        F.sum("monto_solic_creditos").cast("bigint").alias("monto"),
        F.sum("monto_pesos_todosuma").cast("bigint").alias("puntos"),
    )


def loyalty_drift(t: Tables, process_date: dt.date, rates: LoyaltyRates = LoyaltyRates()) -> DataFrame:
    """Customers whose stored loyalty values differ from a fresh computation."""
    fresh = loyalty_full_refresh(t, process_date, rates).select(
        "nro_cliente",
        F.col("monto_solic_creditos").alias("monto_nuevo"),
        F.col("monto_pesos_todosuma").alias("puntos_nuevos"),
        F.lit(True).alias("__fresh"),
    )
    stored = t.cliente_todosuma.select(
        "nro_cliente",
        F.col("monto_solic_creditos").alias("monto_guardado"),
        F.col("monto_pesos_todosuma").alias("puntos_guardados"),
        F.lit(True).alias("__stored"),
    )
    both = fresh.join(stored, "nro_cliente", "full_outer")
    estado = (
        F.when(F.col("__stored").isNull(), F.lit("new"))
        .when(F.col("__fresh").isNull(), F.lit("gone"))
        .when(
            ~F.col("monto_guardado").eqNullSafe(F.col("monto_nuevo"))
            | ~F.col("puntos_guardados").eqNullSafe(F.col("puntos_nuevos")),
            F.lit("changed"),
        )
    )
    return both.select(
        "nro_cliente",
        estado.alias("estado"),
        "monto_guardado",
        "monto_nuevo",
        "puntos_guardados",
        "puntos_nuevos",
    ).where(F.col("estado").isNotNull())


def identity_upsert(t: Tables) -> DataFrame:
    """Merge fresh identity rows (RUN label, name, type) into the loyalty table, keeping stored amounts."""
    typed = t.cliente.join(t.dimension("tipo_cliente"), "cod_tipo_cliente", "inner")
    ident = typed.select("nro_cliente", *identity_columns(), "nombre_tipo_cliente")
    stored = t.cliente_todosuma.select("nro_cliente", "monto_solic_creditos", "monto_pesos_todosuma", F.lit(True).alias("known"))
    rows = ident.join(stored, "nro_cliente", "left").select(
        "nro_cliente",
        "run_cliente",
        "nombre_cliente",
        F.col("nombre_tipo_cliente").alias("tipo_cliente"),
        F.when(F.col("known"), F.col("monto_solic_creditos")).otherwise(0).cast("bigint").alias("monto_solic_creditos"),
        F.when(F.col("known"), F.col("monto_pesos_todosuma")).otherwise(0).cast("bigint").alias("monto_pesos_todosuma"),
    )
    return dml.upsert_by_key(t.cliente_todosuma, rows, ["nro_cliente"])


def delete_requested(t: Tables) -> DataFrame:
    """The loyalty table without the customers the request feed resolves to."""
    return dml.delete_by_key(t.cliente_todosuma, resolved_customers(resolve_customer(t)), ["nro_cliente"])


__all__ = [
    "LOYALTY_COLUMNS",
    "annual_credit_total",
    "base_points",
    "customer_identity",
    "customer_type_join",
    "delete_requested",
    "filter_prior_year",
    "identity_upsert",
    "loyalty_audit",
    "loyalty_drift",
    "loyalty_full_refresh",
    "loyalty_points",
    "loyalty_points_by_year",
    "loyalty_points_requests",
    "loyalty_rejects",
    "loyalty_rows",
    "loyalty_tier_summary",
    "resolve_customer",
    "tier_bonus_points",
]


# Reference SQL (DuckDB, over the input tables as views) for the default
# process date 2026-01-31, so the prior year is 2025. Used by the tests to
# check the DataFrame plans above on whole tables.

_TYPED_TOTALS = """
WITH sums AS (
  SELECT nro_cliente, CAST(sum(monto_solicitado) AS BIGINT) AS total
  FROM credito_cliente
  WHERE fecha_solic_cred >= DATE '2025-01-01' AND fecha_solic_cred < DATE '2026-01-01'
    AND monto_solicitado IS NOT NULL
  GROUP BY nro_cliente
), typed AS (
  SELECT c.*, t.nombre_tipo_cliente, CAST(coalesce(s.total, 0) AS BIGINT) AS total
  FROM cliente c JOIN tipo_cliente t USING (cod_tipo_cliente)
  LEFT JOIN sums s USING (nro_cliente)
), fresh AS (
  SELECT nro_cliente,
         concat_ws('', CAST(numrun AS VARCHAR), '-', dvrun) AS run_cliente,
         concat_ws('', nullif(pnombre, ''), ' ', nullif(appaterno, ''), ' ', nullif(apmaterno, '')) AS nombre_cliente,
         nombre_tipo_cliente AS tipo_cliente,
         total AS monto_solic_creditos,
         CAST(floor(total / 100000) * (1200 + CASE WHEN nombre_tipo_cliente = 'Trabajadores independientes'
              THEN CASE WHEN total <= 1000000 THEN 100 WHEN total <= 3000000 THEN 300 ELSE 550 END ELSE 0 END) AS BIGINT)
           AS monto_pesos_todosuma
  FROM typed
)"""

CUSTOMER_IDENTITY_SQL = """
SELECT nro_cliente,
       concat_ws('', CAST(numrun AS VARCHAR), '-', dvrun) AS run_cliente,
       concat_ws('', nullif(pnombre, ''), ' ', nullif(appaterno, ''), ' ', nullif(apmaterno, '')) AS nombre_cliente
FROM cliente
"""

CUSTOMER_TYPE_JOIN_SQL = """
SELECT c.nro_cliente, c.numrun, c.cod_tipo_cliente, t.nombre_tipo_cliente
FROM cliente c JOIN tipo_cliente t ON c.cod_tipo_cliente = t.cod_tipo_cliente
"""

FILTER_PRIOR_YEAR_SQL = """
SELECT * FROM credito_cliente
WHERE fecha_solic_cred >= DATE '2025-01-01' AND fecha_solic_cred <= DATE '2025-12-31'
"""

ANNUAL_CREDIT_TOTAL_SQL = """
SELECT c.nro_cliente, CAST(coalesce(sum(l.monto_solicitado), 0) AS BIGINT) AS total
FROM cliente c LEFT JOIN credito_cliente l
  ON l.nro_cliente = c.nro_cliente AND year(l.fecha_solic_cred) = 2025
GROUP BY c.nro_cliente
"""

BASE_POINTS_SQL = f"""
WITH t AS ({ANNUAL_CREDIT_TOTAL_SQL})
SELECT nro_cliente, total, CAST(floor(total / 100000) AS BIGINT) AS unidades,
       CAST(floor(total / 100000) * 1200 AS BIGINT) AS puntos_base
FROM t
"""

TIER_BONUS_POINTS_SQL = _TYPED_TOTALS + """
SELECT nro_cliente,
       CAST(CASE WHEN nombre_tipo_cliente = 'Trabajadores independientes'
            THEN CASE WHEN total <= 1000000 THEN 100 WHEN total <= 3000000 THEN 300 ELSE 550 END ELSE 0 END AS INTEGER) AS tasa,
       CAST(floor(total / 100000) * CASE WHEN nombre_tipo_cliente = 'Trabajadores independientes'
            THEN CASE WHEN total <= 1000000 THEN 100 WHEN total <= 3000000 THEN 300 ELSE 550 END ELSE 0 END AS BIGINT) AS puntos_extra
FROM typed
"""

LOYALTY_FULL_REFRESH_SQL = _TYPED_TOTALS + """
SELECT * FROM fresh
"""

LOYALTY_POINTS_SQL = _TYPED_TOTALS + """
SELECT * FROM fresh
UNION ALL
SELECT * FROM cliente_todosuma WHERE nro_cliente NOT IN (SELECT nro_cliente FROM fresh)
"""

RESOLVE_CUSTOMER_SQL = """
WITH req AS (SELECT DISTINCT * FROM solicitud_puntos),
cand AS (
  SELECT numrun, count(*) AS matches, min(nro_cliente) AS nro_cliente
  FROM cliente WHERE cod_tipo_cliente IN (SELECT cod_tipo_cliente FROM tipo_cliente) AND numrun IS NOT NULL
  GROUP BY numrun
)
SELECT r.id_solicitud, r.numrun, CAST(coalesce(c.matches, 0) AS BIGINT) AS matches,
       CASE coalesce(c.matches, 0) WHEN 1 THEN 'ok' WHEN 0 THEN 'not_found' ELSE 'ambiguous' END AS estado,
       CASE WHEN c.matches = 1 THEN c.nro_cliente END AS nro_cliente
FROM req r LEFT JOIN cand c ON r.numrun = c.numrun
"""

LOYALTY_REJECTS_SQL = f"""
WITH res AS ({RESOLVE_CUSTOMER_SQL}), req AS (SELECT DISTINCT * FROM solicitud_puntos)
SELECT q.id_solicitud, q.numrun, q.canal, q.recibida_en, 'customer' AS etapa, r.estado AS motivo
FROM res r JOIN req q USING (id_solicitud) WHERE r.estado <> 'ok'
"""

LOYALTY_POINTS_REQUESTS_SQL = _TYPED_TOTALS + f""",
res AS ({RESOLVE_CUSTOMER_SQL}),
done AS (SELECT * FROM fresh WHERE nro_cliente IN (SELECT nro_cliente FROM res WHERE estado = 'ok'))
SELECT * FROM done
UNION ALL
SELECT * FROM cliente_todosuma WHERE nro_cliente NOT IN (SELECT nro_cliente FROM done)
"""

LOYALTY_AUDIT_SQL = _TYPED_TOTALS + f""",
res AS ({RESOLVE_CUSTOMER_SQL})
SELECT nro_cliente, nombre_cliente, 2025 AS anio, monto_solic_creditos, monto_pesos_todosuma
FROM fresh WHERE nro_cliente IN (SELECT nro_cliente FROM res WHERE estado = 'ok')
"""

LOYALTY_POINTS_BY_YEAR_SQL = """
WITH y AS (
  SELECT nro_cliente, CAST(year(fecha_solic_cred) AS INTEGER) AS anio,
         CAST(coalesce(sum(monto_solicitado), 0) AS BIGINT) AS total
  FROM credito_cliente WHERE fecha_solic_cred IS NOT NULL GROUP BY ALL
)
SELECT y.nro_cliente, y.anio, y.total,
       CAST(floor(y.total / 100000) * (1200 + CASE WHEN t.nombre_tipo_cliente = 'Trabajadores independientes'
            THEN CASE WHEN y.total <= 1000000 THEN 100 WHEN y.total <= 3000000 THEN 300 ELSE 550 END ELSE 0 END) AS BIGINT) AS puntos
FROM y JOIN cliente c USING (nro_cliente) JOIN tipo_cliente t ON c.cod_tipo_cliente = t.cod_tipo_cliente
"""

LOYALTY_TIER_SUMMARY_SQL = _TYPED_TOTALS + """
SELECT tipo_cliente,
       CASE WHEN monto_solic_creditos = 0 THEN 'none' WHEN monto_solic_creditos <= 1000000 THEN 'low'
            WHEN monto_solic_creditos <= 3000000 THEN 'mid' ELSE 'high' END AS tramo,
       count(*) AS clientes, CAST(sum(monto_solic_creditos) AS BIGINT) AS monto,
       CAST(sum(monto_pesos_todosuma) AS BIGINT) AS puntos
FROM fresh GROUP BY ALL
"""

LOYALTY_DRIFT_SQL = _TYPED_TOTALS + """
SELECT coalesce(f.nro_cliente, s.nro_cliente) AS nro_cliente,
       CASE WHEN s.nro_cliente IS NULL THEN 'new' WHEN f.nro_cliente IS NULL THEN 'gone' ELSE 'changed' END AS estado,
       s.monto_solic_creditos AS monto_guardado, f.monto_solic_creditos AS monto_nuevo,
       s.monto_pesos_todosuma AS puntos_guardados, f.monto_pesos_todosuma AS puntos_nuevos
FROM fresh f FULL OUTER JOIN cliente_todosuma s ON f.nro_cliente = s.nro_cliente
WHERE s.nro_cliente IS NULL OR f.nro_cliente IS NULL
   OR s.monto_solic_creditos IS DISTINCT FROM f.monto_solic_creditos
   OR s.monto_pesos_todosuma IS DISTINCT FROM f.monto_pesos_todosuma
"""

DELETE_BY_KEY_SQL = f"""
WITH res AS ({RESOLVE_CUSTOMER_SQL})
SELECT * FROM cliente_todosuma
WHERE nro_cliente NOT IN (SELECT nro_cliente FROM res WHERE estado = 'ok')
"""

UPSERT_BY_KEY_SQL = """
WITH fresh AS (
  SELECT c.nro_cliente,
         concat_ws('', CAST(c.numrun AS VARCHAR), '-', c.dvrun) AS run_cliente,
         concat_ws('', nullif(c.pnombre, ''), ' ', nullif(c.appaterno, ''), ' ', nullif(c.apmaterno, '')) AS nombre_cliente,
         t.nombre_tipo_cliente AS tipo_cliente,
         CAST(CASE WHEN s.nro_cliente IS NULL THEN 0 ELSE s.monto_solic_creditos END AS BIGINT) AS monto_solic_creditos,
         CAST(CASE WHEN s.nro_cliente IS NULL THEN 0 ELSE s.monto_pesos_todosuma END AS BIGINT) AS monto_pesos_todosuma
  FROM cliente c JOIN tipo_cliente t USING (cod_tipo_cliente)
  LEFT JOIN cliente_todosuma s ON s.nro_cliente = c.nro_cliente
)
SELECT * FROM fresh
UNION ALL
SELECT * FROM cliente_todosuma WHERE nro_cliente NOT IN (SELECT nro_cliente FROM fresh)
"""
