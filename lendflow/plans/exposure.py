"""Risk reports over the whole book: delinquency, punctuality, groups of tied borrowers, double registrations and totals by level."""

from __future__ import annotations

import datetime as dt
import unicodedata

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendflow.operators.groups import tied_groups
from lendflow.operators.lookups import look_up
from lendflow.plans.portfolio import UNKNOWN, loan_class, loan_open_balance
from lendflow.sources.tables import Tables

LOAN = "nro_solic_credito"
NEVER = dt.date(9999, 12, 31)

# Delinquency states by the days since the oldest unpaid due date, each from its first day on.
OVERDUE = [(1, "1-30"), (31, "31-60"), (61, "61-90"), (91, "90+")]


def delinquency_migration(t: Tables, first: dt.date, last: dt.date) -> DataFrame:
    """Loans of each class that went from one delinquency state to another between month ends, from ``first`` to ``last``.

    A loan's state changes a few times in its life, so it is followed by its
    changes. Its due dates give the stretches of months in which it was overdue;
    a closing stretch begins when all is paid. Between stretches it is current.
    Each kept or changed state then counts once where it begins and is taken back
    where it ends, and the counts are summed up over the months.
    """
    months = (last.year - first.year) * 12 + last.month - first.month

    def month(day: Column) -> Column:  # the first month end that is not before the day, counted from ``first``
        return F.year(day) * 12 + F.month(day) - (first.year * 12 + first.month)

    due = t.cuota_credito_cliente.where(F.col("fecha_venc_cuota").isNotNull())
    by_day = due.groupBy(LOAN, F.col("fecha_venc_cuota").alias("vence")).agg(F.max(F.coalesce("fecha_pago_cuota", F.lit(NEVER))).alias("pagada"))
    loan = Window.partitionBy(LOAN).orderBy("vence")
    whole = Window.partitionBy(LOAN)
    dated = by_day.select(
        LOAN,
        "vence",
        "pagada",
        F.coalesce(F.max("pagada").over(loan.rowsBetween(Window.unboundedPreceding, -1)), F.col("vence")).alias("antes"),
        F.lead("vence").over(loan).isNull().alias("ultima"),
        month(F.min("vence").over(whole)).alias("inicio"),
        month(F.greatest(F.max("pagada").over(whole), F.min("vence").over(whole))).alias("fin"),
    )

    def stretch(name: str | None, start: Column, end: Column) -> Column:
        return F.struct(F.lit(name).cast("string").alias("estado"), start.alias("desde_mes"), end.alias("hasta_mes"))

    overdue = [
        stretch(name, month(F.greatest("antes", F.date_add("vence", day))), month(F.least("pagada", F.date_add("vence", until))) - 1 if until else month(F.col("pagada")) - 1)
        for (day, name), until in zip(OVERDUE, [d for d, _ in OVERDUE[1:]] + [None])
    ]
    closing = F.when(F.col("ultima"), stretch("paid_off", F.col("fin"), F.col("fin")))
    stretches = dated.select(LOAN, "inicio", F.explode(F.array(*overdue, closing)).alias("x")).select(LOAN, "inicio", "x.*").where("desde_mes <= hasta_mes")

    by_start = Window.partitionBy(LOAN).orderBy("desde_mes")
    before, ended, start, end = F.lag("estado").over(by_start), F.lag("hasta_mes").over(by_start), F.col("desde_mes"), F.col("hasta_mes")
    placed = stretches.select(LOAN, "estado", start, end, F.coalesce(before, F.lit("current")).alias("previo"), (F.coalesce(ended, F.col("inicio") - 1) + 1).alias("libre"), before.isNull().alias("primera"))

    def moves(origin: Column, target: Column, start: Column, end: Column, when: Column | bool = True) -> Column:  # in the months from start up to, not including, end
        start, end = F.greatest(start, F.lit(1)), F.least(end, F.lit(months + 1))
        return F.when(F.lit(when) & (start < end), F.struct(origin.alias("desde"), target.alias("hacia"), start.alias("de"), end.alias("a")))

    current, gap, free = F.lit("current"), F.col("libre") < start, F.col("libre")
    counted = F.array(
        moves(F.col("previo"), current, free, free + 1, gap & ~F.col("primera")),
        moves(current, current, free + 1, start, gap),
        moves(current, F.col("estado"), start, start + 1, gap),
        moves(F.col("previo"), F.col("estado"), start, start + 1, ~gap & ~F.col("primera")),
        moves(F.col("estado"), F.col("estado"), start + 1, end + 1),
    )
    moved = placed.select(LOAN, F.explode(counted).alias("m")).where("m IS NOT NULL").join(loan_class(t), LOAN, "left")
    change = F.explode(F.array(F.struct(F.col("m.de").alias("k"), F.lit(1).alias("n")), F.struct(F.col("m.a").alias("k"), F.lit(-1).alias("n"))))
    groups = ["clase", "desde", "hacia"]
    changes = moved.select(F.coalesce("clase", F.lit(UNKNOWN)).alias("clase"), "m.desde", "m.hacia", change.alias("x")).groupBy(*groups, "x.k").agg(F.sum("x.n").alias("n"))
    over_time = Window.partitionBy(*groups).orderBy("k")
    levels = changes.select(*groups, F.sum("n").over(over_time).alias("creditos"), "k", F.lead("k").over(over_time).alias("hasta")).where("creditos > 0")
    ends = F.transform(F.sequence("k", F.col("hasta") - 1), lambda k: F.last_day(F.add_months(F.lit(first), k)))
    monthly = levels.select(F.explode(ends).alias("mes"), *groups, "creditos")
    return monthly.withColumn("parte", F.col("creditos") / F.sum("creditos").over(Window.partitionBy("mes", "clase", "desde")))


def time_to_first_late_payment(t: Tables, last_day: dt.date) -> DataFrame:
    """Share of each class's loans not yet late, by days since the grant (a survival curve, Kaplan and Meier 1958).

    Installments are reduced to one row per loan and due date before they meet
    the loans. A loan that was never late counts as under observation until its
    latest installment due before ``last_day``.
    """
    late = F.max(F.coalesce(F.col("fecha_pago_cuota") > F.col("fecha_venc_cuota"), F.lit(True)))
    by_day = t.cuota_credito_cliente.where(F.col("fecha_venc_cuota") < F.lit(last_day)).groupBy(LOAN, "fecha_venc_cuota").agg(late.alias("tarde"))
    loans = t.credito_cliente.select(LOAN, "fecha_otorga_cred").join(loan_class(t), LOAN)
    days = F.datediff("fecha_venc_cuota", "fecha_otorga_cred")
    known = by_day.join(loans, LOAN).where(days > 0).groupBy(LOAN, "clase").agg(F.min(F.when(F.col("tarde"), days)).alias("atraso"), F.max(days).alias("visto"))
    ended = known.groupBy("clase", F.coalesce("atraso", "visto").alias("dias")).agg(F.count(F.lit(1)).alias("creditos"), F.count("atraso").alias("atrasos"))
    later = Window.partitionBy("clase").orderBy(F.col("dias").desc())
    at_risk = ended.withColumn("en_riesgo", F.sum("creditos").over(later)).where("atrasos > 0")
    so_far = Window.partitionBy("clase").orderBy("dias")
    return at_risk.select("clase", "dias", "en_riesgo", "atrasos", F.product(1 - F.col("atrasos") / F.col("en_riesgo")).over(so_far).alias("sin_atraso"))


def related_borrower_groups(t: Tables) -> DataFrame:
    """Customers tied by a shared RUN or by deferral requests on each other's loans, with their group's loans and open debt.

    Customers with one RUN are tied to the lowest of them, never to each other in
    pairs, so a RUN that very many share costs one row each. That leaves only the
    ties that requests draw between RUNs to be followed.
    """
    customers = t.cliente.select("nro_cliente", "numrun")
    lowest = customers.where("numrun IS NOT NULL").groupBy("numrun").agg(F.min("nro_cliente").alias("base"))
    based = look_up(customers, "numrun", lowest).select("nro_cliente", F.coalesce("base", "nro_cliente").alias("base"))

    asked = t.solicitud_postergacion.where("numrun IS NOT NULL").select(LOAN, "numrun").distinct()
    owners = t.credito_cliente.select(LOAN, "nro_cliente")
    between = look_up(asked.join(owners, LOAN).select("nro_cliente", "numrun").distinct(), "numrun", lowest).where("base IS NOT NULL")
    ties = look_up(between.select("nro_cliente", F.col("base").alias("b")), "nro_cliente", based.withColumnRenamed("base", "a")).where("a IS NOT NULL")
    grouped = look_up(based, "base", tied_groups(ties.select("a", "b")).withColumnRenamed("id", "base")).select("nro_cliente", F.coalesce("grupo", "base").alias("grupo"))

    unpaid = t.cuota_credito_cliente.where("fecha_pago_cuota IS NULL").groupBy(LOAN).agg(F.sum("valor_cuota").alias("abierto"))
    debts = owners.where("nro_cliente IS NOT NULL").join(unpaid, LOAN, "left").groupBy("nro_cliente").agg(F.count(F.lit(1)).alias("creditos"), F.sum("abierto").alias("abierto"))
    totals = grouped.join(debts, "nro_cliente", "left").groupBy("grupo").agg(
        F.count(F.lit(1)).alias("miembros"), F.coalesce(F.sum("creditos"), F.lit(0)).alias("creditos"), F.coalesce(F.sum("abierto"), F.lit(0)).alias("abierto")
    )
    return look_up(grouped, "grupo", totals).select("nro_cliente", "grupo", "miembros", "creditos", "abierto")


def plain_name(names: pa.Array) -> pa.Array:
    """Names in lower case without accents and white space, as people compare them; each different name is worked out once."""

    def plain(name: str | None) -> str | None:
        letters = (c for c in unicodedata.normalize("NFD", name or "") if unicodedata.category(c) != "Mn")
        return "".join("".join(letters).lower().split()) or None

    column = names.dictionary_encode()
    return pa.array([plain(n) for n in column.dictionary.to_pylist()], pa.string()).take(column.indices)


def possible_same_person(t: Tables) -> DataFrame:
    """Pairs of customers with the same first and paternal name whose RUN numbers are one typing error apart.

    Two numbers that differ by a changed, missing, added or swapped digit become
    equal if at most one digit is left out of each. So each number is listed with
    all its shortened forms, and only numbers with a form and a name in common are
    compared. Customers with equal number and name are one entry until the end.

    The joins are sort-merge joins: Spark guesses the size of the forms and names
    from the compressed table, and would gather them in the driver to broadcast.
    """
    plain = F.arrow_udf(plain_name, "string")
    people = t.cliente.where("numrun IS NOT NULL").select("nro_cliente", "numrun", plain("pnombre").alias("nombre"), plain("appaterno").alias("apellido"))
    people = people.where("nombre IS NOT NULL AND apellido IS NOT NULL")
    digits = F.col("numrun").cast("string")
    shorter = F.transform(F.sequence(F.lit(1), F.length("digitos")), lambda i: F.concat(F.substring("digitos", F.lit(1), i - 1), F.substring("digitos", i + 1, F.length("digitos"))))
    entries = people.select("nombre", "apellido", "numrun", digits.alias("digitos")).distinct()
    forms = entries.withColumn("forma", F.explode(F.array_distinct(F.concat(F.array("digitos"), shorter))))
    a, b = forms.alias("a"), forms.alias("b")
    same = [F.col(f"a.{c}") == F.col(f"b.{c}") for c in ("nombre", "apellido", "forma")]
    met = a.join(b.hint("merge"), [*same, F.col("a.numrun") < F.col("b.numrun")])
    pairs = met.select("a.nombre", "a.apellido", F.col("a.digitos").alias("x"), F.col("b.digitos").alias("y"), F.col("a.numrun").alias("run_x"), F.col("b.numrun").alias("run_y")).distinct()

    # A shared form alone also lets pass a digit that moved further, as in 1234 and 2341.
    common = F.coalesce(F.array_min(F.filter(F.sequence(F.lit(1), F.length("x")), lambda i: F.substring("x", i, F.lit(1)) != F.substring("y", i, F.lit(1)))), F.length("x") + 1)

    def rest(column: str, skipped: int) -> Column:
        return F.substring(column, F.col("i") + skipped, F.length(column))

    swapped = (F.substring("x", F.col("i"), F.lit(1)) == F.substring("y", F.col("i") + 1, F.lit(1))) & (F.substring("x", F.col("i") + 1, F.lit(1)) == F.substring("y", F.col("i"), F.lit(1)))
    changed = (F.length("x") == F.length("y")) & ((rest("x", 1) == rest("y", 1)) | (swapped & (rest("x", 2) == rest("y", 2))))
    added = ((F.length("x") + 1 == F.length("y")) & (rest("x", 0) == rest("y", 1))) | ((F.length("x") == F.length("y") + 1) & (rest("x", 1) == rest("y", 0)))
    close = pairs.withColumn("i", common).where(changed | added).select("nombre", "apellido", "run_x", "run_y")

    def holder(run: str, name: str) -> DataFrame:
        return people.select("nombre", "apellido", F.col("numrun").alias(run), F.col("nro_cliente").alias(name))

    both = close.join(holder("run_x", "c_x").hint("merge"), ["nombre", "apellido", "run_x"]).join(holder("run_y", "c_y").hint("merge"), ["nombre", "apellido", "run_y"])
    lower = F.col("c_x") < F.col("c_y")
    return both.select(
        F.least("c_x", "c_y").alias("cliente_a"),
        F.greatest("c_x", "c_y").alias("cliente_b"),
        F.when(lower, F.col("run_x")).otherwise(F.col("run_y")).alias("numrun_a"),
        F.when(lower, F.col("run_y")).otherwise(F.col("run_x")).alias("numrun_b"),
    )


def portfolio_cube(t: Tables) -> DataFrame:
    """Loans, borrowers, amounts requested and open debt by product, application year and customer type, at all eight levels.

    The three ``por_`` columns tell which labels a row is separated by, so that a
    missing label and a total over all labels, both null, can't be mixed up.
    """
    types = t.cliente.select("nro_cliente", "cod_tipo_cliente").join(t.dimension("tipo_cliente"), "cod_tipo_cliente", "left").select("nro_cliente", "nombre_tipo_cliente")
    loans = t.credito_cliente.join(t.dimension("credito"), "cod_credito", "left").join(loan_open_balance(t).select(LOAN, "abierto"), LOAN, "left")
    by_borrower = loans.groupBy("nro_cliente", "nombre_credito", F.year("fecha_solic_cred").alias("anio")).agg(
        F.count(F.lit(1)).alias("creditos"), F.sum("monto_solicitado").alias("monto"), F.sum("abierto").alias("abierto")
    )
    levels = {"por_producto": "nombre_credito", "por_anio": "anio", "por_tipo": "nombre_tipo_cliente"}
    cube = by_borrower.join(types, "nro_cliente", "left").cube(*levels.values()).agg(
        *[(F.grouping(column) == 0).alias(name) for name, column in levels.items()],
        F.sum("creditos").alias("creditos"),
        F.countDistinct("nro_cliente").alias("clientes"),
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("monto", "abierto")],
    )
    return cube.select(*levels, *levels.values(), "creditos", "clientes", "monto", "abierto")


# Reference SQL (DuckDB, over the input tables as views) for the default parameters.

_CLASS = """
clases AS (
  SELECT l.nro_solic_credito, l.fecha_otorga_cred,
         CASE WHEN c.nombre_credito LIKE '%Hipotecario%' THEN 'mortgage' WHEN c.nombre_credito LIKE '%Consumo%' THEN 'consumer'
              WHEN c.nombre_credito LIKE '%Automotriz%' THEN 'auto' WHEN c.cod_credito IS NOT NULL THEN 'other' ELSE 'unknown' END AS clase
  FROM credito_cliente l LEFT JOIN credito c ON c.cod_credito = l.cod_credito
)"""

# Every loan at every month end: a plain statement of the states, too large for big tables.
DELINQUENCY_MIGRATION_SQL = "WITH " + _CLASS + """,
meses AS (SELECT last_day(CAST(m AS DATE)) AS mes FROM range(DATE '2018-01-01', DATE '2026-01-01', INTERVAL 1 MONTH) r(m)),
deudas AS (
  SELECT q.nro_solic_credito, mes, min(CASE WHEN coalesce(fecha_pago_cuota > mes, true) THEN fecha_venc_cuota END) AS impaga
  FROM cuota_credito_cliente q, meses WHERE fecha_venc_cuota IS NOT NULL GROUP BY q.nro_solic_credito, mes HAVING min(fecha_venc_cuota) <= mes
), estados AS (
  SELECT *, CASE WHEN impaga IS NULL THEN 'paid_off' WHEN impaga >= mes THEN 'current' WHEN mes - impaga <= 30 THEN '1-30'
                 WHEN mes - impaga <= 60 THEN '31-60' WHEN mes - impaga <= 90 THEN '61-90' ELSE '90+' END AS estado FROM deudas
), pasos AS (
  SELECT h.mes, coalesce(clase, 'unknown') AS clase, d.estado AS desde, h.estado AS hacia, count(*) AS creditos
  FROM estados h JOIN estados d ON d.nro_solic_credito = h.nro_solic_credito AND d.mes = last_day(h.mes - INTERVAL 1 MONTH)
  LEFT JOIN clases c ON c.nro_solic_credito = h.nro_solic_credito WHERE d.estado <> 'paid_off' GROUP BY ALL
)
SELECT *, creditos / sum(creditos) OVER (PARTITION BY mes, clase, desde) AS parte FROM pasos
"""

TIME_TO_FIRST_LATE_PAYMENT_SQL = "WITH " + _CLASS + """,
t AS (
  SELECT clase, min(fecha_venc_cuota - fecha_otorga_cred) FILTER (WHERE coalesce(fecha_pago_cuota > fecha_venc_cuota, true)) AS atraso,
         max(fecha_venc_cuota - fecha_otorga_cred) AS visto
  FROM cuota_credito_cliente JOIN clases USING (nro_solic_credito)
  WHERE fecha_venc_cuota > fecha_otorga_cred AND fecha_venc_cuota < DATE '2026-01-10' GROUP BY nro_solic_credito, clase
), d AS (
  SELECT a.clase, a.atraso AS dias, count(*) AS atrasos,
         (SELECT count(*) FROM t b WHERE b.clase = a.clase AND coalesce(b.atraso, b.visto) >= a.atraso) AS en_riesgo
  FROM t a WHERE a.atraso IS NOT NULL GROUP BY a.clase, a.atraso
)
SELECT clase, CAST(dias AS INTEGER) AS dias, en_riesgo, atrasos,
       product(1 - atrasos / en_riesgo) OVER (PARTITION BY clase ORDER BY dias) AS sin_atraso FROM d
"""

PORTFOLIO_CUBE_SQL = """
WITH abiertos AS (
  SELECT nro_solic_credito, sum(CASE WHEN fecha_pago_cuota IS NULL THEN valor_cuota ELSE saldo_por_pagar END) AS abierto FROM cuota_credito_cliente GROUP BY 1
), l AS (
  SELECT p.nombre_credito, CAST(year(l.fecha_solic_cred) AS INTEGER) AS anio, y.nombre_tipo_cliente, l.nro_cliente, l.monto_solicitado, a.abierto
  FROM credito_cliente l LEFT JOIN credito p ON p.cod_credito = l.cod_credito LEFT JOIN cliente c ON c.nro_cliente = l.nro_cliente
  LEFT JOIN tipo_cliente y ON y.cod_tipo_cliente = c.cod_tipo_cliente LEFT JOIN abiertos a ON a.nro_solic_credito = l.nro_solic_credito
)
SELECT grouping(nombre_credito) = 0 AS por_producto, grouping(anio) = 0 AS por_anio, grouping(nombre_tipo_cliente) = 0 AS por_tipo,
       nombre_credito, anio, nombre_tipo_cliente, count(*) AS creditos, count(DISTINCT nro_cliente) AS clientes,
       CAST(coalesce(sum(monto_solicitado), 0) AS BIGINT) AS monto, CAST(coalesce(sum(abierto), 0) AS BIGINT) AS abierto
FROM l GROUP BY CUBE (nombre_credito, anio, nombre_tipo_cliente)
"""
