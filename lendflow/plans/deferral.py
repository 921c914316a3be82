"""Installment deferral: extra installments at compound interest, with forgiveness.

A request names a loan, the requester's RUN and a number n of installments to
add. For an accepted request, with N, D and V the loan's highest installment
number, latest due date and largest amount (each taken on its own):

* if the requester's customer has more than one loan, installment N is marked
  paid on D for V (the balance and payment method are left alone);
* installments N+1 .. N+n are added, due i one-month steps after D, for
  ``round(V * (1 + r) ** i)`` with r from the product class and n.

A request is rejected, changing nothing, when its RUN does not resolve to
exactly one customer, when its loan has no installment joined to a loan and a
product, or when n is NULL. Checks run in that order; the first failure wins.
A request of which an amount does not fit a bigint fails as a whole too.

The first three checks never depend on earlier requests, so they are made for
all requests at once. When a loan gets several requests, each one sees the rows
the previous ones added, and V carries the rounding of each of them, which needs
a sequential fold per loan. That fold runs only for loans with more than one
accepted request and for amounts too large for Spark's decimals. It streams each
loan's requests in order with bounded memory, and touches one small record per
request; every other step is a built-in join, aggregate or explode.

Plan shape: installments are reduced to one row per loan before any join, so
the busy credit line costs one row after the map-side partial aggregate; the
product catalog is broadcast after a size check; requests, loans and
customers join on their keys.
"""

from __future__ import annotations

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, IntegerType, LongType, StructField, StructType

from lendflow.functions.dates import report_date, step_months
from lendflow.functions.money import DeferralRates, compound, compound_each, credit_class, deferral_rate, whole_number_range
from lendflow.operators import dml
from lendflow.operators.lookups import OK, lookup_one
from lendflow.sources.tables import Tables

INSTALLMENT_COLUMNS = [
    "nro_solic_credito",
    "nro_cuota",
    "fecha_venc_cuota",
    "valor_cuota",
    "fecha_pago_cuota",
    "monto_pagado",
    "saldo_por_pagar",
    "cod_forma_pago",
]
REQUEST_COLUMNS = ["id_solicitud", "nro_solic_credito", "numrun", "cuotas_post", "recibida_en"]

# Requests of one batch up to this many have their loan ids and installment changes broadcast.
BROADCAST_CHANGES_MAX_ROWS = 500_000


def classify_credit(credito: DataFrame) -> DataFrame:
    return credito.select("cod_credito", "nombre_credito", credit_class(F.col("nombre_credito")).alias("clase"))


def loan_installment_join(t: Tables, installments: DataFrame | None = None) -> DataFrame:
    """Installments with their loan's borrower and product; unknown loans or products drop out."""
    installments = t.cuota_credito_cliente if installments is None else installments
    loans = t.credito_cliente.select("nro_solic_credito", "nro_cliente", "cod_credito")
    return (
        installments.select("nro_solic_credito", "nro_cuota", "fecha_venc_cuota", "valor_cuota")
        .join(loans, "nro_solic_credito", "inner")
        .join(t.dimension("credito"), "cod_credito", "inner")
        .select("nro_solic_credito", "nro_cuota", "fecha_venc_cuota", "valor_cuota", "nro_cliente", "cod_credito", "nombre_credito")
    )


def last_installment_summary(t: Tables, installments: DataFrame | None = None) -> DataFrame:
    """Per loan with a known product: highest number, latest due date, largest amount, row count.

    Installments are aggregated per loan first (partial aggregate before the
    shuffle), then joined to the loan and its product, which keeps the busy
    credit line from flowing through the join row by row.
    """
    installments = t.cuota_credito_cliente if installments is None else installments
    per_loan = installments.groupBy("nro_solic_credito").agg(
        F.max("nro_cuota").alias("ultima_cuota"),
        F.max("fecha_venc_cuota").alias("ultimo_venc"),
        F.max("valor_cuota").alias("mayor_valor"),
        F.count(F.lit(1)).alias("cuotas"),
    )
    loans = t.credito_cliente.select("nro_solic_credito", "nro_cliente", "cod_credito")
    return (
        per_loan.join(loans, "nro_solic_credito", "inner")
        .join(t.dimension("credito"), "cod_credito", "inner")
        .select(
            "nro_solic_credito",
            "nombre_credito",
            F.col("ultima_cuota").cast("int"),
            "ultimo_venc",
            F.col("mayor_valor").cast("bigint"),
            F.col("cuotas").cast("bigint"),
        )
    )


def loan_counts(loans: DataFrame) -> DataFrame:
    """All-time loan count per borrower id (partial aggregate, skew-safe)."""
    return loans.where(F.col("nro_cliente").isNotNull()).groupBy("nro_cliente").agg(F.count(F.lit(1)).alias("creditos"))


def repeat_borrowers(t: Tables) -> DataFrame:
    counts = loan_counts(t.credito_cliente)
    return t.cliente.select("nro_cliente").join(counts, "nro_cliente", "left").select(
        "nro_cliente",
        F.coalesce(F.col("creditos"), F.lit(0)).cast("bigint").alias("creditos"),
        (F.coalesce(F.col("creditos"), F.lit(0)) > 1).alias("recurrente"),
    )


def distinct_requests(requests: DataFrame) -> DataFrame:
    """Resent copies of a request share its id; keep one row per id."""
    return requests.dropDuplicates(["id_solicitud"])


def first_request_per_loan(requests: DataFrame) -> DataFrame:
    """Each loan's earliest request (by receipt time, then id).

    The earliest is found with a grouped ``min`` over (time, id), which Spark
    combines map-side, so a loan with very many requests is not sorted in one
    task; the chosen ids are then kept with a semi join.
    """
    first = requests.groupBy("nro_solic_credito").agg(F.min(F.struct("recibida_en", "id_solicitud")).alias("__first"))
    chosen = first.select(F.col("__first.id_solicitud").alias("id_solicitud"))
    return requests.join(chosen, "id_solicitud", "left_semi")


def lookup_cardinality(t: Tables, requests: DataFrame | None = None) -> DataFrame:
    """Each distinct deferral request with the outcome of its RUN lookup among all customers."""
    requests = distinct_requests(t.solicitud_postergacion if requests is None else requests)
    return lookup_one(requests, t.cliente, "numrun", "numrun", "nro_cliente", "nro_cliente").select(
        "id_solicitud", "numrun", "matches", "estado", "nro_cliente"
    )


def evaluate_requests(t: Tables, requests: DataFrame, rates: DeferralRates = DeferralRates(), installments: DataFrame | None = None) -> DataFrame:
    """Every request with its customer, loan summary, class, rate, outcome and forgiveness flag.

    Adds: nro_cliente (requester), matches, estado, etapa and motivo (NULL when
    accepted), accepted, nombre_credito, clase, N0, D0, V0, tasa, creditos,
    forgive.
    """
    looked = lookup_one(requests.select(*REQUEST_COLUMNS), t.cliente, "numrun", "numrun", "nro_cliente", "nro_cliente")
    summary = last_installment_summary(t, installments).select(
        "nro_solic_credito",
        "nombre_credito",
        F.col("ultima_cuota").alias("N0"),
        F.col("ultimo_venc").alias("D0"),
        F.col("mayor_valor").alias("V0"),
    )
    counts = loan_counts(t.credito_cliente)
    rows = looked.join(summary, "nro_solic_credito", "left").join(counts, "nro_cliente", "left")
    has_loan = F.col("N0").isNotNull()
    etapa = (
        F.when(F.col("estado") != OK, F.lit("customer"))
        .when(~has_loan, F.lit("loan"))
        .when(F.col("cuotas_post").isNull(), F.lit("count"))
    )
    motivo = (
        F.when(F.col("estado") != OK, F.col("estado"))
        .when(~has_loan, F.lit("not_found"))
        .when(F.col("cuotas_post").isNull(), F.lit("invalid"))
    )
    clase = credit_class(F.col("nombre_credito"))
    return rows.select(
        *REQUEST_COLUMNS,
        "nro_cliente",
        "matches",
        "estado",
        etapa.alias("etapa"),
        motivo.alias("motivo"),
        etapa.isNull().alias("accepted"),
        "nombre_credito",
        clase.alias("clase"),
        "N0",
        "D0",
        "V0",
        deferral_rate(clase, F.col("cuotas_post"), rates).alias("tasa"),
        F.coalesce(F.col("creditos"), F.lit(0)).cast("bigint").alias("creditos"),
        (F.coalesce(F.col("creditos"), F.lit(0)) > 1).alias("forgive"),
    )


def rejected(evaluated: DataFrame) -> DataFrame:
    return evaluated.where(~F.col("accepted")).select(*REQUEST_COLUMNS, "etapa", "motivo")


# What the fold finds for a request: the loan's largest amount and the installments added when it is
# its turn, whether its own amounts fit a bigint, and these amounts where ``compound`` can't give them.
FOLDED = [StructField("V", LongType()), StructField("offset", IntegerType()), StructField("fits", BooleanType()), StructField("amounts", ArrayType(LongType()))]


def _fold_requests(accepted: DataFrame) -> DataFrame:
    """Accepted requests with FOLDED, by walking through each loan's requests in order of receipt time, then id.

    Rows are clustered by loan and sorted; only the current loan's amount and
    count are kept between rows and batches, so memory does not grow with the
    number of requests on a loan. A request whose amounts do not fit a bigint
    changes nothing for those after it.
    """
    schema = StructType(accepted.schema.fields + FOLDED)

    def fold(batches):
        loan, value, added = None, None, 0
        for batch in batches:
            found = []
            for row_loan, n, rate, first in zip(*(batch.column(c).to_pylist() for c in ("nro_solic_credito", "cuotas_post", "tasa", "V0"))):
                if row_loan != loan:
                    loan, value, added = row_loan, first, 0
                steps = max(n, 0)
                grows = value is not None and rate != 0
                amounts = compound_each(value, str(rate), steps) if grows else []
                fits = amounts is not None
                found.append((value, added, fits, amounts if fits and grows else None))
                if fits:
                    value, added = max([value, *amounts[-1:]]) if grows else value, added + steps
            columns = [pa.array(list(c), t) for c, t in zip(zip(*found), (pa.int64(), pa.int32(), pa.bool_(), pa.list_(pa.int64())))]
            if found:
                yield pa.RecordBatch.from_arrays([*batch.columns, *columns], schema.names)

    return accepted.repartition("nro_solic_credito").sortWithinPartitions("nro_solic_credito", "recibida_en", "id_solicitud").mapInArrow(fold, schema)


def accepted_states(evaluated: DataFrame, sequential: bool) -> DataFrame:
    """Accepted requests with the loan state each one sees (N, D and V) and whether its amounts fit a bigint.

    With ``sequential`` False every request sees the loan as stored (callers
    pass one request per loan). Otherwise requests of one loan apply in order
    of receipt time, then id.
    """
    accepted = evaluated.where("accepted")
    if sequential:  # counted before the join, so only loans with several requests are brought together by loan
        several = accepted.groupBy("nro_solic_credito").agg(F.count(F.lit(1)).alias("__requests")).where(F.col("__requests") > 1)
        accepted = accepted.join(several, "nro_solic_credito", "left").select(*accepted.columns, "__requests")
    else:
        accepted = accepted.withColumn("__requests", F.lit(None).cast("bigint"))
    alone = F.col("__requests").isNull() & whole_number_range(F.col("V0"), F.col("tasa"), F.col("cuotas_post"))
    staged = accepted.withColumn("__alone", alone)
    simple = staged.where("__alone").select("*", F.col("V0").alias("V"), F.lit(0).alias("offset"), F.lit(True).alias("fits"), F.lit(None).cast("array<bigint>").alias("amounts"))
    both = simple.unionByName(_fold_requests(staged.where("NOT __alone")))
    return both.select(
        "*",
        (F.col("N0") + F.col("offset")).cast("int").alias("N"),
        step_months(F.col("D0"), F.col("offset")).alias("D"),
    ).drop("__requests", "__alone")


def expansion(states: DataFrame) -> DataFrame:
    """New installments of each accepted request: one row per step 1..n (none when n < 1)."""
    n = F.col("cuotas_post")
    steps = F.transform(F.sequence(F.lit(1), n), lambda i: F.struct(i.alias("paso"), F.get("amounts", i - 1).alias("valor")))
    exploded = states.where(n >= 1).select(
        "id_solicitud", "nro_solic_credito", "nombre_credito", "N", "D0", "offset", "V", "tasa", F.explode(F.when(n >= 1, steps)).alias("nueva")
    )
    paso = F.col("nueva.paso")
    return exploded.select(
        "id_solicitud",
        "nro_solic_credito",
        "nombre_credito",
        paso.cast("int").alias("paso"),
        (F.col("N") + paso).cast("int").alias("nro_cuota"),
        step_months(F.col("D0"), F.col("offset") + paso).alias("fecha_venc_cuota"),
        F.coalesce("nueva.valor", compound(F.col("V"), F.col("tasa"), paso)).alias("valor_cuota"),
    )


def forgiveness_changes(states: DataFrame) -> DataFrame:
    """(loan, N, paid date D, paid amount V) per accepted request of a repeat borrower; latest wins per key."""
    changes = states.where("forgive").select(
        "id_solicitud",
        "nro_solic_credito",
        "nombre_credito",
        F.col("N").alias("nro_cuota"),
        F.col("D").alias("fecha_pago_cuota"),
        F.col("V").alias("monto_pagado"),
        "recibida_en",
    )
    latest = changes.groupBy("nro_solic_credito", "nro_cuota").agg(
        F.max(F.struct("recibida_en", "id_solicitud", "fecha_pago_cuota", "monto_pagado", "nombre_credito")).alias("__last")
    )
    return latest.select(
        "nro_solic_credito",
        "nro_cuota",
        F.col("__last.id_solicitud").alias("id_solicitud"),
        F.col("__last.nombre_credito").alias("nombre_credito"),
        F.col("__last.fecha_pago_cuota").alias("fecha_pago_cuota"),
        F.col("__last.monto_pagado").alias("monto_pagado"),
    )


@dataclass
class DeferralResult:
    """Everything one deferral batch produces, as DataFrames over the same inputs.

    ``grown`` is the installments table with the new rows and without the
    forgiveness; ``table`` has both.
    """

    evaluated: DataFrame
    states: DataFrame
    oversized: DataFrame
    new_rows: DataFrame
    forgiven: DataFrame
    grown: DataFrame
    table: DataFrame

    def rejects(self) -> DataFrame:
        """Requests that changed nothing, with stage and reason."""
        oversized = self.oversized.select(*REQUEST_COLUMNS, F.lit("amount").alias("etapa"), F.lit("overflow").alias("motivo"))
        return rejected(self.evaluated).unionByName(oversized)

    def ledger(self) -> DataFrame:
        """Ids of every request this batch handled (applied or rejected)."""
        return self.evaluated.select("id_solicitud").distinct()

    def forgiveness_rows(self) -> DataFrame:
        """Forgiven installments with their new payment values and stored balance and method."""
        stored = self.grown.select("nro_solic_credito", "nro_cuota", "saldo_por_pagar", "cod_forma_pago")
        return stored.join(self.forgiven, ["nro_solic_credito", "nro_cuota"]).select(
            "nro_solic_credito", "nro_cuota", "fecha_pago_cuota", "monto_pagado", "saldo_por_pagar", "cod_forma_pago"
        )

    def audit(self, due: DataFrame | None = None) -> DataFrame:
        """One row per forgiven ('forgiven') or added ('created') installment.

        ``due`` has the due dates and amounts of all installments that can be
        forgiven; without it they are looked for in the whole table.
        """
        due = (self.grown if due is None else due).select("nro_solic_credito", "nro_cuota", "fecha_venc_cuota", "valor_cuota")
        forgiven = due.join(self.forgiven, ["nro_solic_credito", "nro_cuota"]).select(
            "id_solicitud",
            "nro_solic_credito",
            "nro_cuota",
            F.lit("forgiven").alias("accion"),
            "nombre_credito",
            report_date(F.col("fecha_venc_cuota")).alias("fecha_venc_cuota"),
            "valor_cuota",
        )
        created = self.new_rows.select(
            "id_solicitud",
            "nro_solic_credito",
            "nro_cuota",
            F.lit("created").alias("accion"),
            "nombre_credito",
            report_date(F.col("fecha_venc_cuota")).alias("fecha_venc_cuota"),
            "valor_cuota",
        )
        return forgiven.unionByName(created)


def forgivable(installments: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Installments that a batch can forgive: each loan's last one before the batch, and those that the batch adds."""
    last = installments.groupBy("nro_solic_credito").agg(F.max(F.struct("nro_cuota", "fecha_venc_cuota", "valor_cuota")).alias("ultima"))
    return last.select("nro_solic_credito", "ultima.*").unionByName(new_rows.select("nro_solic_credito", "nro_cuota", "fecha_venc_cuota", "valor_cuota"))


def run_deferral(
    t: Tables,
    requests: DataFrame | None = None,
    sequential: bool = False,
    rates: DeferralRates = DeferralRates(),
    applied: DataFrame | None = None,
    materialize: bool = False,
) -> DeferralResult:
    """Apply a batch of deferral requests to the installments table.

    ``sequential`` False applies each loan's earliest request only; True
    applies all of a loan's requests in order. ``applied`` is a ledger of ids
    already applied by earlier runs; those requests are skipped. With
    ``materialize`` the per-request evaluation and states (one small row per
    request) are checkpointed once to the session's checkpoint folder, so the
    table, audit, rejects and ledger written from this result do not each
    recompute the request joins and the per-loan fold, and lineage stays short.
    """
    requests = distinct_requests(t.solicitud_postergacion if requests is None else requests)
    if not sequential:
        requests = first_request_per_loan(requests)  # before the ledger, or a rerun would apply each loan's second request
    if applied is not None:
        requests = requests.join(applied.select("id_solicitud"), "id_solicitud", "left_anti")
    installments = t.cuota_credito_cliente
    asked = requests.select("nro_solic_credito").distinct()
    if materialize and asked.count() <= BROADCAST_CHANGES_MAX_ROWS:
        # Installments of other loans drop out at the scan instead of being summed up too.
        installments = installments.join(F.broadcast(asked), "nro_solic_credito", "left_semi")
    evaluated = evaluate_requests(t, requests, rates, installments)
    if materialize:
        evaluated = evaluated.checkpoint(eager=True)
    states = accepted_states(evaluated, sequential)
    if materialize:
        states = states.checkpoint(eager=True)
    oversized, states = states.where("NOT fits"), states.where("fits")
    new_rows = expansion(states)
    base = t.cuota_credito_cliente
    grown = dml.append_rows(base, new_rows.select("nro_solic_credito", "nro_cuota", "fecha_venc_cuota", "valor_cuota"))
    forgiven = forgiveness_changes(states)
    if materialize and states.count() <= BROADCAST_CHANGES_MAX_ROWS:
        # At most one forgiveness row per accepted request: small enough to send to every task,
        # so the installments table is updated without being shuffled.
        forgiven = F.broadcast(forgiven)
    table = dml.update_by_key(grown, forgiven, ["nro_solic_credito", "nro_cuota"], ["fecha_pago_cuota", "monto_pagado"])
    return DeferralResult(evaluated=evaluated, states=states, oversized=oversized, new_rows=new_rows, forgiven=forgiven, grown=grown, table=table)


def rejected_requests(t: Tables, rates: DeferralRates = DeferralRates()) -> DataFrame:
    """Every distinct request that fails, with stage and reason."""
    return rejected(evaluate_requests(t, distinct_requests(t.solicitud_postergacion), rates))


def deferral_rate_per_request(t: Tables, rates: DeferralRates = DeferralRates()) -> DataFrame:
    """Rate of each distinct request whose loan has a known product."""
    requests = distinct_requests(t.solicitud_postergacion)
    loans = t.credito_cliente.select("nro_solic_credito", "cod_credito")
    products = classify_credit(t.credito)
    rows = requests.join(loans, "nro_solic_credito", "inner").join(t.dimension("credito", products), "cod_credito", "inner")
    return rows.select(
        "id_solicitud",
        "nro_solic_credito",
        "clase",
        "cuotas_post",
        deferral_rate(F.col("clase"), F.col("cuotas_post"), rates).alias("tasa"),
    )


def non_owner_requests(t: Tables, rates: DeferralRates = DeferralRates()) -> DataFrame:
    """Accepted requests whose requester is not the loan's borrower."""
    evaluated = evaluate_requests(t, distinct_requests(t.solicitud_postergacion), rates).where("accepted")
    owners = t.credito_cliente.select("nro_solic_credito", F.col("nro_cliente").alias("titular"))
    return (
        evaluated.join(owners, "nro_solic_credito", "inner")
        .where(~F.col("nro_cliente").eqNullSafe(F.col("titular")))
        .select("id_solicitud", "nro_solic_credito", F.col("nro_cliente").alias("solicitante"), "titular")
    )


def deferral_quote(t: Tables, rates: DeferralRates = DeferralRates()) -> DataFrame:
    """New installments each loan would get for one, two or three deferred months."""
    summary = last_installment_summary(t)
    per_n = summary.select("*", F.explode(F.array(F.lit(1), F.lit(2), F.lit(3))).alias("n"))
    rows = per_n.select("*", F.explode(F.sequence(F.lit(1), F.col("n"))).alias("paso"))
    rate = deferral_rate(credit_class(F.col("nombre_credito")), F.col("n"), rates)
    return rows.select(
        "nro_solic_credito",
        F.col("n").cast("int"),
        (F.col("ultima_cuota") + F.col("paso")).cast("int").alias("nro_cuota"),
        step_months(F.col("ultimo_venc"), F.col("paso")).alias("fecha_venc_cuota"),
        compound(F.col("mayor_valor"), rate, F.col("paso")).alias("valor_cuota"),
    )


def deferral_outcome_summary(result: DeferralResult) -> DataFrame:
    """Per class and n: accepted requests, forgiven ones, installments added and their amount."""
    added = result.new_rows.groupBy("id_solicitud").agg(
        F.count(F.lit(1)).alias("__rows"), F.sum("valor_cuota").alias("__amount")
    )
    states = result.states.join(added, "id_solicitud", "left")
    return states.groupBy("clase", "cuotas_post").agg(
        F.count(F.lit(1)).alias("solicitudes"),
        F.count(F.when(F.col("forgive"), F.lit(1))).alias("condonadas"),
        F.coalesce(F.sum("__rows"), F.lit(0)).cast("bigint").alias("cuotas_nuevas"),
        F.coalesce(F.sum("__amount"), F.lit(0)).cast("bigint").alias("monto_nuevo"),
    )


def requests_per_loan(t: Tables) -> DataFrame:
    requests = distinct_requests(t.solicitud_postergacion).where(F.col("nro_solic_credito").isNotNull())
    return requests.groupBy("nro_solic_credito").agg(
        F.count(F.lit(1)).alias("solicitudes"),
        F.min("recibida_en").alias("primera"),
        F.max("recibida_en").alias("ultima"),
        F.sum("cuotas_post").cast("bigint").alias("cuotas_pedidas"),
    )


# Reference SQL (DuckDB, over the input tables as views). The deferral steps
# are generated by a recursive query that moves one month and one compounding
# step at a time, independently of the closed forms used by the plans above.

_CLASS = """CASE WHEN {label} LIKE '%Hipotecario%' THEN 'mortgage' WHEN {label} LIKE '%Consumo%' THEN 'consumer'
     WHEN {label} LIKE '%Automotriz%' THEN 'auto' ELSE 'other' END"""

_RATE = """CAST(CASE WHEN {label} LIKE '%Hipotecario%' THEN CASE WHEN {n} = 2 THEN 0.005 ELSE 0 END
     WHEN {label} LIKE '%Consumo%' THEN 0.01 WHEN {label} LIKE '%Automotriz%' THEN 0.02 ELSE 0 END AS DECIMAL(4,3))"""

_EVALUATED = """
req AS (SELECT DISTINCT * FROM solicitud_postergacion),
cust AS (SELECT numrun, count(*) AS matches, min(nro_cliente) AS nro_cliente FROM cliente WHERE numrun IS NOT NULL GROUP BY 1),
summ AS (
  SELECT q.nro_solic_credito, max(q.nro_cuota) AS N, max(q.fecha_venc_cuota) AS D, max(q.valor_cuota) AS V,
         min(c.nombre_credito) AS nombre_credito, count(*) AS cuotas
  FROM cuota_credito_cliente q JOIN credito_cliente l USING (nro_solic_credito) JOIN credito c USING (cod_credito)
  GROUP BY 1
),
owned AS (SELECT nro_cliente, count(*) AS creditos FROM credito_cliente WHERE nro_cliente IS NOT NULL GROUP BY 1),
evaluated AS (
  SELECT r.*, cu.nro_cliente, coalesce(cu.matches, 0) AS matches, s.N, s.D, s.V, s.nombre_credito,
         CASE WHEN coalesce(cu.matches, 0) <> 1 THEN 'customer' WHEN s.N IS NULL THEN 'loan'
              WHEN r.cuotas_post IS NULL THEN 'count' END AS etapa,
         CASE WHEN coalesce(cu.matches, 0) = 0 THEN 'not_found' WHEN cu.matches > 1 THEN 'ambiguous'
              WHEN s.N IS NULL THEN 'not_found' WHEN r.cuotas_post IS NULL THEN 'invalid' END AS motivo,
         coalesce(o.creditos, 0) > 1 AS forgive
  FROM req r LEFT JOIN cust cu ON r.numrun = cu.numrun
  LEFT JOIN summ s ON r.nro_solic_credito = s.nro_solic_credito
  LEFT JOIN owned o ON o.nro_cliente = CASE WHEN cu.matches = 1 THEN cu.nro_cliente END
)"""

_FIRST_ACCEPTED = "WITH RECURSIVE " + _EVALUATED + """,
first_req AS (
  SELECT * FROM evaluated
  QUALIFY row_number() OVER (PARTITION BY nro_solic_credito ORDER BY recibida_en, id_solicitud) = 1
),
acc AS (
  SELECT *, """ + _RATE.format(label="nombre_credito", n="cuotas_post") + """ AS r
  FROM first_req WHERE etapa IS NULL
),
steps AS (
  SELECT id_solicitud, nro_solic_credito, 0 AS i, cuotas_post AS n, D AS d, CAST(V AS DECIMAL(33,21)) AS x, r FROM acc
  UNION ALL
  SELECT id_solicitud, nro_solic_credito, i + 1, n,
         CAST(CASE WHEN d = last_day(d) THEN last_day(d + INTERVAL 1 MONTH) ELSE d + INTERVAL 1 MONTH END AS DATE),
         CAST(x * (1 + r) AS DECIMAL(33,21)), r
  FROM steps WHERE i < n
),
new_rows AS (
  SELECT s.id_solicitud, s.nro_solic_credito, CAST(s.i AS INTEGER) AS paso, CAST(a.N + s.i AS INTEGER) AS nro_cuota,
         s.d AS fecha_venc_cuota, CAST(round(s.x) AS BIGINT) AS valor_cuota, a.nombre_credito
  FROM steps s JOIN acc a USING (id_solicitud) WHERE s.i >= 1
),
forgiven AS (SELECT id_solicitud, nro_solic_credito, N AS nro_cuota, D, V, nombre_credito FROM acc WHERE forgive)
"""

CLASSIFY_CREDIT_SQL = "SELECT cod_credito, nombre_credito, " + _CLASS.format(label="nombre_credito") + " AS clase FROM credito"

LOAN_INSTALLMENT_JOIN_SQL = """
SELECT q.nro_solic_credito, q.nro_cuota, q.fecha_venc_cuota, q.valor_cuota, l.nro_cliente, l.cod_credito, c.nombre_credito
FROM cuota_credito_cliente q JOIN credito_cliente l USING (nro_solic_credito) JOIN credito c ON c.cod_credito = l.cod_credito
"""

LAST_INSTALLMENT_SUMMARY_SQL = """
SELECT q.nro_solic_credito, min(c.nombre_credito) AS nombre_credito, max(q.nro_cuota) AS ultima_cuota,
       max(q.fecha_venc_cuota) AS ultimo_venc, max(q.valor_cuota) AS mayor_valor, count(*) AS cuotas
FROM cuota_credito_cliente q JOIN credito_cliente l USING (nro_solic_credito) JOIN credito c ON c.cod_credito = l.cod_credito
GROUP BY q.nro_solic_credito
"""

REPEAT_BORROWERS_SQL = """
SELECT c.nro_cliente, count(l.nro_solic_credito) AS creditos, count(l.nro_solic_credito) > 1 AS recurrente
FROM cliente c LEFT JOIN credito_cliente l ON l.nro_cliente = c.nro_cliente GROUP BY c.nro_cliente
"""

LOOKUP_CARDINALITY_SQL = """
WITH req AS (SELECT DISTINCT * FROM solicitud_postergacion),
cust AS (SELECT numrun, count(*) AS matches, min(nro_cliente) AS nro_cliente FROM cliente WHERE numrun IS NOT NULL GROUP BY 1)
SELECT r.id_solicitud, r.numrun, CAST(coalesce(c.matches, 0) AS BIGINT) AS matches,
       CASE coalesce(c.matches, 0) WHEN 1 THEN 'ok' WHEN 0 THEN 'not_found' ELSE 'ambiguous' END AS estado,
       CASE WHEN c.matches = 1 THEN c.nro_cliente END AS nro_cliente
FROM req r LEFT JOIN cust c ON r.numrun = c.numrun
"""

REJECTED_REQUESTS_SQL = "WITH " + _EVALUATED + """
SELECT id_solicitud, nro_solic_credito, numrun, cuotas_post, recibida_en, etapa, motivo FROM evaluated WHERE etapa IS NOT NULL
"""

NON_OWNER_REQUESTS_SQL = "WITH " + _EVALUATED + """
SELECT e.id_solicitud, e.nro_solic_credito, e.nro_cliente AS solicitante, l.nro_cliente AS titular
FROM evaluated e JOIN credito_cliente l USING (nro_solic_credito)
WHERE e.etapa IS NULL AND e.nro_cliente IS DISTINCT FROM l.nro_cliente
"""

DEFERRAL_RATE_SQL = """
WITH req AS (SELECT DISTINCT * FROM solicitud_postergacion)
SELECT r.id_solicitud, r.nro_solic_credito, """ + _CLASS.format(label="c.nombre_credito") + """ AS clase, r.cuotas_post,
       """ + _RATE.format(label="c.nombre_credito", n="r.cuotas_post") + """ AS tasa
FROM req r JOIN credito_cliente l USING (nro_solic_credito) JOIN credito c ON c.cod_credito = l.cod_credito
"""

REQUESTS_PER_LOAN_SQL = """
WITH req AS (SELECT DISTINCT * FROM solicitud_postergacion)
SELECT nro_solic_credito, count(*) AS solicitudes, min(recibida_en) AS primera, max(recibida_en) AS ultima,
       CAST(sum(cuotas_post) AS BIGINT) AS cuotas_pedidas
FROM req WHERE nro_solic_credito IS NOT NULL GROUP BY 1
"""

INSTALLMENT_EXPANSION_SQL = _FIRST_ACCEPTED + "SELECT id_solicitud, nro_solic_credito, paso, nro_cuota FROM new_rows"

DUE_DATE_ROLL_SQL = _FIRST_ACCEPTED + "SELECT nro_solic_credito, nro_cuota, fecha_venc_cuota FROM new_rows"

COMPOUND_AMOUNT_SQL = _FIRST_ACCEPTED + "SELECT nro_solic_credito, nro_cuota, valor_cuota FROM new_rows"

INSTALLMENT_FORGIVENESS_SQL = _FIRST_ACCEPTED + """
SELECT f.nro_solic_credito, f.nro_cuota, f.D AS fecha_pago_cuota, f.V AS monto_pagado, q.saldo_por_pagar, q.cod_forma_pago
FROM forgiven f JOIN cuota_credito_cliente q USING (nro_solic_credito, nro_cuota)
"""

UPDATE_BY_KEY_SQL = _FIRST_ACCEPTED + """
SELECT q.nro_solic_credito, q.nro_cuota, q.fecha_venc_cuota, q.valor_cuota,
       CASE WHEN f.nro_cuota IS NOT NULL THEN f.D ELSE q.fecha_pago_cuota END AS fecha_pago_cuota,
       CASE WHEN f.nro_cuota IS NOT NULL THEN f.V ELSE q.monto_pagado END AS monto_pagado,
       q.saldo_por_pagar, q.cod_forma_pago
FROM cuota_credito_cliente q LEFT JOIN forgiven f USING (nro_solic_credito, nro_cuota)
"""

APPEND_ROWS_SQL = _FIRST_ACCEPTED + """
SELECT * FROM cuota_credito_cliente
UNION ALL
SELECT nro_solic_credito, nro_cuota, fecha_venc_cuota, valor_cuota, NULL, NULL, NULL, NULL FROM new_rows
"""

INSTALLMENT_DEFERRAL_SQL = _FIRST_ACCEPTED + """
SELECT q.nro_solic_credito, q.nro_cuota, q.fecha_venc_cuota, q.valor_cuota,
       CASE WHEN f.nro_cuota IS NOT NULL THEN f.D ELSE q.fecha_pago_cuota END AS fecha_pago_cuota,
       CASE WHEN f.nro_cuota IS NOT NULL THEN f.V ELSE q.monto_pagado END AS monto_pagado,
       q.saldo_por_pagar, q.cod_forma_pago
FROM cuota_credito_cliente q LEFT JOIN forgiven f USING (nro_solic_credito, nro_cuota)
UNION ALL
SELECT nro_solic_credito, nro_cuota, fecha_venc_cuota, valor_cuota, NULL, NULL, NULL, NULL FROM new_rows
"""

DEFERRAL_AUDIT_SQL = _FIRST_ACCEPTED + """
SELECT f.id_solicitud, f.nro_solic_credito, f.nro_cuota, 'forgiven' AS accion, f.nombre_credito,
       strftime(q.fecha_venc_cuota, '%d/%m/%Y') AS fecha_venc_cuota, q.valor_cuota
FROM forgiven f JOIN cuota_credito_cliente q USING (nro_solic_credito, nro_cuota)
UNION ALL
SELECT id_solicitud, nro_solic_credito, nro_cuota, 'created', nombre_credito, strftime(fecha_venc_cuota, '%d/%m/%Y'), valor_cuota
FROM new_rows
"""

DEFERRAL_OUTCOME_SUMMARY_SQL = _FIRST_ACCEPTED + """,
added AS (SELECT id_solicitud, count(*) AS k, sum(valor_cuota) AS amount FROM new_rows GROUP BY 1)
SELECT """ + _CLASS.format(label="a.nombre_credito") + """ AS clase, a.cuotas_post, count(*) AS solicitudes,
       count(*) FILTER (WHERE a.forgive) AS condonadas, CAST(coalesce(sum(d.k), 0) AS BIGINT) AS cuotas_nuevas,
       CAST(coalesce(sum(d.amount), 0) AS BIGINT) AS monto_nuevo
FROM acc a LEFT JOIN added d USING (id_solicitud) GROUP BY ALL
"""

DEFERRAL_QUOTE_SQL = """
WITH RECURSIVE summ AS (""" + LAST_INSTALLMENT_SUMMARY_SQL + """),
base AS (
  SELECT s.*, n.n, """ + _RATE.format(label="s.nombre_credito", n="n.n") + """ AS r
  FROM summ s CROSS JOIN (VALUES (1), (2), (3)) n(n)
),
steps AS (
  SELECT nro_solic_credito, n, 0 AS i, ultima_cuota AS last_no, ultimo_venc AS d, CAST(mayor_valor AS DECIMAL(33,21)) AS x, r FROM base
  UNION ALL
  SELECT nro_solic_credito, n, i + 1, last_no,
         CAST(CASE WHEN d = last_day(d) THEN last_day(d + INTERVAL 1 MONTH) ELSE d + INTERVAL 1 MONTH END AS DATE),
         CAST(x * (1 + r) AS DECIMAL(33,21)), r
  FROM steps WHERE i < n
)
SELECT nro_solic_credito, CAST(n AS INTEGER) AS n, CAST(last_no + i AS INTEGER) AS nro_cuota, d AS fecha_venc_cuota,
       CAST(round(x) AS BIGINT) AS valor_cuota
FROM steps WHERE i >= 1
"""
