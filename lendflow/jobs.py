"""Runnable jobs: each takes a session and the folder of input tables.

Every function here reads the whole input tables of ``tables_dir`` with their
declared schemas and returns a DataFrame. Jobs that change a table publish it
as a new version under ``store_root`` (by default a fresh folder under the
session's ``spark.checkpoint.dir``) and return the published rows read back,
so the result is what a later reader would see.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendflow import params
from lendflow.functions.money import DeferralRates, LoyaltyRates
from lendflow.operators import dml
from lendflow.plans import accounts as acc
from lendflow.plans import credentials as cred
from lendflow.plans import deferral as dfr
from lendflow.plans import exposure as exp
from lendflow.plans import loyalty as loy
from lendflow.plans import portfolio as pf
from lendflow.plans import quality as qa
from lendflow.plans import reports as rep
from lendflow.plans import risk
from lendflow.session import ensure_checkpoint_dir, work_dir
from lendflow.sources import ingest, schemas
from lendflow.sources.tables import Tables
from lendflow.sources.versioned import MAIN, PublishResult, VersionedTable
from lendflow.streaming.deferral_stream import run_deferral_stream
from lendflow.streaming.loyalty_stream import run_loyalty_stream
from lendflow.streaming.volume import run_volume_stream

P = params.PROCESS_DATE


def _tables(spark: SparkSession, tables_dir: str) -> Tables:
    return Tables(spark, tables_dir)


def _store(spark: SparkSession, store_root: str | None, purpose: str) -> VersionedTable:
    ensure_checkpoint_dir(spark)  # jobs with a store of their own checkpoint too
    return VersionedTable(spark, store_root or work_dir(spark, purpose))


def _empty(spark: SparkSession, schema) -> DataFrame:
    return spark.createDataFrame([], schema)


def _published(store: VersionedTable, schema, part: str = MAIN) -> DataFrame:
    frame = store.read(part, schema=schema)
    return frame if frame is not None else _empty(store.spark, schema)


# --------------------------------------------------------------------------- scans and table operators


def table_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The installments table, every row and column, with its declared schema."""
    return _tables(spark, tables_dir).cuota_credito_cliente


def row_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    names = ["empleado", "cliente", "credito_cliente", "cuota_credito_cliente", "solicitud_postergacion", "solicitud_puntos", "cliente_todosuma"]
    return rep.row_counts({name: t.get(name) for name in names})


def filter_by_key(spark: SparkSession, tables_dir: str, loan: int | None = params.FETCH_LOAN, number: int | None = params.FETCH_INSTALLMENT) -> DataFrame:
    return rep.filter_by_key(_tables(spark, tables_dir).cuota_credito_cliente, loan, number)


def filter_in_list(spark: SparkSession, tables_dir: str, ids: Iterable[int | None] = params.LOOKUP_IDS) -> DataFrame:
    return rep.filter_in_list(_tables(spark, tables_dir).credito_cliente, ids)


def delete_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    return loy.delete_requested(_tables(spark, tables_dir))


def upsert_by_key(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> DataFrame:
    """Merge fresh identity rows into the loyalty table and publish it as one new version."""
    store = _store(spark, store_root, "loyalty-identity")
    store.publish({MAIN: loy.identity_upsert(_tables(spark, tables_dir))})
    return _published(store, schemas.CLIENTE_TODOSUMA)


def update_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Installments with the first deferral requests' forgiveness applied (payment date and amount)."""
    t = _tables(spark, tables_dir)
    result = dfr.run_deferral(t, materialize=True)
    return dml.update_by_key(t.cuota_credito_cliente, result.forgiven, ["nro_solic_credito", "nro_cuota"], ["fecha_pago_cuota", "monto_pagado"])


def append_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Installments plus the rows the first deferral requests generate, payment columns empty."""
    t = _tables(spark, tables_dir)
    result = dfr.run_deferral(t)
    return dml.append_rows(t.cuota_credito_cliente, result.new_rows)


def lookup_cardinality(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dfr.lookup_cardinality(_tables(spark, tables_dir))


# --------------------------------------------------------------------------- loyalty


def customer_identity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return loy.customer_identity(_tables(spark, tables_dir).cliente)


def customer_type_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return loy.customer_type_join(t.cliente, t.tipo_cliente)


def filter_prior_year(spark: SparkSession, tables_dir: str, process_date: dt.date = P) -> DataFrame:
    return loy.filter_prior_year(_tables(spark, tables_dir).credito_cliente, process_date)


def annual_credit_total(spark: SparkSession, tables_dir: str, process_date: dt.date = P) -> DataFrame:
    t = _tables(spark, tables_dir)
    return loy.annual_credit_total(t.cliente, t.credito_cliente, process_date)


def base_points(spark: SparkSession, tables_dir: str, process_date: dt.date = P) -> DataFrame:
    t = _tables(spark, tables_dir)
    return loy.base_points(loy.annual_credit_total(t.cliente, t.credito_cliente, process_date))


def tier_bonus_points(spark: SparkSession, tables_dir: str, process_date: dt.date = P) -> DataFrame:
    return loy.tier_bonus_points(_tables(spark, tables_dir), process_date)


def resolve_customer(spark: SparkSession, tables_dir: str) -> DataFrame:
    return loy.resolve_customer(_tables(spark, tables_dir)).select("id_solicitud", "numrun", "matches", "estado", "nro_cliente")


def loyalty_points(spark: SparkSession, tables_dir: str, process_date: dt.date = P, rates: LoyaltyRates = LoyaltyRates(), store_root: str | None = None) -> DataFrame:
    """Upsert every processed customer's points and publish the loyalty table with its audit rows."""
    t = _tables(spark, tables_dir)
    store = _store(spark, store_root, "loyalty")
    rows = loy.loyalty_rows(t, process_date, rates).checkpoint()  # for the table and its audit
    previous = store.read(MAIN, schema=schemas.CLIENTE_TODOSUMA)
    base = t.cliente_todosuma if previous is None else previous
    store.publish({MAIN: dml.upsert_by_key(base, rows, ["nro_cliente"]), "audit": loy.loyalty_audit(rows, process_date)})
    return _published(store, schemas.CLIENTE_TODOSUMA)


def loyalty_points_requests(spark: SparkSession, tables_dir: str, process_date: dt.date = P, rates: LoyaltyRates = LoyaltyRates(), store_root: str | None = None) -> DataFrame:
    """Process the loyalty request feed: upsert resolved customers, reject the rest, audit each one."""
    t = _tables(spark, tables_dir)
    store = _store(spark, store_root, "loyalty-requests")
    resolved = loy.resolve_customer(t).checkpoint()
    rows = loy.loyalty_rows(t, process_date, rates, customers=loy.resolved_customers(resolved)).checkpoint()
    previous = store.read(MAIN, schema=schemas.CLIENTE_TODOSUMA)
    base = t.cliente_todosuma if previous is None else previous
    store.publish(
        {
            MAIN: dml.upsert_by_key(base, rows, ["nro_cliente"]),
            "rejects": loy.loyalty_rejects(resolved),
            "audit": loy.loyalty_audit(rows, process_date),
        }
    )
    return _published(store, schemas.CLIENTE_TODOSUMA)


def loyalty_full_refresh(spark: SparkSession, tables_dir: str, process_date: dt.date = P, store_root: str | None = None) -> DataFrame:
    """Replace the loyalty table with a whole new version computed for all customers."""
    store = _store(spark, store_root, "loyalty-refresh")
    store.publish({MAIN: loy.loyalty_full_refresh(_tables(spark, tables_dir), process_date)})
    return _published(store, schemas.CLIENTE_TODOSUMA)


def publish_loyalty_refresh(spark: SparkSession, tables_dir: str, process_date: dt.date = P, store_root: str | None = None) -> tuple[DataFrame, PublishResult, int]:
    """Stage a full refresh and publish it only if rows written equal customers expected and exceed zero.

    The store starts from the current loyalty table; a refused refresh leaves
    that version in place. Returns the published table, the outcome and the
    expected count.
    """
    t = _tables(spark, tables_dir)
    store = _store(spark, store_root, "loyalty-publish")
    if store.current_version() is None:
        store.publish({MAIN: t.cliente_todosuma})
    expected = loy.customer_type_join(t.cliente, t.tipo_cliente).count()

    def check(counts: dict[str, int]):
        written = counts[MAIN]
        if written == expected and expected > 0:
            return True, ""
        return False, f"written {written}, expected {expected}"

    result = store.publish({MAIN: loy.loyalty_full_refresh(t, process_date)}, check=check)
    return _published(store, schemas.CLIENTE_TODOSUMA), result, expected


def reconciled_publish(spark: SparkSession, tables_dir: str, process_date: dt.date = P, store_root: str | None = None) -> DataFrame:
    table, _result, _expected = publish_loyalty_refresh(spark, tables_dir, process_date, store_root)
    return table


def loyalty_audit(spark: SparkSession, tables_dir: str, process_date: dt.date = P) -> DataFrame:
    return loy.loyalty_request_audit(_tables(spark, tables_dir), process_date)


def loyalty_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return loy.loyalty_rejects(loy.resolve_customer(_tables(spark, tables_dir)))


def loyalty_points_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return loy.loyalty_points_by_year(_tables(spark, tables_dir))


def loyalty_tier_summary(spark: SparkSession, tables_dir: str, process_date: dt.date = P) -> DataFrame:
    return loy.loyalty_tier_summary(_tables(spark, tables_dir), process_date)


def loyalty_drift(spark: SparkSession, tables_dir: str, process_date: dt.date = P) -> DataFrame:
    return loy.loyalty_drift(_tables(spark, tables_dir), process_date)


def loyalty_feed_ingest(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> DataFrame:
    """Collapse resent loyalty requests, quarantine those without a RUN, and publish both with counts."""
    result = ingest.ingest_loyalty_feed(_tables(spark, tables_dir).solicitud_puntos)
    store = _store(spark, store_root, "loyalty-feed")
    store.publish({MAIN: result.kept, "quarantine": result.quarantined, "counts": result.counts()})
    return _published(store, result.kept.schema)


# --------------------------------------------------------------------------- credentials


def employee_full_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cred.employee_full_name(_tables(spark, tables_dir).empleado)


def tenure_years(spark: SparkSession, tables_dir: str, process_date: dt.date = P) -> DataFrame:
    return cred.tenure_years(_tables(spark, tables_dir).empleado, process_date)


def usernames(spark: SparkSession, tables_dir: str, process_date: dt.date = P) -> DataFrame:
    return cred.usernames(_tables(spark, tables_dir), process_date)


def surname_letters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cred.surname_letters(_tables(spark, tables_dir).empleado)


def passwords(spark: SparkSession, tables_dir: str, process_date: dt.date = P) -> DataFrame:
    return cred.passwords(_tables(spark, tables_dir).empleado, process_date)


def marital_status_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cred.marital_status_lookup(_tables(spark, tables_dir))


def username_collisions(spark: SparkSession, tables_dir: str, process_date: dt.date = P) -> DataFrame:
    return cred.username_collisions(_tables(spark, tables_dir), process_date)


def employee_tenure_bands(spark: SparkSession, tables_dir: str, process_date: dt.date = P) -> DataFrame:
    return cred.employee_tenure_bands(_tables(spark, tables_dir), process_date)


def credentials_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cred.reconciliation(_tables(spark, tables_dir))


def publish_credentials(spark: SparkSession, tables_dir: str, process_date: dt.date = P, store_root: str | None = None) -> tuple[DataFrame, PublishResult, dict[str, int]]:
    """Build credentials and replace the credentials table only if every employee got one.

    Employees read and rows written are counted while the staged version is
    written (one pass); the version is published only when they are equal and
    above zero. Otherwise the staged files are removed and the previous table
    stays current. Returns the published table, the outcome and the counts.
    """
    from pyspark.sql import Observation

    t = _tables(spark, tables_dir)
    store = _store(spark, store_root, "credentials")
    observation = Observation("credentials_source")
    rows = cred.credential_rows(t, process_date).observe(
        observation, F.count(F.lit(1)).alias("esperados"), F.count(F.when(F.col("__ok"), F.lit(1))).alias("escritos")
    )
    staged = rows.where("__ok").drop("__ok")
    counts: dict[str, int] = {}

    def check(written: dict[str, int]):
        metrics = observation.get
        counts.update({"esperados": int(metrics["esperados"]), "escritos": int(written[MAIN])})
        ok = counts["escritos"] == counts["esperados"] and counts["esperados"] > 0
        return ok, "" if ok else f"written {counts['escritos']}, expected {counts['esperados']}"

    result = store.publish({MAIN: staged}, check=check)
    return _published(store, schemas.USUARIO_CLAVE), result, counts


def full_refresh(spark: SparkSession, tables_dir: str, process_date: dt.date = P, store_root: str | None = None) -> DataFrame:
    """Replace the credentials table wholesale with freshly built rows (truncate and reload).

    Nothing of the previous version is kept; employees whose marital status
    does not resolve to exactly one row get no credentials. The all-or-nothing
    variant that refuses to publish a partial load is ``employee_credentials``.
    """
    store = _store(spark, store_root, "credentials-refresh")
    rows = cred.credential_rows(_tables(spark, tables_dir), process_date).where("__ok").drop("__ok")
    store.publish({MAIN: rows})
    return _published(store, schemas.USUARIO_CLAVE)


def employee_credentials(spark: SparkSession, tables_dir: str, process_date: dt.date = P, store_root: str | None = None) -> DataFrame:
    """The credentials published by this run: none if it was refused, though the store keeps its earlier table then."""
    table, result, _counts = publish_credentials(spark, tables_dir, process_date, store_root)
    return table if result.published else _empty(spark, schemas.USUARIO_CLAVE)


def credentials_report(spark: SparkSession, tables_dir: str, process_date: dt.date = P, store_root: str | None = None) -> DataFrame:
    return rep.credentials_report(employee_credentials(spark, tables_dir, process_date, store_root))


def run_check_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return qa.run_check_validation(_tables(spark, tables_dir))


# --------------------------------------------------------------------------- deferral


def classify_credit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dfr.classify_credit(_tables(spark, tables_dir).credito)


def deferral_rate(spark: SparkSession, tables_dir: str, rates: DeferralRates = DeferralRates()) -> DataFrame:
    return dfr.deferral_rate_per_request(_tables(spark, tables_dir), rates)


def loan_installment_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dfr.loan_installment_join(_tables(spark, tables_dir))


def last_installment_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dfr.last_installment_summary(_tables(spark, tables_dir))


def repeat_borrowers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dfr.repeat_borrowers(_tables(spark, tables_dir))


def _first_requests(spark: SparkSession, tables_dir: str) -> dfr.DeferralResult:
    return dfr.run_deferral(_tables(spark, tables_dir), materialize=True)


def installment_forgiveness(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _first_requests(spark, tables_dir).forgiveness_rows()


def installment_expansion(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _first_requests(spark, tables_dir).new_rows.select("id_solicitud", "nro_solic_credito", "paso", "nro_cuota")


def due_date_roll(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _first_requests(spark, tables_dir).new_rows.select("nro_solic_credito", "nro_cuota", "fecha_venc_cuota")


def compound_amount(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _first_requests(spark, tables_dir).new_rows.select("nro_solic_credito", "nro_cuota", "valor_cuota")


def deferral_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _first_requests(spark, tables_dir).audit()


def rejected_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dfr.rejected_requests(_tables(spark, tables_dir))


def deferral_quote(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dfr.deferral_quote(_tables(spark, tables_dir))


def non_owner_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dfr.non_owner_requests(_tables(spark, tables_dir))


def requests_per_loan(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dfr.requests_per_loan(_tables(spark, tables_dir))


def deferral_outcome_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dfr.deferral_outcome_summary(_first_requests(spark, tables_dir))


def publish_deferral(t: Tables, store: VersionedTable, sequential: bool, requests: DataFrame | None = None) -> PublishResult:
    """Apply a deferral batch to the store's current installments and publish one new version.

    The new version holds the changed table, the batch's rejects and audit
    rows, and the ids of the requests it handled; requests in the ledger of any
    version are skipped, so a rerun or a restart applies none twice. The
    installments are never overwritten in place: the new version is written
    beside the one being read.
    """
    current = store.read(MAIN, schema=schemas.CUOTA_CREDITO_CLIENTE)
    ledger = store.history("ledger", schemas.LEDGER)
    if current is not None:
        t = t.with_table("cuota_credito_cliente", current)
    result = dfr.run_deferral(t, requests=requests, sequential=sequential, applied=ledger, materialize=True)
    handled = result.ledger().select("id_solicitud", F.lit(True).alias("applied"))
    return store.publish(
        {MAIN: result.table, "rejects": result.rejects(), "audit": result.audit(), "ledger": handled}
    )


def installment_deferral(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> DataFrame:
    """Apply each loan's first deferral request and publish the installments table."""
    store = _store(spark, store_root, "deferral")
    publish_deferral(_tables(spark, tables_dir), store, sequential=False)
    return _published(store, schemas.CUOTA_CREDITO_CLIENTE)


def repeated_deferral(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> DataFrame:
    """Apply all deferral requests, several per loan in arrival order, and publish the installments table."""
    store = _store(spark, store_root, "deferral-all")
    publish_deferral(_tables(spark, tables_dir), store, sequential=True)
    return _published(store, schemas.CUOTA_CREDITO_CLIENTE)


def deferral_rerun_guard(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> DataFrame:
    """Run the full deferral twice over the same requests; the ledger makes the second run change nothing."""
    store = _store(spark, store_root, "deferral-rerun")
    t = _tables(spark, tables_dir)
    publish_deferral(t, store, sequential=True)
    publish_deferral(t, store, sequential=True)
    return _published(store, schemas.CUOTA_CREDITO_CLIENTE)


def deferral_feed_ingest(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> DataFrame:
    """Collapse resent deferral requests, quarantine incomplete ones, and publish both with counts."""
    result = ingest.ingest_deferral_feed(_tables(spark, tables_dir).solicitud_postergacion)
    store = _store(spark, store_root, "deferral-feed")
    store.publish({MAIN: result.kept, "quarantine": result.quarantined, "counts": result.counts()})
    return _published(store, schemas.SOLICITUD_POSTERGACION)


def schedule_report(spark: SparkSession, tables_dir: str, loans: Iterable[int] = params.REPORT_LOANS) -> DataFrame:
    return rep.schedule_report(_tables(spark, tables_dir).cuota_credito_cliente, loans)


# Rows per extract file: bounds file size however many installments a month holds.
EXTRACT_ROWS_PER_FILE = 500_000


def schedule_extract(spark: SparkSession, tables_dir: str, store_root: str | None = None, tasks: int | None = None) -> DataFrame:
    """Write the installments partitioned by due year and month, as one atomically published version.

    Rows are range-partitioned on (year, month, loan, number): Spark samples
    the keys and cuts them into ranges of similar row counts, so each task
    writes a few contiguous months, a crowded month is split across tasks,
    and files are further capped in rows.
    """
    rows = rep.with_due_partition(_tables(spark, tables_dir).cuota_credito_cliente)
    tasks = tasks or int(spark.conf.get("spark.sql.shuffle.partitions"))
    laid_out = rows.repartitionByRange(tasks, "anio", "mes", "nro_solic_credito", "nro_cuota")
    store = _store(spark, store_root, "schedule-extract")
    previous = spark.conf.get("spark.sql.files.maxRecordsPerFile", "0")
    spark.conf.set("spark.sql.files.maxRecordsPerFile", str(EXTRACT_ROWS_PER_FILE))
    try:
        store.publish({MAIN: laid_out}, partition_by=["anio", "mes"])
    finally:
        spark.conf.set("spark.sql.files.maxRecordsPerFile", previous)
    return store.read(MAIN, schema=rows.schema)


# --------------------------------------------------------------------------- portfolio and quality


def monthly_due_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pf.monthly_due_totals(_tables(spark, tables_dir))


def overdue_aging(spark: SparkSession, tables_dir: str, cutoff: dt.date = params.CUTOFF_DATE) -> DataFrame:
    return pf.overdue_aging(_tables(spark, tables_dir), cutoff)


def portfolio_by_product_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pf.portfolio_by_product_year(_tables(spark, tables_dir))


def customer_credit_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pf.customer_credit_rollup(_tables(spark, tables_dir))


def top_borrowers(spark: SparkSession, tables_dir: str, year: int = params.TOP_YEAR, k: int = params.TOP_K) -> DataFrame:
    return pf.top_borrowers(_tables(spark, tables_dir), year, k)


def payment_method_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pf.payment_method_mix(_tables(spark, tables_dir))


def late_payment_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pf.late_payment_rate(_tables(spark, tables_dir))


def repeat_borrower_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pf.repeat_borrower_share(_tables(spark, tables_dir))


def next_due_installment(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pf.next_due_installment(_tables(spark, tables_dir))


def due_soon_notice(spark: SparkSession, tables_dir: str, start: dt.date = params.CUTOFF_DATE, days: int = params.NOTICE_DAYS) -> DataFrame:
    return pf.due_soon_notice(_tables(spark, tables_dir), start, days)


def loan_open_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pf.loan_open_balance(_tables(spark, tables_dir))


def approx_distinct_borrowers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pf.approx_distinct_borrowers(_tables(spark, tables_dir))


def approx_amount_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pf.approx_amount_quantiles(_tables(spark, tables_dir))


def installment_sample_audit(spark: SparkSession, tables_dir: str, fraction: float = params.SAMPLE_FRACTION, seed: int = params.SAMPLE_SEED) -> DataFrame:
    return pf.installment_sample_audit(_tables(spark, tables_dir), fraction, seed)


def installment_class_counts(spark: SparkSession, tables_dir: str) -> dict[str, int]:
    """Installments per product class (a small grouped count), e.g. to size an audit sample."""
    rows = pf.installment_class(_tables(spark, tables_dir)).groupBy("clase").count().collect()
    return {r.clase: int(r["count"]) for r in rows}


def installment_integrity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return qa.installment_integrity(_tables(spark, tables_dir))


def orphan_loans(spark: SparkSession, tables_dir: str) -> DataFrame:
    return qa.orphan_loans(_tables(spark, tables_dir))


def shared_run_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return qa.shared_run_customers(_tables(spark, tables_dir))


def payment_consistency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return qa.payment_consistency(_tables(spark, tables_dir))


def late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return qa.late_arrivals(_tables(spark, tables_dir))


def delivery_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return qa.delivery_reconciliation(_tables(spark, tables_dir))


def delivery_order_delay(spark: SparkSession, tables_dir: str) -> DataFrame:
    return qa.delivery_order_delay(_tables(spark, tables_dir))


# --------------------------------------------------------------------------- accounts and exposure


def loan_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    return acc.loan_ledger(_tables(spark, tables_dir))


def payment_allocation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return acc.payment_allocation(_tables(spark, tables_dir))


def loan_effective_cost(spark: SparkSession, tables_dir: str) -> DataFrame:
    return acc.loan_effective_cost(_tables(spark, tables_dir))


def plan_overlap_exposure(spark: SparkSession, tables_dir: str, last_day: dt.date = params.LAST_KNOWN_DAY) -> DataFrame:
    return acc.plan_overlap_exposure(_tables(spark, tables_dir), last_day)


def delinquency_migration(spark: SparkSession, tables_dir: str, months: tuple[dt.date, dt.date] = params.MIGRATION_MONTHS) -> DataFrame:
    return exp.delinquency_migration(_tables(spark, tables_dir), *months)


def time_to_first_late_payment(spark: SparkSession, tables_dir: str, last_day: dt.date = params.LAST_KNOWN_DAY) -> DataFrame:
    return exp.time_to_first_late_payment(_tables(spark, tables_dir), last_day)


def related_borrower_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    return exp.related_borrower_groups(_tables(spark, tables_dir))


def possible_same_person(spark: SparkSession, tables_dir: str) -> DataFrame:
    return exp.possible_same_person(_tables(spark, tables_dir))


def portfolio_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    return exp.portfolio_cube(_tables(spark, tables_dir))


# --------------------------------------------------------------------------- streams


def loyalty_request_stream(spark: SparkSession, tables_dir: str, process_date: dt.date = P, store_root: str | None = None, checkpoint: str | None = None) -> DataFrame:
    """Run the loyalty request job over the feed read as a stream until the available input is processed."""
    store_root = store_root or work_dir(spark, "loyalty-stream")
    return run_loyalty_stream(spark, tables_dir, store_root, checkpoint or f"{store_root}/_checkpoint", process_date)


def deferral_request_stream(spark: SparkSession, tables_dir: str, store_root: str | None = None, checkpoint: str | None = None) -> DataFrame:
    """Apply the deferral feed read as a stream, in event-time order per loan, then apply the held requests."""
    store_root = store_root or work_dir(spark, "deferral-stream")
    return run_deferral_stream(
        spark, tables_dir, store_root, checkpoint or f"{store_root}/_checkpoint", params.WATERMARK, buckets=params.STREAM_BUCKETS
    )


def request_volume_stream(spark: SparkSession, tables_dir: str, store_root: str | None = None, checkpoint: str | None = None) -> DataFrame:
    """Requests per feed and hour of receipt, counted from both feeds read as streams."""
    store_root = store_root or work_dir(spark, "volume-stream")
    table = run_volume_stream(spark, tables_dir, store_root, checkpoint or f"{store_root}/_checkpoint", params.WATERMARK)
    return table.select("feed", "hora", "solicitudes")


# --------------------------------------------------------------------------- learned and forecast views


def late_payment_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    return risk.late_payment_risk(_tables(spark, tables_dir))


def deferral_demand_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    return risk.deferral_demand_forecast(_tables(spark, tables_dir))


def cash_receipts_forecast(spark: SparkSession, tables_dir: str, known_until: dt.date = params.FORECAST_FROM) -> DataFrame:
    return risk.cash_receipts_forecast(_tables(spark, tables_dir), known_until)
