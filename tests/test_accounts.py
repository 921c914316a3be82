"""Ledgers, allocation, cost, arrears and group reports against reference SQL or a plain walk through the same tables."""

from __future__ import annotations

import datetime as dt
import unicodedata
from collections import defaultdict

import pytest

from comparing import assert_same_rows, duck_rows, normalized, spark_rows, table_folder
from lendflow import jobs, params
from lendflow.operators.groups import tied_groups
from lendflow.plans import accounts, exposure, quality, risk
from lendflow.sources import schemas
from lendflow.sources.tables import Tables

CASES = [
    (jobs.loan_ledger, accounts.LOAN_LEDGER_SQL),
    (jobs.payment_allocation, accounts.PAYMENT_ALLOCATION_SQL),
    (jobs.plan_overlap_exposure, accounts.PLAN_OVERLAP_EXPOSURE_SQL),
    (jobs.delinquency_migration, exposure.DELINQUENCY_MIGRATION_SQL),
    (jobs.time_to_first_late_payment, exposure.TIME_TO_FIRST_LATE_PAYMENT_SQL),
    (jobs.portfolio_cube, exposure.PORTFOLIO_CUBE_SQL),
    (jobs.delivery_reconciliation, quality.DELIVERY_RECONCILIATION_SQL),
    (jobs.delivery_order_delay, quality.DELIVERY_ORDER_DELAY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, job, sql, folder):
    tables_dir = table_folder(folder)
    assert_same_rows(job(spark, tables_dir), tables_dir, sql)


@pytest.mark.parametrize(
    "plan,sql",
    [
        (accounts.loan_ledger, accounts.LOAN_LEDGER_SQL),
        (accounts.payment_allocation, accounts.PAYMENT_ALLOCATION_SQL),
        (quality.delivery_order_delay, quality.DELIVERY_ORDER_DELAY_SQL),
    ],
    ids=["ledger", "allocation", "delay"],
)
def test_crowded_keys_give_the_same_result(spark, plan, sql, monkeypatch):
    monkeypatch.setattr(accounts, "SPAN_PESOS", 1_000_000)
    tables_dir = table_folder("odd")
    assert_same_rows(plan(Tables(spark, tables_dir), crowded=5), tables_dir, sql)


def _tables(spark, **rows):
    made = {name: spark.createDataFrame(rows.get(name, []), schema) for name, schema in schemas.TABLES.items()}
    return Tables(spark, "", made)


def _yearly_factor(principal, due):
    """Plain bisection on the logarithm of the factor."""
    low, high = -800.0, 800.0
    for _ in range(200):
        y = (low + high) / 2
        try:
            worth = sum(v * 2.718281828459045 ** (-y * d / 365) for d, v in due)
        except OverflowError:
            worth = float("inf")
        low, high = (y, high) if worth > principal else (low, y)
    return 2.718281828459045**low


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_effective_cost_repays_the_loan(spark, folder):
    tables_dir = table_folder(folder)
    due = defaultdict(list)
    for loan, date, value in duck_rows(tables_dir, "SELECT nro_solic_credito, fecha_venc_cuota, valor_cuota FROM cuota_credito_cliente"):
        due[loan].append((date, value))
    got = {r.nro_solic_credito: r for r in jobs.loan_effective_cost(spark, tables_dir).collect()}
    loans = duck_rows(tables_dir, "SELECT nro_solic_credito, monto_solicitado, fecha_otorga_cred FROM credito_cliente")
    assert len(got) == len(loans)
    solved = 0
    for loan, principal, granted in loans:
        row, rows = got[loan], due[loan]
        assert (row.cuotas, row.total) == (len(rows), sum(v or 0 for _, v in rows))
        valid = rows and principal and principal > 0 and granted and all(d and v and v > 0 and d > granted for d, v in rows)
        assert (row.factor_anual is not None) == bool(valid)
        if valid and len(rows) < 40:
            assert row.factor_anual == pytest.approx(_yearly_factor(principal, [((d - granted).days, v) for d, v in rows]), rel=1e-9)
            solved += 1
    assert solved


def test_effective_cost_of_known_loans(spark):
    day, year = dt.date(2024, 1, 1), dt.date(2024, 12, 31)
    loans = [(1, 1, 1, day, day, 1, 100_000), (2, 1, 1, day, day, 1, 1), (3, 1, 1, day, day, 2, 0), (4, 1, 1, day, day, 1, 10**15), (5, 1, 1, day, day, 1, 7)]
    dues = [(1, 1, year, 110_000), (2, 1, day + dt.timedelta(1), 10**9), (3, 1, year, 5), (4, 1, day + dt.timedelta(1), 1)]
    t = _tables(spark, credito_cliente=loans, cuota_credito_cliente=[(*d, None, None, None, None) for d in dues])
    got = {r.nro_solic_credito: r.factor_anual for r in accounts.loan_effective_cost(t).collect()}
    assert got[1] == pytest.approx(1.1, rel=1e-12)
    assert [got[k] for k in (2, 3, 4, 5)] == [None] * 4, "too large, no amount, too small and no installments"


def _root(parent, x):
    while parent[x] != x:
        x = parent[x] = parent[parent[x]]
    return x


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_related_groups_match_a_plain_union(spark, folder):
    tables_dir = table_folder(folder)
    customers = duck_rows(tables_dir, "SELECT nro_cliente, numrun FROM cliente")
    parent, by_run = {c: c for c, _ in customers}, defaultdict(list)
    for c, run in customers:
        by_run[run].append(c)
    by_run.pop(None, None)
    ties = [(same[0], other) for same in by_run.values() for other in same[1:]]
    asked = duck_rows(tables_dir, "SELECT l.nro_cliente, s.numrun FROM solicitud_postergacion s JOIN credito_cliente l USING (nro_solic_credito)")
    ties += [(owner, by_run[run][0]) for owner, run in asked if owner in parent and run in by_run]
    for a, b in ties:
        a, b = sorted((_root(parent, a), _root(parent, b)))
        parent[b] = a
    debt = defaultdict(lambda: [0, 0, 0])
    for c in parent:
        debt[_root(parent, c)][0] += 1
    sql = """SELECT l.nro_cliente, count(DISTINCT l.nro_solic_credito), sum(q.valor_cuota) FILTER (WHERE q.nro_cuota IS NOT NULL AND q.fecha_pago_cuota IS NULL)
             FROM credito_cliente l LEFT JOIN cuota_credito_cliente q USING (nro_solic_credito) GROUP BY 1"""
    for c, loans, unpaid in duck_rows(tables_dir, sql):
        if c in parent:
            debt[_root(parent, c)][1] += loans
            debt[_root(parent, c)][2] += int(unpaid or 0)
    want = [(c, _root(parent, c), *debt[_root(parent, c)]) for c in parent]
    assert normalized(spark_rows(jobs.related_borrower_groups(spark, tables_dir))) == normalized(want)


def test_long_chains_and_hubs_are_one_group(spark):
    chain = [(i, i + 1) for i in range(0, 300)]
    hub = [(1000, 1000 + i) for i in range(1, 200)]
    ties = spark.createDataFrame(chain + hub + [(5000, 5000)], "a long, b long")
    groups = defaultdict(list)
    for row in tied_groups(ties).collect():
        groups[row.grupo].append(row.id)
    assert {k: len(v) for k, v in groups.items()} == {0: 301, 1000: 200}


def _plain(name):
    letters = [c for c in unicodedata.normalize("NFD", name or "") if unicodedata.category(c) != "Mn"]
    return "".join("".join(letters).lower().split())


def _one_error(x, y):
    if len(x) > len(y):
        x, y = y, x
    if len(x) < len(y):
        return any(y[:i] + y[i + 1 :] == x for i in range(len(y)))
    differ = [i for i in range(len(x)) if x[i] != y[i]]
    return len(differ) == 1 or (len(differ) == 2 and differ[1] == differ[0] + 1 and x[differ[0]] == y[differ[1]] and x[differ[1]] == y[differ[0]])


def _same_people(rows):
    named = defaultdict(list)
    for c, run, first, last in rows:
        if run is not None and _plain(first) and _plain(last):
            named[_plain(first), _plain(last)].append((c, run))
    return [(a, b, x, y) for group in named.values() for a, x in group for b, y in group if a < b and x != y and abs(len(str(x)) - len(str(y))) < 2 and _one_error(str(x), str(y))]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_same_people_match_all_pairs(spark, folder):
    tables_dir = table_folder(folder)
    want = _same_people(duck_rows(tables_dir, "SELECT nro_cliente, numrun, pnombre, appaterno FROM cliente"))
    assert normalized(spark_rows(jobs.possible_same_person(spark, tables_dir))) == normalized(want)


def test_customers_are_compared_without_gathering_them_in_the_driver(spark, sf001):
    plan = jobs.possible_same_person(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_typing_errors_in_runs(spark):
    runs = [1234, 1243, 2341, 12345, 1224, 134, 1234, 4321, 11, 1, 10, 111, None, 2134, 12034]  # made up for the test
    rows = [(i, run, "José ", "MUÑOZ") if i % 2 else (i, run, "JOSE", "muñoz") for i, run in enumerate(runs)]
    people = [(c, run, "K", first, None, last, None, None, None) for c, run, first, last in rows]
    got = spark_rows(exposure.possible_same_person(_tables(spark, cliente=people)))
    assert normalized(got) == normalized(_same_people(rows)) and got


def test_forecast_is_near_what_came_in_and_looks_at_no_later_payment(spark):
    tables_dir = table_folder("sf0.1")
    got = jobs.cash_receipts_forecast(spark, tables_dir).orderBy("mes").collect()
    sql = """SELECT CAST(date_trunc('month', fecha_pago_cuota) AS DATE), sum(monto_pagado) FROM cuota_credito_cliente
             WHERE fecha_pago_cuota > DATE '2025-06-30' AND fecha_pago_cuota <= DATE '2025-12-31' GROUP BY 1 ORDER BY 1"""
    came = duck_rows(tables_dir, sql)
    assert [r.mes for r in got] == [m for m, _ in came]
    assert sum(r.esperado for r in got) == pytest.approx(float(sum(v for _, v in came)), rel=0.15)
    for row, (_, value) in zip(got, came):
        assert row.esperado == pytest.approx(float(value), rel=0.25)
    t = Tables(spark, tables_dir)
    known = t.cuota_credito_cliente.selectExpr(
        "nro_solic_credito", "nro_cuota", "fecha_venc_cuota", "valor_cuota",
        "if(fecha_pago_cuota <= DATE '2025-06-30', fecha_pago_cuota, NULL) AS fecha_pago_cuota",
        "if(fecha_pago_cuota <= DATE '2025-06-30', monto_pagado, NULL) AS monto_pagado", "saldo_por_pagar", "cod_forma_pago",
    )
    blind = risk.cash_receipts_forecast(t.with_table("cuota_credito_cliente", known), params.FORECAST_FROM)
    assert normalized(spark_rows(blind)) == normalized([tuple(r) for r in got])


def test_empty_tables(spark):
    t = _tables(spark)
    day = params.LAST_KNOWN_DAY
    plans = [
        accounts.loan_ledger(t),
        accounts.payment_allocation(t),
        accounts.loan_effective_cost(t),
        accounts.plan_overlap_exposure(t, day),
        exposure.delinquency_migration(t, *params.MIGRATION_MONTHS),
        exposure.time_to_first_late_payment(t, day),
        exposure.related_borrower_groups(t),
        exposure.possible_same_person(t),
        quality.delivery_reconciliation(t),
        quality.delivery_order_delay(t),
    ]
    assert [p.count() for p in plans] == [0] * len(plans)
    assert [r.esperado for r in risk.cash_receipts_forecast(t, params.FORECAST_FROM).collect()] == [0.0] * 6
