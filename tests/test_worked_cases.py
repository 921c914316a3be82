"""Hand-made cases for the exact rules: credentials, loyalty tiers, new installments, publish outcomes.

All names, RUN numbers and amounts below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest

from lendflow import jobs
from lendflow.functions.money import compound_exact
from lendflow.plans import credentials as cred
from lendflow.plans import deferral as dfr
from lendflow.plans import loyalty as loy
from lendflow.sources import schemas
from lendflow.sources.tables import Tables
from lendflow.sources.versioned import MAIN, VersionedTable

D = dt.date
P = D(2025, 2, 28)

STATUSES = [(10, "Casado"), (20, "Divorciado"), (30, "Soltero"), (40, "Viudo"), (50, "Separado"), (60, "Acuerdo civil")]

EMPLOYEES = [
    (100, 12345678, "5", "Camila", "Paz", "Rojas", "Vera", D(1985, 6, 10), D(2010, 3, 15), 450000, 10),
    (110, 9876543, "K", "Li", None, "Lagos", "Díaz", D(1990, 12, 31), D(2016, 2, 29), 380457, 30),
    (120, 15000111, "0", "Ana", "José", "O", None, D(1978, 1, 1), D(2015, 2, 28), 100, 40),
    (130, 20111222, "3", "Bruno", "Paz", "Muñoz", "Vera", D(2000, 5, 5), None, 501001, 50),
    (140, 20111222, "3", "Bruno", "Paz", "Muñoz", "Vera", D(2000, 5, 5), D(2025, 3, 1), 501001, 60),
]

EXPECTED_CREDENTIALS = {
    100: ("Camila Paz Rojas Vera", "cCAM6*0514", "31987999ro100022025"),
    110: ("Li  Lagos Díaz", "sLI2*7K9X", "71992456ls110022025"),
    120: ("Ana José O", "vANA3*0010", "01980120022025"),
    130: ("Bruno Paz Muñoz Vera", "sBRU5*13", "12002000oz130022025"),
    140: ("Bruno Paz Muñoz Vera", "aBRU5*13-1X", "12002000mu140022025"),
}


def _tables(spark, **frames):
    return Tables(spark, "/nonexistent", {name: spark.createDataFrame(rows, schemas.TABLES[name]) for name, rows in frames.items()})


def test_credentials_worked_cases(spark):
    t = _tables(spark, empleado=EMPLOYEES, estado_civil=STATUSES)
    rows = {r.id_emp: (r.nombre_empleado, r.nombre_usuario, r.clave_usuario) for r in cred.credential_rows(t, P).collect()}
    assert rows == EXPECTED_CREDENTIALS


def test_tenure_cases(spark):
    t = _tables(spark, empleado=EMPLOYEES, estado_civil=STATUSES)
    years = {r.id_emp: (r.antiguedad, r.junior) for r in cred.tenure_years(t.empleado, P).collect()}
    assert years == {100: (14, False), 110: (9, True), 120: (10, False), 130: (None, None), 140: (-1, True)}


def test_surname_letters_short_surname(spark):
    rows = [(i, None, None, None, None, "O", None, None, None, None, status) for i, status in enumerate([10, 20, 40, None])]
    t = _tables(spark, empleado=rows)
    letters = {r.id_emp: r.letras for r in cred.surname_letters(t.empleado).collect()}
    assert letters == {0: "O", 1: "OO", 2: None, 3: None}


def test_credentials_publish_nothing_when_a_status_is_missing(spark, tmp_path):
    bad = EMPLOYEES + [(150, 1, "1", "Eva", None, "Soto", None, D(1999, 1, 1), D(2020, 1, 1), 1000, 70)]
    store = str(tmp_path / "cred")
    table_dir = _write_tables(spark, tmp_path / "ok", empleado=EMPLOYEES, estado_civil=STATUSES)
    first = jobs.employee_credentials(spark, table_dir, P, store_root=store)
    assert first.count() == 5
    bad_dir = _write_tables(spark, tmp_path / "bad", empleado=bad, estado_civil=STATUSES)
    table, result, counts = jobs.publish_credentials(spark, bad_dir, P, store_root=store)
    assert not result.published
    assert counts == {"esperados": 6, "escritos": 5}
    assert sorted(r.id_emp for r in table.collect()) == [100, 110, 120, 130, 140]
    assert VersionedTable(spark, store).current_version() == 1


def test_credentials_publish_nothing_without_employees(spark, tmp_path):
    empty_dir = _write_tables(spark, tmp_path / "empty", empleado=[], estado_civil=STATUSES)
    table, result, counts = jobs.publish_credentials(spark, empty_dir, P, store_root=str(tmp_path / "store"))
    assert not result.published and counts["esperados"] == 0
    assert table.count() == 0


def _write_tables(spark, folder, **frames) -> str:
    for name, rows in frames.items():
        spark.createDataFrame(rows, schemas.TABLES[name]).write.parquet(str(folder / f"{name}.parquet"))
    return str(folder)


LOYALTY_TYPES = [(1, "Trabajadores dependientes"), (2, "Trabajadores independientes"), (3, "trabajadores independientes")]


@pytest.mark.parametrize(
    "type_code,amounts,units,points",
    [
        (2, [], 0, 0),
        (2, [99999], 0, 0),
        (2, [60000, 60000], 1, 1300),
        (2, [1000000], 10, 13000),
        (2, [1000001], 10, 15000),
        (2, [3000000], 30, 45000),
        (2, [3000001], 30, 52500),
        (1, [3000001], 30, 36000),
        (3, [3000001], 30, 36000),
    ],
)
def test_loyalty_tiers(spark, type_code, amounts, units, points):
    customers = [(1, 11111111, "1", "Ana", None, "Rojas", None, None, type_code)]
    loans = [(i, 1, 1, D(2024, 6, 1), None, 12, a) for i, a in enumerate(amounts)] + [(99, 1, 1, D(2023, 6, 1), None, 12, 5000000)]
    t = _tables(spark, cliente=customers, tipo_cliente=LOYALTY_TYPES, credito_cliente=loans, cliente_todosuma=[])
    [row] = loy.loyalty_full_refresh(t, P).collect()
    assert row.monto_solic_creditos == sum(amounts)
    assert row.monto_pesos_todosuma == points
    assert row.nombre_cliente == "Ana Rojas "
    assert row.run_cliente == "11111111-1"


def test_loyalty_upsert_is_idempotent(spark, tmp_path):
    customers = [(1, 11, "1", "A", None, "B", "C", None, 2), (2, 22, "2", "D", None, "E", "F", None, 9)]
    loans = [(1, 1, 1, D(2025, 3, 1), None, 1, 250000)]
    stored = [(1, "x", "x", "x", 1, 1), (7, "old", "old", "old", 5, 5)]
    folder = _write_tables(spark, tmp_path / "in", cliente=customers, tipo_cliente=LOYALTY_TYPES, credito_cliente=loans, cliente_todosuma=stored)
    store = str(tmp_path / "loyalty")
    first = sorted(tuple(r) for r in jobs.loyalty_points(spark, folder, D(2026, 1, 31), store_root=store).collect())
    second = sorted(tuple(r) for r in jobs.loyalty_points(spark, folder, D(2026, 1, 31), store_root=store).collect())
    assert first == second
    assert first == [(1, "11-1", "A B C", "Trabajadores independientes", 250000, 2600), (7, "old", "old", "old", 5, 5)]


CREDIT_PRODUCTS = [(1, "Crédito Hipotecario"), (2, "Crédito de Consumo"), (3, "Crédito Automotriz"), (4, "crédito de consumo")]


@pytest.mark.parametrize(
    "product,n,due,value,new_dates,new_values",
    [
        (1, 1, D(2025, 3, 15), 100000, [D(2025, 4, 15)], [100000]),
        (1, 2, D(2025, 3, 15), 100000, [D(2025, 4, 15), D(2025, 5, 15)], [100500, 101003]),
        (1, 3, D(2025, 1, 30), 100000, [D(2025, 2, 28), D(2025, 3, 31), D(2025, 4, 30)], [100000] * 3),
        (2, 2, D(2025, 4, 30), 100000, [D(2025, 5, 31), D(2025, 6, 30)], [101000, 102010]),
        (3, 3, D(2024, 1, 28), 20, [D(2024, 2, 28), D(2024, 3, 28), D(2024, 4, 28)], [20, 21, 21]),
        (4, 2, D(2025, 1, 28), 100000, [D(2025, 2, 28), D(2025, 3, 31)], [100000, 100000]),
        (2, 0, D(2025, 3, 15), 100000, [], []),
        (2, 3, D(2025, 5, 30), 1000, [D(2025, 6, 30), D(2025, 7, 31), D(2025, 8, 31)], [1010, 1020, 1030]),
    ],
)
def test_new_installments(spark, product, n, due, value, new_dates, new_values):
    t = _tables(
        spark,
        cliente=[(1, 11, "1", "A", None, "B", None, None, 1)],
        credito=CREDIT_PRODUCTS,
        credito_cliente=[(10, 1, product, D(2024, 1, 1), None, 1, 1)],
        cuota_credito_cliente=[(10, 1, due, value, None, None, None, None)],
        solicitud_postergacion=[(1, 10, 11, n, dt.datetime(2025, 1, 1))],
    )
    result = dfr.run_deferral(t)
    rows = sorted(result.new_rows.collect(), key=lambda r: r.nro_cuota)
    assert [r.nro_cuota for r in rows] == list(range(2, 2 + n))
    assert [r.fecha_venc_cuota for r in rows] == new_dates
    assert [r.valor_cuota for r in rows] == new_values


def test_forgiveness_overwrites_payment_only(spark):
    t = _tables(
        spark,
        cliente=[(1, 11, "1", "A", None, "B", None, None, 1)],
        credito=CREDIT_PRODUCTS,
        credito_cliente=[(10, 1, 2, D(2024, 1, 1), None, 2, 1), (20, 1, 2, D(2024, 1, 1), None, 2, 1)],
        cuota_credito_cliente=[
            (10, 1, D(2025, 5, 10), 900, None, None, None, None),
            (10, 2, D(2025, 4, 10), 500, D(2025, 4, 1), 100, 400, 3),
        ],
        solicitud_postergacion=[(1, 10, 11, 0, dt.datetime(2025, 1, 1))],
    )
    table = {r.nro_cuota: r for r in dfr.run_deferral(t).table.collect()}
    assert (table[2].fecha_pago_cuota, table[2].monto_pagado, table[2].saldo_por_pagar, table[2].cod_forma_pago) == (D(2025, 5, 10), 900, 400, 3)
    assert table[1].fecha_pago_cuota is None
    assert len(table) == 2


def test_rejections_in_order(spark):
    t = _tables(
        spark,
        cliente=[(1, 11, "1", "A", None, "B", None, None, 1), (2, 22, "2", "C", None, "D", None, None, 1), (3, 22, "3", "E", None, "F", None, None, 1)],
        credito=CREDIT_PRODUCTS,
        credito_cliente=[(10, 1, 2, D(2024, 1, 1), None, 2, 1), (30, 1, 2, D(2024, 1, 1), None, 2, 1)],
        cuota_credito_cliente=[(10, 1, D(2025, 5, 10), 900, None, None, None, None)],
        solicitud_postergacion=[
            (1, 10, 99, 1, dt.datetime(2025, 1, 1)),
            (2, 10, 22, 1, dt.datetime(2025, 1, 1)),
            (3, 30, 11, 1, dt.datetime(2025, 1, 1)),
            (4, 10, 11, None, dt.datetime(2025, 1, 1)),
            (5, 10, None, 1, dt.datetime(2025, 1, 1)),
            (6, 77, 99, None, dt.datetime(2025, 1, 1)),
        ],
    )
    got = {r.id_solicitud: (r.etapa, r.motivo) for r in dfr.rejected_requests(t).collect()}
    assert got == {
        1: ("customer", "not_found"),
        2: ("customer", "ambiguous"),
        3: ("loan", "not_found"),
        4: ("count", "invalid"),
        5: ("customer", "not_found"),
        6: ("customer", "not_found"),
    }


def test_compound_exact_examples():
    assert [compound_exact(100000, "0.005", i) for i in (1, 2)] == [100500, 101003]
    assert [compound_exact(20, "0.02", i) for i in (1, 2, 3)] == [20, 21, 21]


def test_failed_write_keeps_previous_version(spark, tmp_path):
    store = VersionedTable(spark, str(tmp_path / "t"))
    store.publish({MAIN: spark.createDataFrame([(1,)], "x int")})
    failing = spark.createDataFrame([(0,)], "x int").selectExpr("CAST(1 / x AS INT) AS x")
    with pytest.raises(Exception):
        store.publish({MAIN: failing})
    assert store.current_version() == 1
    assert [r.x for r in store.read().collect()] == [1]
