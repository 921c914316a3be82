"""The sequential deferral against a plain-Python walk through the requests, one at a time."""

from __future__ import annotations

import calendar
import datetime as dt
import os
from fractions import Fraction

import pandas as pd
import pytest

from comparing import normalized, spark_rows, table_folder
from lendflow import jobs


def _month_end(d: dt.date) -> bool:
    return d.day == calendar.monthrange(d.year, d.month)[1]


def _step(d: dt.date | None) -> dt.date | None:
    if d is None:
        return None
    year, month = (d.year + 1, 1) if d.month == 12 else (d.year, d.month + 1)
    last = calendar.monthrange(year, month)[1]
    return dt.date(year, month, last if _month_end(d) else min(d.day, last))


def _round_half_up(x: Fraction) -> int:
    whole, rest = divmod(abs(x.numerator), x.denominator)
    if 2 * rest >= x.denominator:
        whole += 1
    return whole if x >= 0 else -whole


def _rate(label: str, n: int) -> Fraction:
    if "Hipotecario" in label:
        return Fraction(5, 1000) if n == 2 else Fraction(0)
    if "Consumo" in label:
        return Fraction(1, 100)
    if "Automotriz" in label:
        return Fraction(2, 100)
    return Fraction(0)


def _none(v):
    return None if v is None or (isinstance(v, float) and v != v) or v is pd.NaT else v


def walk(tables_dir: str) -> list[tuple]:
    def read(name):
        return pd.read_parquet(os.path.join(tables_dir, f"{name}.parquet"))

    clientes = read("cliente")
    loans = read("credito_cliente")
    products = dict(zip(read("credito").cod_credito, read("credito").nombre_credito))
    by_run: dict[int, list[int]] = {}
    for run, cid in zip(clientes.numrun, clientes.nro_cliente):
        if _none(run) is not None:
            by_run.setdefault(int(run), []).append(int(cid))
    owned = loans.dropna(subset=["nro_cliente"]).groupby("nro_cliente").size().to_dict()
    loan_product = {int(k): _none(v) for k, v in zip(loans.nro_solic_credito, loans.cod_credito)}
    table: dict[tuple, dict] = {}
    for rec in read("cuota_credito_cliente").to_dict("records"):
        row = {k: _none(v) for k, v in rec.items()}
        for k in ("fecha_venc_cuota", "fecha_pago_cuota"):
            if row[k] is not None and not isinstance(row[k], dt.date):
                row[k] = pd.Timestamp(row[k]).date()
        table[(row["nro_solic_credito"], row["nro_cuota"])] = row
    per_loan: dict[int, list[tuple]] = {}
    for key in table:
        per_loan.setdefault(key[0], []).append(key)
    requests = read("solicitud_postergacion").drop_duplicates(subset=["id_solicitud"])
    requests = requests.sort_values(["recibida_en", "id_solicitud"])
    for req in requests.to_dict("records"):
        run, loan, n = _none(req["numrun"]), _none(req["nro_solic_credito"]), _none(req["cuotas_post"])
        if run is None or len(by_run.get(int(run), [])) != 1:
            continue
        customer = by_run[int(run)][0]
        code = loan_product.get(int(loan)) if loan is not None else None
        if loan is None or int(loan) not in loan_product or code is None or code not in products or not per_loan.get(int(loan)):
            continue
        if n is None:
            continue
        loan, n = int(loan), int(n)
        rows = [table[k] for k in per_loan[loan]]
        last_no = max(r["nro_cuota"] for r in rows)
        dates = [r["fecha_venc_cuota"] for r in rows if r["fecha_venc_cuota"] is not None]
        values = [r["valor_cuota"] for r in rows if r["valor_cuota"] is not None]
        last_due = max(dates) if dates else None
        top = int(max(values)) if values else None
        if owned.get(customer, 0) > 1:
            table[(loan, last_no)]["fecha_pago_cuota"] = last_due
            table[(loan, last_no)]["monto_pagado"] = top
        rate = _rate(products[code], n)
        due = last_due
        for i in range(1, n + 1):
            due = _step(due)
            value = None if top is None else _round_half_up(Fraction(top) * (1 + rate) ** i)
            key = (loan, last_no + i)
            table[key] = {
                "nro_solic_credito": loan, "nro_cuota": last_no + i, "fecha_venc_cuota": due, "valor_cuota": value,
                "fecha_pago_cuota": None, "monto_pagado": None, "saldo_por_pagar": None, "cod_forma_pago": None,
            }
            per_loan[loan].append(key)
    cols = ["nro_solic_credito", "nro_cuota", "fecha_venc_cuota", "valor_cuota", "fecha_pago_cuota", "monto_pagado", "saldo_por_pagar", "cod_forma_pago"]
    return [tuple(None if r[c] is None else (int(r[c]) if c not in ("fecha_venc_cuota", "fecha_pago_cuota") else r[c]) for c in cols) for r in table.values()]


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_repeated_deferral_equals_walk(spark, folder):
    tables_dir = table_folder(folder)
    got = normalized(spark_rows(jobs.repeated_deferral(spark, tables_dir)))
    want = normalized(walk(tables_dir))
    assert len(got) == len(want)
    assert got == want


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_rerun_with_ledger_changes_nothing(spark, folder):
    tables_dir = table_folder(folder)
    once = normalized(spark_rows(jobs.repeated_deferral(spark, tables_dir)))
    twice = normalized(spark_rows(jobs.deferral_rerun_guard(spark, tables_dir)))
    assert once == twice
