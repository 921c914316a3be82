"""Approximate sketches within their error bounds; sample, RUN checks, ingest and late arrivals against brute force."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd
import pytest

from comparing import table_folder
from lendflow import jobs

FOLDERS = ["sf0.01", "odd"]


def _dir(folder: str) -> str:
    return table_folder(folder)


def _pq(folder: str, name: str) -> str:
    return os.path.join(_dir(folder), f"{name}.parquet")


@pytest.mark.parametrize("folder", FOLDERS)
def test_distinct_borrowers_within_five_percent(spark, folder):
    got = {r.mes: r.prestatarios for r in jobs.approx_distinct_borrowers(spark, _dir(folder)).collect()}
    exact = dict(
        duckdb.sql(
            f"SELECT CAST(date_trunc('month', fecha_solic_cred) AS DATE), count(DISTINCT nro_cliente) "
            f"FROM '{_pq(folder, 'credito_cliente')}' WHERE fecha_solic_cred IS NOT NULL GROUP BY 1"
        ).fetchall()
    )
    assert set(got) == set(exact)
    for month, n in exact.items():
        assert abs(got[month] - n) <= 0.05 * n
        assert n == 0 or got[month] > 0


@pytest.mark.parametrize("folder", FOLDERS)
def test_amount_quantiles_within_rank_error(spark, folder):
    rows = jobs.approx_amount_quantiles(spark, _dir(folder)).collect()
    loans = pd.read_parquet(_pq(folder, "credito_cliente"))
    products = pd.read_parquet(_pq(folder, "credito"))
    labels = dict(zip(products.cod_credito, products.nombre_credito))

    def clase(code):
        label = labels.get(code)
        if label is None or (isinstance(code, float) and math.isnan(code)):
            return "unknown"
        for pattern, name in (("Hipotecario", "mortgage"), ("Consumo", "consumer"), ("Automotriz", "auto")):
            if pattern in label:
                return name
        return "other"

    loans = loans[loans.monto_solicitado.notna()].copy()
    loans["clase"] = [clase(c) for c in loans.cod_credito]
    for row in rows:
        amounts = sorted(loans.loc[loans.clase == row.clase, "monto_solicitado"].astype("int64"))
        n = len(amounts)
        assert row.n == n
        for q, value in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            low = sum(1 for a in amounts if a < value)
            high = sum(1 for a in amounts if a <= value)
            assert value in amounts
            assert low - 0.01 * n <= q * n <= high + 0.01 * n


def test_sample_audit_is_reproducible_and_sized(spark):
    tables_dir = _dir("sf0.1")
    first = jobs.installment_sample_audit(spark, tables_dir, 0.01, 7)
    again = sorted(tuple(r) for r in jobs.installment_sample_audit(spark, tables_dir, 0.01, 7).collect())
    rows = sorted(tuple(r) for r in first.collect())
    assert rows == again
    assert len({(r[0], r[1]) for r in rows}) == len(rows)
    per_class = jobs.installment_class_counts(spark, tables_dir)
    got = {}
    for r in rows:
        got[r[2]] = got.get(r[2], 0) + 1
    for clase, n in per_class.items():
        assert abs(got.get(clase, 0) - n * 0.01) <= 4 * math.sqrt(n * 0.01 * 0.99) + 1


def _expected_check(number: int) -> str:
    total = sum(int(d) * (2 + i % 6) for i, d in enumerate(reversed(str(number))))
    v = 11 - total % 11
    return "0" if v == 11 else "K" if v == 10 else str(v)


@pytest.mark.parametrize("folder", FOLDERS)
def test_run_check_validation_matches_brute_force(spark, folder):
    got = {(r.origen, r.id): (r.dv_guardado, r.dv_esperado) for r in jobs.run_check_validation(spark, _dir(folder)).collect()}
    want = {}
    for origen, table, key, num, dv in (("cliente", "cliente", "nro_cliente", "numrun", "dvrun"), ("empleado", "empleado", "id_emp", "numrun_emp", "dvrun_emp")):
        frame = pd.read_parquet(_pq(folder, table))
        for k, n, d in zip(frame[key], frame[num], frame[dv]):
            expected = None if pd.isna(n) or n < 0 else _expected_check(int(n))
            stored = None if d is None else (d.strip(" ").upper() or None)
            if expected is None or stored is None or stored != expected:
                want[(origen, int(k))] = (d, expected)
    assert got == want


def test_known_check_characters():
    # Made-up RUN numbers with check characters computed by hand.
    assert _expected_check(12345678) == "5"
    assert _expected_check(9876543) == "3"


@pytest.mark.parametrize("folder", FOLDERS)
def test_feed_ingest_counts(spark, folder):
    kept = jobs.deferral_feed_ingest(spark, _dir(folder))
    raw = pd.read_parquet(_pq(folder, "solicitud_postergacion"))
    distinct = raw.drop_duplicates(subset=["id_solicitud"])
    valid = distinct.dropna(subset=["nro_solic_credito", "numrun", "cuotas_post"])
    assert sorted(r.id_solicitud for r in kept.collect()) == sorted(valid.id_solicitud.astype("int64"))
    loyalty = jobs.loyalty_feed_ingest(spark, _dir(folder)).collect()
    raw = pd.read_parquet(_pq(folder, "solicitud_puntos")).drop_duplicates(subset=["id_solicitud"])
    assert sorted(r.id_solicitud for r in loyalty) == sorted(raw.dropna(subset=["numrun"]).id_solicitud.astype("int64"))
    for r in loyalty:
        assert r.canal_norm is None or (r.canal_norm == r.canal_norm.strip().lower() and r.canal_norm)


@pytest.mark.parametrize("folder", FOLDERS)
def test_late_arrivals_match_file_order(spark, folder):
    got = {(r.feed, r.posicion): r.atraso_segundos for r in jobs.late_arrivals(spark, _dir(folder)).collect()}
    want = 0
    for feed, table in (("postergacion", "solicitud_postergacion"), ("puntos", "solicitud_puntos")):
        stamps = pd.read_parquet(_pq(folder, table)).recibida_en.tolist()
        latest = None
        for stamp in stamps:
            if latest is not None and stamp < latest:
                want += 1
            latest = stamp if latest is None or stamp > latest else latest
    assert len(got) == want
    assert all(v > 0 for v in got.values())
