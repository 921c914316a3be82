"""Deferral amounts far beyond everyday size: exact, or the one request fails and the others don't.

The loans and requests are made up for the test.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from lendflow.functions.money import compound_exact, units_of
from lendflow.plans import deferral as dfr
from lendflow.sources import schemas
from lendflow.sources.tables import Tables

DUE = dt.date(2025, 1, 31)


def tables(spark, amounts: dict[int, int], requests: list[tuple[int, int, int]]) -> Tables:
    """Auto loans by number with one installment each, and requests (id, loan, count) received in this order."""
    stamp = dt.datetime(2026, 1, 1)
    frames = {
        "cuota_credito_cliente": ([(loan, 1, DUE, v, None, None, 7, 1) for loan, v in amounts.items()], schemas.CUOTA_CREDITO_CLIENTE),
        "credito_cliente": ([(loan, 1, 2, None, None, 1, 1) for loan in amounts], schemas.CREDITO_CLIENTE),
        "credito": ([(2, "Credito Automotriz")], schemas.CREDITO),
        "cliente": ([tuple({"nro_cliente": 1, "numrun": 11}.get(f.name) for f in schemas.CLIENTE.fields)], schemas.CLIENTE),
        "solicitud_postergacion": ([(i, loan, 11, n, stamp + dt.timedelta(seconds=i)) for i, loan, n in requests], schemas.SOLICITUD_POSTERGACION),
    }
    return Tables(spark, "", {name: spark.createDataFrame(*rows) for name, rows in frames.items()})


@pytest.mark.parametrize("sequential", [False, True])
def test_amounts_are_exact_at_any_size_or_fail_their_request_alone(spark, sequential):
    amounts = {1: 100_000, 2: 100_000, 3: 9 * 10**18, 4: 2**60 + 1, 5: -(10**15), 6: 0}
    steps = {1: 1_500, 2: 3_600, 3: 2, 4: 3, 5: 30, 6: 5_000}
    result = dfr.run_deferral(tables(spark, amounts, [(loan, loan, n) for loan, n in steps.items()]), sequential=sequential)
    got = {(r.nro_solic_credito, r.paso): r.valor_cuota for r in result.new_rows.collect()}
    assert got == {(loan, i): compound_exact(amounts[loan], "0.02", i) for loan in (1, 4, 5, 6) for i in range(1, steps[loan] + 1)}
    assert sorted((r.id_solicitud, r.motivo) for r in result.rejects().collect()) == [(2, "overflow"), (3, "overflow")]
    assert {r.nro_solic_credito for r in result.forgiveness_rows().collect()} == {1, 4, 5, 6}


def test_requests_go_on_after_one_that_grew_too_large(spark):
    requests = [(i, 1, 2) for i in range(1, 1_001)] + [(2_000, 1, 0), (2_001, 2, 1)]
    result = dfr.run_deferral(tables(spark, {1: 1_000, 2: 50}, requests), sequential=True, materialize=True)
    added = result.new_rows.collect()
    failed = {r.id_solicitud for r in result.rejects().collect()}
    assert failed and failed == set(range(min(failed), 1_001))
    assert sorted(r.nro_cuota for r in added if r.nro_solic_credito == 1) == list(range(2, 2 * min(failed)))
    assert [r.valor_cuota for r in added if r.nro_solic_credito == 2] == [51]


def test_forgiveness_and_audit_do_not_shuffle_the_installments(spark, sf001):
    result = dfr.run_deferral(Tables(spark, sf001), materialize=True)
    for frame in (result.forgiveness_rows(), result.audit(), result.table):
        plan = frame._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" not in plan and "BroadcastHashJoin" in plan


def test_units_of_very_large_totals(spark):
    totals = [45 * 10**15 - 1, 99_999, 100_000, 0, -1, None]
    rows = spark.createDataFrame([(i, v) for i, v in enumerate(totals)], "i int, total bigint")
    got = {r.i: r.units for r in rows.select("i", units_of(F.col("total"), 100_000).alias("units")).collect()}
    assert [got[i] for i in range(len(totals))] == [None if v is None else v // 100_000 for v in totals]
