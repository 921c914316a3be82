"""The per-loan amount fold of the sequential deferral on rows built here, against a plain-Python fold.

The rows are made up for the test: one loan holds most of the requests and is
cut into many Arrow batches, some requests share a receipt time (the id breaks
the tie), one loan has no amount, some requests add no installments, and one
request is not accepted.
"""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal
from fractions import Fraction

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from lendflow.plans import deferral as dfr

SCHEMA = StructType(
    [
        StructField("id_solicitud", LongType()),
        StructField("nro_solic_credito", LongType()),
        StructField("cuotas_post", IntegerType()),
        StructField("recibida_en", TimestampType()),
        StructField("accepted", BooleanType()),
        StructField("nombre_credito", StringType()),
        StructField("N0", IntegerType()),
        StructField("D0", DateType()),
        StructField("V0", LongType()),
        StructField("tasa", DecimalType(4, 3)),
        StructField("forgive", BooleanType()),
    ]
)


def _rows() -> list[tuple]:
    rng = random.Random(7)
    start = dt.datetime(2024, 1, 1)
    rows = []
    ids = list(range(1, 2001))
    rng.shuffle(ids)
    for k, rid in enumerate(ids):
        # Every third request shares its receipt time with the one before.
        stamp = start + dt.timedelta(minutes=k - (k % 3 == 2))
        n = rng.choice([0, 1, 1, 2])
        rate = Decimal("0.005") if n <= 1 else Decimal("0.000")
        rows.append((rid, 1, n, stamp, True, "Consumo", 12, dt.date(2024, 12, 31), 100000, rate, k % 2 == 0))
    rows.append((5000, 1, 3, start, False, "Consumo", 12, dt.date(2024, 12, 31), 100000, Decimal("0.010"), False))
    for k, rid in enumerate([6001, 6002, 6003]):
        rows.append((rid, 2, 2, start + dt.timedelta(days=k), True, "Automotriz", 5, dt.date(2024, 6, 30), None, Decimal("0.020"), True))
    rows.append((7001, 3, 2, start, True, "Consumo", 3, dt.date(2024, 3, 15), 2000, Decimal("0.010"), False))
    for rid in (8002, 8001):
        rows.append((rid, 4, 0, start, True, "Otro", 9, dt.date(2024, 2, 29), 55, Decimal("0.000"), False))
    rows.append((9001, 5, 3, start, True, "Consumo", 4, None, 999, Decimal("0.010"), True))
    rows.append((9002, 5, 1, start + dt.timedelta(hours=1), True, "Consumo", 4, None, 999, Decimal("0.010"), True))
    return rows


def _expected(rows: list[tuple]) -> dict[int, tuple]:
    def round_half_up(x: Fraction) -> int:
        whole, rest = divmod(abs(x.numerator), x.denominator)
        if 2 * rest >= x.denominator:
            whole += 1
        return whole if x >= 0 else -whole

    by_loan: dict[int, list[tuple]] = {}
    for row in rows:
        if row[4]:
            by_loan.setdefault(row[1], []).append(row)
    out = {}
    for loan_rows in by_loan.values():
        loan_rows.sort(key=lambda r: (r[3], r[0]))
        offset, value = 0, loan_rows[0][8]
        for rid, _loan, n, _t, _a, name, n0, _d0, _v0, rate, forgive in loan_rows:
            out[rid] = (n0 + offset, offset, value, name, forgive)
            offset += max(n, 0)
            if value is not None:
                value = max([value] + [round_half_up(Fraction(value) * (1 + Fraction(rate)) ** i) for i in range(1, n + 1)])
    return out


def test_fold_matches_plain_python_across_batches(spark):
    rows = _rows()
    previous = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "97")
    try:
        states = dfr.accepted_states(spark.createDataFrame(rows, SCHEMA), sequential=True)
        got = {
            r.id_solicitud: (r.N, r.offset, r.V, r.nombre_credito, r.forgive)
            for r in states.select("id_solicitud", "N", "offset", "V", "nombre_credito", "forgive").collect()
        }
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", previous)
    expected = _expected(rows)
    assert len(got) == len(expected) == len(rows) - 1
    assert got == expected
    assert got[6003][2] is None and got[7001][2] == 2000 and got[8001][2] == got[8002][2] == 55
