"""Property tests: column expressions against plain-Python definitions, and invariants of the deferral."""

from __future__ import annotations

import calendar
import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lendflow.functions.dates import completed_years, step_months
from lendflow.functions.money import compound, compound_exact
from lendflow.plans import deferral as dfr
from lendflow.sources import schemas
from lendflow.sources.tables import Tables


def _step(d: dt.date) -> dt.date:
    year, month = (d.year + 1, 1) if d.month == 12 else (d.year, d.month + 1)
    last = calendar.monthrange(year, month)[1]
    month_end = d.day == calendar.monthrange(d.year, d.month)[1]
    return dt.date(year, month, last if month_end else min(d.day, last))


def _walk(d: dt.date, steps: int) -> dt.date:
    for _ in range(steps):
        d = _step(d)
    return d


def _years(start: dt.date, at: dt.date) -> int:
    both_ends = start.day == calendar.monthrange(start.year, start.month)[1] and at.day == calendar.monthrange(at.year, at.month)[1]
    day_term = 0 if start.day == at.day or both_ends else at.day - start.day
    return ((12 * (at.year - start.year) + at.month - start.month) * 31 + day_term) // 372


dates = st.dates(min_value=dt.date(1990, 1, 1), max_value=dt.date(2035, 12, 31))


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(dates, st.integers(min_value=0, max_value=40)), min_size=50, max_size=300))
def test_step_months_equals_one_step_at_a_time(spark, cases):
    df = spark.createDataFrame(cases, "d date, n int")
    got = [r[0] for r in df.select(step_months(F.col("d"), F.col("n"))).collect()]
    assert got == [_walk(d, n) for d, n in cases]


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(dates, dates), min_size=50, max_size=300))
def test_completed_years_matches_definition(spark, cases):
    df = spark.createDataFrame(cases, "h date, p date")
    got = [r[0] for r in df.select(completed_years(F.col("h"), F.col("p"))).collect()]
    assert got == [_years(h, p) for h, p in cases]


@settings(max_examples=5, deadline=None)
@given(
    st.lists(
        st.tuples(
            st.integers(min_value=-(10**13) + 1, max_value=10**13 - 1),
            st.sampled_from(["0", "0.005", "0.01", "0.02"]),
            st.integers(min_value=0, max_value=10),
        ),
        min_size=50,
        max_size=300,
    )
)
def test_compound_is_exact_in_its_whole_number_range(spark, cases):
    df = spark.createDataFrame([(v, r, i) for v, r, i in cases], "v bigint, r string, i int")
    got = [row[0] for row in df.select(compound(F.col("v"), F.col("r").cast("decimal(4,3)"), F.col("i"))).collect()]
    assert got == [compound_exact(v, r, i) for v, r, i in cases]


@settings(max_examples=4, deadline=None)
@given(
    st.lists(
        st.tuples(st.integers(min_value=1, max_value=4), st.integers(min_value=-2, max_value=6), st.integers(min_value=1, max_value=3)),
        min_size=1,
        max_size=12,
    )
)
def test_deferral_adds_max_n_zero_rows_and_leaves_other_loans_alone(spark, requests):
    # Made-up loans 1..4 (one per product, all held by one repeat borrower) and loan 9 that nobody asks for.
    customers = [(1, 11, "1", "A", None, "B", None, None, 1)]
    products = [(1, "Crédito Hipotecario"), (2, "Crédito de Consumo"), (3, "Crédito Automotriz"), (4, "Crédito de Emergencia")]
    loans = [(k, 1, k if k <= 4 else 1, dt.date(2024, 1, 1), None, 2, 1) for k in (1, 2, 3, 4, 9)]
    installments = [(k, c, dt.date(2025, c, 30 if c != 2 else 28), 1000 * c, None, None, None, None) for k in (1, 2, 3, 4, 9) for c in (1, 2)]
    feed = [(i, loan, 11, n, dt.datetime(2025, 6, 1) + dt.timedelta(hours=h + i)) for i, (loan, n, h) in enumerate(requests)]
    t = Tables(
        spark,
        "/nonexistent",
        {
            "cliente": spark.createDataFrame(customers, schemas.CLIENTE),
            "credito": spark.createDataFrame(products, schemas.CREDITO),
            "credito_cliente": spark.createDataFrame(loans, schemas.CREDITO_CLIENTE),
            "cuota_credito_cliente": spark.createDataFrame(installments, schemas.CUOTA_CREDITO_CLIENTE),
            "solicitud_postergacion": spark.createDataFrame(feed, schemas.SOLICITUD_POSTERGACION),
        },
    )
    table = dfr.run_deferral(t, sequential=True).table.collect()
    added = sum(max(n, 0) for _, n, _ in requests)
    assert len(table) == len(installments) + added
    untouched = sorted(tuple(r) for r in table if r.nro_solic_credito == 9)
    assert untouched == sorted(r for r in installments if r[0] == 9)
    keys = [(r.nro_solic_credito, r.nro_cuota) for r in table]
    assert len(keys) == len(set(keys))
