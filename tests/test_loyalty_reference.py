"""Loyalty queries against their DuckDB reference SQL on whole tables."""

from __future__ import annotations


import pytest

from comparing import assert_same_rows, table_folder
from lendflow import jobs
from lendflow.plans import loyalty as loy

CASES = [
    (jobs.customer_identity, loy.CUSTOMER_IDENTITY_SQL),
    (jobs.customer_type_join, loy.CUSTOMER_TYPE_JOIN_SQL),
    (jobs.filter_prior_year, loy.FILTER_PRIOR_YEAR_SQL),
    (jobs.annual_credit_total, loy.ANNUAL_CREDIT_TOTAL_SQL),
    (jobs.base_points, loy.BASE_POINTS_SQL),
    (jobs.tier_bonus_points, loy.TIER_BONUS_POINTS_SQL),
    (jobs.loyalty_full_refresh, loy.LOYALTY_FULL_REFRESH_SQL),
    (jobs.loyalty_points, loy.LOYALTY_POINTS_SQL),
    (jobs.resolve_customer, loy.RESOLVE_CUSTOMER_SQL),
    (jobs.loyalty_rejects, loy.LOYALTY_REJECTS_SQL),
    (jobs.loyalty_points_requests, loy.LOYALTY_POINTS_REQUESTS_SQL),
    (jobs.loyalty_audit, loy.LOYALTY_AUDIT_SQL),
    (jobs.loyalty_points_by_year, loy.LOYALTY_POINTS_BY_YEAR_SQL),
    (jobs.loyalty_tier_summary, loy.LOYALTY_TIER_SUMMARY_SQL),
    (jobs.loyalty_drift, loy.LOYALTY_DRIFT_SQL),
    (jobs.delete_by_key, loy.DELETE_BY_KEY_SQL),
    (jobs.upsert_by_key, loy.UPSERT_BY_KEY_SQL),
    (jobs.reconciled_publish, loy.LOYALTY_FULL_REFRESH_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
def test_matches_reference_sql(spark, sf01, job, sql):
    assert_same_rows(job(spark, sf01), sf01, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
def test_matches_reference_sql_on_odd_rows(spark, job, sql):
    odd = table_folder("odd")
    assert_same_rows(job(spark, odd), odd, sql)
