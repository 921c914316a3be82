"""Deferral queries against their DuckDB reference SQL on whole tables."""

from __future__ import annotations


import pytest

from comparing import assert_same_rows, table_folder
from lendflow import jobs
from lendflow.plans import deferral as dfr

CASES = [
    (jobs.classify_credit, dfr.CLASSIFY_CREDIT_SQL),
    (jobs.loan_installment_join, dfr.LOAN_INSTALLMENT_JOIN_SQL),
    (jobs.last_installment_summary, dfr.LAST_INSTALLMENT_SUMMARY_SQL),
    (jobs.repeat_borrowers, dfr.REPEAT_BORROWERS_SQL),
    (jobs.lookup_cardinality, dfr.LOOKUP_CARDINALITY_SQL),
    (jobs.rejected_requests, dfr.REJECTED_REQUESTS_SQL),
    (jobs.non_owner_requests, dfr.NON_OWNER_REQUESTS_SQL),
    (jobs.deferral_rate, dfr.DEFERRAL_RATE_SQL),
    (jobs.requests_per_loan, dfr.REQUESTS_PER_LOAN_SQL),
    (jobs.installment_expansion, dfr.INSTALLMENT_EXPANSION_SQL),
    (jobs.due_date_roll, dfr.DUE_DATE_ROLL_SQL),
    (jobs.compound_amount, dfr.COMPOUND_AMOUNT_SQL),
    (jobs.installment_forgiveness, dfr.INSTALLMENT_FORGIVENESS_SQL),
    (jobs.update_by_key, dfr.UPDATE_BY_KEY_SQL),
    (jobs.append_rows, dfr.APPEND_ROWS_SQL),
    (jobs.installment_deferral, dfr.INSTALLMENT_DEFERRAL_SQL),
    (jobs.deferral_audit, dfr.DEFERRAL_AUDIT_SQL),
    (jobs.deferral_outcome_summary, dfr.DEFERRAL_OUTCOME_SUMMARY_SQL),
    (jobs.deferral_quote, dfr.DEFERRAL_QUOTE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, job, sql, folder):
    tables_dir = table_folder(folder)
    assert_same_rows(job(spark, tables_dir), tables_dir, sql)
