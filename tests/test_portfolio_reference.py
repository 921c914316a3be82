"""Portfolio, quality and listing queries against their DuckDB reference SQL on whole tables."""

from __future__ import annotations


import pytest

from comparing import assert_same_rows, duck_rows, spark_rows, table_folder
from lendflow import jobs
from lendflow.plans import portfolio as pf
from lendflow.plans import quality as qa
from lendflow.plans import reports as rep

CASES = [
    (jobs.monthly_due_totals, pf.MONTHLY_DUE_TOTALS_SQL),
    (jobs.overdue_aging, pf.OVERDUE_AGING_SQL),
    (jobs.portfolio_by_product_year, pf.PORTFOLIO_BY_PRODUCT_YEAR_SQL),
    (jobs.loan_open_balance, pf.LOAN_OPEN_BALANCE_SQL),
    (jobs.customer_credit_rollup, pf.CUSTOMER_CREDIT_ROLLUP_SQL),
    (jobs.top_borrowers, pf.TOP_BORROWERS_SQL),
    (jobs.payment_method_mix, pf.PAYMENT_METHOD_MIX_SQL),
    (jobs.late_payment_rate, pf.LATE_PAYMENT_RATE_SQL),
    (jobs.repeat_borrower_share, pf.REPEAT_BORROWER_SHARE_SQL),
    (jobs.next_due_installment, pf.NEXT_DUE_INSTALLMENT_SQL),
    (jobs.due_soon_notice, pf.DUE_SOON_NOTICE_SQL),
    (jobs.installment_integrity, qa.INSTALLMENT_INTEGRITY_SQL),
    (jobs.orphan_loans, qa.ORPHAN_LOANS_SQL),
    (jobs.shared_run_customers, qa.SHARED_RUN_CUSTOMERS_SQL),
    (jobs.payment_consistency, qa.PAYMENT_CONSISTENCY_SQL),
    (jobs.table_scan, rep.TABLE_SCAN_SQL),
    (jobs.filter_by_key, rep.FILTER_BY_KEY_SQL),
    (jobs.filter_in_list, rep.FILTER_IN_LIST_SQL),
    (jobs.row_count, rep.ROW_COUNT_SQL),
    (jobs.schedule_extract, rep.SCHEDULE_EXTRACT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, job, sql, folder):
    tables_dir = table_folder(folder)
    assert_same_rows(job(spark, tables_dir), tables_dir, sql)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_schedule_report_rows_and_order(spark, folder):
    tables_dir = table_folder(folder)
    got = spark_rows(jobs.schedule_report(spark, tables_dir))
    want = [tuple(r) for r in duck_rows(tables_dir, rep.SCHEDULE_REPORT_SQL)]
    assert got == want
    assert got, "the report loans exist in the test tables"
