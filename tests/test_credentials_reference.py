"""Credential queries against their DuckDB reference SQL on whole tables."""

from __future__ import annotations


import pytest

from comparing import assert_same_rows, table_folder
from lendflow import jobs
from lendflow.plans import credentials as cred

CASES = [
    (jobs.employee_full_name, cred.EMPLOYEE_FULL_NAME_SQL),
    (jobs.tenure_years, cred.TENURE_YEARS_SQL),
    (jobs.surname_letters, cred.SURNAME_LETTERS_SQL),
    (jobs.passwords, cred.PASSWORDS_SQL),
    (jobs.usernames, cred.USERNAMES_SQL),
    (jobs.marital_status_lookup, cred.MARITAL_STATUS_LOOKUP_SQL),
    (jobs.credentials_reconciliation, cred.CREDENTIALS_RECONCILIATION_SQL),
    (jobs.employee_credentials, cred.EMPLOYEE_CREDENTIALS_SQL),
    (jobs.employee_tenure_bands, cred.EMPLOYEE_TENURE_BANDS_SQL),
    (jobs.username_collisions, cred.USERNAME_COLLISIONS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, job, sql, folder):
    tables_dir = table_folder(folder)
    assert_same_rows(job(spark, tables_dir), tables_dir, sql)
