"""Default parameters of the jobs.

Each job takes its parameters as arguments; these defaults are used by the
``(spark, tables_dir)`` entry points. Every value can be overridden.
"""

from __future__ import annotations

import datetime as dt

# Process date: the last day of the month in which the request feeds end, so the
# prior calendar year is the last full year of loan applications.
PROCESS_DATE = dt.date(2026, 1, 31)

# Loans listed by the installment schedule report (three small loans; the
# report and the key fetch accept any ids).
REPORT_LOANS = (5000000003, 5000000004, 5000000006)

# Installment fetched by key.
FETCH_LOAN = 5000000003
FETCH_INSTALLMENT = 1

# Loan ids looked up by list: every third id of a block of three thousand.
LOOKUP_IDS = tuple(range(5000000001, 5000009001, 3))

# Cut-off date for aging and reminders, and the reminder window in days.
CUTOFF_DATE = dt.date(2026, 1, 31)
NOTICE_DAYS = 30

# Last day up to which payments are known, for reports that ask what was overdue or not yet paid.
LAST_KNOWN_DAY = dt.date(2026, 1, 10)

# First and last month end of the delinquency report.
MIGRATION_MONTHS = (dt.date(2018, 1, 31), dt.date(2025, 12, 31))

# Month end after which the cash forecast begins: early enough for later payments to show how good it was.
FORECAST_FROM = dt.date(2025, 6, 30)

# Year and size of the top-borrowers report.
TOP_YEAR = 2025
TOP_K = 100

# Audit sample: fraction and seed.
SAMPLE_FRACTION = 0.001
SAMPLE_SEED = 20260131

# Watermark delay of the request streams.
WATERMARK = "30 days"

# Loan-hash buckets of the installments table kept by the deferral stream; a
# micro-batch rewrites only the buckets holding a requested loan. Raise it with
# the table size and the requests per batch (a batch of k requests rewrites about
# 1 - (1 - 1/buckets) ** k of the table); above 32 bucket folders Spark lists
# them with a distributed job, which pays off only on large tables.
STREAM_BUCKETS = 32
