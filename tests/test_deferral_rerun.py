"""A second run on a kept store changes nothing."""

from lendflow import jobs
from lendflow.session import work_dir


def test_rerun_applies_no_second_request(spark, sf001):
    store = work_dir(spark, "rerun-test")
    first = jobs.installment_deferral(spark, sf001, store_root=store).count()
    assert jobs.installment_deferral(spark, sf001, store_root=store).count() == first
