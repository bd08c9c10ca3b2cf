import pytest

from xmlshred.plans import order_jobs, requisition_jobs


@pytest.mark.parametrize("job", [
    requisition_jobs.requisition_reload, requisition_jobs.incremental_load, order_jobs.order_reload], ids=lambda f: f.__name__)
def test_a_job_gives_the_same_rows_twice_in_a_session(spark, sf_small, job):
    first, second = job(spark, sf_small), job(spark, sf_small)
    assert sorted(second.collect()) == sorted(first.collect()) != []
