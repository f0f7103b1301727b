import inspect

import pytest

from herald.plans import delivery, reference_sql
from tests.conftest import data_dir
from tests.oracle import assert_same_rows

JOBS = {
    "resolve_attempts": delivery.resolve_attempts,
    "apply_attempt_results": delivery.apply_attempt_results,
    "apply_status_updates": delivery.apply_status_updates,
}


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_sql(spark, name, size, out_dir):
    source = data_dir(size)
    job = JOBS[name]
    df = job(spark, source, out_dir=out_dir) if "out_dir" in inspect.signature(job).parameters else job(spark, source)
    assert_same_rows(df, reference_sql(name), source)
