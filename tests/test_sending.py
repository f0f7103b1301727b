import inspect

import pytest

from herald.plans import reference_sql, sending
from tests.conftest import data_dir
from tests.oracle import assert_same_rows

JOBS = {
    "message_details": sending.message_details,
    "render_messages": sending.render_messages,
    "personalized_preview": sending.personalized_preview,
    "pending_messages": sending.pending_messages,
    "retry_candidates": sending.retry_candidates,
    "encode_send_queue": sending.encode_send_queue,
    "claim_due_campaigns": sending.claim_due_campaigns,
    "release_due_messages": sending.release_due_messages,
    "mark_sending": sending.mark_sending,
    "promote_due": sending.promote_due,
    "validate_send_requests": sending.validate_send_requests,
}


def run(job, spark, source, out_dir):
    if "out_dir" in inspect.signature(job).parameters:
        return job(spark, source, out_dir=out_dir)
    return job(spark, source)


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_sql(spark, name, size, out_dir):
    source = data_dir(size)
    assert_same_rows(run(JOBS[name], spark, source, out_dir), reference_sql(name), source)


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_send_campaigns_matches_sql(spark, size, out_dir):
    source = data_dir(size)
    assert_same_rows(sending.send_campaigns(spark, source, out_dir=out_dir), reference_sql("send_campaigns"), source)
