"""Physical plans keep the properties the jobs are designed around."""

import contextlib
import io

import pytest

from herald.plans import customers, delivery, quality, reports, sending, streams, updates
from tests.conftest import data_dir

JVM_ONLY = [
    reports.campaign_overview, reports.campaign_stats, reports.campaign_detail, reports.campaign_kpis,
    reports.delivery_outcomes, reports.channel_status_summary, reports.daily_delivery_volume,
    reports.customer_message_history, reports.message_audit, reports.approx_delivery_latency,
    reports.approx_reach_by_channel, reports.campaign_delivery_funnel, customers.lookup_messages,
    customers.search_customers_by_name, quality.validate_customers, quality.orphan_messages,
    quality.duplicate_message_pairs, sending.message_details, sending.render_messages,
    sending.personalized_preview, sending.pending_messages, sending.retry_candidates,
    sending.validate_send_requests, delivery.resolve_attempts, updates.patch_customers,
    updates.set_preferred_product,
]


def plan_of(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain()
    return buf.getvalue()


@pytest.mark.parametrize("job", JVM_ONLY, ids=lambda j: j.__name__)
def test_no_python_and_no_cross_joins(spark, job):
    plan = plan_of(job(spark, data_dir("sf0.01")))
    for operator in ("ArrowEvalPython", "BatchEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert operator not in plan


def test_overview_pushes_the_page_into_the_message_scan(spark):
    plan = plan_of(reports.campaign_overview(spark, data_dir("sf0.01")))
    scans = [line for line in plan.splitlines() if "outbound_messages.parquet" in line]
    assert scans and all("PushedFilters: [In(campaign_id" in line for line in scans)


def test_campaign_joins_are_broadcast_under_the_size_check(spark):
    plan = plan_of(reports.channel_status_summary(spark, data_dir("sf0.01")))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_counters_combine_before_the_shuffle(spark):
    plan = plan_of(reports.campaign_stats(spark, data_dir("sf0.01")))
    assert "partial_count" in plan and "SortAggregate" not in plan


def test_payloads_are_decoded_once(spark):
    plan = plan_of(streams.queue_redelivery_audit(spark, data_dir("sf0.01")))
    assert plan.count("ArrowEvalPython") == 1
