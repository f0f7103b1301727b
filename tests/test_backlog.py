"""Jobs that change several tables at once, and the jobs that top up the send queue."""

import os

import pytest
from pyspark.sql import functions as F

from herald.operators import merging
from herald.plans import backlog, delivery, reports, sending, streams, updates
from herald.sources.tables import Catalog
from tests.conftest import TABLE_NAMES, data_dir
from tests.oracle import assert_same_rows

STATED = {
    "merge_duplicate_customers": backlog.merge_duplicate_customers,
    "delete_campaigns": backlog.delete_campaigns,
    "fan_out_personalized": sending.fan_out_personalized,
    "set_message_status": delivery.set_message_status,
    "audience_segments": reports.audience_segments,
    "retry_yield_by_error": reports.retry_yield_by_error,
    "stream_delivery_health": streams.stream_delivery_health,
}


def next_folder(root, source, changed):
    """A folder with the tables of ``source``, some of them replaced by folders or DataFrames."""
    root.mkdir()
    for name in TABLE_NAMES:
        target = root / f"{name}.parquet"
        if name not in changed:
            target.symlink_to(os.path.join(source, f"{name}.parquet"))
        elif isinstance(changed[name], str):
            target.symlink_to(changed[name])
        else:
            changed[name].write.parquet(str(target))
    return str(root)


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_backlog_equals_its_jobs_run_one_by_one(spark, tmp_path, size):
    source = data_dir(size)
    out = lambda k: str(tmp_path / f"out{k}")
    delivery.apply_attempt_results(spark, source, out_dir=out(1))
    one = next_folder(tmp_path / "1", source, {"outbound_messages": out(1) + "/outbound_messages"})
    updates.customer_change_apply(spark, one, out_dir=out(2))
    two = next_folder(tmp_path / "2", one, {n: f"{out(2)}/{n}" for n in ("customers", "outbound_messages", "send_jobs")})
    three = next_folder(tmp_path / "3", two, {"campaigns": sending.set_campaign_status(spark, two).drop("changed")})
    report = sending.send_campaigns(spark, three, out_dir=out(4))
    added = spark.read.parquet(out(4) + "/outbound_messages")
    messages = spark.read.parquet(f"{three}/outbound_messages.parquet").unionByName(added.drop("request_id"))
    four = next_folder(tmp_path / "4", three, {"campaigns": out(4) + "/campaigns", "outbound_messages": messages})
    released = sending.release_due_messages(spark, four, out_dir=out(5))
    five = next_folder(tmp_path / "5", four, {"campaigns": out(5) + "/campaigns"})
    queued = added.join(report.where("status = 'sending'"), "request_id", "left_semi").select("campaign_id").unionAll(released.select("campaign_id"))
    counts = {r[0]: r[1] for r in queued.groupBy("campaign_id").count().collect()}
    expected = {(r["id"], r["status"], r["total"], r["pending"], r["sending"], r["sent"], r["failed"], counts.get(r["id"], 0))
                for r in reports.campaign_detail(spark, five).collect()}

    found = backlog.process_backlog(spark, source, out_dir=out(6))
    assert {tuple(r) for r in found.collect()} == expected
    queue = [r[0] for r in spark.read.text(out(6) + "/queue").collect()]
    assert len(queue) == len(set(queue)) == sum(counts.values()) > 0
    orphans = spark.read.parquet(out(6) + "/outbound_messages").join(
        spark.read.parquet(out(6) + "/steps/deleted_customers").select(F.col("id").alias("customer_id")), "customer_id", "left_semi")
    assert orphans.count() == 0
    for name in ("customers", "campaigns", "send_jobs"):
        assert spark.read.parquet(f"{out(6)}/{name}").schema.fieldNames() == Catalog(spark, source).table(name).columns


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_merging_again_removes_nothing(spark, tmp_path, size):
    out = str(tmp_path / "out")
    assert backlog.merge_duplicate_customers(spark, data_dir(size), out_dir=out).count() > 0
    merged = next_folder(tmp_path / "next", data_dir(size), {n: f"{out}/{n}" for n in ("customers", "outbound_messages", "send_jobs")})
    assert backlog.merge_duplicate_customers(spark, merged).count() == 0
    jobs, messages = (spark.read.parquet(f"{out}/{n}") for n in ("send_jobs", "outbound_messages"))
    before = Catalog(spark, data_dir(size)).table("send_jobs")
    lost = before.join(jobs, "id", "left_anti").select(F.col("outbound_message_id").alias("id"))
    assert lost.join(messages, "id", "left_semi").count() == 0


def test_a_sent_message_stays_before_an_earlier_one(spark):
    rows = [(1, 1, 1, "pending"), (2, 1, 1, "sent"), (3, 1, 1, "sent"), (4, 1, 2, "failed"), (5, 2, 1, "SENT"), (6, 2, 1, "pending")]
    found = merging.message_conflicts(spark.createDataFrame(rows, "id bigint, campaign_id bigint, customer_id bigint, status string"))
    assert sorted(map(tuple, found.collect())) == [(1, 2), (3, 2), (6, 5)]


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_stranded_messages_are_queued_once(spark, tmp_path, size):
    source = data_dir(size)
    c = Catalog(spark, source)
    accepted = {r["outbound_message_id"] for r in streams.stream_decode_queue(spark, source).where("reject_reason IS NULL").collect()}
    tried = {r[0] for r in c.table("delivery_attempts").select("outbound_message_id").collect()}
    sending_now = {r["id"] for r in c.table("campaigns").where("status = 'sending'").collect()}
    expected = {(r["id"], r["campaign_id"], f'{{"outbound_message_id":{r["id"]}}}') for r in c.table("outbound_messages").where("status = 'pending'").collect()
                if r["campaign_id"] in sending_now and r["id"] not in accepted | tried}
    found = sending.requeue_stranded_messages(spark, source, out_dir=str(tmp_path / "out"))
    assert {tuple(r) for r in found.collect()} == expected and expected
    queue = c.appended("queue_payloads", str(tmp_path / "out" / "queue_payloads"))
    assert queue.table("queue_payloads").select("seq").distinct().count() == queue.table("queue_payloads").count()
    assert sending.requeue_stranded_messages(spark, source, catalog=queue).count() == 0


def test_personalized_fan_out_adds_nothing_twice_and_refuses_missing_texts(spark, tmp_path):
    source = data_dir("sf0.01")
    out = str(tmp_path / "out")
    sending.fan_out_personalized(spark, source, audience=F.col("location").isNotNull(), content=F.upper("firstname"), out_dir=out)
    messages = Catalog(spark, source).table("outbound_messages").unionByName(spark.read.parquet(f"{out}/outbound_messages"))
    after = next_folder(tmp_path / "next", source, {"outbound_messages": messages})
    assert sending.fan_out_personalized(spark, after, audience="location IS NOT NULL").count() == 0
    failed = str(tmp_path / "failed")
    with pytest.raises(ValueError):
        sending.fan_out_personalized(spark, source, audience="true", content="concat('Hello ', location)", out_dir=failed)
    assert not os.path.exists(f"{failed}/outbound_messages")
    assert sending.fan_out_personalized(spark, source, campaign_id=-5).count() == 0


def test_deleted_campaigns_leave_no_orphans(spark, tmp_path):
    out = str(tmp_path / "out")
    gone = backlog.delete_campaigns(spark, data_dir("odd"), out_dir=out).where("kind = 'campaign'").select(F.col("id").alias("campaign_id"))
    for name in ("outbound_messages", "send_jobs"):
        assert spark.read.parquet(f"{out}/{name}").join(gone, "campaign_id", "left_semi").count() == 0
