"""The delivery worker across deliveries, micro-batches, restarts and crashes.

All messages, phones and sender answers are made up for the tests.
"""

import datetime as dt
import os

import pytest
from pyspark import TaskContext

from herald.plans import streams
from herald.sources.schemas import CAMPAIGNS, CUSTOMERS, DELIVERY_ATTEMPTS, MESSAGES, QUEUE_PAYLOADS
from herald.streaming.sinks import BatchOutputs
from tests.conftest import data_dir

T0 = dt.datetime(2023, 12, 1)


class Sender:
    """Fails as often as told for each message, counting calls in files, since each task has its own copy."""

    def __init__(self, folder, failures=0):
        self.folder, self.failures = str(folder), failures

    def __call__(self, phone, content, message_id):
        made = sum(name.startswith(f"{message_id}-") for name in os.listdir(self.folder))
        with open(os.path.join(self.folder, f"{message_id}-{made}-{TaskContext.get().partitionId()}"), "w"):
            pass
        return (None, "no route") if made < self.failures else (f"p{made}", None)

    def calls(self):
        return sorted(os.listdir(self.folder))


@pytest.fixture
def shop(spark, tmp_path):
    """One campaign with twenty pending messages, an empty queue folder and a folder for the sender."""
    source = tmp_path / "tables"
    tables = {
        "customers": ([(i, f"+1555010{i:04}", "Ada", "Obi", None, None, T0) for i in range(1, 21)], CUSTOMERS),
        "campaigns": ([(1, "c", "sms", "sending", None, "Hi {first_name}", T0)], CAMPAIGNS),
        "outbound_messages": ([(i, 1, i, "pending", "", None, 0, None, None, None, T0, T0) for i in range(1, 21)], MESSAGES),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(str(source / f"{name}.parquet"))
    (tmp_path / "calls").mkdir()
    return tmp_path


def publish(spark, shop, first_seq, values):
    rows = [(first_seq + i, T0, v if isinstance(v, str) else f'{{"outbound_message_id": {v}}}') for i, v in enumerate(values)]
    spark.createDataFrame(rows, QUEUE_PAYLOADS).coalesce(1).write.mode("append").parquet(str(shop / "queue"))


def work(spark, shop, sender, **options):
    rows = streams.delivery_worker_stream(spark, str(shop / "tables"), out_dir=str(shop / "out"), sender=sender,
                                          queue_path=str(shop / "queue"), **options).collect()
    return {r["outbound_message_id"]: (r["status"], r["retry_count"], r["should_retry"]) for r in rows}


@pytest.mark.parametrize("runs", [1, 2])
def test_a_delivery_after_three_failures_makes_one_more_call(spark, shop, runs):
    sender = Sender(shop / "calls", failures=3)
    if runs == 2:
        publish(spark, shop, 1, [7])
        assert work(spark, shop, sender) == {7: ("failed", 3, False)}
        publish(spark, shop, 2, [7])
    else:
        publish(spark, shop, 1, [7, 7])
    assert work(spark, shop, sender) == {7: ("sent", 3, False)}
    assert len(sender.calls()) == 4
    attempts = BatchOutputs(spark, str(shop / "out")).read("attempts", DELIVERY_ATTEMPTS).orderBy("attempt_seq").collect()
    assert [(r["attempt_seq"], r["ok"]) for r in attempts] == [(1, False), (2, False), (3, False), (4, True)]


def test_a_run_without_new_payloads_sends_nothing(spark, shop):
    sender = Sender(shop / "calls")
    publish(spark, shop, 1, [1, 2])
    first = work(spark, shop, sender)
    assert work(spark, shop, sender) == first == {1: ("sent", 0, False), 2: ("sent", 0, False)}
    assert len(sender.calls()) == 2


def test_a_crash_after_sending_loses_no_reject_and_repeats_no_call(spark, shop, monkeypatch):
    sender = Sender(shop / "calls")
    publish(spark, shop, 1, [1, "broken", 99])
    write = BatchOutputs.write

    def crash(self, df, name, batch_id):
        if name == "rejects":
            raise RuntimeError("stopped before the rejects")
        write(self, df, name, batch_id)

    monkeypatch.setattr(BatchOutputs, "write", crash)
    with pytest.raises(Exception, match="stopped before the rejects"):
        work(spark, shop, sender)
    monkeypatch.setattr(BatchOutputs, "write", write)
    assert work(spark, shop, sender) == {1: ("sent", 0, False)}
    assert len(sender.calls()) == 1
    rejects = spark.read.parquet(str(shop / "out" / "rejects")).collect()
    assert {(r["seq"], r["reject_reason"]) for r in rejects} == {(2, "malformed"), (3, "not_found")}


def test_several_tasks_share_the_calls(spark, shop):
    sender = Sender(shop / "calls")
    streams.deliver(spark, str(shop / "tables"), out_dir=str(shop / "out"), sender=sender, send_tasks=5)
    assert len(sender.calls()) == 20
    assert len({name.split("-")[2] for name in sender.calls()}) > 2


def test_every_rendered_payload_is_delivered(spark, tmp_path):
    source = data_dir("odd")
    out = str(tmp_path / "worker")
    state = streams.delivery_worker_stream(spark, source, out_dir=out).collect()
    attempts = BatchOutputs(spark, out).read("attempts", DELIVERY_ATTEMPTS)
    rendered = streams.stream_personalize(spark, source, out_dir=str(tmp_path / "rendered"))
    assert attempts.count() == rendered.count() == attempts.where("ok").count()
    assert {r["outbound_message_id"] for r in state} == {r["outbound_message_id"] for r in rendered.collect()}
    assert all(r["status"] == "sent" and not r["should_retry"] for r in state)
