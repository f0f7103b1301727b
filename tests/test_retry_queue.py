"""Failed messages delivered again, and delivery windows, over streams. Sender answers are made up for the tests."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from herald.operators import delivery as dv
from herald.plans import reference_sql, streams
from herald.sources.schemas import DELIVERY_ATTEMPTS
from herald.sources.tables import Catalog, read_typed
from herald.streaming import retries
from herald.streaming.sinks import BatchOutputs
from tests.conftest import data_dir
from tests.oracle import assert_same_rows
from tests.test_worker import Sender

AS_OF = dt.datetime(2024, 2, 1)


def odd_ones_fail(phone, content, message_id):
    return (None, "no route") if message_id % 2 else (f"p{message_id}", None)


def attempts_of(out_dir):
    return os.path.join(out_dir, "delivery_attempts", "*", "*")


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_due_messages_are_sent_once(spark, out_dir, size):
    catalog = Catalog(spark, data_dir(size))
    state = dv.apply_attempt_results(catalog.table("delivery_attempts"), catalog.table("outbound_messages"))
    known = [{r[0] for r in catalog.table(t).select("id").collect()} for t in ("campaigns", "customers")]
    due = {r["id"]: r["retry_count"] for r in state.collect() if r["status"] == "failed" and r["retry_count"] < 3
           and r["updated_at"] < AS_OF - dt.timedelta(minutes=5) and r["campaign_id"] in known[0] and r["customer_id"] in known[1]}
    rows = streams.deliver_with_retry_queue(spark, data_dir(size), out_dir=out_dir, sender=odd_ones_fail).collect()
    assert {r["outbound_message_id"]: r["retry_count"] for r in rows} == due and len(rows) == len(due) > 0
    assert all(r["ok"] == (r["outbound_message_id"] % 2 == 0) and (r["error"] is None) == r["ok"] for r in rows)
    log = catalog.table("delivery_attempts")
    last = log.agg(F.max("attempt_seq")).first()[0]
    assert sorted(r["attempt_seq"] for r in rows) == list(range(last + 1, last + 1 + len(rows)))

    # The new rows are part of the log, so nothing is due until five minutes have passed.
    longer = catalog.appended("delivery_attempts", attempts_of(out_dir))
    assert longer.table("delivery_attempts").count() == log.count() + len(rows)
    assert streams.deliver_with_retry_queue(spark, data_dir(size), catalog=longer, sender=odd_ones_fail).count() == 0
    later = AS_OF + dt.timedelta(minutes=6)
    again = streams.deliver_with_retry_queue(spark, data_dir(size), catalog=longer, as_of=later, sender=odd_ones_fail)
    assert {r["outbound_message_id"] for r in again.collect()} == {i for i, n in due.items() if i % 2 and n < 2}


def test_a_stopped_run_goes_on_behind_the_recorded_calls(spark, tmp_path, monkeypatch):
    """The run stops after the calls were written and before they were numbered."""
    (tmp_path / "calls").mkdir()
    sender, out = Sender(tmp_path / "calls", failures=1), str(tmp_path / "out")
    write = BatchOutputs.write

    def stop(self, df, name, batch_id):
        if name == "retried":
            raise RuntimeError("stopped")
        write(self, df, name, batch_id)

    monkeypatch.setattr(BatchOutputs, "write", stop)
    with pytest.raises(Exception, match="stopped"):
        streams.deliver_with_retry_queue(spark, data_dir("sf0.001"), out_dir=out, sender=sender)
    monkeypatch.setattr(BatchOutputs, "write", write)
    made = sender.calls()
    rows = streams.deliver_with_retry_queue(spark, data_dir("sf0.001"), out_dir=out, sender=sender).collect()
    assert sender.calls() == made and len(rows) == len(made) > 0
    assert read_typed(spark, attempts_of(out), DELIVERY_ATTEMPTS).count() == len(rows)


def test_health_counts_late_and_replayed_attempts_once(spark, tmp_path):
    """The log arrives shuffled, in several files, with a part of it twice and a stop in between."""
    source = data_dir("sf0.01")
    log = Catalog(spark, source).table("delivery_attempts")
    parts = log.withColumn("part", F.pmod(F.xxhash64("attempt_seq"), F.lit(3)))
    path, out = str(tmp_path / "log"), str(tmp_path / "out")
    for chosen in ([1, 2], [0, 1]):
        parts.where(F.col("part").isin(chosen)).drop("part").repartition(2).write.mode("append").parquet(path)
        found = streams.stream_delivery_health(spark, source, out_dir=out, attempts_path=path, max_files_per_trigger=1)
        found.count()
    assert_same_rows(found, reference_sql("stream_delivery_health"), source)
