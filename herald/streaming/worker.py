"""Delivering rendered messages through a caller-supplied sender.

A sender is any picklable callable ``sender(phone, content, message_id)``
returning ``(provider_message_id, error)``; ``error`` is ``None`` on success.
Raising counts as a failed attempt with the exception text as the error.

Each delivery of a message gets up to ``max(1, 3 - r)`` calls, stopping at the
first success, where ``r`` is the message's retry count at that moment: a
message that was queued again starts from the count its earlier deliveries left.
Every call becomes one attempt row. All deliveries of one message are made in
order by one task, and the messages are spread over a fixed number of tasks,
because the cost is a blocking call per row and not the few bytes of the row.
Calls are written once before anything reads them, and speculation should stay
off, so a call is repeated only when a task is lost - at-least-once, with the
message id as the sender's idempotency key.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from herald.functions.ranking import assign_new_ids
from herald.functions.text import render_template
from herald.operators.delivery import record_attempts
from herald.operators.messages import distinct_messages
from herald.operators.personalize import customer_fields_of, enrich
from herald.sources.schemas import DELIVERY_ATTEMPTS, MAX_ATTEMPTS, MESSAGES, QUEUE_PAYLOADS
from herald.sources.tables import Catalog, matching_paths, read_stream_typed, write_and_read
from herald.streaming.queue import ENRICHED, decode_once, personalize_accepted, schema_of
from herald.streaming.sinks import BatchOutputs, run_available

Sender = Callable[[str, str, int], tuple]

#: One row per sender call: ``delivery`` orders the deliveries, ``call`` the calls of one delivery.
CALLS = StructType(
    StructType().add("outbound_message_id", "long").add("delivery", "long").add("call", "integer").fields
    + [f for f in DELIVERY_ATTEMPTS if f.name not in ("outbound_message_id", "attempt_seq")])


class DryRunSender:
    """Accepts every message without contacting a provider; the provider id names the message."""

    def __call__(self, phone: str, content: str, message_id: int) -> tuple:
        return f"dry-run-{message_id}", None


def _attempt(sender: Sender, message_id: int, phone: str, content: str) -> tuple:
    """One sender call as ``(attempted_at, ok, provider_message_id, error)``."""
    try:
        provider, error = sender(phone, content, message_id)
    except Exception as exc:  # a failing sender is a failed attempt
        provider, error = None, str(exc) or type(exc).__name__
    ok = error is None
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None), ok, provider if ok else None, None if ok else str(error)


def _deliver_message(sender: Sender, message_id: int, deliveries: list[tuple], retries: int) -> tuple[list[tuple], int]:
    """All deliveries of one message in order: its calls, and the retry count they leave."""
    calls = []
    for delivery, phone, content in deliveries:
        for call in range(max(1, MAX_ATTEMPTS - retries)):
            attempt = _attempt(sender, message_id, phone, content)
            calls.append((message_id, delivery, call, *attempt))
            if attempt[1]:
                break
            retries += 1
    return calls, retries


def _calls(batches: Iterator[pd.DataFrame], sender: Sender, at_once: int) -> Iterator[pd.DataFrame]:
    """Make the calls for deliveries sorted by message and order, for up to ``at_once`` messages at a time."""
    last, left = None, 0
    with ThreadPoolExecutor(max_workers=at_once) as pool:
        for pdf in batches:
            jobs = []
            for mid, rows in pdf.groupby("outbound_message_id", sort=False):
                # A message whose deliveries span two batches goes on with the count it had.
                retries = left if mid == last else int(rows["retry_count"].iloc[0])
                deliveries = list(zip(rows["delivery"].astype(int), rows["customer_phone"], rows["rendered_message"]))
                jobs.append((int(mid), pool.submit(_deliver_message, sender, int(mid), deliveries, retries)))
            out = []
            for mid, job in jobs:
                calls, left = job.result()
                out += calls
                last = mid
            yield pd.DataFrame(out, columns=CALLS.fieldNames())


def deliver_rows(rows: DataFrame, sender: Sender, tasks: int | None = None, calls_at_once: int = 1) -> DataFrame:
    """Make the sender calls for ``rows`` (``outbound_message_id``, ``delivery``, ``customer_phone``,
    ``rendered_message``, ``retry_count``); one row per call.

    ``tasks`` is the number of tasks that share the messages, by default four for
    each core, so that a lost task repeats few calls. A task has calls for up to ``calls_at_once``
    messages in flight, as a call mostly waits; more than one needs a sender that threads can share.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return _calls(batches, sender, calls_at_once)

    count = tasks or 4 * rows.sparkSession.sparkContext.defaultParallelism
    spread = rows.repartition(count, "outbound_message_id").sortWithinPartitions("outbound_message_id", "delivery")
    return spread.mapInPandas(run, CALLS)


def numbered_attempts(calls: DataFrame, last: int = 0) -> DataFrame:
    """Written calls as attempt rows, numbered from ``last + 1`` in the order of the deliveries."""
    numbered = assign_new_ids(calls, ["delivery", "outbound_message_id", "call"], F.lit(last), "attempt_seq")
    return numbered.select(*DELIVERY_ATTEMPTS.fieldNames())


def last_attempt(catalog: Catalog) -> int:
    """The highest number in the attempt log, 0 without one; new attempts are numbered above it."""
    if not any(matching_paths(catalog.spark, path) for path in catalog.paths("delivery_attempts")):
        return 0
    return catalog.table("delivery_attempts").agg(F.max("attempt_seq")).first()[0] or 0


def rendered_pending(messages: DataFrame, customers: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Pending messages with the phone and text to send."""
    pending = distinct_messages(messages, ["id", "campaign_id", "customer_id", "status", "retry_count"]).where(
        F.col("status") == "pending"
    )
    joined = enrich(pending, customers, campaigns)
    return joined.select(
        F.col("id").alias("outbound_message_id"),
        F.col("id").alias("delivery"),
        "customer_phone",
        render_template(F.col("campaign_base_template"), customer_fields_of()).alias("rendered_message"),
        "retry_count",
    )


def deliver(spark: SparkSession, source_dir: str, out_dir: str, sender: Sender | None = None,
            send_tasks: int | None = None, calls_at_once: int = 1) -> DataFrame:
    """Deliver every pending message once through ``sender``; returns the attempts written to ``<out>/attempts``.

    They are numbered above the attempt log, so that they can be appended to it.
    """
    c = Catalog(spark, source_dir)
    rows = rendered_pending(c.table("outbound_messages"), c.table("customers"), c.table("campaigns"))
    calls = write_and_read(deliver_rows(rows, sender or DryRunSender(), send_tasks, calls_at_once), os.path.join(out_dir, "calls"), CALLS)
    return write_and_read(numbered_attempts(calls, last_attempt(c)), os.path.join(out_dir, "attempts"), DELIVERY_ATTEMPTS)


def delivery_worker_stream(spark: SparkSession, source_dir: str, out_dir: str, sender: Sender | None = None,
                           queue_path: str | None = None, max_files_per_trigger: int | None = None,
                           send_tasks: int | None = None, calls_at_once: int = 1) -> DataFrame:
    """The whole worker over the queue read as a stream.

    Each micro-batch decodes its payloads, enriches and renders the accepted
    ones, delivers them through ``sender`` and writes the attempts
    (``attempts``); rejected payloads go to ``rejects``. Each of these outputs is
    written once per micro-batch, so a restart makes up for what is missing and
    sends nothing again whose calls are recorded. At the end every attempt made
    so far is recorded in the message table; each run that processed new
    payloads writes its next version to ``outbound_messages``, under the number
    of the last micro-batch. Returns the retry state of each delivered message.
    """
    catalog = Catalog(spark, source_dir)
    outputs = BatchOutputs(spark, out_dir)
    send = sender or DryRunSender()
    source = queue_path or catalog.paths("queue_payloads")[0]
    messages = catalog.table("outbound_messages")

    def handle(batch: DataFrame, batch_id: int) -> None:
        decoded = decode_once(batch, messages, outputs, batch_id)
        accepted = decoded.where("reject_reason IS NULL").select("seq", "value", "outbound_message_id")
        outputs.write(personalize_accepted(accepted, messages, catalog.table("customers"), catalog.table("campaigns")),
                      "enriched", batch_id)
        enriched = outputs.read_batch("enriched", schema_of(ENRICHED), batch_id)
        earlier = outputs.read("attempts", DELIVERY_ATTEMPTS, before=batch_id)
        if not outputs.committed("calls", batch_id):
            stored = distinct_messages(messages, ["id", "retry_count"]).withColumnRenamed("id", "outbound_message_id")
            failures = earlier.where("NOT ok").groupBy("outbound_message_id").agg(F.count(F.lit(1)).alias("failures"))
            rows = enriched.where("found").join(stored, "outbound_message_id").join(failures, "outbound_message_id", "left")
            outputs.write(deliver_rows(rows.select(
                "outbound_message_id", F.col("seq").alias("delivery"), "customer_phone", "rendered_message",
                (F.col("retry_count") + F.coalesce("failures", F.lit(0))).alias("retry_count"),
            ), send, send_tasks, calls_at_once), "calls", batch_id)
        if not outputs.committed("attempts", batch_id):
            last = earlier.agg(F.max("attempt_seq")).first()[0] or last_attempt(catalog)
            outputs.write(numbered_attempts(outputs.read_batch("calls", CALLS, batch_id), last), "attempts", batch_id)
        rejects = decoded.where("reject_reason IS NOT NULL").select("seq", "value", "reject_reason").unionByName(
            enriched.where(~F.col("found")).select("seq", "value", F.lit("not_found").alias("reject_reason"))
        )
        outputs.write(rejects, "rejects", batch_id)

    stream = read_stream_typed(spark, source, QUEUE_PAYLOADS, max_files_per_trigger)
    run_available(stream, handle, os.path.join(out_dir, "_checkpoint"))
    attempts = outputs.read("attempts", DELIVERY_ATTEMPTS).drop("batch_id")
    version = max(outputs.complete("attempts"), default=-1)
    outputs.write(record_attempts(attempts, messages), "outbound_messages", version)
    last = attempts.groupBy(F.col("outbound_message_id").alias("id")).agg(F.max("attempt_seq").alias("last_attempt_seq"))
    state = outputs.read_batch("outbound_messages", MESSAGES, version).join(last, "id")
    return state.select(
        F.col("id").alias("outbound_message_id"), "status", "retry_count", "last_attempt_seq",
        ((F.col("status") == "failed") & (F.col("retry_count") < MAX_ATTEMPTS)).alias("should_retry"),
    )
