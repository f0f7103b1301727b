"""Delivering failed messages again, with the attempt log as the record of what was sent.

A run finds the messages that are due, appends them to a queue folder and works
through that folder as a stream. Every micro-batch writes its calls once and numbers them as
new rows of the attempt log, so whatever stops a run, the next one goes on behind the last
recorded call. Whether a message is due is read from the log alone: a recorded attempt, failed
or not, makes its message wait for the next idle period.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from herald.functions.ranking import assign_new_ids
from herald.functions.text import render_template
from herald.functions.timefmt import ntz_literal
from herald.operators.delivery import apply_attempt_results
from herald.operators.personalize import customer_fields_of, enrich
from herald.operators.sending import due_for_retry
from herald.sources.schemas import DELIVERY_ATTEMPTS
from herald.sources.tables import Catalog, is_directory, read_stream_typed
from herald.streaming.sinks import BatchOutputs, run_available
from herald.streaming.worker import DryRunSender, Sender, _attempt, last_attempt

#: A due message as it waits in the queue folder.
DUE = (StructType().add("outbound_message_id", "long").add("as_of", "timestamp_ntz").add("phone", "string")
       .add("rendered_message", "string").add("retry_count", "integer"))
CALLS = StructType([*DUE.fields]).add("ok", "boolean").add("provider_message_id", "string").add("error", "string")
RETRIED = StructType([*CALLS.fields]).add("attempt_seq", "long")


def due_messages(attempts: DataFrame, messages: DataFrame, customers: DataFrame, campaigns: DataFrame,
                 as_of: dt.datetime) -> DataFrame:
    """Messages to deliver again at ``as_of``, with phone and text, once the logged attempts are taken into account."""
    state = apply_attempt_results(attempts, messages).select("id", "campaign_id", "customer_id", "status", "retry_count", "updated_at")
    return enrich(state.where(due_for_retry(as_of)), customers, campaigns).select(
        F.col("id").alias("outbound_message_id"), ntz_literal(as_of).alias("as_of"), F.col("customer_phone").alias("phone"),
        render_template(F.col("campaign_base_template"), customer_fields_of()).alias("rendered_message"), "retry_count")


def call_once(rows: DataFrame, sender: Sender, tasks: int | None = None) -> DataFrame:
    """One sender call for each row."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            made = [_attempt(sender, int(i), phone, text)[1:] for i, phone, text in zip(
                pdf["outbound_message_id"], pdf["phone"], pdf["rendered_message"])]
            yield pd.concat([pdf, pd.DataFrame(made, columns=CALLS.fieldNames()[-3:], index=pdf.index)], axis=1)

    count = tasks or 4 * rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(count, "outbound_message_id").mapInPandas(run, CALLS)


def deliver_with_retry_queue(spark: SparkSession, catalog: Catalog, out_dir: str, as_of: dt.datetime,
                             sender: Sender | None = None, send_tasks: int | None = None) -> DataFrame:
    """Deliver each failed message that has been idle for five minutes once; returns the attempts made at ``as_of``.

    New rows of the attempt log are under ``<out>/delivery_attempts``. Run it again with the same ``out_dir``
    at later times: those rows count as part of the log, and what an interrupted run left in the queue is sent first.
    """
    outputs = BatchOutputs(spark, out_dir)
    queue = os.path.join(out_dir, "retry_queue")
    send = sender or DryRunSender()
    made = lambda **span: outputs.read("retried", RETRIED, **span)

    def handle(batch: DataFrame, batch_id: int) -> None:
        outputs.write(call_once(batch, send, send_tasks), "calls", batch_id)
        if not outputs.committed("retried", batch_id):
            last = made(before=batch_id).agg(F.max("attempt_seq")).first()[0] or last_attempt(catalog)
            calls = outputs.read_batch("calls", CALLS, batch_id)
            outputs.write(assign_new_ids(calls, ["outbound_message_id"], F.lit(last), "attempt_seq"), "retried", batch_id)
        outputs.write(log_rows(outputs.read_batch("retried", RETRIED, batch_id)), "delivery_attempts", batch_id)

    def work_off() -> None:
        run_available(read_stream_typed(spark, queue, DUE), handle, os.path.join(out_dir, "_checkpoint"))

    if is_directory(spark, queue):
        work_off()
    log = catalog.table("delivery_attempts").unionByName(outputs.read("delivery_attempts", DELIVERY_ATTEMPTS).drop("batch_id"))
    due = due_messages(log, catalog.table("outbound_messages"), catalog.table("customers"), catalog.table("campaigns"), as_of)
    due.write.mode("append").parquet(queue)
    work_off()
    return made().where(F.col("as_of") == ntz_literal(as_of)).select(
        "outbound_message_id", "attempt_seq", F.col("as_of").alias("attempted_at"), "phone", "rendered_message", "retry_count",
        "ok", "provider_message_id", "error")


def log_rows(retried: DataFrame) -> DataFrame:
    return retried.withColumn("attempted_at", F.col("as_of")).select(*DELIVERY_ATTEMPTS.fieldNames())
