"""Stateful streams: per-message retry state and per-campaign counters.

Both keep a small state per message: the few first attempts, which alone decide
the retry state, or the latest status update. Each micro-batch reduces its own
rows to that state and writes it; now and then the states written so far are
merged into one. Reducing a union of reduced parts gives the same rows as
reducing everything at once, so the result does not depend on the micro-batch
split, on the order in which rows arrive, or on replayed rows. The message
table is joined once, after the stream has caught up.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from herald.operators.delivery import head_size, retry_state
from herald.operators.messages import distinct_messages, status_counters
from herald.sources.schemas import DELIVERY_ATTEMPTS, STATUS_UPDATES
from herald.sources.tables import Catalog, read_stream_typed
from herald.streaming.sinks import BatchOutputs, run_available

#: Micro-batches between two merges of the state.
MERGE_EVERY = 20
LATEST_STATUS = StructType().add("outbound_message_id", "long").add("seq", "long").add("status", "string")


def keep_state(stream: DataFrame, reduce: Callable[[DataFrame], DataFrame], schema: StructType, out_dir: str) -> DataFrame:
    """Fold everything available of ``stream`` into the state under ``out_dir`` and return the state.

    ``reduce`` keeps some of the rows it is given, and must give the same rows
    for a union of reduced parts as for the union of the parts.
    """
    outputs = BatchOutputs(stream.sparkSession, out_dir)

    def state(before: int | None = None) -> DataFrame:
        merged = max((n for n in outputs.complete("merged") if before is None or n < before), default=-1)
        parts = outputs.read("states", schema, after=merged, before=before).drop("batch_id")
        return reduce(parts if merged < 0 else parts.unionByName(outputs.read_batch("merged", schema, merged)))

    def handle(batch: DataFrame, batch_id: int) -> None:
        outputs.write(reduce(batch), "states", batch_id)
        if batch_id % MERGE_EVERY == MERGE_EVERY - 1 and not outputs.committed("merged", batch_id):
            outputs.write(state(batch_id + 1), "merged", batch_id)

    run_available(stream, handle, os.path.join(out_dir, "_checkpoint"))
    return state()


def first_attempts(attempts: DataFrame, n: int) -> DataFrame:
    """The ``n`` first distinct attempts of each message; Spark limits each group before the shuffle, too."""
    by_seq = Window.partitionBy("outbound_message_id").orderBy("attempt_seq")
    # Rows that share a sequence number are exact copies and share a dense rank.
    ranked = attempts.withColumn("__rank", F.dense_rank().over(by_seq)).where(F.col("__rank") <= n)
    return ranked.drop("__rank").distinct()


def latest_statuses(updates: DataFrame) -> DataFrame:
    """The latest status update of each message."""
    return updates.groupBy("outbound_message_id").agg(
        F.max("seq").alias("seq"), F.max_by("status", "seq").alias("status"))


def stream_retry_state(spark: SparkSession, source_dir: str, out_dir: str, attempts_path: str | None = None,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Retry state per message over the attempt log read as a stream."""
    catalog = Catalog(spark, source_dir)
    messages = catalog.table("outbound_messages")
    attempts = read_stream_typed(spark, attempts_path or catalog.paths("delivery_attempts")[0], DELIVERY_ATTEMPTS,
                                 max_files_per_trigger)
    n = head_size(messages)
    return retry_state(keep_state(attempts, lambda rows: first_attempts(rows, n), DELIVERY_ATTEMPTS, out_dir), messages)


def stream_campaign_counters(spark: SparkSession, source_dir: str, out_dir: str, updates_path: str | None = None,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Campaign counters after all status updates that have streamed in."""
    catalog = Catalog(spark, source_dir)
    updates = read_stream_typed(spark, updates_path or catalog.paths("status_updates")[0], STATUS_UPDATES,
                                max_files_per_trigger).select("outbound_message_id", "seq", "status")
    latest = keep_state(updates, latest_statuses, LATEST_STATUS, out_dir).select(
        F.col("outbound_message_id").alias("id"), "seq", F.col("status").alias("__latest"))
    messages = distinct_messages(catalog.table("outbound_messages"), ["id", "campaign_id", "status"])
    status = F.when(F.col("seq").isNotNull(), F.col("__latest")).otherwise(F.col("status"))
    return status_counters(messages.join(latest, "id", "left").select("campaign_id", status.alias("status")))
