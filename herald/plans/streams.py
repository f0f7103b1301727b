"""Queue and log streams, and the delivery worker.

Each job replays a table as a stream (a folder of files is watched for new
files), processes everything available, and returns the final result read
from its per-batch outputs under ``out_dir``. Running a job again with the
same ``out_dir`` resumes from its checkpoint.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from herald.plans.sending import AS_OF
from herald.sources.tables import Catalog, output_folder
from herald.streaming import health as sh
from herald.streaming import queue as sq
from herald.streaming import retries as sr
from herald.streaming import state as ss
from herald.streaming import worker as sw


def stream_decode_queue(spark: SparkSession, source_dir: str, out_dir: str | None = None,
                        queue_path: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Decode the send queue as a stream, setting aside malformed payloads and unknown ids."""
    target = output_folder(spark, "stream_decode_queue", out_dir)
    return sq.stream_decode_queue(spark, source_dir, target, queue_path, max_files_per_trigger)


def stream_personalize(spark: SparkSession, source_dir: str, out_dir: str | None = None,
                       queue_path: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Enrich and render every accepted queued payload as it streams in."""
    target = output_folder(spark, "stream_personalize", out_dir)
    return sq.stream_personalize(spark, source_dir, target, queue_path, max_files_per_trigger)


def stream_retry_state(spark: SparkSession, source_dir: str, out_dir: str | None = None,
                       attempts_path: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Retry state per message kept over the attempt log as it streams in."""
    target = output_folder(spark, "stream_retry_state", out_dir)
    return ss.stream_retry_state(spark, source_dir, target, attempts_path, max_files_per_trigger)


def stream_campaign_counters(spark: SparkSession, source_dir: str, out_dir: str | None = None,
                             updates_path: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Campaign counters kept while status updates stream in."""
    target = output_folder(spark, "stream_campaign_counters", out_dir)
    return ss.stream_campaign_counters(spark, source_dir, target, updates_path, max_files_per_trigger)


def stream_delivery_health(spark: SparkSession, source_dir: str, out_dir: str | None = None,
                           attempts_path: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Attempts and failures per channel in five-minute windows over the attempt log as it streams in."""
    target = output_folder(spark, "stream_delivery_health", out_dir)
    return sh.stream_delivery_health(spark, source_dir, target, attempts_path, max_files_per_trigger)


def deliver_with_retry_queue(spark: SparkSession, source_dir: str, as_of: dt.datetime = AS_OF, out_dir: str | None = None,
                             sender=None, send_tasks: int | None = None, catalog: Catalog | None = None) -> DataFrame:
    """Send every failed message that has been idle for five minutes once more; returns the new attempts."""
    target = output_folder(spark, "deliver_with_retry_queue", out_dir)
    return sr.deliver_with_retry_queue(spark, catalog or Catalog(spark, source_dir), target, as_of, sender, send_tasks)


def queue_redelivery_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Message ids published to the queue and accepted more than once."""
    c = Catalog(spark, source_dir)
    return sq.queue_redelivery_audit(c.table("queue_payloads"), c.table("outbound_messages"))


def deliver(spark: SparkSession, source_dir: str, out_dir: str | None = None, sender=None,
            send_tasks: int | None = None, calls_at_once: int = 1) -> DataFrame:
    """Send every pending message through ``sender`` (default: a dry run) and return the attempts."""
    target = output_folder(spark, "deliver", out_dir)
    return sw.deliver(spark, source_dir, target, sender, send_tasks, calls_at_once)


def delivery_worker_stream(spark: SparkSession, source_dir: str, out_dir: str | None = None, sender=None,
                           queue_path: str | None = None, max_files_per_trigger: int | None = None,
                           send_tasks: int | None = None, calls_at_once: int = 1) -> DataFrame:
    """The whole worker over the queue stream; returns the retry state per delivered message."""
    target = output_folder(spark, "delivery_worker_stream", out_dir)
    return sw.delivery_worker_stream(spark, source_dir, target, sender, queue_path, max_files_per_trigger, send_tasks, calls_at_once)
