"""Jobs that select, personalise, queue and fan out messages, and change campaign status.

Jobs that change a table write the change under ``out_dir`` (by default a new
folder under the cluster's checkpoint folder) and return a report read back
from what they wrote, so the report and the written tables cannot disagree and
no side effect is repeated when the report is read twice.
"""

from __future__ import annotations

import datetime as dt
import os
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from herald.functions.ranking import assign_new_ids
from herald.functions.timefmt import ntz_literal
from herald.operators import campaigns as cops
from herald.operators import personalize as pz
from herald.operators import sending as snd
from herald.sources.intake import campaign_status_requests
from herald.sources.queue import decode_payloads
from herald.sources.schemas import QUEUE_PAYLOADS
from herald.sources.tables import Catalog, output_folder, write_and_read, write_parquet

AS_OF = dt.datetime(2024, 2, 1)


def write_queue(payloads: DataFrame, path: str) -> str:
    """Write payload texts as lines, one file per task."""
    payloads.select("value").write.mode("errorifexists").text(path)
    return path


def read_queue(spark: SparkSession, path: str) -> DataFrame:
    """Read payload lines back with the id they carry."""
    lines = spark.read.text(path)
    return lines.select(
        F.regexp_extract("value", r'"outbound_message_id":(-?[0-9]+)', 1).cast("bigint").alias("outbound_message_id"),
        "value",
    )


def message_details(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every message joined to its customer and campaign, as the delivery worker reads it."""
    c = Catalog(spark, source_dir)
    return pz.message_details(c.table("outbound_messages"), c.table("customers"), c.table("campaigns"))


def render_messages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every message personalised from its campaign's current template."""
    c = Catalog(spark, source_dir)
    return pz.render_messages(c.table("outbound_messages"), c.table("customers"), c.table("campaigns"))


def personalized_preview(spark: SparkSession, source_dir: str) -> DataFrame:
    """Preview requests rendered for one customer each, with error codes."""
    c = Catalog(spark, source_dir)
    return pz.personalized_preview(c.table("preview_requests"), c.table("campaigns"), c.table("customers"))


def pending_messages(spark: SparkSession, source_dir: str, limit: int | None = None, offset: int = 0) -> DataFrame:
    """Pending messages of every campaign, oldest first, with their rank in the campaign."""
    return snd.pending_messages(Catalog(spark, source_dir).table("outbound_messages"), limit, offset)


def retry_candidates(spark: SparkSession, source_dir: str, as_of: dt.datetime = AS_OF, max_retries: int = 3,
                     limit: int | None = None, offset: int = 0) -> DataFrame:
    """Failed messages that may be retried now, oldest first."""
    return snd.retry_candidates(Catalog(spark, source_dir).table("outbound_messages"), as_of, max_retries,
                                limit, offset)


def encode_send_queue(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write one queue payload per pending message to ``<out>/queue``."""
    target = output_folder(spark, "encode_send_queue", out_dir)
    payloads = snd.encode_send_queue(Catalog(spark, source_dir).table("outbound_messages"))
    return read_queue(spark, write_queue(payloads, os.path.join(target, "queue")))


def claim_due_campaigns(spark: SparkSession, source_dir: str, as_of: dt.datetime = AS_OF,
                        out_dir: str | None = None) -> DataFrame:
    """Claim due campaigns: write the next campaign table with them set to ``sending``."""
    target = output_folder(spark, "claim_due_campaigns", out_dir)
    claimed, next_campaigns = cops.claim_due_campaigns(Catalog(spark, source_dir).table("campaigns"), as_of)
    claimed = write_and_read(claimed, os.path.join(target, "claimed"))
    write_parquet(next_campaigns, os.path.join(target, "campaigns"))
    return claimed


def release_due_messages(spark: SparkSession, source_dir: str, as_of: dt.datetime = AS_OF,
                         limit: int | None = None, out_dir: str | None = None) -> DataFrame:
    """Scheduler poll: claim due campaigns, release their pending messages to the queue.

    Writes the released rows, their payloads (``<out>/queue``) and the next
    campaign table; a rerun on the new campaign table releases nothing.
    """
    target = output_folder(spark, "release_due_messages", out_dir)
    c = Catalog(spark, source_dir)
    campaigns = c.table("campaigns")
    released = snd.release_due_messages(campaigns, c.table("outbound_messages"), as_of, limit)
    released = write_and_read(released, os.path.join(target, "released"))
    write_queue(released, os.path.join(target, "queue"))
    _, next_campaigns = cops.claim_due_campaigns(campaigns, as_of)
    write_parquet(next_campaigns, os.path.join(target, "campaigns"))
    return released


def mark_sending(spark: SparkSession, source_dir: str) -> DataFrame:
    """Next campaign table with the campaigns named in send requests moved to ``sending``."""
    c = Catalog(spark, source_dir)
    return cops.mark_sending(c.table("campaigns"), c.table("send_requests"))


def promote_due(spark: SparkSession, source_dir: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Status of every campaign after promoting the scheduled ones that are due."""
    return cops.promote_due(Catalog(spark, source_dir).table("campaigns"), as_of).select("id", "status")


def set_campaign_status(spark: SparkSession, source_dir: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Apply valid status-change requests from intake, then promote due campaigns."""
    c = Catalog(spark, source_dir)
    campaigns = c.table("campaigns")
    requests = campaign_status_requests(c.table("intake_records"), campaigns)
    return cops.apply_campaign_status(campaigns, requests, as_of)


def validate_send_requests(spark: SparkSession, source_dir: str) -> DataFrame:
    """The first guard each send request fails, against the current tables."""
    c = Catalog(spark, source_dir)
    return snd.validate_send_requests(c.table("send_requests"), c.table("campaigns"), c.table("customers"))


def fan_out(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """New pending messages for the pairs in send requests, appended as ``<out>/outbound_messages``."""
    target = output_folder(spark, "fan_out", out_dir)
    c = Catalog(spark, source_dir)
    new_rows = snd.fan_out(c.table("send_requests"), c.table("outbound_messages"), c.table("campaigns"),
                           c.table("customers"))
    return write_and_read(new_rows, os.path.join(target, "outbound_messages"))


def fan_out_audience(spark: SparkSession, source_dir: str, campaign_id: int = 3, location: str | None = None,
                     as_of: dt.datetime = AS_OF, out_dir: str | None = None) -> DataFrame:
    """New pending messages for one campaign and every chosen customer, appended as ``<out>/outbound_messages``."""
    target = output_folder(spark, "fan_out_audience", out_dir)
    c = Catalog(spark, source_dir)
    new_rows = snd.fan_out_audience(c.table("campaigns"), c.table("customers"), c.table("outbound_messages"),
                                    campaign_id, location, as_of)
    return write_and_read(new_rows, os.path.join(target, "outbound_messages"))


def send_campaigns(spark: SparkSession, source_dir: str, as_of: dt.datetime = AS_OF,
                   out_dir: str | None = None) -> DataFrame:
    """Process send requests end to end.

    Writes the new messages (``<out>/outbound_messages``), the payloads of
    immediate sends (``<out>/queue``), the next campaign table
    (``<out>/campaigns``) and the per-request report (``<out>/report``).
    """
    target = output_folder(spark, "send_campaigns", out_dir)
    c = Catalog(spark, source_dir)
    campaigns = c.table("campaigns")
    report, new_rows, moved = snd.send_campaigns(
        c.table("send_requests"), campaigns, c.table("customers"), c.table("outbound_messages"), as_of
    )
    report = write_and_read(report, os.path.join(target, "report"))
    new_rows = write_and_read(new_rows, os.path.join(target, "outbound_messages"))
    immediate = report.where(F.col("status") == "sending").select("request_id")
    queued = new_rows.join(immediate, "request_id", "left_semi")
    with ThreadPoolExecutor(max_workers=2) as pool:
        # The queue and the next campaign table are independent jobs.
        jobs = [
            pool.submit(write_queue, queued.select(snd.payload(F.col("id")).alias("value")),
                        os.path.join(target, "queue")),
            pool.submit(write_parquet, cops.mark_sending(campaigns, moved).drop("changed"),
                        os.path.join(target, "campaigns")),
        ]
        for job in jobs:
            job.result()
    return report


def fan_out_personalized(spark: SparkSession, source_dir: str, campaign_id: int = 3,
                         audience: Column | str = "location IS NOT NULL AND prefered_product IS NOT NULL",
                         content: Column | str = "concat('Test message for ', firstname, ' ', lastname)",
                         as_of: dt.datetime = AS_OF, out_dir: str | None = None) -> DataFrame:
    """New pending messages of one campaign for every customer who meets a condition, each with its own text.

    Condition and text are columns or SQL expressions over the customer table. The new rows are appended as
    ``<out>/outbound_messages``; a NULL text fails the job before anything is written.
    """
    target = output_folder(spark, "fan_out_personalized", out_dir)
    c = Catalog(spark, source_dir)
    audience, content = (F.expr(x) if isinstance(x, str) else x for x in (audience, content))
    new_rows = snd.fan_out_personalized(c.table("campaigns"), c.table("customers"), c.table("outbound_messages"), campaign_id,
                                        audience, content, as_of)
    return write_and_read(new_rows, os.path.join(target, "outbound_messages"))


def requeue_stranded_messages(spark: SparkSession, source_dir: str, as_of: dt.datetime = AS_OF,
                              out_dir: str | None = None, catalog: Catalog | None = None) -> DataFrame:
    """Queue the pending messages of campaigns already sending that the queue has never held.

    The queue is read back as the table ``queue_payloads``; the new payloads are its next part
    (``<out>/queue_payloads``), numbered above its last. With that part appended, a rerun finds nothing.
    """
    target = output_folder(spark, "requeue_stranded_messages", out_dir)
    c = catalog or Catalog(spark, source_dir)
    queue = c.table("queue_payloads")
    stranded = snd.stranded_messages(c.table("outbound_messages"), c.table("campaigns"), decode_payloads(queue.select("value")),
                                     c.table("delivery_attempts"))
    last = queue.select(F.coalesce(F.max("seq"), F.lit(0))).scalar()
    rows = assign_new_ids(stranded, ["outbound_message_id"], last, "seq").withColumn("enqueued_at", ntz_literal(as_of))
    rows = write_and_read(rows, os.path.join(target, "stranded"))
    write_parquet(rows.select(*QUEUE_PAYLOADS.fieldNames()), os.path.join(target, "queue_payloads"))
    return rows.select("outbound_message_id", "campaign_id", "value")


def presend_template_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pending messages whose text would go out wrong, with what is wrong about it."""
    c = Catalog(spark, source_dir)
    return pz.presend_template_check(c.table("outbound_messages"), c.table("customers"), c.table("campaigns"))


def next_message_paths(catalog: Catalog, out_dir: str) -> list[str]:
    """The message table after a fan-out: the old version plus the appended part."""
    return catalog.paths("outbound_messages") + [os.path.join(out_dir, "outbound_messages")]

