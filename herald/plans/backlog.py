"""Jobs that change several tables at once: clearing the backlog and merging customers.

Each step reads the table versions that the step before wrote, so a step never sees half of
another one's changes and a lost executor re-reads files.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from herald.operators import campaigns as cops
from herald.operators import delivery as dv
from herald.operators import merging as mg
from herald.operators import sending as snd
from herald.operators import updates as up
from herald.operators.messages import distinct_messages, status_counters, with_zero_counters
from herald.plans.sending import AS_OF, write_queue
from herald.sources.intake import campaign_status_requests
from herald.sources.schemas import TABLES
from herald.sources.tables import Catalog, output_folder, read_typed, write_all, write_and_read


def process_backlog(spark: SparkSession, source_dir: str, as_of: dt.datetime = AS_OF, out_dir: str | None = None) -> DataFrame:
    """Work off everything outstanding, one job after another, and report each campaign's state afterwards.

    In this order: logged delivery attempts, customer changes with their cascading deletes, campaign
    status requests, send requests, and the release of due campaigns. A campaign that an accepted request sends
    at once is no longer scheduled when the due ones are released, so no message is queued twice.

    Writes the next ``customers``, ``campaigns``, ``outbound_messages`` and ``send_jobs`` and one payload for each queued
    message (``queue``); ``steps`` holds the versions in between.
    """
    target = output_folder(spark, "process_backlog", out_dir)
    tables = Catalog(spark, source_dir)

    def step(number: int, name: str, rows: DataFrame) -> None:
        nonlocal tables
        path = os.path.join(target, "steps", f"{number}-{name}")
        rows.select(*TABLES[name].fieldNames()).write.parquet(path)
        tables = tables.with_version(name, [path])

    step(1, "outbound_messages", dv.apply_attempt_results(tables.table("delivery_attempts"), tables.table("outbound_messages")))

    customers = tables.table("customers")
    changed, deleted = up.apply_change_log(customers, tables.table("customer_patches"))
    deleted = write_and_read(deleted, os.path.join(target, "steps", "deleted_customers"))
    _, _, messages, jobs = up.cascade_delete(customers, tables.table("outbound_messages"), tables.table("send_jobs"), deleted)
    write_all({os.path.join(target, "customers"): changed, os.path.join(target, "send_jobs"): jobs})
    tables = tables.with_version("customers", [os.path.join(target, "customers")])
    step(2, "outbound_messages", messages)

    requests = campaign_status_requests(tables.table("intake_records"), tables.table("campaigns"))
    step(3, "campaigns", cops.apply_campaign_status(tables.table("campaigns"), requests, as_of))

    report, added, moved = snd.send_campaigns(tables.table("send_requests"), tables.table("campaigns"), tables.table("customers"),
                                              tables.table("outbound_messages"), as_of)
    added = write_and_read(added, os.path.join(target, "steps", "added_messages"))
    immediate = report.where(F.col("status") == "sending").select("request_id")
    sent_now = added.join(immediate, "request_id", "left_semi").select(F.col("id").alias("outbound_message_id"), "campaign_id")
    step(4, "campaigns", cops.mark_sending(tables.table("campaigns"), moved))
    messages = tables.table("outbound_messages").unionByName(added.drop("request_id"))
    messages = write_and_read(messages, os.path.join(target, "outbound_messages"), TABLES["outbound_messages"])

    campaigns = tables.table("campaigns")
    released = snd.due_messages(campaigns, messages, as_of).select(F.col("id").alias("outbound_message_id"), "campaign_id")
    queued = write_and_read(sent_now.unionByName(released), os.path.join(target, "steps", "queued"))
    write_queue(queued.select(snd.payload(F.col("outbound_message_id")).alias("value")), os.path.join(target, "queue"))
    campaigns = write_and_read(cops.promote_due(campaigns, as_of), os.path.join(target, "campaigns"), TABLES["campaigns"])

    counters = status_counters(distinct_messages(messages, ["id", "campaign_id", "status"]))
    counts = queued.groupBy(F.col("campaign_id").alias("__queued_for")).agg(F.count(F.lit(1)).alias("queued"))
    return with_zero_counters(campaigns.select("id", "status"), counters).join(counts, F.col("id") == F.col("__queued_for"), "left").select(
        F.col("id").alias("campaign_id"), "status", "total", "pending", "sending", "sent", "failed",
        F.coalesce("queued", F.lit(0)).cast("bigint").alias("queued"))


def merge_duplicate_customers(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge customers with one phone number; returns what was removed and what stays in its place.

    Writes the next ``customers``, ``outbound_messages`` and ``send_jobs``. A rerun on them removes nothing.
    """
    target = output_folder(spark, "merge_duplicate_customers", out_dir)
    tables = Catalog(spark, source_dir)
    customers, messages, jobs = (tables.table(n) for n in ("customers", "outbound_messages", "send_jobs"))
    merges = write_and_read(mg.customer_merges(customers), os.path.join(target, "merged_customers"))
    moved = mg.move_messages(messages, merges)
    conflicts = write_and_read(mg.message_conflicts(moved), os.path.join(target, "merged_messages"))
    write_all({
        os.path.join(target, "customers"): customers.join(merges, "id", "left_anti"),
        os.path.join(target, "outbound_messages"): moved.join(conflicts, "id", "left_anti"),
        os.path.join(target, "send_jobs"): jobs.join(conflicts.select(F.col("id").alias("outbound_message_id")), "outbound_message_id",
                                                     "left_anti").select(*jobs.columns),
    })
    return merges.select(F.lit("customer").alias("kind"), "id", "kept_id").unionByName(
        conflicts.select(F.lit("message").alias("kind"), "id", "kept_id"))


def delete_campaigns(spark: SparkSession, source_dir: str, created_before: dt.datetime = dt.datetime(2023, 9, 1),
                     out_dir: str | None = None) -> DataFrame:
    """Delete campaigns created before a time with their messages and send jobs; returns what was deleted.

    Writes the next ``campaigns``, ``outbound_messages`` and ``send_jobs``.
    """
    target = output_folder(spark, "delete_campaigns", out_dir)
    tables = Catalog(spark, source_dir)
    report, *rest = up.delete_campaigns(tables.table("campaigns"), tables.table("outbound_messages"), tables.table("send_jobs"), created_before)
    names = ("deleted", "campaigns", "outbound_messages", "send_jobs")
    write_all({os.path.join(target, name): rows for name, rows in zip(names, (report, *rest))})
    return read_typed(spark, os.path.join(target, "deleted"), report.schema)
