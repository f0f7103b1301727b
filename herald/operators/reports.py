"""Delivery reports over the message table.

Every report de-duplicates messages by id first (copies count once) and then
aggregates with partial aggregation before the shuffle. Joins to campaigns go
through the planner's size-checked broadcast: campaigns is a dimension that
does not grow with message volume.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from herald.functions.ranking import rank_within
from herald.functions.text import phone_is_well_formed
from herald.functions.timefmt import ntz_literal
from herald.operators.messages import distinct_messages
from herald.sources.schemas import MAX_ATTEMPTS


def _with_channel(messages: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Attach the campaign's raw channel; messages of unknown campaigns drop out."""
    channels = campaigns.select(F.col("id").alias("campaign_id"), "channel")
    return messages.join(channels, "campaign_id", "inner")


def outcome(status: Column, retry_count: Column) -> Column:
    """Delivery outcome under the three-attempt rule; exact status words."""
    return (
        F.when((status == "sent") & (retry_count == 0), "sent_first_try")
        .when((status == "sent") & (retry_count > 0), "sent_after_retry")
        .when((status == "failed") & (retry_count < MAX_ATTEMPTS), "failed_retryable")
        .when((status == "failed") & (retry_count >= MAX_ATTEMPTS), "failed_permanent")
        .when(status == "pending", "pending")
        .when(status == "sending", "sending")
        .otherwise("other")
    )


def delivery_outcomes(messages: DataFrame) -> DataFrame:
    m = distinct_messages(messages, ["id", "campaign_id", "status", "retry_count"])
    return (
        m.select("campaign_id", outcome(F.col("status"), F.col("retry_count")).alias("outcome"))
        .groupBy("campaign_id", "outcome")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def channel_status_summary(messages: DataFrame, campaigns: DataFrame) -> DataFrame:
    m = distinct_messages(messages, ["id", "campaign_id", "status"])
    return _with_channel(m, campaigns).groupBy("channel", "status").agg(F.count(F.lit(1)).alias("n"))


def daily_delivery_volume(messages: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Sent and failed messages per calendar day (UTC) and channel.

    Each message contributes at most one sent event and one failed event, so
    the two are stacked into one column of (day, kind) before one aggregate.
    """
    m = _with_channel(distinct_messages(messages, ["id", "campaign_id", "status", "sent_at", "failed_at"]), campaigns)
    events = m.select(
        "channel",
        F.when(F.col("status") == "sent", F.to_date("sent_at"))
        .when(F.col("status") == "failed", F.to_date("failed_at"))
        .alias("day"),
        (F.col("status") == "sent").alias("is_sent"),
    ).where(F.col("day").isNotNull())
    return events.groupBy("day", "channel").agg(
        F.count_if(F.col("is_sent")).alias("sent"),
        F.count_if(~F.col("is_sent")).alias("failed"),
    )


def error_breakdown(messages: DataFrame) -> DataFrame:
    m = distinct_messages(messages, ["id", "campaign_id", "status", "last_error"])
    return (
        m.where(F.col("status") == "failed")
        .groupBy("campaign_id", "last_error")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def customer_message_history(messages: DataFrame) -> DataFrame:
    """Totals per customer.

    Distinct campaigns are counted in two steps, (customer, campaign) first,
    so no aggregate keeps a set of values per customer.
    """
    m = distinct_messages(messages, ["id", "customer_id", "campaign_id", "status", "sent_at"])
    per_pair = m.groupBy("customer_id", "campaign_id").agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("status") == "sent").alias("sent"),
        F.count_if(F.col("status") == "failed").alias("failed"),
        F.max("sent_at").alias("last_sent_at"),
    )
    return per_pair.groupBy("customer_id").agg(
        F.sum("total").cast("bigint").alias("total"),
        F.sum("sent").cast("bigint").alias("sent"),
        F.sum("failed").cast("bigint").alias("failed"),
        F.count(F.lit(1)).alias("campaigns"),
        F.max("last_sent_at").alias("last_sent_at"),
    )


def send_job_backlog(send_jobs: DataFrame, as_of: dt.datetime) -> DataFrame:
    due = send_jobs.where((F.col("status") == "pending") & (F.col("scheduled_for") <= ntz_literal(as_of)))
    return due.groupBy("campaign_id").agg(
        F.count(F.lit(1)).alias("n_jobs"),
        F.min("scheduled_for").alias("oldest_scheduled_for"),
        F.max("attempts").alias("max_attempts"),
    )


def _campaign_range(messages: DataFrame, campaign_id: int, min_customer_id, max_customer_id) -> DataFrame:
    cond = F.col("campaign_id") == F.lit(campaign_id)
    if min_customer_id is not None:
        cond = cond & (F.col("customer_id") >= F.lit(min_customer_id))
    if max_customer_id is not None:
        cond = cond & (F.col("customer_id") <= F.lit(max_customer_id))
    return messages.where(cond)


def retry_summary(messages: DataFrame, campaign_id: int = 3, min_customer_id=None, max_customer_id=None) -> DataFrame:
    """Per raw status: count, exact mean retry count to 2 places (halves away from zero), max."""
    m = distinct_messages(
        _campaign_range(messages, campaign_id, min_customer_id, max_customer_id),
        ["id", "status", "retry_count"],
    )
    return m.groupBy("status").agg(
        F.count(F.lit(1)).alias("message_count"),
        F.round(F.avg(F.col("retry_count").cast("decimal(10,0)")), 2).cast("decimal(12,2)").alias("avg_retry_count"),
        F.max("retry_count").alias("max_retry_count"),
    )


def message_audit(messages: DataFrame, campaign_id: int = 3, min_customer_id=None, max_customer_id=None) -> DataFrame:
    """Messages of a campaign and customer range with an error summary and sent flag.

    ``position`` orders by customer, then id. One campaign may hold a large
    share of all messages, so the numbering uses the range-partitioned rank
    instead of a single-task window.
    """
    m = distinct_messages(
        _campaign_range(messages, campaign_id, min_customer_id, max_customer_id),
        ["id", "customer_id", "status", "retry_count", "last_error", "sent_at"],
    )
    rows = m.select(
        "id",
        "customer_id",
        "status",
        "retry_count",
        F.when(F.col("last_error").isNull(), F.lit("No error"))
        .otherwise(F.concat(F.left("last_error", F.lit(40)), F.lit("...")))
        .alias("error_summary"),
        F.when(F.col("sent_at").isNotNull(), F.lit("Yes")).otherwise(F.lit("No")).alias("sent"),
    )
    return rank_within(rows, [], ["customer_id", "id"], rank_col="position")


def _latencies(messages: DataFrame, campaigns: DataFrame) -> DataFrame:
    m = distinct_messages(messages, ["id", "campaign_id", "status", "sent_at", "created_at"])
    m = m.where(
        (F.col("status") == "sent")
        & F.col("sent_at").isNotNull()
        & F.col("created_at").isNotNull()
        & (F.col("sent_at") >= F.col("created_at"))
    )
    seconds = F.expr("timestampdiff(MICROSECOND, created_at, sent_at)") / F.lit(1_000_000.0)
    return _with_channel(m, campaigns).select("channel", seconds.alias("latency"))


# Relative rank error 1/ACCURACY, well inside the 1% the report promises.
PERCENTILE_ACCURACY = 10_000


def approx_delivery_latency(messages: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Median, p90 and p99 of send latency per channel from mergeable sketches."""
    lat = _latencies(messages, campaigns)
    q = F.percentile_approx("latency", [0.5, 0.9, 0.99], PERCENTILE_ACCURACY)
    return lat.groupBy("channel").agg(F.count(F.lit(1)).alias("n"), q.alias("__q")).select(
        "channel",
        "n",
        F.col("__q")[0].cast("double").alias("p50"),
        F.col("__q")[1].cast("double").alias("p90"),
        F.col("__q")[2].cast("double").alias("p99"),
    )


# HyperLogLog sketch size (2^16 buckets): about 0.4% standard error, so the
# promised 2% bound lies five standard errors away. Small groups are counted
# exactly by the sketch's list mode. The sketch merges before the shuffle.
REACH_LG_CONFIG_K = 16


def approx_reach_by_channel(messages: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Approximate distinct customers reached per channel (sent messages of known campaigns)."""
    sent = messages.where(F.col("status") == "sent").select("campaign_id", "customer_id")
    return (
        _with_channel(sent, campaigns)
        .groupBy("channel")
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", REACH_LG_CONFIG_K)).alias("reach"))
    )


def duplicate_deliveries(attempts: DataFrame) -> DataFrame:
    """Messages that the log shows delivered more than once (several successful attempts).

    Delivery is at-least-once, so a lost acknowledgement can send a message
    twice; this lists the messages that were, with the first and last time.
    """
    ok = attempts.where(F.col("ok")).select("outbound_message_id", "attempt_seq", "attempted_at").distinct()
    return (
        ok.groupBy("outbound_message_id")
        .agg(
            F.count(F.lit(1)).alias("deliveries"),
            F.min("attempted_at").alias("first_delivered_at"),
            F.max("attempted_at").alias("last_delivered_at"),
        )
        .where(F.col("deliveries") >= 2)
    )


def campaign_delivery_funnel(messages: DataFrame, attempts: DataFrame) -> DataFrame:
    """Per campaign: messages, how many were attempted and delivered, attempts made and failed.

    Attempts are reduced to one row per message (partial aggregation) before
    they meet the message table, so a message with a long log costs little.
    """
    per_message = attempts.select("outbound_message_id", "attempt_seq", "ok").distinct().groupBy(
        F.col("outbound_message_id").alias("id")
    ).agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(~F.coalesce(F.col("ok"), F.lit(False))).alias("failed_attempts"),
        F.bool_or(F.coalesce(F.col("ok"), F.lit(False))).alias("delivered"),
    )
    m = distinct_messages(messages, ["id", "campaign_id", "status"])
    joined = m.join(per_message, "id", "left")
    return joined.groupBy("campaign_id").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(F.col("attempts").isNotNull()).alias("attempted"),
        F.count_if(F.coalesce(F.col("delivered"), F.lit(False))).alias("delivered"),
        F.count_if(F.col("status") == "sent").alias("stored_sent"),
        F.coalesce(F.sum("attempts"), F.lit(0)).cast("bigint").alias("attempts"),
        F.coalesce(F.sum("failed_attempts"), F.lit(0)).cast("bigint").alias("failed_attempts"),
    )


def customer_daily_frequency(messages: DataFrame, max_per_day: int = 1) -> DataFrame:
    """Customers sent more than ``max_per_day`` messages on one UTC day (a frequency-cap check)."""
    m = distinct_messages(messages, ["id", "customer_id", "status", "sent_at"]).where(
        (F.col("status") == "sent") & F.col("sent_at").isNotNull()
    )
    return (
        m.groupBy("customer_id", F.to_date("sent_at").alias("day"))
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > F.lit(max_per_day))
    )


def undeliverable_pending(messages: DataFrame, customers: DataFrame) -> DataFrame:
    """Pending messages whose customer's phone breaks the phone rule, so no send can succeed."""
    bad = customers.where(~F.coalesce(phone_is_well_formed(F.col("phone")), F.lit(False))).select(
        F.col("id").alias("customer_id"), "phone"
    )
    pending = distinct_messages(messages, ["id", "campaign_id", "customer_id", "status"]).where(
        F.col("status") == "pending"
    )
    return pending.join(bad, "customer_id", "inner").select("id", "campaign_id", "customer_id", "phone")


def _segment(text: str) -> Column:
    """Lower case, without white space around it; NULL counts as ''."""
    return F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), r"(?U)\A\s+|\s+\z", "")


def audience_segments(customers: DataFrame, messages: DataFrame) -> DataFrame:
    """Size and reach of every segment of customers by location and preferred product."""
    m = distinct_messages(messages, ["id", "customer_id", "status"]).groupBy(F.col("customer_id").alias("id")).agg(
        F.count(F.lit(1)).alias("messages"), *[F.count_if(F.col("status") == s).alias(s) for s in ("sent", "failed")])
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c)
    return customers.select("id", *[_segment(c).alias(c) for c in ("location", "prefered_product")]).join(m, "id", "left").groupBy(
        "location", "prefered_product").agg(
        F.count(F.lit(1)).alias("customers"), F.count("messages").alias("contacted"), F.count_if(F.col("sent") > 0).alias("reached"),
        total("messages"), total("sent"), total("failed"))


def retry_yield_by_error(attempts: DataFrame) -> DataFrame:
    """For each error text: failures, those tried again, and those whose next attempt succeeded."""
    rows = attempts.select("outbound_message_id", "attempt_seq", "ok", "error").distinct()
    following = Window.partitionBy("outbound_message_id").orderBy("attempt_seq")
    ok = F.coalesce("ok", F.lit(False))
    return rows.select("error", ok.alias("ok"), F.lead(ok).over(following).alias("next_ok")).where("NOT ok").groupBy("error").agg(
        F.count(F.lit(1)).alias("failures"), F.count("next_ok").alias("retried"), F.count_if("next_ok").alias("recovered"))
