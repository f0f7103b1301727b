"""Reporting jobs: read the typed tables under ``source_dir`` and return a report.

Each job takes ``(spark, source_dir)`` plus keyword parameters whose defaults
are the everyday settings. The returned DataFrame is lazy.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from herald.operators import campaigns as cops
from herald.operators import messages as mops
from herald.operators import planning as pl
from herald.operators import reports as rops
from herald.sources.tables import Catalog, output_folder, write_and_read

AS_OF = dt.datetime(2024, 2, 1)


def campaign_overview(
    spark: SparkSession, source_dir: str, channel: str | None = "sms", status: str | None = None,
    page: int = 1, page_size: int = 5,
) -> DataFrame:
    """The campaign list screen: a filtered page, newest first, with counters and page metadata."""
    c = Catalog(spark, source_dir)
    return cops.campaign_overview(c.table("campaigns"), c.table("outbound_messages"), channel, status, page, page_size)


def campaign_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Message counters per campaign id that has messages."""
    return mops.campaign_stats(Catalog(spark, source_dir).table("outbound_messages"))


def campaign_detail(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every campaign with its message counters, unpaged."""
    c = Catalog(spark, source_dir)
    return cops.campaign_detail(c.table("campaigns"), c.table("outbound_messages"))


def campaign_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dashboard ratios per campaign: progress, delivery rate, failure rate, not yet sent."""
    c = Catalog(spark, source_dir)
    return cops.campaign_kpis(c.table("campaigns"), c.table("outbound_messages"))


def campaign_count(spark: SparkSession, source_dir: str, channel: str | None = "whatsapp",
                   status: str | None = "sending") -> DataFrame:
    """Number of campaigns under optional channel and status filters."""
    return cops.campaign_count(Catalog(spark, source_dir).table("campaigns"), channel, status)


def customer_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """Number of customer rows, valid or not."""
    return Catalog(spark, source_dir).table("customers").agg(F.count(F.lit(1)).alias("n"))


def messages_per_campaign(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct messages per campaign id."""
    return mops.messages_per_campaign(Catalog(spark, source_dir).table("outbound_messages"))


def page_metadata(spark: SparkSession, source_dir: str, channel: str | None = "sms", status: str | None = None,
                  page: int = 2, page_size: int = 20) -> DataFrame:
    """Pagination metadata of a filtered campaign list."""
    return cops.page_metadata(Catalog(spark, source_dir).table("campaigns"), channel, status, page, page_size)


def page_campaigns(spark: SparkSession, source_dir: str, channel: str | None = None, status: str | None = None,
                   page: int = 1, page_size: int = 20) -> DataFrame:
    """One page of campaigns, newest first, with a stable tie-break on id."""
    return cops.page_campaigns(Catalog(spark, source_dir).table("campaigns"), channel, status, page, page_size)


def filter_campaigns(spark: SparkSession, source_dir: str, channel: str | None = "sms",
                     status: str | None = None) -> DataFrame:
    """Campaigns passing optional exact channel and status filters."""
    return cops.filter_campaigns(Catalog(spark, source_dir).table("campaigns"), channel, status)


def search_campaigns(spark: SparkSession, source_dir: str, q: str | None = "offer") -> DataFrame:
    """Case-insensitive literal substring search in campaign names and templates."""
    return cops.search_campaigns(Catalog(spark, source_dir).table("campaigns"), q)


def delivery_outcomes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Messages per campaign and delivery outcome under the three-attempt rule."""
    return rops.delivery_outcomes(Catalog(spark, source_dir).table("outbound_messages"))


def channel_status_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Messages per raw campaign channel and raw message status."""
    c = Catalog(spark, source_dir)
    return rops.channel_status_summary(c.table("outbound_messages"), c.table("campaigns"))


def daily_delivery_volume(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sent and failed messages per UTC day and channel."""
    c = Catalog(spark, source_dir)
    return rops.daily_delivery_volume(c.table("outbound_messages"), c.table("campaigns"))


def error_breakdown(spark: SparkSession, source_dir: str) -> DataFrame:
    """Failed messages per campaign and exact error text."""
    return rops.error_breakdown(Catalog(spark, source_dir).table("outbound_messages"))


def customer_message_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per customer: messages, sent, failed, distinct campaigns and the latest send time."""
    return rops.customer_message_history(Catalog(spark, source_dir).table("outbound_messages"))


def send_job_backlog(spark: SparkSession, source_dir: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Per campaign: persisted send jobs that are pending and due."""
    return rops.send_job_backlog(Catalog(spark, source_dir).table("send_jobs"), as_of)


def retry_summary(spark: SparkSession, source_dir: str, campaign_id: int = 3, min_customer_id: int | None = None,
                  max_customer_id: int | None = None) -> DataFrame:
    """Per status: count, mean and maximum retry count for a campaign and customer range."""
    return rops.retry_summary(Catalog(spark, source_dir).table("outbound_messages"), campaign_id,
                              min_customer_id, max_customer_id)


def message_audit(spark: SparkSession, source_dir: str, campaign_id: int = 3, min_customer_id: int | None = None,
                  max_customer_id: int | None = None) -> DataFrame:
    """Messages of a campaign and customer range with an error summary and a sent flag."""
    return rops.message_audit(Catalog(spark, source_dir).table("outbound_messages"), campaign_id,
                              min_customer_id, max_customer_id)


def approx_delivery_latency(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate p50, p90 and p99 send latency per channel."""
    c = Catalog(spark, source_dir)
    return rops.approx_delivery_latency(c.table("outbound_messages"), c.table("campaigns"))


def approx_reach_by_channel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate distinct customers reached per channel."""
    c = Catalog(spark, source_dir)
    return rops.approx_reach_by_channel(c.table("outbound_messages"), c.table("campaigns"))


def duplicate_deliveries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Messages delivered more than once according to the attempt log."""
    return rops.duplicate_deliveries(Catalog(spark, source_dir).table("delivery_attempts"))


def campaign_delivery_funnel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per campaign: messages, attempted, delivered, stored as sent, attempts and failed attempts."""
    c = Catalog(spark, source_dir)
    return rops.campaign_delivery_funnel(c.table("outbound_messages"), c.table("delivery_attempts"))


def customer_daily_frequency(spark: SparkSession, source_dir: str, max_per_day: int = 1) -> DataFrame:
    """Customers sent more than ``max_per_day`` messages on one UTC day."""
    return rops.customer_daily_frequency(Catalog(spark, source_dir).table("outbound_messages"), max_per_day)


def undeliverable_pending(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pending messages whose customer's phone breaks the phone rule."""
    c = Catalog(spark, source_dir)
    return rops.undeliverable_pending(c.table("outbound_messages"), c.table("customers"))


def audience_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Size and reach of every audience segment, by location and preferred product."""
    c = Catalog(spark, source_dir)
    return rops.audience_segments(c.table("customers"), c.table("outbound_messages"))


def retry_yield_by_error(spark: SparkSession, source_dir: str) -> DataFrame:
    """How often the next attempt succeeds after each provider error."""
    return rops.retry_yield_by_error(Catalog(spark, source_dir).table("delivery_attempts"))


def sms_cost_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """SMS parts that each campaign's pending messages will be billed for."""
    c = Catalog(spark, source_dir)
    return pl.sms_cost_forecast(c.table("outbound_messages"), c.table("customers"), c.table("campaigns"))


def plan_send_days(spark: SparkSession, source_dir: str, as_of: dt.datetime = dt.datetime(2024, 2, 1), max_per_day: int = 1) -> DataFrame:
    """The day on which each pending message goes out under a daily limit per customer."""
    c = Catalog(spark, source_dir)
    return pl.plan_send_days(c.table("outbound_messages"), c.table("customers"), c.table("campaigns"), as_of, max_per_day)


def sent_text_archive(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write what each successful delivery said, and to which phone, to ``<out>/sent_texts``."""
    target = output_folder(spark, "sent_text_archive", out_dir)
    c = Catalog(spark, source_dir)
    rows = pl.sent_text_archive(*(c.table(n) for n in ("delivery_attempts", "outbound_messages", "campaigns", "customers", "customer_patches")))
    return write_and_read(rows, os.path.join(target, "sent_texts"))
