"""Selecting messages to send, fanning campaigns out, and processing send requests.

A batch of send requests is applied as if one request ran after another in
``request_id`` order. The only ways an earlier request affects a later one
are (a) the pairs it adds and (b) moving an immediately-sent campaign to
``sending``, which turns every later request for that campaign away. Both are
expressed with grouped minima over the requests, so the batch runs as a few
joins and aggregates rather than a loop.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from herald.functions.ranking import assign_new_ids, rank_within
from herald.functions.timefmt import ntz_literal
from herald.operators.campaigns import is_due
from herald.operators.messages import distinct_messages
from herald.sources.schemas import MESSAGE_COLUMNS
from herald.sources.tables import pin

RETRY_IDLE = "INTERVAL 5 MINUTES"


def payload(message_id: Column) -> Column:
    """The queue payload text ``{"outbound_message_id":N}``."""
    return F.to_json(F.struct(message_id.cast("bigint").alias("outbound_message_id")))


def pending_messages(messages: DataFrame, limit: int | None = None, offset: int = 0) -> DataFrame:
    """Pending messages ranked within their campaign, oldest first.

    Ranks are computed with the range-partitioned numbering, so a campaign that
    holds a large share of all messages is spread over many tasks.
    """
    pending = distinct_messages(messages).where(F.col("status") == "pending")
    ranked = rank_within(pending, ["campaign_id"], ["created_at", "id"], rank_col="rank")
    keep = F.col("rank") > F.lit(offset)
    if limit is not None:
        keep = keep & (F.col("rank") <= F.lit(offset + limit))
    return ranked.where(keep).select(*MESSAGE_COLUMNS, "rank")


def due_for_retry(as_of: dt.datetime, max_retries: int = 3) -> Column:
    """Failed, under the retry limit and idle for more than five minutes."""
    return (F.col("status") == "failed") & (F.col("retry_count") < max_retries) & (
        F.col("updated_at") < ntz_literal(as_of) - F.expr(RETRY_IDLE))


def retry_candidates(messages: DataFrame, as_of: dt.datetime, max_retries: int = 3, limit: int | None = None,
                     offset: int = 0) -> DataFrame:
    """Failed messages under the retry limit, idle for more than five minutes (or never touched)."""
    idle_before = ntz_literal(as_of) - F.expr(RETRY_IDLE)
    m = distinct_messages(messages).where(
        (F.col("status") == "failed")
        & (F.col("retry_count") < F.lit(max_retries))
        & (F.col("updated_at").isNull() | (F.col("updated_at") < idle_before))
    )
    ranked = rank_within(m, [], [F.col("updated_at").asc_nulls_last(), F.col("id").asc()], rank_col="position")
    keep = F.col("position") > F.lit(offset)
    if limit is not None:
        keep = keep & (F.col("position") <= F.lit(offset + limit))
    return ranked.where(keep).select(*MESSAGE_COLUMNS, "position")


def encode_send_queue(messages: DataFrame) -> DataFrame:
    """One payload per distinct pending message."""
    pending = distinct_messages(messages, ["id", "status"]).where(F.col("status") == "pending")
    return pending.select(F.col("id").alias("outbound_message_id"), payload(F.col("id")).alias("value"))


def due_messages(campaigns: DataFrame, messages: DataFrame, as_of: dt.datetime) -> DataFrame:
    """``id, campaign_id, created_at`` of every pending message of a campaign that is scheduled and due."""
    due = campaigns.where(is_due(as_of)).select(F.col("id").alias("campaign_id"))
    pending = distinct_messages(messages, ["id", "campaign_id", "status", "created_at"]).where(F.col("status") == "pending")
    return pending.join(due, "campaign_id", "left_semi").drop("status")


def release_due_messages(campaigns: DataFrame, messages: DataFrame, as_of: dt.datetime,
                         limit: int | None = None) -> DataFrame:
    """Pending messages of every due campaign, oldest first per campaign, with payloads.

    Without ``limit`` every pending message of a due campaign is released; a
    limit keeps the first ``limit`` per campaign.
    """
    released = due_messages(campaigns, messages, as_of)
    ranked = rank_within(released, ["campaign_id"], ["created_at", "id"], rank_col="position")
    if limit is not None:
        ranked = ranked.where(F.col("position") <= F.lit(limit))
    return ranked.select(
        F.col("id").alias("outbound_message_id"), "campaign_id", "position", payload(F.col("id")).alias("value")
    )


# --- send requests --------------------------------------------------------


def check_requests(requests: DataFrame, campaigns: DataFrame, customers: DataFrame) -> DataFrame:
    """Each request with the facts its guards need, judged against the tables as given.

    Adds ``is_empty``, ``campaign_found``, ``campaign_status``, ``scheduled_at``
    and ``unknown_customer`` (some element, a NULL included, matches no customer).
    """
    elements = requests.select("request_id", F.explode("customer_ids").alias("__cid"))
    known = customers.select(F.col("id").alias("__known"))
    unknown = (
        elements.join(known, F.col("__cid") == F.col("__known"), "left")
        .groupBy("request_id")
        .agg(F.bool_or(F.col("__known").isNull()).alias("unknown_customer"))
    )
    camp = campaigns.select(
        F.col("id").alias("__campaign"),
        F.col("status").alias("campaign_status"),
        "scheduled_at",
    )
    return (
        requests.join(unknown, "request_id", "left")
        .join(camp, F.col("campaign_id") == F.col("__campaign"), "left")
        .select(
            *requests.columns,
            (F.col("customer_ids").isNull() | (F.size("customer_ids") == 0)).alias("is_empty"),
            F.col("__campaign").isNotNull().alias("campaign_found"),
            "campaign_status",
            "scheduled_at",
            F.coalesce(F.col("unknown_customer"), F.lit(False)).alias("unknown_customer"),
        )
    )


def _status_allows_send(status: Column) -> Column:
    return F.coalesce(status.isin("draft", "scheduled"), F.lit(False))


def validate_send_requests(requests: DataFrame, campaigns: DataFrame, customers: DataFrame) -> DataFrame:
    """The first guard each request fails, against the current tables only."""
    c = check_requests(requests, campaigns, customers)
    error = (
        F.when(F.col("is_empty"), F.lit("EMPTY_CUSTOMER_IDS"))
        .when(~F.col("campaign_found"), F.lit("CAMPAIGN_NOT_FOUND"))
        .when(~_status_allows_send(F.col("campaign_status")), F.lit("INVALID_CAMPAIGN_STATUS"))
        .when(F.col("unknown_customer"), F.lit("CAMPAIGN_SEND_FAILED"))
    )
    return c.select("request_id", error.alias("error_code"))


def _new_pairs(accepted: DataFrame, messages: DataFrame) -> DataFrame:
    """Distinct (campaign, customer) pairs of accepted requests that no message holds yet.

    Each pair is credited to the earliest accepted request naming it. Existing
    pairs are found with a semi-join of the message table against the
    candidate pairs, which the planner can broadcast or filter at scan time
    when the requests are few.
    """
    pairs = accepted.select(
        "request_id", "campaign_id", "requested_at",
        F.explode(F.array_distinct("customer_ids")).alias("customer_id"),
    )
    first = pairs.groupBy("campaign_id", "customer_id").agg(
        F.min_by(F.struct("request_id", "requested_at"), "request_id").alias("__r")
    )
    keys = ["campaign_id", "customer_id"]
    existing = messages.select(*keys).join(first.select(*keys), keys, "left_semi").distinct()
    fresh = first.join(existing, keys, "left_anti")
    return fresh.select(
        *keys,
        F.col("__r.request_id").alias("request_id"),
        F.col("__r.requested_at").alias("requested_at"),
    )


def new_message_rows(pairs: DataFrame, messages: DataFrame, order: list[str], created_at: Column,
                     campaigns: DataFrame | None = None) -> DataFrame:
    """Pending message rows for new pairs, with ids above every existing id.

    Their text is the template in ``campaigns``, joined to the numbered rows so that it doesn't travel
    with them, or else the pairs' own ``content``.
    """
    floor = messages.select(F.coalesce(F.max("id"), F.lit(0))).scalar()
    numbered = assign_new_ids(pairs, order, floor, id_col="id")
    if campaigns is not None:
        templates = campaigns.select(F.col("id").alias("campaign_id"), F.col("base_template").alias("content"))
        numbered = numbered.join(templates, "campaign_id")
    return numbered.select(
        "id",
        "campaign_id",
        "customer_id",
        F.lit("pending").alias("status"),
        F.col("content").alias("rendered_content"),
        F.lit(None).cast("string").alias("last_error"),
        F.lit(0).cast("int").alias("retry_count"),
        F.lit(None).cast("string").alias("provider_message_id"),
        F.lit(None).cast("timestamp_ntz").alias("sent_at"),
        F.lit(None).cast("timestamp_ntz").alias("failed_at"),
        created_at.alias("created_at"),
        created_at.alias("updated_at"),
        *[c for c in pairs.columns if c == "request_id"],
    )


def fan_out(requests: DataFrame, messages: DataFrame, campaigns: DataFrame, customers: DataFrame) -> DataFrame:
    """New pending messages for the pairs of valid requests; campaign status is not checked.

    A request adds nothing when its list is NULL or empty, its campaign does
    not exist, or any element names no customer. Reruns add nothing, since
    every added pair then exists.
    """
    c = check_requests(requests, campaigns, customers)
    accepted = c.where(~F.col("is_empty") & F.col("campaign_found") & ~F.col("unknown_customer"))
    fresh = _new_pairs(accepted, messages)
    return new_message_rows(fresh, messages, ["request_id", "customer_id"], F.col("requested_at"), campaigns)


def fan_out_audience(campaigns: DataFrame, customers: DataFrame, messages: DataFrame, campaign_id: int,
                     location: str | None, as_of: dt.datetime) -> DataFrame:
    """New pending messages for one campaign and every chosen customer without one.

    ``location`` NULL chooses every customer; otherwise exact equality.
    """
    chosen = customers if location is None else customers.where(F.col("location") == F.lit(location))
    return _audience_rows(chosen.select(F.col("id").alias("customer_id")), campaigns, messages, campaign_id, as_of, campaigns)


def _audience_rows(chosen: DataFrame, campaigns: DataFrame, messages: DataFrame, campaign_id: int, as_of: dt.datetime,
                   templates: DataFrame | None = None) -> DataFrame:
    """New messages of one campaign for the chosen customers without one; none if the campaign doesn't exist."""
    # Campaign ids are unique, so the broadcast side holds at most one row.
    campaign = campaigns.where(F.col("id") == F.lit(campaign_id)).select(F.col("id").alias("campaign_id"))
    targets = chosen.withColumn("campaign_id", F.lit(campaign_id).cast("bigint")).join(F.broadcast(campaign), "campaign_id")
    have = messages.where(F.col("campaign_id") == F.lit(campaign_id)).select("customer_id").distinct()
    fresh = targets.join(have, "customer_id", "left_anti")
    return new_message_rows(fresh, messages, ["customer_id"], ntz_literal(as_of), templates)


def fan_out_personalized(campaigns: DataFrame, customers: DataFrame, messages: DataFrame, campaign_id: int,
                         audience: Column, content: Column, as_of: dt.datetime) -> DataFrame:
    """New pending messages for one campaign and every customer who meets ``audience``, each with its own ``content``.

    Both are expressions over the columns of ``customers``. A NULL condition chooses nobody; a NULL
    text of a chosen customer is an error, raised before any row is made.
    """
    chosen = customers.where(audience).select(F.col("id").alias("customer_id"), content.cast("string").alias("content"))
    without = chosen.where("content IS NULL").select("customer_id").limit(1).collect()
    if without and not campaigns.where(F.col("id") == F.lit(campaign_id)).isEmpty():
        raise ValueError(f"the content is NULL for customer {without[0][0]}")
    return _audience_rows(chosen, campaigns, messages, campaign_id, as_of)


def stranded_messages(messages: DataFrame, campaigns: DataFrame, payloads: DataFrame, attempts: DataFrame) -> DataFrame:
    """Pending messages of ``sending`` campaigns that neither the queue nor the attempt log has seen.

    ``payloads`` are decoded queue payloads with ``outbound_message_id`` and ``malformed``.
    """
    sending = campaigns.where(F.col("status") == "sending").select(F.col("id").alias("campaign_id"))
    pending = distinct_messages(messages, ["id", "campaign_id", "status"]).where(F.col("status") == "pending").join(
        sending, "campaign_id", "left_semi")
    queued = payloads.where(~F.col("malformed")).select(F.col("outbound_message_id").alias("id")).distinct()
    tried = attempts.select(F.col("outbound_message_id").alias("id")).distinct()
    return pending.join(queued, "id", "left_anti").join(tried, "id", "left_anti").select(
        F.col("id").alias("outbound_message_id"), "campaign_id", payload(F.col("id")).alias("value"))


def send_campaigns(requests: DataFrame, campaigns: DataFrame, customers: DataFrame, messages: DataFrame,
                   as_of: dt.datetime) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Process send requests in ``request_id`` order.

    Returns (report, new message rows, ids of campaigns moved to ``sending``).
    A send is immediate when the campaign's schedule is NULL or not after
    ``as_of``; the first accepted immediate request moves the campaign to
    ``sending`` and every later non-empty request for it is then refused with
    ``INVALID_CAMPAIGN_STATUS``. A future send leaves the status alone, so its
    requests are judged independently and share out the new pairs.
    """
    c = check_requests(requests, campaigns, customers)
    immediate = F.col("scheduled_at").isNull() | (F.col("scheduled_at") <= ntz_literal(as_of))
    could_accept = (
        ~F.col("is_empty") & F.col("campaign_found") & _status_allows_send(F.col("campaign_status"))
        & ~F.col("unknown_customer")
    )
    firsts = (
        c.where(could_accept & immediate)
        .groupBy("campaign_id")
        .agg(F.min("request_id").alias("__first_immediate"))
    )
    c = c.join(firsts, "campaign_id", "left")
    superseded = F.coalesce(F.col("request_id") > F.col("__first_immediate"), F.lit(False))
    error = (
        F.when(F.col("is_empty"), F.lit("EMPTY_CUSTOMER_IDS"))
        .when(~F.col("campaign_found"), F.lit("CAMPAIGN_NOT_FOUND"))
        .when(~_status_allows_send(F.col("campaign_status")) | superseded, F.lit("INVALID_CAMPAIGN_STATUS"))
        .when(F.col("unknown_customer"), F.lit("CAMPAIGN_SEND_FAILED"))
    )
    # The report, the new rows and the moved campaigns all start from the judged requests.
    judged = pin(c.withColumn("error_code", error).withColumn("immediate", immediate), "requests")
    accepted = judged.where(F.col("error_code").isNull())
    fresh = _new_pairs(accepted, messages)
    new_rows = new_message_rows(fresh, messages, ["request_id", "customer_id"], F.col("requested_at"), campaigns)
    queued = new_rows.groupBy("request_id").agg(F.count(F.lit(1)).alias("__added"))
    report = judged.join(queued, "request_id", "left").select(
        "request_id",
        "campaign_id",
        "error_code",
        F.when(F.col("error_code").isNull(), F.coalesce(F.col("__added"), F.lit(0))).otherwise(F.lit(0))
        .cast("bigint").alias("messages_queued"),
        F.when(F.col("error_code").isNotNull(), F.lit(None).cast("string"))
        .when(F.col("immediate"), F.lit("sending"))
        .otherwise(F.col("campaign_status"))
        .alias("status"),
    )
    moved = accepted.where(F.col("immediate")).select("campaign_id").distinct()
    return report, new_rows, moved
