"""Looking ahead and back at single messages: their cost, their day, and what was sent."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from herald.functions.text import render_template
from herald.functions.timefmt import ntz_literal
from herald.operators.messages import distinct_messages
from herald.operators.personalize import CUSTOMER_FIELDS, customer_fields_of, enrich
from herald.operators.updates import latest_changes, with_changes

# The characters of an SMS in the basic alphabet; those of the second list take two units.
BASIC = "A-Za-z0-9 \\n\\r!\"#$%&'()*+,\\-./:;<=>?@_¡£¤¥§¿ÄÅÆÇÉÑÖØÜßàäåæèéìñòöøùüΓΔΘΛΞΠΣΦΨΩ"
EXTENDED = "\\f\\^{}\\\\\\[~\\]|€"
#: Units of a single SMS and of each part of a longer one: in the basic alphabet, and with any other character.
BASIC_UNITS = (160, 153)
UNICODE_UNITS = (70, 67)


def is_unicode(text: Column) -> Column:
    """Whether a text has a character outside the basic alphabet."""
    return text.rlike(f"[^{BASIC}{EXTENDED}]")


def sms_parts(text: Column) -> Column:
    """The number of SMS parts that a text takes, each filled without splitting a character."""
    other = is_unicode(text)
    # One character for each unit: those of two units become a mark and a space, and no part may end with a mark.
    plain = F.replace(text, F.lit("\x01"), F.lit(" "))
    units = F.when(other, F.regexp_replace(plain, "[^\\x{0}-\\x{FFFF}]", "\x01 ")).otherwise(F.regexp_replace(plain, f"[{EXTENDED}]", "\x01 "))
    single = F.when(other, UNICODE_UNITS[0]).otherwise(BASIC_UNITS[0])
    filled = lambda size: F.regexp_count(units, F.lit(f"(?s).{{0,{size - 1}}}[^\\x01]"))
    return F.when(F.length(units) <= single, 1).when(other, filled(UNICODE_UNITS[1])).otherwise(filled(BASIC_UNITS[1]))


def sms_cost_forecast(messages: DataFrame, customers: DataFrame, campaigns: DataFrame) -> DataFrame:
    """SMS parts of each campaign's pending messages, as personalised."""
    pending = distinct_messages(messages, ["id", "campaign_id", "customer_id", "status"]).where(F.col("status") == "pending")
    texts = enrich(pending, customers, campaigns.where(F.col("channel") == "sms")).select(
        "campaign_id", render_template(F.col("campaign_base_template"), customer_fields_of()).alias("text"))
    return texts.select("campaign_id", sms_parts(F.col("text")).alias("parts"), is_unicode(F.col("text")).alias("unicode")).groupBy("campaign_id").agg(
        F.count(F.lit(1)).alias("messages"), F.sum("parts").alias("parts"), F.count_if("unicode").alias("unicode_messages"),
        F.max("parts").cast("bigint").alias("max_parts"))


def _place(most: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        customer, free, taken = None, None, {}
        for pdf in batches:
            out = []
            for who, planned, day, message, campaign in zip(*(pdf[c] for c in ("customer_id", "planned", "day", "id", "campaign_id"))):
                if who != customer:
                    customer, free, taken = who, None, {}
                if planned:
                    # Messages come by earliest day, so the days before the last one chosen stay full.
                    free = day if free is None else max(free, day)
                    while taken.get(free, 0) >= most:
                        free += dt.timedelta(days=1)
                    out.append((message, campaign, who, free))
                    day = free
                taken[day] = taken.get(day, 0) + 1
            yield pd.DataFrame(out, columns=["outbound_message_id", "campaign_id", "customer_id", "send_day"])
    return run


def plan_send_days(messages: DataFrame, customers: DataFrame, campaigns: DataFrame, as_of: dt.datetime, max_per_day: int = 1) -> DataFrame:
    """A day for each pending message, so that no customer gets more than ``max_per_day`` messages on one.

    One pass over the messages of each customer in order; a task holds the days of one customer at a time.
    """
    if max_per_day < 1:
        raise ValueError("max_per_day must be at least 1")
    today = F.to_date(ntz_literal(as_of))
    active = campaigns.where("status = 'sending' OR (status = 'scheduled' AND scheduled_at IS NOT NULL)").select(
        F.col("id").alias("campaign_id"), F.when(F.col("status") == "scheduled", F.greatest(today, F.to_date("scheduled_at"))).otherwise(today).alias("day"))
    rows = distinct_messages(messages, ["id", "campaign_id", "customer_id", "status", "created_at", "sent_at"])
    known = customers.select(F.col("id").alias("customer_id"))
    pending = rows.where(F.col("status") == "pending").join(active, "campaign_id").join(known, "customer_id", "left_semi")
    columns = ["customer_id", "planned", "day", "created_at", "id", "campaign_id"]
    sent = rows.where((F.col("status") == "sent") & (F.col("sent_at") >= today)).withColumn("day", F.to_date("sent_at"))
    both = pending.withColumn("planned", F.lit(True)).select(columns).unionByName(sent.withColumn("planned", F.lit(False)).select(columns))
    return both.repartition("customer_id").sortWithinPartitions("customer_id", "planned", "day", "created_at", "id").mapInPandas(
        _place(max_per_day), "outbound_message_id bigint, campaign_id bigint, customer_id bigint, send_day date")


def sent_text_archive(attempts: DataFrame, messages: DataFrame, campaigns: DataFrame, customers: DataFrame, changes: DataFrame) -> DataFrame:
    """Phone and text of every successful delivery, from the customer's data at that moment.

    Each delivery meets the earlier changes of its own customer, which are reduced to the latest one per field.
    """
    ok = attempts.where("ok").distinct().select("attempt_seq", "outbound_message_id", "attempted_at", "provider_message_id")
    owners = distinct_messages(messages, ["id", "campaign_id", "customer_id"]).withColumnRenamed("id", "outbound_message_id")
    deliveries = ok.join(owners, "outbound_message_id")
    log = changes.withColumnRenamed("id", "customer_id")
    before = deliveries.select("attempt_seq", "customer_id", "attempted_at").join(log, "customer_id").where("changed_at <= attempted_at")
    latest = latest_changes(before, "attempt_seq")
    joined = deliveries.join(customers.select(F.col("id").alias("customer_id"), F.lit(True).alias("known"), *CUSTOMER_FIELDS), "customer_id", "left").join(
        latest, "attempt_seq", "left").join(campaigns.select(F.col("id").alias("campaign_id"), "base_template"), "campaign_id", "left")
    there = F.col("known") & F.col("base_template").isNotNull() & ~F.coalesce("__deleted", F.lit(False))
    fields = with_changes(CUSTOMER_FIELDS)
    return joined.select(
        "attempt_seq", "outbound_message_id", "campaign_id", "customer_id", "attempted_at", "provider_message_id",
        F.when(there, fields["phone"]).alias("phone"), F.when(there, render_template(F.col("base_template"), fields)).alias("sent_text"))
