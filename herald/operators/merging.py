"""Merging customers who are one person, with everything that refers to them.

Two steps: a map from each removed customer to the one that stays, then the conflicts that the map
causes, since a person may hold two messages of one campaign afterwards. The message table is
changed by both, the send jobs by the second.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from herald.functions.text import phone_is_well_formed
from herald.operators.messages import distinct_messages
from herald.sources.schemas import MESSAGE_COLUMNS


def phone_number(phone: Column) -> Column:
    """The ASCII digits of a phone, in order."""
    return F.regexp_replace(phone, "[^0-9]", "")


def customer_merges(customers: DataFrame) -> DataFrame:
    """``id, kept_id`` for every customer whose well-formed phone has the number of a customer with a smaller id."""
    numbered = customers.where(phone_is_well_formed(F.col("phone"))).select("id", phone_number(F.col("phone")).alias("number")).where("number <> ''")
    # Only numbers that several customers share go on.
    shared = numbered.groupBy("number").agg(F.min("id").alias("kept_id"), F.max("id").alias("__last")).where("kept_id < __last")
    return numbered.join(shared.drop("__last"), "number").where("id <> kept_id").select("id", "kept_id")


def move_messages(messages: DataFrame, merges: DataFrame) -> DataFrame:
    """Distinct messages, those of merged customers under the customer that stays."""
    moved = distinct_messages(messages).join(merges.select(F.col("id").alias("customer_id"), "kept_id"), "customer_id", "left")
    return moved.withColumn("customer_id", F.coalesce("kept_id", "customer_id")).select(*MESSAGE_COLUMNS)


def message_conflicts(messages: DataFrame) -> DataFrame:
    """``id, kept_id`` for every message to remove so that each campaign and customer keep one.

    A ``sent`` message stays before others, then the smallest id. Expects distinct messages.
    """
    keys = ["campaign_id", "customer_id"]
    rows = messages.select("id", *keys, (F.col("status") != "sent").alias("unsent"))
    kept = rows.groupBy(*keys).agg(F.min(F.struct("unsent", "id")).alias("kept"), F.count(F.lit(1)).alias("n")).where("n > 1")
    return rows.join(kept, keys).where("id <> kept.id").select("id", F.col("kept.id").alias("kept_id"))
