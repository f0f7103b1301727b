"""Turning raw create requests into new customer and campaign rows.

Every intake record ends up either accepted (with a new id) or rejected with
one reason, so accepted plus rejected rows always equal the input.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from herald.functions.ranking import assign_new_ids
from herald.functions.text import phone_is_well_formed
from herald.functions.timefmt import ntz_literal, parse_rfc3339_utc
from herald.sources.intake import CAMPAIGN_BODY, CUSTOMER_BODY, decode_bodies, intake_of_kind
from herald.sources.schemas import CHANNELS, MAX_TEXT_LENGTH


def _longer_than_limit(*cols: str) -> Column:
    out = F.lit(False)
    for c in cols:
        out = out | F.coalesce(F.length(c) > MAX_TEXT_LENGTH, F.lit(False))
    return out


def _max_id(table: DataFrame) -> Column:
    return table.select(F.coalesce(F.max("id"), F.lit(0))).scalar()


def _with_new_ids(labelled: DataFrame, table: DataFrame) -> DataFrame:
    """Accepted rows get ids above the table's maximum, increasing with ``intake_id``."""
    accepted = assign_new_ids(labelled.where(F.col("reject_reason").isNull()), ["intake_id"], _max_id(table))
    rejected = labelled.where(F.col("reject_reason").isNotNull()).withColumn("id", F.lit(None).cast("bigint"))
    return accepted.unionByName(rejected)


def ingest_customers(intake: DataFrame, customers: DataFrame) -> DataFrame:
    """Decode and check customer create requests in ``intake_id`` order.

    Reasons, first that applies: ``malformed``, ``too_long``,
    ``invalid_phone``, ``duplicate_phone`` (the raw phone belongs to an
    existing customer or to an earlier accepted request).
    """
    decoded = decode_bodies(intake_of_kind(intake, "customer"), CUSTOMER_BODY)
    early = (
        F.when(F.col("malformed"), F.lit("malformed"))
        .when(_longer_than_limit("phone", "firstname", "lastname", "location", "prefered_product"), F.lit("too_long"))
        .when(~F.coalesce(phone_is_well_formed(F.col("phone")), F.lit(False)), F.lit("invalid_phone"))
    )
    checked = decoded.withColumn("__early", early)
    taken = customers.select("phone").distinct()
    fresh = checked.where(F.col("__early").isNull()).join(taken, "phone", "left_anti")
    firsts = fresh.groupBy("phone").agg(F.min("intake_id").alias("__first"))
    labelled = checked.join(firsts, "phone", "left").withColumn(
        "reject_reason",
        F.coalesce(
            F.col("__early"),
            F.when(F.col("__first").isNull() | (F.col("intake_id") != F.col("__first")), F.lit("duplicate_phone")),
        ),
    )
    out = _with_new_ids(labelled.drop("__first", "__early"), customers)
    return out.select(
        "intake_id", "id", "phone", "firstname", "lastname", "location", "prefered_product",
        F.col("received_at").alias("created_at"), "reject_reason",
    )


def ingest_campaigns(intake: DataFrame, campaigns: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Decode and check campaign create requests and derive their first status.

    Reasons, first that applies: ``malformed``, ``invalid_scheduled_at``,
    ``invalid_channel``, ``too_long``. A schedule after ``as_of`` gives
    ``scheduled``, otherwise ``draft``.
    """
    decoded = decode_bodies(intake_of_kind(intake, "campaign"), CAMPAIGN_BODY)
    when = parse_rfc3339_utc(F.col("scheduled_at"))
    checked = decoded.withColumn("__when", when)
    reason = (
        F.when(F.col("malformed"), F.lit("malformed"))
        .when(F.col("scheduled_at").isNotNull() & F.col("__when").isNull(), F.lit("invalid_scheduled_at"))
        .when(~F.col("channel").isin(*CHANNELS), F.lit("invalid_channel"))
        .when(_longer_than_limit("name"), F.lit("too_long"))
    )
    labelled = checked.withColumn("reject_reason", reason)
    out = _with_new_ids(labelled, campaigns)
    status = F.when(F.col("reject_reason").isNull(), F.when(
        F.coalesce(F.col("__when") > ntz_literal(as_of), F.lit(False)), F.lit("scheduled")).otherwise(F.lit("draft")))
    return out.select(
        "intake_id", "id", "name", "channel", status.alias("status"), F.col("__when").alias("scheduled_at"),
        "base_template", F.col("received_at").alias("created_at"), "reject_reason",
    )


def assign_ids(intake: DataFrame, customers: DataFrame) -> DataFrame:
    """New customer ids for every distinct customer intake id, in ``intake_id`` order."""
    keys = intake.where(F.col("kind") == "customer").select("intake_id").distinct()
    return assign_new_ids(keys, ["intake_id"], _max_id(customers), id_col="new_id").select("intake_id", "new_id")
