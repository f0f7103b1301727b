"""Customer change logs applied to the customer table, and cascading deletes.

A change log is a table of ``(seq, op, id, fields...)``. Applying it in
``seq`` order one change at a time gives, per customer and field, the value of
the latest change that touches the field. That is a per-key "latest value"
aggregate, computed with ``max_by`` and partial aggregation, so a customer
that receives a large share of all changes costs one row per task, and
applying a log in several batches gives the same table as applying it at once.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from herald.functions.text import phone_is_well_formed
from herald.functions.timefmt import ntz_literal
from herald.operators.messages import distinct_messages
from herald.sources.schemas import CUSTOMER_COLUMNS, MAX_TEXT_LENGTH

PATCH_FIELDS = ("phone", "firstname", "lastname", "location", "prefered_product")


def _existing(changes: DataFrame, customers: DataFrame) -> DataFrame:
    return changes.join(customers.select("id"), "id", "left_semi")


def _latest_non_null(field: str, when: Column) -> Column:
    """The field's value from the highest-seq row where ``when`` holds, as a struct (NULL when none)."""
    return F.max_by(F.struct(F.col(field).alias("v")), F.when(when, F.col("seq")))


def _apply(customers: DataFrame, latest: DataFrame, fields: list[str]) -> DataFrame:
    """Left-join per-customer latest values; a field with no change keeps its value."""
    joined = customers.join(latest.withColumnRenamed("id", "__id"), F.col("id") == F.col("__id"), "left")
    changed = with_changes(fields)
    out = [changed.get(c, F.col(c)).alias(c) for c in CUSTOMER_COLUMNS]
    return joined.select(*out, F.col("__id").isNotNull().alias("changed"))


def patch_customers(customers: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply ``patch`` changes: each non-NULL field of the latest patch touching it wins; NULL never clears.

    Adds ``changed`` and ``violations`` of the resulting table, in order:
    ``phone_format``, ``too_long``, ``phone_duplicate``.
    """
    patches = _existing(changes.where(F.col("op") == "patch"), customers)
    latest = patches.groupBy("id").agg(
        *[_latest_non_null(c, F.col(c).isNotNull()).alias(f"__new_{c}") for c in PATCH_FIELDS]
    )
    result = _apply(customers, latest, list(PATCH_FIELDS))
    holders = result.groupBy(F.col("phone").alias("__phone")).agg(F.count(F.lit(1)).alias("__holders"))
    result = result.join(holders, F.col("phone") == F.col("__phone"), "left")
    too_long = F.lit(False)
    for c in PATCH_FIELDS:
        too_long = too_long | F.coalesce(F.length(c) > MAX_TEXT_LENGTH, F.lit(False))
    violations = F.array_compact(F.array(
        F.when(~F.coalesce(phone_is_well_formed(F.col("phone")), F.lit(False)), F.lit("phone_format")),
        F.when(too_long, F.lit("too_long")),
        F.when(F.coalesce(F.col("__holders"), F.lit(0)) > 1, F.lit("phone_duplicate")),
    ))
    return result.select(*CUSTOMER_COLUMNS, "changed", violations.alias("violations"))


def set_preferred_product(customers: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply ``set_product`` changes: the latest one per customer sets the product, NULL included."""
    sets = _existing(changes.where(F.col("op") == "set_product"), customers)
    latest = sets.groupBy("id").agg(_latest_non_null("prefered_product", F.lit(True)).alias("__new_prefered_product"))
    return _apply(customers, latest, ["prefered_product"])


def deleted_customer_ids(customers: DataFrame, changes: DataFrame) -> DataFrame:
    """Existing customers named by a ``delete`` change."""
    deletes = changes.where(F.col("op") == "delete").select("id").distinct()
    return deletes.join(customers.select("id"), "id", "left_semi")


def cascade_delete(customers: DataFrame, messages: DataFrame, send_jobs: DataFrame,
                   deleted: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """Remove customers, their messages and those messages' jobs.

    Returns (report of (kind, id), next customers, next messages, next jobs).
    """
    dead_messages = distinct_messages(messages, ["id", "customer_id"]).join(
        deleted.select(F.col("id").alias("customer_id")), "customer_id", "left_semi"
    ).select("id")
    dead_jobs = send_jobs.join(dead_messages.select(F.col("id").alias("outbound_message_id")),
                               "outbound_message_id", "left_semi").select("id")
    report = (
        deleted.select(F.lit("customer").alias("kind"), "id")
        .unionByName(dead_messages.select(F.lit("message").alias("kind"), "id"))
        .unionByName(dead_jobs.select(F.lit("send_job").alias("kind"), "id"))
    )
    next_customers = customers.join(deleted, "id", "left_anti")
    next_messages = messages.join(deleted.select(F.col("id").alias("customer_id")), "customer_id", "left_anti")
    next_jobs = send_jobs.join(dead_jobs, "id", "left_anti")
    return report, next_customers, next_messages.select(*messages.columns), next_jobs.select(*send_jobs.columns)


def delete_campaigns(campaigns: DataFrame, messages: DataFrame, send_jobs: DataFrame,
                     created_before: dt.datetime) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """Remove campaigns created before a time, their messages, and the jobs of either.

    Returns (report of (kind, id), next campaigns, next messages, next jobs).
    """
    old = F.col("created_at") < ntz_literal(created_before)
    gone = campaigns.where(old).select(F.col("id").alias("campaign_id"))
    dead_messages = distinct_messages(messages, ["id", "campaign_id"]).join(gone, "campaign_id", "left_semi").select("id")
    of_campaign = send_jobs.join(gone, "campaign_id", "left_semi").select("id")
    of_message = send_jobs.join(dead_messages.select(F.col("id").alias("outbound_message_id")), "outbound_message_id", "left_semi").select("id")
    dead_jobs = of_campaign.union(of_message).distinct()
    report = (
        gone.select(F.lit("campaign").alias("kind"), F.col("campaign_id").alias("id"))
        .unionByName(dead_messages.select(F.lit("message").alias("kind"), "id"))
        .unionByName(dead_jobs.select(F.lit("send_job").alias("kind"), "id"))
    )
    return (report, campaigns.where(~old), messages.join(gone, "campaign_id", "left_anti").select(*messages.columns),
            send_jobs.join(dead_jobs, "id", "left_anti").select(*send_jobs.columns))


def latest_changes(changes: DataFrame, key: str) -> DataFrame:
    """What the changes of each ``key`` come to when applied in ``seq`` order.

    One struct per customer field (NULL where nothing touches it) and ``__deleted``.
    """
    is_patch = F.col("op") == "patch"
    touches_product = (is_patch & F.col("prefered_product").isNotNull()) | (F.col("op") == "set_product")
    return changes.groupBy(key).agg(
        *[_latest_non_null(c, is_patch & F.col(c).isNotNull()).alias(f"__new_{c}") for c in PATCH_FIELDS[:-1]],
        _latest_non_null("prefered_product", touches_product).alias("__new_prefered_product"),
        F.bool_or(F.col("op") == "delete").alias("__deleted"),
    )


def with_changes(fields: Iterable[str]) -> dict[str, Column]:
    """Each customer field after the joined ``latest_changes``."""
    return {c: F.when(F.col(f"__new_{c}").isNotNull(), F.col(f"__new_{c}.v")).otherwise(F.col(c)) for c in fields}


def apply_change_log(customers: DataFrame, changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Replay a change log as if applied one change at a time in ``seq`` order.

    ``patch`` replaces each non-NULL field; ``set_product`` sets the product,
    NULL included; ``delete`` removes the customer, after which its changes do
    nothing. Unknown ids and other ops do nothing. No validation.

    Returns (next customers, deleted ids).
    """
    known = _existing(changes.where(F.col("op").isin("patch", "set_product", "delete")), customers)
    latest = latest_changes(known, "id")
    deleted = latest.where("__deleted").select("id")
    survivors = latest.where(~F.col("__deleted")).drop("__deleted")
    nxt = _apply(customers, survivors, list(PATCH_FIELDS)).drop("changed").join(deleted, "id", "left_anti")
    return nxt, deleted
