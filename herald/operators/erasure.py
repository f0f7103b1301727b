"""Erasing what the logs still hold about deleted customers.

Deleting a customer leaves two traces: the change log with the values that were set, and the
intake log with the request that created the customer. Both logs keep all their rows, so their
numbers stay complete; only the personal values go.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from herald.operators.merging import phone_number
from herald.sources.intake import CUSTOMER_BODY, decode_bodies, intake_of_kind

PERSONAL = ["phone", "firstname", "lastname", "location", "prefered_product"]
#: Stands in the intake log for an erased body. It decodes to a customer without any values.
ERASED_BODY = "{}"


def deletions(patches: DataFrame) -> DataFrame:
    """``id, deleted_at`` for every customer that the change log deletes, with the last time that it does."""
    return patches.where("op = 'delete'").groupBy("id").agg(F.max("changed_at").alias("deleted_at"))


def erase_patches(patches: DataFrame, deleted: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``seq`` of the changes that hold personal values of deleted customers, and the change log without these."""
    held = F.coalesce(*[F.col(c).cast("string") for c in PERSONAL]).isNotNull()
    marked = patches.join(deleted.select("id", F.lit(True).alias("__gone")), "id", "left")
    erased = [F.when(F.col("__gone").isNull(), F.col(c)).alias(c) if c in PERSONAL else F.col(c) for c in patches.columns]
    return marked.where(F.col("__gone") & held).select("seq"), marked.select(*erased)


def phones_to_erase(customers: DataFrame, patches: DataFrame, deleted: DataFrame) -> DataFrame:
    """``number, deleted_at`` for every phone that a deleted customer has had; the latest deletion counts."""
    phones = customers.select("id", "phone").unionAll(patches.select("id", "phone"))
    numbers = phones.select("id", phone_number(F.col("phone")).alias("number")).where("number <> ''").distinct()
    return numbers.join(deleted, "id").groupBy("number").agg(F.max("deleted_at").alias("deleted_at"))


def judge_intake(intake: DataFrame, phones: DataFrame) -> DataFrame:
    """``intake_id, received_at, malformed`` for customer requests to erase and for those that can't be decoded.

    Requests received after the deletion stay, since people may register again. A malformed body
    names no phone that could be looked up, though it may hold personal values.
    """
    decoded = decode_bodies(intake_of_kind(intake, "customer"), CUSTOMER_BODY).select(
        "intake_id", "received_at", "malformed", phone_number(F.col("phone")).alias("number"))
    return decoded.join(phones, "number", "left").where("malformed or received_at <= deleted_at").select(
        "intake_id", "received_at", "malformed")


def erase_intake(intake: DataFrame, erased: DataFrame) -> DataFrame:
    """The intake log with an empty body in every row whose ``intake_id`` is in ``erased``."""
    marked = intake.join(erased.select("intake_id", F.lit(True).alias("__gone")), "intake_id", "left")
    return marked.withColumn("body", F.when(F.col("__gone"), F.lit(ERASED_BODY)).otherwise(F.col("body"))).select(*intake.columns)
