"""Customer change-log jobs: patches, product changes, deletes, full replays and erasure."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from herald.operators import erasure as er
from herald.operators import updates as up
from herald.sources.schemas import CUSTOMERS
from herald.sources.tables import Catalog, output_folder, write_all, write_and_read


def patch_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Next customer table after the partial updates, with the rules the result breaks."""
    c = Catalog(spark, source_dir)
    return up.patch_customers(c.table("customers"), c.table("customer_patches"))


def set_preferred_product(spark: SparkSession, source_dir: str) -> DataFrame:
    """Next customer table after the product changes."""
    c = Catalog(spark, source_dir)
    return up.set_preferred_product(c.table("customers"), c.table("customer_patches"))


def delete_customers(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Delete customers named in the change log with their messages and jobs.

    Writes the next customer, message and send-job tables under ``out_dir``
    and returns what was deleted.
    """
    target = output_folder(spark, "delete_customers", out_dir)
    c = Catalog(spark, source_dir)
    customers = c.table("customers")
    deleted = up.deleted_customer_ids(customers, c.table("customer_patches"))
    deleted = write_and_read(deleted, os.path.join(target, "deleted_customers"))
    report, nc, nm, nj = up.cascade_delete(customers, c.table("outbound_messages"), c.table("send_jobs"), deleted)
    write_all({
        os.path.join(target, "customers"): nc,
        os.path.join(target, "outbound_messages"): nm,
        os.path.join(target, "send_jobs"): nj,
        os.path.join(target, "deleted"): report,
    })
    return c.spark.read.parquet(os.path.join(target, "deleted"))


def customer_change_apply(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Replay the whole change log into the next customer table, cascading deletes.

    Writes the next customer, message and send-job tables under ``out_dir``
    and returns the next customer table.
    """
    target = output_folder(spark, "customer_change_apply", out_dir)
    c = Catalog(spark, source_dir)
    customers = c.table("customers")
    nxt, deleted = up.apply_change_log(customers, c.table("customer_patches"))
    deleted = write_and_read(deleted, os.path.join(target, "deleted_customers"))
    _, _, nm, nj = up.cascade_delete(customers, c.table("outbound_messages"), c.table("send_jobs"), deleted)
    write_all({
        os.path.join(target, "outbound_messages"): nm,
        os.path.join(target, "send_jobs"): nj,
        os.path.join(target, "customers"): nxt,
    })
    return c.spark.read.schema(CUSTOMERS).parquet(os.path.join(target, "customers"))



def erase_deleted_customers(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Erase the personal values that the change log and the intake log still hold about deleted customers.

    Expects the customer table from before the deletion, since that names their phones. Writes
    both logs without these values (``customer_patches``, ``intake_records``), and the requests that someone
    has to look at because they can't be decoded (``review``). Returns which rows of which log
    were erased. No intermediate file holds a phone or a name.
    """
    target = output_folder(spark, "erase_deleted_customers", out_dir)
    c = Catalog(spark, source_dir)
    patches, intake = c.table("customer_patches"), c.table("intake_records")
    deleted = er.deletions(patches)
    changes, next_patches = er.erase_patches(patches, deleted)
    # Bodies are decoded once.
    judged = write_and_read(er.judge_intake(intake, er.phones_to_erase(c.table("customers"), patches, deleted)),
                            os.path.join(target, "judged_requests"))
    requests = judged.where("not malformed")
    write_all({
        os.path.join(target, "customer_patches"): next_patches,
        os.path.join(target, "intake_records"): er.erase_intake(intake, requests),
        os.path.join(target, "review"): judged.where("malformed").select("intake_id", "received_at"),
        os.path.join(target, "erased"): changes.select(F.lit("customer_patches").alias("source"), F.col("seq").alias("row_id")).unionAll(
            requests.select(F.lit("intake_records"), "intake_id")),
    })
    return spark.read.parquet(os.path.join(target, "erased"))
