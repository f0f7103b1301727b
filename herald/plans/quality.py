"""Data-quality jobs: rule checks, duplicate keys, broken references, clean splits."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from herald.operators import quality as q
from herald.sources.tables import Catalog, output_folder, typed_table_load as _typed_table_load


def typed_table_load(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Copy every table with its declared schema to ``out_dir``; rows per table."""
    return _typed_table_load(spark, source_dir, out_dir)


def validate_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """The rules each customer row breaks."""
    return q.validate_customers(Catalog(spark, source_dir).table("customers"))


def validate_campaigns(spark: SparkSession, source_dir: str) -> DataFrame:
    """The table and form rules each campaign row breaks."""
    return q.validate_campaigns(Catalog(spark, source_dir).table("campaigns"))


def validate_messages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The rules each distinct message breaks."""
    return q.validate_messages(Catalog(spark, source_dir).table("outbound_messages"))


def duplicate_phones(spark: SparkSession, source_dir: str) -> DataFrame:
    """Phones held by several customers, with the row to keep and the rows to drop."""
    return q.duplicate_phones(Catalog(spark, source_dir).table("customers"))


def duplicate_message_pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    """(campaign, customer) pairs holding several messages, with the message to keep."""
    return q.duplicate_message_pairs(Catalog(spark, source_dir).table("outbound_messages"))


def orphan_messages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Messages whose campaign or customer does not exist, one row per broken reference."""
    c = Catalog(spark, source_dir)
    return q.orphan_messages(c.table("outbound_messages"), c.table("campaigns"), c.table("customers"))


def orphan_send_jobs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Send jobs whose message or campaign does not exist."""
    c = Catalog(spark, source_dir)
    return q.orphan_send_jobs(c.table("send_jobs"), c.table("outbound_messages"), c.table("campaigns"))


def uncontacted_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers who have never been given a message."""
    c = Catalog(spark, source_dir)
    return q.uncontacted_customers(c.table("customers"), c.table("outbound_messages"))


def _split(labelled: DataFrame, columns: list[str], target: str, table: str) -> DataFrame:
    """Write every row once, partitioned by ``kept``; report ``id, kept, reason`` from the written rows.

    ``<target>/<table>_split/kept=true`` is the clean table and
    ``<target>/<table>_split/kept=false`` the quarantine with its reasons, so
    the labelling runs once for both.
    """
    path = os.path.join(target, f"{table}_split")
    (labelled.select(*columns, "reason", F.col("reason").isNull().alias("kept"))
     .write.mode("errorifexists").partitionBy("kept").parquet(path))
    return labelled.sparkSession.read.parquet(path).select("id", F.col("kept").cast("boolean"), "reason")


def clean_table_path(out_dir: str, table: str) -> str:
    """Where a clean split leaves the kept rows of ``table``."""
    return os.path.join(out_dir, f"{table}_split", "kept=true")


def quarantine_path(out_dir: str, table: str) -> str:
    """Where a clean split leaves the rejected rows of ``table``, with ``reason``."""
    return os.path.join(out_dir, f"{table}_split", "kept=false")


def clean_customers(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Split customers into a clean table (valid, unique phone) and a quarantine with reasons."""
    c = Catalog(spark, source_dir)
    customers = c.table("customers")
    target = output_folder(spark, "clean_customers", out_dir)
    return _split(q.classify_customers(customers), customers.columns, target, "customers")


def clean_messages(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Split messages into a clean table and a quarantine of orphans, invalid rows and repeated pairs."""
    c = Catalog(spark, source_dir)
    messages = c.table("outbound_messages")
    labelled = q.classify_messages(messages, c.table("campaigns"), c.table("customers"))
    target = output_folder(spark, "clean_messages", out_dir)
    return _split(labelled, messages.columns, target, "outbound_messages")
