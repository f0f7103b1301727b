"""Delivery jobs: the retry rule over attempt logs, and status logs folded into messages."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from herald.operators import delivery as dv
from herald.sources.schemas import MESSAGES
from herald.sources.tables import Catalog, output_folder, write_and_read


def resolve_attempts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every attempt of an existing message labelled by the retry rule, with the state after it."""
    c = Catalog(spark, source_dir)
    return dv.resolve_attempts(c.table("delivery_attempts"), c.table("outbound_messages"))


def apply_attempt_results(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the next message table (``<out>/outbound_messages``) with the taken attempts recorded."""
    target = output_folder(spark, "apply_attempt_results", out_dir)
    c = Catalog(spark, source_dir)
    nxt = dv.apply_attempt_results(c.table("delivery_attempts"), c.table("outbound_messages"))
    return write_and_read(nxt, os.path.join(target, "outbound_messages"), MESSAGES)


def apply_status_updates(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the next message table (``<out>/outbound_messages``) with the status log folded in."""
    target = output_folder(spark, "apply_status_updates", out_dir)
    c = Catalog(spark, source_dir)
    nxt = dv.apply_status_updates(c.table("status_updates"), c.table("outbound_messages"))
    return write_and_read(nxt, os.path.join(target, "outbound_messages"), MESSAGES)


def set_message_status(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """The same without touching the provider's message ids."""
    target = output_folder(spark, "set_message_status", out_dir)
    c = Catalog(spark, source_dir)
    nxt = dv.apply_status_updates(c.table("status_updates"), c.table("outbound_messages"), keep_provider_id=True)
    return write_and_read(nxt, os.path.join(target, "outbound_messages"), MESSAGES)
