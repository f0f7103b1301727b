"""Consuming the send queue as a stream: decode, enrich and render, deliver.

Every job reads the queue with an explicit schema, processes each micro-batch
with batch operators inside ``foreachBatch``, and writes per-batch results
(see ``BatchOutputs``), so a restart from the checkpoint neither loses nor
repeats output. The message, customer and campaign tables are read as they
are when each micro-batch runs.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from herald.functions.text import render_template
from herald.operators.messages import distinct_messages
from herald.operators.personalize import CUSTOMER_FIELDS
from herald.sources.queue import decode_payloads, with_reject_reason
from herald.sources.schemas import QUEUE_PAYLOADS
from herald.sources.tables import Catalog, read_stream_typed
from herald.streaming.sinks import BatchOutputs, run_available

# Per-batch outputs: decoded payloads, and accepted payloads with their message's customer and campaign.
DECODED = "seq bigint, value string, outbound_message_id bigint, reject_reason string"
ENRICHED = ("seq bigint, value string, outbound_message_id bigint, found boolean, customer_id bigint, "
            "customer_phone string, campaign_channel string, rendered_message string")
RENDERED = "seq bigint, outbound_message_id bigint, customer_phone string, campaign_channel string, rendered_message string"


def decode_batch(batch: DataFrame, messages: DataFrame) -> DataFrame:
    return with_reject_reason(decode_payloads(batch), messages, batch)


def decode_once(batch: DataFrame, messages: DataFrame, outputs: BatchOutputs, batch_id: int) -> DataFrame:
    """Decode a micro-batch, write it under ``decoded`` and continue from the written rows.

    Accepted and rejected payloads are both taken from that one copy, so each
    payload is decoded once.
    """
    decoded = decode_batch(batch, messages).select("seq", "value", "outbound_message_id", "reject_reason")
    outputs.write(decoded, "decoded", batch_id)
    return outputs.read_batch("decoded", schema_of(DECODED), batch_id)


def personalize_accepted(accepted: DataFrame, messages: DataFrame, customers: DataFrame,
                         campaigns: DataFrame) -> DataFrame:
    """Enrich accepted payloads with their message, customer and campaign, and render.

    Returns every accepted payload with ``found`` (customer and campaign both
    exist) and, when found, the rendered message. Only the messages named by
    the batch are read from the message table.
    """
    wanted = accepted.select(F.col("outbound_message_id").alias("id")).distinct()
    m = distinct_messages(messages.join(wanted, "id", "left_semi"), ["id", "campaign_id", "customer_id"])
    cust = customers.select(F.col("id").alias("__customer"), *CUSTOMER_FIELDS)
    camp = campaigns.select(F.col("id").alias("__campaign"), F.col("channel").alias("campaign_channel"),
                            "base_template")
    joined = (
        accepted.join(m, F.col("outbound_message_id") == F.col("id"), "left")
        .join(camp, F.col("campaign_id") == F.col("__campaign"), "left")
        .join(cust, F.col("customer_id") == F.col("__customer"), "left")
    )
    found = F.col("__campaign").isNotNull() & F.col("__customer").isNotNull()
    return joined.select(
        *accepted.columns,
        found.alias("found"),
        "customer_id",
        F.col("phone").alias("customer_phone"),
        "campaign_channel",
        render_template(F.col("base_template"), {c: F.col(c) for c in CUSTOMER_FIELDS}).alias("rendered_message"),
    )


def stream_decode_queue(spark: SparkSession, source_dir: str, out_dir: str, queue_path: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Decode the queue stream; write decoded rows and a reject table; return all decoded rows."""
    catalog = Catalog(spark, source_dir)
    outputs = BatchOutputs(spark, out_dir)
    source = queue_path or catalog.paths("queue_payloads")[0]

    def handle(batch: DataFrame, batch_id: int) -> None:
        decoded = decode_once(batch, catalog.table("outbound_messages"), outputs, batch_id)
        outputs.write(decoded.where("reject_reason IS NOT NULL"), "rejects", batch_id)

    stream = read_stream_typed(spark, source, QUEUE_PAYLOADS, max_files_per_trigger)
    run_available(stream, handle, os.path.join(out_dir, "_checkpoint"))
    return outputs.read("decoded", schema_of(DECODED)).select("seq", "outbound_message_id", "reject_reason")


def stream_personalize(spark: SparkSession, source_dir: str, out_dir: str, queue_path: str | None = None,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Render each accepted queued payload; payloads whose customer or campaign is gone are rejected."""
    catalog = Catalog(spark, source_dir)
    outputs = BatchOutputs(spark, out_dir)
    source = queue_path or catalog.paths("queue_payloads")[0]

    def handle(batch: DataFrame, batch_id: int) -> None:
        messages = catalog.table("outbound_messages")
        decoded = decode_once(batch, messages, outputs, batch_id)
        accepted = decoded.where("reject_reason IS NULL").select("seq", "value", "outbound_message_id")
        rendered = personalize_accepted(accepted, messages, catalog.table("customers"), catalog.table("campaigns"))
        outputs.write(rendered, "enriched", batch_id)
        done = outputs.read_batch("enriched", schema_of(ENRICHED), batch_id)
        rejects = decoded.where("reject_reason IS NOT NULL").select("seq", "value", "outbound_message_id",
                                                                      "reject_reason")
        rejects = rejects.unionByName(
            done.where(~F.col("found")).select("seq", "value", "outbound_message_id",
                                               F.lit("not_found").alias("reject_reason"))
        )
        outputs.write(rejects, "rejects", batch_id)

    stream = read_stream_typed(spark, source, QUEUE_PAYLOADS, max_files_per_trigger)
    run_available(stream, handle, os.path.join(out_dir, "_checkpoint"))
    enriched = outputs.read("enriched", schema_of(ENRICHED))
    return enriched.where("found").select(*[f.name for f in schema_of(RENDERED).fields])


def queue_redelivery_audit(payloads: DataFrame, messages: DataFrame) -> DataFrame:
    """Message ids accepted from the queue two or more times, with the first and last sequence numbers."""
    accepted = decode_batch(payloads.select("seq", "value"), messages).where("reject_reason IS NULL")
    return (
        accepted.groupBy("outbound_message_id")
        .agg(F.count(F.lit(1)).alias("n"), F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq"))
        .where("n >= 2")
    )


def schema_of(ddl: str) -> StructType:
    return StructType.fromDDL(ddl)
