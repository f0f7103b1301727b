"""Attempts and failures per campaign channel in five-minute windows, kept while the attempt log streams in.

An attempt counts in the window of its own time however late it comes, and once however often
it is replayed. Both rule out a watermark, which forgets. So the state is the distinct attempts themselves,
without their texts; every micro-batch adds its own, and windows are counted from the state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from herald.operators.messages import distinct_messages
from herald.sources.schemas import DELIVERY_ATTEMPTS
from herald.sources.tables import Catalog, read_stream_typed
from herald.streaming.state import keep_state

WINDOW = "5 minutes"
SEEN = (StructType().add("attempt_seq", "long").add("outbound_message_id", "long")
        .add("attempted_at", "timestamp_ntz").add("failed", "boolean"))


def delivery_health(seen: DataFrame, messages: DataFrame, campaigns: DataFrame) -> DataFrame:
    """``window_start, channel, attempts, failures`` over distinct attempts of known messages and campaigns."""
    # Few windows of a campaign hold many attempts, so counts meet the campaigns instead of rows.
    owners = distinct_messages(messages, ["id", "campaign_id"]).withColumnRenamed("id", "outbound_message_id")
    counts = seen.join(owners, "outbound_message_id").groupBy(
        F.window("attempted_at", WINDOW)["start"].alias("window_start"), "campaign_id").agg(
        F.count(F.lit(1)).alias("attempts"), F.count_if("failed").alias("failures"))
    channels = campaigns.select(F.col("id").alias("campaign_id"), "channel")
    return counts.join(channels, "campaign_id").groupBy("window_start", "channel").agg(
        F.sum("attempts").alias("attempts"), F.sum("failures").alias("failures"))


def stream_delivery_health(spark: SparkSession, source_dir: str, out_dir: str, attempts_path: str | None = None,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Windows over everything in the attempt log so far; a later run with the same ``out_dir`` reads only new files."""
    catalog = Catalog(spark, source_dir)
    attempts = read_stream_typed(spark, attempts_path or catalog.paths("delivery_attempts")[0], DELIVERY_ATTEMPTS,
                                 max_files_per_trigger)
    thin = attempts.select("attempt_seq", "outbound_message_id", "attempted_at", (~F.coalesce("ok", F.lit(False))).alias("failed"))
    seen = keep_state(thin, lambda rows: rows.distinct(), SEEN, out_dir)
    return delivery_health(seen, catalog.table("outbound_messages"), catalog.table("campaigns"))
