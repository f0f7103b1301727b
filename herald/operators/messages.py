"""Message-table building blocks shared by reports, quality checks and updates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from herald.sources.schemas import MESSAGE_COLUMNS

COUNTER_STATUSES = ("pending", "sending", "sent", "failed")


def distinct_messages(messages: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per message id.

    Rows that repeat an id are exact copies, so removing duplicate rows of the
    projected columns leaves one row per id: a hash aggregate, where
    ``dropDuplicates(["id"])`` would plan a sort-based one. The rows are
    hash-partitioned by ``id`` first, which the de-duplication accepts as is,
    so later joins and aggregates on ``id`` need no further shuffle. Select the
    needed columns first so the shuffle carries only those.
    """
    cols = list(columns) if columns else MESSAGE_COLUMNS
    if "id" not in cols:
        cols = ["id", *cols]
    return messages.select(*cols).repartition("id").distinct()


def status_counters(messages: DataFrame, key: str = "campaign_id") -> DataFrame:
    """``total`` and one count per message status, grouped by ``key``.

    Status words compare exactly, so the four counts may sum to less than
    ``total``. Expects one row per message (see ``distinct_messages``). The
    aggregate is partial before the shuffle, so a hot campaign costs one row
    per task, not one row per message.
    """
    return messages.groupBy(key).agg(
        F.count(F.lit(1)).alias("total"),
        *[F.count_if(F.col("status") == s).alias(s) for s in COUNTER_STATUSES],
    )


def campaign_stats(messages: DataFrame) -> DataFrame:
    """Counters per campaign id that has messages, whether or not the campaign exists."""
    return status_counters(distinct_messages(messages, ["id", "campaign_id", "status"]))


def with_zero_counters(campaigns: DataFrame, counters: DataFrame) -> DataFrame:
    """Left-join counters to campaigns; a campaign with no messages gets zeros."""
    joined = campaigns.join(counters.withColumnRenamed("campaign_id", "__cid"), F.col("id") == F.col("__cid"), "left")
    return joined.select(
        *campaigns.columns,
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("total", *COUNTER_STATUSES)],
    )


def messages_per_campaign(messages: DataFrame) -> DataFrame:
    return (
        distinct_messages(messages, ["id", "campaign_id"])
        .groupBy("campaign_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
