"""Campaign selection, paging and status changes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from herald.functions.text import no_filter
from herald.functions.timefmt import ntz_literal
from herald.operators.messages import COUNTER_STATUSES, distinct_messages, status_counters, with_zero_counters
from herald.sources.schemas import CAMPAIGN_COLUMNS

DEFAULT_PAGE_SIZE = 20
MAX_PAGE_SIZE = 100


def clamp_page(page: int | None, page_size: int | None) -> tuple[int, int]:
    """A page below 1 becomes 1; a size below 1 becomes 20 and above 100 becomes 100."""
    page = page if page is not None and page >= 1 else 1
    if page_size is None or page_size < 1:
        page_size = DEFAULT_PAGE_SIZE
    return page, min(page_size, MAX_PAGE_SIZE)


def filter_campaigns(campaigns: DataFrame, channel: str | None = None, status: str | None = None) -> DataFrame:
    """Exact, case-sensitive channel and status filters, added only when given."""
    if not no_filter(channel):
        campaigns = campaigns.where(F.col("channel") == F.lit(channel))
    if not no_filter(status):
        campaigns = campaigns.where(F.col("status") == F.lit(status))
    return campaigns


def search_campaigns(campaigns: DataFrame, query: str | None) -> DataFrame:
    """Literal, case-insensitive substring search in name or template.

    The query is used untrimmed; an empty or blank query keeps every row.
    """
    if query is None or query.strip() == "":
        return campaigns
    needle = F.lit(query.lower())
    return campaigns.where(
        F.coalesce(F.lower("name").contains(needle), F.lit(False))
        | F.coalesce(F.lower("base_template").contains(needle), F.lit(False))
    )


def newest_first() -> tuple[Column, Column]:
    return F.col("created_at").desc(), F.col("id").desc()


def page_campaigns(campaigns: DataFrame, channel=None, status=None, page=1, page_size=DEFAULT_PAGE_SIZE) -> DataFrame:
    """One page of the filtered campaigns, newest first, with a 1-based ``position``.

    Planned as a top-k: each task keeps only ``page * page_size`` rows, so the
    sort never gathers the table.
    """
    page, size = clamp_page(page, page_size)
    top = filter_campaigns(campaigns, channel, status).orderBy(*newest_first()).offset((page - 1) * size).limit(size)
    # At most 100 rows remain, so numbering them in one window is cheap.
    return top.withColumn("position", F.row_number().over(Window.orderBy(*newest_first())).cast("int"))


def page_metadata(campaigns: DataFrame, channel=None, status=None, page=1, page_size=DEFAULT_PAGE_SIZE) -> DataFrame:
    """``page``, ``page_size`` after clamping, ``total_count`` and ``total_pages``."""
    page, size = clamp_page(page, page_size)
    n = F.count(F.lit(1))
    return filter_campaigns(campaigns, channel, status).agg(
        F.lit(page).cast("int").alias("page"),
        F.lit(size).cast("int").alias("page_size"),
        n.cast("bigint").alias("total_count"),
        ((n + size - 1) / F.lit(size)).cast("long").cast("int").alias("total_pages"),
    )


def campaign_overview(
    campaigns: DataFrame, messages: DataFrame, channel=None, status=None, page=1, page_size=DEFAULT_PAGE_SIZE
) -> DataFrame:
    """A filtered page of campaigns with their message counters and the page metadata.

    Only the page's messages are aggregated. The page's ids (at most 100, a
    top-k over the campaign dimension) are fetched first and pushed into the
    message scan as a literal ``IN`` filter, so Parquet statistics skip the row
    groups of other campaigns and the de-duplicating shuffle carries only the
    page's messages.
    """
    paged = page_campaigns(campaigns, channel, status, page, page_size)
    page_ids = [r["id"] for r in paged.select("id").collect()]
    page_messages = messages.select("id", "campaign_id", "status").where(F.col("campaign_id").isin(page_ids))
    counters = status_counters(distinct_messages(page_messages, ["id", "campaign_id", "status"]))
    meta = page_metadata(campaigns, channel, status, page, page_size)
    # One scalar subquery carries the four metadata values to every page row.
    result = with_zero_counters(paged, counters).withColumn(
        "__meta", meta.select(F.struct(*meta.columns)).scalar()
    )
    return result.select(
        "position",
        *CAMPAIGN_COLUMNS,
        "total",
        *COUNTER_STATUSES,
        *[F.col(f"__meta.{c}").alias(c) for c in meta.columns],
    )


def campaign_detail(campaigns: DataFrame, messages: DataFrame) -> DataFrame:
    """Every campaign with its counters; zeros when it has no messages."""
    counters = status_counters(distinct_messages(messages, ["id", "campaign_id", "status"]))
    return with_zero_counters(campaigns, counters)


def _rate(a: Column, b: Column) -> Column:
    """floor(a / b * 100 + 0.5) in doubles, in that order; 0 when b is 0."""
    a, b = a.cast("double"), b.cast("double")
    return F.when(b == 0, F.lit(0)).otherwise(F.floor(a / b * 100.0 + 0.5)).cast("bigint")


def campaign_kpis(campaigns: DataFrame, messages: DataFrame) -> DataFrame:
    """Progress, delivery rate, failure rate and not-yet-sent count per campaign."""
    d = campaign_detail(campaigns.select("id"), messages)
    return d.select(
        "id",
        "total",
        "sent",
        "failed",
        _rate(F.col("sent"), F.col("total")).alias("progress"),
        _rate(F.col("sent"), F.col("sent")).alias("delivery_rate"),
        _rate(F.col("failed"), F.col("sent")).alias("failure_rate"),
        (F.col("total") - F.col("sent")).alias("not_yet_sent"),
    )


def campaign_count(campaigns: DataFrame, channel=None, status=None) -> DataFrame:
    return filter_campaigns(campaigns, channel, status).agg(F.count(F.lit(1)).alias("n"))


# --- status changes -------------------------------------------------------


def is_due(as_of: dt.datetime) -> Column:
    """Scheduled and come due; a time equal to ``as_of`` counts as due."""
    return (F.col("status") == "scheduled") & F.coalesce(F.col("scheduled_at") <= ntz_literal(as_of), F.lit(False))


def promote_due(campaigns: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Written rows that are scheduled and due become ``sending``."""
    return campaigns.withColumn("status", F.when(is_due(as_of), F.lit("sending")).otherwise(F.col("status")))


def claim_due_campaigns(campaigns: DataFrame, as_of: dt.datetime) -> tuple[DataFrame, DataFrame]:
    """Returns (claimed rows, next campaign table).

    The same predicate selects the claimed rows and rewrites their status, so
    the next table holds no due campaign and a second claim finds nothing.
    """
    claimed = campaigns.where(is_due(as_of)).select("id", "name", "channel", "base_template")
    return claimed, promote_due(campaigns, as_of)


def mark_sending(campaigns: DataFrame, campaign_ids: DataFrame) -> DataFrame:
    """Move the named campaigns to ``sending``, only from ``draft`` or ``scheduled``.

    ``campaign_ids`` has one column ``campaign_id``; it is reduced to distinct
    keys before the join.
    """
    keys = campaign_ids.select(F.col("campaign_id").alias("__key")).distinct()
    joined = campaigns.join(keys, F.col("id") == F.col("__key"), "left")
    movable = F.col("__key").isNotNull() & F.col("status").isin("draft", "scheduled")
    return joined.select(
        *[F.when(movable, F.lit("sending")).otherwise(F.col("status")).alias("status") if c == "status" else F.col(c)
          for c in CAMPAIGN_COLUMNS],
        movable.alias("changed"),
    )


def apply_campaign_status(campaigns: DataFrame, requests: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Apply status requests (``seq``, ``id``, ``status``), latest per campaign, then promote.

    Requests must already be valid: known campaign ids and allowed statuses.
    There is no transition rule. Only written rows are promoted.
    """
    latest = requests.groupBy("id").agg(F.max_by("status", "seq").alias("__new_status"))
    joined = campaigns.join(latest.withColumnRenamed("id", "__rid"), F.col("id") == F.col("__rid"), "left")
    changed = F.col("__rid").isNotNull()
    due = F.coalesce(F.col("scheduled_at") <= ntz_literal(as_of), F.lit(False))
    new_status = F.when(
        changed,
        F.when((F.col("__new_status") == "scheduled") & due, F.lit("sending")).otherwise(F.col("__new_status")),
    ).otherwise(F.col("status"))
    return joined.select(
        *[new_status.alias("status") if c == "status" else F.col(c) for c in CAMPAIGN_COLUMNS],
        changed.alias("changed"),
    )
