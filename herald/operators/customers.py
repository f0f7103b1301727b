"""Customer paging, searches, lookups and template profiles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from herald.functions.text import like_contains_pattern
from herald.operators.messages import distinct_messages
from herald.sources.schemas import CAMPAIGN_COLUMNS, CUSTOMER_COLUMNS, MESSAGE_COLUMNS

DEFAULT_LIMIT = 100
MAX_LIMIT = 1000


def newest_first() -> tuple[Column, Column]:
    return F.col("created_at").desc(), F.col("id").desc()


def clamp_limit(limit: int | None, offset: int | None) -> tuple[int, int]:
    """A limit of 0 or less (or none) becomes 100, above 1000 becomes 1000; a negative offset becomes 0."""
    if limit is None or limit <= 0:
        limit = DEFAULT_LIMIT
    return min(limit, MAX_LIMIT), max(offset or 0, 0)


def page_newest_first(customers: DataFrame, limit: int, offset: int) -> DataFrame:
    """Rows ranked ``offset + 1 .. offset + limit`` by newest first, with their overall ``position``.

    A top-k sort: each task keeps ``offset + limit`` rows and only the page is
    numbered.
    """
    page = customers.orderBy(*newest_first()).offset(offset).limit(limit)
    position = F.row_number().over(Window.orderBy(*newest_first())) + F.lit(offset)
    return page.withColumn("position", position.cast("bigint"))


def page_customers(customers: DataFrame, limit: int | None = DEFAULT_LIMIT, offset: int | None = 0) -> DataFrame:
    limit, offset = clamp_limit(limit, offset)
    return page_newest_first(customers, limit, offset)


def _matches(column: str, query: str) -> Column:
    """Case-insensitive LIKE '%query%' with the query's own wildcards kept; NULL never matches."""
    return F.coalesce(F.col(column).ilike(like_contains_pattern(query)), F.lit(False))


def search_customers_by_name(customers: DataFrame, q: str, limit: int = DEFAULT_LIMIT, offset: int = 0) -> DataFrame:
    hits = customers.where(_matches("firstname", q) | _matches("lastname", q))
    return page_newest_first(hits, limit, max(offset, 0))


def customers_by_location(customers: DataFrame, q: str, limit: int = DEFAULT_LIMIT, offset: int = 0) -> DataFrame:
    return page_newest_first(customers.where(_matches("location", q)), limit, max(offset, 0))


def customers_by_product(customers: DataFrame, product: str | None, limit: int = DEFAULT_LIMIT,
                         offset: int = 0) -> DataFrame:
    """Exact product match; a NULL product argument matches nothing."""
    if product is None:
        hits = customers.where(F.lit(False))
    else:
        hits = customers.where(F.col("prefered_product") == F.lit(product))
    return page_newest_first(hits, limit, max(offset, 0))


def customer_profiles(customers: DataFrame) -> DataFrame:
    """The fields templates use, with the placeholder spelling of the names."""
    return customers.select(
        "id",
        F.col("firstname").alias("first_name"),
        F.col("lastname").alias("last_name"),
        "phone",
        "location",
        "prefered_product",
    )


def _lookup(keys: DataFrame, key: str, table: DataFrame, table_key: str, columns: list[str]) -> DataFrame:
    """One row per key with ``found`` and the matching row's columns (NULL when missing)."""
    k = keys.select(F.col(key)).where(F.col(key).isNotNull()).distinct()
    t = table.select(F.col(table_key).alias("__match"), *[F.col(c) for c in columns])
    joined = k.join(t, F.col(key) == F.col("__match"), "left")
    return joined.select(key, F.col("__match").isNotNull().alias("found"), *columns)


def lookup_campaigns(preview_requests: DataFrame, campaigns: DataFrame) -> DataFrame:
    cols = [c for c in CAMPAIGN_COLUMNS if c != "id"]
    return _lookup(preview_requests, "campaign_id", campaigns, "id", cols)


def lookup_customers(preview_requests: DataFrame, customers: DataFrame) -> DataFrame:
    cols = [c for c in CUSTOMER_COLUMNS if c != "id"]
    return _lookup(preview_requests, "customer_id", customers, "id", cols)


def lookup_messages(delivery_attempts: DataFrame, messages: DataFrame) -> DataFrame:
    """One row per message id named by the attempts; only those messages are de-duplicated."""
    cols = [c for c in MESSAGE_COLUMNS if c != "id"]
    named = delivery_attempts.select(F.col("outbound_message_id").alias("id")).distinct()
    return _lookup(
        delivery_attempts, "outbound_message_id", distinct_messages(messages.join(named, "id", "left_semi")), "id", cols
    )


def lookup_customers_by_phone(customer_patches: DataFrame, customers: DataFrame) -> DataFrame:
    """Every customer holding each requested phone (exact raw string); misses give one NULL row.

    Matches come from an inner join, which adaptive execution can split when
    one phone is held by very many customers; misses come from an anti-join
    against the distinct phones, which partial aggregation keeps small.
    """
    cols = ["id", "firstname", "lastname", "location", "prefered_product", "created_at"]
    keys = customer_patches.select("phone").where(F.col("phone").isNotNull()).distinct()
    matches = keys.join(customers.select("phone", *cols), "phone", "inner")
    misses = keys.join(customers.select("phone").distinct(), "phone", "left_anti").select(
        "phone", *[F.lit(None).cast(customers.schema[c].dataType).alias(c) for c in cols]
    )
    return matches.unionByName(misses)
