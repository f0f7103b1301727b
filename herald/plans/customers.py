"""Customer jobs: paging, searches, profiles and lookups by key."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from herald.operators import customers as cu
from herald.sources.tables import Catalog

# The product the report looks for unless the caller names another.
DEFAULT_PRODUCT = "Ir Tea"


def page_customers(spark: SparkSession, source_dir: str, limit: int | None = 100, offset: int | None = 0) -> DataFrame:
    """One page of customers, newest first."""
    return cu.page_customers(Catalog(spark, source_dir).table("customers"), limit, offset)


def search_customers_by_name(spark: SparkSession, source_dir: str, q: str = "ka", limit: int = 100,
                             offset: int = 0) -> DataFrame:
    """Case-insensitive pattern search in first or last name, newest first, one page."""
    return cu.search_customers_by_name(Catalog(spark, source_dir).table("customers"), q, limit, offset)


def customers_by_location(spark: SparkSession, source_dir: str, q: str = "bay", limit: int = 100,
                          offset: int = 0) -> DataFrame:
    """Case-insensitive pattern search in location, newest first, one page."""
    return cu.customers_by_location(Catalog(spark, source_dir).table("customers"), q, limit, offset)


def customers_by_product(spark: SparkSession, source_dir: str, product: str | None = DEFAULT_PRODUCT,
                         limit: int = 100, offset: int = 0) -> DataFrame:
    """Customers whose preferred product equals ``product`` exactly, newest first, one page."""
    return cu.customers_by_product(Catalog(spark, source_dir).table("customers"), product, limit, offset)


def customer_profiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every customer projected to the template fields."""
    return cu.customer_profiles(Catalog(spark, source_dir).table("customers"))


def lookup_campaigns(spark: SparkSession, source_dir: str) -> DataFrame:
    """The campaigns named by preview requests, with ids that do not exist marked."""
    c = Catalog(spark, source_dir)
    return cu.lookup_campaigns(c.table("preview_requests"), c.table("campaigns"))


def lookup_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """The customers named by preview requests, with ids that do not exist marked."""
    c = Catalog(spark, source_dir)
    return cu.lookup_customers(c.table("preview_requests"), c.table("customers"))


def lookup_customers_by_phone(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers holding each phone named in the change log."""
    c = Catalog(spark, source_dir)
    return cu.lookup_customers_by_phone(c.table("customer_patches"), c.table("customers"))


def lookup_messages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The messages named by delivery attempts, with ids that do not exist marked."""
    c = Catalog(spark, source_dir)
    return cu.lookup_messages(c.table("delivery_attempts"), c.table("outbound_messages"))
