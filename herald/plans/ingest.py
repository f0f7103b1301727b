"""Intake jobs: raw create requests into new customer and campaign rows."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from herald.operators import ingest as ing
from herald.sources.schemas import CAMPAIGN_COLUMNS, CUSTOMER_COLUMNS
from herald.sources.tables import Catalog, output_folder, write_and_read, write_parquet

AS_OF = dt.datetime(2024, 2, 1)


def _split_and_write(report: DataFrame, columns: list[str], target: str, table: str) -> DataFrame:
    """Write the report, the accepted rows (an append part of ``table``) and the quarantine."""
    report = write_and_read(report, os.path.join(target, "report"))
    write_parquet(report.where(F.col("reject_reason").isNull()).select(*columns), os.path.join(target, table))
    write_parquet(report.where(F.col("reject_reason").isNotNull()), os.path.join(target, f"{table}_quarantine"))
    return report


def ingest_customers(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load customer create requests; accepted rows are written as ``<out>/customers``."""
    target = output_folder(spark, "ingest_customers", out_dir)
    c = Catalog(spark, source_dir)
    report = ing.ingest_customers(c.table("intake_records"), c.table("customers"))
    return _split_and_write(report, CUSTOMER_COLUMNS, target, "customers")


def ingest_campaigns(spark: SparkSession, source_dir: str, as_of: dt.datetime = AS_OF,
                     out_dir: str | None = None) -> DataFrame:
    """Load campaign create requests; accepted rows are written as ``<out>/campaigns``."""
    target = output_folder(spark, "ingest_campaigns", out_dir)
    c = Catalog(spark, source_dir)
    report = ing.ingest_campaigns(c.table("intake_records"), c.table("campaigns"), as_of)
    return _split_and_write(report, CAMPAIGN_COLUMNS, target, "campaigns")


def assign_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """New customer ids for customer intake records, above the current maximum."""
    c = Catalog(spark, source_dir)
    return ing.assign_ids(c.table("intake_records"), c.table("customers"))
