"""Export jobs: JSON lines in the shapes of the campaign API's list responses."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from herald.operators import exports as ex
from herald.operators.personalize import personalized_preview
from herald.sources.tables import Catalog, output_folder, write_and_read


def _write_lines(df: DataFrame, path: str) -> DataFrame:
    """Write the ``json`` column as text lines and read them back with their ids."""
    df.select("json").write.mode("errorifexists").text(path)
    lines = df.sparkSession.read.text(path)
    return lines.select(F.get_json_object("value", "$.id").cast("bigint").alias("id"), F.col("value").alias("json"))


def export_customers_json(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every customer as a JSON line under ``<out>/customers``."""
    target = output_folder(spark, "export_customers_json", out_dir)
    rows = ex.export_customers_json(Catalog(spark, source_dir).table("customers"))
    return _write_lines(rows, os.path.join(target, "customers"))


def export_campaigns_json(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every campaign with its counters as a JSON line under ``<out>/campaigns``."""
    target = output_folder(spark, "export_campaigns_json", out_dir)
    c = Catalog(spark, source_dir)
    rows = ex.export_campaigns_json(c.table("campaigns"), c.table("outbound_messages"))
    return _write_lines(rows, os.path.join(target, "campaigns"))


def export_previews_json(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every successful preview as a JSON line under ``<out>/previews``."""
    target = output_folder(spark, "export_previews_json", out_dir)
    c = Catalog(spark, source_dir)
    previews = personalized_preview(c.table("preview_requests"), c.table("campaigns"), c.table("customers"))
    # The lines don't carry the request's id, so the rows are kept beside them.
    rows = write_and_read(ex.export_previews_json(previews), os.path.join(target, "requests"))
    rows.select("json").write.mode("errorifexists").text(os.path.join(target, "previews"))
    return rows
