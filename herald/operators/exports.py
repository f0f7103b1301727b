"""JSON exports in the shapes of the campaign API's list responses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from herald.functions.jsontext import service_json
from herald.functions.timefmt import rfc3339_nano_z, rfc3339_seconds_z
from herald.operators.campaigns import campaign_detail


def export_customers_json(customers: DataFrame) -> DataFrame:
    """One JSON object per customer; NULL location and product are left out, '' is kept."""
    obj = F.struct(
        "id", "phone", "firstname", "lastname", "location", "prefered_product",
        rfc3339_seconds_z(F.col("created_at")).alias("created_at"),
    )
    return customers.select("id", service_json(F.to_json(obj)).alias("json"))


def export_campaigns_json(campaigns: DataFrame, messages: DataFrame) -> DataFrame:
    """One JSON object per campaign with nested counters; a NULL schedule is written as null."""
    d = campaign_detail(campaigns, messages)
    obj = F.struct(
        "id", "name", "channel", "status", "base_template",
        rfc3339_nano_z(F.col("scheduled_at")).alias("scheduled_at"),
        rfc3339_nano_z(F.col("created_at")).alias("created_at"),
        F.struct("total", "pending", "sending", "sent", "failed").alias("stats"),
    )
    text = F.to_json(obj, {"ignoreNullFields": "false"})
    return d.select("id", service_json(text).alias("json"))


def export_previews_json(previews: DataFrame) -> DataFrame:
    """One JSON object per successful preview; a customer's NULL location and product are left out."""
    customer = F.struct(F.col("customer_id").alias("id"), "first_name", "last_name", "phone", "location", "prefered_product")
    obj = F.struct("rendered_message", "used_template", customer.alias("customer"))
    return previews.where("error_code IS NULL").select("request_id", service_json(F.to_json(obj)).alias("json"))
