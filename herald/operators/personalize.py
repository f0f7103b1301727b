"""Joining messages to their customer and campaign, and rendering templates.

Rendering is five built-in ``replace`` passes, so it stays inside generated
code. The campaign side of every join is a small dimension that the planner
broadcasts under its size threshold; the customer side is joined by shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from herald.functions.text import TEMPLATE_TOKENS, is_blank, render_template
from herald.operators.messages import distinct_messages
from herald.sources.schemas import MESSAGE_COLUMNS

CUSTOMER_FIELDS = ("phone", "firstname", "lastname", "location", "prefered_product")


def _customer_side(customers: DataFrame) -> DataFrame:
    return customers.select(
        F.col("id").alias("__customer"), *[F.col(c).alias(f"customer_{c}") for c in CUSTOMER_FIELDS]
    )


def _campaign_side(campaigns: DataFrame) -> DataFrame:
    return campaigns.select(
        F.col("id").alias("__campaign"),
        F.col("base_template").alias("campaign_base_template"),
        F.col("channel").alias("campaign_channel"),
    )


def enrich(messages: DataFrame, customers: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Inner-join messages to customer fields (``customer_*``) and campaign fields (``campaign_*``)."""
    joined = messages.join(_campaign_side(campaigns), F.col("campaign_id") == F.col("__campaign"), "inner").join(
        _customer_side(customers), F.col("customer_id") == F.col("__customer"), "inner"
    )
    return joined.drop("__campaign", "__customer")


def customer_fields_of(prefix: str = "customer_") -> dict:
    return {c: F.col(f"{prefix}{c}") for c in CUSTOMER_FIELDS}


def message_details(messages: DataFrame, customers: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Each distinct message with its customer's and campaign's fields, as the worker reads it."""
    joined = enrich(distinct_messages(messages), customers, campaigns)
    return joined.select(
        *MESSAGE_COLUMNS,
        *[f"customer_{c}" for c in CUSTOMER_FIELDS],
        "campaign_base_template",
        "campaign_channel",
    )


def render_messages(messages: DataFrame, customers: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Personalise each message from its campaign's current template and its customer's current fields."""
    m = distinct_messages(messages, ["id", "campaign_id", "customer_id"])
    joined = enrich(m, customers, campaigns)
    return joined.select(
        "id",
        "campaign_id",
        "customer_id",
        render_template(F.col("campaign_base_template"), customer_fields_of()).alias("rendered_message"),
    )


def personalized_preview(preview_requests: DataFrame, campaigns: DataFrame, customers: DataFrame) -> DataFrame:
    """Render preview requests, reporting the first error that applies.

    The override template wins unless it is NULL or ''; a blank override counts
    as given.
    """
    camp = campaigns.select(F.col("id").alias("__campaign"), "base_template")
    cust = customers.select(F.col("id").alias("__customer"), *CUSTOMER_FIELDS)
    joined = preview_requests.join(camp, F.col("campaign_id") == F.col("__campaign"), "left").join(
        cust, F.col("customer_id") == F.col("__customer"), "left"
    )
    error = (
        F.when(F.col("customer_id").isNull() | (F.col("customer_id") == 0), F.lit("MISSING_CUSTOMER_ID"))
        .when(F.col("__campaign").isNull(), F.lit("CAMPAIGN_NOT_FOUND"))
        .when(F.col("__customer").isNull(), F.lit("CUSTOMER_NOT_FOUND"))
    )
    ok = error.isNull()
    template = F.when(
        F.col("override_template").isNotNull() & (F.col("override_template") != ""), F.col("override_template")
    ).otherwise(F.col("base_template"))

    def on_success(c):
        return F.when(ok, c)

    return joined.select(
        "request_id",
        error.alias("error_code"),
        on_success(template).alias("used_template"),
        on_success(render_template(template, {c: F.col(c) for c in CUSTOMER_FIELDS})).alias("rendered_message"),
        on_success(F.col("__customer")).alias("customer_id"),
        on_success(F.col("firstname")).alias("first_name"),
        on_success(F.col("lastname")).alias("last_name"),
        on_success(F.col("phone")).alias("phone"),
        on_success(F.col("location")).alias("location"),
        on_success(F.col("prefered_product")).alias("prefered_product"),
    )


def presend_template_check(messages: DataFrame, customers: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Pending messages with at least one problem: ``unknown_placeholder``, ``missing_value`` or ``blank_text``.

    Each campaign's template is taken apart once, before it meets the messages: whether it names an unknown
    placeholder, and which customer fields it needs. So braces in customer values never count.
    """
    known = "|".join(token[1:-1] for token, _ in TEMPLATE_TOKENS)
    template = F.col("base_template")
    parsed = campaigns.select(
        F.col("id").alias("__campaign"), template.alias("campaign_base_template"),
        template.rlike(rf"\{{(?!(?:{known})\}})[A-Za-z0-9_]+\}}").alias("unknown"),
        *[template.contains(token).alias(f"needs_{field}") for token, field in TEMPLATE_TOKENS])
    pending = distinct_messages(messages, ["id", "campaign_id", "customer_id", "status"]).where(F.col("status") == "pending")
    joined = pending.join(parsed, F.col("campaign_id") == F.col("__campaign")).join(
        _customer_side(customers), F.col("customer_id") == F.col("__customer"))
    missing = F.lit(False)
    for _, field in TEMPLATE_TOKENS:
        missing = missing | (F.col(f"needs_{field}") & (F.coalesce(f"customer_{field}", F.lit("")) == ""))
    rendered = joined.withColumn("rendered_message", render_template(F.col("campaign_base_template"), customer_fields_of()))
    problems = F.array_compact(F.array(
        F.when(F.col("unknown"), F.lit("unknown_placeholder")), F.when(missing, F.lit("missing_value")),
        F.when(is_blank(F.col("rendered_message")), F.lit("blank_text"))))
    return rendered.select("id", "campaign_id", "customer_id", problems.alias("problems"), "rendered_message").where(F.size("problems") > 0)
