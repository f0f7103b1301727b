"""Table rules: validators, duplicate keys, broken references and clean splits.

Validators add a ``violations`` array so one pass separates good rows from
bad ones; splits label every input row, so accepted plus quarantined rows
always equal the input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from herald.functions.text import is_blank, phone_is_well_formed
from herald.operators.messages import distinct_messages
from herald.sources.schemas import CAMPAIGN_STATUSES, CHANNELS, MAX_TEXT_LENGTH, MESSAGE_STATUSES


def _rules(*rules: tuple[str, Column]) -> Column:
    """An array of the names of the rules whose condition is true, in the given order."""
    return F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in rules]))


def _too_long(c: str) -> Column:
    return F.coalesce(F.length(c) > MAX_TEXT_LENGTH, F.lit(False))


def customer_violations() -> Column:
    return _rules(
        ("phone_required", F.col("phone").isNull()),
        ("firstname_required", F.col("firstname").isNull()),
        ("lastname_required", F.col("lastname").isNull()),
        ("created_at_required", F.col("created_at").isNull()),
        ("phone_too_long", _too_long("phone")),
        ("firstname_too_long", _too_long("firstname")),
        ("lastname_too_long", _too_long("lastname")),
        ("location_too_long", _too_long("location")),
        ("prefered_product_too_long", _too_long("prefered_product")),
        ("phone_format", F.col("phone").isNotNull() & ~F.coalesce(phone_is_well_formed(F.col("phone")), F.lit(False))),
    )


def validate_customers(customers: DataFrame) -> DataFrame:
    return customers.select("id", customer_violations().alias("violations"))


def campaign_violations() -> Column:
    def present_and(c: str, cond: Column) -> Column:
        return F.col(c).isNotNull() & F.coalesce(cond, F.lit(False))

    return _rules(
        ("name_required", F.col("name").isNull()),
        ("channel_required", F.col("channel").isNull()),
        ("status_required", F.col("status").isNull()),
        ("base_template_required", F.col("base_template").isNull()),
        ("created_at_required", F.col("created_at").isNull()),
        ("name_too_long", _too_long("name")),
        ("name_blank", present_and("name", is_blank(F.col("name")))),
        ("channel_invalid", present_and("channel", ~F.col("channel").isin(*CHANNELS))),
        ("status_invalid", present_and("status", ~F.col("status").isin(*CAMPAIGN_STATUSES))),
        ("base_template_blank", present_and("base_template", is_blank(F.col("base_template")))),
    )


def validate_campaigns(campaigns: DataFrame) -> DataFrame:
    return campaigns.select("id", campaign_violations().alias("violations"))


def message_violations() -> Column:
    return _rules(
        ("campaign_id_required", F.col("campaign_id").isNull()),
        ("customer_id_required", F.col("customer_id").isNull()),
        ("status_required", F.col("status").isNull()),
        ("rendered_content_required", F.col("rendered_content").isNull()),
        ("retry_count_required", F.col("retry_count").isNull()),
        ("created_at_required", F.col("created_at").isNull()),
        ("updated_at_required", F.col("updated_at").isNull()),
        ("status_invalid", F.col("status").isNotNull() & ~F.col("status").isin(*MESSAGE_STATUSES)),
        ("retry_count_negative", F.coalesce(F.col("retry_count") < 0, F.lit(False))),
        ("provider_message_id_too_long", _too_long("provider_message_id")),
    )


def validate_messages(messages: DataFrame) -> DataFrame:
    return distinct_messages(messages).select("id", message_violations().alias("violations"))


def _duplicate_keys(rows: DataFrame, keys: list[str], id_col: str) -> DataFrame:
    """Keys held by two or more ids: the count, the smallest id and the others ascending.

    Counting first (with partial aggregation) finds the repeated keys; only
    their rows are gathered into the ``dropped_ids`` lists.
    """
    counts = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), F.min(id_col).alias("kept_id")).where("n >= 2")
    repeated = rows.join(counts, keys, "left_semi")
    lists = repeated.groupBy(*keys).agg(F.sort_array(F.collect_list(id_col)).alias("__ids"))
    return counts.join(lists, keys, "inner").select(
        *keys, "n", "kept_id", F.slice("__ids", 2, F.size("__ids")).alias("dropped_ids")
    )


def duplicate_phones(customers: DataFrame) -> DataFrame:
    rows = customers.select("phone", "id").where(F.col("phone").isNotNull())
    return _duplicate_keys(rows, ["phone"], "id")


def duplicate_message_pairs(messages: DataFrame) -> DataFrame:
    rows = distinct_messages(messages, ["id", "campaign_id", "customer_id"])
    return _duplicate_keys(rows, ["campaign_id", "customer_id"], "id")


def _reference_flags(rows: DataFrame, refs: list[tuple[str, str, DataFrame, str]]) -> DataFrame:
    """Add one boolean per reference: true when ``rows[col]`` is NULL or matches no parent key."""
    out = rows
    for rule, col, parent, parent_key in refs:
        keys = parent.select(F.col(parent_key).alias(f"__{rule}")).distinct()
        out = out.join(keys, F.col(col) == F.col(f"__{rule}"), "left").withColumn(
            rule, F.col(f"__{rule}").isNull()
        ).drop(f"__{rule}")
    return out


def _rows_per_broken_rule(flagged: DataFrame, rules: list[str], keep: list[str]) -> DataFrame:
    broken = F.array_compact(F.array(*[F.when(F.col(r), F.lit(r)) for r in rules]))
    return flagged.select(*keep, F.explode(broken).alias("rule")).select(keep[0], "rule", *keep[1:])


def orphan_messages(messages: DataFrame, campaigns: DataFrame, customers: DataFrame) -> DataFrame:
    m = distinct_messages(messages, ["id", "campaign_id", "customer_id"])
    flagged = _reference_flags(
        m,
        [("missing_campaign", "campaign_id", campaigns, "id"), ("missing_customer", "customer_id", customers, "id")],
    )
    return _rows_per_broken_rule(flagged, ["missing_campaign", "missing_customer"], ["id", "campaign_id", "customer_id"])


def orphan_send_jobs(send_jobs: DataFrame, messages: DataFrame, campaigns: DataFrame) -> DataFrame:
    jobs = send_jobs.select("id", "outbound_message_id", "campaign_id")
    flagged = _reference_flags(
        jobs,
        [("missing_message", "outbound_message_id", messages, "id"), ("missing_campaign", "campaign_id", campaigns, "id")],
    )
    return _rows_per_broken_rule(
        flagged, ["missing_message", "missing_campaign"], ["id", "outbound_message_id", "campaign_id"]
    )


def classify_customers(customers: DataFrame) -> DataFrame:
    """Every customer row with ``reason``: NULL (kept), 'invalid' or 'duplicate_phone'.

    Among valid rows the smallest id keeps a phone. The smallest id per phone
    comes from an aggregate (partial before the shuffle), and the join back is
    left to adaptive execution, which splits a phone shared by very many rows.
    """
    checked = customers.withColumn("__valid", F.size(customer_violations()) == 0)
    owners = checked.where("__valid").groupBy("phone").agg(F.min("id").alias("__owner"))
    joined = checked.join(owners.withColumnRenamed("phone", "__p"), F.col("phone") == F.col("__p"), "left")
    reason = (
        F.when(~F.col("__valid"), F.lit("invalid"))
        .when(F.col("id") != F.col("__owner"), F.lit("duplicate_phone"))
    )
    return joined.withColumn("reason", reason).drop("__valid", "__owner", "__p")


def classify_messages(messages: DataFrame, campaigns: DataFrame, customers: DataFrame) -> DataFrame:
    """Every distinct message with ``reason``: 'orphan', 'invalid', 'duplicate_pair' or NULL (kept)."""
    m = distinct_messages(messages)
    flagged = _reference_flags(
        m,
        [("__no_campaign", "campaign_id", campaigns, "id"), ("__no_customer", "customer_id", customers, "id")],
    )
    staged = flagged.withColumn(
        "__stage",
        F.when(F.col("__no_campaign") | F.col("__no_customer"), F.lit("orphan"))
        .when(F.size(message_violations()) > 0, F.lit("invalid")),
    )
    firsts = (
        staged.where(F.col("__stage").isNull())
        .groupBy("campaign_id", "customer_id")
        .agg(F.min("id").alias("__first"))
        .withColumnRenamed("campaign_id", "__c")
        .withColumnRenamed("customer_id", "__u")
    )
    joined = staged.join(
        firsts, (F.col("campaign_id") == F.col("__c")) & (F.col("customer_id") == F.col("__u")), "left"
    )
    reason = F.coalesce(
        F.col("__stage"), F.when(F.col("id") != F.col("__first"), F.lit("duplicate_pair"))
    )
    return joined.withColumn("reason", reason).drop("__no_campaign", "__no_customer", "__stage", "__first", "__c", "__u")


def uncontacted_customers(customers: DataFrame, messages: DataFrame) -> DataFrame:
    """Customers no message names. Contacted ids are made distinct first (combined before the
    shuffle), so a customer with very many messages costs one row per task."""
    contacted = messages.select(F.col("customer_id").alias("id")).distinct()
    return customers.join(contacted, "id", "left_anti")
