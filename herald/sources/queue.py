"""The send queue: payload encoding and decoding.

A payload is ``{"outbound_message_id":N}``. Decoding follows the worker's
rules (see ``herald.functions.jsondecode``). Payloads in the canonical form -
nearly all of them - are decoded by a regular expression inside the JVM; only
the rest go to the Python decoder, so Python sees a few percent of the rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from herald.functions.jsondecode import decode_column

PAYLOAD_FIELDS = (("outbound_message_id", "int"),)

_WS = r"[ \t\n\r]*"
CANONICAL_PAYLOAD = (
    r"\A" + _WS + r"\{" + _WS + r'"outbound_message_id"' + _WS + ":" + _WS
    + r"(-?(?:0|[1-9][0-9]*))" + _WS + r"\}" + _WS + r"\z"
)


def encode_payload(message_id: Column) -> Column:
    return F.to_json(F.struct(message_id.cast("bigint").alias("outbound_message_id")))


def decode_payloads(payloads: DataFrame) -> DataFrame:
    """Adds ``outbound_message_id`` (NULL when malformed) and ``malformed``.

    An absent or null id decodes to 0, which names no message.
    """
    fast_id = F.regexp_extract(F.col("value"), CANONICAL_PAYLOAD, 1).try_cast("bigint")
    is_fast = F.coalesce(F.col("value").rlike(CANONICAL_PAYLOAD) & fast_id.isNotNull(), F.lit(False))
    fast = payloads.where(is_fast).select(
        *payloads.columns, fast_id.alias("outbound_message_id"), F.lit(False).alias("malformed")
    )
    slow = payloads.where(~is_fast).withColumn("__d", decode_column(F.col("value"), PAYLOAD_FIELDS, whole=True))
    slow = slow.select(
        *payloads.columns,
        F.when(~F.col("__d.malformed"), F.col("__d.outbound_message_id")).alias("outbound_message_id"),
        F.col("__d.malformed").alias("malformed"),
    )
    return fast.unionByName(slow)


def with_reject_reason(decoded: DataFrame, messages: DataFrame, payloads: DataFrame) -> DataFrame:
    """Adds ``reject_reason``: ``malformed``, ``not_found`` (no message has the id; 0 never does) or NULL.

    Only message ids that could be named are looked up: every integer in the
    raw payload texts (a superset of the decoded ids, found in the JVM) is
    semi-joined to the message ids before they are de-duplicated. Taking the
    candidates from the raw text keeps the decoded rows from being computed
    twice.
    """
    numbers = payloads.select(F.explode(F.regexp_extract_all("value", F.lit(r"-?[0-9]+"), 0)).alias("__n"))
    candidates = numbers.select(F.col("__n").try_cast("bigint").alias("id")).where("id IS NOT NULL AND id <> 0")
    found = (
        messages.select("id").join(candidates.distinct(), "id", "left_semi").distinct()
        .withColumnRenamed("id", "__found")
    )
    joined = decoded.join(found, F.col("outbound_message_id") == F.col("__found"), "left")
    reason = F.when(F.col("malformed"), F.lit("malformed")).when(F.col("__found").isNull(), F.lit("not_found"))
    return joined.withColumn("reject_reason", reason).drop("__found")
