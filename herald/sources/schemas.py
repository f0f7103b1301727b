"""Declared schemas of the campaign-delivery tables.

Every table is read with one of these schemas; nothing is inferred. Ids are
64-bit so that a large fan-out cannot overflow them, counters are 32-bit, and
all times are zoneless timestamps holding UTC.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*fields: tuple) -> StructType:
    return StructType([StructField(name, dtype, nullable) for name, dtype, nullable in fields])


LONG, INT, STR, TS, BOOL = LongType(), IntegerType(), StringType(), TimestampNTZType(), BooleanType()

CUSTOMERS = _schema(
    ("id", LONG, False),
    ("phone", STR, False),
    ("firstname", STR, False),
    ("lastname", STR, False),
    ("location", STR, True),
    ("prefered_product", STR, True),
    ("created_at", TS, False),
)

CAMPAIGNS = _schema(
    ("id", LONG, False),
    ("name", STR, False),
    ("channel", STR, False),
    ("status", STR, False),
    ("scheduled_at", TS, True),
    ("base_template", STR, False),
    ("created_at", TS, False),
)

MESSAGES = _schema(
    ("id", LONG, False),
    ("campaign_id", LONG, False),
    ("customer_id", LONG, False),
    ("status", STR, False),
    ("rendered_content", STR, False),
    ("last_error", STR, True),
    ("retry_count", INT, False),
    ("provider_message_id", STR, True),
    ("sent_at", TS, True),
    ("failed_at", TS, True),
    ("created_at", TS, False),
    ("updated_at", TS, False),
)

SEND_JOBS = _schema(
    ("id", LONG, False),
    ("outbound_message_id", LONG, False),
    ("campaign_id", LONG, False),
    ("status", STR, False),
    ("attempts", INT, False),
    ("last_error", STR, True),
    ("scheduled_for", TS, False),
    ("processed_at", TS, True),
    ("created_at", TS, False),
)

QUEUE_PAYLOADS = _schema(
    ("seq", LONG, False),
    ("enqueued_at", TS, False),
    ("value", STR, False),
)

DELIVERY_ATTEMPTS = _schema(
    ("outbound_message_id", LONG, False),
    ("attempt_seq", LONG, False),
    ("attempted_at", TS, False),
    ("ok", BOOL, True),
    ("provider_message_id", STR, True),
    ("error", STR, True),
)

STATUS_UPDATES = _schema(
    ("outbound_message_id", LONG, False),
    ("seq", LONG, False),
    ("updated_at", TS, False),
    ("status", STR, False),
    ("last_error", STR, True),
    ("provider_message_id", STR, True),
)

SEND_REQUESTS = _schema(
    ("request_id", LONG, False),
    ("campaign_id", LONG, False),
    ("customer_ids", ArrayType(LONG, True), True),
    ("requested_at", TS, False),
)

PREVIEW_REQUESTS = _schema(
    ("request_id", LONG, False),
    ("campaign_id", LONG, False),
    ("customer_id", LONG, True),
    ("override_template", STR, True),
    ("requested_at", TS, False),
)

CUSTOMER_PATCHES = _schema(
    ("seq", LONG, False),
    ("op", STR, False),
    ("id", LONG, False),
    ("phone", STR, True),
    ("firstname", STR, True),
    ("lastname", STR, True),
    ("location", STR, True),
    ("prefered_product", STR, True),
    ("changed_at", TS, False),
)

INTAKE_RECORDS = _schema(
    ("intake_id", LONG, False),
    ("received_at", TS, False),
    ("kind", STR, False),
    ("body", STR, False),
)

# Table name -> declared schema, in the order the tables are documented.
TABLES: dict[str, StructType] = {
    "customers": CUSTOMERS,
    "campaigns": CAMPAIGNS,
    "outbound_messages": MESSAGES,
    "send_jobs": SEND_JOBS,
    "queue_payloads": QUEUE_PAYLOADS,
    "delivery_attempts": DELIVERY_ATTEMPTS,
    "status_updates": STATUS_UPDATES,
    "send_requests": SEND_REQUESTS,
    "preview_requests": PREVIEW_REQUESTS,
    "customer_patches": CUSTOMER_PATCHES,
    "intake_records": INTAKE_RECORDS,
}

MESSAGE_COLUMNS = [f.name for f in MESSAGES.fields]
CUSTOMER_COLUMNS = [f.name for f in CUSTOMERS.fields]
CAMPAIGN_COLUMNS = [f.name for f in CAMPAIGNS.fields]

# Values the table rules allow.
CHANNELS = ("sms", "whatsapp")
CAMPAIGN_STATUSES = ("draft", "scheduled", "sending", "sent", "failed")
MESSAGE_STATUSES = ("pending", "sending", "sent", "failed")
MAX_TEXT_LENGTH = 255
MAX_ATTEMPTS = 3
