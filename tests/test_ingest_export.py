"""Intake, exports, status requests and delivery on small or whole tables.

Request bodies and names below are made up for the tests.
"""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from herald.operators import exports as ex
from herald.operators.campaigns import apply_campaign_status
from herald.operators import ingest as ing
from herald.plans import ingest, sending, streams
from herald.sources.schemas import CAMPAIGNS, CUSTOMERS, INTAKE_RECORDS
from herald.sources.tables import Catalog
from tests.conftest import data_dir
from tests.oracle import duck

T0 = dt.datetime(2024, 1, 5, 10, 0, 0)
AS_OF = dt.datetime(2024, 2, 1)


def api_encoding(obj) -> str:
    """JSON as the campaign API writes it."""
    text = json.dumps(obj, ensure_ascii=False, separators=(",", ":"))
    for char, esc in (("<", "\\u003c"), (">", "\\u003e"), ("&", "\\u0026"), (" ", "\\u2028"), (" ", "\\u2029")):
        text = text.replace(char, esc)
    return text


def rfc3339_nano(t: dt.datetime) -> str:
    base = t.strftime("%Y-%m-%dT%H:%M:%S")
    frac = f"{t.microsecond:06d}".rstrip("0")
    return base + ("." + frac if frac else "") + "Z"


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_customer_export_matches_the_api_encoding(spark, size):
    source = data_dir(size)
    got = {r["id"]: r["json"] for r in ex.export_customers_json(Catalog(spark, source).table("customers")).collect()}
    rows = duck(source).sql("SELECT * FROM customers").fetchall()
    for id_, phone, first, last, location, product, created in rows:
        obj = {"id": id_, "phone": phone, "firstname": first, "lastname": last}
        if location is not None:
            obj["location"] = location
        if product is not None:
            obj["prefered_product"] = product
        obj["created_at"] = created.strftime("%Y-%m-%dT%H:%M:%SZ")
        assert got[id_] == api_encoding(obj)


def test_campaign_export_matches_the_api_encoding(spark):
    source = data_dir("odd")
    c = Catalog(spark, source)
    got = {r["id"]: r["json"] for r in ex.export_campaigns_json(c.table("campaigns"), c.table("outbound_messages")).collect()}
    con = duck(source)
    stats = {r[0]: r[1:] for r in con.sql(
        """SELECT campaign_id, count(*), count(*) FILTER (WHERE status = 'pending'),
                  count(*) FILTER (WHERE status = 'sending'), count(*) FILTER (WHERE status = 'sent'),
                  count(*) FILTER (WHERE status = 'failed')
           FROM (SELECT DISTINCT id, campaign_id, status FROM outbound_messages) GROUP BY 1""").fetchall()}
    for id_, name, channel, status, scheduled, template, created in con.sql("SELECT * FROM campaigns").fetchall():
        counts = stats.get(id_, (0, 0, 0, 0, 0))
        obj = {
            "id": id_, "name": name, "channel": channel, "status": status, "base_template": template,
            "scheduled_at": rfc3339_nano(scheduled) if scheduled else None, "created_at": rfc3339_nano(created),
            "stats": dict(zip(("total", "pending", "sending", "sent", "failed"), counts)),
        }
        assert got[id_] == api_encoding(obj)


def test_export_escapes_like_the_api(spark):
    row = (1, "+1<2>&3", "a b c", "tab\there\x0bv\x1fx\\u000B", None, "", T0)
    got = ex.export_customers_json(spark.createDataFrame([row], CUSTOMERS)).first()["json"]
    assert got == (
        '{"id":1,"phone":"+1\\u003c2\\u003e\\u00263","firstname":"a\\u2028b\\u2029c",'
        '"lastname":"tab\\there\\u000bv\\u001fx\\\\u000B","prefered_product":"","created_at":"2024-01-05T10:00:00Z"}'
    )


def intake(spark, rows):
    return spark.createDataFrame([(i, T0 + dt.timedelta(minutes=i), kind, body) for i, kind, body in rows],
                                 INTAKE_RECORDS)


def test_ingest_customers_rules(spark):
    existing = spark.createDataFrame([(5, "+15550000001", "A", "B", None, None, T0)], CUSTOMERS)
    long_name = "x" * 256
    rows = [
        (1, "customer", '{"phone": "+15550000002", "firstname": "Ana", "lastname": "Bo"} trailing'),
        (2, "customer", '{"PHONE": "+15550000003", "FirstName": "Cy", "location": null}'),
        (3, "customer", '{"phone": "+15550000002", "firstname": "Dup", "lastname": "Later"}'),
        (4, "customer", '{"phone": "+15550000001", "firstname": "Old", "lastname": "Phone"}'),
        (5, "customer", '{"phone": "15550000004", "firstname": "No", "lastname": "Plus"}'),
        (6, "customer", '{"phone": "+15550000005", "firstname": "' + long_name + '", "lastname": "L"}'),
        (7, "customer", '{"phone": 15550000006}'),
        (8, "customer", '[]'),
        (9, "customer", '{"phone": "+15550000007", "firstname": "Tr'),
        (10, "customer", 'null'),
        (11, "campaign", '{"name": "not a customer"}'),
    ]
    df = intake(spark, rows + [rows[0]])
    got = {r["intake_id"]: r for r in ing.ingest_customers(df, existing).collect()}
    assert {k: v["reject_reason"] for k, v in got.items()} == {
        1: None, 2: None, 3: "duplicate_phone", 4: "duplicate_phone", 5: "invalid_phone", 6: "too_long",
        7: "malformed", 8: "malformed", 9: "malformed", 10: "invalid_phone",
    }
    assert (got[1]["id"], got[2]["id"]) == (6, 7)
    assert (got[2]["firstname"], got[2]["lastname"], got[2]["location"]) == ("Cy", "", None)
    assert got[7]["phone"] is None and got[7]["id"] is None


def test_ingest_campaigns_rules(spark):
    existing = spark.createDataFrame([(40, "n", "sms", "draft", None, "t", T0)], CAMPAIGNS)
    rows = [
        (1, "campaign", '{"name": "A", "channel": "sms", "base_template": "Hi", "scheduled_at": "2024-02-01T01:00:00+02:00"}'),
        (2, "campaign", '{"name": "B", "channel": "whatsapp", "scheduled_at": "2024-02-03T00:00:00Z", "status": "sent"}'),
        (3, "campaign", '{"name": "C", "channel": "sms", "scheduled_at": ""}'),
        (4, "campaign", '{"name": "D", "channel": "SMS"}'),
        (5, "campaign", '{"name": "' + "n" * 256 + '", "channel": "sms"}'),
        (6, "campaign", '{"name": "E", "channel": "sms", "status": 3}'),
        (7, "campaign", '{"name": "F", "channel": "sms", "scheduled_at": null}'),
        (8, "campaign", '{"name": "G", "channel": "sms", "scheduled_at": "2024-02-01T00:00:00Z"}'),
    ]
    got = {r["intake_id"]: r for r in ing.ingest_campaigns(intake(spark, rows), existing, AS_OF).collect()}
    assert {k: (v["reject_reason"], v["status"]) for k, v in got.items()} == {
        1: (None, "draft"), 2: (None, "scheduled"), 3: ("invalid_scheduled_at", None), 4: ("invalid_channel", None),
        5: ("too_long", None), 6: ("malformed", None), 7: (None, "draft"), 8: (None, "draft"),
    }
    assert got[1]["scheduled_at"] == dt.datetime(2024, 1, 31, 23, 0)
    assert [got[i]["id"] for i in (1, 2, 7, 8)] == [41, 42, 43, 44]
    assert got[2]["base_template"] == ""


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_ingest_splits_every_record_and_reruns_add_nothing(spark, size, out_dir):
    source = data_dir(size)
    report = ingest.ingest_customers(spark, source, out_dir=out_dir)
    n_input = duck(source).sql("SELECT count(DISTINCT intake_id) FROM intake_records WHERE kind = 'customer'").fetchall()[0][0]
    assert report.count() == n_input
    accepted = report.where("reject_reason IS NULL")
    max_id = duck(source).sql("SELECT max(id) FROM customers").fetchall()[0][0]
    ids = [(r["intake_id"], r["id"]) for r in accepted.orderBy("intake_id").collect()]
    assert all(i > max_id for _, i in ids)
    assert [i for _, i in ids] == sorted(i for _, i in ids) and len({i for _, i in ids}) == len(ids)
    next_catalog = Catalog(spark, source).appended("customers", f"{out_dir}/customers")
    again = ing.ingest_customers(next_catalog.table("intake_records"), next_catalog.table("customers"))
    assert again.where("reject_reason IS NULL").count() == 0


class FailTwiceSender:
    """Made-up provider behaviour for the test: the first two calls for a message fail."""

    def __init__(self):
        self.calls = {}

    def __call__(self, phone, content, message_id):
        n = self.calls.get(message_id, 0)
        self.calls[message_id] = n + 1
        return (None, "gateway timeout") if n < 2 else (f"p-{message_id}", None)


def test_deliver_retries_up_to_the_rule(spark, out_dir):
    source = data_dir("odd")
    attempts = streams.deliver(spark, source, out_dir=out_dir, sender=FailTwiceSender())
    per_message = attempts.groupBy("outbound_message_id").agg(
        F.count(F.lit(1)).alias("n"), F.max(F.col("ok").cast("int")).alias("any_ok")
    )
    stored = Catalog(spark, source).table("outbound_messages").select(
        F.col("id").alias("outbound_message_id"), "retry_count").distinct()
    rows = per_message.join(stored, "outbound_message_id").collect()
    assert rows
    for r in rows:
        allowed = max(1, 3 - r["retry_count"])
        assert r["n"] == min(3, allowed)
        assert bool(r["any_ok"]) == (allowed >= 3)
    pending = sending.message_details(spark, source).where("status = 'pending'").count()
    assert per_message.count() == pending
