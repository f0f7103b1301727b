"""Costs, days and archived texts of single messages against plain versions. Texts and customers are made up for the tests."""

import datetime as dt
import json
import random
import re

import pytest
from pyspark.sql import functions as F

from herald.operators import planning
from herald.operators.personalize import presend_template_check
from herald.plans import exports, reports, sending, streams
from herald.sources.schemas import CAMPAIGNS, CUSTOMERS, MESSAGES
from herald.sources.tables import Catalog
from tests.conftest import data_dir
from tests.test_worker import shop  # a fixture

BASIC = set("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789 \n\r!\"#$%&'()*+,-./:;<=>?@_¡£¤¥§¿ÄÅÆÇÉÑÖØÜßàäåæèéìñòöøùüΓΔΘΛΞΠΣΦΨΩ")
EXTENDED = set("\f^{}\\[~]|€")
T0 = dt.datetime(2024, 1, 1)


def parts(text):
    unicode = any(c not in BASIC | EXTENDED for c in text)
    sizes = [1 + (ord(c) > 0xFFFF if unicode else c in EXTENDED) for c in text]
    single, part = (70, 67) if unicode else (160, 153)
    if sum(sizes) <= single:
        return 1, unicode
    count, used = 1, 0
    for size in sizes:
        if used + size > part:
            count, used = count + 1, 0
        used += size
    return count, unicode


def test_sms_parts(spark):
    r = random.Random(2)
    texts = ["", "€" * 80, "€" * 81, "a" * 160, "a" * 161, "a" * 306, "a" * 307, "ж" * 70, "ж" * 71, "🌞" * 35, "🌞" * 36, "a" + "🌞" * 70, "`", "\t", "\x01" * 71, "\x01" + "🌞" * 70]
    texts += [c for c in BASIC | EXTENDED]
    texts += ["".join(r.choice(letters) for _ in range(r.randint(100, 700))) for letters in ("ab€{", "ab", "aж🌞", "Ω^\\]-\f") for _ in range(20)]
    rows = spark.createDataFrame([(t,) for t in texts], "t string")
    found = rows.select("t", planning.sms_parts(F.col("t")), planning.is_unicode(F.col("t"))).collect()
    assert {r[0]: (r[1], r[2]) for r in found} == {t: parts(t) for t in texts}


def test_sms_parts_take_no_step_per_character(spark, capsys):
    """Spark interprets functions over array elements, which would take most of the time of long texts."""
    spark.range(1).select(planning.sms_parts(F.col("id").cast("string"))).explain(True)
    assert "lambda" not in capsys.readouterr().out


@pytest.mark.parametrize("most", [1, 2])
def test_send_days(spark, most):
    source, today = data_dir("odd"), dt.date(2024, 2, 1)
    c = Catalog(spark, source)
    messages = {r["id"]: r for r in c.table("outbound_messages").collect()}
    campaigns = {r["id"]: r for r in c.table("campaigns").collect()}
    known = {r["id"] for r in c.table("customers").collect()}
    taken, planned, expected = {}, [], {}
    for m in messages.values():
        campaign = campaigns.get(m["campaign_id"])
        if m["status"] == "sent" and m["sent_at"]:
            key = m["customer_id"], m["sent_at"].date()
            taken[key] = taken.get(key, 0) + 1
        elif m["status"] == "pending" and m["customer_id"] in known and campaign:
            if campaign["status"] == "sending":
                planned.append((today, m["created_at"], m["id"]))
            elif campaign["status"] == "scheduled" and campaign["scheduled_at"]:
                planned.append((max(today, campaign["scheduled_at"].date()), m["created_at"], m["id"]))
    for day, _, i in sorted(planned):
        who = messages[i]["customer_id"]
        while taken.get((who, day), 0) >= most:
            day += dt.timedelta(days=1)
        taken[who, day] = taken.get((who, day), 0) + 1
        expected[i] = day
    found = reports.plan_send_days(spark, source, max_per_day=most).collect()
    assert {r["outbound_message_id"]: r["send_day"] for r in found} == expected and len(found) == len(expected) > 0


def test_a_day_already_full_of_sent_messages(spark):
    """A message sent later than the earliest day doesn't push the planned one behind it."""
    day = lambda d: dt.datetime(2024, 2, d, 9)
    rows = [(1, 1, 7, "sent", "", None, 0, "p", day(5), None, T0, T0), (2, 1, 7, "pending", "", None, 0, None, None, None, T0, T0)]
    found = planning.plan_send_days(
        spark.createDataFrame(rows, MESSAGES), spark.createDataFrame([(7, "+1", "a", "b", None, None, T0)], CUSTOMERS),
        spark.createDataFrame([(1, "c", "sms", "sending", None, "x", T0)], CAMPAIGNS), dt.datetime(2024, 2, 1))
    assert [r["send_day"] for r in found.collect()] == [dt.date(2024, 2, 1)]


def test_archived_texts_use_the_customer_of_that_moment(spark):
    source = data_dir("sf0.01")
    c = Catalog(spark, source)
    fields = ("phone", "firstname", "lastname", "location", "prefered_product")
    customers = {r["id"]: r for r in c.table("customers").collect()}
    campaigns = {r["id"]: r["base_template"] for r in c.table("campaigns").collect()}
    messages = {r["id"]: r for r in c.table("outbound_messages").collect()}
    log = {}
    for r in c.table("customer_patches").orderBy("seq").collect():
        log.setdefault(r["id"], []).append(r)
    expected = {}
    for a in c.table("delivery_attempts").where("ok").collect():
        m = messages.get(a["outbound_message_id"])
        if not m:
            continue
        who = customers.get(m["customer_id"])
        who = who and {f: who[f] for f in fields}
        for change in log.get(m["customer_id"], []):
            if who and change["changed_at"] <= a["attempted_at"]:
                if change["op"] == "delete":
                    who = None
                elif change["op"] == "set_product":
                    who["prefered_product"] = change["prefered_product"]
                elif change["op"] == "patch":
                    who |= {f: change[f] for f in fields if change[f] is not None}
        text = campaigns.get(m["campaign_id"])
        if not who or text is None:
            expected[a["attempt_seq"]] = (None, None)
            continue
        for token, f in zip(("first_name", "last_name", "phone", "location", "prefered_product"), ("firstname", "lastname", "phone", "location", "prefered_product")):
            text = text.replace("{" + token + "}", who[f] or "")
        expected[a["attempt_seq"]] = (who["phone"], text)
    found = reports.sent_text_archive(spark, source).collect()
    assert {r["attempt_seq"]: (r["phone"], r["sent_text"]) for r in found} == expected and len(found) == len(expected)


def test_template_problems(spark):
    customers = [(1, "+15550100", "{coupon}", "Obi", None, "tea", T0), (2, "+15550101", "", "Obi", "bay", " ", T0)]
    templates = ["Hi {first_name}", "{FIRST_NAME} {last_name}", "{location} ", "{a b} {} {é}", "{prefered_product}", "", "{x{phone}y}"]
    messages = [(10 * k + who, k, who, "pending", "", None, 0, None, None, None, T0, T0) for k in range(len(templates)) for who in (1, 2)]
    messages += [messages[0], (999, 1, 1, "sent", "", None, 0, None, None, None, T0, T0), (998, 1, 5, "pending", "", None, 0, None, None, None, T0, T0)]
    found = presend_template_check(
        spark.createDataFrame(messages, MESSAGES), spark.createDataFrame(customers, CUSTOMERS),
        spark.createDataFrame([(k, "c", "sms", "sending", None, t, T0) for k, t in enumerate(templates)], CAMPAIGNS))
    assert {r["id"]: r["problems"] for r in found.collect()} == {
        2: ["missing_value"], 11: ["unknown_placeholder"], 12: ["unknown_placeholder"], 21: ["missing_value", "blank_text"],
        42: ["blank_text"], 51: ["blank_text"], 52: ["blank_text"]}


def test_preview_lines(spark, out_dir):
    source = data_dir("odd")
    rows = {r["request_id"]: r["json"] for r in exports.export_previews_json(spark, source, out_dir=out_dir).collect()}
    previews = [r.asDict() for r in sending.personalized_preview(spark, source).where("error_code IS NULL").collect()]
    assert len(rows) == len(previews)
    for p in previews:
        customer = {"id": p["customer_id"], **{k: p[k] for k in ("first_name", "last_name", "phone")},
                    **{k: p[k] for k in ("location", "prefered_product") if p[k] is not None}}
        line = json.dumps({"rendered_message": p["rendered_message"], "used_template": p["used_template"], "customer": customer},
                          ensure_ascii=False, separators=(",", ":"))
        assert rows[p["request_id"]] == re.sub("[<>&\u2028\u2029]", lambda m: f"\\u{ord(m[0]):04x}", line)
    assert sorted(r[0] for r in spark.read.text(f"{out_dir}/previews").collect()) == sorted(rows.values())


def test_slow_calls_overlap(spark, shop):
    """Twenty calls of half a second in one task would take ten seconds one after another."""
    class Slow:
        def __call__(self, phone, content, message_id):
            import time
            began = time.time()
            time.sleep(0.5)
            return f"{began}", None

    rows = streams.deliver(spark, str(shop / "tables"), out_dir=str(shop / "out"), sender=Slow(), send_tasks=1, calls_at_once=20).collect()
    began = [float(r["provider_message_id"]) for r in rows]
    assert len(rows) == 20 and max(began) - min(began) < 0.5
