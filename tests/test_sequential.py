"""Batch jobs that stand for one-at-a-time processing agree with a plain sequential replay."""

import datetime as dt
import re

import pytest
from herald.operators import sending as snd
from herald.plans import sending
from herald.operators.ingest import assign_ids, ingest_campaigns, ingest_customers
from herald.sources.tables import Catalog
from tests.conftest import data_dir
from tests.oracle import duck

AS_OF = dt.datetime(2024, 2, 1)


def replay_send_requests(source):
    con = duck(source)
    status = {}
    schedule = {}
    for cid, st, sched in con.sql("SELECT id, status, scheduled_at FROM campaigns").fetchall():
        status[cid], schedule[cid] = st, sched
    customers = {r[0] for r in con.sql("SELECT id FROM customers").fetchall()}
    pairs = set(con.sql("SELECT DISTINCT campaign_id, customer_id FROM outbound_messages").fetchall())
    report = {}
    for rid, cid, ids in con.sql("SELECT request_id, campaign_id, customer_ids FROM send_requests ORDER BY 1").fetchall():
        if not ids:
            report[rid] = ("EMPTY_CUSTOMER_IDS", 0, None)
        elif cid not in status:
            report[rid] = ("CAMPAIGN_NOT_FOUND", 0, None)
        elif status[cid] not in ("draft", "scheduled"):
            report[rid] = ("INVALID_CAMPAIGN_STATUS", 0, None)
        elif any(i is None or i not in customers for i in ids):
            report[rid] = ("CAMPAIGN_SEND_FAILED", 0, None)
        else:
            new = {(cid, i) for i in ids} - pairs
            pairs |= new
            if schedule[cid] is None or schedule[cid] <= AS_OF:
                status[cid] = "sending"
            report[rid] = (None, len(new), status[cid])
    return report


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_send_campaigns_equals_a_sequential_replay(spark, size):
    source = data_dir(size)
    c = Catalog(spark, source)
    report, new_rows, _ = snd.send_campaigns(c.table("send_requests"), c.table("campaigns"), c.table("customers"),
                                             c.table("outbound_messages"), AS_OF)
    got = {r["request_id"]: (r["error_code"], r["messages_queued"], r["status"]) for r in report.collect()}
    assert got == replay_send_requests(source)
    assert new_rows.count() == sum(v[1] for v in got.values())


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_fan_out_equals_a_sequential_replay(spark, size):
    source = data_dir(size)
    con = duck(source)
    campaigns = {r[0]: r[1] for r in con.sql("SELECT id, base_template FROM campaigns").fetchall()}
    customers = {r[0] for r in con.sql("SELECT id FROM customers").fetchall()}
    pairs = set(con.sql("SELECT DISTINCT campaign_id, customer_id FROM outbound_messages").fetchall())
    expected = {}
    for rid, cid, ids, at in con.sql(
            "SELECT request_id, campaign_id, customer_ids, requested_at FROM send_requests ORDER BY 1").fetchall():
        if not ids or cid not in campaigns or any(i is None or i not in customers for i in ids):
            continue
        for i in ids:
            if (cid, i) not in pairs:
                pairs.add((cid, i))
                expected[(cid, i)] = (rid, at, campaigns[cid])
    c = Catalog(spark, source)
    rows = snd.fan_out(c.table("send_requests"), c.table("outbound_messages"), c.table("campaigns"),
                       c.table("customers")).collect()
    got = {(r["campaign_id"], r["customer_id"]): (r["request_id"], r["created_at"], r["rendered_content"]) for r in rows}
    assert got == expected
    max_id = con.sql("SELECT max(id) FROM outbound_messages").fetchall()[0][0]
    ids = [r["id"] for r in rows]
    assert len(set(ids)) == len(ids) and min(ids) > max_id


def phone_ok(phone: str) -> bool:
    return bool(re.fullmatch(r"\+[0-9 \t\n\x0b\f\r\-()]+", phone)) and len(phone.replace(" ", "").replace("-", "")) >= 8


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_fan_out_audience_equals_a_plain_set_difference(spark, size):
    source = data_dir(size)
    con = duck(source)
    campaign_id = 3
    template = dict(con.sql("SELECT id, base_template FROM campaigns").fetchall()).get(campaign_id)
    have = {r[0] for r in con.sql(f"SELECT customer_id FROM outbound_messages WHERE campaign_id = {campaign_id}").fetchall()}
    expected = {r[0] for r in con.sql("SELECT id FROM customers").fetchall()} - have
    c = Catalog(spark, source)
    rows = snd.fan_out_audience(c.table("campaigns"), c.table("customers"), c.table("outbound_messages"),
                                campaign_id, None, AS_OF).collect()
    assert {r["customer_id"] for r in rows} == (expected if template is not None else set())
    assert all(r["rendered_content"] == template and r["created_at"] == AS_OF and r["status"] == "pending" for r in rows)
    max_id = con.sql("SELECT max(id) FROM outbound_messages").fetchall()[0][0]
    ids = [r["id"] for r in rows]
    assert len(set(ids)) == len(ids) and (not ids or min(ids) > max_id)


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_assign_ids_follow_intake_order(spark, size):
    source = data_dir(size)
    con = duck(source)
    intake = sorted({r[0] for r in con.sql("SELECT intake_id FROM intake_records WHERE kind = 'customer'").fetchall()})
    max_id = con.sql("SELECT max(id) FROM customers").fetchall()[0][0]
    c = Catalog(spark, source)
    got = sorted((r["intake_id"], r["new_id"]) for r in assign_ids(c.table("intake_records"), c.table("customers")).collect())
    assert [i for i, _ in got] == intake
    ids = [n for _, n in got]
    assert all(b > a for a, b in zip(ids, ids[1:])) and ids[0] > max_id
    again = sorted((r["intake_id"], r["new_id"]) for r in assign_ids(
        c.table("intake_records").repartition(7), c.table("customers")).collect())
    assert again == got


RFC = re.compile(r"(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2})(\.\d+)?(Z|[+-]\d{2}:\d{2})")


def python_rfc3339(text: str):
    m = RFC.fullmatch(text)
    if not m:
        return None
    y, mo, d, h, mi, s = (int(g) for g in m.groups()[:6])
    micro = int((m.group(7)[1:] + "000000")[:6]) if m.group(7) else 0
    try:
        local = dt.datetime(y, mo, d, h, mi, s, micro)
    except ValueError:
        return None
    zone = m.group(8)
    if zone == "Z":
        return local
    hours, minutes = int(zone[1:3]), int(zone[4:6])
    if hours > 23 or minutes > 59:
        return None
    sign = -1 if zone[0] == "-" else 1
    return local - sign * dt.timedelta(hours=hours, minutes=minutes)
