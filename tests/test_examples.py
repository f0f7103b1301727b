"""Behaviour on small hand-built tables, including odd rows.

All names, phones and templates below are made up for the tests.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from herald.functions.ranking import assign_new_ids, rank_within
from herald.functions.text import phone_is_well_formed, render_template
from herald.functions.timefmt import parse_rfc3339_utc
from herald.operators import campaigns as cops
from herald.operators import delivery as dv
from herald.operators import messages as mops
from herald.operators import personalize as pz
from herald.operators import sending as snd
from herald.sources.schemas import CAMPAIGNS, CUSTOMERS, DELIVERY_ATTEMPTS, MESSAGES, SEND_REQUESTS, STATUS_UPDATES
from herald.sources.tables import Catalog
from tests.conftest import data_dir
from tests.oracle import rows_of_spark

AS_OF = dt.datetime(2024, 2, 1)
T0 = dt.datetime(2023, 12, 1)


def customer(id_, first="Amina", last="Diallo", phone="+15550100200", location="Dakar", product="Tea"):
    return (id_, phone, first, last, location, product, T0)


def campaign(id_, template="Hi", channel="sms", status="draft", scheduled_at=None, created_at=T0, name="c"):
    return (id_, name, channel, status, scheduled_at, template, created_at)


def message(id_, campaign_id, customer_id, status="pending", retry_count=0, updated_at=T0):
    return (id_, campaign_id, customer_id, status, "raw", None, retry_count, None, None, None, T0, updated_at)


def _render(spark, template, row):
    df = spark.createDataFrame([row], CUSTOMERS).withColumn("t", F.lit(template))
    fields = {c: F.col(c) for c in ("firstname", "lastname", "phone", "location", "prefered_product")}
    return df.select(render_template(F.col("t"), fields)).first()[0]


def test_each_placeholder_takes_its_column(spark):
    columns = {"first_name": 2, "last_name": 3, "phone": 1, "location": 4, "prefered_product": 5}
    row = customer(1, first="Ngozi", last="Okafor", phone="+23480000001", location="Enugu", product="Garri")
    template = "; ".join(f"{name}={{{name}}}" for name in columns)
    assert _render(spark, template, row) == "; ".join(f"{name}={row[k]}" for name, k in columns.items())
    nothing = customer(1, first="", last="", phone="", location=None, product=None)
    assert _render(spark, template, nothing) == "; ".join(f"{name}=" for name in columns)


def test_values_are_inserted_as_plain_text(spark):
    # A replacement function would read these signs as references to groups.
    assert _render(spark, "<{last_name}>", customer(1, last="a$0b\\1c")) == "<a$0b\\1c>"


def test_later_placeholders_are_also_filled_inside_inserted_values(spark):
    assert _render(spark, "{first_name}", customer(1, first="{prefered_product}", product="Suya")) == "Suya"
    assert _render(spark, "{prefered_product}", customer(1, product="{first_name}")) == "{first_name}"


def test_preview_override_and_errors(spark):
    customers = spark.createDataFrame([customer(1)], CUSTOMERS)
    campaigns = spark.createDataFrame([campaign(7, "Hi {first_name}")], CAMPAIGNS)
    requests = spark.createDataFrame(
        [(1, 7, 1, "Yo {last_name}", T0), (2, 7, 1, "", T0), (3, 7, 1, None, T0), (4, 8, 1, None, T0),
         (5, 7, 2, None, T0), (6, 7, 0, None, T0), (7, 99, None, None, T0), (8, 7, 1, " ", T0)],
        "request_id bigint, campaign_id bigint, customer_id bigint, override_template string, requested_at timestamp_ntz",
    )
    got = {r["request_id"]: (r["error_code"], r["rendered_message"])
           for r in pz.personalized_preview(requests, campaigns, customers).collect()}
    assert got == {
        1: (None, "Yo Diallo"), 2: (None, "Hi Amina"), 3: (None, "Hi Amina"), 4: ("CAMPAIGN_NOT_FOUND", None),
        5: ("CUSTOMER_NOT_FOUND", None), 6: ("MISSING_CUSTOMER_ID", None), 7: ("MISSING_CUSTOMER_ID", None),
        8: (None, " "),
    }


@pytest.mark.parametrize("phone,valid", [
    ("+1234567", True), ("+1 (555) 010-0200", True), ("+(((())))", True), ("+123456", False),
    ("+12 34-56", False), ("15550100200", False), ("+1555010x", False), ("", False), ("+12345678\n", True),
])
def test_phone_rule(spark, phone, valid):
    df = spark.createDataFrame([(phone,)], "phone string")
    assert df.select(phone_is_well_formed(F.col("phone"))).first()[0] is valid


def _calendar():
    """Campaigns of every channel and status on three days, so that most times are shared."""
    kinds = [(c, st) for c in ("sms", "whatsapp") for st in ("draft", "scheduled", "sent")]
    return [campaign(k, channel=c, status=st, created_at=T0 - dt.timedelta(days=k % 3)) for k, (c, st) in enumerate(kinds * 2, 100)]


@pytest.mark.parametrize("channel,status", [(None, None), ("whatsapp", None), (None, "sent"), ("sms", "draft"), ("fax", None)])
def test_pages_together_are_the_filtered_list_newest_first(spark, channel, status):
    rows = _calendar()
    df = spark.createDataFrame(rows, CAMPAIGNS)
    wanted = [r[0] for r in sorted(rows, key=lambda r: (r[6], r[0]), reverse=True) if channel in (None, r[2]) and status in (None, r[3])]
    meta = cops.page_metadata(df, channel, status, 1, 5).first()
    assert (meta["total_count"], meta["total_pages"]) == (len(wanted), -(-len(wanted) // 5))
    assert cops.campaign_count(df, channel, status).first()["n"] == len(wanted)
    read = []
    for page in range(1, meta["total_pages"] + 2):
        read += [r["id"] for r in cops.page_campaigns(df, channel, status, page, 5).orderBy("position").collect()]
    assert read == wanted


@pytest.mark.parametrize("page,size,expected", [(0, 5, (1, 5)), (1, 0, (1, 20)), (1, 500, (1, 100)), (-3, -1, (1, 20))])
def test_page_clamping(page, size, expected):
    assert cops.clamp_page(page, size) == expected


def test_kpis_round_in_the_dashboard_order(spark):
    campaigns = spark.createDataFrame([campaign(1), campaign(2)], CAMPAIGNS)
    rows = [message(i, 1, i, "sent" if i <= 29 else ("failed" if i <= 87 else "pending")) for i in range(1, 201)]
    messages = spark.createDataFrame(rows + rows[:5], MESSAGES)
    got = {r["id"]: r for r in cops.campaign_kpis(campaigns, messages).collect()}
    one = got[1]
    assert (one["total"], one["progress"], one["delivery_rate"], one["failure_rate"], one["not_yet_sent"]) == (
        200, 14, 100, 200, 171)
    assert (got[2]["total"], got[2]["progress"], got[2]["delivery_rate"]) == (0, 0, 0)


ATTEMPT_CASES = [
    # stored count, outcomes in order, final status, final count, labels
    (0, [True], "sent", 0, ["delivered"]),
    (0, [False], "failed", 1, ["retry"]),
    (1, [False], "failed", 2, ["retry"]),
    (0, [False, True], "sent", 1, ["retry", "delivered"]),
    (0, [False, False, False, True], "failed", 3, ["retry", "retry", "exhausted", "ignored"]),
    (3, [False], "failed", 4, ["exhausted"]),
    (0, [None, True], "sent", 1, ["retry", "delivered"]),
    (-1, [False, False, False, False, True], "failed", 3, ["retry", "retry", "retry", "exhausted", "ignored"]),
]


@pytest.mark.parametrize("stored,outcomes,status,count,labels", ATTEMPT_CASES)
def test_retry_rule(spark, stored, outcomes, status, count, labels):
    messages = spark.createDataFrame([message(1, 1, 1, "failed", stored)], MESSAGES)
    rows = [(1, 10 + i, T0 + dt.timedelta(minutes=i), ok, "p" if ok else None, None if ok else "e")
            for i, ok in enumerate(outcomes)]
    # A replayed copy of the first attempt changes nothing.
    attempts = spark.createDataFrame(rows + rows[:1], DELIVERY_ATTEMPTS)
    resolved = dv.resolve_attempts(attempts, messages).orderBy("attempt_seq").collect()
    assert [r["label"] for r in resolved] == labels
    final = dv.retry_state(attempts, messages).first()
    assert (final["status"], final["retry_count"]) == (status, count)
    applied = dv.apply_attempt_results(attempts, messages).first()
    assert (applied["status"], applied["retry_count"]) == (status, count)


def test_sent_messages_ignore_attempts(spark):
    messages = spark.createDataFrame([message(1, 1, 1, "sent", 0)], MESSAGES)
    attempts = spark.createDataFrame([(1, 5, T0, False, None, "e")], DELIVERY_ATTEMPTS)
    r = dv.resolve_attempts(attempts, messages).first()
    assert (r["label"], r["status_after"], r["retry_count_after"]) == ("ignored", "sent", 0)
    assert dv.retry_state(attempts, messages).count() == 0


def test_status_updates_fold_unguarded(spark):
    messages = spark.createDataFrame([message(1, 1, 1, "pending"), message(2, 1, 2, "pending")], MESSAGES)
    t = [T0 + dt.timedelta(minutes=i) for i in range(3)]
    updates = spark.createDataFrame(
        [(1, 1, t[0], "sent", None, "p-1"), (1, 2, t[1], "failed", "boom", None), (1, 2, t[1], "failed", "boom", None)],
        STATUS_UPDATES,
    )
    got = {r["id"]: r for r in dv.apply_status_updates(updates, messages).collect()}
    one = got[1]
    assert (one["status"], one["retry_count"], one["last_error"], one["provider_message_id"]) == ("failed", 1, "boom", None)
    assert (one["sent_at"], one["failed_at"], one["updated_at"]) == (t[0], t[1], t[1])
    assert got[2]["status"] == "pending" and got[2]["updated_at"] == T0


def test_retry_candidates_idle_boundary(spark):
    five = AS_OF - dt.timedelta(minutes=5)
    rows = [message(1, 1, 1, "failed", 0, five), message(2, 1, 2, "failed", 0, five - dt.timedelta(seconds=1)),
            message(3, 1, 3, "failed", 3, T0), message(4, 1, 4, "Failed", 0, T0)]
    got = [r["id"] for r in snd.retry_candidates(spark.createDataFrame(rows, MESSAGES), AS_OF).collect()]
    assert got == [2]


def test_send_requests_in_order(spark):
    customers = spark.createDataFrame([customer(i, phone=f"+1555000000{i}") for i in (1, 2, 3)], CUSTOMERS)
    campaigns = spark.createDataFrame(
        [campaign(1), campaign(2, status="scheduled", scheduled_at=AS_OF + dt.timedelta(days=3)),
         campaign(3, status="sent")], CAMPAIGNS)
    messages = spark.createDataFrame([message(10, 1, 1)], MESSAGES)
    requests = spark.createDataFrame(
        [(1, 1, [1, 2, 2, 3], T0), (2, 1, [3], T0), (3, 2, [1, 99], T0), (4, 2, [1, 2], T0), (5, 2, [2, 3], T0),
         (6, 3, [1], T0), (7, 4, [1], T0), (8, 1, [], T0), (9, 2, None, T0)],
        SEND_REQUESTS,
    )
    report, new_rows, moved = snd.send_campaigns(requests, campaigns, customers, messages, AS_OF)
    got = {r["request_id"]: (r["error_code"], r["messages_queued"], r["status"]) for r in report.collect()}
    assert got == {
        1: (None, 2, "sending"), 2: ("INVALID_CAMPAIGN_STATUS", 0, None), 3: ("CAMPAIGN_SEND_FAILED", 0, None),
        4: (None, 2, "scheduled"), 5: (None, 1, "scheduled"), 6: ("INVALID_CAMPAIGN_STATUS", 0, None),
        7: ("CAMPAIGN_NOT_FOUND", 0, None), 8: ("EMPTY_CUSTOMER_IDS", 0, None), 9: ("EMPTY_CUSTOMER_IDS", 0, None),
    }
    ids = [r["id"] for r in new_rows.collect()]
    assert len(ids) == len(set(ids)) == 5 and min(ids) > 10
    assert [r["campaign_id"] for r in moved.collect()] == [1]


def test_fan_out_rerun_adds_nothing(spark):
    customers = spark.createDataFrame([customer(i, phone=f"+1555000000{i}") for i in (1, 2, 3)], CUSTOMERS)
    campaigns = spark.createDataFrame([campaign(1, status="sent")], CAMPAIGNS)
    messages = spark.createDataFrame([message(10, 1, 1)], MESSAGES)
    requests = spark.createDataFrame([(1, 1, [1, 2, 2, 3], T0), (2, 1, [3, 2], T0)], SEND_REQUESTS)
    first = snd.fan_out(requests, messages, campaigns, customers)
    got = sorted((r["customer_id"], r["request_id"]) for r in first.collect())
    assert got == [(2, 1), (3, 1)]
    again = snd.fan_out(requests, messages.unionByName(first.select(*messages.columns)), campaigns, customers)
    assert again.count() == 0


def test_ranks_do_not_depend_on_partitioning(spark):
    rows = [(0 if i % 3 else i % 5, i, (i * 7919) % 1000) for i in range(3000)]
    df = spark.createDataFrame(rows, "g bigint, id bigint, k bigint")
    for parts in (1, 3, 16):
        got = {r["id"]: r["rank"] for r in rank_within(df.repartition(parts), ["g"], ["k", "id"],
                                                       num_partitions=parts).collect()}
        by_group = {}
        for g, id_, k in sorted(rows, key=lambda r: (r[0], r[2], r[1])):
            by_group[g] = by_group.get(g, 0) + 1
            assert got[id_] == by_group[g]
    numbered = assign_new_ids(df, ["id"], F.lit(100))
    assert sorted(r["id"] for r in numbered.collect()) == list(range(101, 3101))


@pytest.mark.parametrize("text,expected", [
    ("2024-02-01T00:00:00Z", dt.datetime(2024, 2, 1)),
    ("2024-02-01T03:30:00+03:30", dt.datetime(2024, 2, 1)),
    ("2024-01-31T23:00:00.123456789-01:00", dt.datetime(2024, 2, 1, 0, 0, 0, 123456)),
    ("2024-02-30T00:00:00Z", None), ("2024-02-01 00:00:00Z", None), ("2024-02-01T24:00:00Z", None),
    ("2024-02-01T00:00:60Z", None), ("2024-02-01T00:00:00+24:00", None), ("", None), ("2024-02-01", None),
])
def test_rfc3339(spark, text, expected):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(parse_rfc3339_utc(F.col("t"))).first()[0] == expected


def test_due_checks_do_not_depend_on_the_session_zone(spark):
    rows = [campaign(1, status="scheduled", scheduled_at=AS_OF), campaign(2, status="scheduled", scheduled_at=AS_OF + dt.timedelta(seconds=1)),
            campaign(3, status="scheduled", scheduled_at=AS_OF - dt.timedelta(hours=5))]
    df = spark.createDataFrame(rows, CAMPAIGNS)
    try:
        for zone in ("UTC", "Asia/Kolkata", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            claimed, _ = cops.claim_due_campaigns(df, AS_OF)
            assert sorted(r["id"] for r in claimed.collect()) == [1, 3]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_overview_past_the_end_and_unknown_channel(spark):
    campaigns = spark.createDataFrame([campaign(i) for i in range(1, 4)], CAMPAIGNS)
    messages = spark.createDataFrame([message(1, 1, 1)], MESSAGES)
    assert cops.campaign_overview(campaigns, messages, None, None, 9, 100).count() == 0
    assert cops.campaign_overview(campaigns, messages, "email", None, 1, 5).count() == 0
    page = cops.campaign_overview(campaigns, messages, "all", "", 0, 2).orderBy("position").collect()
    assert [(r["id"], r["total"], r["page"], r["page_size"], r["total_count"], r["total_pages"]) for r in page] == [
        (3, 0, 1, 2, 3, 2), (2, 0, 1, 2, 3, 2)]


def test_results_do_not_depend_on_partitioning(spark):
    c = Catalog(spark, data_dir("odd"))
    messages, attempts, updates = c.table("outbound_messages"), c.table("delivery_attempts"), c.table("status_updates")

    def results(parts):
        m = messages.repartition(parts) if parts else messages
        a = attempts.repartition(parts) if parts else attempts
        u = updates.repartition(parts) if parts else updates
        return [
            sorted(rows_of_spark(mops.campaign_stats(m))),
            sorted(rows_of_spark(dv.resolve_attempts(a, m))),
            sorted(rows_of_spark(dv.apply_status_updates(u, m))),
            sorted(rows_of_spark(snd.pending_messages(m))),
        ]

    base = results(None)
    for parts in (1, 5, 23):
        assert results(parts) == base
