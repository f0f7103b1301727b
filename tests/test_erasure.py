"""Erasing deleted customers from the logs. All people and phones in hand-built rows are made up."""

import os

import pytest

from herald.operators import erasure as er
from herald.plans import updates
from herald.sources.tables import Catalog
from tests.conftest import data_dir
from tests.oracle import duck


def test_which_requests_are_erased(spark):
    customers = spark.sql("select * from values (1L, '+999 111'), (2L, '+999 222'), (3L, 'none') as t(id, phone)")
    patches = spark.sql("""select seq, op, id, phone, firstname, string(null) lastname, string(null) location, string(null) prefered_product,
        to_timestamp_ntz(changed_at) changed_at from values
        (1L, 'patch', 1L, '999-333', null, '2024-01-01'), (2L, 'delete', 1L, null, null, '2024-01-05'), (3L, 'patch', 2L, null, 'Ann', '2024-01-02'),
        (4L, 'DELETE', 2L, null, null, '2024-01-03'), (5L, 'delete', 1L, null, null, '2024-01-09'), (6L, 'delete', 3L, null, null, '2024-01-09'),
        (7L, 'patch', 1L, null, 'Bea', '2024-02-01'), (8L, 'delete', 77L, null, 'Cem', '2024-01-01') as t(seq, op, id, phone, firstname, changed_at)""")
    intake = spark.sql("""select intake_id, to_timestamp_ntz(received_at) received_at, kind, body from values
        (1L, '2023-01-01', 'customer', '{"phone": "(999) 111"}'), (1L, '2023-01-01', 'customer', '{"phone": "(999) 111"}'),
        (2L, '2024-01-09', 'customer', '{"PHONE": "+999333", "firstname": "x"}'), (3L, '2024-01-10', 'customer', '{"phone": "999111"}'),
        (4L, '2023-01-01', 'customer', '{"phone": "999222"}'), (5L, '2023-01-01', 'customer', '{"phone": "999111"'),
        (6L, '2023-01-01', 'customer', '{"phone": "none"}'), (7L, '2023-01-01', 'campaign', '{"phone": "999111"}')
        as t(intake_id, received_at, kind, body)""")
    deleted = er.deletions(patches)
    changes, kept = er.erase_patches(patches, deleted)
    assert sorted(r["seq"] for r in changes.collect()) == [1, 7, 8]
    assert {r["seq"]: (r["op"], r["phone"], r["firstname"]) for r in kept.collect() if r["seq"] in (1, 3, 7)} == {
        1: ("patch", None, None), 3: ("patch", None, "Ann"), 7: ("patch", None, None)}
    judged = er.judge_intake(intake, er.phones_to_erase(customers, patches, deleted))
    assert sorted((r["intake_id"], r["malformed"]) for r in judged.collect()) == [(1, False), (2, False), (5, True)]
    bodies = sorted((r["intake_id"], r["body"]) for r in er.erase_intake(intake, judged.where("not malformed")).collect())
    assert bodies[:3] == [(1, "{}"), (1, "{}"), (2, "{}")] and bodies[3:] == sorted((r["intake_id"], r["body"]) for r in intake.where("intake_id > 2").collect())


@pytest.mark.parametrize("size", ["sf0.1", "odd"])
def test_logs_are_clean_afterwards(spark, size, tmp_path):
    source, first = data_dir(size), str(tmp_path / "first")
    erased = [tuple(r) for r in updates.erase_deleted_customers(spark, source, out_dir=first).collect()]
    assert len(erased) == len(set(erased)) and (erased or size == "odd")  # the small tables hold nothing to erase
    expected = duck(source).sql("""select seq from customer_patches where id in (select id from customer_patches where op = 'delete')
        and coalesce(phone, firstname, lastname, location, prefered_product) is not null""").fetchall()
    assert sorted(i for s, i in erased if s == "customer_patches") == sorted(r[0] for r in expected)

    before, after = Catalog(spark, source), Catalog(spark, source)
    for name, key in (("customer_patches", "seq"), ("intake_records", "intake_id")):
        after = after.with_version(name, [os.path.join(first, name)])
        assert after.table(name).count() == before.table(name).count()
        changed = before.table(name).exceptAll(after.table(name)).select(key).distinct().collect()
        assert {r[0] for r in changed} == {i for s, i in erased if s == name}

    patches = after.table("customer_patches")
    deleted = er.deletions(patches)
    assert er.erase_patches(patches, deleted)[0].isEmpty()
    again = er.judge_intake(after.table("intake_records"), er.phones_to_erase(before.table("customers"), patches, deleted))
    assert again.where("not malformed").isEmpty()
    review = {r["intake_id"] for r in spark.read.parquet(os.path.join(first, "review")).collect()}
    assert review == {r["intake_id"] for r in again.collect()}
