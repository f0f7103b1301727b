"""Jobs that write new table versions: what they write, and what a re-run on it does."""

import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from herald.__main__ import main
from herald.operators import campaigns as cops
from herald.operators import sending as snd
from herald.plans import quality, reference_sql, sending, updates
from herald.sources.schemas import CUSTOMERS
from herald.sources.tables import Catalog, read_typed
from tests.conftest import TABLE_NAMES, data_dir
from tests.oracle import assert_same_rows, duck


def test_typed_load_copies_every_table(spark, out_dir):
    source = data_dir("odd")
    counts = {r["table_name"]: r["row_count"] for r in quality.typed_table_load(spark, source, out_dir=out_dir).collect()}
    con = duck(source)
    assert counts == {t: con.sql(f"SELECT count(*) FROM {t}").fetchall()[0][0] for t in TABLE_NAMES}
    copy = spark.read.parquet(os.path.join(out_dir, "customers"))
    original = Catalog(spark, source).table("customers")
    assert copy.exceptAll(original).count() == 0 and original.exceptAll(copy).count() == 0


def test_typed_read_fails_on_a_type_mismatch(spark, tmp_path):
    path = str(tmp_path / "customers.parquet")
    pq.write_table(pa.table({"id": ["not a number"], "phone": ["+1"], "firstname": ["a"], "lastname": ["b"],
                             "location": [None], "prefered_product": [None],
                             "created_at": pa.array([0], pa.timestamp("us"))}), path)
    with pytest.raises(Exception):
        read_typed(spark, path, CUSTOMERS).collect()


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_claim_then_claim_again_finds_nothing(spark, size, tmp_path):
    source = data_dir(size)
    first = str(tmp_path / "first")
    claimed = sending.claim_due_campaigns(spark, source, out_dir=first).count()
    assert claimed > 0
    catalog = Catalog(spark, source).with_version("campaigns", [os.path.join(first, "campaigns")])
    again, _ = cops.claim_due_campaigns(catalog.table("campaigns"), sending.AS_OF)
    assert again.count() == 0


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_release_writes_the_queue_and_a_rerun_releases_nothing(spark, size, tmp_path):
    source = data_dir(size)
    first = str(tmp_path / "first")
    released = sending.release_due_messages(spark, source, out_dir=first)
    queue = spark.read.text(os.path.join(first, "queue"))
    assert sorted(r[0] for r in queue.collect()) == sorted(r["value"] for r in released.collect())
    next_catalog = Catalog(spark, source).with_version("campaigns", [os.path.join(first, "campaigns")])
    again = snd.release_due_messages(next_catalog.table("campaigns"), next_catalog.table("outbound_messages"), sending.AS_OF)
    assert again.count() == 0


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_send_campaigns_rerun_adds_nothing(spark, size, tmp_path):
    source = data_dir(size)
    first = str(tmp_path / "first")
    report = sending.send_campaigns(spark, source, out_dir=first)
    added = spark.read.parquet(os.path.join(first, "outbound_messages"))
    assert report.agg(F.sum("messages_queued")).first()[0] == added.count()
    max_before = duck(source).sql("SELECT max(id) FROM outbound_messages").fetchall()[0][0]
    assert added.agg(F.min("id")).first()[0] > max_before
    assert added.select("id").distinct().count() == added.count()
    immediate = report.where("status = 'sending'").select("request_id")
    queued = spark.read.text(os.path.join(first, "queue")).count()
    assert queued == added.join(immediate, "request_id", "left_semi").count()
    catalog = (Catalog(spark, source)
               .appended("outbound_messages", os.path.join(first, "outbound_messages"))
               .with_version("campaigns", [os.path.join(first, "campaigns")]))
    again, new_rows, _ = snd.send_campaigns(catalog.table("send_requests"), catalog.table("campaigns"),
                                        catalog.table("customers"), catalog.table("outbound_messages"), sending.AS_OF)
    assert new_rows.count() == 0


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_fan_out_rerun_on_the_appended_table_adds_nothing(spark, size, tmp_path):
    source = data_dir(size)
    first = str(tmp_path / "first")
    added = sending.fan_out(spark, source, out_dir=first).count()
    assert added > 0
    catalog = Catalog(spark, source).appended("outbound_messages", os.path.join(first, "outbound_messages"))
    again = snd.fan_out(catalog.table("send_requests"), catalog.table("outbound_messages"), catalog.table("campaigns"),
                    catalog.table("customers"))
    assert again.count() == 0


def test_delete_cascade_leaves_no_orphans(spark, tmp_path):
    source = data_dir("odd")
    out = str(tmp_path / "out")
    deleted = updates.delete_customers(spark, source, out_dir=out)
    gone = deleted.where("kind = 'customer'").select("id")
    customers = spark.read.parquet(os.path.join(out, "customers"))
    messages = spark.read.parquet(os.path.join(out, "outbound_messages"))
    jobs = spark.read.parquet(os.path.join(out, "send_jobs"))
    assert customers.join(gone, "id", "left_semi").count() == 0
    assert messages.join(gone.withColumnRenamed("id", "customer_id"), "customer_id", "left_semi").count() == 0
    dead_messages = deleted.where("kind = 'message'").select(F.col("id").alias("outbound_message_id"))
    assert jobs.join(dead_messages, "outbound_message_id", "left_semi").count() == 0
    original = Catalog(spark, source)
    assert customers.count() + gone.count() == original.table("customers").count()


@pytest.mark.parametrize("job,table", [(quality.clean_customers, "customers"), (quality.clean_messages, "outbound_messages")])
def test_clean_split_covers_the_input(spark, tmp_path, job, table):
    source = data_dir("odd")
    out = str(tmp_path / "out")
    report = job(spark, source, out_dir=out)
    kept = spark.read.parquet(quality.clean_table_path(out, table))
    quarantine = spark.read.parquet(quality.quarantine_path(out, table))
    distinct_input = Catalog(spark, source).table(table).distinct().count()
    assert kept.count() + quarantine.count() == distinct_input == report.count()
    assert kept.select("id").distinct().count() == kept.count()
    assert kept.where("reason IS NOT NULL").count() == 0 and quarantine.where("reason IS NULL").count() == 0


def test_command_line_runs_a_job(spark, tmp_path):
    out = str(tmp_path / "cli")
    main(["campaign_overview", data_dir("sf0.001"), "--out", out, "--param", "page_size=3", "--param", "channel=null"])
    rows = spark.read.parquet(os.path.join(out, "result")).collect()
    assert len(rows) == 3 and {r["page_size"] for r in rows} == {3}


def test_typed_load_matches_sql(spark, out_dir):
    source = data_dir("sf0.01")
    assert_same_rows(quality.typed_table_load(spark, source, out_dir=out_dir), reference_sql("typed_table_load"), source)
