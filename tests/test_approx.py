"""The approximate reports stay inside their promised error bounds."""

import math

import pytest

from herald.plans import reports
from tests.conftest import data_dir
from tests.oracle import duck


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1", "odd"])
def test_reach_within_two_percent(spark, size):
    source = data_dir(size)
    exact = dict(duck(source).sql(
        """SELECT k.channel, count(DISTINCT m.customer_id) FROM outbound_messages m JOIN campaigns k ON k.id = m.campaign_id
           WHERE m.status = 'sent' GROUP BY 1""").fetchall())
    got = {r["channel"]: r["reach"] for r in reports.approx_reach_by_channel(spark, source).collect()}
    assert set(got) == set(exact)
    for channel, n in exact.items():
        assert abs(got[channel] - n) <= 0.02 * n


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1", "odd"])
def test_latency_percentiles_within_one_percent_of_rank(spark, size):
    source = data_dir(size)
    rows = duck(source).sql(
        """WITH m AS (SELECT DISTINCT id, campaign_id, status, sent_at, created_at FROM outbound_messages)
           SELECT k.channel, epoch_us(m.sent_at) - epoch_us(m.created_at) FROM m JOIN campaigns k ON k.id = m.campaign_id
           WHERE m.status = 'sent' AND m.sent_at IS NOT NULL AND m.sent_at >= m.created_at""").fetchall()
    by_channel = {}
    for channel, us in rows:
        by_channel.setdefault(channel, []).append(us / 1e6)
    got = {r["channel"]: r for r in reports.approx_delivery_latency(spark, source).collect()}
    assert set(got) == set(by_channel)
    for channel, values in by_channel.items():
        values.sort()
        n = len(values)
        assert got[channel]["n"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if abs(v - got[channel][col]) < 1e-6]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n
