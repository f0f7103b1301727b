"""Streams equal their batch definitions, also when resumed from a checkpoint over new files."""

import os

import pyarrow.parquet as pq
import pytest
from herald.plans import reference_sql, streams
from tests.conftest import data_dir
from tests.oracle import assert_same_rows


def split_table(source: str, name: str, order: str, parts: int, target: str) -> list[str]:
    """Write a table as ``parts`` files in ``order`` and return their paths."""
    table = pq.read_table(os.path.join(source, f"{name}.parquet")).sort_by(order)
    n = table.num_rows
    paths = []
    for i in range(parts):
        chunk = table.slice(i * n // parts, (i + 1) * n // parts - i * n // parts)
        path = os.path.join(target, f"part-{i:03d}.parquet")
        pq.write_table(chunk, path)
        paths.append(path)
    return paths


def staged_run(job, tmp_path, source, name, order, path_arg):
    """Run ``job`` over the first two files, then again after the last file arrives."""
    feed = tmp_path / "feed"
    stage = tmp_path / "stage"
    feed.mkdir()
    stage.mkdir()
    files = split_table(source, name, order, 3, str(stage))
    out = str(tmp_path / "out")
    for f in files[:2]:
        os.rename(f, feed / os.path.basename(f))
    job(source, out, str(feed))
    os.rename(files[2], feed / os.path.basename(files[2]))
    return job(source, out, str(feed))


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_retry_state_resumes_and_matches(spark, tmp_path, size):
    source = data_dir(size)
    df = staged_run(
        lambda s, o, p: streams.stream_retry_state(spark, s, out_dir=o, attempts_path=p, max_files_per_trigger=1),
        tmp_path, source, "delivery_attempts", "attempt_seq", "attempts_path",
    )
    assert_same_rows(df, reference_sql("stream_retry_state"), source)


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_campaign_counters_resume_and_match(spark, tmp_path, size):
    source = data_dir(size)
    df = staged_run(
        lambda s, o, p: streams.stream_campaign_counters(spark, s, out_dir=o, updates_path=p, max_files_per_trigger=1),
        tmp_path, source, "status_updates", "seq", "updates_path",
    )
    assert_same_rows(df, reference_sql("stream_campaign_counters"), source)


def replay_file(source: str, name: str, target: str) -> None:
    """A later file that repeats every tenth row already delivered (made-up replays for the test)."""
    table = pq.read_table(os.path.join(source, f"{name}.parquet"))
    pq.write_table(table.take(list(range(0, table.num_rows, 10))), target)


@pytest.mark.parametrize("job,name,order,path_arg,sql", [
    (streams.stream_retry_state, "delivery_attempts", "attempt_seq", "attempts_path", "stream_retry_state"),
    (streams.stream_campaign_counters, "status_updates", "seq", "updates_path", "stream_campaign_counters"),
])
def test_replayed_rows_do_not_change_state(spark, tmp_path, job, name, order, path_arg, sql):
    source = data_dir("odd")
    feed = tmp_path / "feed"
    feed.mkdir()
    split_table(source, name, order, 2, str(feed))
    out = str(tmp_path / "out")
    job(spark, source, out_dir=out, max_files_per_trigger=1, **{path_arg: str(feed)})
    replay_file(source, name, str(feed / "part-999.parquet"))
    df = job(spark, source, out_dir=out, max_files_per_trigger=1, **{path_arg: str(feed)})
    assert_same_rows(df, reference_sql(sql), source)


@pytest.mark.parametrize("job,name,order,path_arg,sql", [
    (streams.stream_retry_state, "delivery_attempts", "attempt_seq", "attempts_path", "stream_retry_state"),
    (streams.stream_campaign_counters, "status_updates", "seq", "updates_path", "stream_campaign_counters"),
])
def test_batches_in_reverse_order_give_the_same_state(spark, tmp_path, job, name, order, path_arg, sql):
    source = data_dir("odd")
    feed = tmp_path / "feed"
    feed.mkdir()
    table = pq.read_table(os.path.join(source, f"{name}.parquet")).sort_by([(order, "descending")])
    n = table.num_rows
    for i in range(3):
        pq.write_table(table.slice(i * n // 3, (i + 1) * n // 3 - i * n // 3), str(feed / f"part-{i:03d}.parquet"))
    df = job(spark, source, out_dir=str(tmp_path / "out"), max_files_per_trigger=1, **{path_arg: str(feed)})
    assert_same_rows(df, reference_sql(sql), source)
