"""The ledger of token counts when runs stop halfway. All counts are made up for the tests."""

import pytest

from herald.llm import token_counts
from herald.llm.token_counts import commit, totals

CHANGES = "source string, lang string, tokenizer string, op string, tokens bigint, previous_tokens bigint"


def batch(spark, tokens):
    return spark.createDataFrame([("web", "en", "t", "insert", tokens, None)], CHANGES)


def counted(spark, ledger):
    return [(r["documents"], r["tokens"]) for r in totals(spark, ledger).collect()]


def test_a_batch_whose_commit_stopped_counts_once(spark, out_dir, monkeypatch):
    """The first run stops with a commit file that is created but not yet filled."""
    ledger, publish = f"{out_dir}/ledger", token_counts._publish

    def stop(spark, path, text):
        target, files = token_counts._file(spark, f"{path.rpartition('/')[0]}/.unfinished")
        files.create(target, False).close()
        raise RuntimeError("stopped")

    monkeypatch.setattr(token_counts, "_publish", stop)
    with pytest.raises(RuntimeError):
        commit(batch(spark, 5), ledger, 0)
    assert counted(spark, ledger) == []
    monkeypatch.setattr(token_counts, "_publish", publish)
    assert commit(batch(spark, 5), ledger, 0) and not commit(batch(spark, 5), ledger, 0)
    assert counted(spark, ledger) == [(1, 5)]


def test_merged_batches_count_once(spark, out_dir):
    ledger = f"{out_dir}/ledger"
    for number in range(6):
        assert commit(batch(spark, 10**number), ledger, number, merge_at=3)
    assert not commit(batch(spark, 1), ledger, 0, merge_at=3)
    assert counted(spark, ledger) == [(6, 111_111)]
    assert len(token_counts._parts(spark, ledger)[0]) < 3
