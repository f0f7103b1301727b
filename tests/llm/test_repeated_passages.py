"""Repeated passages against a comparison of all strings. All texts are made up for the tests."""

import random
import re
from collections import Counter

import pytest

from herald.llm import repeated_passages

LENGTH = 256


def expected(texts):
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i : i + LENGTH] for d in data for i in range(len(d) - LENGTH + 1))
    rows = []
    for d in data:
        gone = bytearray(len(d))
        for i in range(len(d) - LENGTH + 1):
            if seen[d[i : i + LENGTH]] > 1:
                gone[i : i + LENGTH] = b"\1" * LENGTH
        rows.append((len(d), sum(gone), len(re.findall(b"\1+", gone)), bytes(b for b, g in zip(d, gone) if not g)))
    return rows


@pytest.mark.parametrize("crowd, piece", [(5_000, 1 << 20), (2, 300)])
def test_removal_matches_all_strings(spark, monkeypatch, crowd, piece):
    """With a small crowd, single suffixes are compared; small pieces cut texts at places of no meaning."""
    monkeypatch.setattr(repeated_passages, "PIECE", piece)
    r = random.Random(7)
    text = lambda n: "".join(r.choice("abcdefgh é漢") for _ in range(n))
    shared, other = text(330), text(500)
    texts = [text(r.randint(0, 300)) + shared[r.randint(0, 60) :] + text(r.randint(0, 300)) for _ in range(12)]
    texts += [other, other, text(200) + other[40:], other[:300] + other[:300], "a" * 900, "ab" * 400, "b" + "a" * 255, "a" * 256, None, "", "short",
              shared[:100] + text(50) + shared[100:], text(3000), other[:255], LENGTH * "x"]
    rows = spark.createDataFrame([(k % 25, t, 1, "x") for k, t in enumerate(texts)], "doc_id bigint, text string, start int, token string")
    found = repeated_passages.without_repeated_passages(rows, LENGTH, crowd).collect()
    got = Counter((x["doc_id"], x["n_bytes"], x["n_removed"], x["n_spans"], bytes(x["kept"])) for x in found)
    assert got == Counter((k % 25, *row) for k, row in enumerate(expected(texts)))


def test_no_documents_and_no_id(spark):
    rows = spark.createDataFrame([(None, "q" * 300)], "doc_id bigint, text string")
    assert repeated_passages.without_repeated_passages(rows.limit(0)).collect() == []
    assert [tuple(x)[:4] for x in repeated_passages.without_repeated_passages(rows, LENGTH).collect()] == [(None, 300, 300, 1)]
