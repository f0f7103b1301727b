"""The draw of documents like a target, against a plain version. All texts are made up for the tests."""

import hashlib
import math
import re
import zlib
from collections import Counter
from string import ascii_lowercase, ascii_uppercase

import pytest

from herald.llm.target_sampling import draw_like_target

FOLD = str.maketrans(ascii_uppercase, ascii_lowercase)


def runs(text, width, buckets):
    words = re.findall("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(FOLD))
    return len(words), [zlib.crc32(" ".join(words[i : i + n]).encode()) % buckets for n in range(1, width + 1) for i in range(len(words) - n + 1)]


def expected(texts, target, percent, width, buckets, least_words):
    found = {i: runs(t, width, buckets) for i, t in texts}
    s, t = Counter(b for _, f in found.values() for b in f), Counter(b for x in target for b in runs(x, width, buckets)[1])
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (s.total() + buckets) / ((s[b] + 1) * (t.total() + buckets))))
    rows = {}
    for i, (_, f) in found.items():
        h = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        weight = sum(map(gain, f))
        rows[i] = [len(f), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None]
    long = sorted((i for i in found if found[i][0] >= least_words), key=lambda i: (-rows[i][2], i))
    for rank, i in enumerate(long[: percent * len(long) // 100], 1):
        rows[i][3] = rank
    return {i: tuple(r) for i, r in rows.items()}


@pytest.mark.parametrize("width", [1, 3])
def test_draw_matches_a_plain_version(spark, width):
    texts = [(k, f"Common footer, page 1\n\nword{k % 7} Été {k}\none\ntwo\n{'tail ' * (k % 5)}Common footer, page 1") for k in range(40)]
    texts += [(100, None), (101, ""), (102, " \n.\n"), (103, "漢字 " * 500 + "\x7fx"), (104, "\n".join("abc" * 300))]
    target = ["Common word1 été", None, "two tail tail"]
    rows = spark.createDataFrame([(i, t, "x", 1) for i, t in texts], "doc_id bigint, text string, line string, n_words int")
    found = draw_like_target(rows, spark.createDataFrame([(t,) for t in target], "text string"), 30, width, 500, 5)
    assert {r[0]: tuple(r[1:]) for r in found.collect()} == expected(texts, target, 30, width, 500, 5)


def test_rows_without_id_and_repeated_ids(spark):
    rows = spark.createDataFrame([(1, "a b c"), (1, "d"), (None, "a b c")], "doc_id bigint, text string")
    found = draw_like_target(rows, rows.select("text").limit(0), 100, least_words=1).collect()
    assert [(r["doc_id"], r["n_features"], r["rank"]) for r in found] == [(1, 4, 1)]
    assert draw_like_target(rows.limit(0), rows).collect() == []
