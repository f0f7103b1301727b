"""Keys and groups of nearly equal lines. All lines are made up for the tests."""

import random

import numpy as np
import pyarrow as pa
import pytest

from herald.llm import groups, lines
from herald.llm.groups import Forest


def changed(line, count, r):
    """``count`` words changed, left out or added."""
    line = list(line)
    for _ in range(count):
        place = r.randrange(len(line))
        kind = r.randrange(3)
        line[place : place + (kind != 2)] = [] if kind == 1 and len(line) > 5 else [r.randrange(1 << 16)]
    return line


def edits_between(a, b):
    """Edit distance by the plain recursion."""
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, old = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(row[-1] + 1, old[j] + 1, old[j - 1] + (x != y)))
    return row[-1]


def test_pairs_compared_together_match_the_plain_recursion():
    r = random.Random(8)
    texts = [[r.randrange(4) for _ in range(r.randint(1, 12))] for _ in range(300)]
    for size in (10, 30, 60, 150):
        for _ in range(15):
            texts.append([r.randrange(1 << 16) for _ in range(size)])
            texts.append(changed(texts[-1], r.randint(0, size // 3), r))
    known = lines.Lines(pa.array([np.array(t, np.uint16).tobytes() for t in texts], pa.binary()))
    a = np.array([*range(0, len(texts), 2), *(r.randrange(300) for _ in range(2000))])
    b = np.array([*range(1, len(texts), 2), *(r.randrange(300) for _ in range(2000))])
    distances = np.array([edits_between(texts[i], texts[j]) for i, j in zip(a, b)])
    for most in (0, 1, 3, 5, 12, 40):
        assert (known.similar(a, b, np.full(len(a), most)) == (distances <= most)).all()


def test_simhash_of_long_runs():
    r = np.random.default_rng(3)
    words = lines.mix(r.integers(0, 1 << 62, 3000).astype(np.uint64))
    weights = r.integers(1, 256, 3000).astype(np.uint8)
    starts = np.array([0, 1, 3, 260, 900])
    bits = np.unpackbits(words.view(np.uint8).reshape(-1, 8), axis=1).astype(int)
    for given in (None, weights):
        w = np.ones(3000, int) if given is None else given.astype(int)
        for a, b, found in zip(starts, [*starts[1:], 3000], lines.simhash(words, starts, given)):
            most = 2 * (bits[a:b] * w[a:b, None]).sum(axis=0) > w[a:b].sum()
            assert found == np.packbits(most).view(np.uint64)[0]


@pytest.mark.parametrize("size, edits", [(5, 1), (9, 1), (10, 2), (14, 2), (19, 3), (25, 5), (39, 6), (60, 12), (120, 20), (400, 60)])
def test_lines_with_changed_words_share_a_key(size, edits):
    r = random.Random(size)
    pairs = [(a, changed(a, edits, r)) for a in ([r.randrange(1 << 16) for _ in range(size)] for _ in range(400))]
    every = [np.array(x, np.uint16) for pair in pairs for x in pair]
    sizes = np.array([len(x) for x in every])
    keys, owners = lines.block_keys(np.concatenate(every), np.cumsum(sizes) - sizes, sizes)
    found = [set() for _ in every]
    for key, owner in zip(keys.tolist(), owners.tolist()):
        found[owner].add(key)
    assert max(map(len, found)) <= 2 * lines.KEYS + 8
    assert np.mean([bool(found[k] & found[k + 1]) for k in range(0, len(every), 2)]) > 0.95


@pytest.mark.parametrize("size, edits", [(8, 1), (20, 4), (40, 8), (100, 20)])
def test_lines_with_changed_words_stay_likely(size, edits):
    """Under a key of its own and under one that 3,000 other lines share."""
    r = random.Random(size)
    pairs = [(a, changed(a, edits, r)) for a in ([r.randrange(1 << 16) for _ in range(size)] for _ in range(1500))]
    every = [np.array(x, np.uint16) for pair in pairs for x in pair]
    starts = np.cumsum([0] + [len(x) for x in every])[:-1]
    whole = lines.simhash(lines.mix(np.concatenate(every).astype(np.uint64)), starts)
    alone = np.concatenate([rows for _, rows in lines.likely_members(np.repeat(np.arange(1500, dtype=np.uint64), 2), whole, 200)])
    assert len(alone) > 0.95 * len(every)
    found = {}
    for keys, rows in lines.likely_members(np.zeros(len(every), np.uint64), whole, 200):
        for key, row in zip(keys.tolist(), rows.tolist()):
            found.setdefault(row, set()).add(key)
    assert all(found.get(k, set()) & found.get(k + 1, set()) for k in range(0, len(every), 2))


def test_similar_lines_share_a_rare_word():
    """Whatever the words are, also where lines repeat them."""
    r = random.Random(5)
    weights = np.array([r.randrange(1, 101) for _ in range(1 << 16)], np.uint8)
    pairs = []
    for k in range(3000):
        a = [r.randrange(12 if k % 2 else 1 << 16) for _ in range(r.randint(5, 60))]
        b = changed(a, len(a) // 5, r)
        if edits_between(a, b) <= max(len(a), len(b)) // 5:
            pairs.append((a, b))
    every = [np.array(x, np.uint16) for pair in pairs for x in pair]
    found = [set() for _ in every]
    for word, line in zip(*(x.tolist() for x in lines.rare_words(np.concatenate(every), np.array([len(x) for x in every]), weights, 80))):
        found[line].add(word)
    assert len(pairs) > 2000 and all(found[k] & found[k + 1] for k in range(0, len(every), 2))
    assert all(len(words) == len(line) // 5 + 1 for words, line in zip(found, every))


def test_pairs_under_a_crowded_key_are_all_found():
    """One key for all lines, each with a partner that has a fifth of its words changed."""
    r = random.Random(6)
    texts = []
    for size in [r.randint(5, 90) for _ in range(1000)]:
        line = [r.randrange(1 << 16) for _ in range(size)]
        texts += [line, [r.randrange(1 << 16) if k % 5 == 4 else w for k, w in enumerate(line)]]
    members = pa.RecordBatch.from_pydict({
        "bucket": np.full(len(texts), 7), "item": np.arange(len(texts)), "codes": pa.array([np.array(t, np.uint16).tobytes() for t in texts], pa.binary())})
    split = pa.Table.from_batches(lines._split(np.ones(1 << 16, np.uint8), 80)(iter([members]))).sort_by([("bucket", "ascending"), ("item", "ascending")])
    met = pa.Table.from_batches(lines._sift(200)(iter(split.to_batches(max_chunksize=1000))))
    found = [set() for _ in texts]
    for key, item in zip(met["bucket"].to_pylist(), met["item"].to_pylist()):
        found[item].add(key)
    assert all(found[k] & found[k + 1] for k in range(0, len(texts), 2))


@pytest.mark.parametrize("crowd", [200, 3])
def test_groups_match_all_pairs(spark, monkeypatch, crowd):
    """Variants of a few lines, among many that share a common phrase. With a small crowd, lines must also agree in a part of their SimHash."""
    monkeypatch.setattr(lines, "CROWD", crowd)
    r = random.Random(4)
    words = ["w" + "".join(r.choice("abcdefghij") for _ in range(6)) for _ in range(3000)]
    texts = [["one", "of", "the", "most"] + r.sample(words, r.randint(8, 40)) for _ in range(90)]
    texts += [[r.choice(words) if r.random() < 0.04 else w for w in texts[k]] for k in range(40) for _ in range(2)]
    forest = Forest()
    for i, a in enumerate(texts):
        for j in range(i):
            b, most = texts[j], max(len(a), len(texts[j])) // 5
            if abs(len(a) - len(b)) <= most and edits_between(a, b) <= most:
                forest.join(i, j)
    rows = spark.createDataFrame([(k, " ".join(t)) for k, t in enumerate(texts)], "doc_id bigint, text string")
    kept = {x["doc_id"] for x in lines.dedup_lines(rows).collect() if x["text"]}
    assert kept == {k for k in range(len(texts)) if forest.root(k) == k} and len(kept) < 110


def test_lines_that_share_frequent_words_rarely_share_a_key():
    r = np.random.default_rng(9)
    weights = np.full(1 << 16, 50, np.uint8)
    weights[:20] = 1
    every = np.where(r.random((3000, 24)) < 0.5, r.integers(0, 20, (3000, 24)), r.integers(20, 1 << 16, (3000, 24))).astype(np.uint16)
    keys, _ = lines.block_keys(every.reshape(-1), np.arange(3000) * 24, np.full(3000, 24), weights)
    assert len(keys) - len(np.unique(keys)) < 30


def test_groups_that_meet_in_many_buckets(spark, monkeypatch):
    """Numbers are linked if they differ by one. Small limits make every way of comparing buckets take place."""
    for name, value in (("BLOCK", 6), ("FULL", 8), ("FEW", 4), ("PAIRS", 5)):
        monkeypatch.setattr(groups, name, value)
    r = random.Random(3)
    buckets = [r.sample(range(60), r.randint(2, 30)) for _ in range(25)] + [[*range(k, k + 12), *range(40, 50)] for k in range(6)]
    forest = Forest()
    for bucket in buckets:
        for x in bucket:
            if x + 1 in bucket:
                forest.join(x, x + 1)
    members = spark.createDataFrame([(k * 7919, x) for k, bucket in enumerate(buckets) for x in bucket], "bucket bigint, item bigint")

    def prepare(table):
        items = table["item"].to_numpy()
        return lambda a, b: np.abs(items[a] - items[b]) == 1

    found = groups.link_groups(members, lambda items: items, pairs=prepare).collect()
    assert {x["item"]: x["root"] for x in found} == {x: forest.root(x) for x in range(60) if forest.root(x) != x}
