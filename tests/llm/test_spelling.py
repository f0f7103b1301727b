"""Spelling variants against all pairs. All words are made up for the tests."""

import random
from collections import Counter

import pytest

from herald.llm import spelling


def one_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1 :] == a for k in range(len(b)))


def expected(counts):
    near = {w: [x for x in counts if one_apart(w, x)] for w in counts}
    best = {w: min(x, key=lambda y: (-counts[y], y)) for w, x in near.items() if x}
    form = {w: f for w, f in best.items() if counts[f] >= 10 * counts[w]}
    rows = set()
    for word, n in counts.items():
        root = word
        while root in form:
            root = form[root]
        rows.add((word, form.get(word), root, n, len(near[word]), counts[form[word]] if word in form else None))
    return rows


@pytest.mark.parametrize("block", [30_000, 7])
def test_variants_match_all_pairs(spark, monkeypatch, block):
    """With small blocks, groups are dealt to several indexes."""
    monkeypatch.setattr(spelling, "BLOCK", block)
    r = random.Random(3)
    words = {"".join(r.choice("abé") for _ in range(r.randint(7, 10))) for _ in range(250)} | {"z" * 7, "z" * 8, "z" * 9, "y" * 700, "y" * 699 + "x"}
    counts = Counter({w: r.choice([2, 3, 25, 300]) for w in sorted(words)})
    texts = [(" ".join([w.upper() if k % 2 and w.isascii() else w] * n) + "-short", k) for k, (w, n) in enumerate(counts.items())]
    texts += [(None, 0), ("", 0), ("onlyonce", 0), ("12 漢字", 0)]
    found = spelling.spelling_variants(spark.createDataFrame(texts, "text string, n int"))
    assert {tuple(x) for x in found.collect()} == expected(counts)


def test_no_words(spark):
    assert spelling.spelling_variants(spark.createDataFrame([(None,)], "text string")).collect() == []


def test_a_ratio_that_could_lead_in_circles_is_refused(spark):
    with pytest.raises(ValueError):
        spelling.spelling_variants(spark.createDataFrame([("a",)], "text string"), ratio=1)
