"""A draw of documents that resemble target texts, by the hashed runs of their words.

Each document weighs as much as its word runs are commoner in the target than in
the corpus; Gumbel noise turns the weights into a draw without replacement. Much
of a corpus is the same lines again and again, so texts are cut at line ends and
each distinct line is taken apart once: the corpus counts are its runs times its
occurrences, and a document's weight is the sum of its lines' weights. Runs that
go over a line end belong to no line and are added from the whole texts.
"""

from __future__ import annotations

import math
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from herald.functions.ranking import rank_within
from herald.sources.tables import pin

#: What stands between words: ASCII other than letters and digits.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
LINE = ("line_a", "line_b")


def _text() -> Column:
    return F.translate(F.coalesce("text", F.lit("")), ascii_uppercase, ascii_lowercase)


def _words(text: Column) -> Column:
    return F.filter(F.split(text, SEPARATORS), lambda w: w != "")


def _bucket(run: Column, buckets: int) -> Column:
    return F.crc32(run.cast("binary")) % buckets


def _runs(words: Column, width: int, buckets: int) -> Column:
    """The buckets of all runs of 1 to ``width`` words, repeats included."""
    found = [F.transform(words, lambda w: _bucket(w, buckets))]
    for n in range(2, width + 1):
        starts = F.filter(F.transform(words, lambda w, i: i + 1), lambda i: i + (n - 1) <= F.size(words))
        found.append(F.transform(starts, lambda i: _bucket(F.array_join(F.slice(words, i, n), " "), buckets)))
    return F.concat(*found)


def _crossing_runs(text: Column, width: int, buckets: int) -> Column:
    """The buckets of the runs of up to ``width`` words that begin in one line and end in another."""
    placed = F.flatten(F.transform(F.split(text, "\n"), lambda line, k: F.transform(
        _words(line), lambda w: F.struct(w.alias("word"), k.alias("line")))))
    found = []
    for n in range(2, width + 1):
        parts = F.transform(placed, lambda w, i: F.slice(placed, i + 1, n))
        over = F.filter(parts, lambda p: (F.size(p) == n) & (F.get(p, F.lit(0))["line"] != F.get(p, F.lit(n - 1))["line"]))
        found.append(F.transform(over, lambda p: _bucket(F.array_join(p["word"], " "), buckets)))
    return F.concat(*found)


def _keyed(line: Column) -> list[Column]:
    """Two independent hashes that stand for a line where its text isn't needed."""
    return [F.xxhash64(line).alias("line_a"), F.xxhash64(F.lit("line"), line).alias("line_b")]


def distinct_lines(documents: DataFrame, width: int, buckets: int) -> DataFrame:
    """``line_a, line_b, times, n_words, runs`` for each distinct line that has words."""
    lines = documents.select(F.explode(F.split(_text(), "\n")).alias("line")).groupBy("line").agg(F.count(F.lit(1)).alias("times"))
    words = lines.withColumn("words", _words(F.col("line"))).filter(F.size("words") > 0)
    return pin(words.select(*_keyed(F.col("line")), "times", F.size("words").alias("n_words"),
                            _runs(F.col("words"), width, buckets).cast("array<int>").alias("runs")), "lines")


def run_counts(documents: DataFrame, lines: DataFrame, width: int, buckets: int) -> DataFrame:
    """``bucket, n``: how often runs of each bucket occur in all texts."""
    found = lines.select(F.explode("runs").alias("bucket"), "times")
    if width > 1:
        crossing = documents.select(F.explode(_crossing_runs(_text(), width, buckets).cast("array<int>")).alias("bucket"))
        found = found.unionAll(crossing.withColumn("times", F.lit(1).cast("bigint")))
    return found.groupBy("bucket").agg(F.sum("times").alias("n"))


def gains(corpus: DataFrame, target: DataFrame, buckets: int) -> Column:
    """An array with each bucket's log ratio of target to corpus in thousandths, smoothed by one."""
    s, t = (dict(counts.collect()) for counts in (corpus, target))  # at most ``buckets`` rows each
    all_s, all_t = sum(s.values()) + buckets, sum(t.values()) + buckets
    found = [math.floor(1000 * math.log((t.get(b, 0) + 1) * all_s / ((s.get(b, 0) + 1) * all_t))) for b in range(buckets)]
    return F.split(F.lit(",".join(map(str, found))), ",").cast("array<bigint>")


def draw_like_target(documents: DataFrame, target: DataFrame, percent: int = 10, width: int = 1, buckets: int = 10_000,
                     least_words: int = 20, seed: str = "2024") -> DataFrame:
    """``doc_id, n_features, weight, score, rank`` for every document; ``rank`` counts the drawn ones from 1.

    Both tables need ``text``, ``documents`` also ``doc_id``. Runs of 1 to ``width`` words
    are the features. ``percent`` hundredths of the documents with at least ``least_words`` words are drawn, by the highest
    ``score``, a tie by the smaller id. Weights and scores are whole thousandths. Null and empty
    texts weigh 0 and are never drawn. Rows that share an id are one document whose
    texts follow each other; rows without an id count in the corpus but aren't returned.
    """
    lines = distinct_lines(documents, width, buckets)
    wanted = distinct_lines(target, width, buckets)
    table = gains(run_counts(documents, lines, width, buckets), run_counts(target, wanted, width, buckets), buckets)
    weigh = lambda runs: F.aggregate(runs, F.lit(0).cast("bigint"), lambda a, b: a + F.get(table, b))
    weighed = lines.select(*LINE, "n_words", F.size("runs").alias("n_features"), weigh(F.col("runs")).alias("weight"))

    named = documents.filter("doc_id is not null").select("doc_id", _text().alias("text"))
    # Lines without words weigh nothing, so only a document's others look up their weights.
    held = named.select("doc_id", F.explode(F.split("text", "\n")).alias("line")).filter(F.col("line").rlike(r"[0-9a-z\x{80}-\x{10FFFF}]"))
    parts = held.select("doc_id", *_keyed(F.col("line"))).join(weighed, list(LINE)).drop(*LINE)
    parts = parts.unionAll(named.select("doc_id", *(F.lit(0).cast(kind) for kind in ("int", "int", "bigint"))))
    if width > 1:
        runs = _crossing_runs(F.col("text"), width, buckets).cast("array<int>")
        parts = parts.unionAll(named.select("doc_id", runs.alias("runs")).select("doc_id", F.lit(0), F.size("runs"), weigh(F.col("runs"))))
    totals = parts.groupBy("doc_id").agg(*(F.sum(c).alias(c) for c in ("n_words", "n_features", "weight")))

    drawn_by = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256), 1, 8), 16, 10).cast("bigint")
    noise = F.floor(-1000 * F.log(-F.log((drawn_by + F.lit(0.5)) / F.lit(4294967296.0))))
    scored = totals.withColumn("score", F.col("weight") + noise).withColumn("long", F.col("n_words") >= least_words)
    ranked = rank_within(scored, ["long"], [F.col("score").desc(), F.col("doc_id").asc()], rank_col="place")
    count = percent * ranked.filter("long").count() // 100
    return ranked.select("doc_id", "n_features", "weight", "score", F.when(F.col("long") & (F.col("place") <= count), F.col("place")).alias("rank"))
