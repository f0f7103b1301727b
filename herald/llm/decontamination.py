"""Training documents that contain benchmark passages, also edited ones.

Three-word sequences of the benchmark are looked for in all documents. Where one
stands, the words around it are aligned with the benchmark item (Smith-Waterman,
by words), and the alignment's score tells how much of the item the document
repeats. A score is at most the number of the item's words that stand there at
all, so places with too few of them, such as a common phrase, are not aligned.
Each document is judged by itself: how many others repeat an item doesn't matter.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from herald.llm.words import PUNCTUATION, mix, word_chunks

WIDTH = 3
#: Benchmark words that are held in memory and sent to the tasks at once; larger benchmarks take several passes.
BLOCK_WORDS = 5_000_000
_STEP = np.uint64(0xD6E8FEB86659FD93)


def sequences(hashes: np.ndarray, width: int = WIDTH) -> np.ndarray:
    """A hash for the ``width`` words from each word on."""
    count = max(0, len(hashes) - width + 1)
    joined = np.zeros(count, np.uint64)
    for k in range(width):
        joined = joined * _STEP + hashes[k : k + count]
    return mix(joined)


def align(item: np.ndarray, text: np.ndarray) -> int:
    """Best local alignment: equal words count 1, unequal, left-out and added words -1."""
    place = np.arange(len(text) + 1)
    row, best = np.zeros(len(text) + 1, np.int64), 0
    for word in item:
        new = np.zeros_like(row)
        new[1:] = np.maximum(row[:-1] + np.where(text == word, 1, -1), row[1:] - 1)
        # Left-out words cost 1 each, so the best start for a gap is a running maximum.
        row = np.maximum(np.maximum.accumulate(np.maximum(new, 0) + place) - place, 0)
        best = max(best, int(row.max()))
    return best


class Benchmark:
    """Word hashes of the items, and where each sequence stands in them."""

    def __init__(self, ids: list[int], texts: pa.Array):
        self.ids, self.items = [], []
        #: Items too short for a sequence, by their number of words and the hash of all of them.
        self.short: dict[int, dict[int, list[int]]] = {}
        for first, _, words in word_chunks(texts, PUNCTUATION, characters=True):
            hashes = words.hashes()
            for i, (a, b) in enumerate(zip(words.offsets, words.offsets[1:])):
                if b - a >= WIDTH:
                    self.ids.append(ids[first + i])
                    self.items.append(hashes[a:b])
                elif b > a:
                    whole = int(sequences(hashes[a:b], b - a)[0])
                    self.short.setdefault(int(b - a), {}).setdefault(whole, []).append(ids[first + i])
        self.sizes = np.array([len(x) for x in self.items], np.int64)
        found = [sequences(x) for x in self.items]
        keys = np.concatenate([*found, np.zeros(0, np.uint64)])
        item = np.repeat(np.arange(len(found)), [len(x) for x in found]).astype(np.int64)
        place = np.concatenate([*(np.arange(len(x)) for x in found), np.zeros(0, np.int64)])
        order = np.argsort(keys, kind="stable")
        self.entries = keys[order], item[order], place[order]
        self.keys, self.first = np.unique(self.entries[0], return_index=True)
        self.first = np.append(self.first, len(keys))
        self.marks = np.zeros(1 << 22, bool)
        self.marks[self.keys >> np.uint64(42)] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places in ``hashes`` where a known sequence begins, and its number."""
        keys = sequences(hashes)
        at = np.flatnonzero(self.marks[keys >> np.uint64(42)])
        number = np.minimum(np.searchsorted(self.keys, keys[at]), max(0, len(self.keys) - 1))
        hit = self.keys[number] == keys[at] if len(self.keys) else np.zeros(len(at), bool)
        return at[hit], number[hit]

    def find_short(self, hashes: np.ndarray, offsets: np.ndarray) -> set[tuple[int, int]]:
        """Each text that holds a short item, with the item's id."""
        found = set()
        for width, known in self.short.items():
            keys = sequences(hashes, width)
            at = np.flatnonzero(np.isin(keys, np.array(list(known), np.uint64)))
            owner = np.searchsorted(offsets, at, side="right") - 1
            inside = at + width <= offsets[owner + 1]
            held = set(zip(owner[inside].tolist(), keys[at[inside]].tolist()))
            found |= {(text, item) for text, key in held for item in known[key]}
        return found

    def matches(self, hashes: np.ndarray, at: np.ndarray, number: np.ndarray, least: float) -> dict[int, float]:
        """The share of each item that one document repeats, by item number, where it is at least ``least``."""
        counts = self.first[number + 1] - self.first[number]
        entry = np.repeat(self.first[number] - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        item, start = self.entries[1][entry], np.repeat(at, counts) - self.entries[2][entry]
        order = np.lexsort((start, item))
        item, start = item[order], start[order]
        # Sequences of one item whose places agree up to its length belong to one passage.
        size = self.sizes[item]
        cut = np.flatnonzero(np.concatenate([[True], (item[1:] != item[:-1]) | (start[1:] - start[:-1] > size[1:])]))
        shares: dict[int, float] = {}
        for a, b in zip(cut, [*cut[1:], len(item)]):
            words, slack = self.items[item[a]], len(self.items[item[a]]) // 4 + 3
            text = hashes[max(0, start[a] - slack) : start[b - 1] + len(words) + slack]
            if np.isin(words, text).sum() / len(words) < least:
                continue
            share = align(words, text) / len(words)
            if share >= least:
                shares[item[a]] = max(share, shares.get(item[a], 0))
        return shares


def _align(benchmark, least: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = benchmark.value
        for batch in batches:
            found: list[tuple[int | None, int, float]] = []
            for first, _, words in word_chunks(batch.column("text"), PUNCTUATION, characters=True):
                hashes = words.hashes()
                found += [(batch.column("doc_id")[first + i].as_py(), item, 1.0) for i, item in known.find_short(hashes, words.offsets)]
                at, number = known.find(hashes)
                owner = np.searchsorted(words.offsets, at, side="right") - 1
                for i in np.unique(owner):
                    a, b = words.offsets[i], words.offsets[i + 1]
                    mine = (owner == i) & (at + WIDTH <= b)
                    if mine.any():
                        shares = known.matches(hashes[a:b], at[mine] - a, number[mine], least)
                        found += [(batch.column("doc_id")[first + int(i)].as_py(), known.ids[k], s) for k, s in shares.items()]
            yield pa.RecordBatch.from_arrays(
                [pa.array([f[k] for f in found], kind) for k, kind in enumerate((pa.int64(), pa.int64(), pa.float64()))],
                ["doc_id", "item_id", "similarity"])
    return run


def contaminated(documents: DataFrame, benchmark: DataFrame, least: float = 0.5) -> DataFrame:
    """``doc_id, item_id, similarity`` for every document that repeats at least ``least`` of a benchmark item.

    ``documents`` needs ``doc_id`` and ``text``, ``benchmark`` ``item_id`` and ``text``.
    Case and punctuation don't matter. ``similarity`` is 1 for a full copy; each word
    changed, left out or added costs up to two words' share. Items of fewer than
    three words match only whole. Each character of a script without spaces is a word.
    Null texts match nothing. Repeated documents each give their rows;
    repeated items count once.
    """
    spark = documents.sparkSession
    items = benchmark.filter("item_id is not null and text is not null").select(F.col("item_id").cast("bigint"), F.lower("text").alias("text")).distinct()
    documents = documents.select(F.col("doc_id").cast("bigint"), F.lower("text").alias("text"))
    size = items.agg(F.sum(F.size(F.split("text", "\\s+")) + F.length(F.regexp_replace("text", "[\\x00-\\u0dff]", "")))).first()[0] or 0
    blocks = max(1, -(-size // BLOCK_WORDS))
    results = []
    for block in range(blocks):
        rows = items.filter(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).toArrow().sort_by("item_id")
        known = Benchmark(rows["item_id"].to_pylist(), rows["text"].combine_chunks())
        results.append(documents.mapInArrow(
            _align(spark.sparkContext.broadcast(known), least), "doc_id bigint, item_id bigint, similarity double"))
    found = results[0]
    for more in results[1:]:
        found = found.unionAll(more)
    return found


def without_contaminated(documents: DataFrame, benchmark: DataFrame, least: float = 0.5) -> DataFrame:
    """``documents`` as they are, without those that repeat at least ``least`` of a benchmark item."""
    key = F.xxhash64("doc_id", "text")
    found = contaminated(documents.select(key.alias("doc_id"), "text"), benchmark, least).select(F.col("doc_id").alias("__key")).distinct()
    return documents.withColumn("__key", key).join(found, "__key", "left_anti").drop("__key")
