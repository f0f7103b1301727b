"""Removal of lines that repeat, exactly or nearly, anywhere in a corpus.

Lines are compared by their words, numbers included: case and punctuation don't
matter. Equal lines are one item from the start. For the others, blocks of three words are drawn from
each line, telling words more often than frequent ones, and the SimHash of each block is a key on which lines meet.
Similar lines mostly draw the same words, and a changed word spoils only the blocks that hold it, so by the
pigeonhole principle lines with few changes agree in a block. In lines of under ten words
the keys are the SimHashes of all but a quarter of the line. Of the lines that meet, those with
near SimHashes of the whole line are compared by the edit distance of their words, which decides. One occurrence of each connected group stays.

A key that very many lines share, such as a common phrase, is split by the lines' rarest words. Similar lines always
have one of these in common, so no similar pair under such a key is lost.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from herald.llm.groups import link_groups
from herald.llm.words import PUNCTUATION, mix, text_bytes, word_chunks
from herald.sources.tables import pin

_STEP = np.uint64(0xD6E8FEB86659FD93)
#: Blocks of three words that are drawn from each line.
KEYS = 14
#: Lines of up to this many words leave out a quarter at a time instead.
SHORT = 9
#: Where more lines agree in one block, such as a common phrase, they meet on their rarest words as well.
CROWD = 200
#: Lines whose whole SimHashes differ in more of the 64 bits are not compared. With a fifth of the words changed, 13 differ on average.
APART = 20


def simhash(words: np.ndarray, starts: np.ndarray, weights: np.ndarray | None = None) -> np.ndarray:
    """The SimHash of each run of word hashes: every bit as most of its words, by weight, have it."""
    bits = np.unpackbits(words.view(np.uint8).reshape(-1, 8), axis=1)
    total = sizes = np.diff(np.append(starts, len(words)))
    piece = 255
    if weights is not None:
        bits = bits.astype(np.uint16) * weights[:, None]
        total = np.add.reduceat(weights, starts, dtype=np.int64)
        piece = 65535 // 255
    # Several counters are added at once as one number, in pieces of a run in which none of them can overflow.
    count = -(-sizes // piece)
    first = np.cumsum(count) - count
    pieces = np.repeat(starts, count) + (np.arange(count.sum()) - np.repeat(first, count)) * piece
    sums = np.add.reduceat(bits.view(np.uint64), pieces, axis=0).view(bits.dtype)
    if len(pieces) > len(starts):
        sums = np.add.reduceat(sums, first, axis=0, dtype=np.int64)
    return np.packbits(sums > (total // 2)[:, None], axis=1).view(np.uint64).reshape(-1)


@lru_cache(maxsize=2)
def _word_orders(weights: bytes) -> np.ndarray:
    """All word codes in ``3 * KEYS`` random orders, in which words of much weight tend to come first: the places of each."""
    codes, heavy = np.arange(1 << 16, dtype=np.uint64), np.frombuffer(weights, np.uint8)
    places = np.empty((1 << 16, 3 * KEYS), np.uint16)
    for k in range(3 * KEYS):
        drawn = ((mix(codes + _STEP * np.full(1, k + 1, np.uint64)) >> np.uint64(11)) + 0.5) / 2.0**53
        places[np.argsort(-np.log(drawn) / heavy, kind="stable"), k] = np.arange(1 << 16)
    return places


def block_keys(codes: np.ndarray, starts: np.ndarray, sizes: np.ndarray, weights: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The keys on which each line meets others, and the line of each key. The lines follow each other in ``codes``."""
    words = mix(codes.astype(np.uint64) + _STEP)
    keys, owners = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    # Lines of 8 and 9 words have keys of both kinds, so that they meet longer ones too.
    chosen = np.flatnonzero(sizes >= SHORT - 1)
    if len(chosen):
        places = _word_orders((np.ones(1 << 16, np.uint8) if weights is None else weights).tobytes())
        first = np.minimum.reduceat(places[codes], starts, axis=0)[chosen].astype(np.uint64)
        a, b, c = np.moveaxis(mix(first + _STEP * np.arange(1, 3 * KEYS + 1, dtype=np.uint64)).reshape(-1, KEYS, 3), 2, 0)
        # The SimHash of three words has each bit as two of them have it.
        keys.append((a & b | a & c | b & c).reshape(-1))
        owners.append(np.repeat(chosen, KEYS))
    for size in range(2, SHORT + 1):
        chosen = np.flatnonzero(sizes == size)
        if not len(chosen):
            continue
        line = words[starts[chosen][:, None] + np.arange(size)]
        # Lines of equal length meet under that length, others under that of the shorter one.
        for less in (size, size - 1):
            for piece in range(4):
                head, tail = piece * less // 4, less - (piece + 1) * less // 4
                rest = np.concatenate([line[:, :head], line[:, size - tail :]], axis=1)
                whole = simhash(rest.reshape(-1), np.arange(len(chosen)) * (head + tail)) if head + tail else np.zeros(len(chosen), np.uint64)
                keys.append(mix(whole + _STEP * np.full(1, 100 * less + piece + 1, np.uint64)))
                owners.append(chosen)
    return np.concatenate(keys), np.concatenate(owners)


class Lines:
    """Lines as word codes, to compare many pairs of them at a time."""

    def __init__(self, lines: pa.Array):
        self.sizes = pc.binary_length(lines).to_numpy().astype(np.int64) // 2
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.codes = np.frombuffer(b"".join(lines.to_pylist()), np.uint16)
        # How often each line holds words of each of 512 kinds, and whether it does.
        kinds = np.repeat(np.arange(len(lines)) * 512, self.sizes) + (self.codes & 511)
        self.counts = np.bincount(kinds, minlength=512 * len(lines)).astype(np.int32).reshape(-1, 512)
        self.held = np.packbits(self.counts > 0, axis=1).view(np.uint64)

    def _unequal(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many words differ from the one at the same place, in lines of equal length."""
        if not len(a):
            return a
        sizes = self.sizes[a]
        first = np.cumsum(sizes) - sizes
        place = np.arange(sizes.sum())
        differ = self.codes[place + np.repeat(self.starts[a] - first, sizes)] != self.codes[place + np.repeat(self.starts[b] - first, sizes)]
        return np.add.reduceat(differ, first, dtype=np.int64)

    def similar(self, a: np.ndarray, b: np.ndarray, most: np.ndarray) -> np.ndarray:
        """Which of the lines ``a`` turn into the line of ``b`` beside it by changing, adding or leaving out at most ``most`` words."""
        found = np.zeros(len(a), bool)
        rest = np.flatnonzero(np.abs(self.sizes[a] - self.sizes[b]) <= most)
        # Each word that the other line lacks is an edit.
        for x, y in ((a, b), (b, a)):
            rest = rest[np.bitwise_count(self.held[x[rest]] & ~self.held[y[rest]]).sum(axis=1, dtype=np.int64) <= most[rest]]
        same = rest[self.sizes[a[rest]] == self.sizes[b[rest]]]
        found[same] = self._unequal(a[same], b[same]) <= most[same]
        rest = rest[~found[rest]]
        more = [np.maximum(self.counts[a[part]] - self.counts[b[part]], 0).sum(axis=1) for part in np.split(rest, range(2000, len(rest), 2000))]
        more = np.concatenate(more)
        rest = rest[np.maximum(more, more - self.sizes[a[rest]] + self.sizes[b[rest]]) <= most[rest]]
        band = 4
        while len(rest):
            # Copies with few edits are found near the diagonal, however long they are.
            edits = self._edits(a[rest], b[rest], band)
            found[rest] = edits <= np.minimum(most[rest], band)
            rest = rest[~found[rest] & (most[rest] > band)]
            band = min(4 * band, int(most[rest].max(initial=0)))
        return found

    def _edits(self, a: np.ndarray, b: np.ndarray, band: int) -> np.ndarray:
        """The edit distance of each pair where it is at most ``band``, otherwise more than that."""
        edits = np.full(len(a), band + 1)
        order = np.flatnonzero(np.abs(self.sizes[a] - self.sizes[b]) <= band)
        order = order[np.argsort(self.sizes[a[order]], kind="stable")]
        for first, end in _spans(self.sizes[a[order]] + 2 * band, 1_000_000):
            part = order[first:end]
            edits[part] = self._edits_of(a[part], b[part], band)
        return edits

    def _grid(self, rows: np.ndarray, before: int, height: int, fill: int) -> np.ndarray:
        """One line in each column, ``before`` places down."""
        sizes = self.sizes[rows]
        place = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        grid = np.full((height, len(rows)), fill, np.int32)
        grid[place + before, np.repeat(np.arange(len(rows)), sizes)] = self.codes[place + np.repeat(self.starts[rows], sizes)]
        return grid

    def _edits_of(self, a: np.ndarray, b: np.ndarray, band: int) -> np.ndarray:
        """The same for pairs by rising length of ``a``, all at once: row by row, ``band`` places to each side of the diagonal."""
        sizes, width = self.sizes[a], 2 * band + 1
        ones = self._grid(a, 0, sizes[-1], -1)
        others = self._grid(b, band, sizes[-1] + width, -2)
        edits, pairs, place = np.full(len(a), band + 1), np.arange(len(a)), np.arange(width, dtype=np.int32)[:, None]
        row = np.full((width + 1, len(a)), 2 * band + 2, np.int32)
        row[band:width] = np.arange(band + 1)[:, None]
        for i in range(sizes[-1]):
            new = row[:width] + (others[i : i + width] != ones[i])
            np.minimum(new, row[1:] + 1, out=new)
            if len(pairs) < 400:
                new = np.minimum.accumulate(new - place, axis=0) + place
            else:  # faster for many pairs
                for k in range(1, width):
                    np.minimum(new[k], new[k - 1] + 1, out=new[k])
            row[:width] = new
            ended = int(np.searchsorted(sizes[pairs], i + 1, side="right"))
            done = pairs[:ended]
            edits[done] = row[self.sizes[b[done]] - sizes[done] + band, np.arange(ended)]
            pairs, row, ones, others = pairs[ended:], row[:, ended:], ones[:, ended:], others[:, ended:]
            if i % 16 == 15:  # the others have too many edits already
                keep = np.flatnonzero(row[:width].min(axis=0) <= band)
                if len(keep) < len(pairs) / 2:
                    pairs, row, ones, others = pairs[keep], row[:, keep], ones[:, keep], others[:, keep]
            if not len(pairs):
                break
        return edits


def _lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = pc.utf8_lower(batch.column("text"))
        for first, end, words in word_chunks(texts, PUNCTUATION, characters=True):
            # A word begins a line if a line end or a new text lies between it and the word before.
            line = np.concatenate([[0], np.cumsum(words.data == 10)])[words.starts]
            owner = words.owners()
            fresh = np.ones(len(owner), bool)
            fresh[1:] = (line[1:] != line[:-1]) | (owner[1:] != owner[:-1])
            starts = np.flatnonzero(fresh)
            if not len(starts):
                continue
            hashes = words.hashes()
            sizes = np.diff(np.append(starts, len(hashes)))
            place = np.arange(len(hashes)) - np.repeat(starts, sizes)
            keys = mix(np.add.reduceat(mix(hashes + place.astype(np.uint64) * _STEP), starts))
            holders = owner[starts]
            before = np.concatenate([[0], np.cumsum(words.data == 10)])[_text_starts(texts, first, end)]
            codes = (hashes >> np.uint64(48)).astype(np.uint16)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_key").take(pa.array(first + holders)), pa.array((line[starts] - before[holders]).astype(np.int32)),
                 pa.array(keys.view(np.int64)), pa.array([codes[a : a + n].tobytes() for a, n in zip(starts, sizes)], pa.binary())],
                ["doc_key", "line", "item", "codes"])


def _text_starts(texts: pa.Array, first: int, end: int) -> np.ndarray:
    return text_bytes(texts.slice(first, end - first))[1][:-1]


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(1 << 16, np.int64)
    for batch in batches:
        counts += np.bincount(np.frombuffer(b"".join(batch.column("codes").to_pylist()), np.uint16), minlength=1 << 16)
    held = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(held.astype(np.int32)), pa.array(counts[held])], ["code", "n"])


def word_weights(lines: DataFrame) -> np.ndarray:
    """How much each of the 65,536 word codes says: the square of its information, 1 for the most frequent words."""
    found = lines.select("codes").mapInArrow(_word_counts, "code int, n bigint").groupBy("code").agg(F.sum("n").alias("n")).toArrow()
    counts = np.ones(1 << 16)
    counts[found["code"].to_numpy()] = found["n"].to_numpy()
    return np.clip(np.log2(counts.sum() / counts) ** 2 / 4, 1, 100).astype(np.uint8)


def _members(weights: np.ndarray):
    return lambda batches: (found for batch in batches for found in _keys_of(batch, weights))


def _keys_of(batch: pa.RecordBatch, weights: np.ndarray) -> Iterator[pa.RecordBatch]:
    items, one = np.unique(batch.column("item").to_numpy(), return_index=True)
    lines = batch.column("codes").take(pa.array(one))
    sizes = pc.binary_length(lines).to_numpy().astype(np.int64) // 2
    codes = np.frombuffer(b"".join(lines.to_pylist()), np.uint16)
    starts = np.cumsum(sizes) - sizes
    # About as many words at a time.
    for first, end in _spans(sizes, 200_000):
        a, b = starts[first], starts[end - 1] + sizes[end - 1]
        part = codes[a:b], starts[first:end] - a, sizes[first:end]
        keys, owner = block_keys(*part, weights)
        whole = simhash(mix(part[0].astype(np.uint64) + _STEP), part[1], weights[part[0]])
        yield pa.RecordBatch.from_arrays(
            [pa.array(keys.view(np.int64)), pa.array(items[first + owner]), pa.array(whole[owner].view(np.int64))], ["bucket", "item", "whole"])


def _spans(sizes: np.ndarray, most: int) -> Iterator[tuple[int, int]]:
    """Ranges of neighbours whose sizes add up to about ``most``."""
    part = np.cumsum(sizes) // most
    cuts = [0, *(np.flatnonzero(part[1:] != part[:-1]) + 1), len(sizes)]
    yield from ((a, b) for a, b in zip(cuts, cuts[1:]) if a < b)


def _run_sizes(keys: np.ndarray) -> np.ndarray:
    """For each of some sorted keys, how many are equal to it."""
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[: len(keys)])
    sizes = np.diff(np.append(first, len(keys)))
    return np.repeat(sizes, sizes)


def _likely_groups(keys: np.ndarray, whole: np.ndarray, apart: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Groups of lines under one key, joined by near bits: a new key for each, and the numbers of their lines.

    ``keys`` are sorted. The bits of two lines are near if they differ in at most as many places as
    ``apart`` allows for either. Lines without a partner are left out.
    """
    root = np.arange(len(keys))
    one, step = np.flatnonzero(keys[1:] == keys[:-1]), 1
    while len(one):
        near = one[root[one] != root[one + step]]
        differ = np.bitwise_count(whole[near] ^ whole[near + step])
        near = near[(differ if whole.ndim == 1 else differ.sum(axis=1)) <= np.maximum(apart[near], apart[near + step])]
        while len(near):
            a, b = root[near], root[near + step]
            np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
            while (root != (top := root[root])).any():
                root = top
            near = near[root[near] != root[near + step]]
        step += 1
        one = one[one + step < len(keys)]
        one = one[keys[one] == keys[one + step]]
    rows = np.flatnonzero(np.bincount(root, minlength=len(keys))[root] > 1)
    top = whole[root[rows]]
    return mix(keys[rows] ^ mix(top if whole.ndim == 1 else top[:, 0])), rows


def likely_members(keys: np.ndarray, whole: np.ndarray, crowd: int, apart: np.ndarray | None = None) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """New keys for the likely groups under each key, and the numbers of the lines under them.

    Keys that more than ``crowd`` lines share come second, as they are and with all their lines.
    """
    apart = np.full(len(keys), APART) if apart is None else apart
    crowded = _run_sizes(keys) > crowd
    rows = np.flatnonzero(~crowded)
    key, near = _likely_groups(keys[rows], whole[rows], apart[rows])
    yield key, rows[near]
    yield keys[crowded], np.flatnonzero(crowded)


def _sift(crowd: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []

        def sifted() -> Iterator[pa.RecordBatch]:
            table = pa.Table.from_batches(held)
            keys, items, whole = (table[c].to_numpy() for c in ("bucket", "item", "whole"))
            apart = np.full(len(keys), APART)
            if "apart" in table.column_names:
                apart, whole = table["apart"].to_numpy(), np.stack([whole, table["more"].to_numpy()], axis=1)
            fresh = np.append(True, (keys[1:] != keys[:-1]) | (items[1:] != items[:-1]))
            items = items[fresh]
            found = likely_members(keys[fresh].view(np.uint64), whole[fresh].view(np.uint64), crowd, apart[fresh])
            for crowded, (key, rows) in zip((False, True), found):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(key.view(np.int64)), pa.array(items[rows]), pa.array(np.full(len(rows), crowded))], ["bucket", "item", "crowded"])

        for batch in batches:
            if not len(batch):
                continue
            keys = batch.column("bucket").to_numpy()
            # The last key may go on in the next batch.
            cut = int(np.searchsorted(keys, keys[-1]))
            if cut or held and held[-1].column("bucket")[-1].as_py() != keys[0]:
                held.append(batch.slice(0, cut))
                yield from sifted()
                held = []
            held.append(batch.slice(cut))
        if held:
            yield from sifted()
    return run


def rare_words(codes: np.ndarray, sizes: np.ndarray, weights: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """The rarest words of each line, one more than the edits it may have, and the line of each.

    Two similar lines have all words but those edits in common, so also one of these. A word's
    second occurrence in a line counts as a word of its own.
    """
    rank = np.empty(1 << 16, np.int64)
    rank[np.argsort(-weights.astype(np.int64), kind="stable")] = np.arange(1 << 16)
    line = np.repeat(np.arange(len(sizes)), sizes)
    words, place = np.sort(line << 16 | rank[codes]), np.arange(len(codes))
    fresh = np.append(True, words[1:] != words[:-1])[: len(words)]
    before = place - np.maximum.accumulate(np.where(fresh, place, 0))
    rare = place - np.repeat(np.cumsum(sizes) - sizes, sizes) <= np.repeat((100 - percent) * sizes // 100, sizes)
    return ((words & 65535) | before << 16)[rare], line[rare]


def _split(weights: np.ndarray, percent: int):
    """A key for each of a line's rarest words under its key, with bits of which two differ at most for each edit."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            every = pc.binary_length(batch.column("codes")).to_numpy().astype(np.int64) // 2
            for first, end in _spans(every, 200_000):
                part, sizes = batch.slice(first, end - first), every[first:end]
                codes = np.frombuffer(b"".join(part.column("codes").to_pylist()), np.uint16)
                words, line = rare_words(codes, sizes, weights, percent)
                keys = mix(part.column("bucket").to_numpy().view(np.uint64)[line] + _STEP * (words + 1).astype(np.uint64))
                # Whether the number of words of each of 128 kinds is odd.
                kind = mix(codes.astype(np.uint64) + _STEP)
                bits = np.uint64(1) << (kind & np.uint64(63))
                half = kind >> np.uint64(6) & np.uint64(1)
                odd, more = (np.bitwise_xor.reduceat(bits * (half == h), np.cumsum(sizes) - sizes) for h in (0, 1))
                apart = (2 * ((100 - percent) * sizes // 100)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys.view(np.int64)), pa.array(part.column("item").to_numpy()[line]), pa.array(odd[line].view(np.int64)),
                     pa.array(more[line].view(np.int64)), pa.array(apart[line])], ["bucket", "item", "whole", "more", "apart"])
    return run


def _distinct(lines: DataFrame) -> DataFrame:
    return lines.select("item", "codes").repartition("item").distinct()


def _meetings(lines: DataFrame, percent: int) -> DataFrame:
    """``bucket, item``: the distinct lines under each key, where another one is likely to be similar."""
    def sifted(members: DataFrame, crowd: int) -> DataFrame:
        met = members.repartition("bucket").sortWithinPartitions("bucket", "item")
        return pin(met.mapInArrow(_sift(crowd), "bucket bigint, item bigint, crowded boolean"), "met")

    weights = word_weights(lines)
    met = sifted(lines.select("item", "codes").mapInArrow(_members(weights), "bucket bigint, item bigint, whole bigint"), CROWD)
    crowded = met.filter("crowded").select("bucket", "item").join(_distinct(lines), "item")
    split = sifted(crowded.mapInArrow(_split(weights, percent), "bucket bigint, item bigint, whole bigint, more bigint, apart int"), 10 * CROWD)
    return met.filter("not crowded").unionAll(split).select("bucket", "item")


def _similar(percent: int):
    def prepare(table: pa.Table):
        lines = Lines(table["codes"].combine_chunks())
        return lambda a, b: lines.similar(a, b, (100 - percent) * np.maximum(lines.sizes[a], lines.sizes[b]) // 100)
    return prepare


def repeated_lines(documents: DataFrame, percent: int = 80, least_words: int = 5) -> DataFrame:
    """``doc_key, lines``: numbers (from 0) of the lines to leave out of each document that has any.

    ``doc_key`` is ``xxhash64(doc_id, text)``.
    """
    rows = documents.select(F.xxhash64("doc_id", "text").alias("doc_key"), "doc_id", "text")
    lines = pin(rows.select("doc_key", "text").mapInArrow(_lines, "doc_key bigint, line int, item bigint, codes binary"), "lines")
    long = lines.filter(F.octet_length("codes") >= 2 * least_words)
    roots = link_groups(_meetings(long, percent), lambda items: _distinct(long).join(items, "item"), pairs=_similar(percent))
    distinct = lines.groupBy("item").agg(F.count(F.lit(1)).alias("n"))
    # Only lines that occur twice or have a near copy can go.
    groups = distinct.join(roots, "item", "left").join(roots.select(F.col("root").alias("item"), F.lit(True).alias("is_root")).distinct(), "item", "left")
    groups = groups.filter("n > 1 or root is not null or is_root").select("item", F.coalesce("root", "item").alias("root"))
    ids = documents.select(F.xxhash64("doc_id", "text").alias("doc_key"), "doc_id").distinct()
    found = pin(lines.select("doc_key", "line", "item").join(groups, "item").join(ids, "doc_key"), "repeated")
    first = found.groupBy("root").agg(F.min(F.struct("doc_id", "doc_key", "line")).alias("first"))
    again = found.join(first, "root").filter(
        (F.col("doc_key") != F.col("first.doc_key")) | (F.col("line") != F.col("first.line")))
    return again.groupBy("doc_key").agg(F.collect_set("line").alias("lines"))


def _flags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Numbers of lines as one truth value for each line, up to the last."""
    for batch in batches:
        found = []
        for lines in batch.column("lines"):
            flags = np.zeros(max(numbers := lines.as_py()) + 1, bool)
            flags[numbers] = True
            found.append(flags)
        yield pa.RecordBatch.from_arrays([batch.column("doc_key"), pa.array(found, pa.list_(pa.bool_()))], ["__key", "__gone"])


def dedup_lines(documents: DataFrame, percent: int = 80, least_words: int = 5) -> DataFrame:
    """``documents`` with repeated lines left out of ``text``; no document goes.

    Lines repeat each other if at least ``percent`` hundredths of their words, numbers
    included, agree in order; those of fewer than ``least_words`` words only if all do.
    The occurrence with the smallest ``doc_id`` and line number stays. Lines without
    letters and digits, such as rules and blank ones, stay always. A text that consists of repeated lines becomes empty;
    null and empty texts stay as they are. Rows that repeat both id and text are one document and stay alike.
    A column ``n_chars`` is counted anew.
    """
    found = repeated_lines(documents, percent, least_words).mapInArrow(_flags, "__key bigint, __gone array<boolean>")
    joined = documents.withColumn("__key", F.xxhash64("doc_id", "text")).join(found, "__key", "left")
    kept = F.array_join(F.filter(F.split("text", "\n", -1), lambda x, i: ~F.coalesce(F.get("__gone", i), F.lit(False))), "\n")
    cleaned = joined.withColumn("text", F.when(F.col("__gone").isNull(), F.col("text")).otherwise(kept))
    if "n_chars" in documents.columns:
        kind = documents.schema["n_chars"].dataType
        cleaned = cleaned.withColumn("n_chars", F.when(F.col("__gone").isNull(), F.col("n_chars")).otherwise(F.length("text").cast(kind)))
    return cleaned.select(documents.columns)
