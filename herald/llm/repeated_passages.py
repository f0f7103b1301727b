"""Removal of every byte that a long repeated string covers, anywhere in a corpus.

Two suffixes that begin with the same string also agree on the sampled token within
that string: the one of its 64-byte pieces whose hash is smallest. Neighbouring suffixes
mostly have the same token, so they travel as one stretch. Stretches are
range-partitioned by their leading token with sampled splitters and sorted, and each is
compared with its neighbours, also across the boundaries of partitions:
what has a token of its own repeats nothing, and equal stretches repeat each other whole.
Only stretches that share a token but differ, at the edges of repeated passages,
send their text to be compared suffix by suffix: a multikey quicksort sorts these by one
block of bytes after another, and keeps on sorting only those that were equal so far.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from herald.llm.words import mix, text_bytes
from herald.sources.tables import pin

TOKEN = 64
#: Blocks of this many bytes are the keys of the multikey quicksort.
KEY = 128
#: Bytes that are taken in at once.
PIECE = 1 << 20
#: Tokens with more differing stretches than one task compares in about 100 MB are compared by the hashes of
#: single suffixes instead, spread over all tasks.
CROWD = 10_000
_BASE = 0x9E3779B97F4A7C15
_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))

_STRETCH = "token bigint, whole bigint, doc_key bigint, start bigint, size int, lead int"


def block_hashes(data: np.ndarray, *widths: int) -> list[np.ndarray]:
    """A hash of the ``width`` bytes from each byte on, for ascending powers of two."""
    hashes, width, base, found = _VALUES[data], 1, _BASE, []
    while len(found) < len(widths):
        if width == widths[len(found)]:
            found.append(hashes)
            continue
        hashes = hashes[:-width] * np.uint64(base) + hashes[width:] if len(hashes) > width else hashes[:0]
        width, base = 2 * width, base * base % 2**64
    return found


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` consecutive values."""
    count = len(values) - width + 1
    rows = np.concatenate([values, np.full(-len(values) % width, 2**64 - 1, np.uint64)]).reshape(-1, width)
    left = np.minimum.accumulate(rows, 1).reshape(-1)
    right = np.minimum.accumulate(rows[:, ::-1], 1)[:, ::-1].reshape(-1)
    return np.minimum(right[:count], left[width - 1 : width - 1 + count])


def _bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    return text_bytes(texts.cast(pa.large_binary()).cast(pa.large_string(), safe=False))


def _stretches(length: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Stretches of neighbouring suffixes with the same token; ``lead`` tells how far the token is from the first."""
    for batch in batches:
        data, offsets = _bytes(batch.column("text"))
        for at in range(0, len(data) - length + 1, PIECE):
            part = data[at : at + PIECE + length - 1]
            count = len(part) - length + 1
            tokens, wide = block_hashes(part, TOKEN, 256)
            tokens = mix(tokens)
            bits = np.uint64(len(tokens).bit_length())
            marked = (tokens >> bits << bits) | np.arange(len(tokens), dtype=np.uint64)
            place = (_least(marked, length - TOKEN + 1)[:count] & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
            owner = np.searchsorted(offsets, at + np.arange(count), side="right") - 1
            inside = at + np.arange(count) + length <= offsets[owner + 1]
            fresh = np.ones(count, bool)
            fresh[1:] = (place[1:] != place[:-1]) | (owner[1:] != owner[:-1]) | (inside[1:] != inside[:-1])
            first = np.flatnonzero(fresh)
            size = np.diff(np.append(first, count))
            first, size = first[inside[first]], size[inside[first]]
            # Hashes of 256 bytes that overlap until they cover the stretch's whole text.
            whole, over = size.astype(np.uint64), size + length - 1
            for k in range(steps := -(-(2 * length) // 256) + 1):
                whole = mix(whole + wide[first + (over - 256) * k // (steps - 1)])
            yield pa.RecordBatch.from_arrays([
                pa.array(tokens[place[first]].view(np.int64)), pa.array(whole.view(np.int64)), batch.column("doc_key").take(pa.array(owner[first])),
                pa.array(at + first - offsets[owner[first]]), pa.array(size.astype(np.int32)), pa.array((place[first] - first).astype(np.int32))],
                ["token", "whole", "doc_key", "start", "size", "lead"])


def _meet_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare each of the sorted stretches with the ones before and after it.

    ``same``: one of them equals it. ``mixed``: one of them has its token but another text.
    Stretches with a token of their own go, but for the first and the last of
    the partition (``edge``), which have neighbours elsewhere.
    """
    def judged(rows: pa.RecordBatch, first: bool, last: bool) -> pa.RecordBatch:
        token, whole = rows.column("token").to_numpy(), rows.column("whole").to_numpy()
        alike, equal = token[1:] == token[:-1], whole[1:] == whole[:-1]
        flags = []
        for pair in (alike & equal, alike & ~equal):
            flags.append(np.append(pair, False) | np.append(False, pair))
        edge = np.zeros(len(rows), bool)
        edge[0], edge[-1] = first, last or edge[0] and len(rows) == 1
        # The first row of a batch but the very first, and the last but the very last, are judged in the batch beside.
        keep = slice(0 if first else 1, len(rows) if last else len(rows) - 1)
        chosen = np.flatnonzero((flags[0] | flags[1] | edge)[keep]) + keep.start
        columns = [rows.column(c) for c in rows.schema.names] + [pa.array(x) for x in (*flags, edge)]
        return pa.RecordBatch.from_arrays(columns, [*rows.schema.names, "same", "mixed", "edge"]).take(pa.array(chosen))

    held, first = None, True
    for batch in batches:
        if not len(batch):
            continue
        if held is not None:
            batch = pa.Table.from_batches([held, batch]).combine_chunks().to_batches()[0]
        if len(batch) > 2:
            yield judged(batch, first, False)
            held, first = batch.slice(len(batch) - 2), False
        else:
            held = batch
    if held is not None:
        yield judged(held, first, True)


def _cut(length: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The text of each wanted stretch."""
    for batch in batches:
        for text, wanted in zip(batch.column("text"), batch.column("wanted")):
            data = memoryview(text.as_buffer())
            for first in range(0, len(wanted), 4096):
                rows = wanted.values.slice(first, 4096).flatten()
                pieces = [bytes(data[a : a + n + length - 1]) for a, n in zip(rows[2].to_pylist(), rows[3].to_pylist())]
                yield pa.RecordBatch.from_arrays([*rows, pa.array(pieces, pa.binary())], ["token", "doc_key", "start", "size", "lead", "piece"])


def _suffixes(length: int, rows: pa.Table | pa.RecordBatch) -> tuple[np.ndarray, ...]:
    """All suffixes that begin in the given stretches: number of the stretch, place in it, and the hashes of its blocks."""
    pieces = rows["piece"].combine_chunks() if isinstance(rows, pa.Table) else rows["piece"]
    data = np.frombuffer(b"".join(pieces.to_pylist()), np.uint8)
    size = rows["size"].to_numpy().astype(np.int64)
    over = size + length - 1
    hashes = block_hashes(data, KEY)[0]
    stretch = np.repeat(np.arange(len(size)), size)
    place = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
    at = (np.cumsum(over) - over)[stretch] + place
    starts = [*range(0, length - KEY, KEY), length - KEY]
    return stretch, place, [hashes[at + k] for k in starts]


def repeated_suffixes(groups: np.ndarray, keys: list[np.ndarray]) -> np.ndarray:
    """Which suffixes equal another one of their group in all keys: multikey quicksort, one key after another."""
    left = np.arange(len(groups))
    for key in keys:
        part, mine = groups[left], key[left]
        order = np.lexsort((mine, part))
        left, part, mine = left[order], part[order], mine[order]
        fresh = np.ones(len(left) + 1, bool)
        fresh[1:-1] = (part[1:] != part[:-1]) | (mine[1:] != mine[:-1])
        equal = ~(fresh[1:] & fresh[:-1])
        groups = groups.copy()
        groups[left] = np.cumsum(fresh[:-1])
        left = left[equal]
    return np.sort(left)


def _runs(doc_keys: pa.Array, starts: np.ndarray, stretch: np.ndarray, place: np.ndarray) -> pa.RecordBatch:
    """Consecutive suffixes of one stretch as one row."""
    fresh = np.ones(len(stretch), bool)
    fresh[1:] = (stretch[1:] != stretch[:-1]) | (place[1:] != place[:-1] + 1)
    first = np.flatnonzero(fresh)
    size = np.diff(np.append(first, len(stretch)))
    return pa.RecordBatch.from_arrays([
        doc_keys.take(pa.array(stretch[first])), pa.array(starts[stretch[first]] + place[first]), pa.array(size.astype(np.int32))],
        ["doc_key", "start", "size"])


def _compare(length: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeated suffixes among the stretches of each token; the rows of a token follow each other."""
    def compared(rows: pa.Table) -> pa.RecordBatch:
        stretch, place, keys = _suffixes(length, rows)
        # Equal suffixes are equally far from their token.
        lead = rows["lead"].to_numpy()[stretch] - place
        groups = np.unique(rows["token"].to_numpy(), return_inverse=True)[1][stretch] * length + lead
        same = repeated_suffixes(groups, keys)
        return _runs(rows["doc_key"].combine_chunks(), rows["start"].to_numpy(), stretch[same], place[same])

    held: list[pa.RecordBatch] = []
    for batch in batches:
        for first in range(0, len(batch), 2000):
            part = batch.slice(first, 2000)
            if sum(map(len, held)) >= 2000:
                tokens = part.column("token").to_numpy()
                other = np.flatnonzero(tokens != held[-1].column("token")[-1].as_py())
                end = int(other[0]) if len(other) else len(part)
                held.append(part.slice(0, end))
                if end == len(part):
                    continue
                yield compared(pa.Table.from_batches(held))
                held, part = [], part.slice(end)
            held.append(part)
    if held:
        yield compared(pa.Table.from_batches(held))


def _single_suffixes(length: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first in range(0, len(batch), 500):
            rows = batch.slice(first, 500)
            stretch, place, keys = _suffixes(length, rows)
            one, two = np.zeros((2, len(stretch)), np.uint64)
            for key in keys:
                one, two = mix(one + key), mix(two * np.uint64(_BASE) + key)
            yield pa.RecordBatch.from_arrays([
                pa.array(one.view(np.int64)), pa.array(two.view(np.int64)), rows.column("doc_key").take(pa.array(stretch)),
                pa.array(rows.column("start").to_numpy()[stretch] + place)], ["one", "two", "doc_key", "start"])


def _without(length: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Leave out the bytes that repeated strings cover."""
    for batch in batches:
        removed, spans, kept = [], [], []
        for text, found in zip(batch.column("text"), batch.column("found")):
            data = text.as_buffer()
            if not found.is_valid:
                removed.append(0), spans.append(0), kept.append(data)
                continue
            starts, sizes = (x.to_numpy() for x in found.values.flatten())
            order = np.argsort(starts, kind="stable")
            starts, ends = starts[order], np.maximum.accumulate((starts + sizes + length - 1)[order])
            fresh = np.append(True, starts[1:] > ends[:-1])
            first, last = starts[fresh], ends[np.append(np.flatnonzero(fresh)[1:] - 1, len(ends) - 1)]
            data = memoryview(data)
            removed.append(int((last - first).sum())), spans.append(len(first))
            kept.append(b"".join(data[a:b] for a, b in zip([0, *last.tolist()], [*first.tolist(), len(data)])))
        yield pa.RecordBatch.from_arrays([
            batch.column("doc_id"), pc.binary_length(batch.column("text")).cast(pa.int64()), pa.array(removed, pa.int64()),
            pa.array(spans, pa.int64()), pa.array([bytes(x) for x in kept], pa.binary())],
            ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])


def repeated_starts(texts: DataFrame, length: int, crowd: int = CROWD) -> DataFrame:
    """``doc_key, start, size``: ``size`` places in a row where a string begins that also begins elsewhere.

    ``texts`` has ``doc_key`` and the bytes ``text``. A token with more than ``crowd`` differing stretches would make
    one task long, so its suffixes are compared as rows of their own.
    """
    order = ["token", "whole", "doc_key", "start"]
    stretches = texts.mapInArrow(partial(_stretches, length), _STRETCH).repartitionByRange(*order).sortWithinPartitions(*order)
    # The splitters are sampled, so what they part is written once.
    met = pin(stretches.mapInArrow(_meet_neighbours, f"{_STRETCH}, same boolean, mixed boolean, edge boolean"), "suffixes")
    # Two rows for each partition.
    along = Window.orderBy(*order)
    edges = met.filter("edge")
    for beside in (F.lag, F.lead):
        alike, equal = (F.coalesce(beside(c).over(along) == F.col(c), F.lit(False)) for c in ("token", "whole"))
        edges = edges.withColumns({"same_too": alike & equal, "mixed_too": alike & ~equal}).withColumns(
            {"same": F.col("same") | F.col("same_too"), "mixed": F.col("mixed") | F.col("mixed_too")})
    met = met.filter("not edge").unionAll(edges.select(met.columns))
    found = met.filter("same").select("doc_key", "start", "size")

    mixed = met.filter("mixed").select("token", "doc_key", "start", "size", "lead")
    crowds = pin(mixed.groupBy("token").count().filter(F.col("count") > crowd).select("token"), "crowds")
    wanted = mixed.groupBy("doc_key").agg(F.collect_list(F.struct(*mixed.columns)).alias("wanted"))
    pieces = texts.join(wanted, "doc_key").select("text", "wanted").mapInArrow(
        partial(_cut, length), "token bigint, doc_key bigint, start bigint, size int, lead int, piece binary")
    if not crowds.isEmpty():
        pieces = pin(pieces, "pieces")
        single = pin(pieces.join(crowds, "token", "left_semi").mapInArrow(
            partial(_single_suffixes, length), "one bigint, two bigint, doc_key bigint, start bigint"), "single")
        again = single.groupBy("one", "two").count().filter("count > 1")
        found = found.unionAll(single.join(again, ["one", "two"], "left_semi").select("doc_key", "start", F.lit(1).alias("size")))
        pieces = pieces.join(crowds, "token", "left_anti")
    return found.unionAll(pieces.repartition("token").sortWithinPartitions("token").mapInArrow(
        partial(_compare, length), "doc_key bigint, start bigint, size int"))


def without_repeated_passages(documents: DataFrame, length: int = 400, crowd: int = CROWD) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept`` for every row of ``documents``.

    Each byte goes that is covered by a string of ``length`` bytes which also begins anywhere else, in the
    same text or another; nothing is matched across texts. ``kept`` holds the other bytes of the UTF-8 text, which may begin
    or end inside a character. Null texts count as empty and texts of under ``length`` bytes stay whole. Repeated
    rows are documents of their own and so remove each other. Extra columns don't matter.
    """
    if length < 256:
        raise ValueError("length must be at least 256")
    texts = documents.select(F.xxhash64("doc_id", "text").alias("doc_key"), "doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    found = repeated_starts(texts.select("doc_key", "text"), length, crowd).groupBy("doc_key").agg(F.collect_list(F.struct("start", "size")).alias("found"))
    return texts.join(found, "doc_key", "left").select("doc_id", "text", "found").mapInArrow(
        partial(_without, length), "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary")
