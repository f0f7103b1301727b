"""Near-duplicate documents by SuperMinHash signatures.

A signature slot holds the smallest rank that any shingle of the document gets
there. SuperMinHash gives each shingle its ranks from one random permutation of
the slots, so the slots are negatively correlated and the estimate has a lower
variance than with independent hashes. A shingle's j-th rank is at least j:
once every slot of a document is below j, the remaining ranks cannot matter and
are not computed.

Documents that agree on one band of slots become candidates, candidates are
verified on their full shingle sets, and verified links are joined into groups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from herald.llm.groups import link_groups
from herald.llm.shingles import shingle_sets
from herald.llm.words import mix, word_chunks
from herald.sources.tables import pin

#: 36 bands of 6 slots miss a pair of similarity 0.8 with a probability of 2 in 100,000.
BANDS, ROWS = 36, 6
_STEP = np.uint64(0x9E3779B97F4A7C15)
_LOW32 = np.uint64(0xFFFFFFFF)
_REMEMBERED = 8
_FRACTION = np.uint64(56)  # a rank is j in the top byte and a random fraction below it


def super_minhash(sets: np.ndarray, offsets: np.ndarray, slots: int) -> np.ndarray:
    """A row of ``slots`` (at most 256) ranks for each set ``sets[offsets[i]:offsets[i + 1]]``."""
    count = len(offsets) - 1
    signature = np.full((count, slots), np.iinfo(np.uint64).max, np.uint64)
    flat = signature.reshape(-1)
    owner = np.repeat(np.arange(count), np.diff(offsets))
    steps = np.arange(1, slots + 1, dtype=np.uint64) * _STEP
    # Step j of a Fisher-Yates shuffle gives slot j's content away to a random later place. The first
    # steps are remembered as (place, content) and looked up; sets that need more get whole rows.
    places: list[np.ndarray] = []
    contents: list[np.ndarray] = []
    order = None

    def content(place: np.ndarray) -> np.ndarray:
        now = place
        for past, moved in zip(places, contents):
            now = np.where(past == place, moved, now)
        return now

    for j in range(slots):
        least = np.uint64(j) << _FRACTION
        if j:
            active = (signature.max(axis=1) >= least)[owner]
            if not active.any():
                break
            if not active.all():
                owner, sets = owner[active], sets[active]
                places, contents = [x[active] for x in places], [x[active] for x in contents]
                order = order[active] if order is not None else None
        random = mix(sets + steps[j])
        pick = ((((random & _LOW32) * np.uint64(slots - j)) >> np.uint64(32)) + np.uint64(j)).astype(np.uint8)
        if j < _REMEMBERED:
            slot = content(pick)
            moved = content(np.full(len(sets), j, np.uint8))
            places.append(pick)
            contents.append(moved)
        else:
            rows = np.arange(len(sets))
            if order is None:
                order = np.tile(np.arange(slots, dtype=np.uint8), (len(sets), 1))
                for past, moved in zip(places, contents):
                    order[rows, past] = moved
                places, contents = [], []
            slot = order[rows, pick]
            order[rows, pick] = order[:, j]
        at = owner * slots + slot
        rank = least | (random >> np.uint64(8))
        if j:
            lower = np.flatnonzero(flat[at] > rank)
            at, rank = at[lower], rank[lower]
        np.minimum.at(flat, at, rank)
    return signature


def _sketch(width: int, bands: int, rows: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seeds = mix(np.arange(1, bands + 1, dtype=np.uint64) * _STEP)
        for batch in batches:
            for first, end, words in word_chunks(batch.column("text")):
                sets, offsets = shingle_sets(words, width)
                sizes = np.diff(offsets)
                sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(sets + _STEP))])
                identity = mix(sums[offsets[1:]] - sums[offsets[:-1]] + sizes.astype(np.uint64))
                signature = super_minhash(sets, offsets, bands * rows)
                keys = np.repeat(seeds[None, :], len(sizes), axis=0)
                for r in range(rows):
                    keys = mix(keys * _STEP + signature.reshape(len(sizes), bands, rows)[:, :, r])
                filled = sizes > 0
                lists = pa.ListArray.from_arrays(
                    pa.array(np.arange(len(sizes) + 1, dtype=np.int32) * bands), pa.array(keys.reshape(-1).view(np.int64)))
                # One byte of each slot is enough to estimate a similarity.
                marks = pa.array([row.tobytes() for row in signature.astype(np.uint8)], pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id")[first:end], batch.column("text_hash")[first:end],
                     pa.array(sizes.astype(np.int64)), pa.array(identity.view(np.int64), mask=~filled), lists, marks],
                    ["doc_id", "text_hash", "n_shingles", "shingle_set", "bands", "signature"])
    return run


def _comparer(width: int, percent: int):
    """Compares full shingle sets, after the signatures have ruled out pairs far below the limit."""
    def prepare(table: pa.Table):
        sets = []
        for _, _, words in word_chunks(table["text"]):
            found, offsets = shingle_sets(words, width)
            sets += [found[a:b] for a, b in zip(offsets, offsets[1:])]
        sizes = np.array([len(x) for x in sets])
        marks = np.frombuffer(b"".join(table["signature"].to_pylist()), np.uint8).reshape(len(sets), -1)
        # Five standard deviations below the expected share of equal slots.
        share = percent / 100
        fewest = marks.shape[1] * share - 5 * np.sqrt(marks.shape[1] * share * (1 - share))

        def linked(one: int, others: np.ndarray) -> np.ndarray:
            near = (marks[others] == marks[one]).sum(axis=1) >= fewest
            small, large = np.minimum(sizes[others], sizes[one]), np.maximum(sizes[others], sizes[one])
            near &= 100 * small >= percent * large
            for k in np.flatnonzero(near):
                both = len(np.intersect1d(sets[one], sets[others[k]], assume_unique=True))
                near[k] = 100 * both >= percent * (sizes[one] + sizes[others[k]] - both)
            return near
        return linked
    return prepare


def near_duplicates(documents: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """One row per document with its group of near copies.

    ``documents`` needs ``doc_id`` and ``text``. Documents are linked when their
    sets of ``width``-word shingles have a Jaccard similarity of at least
    ``percent`` hundredths; groups are what links connect. Returns ``doc_id,
    text_hash, n_shingles, component_id`` (the smallest ``doc_id`` of the group),
    ``kept`` (whether that is the document's own) and ``group``, a number that all
    members of a group share and that is null for documents without words.

    Words are separated by white space, and A-Z are read as a-z. A text shorter
    than ``width`` words is one shingle. Null, empty and blank texts have no
    shingles and are linked with nothing. Repeated rows stay repeated rows of one
    group; a null ``doc_id`` never names a group that has another id.
    """
    texts = documents.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    sketches = pin(
        texts.mapInArrow(
            _sketch(width, BANDS, ROWS),
            "doc_id bigint, text_hash bigint, n_shingles bigint, shingle_set bigint, bands array<bigint>, signature binary"),
        "sketches")
    # Documents with equal sets are one item from here on, however many they are.
    distinct = sketches.filter("shingle_set is not null").groupBy("shingle_set").agg(
        F.min(F.struct("doc_id", "text_hash", "bands", "signature")).alias("one"), F.min("doc_id").alias("first_id"))
    distinct = pin(distinct.select(F.col("shingle_set").alias("item"), "first_id", "one.*"), "distinct")
    members = distinct.select("item", F.explode("bands").alias("bucket"))
    source = texts.select(F.col("doc_id").alias("of_doc"), F.col("text_hash").alias("of_text"), "text")

    def payload_of(items: DataFrame) -> DataFrame:
        chosen = items.join(distinct.select("item", "doc_id", "text_hash", "signature"), "item")
        return source.join(
            chosen, (F.col("of_text") == F.col("text_hash")) & F.col("of_doc").eqNullSafe(F.col("doc_id"))
        ).select("item", "text", "signature").dropDuplicates(["item"])

    roots = link_groups(members, payload_of, _comparer(width, percent))
    placed = distinct.select("item", "first_id").join(roots, "item", "left").select(
        "item", "first_id", F.coalesce("root", "item").alias("root"))
    names = placed.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = placed.join(names, "root").select(F.col("item").alias("shingle_set"), "component_id", F.col("root").alias("group"))
    return sketches.join(named, "shingle_set", "left").select(
        "doc_id", "text_hash", "n_shingles",
        F.when(F.col("shingle_set").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"), "group",
    ).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def one_of_each(documents: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``documents`` with one row of each group of near copies: the one with the smallest id.

    Documents without words have no copies and all stay, but rows that repeat both id and text count once.
    """
    own = F.xxhash64("doc_id", "text_hash")
    chosen = near_duplicates(documents, width, percent).groupBy(F.coalesce("group", own)).agg(
        F.min(F.struct("doc_id", "text_hash")).alias("one")).select(F.xxhash64("one.doc_id", "one.text_hash").alias("__key"))
    keyed = documents.withColumn("__key", F.xxhash64("doc_id", F.xxhash64("text"))).join(chosen, "__key", "left_semi")
    first = F.row_number().over(Window.partitionBy("__key").orderBy("__key"))
    return keyed.withColumn("__first", first).filter("__first = 1").drop("__key", "__first")
