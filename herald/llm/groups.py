"""Connected groups of similar items, found without listing the pairs of a group.

Similarity jobs put items into buckets so that similar items share at least
one. A bucket may hold thousands of items, so its pairs never become rows.
``link_groups`` first compares each item with one pivot per bucket and joins
what is linked. Only buckets that still hold several groups are then compared
in full, in blocks of bounded size, and only across those groups. Groups that meet
in many buckets are compared once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from herald.sources.tables import pin

#: Items of one bucket that are compared with each other, or with as many others, in one go.
BLOCK = 500
#: About as many items of one bucket are compared with its pivot in one go.
SHARE = 64
#: Buckets with the same items have up to so many different pivots.
PIVOTS = 8
#: Pairs that are compared in one go.
PAIRS = 20_000
#: Buckets of at least so many items in at most so many groups only tell which groups to compare.
FULL, FEW = 50, 10


class Forest:
    """Union-find over integers, with the smallest member as root."""

    def __init__(self):
        self.parent: dict[int, int] = {}

    def root(self, x: int) -> int:
        parent = self.parent
        top = x
        while parent.setdefault(top, top) != top:
            top = parent[top]
        while parent[x] != top:
            parent[x], x = top, parent[x]
        return top

    def join(self, a: int, b: int) -> None:
        a, b = self.root(a), self.root(b)
        if a != b:
            self.parent[max(a, b)] = min(a, b)

    def links(self) -> pa.RecordBatch:
        items = [x for x in self.parent if self.root(x) != x]
        return pa.RecordBatch.from_arrays(
            [pa.array(items, pa.int64()), pa.array([self.root(x) for x in items], pa.int64())], ["item", "root"])


def _forest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Union-find over batches of links: the same groups as one link per item."""
    for batch in batches:
        yield from _whole_forest(iter([batch]))


def _whole_forest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    forest = Forest()
    for batch in batches:
        for a, b in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            forest.join(a, b)
    yield forest.links()


def components(links: DataFrame, few: int = 100_000) -> DataFrame:
    """``item, root`` for every linked item that is not its group's smallest.

    ``links`` holds pairs of bigint columns. Each task first joins its own links
    by union-find. The remaining trees are then flattened in rounds that hang
    every item's neighbours under its smallest one, so the number of rounds grows
    with the logarithm of the longest chain and no task needs a whole group. What is
    left is joined in one task instead if it is counted to be at most ``few`` links.
    """
    a, b = links.columns[:2]
    trees = pin(links.select(a, b).mapInArrow(_forest, "item bigint, root bigint").distinct(), "links")
    if trees.count() <= few:
        return pin(trees.coalesce(1).mapInArrow(_whole_forest, "item bigint, root bigint"), "links")
    while True:
        flat = trees.select(F.col("item").alias("x"), F.lit(1).alias("child"), F.lit(0).alias("parent")).unionAll(
            trees.select(F.col("root").alias("x"), F.lit(0).alias("child"), F.lit(1).alias("parent")))
        crossing = flat.groupBy("x").agg(F.sum("child").alias("c"), F.max("parent").alias("p"))
        if crossing.filter((F.col("c") > 1) | ((F.col("c") == 1) & (F.col("p") == 1))).isEmpty():
            return trees
        both = trees.select("item", "root").unionAll(trees.select(F.col("root").alias("item"), F.col("item").alias("root")))
        least = both.groupBy("item").agg(F.least(F.min("root"), F.col("item")).alias("least"))
        hung = both.filter("root > item").join(least, "item").select(F.col("root").alias("item"), F.col("least").alias("root")).distinct()
        lowest = hung.groupBy("item").agg(F.min("root").alias("least"))
        trees = pin(
            hung.join(lowest, "item").filter("root != least").select(F.col("root").alias("item"), F.col("least").alias("root"))
            .unionAll(lowest.select("item", F.col("least").alias("root"))).distinct(),
            "links",
        )


#: Takes the rows of a meeting and returns a function: (row, other rows) -> which of them are linked to it.
Comparer = Callable[[pa.Table], Callable[[int, np.ndarray], np.ndarray]]


def _meetings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Split sorted rows where ``meeting`` changes; a meeting may span batches."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not len(batch):
            continue
        keys = batch.column("meeting").to_numpy()
        cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1), len(batch)]
        if held and held[-1].column("meeting")[-1].as_py() != keys[0]:
            yield pa.Table.from_batches(held)
            held = []
        for first, end in zip(cuts, cuts[1:]):
            held.append(batch.slice(first, end - first))
            if end < len(batch):
                yield pa.Table.from_batches(held)
                held = []
    if held:
        yield pa.Table.from_batches(held)


#: Takes the rows of many meetings and returns a function: (rows, as many other rows) -> which pairs are linked.
PairComparer = Callable[[pa.Table], Callable[[np.ndarray, np.ndarray], np.ndarray]]


def _many_meetings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Whole meetings, about a batch of rows at a time."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not len(batch):
            continue
        keys = batch.column("meeting").to_numpy()
        # The last meeting may go on in the next batch.
        cut = int(np.searchsorted(keys, keys[-1]))
        if held and (cut or held[-1].column("meeting")[-1].as_py() != keys[0]):
            yield pa.Table.from_batches([*held, batch.slice(0, cut)])
            held = []
        elif cut:
            yield pa.Table.from_batches([batch.slice(0, cut)])
        held.append(batch.slice(cut))
    if held:
        yield pa.Table.from_batches(held)


def join_pairs(parent: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Union-find for many pairs at once; ``parent`` names each member's root before and after."""
    while len(a):
        one, other = parent[a], parent[b]
        np.minimum.at(parent, np.maximum(one, other), np.minimum(one, other))
        while (parent != (top := parent[parent])).any():
            parent[:] = top
        apart = parent[a] != parent[b]
        a, b = a[apart], b[apart]


def _compare_pairs(comparer: PairComparer):
    """Like ``_compare``, with the pairs of many meetings in one go."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _many_meetings(batches):
            table = table.combine_chunks()
            meetings, items, leads = (table[c].to_numpy() for c in ("meeting", "item", "lead"))
            number = np.cumsum(np.append(True, meetings[1:] != meetings[:-1])) - 1
            group = np.unique(table["root"].to_numpy(), return_inverse=True)[1]
            parent = np.arange(len(group))
            linked, found = comparer(table), [np.zeros((2, 0), np.int64)]

            def meet(a: np.ndarray, b: np.ndarray) -> None:
                apart = parent[group[a]] != parent[group[b]]
                a, b = a[apart], b[apart]
                if len(a):
                    near = linked(a, b)
                    found.append(np.stack([items[a[near]], items[b[near]]]))
                    join_pairs(parent, group[a[near]], group[b[near]])

            count = np.bincount(number, leads)
            first = np.zeros(len(count), np.int64)
            first[number[leads]] = np.flatnonzero(leads)
            meet(*(x[~leads & (count == 1)[number]] for x in (first[number], np.arange(len(items)))))
            # Elsewhere, rows meet the next one, then the one after that, and so on: what is joined by then is spared.
            every = (count == np.bincount(number))[number]
            one, step, held, waiting = np.flatnonzero((count > 1)[number]), 1, [], 0
            while len(one := one[one + step < len(items)]) and len(one := one[number[one] == number[one + step]]):
                chosen = one[every[one] | (leads[one] != leads[one + step])]
                chosen = chosen[parent[group[chosen]] != parent[group[chosen + step]]]
                held.append(np.stack([chosen, chosen + step]))
                waiting, step = waiting + len(chosen), step + 1
                if waiting >= PAIRS:
                    meet(*np.concatenate(held, axis=1))
                    held, waiting = [], 0
            if waiting:
                meet(*np.concatenate(held, axis=1))
            pairs = np.concatenate(found, axis=1)
            yield pa.RecordBatch.from_arrays([pa.array(pairs[0]), pa.array(pairs[1])], ["item", "root"])
    return run


def _compare(comparer: Comparer):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _meetings(batches):
            table = table.combine_chunks()
            items, leads = table["item"].to_numpy(), table["lead"].to_numpy()
            others = np.flatnonzero(~leads) if not leads.all() else np.arange(len(leads))
            groups = np.unique(table["root"].to_numpy(), return_inverse=True)[1]
            linked, found = None, []
            for i in np.flatnonzero(leads):
                later = others[others > i] if leads.all() else others
                # A few at a time: one link to a group spares the rest of that group.
                at, count = 0, 8
                while at < len(later):
                    apart = later[at : at + count]
                    apart = apart[groups[apart] != groups[i]]
                    at, count = at + count, 4 * count
                    if not len(apart):
                        continue
                    linked = linked or comparer(table)
                    for k in apart[linked(i, apart)]:
                        if groups[k] != groups[i]:
                            found.append((items[k], items[i]))
                            groups[groups == groups[k]] = groups[i]
            yield pa.RecordBatch.from_arrays([pa.array([f[k] for f in found], pa.int64()) for k in (0, 1)], ["item", "root"])
    return run


def _meet(rows: DataFrame, payload: DataFrame, compare) -> DataFrame:
    """Links found in each meeting: its leading rows against the rest, or all against all if all lead."""
    return (
        rows.join(payload, "item").repartition("meeting").sortWithinPartitions("meeting", "item")
        .mapInArrow(compare, "item bigint, root bigint").distinct())


def _pairs_of_groups(apart: DataFrame) -> DataFrame:
    """``bucket, item, root`` with a bucket for each two groups that meet in full buckets, instead of those buckets.

    The same few groups often meet in very many buckets. So their items are compared once.
    """
    groups = apart.groupBy("bucket", "root").agg(F.count(F.lit(1)).alias("n"))
    full = groups.groupBy("bucket").agg(F.sum("n").alias("size"), F.count(F.lit(1)).alias("groups")).filter((F.col("size") >= FULL) & (F.col("groups") <= FEW))
    roots = groups.join(full.select("bucket"), "bucket").groupBy("bucket").agg(F.sort_array(F.collect_list("root")).alias("roots"))
    met = apart.join(roots, "bucket").select("item", "root", "roots").distinct().select("item", "root", F.explode("roots").alias("other"))
    pairs = met.filter("root != other").select(F.xxhash64(F.least("root", "other"), F.greatest("root", "other")).alias("bucket"), "item", "root").distinct()
    return pin(pairs.unionAll(apart.join(full.select("bucket"), "bucket", "left_anti").select("bucket", "item", "root")), "met")


def link_groups(members: DataFrame, payload_of: Callable[[DataFrame], DataFrame], comparer: Comparer | None = None,
                pairs: PairComparer | None = None) -> DataFrame:
    """Groups of items joined by links between items that share a bucket.

    ``members`` has bigint columns ``bucket`` (a hash) and ``item``.
    ``payload_of`` takes the items that share a bucket with others and returns
    ``item`` with what is needed to compare them: by ``comparer``, one item with others,
    or by ``pairs``, which suits many small buckets. The result has
    ``item, root`` for every item that is not its group's smallest.

    No link is lost: two items of one bucket stay uncompared only when other
    links have put them into one group already.
    """
    compare = _compare_pairs(pairs) if pairs else _compare(comparer)
    # A pivot per bucket: bits of the bucket's hash decide which item it is. The many buckets of one large group
    # have a few different pivots, so that each item meets only these.
    order = F.xxhash64(F.pmod("bucket", F.lit(PIVOTS)))
    shared = members.groupBy("bucket").agg(
        F.min("item").alias("low"), F.max("item").alias("high"), F.count(F.lit(1)).alias("size"),
        F.sum(F.xxhash64("item").cast("decimal(38,0)")).alias("content"),
        F.min(F.col("item").bitwiseXOR(order)).alias("pivot"),
    ).filter("low < high").withColumn("pivot", F.col("pivot").bitwiseXOR(order))
    # Buckets with the same members say the same; one of them is enough.
    shared = shared.groupBy("size", "content", "low", "high").agg(F.min(F.struct("bucket", "pivot")).alias("one")).select("size", "one.*")
    inside = pin(members.join(shared, "bucket"), "buckets")
    payload = pin(payload_of(inside.select("item").distinct()), "payload")

    # The larger a bucket, the more meetings its items are dealt to.
    dealt = inside.filter("item != pivot").groupBy("pivot", "item").agg(F.ceil(F.max("size") / SHARE).alias("parts")).withColumn(
        "meeting", F.xxhash64("pivot", "parts", F.pmod(F.xxhash64("item"), F.col("parts"))))
    leads = dealt.select("meeting", F.col("pivot").alias("item")).distinct()
    roots = components(_meet(
        dealt.select("meeting", "item", F.lit(False).alias("lead")).unionAll(leads.withColumn("lead", F.lit(True)))
        .withColumn("root", F.col("item")), payload, compare))

    labelled = inside.join(roots, "item", "left").select("bucket", "size", "item", F.coalesce("root", "item").alias("root"))
    # A bucket of two was compared in full with its pivot.
    mixed = labelled.filter("size > 2").groupBy("bucket").agg(F.min("root").alias("low"), F.max("root").alias("high")).filter("low < high")
    apart = _pairs_of_groups(pin(labelled.join(mixed.select("bucket"), "bucket").select("bucket", "item", "root"), "apart"))
    largest = apart.groupBy("bucket", "root").agg(F.count(F.lit(1)).alias("n")).groupBy("bucket").agg(
        F.sum("n").alias("size"), F.max(F.struct("n", "root")).alias("largest"))
    # In a large bucket, the members of its largest group come last and meet only the others.
    large, main = F.col("size") > BLOCK, F.col("root") == F.col("largest.root")
    others = F.when(large, F.ceil((F.col("size") - F.col("largest.n")) / BLOCK)).otherwise(1).cast("int")
    mains = F.when(large, F.ceil(F.col("largest.n") / BLOCK)).otherwise(0).cast("int")
    dealt = F.xxhash64("item")
    # Every pair of blocks meets once; an item goes to as many meetings as there are blocks to meet.
    met = apart.join(largest, "bucket").select(
        "bucket", "item", "root", F.when(large & main, others + F.pmod(dealt, mains)).otherwise(F.pmod(dealt, others)).cast("int").alias("mine"),
        F.explode(F.sequence(F.lit(0), F.when(large & main, others).otherwise(others + mains) - 1)).alias("other")).select(
        F.xxhash64("bucket", F.least("mine", "other"), F.greatest("mine", "other")).alias("meeting"),
        "item", "root", (F.col("mine") <= F.col("other")).alias("lead"))
    more = pin(_meet(met, payload, compare), "linked")
    return components(roots.unionAll(more))
