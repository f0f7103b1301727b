"""Contiguous shards of near-equal size that never split a group of equal texts.

Texts are ordered by a hash and fall into a fixed number of cells of that
order, so equal texts share a cell. The cells are the atomic groups: their
total sizes are all the driver sees, whatever the corpus size. A binary search
finds the smallest capacity with which a greedy pass over the cells needs no
more than the wanted number of shards, and the cuts are made there.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from herald.sources.tables import pin

#: The driver holds one number per cell. With 24 shards a cell is about 1/10,000 of a shard.
CELLS = 1 << 18


def minimax_cuts(sizes: np.ndarray, shards: int) -> np.ndarray:
    """First group of each shard after the first, so that the largest shard is as small as possible.

    Below the capacity found, shards are cut where what is left is spread evenly,
    as far as the groups after them still fit.
    """
    total = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
    groups = len(sizes)

    def fits(capacity: int) -> bool:
        at = 0
        for _ in range(shards):
            at = int(np.searchsorted(total, total[at] + capacity, side="right")) - 1
            if at >= groups:
                return True
        return False

    low, high = int(max(sizes.max(initial=0), -(-total[-1] // shards))), int(total[-1])
    while low < high:
        middle = (low + high) // 2
        low, high = (low, middle) if fits(middle) else (middle + 1, high)
    # The earliest cuts after which the rest still fits, from the last shard backwards.
    earliest = [groups]
    for _ in range(shards - 1):
        earliest.append(int(np.searchsorted(total, total[earliest[-1]] - low, side="left")))
    cuts, at = [], 0
    for k in range(1, shards):
        even = total[at] + (total[-1] - total[at]) / (shards - k + 1)
        after = int(np.searchsorted(total, even, side="left"))
        nearest = after - 1 if after > at and even - total[after - 1] < total[min(after, groups)] - even else after
        furthest = int(np.searchsorted(total, total[at] + low, side="right")) - 1
        at = int(min(max(nearest, earliest[shards - k], at), furthest))
        cuts.append(at)
    return np.array(cuts, dtype=np.int64)


def shard_documents(documents: DataFrame, shards: int, cells: int = CELLS) -> DataFrame:
    """One row per document: ``doc_id, size, text_crc32, shard, slot``.

    ``size`` is the text's UTF-8 length plus 8. Equal texts share a shard, and a
    null text counts as an empty one. ``slot`` numbers a shard's documents from 0
    without gaps. Repeated rows each get a slot; an empty table gives no rows.
    """
    text = F.coalesce("text", F.lit(""))
    rows = pin(documents.select(
        "doc_id", (F.octet_length(text).cast("bigint") + 8).alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.pmod(F.xxhash64(text), F.lit(cells)).cast("int").alias("cell"),
    ), "sizes")
    found = rows.groupBy("cell").agg(F.sum("size").alias("size")).toPandas()
    sizes = np.zeros(cells, np.int64)
    sizes[found["cell"]] = found["size"]
    cuts = F.array(*[F.lit(int(c)) for c in minimax_cuts(sizes, shards)]).cast("array<int>")
    placed = rows.withColumn("shard", F.size(F.filter(cuts, lambda cut: cut <= F.col("cell"))))
    # A shard's rows are numbered in slices of about 100,000, and each slice starts where the one before ends.
    slices = max(1, -(-rows.count() // (100_000 * shards)))
    placed = placed.withColumn("slice", F.pmod(F.xxhash64("doc_id", "cell"), F.lit(slices)).cast("int"))
    starts = placed.groupBy("shard", "slice").agg(F.count(F.lit(1)).alias("n")).withColumn(
        "start", F.sum("n").over(Window.partitionBy("shard").orderBy("slice")) - F.col("n"))
    numbered = placed.withColumn(
        "place", F.row_number().over(Window.partitionBy("shard", "slice").orderBy("doc_id", "text_crc32")) - 1)
    return numbered.join(F.broadcast(starts) if shards * slices <= 100_000 else starts, ["shard", "slice"]).select(
        "doc_id", "size", "text_crc32", "shard", (F.col("start") + F.col("place")).cast("bigint").alias("slot"))
