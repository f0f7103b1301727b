"""Exact ranks and new ids at any size, without funnelling a group into one task.

A window ``row_number() OVER (PARTITION BY g ORDER BY o)`` sends every row of
a group to one task. When one campaign holds a large share of all messages
that task holds that share of the table. ``rank_within`` gives the same
numbers while spreading every group over many tasks:

1. range-partition the rows by ``(group, order)``: the sampled boundaries cut
   a hot group into many partitions, and each partition holds one contiguous
   slice of the total order;
2. sort each partition and number its rows locally;
3. count rows per ``(group, partition)`` - at most ``groups + partitions``
   rows - and turn the counts into offsets with a running sum;
4. add each row's offset to its local number.

The offsets table is small by construction, so it is broadcast. The sampled
range boundaries depend on the order rows arrive in, so the numbered rows are
written once (Parquet, in the shared folder) and both the counts and the final
numbers come from that one copy; the counts read only three of its columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from herald.sources.tables import pin

_LOCAL = "__local_index"
_PART = "__partition"


def rank_within(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column | str],
    rank_col: str = "rank",
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``rank_col``: the 1-based position of each row inside its group.

    ``order`` must be a total order (end it with a unique key); ranks are then
    exact and do not depend on how the input is partitioned. Use it where the
    number of groups is bounded (campaigns, a single group), since the offsets
    table has one row per (group, partition).
    """
    keys = [F.col(g) for g in group_cols] + [F.col(o) if isinstance(o, str) else o for o in order]
    # Without a fixed count, adaptive execution merges small neighbouring ranges, so few rows make few files.
    ranges = df.repartitionByRange(num_partitions, *keys) if num_partitions else df.repartitionByRange(*keys)
    local = pin(
        ranges
        .sortWithinPartitions(*keys)
        .withColumn(_PART, F.spark_partition_id())
        # Consecutive inside a partition, in the sorted order.
        .withColumn(_LOCAL, F.monotonically_increasing_id()),
        "ranked",
    )
    by_group = [F.col(g) for g in group_cols]
    counts = local.groupBy(*group_cols, _PART).agg(
        F.count(F.lit(1)).alias("__rk_n"), F.min(_LOCAL).alias("__rk_first")
    )
    running = Window.partitionBy(*by_group).orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        *group_cols,
        _PART,
        "__rk_first",
        F.coalesce(F.sum("__rk_n").over(running), F.lit(0)).alias("__rk_before"),
    )
    offsets = offsets.select(*[F.col(c).alias(f"__o_{c}") for c in offsets.columns])
    cond = F.col(_PART) == F.col(f"__o_{_PART}")
    for g in group_cols:
        cond = cond & F.col(g).eqNullSafe(F.col(f"__o_{g}"))
    ranked = local.join(F.broadcast(offsets), on=cond, how="inner")
    ranked = ranked.select(*local.columns, F.col("__o___rk_first").alias("__rk_first"), F.col("__o___rk_before").alias("__rk_before"))
    return ranked.withColumn(
        rank_col, (F.col("__rk_before") + F.col(_LOCAL) - F.col("__rk_first") + 1).cast("bigint")
    ).drop(_PART, _LOCAL, "__rk_first", "__rk_before")


def assign_new_ids(
    df: DataFrame,
    order: Sequence[Column | str],
    floor: Column,
    id_col: str = "id",
) -> DataFrame:
    """Number rows ``floor + 1, floor + 2, ...`` in ``order`` (a total order).

    ``floor`` is a scalar column, usually the current maximum id, so the new ids
    are unique, above every existing id, and the same however the input is
    partitioned.
    """
    ranked = rank_within(df, [], order, rank_col="__rank")
    return ranked.withColumn(id_col, (floor + F.col("__rank")).cast("bigint")).drop("__rank")
