"""Exact top-k search by inner product, term at a time.

Vectors are sparse rows of integer weights. The candidates of a block are turned
into postings, one list of (candidate, weight) per dimension. Every dimension of
a block of queries scatters its weighted postings into a dense array of scores;
when all dimensions are done, a partial selection keeps each query's best. The
best of all blocks are merged by Spark.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

QUERIES, CANDIDATES = 1024, 4096


def _matrix(column: pa.Array, dimensions: int) -> np.ndarray:
    """Rows of at most ``dimensions`` weights, filled up with zeros."""
    lengths = np.diff(column.offsets.to_numpy())
    out = np.zeros((len(column), dimensions), np.int64)
    row = np.repeat(np.arange(len(column)), lengths)
    place = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    out[row, place] = column.flatten().to_numpy()
    return out


def accumulate(queries: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Scores of every query (rows) with every candidate, one dimension after another."""
    scores = np.zeros((len(queries), len(candidates)), np.int64)
    for term in range(min(queries.shape[1], candidates.shape[1])):
        posted, asking = np.flatnonzero(candidates[:, term]), np.flatnonzero(queries[:, term])
        added = np.multiply.outer(queries[asking, term], candidates[posted, term])
        if len(posted) == len(candidates) and len(asking) == len(queries):
            scores += added
        else:
            scores[np.ix_(asking, posted)] += added
    return scores


def _search(k: int):
    def run(groups: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in groups:
            for q_ids, q_rows, c_ids, c_rows in zip(*(batch.column(i) for i in range(4))):
                q_ids, c_ids = q_ids.values.to_numpy(), c_ids.values.to_numpy()
                width = max(len(x) for rows in (q_rows, c_rows) for x in rows.values)
                queries, candidates = _matrix(q_rows.values, width), _matrix(c_rows.values, width)
                order = np.argsort(c_ids, kind="stable")
                c_ids, candidates = c_ids[order], candidates[order]
                scores = accumulate(queries, candidates)
                scores[q_ids[:, None] == c_ids[None, :]] = np.iinfo(np.int64).min
                found: list[tuple[np.ndarray, ...]] = []
                for q, row in zip(q_ids, scores):
                    # Everything down to the k-th score, so that ties are settled by id.
                    least = np.partition(row, len(row) - k)[len(row) - k] if len(row) > k else row.min()
                    best = np.flatnonzero((row >= least) & (row > np.iinfo(np.int64).min))
                    best = best[np.argsort(-row[best], kind="stable")][:k]
                    found.append((np.full(len(best), q), c_ids[best], row[best]))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(x).astype(np.int64)) for x in zip(*found)], ["query_id", "vec_id", "score"])
    return run


def top_k(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """The ``k`` candidates with the highest inner product for each query.

    ``vectors`` has ``vec_id`` and ``weights`` (array<bigint>); rows where either is
    null, or a weight is, take no part. Every vector is a candidate of every query
    with another ``vec_id``. Rows that repeat a ``vec_id`` count once, with the
    smallest weights. Ties go to the smaller ``vec_id``. Returns ``query_id, rank,
    vec_id, score``; no vectors or no queries give no rows.

    The queries are cut into blocks, and each block of candidates meets each of
    them in a task of its own, so that memory depends on the block sizes alone.
    """
    usable = vectors.filter("vec_id is not null and weights is not null and not exists(weights, x -> x is null)")
    usable = usable.groupBy("vec_id").agg(F.min("weights").alias("weights"))
    sizes = usable.agg(F.count(F.lit(1)), F.count_if(is_query)).first()
    query_blocks, blocks = -(-sizes[1] // QUERIES), max(1, -(-sizes[0] // CANDIDATES))

    def packed(rows: DataFrame, name: str, count: int) -> DataFrame:
        return rows.groupBy(F.pmod(F.xxhash64("vec_id"), F.lit(max(1, count))).cast("int").alias(f"{name}_block")).agg(
            F.collect_list(F.struct("vec_id", "weights")).alias("rows")
        ).select(f"{name}_block", F.col("rows.vec_id").alias(f"{name}_ids"), F.col("rows.weights").alias(f"{name}_rows"))

    queries = packed(usable.filter(is_query), "query", query_blocks)
    candidates = packed(usable, "candidate", blocks).withColumn(
        "query_block", F.explode(F.sequence(F.lit(0), F.lit(max(0, query_blocks - 1)))))
    best = (
        candidates.join(queries, "query_block").repartition("query_block", "candidate_block")
        .select("query_ids", "query_rows", "candidate_ids", "candidate_rows")
        .mapInArrow(_search(k), "query_id bigint, vec_id bigint, score bigint"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
