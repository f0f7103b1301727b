"""Importance resampling: documents that look like a target text, drawn without replacement.

Two generative models are estimated from hashed character trigrams: one of the
target documents, one of the whole corpus. A document's log weight is the mean
log ratio of the two over its trigrams, times ``sharpness``. Adding Gumbel noise
and keeping the highest sums draws documents with those weights.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from herald.llm.words import text_bytes
from herald.sources.tables import pin

BUCKETS = 1 << 16
CHUNK = 1 << 20


def trigram_buckets(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """``(first, end, buckets, offsets)`` for runs of texts of about ``CHUNK`` bytes; texts of under 3 bytes have none."""
    data, offsets = text_bytes(texts)
    at = 0
    while at < len(texts):
        end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + CHUNK, side="right")) - 1)
        part = data[offsets[at] : offsets[end]].astype(np.uint32)
        codes = part[:-2] << np.uint32(16) | part[1:-1] << np.uint32(8) | part[2:]
        buckets = (codes * np.uint32(2654435761)) >> np.uint32(16)
        bounds = offsets[at : end + 1] - offsets[at]
        inside = np.ones(len(buckets), bool)
        for k in (1, 2):  # sequences that run into the next text
            over = bounds[1:-1] - k
            inside[over[(over >= 0) & (over < len(inside))]] = False
        yield at, end, buckets[inside], np.concatenate([[0], np.cumsum(inside)])[np.minimum(bounds, len(inside))]
        at = end


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals = np.zeros((2, BUCKETS), np.int64)
    for batch in batches:
        wanted = batch.column("wanted").to_numpy(zero_copy_only=False)
        for first, end, buckets, offsets in trigram_buckets(batch.column("text")):
            totals[0] += np.bincount(buckets, minlength=BUCKETS)
            chosen = np.repeat(wanted[first:end], np.diff(offsets))
            totals[1] += np.bincount(buckets[chosen], minlength=BUCKETS)
    seen = np.flatnonzero(totals[0])
    yield pa.RecordBatch.from_arrays([pa.array(seen), *(pa.array(t[seen]) for t in totals)], ["bucket", "raw", "target"])


def _weigh(ratio):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = np.zeros(len(batch))
            for first, end, buckets, offsets in trigram_buckets(batch.column("text")):
                sums = np.concatenate([[0], np.cumsum(ratio.value[buckets], dtype=np.float64)])
                out[first:end] = (sums[offsets[1:]] - sums[offsets[:-1]]) / np.maximum(np.diff(offsets), 1)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("text_hash"), pa.array(out)], ["doc_id", "text_hash", "ratio"])
    return run


def highest(rows: DataFrame, key: str, count: int) -> float:
    """The ``count``-th highest value of a double column, by counting in ever finer ranges."""
    low, high = rows.agg(F.min(key), F.max(key)).first()
    while low < high:
        step = (high - low) / 4096
        if low + step <= low or high - step >= high:
            break
        cell = F.least(F.floor((F.col(key) - low) / step), F.lit(4095))
        inside = rows.filter(F.col(key).between(low, high)).groupBy(cell.alias("cell")).agg(
            F.count(F.lit(1)).alias("n"), F.min(key).alias("low"), F.max(key).alias("high")).collect()
        for found in sorted(inside, key=lambda r: -r["cell"]):
            if count <= found["n"]:
                low, high = found["low"], found["high"]
                break
            count -= found["n"]
    return low


def resample(documents: DataFrame, target: DataFrame, share: float, sharpness: float = 100.0, seed: int = 1,
             sample: int = 20_000) -> DataFrame:
    """``doc_id, log_weight, kept``: a draw of ``share`` of all documents, weighted towards ``target``.

    ``target`` has the ``doc_id`` of documents that are as wanted; its model is
    estimated from at most ``sample`` of them, chosen by a hash of the id, while the
    raw model counts every document. Texts of under three bytes and null texts weigh
    as much as an average text (0). Rows that repeat an id and text share one fate. The
    draw depends on ids, texts and ``seed`` alone. Keys that tie at the edge are all kept.
    """
    spark = documents.sparkSession
    chosen = target.select("doc_id").filter("doc_id is not null").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    marked = documents.select("doc_id", "text").join(F.broadcast(chosen.withColumn("wanted", F.lit(True))), "doc_id", "left")
    counted = marked.select("text", F.coalesce("wanted", F.lit(False)).alias("wanted")).mapInArrow(
        _count, "bucket bigint, raw bigint, target bigint").groupBy("bucket").agg(F.sum("raw").alias("raw"), F.sum("target").alias("target")).toArrow()
    totals = np.zeros((2, BUCKETS))
    for k, name in enumerate(("raw", "target")):
        totals[k, counted["bucket"].to_numpy()] = counted[name].to_numpy()
    # The raw model smooths the target's, so a trigram that the sample lacks by chance weighs little.
    raw = (totals[0] + 1) / (totals[0].sum() + BUCKETS)
    wanted = (totals[1] + 100_000 * raw) / (totals[1].sum() + 100_000)
    ratio = spark.sparkContext.broadcast(np.log(wanted / raw).astype(np.float32))
    weighed = documents.select("doc_id", "text", F.xxhash64("text").alias("text_hash")).mapInArrow(
        _weigh(ratio), "doc_id bigint, text_hash bigint, ratio double")
    uniform = (F.shiftrightunsigned(F.xxhash64("doc_id", "text_hash", F.lit(seed)), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
    drawn = pin(weighed.select("doc_id", (F.col("ratio") * sharpness).alias("log_weight"), (-F.log(-F.log(uniform))).alias("noise")).withColumn(
        "key", F.col("log_weight") + F.col("noise")), "weights")
    count = round(drawn.count() * share)
    if count <= 0:
        return drawn.select("doc_id", "log_weight", F.lit(False).alias("kept"))
    return drawn.select("doc_id", "log_weight", (F.col("key") >= highest(drawn, "key", count)).alias("kept"))
