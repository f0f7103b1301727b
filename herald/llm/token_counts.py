"""Token totals by source, language and tokenizer version, kept up to date by changes.

A change inserts a document's count, deletes it, or revises it. Each becomes a
signed difference, so totals never need the corpus again: a batch of changes is
reduced to one row per group and written beside the earlier ones. A batch counts
from the moment its commit file exists. That file gets its name only once it is complete, and names one
written part, so a batch counts once however often it is sent and wherever a run stops. Now and then
the parts are merged into one, so that a read doesn't sum up every batch ever written.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

GROUPS = ("source", "lang", "tokenizer")
_SCHEMA = "source string, lang string, tokenizer string, documents bigint, tokens bigint"


def differences(changes: DataFrame) -> DataFrame:
    """One row per group with the signed sums of a batch.

    ``changes`` has the group columns, ``op`` (insert, delete or revise), ``tokens`` and
    ``previous_tokens`` (for revise). Null groups are groups of their own, null counts are
    0, and rows with another ``op`` are an error.
    """
    tokens, previous = F.coalesce("tokens", F.lit(0)), F.coalesce("previous_tokens", F.lit(0))
    op = F.col("op")
    wrong = F.raise_error(F.concat(F.lit("unknown change: "), F.coalesce(op, F.lit("null"))))
    documents = F.when(op == "insert", 1).when(op == "delete", -1).when(op == "revise", 0).otherwise(wrong.cast("int"))
    change = F.when(op == "insert", tokens).when(op == "delete", -tokens).otherwise(tokens - previous)
    return changes.groupBy(*GROUPS).agg(F.sum(documents).cast("bigint").alias("documents"), F.sum(change).cast("bigint").alias("tokens"))


def _file(spark: SparkSession, path: str):
    at = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return at, at.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _publish(spark: SparkSession, path: str, text: str) -> None:
    """Write a small file that appears under its name only when it is complete."""
    target, files = _file(spark, path)
    draft, _ = _file(spark, f"{path.rpartition('/')[0]}/.{uuid.uuid4().hex}")
    out = files.create(draft, False)
    out.write(text.encode())
    out.close()
    if not files.rename(draft, target) and not files.exists(target):
        raise OSError(f"{path} can't be written")


def _read(spark: SparkSession, folder: str) -> dict[int, str]:
    """The texts of the numbered files in a folder; none without the folder."""
    at, files = _file(spark, folder)
    if not files.exists(at):
        return {}
    rows = spark.read.text(folder, wholetext=True).select(F.input_file_name().alias("name"), "value").collect()
    return {int(r["name"].rpartition("/")[2]): r["value"] for r in rows}


def _parts(spark: SparkSession, ledger: str) -> tuple[dict[int, str], set[int], int]:
    """The parts that count, by batch (the merged ones under -1); the batches merged; and the number of merges."""
    merges = _read(spark, f"{ledger}/merges")
    part, *numbers = merges[max(merges)].split() if merges else [None]
    merged = set(map(int, numbers))
    parts = {n: p for n, p in _read(spark, f"{ledger}/commits").items() if n not in merged}
    return parts | ({-1: part} if part else {}), merged, len(merges)


def commit(changes: DataFrame, ledger: str, batch: int, merge_at: int = 100) -> bool:
    """Add a numbered batch (from 0) to the ledger folder; False if it was there already.

    Once ``merge_at`` parts have gathered, they are merged.
    """
    spark = changes.sparkSession
    marker, files = _file(spark, f"{ledger}/commits/{batch}")
    if files.exists(marker):
        return False
    part = f"{batch}-{uuid.uuid4().hex}"
    differences(changes).write.parquet(f"{ledger}/parts/{part}")
    _publish(spark, f"{ledger}/commits/{batch}", part)
    if len(_parts(spark, ledger)[0]) >= merge_at:
        merge(spark, ledger)
    return True


def merge(spark: SparkSession, ledger: str) -> None:
    """Sum up all parts so far in one; batches that are committed meanwhile stay parts of their own."""
    parts, merged, count = _parts(spark, ledger)
    part = f"merged-{uuid.uuid4().hex}"
    _sums(spark, ledger, parts).write.parquet(f"{ledger}/parts/{part}")
    covered = sorted(merged | set(parts) - {-1})
    _publish(spark, f"{ledger}/merges/{count}", " ".join([part, *map(str, covered)]))


def _sums(spark: SparkSession, ledger: str, parts: dict[int, str]) -> DataFrame:
    return spark.read.schema(_SCHEMA).parquet(*(f"{ledger}/parts/{p}" for p in parts.values())).groupBy(*GROUPS).agg(
        F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))


def totals(spark: SparkSession, ledger: str) -> DataFrame:
    """Documents and tokens of each group over all committed batches; groups that are back at no documents stay out."""
    parts, _, _ = _parts(spark, ledger)
    if not parts:
        return spark.createDataFrame([], _SCHEMA)
    return _sums(spark, ledger, parts).filter("documents != 0 or tokens != 0")
