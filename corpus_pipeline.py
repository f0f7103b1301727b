"""From raw documents to token ids: the stages of a training corpus, in order.

Each stage takes the session, the documents that the stage before kept, and the
folder with the tables ``labels`` and ``benchmark``. All but the last return the
columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from herald.llm.decontamination import without_contaminated
from herald.llm.lines import dedup_lines
from herald.llm.near_duplicates import one_of_each
from herald.llm.queries import table
from herald.llm.tokenizer import encode_documents
from herald.llm.toxicity import fit_classifier, without_toxic
from herald.sources.tables import pin


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that a classifier trained on the labelled ones calls toxic."""
    return without_toxic(docs, fit_classifier(docs, table(spark, sf_dir, "labels")))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one occurrence of each line that repeats, exactly or nearly."""
    return dedup_lines(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return one_of_each(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that repeat a benchmark item, edited or not."""
    return without_contaminated(docs, table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of each document, and the text that they decode to."""
    keep = tuple(c for c in docs.columns if c not in ("text", "token_ids", "decoded", "n_tokens"))
    return encode_documents(docs, keep=keep, decoded=True).withColumn("n_tokens", F.size("token_ids"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_benchmark_passages),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``; each result is written and read again."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = pin(stage(spark, docs, sf_dir), name)
    return docs
