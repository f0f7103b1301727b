"""Corpus jobs over a folder of tables: ``documents``, ``labels``, ``benchmark`` and ``embeddings``.

Each job takes the session and the folder, reads whole tables, and returns one
result. The operators themselves are in the sibling modules.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts of the three basic kinds, their digest, and all spans."""
    from herald.llm.secrets import find_secrets

    base = F.filter("spans", lambda s: s["kind"].isin("assign", "access", "hex"))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    return find_secrets(table(spark, folder, "documents")).select(
        "doc_id", count("assign"), count("access"), count("hex"),
        F.sha2(_joined(base), 256).alias("base_sha256"), _joined(F.col("spans")).alias("spans"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its group of near copies, on four-word shingles."""
    from herald.llm.near_duplicates import near_duplicates

    return near_duplicates(table(spark, folder, "documents"), width=4).select("doc_id", "n_shingles", "component_id", "kept")


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and digests of every document's token ids and decoded text."""
    from herald.llm.tokenizer import encode_documents

    return encode_documents(table(spark, folder, "documents"), decoded=True).select(
        "doc_id", F.size("token_ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in 24 shards of near-equal bytes."""
    from herald.llm.shards import shard_documents

    return shard_documents(table(spark, folder, "documents"), shards=24).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches by integer inner product for every fiftieth embedding."""
    from herald.llm.vector_search import top_k

    usable = "embedding is not null and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"
    vectors = table(spark, folder, "embeddings").filter(usable).select(
        "vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * 256)).alias("weights"))
    return top_k(vectors, F.col("vec_id") % 50 == 0, k=5)


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document; a fifth of all ids is never learnt from."""
    from herald.llm.toxicity import fit_classifier, score_documents

    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    documents = table(spark, folder, "documents").select("doc_id", "text")
    classifier = fit_classifier(documents, table(spark, folder, "labels").filter(~held_out))
    return score_documents(documents, classifier).select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that repeat at least half of a benchmark item, with the item and how much of it."""
    from herald.llm.decontamination import contaminated

    return contaminated(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def resampled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A draw of documents weighted towards those labelled good, as large as their share of the labels."""
    from herald.llm.resampling import resample

    labels = table(spark, folder, "labels")
    share = labels.agg(F.avg((F.col("quality") == 1).cast("double"))).first()[0] or 0.0
    return resample(table(spark, folder, "documents"), labels.filter("quality = 1"), share)


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the lines left out that occur elsewhere, exactly or nearly."""
    from herald.llm.lines import dedup_lines

    return dedup_lines(table(spark, folder, "documents"))


def documents_like_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """A draw of a tenth of the documents, weighted towards the wording of the benchmark."""
    from herald.llm.target_sampling import draw_like_target

    return draw_like_target(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def documents_without_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's length, and the digest of what is left without its repeated passages of 400 bytes and more."""
    from herald.llm.repeated_passages import without_repeated_passages

    return without_repeated_passages(table(spark, folder, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
