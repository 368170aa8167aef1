"""Queries that run the operators with production settings on the tables in a data directory.

Results are intended for auditing operator output, so long texts and token lists are hashed.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    crc32,
    lit,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from millrace.llm import (
    bpe,
    neighbours,
    packing,
    pii,
    sharding,
    simhash,
    top_k,
    toxicity,
)
from millrace.llm.pii_patterns import KINDS
from millrace.sources.tables import read_dataset

NUM_SHARDS = 24


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the 10 nearest neighbours of each id divisible by 100."""
    df = read_dataset(spark, data_dir, "embeddings")
    return neighbours.nearest_neighbours(df.where(col("vec_id") % 100 == 0), df, k=10)


def top_scoring_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the top 20 inner products of each id divisible by 20."""
    df = read_dataset(spark, data_dir, "embeddings")
    return top_k.top_inner_products(df.where(col("vec_id") % 20 == 0), df, k=20)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity and flag whether its label was ``held_out`` from training."""
    docs = read_dataset(spark, data_dir, "documents").select("doc_id", "text")
    return toxicity.score_toxicity(docs, toxicity_model(docs, data_dir)).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        (col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted"),
    )


def toxicity_model(docs: DataFrame, data_dir: str) -> toxicity.ToxicityModel:
    """Fit a model on ``docs`` using two thirds of the labels, holding out the rest for testing."""
    labels = read_dataset(docs.sparkSession, data_dir, "labels")
    return toxicity.fit_model(docs, labels.where(~_is_held_out()))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex-encoded SimHash fingerprint and near-duplicate group."""
    groups = simhash.near_duplicate_groups(read_dataset(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot across 24 shards balanced by byte size.

    Adding a shard requires a full rebalance, so ``grown_shard`` is always null.
    """
    return sharding.shard_documents(
        read_dataset(spark, data_dir, "documents"), NUM_SHARDS
    ).select(
        "doc_id",
        "size",
        crc32(col("text").cast("binary")).alias("text_crc32"),
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and hashes of its token ids and decoded text."""
    docs = read_dataset(spark, data_dir, "documents").select("doc_id", "text")
    return bpe.round_trip(docs, bpe.ByteBpe.load()).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(concat_ws(",", col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def pii_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, plus counts and a hash covering only the regex matches."""
    docs = read_dataset(spark, data_dir, "documents").select("doc_id", "text")
    pattern_spans = F.filter("spans", lambda span: span.by_pattern)

    def count_matches(kind: str) -> Column:
        return size(F.filter(pattern_spans, lambda span: span.kind == kind)).cast(
            "long"
        )

    def serialize_spans(spans: Column) -> Column:
        parts = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return concat_ws(",", parts)

    return pii.find_pii(docs, pii.bootstrap_tagger(docs)).select(
        "doc_id",
        *(count_matches(kind).alias(f"n_{kind}") for kind in KINDS),
        sha2(serialize_spans(pattern_spans), 256).alias("base_sha256"),
        serialize_spans(col("spans")).alias("spans"),
    )


def packed_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each chunk's position and checksum."""
    docs = read_dataset(spark, data_dir, "documents")
    chunks = packing.chunk_documents(docs, bpe.ByteBpe.load())
    return packing.pack_chunks(chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def _is_held_out() -> Column:
    return (crc32(col("doc_id").cast("string").cast("binary")) % 3).eqNullSafe(1)
