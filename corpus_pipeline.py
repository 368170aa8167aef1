"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the session, the previous stage's output and the data directory. All stages except
the last preserve the input columns, regardless of their names. Every stage processes texts without
truncation, treats a null id like any other id, and returns an empty result for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from millrace.llm import bpe, packing, pii, queries, simhash, toxicity
from millrace.llm.frames import use_small_batches
from millrace.session import ScratchTables
from millrace.sources.tables import read_dataset


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the ``labels`` dataset.

    Null and empty texts are kept. Duplicate rows are either all kept or all dropped.
    """
    use_small_batches(spark)
    return toxicity.drop_toxic(docs, queries.toxicity_model(docs, data_dir))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each SimHash group.

    Null texts and texts with no words form one group. Duplicate rows are reduced to one.
    """
    use_small_batches(spark)
    return simhash.drop_near_duplicates(docs)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Redact PII in every text and set ``n_chars`` to the length of the redacted text.

    No rows are dropped. A null text stays null and has a null length.
    """
    use_small_batches(spark)
    redacted = pii.redact_pii(docs, pii.bootstrap_tagger(docs))
    return redacted.withColumn("n_chars", length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize and chunk the texts, then pack the chunks, with their ids, into training sequences.

    A null or empty text yields a single one-token chunk. Every row is packed; other columns are
    dropped.
    """
    use_small_batches(spark)
    return packing.pack_chunks(packing.chunk_documents(docs, bpe.ByteBpe.load()))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_dedup", drop_near_duplicates),
    ("pii", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` dataset in ``data_dir``.

    Each stage's output is materialized in the shared directory and deleted once the next stage's
    output has been written.
    """
    (_, first_stage), *remaining_stages = STAGES
    with ScratchTables() as scratch:
        docs = scratch.save(
            first_stage(spark, read_dataset(spark, data_dir, "documents"), data_dir)
        )
        for _, stage in remaining_stages:
            docs = scratch.replace(docs, stage(spark, docs, data_dir))
        return scratch.keep(docs)
