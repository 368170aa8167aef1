"""Helpers for building small test corpora. All texts in these tests are synthetic."""

from collections.abc import Iterable
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from millrace.sources.tables import create_local_dataframe

WORDS = """
    the a of and to in is that it for with as on be at this from river garden window letter market
    morning evening little yellow better coffee street follow bridge summer winter people school
    reads walks opens carries brings finds quiet bright slowly often again together station ladder
""".split()


def random_text(rng: Random, num_words: int) -> str:
    return " ".join(rng.choices(WORDS, k=num_words))


def create_documents_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return create_local_dataframe(spark, list(rows), "doc_id long, text string")


def create_embeddings_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return create_local_dataframe(
        spark, list(rows), "vec_id long, embedding array<double>"
    )


def add_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add a literal column for each of ``names``, with the column name as its value."""
    return df.withColumns({name: lit(name) for name in names})
