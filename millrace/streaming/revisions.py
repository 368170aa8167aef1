"""Row versioning for append-only tables: batches append revisions and a view exposes the latest."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit
from pyspark.sql.types import LongType, StructField, StructType

from millrace.operators.compaction import compact_in_place
from millrace.sources.catalog import Table, TableSpec, create_table, open_table
from millrace.streaming.runner import Batch


def open_revisions_table(
    spark: SparkSession, view_name: str, schema: StructType
) -> Table:
    """Open or create ``<view_name>_revisions``, the table that backs the view."""
    spec = TableSpec(
        f"{view_name}_revisions", comment=f"The revisions of the rows of {view_name}"
    )
    return create_table(
        spark, spec, StructType([*schema, StructField("revision", LongType())])
    )


def with_revision(df: DataFrame, batch: Batch) -> DataFrame:
    """Add the batch ID as ``revision``, so that ordering is unaffected by driver clock skew."""
    return df.withColumn("revision", lit(batch.id).cast("bigint"))


def latest_revisions_sql(view_name: str, keys: Sequence[str]) -> str:
    """Build the SQL query that selects the latest revision for each key."""
    ranked_sql = (
        f"SELECT *, {_revision_rank_sql(keys)} AS age FROM {view_name}_revisions"
    )
    return f"SELECT * EXCEPT (revision, age) FROM ({ranked_sql}) WHERE age = 1"


def compact_revisions(spark: SparkSession, view_name: str, keys: Sequence[str]) -> None:
    """Drop superseded revisions to keep the view cheap to query. Call this between runs."""

    def get_latest_revisions(df: DataFrame) -> DataFrame:
        return (
            df.withColumn("age", expr(_revision_rank_sql(keys)))
            .where("age = 1")
            .drop("age")
        )

    compact_in_place(
        open_table(spark, f"{view_name}_revisions"), thin_out=get_latest_revisions
    )


def _revision_rank_sql(keys: Sequence[str]) -> str:
    return f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY revision DESC)"
