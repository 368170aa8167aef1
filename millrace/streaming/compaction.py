"""Incrementally maintain a compacted copy of a table that receives frequent small appends."""

from dataclasses import replace

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from millrace.operators.append import regroup
from millrace.sources.catalog import create_table, get_table_spec
from millrace.sources.tables import stream_table
from millrace.streaming.runner import append_stream


def compact_new_files(
    spark: SparkSession, source: str, target: str, progress: str
) -> StreamingQuery:
    """Append new rows from the ``source`` table to ``target`` as a few large files.

    Run it daily, downstream of an hourly load. Unlike ``operators.compaction.compact``, it rewrites
    each row only once, so its cost scales with the new data rather than the table size.
    """
    source_df = stream_table(spark, source)
    spec = replace(get_table_spec(spark, source), name=target, location=None)
    target_table = create_table(spark, spec, source_df.schema)
    target_table.add_columns(source_df.schema)
    return append_stream(
        source_df,
        target_table,
        progress,
        prepare=lambda df: regroup(df, target_table.partition_by),
    )
