"""Streaming event deduplication, either unbounded or within a time horizon."""

import math
from collections.abc import Iterable, Iterator, Sequence
from datetime import timedelta

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, lit, unix_date
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from millrace.functions.casts import utc_time
from millrace.operators.append import regroup
from millrace.operators.insert_only import (
    PACKED_SCAN_SETTINGS,
    find_missing_rows,
    packed,
    scaled_shuffle_partitions,
    unpack_rows,
)
from millrace.operators.joins import sum_by_keys
from millrace.session import default_settings
from millrace.sources.catalog import TableSpec, create_table
from millrace.sources.exports import SOURCE_FILE
from millrace.sources.tables import dataset_path, stream_table
from millrace.sources.workspace import Workspace
from millrace.streaming.runner import (
    AVAILABLE_NOW,
    Batch,
    append_stateful_stream,
    run_stream,
)

# Columns that distinguish separate deliveries of an event.
DELIVERY_COLUMNS = (
    "uuid",
    "app",
    "event_type",
    "user_id",
    "device_id",
    "event_time",
    "processed_time",
    SOURCE_FILE,
)


def deduplicate_by_keys(stream_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep the first row for each key, however late duplicates arrive. Null keys compare equal.

    A streaming ``dropDuplicates`` shuffles every row to the task holding its key's state, so a hot
    key with a third of the rows would delay the batch. To limit skew, each input task first
    deduplicates its own Arrow batches; only the key columns leave the JVM for this step.
    """

    @arrow_udf("boolean")
    def is_first_in_batch(*columns: pa.Array) -> pa.Array:
        key_table = pa.table([*columns, np.arange(len(columns[0]))], [*keys, "_row"])
        first_indices = key_table.group_by(keys, use_threads=False).aggregate(
            [("_row", "min")]
        )
        return pc.is_in(key_table["_row"], first_indices["_row_min"]).combine_chunks()

    keys = list(keys)
    return stream_df.where(
        is_first_in_batch.asNondeterministic()(*keys)
    ).dropDuplicates(keys)


def count_and_flag_first_occurrences(keys_df: DataFrame) -> DataFrame:
    """Count the rows of the stream ``keys_df`` and flag first occurrences in a single pass.

    Each distinct key is emitted once with ``is_first`` true, however late duplicates arrive. It is
    also emitted with ``is_first`` false, as one or more partial counts whose ``copies`` sum to its
    row count. Counts are pre-aggregated before the shuffle, so a hot key cannot overload a task.
    """
    key_columns = keys_df.columns

    def count_per_batch(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.table(batch).group_by(key_columns, use_threads=False)
            counts = groups.aggregate([([], "count_all")]).rename_columns(
                [*key_columns, "copies"]
            )
            yield from counts.to_batches()

    schema = StructType([*keys_df.schema, StructField("copies", LongType())])
    # Stateful deduplication needs this shuffle anyway; doing it here lets both branches reuse it.
    partial_counts_df = keys_df.mapInArrow(count_per_batch, schema).repartition(
        *key_columns
    )
    first_seen_df = partial_counts_df.dropDuplicates(key_columns).withColumn(
        "is_first", lit(True)
    )
    return partial_counts_df.withColumn("is_first", lit(False)).unionByName(
        first_seen_df
    )


def deduplicate(
    events_df: DataFrame,
    table: str,
    progress: str,
    *,
    every: str | None = AVAILABLE_NOW,
) -> StreamingQuery:
    """Append the first row for each uuid in the stream ``events_df`` to ``table``.

    All previously seen uuids are kept in the state store, so the cost of a batch is independent
    of the table size.
    """
    spec = TableSpec(table, comment="Events without repeated uuids")
    target_table = create_table(events_df.sparkSession, spec, events_df.schema)
    deduplicated_df = deduplicate_by_keys(events_df, ["uuid"])
    return append_stateful_stream(deduplicated_df, target_table, progress, every=every)


def with_processing_time(events_df: DataFrame) -> DataFrame:
    """Add the processing timestamp and date, dropping events without a uuid or a parseable time."""
    return (
        events_df.withColumn("ts_processed", utc_time(col("processed_time")))
        .dropna(subset=["uuid", "ts_processed"])
        .withColumn("processed_date", col("ts_processed").cast("date"))
    )


def deduplicate_within(
    events_df: DataFrame,
    table: str,
    progress: str,
    *,
    horizon: timedelta = timedelta(hours=24),
    every: str | None = AVAILABLE_NOW,
) -> StreamingQuery:
    """Append ``with_processing_time(events_df)`` to ``table``, deduplicated within ``horizon``.

    A uuid is deduplicated for at least ``horizon`` of processing time; later duplicates may remain.

    The date-partitioned target table serves as the state: each batch reads only the partitions
    within the horizon of its own dates. A watermark would also bound the state, but it drops late
    rows, and one incorrect timestamp far in the future would make all subsequent events late.
    """
    events_df = with_processing_time(events_df)
    spec = TableSpec(
        table, ("processed_date",), f"Events without repeats within {horizon}"
    )
    target_table = create_table(events_df.sparkSession, spec, events_df.schema)
    horizon_days = math.ceil(horizon / timedelta(days=1))
    epoch_day = unix_date("processed_date")

    def insert_new_rows(batch: Batch) -> None:
        rows_per_day = dict(batch.rows.groupBy(epoch_day).count().collect())
        days_to_scan = {
            day + offset
            for day in rows_per_day
            for offset in range(-horizon_days, horizon_days + 1)
        }
        row_count = sum(rows_per_day.values())
        new_rows_df = find_missing_rows(
            batch.rows,
            batch.read(target_table).where(epoch_day.isin(sorted(days_to_scan))),
            ["uuid"],
            row_count=row_count,
            prefer=["ts_processed"],
        )
        with scaled_shuffle_partitions(batch.spark, row_count):
            batch.append(
                regroup(unpack_rows(new_rows_df), target_table.partition_by),
                target_table,
            )

    packed_df = packed(events_df, "uuid", "ts_processed", "processed_date")
    with default_settings(events_df.sparkSession, PACKED_SCAN_SETTINGS):
        return run_stream(
            packed_df,
            insert_new_rows,
            name=table,
            progress=progress,
            every=every,
            cache=True,
        )


def count_input_output_rows(events_df: DataFrame, output_df: DataFrame) -> DataFrame:
    """Count the input and output rows of ``deduplicate_within`` for each uuid."""
    return sum_by_keys(
        ["uuid"],
        with_processing_time(events_df).select("uuid", lit(1).alias("copies_in")),
        output_df.select("uuid", lit(1).alias("copies_out")),
    )


def stream_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream raw events from ``data_dir`` into a table deduplicated by uuid, and return its rows."""
    workspace = Workspace.create(spark)
    table = workspace.table("unique_events")
    events_df = stream_table(spark, dataset_path(data_dir, "raw_events"))
    deduplicate(events_df, table, workspace.progress("unique_events"))
    return spark.table(table).select(*DELIVERY_COLUMNS)
