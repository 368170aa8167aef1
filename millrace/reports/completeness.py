"""Completeness checks: reconcile landed files with the raw table, and raw with clean events.

Tables are compared with a union and group-by instead of a join. Rows are therefore aggregated
before the shuffle, so a heavily duplicated uuid causes neither data skew nor join fan-out.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    count,
    count_distinct,
    count_if,
    least,
    lit,
    try_make_timestamp_ntz,
    when,
    zeroifnull,
)

from millrace.events import has_valid_pair
from millrace.functions.casts import utc_date, whole_number
from millrace.operators.joins import sum_by_keys
from millrace.sources.exports import SOURCE_FILE
from millrace.sources.tables import read_dataset


def reconcile_file_counts(landed: DataFrame, raw: DataFrame) -> DataFrame:
    """Return the landed file count, the source file count in ``raw``, and their difference."""
    counts = sum_by_keys(
        (),
        landed.agg(count("*").alias("files_landed")),
        raw.agg(count_distinct(SOURCE_FILE).alias("files_ingested")),
    )
    return counts.withColumn("difference", col("files_landed") - col("files_ingested"))


def find_unmatched_files(landed: DataFrame, raw: DataFrame) -> DataFrame:
    """Return the files that appear in only one of ``landed`` and ``raw``.

    The status is ``gone`` for a loaded file that is no longer listed, ``not_loaded`` for a listed
    export that was not ingested, and ``no_data`` for an empty file or a marker file.
    """
    loaded = raw.groupBy(col(SOURCE_FILE).alias("file_name")).count()
    is_listed = col("size_bytes").isNotNull()
    is_loaded = col("count").isNotNull()
    has_data = (col("size_bytes") > 0) & col("file_name").endswith(".json")
    status = when(is_loaded, "gone").when(has_data, "not_loaded").otherwise("no_data")
    return (
        landed.join(loaded, "file_name", "full")
        .where(is_listed != is_loaded)
        .select(
            "file_name",
            status.alias("status"),
            "size_bytes",
            "modified_at",
            zeroifnull("count").alias("row_count"),
        )
    )


def file_statuses(listed: DataFrame, loaded: DataFrame) -> DataFrame:
    """Add a row count and status (loaded, empty or not_loaded) to each listed file, by ``path``."""
    row_counts = loaded.groupBy("path").agg(F.sum("row_count").alias("row_count"))
    status = (
        when(col("row_count") > 0, "loaded")
        .when(col("size_bytes") == 0, "empty")
        .otherwise("not_loaded")
    )
    return (
        listed.join(row_counts, "path", "left")
        .fillna(0, "row_count")
        .withColumn("status", status)
    )


def rows_per_file(raw: DataFrame) -> DataFrame:
    """Count the rows and distinct uuids in each source file."""
    return raw.groupBy(SOURCE_FILE).agg(
        count("*").alias("row_count"), count_distinct("uuid").alias("uuid_count")
    )


def reconcile_pair_counts(raw: DataFrame, clean: DataFrame) -> DataFrame:
    """Compare distinct raw event counts with clean row counts per app and event type."""

    def group_keys(app_column: str) -> tuple[Column, str]:
        return whole_number(col(app_column)).alias("app"), "event_type"

    counts = sum_by_keys(
        ["app", "event_type"],
        raw.groupBy(*group_keys("app")).agg(count_distinct("uuid").alias("raw_uuids")),
        clean.groupBy(*group_keys("id_app")).agg(count("*").alias("clean_rows")),
    )
    return counts.withColumn("difference", col("raw_uuids") - col("clean_rows"))


def event_differences(raw: DataFrame, warehouse: DataFrame) -> DataFrame:
    """Return uuids that are missing from one table or differ in app, event type or user."""
    versions = _count_rows_by_side(
        raw.select("uuid", "app", "event_type", "user_id"),
        warehouse.select("uuid", "id_app", "event_type", "id_user"),
    )
    status = (
        when(col("warehouse_rows") == 0, "raw_only")
        .when(col("raw_rows") == 0, "warehouse_only")
        .otherwise("different")
    )
    return (
        versions.groupBy("uuid")
        .agg(
            bool_and("shared").alias("agrees"),
            F.sum("raw_rows").alias("raw_rows"),
            F.sum("warehouse_rows").alias("warehouse_rows"),
        )
        .where("NOT agrees")
        .select("uuid", status.alias("status"), "raw_rows", "warehouse_rows")
    )


def daily_differences(raw: DataFrame, warehouse: DataFrame) -> DataFrame:
    """Count distinct events per day in each table, and those that have that date in both."""
    midnight = try_make_timestamp_ntz("year", "month", "day", lit(0), lit(0), lit(0))
    partition_date = when(col("year").between(1, 9999), midnight.cast("date"))
    events = _count_rows_by_side(
        raw.select("uuid", utc_date(col("event_time")).alias("event_date")),
        warehouse.select("uuid", partition_date),
    )
    return events.groupBy("event_date").agg(
        count_if(col("raw_rows") > 0).alias("raw_uuids"),
        count_if(col("warehouse_rows") > 0).alias("warehouse_uuids"),
        count_if("shared").alias("shared_uuids"),
    )


def compare_clean_pipelines(raw: DataFrame) -> DataFrame:
    """Count the rows the deduplication and validation pipelines keep per app and event type."""
    row_count = count("*")
    uuid_count = count("uuid")
    distinct_count = count_distinct("uuid")
    return (
        raw.where(has_valid_pair())
        .groupBy(whole_number(col("app")).alias("app"), "event_type")
        .agg(
            row_count.alias("raw_rows"),
            (distinct_count + (row_count > uuid_count).cast("int")).alias(
                "upsert_rows"
            ),
            uuid_count.alias("silver_rows"),
            (uuid_count - distinct_count).alias("repeated_rows"),
            (row_count - uuid_count).alias("null_uuid_rows"),
        )
    )


def files_landed_vs_ingested(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the landed and ingested file counts in ``data_dir``."""
    return reconcile_file_counts(
        *_read_datasets(spark, data_dir, "landed_files", "raw_events")
    )


def files_out_of_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the files in ``data_dir`` that are listed but not loaded, or vice versa."""
    return find_unmatched_files(
        *_read_datasets(spark, data_dir, "landed_files", "raw_events")
    )


def reconcile_raw_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the raw and warehouse tables in ``data_dir`` by app and event type."""
    return reconcile_pair_counts(
        *_read_datasets(spark, data_dir, "raw_events", "warehouse_events")
    )


def reconcile_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the raw and warehouse tables in ``data_dir`` by event uuid."""
    return event_differences(
        *_read_datasets(spark, data_dir, "raw_events", "warehouse_events")
    )


def reconcile_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the raw and warehouse tables in ``data_dir`` by event date."""
    return daily_differences(
        *_read_datasets(spark, data_dir, "raw_events", "warehouse_events")
    )


def compare_clean_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the two cleaning pipelines' expected row counts for the raw table in ``data_dir``."""
    return compare_clean_pipelines(read_dataset(spark, data_dir, "raw_events"))


def _count_rows_by_side(raw: DataFrame, warehouse: DataFrame) -> DataFrame:
    """Count each distinct row with a non-null uuid in both tables, matching columns by position."""
    counts = sum_by_keys(
        raw.columns,
        raw.withColumn("raw_rows", lit(1)),
        warehouse.toDF(*raw.columns).withColumn("warehouse_rows", lit(1)),
    )
    is_shared = least("raw_rows", "warehouse_rows") > 0
    return counts.where("uuid IS NOT NULL").withColumn("shared", is_shared)


def _read_datasets(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_dataset(spark, data_dir, name) for name in names]
