"""Raw table profiling: partitions, cast failures, duplicates, property keys and column stats."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    hll_sketch_estimate,
    inline,
    isnull,
    length,
    lit,
    posexplode,
    sha2,
    struct,
    to_json,
    unhex,
)

from millrace.events import RAW_PARTITIONS, TIMESTAMP_COLUMNS
from millrace.functions.casts import flag, utc_time
from millrace.functions.names import quoted
from millrace.functions.sketches import distinct_sketch
from millrace.operators.joins import join_null_safe, union_by_name
from millrace.sources.exports import SOURCE_FILE
from millrace.sources.tables import create_local_dataframe, read_dataset
from millrace.sources.text_schema import field_counts

PROPERTY_COLUMNS = ("event_properties", "user_properties")


def partition_row_counts(raw: DataFrame, *extra_keys: str) -> DataFrame:
    """Count rows per app and event type. Empty strings belong to the null partition."""
    normalized = raw.replace("", None, RAW_PARTITIONS)
    return normalized.groupBy(*extra_keys, *RAW_PARTITIONS).agg(
        count("*").alias("row_count")
    )


def count_cast_failures(raw: DataFrame) -> DataFrame:
    """Count the values that would silently become null in each column cast during cleaning."""
    casts = {"paying": flag, **dict.fromkeys(TIMESTAMP_COLUMNS.values(), utc_time)}

    def build_cast_stats(name: str) -> Column:
        converted_count = count(casts[name](col(name)))
        return struct(
            lit(name).alias("column_name"),
            (count("*") - count(name)).alias("null_count"),
            converted_count.alias("converted_count"),
            (count(name) - converted_count).alias("failed_count"),
        )

    return raw.agg(array(*map(build_cast_stats, casts)).alias("outcomes")).select(
        inline("outcomes")
    )


def find_duplicate_events(raw: DataFrame) -> DataFrame:
    """Return duplicated uuids with their counts of rows, files, versions and partitions.

    Row content is shuffled as a SHA-256 digest. The expensive distinct counts run only on rows
    with duplicated uuids, which are a small fraction of the table.
    """
    content = array(*(quoted(name) for name in raw.columns if name != SOURCE_FILE))
    rows_with_uuid = raw.where("uuid IS NOT NULL")
    duplicate_uuids = (
        rows_with_uuid.groupBy("uuid").count().where("count > 1").select("uuid")
    )
    hashed_rows = rows_with_uuid.select(
        "uuid",
        SOURCE_FILE,
        struct(*RAW_PARTITIONS).alias("pair"),
        unhex(sha2(to_json(content), 256)).alias("version"),
    )
    return (
        join_null_safe(hashed_rows, duplicate_uuids, ["uuid"], "semi")
        .groupBy("uuid")
        .agg(
            count("*").alias("copies"),
            count_distinct(SOURCE_FILE).alias("file_count"),
            count_distinct("version").alias("version_count"),
            count_distinct("pair").alias("pair_count"),
        )
    )


def profile_property_keys(raw: DataFrame) -> DataFrame:
    """Return the top-level JSON property keys per event type and how often they are populated."""

    def count_property_keys(column: str) -> DataFrame:
        labelled = raw.withColumn("source_column", lit(column))
        return field_counts(labelled, column, by=["event_type", "source_column"])

    return union_by_name(*map(count_property_keys, PROPERTY_COLUMNS)).withColumnRenamed(
        "field", "property"
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute null, empty and approximate distinct counts and max length for each string column."""
    row_values = array(*map(quoted, df.columns))
    cells = df.select(posexplode(row_values).alias("position", "cell"))
    profiles = cells.groupBy("position").agg(
        count_if(isnull("cell")).alias("null_count"),
        count_if(col("cell") == "").alias("empty_count"),
        F.max(length("cell")).alias("max_length"),
        hll_sketch_estimate(distinct_sketch("cell")).alias("approx_distinct"),
    )
    indexed_columns = list(enumerate(df.columns))
    return (
        create_local_dataframe(
            df.sparkSession, indexed_columns, "position int, column_name string"
        )
        .join(profiles, "position", "left")
        .drop("position")
        .fillna(0, ["null_count", "empty_count", "approx_distinct"])
    )


def partition_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count for each partition of the raw table in ``data_dir``."""
    return partition_row_counts(read_dataset(spark, data_dir, "raw_events"))


def cast_failure_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count boolean and timestamp cast failures for the raw table in ``data_dir``."""
    return count_cast_failures(read_dataset(spark, data_dir, "raw_events"))


def duplicate_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duplicate events from the raw table in ``data_dir``."""
    return find_duplicate_events(read_dataset(spark, data_dir, "raw_events"))


def property_key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the JSON property keys of the raw table in ``data_dir``."""
    return profile_property_keys(read_dataset(spark, data_dir, "raw_events"))


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of the raw table in ``data_dir``."""
    return profile_columns(read_dataset(spark, data_dir, "raw_events"))
