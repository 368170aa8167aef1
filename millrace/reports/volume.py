"""Reports on actual and expected data volumes."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    dayofweek,
    desc,
    hll_sketch_estimate,
    hll_union_agg,
    try_divide,
    unix_date,
    zeroifnull,
)

from millrace.events import with_event_time
from millrace.functions.sketches import distinct_sketch
from millrace.sources.tables import read_dataset


def table_volume(warehouse_df: DataFrame) -> DataFrame:
    """Compute total rows, day count and average rows per day. Undated rows count as one day."""
    return (
        warehouse_df.groupBy("year", "month", "day")
        .count()
        .agg(
            zeroifnull(F.sum("count")).alias("total_rows"),
            count("*").alias("day_count"),
            avg("count").alias("avg_rows_per_day"),
        )
    )


def events_per_app(clean_df: DataFrame) -> DataFrame:
    """Return the exact distinct event count per app, in descending order."""
    counts_df = clean_df.groupBy("id_app").agg(
        count_distinct("uuid").alias("event_count")
    )
    return counts_df.orderBy(desc("event_count"))


def estimated_events_per_app(clean_df: DataFrame) -> DataFrame:
    """Count rows and estimate distinct events per app, shuffling HLL sketches instead of uuids."""
    return clean_df.groupBy("id_app").agg(
        count("*").alias("row_count"),
        hll_sketch_estimate(distinct_sketch("uuid")).alias("approx_event_count"),
    )


def active_devices(raw_df: DataFrame) -> DataFrame:
    """Estimate daily and trailing seven-day active devices per app.

    Weekly estimates come from merging the daily HLL sketches, so events are scanned only once.
    """
    week_window = (
        Window.partitionBy("app").orderBy(unix_date("event_date")).rangeBetween(-6, 0)
    )
    daily_df = (
        with_event_time(raw_df.where("device_id <> ''"))
        .groupBy("app", "event_date")
        .agg(
            count("*").alias("row_count"), distinct_sketch("device_id").alias("devices")
        )
    )
    return daily_df.select(
        "app",
        "event_date",
        "row_count",
        hll_sketch_estimate("devices").alias("approx_daily_devices"),
        hll_sketch_estimate(hll_union_agg("devices").over(week_window)).alias(
            "approx_weekly_devices"
        ),
    )


def expected_daily_volume(raw_df: DataFrame) -> DataFrame:
    """Return actual and expected daily row counts per app.

    Expected counts are a least-squares fit of a linear trend with one intercept per weekday. The
    slope is computed from deviations from the weekday means, so the fit has a closed form over one
    row per app and day.
    """
    daily_df = (
        with_event_time(raw_df)
        .groupBy("app", "event_date")
        .agg(count("*").alias("row_count"))
    )
    app_window = Window.partitionBy("app")
    weekday_window = Window.partitionBy("app", dayofweek("event_date"))
    epoch_day = unix_date("event_date")
    weekday_mean = col("level")
    offset = col("offset")
    centred_df = daily_df.withColumns(
        {
            "level": avg("row_count").over(weekday_window),
            "offset": epoch_day - avg(epoch_day).over(weekday_window),
        }
    )
    slope = try_divide(
        F.sum(offset * (col("row_count") - weekday_mean)).over(app_window),
        F.sum(offset * offset).over(app_window),
    )
    expected_rows = weekday_mean + zeroifnull(slope) * offset
    return centred_df.select(
        "app", "event_date", "row_count", expected_rows.alias("expected_rows")
    )


def warehouse_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report row and day counts for the warehouse table in ``data_dir``."""
    return table_volume(read_dataset(spark, data_dir, "warehouse_events"))


def distinct_events_per_app(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct events per app for the warehouse table in ``data_dir``."""
    return events_per_app(read_dataset(spark, data_dir, "warehouse_events"))


def approx_distinct_events_per_app(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct events per app for the warehouse table in ``data_dir``."""
    return estimated_events_per_app(read_dataset(spark, data_dir, "warehouse_events"))


def approx_active_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and weekly active devices for the raw events in ``data_dir``."""
    return active_devices(read_dataset(spark, data_dir, "raw_events"))


def daily_volume_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report actual and expected daily row counts per app for the raw events in ``data_dir``."""
    return expected_daily_volume(read_dataset(spark, data_dir, "raw_events"))
