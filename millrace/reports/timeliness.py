"""Reports on event arrival lag, duplicate delays and partition freshness."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    inline,
    lit,
    percentile_approx,
    struct,
    when,
    zeroifnull,
)

from millrace.events import RAW_PARTITIONS
from millrace.functions.binding import expand_struct
from millrace.functions.casts import minute_index, seconds_between, utc_time
from millrace.operators.joins import join_null_safe, broadcast_if_small, union_by_name
from millrace.session import materialize
from millrace.sources.tables import read_dataset

# An event that takes longer than this to reach the server misses its hourly load.
LATE_AFTER_SECONDS = 3600

PERCENTILES = (50, 95, 99)

# Approximate percentiles have a relative rank error of at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 10_000

# Candidate state retention periods for streaming deduplication by uuid.
HORIZON_HOURS = (1, 6, 24, 72, 168, 720)


def compute_event_lags(raw_df: DataFrame, end_time_col: str) -> DataFrame:
    """Compute the lag in seconds from ``event_time`` to ``end_time_col`` for each event.

    Returns ``platform, happened, lag``. Drops events where either timestamp cannot be parsed.
    """
    timestamps = struct(utc_time(col("event_time")), utc_time(col(end_time_col)))
    lag = seconds_between(col("happened"), col("arrived")).cast("double")
    return (
        raw_df.select(
            "platform", expand_struct(timestamps).alias("happened", "arrived")
        )
        .dropna(subset=["happened", "arrived"])
        .select("platform", "happened", lag.alias("lag"))
    )


def daily_arrival_lag(raw_df: DataFrame) -> DataFrame:
    """Aggregate server arrival lag and late and early event counts by day and platform."""
    lag = col("lag")
    return (
        compute_event_lags(raw_df, "server_received_time")
        .groupBy(col("happened").cast("date").alias("event_date"), "platform")
        .agg(
            count("*").alias("row_count"),
            count_if(lag > LATE_AFTER_SECONDS).alias("late_count"),
            count_if(lag < 0).alias("early_count"),
            avg(lag).alias("avg_lag_seconds"),
            F.max(lag).alias("max_lag_seconds"),
        )
    )


def export_lag_percentiles(raw_df: DataFrame) -> DataFrame:
    """Compute approximate percentiles of the event-to-export lag for each platform."""
    quantiles = [percentile / 100 for percentile in PERCENTILES]
    estimates = percentile_approx("lag", quantiles, PERCENTILE_ACCURACY)
    return (
        compute_event_lags(raw_df, "processed_time")
        .groupBy("platform")
        .agg(
            count("*").alias("row_count"),
            *(
                estimates[index].alias(f"p{p}_seconds")
                for index, p in enumerate(PERCENTILES)
            ),
        )
    )


def duplicates_by_horizon(
    raw_df: DataFrame, horizon_hours: Sequence[int] = HORIZON_HOURS
) -> DataFrame:
    """Count duplicates within and beyond each horizon, measured from a uuid's first occurrence.

    Shows how many duplicates streaming deduplication would drop with that state retention period,
    and how many it might miss.
    """
    occurrences_df = (
        _processing_times(raw_df.where("uuid IS NOT NULL"), "uuid")
        .groupBy("uuid", "time")
        .count()
    )
    duplicate_uuids_df = (
        occurrences_df.groupBy("uuid")
        .agg(F.min("time").alias("first"), F.sum("count").alias("total"))
        .where("total > 1")
    )
    delay = seconds_between(col("first"), col("time"))
    duplicate_count = col("count") - (delay == 0).cast("int")

    def count_duplicates(hours: int) -> Column:
        within_count = zeroifnull(F.sum(when(delay < hours * 3600, duplicate_count)))
        return struct(
            lit(hours).alias("horizon_hours"),
            within_count.alias("repeats_within"),
            (zeroifnull(F.sum(duplicate_count)) - within_count).alias("repeats_beyond"),
        )

    counts = array(*map(count_duplicates, horizon_hours)).alias("outcomes")
    return (
        join_null_safe(occurrences_df, duplicate_uuids_df, ["uuid"], "inner")
        .agg(counts)
        .select(inline("outcomes"))
    )


def freshness(raw_df: DataFrame) -> DataFrame:
    """Compute the lag behind the latest data and the longest gap for each app and event type.

    Only each minute's min and max timestamps are shuffled. That is sufficient for partitions whose
    longest gap between minutes is at least their widest span within a minute. Only the remaining
    partitions' timestamps are rescanned and sorted.
    """
    minute = minute_index(col("time"))
    times_df = _processing_times(raw_df, *RAW_PARTITIONS).withColumn("minute", minute)
    partition_stats_df = materialize(_gaps_between_minutes(times_df))
    rescan_keys_df = broadcast_if_small(
        partition_stats_df.where("span > zeroifnull(gap)").select(*RAW_PARTITIONS)
    )
    intra_minute_gaps_df = _gaps_within_minutes(
        join_null_safe(times_df, rescan_keys_df, RAW_PARTITIONS, "semi")
    )
    latest_overall = partition_stats_df.agg(F.max("last")).scalar()
    last_processed = col("last_processed")
    return (
        union_by_name(partition_stats_df, intra_minute_gaps_df)
        .groupBy(*RAW_PARTITIONS)
        .agg(F.max("last").alias("last_processed"), F.max("gap").alias("gap"))
        .select(
            *RAW_PARTITIONS,
            last_processed,
            seconds_between(last_processed, latest_overall)
            .cast("double")
            .alias("seconds_behind"),
            col("gap").cast("double").alias("longest_gap_seconds"),
        )
    )


def arrival_lag_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily arrival lag for the raw events in ``data_dir``."""
    return daily_arrival_lag(read_dataset(spark, data_dir, "raw_events"))


def approx_lag_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report approximate export lag percentiles for the raw events in ``data_dir``."""
    return export_lag_percentiles(read_dataset(spark, data_dir, "raw_events"))


def repeat_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate counts per deduplication horizon for the raw events in ``data_dir``."""
    return duplicates_by_horizon(read_dataset(spark, data_dir, "raw_events"))


def partition_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report freshness by app and event type for the raw events in ``data_dir``."""
    return freshness(read_dataset(spark, data_dir, "raw_events"))


def _processing_times(raw_df: DataFrame, *columns: str) -> DataFrame:
    """Select ``columns`` and parse ``processed_time`` as ``time``, dropping unparseable rows."""
    processed_time = struct(utc_time(col("processed_time")).alias("time"))
    return raw_df.select(*columns, expand_struct(processed_time)).where(
        "time IS NOT NULL"
    )


def _gaps_between_minutes(times_df: DataFrame) -> DataFrame:
    """Summarize the one-minute buckets of each app and event type.

    Returns the ``last`` timestamp, the longest ``gap`` between buckets and the widest ``span``
    within a bucket.
    """
    first_ts, last_ts = col("first"), col("last")
    previous_ts = F.lag(last_ts).over(
        Window.partitionBy(*RAW_PARTITIONS).orderBy("minute")
    )
    return (
        times_df.groupBy(*RAW_PARTITIONS, "minute")
        .agg(F.min("time").alias("first"), F.max("time").alias("last"))
        .withColumn("gap", seconds_between(previous_ts, first_ts))
        .groupBy(*RAW_PARTITIONS)
        .agg(
            F.max(last_ts).alias("last"),
            F.max("gap").alias("gap"),
            F.max(seconds_between(first_ts, last_ts)).alias("span"),
        )
    )


def _gaps_within_minutes(times_df: DataFrame) -> DataFrame:
    """Compute gaps between consecutive distinct timestamps per app, event type and minute."""
    previous_ts = F.lag("time").over(
        Window.partitionBy(*RAW_PARTITIONS, "minute").orderBy("time")
    )
    gap = seconds_between(previous_ts, col("time")).alias("gap")
    return times_df.distinct().select(*RAW_PARTITIONS, gap)
