"""Traffic reports: campaigns, top listings, sessions and the home-to-listing funnel."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    desc,
    row_number,
    struct,
    when,
)

from millrace.events import (
    HOME_PAGE,
    LISTING_PAGE,
    Pair,
    clean_events,
    house_id,
    with_event_time,
)
from millrace.functions.binding import expand_struct
from millrace.functions.campaign import entrance_uri, utm_columns, utm_tag
from millrace.sources.tables import read_dataset

SESSION_KEYS = ("device_id", "session_id")

# Sentinel session id for events sent outside a session.
NO_SESSION_ID = "-1"


def parse_landing_urls(raw_df: DataFrame) -> DataFrame:
    """Count rows per landing URL and extract its UTM tags, parsing each distinct URL once."""
    url_counts_df = raw_df.groupBy(
        entrance_uri(col("user_properties")).alias("entrance_uri")
    ).count()
    tags = (tag.alias(name) for name, tag in utm_columns(col("entrance_uri")).items())
    return url_counts_df.select("entrance_uri", *tags, col("count").alias("row_count"))


def campaign_traffic(clean_df: DataFrame) -> DataFrame:
    """Count distinct events, visitors and paying visitors by day, source, medium and campaign."""
    visitor_id = col("id_amplitude")
    event_date = col("ts_event").cast("date").alias("event_date")
    return (
        clean_df.where("uuid IS NOT NULL")
        .groupBy(event_date, "up_utm_source", "up_utm_medium", "up_utm_campaign")
        .agg(
            count_distinct("uuid").alias("event_count"),
            count_distinct(visitor_id).alias("visitor_count"),
            count_distinct(when(col("is_paying"), visitor_id)).alias(
                "paying_visitor_count"
            ),
        )
    )


def top_listings(
    raw_df: DataFrame, per_day: int = 10, view_event: Pair = LISTING_PAGE
) -> DataFrame:
    """Return each day's most viewed houses. Each task keeps only its local top N for ranking."""
    rank_window = Window.partitionBy("event_date").orderBy(
        desc("view_count"), "ep_house_id"
    )
    return (
        with_event_time(raw_df.where(view_event.matches()).where("uuid IS NOT NULL"))
        .select("*", expand_struct(struct(house_id().alias("ep_house_id"))))
        .where("ep_house_id IS NOT NULL")
        .groupBy("event_date", "ep_house_id")
        .agg(
            count_distinct("uuid").alias("view_count"),
            count_distinct("amplitude_id").alias("visitor_count"),
        )
        .withColumn("position", row_number().over(rank_window))
        .where(col("position") <= per_day)
        .select("event_date", "position", "ep_house_id", "view_count", "visitor_count")
    )


def get_session_events(raw_df: DataFrame) -> DataFrame:
    """Return events that belong to a session and have a uuid and a valid event time."""
    in_session = ~col("session_id").isin("", NO_SESSION_ID) & (col("device_id") != "")
    return with_event_time(raw_df.where(in_session).where("uuid IS NOT NULL"))


def summarize_sessions(raw_df: DataFrame) -> DataFrame:
    """Return each session's start and end times, event and house counts, and entry UTM source."""
    events_df = (
        get_session_events(raw_df)
        .withColumns({"house": house_id(), "uri": entrance_uri(col("user_properties"))})
        .withColumn("source", utm_tag(col("uri"), "source"))
    )
    return events_df.groupBy(*SESSION_KEYS).agg(
        F.min("ts_event").alias("started_at"),
        F.max("ts_event").alias("ended_at"),
        count_distinct("uuid").alias("event_count"),
        count_distinct("house").alias("house_count"),
        F.min(struct("ts_event", "source"))["source"].alias("entry_source"),
    )


def listing_funnel(raw_df: DataFrame) -> DataFrame:
    """Count daily sessions with a home page view, and the fraction that later viewed a listing."""
    event_time = col("ts_event")
    is_home = col("event_type") == HOME_PAGE.event_type
    sessions_df = (
        get_session_events(raw_df.where(HOME_PAGE.matches() | LISTING_PAGE.matches()))
        .groupBy(*SESSION_KEYS)
        .agg(
            F.min(when(is_home, event_time)).alias("first_home"),
            F.max(when(~is_home, event_time)).alias("last_listing"),
        )
        .where("first_home IS NOT NULL")
    )
    converted_count = count_if(col("last_listing") > col("first_home"))
    return sessions_df.groupBy(col("first_home").cast("date").alias("event_date")).agg(
        count("*").alias("home_sessions"),
        converted_count.alias("converted_sessions"),
        (converted_count / count("*")).alias("conversion_rate"),
    )


def utm_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report landing URLs and their UTM tags for the raw events in ``data_dir``."""
    return parse_landing_urls(read_dataset(spark, data_dir, "raw_events"))


def campaign_traffic_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily traffic per campaign for the raw events in ``data_dir``."""
    return campaign_traffic(clean_events(read_dataset(spark, data_dir, "raw_events")))


def top_listings_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each day's ten most viewed houses for the raw events in ``data_dir``."""
    return top_listings(read_dataset(spark, data_dir, "raw_events"))


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize sessions for the raw events in ``data_dir``."""
    return summarize_sessions(read_dataset(spark, data_dir, "raw_events"))


def home_to_listing_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the daily home-to-listing funnel for the raw events in ``data_dir``."""
    return listing_funnel(read_dataset(spark, data_dir, "raw_events"))
