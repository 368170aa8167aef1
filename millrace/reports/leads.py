"""Call centre lead outcomes: whether each lead was reached, and their subsequent site activity."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, least, lit, struct, when, zeroifnull

from millrace.events import with_event_time
from millrace.functions.casts import minute_index, utc_time, whole_number
from millrace.operators.joins import join_null_safe, union_by_name
from millrace.reports.calls import CALLS, LEADS, answered, as_text, get_latest_records
from millrace.session import materialize
from millrace.sources.tables import read_dataset


def lead_outcomes(lines: DataFrame, raw: DataFrame) -> DataFrame:
    """Return each lead's call count, first answered call time and subsequent user activity.

    ``events_after`` counts distinct events after that call; ``returned_at`` is the earliest time.
    """
    calls = get_latest_records(
        lines,
        CALLS,
        "call_id",
        mailing_id=whole_number,
        started_at=utc_time,
        answered=answered,
    )
    call_stats = calls.groupBy("mailing_id").agg(
        count("*").alias("call_count"),
        F.min(when(col("answered"), col("started_at"))).alias("reached_at"),
    )
    leads = get_latest_records(lines, LEADS, "mailing_id", user_id=as_text)
    leads = materialize(leads.join(call_stats, "mailing_id", "left"))
    reached = leads.where("user_id <> '' AND reached_at IS NOT NULL")
    activity = _aggregate_activity_after(
        reached.select("user_id", col("reached_at").alias("time")), raw
    )
    activity = activity.withColumnRenamed("time", "reached_at")
    return join_null_safe(leads, activity, ["user_id", "reached_at"]).fillna(
        0, ["call_count", "events_after"]
    )


def dialer_lead_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each lead's outcome from the call centre exports in ``data_dir``."""
    lines, raw = (
        read_dataset(spark, data_dir, name) for name in ("dialer_lines", "raw_events")
    )
    return lead_outcomes(lines, raw)


def _aggregate_activity_after(cutoffs: DataFrame, raw: DataFrame) -> DataFrame:
    """Compute ``events_after`` and ``returned_at`` for each ``user_id, time`` in ``cutoffs``.

    Cutoffs and events are unioned into one timeline per user and accumulated in reverse time order,
    which avoids a range join. Timelines are bucketed by minute to limit skew from high-volume users.
    """
    events = with_event_time(raw.where("user_id <> '' AND uuid IS NOT NULL"))
    events = events.select("user_id", "uuid", col("ts_event").alias("time"))
    # A duplicated event counts as after a cutoff if its latest timestamp is after it.
    latest_events = events.groupBy("user_id", "uuid").agg(F.max("time").alias("time"))
    tagged_rows = union_by_name(
        latest_events.withColumn("ends", lit(1)),
        events.withColumn("seen", col("time")),
        cutoffs.withColumn("asks", lit(1)),
    )
    timeline = tagged_rows.groupBy(
        "user_id", "time", minute_index(col("time")).alias("minute")
    ).agg(
        count("ends").alias("ends"),
        F.min("seen").alias("seen"),
        F.max("asks").alias("asks"),
    )

    def with_activity_after(
        df: DataFrame, partition_by: list[str], order_by: str, output_column: str
    ) -> DataFrame:
        window = Window.partitionBy(*partition_by).orderBy(desc(order_by))
        window = window.rowsBetween(Window.unboundedPreceding, -1)
        event_count = zeroifnull(F.sum("ends").over(window))
        first_seen = F.min("seen").over(window)
        return df.withColumn(
            output_column, struct(event_count.alias("ends"), first_seen.alias("seen"))
        )

    keys = ["user_id", "minute"]
    minute_stats = timeline.groupBy(*keys).agg(
        F.sum("ends").alias("ends"), F.min("seen").alias("seen")
    )
    same_minute = with_activity_after(timeline, keys, "time", "near").where("asks = 1")
    later_minutes = with_activity_after(
        minute_stats, ["user_id"], "minute", "far"
    ).select(*keys, "far")
    return same_minute.join(later_minutes, keys).select(
        "user_id",
        "time",
        (col("near.ends") + col("far.ends")).alias("events_after"),
        least("near.seen", "far.seen").alias("returned_at"),
    )
