"""Helpers for filtering and parsing run log entries."""

from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, desc, lit, try_parse_json, when

from millrace.functions.binding import expand_struct
from millrace.functions.json_text import is_json_object, json_struct
from millrace.sources.tables import read_dataset

LATEST_UPDATE_SETTING = "latest_update.id"
LOG_VIEW = "event_log"

# Schema of the JSON details for each event type, nested under a field named after the type.
DETAILS_SCHEMAS = {
    "user_action": "action string, user_name string",
    "update_progress": "state string",
    "flow_definition": "output_dataset string, input_datasets variant",
    "flow_progress": (
        "status string, metrics struct<num_output_rows: string>,"
        " data_quality struct<dropped_records: string, expectations: array<string>>"
    ),
}


@cache
def details_of(event_type: str) -> Column:
    """Parse ``details`` for ``event_type``, returning null for malformed JSON or other types."""
    parsed = json_struct(
        col("details"), f"{event_type} struct<{DETAILS_SCHEMAS[event_type]}>"
    )
    return when(col("event_type") == event_type, parsed[event_type])


def get_entries_by_type(log: DataFrame, event_type: str) -> DataFrame:
    """Return the entries of ``event_type``, with their parsed details as additional columns."""
    entries = log.where(col("event_type") == event_type)
    return entries.select("*", expand_struct(details_of(event_type)))


def register_log_view(log: DataFrame, view_name: str = LOG_VIEW) -> None:
    """Register the log as a temp view for ad-hoc SQL.

    The JSON details can be queried by path, e.g. ``details:user_action.action::string``.
    """
    details = col("details")
    parsed = when(is_json_object(details), try_parse_json(details))
    log.withColumn("details", parsed).createOrReplaceTempView(view_name)


def flatten_origin(log: DataFrame) -> DataFrame:
    """Replace the ``origin`` struct with its fields as top-level columns."""
    return log.select(
        *("origin.*" if name == "origin" else name for name in log.columns)
    )


def get_latest_entries(log: DataFrame, count: int) -> DataFrame:
    """Return the latest ``count`` entries, breaking timestamp ties by descending id."""
    return log.orderBy(desc("timestamp"), desc("id")).limit(count)


def get_latest_update(log: DataFrame) -> DataFrame:
    """Return ``update_id, created_at`` for the most recently created update, if any."""
    latest = get_latest_entries(log.where("event_type = 'create_update'"), 1)
    return latest.select("origin.update_id", col("timestamp").alias("created_at"))


def register_latest_update_id(log: DataFrame) -> str | None:
    """The id of the latest update. Later SQL in the session can say ``'${latest_update.id}'``."""
    latest = get_latest_update(log).first()
    if latest is None or latest.update_id is None:
        log.sparkSession.conf.unset(LATEST_UPDATE_SETTING)
        return None
    log.sparkSession.conf.set(LATEST_UPDATE_SETTING, latest.update_id)
    return latest.update_id


def filter_by_update(log: DataFrame, update_id: str | None) -> DataFrame:
    """Return the entries for ``update_id``, or no rows if it is ``None``.

    The predicate is pushed down to the Parquet scan.
    """
    return log.where(col("origin.update_id") == lit(update_id))


def filter_by_latest_update(log: DataFrame) -> DataFrame:
    """Return the entries for the most recently created update."""
    return filter_by_update(log, register_latest_update_id(log))


def get_update_states(log: DataFrame) -> DataFrame:
    """Return the update progress entries with their parsed ``state``."""
    return get_entries_by_type(log, "update_progress").select(
        "id", "timestamp", "origin.update_id", "level", "message", "state", "details"
    )


def get_flow_statuses(log: DataFrame) -> DataFrame:
    """Return the flow progress entries with their parsed ``status``."""
    return flatten_origin(
        get_entries_by_type(log, "flow_progress").select(*log.columns, "status")
    )


def run_log_newest(spark: SparkSession, data_dir: str, count: int = 100) -> DataFrame:
    """Return the latest ``count`` entries from the run log in ``data_dir``."""
    return flatten_origin(
        get_latest_entries(read_dataset(spark, data_dir, "run_log"), count)
    )


def latest_update_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest update logged in ``data_dir`` and store its id in the session config."""
    log = read_dataset(spark, data_dir, "run_log")
    register_latest_update_id(log)
    return get_latest_update(log)


def update_progress_events(
    spark: SparkSession, data_dir: str, update_id: str | None = None
) -> DataFrame:
    """Return the state history of an update, defaulting to the latest update."""
    log = read_dataset(spark, data_dir, "run_log")
    return get_update_states(
        filter_by_latest_update(log)
        if update_id is None
        else filter_by_update(log, update_id)
    )


def flow_progress_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all flow progress entries from the run log in ``data_dir``."""
    return get_flow_statuses(read_dataset(spark, data_dir, "run_log"))
