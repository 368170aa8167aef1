"""The event data model: raw fields, clean schema and (app, event type) pairs."""

import hashlib
import re
from functools import cache
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct
from pyspark.sql.types import (
    BooleanType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from millrace.functions.binding import expand_struct
from millrace.functions.campaign import entrance_uri, utm_columns
from millrace.functions.casts import flag, utc_time, whole_number
from millrace.functions.json_text import json_field
from millrace.sources.exports import (
    SOURCE_FILE,
    drop_malformed_records,
    with_parsed_fields,
)
from millrace.sources.tables import read_dataset
from millrace.sources.text_schema import text_columns

# Exported event fields used by the clean tables.
EVENT_FIELDS = tuple("""
    uuid app event_type amplitude_id amplitude_attribution_ids user_id device_id event_id adid
    session_id idfa amplitude_event_type city country data device_brand device_carrier
    device_family device_manufacturer device_model device_type dma ip_address location_lat
    location_lng os_name os_version platform library region start_version language version_name
    sample_rate event_properties user_properties paying is_attribution_event server_received_time
    event_time server_upload_time user_creation_time client_event_time client_upload_time
    processed_time
    """.split())
RAW_COLUMNS = (*EVENT_FIELDS, SOURCE_FILE)
RAW_PARTITIONS = ("app", "event_type")

# The columns of every clean table, in order. Those not derived below are copied by name.
CLEAN_COLUMNS = tuple("""
    id_amplitude ids_amplitude_attributed id_user id_device id_event id_app uuid adid id_session
    id_schema id_inserted idfa event_type amplitude_event_type city country data device_brand
    device_carrier device_family device_manufacturer device_model device_type dma ip_address
    location_lat location_lng os_name os_version platform library region start_version language
    version_name sample_rate event_properties user_properties up_utm_source up_utm_medium
    up_utm_campaign up_utm_content up_utm_term ep_house_id is_paying is_attribution_event
    ts_server_received ts_event ts_server_uploaded ts_user_created ts_client_event
    ts_client_uploaded ts_processed
    """.split())
CLEAN_PARTITIONS = ("id_app", "event_type")

# Maps each clean id column to its raw source field.
RENAMED_IDS = {
    "id_amplitude": "amplitude_id",
    "ids_amplitude_attributed": "amplitude_attribution_ids",
    "id_user": "user_id",
    "id_device": "device_id",
    "id_event": "event_id",
    "id_app": "app",
    "id_session": "session_id",
}

# Maps clean columns to the export's metadata fields.
SOURCE_IDS = {"id_schema": "$schema", "id_inserted": "$insert_id"}

# Maps each clean timestamp column to its raw source field.
TIMESTAMP_COLUMNS = {
    "ts_server_received": "server_received_time",
    "ts_event": "event_time",
    "ts_server_uploaded": "server_upload_time",
    "ts_user_created": "user_creation_time",
    "ts_client_event": "client_event_time",
    "ts_client_uploaded": "client_upload_time",
    "ts_processed": "processed_time",
}

_CLEAN_TYPES = {
    "is_paying": BooleanType(),
    **dict.fromkeys(TIMESTAMP_COLUMNS, TimestampNTZType()),
}
CLEAN_SCHEMA = StructType(
    [StructField(name, _CLEAN_TYPES.get(name, StringType())) for name in CLEAN_COLUMNS]
)

_MAX_NAME_PART_LENGTH = 60


class Pair(NamedTuple):
    """An (app, event type) pair. Each pair has its own clean table."""

    app: int
    event_type: str

    def matches(self, app_column: str = "app") -> Column:
        """Return a filter for this pair. It uses only partition columns, so it enables pruning."""
        app_matches = whole_number(col(app_column)) == self.app
        return app_matches & (col("event_type") == self.event_type)

    def table_name(self, suffix: str) -> str:
        """Return a valid table name unique to this pair: ``<app>_<event type>_<suffix>``.

        If sanitizing changes the event type, a hash of the original is added to avoid collisions.
        """
        slug = "_".join(
            re.findall(r"[a-z0-9]+", self.event_type.lower()[:_MAX_NAME_PART_LENGTH])
        )
        if slug != self.event_type:
            slug += "__" + hashlib.sha256(self.event_type.encode()).hexdigest()[:16]
        return f"{self.app}_{slug}_{suffix}".replace("-", "minus")


# The site's main app, and its two most used event types.
MAIN_APP = 170698
LISTING_PAGE = Pair(MAIN_APP, "listing_page_viewed")
HOME_PAGE = Pair(MAIN_APP, "home_page_viewed")


def has_valid_pair(app_column: str = "app") -> Column:
    """Return a filter for rows with an integer app id and a non-empty event type."""
    return whole_number(col(app_column)).isNotNull() & (col("event_type") != "")


def list_pairs(raw_df: DataFrame) -> list[Pair]:
    """Return the distinct valid pairs in ``raw_df``, at most one per raw table partition."""
    partitions = raw_df.select(*RAW_PARTITIONS).distinct().where(has_valid_pair())
    pairs = partitions.select(whole_number(col("app")), "event_type").collect()
    return sorted({Pair(*row) for row in pairs})


def house_id() -> Column:
    """Extract the house id from a raw or clean event as a string."""
    return json_field(col("event_properties"), "house_id")


def with_event_time(raw_df: DataFrame) -> DataFrame:
    """Add ``ts_event`` and ``event_date``, dropping rows whose ``event_time`` cannot be parsed."""
    return (
        raw_df.select(
            "*", expand_struct(struct(utc_time(col("event_time")).alias("ts_event")))
        )
        .where("ts_event IS NOT NULL")
        .withColumn("event_date", col("ts_event").cast("date"))
    )


def clean_events(raw_df: DataFrame, source_ids: bool = False) -> DataFrame:
    """Project batch or streaming raw events onto the 53-column clean schema, keeping every row.

    By default ``id_schema`` and ``id_inserted`` hold the string literals ``'$schema'`` and
    ``'$insert_id'``, matching existing clean tables. With ``source_ids`` they hold the values of
    the raw columns with those names.
    """
    input_columns = (
        [*EVENT_FIELDS, *SOURCE_IDS.values()] if source_ids else EVENT_FIELDS
    )
    return raw_df.select(*input_columns, _entrance_uri()).select(
        *_clean_columns(source_ids)
    )


def clean_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project the entire raw table in ``data_dir`` onto the clean schema."""
    return clean_events(read_dataset(spark, data_dir, "raw_events"))


def clean_source_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the clean identifier columns for the exports in ``data_dir``, with real source ids."""
    records = with_parsed_fields(read_dataset(spark, data_dir, "export_lines"))
    raw_df = drop_malformed_records(records).select(
        *text_columns([*EVENT_FIELDS, *SOURCE_IDS.values()])
    )
    return clean_events(raw_df, source_ids=True).select(
        "uuid", "id_app", "event_type", *SOURCE_IDS
    )


@cache
def _entrance_uri() -> Column:
    return entrance_uri(col("user_properties")).alias("_entrance_uri")


@cache
def _clean_columns(source_ids: bool) -> tuple[Column | str, ...]:
    """Build the clean column expressions. Cached because every batch needs them."""
    source_id_expr = col if source_ids else lit
    derived = {
        **{name: source_id_expr(field) for name, field in SOURCE_IDS.items()},
        **utm_columns(col("_entrance_uri")),
        "ep_house_id": house_id(),
        "is_paying": flag(col("paying")),
        **{name: utc_time(col(field)) for name, field in TIMESTAMP_COLUMNS.items()},
        **{name: col(field) for name, field in RENAMED_IDS.items()},
    }
    return tuple(
        derived[name].alias(name) if name in derived else name for name in CLEAN_COLUMNS
    )
