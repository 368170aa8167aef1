"""Maintain the call centre's clean calls table, updating it with late-arriving export lines.

Each batch appends its calls, billing legs and leads to a records table. It then recomputes only
the potentially affected calls from their full record history and stores them as revisions.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, max_by
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from millrace.functions.casts import number, utc_time, whole_number
from millrace.operators.append import regroup
from millrace.operators.joins import join_null_safe, bloom_filter, union_by_name
from millrace.reports.calls import (
    CALLS,
    LEADS,
    LEGS,
    answered,
    as_text,
    get_latest_records,
    parse_records,
)
from millrace.session import ScratchTables
from millrace.sources.catalog import TableSpec, create_table, replace_table
from millrace.sources.tables import dataset_path, read_dataset, stream_table
from millrace.sources.workspace import Workspace
from millrace.streaming.revisions import (
    latest_revisions_sql,
    with_revision,
    open_revisions_table,
)
from millrace.streaming.runner import AVAILABLE_NOW, Batch, run_load

# Maps each display name column to its join key and lookup folder.
NAME_LOOKUPS = {
    "campaign_name": ("campaign_id", "Campaign"),
    "agent_name": ("agent_id", "Users"),
    "disposition_name": ("disposition_id", "Disposition"),
}

_CALL_IDS = ("call_id", "mailing_id", "campaign_id", "agent_id", "disposition_id")
_CALL_COLUMNS = (*_CALL_IDS, "started_at", "answered", "talk_seconds")
_CALL_SCHEMA = (
    "call_id bigint, mailing_id bigint, campaign_id bigint, agent_id bigint, disposition_id bigint,"
    " started_at timestamp_ntz, answered boolean, talk_seconds bigint, user_id string,"
    " leg_count bigint, cost double"
)


def upsert_calls_stream(
    lines_df: DataFrame,
    lookups_df: DataFrame,
    view_name: str,
    checkpoint_path: str,
    *,
    every: str | None = AVAILABLE_NOW,
) -> StreamingQuery:
    """Stream ``lines_df`` into ``view_name``: one row per call, with its lead, billing and names.

    Re-exported records are deduplicated by highest ``line_id``, so the result is independent of
    arrival order and batching. Names are refreshed from ``lookups_df`` on each start and joined
    at read time, so renaming an agent does not rewrite any calls.
    """
    spark = lines_df.sparkSession
    spec = TableSpec(
        f"{view_name}_records",
        ("folder",),
        "Every export of a call, billing leg or lead",
    )
    records_table = create_table(spark, spec, _parse_call_exports(lines_df).schema)
    revisions_table = open_revisions_table(
        spark, view_name, StructType.fromDDL(_CALL_SCHEMA)
    )
    _create_enriched_calls_view(lookups_df, view_name)

    def upsert_batch(batch: Batch) -> None:
        with ScratchTables() as scratch:
            new_df = scratch.save(_parse_call_exports(batch.rows))
            batch.append(regroup(new_df, records_table.partition_by), records_table)
            changed_df = _get_changed_calls(new_df, batch.read(records_table), scratch)
            batch.append(with_revision(changed_df, batch), revisions_table)

    call_lines_df = lines_df.where(col("folder").isin(CALLS, LEGS, LEADS))
    return run_load(
        call_lines_df,
        upsert_batch,
        revisions_table,
        checkpoint_path,
        every=every,
        cache=True,
    )


def dialer_calls_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream call centre lines from ``data_dir`` into the clean calls table and return its rows."""
    workspace = Workspace.create(spark)
    lines_df = stream_table(spark, dataset_path(data_dir, "dialer_lines"))
    lookups_df = read_dataset(spark, data_dir, "dialer_lookup_lines")
    upsert_calls_stream(
        lines_df, lookups_df, workspace.table("calls"), workspace.progress("calls")
    )
    return spark.table(workspace.table("calls"))


def _parse_call_exports(lines_df: DataFrame) -> DataFrame:
    id_parsers = dict.fromkeys(_CALL_IDS, whole_number)
    parsers_by_folder = {
        CALLS: {
            **id_parsers,
            "started_at": utc_time,
            "answered": answered,
            "talk_seconds": whole_number,
        },
        LEGS: {"leg_id": whole_number, "call_id": whole_number, "cost": number},
        LEADS: {"mailing_id": whole_number, "user_id": as_text},
    }
    return union_by_name(
        *(
            parse_records(lines_df, folder, **field_parsers).withColumn(
                "folder", lit(folder)
            )
            for folder, field_parsers in parsers_by_folder.items()
        )
    )


def _get_changed_calls(
    new_df: DataFrame, records_df: DataFrame, scratch: ScratchTables
) -> DataFrame:
    """Recompute the current state of every call that is or was linked to a record in ``new_df``."""

    def get_versions(folder: str, join_key: str, filter_df: DataFrame) -> DataFrame:
        keys_df = filter_df.select(join_key)
        candidates_df = bloom_filter(
            records_df.where(_is_from_folder(folder)), keys_df, [join_key]
        )
        return candidates_df.join(keys_df.distinct(), join_key, "semi")

    # A re-exported leg may have moved from another call, so include all of its versions.
    affected_df = union_by_name(
        new_df.where(_is_from_folder(CALLS)),
        get_versions(LEGS, "leg_id", new_df.where(_is_from_folder(LEGS))),
        get_versions(CALLS, "mailing_id", new_df.where(_is_from_folder(LEADS))),
    )
    call_ids_df = scratch.save(affected_df.select("call_id").dropna().distinct())
    calls_df = scratch.save(
        _get_latest_by_key(get_versions(CALLS, "call_id", call_ids_df), *_CALL_COLUMNS)
    )
    leads_df = _get_latest_by_key(
        get_versions(LEADS, "mailing_id", calls_df), "mailing_id", "user_id"
    )
    leg_ids_df = scratch.save(
        get_versions(LEGS, "call_id", call_ids_df).select("leg_id")
    )
    billing_df = (
        _get_latest_by_key(
            get_versions(LEGS, "leg_id", leg_ids_df), "leg_id", "call_id", "cost"
        )
        .groupBy("call_id")
        .agg(count("*").alias("leg_count"), F.sum("cost").alias("cost"))
    )
    calls_with_billing_df = calls_df.join(billing_df, "call_id", "left").fillna(
        0, ["leg_count", "cost"]
    )
    return join_null_safe(calls_with_billing_df, leads_df, ["mailing_id"])


def _is_from_folder(folder: str) -> Column:
    return col("folder") == folder


def _get_latest_by_key(versions_df: DataFrame, key: str, *columns: str) -> DataFrame:
    return versions_df.groupBy(key).agg(
        *(max_by(name, "line_id").alias(name) for name in columns)
    )


def _create_enriched_calls_view(lookups_df: DataFrame, view_name: str) -> None:
    display_names = (
        get_latest_records(lookups_df, folder, key, name=as_text).select(
            lit(key), key, "name"
        )
        for key, folder in NAME_LOOKUPS.values()
    )
    display_names = union_by_name(
        *(df.toDF("field", "id", "name") for df in display_names)
    )
    replace_table(
        display_names,
        TableSpec(f"{view_name}_names", comment=f"The names that {view_name} shows"),
    )
    join_clauses = (
        f"LEFT JOIN {view_name}_names AS {column} ON {column}.field = '{key}' AND {column}.id = {key}"
        for column, (key, _) in NAME_LOOKUPS.items()
    )
    select_exprs = (
        *_CALL_COLUMNS,
        *(f"{column}.name AS {column}" for column in NAME_LOOKUPS),
    )
    lookups_df.sparkSession.sql(f"""
        CREATE OR REPLACE VIEW {view_name} AS
        SELECT {", ".join(select_exprs)}, user_id, leg_count, cost
        FROM ({latest_revisions_sql(view_name, ["call_id"])}) {" ".join(join_clauses)}
        """)
