"""Build history tables from the call centre's lookup folders, exported as full snapshots."""

import json
from collections.abc import Mapping
from decimal import MAX_EMAX, MAX_PREC, MIN_EMIN, Context

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, count_if, lag, lead, max_by, min_by

from millrace.functions.binding import typed_literal
from millrace.functions.casts import whole_number
from millrace.operators.joins import join_null_safe, union_by_name
from millrace.session import ScratchTables, run_concurrently
from millrace.sources.catalog import Table, TableSpec, replace_table
from millrace.sources.exports import drop_malformed_records, with_parsed_fields
from millrace.sources.tables import read_dataset
from millrace.sources.workspace import Workspace

# Maps each lookup folder of named records to its primary key field.
ID_FIELDS = {
    "Users": "agent_id",
    "Campaign": "campaign_id",
    "Customer": "customer_id",
    "Disposition": "disposition_id",
    "DispositionPlan": "plan_id",
    "Reason": "reason_id",
}


def build_version_history(
    lines_df: DataFrame, id_fields: Mapping[str, str] = ID_FIELDS
) -> DataFrame:
    """Build an SCD Type 2 history: one row per run of consecutive snapshots of an unchanged record.

    Each file containing records is one snapshot of its folder, ordered by file name. A version is
    valid from ``from_file`` up to but excluding ``until_file``, the snapshot that changed or
    deleted the record (null for the current version). ``fields`` holds the full record.
    """
    id_field = typed_literal(dict(id_fields), "map<string, string>")[col("folder")]
    records_df = (
        drop_malformed_records(
            with_parsed_fields(lines_df.where(col("folder").isin(*id_fields)))
        )
        .withColumn("record_id", whole_number(col("fields")[id_field]))
        .where("record_id IS NOT NULL")
        .groupBy("folder", "file_name", "record_id")
        .agg(*(max_by(name, "line_id").alias(name) for name in ("line", "fields")))
    )
    next_file = lead("file_name").over(
        Window.partitionBy("folder").orderBy("file_name")
    )
    snapshots_df = (
        records_df.select("folder", "file_name")
        .distinct()
        .withColumn("next_file", next_file)
    )

    record_window = Window.partitionBy("folder", "record_id").orderBy("file_name")
    is_consecutive = lag("next_file").over(record_window).eqNullSafe(col("file_name"))
    is_unchanged = lag("content").over(record_window).eqNullSafe(col("content"))
    return (
        join_null_safe(records_df, snapshots_df, ["folder", "file_name"])
        .withColumn("content", _canonicalize_json("line"))
        .withColumn("is_new", ~(is_consecutive & is_unchanged))
        .withColumn("version", count_if("is_new").over(record_window).cast("int"))
        .groupBy("folder", "record_id", "version")
        .agg(
            min_by(col("fields")["name"], "file_name").alias("name"),
            F.min("file_name").alias("from_file"),
            max_by("next_file", "file_name").alias("until_file"),
            max_by("next_file", "file_name").isNull().alias("is_current"),
            min_by("fields", "file_name").alias("fields"),
        )
    )


def write_lookup_histories(
    lines_df: DataFrame, database: str, id_fields: Mapping[str, str] = ID_FIELDS
) -> list[Table]:
    """Replace each ``<folder>_history`` table and its ``<folder>_current`` view of current rows."""
    spark = lines_df.sparkSession

    def write_history(folder: str) -> Table:
        spec = TableSpec(
            f"{database}.{folder}_history", comment=f"Every version of {folder}"
        )
        table = replace_table(versions_df.where(col("folder") == folder), spec)
        current_sql = (
            f"SELECT record_id, name, fields FROM {table.name} WHERE is_current"
        )
        spark.sql(
            f"CREATE OR REPLACE VIEW {database}.{folder}_current AS {current_sql}"
        )
        return table

    with ScratchTables() as scratch:
        versions_df = scratch.save(build_version_history(lines_df, id_fields))
        return run_concurrently(spark, write_history, id_fields)


def dialer_lookup_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write history tables for the lookup exports in ``data_dir`` and return all versions."""
    lines_df = read_dataset(spark, data_dir, "dialer_lookup_lines")
    tables = write_lookup_histories(lines_df, Workspace.create(spark).database)
    return union_by_name(*(table.read() for table in tables)).drop("fields")


def _canonicalize_json(column_name: str) -> Column:
    """Convert a column of JSON objects to canonical strings for deep equality comparison.

    Numbers are compared by value and null fields are treated as missing. Key order and whitespace
    are ignored.
    """

    @arrow_udf("string")
    def canonicalize(lines: pa.Array) -> pa.Array:
        exact_context = Context(prec=MAX_PREC, Emin=MIN_EMIN, Emax=MAX_EMAX, traps=[])

        def normalize_number(text: str) -> tuple[str]:
            return (
                str(exact_context.normalize(exact_context.create_decimal(text)) or 0),
            )

        def normalize_object(pairs: list[tuple]) -> dict:
            return {
                key: value
                for key, value in sorted(dict(pairs).items())
                if value is not None
            }

        decoder = json.JSONDecoder(
            object_pairs_hook=normalize_object,
            parse_float=normalize_number,
            parse_int=normalize_number,
        )
        return pa.array(
            [ascii(decoder.decode(text)) for text in lines.to_pylist()], pa.string()
        )

    return canonicalize(column_name)
