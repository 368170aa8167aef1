"""Discover, persist and apply all-string schemas for JSON exports."""

import re
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    arrays_zip,
    col,
    count,
    explode_outer,
    inline,
    lit,
    map_keys,
    map_values,
    transform,
    when,
)
from pyspark.sql.types import StructType

from millrace.functions.binding import typed_literal
from millrace.functions.json_text import string_schema, json_map
from millrace.functions.names import quoted
from millrace.session import materialize
from millrace.sources.exports import SOURCE_FILE
from millrace.sources.storage import VersionedJsonStore
from millrace.sources.tables import read_dataset
from millrace.sources.workspace import Workspace


class FieldNameStore:
    """Persists a load's known field names as a Spark schema in its ``progress`` directory."""

    def __init__(
        self, spark: SparkSession, progress: str, expected: Sequence[str] = ()
    ) -> None:
        self._versions = VersionedJsonStore(spark, f"{progress}/schema")
        saved_schema = self._versions.latest()
        self._saved = StructType.fromJson(saved_schema).names if saved_schema else []
        self.names = list(dict.fromkeys([*expected, *self._saved]))

    def add(self, names: Iterable[str]) -> None:
        """Append new field names and save the schema if it changed."""
        self.names = list(dict.fromkeys([*self.names, *names]))
        if self.names != self._saved:
            self._versions.save(string_schema(self.names).jsonValue())
            self._saved = self.names


def resolve_column_names(
    fields: Sequence[str], reserved: Sequence[str] = (SOURCE_FILE,)
) -> list[str]:
    """Return a valid, unique column name for each JSON field, keeping the field name if possible.

    Column names are case-insensitive, so ``Plan`` becomes ``Plan_2`` if it follows ``plan``. Each
    name depends only on the preceding fields, so names stay stable as the schema evolves.
    """
    used_names = {"_metadata", *(name.lower() for name in reserved)}
    columns = []
    for field in fields:
        column = base_name = re.sub(r"[{}\x00-\x1f]", "_", field) or "_"
        suffix = 1
        while column.lower() in used_names:
            suffix += 1
            column = f"{base_name}_{suffix}"
        used_names.add(column.lower())
        columns.append(column)
    return columns


def text_columns(
    names: Sequence[str], reserved: Sequence[str] = (SOURCE_FILE,)
) -> list[Column]:
    """Extract ``names`` from the ``fields`` map as columns; all are null for a malformed line."""
    fields = col("fields")
    columns = resolve_column_names(names, reserved)
    return [fields[name].alias(column) for name, column in zip(names, columns)]


def optional_fields(
    spark: SparkSession, progress: str, fields: Iterable[str]
) -> dict[str, Column]:
    """Map ``fields`` to raw table columns using the schema saved under ``progress``.

    Names are matched exactly. Fields not yet seen in any file resolve to null.
    """
    known_fields = FieldNameStore(spark, progress).names
    columns = dict(zip(known_fields, resolve_column_names(known_fields)))
    null_col = lit(None).cast("string")
    return {
        name: col(quoted(columns[name])) if name in columns else null_col
        for name in fields
    }


def select_fields(raw_df: DataFrame, progress: str, fields: Sequence[str]) -> DataFrame:
    """Select ``fields``, resolved by ``optional_fields``, and the source file from a raw table."""
    columns = optional_fields(raw_df.sparkSession, progress, fields)
    return raw_df.select(
        *(column.alias(name) for name, column in columns.items()), SOURCE_FILE
    )


def find_new_fields(records_df: DataFrame, known: Sequence[str]) -> list[str]:
    """Return the sorted, distinct keys of the ``fields`` map that are not in ``known``."""
    new_fields = array_except(
        map_keys("fields"), typed_literal(list(known), "array<string>")
    )
    fields_df = (
        records_df.select(explode_outer(new_fields).alias("field")).dropna().distinct()
    )
    return [row.field for row in collect_fields(fields_df)]


def collect_fields(fields_df: DataFrame) -> list[Row]:
    """Collect a DataFrame with one row per schema field to the driver, sorted by ``field``."""
    return sorted(fields_df.collect(), key=lambda row: row.field)


def field_counts(df: DataFrame, json_column: str, by: Sequence[str]) -> DataFrame:
    """Compute ``row_count`` and non-null ``filled_count`` per group and top-level JSON ``field``.

    Objects with the same keys and null pattern are pre-aggregated before being exploded, so each
    row costs one aggregation step rather than one per field.
    """
    pattern_counts_df = (
        df.select(*by, json_map(col(json_column)).alias("object"))
        .groupBy(
            *by,
            map_keys("object").alias("field"),
            transform(map_values("object"), lambda value: value.isNotNull()).alias(
                "filled"
            ),
        )
        .count()
    )
    return (
        pattern_counts_df.select(*by, "count", inline(arrays_zip("field", "filled")))
        .groupBy(*by, "field")
        .agg(
            F.sum("count").alias("row_count"),
            F.sum(when(col("filled"), col("count")).otherwise(0)).alias("filled_count"),
        )
    )


def field_profile(lines_df: DataFrame) -> DataFrame:
    """Profile each top-level field's frequency and source files from ``file_name, line`` rows."""
    per_file_df = field_counts(lines_df, "line", by=["file_name"])
    return per_file_df.groupBy("field").agg(
        F.sum("row_count").alias("line_count"),
        F.sum("filled_count").alias("filled_count"),
        count("*").alias("file_count"),
        F.min("file_name").alias("first_file"),
    )


def save_text_schema(lines_df: DataFrame, progress: str) -> DataFrame:
    """Profile the fields in ``lines_df`` and save their names in the ``progress`` directory."""
    profile_df = materialize(field_profile(lines_df))
    FieldNameStore(lines_df.sparkSession, progress).add(
        row.field for row in collect_fields(profile_df)
    )
    return profile_df


def discover_text_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the top-level fields of the event exports in ``data_dir`` and save the schema."""
    lines_df = read_dataset(spark, data_dir, "export_lines")
    return save_text_schema(lines_df, Workspace.create(spark).progress("raw"))
