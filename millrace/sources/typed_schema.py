"""Schema inference and evolution for JSON exports, based on every line rather than a sample.

An inferred schema preserves unresolved types: ``void`` for a field that has only been null, and
an empty struct for an object that has only been empty. Widening it batch by batch therefore
produces the same types as inferring from all lines at once.
"""

import re
from collections import defaultdict
from collections.abc import Iterable, Sequence
from functools import cache
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    from_json,
    lower,
    parse_json,
    regexp_extract,
    regexp_replace,
    schema_of_variant_agg,
    transform_values,
    try_parse_json,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    LongType,
    NullType,
    StringType,
    StructField,
    StructType,
)

from millrace.functions.json_text import (
    UNLIMITED_PARSER_OPTIONS,
    STRING_CONTENT,
    preserve_literals,
    is_json_object,
    json_map,
)
from millrace.functions.names import quoted
from millrace.session import materialize
from millrace.sources.exports import SOURCE_FILE, with_parsed_fields
from millrace.sources.storage import VersionedJsonStore
from millrace.sources.tables import read_dataset
from millrace.sources.text_schema import collect_fields, resolve_column_names
from millrace.sources.workspace import Workspace

SOURCE_LINE = "input_line"

# Matches up to and including the next well-formed string value or short digit sequence.
_NEXT_VALUE_PATTERN = rf"""(?x)
    \G ( (?: [^"1-9]++ | "{STRING_CONTENT}"(?=\s*:) )*+ )
    (?: (?<quote>") (?: [^"\\\x00-\x1f]++ | \\["\\/bfnrt] | \\u\p{{XDigit}}{{4}} )*+ "
      | [1-9]\d{{0,17}}+(?!\d) )"""

# Matches every JSON string, and captures its content only if the string is a field name.
_STRING_PATTERN = rf'"(?:({STRING_CONTENT})"(?=\s*:)|{STRING_CONTENT}")'

# Used to map Spark's variant type names to the corresponding column types.
_VARIANT_TYPE_PATTERN = re.compile(
    r"`(?:[^`]|``)*`|\b(?:OBJECT(?=<)|DECIMAL\(\d+,\d+\)|VARIANT\b(?!:))"
)
_COLUMN_TYPES = {"OBJECT": "STRUCT", "DECIMAL": "DOUBLE", "VARIANT": "STRING"}


class InferredSchemaStore:
    """Persists an export folder's inferred schema in the progress folder of its load."""

    def __init__(self, spark: SparkSession, progress: str) -> None:
        self._versions = VersionedJsonStore(spark, f"{progress}/schema")
        schema_json = self._versions.latest()
        self.schema = StructType.fromJson(schema_json) if schema_json else StructType()

    def widen(self, inferred_schema: StructType) -> None:
        """Merge ``inferred_schema`` into the stored schema and save the result if it changed."""
        merged_schema = wider_type(self.schema, inferred_schema)
        if merged_schema != self.schema:
            self._versions.save(merged_schema.jsonValue())
            self.schema = merged_schema


def infer_field_types(lines_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Infer the ``variant_type`` and non-null count of each top-level field, per group.

    Each line is first normalized by replacing string values and digit sequences with ``1``. This
    preserves field names, types and syntax errors, and leaves few distinct lines to parse.
    """
    normalized_line = regexp_replace("line", _NEXT_VALUE_PATTERN, "$1${quote}1${quote}")
    line_counts_df = lines_df.groupBy(*by, normalized_line.alias("line")).count()
    return (
        line_counts_df.select(*by, "count", _field_samples())
        .groupBy(*by, "field")
        .agg(
            schema_of_variant_agg("sample").alias("variant_type"),
            expr("sum(if(sample IS NULL, 0, count))").alias("filled_count"),
        )
    )


def infer_schema(lines_df: DataFrame) -> StructType:
    """Infer a schema from all complete JSON objects in ``lines_df``."""
    return _to_schema(collect_fields(infer_field_types(lines_df)))


def wider_type(old: DataType, new: DataType) -> DataType:
    """Return the narrowest common type, falling back to string for incompatible types."""
    if old == new or isinstance(new, NullType):
        return old
    if isinstance(old, NullType):
        return new
    if {type(old), type(new)} == {LongType, DoubleType}:
        return DoubleType()
    if isinstance(old, ArrayType) and isinstance(new, ArrayType):
        return ArrayType(wider_type(old.elementType, new.elementType))
    if isinstance(old, StructType) and isinstance(new, StructType):
        types = {field.name: field.dataType for field in old}
        for field in new:
            types[field.name] = wider_type(
                types.get(field.name, NullType()), field.dataType
            )
        return StructType(
            [StructField(name, data_type) for name, data_type in types.items()]
        )
    return StringType()


def table_schema(schema: StructType) -> StructType:
    """Return the storage schema for ``schema``, plus the source file and source line columns."""
    metadata_columns = (SOURCE_FILE, SOURCE_LINE)
    fields = _to_storage_fields(schema, reserved=metadata_columns)
    return StructType(
        [*fields, *(StructField(name, StringType()) for name in metadata_columns)]
    )


def is_read_compatible(old: StructType, new: StructType) -> bool:
    """Check if ``parse_typed_rows`` output written for ``old`` is readable as the wider ``new``."""
    return all(
        _is_additive_change(
            _to_storage_type(field.dataType), _to_storage_type(new[field.name].dataType)
        )
        for field in old
        if not isinstance(field.dataType, NullType)
    )


def parse_typed_rows(lines_df: DataFrame, schema: StructType) -> DataFrame:
    """Parse ``line, input_file_name`` rows into the columns of ``table_schema(schema)``.

    Fields that have only been null are omitted. The table reads them as null, and they can
    evolve to any type later.
    """
    raw_fields = col("fields")
    typed_columns = (
        _cast_to_storage_type(
            raw_fields[field.name], field.dataType, target_field.dataType
        ).alias(target_field.name)
        for field, target_field in zip(schema, table_schema(schema))
        if not isinstance(field.dataType, NullType)
    )
    return with_parsed_fields(lines_df).select(
        *typed_columns, SOURCE_FILE, col("line").alias(SOURCE_LINE)
    )


def migrate_typed_rows(
    stored_df: DataFrame, old: StructType, new: StructType
) -> DataFrame:
    """Migrate ``parse_typed_rows`` output for ``old`` to types readable as the wider ``new``.

    Source lines are reparsed only for fields whose conversion needs the original JSON text.
    """

    def migrate_column(field: StructField, target_field: StructField) -> Column:
        old_type = _to_storage_type(field.dataType)
        if _is_additive_change(old_type, target_field.dataType):
            return col(quoted(target_field.name))
        if (old_type, target_field.dataType) == (LongType(), DoubleType()):
            return col(quoted(target_field.name)).cast("double")
        return _cast_to_storage_type(
            col("_parsed{}")[field.name],
            new[field.name].dataType,
            target_field.dataType,
        )

    migrated_columns = (
        migrate_column(field, target_field).alias(target_field.name)
        for field, target_field in zip(old, table_schema(new))
        if not isinstance(field.dataType, NullType)
    )
    # Table column names never contain braces, so this temporary name cannot collide.
    parsed_df = stored_df.withColumn(
        "_parsed{}", json_map(preserve_literals(col(SOURCE_LINE)))
    )
    return parsed_df.select(*migrated_columns, SOURCE_FILE, SOURCE_LINE)


def save_folder_schemas(lines_df: DataFrame, progress: str) -> DataFrame:
    """Infer and save the schemas of all folders in one pass over ``folder, line`` rows.

    Each schema is saved under ``progress/<folder>`` for that folder's load to use. Returns
    the type name and non-null count of every top-level field.
    """
    field_types_df = materialize(infer_field_types(lines_df, by=["folder"]))
    fields_by_folder = defaultdict(list)
    for row in collect_fields(field_types_df):
        fields_by_folder[row.folder].append(row)
    for folder, rows in fields_by_folder.items():
        schema_store = InferredSchemaStore(
            lines_df.sparkSession, folder_progress_path(progress, folder)
        )
        schema_store.widen(_to_schema(rows))
    type_name = regexp_extract("variant_type", r"^\w+", 0)
    data_type = (
        when(type_name.isin("BOOLEAN", "BIGINT", "DOUBLE", "ARRAY"), lower(type_name))
        .when(type_name == "DECIMAL", "double")
        .when(type_name == "OBJECT", "struct")
        .otherwise("string")
    )
    return field_types_df.select(
        "folder", "field", data_type.alias("data_type"), "filled_count"
    )


def folder_progress_path(progress: str, folder: str) -> str:
    """Return the progress path for an export folder's load."""
    return f"{progress}/{quote(folder, safe='').replace('.', '%2E')}"


def dialer_infer_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer and save the schema of each call-centre export folder, and return the field types."""
    lines_df = read_dataset(spark, data_dir, "dialer_lines").unionByName(
        read_dataset(spark, data_dir, "dialer_lookup_lines")
    )
    return save_folder_schemas(lines_df, Workspace.create(spark).progress("dialer"))


@cache
def _field_samples() -> Column:
    """Explode ``line`` into ``field, sample`` rows, each with a variant of the field's type."""

    def to_variant(_: Column, value: Column) -> Column:
        return coalesce(
            try_parse_json(when(value == "", '""').otherwise(value)),
            # Variants reject duplicate keys; use an empty container to keep the top-level type.
            parse_json(
                when(value.startswith("{"), "{}").when(value.startswith("["), "[]")
            ),
        )

    line = col("line")
    # Blank out string values, so an empty value denotes a string and anything else is JSON.
    fields = when(
        is_json_object(line), json_map(regexp_replace(line, _STRING_PATTERN, '"$1"'))
    )
    return explode(transform_values(fields, to_variant)).alias("field", "sample")


def _to_schema(fields: Iterable[Row]) -> StructType:
    def to_column_type(match: re.Match) -> str:
        return _COLUMN_TYPES.get(match[0].partition("(")[0], match[0])

    field_ddls = (
        f"{quoted(row.field)}: {_VARIANT_TYPE_PATTERN.sub(to_column_type, row.variant_type)}"
        for row in fields
    )
    return DataType.fromDDL(f"STRUCT<{', '.join(field_ddls)}>")


def _cast_to_storage_type(
    value: Column, inferred_type: DataType, storage_type: DataType
) -> Column:
    if isinstance(storage_type, (StructType, ArrayType)):
        value = from_json(
            value,
            _to_storage_type(inferred_type, rename=False),
            UNLIMITED_PARSER_OPTIONS,
        )
    return value.cast(storage_type)


def _to_storage_type(data_type: DataType, rename: bool = True) -> DataType:
    """Make a type Parquet-compatible: map unresolved types to string and rename colliding fields."""
    if isinstance(data_type, NullType) or data_type == StructType():
        return StringType()
    if isinstance(data_type, ArrayType):
        return ArrayType(_to_storage_type(data_type.elementType, rename))
    if isinstance(data_type, StructType):
        return StructType(_to_storage_fields(data_type, rename=rename))
    return data_type


def _to_storage_fields(
    schema: StructType, reserved: Sequence[str] = (), rename: bool = True
) -> list[StructField]:
    names = resolve_column_names(schema.names, reserved) if rename else schema.names
    types = (_to_storage_type(field.dataType, rename) for field in schema)
    return [StructField(name, data_type) for name, data_type in zip(names, types)]


def _is_additive_change(old: DataType, new: DataType) -> bool:
    if isinstance(old, ArrayType) and isinstance(new, ArrayType):
        return _is_additive_change(old.elementType, new.elementType)
    if isinstance(old, StructType) and isinstance(new, StructType):
        return all(
            _is_additive_change(field.dataType, new[field.name].dataType)
            for field in old
        )
    return old == new
