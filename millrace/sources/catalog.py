"""Create and manage Parquet tables in the Spark catalog.

Tables are always external, so the catalog never owns their files: dropping or replacing a table
deletes no data, and a session without a metastore can re-register the same location.
"""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field, replace
from functools import cached_property
from threading import RLock
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, lit, split, substr, when
from pyspark.sql.types import StructType

from millrace.sources.files import decode_path
from millrace.sources.history import Load, Operation, record_write
from millrace.sources.layout import (
    NULL_PARTITION,
    NULL_PARTITION_PLACEHOLDER,
    PLACEHOLDER_PREFIX,
    TableLayout,
    describe_table,
    exact_column,
    encode_partition_values,
)
from millrace.sources.storage import StoragePath
from millrace.sources.tables import (
    literal_path,
    create_local_dataframe,
    read_catalog_table,
)

_PARTITIONS_PER_STATEMENT = 100

_locks: dict[str, RLock] = {}


@dataclass(frozen=True)
class TableSpec:
    """A table definition. The location defaults to a directory under the database location."""

    name: str
    partition_by: tuple[str, ...] = ()
    comment: str = ""
    properties: Mapping[str, str] = field(default_factory=dict)
    location: str | None = None


@dataclass(frozen=True)
class Table:
    """A table registered in the catalog of ``spark``."""

    spark: SparkSession
    name: str
    location: str
    partition_by: tuple[str, ...]

    def read(self) -> DataFrame:
        return read_catalog_table(
            self.spark, self.name, self.location, self.partition_by
        )

    @property
    def lock(self) -> RLock:
        """Process-local lock held while adding files or changing table or partition locations."""
        return _locks.setdefault(
            StoragePath(self.spark, self.location).qualified(), RLock()
        )

    def refresh(self) -> None:
        """Refresh cached table metadata so the session sees newly added files."""
        self.spark.catalog.refreshTable(self.name)

    def add_columns(self, schema: StructType) -> None:
        """Add any missing columns from ``schema``; they are null for existing rows."""
        existing = {name.lower() for name in self.spark.table(self.name).columns}
        if missing := [
            column for column in schema if column.name.lower() not in existing
        ]:
            columns_ddl = StructType(missing).toNullable().toDDL()
            self.spark.sql(f"ALTER TABLE {self.name} ADD COLUMNS ({columns_ddl})")

    def folder(self, partition: str = "") -> str:
        """Return the current data directory of a partition or an unpartitioned table."""
        layout = TableLayout.of(self.spark, self.location)
        return f"{self.location}/{layout.folder(partition)}".rstrip("/")

    def partition_values(self, partition: str) -> dict[str, str | None]:
        """Decode a partition path such as ``app=1/event_type=click`` into its original strings."""

        def decode_value(column: str, encoded: str) -> str | None:
            if not encoded.startswith(PLACEHOLDER_PREFIX):
                return None if encoded == NULL_PARTITION else unquote(encoded)
            reader = self.spark.read.schema(f"{exact_column(column)} string")
            return reader.parquet(literal_path(self.folder(partition))).first()[
                0
            ] or unquote(encoded)

        levels = (level.split("=", 1) for level in partition.split("/") if level)
        return {column: decode_value(column, encoded) for column, encoded in levels}

    @contextmanager
    def receiving(self, partitions: Sequence[str]) -> Iterator[dict[str, StoragePath]]:
        """Yield each partition's write directory, then register the partitions and refresh."""
        root = StoragePath(self.spark, self.location)
        with self.lock:
            layout = _update_layout_placeholders(
                self.spark, self.location, self.settled_layout(), partitions
            )
            yield {
                partition: root / layout.folder(partition) for partition in partitions
            }
            self.add_partitions(partitions, layout)
            self.refresh()

    def add_partitions(self, partitions: Sequence[str], layout: TableLayout) -> None:
        """Register any of ``partitions`` that are missing from the catalog."""
        specs = [
            f"{self._clause(part)} {self._location(part, layout)}"
            for part in partitions
            if part
        ]
        for start in range(0, len(specs), _PARTITIONS_PER_STATEMENT):
            clauses = " ".join(specs[start : start + _PARTITIONS_PER_STATEMENT])
            self.spark.sql(f"ALTER TABLE {self.name} ADD IF NOT EXISTS {clauses}")

    def switch_to(self, subfolders: Mapping[str, str]) -> None:
        """Set each partition's location to its subdirectory in ``subfolders``."""
        with self.lock:
            layout = self.settled_layout()
            layout = replace(
                layout, compacted={**layout.compacted, **subfolders}, registered=False
            )
            self._register(subfolders, layout.save(self.spark, self.location))

    def settled_layout(self) -> TableLayout:
        """Return the table layout after completing any interrupted catalog location update."""
        layout = TableLayout.of(self.spark, self.location)
        if layout.registered:
            return layout
        with self.lock:
            layout = TableLayout.of(self.spark, self.location)
            return self._register(layout.compacted, layout)

    def _register(self, partitions: Iterable[str], layout: TableLayout) -> TableLayout:
        for partition in partitions:
            target = f"{self.name} {self._clause(partition)}"
            self.spark.sql(
                f"ALTER TABLE {target} SET {self._location(partition, layout)}"
            )
        self.refresh()
        return replace(layout, registered=True).save(self.spark, self.location)

    def _clause(self, partition: str) -> str:
        sentinels = {None: NULL_PARTITION, NULL_PARTITION: NULL_PARTITION_PLACEHOLDER}
        values = self.partition_values(partition).items()
        pairs = (
            f"{column} = {_sql_string_literal(sentinels.get(value, value))}"
            for column, value in values
        )
        return f"PARTITION ({', '.join(pairs)})" if partition else ""

    def _location(self, partition: str, layout: TableLayout) -> str:
        return f"LOCATION {_sql_string_literal(f'{self._qualified}/{layout.folder(partition)}')}"

    @cached_property
    def _qualified(self) -> str:
        return StoragePath(self.spark, self.location).qualified()


def create_database(spark: SparkSession, name: str, location: str) -> None:
    """Create the database at ``location`` if it does not exist."""
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {name} LOCATION {_sql_string_literal(location)}"
    )


def create_table(spark: SparkSession, spec: TableSpec, schema: StructType) -> Table:
    """Create the table if it does not exist; otherwise return the existing table unchanged."""
    if spark.catalog.tableExists(spec.name):
        return open_table(spark, spec.name)
    location = spec.location or default_location(spark, spec.name)
    root = StoragePath(spark, location)
    root.make_folder()
    layout = TableLayout.of(spark, location)
    clauses = [
        f"CREATE TABLE IF NOT EXISTS {spec.name} ({schema.toNullable().toDDL()})"
    ]
    clauses.append(
        f"USING parquet LOCATION {_sql_string_literal(str(root / layout.folder()))}"
    )
    if spec.partition_by:
        clauses.append(f"PARTITIONED BY ({', '.join(spec.partition_by)})")
    if spec.comment:
        clauses.append(f"COMMENT {_sql_string_literal(spec.comment)}")
    if spec.properties:
        pairs = (
            f"{_sql_string_literal(key)} = {_sql_string_literal(value)}"
            for key, value in spec.properties.items()
        )
        clauses.append(f"TBLPROPERTIES ({', '.join(pairs)})")
    spark.sql(" ".join(clauses))
    table = Table(spark, spec.name, location, spec.partition_by)
    if layout != TableLayout():
        table.add_partitions(root.subfolders(len(spec.partition_by)), layout)
    elif spec.partition_by and root.names():
        spark.catalog.recoverPartitions(spec.name)
    return table


def open_table(spark: SparkSession, name: str) -> Table:
    """Return the existing Parquet table ``name``."""
    spec = get_table_spec(spark, name)
    return Table(spark, name, spec.location, spec.partition_by)


def get_table_spec(spark: SparkSession, name: str) -> TableSpec:
    """Return the catalog definition of the Parquet table ``name``."""
    metadata = describe_table(spark, name)
    if metadata.get("provider", "").lower() != "parquet":
        raise ValueError(f"{name} is not a Parquet table")
    return TableSpec(
        name,
        partition_by=tuple(metadata.get("partition_columns", ())),
        comment=metadata.get("comment", ""),
        properties=metadata.get("table_properties", {}),
        location=metadata["location"],
    )


def redefine_table(spark: SparkSession, spec: TableSpec, schema: StructType) -> Table:
    """Drop the table's catalog entry, if any, and recreate it without modifying data files."""
    if spark.catalog.tableExists(spec.name):
        if describe_table(spark, spec.name)["type"] != "EXTERNAL":
            raise ValueError(
                f"{spec.name} is not an external table; dropping it would lose data"
            )
        spark.sql(f"DROP TABLE {spec.name}")
    return create_table(spark, spec, schema)


def replace_table(rows: DataFrame, spec: TableSpec) -> Table:
    """Write ``rows`` to a new version directory, then point the table at it.

    The previous version stays intact during the write. Its cleanup is left to the storage
    retention policy, since running queries may still be reading it.
    """
    spark = rows.sparkSession
    location = new_version_location(spark, spec)
    observation = Observation()
    encoded_df = encode_partition_values(rows, spec.partition_by).observe(
        observation, count("*").alias("rows")
    )
    encoded_df.write.partitionBy(*spec.partition_by).parquet(location)
    return switch_table_location(
        spark, replace(spec, location=location), rows.schema, observation.get["rows"]
    )


def switch_table_location(
    spark: SparkSession, spec: TableSpec, schema: StructType, row_count: int
) -> Table:
    """Point the table at ``spec.location``, which must contain a fully written new version."""
    partitions = StoragePath(spark, spec.location).subfolders(len(spec.partition_by))
    _update_layout_placeholders(spark, spec.location, TableLayout(), partitions)
    table = redefine_table(spark, spec, schema)
    record_write(
        spark, spec.location, Load("replacement", Operation.REPLACE), row_count
    )
    return table


def list_partitions(spark: SparkSession, name: str) -> DataFrame:
    """Return each partition's values as strings from the catalog, without reading any files."""

    def parse_value(level: int, column: str) -> Column:
        escaped = substr(split("partition", "/")[level], lit(len(column) + 2))
        decoded = when(escaped == NULL_PARTITION_PLACEHOLDER, NULL_PARTITION)
        return decoded.when(escaped != NULL_PARTITION, decode_path(escaped)).alias(
            column
        )

    columns = enumerate(get_table_spec(spark, name).partition_by)
    return spark.sql(f"SHOW PARTITIONS {name}").select(
        *(parse_value(*column) for column in columns)
    )


def default_location(spark: SparkSession, name: str) -> str:
    """Return the default table location, ``<database location>/<table name>``."""
    database, _, table = name.rpartition(".")
    root = spark.catalog.getDatabase(
        database or spark.catalog.currentDatabase()
    ).locationUri
    return f"{unquote(root)}/{table.lower()}"


def new_version_location(spark: SparkSession, spec: TableSpec) -> str:
    """Return a unique location for the next version of a fully overwritten table."""
    return (
        f"{spec.location or default_location(spark, spec.name)}/version-{uuid4().hex}"
    )


def create_statement(spark: SparkSession, name: str) -> str:
    """Return the table's ``CREATE TABLE`` statement."""
    return spark.sql(f"SHOW CREATE TABLE {name}").first()[0]


def column_definitions(spark: SparkSession, table_names: Sequence[str]) -> DataFrame:
    """Return catalog metadata for the given tables, with one row per column."""
    rows = []
    for name in table_names:
        spec = get_table_spec(spark, name)
        positions = {
            column: index for index, column in enumerate(spec.partition_by, start=1)
        }
        table_metadata = (
            spec.properties.get("quality"),
            spec.comment,
            create_statement(spark, name),
        )
        for column, data_type in spark.table(name).dtypes:
            column_metadata = (
                column,
                data_type.removesuffix("_ntz"),
                positions.get(column),
            )
            rows.append((name.rpartition(".")[2], *column_metadata, *table_metadata))
    return create_local_dataframe(
        spark,
        rows,
        "table_name string, column_name string, data_type string, partition_position int,"
        " quality string, table_comment string, create_statement string",
    )


def _update_layout_placeholders(
    spark: SparkSession, location: str, layout: TableLayout, partitions: Sequence[str]
) -> TableLayout:
    """Return the layout, setting and saving ``has_stand_ins`` if a partition uses a placeholder."""
    if layout.has_stand_ins or not any(
        f"={PLACEHOLDER_PREFIX}" in part for part in partitions
    ):
        return layout
    return replace(layout, has_stand_ins=True).save(spark, location)


def _sql_string_literal(text: str) -> str:
    """Quote ``text`` as a SQL literal. Also escape ``$`` so Spark does not expand ``${name}``."""
    escaped = text.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
    return f"'{escaped}'"
