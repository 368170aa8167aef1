"""Extensions to the Hive-style partition layout, and helpers for reading them.

**Placeholders.** A partition value that is unsafe as a directory name, such as a very long one, is
replaced in the path by a hash. Each row stores the original value in an extra column, from which
readers restore it.

**Compacted partitions.** Compaction rewrites a partition into a subdirectory, which becomes the
partition location and receives later appends. Appended files are never moved, so a stream that
skips compacted files reads every row exactly once, regardless of its lag.
"""

import json
import posixpath
import re
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field
from hashlib import sha256
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, concat, lit, octet_length, sha2, when
from pyspark.sql.types import StringType, StructField, StructType

from millrace.sources.storage import VersionedJsonStore

# Spark's directory name for a null partition value.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

PLACEHOLDER_PREFIX = "~"
# The catalog stores original values, except the literal NULL_PARTITION, which it reads as null.
NULL_PARTITION_PLACEHOLDER = (
    PLACEHOLDER_PREFIX + sha256(NULL_PARTITION.encode()).hexdigest()
)

# File name prefix for compacted files, and a glob that matches all other files.
COMPACTED_PREFIX = "~compacted"
APPENDED_FILES_GLOB = "[!~]*"

# Escaping can triple a value's length, and directory names are limited to 255 bytes.
_MAX_UNHASHED_BYTES = 64


@dataclass(frozen=True)
class TableLayout:
    """Compaction and placeholder metadata for a table. Most tables use the defaults."""

    # Current subdirectory of each compacted partition. Unpartitioned tables use the key "".
    compacted: Mapping[str, str] = field(default_factory=dict)
    has_stand_ins: bool = False
    # False while the catalog may still point to stale locations.
    registered: bool = True

    @classmethod
    def of(cls, spark: SparkSession, location: str) -> Self:
        return cls(**VersionedJsonStore(spark, f"{location}/_layout").latest() or {})

    def save(self, spark: SparkSession, location: str) -> Self:
        VersionedJsonStore(spark, f"{location}/_layout").save(asdict(self))
        return self

    def folder(self, partition: str = "") -> str:
        """Return the partition's current data directory, relative to the table root."""
        return posixpath.join(partition, self.compacted.get(partition, "")).rstrip("/")


def describe_table(spark: SparkSession, name: str) -> dict:
    """Return the table's catalog metadata, with ``location`` normalized to the table root."""
    metadata = json.loads(
        spark.sql(f"DESCRIBE TABLE EXTENDED {name} AS JSON").first()[0]
    )
    return metadata | {
        "location": re.sub(r"/compacted-\w{32}$", "", metadata.get("location", ""))
    }


def exact_column(name: str) -> str:
    """Return the name of the column storing the unhashed values of partition column ``name``."""
    return f"_exact_{name}"


def string_partition_columns(
    schema: StructType, partition_by: Sequence[str]
) -> list[str]:
    """Return the string partition columns, which are the only ones that can use placeholders."""
    return [
        col.name
        for col in schema
        if col.name in partition_by and col.dataType == StringType()
    ]


def build_physical_schema(
    schema: StructType, partition_by: Sequence[str]
) -> StructType:
    """Return the on-disk schema: ``schema`` plus the columns storing original partition values."""
    exact_columns = map(exact_column, string_partition_columns(schema, partition_by))
    return StructType(
        [*(StructField(name, StringType()) for name in exact_columns), *schema]
    )


def is_stand_in(name: str) -> Column:
    return F.col(name).startswith(PLACEHOLDER_PREFIX)


def encode_partition_values(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Hash partition values unsafe for directory names, keeping the originals in extra columns."""
    columns = {}
    for name in string_partition_columns(df.schema, partition_by):
        value = F.col(name)
        needs_placeholder = (
            (octet_length(value) > _MAX_UNHASHED_BYTES)
            | (value == NULL_PARTITION)
            | value.contains("\0")
            | value.endswith("._COPYING_")
            | is_stand_in(name)
        )
        placeholder = concat(lit(PLACEHOLDER_PREFIX), sha2(value, 256))
        columns[name] = when(needs_placeholder, placeholder).otherwise(value)
        columns[exact_column(name)] = when(needs_placeholder, value)
    return df.withColumns(columns) if columns else df


def decode_partition_values(df: DataFrame) -> DataFrame:
    """Restore the original partition values in rows read from a table's files."""
    columns = set(df.columns)
    exact_columns = {
        name: exact_column(name) for name in columns if exact_column(name) in columns
    }
    decoded = {
        name: coalesce(exact_name, name) for name, exact_name in exact_columns.items()
    }
    return (
        df.withColumns(decoded).drop(*exact_columns.values()) if exact_columns else df
    )
