"""Stream and parse directories of JSON Lines exports."""

from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, array_compact, col, explode

from millrace.functions.json_text import preserve_literals, json_map
from millrace.sources.files import decode_path
from millrace.sources.tables import file_stream_reader

SOURCE_FILE = "input_file_name"
SOURCE_URI = "input_file_uri"


def stream_lines(
    spark: SparkSession, source_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream each non-blank ``line`` from existing and new files, along with its source file.

    ``input_file_name`` is the base name; ``input_file_uri`` distinguishes files with the same name.
    Compression is detected from the file extension.
    """
    raw_df = file_stream_reader(spark, files_per_batch).text(
        source_dir, lineSep="\n", recursiveFileLookup=True
    )
    lines_df = raw_df.select("value", _file_name(), "_metadata.file_path")
    lines_df = lines_df.toDF("line", SOURCE_FILE, SOURCE_URI)
    line = col("line")
    # The prefix check short-circuits the regex for nearly all lines.
    return lines_df.where(line.startswith("{") | line.rlike(r"(?U)\S"))


def stream_records(
    spark: SparkSession, source_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Return ``stream_lines`` output with ``line`` replaced by its parsed ``fields``."""
    return with_parsed_fields(stream_lines(spark, source_dir, files_per_batch)).drop(
        "line"
    )


def with_parsed_fields(lines_df: DataFrame) -> DataFrame:
    """Add ``fields``, a string map of the top-level JSON fields in ``line`` (null if malformed).

    A map needs no schema, so each line is parsed once for both field discovery and column
    extraction, and a running stream can handle schema drift.
    """
    return lines_df.withColumn("fields", _parse_line_fields())


def drop_malformed_records(records_df: DataFrame) -> DataFrame:
    """Drop records whose line could not be parsed."""
    # Use a generator because a filter would be pushed down and parse every line a second time.
    return records_df.withColumn("fields", explode(array_compact(array("fields"))))


@cache
def _parse_line_fields() -> Column:
    return json_map(preserve_literals(col("line")))


@cache
def _file_name() -> Column:
    return decode_path(col("_metadata.file_name"))
