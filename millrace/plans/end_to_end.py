"""Run the deduplication pipeline from export files to a clean table, once or continuously."""

from collections.abc import Iterator, Sequence
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct

from millrace.events import HOME_PAGE, Pair
from millrace.operators.compaction import TARGET_FILE_BYTES, compact_tables
from millrace.operators.joins import sum_by_keys
from millrace.plans.clean import get_clean_table_name, pair_checkpoint_path, upsert_pair
from millrace.plans.raw import load_raw_events
from millrace.reports.completeness import file_statuses
from millrace.sources.catalog import open_table, list_partitions
from millrace.sources.files import list_files
from millrace.streaming.health import StreamMonitor
from millrace.streaming.history import get_loaded_files
from millrace.streaming.runner import HOURLY, AVAILABLE_NOW, stop_stream


def load_files_to_clean(
    spark: SparkSession,
    source: str,
    database: str,
    checkpoint_root: str,
    pair: Pair = HOME_PAGE,
    files_per_batch: int | None = 1,
) -> DataFrame:
    """Load new files into ``<database>.raw``, and the pair's new events into its clean table.

    Each stage resumes from its own checkpoint under ``checkpoint_root``. Returns one row of
    reconciliation counts:

    * ``files_ingested`` should equal ``files_landed``; ``audit_export_folder`` shows missed files;
    * ``clean_rows`` should equal ``raw_uuids``, plus one if the pair has events without a uuid;
    * ``raw_rows`` and ``raw_pairs`` are the raw table's row and partition counts.
    """
    raw_table = f"{database}.raw"
    load_raw_events(
        spark,
        source,
        raw_table,
        f"{checkpoint_root}/raw",
        every=AVAILABLE_NOW,
        files_per_batch=files_per_batch,
    )
    upsert_pair(spark, raw_table, pair, database, f"{checkpoint_root}/clean")

    raw_df = spark.table(raw_table)
    loaded_files_df = get_loaded_files(open_table(spark, raw_table), source)
    return sum_by_keys(
        (),
        list_files(spark, source).agg(count("*").alias("files_landed")),
        loaded_files_df.agg(count_distinct("path").alias("files_ingested")),
        raw_df.agg(count("*").alias("raw_rows")),
        list_partitions(spark, raw_table).agg(count("*").alias("raw_pairs")),
        raw_df.where(pair.matches()).agg(count_distinct("uuid").alias("raw_uuids")),
        spark.table(get_clean_table_name(database, pair)).agg(
            count("*").alias("clean_rows")
        ),
    )


def audit_export_folder(spark: SparkSession, source: str, table_name: str) -> DataFrame:
    """Report what the table loaded from each file under ``source``, even hidden or empty files."""
    return file_statuses(
        list_files(spark, source),
        get_loaded_files(open_table(spark, table_name), source),
    )


def compact_pipeline_tables(
    spark: SparkSession,
    database: str,
    pairs: Sequence[Pair] = (HOME_PAGE,),
    target_file_bytes: int = TARGET_FILE_BYTES,
) -> None:
    """Compact the pipeline's raw table, its file history and the pairs' clean tables in place."""
    clean_tables = (get_clean_table_name(database, pair) for pair in pairs)
    compact_tables(
        spark,
        [f"{database}.raw", f"{database}.raw_files", *clean_tables],
        target_file_bytes,
    )


@contextmanager
def running_route(
    spark: SparkSession,
    source: str,
    database: str,
    checkpoint_root: str,
    pair: Pair = HOME_PAGE,
    files_per_batch: int | None = 1,
    every: str = HOURLY,
) -> Iterator[StreamMonitor]:
    """Run both stages of ``load_files_to_clean`` on a trigger interval until the context exits.

    Yields a monitor for both streams that writes its samples to ``<database>.stream_health``.
    """
    raw_table = f"{database}.raw"
    raw_checkpoint = f"{checkpoint_root}/raw"
    clean_checkpoint = f"{checkpoint_root}/clean"
    monitor = StreamMonitor(spark, f"{database}.stream_health")
    with ExitStack() as stack:
        raw_query = load_raw_events(
            spark,
            source,
            raw_table,
            raw_checkpoint,
            every=every,
            files_per_batch=files_per_batch,
        )
        stack.callback(stop_stream, raw_query)
        monitor.watch(raw_query, source, raw_checkpoint)

        clean_query = upsert_pair(
            spark, raw_table, pair, database, clean_checkpoint, every=every
        )
        stack.callback(stop_stream, clean_query)
        monitor.watch(
            clean_query,
            open_table(spark, raw_table).location,
            pair_checkpoint_path(clean_checkpoint, pair),
            memory_table=get_clean_table_name(database, pair),
        )
        yield monitor
