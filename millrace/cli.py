"""The command line: one subcommand for each job that a scheduler would start."""

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from millrace.events import HOME_PAGE, Pair
from millrace.operators.compaction import (
    TARGET_FILE_BYTES,
    compact,
    compact_in_place,
    compaction_report,
)
from millrace.plans.backfill import backfill_warehouse
from millrace.plans.clean import count_table_rows, upsert_pairs
from millrace.plans.dialer import DIALER_FOLDERS, summarize_folders, load_dialer_folders
from millrace.plans.end_to_end import (
    audit_export_folder,
    compact_pipeline_tables,
    load_files_to_clean,
)
from millrace.plans.medallion import RUN_LOG, SPLIT_PAIRS, Medallion
from millrace.plans.monitoring import monitor_run_log
from millrace.plans.raw import load_raw_events
from millrace.session import build_session
from millrace.sources.catalog import create_statement, open_table
from millrace.sources.history import get_write_history
from millrace.sources.tables import read_table
from millrace.streaming.compaction import compact_new_files
from millrace.streaming.history import get_batch_history
from millrace.streaming.run_log import open_run_log
from millrace.streaming.runner import HOURLY, AVAILABLE_NOW, stop_stream

Job = Callable[[SparkSession, argparse.Namespace], None]

# The most rows of a summary that are printed.
MAX_DISPLAY_ROWS = 1000

_LOCATION_ARG_HELP = {
    "source": "folder of JSON export files",
    "root": "folder that holds the export folders",
    "table": "table name",
    "raw": "name or path of the raw table",
    "target": "name of the table to write",
    "database": "database for the tables; created if need be",
    "progress": "folder in which the job keeps its progress",
    "storage": "folder in which the job keeps its progress and run log",
}


def load_raw(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load new export files into the raw table."""
    query = load_raw_events(
        spark,
        options.source,
        options.table,
        options.progress,
        every=AVAILABLE_NOW if options.once else options.every,
        files_per_batch=options.files_per_batch or None,
    )
    try:
        query.awaitTermination()
    finally:
        stop_stream(query)


def upsert(spark: SparkSession, options: argparse.Namespace) -> None:
    """Insert new raw events into one de-duplicated clean table per app and event type."""
    tables = upsert_pairs(
        spark, options.raw, options.database, options.progress, options.pairs
    )
    count_table_rows(spark, tables).show(MAX_DISPLAY_ROWS, truncate=False)


def files_to_clean(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run export files through the raw table into one pair's clean table, and check both."""
    places = options.source, options.database, options.progress
    load_files_to_clean(
        spark, *places, options.pair, options.files_per_batch or None
    ).show()
    if options.compact:
        compact_pipeline_tables(
            spark, options.database, [options.pair], options.file_megabytes * 2**20
        )


def audit(spark: SparkSession, options: argparse.Namespace) -> None:
    """Show the files of an export folder that gave the raw table no rows."""
    files = audit_export_folder(spark, options.source, options.table)
    files.where("status <> 'loaded'").orderBy("path").show(
        MAX_DISPLAY_ROWS, truncate=False
    )


def medallion(spark: SparkSession, options: argparse.Namespace) -> None:
    """Refresh the bronze table, the silver table and the tables per event type."""
    route = Medallion(spark, options.database, options.storage)
    route.refresh(options.source, options.pairs)
    if options.compact:
        route.compact(options.file_megabytes * 2**20)


def rebuild(spark: SparkSession, options: argparse.Namespace) -> None:
    """Fill silver or a table per event type, and all that lie downstream, anew."""
    route = Medallion(spark, options.database, options.storage)
    route.rebuild(options.datasets, options.pairs, source_ids=options.source_ids)


def dialer(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load each of the call centre's export folders into a typed table."""
    database = options.database
    folders = options.folders
    log = open_run_log(spark, f"{database}.{RUN_LOG}", options.storage)
    load_dialer_folders(
        spark, options.root, database, f"{options.storage}/progress", folders, log
    )
    summarize_folders(spark, database, folders).show(MAX_DISPLAY_ROWS, truncate=False)


def monitor(spark: SparkSession, options: argparse.Namespace) -> None:
    """Replace the monitoring tables from a run log, and show the latest update."""
    found = monitor_run_log(spark, options.storage, options.database)
    found.latest_datasets.read().show(MAX_DISPLAY_ROWS, truncate=False)


def backfill(spark: SparkSession, options: argparse.Namespace) -> None:
    """Insert the raw events that a warehouse table lacks."""
    counts = backfill_warehouse(
        read_table(spark, options.raw), open_table(spark, options.target)
    )
    print(f"inserted {counts.output_rows} events")


def compact_table(spark: SparkSession, options: argparse.Namespace) -> None:
    """Rewrite a fragmented table in few, large files per partition: in place, or as a copy."""
    if not options.target:
        compact_in_place(
            open_table(spark, options.table), options.file_megabytes * 2**20
        )
        return
    after = compact(
        spark, options.table, options.target, options.file_megabytes * 2**20
    )
    compaction_report(open_table(spark, options.table), after).show(
        MAX_DISPLAY_ROWS, truncate=False
    )


def compact_new(spark: SparkSession, options: argparse.Namespace) -> None:
    """Add a table's new rows to its compact copy."""
    compact_new_files(spark, options.table, options.target, options.progress)


def history(spark: SparkSession, options: argparse.Namespace) -> None:
    """Show what a load has written, newest batch first."""
    batches = get_batch_history(spark, options.progress).orderBy(
        "batch_id", ascending=False
    )
    batches.show(MAX_DISPLAY_ROWS, truncate=False)


def table_history(spark: SparkSession, options: argparse.Namespace) -> None:
    """Show the writes that a table has received from any job, newest first."""
    writes = get_write_history(spark, options.table).orderBy(
        "written_at", ascending=False
    )
    writes.show(MAX_DISPLAY_ROWS, truncate=False)


def definition(spark: SparkSession, options: argparse.Namespace) -> None:
    """Show the statement that would create a table again."""
    print(create_statement(spark, options.table))


def pair(text: str) -> Pair:
    """Read ``APP:EVENT_TYPE``."""
    app, event_type = text.split(":", 1)
    return Pair(int(app), event_type)


def build_parser() -> argparse.ArgumentParser:
    """The parser of all subcommands. The chosen one is returned as ``job``."""
    parser = argparse.ArgumentParser(
        prog="millrace", description="Land, clean and watch events."
    )
    commands = parser.add_subparsers(required=True, metavar="JOB")

    def add(job: Job, *places: str) -> argparse.ArgumentParser:
        name = job.__name__.replace("_", "-")
        command = commands.add_parser(name, help=job.__doc__, description=job.__doc__)
        command.set_defaults(job=job)
        for place in places:
            command.add_argument(place, help=_LOCATION_ARG_HELP[place])
        return command

    batch_limit = {
        "type": int,
        "default": 1,
        "help": "default 1; 0 limits batches by size instead",
    }
    pairs = {"type": pair, "metavar": "APP:EVENT_TYPE"}
    file_size = {"type": int, "default": TARGET_FILE_BYTES // 2**20}
    then_compact = {
        "action": "store_true",
        "help": "compact the route's tables afterwards",
    }

    command = add(load_raw, "source", "table", "progress")
    command.add_argument(
        "--once", action="store_true", help="take what is there, then stop"
    )
    command.add_argument(
        "--every", default=HOURLY, help="time between looks for new files"
    )
    command.add_argument("--files-per-batch", **batch_limit)

    command = add(upsert, "raw", "database", "progress")
    command.add_argument(
        "--pairs", nargs="+", help="default: all pairs of the raw table", **pairs
    )

    command = add(files_to_clean, "source", "database", "progress")
    command.add_argument("--pair", default=HOME_PAGE, **pairs)
    command.add_argument("--compact", **then_compact)
    command.add_argument("--file-megabytes", **file_size)
    command.add_argument("--files-per-batch", **batch_limit)

    command = add(medallion, "source", "database", "storage")
    command.add_argument("--pairs", nargs="+", default=SPLIT_PAIRS, **pairs)
    command.add_argument("--compact", **then_compact)
    command.add_argument("--file-megabytes", **file_size)

    command = add(rebuild, "database", "storage")
    command.add_argument(
        "datasets", nargs="+", help="tables to rebuild, without their database"
    )
    command.add_argument("--pairs", nargs="+", default=SPLIT_PAIRS, **pairs)
    command.add_argument("--source-ids", action=argparse.BooleanOptionalAction)

    command = add(dialer, "root", "database", "storage")
    command.add_argument("--folders", nargs="+", default=DIALER_FOLDERS)

    command = add(compact_table, "table")
    command.add_argument("target", nargs="?", help=_LOCATION_ARG_HELP["target"])
    command.add_argument("--file-megabytes", **file_size)

    add(compact_new, "table", "target", "progress")
    add(monitor, "storage", "database")
    add(backfill, "raw", "target")
    add(audit, "source", "table")
    add(history, "progress")
    add(table_history, "table")
    add(definition, "table")
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    """Run the job that ``arguments``, by default those of the process, name."""
    options = build_parser().parse_args(arguments)
    spark = build_session(f"millrace {options.job.__name__}")
    if "database" in options:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {options.database}")
    options.job(spark, options)


if __name__ == "__main__":
    main()
