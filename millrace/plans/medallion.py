"""Medallion pipeline: load export files into bronze, silver, and one table per app/event pair.

Bronze holds raw events that have a uuid, and silver holds the cleaned events. Unlike the
deduplication pipeline, this one keeps duplicate events. Every stage refreshes incrementally.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import replace
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit
from pyspark.sql.types import StructType

from millrace.events import (
    CLEAN_COLUMNS,
    CLEAN_PARTITIONS,
    CLEAN_SCHEMA,
    HOME_PAGE,
    LISTING_PAGE,
    RAW_PARTITIONS,
    SOURCE_IDS,
    Pair,
    clean_events,
)
from millrace.operators.append import regroup
from millrace.operators.compaction import TARGET_FILE_BYTES, compact_tables
from millrace.operators.joins import union_by_name
from millrace.operators.rules import Rule
from millrace.plans.quality import valid_page_title, valid_uuid
from millrace.plans.raw import load_raw_events
from millrace.reports.data_quality import rule_and_flow_totals
from millrace.session import run_concurrently
from millrace.sources.catalog import (
    Table,
    TableSpec,
    column_definitions,
    create_table,
    redefine_table,
)
from millrace.sources.history import Load, Operation, record_write
from millrace.sources.storage import VersionedJsonStore, StoragePath
from millrace.sources.tables import dataset_path, read_dataset, stream_table
from millrace.sources.text_schema import optional_fields
from millrace.sources.workspace import Workspace
from millrace.streaming.run_log import Update, open_run_log
from millrace.streaming.runner import AVAILABLE_NOW, append_stream

BRONZE = "bronze"
SILVER = "silver"
RUN_LOG = "run_log"
SPLIT_PAIRS = (LISTING_PAGE, HOME_PAGE)


class Medallion:
    """Manage tables in ``database``, with data files, checkpoints and run log under ``storage``.

    ``refresh`` runs all stages as one logged update. A stage run on its own is logged as a
    separate update.
    """

    def __init__(self, spark: SparkSession, database: str, storage: str) -> None:
        self._spark = spark
        self._database = database
        self._storage = storage
        self._update: Update | None = None
        self._rebuilds = VersionedJsonStore(spark, f"{storage}/system/rebuilds")
        comment = "Visitor events as exported, without those that lack a uuid"
        self._bronze = self._spec(
            BRONZE, comment, quality=BRONZE, partition_by=RAW_PARTITIONS
        )
        comment = "Visitor events in clean, typed columns"
        self._silver = self._spec(
            SILVER, comment, quality=SILVER, partition_by=CLEAN_PARTITIONS
        )

    def table(self, dataset: str) -> str:
        """Return the qualified table name for ``dataset``."""
        return f"{self._database}.{dataset}"

    def create_tables(self, raw_schema: StructType) -> None:
        """Create empty bronze and silver tables if they do not exist."""
        create_table(self._spark, self._bronze, raw_schema)
        self._clean_table(self._silver, self._version(SILVER))

    def refresh(
        self,
        source: str,
        pairs: Sequence[Pair] = SPLIT_PAIRS,
        pair_rules: Sequence[Rule] = (),
    ) -> None:
        """Refresh all tables in dependency order from the export directory ``source``."""
        with self.update(BRONZE, SILVER, *map(split_name, pairs)):
            self.refresh_bronze(source)
            self.refresh_silver()
            self.refresh_pair_tables(pairs, pair_rules)

    def rebuild(
        self,
        datasets: Sequence[str],
        pairs: Sequence[Pair] = SPLIT_PAIRS,
        *,
        source_ids: bool | None = None,
    ) -> None:
        """Fully rebuild ``datasets`` and their downstream tables from the stored upstream table.

        ``source_ids`` changes the silver definition (see ``clean_events``) for this rebuild and all
        later refreshes. Tables keep their names but get new directories and checkpoints; the old
        directories are left in place. The rebuild state is saved atomically, so an interrupted
        rebuild can be completed by calling this method again or by ``refresh``.
        """
        if unsupported := set(datasets) - {SILVER, *map(split_name, pairs)}:
            raise ValueError(
                f"no stored table to rebuild {', '.join(sorted(unsupported))} from"
            )
        if source_ids is not None and SILVER not in datasets:
            raise ValueError("a new definition of silver needs a rebuild of silver")
        state = self._state()
        retained_versions = {} if SILVER in datasets else state["versions"]
        self._rebuilds.save(
            {
                "versions": retained_versions
                | dict.fromkeys(datasets, f"/version-{uuid4().hex}"),
                "source_ids": state["source_ids"] if source_ids is None else source_ids,
            }
        )
        if SILVER not in datasets:
            self.refresh_pair_tables(
                [pair for pair in pairs if split_name(pair) in datasets]
            )
            return
        with self.update(SILVER, *map(split_name, pairs)):
            self.refresh_silver()
            self.refresh_pair_tables(pairs)

    def compact(self, target_file_bytes: int = TARGET_FILE_BYTES) -> None:
        """Compact all pipeline tables and the run log in place, without affecting checkpoints."""
        datasets = StoragePath(self._spark, f"{self._storage}/tables").names()
        table_names = [
            self.table(dataset) for dataset in (*datasets, f"{BRONZE}_files", RUN_LOG)
        ]
        compact_tables(self._spark, table_names, target_file_bytes)

    @contextmanager
    def update(self, *datasets: str) -> Iterator[Update]:
        """Log the stages that write ``datasets`` within this context as a single update."""
        if self._update:
            yield self._update
            return
        inputs = {BRONZE: [], SILVER: [BRONZE]}
        flows = {dataset: inputs.get(dataset, [SILVER]) for dataset in datasets}
        run_log = open_run_log(self._spark, self.table(RUN_LOG), self._storage)
        try:
            with Update(run_log, self._database, flows) as self._update:
                yield self._update
        finally:
            self._update = None

    def refresh_bronze(self, source: str) -> None:
        """Load new files from the ``source`` directory, dropping events without a uuid."""
        rules = [valid_uuid()]
        with self.update(BRONZE) as update, update.flow(
            BRONZE, rules
        ) as record_metrics:
            load_raw_events(
                self._spark,
                source,
                self._bronze,
                self._progress(BRONZE),
                every=AVAILABLE_NOW,
                files_per_batch=None,
                rules=rules,
                after_write=record_metrics,
            )

    def import_bronze(self, raw_stream: DataFrame) -> None:
        """Backfill bronze by streaming an existing raw table whose source files may have expired."""
        rules = [valid_uuid()]
        with self.update(BRONZE) as update, update.flow(
            BRONZE, rules
        ) as record_metrics:
            append_stream(
                raw_stream,
                create_table(self._spark, self._bronze, raw_stream.schema),
                self._progress(f"{BRONZE}_import"),
                prepare=lambda df: regroup(df, RAW_PARTITIONS),
                rules=rules,
                after_write=record_metrics,
            )

    def refresh_silver(
        self, bronze: DataFrame | None = None, rules: Sequence[Rule] = ()
    ) -> None:
        """Clean new bronze rows and append them to silver.

        The bronze table has the same partitioning as silver, so no shuffle is needed. A stream
        passed as ``bronze`` instead may have any layout, so it is repartitioned.
        """
        version = self._version(SILVER)
        source_ids = self._state()["source_ids"]

        def clean_batch(df: DataFrame) -> DataFrame:
            if source_ids:
                checkpoint_dir = self._progress(BRONZE)
                df = df.withColumns(
                    optional_fields(self._spark, checkpoint_dir, SOURCE_IDS.values())
                )
            df = df if bronze is None else regroup(df, RAW_PARTITIONS)
            return clean_events(df, source_ids)

        with self.update(SILVER) as update, update.flow(
            SILVER, rules
        ) as record_metrics:
            append_stream(
                (
                    stream_table(self._spark, self._bronze.name)
                    if bronze is None
                    else bronze
                ),
                self._clean_table(self._silver, version),
                self._progress(SILVER) + version,
                prepare=clean_batch,
                rules=rules,
                after_write=record_metrics,
            )

    def refresh_pair_tables(
        self, pairs: Sequence[Pair] = SPLIT_PAIRS, rules: Sequence[Rule] = ()
    ) -> None:
        """Append each pair's new silver rows to its table, reading only matching partitions."""

        def refresh_pair(pair: Pair) -> None:
            dataset = split_name(pair)
            comment = f"Clean {pair.event_type} events of app {pair.app}"
            spec = self._spec(dataset, comment, quality=SILVER)
            version = self._version(dataset)
            with update.flow(dataset, rules) as record_metrics:
                append_stream(
                    stream_table(
                        self._spark, silver_table.name, where=pair.matches("id_app")
                    ),
                    self._clean_table(spec, version),
                    self._progress(dataset) + version,
                    prepare=regroup,
                    rules=rules,
                    after_write=record_metrics,
                )

        silver_table = self._clean_table(self._silver, self._version(SILVER))
        with self.update(*map(split_name, pairs)) as update:
            run_concurrently(self._spark, refresh_pair, dict.fromkeys(pairs))

    def pair_rows(self, pairs: Sequence[Pair] = SPLIT_PAIRS) -> DataFrame:
        """Return the union of the per-pair tables, with a ``table_name`` column."""
        return union_by_name(*(self._labelled(split_name(pair), "*") for pair in pairs))

    def contents(self, pairs: Sequence[Pair] = SPLIT_PAIRS) -> DataFrame:
        """Return row and distinct uuid counts and latest event time per table, app and event type."""
        bronze_df = self._labelled(BRONZE, "app", "event_type", "uuid")
        clean_dfs = (
            self._labelled(
                dataset, col("id_app").alias("app"), "event_type", "uuid", "ts_event"
            )
            for dataset in (SILVER, *map(split_name, pairs))
        )
        return (
            union_by_name(bronze_df, *clean_dfs)
            .groupBy("table_name", "app", "event_type")
            .agg(
                count("*").alias("row_count"),
                count_distinct("uuid").alias("uuid_count"),
                F.max("ts_event").alias("last_event"),
            )
        )

    def _spec(
        self,
        dataset: str,
        comment: str,
        quality: str,
        partition_by: tuple[str, ...] = (),
    ) -> TableSpec:
        location = f"{self._storage}/tables/{dataset}"
        return TableSpec(
            self.table(dataset), partition_by, comment, {"quality": quality}, location
        )

    def _state(self) -> dict:
        return self._rebuilds.latest() or {"versions": {}, "source_ids": False}

    def _version(self, dataset: str) -> str:
        """Return the path suffix from the dataset's latest rebuild, falling back to silver's."""
        versions = self._state()["versions"]
        return versions.get(dataset, versions.get(SILVER, ""))

    def _clean_table(self, spec: TableSpec, version: str) -> Table:
        """Get or create the table at ``version``, redefining it if the catalog entry is stale."""
        spec = replace(spec, location=spec.location + version)
        table = create_table(self._spark, spec, CLEAN_SCHEMA)
        if table.location.endswith(version):
            return table
        record_write(
            self._spark,
            spec.location,
            Load("rebuild", Operation.REPLACE),
            0,
            version[1:],
        )
        return redefine_table(self._spark, spec, CLEAN_SCHEMA)

    def _labelled(self, dataset: str, *columns: Column | str) -> DataFrame:
        df = self._spark.table(self.table(dataset))
        return df.select(lit(dataset).alias("table_name"), *columns)

    def _progress(self, flow: str) -> str:
        return f"{self._storage}/progress/{flow}"


def split_name(pair: Pair) -> str:
    """Return the name of the dataset that holds the pair's silver rows."""
    return pair.table_name(SILVER)


def table_definitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create bronze and silver for the raw events in ``data_dir``; return their column definitions."""
    pipeline = _create_temp_pipeline(spark)
    pipeline.create_tables(read_dataset(spark, data_dir, "raw_events").schema)
    columns_df = column_definitions(
        spark, [pipeline.table(BRONZE), pipeline.table(SILVER)]
    )
    return columns_df.drop("create_statement")


def silver_table_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh silver from the raw events in ``data_dir`` that have a uuid and return its rows."""
    pipeline = _create_pipeline_with_silver(spark, data_dir)
    return spark.table(pipeline.table(SILVER)).select(*CLEAN_COLUMNS)


def silver_tables_per_event_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build per-pair silver tables from the raw events in ``data_dir`` and return their rows."""
    pipeline = _create_pipeline_with_silver(spark, data_dir)
    pipeline.refresh_pair_tables()
    return pipeline.pair_rows()


def expectation_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load raw events from ``data_dir`` into bronze and silver; return the logged rule totals."""
    pipeline = _create_temp_pipeline(spark)
    with pipeline.update(BRONZE, SILVER):
        pipeline.import_bronze(
            stream_table(spark, dataset_path(data_dir, "raw_events"))
        )
        pipeline.refresh_silver(rules=[valid_page_title()])
    return rule_and_flow_totals(spark.table(pipeline.table(RUN_LOG)))


def _create_temp_pipeline(spark: SparkSession) -> Medallion:
    workspace = Workspace.create(spark)
    return Medallion(spark, workspace.database, workspace.folder)


def _create_pipeline_with_silver(spark: SparkSession, data_dir: str) -> Medallion:
    pipeline = _create_temp_pipeline(spark)
    raw_stream = stream_table(spark, dataset_path(data_dir, "raw_events"))
    pipeline.refresh_silver(bronze=raw_stream.where(valid_uuid().passes()))
    return pipeline
