"""Deduplication pipeline from raw events to clean tables: each uuid is inserted once.

The clean table itself serves as the deduplication state. Each batch is deduplicated by uuid and
merged insert-only, so retrying a batch or replaying the whole raw table creates no duplicates.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_if,
    isnotnull,
    isnull,
    sha1,
)
from pyspark.sql.streaming import StreamingQuery

from millrace.events import (
    CLEAN_SCHEMA,
    EVENT_FIELDS,
    HOME_PAGE,
    LISTING_PAGE,
    RAW_PARTITIONS,
    Pair,
    clean_events,
    has_valid_pair,
    list_pairs,
)
from millrace.functions.casts import whole_number
from millrace.operators.append import ROUTE, append, regroup
from millrace.operators.insert_only import (
    PACKED_SCAN_SETTINGS,
    find_missing_rows,
    packed,
    scaled_shuffle_partitions,
    unpack_rows,
)
from millrace.operators.rules import AuditCounts
from millrace.session import run_concurrently, default_settings
from millrace.sources.catalog import (
    Table,
    TableSpec,
    create_table,
    list_partitions,
    get_table_spec,
)
from millrace.sources.exports import stream_records
from millrace.sources.history import Load, Operation
from millrace.sources.storage import VersionedJsonStore
from millrace.sources.tables import dataset_path, create_local_dataframe, stream_table
from millrace.sources.text_schema import text_columns
from millrace.sources.workspace import Workspace
from millrace.streaming.runner import AVAILABLE_NOW, Batch, run_load, run_stream

# Name of the load that populates a clean table from stored raw events.
IMPORT = "import"

# Key columns of an (app, event type) pair, with the app cast to an integer.
_PAIR_KEYS = ("pair_app", "event_type")


class PairTables:
    """Registry of a database's clean tables, one per (app, event type) pair, created on demand.

    If ``state_store`` is provided, known pairs are persisted there across runs.
    """

    def __init__(
        self,
        spark: SparkSession,
        database: str,
        state_store: VersionedJsonStore | None = None,
    ) -> None:
        self._spark = spark
        self._memory = state_store
        self.database = database
        known_pairs = [
            Pair(*pair) for pair in state_store and state_store.latest() or ()
        ]
        self.by_pair = dict(
            zip(known_pairs, run_concurrently(spark, self._create, known_pairs))
        )

    def ensure(self, pairs: Sequence[Pair]) -> dict[Pair, Table]:
        """Return the table for each of ``pairs``, creating an empty one if it does not exist."""
        new_pairs = [pair for pair in pairs if pair not in self.by_pair]
        self.by_pair.update(
            zip(new_pairs, run_concurrently(self._spark, self._create, new_pairs))
        )
        if new_pairs and self._memory:
            self._memory.save(list(self.by_pair))
        return {pair: self.by_pair[pair] for pair in pairs}

    def _create(self, pair: Pair) -> Table:
        comment = f"Clean {pair.event_type} events of app {pair.app}, each once"
        spec = TableSpec(get_clean_table_name(self.database, pair), comment=comment)
        return create_table(self._spark, spec, CLEAN_SCHEMA)


def get_clean_table_name(database: str, pair: Pair) -> str:
    """Return the qualified name of the pair's deduplicated clean table."""
    return f"{database}.{pair.table_name('events')}"


def upsert_pair(
    spark: SparkSession,
    raw_table: str,
    pair: Pair,
    database: str,
    checkpoint_root: str,
    *,
    every: str | None = AVAILABLE_NOW,
) -> StreamingQuery:
    """Stream the pair's rows from ``raw_table`` into its clean table in ``database``.

    Each pair is checkpointed in a subfolder of ``checkpoint_root``. Only one row with a null uuid
    is inserted per ``checkpoint_root``, even if ``upsert_pairs`` shares that folder. A null never
    matches an existing row, so replaying with a different folder inserts another one.
    """
    tables = PairTables(spark, database)
    table_name = tables.ensure([pair])[pair].name
    events_df = stream_table(spark, raw_table, where=pair.matches())
    return _run_upserts(
        events_df,
        tables,
        table_name,
        checkpoint_root,
        pair_checkpoint_path(checkpoint_root, pair),
        every,
    )


def upsert_pairs(
    spark: SparkSession,
    raw_table: str,
    database: str,
    checkpoint_root: str,
    pairs: Sequence[Pair] | None = None,
) -> dict[Pair, Table]:
    """Upsert new events into the clean tables for ``pairs`` (default: all pairs in ``raw_table``).

    Explicitly listed pairs each get a stream that reads only their partitions. Otherwise, all
    pairs share one stream that reads only new rows and populates every table in a single write.
    Pairs with no new rows are discovered from the catalog and previous runs, avoiding extra scans.
    """
    if pairs is not None:
        requested_tables = PairTables(spark, database).ensure(
            list(dict.fromkeys(pairs))
        )
        run_concurrently(
            spark,
            lambda pair: upsert_pair(spark, raw_table, pair, database, checkpoint_root),
            requested_tables,
        )
        return requested_tables
    checkpoint_path = f"{checkpoint_root}/all_pairs"
    tables = PairTables(
        spark, database, VersionedJsonStore(spark, f"{checkpoint_path}/pairs")
    )
    if (
        "/" not in raw_table
        and get_table_spec(spark, raw_table).partition_by == RAW_PARTITIONS
    ):
        tables.ensure(list_pairs(list_partitions(spark, raw_table)))
    events_df = stream_table(spark, raw_table, where=has_valid_pair())
    _run_upserts(
        events_df,
        tables,
        f"{database}.all_pairs",
        checkpoint_root,
        checkpoint_path,
        AVAILABLE_NOW,
    )
    return tables.by_pair


def pair_checkpoint_path(checkpoint_root: str, pair: Pair) -> str:
    """Return the checkpoint path of the stream that writes the pair's table."""
    return f"{checkpoint_root}/{pair.table_name('events')}"


def count_table_rows(spark: SparkSession, tables: Mapping[Pair, Table]) -> DataFrame:
    """Return the total and null-uuid row counts for each pair's table."""
    names_df = create_local_dataframe(
        spark,
        [(*pair, table.name.rpartition(".")[2]) for pair, table in tables.items()],
        "app bigint, event_type string, table_name string",
    )
    counts_df = (
        _scan_tables(spark, tables)
        .groupBy(col("pair_app").alias("app"), "event_type")
        .agg(
            count("*").alias("row_count"),
            count_if(isnull("uuid")).alias("null_uuid_rows"),
        )
    )
    return names_df.join(counts_df, ["app", "event_type"], "left").fillna(0)


def get_or_create_clean_table(spark: SparkSession, table_name: str) -> Table:
    """Return a single clean table for all apps and event types, creating it empty if missing."""
    return create_table(
        spark, TableSpec(table_name, comment="Clean events, each once"), CLEAN_SCHEMA
    )


def merge_raw_events(raw_df: DataFrame, table: Table) -> AuditCounts:
    """Insert one clean row for each non-null uuid in ``raw_df`` that is not yet in ``table``."""
    events_df = raw_df.select(*EVENT_FIELDS).dropna(subset=["uuid"])
    row_count = events_df.count()
    new_df = find_missing_rows(
        packed(events_df, "uuid"), table.read(), ["uuid"], row_count=row_count
    )
    with scaled_shuffle_partitions(raw_df.sparkSession, row_count):
        return append(
            clean_events(unpack_rows(new_df)), table, load=Load(IMPORT, Operation.MERGE)
        )


def merge_exports(
    source: str,
    table: Table,
    checkpoint_path: str,
    *,
    every: str | None = AVAILABLE_NOW,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Stream new export files directly into the clean ``table``, skipping existing uuids.

    Malformed lines and events without a uuid are dropped.
    """
    records_df = stream_records(table.spark, source, files_per_batch)
    events_df = records_df.select(*text_columns(EVENT_FIELDS)).replace(
        "", None, RAW_PARTITIONS
    )

    def insert_new_events(batch: Batch) -> None:
        valid_df = batch.rows.dropna(subset=["uuid"])
        row_count = valid_df.count()
        new_df = find_missing_rows(
            valid_df, batch.read(table), ["uuid"], row_count=row_count
        )
        with scaled_shuffle_partitions(batch.spark, row_count):
            batch.append(clean_events(unpack_rows(new_df)), table)

    packed_df = packed(events_df, "uuid")
    return run_load(
        packed_df,
        insert_new_events,
        table,
        checkpoint_path,
        every=every,
        cache=True,
        operation=Operation.MERGE,
    )


def clean_upsert_home_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert raw events from ``data_dir`` into the home page's clean table and return its rows."""
    workspace = Workspace.create(spark)
    raw_path = dataset_path(data_dir, "raw_events")
    upsert_pair(
        spark, raw_path, HOME_PAGE, workspace.database, workspace.progress("clean")
    )
    return spark.table(get_clean_table_name(workspace.database, HOME_PAGE))


def clean_upsert_all_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert raw events from ``data_dir`` into one clean table per pair and return row counts."""
    workspace = Workspace.create(spark)
    raw_path = dataset_path(data_dir, "raw_events")
    return count_table_rows(
        spark,
        upsert_pairs(spark, raw_path, workspace.database, workspace.progress("clean")),
    )


def upsert_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the listing page's clean table, replay from a new checkpoint and count rows per uuid."""
    workspace = Workspace.create(spark)
    raw_path = dataset_path(data_dir, "raw_events")
    for run_name in ("first", "replay"):
        upsert_pair(
            spark,
            raw_path,
            LISTING_PAGE,
            workspace.database,
            workspace.progress(run_name),
        )
    clean_df = spark.table(get_clean_table_name(workspace.database, LISTING_PAGE))
    return clean_df.groupBy("uuid").agg(count("*").alias("copies"))


def _run_upserts(
    events_df: DataFrame,
    tables: PairTables,
    query_name: str,
    checkpoint_root: str,
    checkpoint_path: str,
    every: str | None,
) -> StreamingQuery:
    app_id = whole_number(col("app")).alias("pair_app")
    with default_settings(events_df.sparkSession, PACKED_SCAN_SETTINGS):
        return run_stream(
            packed(events_df.select(*EVENT_FIELDS), "uuid", app_id, "event_type"),
            lambda batch: _insert_batch(
                batch, tables, f"{checkpoint_root}/null_uuid_claims"
            ),
            name=query_name,
            progress=checkpoint_path,
            every=every,
            cache=True,
            operation=Operation.MERGE,
        )


def _insert_batch(batch: Batch, tables: PairTables, claims_path: str) -> None:
    """Merge a micro-batch into the clean table of each pair it contains."""
    routing_key = _routing_key(col("pair_app"))
    pair_counts = (
        batch.rows.groupBy(*_PAIR_KEYS)
        .agg(count("*").alias("rows"), count("uuid").alias("identified"))
        .withColumn(ROUTE, routing_key)
        .collect()
    )
    if not pair_counts:
        return
    pairs_by_key = {
        row[ROUTE]: Pair(row.pair_app, row.event_type) for row in pair_counts
    }
    target_tables = tables.ensure(list(pairs_by_key.values()))

    # For each pair, only the first batch containing null-uuid rows may insert one of them.
    already_claimed = batch.claim(
        claims_path, [row[ROUTE] for row in pair_counts if row.identified < row.rows]
    )
    row_count = sum(row.rows for row in pair_counts)
    new_df = find_missing_rows(
        batch.rows.where(isnotnull("uuid") | ~routing_key.isin(already_claimed)),
        _scan_tables(batch.spark, target_tables),
        ["uuid", *_PAIR_KEYS] if len(target_tables) > 1 else ["uuid"],
        row_count=row_count,
    )
    with scaled_shuffle_partitions(batch.spark, row_count):
        if len(target_tables) == 1:
            batch.append(clean_events(unpack_rows(new_df)), *target_tables.values())
            return
        clean_df = clean_events(unpack_rows(regroup(new_df, _PAIR_KEYS)))
        batch.append_routed(
            clean_df.withColumn(ROUTE, _routing_key(_clean_app_id())),
            {key: target_tables[pair] for key, pair in pairs_by_key.items()},
            batch.stream,
        )


def _routing_key(app_id: Column) -> Column:
    """Hash the row's pair into a routing key that is safe to use as a folder name."""
    return sha1(concat_ws("/", app_id, "event_type"))


def _scan_tables(spark: SparkSession, tables: Mapping[Pair, Table]) -> DataFrame:
    """Read all ``tables`` in a single scan, adding the app ID as ``pair_app``."""
    df = spark.read.schema(CLEAN_SCHEMA).parquet(
        *(table.folder() for table in tables.values())
    )
    return df.withColumn("pair_app", _clean_app_id())


def _clean_app_id() -> Column:
    """Cast a clean row's app ID, already known to be a valid integer, to bigint."""
    return col("id_app").cast("bigint")
