"""Spark session settings, and the shared folder that jobs use for intermediate data."""

import tempfile
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Lock
from typing import Self, TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.util import inheritable_thread_target

from millrace.sources.storage import ScratchFolder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"

# Whole-stage code generation handles an event's fifty columns in one method, too long for the JVM
# to compile well. Spark's per-operator code is several times faster for such rows.
WIDE_ROW_SETTINGS = {"spark.sql.codegen.maxFields": "32"}

_SESSION_SETTINGS = {
    **WIDE_ROW_SETTINGS,
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Number of active ``default_settings`` contexts using each (session, config key) pair.
_ref_counts: Counter[tuple[SparkSession, str]] = Counter()
_ref_counts_lock = Lock()

Item = TypeVar("Item")
Result = TypeVar("Result")


def build_session(
    app_name: str = "millrace", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session, defaulting to UTC and one shuffle partition per core."""
    merged_settings = {**_SESSION_SETTINGS, **(settings or {})}
    spark = (
        SparkSession.builder.appName(app_name).config(map=merged_settings).getOrCreate()
    )
    if spark.conf.get(SHUFFLE_PARTITIONS_SETTING, None) is None:
        spark.conf.set(
            SHUFFLE_PARTITIONS_SETTING, spark.sparkContext.defaultParallelism
        )
    return spark


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any ``settings`` that are not already set on the session.

    Contexts may overlap across threads: a setting is unset when the last context using it exits.
    """
    with _ref_counts_lock:
        managed_keys = [
            key
            for key in settings
            if _ref_counts[spark, key] or not spark.conf.get(key, None)
        ]
        for key in managed_keys:
            spark.conf.set(key, settings[key])
            _ref_counts[spark, key] += 1
    try:
        yield
    finally:
        with _ref_counts_lock:
            for key in managed_keys:
                _ref_counts[spark, key] -= 1
                if not _ref_counts[spark, key]:
                    del _ref_counts[spark, key]
                    spark.conf.unset(key)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors, as configured by ``spark.checkpoint.dir``.

    Falls back to a temporary folder only in local mode, where everything runs on one machine.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder is None:
        if sc.master.partition("[")[0] != "local":
            raise ValueError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="millrace-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to the shared folder so they are computed once and survive executor loss.

    Reading them back from Parquet gives downstream plans accurate size statistics. ``checkpoint``
    would propagate an estimate, which repeated joins multiply until planning takes longer than
    execution.
    """
    return ScratchTables().save(rows)


class ScratchTables:
    """Context manager for temporary materialized tables that are deleted on exit."""

    def __init__(self) -> None:
        self._folders: dict[DataFrame, ScratchFolder] = {}

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        self.release(*self._folders)

    def save(self, rows: DataFrame) -> DataFrame:
        """Write ``rows`` as Parquet to a new subfolder of the shared folder and read them back."""
        spark = rows.sparkSession
        folder = ScratchFolder(spark, get_shared_folder(spark))
        rows.write.parquet(str(folder))
        saved_df = spark.read.schema(rows.schema).parquet(str(folder))
        self._folders[saved_df] = folder
        return saved_df

    def replace(self, old_df: DataFrame, rows: DataFrame) -> DataFrame:
        """Save ``rows`` before deleting ``old_df``, since they may be derived from it."""
        new_df = self.save(rows)
        self.release(old_df)
        return new_df

    def release(self, *saved_dfs: DataFrame) -> None:
        """Delete tables that will not be read again."""
        for df in saved_dfs:
            self._folders.pop(df).remove()

    def keep(self, saved_df: DataFrame) -> DataFrame:
        """Exclude a table from cleanup on exit so that results can still read from it."""
        del self._folders[saved_df]
        return saved_df


def run_concurrently(
    spark: SparkSession,
    func: Callable[[Item], Result],
    items: Iterable[Item],
    threads: int = 8,
) -> list[Result]:
    """Apply ``func`` to each item in a thread pool, for calls that block on Spark or storage I/O.

    Every item is attempted; the first failure is raised once all have finished.
    """
    items = list(items)
    if len(items) < 2:
        return [func(item) for item in items]
    # Each thread inherits the caller's job group and scheduler pool.
    with ThreadPoolExecutor(threads) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
    return [future.result() for future in futures]
