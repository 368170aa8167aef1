"""Dataset lineage derived from the flow definitions in the run log."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_except,
    coalesce,
    col,
    concat,
    explode_outer,
    inline,
    lit,
    nullif,
    struct,
    to_json,
    transform,
    try_variant_get,
    when,
)

from millrace.functions.casts import minute_index
from millrace.operators.graph import depths, shortest_paths
from millrace.operators.joins import sum_by_keys
from millrace.operators.ordering import with_previous
from millrace.reports.log_entries import get_entries_by_type, filter_by_latest_update
from millrace.session import materialize
from millrace.sources.tables import read_dataset


def extract_flow_definitions(log: DataFrame) -> DataFrame:
    """Return each logged flow definition's output dataset, with its inputs as a JSON string."""
    inputs = nullif(to_json("input_datasets"), lit("null")).alias("input_datasets")
    return get_entries_by_type(log, "flow_definition").select("output_dataset", inputs)


def parse_dataset_definitions(log: DataFrame) -> DataFrame:
    """Return the definitions that have an output ``dataset``, with deduplicated ``inputs``."""
    input_names = try_variant_get("input_datasets", "$", "array<string>")
    return (
        get_entries_by_type(log, "flow_definition")
        .dropna(subset=["output_dataset"])
        .select(
            "id",
            "timestamp",
            "origin.update_id",
            col("output_dataset").alias("dataset"),
            array_distinct(array_compact(coalesce(input_names, array()))).alias(
                "inputs"
            ),
        )
    )


def get_current_lineage_edges(log: DataFrame) -> DataFrame:
    """Return a ``source, target`` edge for each input in each dataset's latest definition.

    A dataset without inputs has one row, with a null ``source``.
    """
    latest_inputs = F.max(struct("timestamp", "id", "inputs"))["inputs"].alias("inputs")
    definitions = (
        parse_dataset_definitions(log)
        .groupBy(col("dataset").alias("target"))
        .agg(latest_inputs)
    )
    return definitions.select(explode_outer("inputs").alias("source"), "target")


def find_input_changes(log: DataFrame) -> DataFrame:
    """Return the inputs added or removed between consecutive definitions of each dataset."""

    def diff_inputs(change_type: str, left_column: str, right_column: str) -> Column:
        return transform(
            array_except(left_column, right_column),
            lambda name: struct(
                name.alias("input_dataset"), lit(change_type).alias("change")
            ),
        )

    history = with_previous(
        parse_dataset_definitions(log),
        "inputs",
        by=["dataset"],
        order=["timestamp", "id"],
        slices=minute_index(col("timestamp")),
    )
    added = diff_inputs("added", "inputs", "previous")
    removed = diff_inputs("removed", "previous", "inputs")
    changed_at = col("timestamp").alias("changed_at")
    return history.select(
        "id", changed_at, "update_id", "dataset", inline(concat(added, removed))
    )


def find_downstream_datasets(log: DataFrame) -> DataFrame:
    """Return each dataset's direct and transitive dependents, which a bad load would affect."""
    paths = shortest_paths(get_current_lineage_edges(log).dropna())
    return paths.withColumnsRenamed({"source": "upstream", "target": "downstream"})


def compute_refresh_stages(log: DataFrame) -> DataFrame:
    """Assign refresh stages in topological order, so each dataset is rebuilt after its inputs.

    A dataset in a dependency cycle, or downstream of one, is ``blocked`` and has a null stage.
    """
    inputs = materialize(get_current_lineage_edges(log))
    edges = inputs.dropna()
    has_input = col("source").isNotNull().cast("int").alias("input_count")
    datasets = sum_by_keys(
        ["node"],
        inputs.select(col("target").alias("node"), has_input),
        edges.select(col("source").alias("node")),
    )
    stage = when(col("input_count") == 0, 0).otherwise(col("depth"))
    return datasets.join(depths(edges), "node", "left").select(
        col("node").alias("dataset"),
        "input_count",
        stage.alias("stage"),
        stage.isNull().alias("blocked"),
    )


def lineage_latest_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest update's flow definitions from the run log in ``data_dir``."""
    return extract_flow_definitions(
        filter_by_latest_update(read_dataset(spark, data_dir, "run_log"))
    )


def lineage_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inputs added and removed across the entire run log in ``data_dir``."""
    return find_input_changes(read_dataset(spark, data_dir, "run_log"))


def lineage_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all upstream/downstream dataset pairs from the run log in ``data_dir``."""
    return find_downstream_datasets(read_dataset(spark, data_dir, "run_log"))


def lineage_refresh_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each dataset's refresh stage from the run log in ``data_dir``."""
    return compute_refresh_stages(read_dataset(spark, data_dir, "run_log"))
