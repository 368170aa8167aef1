from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from millrace.sources.workspace import Workspace
from tests import odd_data
from tests.support import get_sample_data_dir


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    """Shared SparkSession, in a time zone with DST to expose results that depend on the zone.

    Failed tasks are retried once to mimic a cluster.
    """
    session = (
        SparkSession.builder.master("local[*,2]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.driver.memory", "4g")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def space(spark: SparkSession) -> Iterator[Workspace]:
    yield Workspace.create(spark)
    for query in spark.streams.active:
        query.stop()


@pytest.fixture(scope="session", params=["sample", "odd", "empty"])
def data_dir(
    request: pytest.FixtureRequest, tmp_path_factory: pytest.TempPathFactory
) -> str:
    """Input directory with the sample tables, handwritten edge-case rows, or empty tables."""
    if request.param == "sample":
        return get_sample_data_dir("sf0.01")
    tmp_dir = tmp_path_factory.mktemp(request.param)
    odd_data.write_tables(
        tmp_dir, like=get_sample_data_dir("sf0.001"), empty=request.param == "empty"
    )
    return str(tmp_dir)
