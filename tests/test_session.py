from contextlib import ExitStack
from unittest.mock import Mock

import pytest

from millrace.session import (
    SHARED_FOLDER_SETTING,
    run_concurrently,
    default_settings,
    get_shared_folder,
)

CONFIG_KEY = "spark.sql.codegen.maxFields"


def test_default_settings_do_not_override_session_config(spark):
    with default_settings(
        spark, {"spark.sql.shuffle.partitions": "3", CONFIG_KEY: "7"}
    ):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
        assert spark.conf.get(CONFIG_KEY) == "7"
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


def test_default_settings_persist_until_last_overlapping_context_exits(spark):
    first_context = ExitStack()
    first_context.enter_context(default_settings(spark, {CONFIG_KEY: "7"}))
    with default_settings(spark, {CONFIG_KEY: "7"}):
        first_context.close()
        assert spark.conf.get(CONFIG_KEY) == "7"
    assert spark.conf.get(CONFIG_KEY, None) is None


def mock_cluster_session(settings):
    """Return a mock YARN session with no checkpoint directory set."""
    spark_context = Mock(master="yarn", getCheckpointDir=lambda: None)
    return Mock(conf=settings, sparkContext=spark_context)


def test_get_shared_folder_uses_configured_path():
    session = mock_cluster_session({SHARED_FOLDER_SETTING: "hdfs:///shared"})
    assert get_shared_folder(session) == "hdfs:///shared"
    session.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared")


def test_get_shared_folder_requires_config_on_cluster():
    with pytest.raises(ValueError, match=SHARED_FOLDER_SETTING):
        get_shared_folder(mock_cluster_session({}))


def test_run_concurrently_processes_remaining_items_after_failure(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda divisor: results.append(6 // divisor), [0, 2, 3], threads=1
        )
    assert results == [3, 2]
