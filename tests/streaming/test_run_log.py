import pytest

from millrace.operators.rules import AuditCounts
from millrace.reports.data_quality import rule_and_flow_totals
from millrace.reports.updates import summarize_updates
from millrace.sources.tables import read_dataset
from millrace.streaming.run_log import Update, open_run_log
from millrace.streaming.runner import Batch
from tests.support import multiset, rows, get_sample_data_dir


@pytest.fixture
def log(spark, space):
    return open_run_log(spark, space.table("run_log"), space.folder)


def test_run_log_schema_matches_sample_data(spark, log):
    assert (
        log.read().schema
        == read_dataset(spark, get_sample_data_dir("sf0.001"), "run_log").schema
    )


def test_logged_rule_counts_do_not_overflow_32_bits(spark, space, log):
    billion = 10**9
    with Update(log, "job", {"big": []}) as update, update.flow("big") as record_batch:
        batch = Batch(spark.range(0), 0, "big", space.progress("big"))
        record_batch(
            batch, AuditCounts(9 * billion, 6 * billion, {"rule": 3 * billion})
        )
    assert rows(rule_and_flow_totals(log.read())) == multiset(
        ("big", "rule", 6 * billion, 3 * billion, 3 * billion, 6 * billion)
    )


def test_interrupted_update_is_logged_as_canceled(log):
    with pytest.raises(KeyboardInterrupt), Update(log, "job", {}):
        raise KeyboardInterrupt
    assert rows(summarize_updates(log.read()), "job_name", "outcome") == multiset(
        ("job", "CANCELED")
    )
