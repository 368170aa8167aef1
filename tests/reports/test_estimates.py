"""Validate approximate aggregations and models against exact results and held-out labels."""

import math
from collections import defaultdict
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from millrace.events_sql import CLEAN_PROJECTION
from millrace.reports import raw_profile, timeliness, visitors, volume
from millrace.sources.tables import read_dataset
from tests.support import (
    multiset,
    event,
    create_raw_events_df,
    rows,
    run_sql,
    get_sample_data_dir,
)


def approx_count(count):
    return pytest.approx(count, abs=max(2, 0.05 * count))


def group_sql_results(data_dir, sql):
    """Run the query and group the values of its last column by the preceding columns."""
    groups = defaultdict(list)
    for *key, value in run_sql(data_dir, sql)[1]:
        groups[tuple(key)].append(value)
    return groups


def test_distinct_events_per_app(spark, data_dir):
    uuids_by_app = group_sql_results(
        data_dir, "SELECT id_app, uuid FROM warehouse_events"
    )
    actual = volume.approx_distinct_events_per_app(spark, data_dir).collect()
    assert {row[:1]: row[1:] for row in actual} == {
        app: (len(uuids), approx_count(len(set(uuids) - {None})))
        for app, uuids in uuids_by_app.items()
    }


def test_active_devices(spark, data_dir):
    devices_by_app_day = group_sql_results(
        data_dir,
        f"SELECT id_app, ts_event::DATE, id_device FROM ({CLEAN_PROJECTION})"
        " WHERE ts_event IS NOT NULL AND id_device <> ''",
    )

    def count_devices(app, day, window_days):
        dates = (day - timedelta(offset) for offset in range(window_days))
        return len(
            {
                device
                for date in dates
                for device in devices_by_app_day.get((app, date), ())
            }
        )

    actual = volume.approx_active_devices(spark, data_dir).collect()
    assert {row[:2]: row[2:] for row in actual} == {
        key: (
            len(device_ids),
            approx_count(count_devices(*key, 1)),
            approx_count(count_devices(*key, 7)),
        )
        for key, device_ids in devices_by_app_day.items()
    }


def test_column_profile(spark, data_dir):
    columns, records = run_sql(data_dir, "FROM raw_events")
    expected = {}
    for index, column in enumerate(columns):
        values = [record[index] for record in records if record[index] is not None]
        max_length = max(map(len, values), default=None)
        null_count = len(records) - len(values)
        expected[column] = (
            null_count,
            values.count(""),
            max_length,
            approx_count(len(set(values))),
        )
    actual = raw_profile.approx_column_profile(spark, data_dir).collect()
    assert {row[0]: row[1:] for row in actual} == expected


def test_lag_percentiles(spark, data_dir):
    lags_by_platform = group_sql_results(
        data_dir,
        "SELECT platform, (epoch_us(ts_processed) - epoch_us(ts_event)) / 1e6 AS seconds"
        f" FROM ({CLEAN_PROJECTION}) WHERE seconds IS NOT NULL ORDER BY seconds",
    )
    actual = timeliness.approx_lag_percentiles(spark, data_dir).collect()
    assert len(actual) == len(lags_by_platform)
    for platform, count, *estimates in actual:
        lags = lags_by_platform[platform,]
        assert count == len(lags)
        for quantile, estimate in zip((0.5, 0.95, 0.99), estimates):
            min_rank = max(1, math.floor((quantile - 0.005) * count))
            max_rank = min(count, math.ceil((quantile + 0.005) * count))
            assert lags[min_rank - 1] <= estimate <= lags[max_rank - 1]


def test_volume_model_matches_least_squares_fit(spark, data_dir):
    rows_by_app = defaultdict(list)
    for row in volume.daily_volume_model(spark, data_dir).collect():
        rows_by_app[row.app].append(row)
    for daily_rows in rows_by_app.values():
        ordinals = np.array([day.event_date.toordinal() for day in daily_rows])
        design_matrix = np.column_stack(
            [np.eye(7)[ordinals % 7], ordinals - ordinals.mean()]
        )
        weights = np.linalg.lstsq(design_matrix, [day.row_count for day in daily_rows])[
            0
        ]
        assert [day.expected_rows for day in daily_rows] == pytest.approx(
            design_matrix @ weights, abs=1e-6
        )


def area_under_curve(labels, scores):
    labels = np.array(labels)
    scores = np.array(scores)
    return (np.sign(np.subtract.outer(scores[labels], scores[~labels])).mean() + 1) / 2


def test_propensity_holdout_auc_exceeds_favourite_count_baseline(spark):
    data_dir = get_sample_data_dir("sf0.1")
    favourites = group_sql_results(
        data_dir,
        "SELECT amplitude_id, uuid FROM raw_events WHERE event_type = 'listing_favorited'",
    )
    predictions = visitors.paying_propensity(spark, data_dir).collect()
    assert all(0 <= row.score <= 1 for row in predictions)

    held_out = [row for row in predictions if row.held_out and row.label is not None]
    labels = [row.label for row in held_out]
    assert min(labels.count(True), labels.count(False)) >= 50
    baseline_auc = area_under_curve(
        labels, [len(favourites[row.amplitude_id,]) for row in held_out]
    )
    assert area_under_curve(labels, [row.score for row in held_out]) > baseline_auc


def test_held_out_labels_do_not_affect_scores(spark):
    def predict_scores(events_df):
        return dict(
            visitors.predict_payment_propensity(events_df)
            .select("amplitude_id", "score")
            .collect()
        )

    raw_df = read_dataset(spark, get_sample_data_dir("sf0.01"), "raw_events")
    overridden_labels = when(col("amplitude_id").rlike("[05]$"), "true").otherwise(
        col("paying")
    )
    assert predict_scores(
        raw_df.withColumn("paying", overridden_labels)
    ) == pytest.approx(predict_scores(raw_df))


def test_scores_all_visitors_with_insufficient_training_data(spark):
    paying_flags = [
        ("1", "no"),
        ("1", None),
        ("15", "no"),
        ("15", "yes"),
        ("", "maybe"),
        (None, "yes"),
    ]
    raw_df = create_raw_events_df(
        spark,
        *(
            event("u", amplitude_id=visitor_id, paying=flag)
            for visitor_id, flag in paying_flags
        ),
    )
    assert rows(visitors.predict_payment_propensity(raw_df)) == multiset(
        ("1", False, False, 1 / 3), ("15", True, True, 1 / 3), ("", None, False, 1 / 3)
    )
