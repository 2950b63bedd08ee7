"""Tests for model accuracy on held-out data and for data leakage."""

from collections import Counter, defaultdict
from datetime import timedelta
from statistics import mean

import numpy as np
import pytest
from pyspark.ml.regression import (
    GeneralizedLinearRegressionModel,
    LinearRegressionModel,
)
from pyspark.sql import functions as F

from gasboard.learning.anomalies import unusual_readings
from gasboard.learning.forecasts import forecast_last_week, forecast_scheduled_qty
from gasboard.learning.full_points import predict_full_points, predict_last_days
from gasboard.learning.labels import match_unknown_labels, suggest_fields
from gasboard.learning.weekly_profiles import cluster_point_profiles, cluster_points
from gasboard.operators.readings import read_history
from gasboard.sinks.store import Store
from gasboard.sources.tables import read_table
from tests import plain
from tests.builders import DAY, assert_same_rows, make_df, write_tables

POINT_KEY_COLUMNS = "endpoint_id loc flow_ind"


def get_latest_post_date(data_dir):
    return max(row["post_date"] for row in plain.table(data_dir, "capacity_history"))


def get_reported_values(data_dir, measure):
    readings = (
        row for row in plain.daily_readings(data_dir) if row[measure] is not None
    )
    return [
        (plain.select_fields(row, POINT_KEY_COLUMNS), row["post_date"], row[measure])
        for row in readings
    ]


def perturb_history_from(history_df, start_date, measure):
    perturbed_col = F.when(F.col("post_date") >= start_date, 77 - F.col(measure))
    return history_df.withColumn(measure, perturbed_col.otherwise(F.col(measure)))


def iter_naive_forecasts(data_dir):
    last_train_qty = {}
    holdout_start = get_latest_post_date(data_dir) - timedelta(6)
    for point, day, quantity in get_reported_values(data_dir, "scheduled_qty"):
        if day < holdout_start:
            last_train_qty[point] = quantity
        elif point in last_train_qty:
            yield *point, day, quantity, last_train_qty[point]


def iter_full_capacity_labels(data_dir):
    is_full = {
        (point, day): cap <= 0
        for point, day, cap in get_reported_values(data_dir, "available_cap")
    }
    holdout_start = get_latest_post_date(data_dir) - timedelta(13)
    for point, day in is_full:
        if day >= holdout_start and (point, day - timedelta(1)) in is_full:
            yield *point, day, is_full[point, day], is_full[point, day - timedelta(1)]


def test_forecast_beats_naive_baseline(spark, sample_dir, store):
    rows = forecast_scheduled_qty(spark, sample_dir, store.root).collect()
    assert_same_rows([row[:-1] for row in rows], iter_naive_forecasts(sample_dir))
    mae = mean(abs(row.forecast_qty - row.actual_qty) for row in rows)
    naive_mae = mean(abs(row.naive_qty - row.actual_qty) for row in rows)
    assert mae <= 0.95 * naive_mae

    (evaluation,) = Store(spark, store.root).read("evaluation").collect()
    assert evaluation[:3] == pytest.approx((len(rows), mae, naive_mae))
    assert LinearRegressionModel.load(evaluation.model_path).coefficients.norm(1) > 0


def test_forecast_has_no_holdout_leakage(spark, odd_dir, store):
    history_df = read_history(spark, odd_dir)
    perturbed_df = perturb_history_from(
        history_df, get_latest_post_date(odd_dir) - timedelta(6), "scheduled_qty"
    )
    before_df, after_df = (
        forecast_last_week(df, store) for df in (history_df, perturbed_df)
    )
    valid_df = before_df.filter("forecast_qty BETWEEN 0 AND 1e30")
    assert_same_rows(valid_df.drop("forecast_qty"), iter_naive_forecasts(odd_dir))
    assert_same_rows(after_df.drop("actual_qty"), before_df.drop("actual_qty"))


def test_full_capacity_prediction_beats_naive_baseline(spark, sample_dir, store):
    rows = predict_full_points(spark, sample_dir, store.root).collect()
    assert_same_rows([row[:-1] for row in rows], iter_full_capacity_labels(sample_dir))
    brier_score = mean((row.p_full - row.is_full) ** 2 for row in rows)
    naive_brier_score = mean(row.was_full != row.is_full for row in rows)
    assert brier_score <= 0.9 * naive_brier_score

    (evaluation,) = Store(spark, store.root).read("evaluation").collect()
    assert evaluation[:3] == pytest.approx((len(rows), brier_score, naive_brier_score))
    assert (
        GeneralizedLinearRegressionModel.load(evaluation.model_path).coefficients.norm(
            1
        )
        > 0
    )


def test_full_capacity_prediction_has_no_same_day_leakage(spark, odd_dir, store):
    history_df = read_history(spark, odd_dir)
    perturbed_df = perturb_history_from(
        history_df, get_latest_post_date(odd_dir), "available_cap"
    )
    before_df, after_df = (
        predict_last_days(df, store) for df in (history_df, perturbed_df)
    )
    assert_same_rows(
        before_df.filter("p_full BETWEEN 0 AND 1").drop("p_full"),
        iter_full_capacity_labels(odd_dir),
    )
    assert_same_rows(after_df.drop("is_full"), before_df.drop("is_full"))


@pytest.mark.parametrize("job", [forecast_last_week, predict_last_days, cluster_points])
@pytest.mark.parametrize("n_days", [0, 8])
def test_models_handle_empty_or_short_history(spark, store, job, n_days):
    measures = {"operating_cap": 10, "scheduled_qty": 4, "available_cap": 6}
    readings = (
        measures | {"post_date": DAY + timedelta(offset)} for offset in range(n_days)
    )
    rows = job(make_df(spark, "capacity_history", *readings), store).collect()
    assert bool(rows) == bool(n_days)
    assert all(0 <= row[-1] <= 4 for row in rows)


def test_clusters_have_low_inertia_and_are_independent_of_row_order(
    spark, sample_dir, store
):
    utilization = defaultdict(lambda: defaultdict(list))
    for reading in plain.daily_readings(sample_dir):
        if (reading["operating_cap"] or 0) > 0 and reading["scheduled_qty"] is not None:
            ratio = min(max(reading["scheduled_qty"] / reading["operating_cap"], 0), 1)
            utilization[plain.select_fields(reading, POINT_KEY_COLUMNS)][
                reading["post_date"].weekday()
            ].append(ratio)
    rows = cluster_point_profiles(spark, sample_dir, store.root).collect()
    assert_same_rows(
        [row[:3] for row in rows],
        [point for point in utilization if len(utilization[point]) == 7],
    )

    profiles = np.array(
        [[mean(utilization[row[:3]][day]) for day in range(7)] for row in rows]
    )
    assert [row.weekday_use for row in rows] == pytest.approx(
        profiles[:, :5].mean(axis=1)
    )
    assert [row.weekend_use for row in rows] == pytest.approx(
        profiles[:, 5:].mean(axis=1)
    )
    cluster_ids = np.array([row.cluster_no for row in rows])
    clusters = [profiles[cluster_ids == cluster_id] for cluster_id in set(cluster_ids)]
    inertia = sum(cluster.var(axis=0).sum() * len(cluster) for cluster in clusters)
    assert set(cluster_ids) <= set(range(6))
    assert inertia <= 0.15 * profiles.var(axis=0).sum() * len(profiles)

    store = Store(spark, store.root)
    sizes_df = store.read("clusters").select("cluster_no", "n_points")
    assert_same_rows(sizes_df, Counter(cluster_ids).items())
    assert_same_rows(
        cluster_points(read_history(spark, sample_dir).repartition(3), store), rows
    )


def test_most_known_labels_are_matched_with_own_alias_held_out(
    spark, sample_dir, store
):
    rows = match_unknown_labels(spark, sample_dir, store.root).collect()
    reports = plain.table(sample_dir, "parsed_reports")
    key_sets = (
        {label.strip(" ").lower() for label in report["col_names"]}
        for report in reports
    )
    assert_same_rows(
        [row[:2] for row in rows],
        Counter(key for keys in key_sets for key in keys).items(),
    )
    known_rows = [row for row in rows if row.known_field]
    assert mean(row.suggested_field == row.known_field for row in known_rows) >= 0.7
    assert all(0 <= row.confidence <= 1 for row in rows)
    assert Store(spark, store.root).read("suggestions").count() == len(rows) - len(
        known_rows
    )


def test_label_suggestion_is_independent_of_own_alias(spark, odd_dir):
    reports_df = read_table(spark, odd_dir, "parsed_reports")
    aliases_df = read_table(spark, odd_dir, "label_aliases")
    is_target = F.col("label_key") == "meter no."
    wrong_field = F.when(is_target, "gas_day").otherwise(F.col("field_name"))
    suggestions = {
        suggest_fields(reports_df, variant_df).filter(is_target).first()[3:]
        for variant_df in (
            aliases_df.filter(~is_target),
            aliases_df.withColumn("field_name", wrong_field),
        )
    }
    assert [field for field, _ in suggestions] == ["loc"]


def test_classifies_injected_anomalies_without_flagging_weekend_seasonality(
    spark, tmp_path
):
    days = [DAY + timedelta(i) for i in range(56)]
    readings = [
        {
            "reading_id": i,
            "post_date": day,
            "operating_cap": 1000,
            "scheduled_qty": (200 if day.weekday() >= 5 else 700) + 10 * (i % 5),
        }
        for i, day in enumerate(days)
    ]
    readings[3]["scheduled_qty"] *= 10
    readings[4]["scheduled_qty"] *= -1
    readings[5]["scheduled_qty"] //= 10
    readings[6]["operating_cap"] = 0
    readings[7]["operating_cap"] = 500
    anomalies_df = unusual_readings(
        spark, write_tables(tmp_path, capacity_history=readings * 2)
    )
    assert_same_rows(
        anomalies_df.select("reading_id", "measure", "kind"),
        [
            (3, "scheduled_qty", "unit_error"),
            (4, "scheduled_qty", "sign_error"),
            (5, "scheduled_qty", "unit_error"),
            (6, "operating_cap", "upset"),
            (7, "operating_cap", "upset"),
        ],
    )


def test_scores_new_meter_and_reports_readings_without_baseline(spark, tmp_path):
    def make_reading(loc, day_offset, scheduled_qty):
        measures = {"operating_cap": 1000, "scheduled_qty": scheduled_qty}
        return {"loc": loc, "post_date": DAY + timedelta(day_offset), **measures}

    long_history = [make_reading("old", i, 400 + 40 * (i % 5)) for i in range(30)]
    short_history = [
        make_reading("young", i, qty) for i, qty in enumerate([500, 5200, 540])
    ]
    readings = [*long_history, *short_history, {"loc": None, "scheduled_qty": 7}]
    anomalies_df = unusual_readings(
        spark, write_tables(tmp_path, capacity_history=readings)
    )
    assert_same_rows(
        anomalies_df.select("loc", "value", "basis", "kind"),
        [("young", 5200, "pooled", "unit_error"), (None, 7, None, "unscored")],
    )
