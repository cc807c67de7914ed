"""Tests that the models outperform baselines on held-out orders without target leakage."""

from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from lading.models.forecast import forecast_weekly_orders
from lading.models.lateness import predict_late_risk, predict_shipping_days
from lading.models.service_areas import assign_service_areas, refine_centers
from lading.plans.star import StarSchema
from lading.queries import predictions
from lading.queries.inputs import build_untranslated_star
from lading.queries.shared_sql import with_line_ctes
from tests.comparison import assert_matches_sql, assert_same_rows, connect
from tests.made_up import create_order_lines_df, line

ORDER_MODELS = [
    (predictions.late_risk_model, "late_delivery_risk", "IN (0, 1)", 1),
    (predictions.shipping_days_model, "days_real", "IS NOT NULL", 1e6),
]


@pytest.fixture(params=["sample_tables", "large_tables"])
def realistic(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(params=["awkward_tables", "empty_tables"])
def unrealistic(request):
    return request.getfixturevalue(request.param)


def run_query(folder, sql):
    with connect(folder) as conn:
        return conn.sql(with_line_ctes(sql)).fetchall()


@pytest.mark.parametrize(
    ("query", "label", "is_known"), [model[:3] for model in ORDER_MODELS]
)
def test_order_models_beat_shipping_mode_mean_baseline(
    spark, realistic, query, label, is_known
):
    [(order_count, baseline_mse)] = run_query(
        realistic,
        f"""SELECT count(*), avg(({label} - usual) ** 2) FROM (
            SELECT *, avg({label}) FILTER (year(order_date) < 2023)
                OVER (PARTITION BY shipping_mode) AS usual
            FROM headers WHERE {label} {is_known} AND NOT cancelled)
        WHERE year(order_date) >= 2023""",
    )
    scored_rows = query(spark, realistic).collect()
    squared_errors = [(actual - predicted) ** 2 for _, actual, predicted in scored_rows]
    assert len(squared_errors) == order_count
    assert np.mean(squared_errors) <= 0.95 * baseline_mse


@pytest.mark.parametrize(("query", "label", "is_known", "highest"), ORDER_MODELS)
def test_order_models_score_all_holdout_orders(
    spark, unrealistic, query, label, is_known, highest
):
    scored_df = query(spark, unrealistic)
    holdout_sql = f"""SELECT order_id, {label} FROM headers
        WHERE {label} {is_known} AND NOT cancelled AND year(order_date) >= 2023"""
    assert_matches_sql(
        scored_df.select("order_id", label), with_line_ctes(holdout_sql), unrealistic
    )
    assert all(0 <= predicted <= highest for *_, predicted in scored_df.collect())


@pytest.mark.parametrize("predict", [predict_late_risk, predict_shipping_days])
def test_holdout_labels_do_not_leak_into_predictions(spark, awkward_tables, predict):
    orders_df = build_untranslated_star(spark, awkward_tables).orders()
    is_holdout = F.col("order_date").cast("date") >= predictions.HELD_OUT_FROM
    labels = ("late_delivery_risk", "days_real", "lead_time_deviation")
    flipped = {
        name: F.when(is_holdout, 1 - F.col(name)).otherwise(F.col(name))
        for name in labels
    }
    original_predictions, flipped_predictions = (
        predict(df, predictions.HELD_OUT_FROM).drop(*labels).collect()
        for df in (orders_df, orders_df.withColumns(flipped))
    )
    assert original_predictions
    assert_same_rows(original_predictions, flipped_predictions)


def test_single_class_training_data_predicts_that_class(spark):
    df = create_order_lines_df(
        spark, line(1, late_delivery_risk=0), line(2, order_date="1/1/2023 0:00")
    )
    assert predict_late_risk(StarSchema(df).orders(), date(2023, 1, 1)).collect() == [
        (2, 1, 0.0)
    ]


def test_forecast_beats_trailing_mean_baseline(spark, large_tables):
    baseline = dict(
        run_query(
            large_tables,
            """SELECT market, count(*) / 13 FROM headers
            WHERE order_date >= '2023-07-03' AND order_date < '2023-10-02' GROUP BY ALL""",
        )
    )
    rows = predictions.order_volume_forecast(spark, large_tables).collect()
    error = sum(abs(forecast - actual) for _, _, actual, forecast in rows)
    assert error <= 0.8 * sum(
        abs(baseline.get(market, 0) - actual) for market, _, actual, _ in rows
    )


def test_forecast_covers_every_market_and_week(spark, unrealistic):
    forecast_df = predictions.order_volume_forecast(spark, unrealistic)
    expected_sql = """
        SELECT market, week_start, (SELECT count(*) FROM headers h WHERE h.market = w.market
            AND order_date::DATE BETWEEN week_start AND week_start + 6) AS actual_orders
        FROM (SELECT DISTINCT market, DATE '2023-10-02' + 7 * unnest(range(13))::INT AS week_start
            FROM headers WHERE order_date < DATE '2023-10-02') w"""
    assert_matches_sql(
        forecast_df.drop("forecast_orders"), with_line_ctes(expected_sql), unrealistic
    )
    assert all(0 <= row.forecast_orders < 1000 for row in forecast_df.collect())


@pytest.mark.parametrize(
    ("start", "peak"), [(date(2022, 1, 1), 1400), (date(2022, 8, 1), 700)]
)
def test_forecast_learns_seasonality_only_from_complete_prior_years(spark, start, peak):
    origin = date(2023, 10, 2)
    days = [start + timedelta(days=i) for i in range(800)]
    volumes = [
        (day, 9 if day >= origin else 200 if day.month == 12 else 100) for day in days
    ]
    orders_df = spark.createDataFrame(volumes, "order_date date, n int").selectExpr(
        "'M' AS market", "order_date", "explode(sequence(1, n))"
    )
    forecast_df = forecast_weekly_orders(orders_df, origin)
    forecast_by_week = dict(
        forecast_df.select("week_start", "forecast_orders").collect()
    )
    assert forecast_by_week[origin] == pytest.approx(700, rel=0.01)
    assert forecast_by_week[date(2023, 12, 11)] == pytest.approx(peak, rel=0.01)


def check_areas(areas_df):
    """Assert clustering invariants and return the within-cluster and total sums of squares."""
    rows = np.array(areas_df.drop("customer_id").collect())
    points = rows[:, :2]
    area_ids = rows[:, 2]
    centers = rows[:, 3:]
    assert set(area_ids) == set(range(1, min(12, len(np.unique(points, axis=0))) + 1))
    squared_distances = ((points - centers) ** 2).sum(axis=1)
    for area_id in set(area_ids):
        center = centers[area_ids == area_id][0]
        assert np.linalg.norm(points[area_ids == area_id].mean(axis=0) - center) <= 0.1
        assert (squared_distances <= ((points - center) ** 2).sum(axis=1)).all()
    return squared_distances.sum(), ((points - points.mean(axis=0)) ** 2).sum()


def test_service_areas_have_low_within_cluster_variance(spark, realistic):
    areas_df = predictions.customer_location_clusters(spark, realistic)
    valid_locations_sql = """SELECT customer_id, latitude, longitude FROM customers
        WHERE abs(latitude) <= 90 AND abs(longitude) <= 180"""
    locations_df = areas_df.select("customer_id", "latitude", "longitude")
    assert_matches_sql(locations_df, with_line_ctes(valid_locations_sql), realistic)
    within_cluster_ss, total_ss = check_areas(areas_df)
    assert within_cluster_ss <= 0.15 * total_ss


def test_service_areas_handle_few_or_no_locations(spark, awkward_tables, empty_tables):
    check_areas(predictions.customer_location_clusters(spark, awkward_tables))
    check_areas(assign_service_areas(create_order_lines_df(spark, line(1), line(2))))
    assert predictions.customer_location_clusters(spark, empty_tables).isEmpty()


def test_empty_cluster_center_is_reinitialized(spark):
    rows = [(0.0, 0.0, 3), (0.0, 4.0, 1), (9.0, 9.0, 1)]
    locations_df = spark.createDataFrame(rows, ["latitude", "longitude", "count"])
    centers = refine_centers(
        locations_df, [(1.0, 1.0), (80.0, 80.0)], wanted=2, tolerance=0.01
    )
    assert sorted(centers) == [(0.0, 1.0), (9.0, 9.0)]
