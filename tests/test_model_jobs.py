"""The model jobs over the small tables: saved models, predictions and what
followed."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F
from aerolag.modeling.training import load_model, stored_runs
from aerolag.operators.flights import holdout_rows, holdout_view
from aerolag.plans import modeling
from aerolag.sources import flight_history, flight_payloads


@pytest.fixture(scope="module")
def cycle(spark, small_dir):
    return {r.role: r for r in modeling.retrain_and_promote(spark, small_dir).collect()}


def test_saved_models_see_the_same_flights(spark, small_dir):
    rows = {r.model_type: r for r in modeling.compare_saved_models(spark, small_dir).collect()}
    forest, linear = rows["RandomForestRegressor"], rows["LinearRegression"]
    logged = {r.run_id for r in stored_runs(spark, modeling.model_store(spark, small_dir)).collect()}
    assert forest.flights == linear.flights > 0 and {forest.run_id, linear.run_id} <= logged
    assert forest.version and linear.version is None
    coefficients = modeling.linear_coefficients(spark, small_dir).collect()
    assert coefficients[0].feature == "intercept" and len(coefficients) > 18


def test_selected_flight_agrees_with_the_comparison(spark, small_dir):
    flights = flight_history(spark, small_dir)
    holdout = holdout_view(flights).toPandas()
    sizes = holdout.groupby(["DepartureAirport", "ArrivalAirport"]).size()
    route = min(sizes[sizes == sizes.max()].index)
    on_route = holdout[(holdout.DepartureAirport == route[0]) & (holdout.ArrivalAirport == route[1])].DepartureTimeLocal
    first = on_route[on_route.dt.date == on_route.dt.date.max()].min()
    page = modeling.predict_selected_flight(spark, small_dir).collect()
    assert [(p.DepartureAirport, p.ArrivalAirport, p.DepartureTimeLocal, p.matches) for p in page] == [(*route, first, (on_route == first).sum())]
    compared = {r.doc_id: r for r in modeling.compare_predictions(spark, small_dir).collect()}
    same = compared[page[0].doc_id]
    assert (page[0].predicted_minutes, page[0].actual_minutes, page[0].verdict) == (same.predicted_minutes, same.actual_minutes, same.verdict)
    model = modeling.served_model(spark, small_dir)
    assert modeling.predict_flight(model, flights, *route, dt.date(1999, 1, 1), "10:00:00").count() == 0
    assert modeling.busiest_slot(holdout_view(flights.limit(0))) is None


def test_reports_on_the_predictions(spark, small_dir):
    scored = modeling.score_holdout_flights(spark, small_dir).toPandas().set_index("doc_id").prediction_delay.dropna()
    flights = holdout_view(flight_history(spark, small_dir)).toPandas().set_index("doc_id").loc[scored.index]
    error = (scored - flights.ArrivalDelayDuration).abs() / 60
    compared = modeling.compare_predictions(spark, small_dir).collect()
    assert {r.doc_id for r in compared} == set(scored.index) and (scored >= 0).all()
    by_airport = {r.DepartureAirport: r.mae_minutes for r in modeling.forest_error_by_airport(spark, small_dir).collect()}
    assert by_airport == pytest.approx(error.groupby(flights.DepartureAirport).mean().to_dict())
    weeks = (flights.DepartureTimeLocal.dt.normalize() - flights.DepartureTimeLocal.dt.weekday * dt.timedelta(days=1)).dt.date
    assert {r.week_start: r.mae_minutes for r in modeling.delay_error_by_week(spark, small_dir).collect()} == pytest.approx(error.groupby(weeks).mean().to_dict())
    importance = modeling.forest_feature_importance(spark, small_dir).toPandas()
    assert importance.importance.sum() == pytest.approx(1) and sorted(importance["rank"]) == list(range(1, len(importance) + 1))


def test_request_predictions_are_the_scored_ones(spark, small_dir):
    scored = {r.request_id: r.prediction_delay for r in modeling.score_prediction_requests(spark, small_dir).collect()}
    checked = modeling.check_request_predictions(spark, small_dir).collect()
    assert checked and all(scored[r.request_id] == r.predicted_delay >= 0 for r in checked)


def test_open_flights_are_predicted_from_the_latest_responses(spark, small_dir):
    latest = {}
    for p in flight_payloads(spark, small_dir).filter("http_status = 200").collect():
        try:
            flights = json.loads(p.payload)["FlightStatusResource"]["Flights"]["Flight"]
        except (TypeError, ValueError, KeyError):
            continue
        page = p.airport, p.request_date, p.page
        latest[page] = max(latest.get(page, ()), (p.fetched_at, p.payload_id, flights if isinstance(flights, list) else [flights]), key=lambda f: f[:2])
    waiting = {
        (payload_id, i)
        for _, payload_id, flights in latest.values()
        for i, f in enumerate(flights)
        if not f["Arrival"].get("ActualTimeLocal") and f.get("FlightStatus", {}).get("Code") != "CNL"
    }
    found = modeling.predict_open_flights(spark, small_dir).collect()
    assert waiting and {(r.payload_id, r.item_index) for r in found} == waiting and len(found) == len(waiting)
    assert any(r.prediction_delay is not None for r in found) and all(r.prediction_delay is None or r.prediction_delay >= 0 for r in found)


def test_the_run_log_tells_whether_the_linear_fit_converged(spark, small_dir):
    run_id = modeling.train_linear_model(spark, small_dir).first().run_id
    run = stored_runs(spark, modeling.model_store(spark, small_dir)).filter(F.col("run_id") == run_id).first()
    params = json.loads(run.params)
    assert params["converged"] == (params["iterations"] < 200)
