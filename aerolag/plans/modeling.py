"""Model jobs: features, split, training, versioning, scoring and the
prediction reports."""

from __future__ import annotations

import datetime as _dt

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from aerolag import __version__
from aerolag.config import DEPTH_CANDIDATES, NEW_FLIGHTS_START, RETRAIN_CUTOFF
from aerolag.functions.formats import round_minutes, verdict
from aerolag.functions.times import local_date, parse_local, time_of_day, utc_date
from aerolag.modeling import features as feat
from aerolag.modeling.metrics import regression_metrics
from aerolag.modeling.requests import REQUEST_COLUMNS, build_requests, request_features, validate_requests
from aerolag.modeling.scoring import check_outcomes, coefficients, compare, feature_importance, model_errors, score, weekly_error
from aerolag.modeling.training import compare_depths, load_model, next_version, stored_runs, train_and_save
from aerolag.operators.distributions import drift
from aerolag.operators.flights import flat_columns, history_rows, holdout_rows, holdout_view, ntz_literal
from aerolag.operators.payloads import flight_items, flight_records, not_arrived, weather_readings
from aerolag.operators.reports import flights_at, preview, route_flights
from aerolag.operators.weather import enrich_flights
from aerolag.plans.common import derived_path
from aerolag.plans.history import HISTORY_SQL, HOLDOUT_SQL
from aerolag.plans.ingest import enriched_batch
from aerolag.schemas import REQUEST_STRING_FIELDS
from aerolag.session import path_exists, run_dir, work_root
from aerolag.sources import flight_history, flight_payloads, model_runs, prediction_requests, publish_table, request_outcomes, weather_payloads

# The route-mean baseline trains on history before this instant and is tested
# on the rest of the history.
BASELINE_TEST_START = _dt.datetime(2024, 9, 1, 0, 0, 0)


def next_model_version(spark: SparkSession, data_dir: str) -> DataFrame:
    return next_version(model_runs(spark, data_dir))


def build_prediction_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_requests(holdout_view(flight_history(spark, data_dir)))


def validate_prediction_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation verdict per request; rejected requests, with their errors
    and body, are written to a quarantine table."""
    work_root(spark)
    checked = validate_requests(prediction_requests(spark, data_dir), keep=("received_at", "body"))
    # Stored once for both the quarantine and the result, with rejected bodies only.
    checked = checked.select("request_id", "valid", "errors", "received_at", F.when(~F.col("valid"), F.col("body")).alias("body")).checkpoint()
    rejected = checked.filter(~F.col("valid")).select("request_id", "errors", "received_at", "body")
    publish_table(rejected, f"{run_dir(spark, 'quarantine')}/prediction_requests")
    return checked.select("request_id", "valid", "errors")


def _history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.feature_rows(history_rows(flight_history(spark, data_dir)))


def feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The served forest's feature rows in long form, fitted on all history."""
    rows = _history_features(spark, data_dir)
    prep = feat.fit_preprocessing(rows)
    return feat.long_form(prep, rows)


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.split_rows(_history_features(spark, data_dir)).select("doc_id", "is_test")


def model_store(spark: SparkSession, data_dir: str) -> str:
    """Where all models trained on an input folder and their run log are kept."""
    return derived_path(spark, data_dir, "models")


def _promotions(spark: SparkSession, data_dir: str, kind: str) -> str:
    return derived_path(spark, data_dir, f"promoted_{kind}_{__version__}")


def promote(spark: SparkSession, data_dir: str, kind: str, model_path: str) -> None:
    """Record a saved model as the one the scoring jobs of ``data_dir`` use."""
    row = spark.createDataFrame([(model_path,)], "model_path string").withColumn("promoted_at", F.current_timestamp())
    row.write.mode("append").parquet(_promotions(spark, data_dir, kind))


def promoted_path(spark: SparkSession, data_dir: str, kind: str) -> str | None:
    """Path of the most recently promoted, still existing model, if any."""
    log = _promotions(spark, data_dir, kind)
    if not path_exists(spark, log):
        return None
    latest = spark.read.parquet(log).orderBy(F.col("promoted_at").desc()).first()
    if latest and path_exists(spark, f"{latest['model_path']}/metadata"):
        return latest["model_path"]
    return None


def train_forest_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, evaluate, save under the next free version and log the forest;
    the new version becomes the one the scoring jobs load."""
    trained = train_and_save(
        flight_history(spark, data_dir), model_runs(spark, data_dir), model_store(spark, data_dir), "forest"
    )
    promote(spark, data_dir, "forest", trained.path)
    return trained.metrics.select(
        "version", "model_type", "train_rows", "test_rows", "mean_squared_error", "mean_absolute_error", "r2_score"
    )


def train_linear_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, evaluate and log the linear variant as a tracked run."""
    trained = train_and_save(
        flight_history(spark, data_dir), model_runs(spark, data_dir), model_store(spark, data_dir), "linear"
    )
    promote(spark, data_dir, "linear", trained.path)
    return trained.metrics.select(
        "run_id", "model_type", "test_rows", "mean_squared_error", "mean_absolute_error", "r2_score"
    )


def served_model(spark: SparkSession, data_dir: str, kind: str = "forest") -> PipelineModel:
    """The model the scoring jobs use: the last one promoted by a training job
    for this input folder, or, when none was trained yet, one trained now,
    saved and promoted. It is loaded once per job."""
    path = promoted_path(spark, data_dir, kind)
    if path:
        return PipelineModel.load(path)
    trained = train_and_save(flight_history(spark, data_dir), model_runs(spark, data_dir), model_store(spark, data_dir), kind)
    promote(spark, data_dir, kind, trained.path)
    return trained.model


def served_run(spark: SparkSession, data_dir: str, kind: str = "forest") -> Row:
    """The logged run of the model the scoring jobs use."""
    served_model(spark, data_dir, kind)
    return stored_runs(spark, model_store(spark, data_dir)).filter(F.col("model_path") == promoted_path(spark, data_dir, kind)).first()


_ERRORS = "mean_squared_error double, mean_absolute_error double, r2_score double"


def retrain_and_promote(spark: SparkSession, data_dir: str) -> DataFrame:
    """One retraining cycle: the served forest's recipe is trained on later
    flights too, both versions are loaded from the store and tested on flights
    that neither has seen, and the one with the smaller squared error (the
    served one on a tie) is recorded as the live version.

    :func:`live_version` reads that record. The jobs that score the holdout keep
    the model trained on history alone, as the other may have learned from the
    flights it would be tested on."""
    flights, store = flight_history(spark, data_dir), model_store(spark, data_dir)
    served = served_run(spark, data_dir).version
    candidate = train_and_save(flights, model_runs(spark, data_dir), store, "forest", cutoff=RETRAIN_CUTOFF).version
    versions = {"served": served, "candidate": candidate}
    unseen = feat.feature_rows(holdout_rows(flights, RETRAIN_CUTOFF))
    errors = model_errors([load_model(spark, store, version=v) for v in versions.values()], unseen)
    old, new = (e.mean_squared_error for e in errors)
    better = "candidate" if new is not None and new < old else "served"
    promote(spark, data_dir, "live", f"{store}/models/{versions[better]}")
    rows = [(role, version, *error, role == better) for (role, version), error in zip(versions.items(), errors, strict=True)]
    return spark.createDataFrame(rows, f"role string, version int, test_flights bigint, {_ERRORS}, promoted boolean")


def live_version(spark: SparkSession, data_dir: str) -> int | None:
    """The version that the last retraining cycle promoted, if any."""
    path = promoted_path(spark, data_dir, "live")
    return int(path.rsplit("/", 1)[1]) if path else None


def _stored_form(landed: DataFrame) -> DataFrame:
    """Newly landed flights in the form of stored ones, which the model inputs
    are made from: local times as text, and both numbers as their ``doc_id``."""
    times = {c: F.date_format(c, "yyyy-MM-dd'T'HH:mm:ss") for c in ("DepartureTimeLocal", "ArrivalTimeLocal")}
    return landed.withColumns(times).withColumn("doc_id", F.struct("payload_id", "item_index"))


def compare_saved_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """The saved forest, loaded by its version, and the tracked linear model,
    loaded by its run id, on the same newly landed flights."""
    landed = enriched_batch(flight_payloads(spark, data_dir), weather_payloads(spark, data_dir)).filter(F.col("DepartureTimeLocal") >= ntz_literal(NEW_FLIGHTS_START))
    store, runs = model_store(spark, data_dir), [served_run(spark, data_dir, kind) for kind in ("forest", "linear")]
    models = [load_model(spark, store, version=runs[0].version), load_model(spark, store, run_id=runs[1].run_id)]
    errors = model_errors(models, feat.feature_rows(_stored_form(landed), feat.LINEAR_CATEGORICALS))
    rows = [(run.model_type, run.version, run.run_id, *error) for run, error in zip(runs, errors, strict=True)]
    return spark.createDataFrame(rows, f"model_type string, version int, run_id string, flights bigint, {_ERRORS}")


def predict_open_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted delay, in seconds, of every landed flight that has not
    arrived yet, from the latest flight and weather responses.

    Flights that lack a numeric input keep a row without a prediction. The
    predictions are written as a table and returned from it."""
    waiting = flight_records(not_arrived(flight_items(flight_payloads(spark, data_dir))))
    flights = enrich_flights(waiting, weather_readings(weather_payloads(spark, data_dir)))
    shown = ("FlightNumber", "DepartureAirport", "ArrivalAirport", "DepartureTimeLocal")
    inputs = feat.model_inputs(_stored_form(flights), keep=shown)
    scored = score(served_model(spark, data_dir), inputs, ("doc_id", *shown))
    path = publish_table(scored.select("doc_id.*", *shown, "prediction_delay"), f"{run_dir(spark, 'predictions')}/open_flights")
    return spark.read.parquet(path)


def check_request_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The delays predicted for service requests against those that followed."""
    requests = prediction_requests(spark, data_dir)
    predictions, _ = score_requests(served_model(spark, data_dir), requests)
    return check_outcomes(predictions, requests, request_outcomes(spark, data_dir))


def field_values(rows: DataFrame, *keep: str) -> DataFrame:
    """The 22 request fields of each row in long form: ``field`` with its value
    in ``number`` or ``text``."""
    is_text = [c in REQUEST_STRING_FIELDS for c in REQUEST_COLUMNS]
    entries = [
        F.struct(
            F.lit(c).alias("field"),
            (F.lit(None) if text else F.col(c)).cast("double").alias("number"),
            (F.col(c) if text else F.lit(None)).cast("string").alias("text"),
        )
        for c, text in zip(REQUEST_COLUMNS, is_text, strict=True)
    ]
    return rows.select(*keep, F.inline(F.array(*entries)))


def request_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each week's accepted service requests have moved from the flights
    the served model was trained on, for every model input."""
    work_root(spark)
    history = feat.model_inputs(history_rows(flight_history(spark, data_dir)))
    checked = validate_requests(prediction_requests(spark, data_dir), keep=("received_at",)).filter("valid")
    week = F.date_trunc("week", utc_date("received_at")).cast("date")
    moved = drift(field_values(history), field_values(request_features(checked).withColumn("group", week), "group"))
    return moved.select(F.col("group").alias("week_start"), "field", "history_values", "request_values", "drift", "unseen")


def busiest_slot(holdout: DataFrame) -> tuple | None:
    """A choice for the prediction page, narrowed step by step as its pickers
    do: the route with the most flights, its latest date and that date's
    earliest time. None if there is no flight."""
    routes = holdout.groupBy("DepartureAirport", "ArrivalAirport").count()
    route = preview(routes, 1, F.desc("count"), "DepartureAirport", "ArrivalAirport").first()
    if route is None:
        return None
    flights = route_flights(holdout, *route[:2]).select(local_date("DepartureTimeLocal").alias("day"), time_of_day("DepartureTimeLocal").alias("time"))
    day, time = preview(flights, 1, F.desc("day"), "time").first()
    return *route[:2], day, time


def predict_flight(model: PipelineModel, flights: DataFrame, departure: str, arrival: str, day: _dt.date, time: str) -> DataFrame:
    """Predict the delay of the stored flight with this route, local departure
    date and 'HH:mm:ss' time, and set it against the recorded one.

    ``matches`` counts the flights that fit; the first stored of them is taken.
    No row if none fits; no prediction if it lacks a model input."""
    flat = holdout_rows(flights).select(*flat_columns(), "inserted_at")
    fits = flights_at(route_flights(flat, departure, arrival), day, time)
    first = F.min_by(F.struct("doc_id", "FlightNumber", "DepartureAirport", "ArrivalAirport", "DepartureTimeLocal", "ArrivalTimeLocal"), F.struct("inserted_at", "doc_id"))
    chosen = fits.agg(first.alias("f"), F.count(F.lit(1)).alias("matches")).filter("matches > 0").select("f.*", "matches").first()
    schema = "doc_id string, FlightNumber string, DepartureAirport string, ArrivalAirport string, DepartureTimeLocal timestamp_ntz, ArrivalTimeLocal timestamp_ntz, matches bigint"
    page = flights.sparkSession.createDataFrame([chosen] if chosen else [], schema)
    inputs = feat.model_inputs(flights.filter(F.col("doc_id") == (chosen.doc_id if chosen else None)))
    p, a = F.col("prediction_delay"), F.col(feat.LABEL)
    result = score(model, inputs, ("doc_id", feat.LABEL)).select(
        "doc_id", round_minutes(p).alias("predicted_minutes"), round_minutes(a).alias("actual_minutes"), verdict(p, a).alias("verdict")
    )
    return page.join(result, "doc_id")


def predict_selected_flight(spark: SparkSession, data_dir: str) -> DataFrame:
    """The prediction page for the last day of the busiest route."""
    flights = flight_history(spark, data_dir)
    chosen = busiest_slot(holdout_view(flights)) or ("", "", _dt.date(1970, 1, 1), "")
    return predict_flight(served_model(spark, data_dir), flights, *chosen)


def _holdout_inputs(spark: SparkSession, data_dir: str, keep: tuple[str, ...] = ()) -> DataFrame:
    return feat.model_inputs(holdout_rows(flight_history(spark, data_dir)), keep=keep)


def score_holdout_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted delay (seconds) of every holdout flight; the predictions are
    written as a table and returned from it."""
    model = served_model(spark, data_dir)
    scored = score(model, _holdout_inputs(spark, data_dir), ("doc_id",))
    path = publish_table(scored, f"{run_dir(spark, 'predictions')}/holdout")
    return spark.read.parquet(path).select("doc_id", "prediction_delay")


def score_requests(model: PipelineModel, requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(predictions of accepted requests, rejected requests with errors)."""
    work_root(requests.sparkSession)
    checked = validate_requests(requests).checkpoint()  # validated once for both results
    accepted = request_features(checked.filter(F.col("valid")).drop("valid", "errors"))
    rejected = checked.filter(~F.col("valid")).select("request_id", "errors")
    return score(model, accepted, ("request_id",)), rejected


def score_prediction_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the service requests with the served forest; rejected requests
    go to a quarantine table."""
    model = served_model(spark, data_dir)
    scored, rejected = score_requests(model, prediction_requests(spark, data_dir))
    publish_table(rejected, f"{run_dir(spark, 'quarantine')}/scored_requests")
    return scored


def compare_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    model = served_model(spark, data_dir)
    return compare(score(model, _holdout_inputs(spark, data_dir), ("doc_id", "ArrivalDelayDuration")))


def forest_error_by_airport(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean absolute error of the served forest on holdout flights, in minutes,
    for every departure airport."""
    inputs = _holdout_inputs(spark, data_dir, keep=("DepartureAirport",))
    scored = score(served_model(spark, data_dir), inputs, ("doc_id", "DepartureAirport", "ArrivalDelayDuration"))
    error = F.abs(F.col("prediction_delay") - F.col("ArrivalDelayDuration")) / 60
    scored = scored.filter(F.col("prediction_delay").isNotNull()).groupBy("DepartureAirport")
    return scored.agg(F.count(F.lit(1)).alias("flights"), F.avg(error).alias("mae_minutes"))


def delay_error_by_week(spark: SparkSession, data_dir: str) -> DataFrame:
    model = served_model(spark, data_dir)
    scored = score(
        model,
        _holdout_inputs(spark, data_dir, keep=("DepartureTimeLocal",)),
        ("doc_id", "DepartureTimeLocal", "ArrivalDelayDuration"),
    )
    return weekly_error(scored)


def tune_forest_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    return compare_depths(flight_history(spark, data_dir), DEPTH_CANDIDATES)


def forest_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Importance of every model input in the served forest, ranked, with the
    input column each feature comes from and that column's total importance."""
    model = served_model(spark, data_dir)
    rows = spark.createDataFrame(feature_importance(model), "feature string, source string, importance double")
    # One row per model input: the ranking window runs over the model's
    # feature list, whose size is fixed by the vocabulary, not by the data.
    order = Window.orderBy(F.col("importance").desc(), F.col("feature").asc())
    ranked = rows.withColumn("rank", F.row_number().over(order).cast("int"))
    totals = rows.groupBy("source").agg(F.sum("importance").alias("source_importance"))
    return ranked.join(totals, "source").select("rank", "feature", "source", "importance", "source_importance")


def linear_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fitted coefficients of the served linear model per feature (the
    intercept first). Full indicator blocks make them non-unique; only the
    predictions are determined."""
    model = served_model(spark, data_dir, "linear")
    return spark.createDataFrame(coefficients(model), "feature string, coefficient double")


def model_run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model log, one row per run: runs logged twice count once, failed
    runs (no metrics) are flagged, and runs are ranked by test MSE within their
    model type (best first)."""
    runs = model_runs(spark, data_dir).dropDuplicates(["run_id"])
    failed = F.col("mean_squared_error").isNull()
    by_type = Window.partitionBy("model_type").orderBy(
        F.col("mean_squared_error").asc_nulls_last(), F.col("logged_at").asc(), F.col("run_id").asc()
    )
    return runs.select(
        "run_id",
        "version",
        "model_type",
        "logged_at",
        "mean_squared_error",
        "mean_absolute_error",
        "r2_score",
        failed.alias("failed"),
        F.when(~failed, F.rank().over(by_type)).cast("int").alias("rank_in_type"),
    )


def route_baseline_metrics(flights: DataFrame) -> DataFrame:
    """Metrics of the route-mean stand-in predictor: history before
    ``BASELINE_TEST_START`` trains (mean label per route), the rest of the
    history is scored (0 for unseen routes)."""
    hist = history_rows(flights).select(
        "DepartureAirport", "ArrivalAirport", "ArrivalDelayDuration", parse_local("DepartureTimeLocal").alias("t")
    )
    start = ntz_literal(BASELINE_TEST_START)
    train = hist.filter(F.col("t") < start)
    test = hist.filter(F.col("t") >= start)
    means = train.groupBy("DepartureAirport", "ArrivalAirport").agg(F.avg("ArrivalDelayDuration").alias("route_mean"))
    scored = test.join(means, ["DepartureAirport", "ArrivalAirport"], "left").withColumn(
        "prediction", F.coalesce(F.col("route_mean"), F.lit(0.0))
    )
    return regression_metrics(scored, "ArrivalDelayDuration", "prediction")


def regression_metrics_route_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    return route_baseline_metrics(flight_history(spark, data_dir))


# Reference SQL (DuckDB, tables registered as views under their names).

NEXT_MODEL_VERSION_SQL = """
SELECT CAST(min(v) AS INTEGER) AS next_version
FROM (SELECT unnest(range(1, (SELECT count(DISTINCT version) FROM model_runs) + 2)) AS v)
WHERE v NOT IN (SELECT version FROM model_runs WHERE version IS NOT NULL)
"""

REGRESSION_METRICS_ROUTE_BASELINE_SQL = f"""
WITH h AS ({HISTORY_SQL}),
train AS (SELECT DepartureAirport, ArrivalAirport, avg(ArrivalDelayDuration) AS m FROM h
          WHERE DepartureTimeLocal < TIMESTAMP '2024-09-01 00:00:00' GROUP BY 1, 2),
s AS (SELECT h.ArrivalDelayDuration / 60.0 AS y,
             greatest(coalesce(t.m, 0.0), 0.0) / 60.0 AS p
      FROM h LEFT JOIN train t USING (DepartureAirport, ArrivalAirport)
      WHERE h.DepartureTimeLocal >= TIMESTAMP '2024-09-01 00:00:00')
SELECT count(*) AS test_rows, avg((p - y) * (p - y)) AS mean_squared_error, avg(abs(p - y)) AS mean_absolute_error,
  CASE WHEN var_pop(y) = 0 THEN CASE WHEN sum((p - y) * (p - y)) = 0 THEN 1.0 ELSE 0.0 END
       ELSE 1 - sum((p - y) * (p - y)) / (var_pop(y) * count(*)) END AS r2_score
FROM s
"""

MODEL_RUN_REPORT_SQL = """
SELECT run_id, version, model_type, logged_at, mean_squared_error, mean_absolute_error, r2_score,
  mean_squared_error IS NULL AS failed,
  CASE WHEN mean_squared_error IS NOT NULL THEN CAST(rank() OVER (PARTITION BY model_type
    ORDER BY mean_squared_error ASC NULLS LAST, logged_at ASC, run_id ASC) AS INTEGER) END AS rank_in_type
FROM (SELECT DISTINCT * FROM model_runs)
"""

BUILD_PREDICTION_REQUESTS_SQL = f"""
SELECT doc_id, DepartureAirport, ArrivalAirport, DepartureCondition, ArrivalCondition,
  DepartureTempC, DepartureHumidity, DeparturePrecipMM, DepartureWindKPH, DepartureVisKM, DepartureGustKPH,
  ArrivalTempC, ArrivalHumidity, ArrivalPrecipMM, ArrivalWindKPH, ArrivalVisKM, ArrivalGustKPH,
  CAST(hour(DepartureTimeLocal) AS INTEGER) AS DepartureHour, CAST(isodow(DepartureTimeLocal) AS INTEGER) AS DepartureDayOfWeek,
  CAST(month(DepartureTimeLocal) AS INTEGER) AS DepartureMonth,
  CAST(hour(ArrivalTimeLocal) AS INTEGER) AS ArrivalHour, CAST(isodow(ArrivalTimeLocal) AS INTEGER) AS ArrivalDayOfWeek,
  CAST(month(ArrivalTimeLocal) AS INTEGER) AS ArrivalMonth
FROM ({HOLDOUT_SQL})
"""

_WEATHER_NUMERICS_SQL = [
    "DepartureTempC", "DepartureHumidity", "DeparturePrecipMM", "DepartureWindKPH", "DepartureVisKM",
    "DepartureGustKPH", "ArrivalTempC", "ArrivalHumidity", "ArrivalPrecipMM", "ArrivalWindKPH",
    "ArrivalVisKM", "ArrivalGustKPH",
]
_CALENDAR_SQL = [
    ("DepartureHour", "hour(DepartureTimeLocal)"),
    ("ArrivalHour", "hour(ArrivalTimeLocal)"),
    ("DepartureDayOfWeek", "isodow(DepartureTimeLocal) - 1"),
    ("ArrivalDayOfWeek", "isodow(ArrivalTimeLocal) - 1"),
    ("DepartureMonth", "month(DepartureTimeLocal)"),
    ("ArrivalMonth", "month(ArrivalTimeLocal)"),
]


def _feature_matrix_sql() -> str:
    numerics = _WEATHER_NUMERICS_SQL + [name for name, _ in _CALENDAR_SQL]
    cols = [f"CAST({c} AS DOUBLE) AS {c}" for c in _WEATHER_NUMERICS_SQL]
    cols += [f"CAST({expr} AS DOUBLE) AS {name}" for name, expr in _CALENDAR_SQL]
    complete = " AND ".join(f"{c} IS NOT NULL" for c in numerics)
    bounds = ", ".join(f"min({c}) AS lo_{c}, max({c}) AS hi_{c}" for c in numerics)
    parts = [
        f"SELECT doc_id, '{c}' AS feature, (f.{c} - b.lo_{c}) / "
        f"CASE WHEN b.hi_{c} > b.lo_{c} THEN b.hi_{c} - b.lo_{c} ELSE 1.0 END AS value FROM f, b"
        for c in numerics
    ]
    parts += [
        f"SELECT doc_id, '{c}_' || coalesce({c}, 'None') AS feature, 1.0 AS value FROM f"
        for c in ("DepartureAirport", "ArrivalAirport", "DepartureCondition", "ArrivalCondition")
    ]
    return (
        f"WITH f AS (SELECT * FROM (SELECT doc_id, {', '.join(cols)}, DepartureAirport, ArrivalAirport, "
        f"DepartureCondition, ArrivalCondition FROM ({HISTORY_SQL})) WHERE {complete}), "
        f"b AS (SELECT {bounds} FROM f) " + " UNION ALL ".join(parts)
    )


FEATURE_MATRIX_SQL = _feature_matrix_sql()
