"""Declared schemas: every table and JSON body is read with one of these,
never with an inferred schema."""

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)

# Hourly weather reading stored with a flight (DepartureWeather / ArrivalWeather).
WEATHER_STRUCT_DDL = (
    "struct<time: timestamp_ntz, temp_c: double, humidity: int, precip_mm: double, "
    "wind_kph: double, condition_text: string, condition_code: int, vis_km: double, "
    "gust_kph: double>"
)

# The nine weather fields, in stored order (time excluded).
WEATHER_FIELDS = (
    "temp_c",
    "humidity",
    "precip_mm",
    "wind_kph",
    "condition_text",
    "condition_code",
    "vis_km",
    "gust_kph",
)

FLIGHT_HISTORY_DDL = (
    "doc_id string, FlightNumber string, DepartureAirport string, "
    "DepartureTimeLocal string, DepartureTimeUTC string, DepartureDelayDuration double, "
    "ArrivalAirport string, ArrivalTimeLocal string, ArrivalTimeUTC string, "
    "ArrivalDelayDuration double, AircraftCode string, source string, "
    f"DepartureWeather {WEATHER_STRUCT_DDL}, ArrivalWeather {WEATHER_STRUCT_DDL}, "
    "inserted_at timestamp"
)

FLIGHT_PAYLOADS_DDL = (
    "payload_id bigint, airport string, request_date date, page int, "
    "fetched_at timestamp, http_status int, payload string"
)

WEATHER_PAYLOADS_DDL = (
    "payload_id bigint, airport string, request_date date, "
    "fetched_at timestamp, http_status int, payload string"
)

AIRPORTS_DDL = (
    "row_no bigint, IATA string, ICAO string, Name string, City string, "
    "Country string, Latitude double, Longitude double, TzOffset double"
)

PREDICTION_REQUESTS_DDL = "request_id bigint, received_at timestamp, body string"

MODEL_RUNS_DDL = (
    "run_id string, version int, model_type string, model_path string, params string, "
    "mean_squared_error double, mean_absolute_error double, r2_score double, "
    "logged_at timestamp"
)

REQUEST_OUTCOMES_DDL = (
    "request_id bigint, FlightNumber string, DepartureAirport string, ArrivalAirport string, "
    "DepartureTimeLocal string, ArrivalDelayDuration double, recorded_at timestamp"
)

TABLE_DDL = {
    "flight_history": FLIGHT_HISTORY_DDL,
    "flight_payloads": FLIGHT_PAYLOADS_DDL,
    "weather_payloads": WEATHER_PAYLOADS_DDL,
    "airports": AIRPORTS_DDL,
    "prediction_requests": PREDICTION_REQUESTS_DDL,
    "model_runs": MODEL_RUNS_DDL,
    "request_outcomes": REQUEST_OUTCOMES_DDL,
}


def _time_node() -> StructType:
    return StructType([StructField("DateTime", StringType())])


def _end_node() -> StructType:
    return StructType(
        [
            StructField("AirportCode", StringType()),
            StructField("ScheduledTimeLocal", _time_node()),
            StructField("ScheduledTimeUTC", _time_node()),
            StructField("ActualTimeLocal", _time_node()),
            StructField("ActualTimeUTC", _time_node()),
        ]
    )


# One element of FlightStatusResource.Flights.Flight: the fields the loader reads.
FLIGHT_ITEM_SCHEMA = StructType(
    [
        StructField("Departure", _end_node()),
        StructField("Arrival", _end_node()),
        StructField(
            "MarketingCarrier", StructType([StructField("FlightNumber", StringType())])
        ),
        StructField("Equipment", StructType([StructField("AircraftCode", StringType())])),
    ]
)

# Path of the flight list (an array, or one object for a one-flight page).
FLIGHT_LIST_PATH = "$.FlightStatusResource.Flights.Flight"

# One element of forecast.forecastday[0].hour: the fields the loader reads.
WEATHER_HOUR_SCHEMA = StructType(
    [
        StructField("time", StringType()),
        StructField("temp_c", DoubleType()),
        StructField("humidity", IntegerType()),
        StructField("precip_mm", DoubleType()),
        StructField("wind_kph", DoubleType()),
        StructField("vis_km", DoubleType()),
        StructField("gust_kph", DoubleType()),
        StructField(
            "condition",
            StructType([StructField("text", StringType()), StructField("code", IntegerType())]),
        ),
    ]
)

# Path of the hourly readings of the first forecast day.
WEATHER_HOURS_PATH = "$.forecast.forecastday[0].hour"

# The scoring request: 22 fields, by kind.
REQUEST_STRING_FIELDS = (
    "DepartureAirport",
    "ArrivalAirport",
    "DepartureCondition",
    "ArrivalCondition",
)
REQUEST_FLOAT_FIELDS = (
    "DepartureTempC",
    "DeparturePrecipMM",
    "DepartureWindKPH",
    "DepartureVisKM",
    "DepartureGustKPH",
    "ArrivalTempC",
    "ArrivalPrecipMM",
    "ArrivalWindKPH",
    "ArrivalVisKM",
    "ArrivalGustKPH",
)
REQUEST_INT_FIELDS = (
    "DepartureHumidity",
    "ArrivalHumidity",
    "DepartureHour",
    "ArrivalHour",
    "DepartureDayOfWeek",
    "ArrivalDayOfWeek",
    "DepartureMonth",
    "ArrivalMonth",
)
