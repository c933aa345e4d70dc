"""Table readers and writers."""

from aerolag.sources.tables import (
    airports,
    flight_history,
    flight_payloads,
    model_runs,
    prediction_requests,
    read_table,
    request_outcomes,
    table_path,
    weather_payloads,
)
from aerolag.sources.sinks import append_partitioned, overwrite_batch, publish_table

__all__ = [
    "airports",
    "flight_history",
    "flight_payloads",
    "model_runs",
    "prediction_requests",
    "read_table",
    "request_outcomes",
    "table_path",
    "weather_payloads",
    "append_partitioned",
    "overwrite_batch",
    "publish_table",
]
