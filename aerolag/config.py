"""Project constants shared by the jobs."""

import datetime as _dt

# Departures before this local wall-clock instant are "history" (reports,
# training); departures at or after it are "holdout" (prediction).
HISTORY_CUTOFF = _dt.datetime(2024, 9, 27, 0, 0, 0)

# Later departures that a retrained model may learn from end here; those after it
# test both models.
RETRAIN_CUTOFF = _dt.datetime(2024, 10, 15, 0, 0, 0)

# Landed flights from here on are later than all stored ones.
NEW_FLIGHTS_START = _dt.datetime(2024, 11, 1, 0, 0, 0)

# Tag written into the `source` column of flights loaded from the carrier API.
SOURCE_TAG = "carrier_api"

# Codes that the airport list uses for "missing" rather than for an airport.
MISSING_CODE_TOKENS = ("NA", "N/A")

# Default retention of the stored flights, in seconds (one hour).
RETENTION_SECONDS = 3600

# Backfill load window, both ends inclusive.
BACKFILL_START = _dt.date(2024, 10, 25)
BACKFILL_END = _dt.date(2024, 11, 30)

# Random seed and test share of the train/test split.
SPLIT_SEED = 42
TEST_SHARE = 0.2

# Forest recipe of the served model.
FOREST_TREES = 100
FOREST_SEED = 42
FOREST_DEPTH = 6

# Depth candidates compared by the depth-tuning job.
DEPTH_CANDIDATES = (5, 10, 15, 20)
