"""Model inputs: 18 min-max scaled numerics and one-hot indicators.

The fitted preprocessing is a chain of plain Spark ML stages, so a saved
model loads anywhere without custom classes:

* a ``SQLTransformer`` holding the fitted minimum and range of each numeric
  (a constant column scales to 0, and new data is not clipped) and filling null
  categories with the name ``None``;
* one ``StringIndexer`` per categorical, alphabetical, unseen values kept as an
  extra index;
* ``OneHotEncoder`` with the extra index dropped, so an unseen category gives
  an all-zero block;
* ``VectorAssembler`` (numerics first, then the indicator blocks).

Fitting collects only statistics and vocabularies to the driver: one global
aggregation for the 36 bounds and one distinct-value count per categorical.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.feature import OneHotEncoder, SQLTransformer, StringIndexer, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerolag.config import SPLIT_SEED, TEST_SHARE
from aerolag.operators.flights import calendar_columns, flat_columns

WEATHER_NUMERICS = (
    "DepartureTempC",
    "DepartureHumidity",
    "DeparturePrecipMM",
    "DepartureWindKPH",
    "DepartureVisKM",
    "DepartureGustKPH",
    "ArrivalTempC",
    "ArrivalHumidity",
    "ArrivalPrecipMM",
    "ArrivalWindKPH",
    "ArrivalVisKM",
    "ArrivalGustKPH",
)
CALENDAR_NUMERICS = (
    "DepartureHour",
    "ArrivalHour",
    "DepartureDayOfWeek",
    "ArrivalDayOfWeek",
    "DepartureMonth",
    "ArrivalMonth",
)
NUMERIC_FEATURES = WEATHER_NUMERICS + CALENDAR_NUMERICS

FOREST_CATEGORICALS = ("DepartureAirport", "ArrivalAirport", "DepartureCondition", "ArrivalCondition")
LINEAR_CATEGORICALS = ("FlightNumber",) + FOREST_CATEGORICALS

LABEL = "ArrivalDelayDuration"
NULL_CATEGORY = "None"
FEATURES = "features"


def _scaled(c: str) -> str:
    return f"{c}__scaled"


def _category(c: str) -> str:
    return f"{c}__category"


def _index(c: str) -> str:
    return f"{c}__index"


def _onehot(c: str) -> str:
    return f"{c}__onehot"


def model_inputs(
    flights: DataFrame, categoricals: tuple[str, ...] = FOREST_CATEGORICALS, keep: tuple[str, ...] = ()
) -> DataFrame:
    """Model input columns of stored flights: ``doc_id``, the label (seconds),
    the 18 numerics (weather per side, then calendar parts with Monday = 0),
    the categoricals and any ``keep`` columns of the flat view."""
    flat = flights.select(*flat_columns())
    return flat.select(
        "doc_id",
        F.col(LABEL).cast("double").alias(LABEL),
        *[F.col(c).cast("double").alias(c) for c in WEATHER_NUMERICS],
        *[c.cast("double") for c in calendar_columns()],
        *categoricals,
        *[k for k in keep if k not in categoricals and k not in (LABEL, "doc_id")],
    )


def feature_rows(flights: DataFrame, categoricals: tuple[str, ...] = FOREST_CATEGORICALS) -> DataFrame:
    """Training rows: :func:`model_inputs` without rows having a null numeric
    (a tree or a least-squares fit cannot use them)."""
    rows = model_inputs(flights, categoricals)
    complete = F.lit(True)
    for c in NUMERIC_FEATURES:
        complete = complete & F.col(c).isNotNull()
    return rows.filter(complete & F.col(LABEL).isNotNull())


def _literal(x: float) -> str:
    return f"CAST({x!r} AS DOUBLE)"


def fit_preprocessing(rows: DataFrame, categoricals: tuple[str, ...] = FOREST_CATEGORICALS) -> PipelineModel:
    """Fit scaling and encoding on ``rows`` and return them as one PipelineModel."""
    bounds = rows.agg(
        *[F.min(c).alias(f"lo_{i}") for i, c in enumerate(NUMERIC_FEATURES)],
        *[F.max(c).alias(f"hi_{i}") for i, c in enumerate(NUMERIC_FEATURES)],
    ).first()
    exprs = []
    for i, c in enumerate(NUMERIC_FEATURES):
        lo, hi = bounds[f"lo_{i}"], bounds[f"hi_{i}"]
        lo = 0.0 if lo is None else float(lo)
        span = 0.0 if hi is None else float(hi) - lo
        divisor = span if span > 0 else 1.0
        exprs.append(f"(CAST(`{c}` AS DOUBLE) - {_literal(lo)}) / {_literal(divisor)} AS `{_scaled(c)}`")
    for c in categoricals:
        exprs.append(f"coalesce(CAST(`{c}` AS STRING), '{NULL_CATEGORY}') AS `{_category(c)}`")
    scaler = SQLTransformer(statement=f"SELECT *, {', '.join(exprs)} FROM __THIS__")
    staged = scaler.transform(rows)
    # One indexer for all categoricals: the vocabularies are counted in a
    # single pass over the rows.
    indexer = StringIndexer(
        inputCols=[_category(c) for c in categoricals],
        outputCols=[_index(c) for c in categoricals],
        stringOrderType="alphabetAsc",
        handleInvalid="keep",
    ).fit(staged)
    encoder = OneHotEncoder(
        inputCols=[_index(c) for c in categoricals],
        outputCols=[_onehot(c) for c in categoricals],
        dropLast=True,  # the indexer's extra index for unseen values
        handleInvalid="error",
    )
    encoder_model = encoder.fit(indexer.transform(staged))
    assembler = VectorAssembler(
        inputCols=[_scaled(c) for c in NUMERIC_FEATURES] + [_onehot(c) for c in categoricals],
        outputCol=FEATURES,
        handleInvalid="keep",
    )
    return PipelineModel(stages=[scaler, indexer, encoder_model, assembler])


def categorical_vocabulary(prep: PipelineModel) -> list[tuple[str, list[str]]]:
    """(column, labels) of each fitted categorical, in feature order."""
    out = []
    for st in prep.stages:
        if hasattr(st, "labelsArray"):
            cols = st.getInputCols() if st.isSet(st.inputCols) else [st.getInputCol()]
            for col, labels in zip(cols, st.labelsArray):
                out.append((col.removesuffix("__category"), list(labels)))
    return out


def feature_names(prep: PipelineModel) -> list[str]:
    """Names of the assembled vector's slots: numerics, then '<column>_<value>'."""
    names = list(NUMERIC_FEATURES)
    for col, labels in categorical_vocabulary(prep):
        names.extend(f"{col}_{v}" for v in labels)
    return names


def long_form(prep: PipelineModel, rows: DataFrame) -> DataFrame:
    """Feature rows in long form: per row one entry per scaled numeric and one
    per indicator equal to 1 (a known category). Built from the fitted stages'
    own output columns, so each row yields 18 + (number of categoricals)
    entries at most instead of one per vector slot."""
    out = prep.transform(rows)
    entries: list[Column] = [
        F.struct(F.lit(c).alias("feature"), F.col(_scaled(c)).alias("value")) for c in NUMERIC_FEATURES
    ]
    for col, labels in categorical_vocabulary(prep):
        known = F.col(_index(col)) < F.lit(float(len(labels)))
        entries.append(
            F.struct(
                F.when(known, F.concat(F.lit(f"{col}_"), F.col(_category(col)))).alias("feature"),
                F.lit(1.0).alias("value"),
            )
        )
    return out.select("doc_id", F.inline(F.array(*entries))).filter(F.col("feature").isNotNull())


def test_flag(seed: int = SPLIT_SEED, test_share: float = TEST_SHARE, key: str = "doc_id") -> Column:
    """Seeded split flag from a hash of the row key: the same on every rerun and
    under any partitioning (unlike ``randomSplit``)."""
    bucket = F.pmod(F.xxhash64(F.lit(seed), F.col(key)), F.lit(1_000_000))
    return bucket < F.lit(int(round(test_share * 1_000_000)))


def split_rows(rows: DataFrame, seed: int = SPLIT_SEED, test_share: float = TEST_SHARE) -> DataFrame:
    return rows.withColumn("is_test", test_flag(seed, test_share))
