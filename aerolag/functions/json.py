"""JSON bodies as VARIANT values.

A landed body is parsed once into a VARIANT with ``try_parse_json`` (null when
the text is not valid JSON); leaves are then read with ``try_variant_get`` and a
declared type. Reading leaves one by one keeps a single odd leaf from nulling a
whole record, which a cast of the whole object to a struct would do.
"""

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

_ALLOW_REPEATED_KEYS = "spark.sql.variant.allowDuplicateKeys"
_END = "end of body"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_body(s) -> Column:
    """Text to VARIANT; null for null, empty or invalid JSON.

    Spark's parser stops after the first value, so the text is read as the first
    item of an array that must go on with a known end: text after the value then
    makes it invalid. An object may repeat a key; the last value counts. That is
    a session setting, which this function turns on."""
    SparkSession.active().conf.set(_ALLOW_REPEATED_KEYS, "true")
    pair = F.try_parse_json(F.concat(F.lit("["), _col(s), F.lit(f',"{_END}"]')))
    # An array of one item names the parsed value, so it is parsed only once.
    return F.transform(F.array(pair), lambda v: F.when(leaf(v, "$[1]", "string") == _END, node(v, "$[0]")))[0]


def leaf(v, path: str, type_name: str) -> Column:
    """Typed value at a JSON path; null when absent, JSON null or of another kind."""
    return F.try_variant_get(_col(v), path, type_name)


def node(v, path: str) -> Column:
    """Untyped value (VARIANT) at a JSON path."""
    return F.try_variant_get(_col(v), path, "variant")


def as_array(v) -> Column:
    """The value as an array of VARIANT elements, null when it is not an array."""
    return F.try_variant_get(_col(v), "$", "array<variant>")


def is_object(v) -> Column:
    """True when the value is a JSON object."""
    return F.try_variant_get(_col(v), "$", "map<string,variant>").isNotNull()


def json_text(v) -> Column:
    """Canonical JSON text of a VARIANT ('"abc"' for a string, 'null' for null)."""
    return F.to_json(_col(v))
