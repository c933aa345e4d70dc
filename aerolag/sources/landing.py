"""Readers of landed API responses and of the airport list in their raw
file formats (JSON and CSV), with declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolag.functions.json import parse_body
from aerolag.schemas import AIRPORTS_DDL, FLIGHT_PAYLOADS_DDL, WEATHER_PAYLOADS_DDL
from aerolag.session import path_exists

_LANDED_DDL = {"flight": FLIGHT_PAYLOADS_DDL, "weather": WEATHER_PAYLOADS_DDL}


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    """The lines of a folder's files that are not blank, as ``file``, ``text``
    and ``place``, which orders the lines of a file. Large files are read in parts."""
    if not path_exists(spark, folder):
        return spark.createDataFrame([], "file string, place struct<start: bigint, line: bigint>, text string")
    lines = spark.read.text(folder, lineSep="\n", recursiveFileLookup=True)
    place = F.struct(F.col("_metadata.file_block_start").alias("start"), F.monotonically_increasing_id().alias("line"))
    text = F.rtrim("value", F.lit("\r"))
    return lines.select(F.col("_metadata.file_path").alias("file"), place.alias("place"), text.alias("text")).filter(F.trim("text") != "")


def _may_be_one_value(lines: DataFrame) -> DataFrame:
    """The files whose lines may together be one JSON value.

    Within a value no line that ends an object or array comes right before one
    that begins another, as a comma must part them. So a file is one of lines
    if more than every other line both begins and ends one."""
    first, last = F.ltrim("text", F.lit(" \t")), F.rtrim("text", F.lit(" \t"))
    closed = (F.startswith(first, F.lit("{")) | F.startswith(first, F.lit("["))) & (F.endswith(last, F.lit("}")) | F.endswith(last, F.lit("]")))
    shape = lines.groupBy("file").agg(F.count(F.lit(1)).alias("lines"), F.count_if(closed).alias("closed"))
    return shape.filter("lines > 1 AND 2 * closed <= lines + 1").select("file")


def _landed_records(spark: SparkSession, folder: str, kind: str) -> DataFrame:
    """One row for each response record in a folder's files: ``file``, ``text``
    (of the file's line, for files of lines) and the record ``r``, whose fields
    are null where they could not be read."""
    ddl = _LANDED_DDL[kind].replace("fetched_at timestamp", "fetched_at string")
    lines = _lines(spark, folder)
    # Names of files only, which Spark's own list of the folder holds as well.
    joined = F.broadcast(_may_be_one_value(lines))
    files = lines.join(joined, "file", "left_semi").groupBy("file").agg(F.array_sort(F.collect_list(F.struct("place", "text")))["text"].alias("lines"))
    files = files.withColumn("whole", F.array_join("lines", "\n"))
    texts = F.when(parse_body("whole").isNotNull(), F.array("whole")).otherwise(F.col("lines"))
    found = lines.join(joined, "file", "left_anti").select("file", "text").union(files.select("file", F.explode(texts)))
    return found.select("file", "text", F.explode_outer(F.from_json("text", f"array<struct<{ddl}>>")).alias("r"))


def read_landing_files(spark: SparkSession, folder: str, kind: str) -> DataFrame:
    """Landed responses of one feed (``kind`` 'flight' or 'weather') from a
    folder of JSON files, as rows of that feed's table.

    A record has the request data (``payload_id``, ``airport``,
    ``request_date``, ``page`` for flights, ``fetched_at`` as UTC text,
    ``http_status``) and the untouched response body as the string ``payload``.
    A file holds one record, possibly over several lines, an array of them, or
    one record a line; which, is found out for each file. What cannot be read
    loses nothing else: a broken line costs itself and a broken file the lines
    that are no records (see :func:`unreadable_records`). A missing or empty
    folder gives no rows. Files of lines may have any size; only a file that may be
    one value over several lines is put together in one task and must fit there."""
    found = _landed_records(spark, folder, kind).filter("r.payload_id IS NOT NULL").select("r.*")
    time = F.try_to_timestamp(F.col("fetched_at"), F.lit("yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]X"))
    return found.withColumn("fetched_at", time)


def unreadable_records(spark: SparkSession, folder: str, kind: str) -> DataFrame:
    """``file`` and ``text`` of what is no response record in a folder."""
    return _landed_records(spark, folder, kind).filter("r.payload_id IS NULL").select("file", "text")


def read_airports_csv(spark: SparkSession, path: str) -> DataFrame:
    """The airport list from its CSV file (header row, columns by name).

    Every value is read as text, and no token becomes null on reading, so the
    cleaning step sees codes exactly as written ('NA', 'N/A', 'NAN', blanks).
    ``row_no`` numbers the rows in file order: the file is read as a single
    ordered partition, which the list's size (thousands of rows) allows."""
    raw = (
        spark.read.option("header", True)
        .option("nullValue", "\u0000")
        .option("emptyValue", "")
        .csv(path)
        .coalesce(1)
        .withColumn("row_no", F.monotonically_increasing_id())
    )
    typed = [F.col("row_no")]
    for spec in AIRPORTS_DDL.split(", "):
        name, kind = spec.split(" ")
        if name == "row_no":
            continue
        col = F.col(name) if name in raw.columns else F.lit(None)
        typed.append(col.try_cast(kind).alias(name) if kind != "string" else col.cast("string").alias(name))
    return raw.select(*typed)
