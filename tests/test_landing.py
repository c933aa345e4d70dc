"""Loads from raw response files, and stored pages that are fetched again."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from aerolag.plans import ingest
from aerolag.session import path_exists
from aerolag.sources import flight_payloads, weather_payloads
from aerolag.sources.landing import _landed_records, read_landing_files, unreadable_records

BODY = '{"a": "Zürich\\u0020–  Genève",\r\n\t"b": [1, 2]}\n'  # made up, with line breaks and accents


def _record(payload_id, **more):
    return {
        "payload_id": payload_id, "airport": "ZRH", "request_date": "2024-11-02", "page": 0,
        "fetched_at": "2024-11-03T04:05:06.123456Z", "http_status": 200, "payload": BODY,
    } | more


def test_files_of_every_layout_are_read(spark, scratch):
    """Made-up files: one record over many lines, an array, lines with a broken
    one, and a broken file."""
    texts = {
        "one.json": json.dumps(_record(1), indent=2),
        "many.json": json.dumps([_record(2), _record(3, payload=None)], ensure_ascii=False, indent=1),
        "lines.txt": "\n".join([json.dumps(_record(4)), '{"payload_id": 5, "airp', "", json.dumps(_record(6, http_status=500)), json.dumps(_record(4))]),
        "broken.json": json.dumps(_record(7), indent=2)[:60],
        "empty.json": "",
    }
    for name, text in texts.items():
        with open(f"{scratch}/{name}", "w", encoding="utf-8") as f:
            f.write(text)
    rows = {r.payload_id: r for r in read_landing_files(spark, scratch, "flight").collect()}
    assert sorted(rows) == [1, 2, 3, 4, 6]
    assert read_landing_files(spark, scratch, "flight").count() == 6  # record 4 landed twice
    assert rows[1].payload == rows[2].payload == BODY and rows[3].payload is None
    assert (rows[2].request_date, rows[6].http_status, rows[1].page) == (dt.date(2024, 11, 2), 500, 0)
    micros = read_landing_files(spark, scratch, "flight").select(F.unix_micros("fetched_at") % 1_000_000).distinct().collect()
    assert [m[0] for m in micros] == [123456]
    lost = unreadable_records(spark, scratch, "flight").collect()
    assert any(r.text.startswith('{"payload_id": 5') for r in lost) and {r.file.rsplit("/")[-1] for r in lost} == {"lines.txt", "broken.json"}


def test_large_files_of_lines_are_read_in_parts(spark, scratch):
    """Made-up files: many lines with a broken one in front, and an array with
    one record a line, both larger than what one task reads."""
    records = [json.dumps(_record(i)) for i in range(400)]
    for name, text in {"lines.json": "\r\n".join(['{"payload_id": 5, "airp', *records]), "array.json": "[\n" + ",\n".join(records) + "\n]\n"}.items():
        with open(f"{scratch}/{name}", "w", encoding="utf-8", newline="") as f:
            f.write(text)
    key = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(key)
    spark.conf.set(key, "16384")
    try:
        read = _landed_records(spark, scratch, "flight").select("file", "r.*", F.spark_partition_id().alias("task")).collect()
    finally:
        spark.conf.set(key, before)
    for name in ("lines.json", "array.json"):
        rows = [r for r in read if r.file.endswith(name) and r.payload_id is not None]
        assert sorted(r.payload_id for r in rows) == list(range(400)) and {r.payload for r in rows} == {BODY}
    tasks = [r.task for r in read if r.file.endswith("lines.json")]
    assert max(map(tasks.count, set(tasks))) < 200


def test_an_empty_folder_appends_nothing(spark, scratch, tmp_path):
    (tmp_path / "flights").mkdir()
    assert ingest.ingest_landing_files(spark, f"{scratch}/flights", f"{scratch}/missing", f"{scratch}/table").count() == 0
    assert not path_exists(spark, f"{scratch}/table")


def test_refetched_pages_replace_their_stored_rows(spark, medium_dir, scratch):
    fp, wp = flight_payloads(spark, medium_dir), weather_payloads(spark, medium_dir)
    table, ledger = f"{scratch}/flights", f"{scratch}/ledger"
    for day in (5, 15, 31):  # three loads, each of all that has landed so far
        stop = int(dt.datetime(2024, 11, day, tzinfo=dt.UTC).timestamp()) if day < 31 else 1 << 40
        ingest.resume_ingest(fp.filter(F.unix_seconds("fetched_at") < stop), wp, table, ledger)
    whole = ingest.enriched_batch(fp, wp)
    current = ingest.current_flights(spark, table, ledger).select(whole.columns)
    assert spark.read.parquet(table).count() > current.count()  # some pages were fetched again
    assert sorted(map(repr, current.collect())) == sorted(map(repr, whole.collect()))
