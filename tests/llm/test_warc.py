"""Web archives written and read back."""

from __future__ import annotations

import gzip
import hashlib
from collections import defaultdict
from pathlib import Path

import pytest

from aerolag.llm import warc

# Made-up pages: repeated payloads, segments that end inside a character, text
# that looks like a record, and null, empty and line-broken ones.
LONG = "<p>Zürich WARC/1.1\r\nWARC-Type: response\r\n\r\n</p>" * 900
PAGES = [
    (1, "http://a/1", LONG), (2, "http://a/2", "é" * 999), (3, None, "é" * 999), (4, "http://a/4 \r\nX: y", "x" * 999), (5, "u", "x" * 999),
    (6, "u", None), (7, "u", ""), (8, "u", "tail\r\n\r\n"), (9, "u", LONG), (9, "u", LONG), (None, "u", LONG), (10, "u", "y" * 1000),
]


@pytest.fixture()
def pages(spark):
    return spark.createDataFrame([(*p, "extra", 1) for p in PAGES], "page_id long, url string, html string, digest string, segment int").repartition(3)


@pytest.mark.parametrize("segment_bytes", [701, 32 << 10])
def test_round_trip(spark, pages, scratch, segment_bytes):
    warc.write_archives(pages, f"{scratch}/w", segment_bytes)
    captures = warc.read_archives(spark, f"{scratch}/w")
    texts = {(r.page_id, bytes(r.payload).decode()) for r in captures.collect() if r.record_type == "response"}
    assert texts <= {(p, html or "") for p, _, html in PAGES}
    ids = defaultdict(list)
    for page, _, html in PAGES:
        ids[(html or "").encode()].append(page)
    expected = []
    for data, held in ids.items():
        last = max((p for p in held if p is not None), default=None)
        for page in held:
            again = len(data) >= 1000 and page != last
            expected.append((page, len(data), hashlib.sha1(data).hexdigest(), "revisit" if again else "response", last if again else None))
    assert sorted(map(tuple, warc.resolve_revisits(captures).collect()), key=repr) == sorted(expected, key=repr)


def test_segments_in_other_files_and_missing_ones(spark, scratch):
    block = warc._HTTP + warc._chunked(b"payload " * 4000)
    parts = [block[i : i + 9000] for i in range(0, len(block), 9000)]

    def record(k, part):
        kind = [("WARC-Type", "continuation"), ("WARC-Segment-Origin-ID", "<o>")] if k else [("WARC-Type", "response"), ("WARC-Record-ID", "<o>"), ("Page-ID", 7)]
        total = len(block) if k == len(parts) - 1 else None
        return warc._VERSION + warc._record([*kind, ("WARC-Segment-Number", k + 1), ("WARC-Segment-Total-Length", total)], part) + b"\r\n\r\n"

    folder = Path(scratch, "w")
    folder.mkdir()
    for k, part in reversed(list(enumerate(parts))):
        Path(folder, f"{9 - k}.warc.gz").write_bytes(gzip.compress(record(k, part)))
    (row,) = warc.read_archives(spark, str(folder)).collect()
    assert (row.page_id, bytes(row.payload)) == (7, b"payload " * 4000)
    Path(folder, "8.warc.gz").write_bytes(gzip.compress(record(0, b"")))
    with pytest.raises(Exception, match="lacks segments"):
        warc.read_archives(spark, str(folder)).collect()


def test_no_pages(spark, pages, scratch):
    warc.write_archives(pages.limit(0), f"{scratch}/w")
    assert warc.resolve_revisits(warc.read_archives(spark, f"{scratch}/w")).count() == 0


def test_framing_of_others():
    body = b"5;note=1\r\nhello\r\n1\r\n!\r\n0\r\nTrailer: x\r\n\r\n"
    assert warc.payload_of(b"HTTP/1.1 200 OK\r\ntransfer-encoding: Chunked\r\n\r\n" + body) == b"hello!"
    assert warc.payload_of(b"HTTP/1.1 200 OK\r\nA: b\r\n\r\n" + body) == body
