"""Web pages kept as WARC archives: written with revisit records for repeated
payloads and with long records in segments, read back by putting segments
together again.

The archives are written and read by Spark's text files, so they can lie on any
file system that Spark reaches and a task that is run again leaves no second
copy. Each file is one gzip stream.
"""

from __future__ import annotations

import base64
import re
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Bytes of a record's block; a longer one goes on in continuation records.
SEGMENT_BYTES = 32 << 10
#: Payloads shorter than this are stored again each time.
REVISIT_BYTES = 1000

_VERSION = b"WARC/1.1\r\n"
_HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"
_CHUNK = 8 << 10
_UNSAFE = re.compile(r"[\x00-\x20\x7f]")
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_PARTS = "page_id long, url string, record_type string, digest string, record_id string, segment int, total long, block binary"


def _chunked(payload: bytes) -> bytes:
    """A payload in chunked transfer framing."""
    pieces = [payload[i : i + _CHUNK] for i in range(0, len(payload), _CHUNK)]
    return b"".join(b"%x\r\n%b\r\n" % (len(p), p) for p in pieces) + b"0\r\n\r\n"


def _dechunked(body: bytes) -> bytes:
    """The payload of a body in chunked transfer framing; what a chunk's size
    line says after ``;`` and trailing fields are passed over."""
    pieces, at = [], 0
    while True:
        end = body.index(b"\r\n", at)
        size = int(body[at:end].split(b";")[0], 16)
        if not size:
            return b"".join(pieces)
        if len(body) < end + 2 + size:
            raise ValueError("a chunk is cut short")
        pieces.append(body[end + 2 : end + 2 + size])
        at = end + 4 + size


def payload_of(block: bytes) -> bytes:
    """The payload of an HTTP response, without its transfer framing."""
    head, _, body = block.partition(b"\r\n\r\n")
    return _dechunked(body) if re.search(rb"(?im)^transfer-encoding:[^\r]*\bchunked\b", head) else body


def _record(fields: list[tuple[str, object]], block: bytes) -> bytes:
    """A record from the line after the version up to its block's end."""
    lines = [f"{name}: {value}\r\n" for name, value in [*fields, ("Content-Length", len(block))] if value is not None]
    return "".join(lines).encode() + b"\r\n" + block


def write_archives(pages: DataFrame, folder: str, segment_bytes: int = SEGMENT_BYTES, revisit_bytes: int = REVISIT_BYTES) -> None:
    """Write a record for each row of ``pages(page_id, url, html)``.

    Of the pages with equal payloads of at least ``revisit_bytes``, those with
    the largest id become response records and the others revisit records, which
    name the payload by its digest. Every shorter page is a response. A null
    html is an empty payload; a null id is stored as none and is smaller than
    any other; a null url is replaced by a name made from the id. Repeated rows
    are written as often as they occur. Other columns are not read."""
    html = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    held = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), html.alias("html"))
    long = F.octet_length("html") >= revisit_bytes
    repeated = (
        held.filter(long)
        .groupBy(F.sha1("html").alias("digest"))
        .agg(F.max("page_id").alias("kept_id"), F.count(F.lit(1)).alias("copies"))
        .filter("copies > 1")
    )
    marked = held.withColumn("digest", F.sha1("html")).join(repeated, "digest", "left")
    again = F.coalesce(F.col("copies") > 1, F.lit(False)) & ~F.col("page_id").eqNullSafe(F.col("kept_id"))
    typed = marked.select("page_id", "url", "digest", again.alias("again"), F.when(~again, F.col("html")).alias("html"))
    date, run = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ"), uuid.uuid4()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, n = TaskContext.get().partitionId(), 0
        for batch in batches:
            records = []
            for page_id, url, digest, again, html in zip(*[c.to_pylist() for c in batch.columns], strict=True):
                name, n = f"<urn:uuid:{uuid.uuid5(run, f'{part}-{n}')}>", n + 1
                target = _UNSAFE.sub(lambda m: f"%{ord(m[0]):02X}", url) if url else f"urn:page:{page_id}"
                common = [("WARC-Date", date), ("WARC-Target-URI", target)]
                about = [*common, ("WARC-Payload-Digest", "sha1:" + base64.b32encode(bytes.fromhex(digest)).decode()), ("Page-ID", page_id)]
                kind = ("Content-Type", "application/http; msgtype=response")
                if again:
                    records.append(_record([("WARC-Type", "revisit"), ("WARC-Record-ID", name), *about, ("WARC-Profile", _PROFILE), kind], _HTTP))
                    continue
                block = _HTTP + _chunked(html)
                several = len(block) > segment_bytes
                first = [("WARC-Type", "response"), ("WARC-Record-ID", name), *about, kind, ("WARC-Segment-Number", 1 if several else None)]
                records.append(_record(first, block[:segment_bytes]))
                for k, at in enumerate(range(segment_bytes, len(block), segment_bytes), 2):
                    last = len(block) if at + segment_bytes >= len(block) else None
                    own = f"<urn:uuid:{uuid.uuid5(run, f'{part}-{n}-{k}')}>"
                    fields = [("WARC-Type", "continuation"), ("WARC-Record-ID", own), *common, ("WARC-Segment-Origin-ID", name)]
                    fields += [("WARC-Segment-Number", k), ("WARC-Segment-Total-Length", last)]
                    records.append(_record(fields, block[at : at + segment_bytes]))
            yield pa.RecordBatch.from_arrays([pa.array([_VERSION + r for r in records], pa.binary())], ["record"])

    records = typed.mapInArrow(write, "record binary").select(F.col("record").cast("string").alias("value"))
    records.write.option("lineSep", "\r\n\r\n").option("compression", "gzip").text(folder)


def _records(file: str, stream: Iterator[bytes]) -> Iterator[tuple[dict[str, str], bytes]]:
    """The fields (names in lower case) and block of each record in a stream of
    pieces that are cut anywhere; lengths alone decide where a record ends."""
    held = b""
    while True:
        head = held.find(b"\r\n\r\n")
        if head >= 0:
            lines = held[:head].decode("utf-8", "replace").split("\r\n")
            fields = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines[1:])}
            if not lines[0].startswith("WARC/") or "content-length" not in fields:
                raise ValueError(f"{file} has no record where one should start")
            end = head + 4 + int(fields["content-length"])
            pieces, size = [held], len(held)
            while size < end + 4 and (piece := next(stream, None)) is not None:
                pieces.append(piece)
                size += len(piece)
            held = b"".join(pieces)
            if len(held) < end:
                raise ValueError(f"the last record of {file} is cut short")
            yield fields, held[head + 4 : end]
            held = held[end + 4 :]
        elif (piece := next(stream, None)) is not None:
            held += piece
        elif held.strip():
            raise ValueError(f"{file} ends with something that is no record")
        else:
            return


def _parts(spark: SparkSession, folder: str, segmented: bool) -> DataFrame:
    """The response, revisit and continuation records that are segments of a
    longer one, or those that are not."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = ((f, t) for b in batches for f, t in zip(b.column(0).to_pylist(), b.column(1).to_pylist(), strict=True))
        row, found, size = next(rows, None), [], 0
        while row:
            file = row[0]

            def pieces(file: str = file) -> Iterator[bytes]:
                nonlocal row
                first = True
                while row and row[0] == file:
                    text, row = row[1], next(rows, None)
                    yield text if first else _VERSION + text
                    first = False

            for fields, block in _records(file, pieces()):
                kind, number = fields.get("warc-type"), fields.get("warc-segment-number")
                if kind not in ("response", "revisit", "continuation") or (number is not None) != segmented:
                    continue
                label, _, digest = fields.get("warc-payload-digest", "").partition(":")
                digest = base64.b32decode(digest).hex() if label == "sha1" and len(digest) == 32 else digest.lower() or None
                page, total = fields.get("page-id"), fields.get("warc-segment-total-length")
                found.append(
                    {
                        "page_id": int(page) if page else None, "url": fields.get("warc-target-uri"), "record_type": kind, "digest": digest,
                        "record_id": fields.get("warc-segment-origin-id", fields.get("warc-record-id")), "segment": int(number) if number else None,
                        "total": int(total) if total else None, "block": block,
                    }
                )
                size += len(block)
                if size > 4 << 20:
                    yield pa.RecordBatch.from_pylist(found, schema)
                    found, size = [], 0
        yield pa.RecordBatch.from_pylist(found, schema)

    kinds = {"long": pa.int64(), "int": pa.int32(), "string": pa.string(), "binary": pa.binary()}
    schema = pa.schema([(name, kinds[kind]) for name, kind in (c.split() for c in _PARTS.split(", "))])
    # Gzip files are not split, so a file's pieces come in order in one task.
    lines = spark.read.option("lineSep", _VERSION.decode()).text(folder)
    return lines.select(F.col("_metadata.file_path"), F.col("value").cast("binary")).mapInArrow(read, _PARTS)


def _whole_block(segments: list[dict]) -> bytes:
    """The block of a record from its segments, in order; an error if one is
    missing or the length is not what the last one says."""
    if len(segments) == 1 and segments[0]["segment"] is None:
        return segments[0]["block"]
    ordered = sorted(segments, key=lambda s: s["segment"])
    block = b"".join(s["block"] for s in ordered)
    if [s["segment"] for s in ordered] != list(range(1, len(ordered) + 1)) or ordered[-1]["total"] != len(block):
        raise ValueError("a segmented record lacks segments or has another length than it says")
    return block


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """One row for each capture in the archives: ``page_id``, ``url``,
    ``record_type`` (response or revisit), ``digest`` (hex SHA-1 of the payload,
    as the record states it) and ``payload`` (null for a revisit).

    Segments may lie in any files: they are grouped by the record they belong
    to, put in order and checked against the total length. Only segmented
    records are shuffled. A record that lacks segments is an error."""
    about, segment = ["page_id", "url", "record_type", "digest"], F.struct("segment", "total", "block")
    whole = _parts(spark, folder, segmented=False).filter("record_type <> 'continuation'").select(*about, F.array(segment).alias("segments"))
    first = [F.max(F.when(F.col("segment") == 1, F.col(c))).alias(c) for c in about]
    pieces = _parts(spark, folder, segmented=True).groupBy("record_id").agg(*first, F.collect_list(segment).alias("segments")).drop("record_id")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kinds, segments = batch.column("record_type").to_pylist(), batch.column("segments").to_pylist()
            blocks = [_whole_block(s) for s in segments]
            payloads = pa.array([None if k == "revisit" else payload_of(b) for k, b in zip(kinds, blocks, strict=True)], pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns[:4], payloads], [*about, "payload"])

    return whole.union(pieces).mapInArrow(decode, "page_id long, url string, record_type string, digest string, payload binary")


def resolve_revisits(captures: DataFrame) -> DataFrame:
    """One row for each capture: ``page_id``, ``payload_bytes``,
    ``payload_digest`` (hex SHA-1), ``record_type`` and ``refers_to``, the page
    whose response holds a revisit's payload (null for responses).

    Length and digest of a response are taken from its payload, those of a
    revisit from the response with its digest."""
    digest = F.coalesce(F.sha1("payload"), F.col("digest"))
    seen = captures.select("page_id", "record_type", F.octet_length("payload").cast("long").alias("payload_bytes"), digest.alias("payload_digest")).checkpoint()
    responses, revisits = seen.filter("record_type = 'response'"), seen.filter("record_type = 'revisit'").drop("payload_bytes")
    # Only payloads that are visited again are looked up, one row for each.
    wanted = responses.join(revisits.select("payload_digest").distinct(), "payload_digest", "left_semi")
    targets = wanted.groupBy("payload_digest").agg(F.max("page_id").alias("refers_to"), F.first("payload_bytes").alias("payload_bytes"))
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    return revisits.join(targets, "payload_digest", "left").select(columns).union(responses.withColumn("refers_to", F.lit(None).cast("long")).select(columns))
