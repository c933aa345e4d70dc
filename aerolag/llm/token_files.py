"""Tokenized documents as flat binary files that training reads by memory map.

A folder of token files holds, for each part, three flat little-endian files:
``.ids`` (token ids of all its documents end to end, 16 or 32 bits each,
unsigned), ``.starts`` (64-bit offsets into them, one more than documents) and
``.docs`` (64-bit document ids). ``manifest`` lists the parts in order with the
number of ids before each.
"""

from __future__ import annotations

import os
import re
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolag.llm.common import id_and_text, slices

# Words kept with their ids in one worker process, to bound its memory.
_WORDS_KEPT = 1_000_000
_ODD_SPACE = re.compile(r" (?=\s|\Z)")
_WORD_SPACE = re.compile(r" (?=\S)")
_MANIFEST = "part long, file string, n_docs long, n_ids long"


class WordEncoder:
    """Encodes texts with a byte-level BPE tokenizer, each distinct word once.

    Such a tokenizer always starts a new token at a space before a character
    that is no white space, so a text may be cut there and the ids of its
    pieces joined."""

    def __init__(self, tokenizer_file: str, width: str):
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.width = width
        size = self.tokenizer.get_vocab_size()
        self.opens = np.array([(self.tokenizer.id_to_token(i) or "").startswith("Ġ") for i in range(size)])
        self.known: dict[str, bytes] = {}

    def _ids(self, texts: list[str]) -> list[np.ndarray]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(e.ids, self.width) for e in found]

    def _learn(self, words: set[str]) -> None:
        plain = [w for w in words if " " not in w]
        for at in range(0, len(plain), 50_000):
            some = plain[at : at + 50_000]
            lines = [" " + " ".join(some[i : i + 100]) for i in range(0, len(some), 100)]
            ids = np.concatenate(self._ids(lines))
            cuts = [*np.flatnonzero(self.opens[ids]).tolist(), len(ids)]
            data, step = ids.tobytes(), ids.itemsize
            self.known.update(zip(some, [data[a * step : b * step] for a, b in zip(cuts, cuts[1:], strict=False)], strict=True))
        spaced = [w for w in words if " " in w]
        self.known.update(zip(spaced, [i.tobytes() for i in self._ids([" " + w for w in spaced])], strict=True))

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text, as little-endian bytes."""
        cut = [_WORD_SPACE.split(t) if _ODD_SPACE.search(t) else t.split(" ") for t in texts]
        heads = self._ids([c[0] for c in cut])
        new = set().union(*[c[1:] for c in cut])
        if len(self.known) + len(new) > _WORDS_KEPT:
            self.known = {}
        self._learn(new - self.known.keys())
        look = self.known.__getitem__
        return [h.tobytes() + b"".join(map(look, c[1:])) for h, c in zip(heads, cut, strict=True)]


@lru_cache(maxsize=1)
def _encoder(tokenizer_file: str, width: str) -> WordEncoder:
    return WordEncoder(tokenizer_file, width)


def _id_width(tokenizer_file: str, end_id: int) -> str:
    from tokenizers import Tokenizer

    return "<u2" if max(Tokenizer.from_file(tokenizer_file).get_vocab_size() - 1, end_id) < 1 << 16 else "<u4"


def write_token_files(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int = 0) -> DataFrame:
    """Encode every whole text, append ``end_id`` and write the token files in
    ascending ``doc_id`` order; return the manifest, also stored in the folder.

    A null text counts as empty and has the end id alone. A null id comes first
    and is stored as the smallest 64-bit number. Rows of equal ids follow each
    other in no fixed order. A task that is run again writes files under new
    names, and the manifest lists those of the attempt that counted. ``folder``
    must be one that all executors share."""
    spark = docs.sparkSession
    width = _id_width(tokenizer_file, end_id)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = _encoder(tokenizer_file, width), np.array([end_id], width).tobytes()
        store, root = fs.FileSystem.from_uri(folder) if "://" in folder or folder.startswith("file:") else (fs.LocalFileSystem(), folder)
        part = TaskContext.get().partitionId()
        name = f"part-{part:06d}-{uuid.uuid4().hex}"
        lengths, names = [np.zeros(1, np.int64)], []
        store.create_dir(root, recursive=True)
        with store.open_output_stream(f"{root}/{name}.ids") as out:
            for batch in slices(batches):
                ids = encoder.encode(batch.column("text").to_pylist())
                lengths.append(np.array([len(i) + len(end) for i in ids], np.int64) // len(end))
                names.append(batch.column("doc_id").to_numpy(zero_copy_only=False))
                out.write(b"".join([x for i in ids for x in (i, end)]))
        if not names:
            store.delete_file(f"{root}/{name}.ids")
            return
        starts = np.cumsum(np.concatenate(lengths))
        with store.open_output_stream(f"{root}/{name}.starts") as out:
            out.write(starts.astype("<u8").tobytes())
        with store.open_output_stream(f"{root}/{name}.docs") as out:
            out.write(np.concatenate(names).astype("<i8").tobytes())
        yield pa.RecordBatch.from_pylist([{"part": part, "file": name, "n_docs": len(starts) - 1, "n_ids": int(starts[-1])}])

    lowest = F.lit(-(1 << 63)).cast("long")
    ordered = (
        id_and_text(docs).withColumn("doc_id", F.coalesce("doc_id", lowest)).repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    )
    parts = sorted(ordered.mapInArrow(write, _MANIFEST).collect())  # a row for each part
    rows, base = [], 0
    for p in parts:
        rows.append((p.part, p.file, p.n_docs, p.n_ids, base, width))
        base += p.n_ids
    manifest = spark.createDataFrame(rows, f"{_MANIFEST}, base long, width string")
    manifest.coalesce(1).write.parquet(f"{folder}/manifest")
    return manifest


def _open(folder: str, name: str, kind: str) -> np.ndarray:
    """One flat file as an array: a memory map where the folder is mounted,
    else the file's bytes."""
    if "://" not in folder and not folder.startswith("file:"):
        store, path = fs.LocalFileSystem(), f"{folder}/{name}"
    else:
        store, root = fs.FileSystem.from_uri(folder)
        path = f"{root}/{name}"
    if isinstance(store, fs.LocalFileSystem):
        return np.memmap(path, kind, "r")
    with store.open_input_file(path) as f:
        return np.frombuffer(f.read(), kind)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """One row for each stored document: ``doc_id``, ``start`` (ids of all
    documents before it), ``n_tokens`` and ``ids_crc32`` (of its ids as
    little-endian unsigned 32-bit integers)."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for b in batches for r in b.to_pylist()):
            ids = _open(folder, f"{row['file']}.ids", row["width"])
            starts = _open(folder, f"{row['file']}.starts", "<u8").astype(np.int64)
            names = np.array(_open(folder, f"{row['file']}.docs", "<i8"))
            sums = [zlib.crc32(ids[a:b].astype("<u4").tobytes()) for a, b in zip(starts, starts[1:], strict=False)]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(names, pa.int64(), mask=names == np.iinfo(np.int64).min),
                    pa.array(starts[:-1] + row["base"]),
                    pa.array(np.diff(starts)),
                    pa.array(sums, pa.int64()),
                ],
                ["doc_id", "start", "n_tokens", "ids_crc32"],
            )

    manifest = spark.read.schema(f"{_MANIFEST}, base long, width string").parquet(f"{folder}/manifest")
    # A stated number of partitions stays as it is, so that files are read in parallel.
    return manifest.repartition(max(1, manifest.count()), "file").mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")
