"""Secrets in text: named credentials, access keys, long hexadecimal strings
and, by token efficiency, random strings of any other shape."""

from __future__ import annotations

import base64
import hashlib
import os
import re
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerolag.llm.common import id_and_text

KINDS = ("assign", "access", "hex", "random")
SPANS = "array<struct<kind: string, start: int, end: int>>"
#: A string with fewer characters for each token of the vocabulary is random.
CHARS_PER_TOKEN = 2.2
#: The same for letters alone. Of 9231 identifiers, paths and other strings of
#: letters in Python sources it takes 49 for random (2.2 would take 220), and it
#: finds 99.8% of random strings of 20 letters, 93% if all are small.
LETTERS_PER_TOKEN = 2.0
#: Characters that a random string has at least.
SHORTEST = 16

_NAMES = ("passw", "secret", "token", "api_key", "apikey")
_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
_ACCESS = re.compile("AKIA[A-Z0-9]+")
_HEX = re.compile("[0-9a-f]+")
_RUN = re.compile(f"[A-Za-z0-9+/_=-]{{{SHORTEST},}}")
_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
_PART = re.compile("[A-Za-z0-9]+")
# Known digests (MD5 to SHA-512 in hexadecimal) and identifiers that are no secrets.
_KNOWN = re.compile(
    r"(?<![A-Za-z0-9])(?:[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}"
    r"|[0-9a-fA-F]{32}|[0-9a-fA-F]{40}|[0-9a-fA-F]{56}|[0-9a-fA-F]{64}|[0-9a-fA-F]{96}|[0-9a-fA-F]{128})(?![A-Za-z0-9])"
)


@lru_cache(maxsize=1)
def _vocabulary(rank_file: str):
    import tiktoken

    with open(rank_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("ranks", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={})


def _is_random(run: str, vocabulary) -> bool:
    """Few characters for each token, in a string that mixes letters and digits."""
    if not (any(c.isdigit() for c in run) and any(c.isalpha() for c in run)):
        return False
    return len(run) < CHARS_PER_TOKEN * len(vocabulary.encode_ordinary(run))


def _densest(excess: list[int]) -> list[tuple[int, int]]:
    """The stretch of numbers with the largest sum, that of what is left on
    either side, and so on while sums are positive. One pass finds them all:
    a stretch joins an earlier one if that makes a larger sum than either."""
    found: list[tuple[int, int, int, int, int]] = []  # first, end, sum before, sum at the end, last one from a smaller sum
    total = 0
    for k, x in enumerate(excess):
        first, before, total = k, total, total + x
        if x <= 0:
            continue
        at = len(found) - 1
        while True:
            while at >= 0 and found[at][2] >= before:
                at = found[at][4]
            if at < 0 or found[at][3] >= total:
                break
            first, _, before, _, link = found[at]
            del found[at:]
            at = link
        found.append((first, k + 1, before, total, at))
    return [f[:2] for f in found]


def _random_stretches(text: str, start: int, end: int, vocabulary) -> list[tuple[int, int]]:
    """The random strings among words that separators join to them.

    Each part between separators counts by how many tokens it has beyond those
    of ordinary text of its length; the stretch of parts with the largest sum
    is a secret if it is long enough and has letters. The same holds for what
    is left on both sides. A part of one token is a word and adds nothing."""
    parts = [(m.start(), m.end()) for m in _PART.finditer(text, start, end)]
    excess = []  # in tenths of a character
    for a, b in parts:
        tokens = len(vocabulary.encode_ordinary(text[a:b]))
        limit = LETTERS_PER_TOKEN if text[a:b].isalpha() else CHARS_PER_TOKEN
        excess.append(min(round(10 * limit) * tokens - 10 * (b - a), 0 if tokens == 1 else 10 * (b - a)))
    spans = [(parts[first][0], parts[last - 1][1]) for first, last in _densest(excess)]
    return [(a, b) for a, b in spans if b - a >= SHORTEST and any(c.isalpha() for c in text[a:b])]


def _covered(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Sorted spans with those that overlap joined."""
    joined: list[tuple[int, int]] = []
    for start, end in spans:
        if joined and start < joined[-1][1]:
            joined[-1] = joined[-1][0], max(end, joined[-1][1])
        else:
            joined.append((start, end))
    return joined


def spans_of(text: str, vocabulary) -> list[tuple[str, int, int]]:
    """All secrets of a text as (kind, start, end) in code points, by start and
    then kind. Access keys and hexadecimal strings have only characters of a
    run, so they are looked for in long runs alone."""
    found = []
    folded = text.lower()
    if any(name in folded for name in _NAMES):
        found = [("assign", m.start(), m.end()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 8]
    runs = []
    for m in _RUN.finditer(text):
        run, at = m[0], m.start()
        found += [("access", at + a.start(), at + a.end()) for a in _ACCESS.finditer(run) if len(a[0]) >= 16]
        if len(run) >= 32:
            found += [("hex", at + h.start(), at + h.end()) for h in _HEX.finditer(run) if len(h[0]) >= 32]
        runs.append((at, m.end()))
    base, at = _covered(sorted((s, e) for _, s, e in found)), 0
    for start, end in runs:
        # What no other secret and no known digest or identifier covers. Both
        # lists are in order, so each is walked once.
        while at < len(base) and base[at][1] <= start:
            at += 1
        until = at
        while until < len(base) and base[until][0] < end:
            until += 1
        taken = sorted(base[at:until] + [m.span() for m in _KNOWN.finditer(text, start, end)])
        if not taken and _is_random(text[start:end], vocabulary):
            found.append(("random", start, end))
            continue
        for s, e in [*taken, (end, end)]:
            if s - start >= SHORTEST:
                found += [("random", a, b) for a, b in _random_stretches(text, start, s, vocabulary)]
            start = max(start, e)
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def secret_spans(text: Column, vocabulary_folder: str) -> Column:
    """The spans of secrets in a text column, as an array; a null text has none."""
    rank_file = os.path.join(vocabulary_folder, "byte_bpe_50k.tiktoken")

    @F.pandas_udf(SPANS)
    def find(texts: pd.Series) -> pd.Series:
        vocabulary = _vocabulary(rank_file)
        return pd.Series([[dict(zip(("kind", "start", "end"), s, strict=True)) for s in spans_of(t or "", vocabulary)] for t in texts])

    return find(text)


def redact(text: Column, vocabulary_folder: str, mark: str = "[secret]") -> Column:
    """The text with every secret replaced by a mark; spans that overlap are
    replaced as one. A null text stays null."""
    rank_file = os.path.join(vocabulary_folder, "byte_bpe_50k.tiktoken")

    @F.pandas_udf("string")
    def clean(texts: pd.Series) -> pd.Series:
        vocabulary = _vocabulary(rank_file)
        return pd.Series([t if t is None else _cut(t, spans_of(t, vocabulary), mark) for t in texts], dtype=object)

    return clean(text)


def _cut(text: str, spans: list[tuple[str, int, int]], mark: str) -> str:
    kept, done = [], 0
    for _, start, end in spans:
        if start >= done:
            kept += [text[done:start], mark]
        done = max(done, end)
    return "".join([*kept, text[done:]])


def written(spans: list[tuple[str, int, int]]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def scan(docs: DataFrame, vocabulary_folder: str) -> DataFrame:
    """One row for each document: ``doc_id``, the number of spans of each named
    kind, ``base_sha256`` over those spans, and ``spans``, all of them written
    as kind:start:end. Null and empty texts have no spans; repeated rows and
    null ids give rows of their own."""
    rank_file = os.path.join(vocabulary_folder, "byte_bpe_50k.tiktoken")

    @F.pandas_udf("n_assign long, n_access long, n_hex long, base_sha256 string, spans string")
    def report(texts: pd.Series) -> pd.DataFrame:
        vocabulary, rows = _vocabulary(rank_file), []
        for text in texts:
            spans = spans_of(text, vocabulary)
            kinds = [s[0] for s in spans]
            base = written([s for s in spans if s[0] != "random"])
            rows.append((*[kinds.count(k) for k in KINDS[:3]], hashlib.sha256(base.encode()).hexdigest(), written(spans)))
        return pd.DataFrame(rows, columns=["n_assign", "n_access", "n_hex", "base_sha256", "spans"])

    return id_and_text(docs).select("doc_id", report("text").alias("found")).select("doc_id", "found.*")
