"""The conversation trie against a plain count of all prefixes."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import numpy as np

from aerolag.llm import trie


def _expected(rows):
    turns, members, below = defaultdict(list), defaultdict(list), defaultdict(set)
    for conv, turn, role, text in rows:
        if conv is not None:
            turns[conv].append((turn is not None, turn or 0, role or "", text or ""))
    held = {c: tuple(t[2:] for t in sorted(v)) for c, v in sorted(turns.items())}
    for conv, path in held.items():
        for d in range(len(path) + 1):
            members[path[:d]].append(conv)
            if d:
                below[path[: d - 1]].add(path[:d])
    found = {}
    for path in sorted(members, key=len, reverse=True):
        convs, parts = members[path], [found[p] for p in below[path]]
        ends = ",".join(str(c) for c in convs if held[c] == path)
        saved = (len(convs) - 1) * len(path[-1][1]) if path else 0
        parent = members[path[:-1]][0] if path else None
        found[path] = (
            convs[0], len(path), parent, len(convs), len(parts), sum(p[5] for p in parts) or 1,
            saved + sum(p[6] for p in parts), hashlib.sha256(ends.encode()).hexdigest(),
        )
    return sorted(found.values(), key=repr)


def test_trie_matches_a_plain_count(spark):
    """Made-up turns: chains, forks at every depth, copies, nulls and repeated
    turn numbers."""
    rng = np.random.default_rng(4)
    rows = [(c, t, "user" if t % 2 else None, "abé"[x]) for c in range(60) for t, x in enumerate(rng.integers(0, 3, rng.integers(1, 9)))]
    rows += [(c, t, "user", f"line {t}") for c in range(100, 117) for t in range(c - 99)]  # each goes on from the one before
    rows += [(c, t, "a", "same") for c in range(200, 230) for t in range(3)]
    rows += [(300, None, "a", "b"), (300, 1, None, None), (300, 1, "a", "a"), (None, 1, "a", "x"), (-5, 0, "a", "same")]
    table = spark.createDataFrame([(*r, "x", 1) for r in rows], "conv_id long, turn long, role string, text string, node string, depth int").repartition(4)
    found = trie.conversation_trie(trie.number_turns(table)).collect()
    assert sorted(map(tuple, found), key=repr) == _expected(rows)


def test_no_conversations(spark):
    table = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert trie.conversation_trie(trie.number_turns(table)).count() == 0


def test_work_does_not_take_more_jobs_for_more_conversations(spark):
    """Made-up turns that fork at every depth. Each job's plan costs memory, so
    their number must not grow with the table."""
    context, jobs = spark.sparkContext, []
    for size in (4, 256):
        rows = [(c, 9 - t, "user", str(c >> t)) for c in range(size) for t in range(10)]
        table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
        context.setJobGroup(f"trie of {size}", "")
        trie.conversation_trie(trie.number_turns(table)).collect()
        jobs.append(len(context.statusTracker().getJobIdsForGroup(f"trie of {size}")))
    context.setLocalProperty("spark.jobGroup.id", None)
    assert jobs[1] <= jobs[0] + 5
