"""Near duplicates against a brute-force comparison of all pairs."""

from __future__ import annotations

import random
import re

import pytest

from txrisk.llm import near_duplicates as module
from txrisk.llm.near_duplicates import near_duplicates

SCHEMA = "doc_id long, text string, value string"


def _shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if len(words) < 5:
        return {tuple(words)} if words else set()
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}


def brute_force(rows):
    sets = {i: _shingles(t) for i, t in rows}
    parent = {i: i for i in sets}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    ids = sorted(sets)
    for n, a in enumerate(ids):
        for b in ids[:n]:
            both = len(sets[a] & sets[b])
            if both and 100 * both >= 75 * len(sets[a] | sets[b]):
                x, y = sorted((root(a), root(b)))
                parent[y] = x
    return {(i, len(sets[i]), root(i), root(i) == i) for i in ids}


def _edited(words, rng, edits):
    words = list(words)
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


@pytest.mark.parametrize("block_shingles", [module.BLOCK_SHINGLES, 700])
def test_matches_brute_force_on_copies_of_all_grades(spark, monkeypatch, block_shingles):
    """Also where a group's members fill many blocks."""
    monkeypatch.setattr(module, "BLOCK_SHINGLES", block_shingles)
    rng = random.Random(5)
    vocabulary = [f"w{n}" for n in range(3000)]
    rows = [(1, None), (2, ""), (3, "One two"), (4, "one TWO"), (5, "one two three"), (6, " \n "), (7, "Über x y z a b"), (8, "über x y z a b")]
    passage = [rng.choice(vocabulary) for _ in range(60)]
    for group in range(12):
        base = [rng.choice(vocabulary) for _ in range(rng.choice([6, 20, 60, 150, 900]))] + passage * (group % 2)
        for _ in range(rng.choice([1, 2, 5, 30])):
            rows.append((len(rows) * 3 + 10, _edited(base, rng, rng.randrange(len(base) // 18 + 2))))
    got = near_duplicates(spark.createDataFrame([(*r, "x") for r in rows], SCHEMA).repartition(5))
    assert {tuple(r) for r in got.collect()} == brute_force(rows)


def test_odd_rows(spark):
    text = "the same seven words stand in both"
    rows = [(None, text, None), (9, text, None), (9, text, None), (4, text, "x"), (5, None, None)]
    got = sorted(near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect(), key=str)
    assert sorted(((r.doc_id, r.component_id, r.kept) for r in got), key=str) == sorted(
        [(None, 4, True), (9, 4, False), (9, 4, False), (4, 4, True), (5, 5, True)], key=str
    )
    assert near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0
