"""Repeated passages against a brute-force count of all windows."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import pytest

from txrisk.llm import repeated_passages
from txrisk.llm.repeated_passages import remove_repeated_passages, repeated_passage_report

SCHEMA = "doc_id long, text string, text_key string"


def brute_force(rows, window=35):
    words = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for _, t in rows]
    seen = Counter(tuple(w[i : i + window]) for w in words for i in range(len(w) - window + 1))
    out = []
    for (doc_id, _), w in zip(rows, words):
        gone = set()
        for i in range(len(w) - window + 1):
            if seen[tuple(w[i : i + window])] > 1:
                gone.update(range(i, i + window))
        kept = " ".join(x for i, x in enumerate(w) if i not in gone)
        out.append((doc_id, len(w), len(gone), hashlib.sha256(kept.encode()).hexdigest()))
    return sorted(out, key=str)


@pytest.mark.parametrize("bucket_bytes", [repeated_passages.BUCKET_BYTES, 2000, 0])
def test_matches_brute_force(spark, monkeypatch, bucket_bytes):
    """Also where some or all buckets are too large to be gathered."""
    monkeypatch.setattr(repeated_passages, "BUCKET_BYTES", bucket_bytes)
    rng = random.Random(3)
    say = lambda n: " ".join(rng.choice(["a", "b", "ç", "Word", "x-1", "and"]) + str(rng.randrange(60)) for _ in range(n))
    passage, line = say(70), say(12)
    rows = [(n, f"{say(rng.randrange(60))} {line}\n{say(50)} {line}") for n in range(40)]
    rows += [(100 + n, f"{say(5 + n)} {passage[: 300 + 10 * n]} {say(40)}") for n in range(20)]
    rows += [(200, "so " * 90), (201, "tick tock " * 40), (202, None), (203, ""), (204, " \t\n"), (205, say(34)), (206, say(35))]
    rows += [(207 + n, say(0) + passage) for n in range(3)] + [(None, passage), (1, passage), (300, f"{passage} {say(30)} {passage}")]
    docs = spark.createDataFrame([(*r, "x") for r in rows], SCHEMA).repartition(4)
    assert sorted((tuple(r) for r in repeated_passage_report(docs).collect()), key=str) == brute_force(rows)


def test_operator_keeps_columns_and_untouched_texts(spark):
    # Two made-up notices, one of which repeats.
    notice = " ".join(f"term{n}" for n in range(40))
    docs = spark.createDataFrame([(1, f"own  words\n{notice}", None), (2, notice, "k"), (3, "short  text", "k")], SCHEMA)
    out = remove_repeated_passages(docs)
    assert out.columns == docs.columns
    assert {r.doc_id: r.text for r in out.collect()} == {1: "own words", 2: "", 3: "short  text"}
    assert remove_repeated_passages(docs.limit(0)).count() == 0


def test_columns_of_any_name_come_back_unchanged(spark):
    passage = " ".join(f"w{n}" for n in range(40))
    docs = spark.createDataFrame([(1, passage, "a", "b"), (2, passage, "c", "d")], "doc_id long, text string, text_key string, kept_text string")
    kept = remove_repeated_passages(docs)
    assert kept.columns == docs.columns and {tuple(r) for r in kept.collect()} == {(1, "", "a", "b"), (2, "", "c", "d")}
