"""Target sampling against a plain calculation over small built tables and the corpus."""

from __future__ import annotations

import hashlib
import math
import os
import re
import zlib
from collections import Counter

from txrisk.llm.target_sampling import documents_like_benchmark, draw_documents, score_documents

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words_of(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def features(text):
    words = words_of(text)
    return [zlib.crc32(" ".join(words[i : i + n]).encode()) % 10000 for n in (1, 2, 3) for i in range(len(words) - n + 1)]


def plain_scores(docs, target):
    corpus, wanted = Counter(), Counter()
    for _, text in docs:
        corpus.update(features(text))
    for text in target:
        wanted.update(features(text))
    s, t = corpus.total() + 10000, wanted.total() + 10000
    gain = {b: math.floor(1000 * math.log((wanted[b] + 1) * s / ((corpus[b] + 1) * t))) for b in corpus}
    rows = []
    for doc_id, text in docs:
        found = features(text)
        weight = sum(gain[b] for b in found)
        h = int(hashlib.sha256(f"42:{doc_id}".encode()).hexdigest()[:8], 16)
        rows.append([doc_id, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None])
    long = {doc_id for doc_id, text in docs if len(words_of(text)) >= 20}
    order = sorted((r for r in rows if r[0] in long), key=lambda r: (-r[3], r[0]))
    for place, row in enumerate(order[: 5 * len(order) // 100], 1):
        row[4] = place
    return {tuple(r) for r in rows}


def test_odd_texts(spark):
    texts = [None, "", " -- ", "One word", "x" * 5000 + " tail", "ÀÉ é中 12-3", "same text", "same text"]
    docs = [(n, t) for n, t in enumerate(texts)] + [(n, f"The cat number {n} " + "sat on the mat " * (n % 9)) for n in range(100, 260)]
    items = ["the cat sat", None, "ON the mat"]
    frame = spark.createDataFrame([(*d, 1, 2) for d in docs], "doc_id long, text string, score long, place long")
    target = spark.createDataFrame([(t,) for t in items], "text string")
    got = {tuple(r) for r in score_documents(frame, target).collect()}
    assert got == plain_scores(docs, items)
    assert score_documents(frame.limit(0), target).count() == 0
    drawn = draw_documents(frame, target)
    assert drawn.columns == frame.columns and {r.doc_id for r in drawn.collect()} == {r[0] for r in got if r[4]}


def test_corpus(spark, small_dir):
    read = lambda name, *columns: spark.read.parquet(os.path.join(small_dir, f"{name}.parquet")).select(*columns).collect()
    expected = plain_scores([tuple(r) for r in read("documents", "doc_id", "text")], [r.text for r in read("benchmark", "text")])
    result = documents_like_benchmark(spark, small_dir)
    assert result.columns == ["doc_id", "n_features", "weight", "score", "rank"] and {tuple(r) for r in result.collect()} == expected
