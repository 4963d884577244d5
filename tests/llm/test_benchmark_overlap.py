"""Benchmark overlap against a brute-force search for every window."""

from __future__ import annotations

import hashlib
import os
import re

from txrisk.llm.benchmark_overlap import BLOCK, contaminated_documents, contamination_report, remove_contaminated


def _words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(docs, items):
    out = []
    windows = {}
    for item, text in items:
        w = _words(text)
        for i in range(max(1, len(w) - 9) if w else 0):
            windows.setdefault(tuple(w[i : i + 10]), set()).add(item)
    widths = {len(w) for w in windows}
    for doc_id, text in docs:
        w, hit, found = _words(text), set(), set()
        for n in widths:
            for i in range(len(w) - n + 1):
                if tuple(w[i : i + n]) in windows:
                    hit.update(range(i, i + n))
                    found |= windows[tuple(w[i : i + n])]
        ids = ",".join(sorted(str(i) for i in found if i is not None))
        out.append((doc_id, len(w), len(hit), len(found - {None}), hashlib.sha256(ids.encode()).hexdigest(), bool(hit)))
    return sorted(out, key=str)


def test_matches_brute_force_on_odd_rows(spark):
    base = [f"w{n}" for n in range(25)]
    items = [(1, " ".join(base)), (2, " ".join(base[8:20])), (30, "Short ITEM, here"), (4, None), (5, "..."), (30, "É x"), (None, "nobody knows")]
    docs = [(1, None), (2, ""), (3, "a " + ", ".join(base[3:16]).upper() + "! b"), (4, " ".join(base * 2)), (5, "(short-item... HERE) short item here"), (6, "é x"), (7, "É X"), (8, "we say nobody knows"), (8, "clean"), (None, "short item here"), (9, "...")]
    d = spark.createDataFrame([(*r, 0) for r in docs], "doc_id long, text string, n_hit int")
    b = spark.createDataFrame(items, "item_id long, text string")
    assert sorted((tuple(r) for r in contamination_report(d, b).collect()), key=str) == brute_force(docs, items)
    kept = remove_contaminated(d, b)
    assert kept.columns == d.columns and sorted(str(r.text) for r in kept.collect()) == ["", "...", "None", "clean", "é x"]
    assert contamination_report(d, b.limit(0)).where("contaminated").count() == 0
    assert contamination_report(d.limit(0), b).count() == 0


def test_matches_brute_force_on_the_corpus(spark, small_dir):
    read = lambda name: [tuple(r) for r in spark.read.parquet(os.path.join(small_dir, f"{name}.parquet")).select(*cols[name]).collect()]
    cols = {"documents": ["doc_id", "text"], "benchmark": ["item_id", "text"]}
    assert sorted((tuple(r) for r in contaminated_documents(spark, small_dir).collect()), key=str) == brute_force(read("documents"), read("benchmark"))


def test_columns_of_any_name_come_back_unchanged(spark):
    docs = spark.createDataFrame([(1, "clean words only", "a", "b"), (2, "x the test item y", "c", "d")], "doc_id long, text string, text_hash string, hit_doc string")
    items = spark.createDataFrame([(1, "the test item")], "item_id long, text string")
    assert [tuple(r) for r in remove_contaminated(docs, items).collect()] == [(1, "clean words only", "a", "b")]


def test_windows_across_the_blocks_of_a_long_text(spark):
    words = [f"w{n}" for n in range(3 * BLOCK + 5)]
    items = [(n, " ".join(words[at : at + size])) for n, (at, size) in enumerate([(0, 10), (BLOCK - 3, 12), (2 * BLOCK, 10), (3 * BLOCK - 5, 10), (BLOCK - 1, 2)])]
    docs = [(1, " ".join(words)), (2, " ".join(words[: BLOCK + 9])), (3, " ".join(words[5 : BLOCK + 1]))]
    got = contamination_report(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert sorted((tuple(r) for r in got.collect()), key=str) == brute_force(docs, items)
