"""Secret scans against Python's own regular expressions.  All secrets here are made up for the test."""

from __future__ import annotations

import hashlib
import os
import re

from txrisk.llm.secret_scan import address, findings_by_path, scan_new_blobs, secrets_in_documents

ASSIGN = re.compile(r"""((?:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
SCHEMA = "doc_id long, text string, spans string"


def expected(text):
    text = text or ""
    spans = [(m.start(), 0, m.end(), "assign") for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    spans += [(m.start(), 1, m.end(), "access") for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    spans += [(m.start(), 2, m.end(), "hex") for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return [f"{k}:{a}:{b}" for a, _, b, k in sorted(spans)]


ODD = [
    None, "", "token=token:abcdefg", 'API_KEY" = "abc.def-1" apikey:x', "é\U0001f600 passwd: hunter2x", "AKIA" + "A" * 16 + "AKIA" + "B" * 16,
    "0123456789abcdef01234567", "secret=0123456789abcdef0123456789 AKIAshort", "token\n=abcdefgh", "AKIA" + "Z" * 15, "toKen='abcdef' " * 300, "a" * 23 + "g" + "a" * 24,
]


def test_spans_of_odd_texts(spark):
    docs = address(spark.createDataFrame([(n % 9, t, None) for n, t in enumerate(ODD)], SCHEMA))
    got = findings_by_path(docs.drop("spans"), scan_new_blobs(docs), "text").collect()
    assert {r.text: [f"{s.kind}:{s.start}:{s.end}" for s in r.spans] for r in got} == {t or "": expected(t) for t in ODD}
    assert len(got) == len(ODD) and scan_new_blobs(docs.limit(0)).count() == 0


def test_only_unseen_pairs_are_scanned(spark):
    first = address(spark.createDataFrame([(1, "old", None), (2, "old", None), (3, "token=abcdefgh", None)], SCHEMA))
    ledger = scan_new_blobs(first)
    assert ledger.count() == 2
    more = address(spark.createDataFrame([(4, "old", None), (5, "new", None)], SCHEMA)).union(first)
    assert scan_new_blobs(more, ledger).count() == 1
    assert scan_new_blobs(more, ledger, "next").count() == 3


def test_corpus(spark, small_dir):
    truth = {r.doc_id: expected(r.text) for r in spark.read.parquet(os.path.join(small_dir, "documents.parquet")).select("doc_id", "text").collect()}
    rows = secrets_in_documents(spark, small_dir).collect()
    assert {r.doc_id: r.spans for r in rows} == {i: ",".join(s) for i, s in truth.items()} and len(rows) == len(truth)
    for r in rows:
        assert r.base_sha256 == hashlib.sha256(r.spans.encode()).hexdigest()
        assert [r.n_assign, r.n_access, r.n_hex] == [sum(s.startswith(k) for s in truth[r.doc_id]) for k in ("assign", "access", "hex")]
