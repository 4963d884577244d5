"""Fingerprints: neighbours and edits against plain Python, and located changes."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import functions as F

from txrisk.llm.fingerprints import changed_paragraphs, document_fingerprints, fingerprint, fingerprint_report, likeness, with_next_document


def edits(rows):
    rows = sorted(rows, key=lambda r: (-(r[0] if r[0] is not None else -(2**63)), r[1] or ""))
    out = []
    for n, (doc_id, text) in enumerate(rows):
        text, following = text or "", rows[(n + 1) % len(rows)][1] or ""
        half = len(text) // 2
        out.append((doc_id, len(text), hashlib.sha256((text[: len(text) - half] + following[:half]).encode()).hexdigest()))
    return sorted(out, key=str)


def test_edits_across_groups_and_odd_rows(spark):
    rows = [(n * 700 - 3000, f"Text {n} é\U0001f600. " * (n % 5)) for n in range(12)] + [(5, None), (5, "Same id."), (5, "Same id."), (None, "No id."), (10**15, "Far away. Yes!")]
    got = fingerprint_report(spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, mark int")).collect()
    assert sorted(((r.doc_id, r.n_chars, r.edited_sha256) for r in got), key=str) == edits(rows)
    assert fingerprint_report(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    alone = fingerprint_report(spark.createDataFrame([(1, "abcd")], "doc_id long, text string")).first()
    assert alone.edited_sha256 == hashlib.sha256(b"abab").hexdigest()


def test_corpus(spark, small_dir):
    rows = [tuple(r) for r in spark.read.parquet(os.path.join(small_dir, "documents.parquet")).select("doc_id", "text").collect()]
    got = document_fingerprints(spark, small_dir).collect()
    assert sorted(((r.doc_id, r.n_chars, r.edited_sha256) for r in got), key=str) == edits(rows)
    marks = {}
    for r in got:
        assert 0 <= r.near_edited <= 1 and 0 <= r.near_next <= 1
        assert marks.setdefault(r.fingerprint.split("|")[0], dict(rows)[r.doc_id]) == dict(rows)[r.doc_id]
    assert sum(r.near_edited for r in got) > 3 * sum(r.near_next for r in got)


def test_changes_are_located(spark):
    lines = [f"Line {n}. It says {n * n}." for n in range(40)]
    new = [*lines[:7], "Line seven. Changed.", *lines[8:20], "Added.", *lines[20:]]
    df = spark.createDataFrame([("\n".join(lines), "\n".join(new))], "a string, b string").select(fingerprint(F.col("a")).alias("a"), fingerprint(F.col("b")).alias("b"))
    row = df.select(changed_paragraphs(F.col("b"), F.col("a")).alias("new"), changed_paragraphs(F.col("a"), F.col("b")).alias("old"), likeness(F.col("a"), F.col("b")).alias("near")).first()
    assert row.new == [7, 20] and row.old == [7] and 0.9 < row.near < 1


def test_long_sentences_keep_leaves_of_unchanged_parts(spark):
    words = " ".join(f"word{n * n}" for n in range(200))
    script = "".join(chr(0x4E00 + n * n % 5000) for n in range(400))
    pairs = [(x, x[: len(x) // 2] + "new" + x[len(x) // 2 :]) for x in (words, script, "same " * 400)]
    marks = spark.createDataFrame(pairs, "a string, b string").select(fingerprint(F.col("a")).alias("a"), fingerprint(F.col("b")).alias("b"))
    assert all(0.5 < r.near < 1 for r in marks.select(likeness(F.col("a"), F.col("b")).alias("near")).collect())


def test_roots_differ_where_short_leaves_agree(spark):
    texts = spark.range(400_000).select(F.concat(F.lit("Text"), F.col("id").cast("string")).alias("text"))
    alike = texts.groupBy(F.xxhash64("text").bitwiseAND(2**32 - 1).alias("leaf")).agg(F.min("text").alias("a"), F.max("text").alias("b")).where("a != b")
    rows = alike.select(fingerprint(F.col("a")).alias("a"), fingerprint(F.col("b")).alias("b")).collect()
    assert rows
    for r in rows:
        (root, leaves), (other_root, other_leaves) = r.a.split("|"), r.b.split("|")
        assert root != other_root and leaves.strip(",;") == other_leaves.strip(",;")


def test_next_documents_of_sparse_ids(spark):
    ids = [7**n for n in range(20)] + [-5, 0, 2**62]
    docs = spark.createDataFrame([(i, f"text {i}") for i in ids], "doc_id long, text string")
    down = sorted(ids, reverse=True)
    assert {r.doc_id: r.next_text for r in with_next_document(docs).collect()} == {i: f"text {j}" for i, j in zip(down, down[1:] + down[:1])}
    assert with_next_document(docs.limit(0)).count() == 0
