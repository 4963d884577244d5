"""Licence scans against a plain Dice coefficient over every run of words and template."""

from __future__ import annotations

import os
import re

from txrisk.llm.license_scan import TEMPLATES, document_licenses, license_report


def _bigrams(text):
    words = [w for w in re.split(r"[\W_]+", text.lower().replace("licence", "license")) if w]
    return {" ".join(words[i : i + 2]) + ("" if i + 1 < len(words) else " ") for i in range(len(words))}


def _dice(a, b):
    return 2 * len(a & b) / (len(a) + len(b))


def brute_force(text, threshold=0.9):
    words = [w for w in re.split(r"[\W_]+", (text or "").lower().replace("licence", "license")) if w]
    found = []
    for name, wording in TEMPLATES:
        other, best = _bigrams(wording), 0
        pairs = {" ".join(p) for p in zip(words, words[1:])} | {w + " " for w in words}
        if len(other & pairs) < threshold / (2 - threshold) * len(other) - 1e-9:
            continue
        for i in range(len(words)):
            run = set()
            for j in range(i, len(words)):
                best = max(best, _dice(run | {words[j] + " "}, other))
                run.add(" ".join(words[j : j + 2]))
                if len(run) > 2 * len(other):
                    break
        if best >= threshold:
            found.append((name, other, best))
    kept = {n for n, o, s in found if not any(t > s and _dice(o, p) >= threshold for _, p, t in found)}
    return sorted(kept), max((s for _, _, s in found), default=0.0)


def test_odd_rows(spark):
    mit = TEMPLATES[4][1]
    texts = [None, "", "\n\n", "MIT", "code\nreleased UNDER the *MIT* licence\nmore", mit.replace(". ", ".\n"), mit[40:], "x " * 20000, "Licensed under CC BY-NC 4.0.\nLicensed under CC BY 4.0.", "Licensed under CC"]
    docs = spark.createDataFrame([(n % 8, t, 0) for n, t in enumerate(texts)] * 2, "doc_id long, text string, score int")
    got = license_report(docs).collect()
    assert sorted((r.doc_id, str(r.licenses), round(r.score, 9)) for r in got) == sorted(
        (n % 8, str(a), round(b, 9)) for n, t in enumerate(texts) for a, b in [brute_force(t)] * 2
    )
    assert license_report(docs.limit(0)).count() == 0


def test_notices_inside_longer_texts(spark):
    apache = """# Copyright
# Licensed under the Apache License, Version 2.0 (the "License");
# you may not use this file except in compliance with the License.
# You may obtain a copy of the License at"""
    mpl = "/* This Source Code Form is subject to the terms of the Mozilla Public\n * License, v. 2.0. If a copy of the MPL was not distributed with this\n * file, You can obtain one. */"
    gpl = TEMPLATES[9][1].replace("GNU ", "GNU\n")
    texts = {
        apache: ["Apache-2.0"], mpl: ["MPL-2.0"], "Licensed under the MIT License. See LICENSE for details.": ["MIT"], f"Some code. {gpl} More code.": ["GPL-2.0-or-later"],
        "Released under the MIT License. " * 400: ["MIT"], "This work is licensed under the GNU General Public License, version 4.": [], "The licence of the MIT is under review.": [],
    }
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r for r in license_report(docs).collect()}
    assert [got[n].licenses for n in range(len(texts))] == list(texts.values())
    assert [(r.licenses, round(r.score, 9)) for r in got.values()] == [(a, round(b, 9)) for n in got for a, b in [brute_force(list(texts)[n])]]


def test_corpus(spark, small_dir):
    truth = {r.doc_id: brute_force(r.text) for r in spark.read.parquet(os.path.join(small_dir, "documents.parquet")).select("doc_id", "text").collect()}
    got = {r.doc_id: (r.licenses, r.score) for r in document_licenses(spark, small_dir).collect()}
    assert got == truth and any(a for a, _ in truth.values())
