"""Spelling variants against a comparison of every word with every other, over made-up words."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from txrisk.llm import spelling_variants as variants


def one_letter_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    if len(a) > len(b):
        a, b = b, a
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def plain_variants(texts):
    lower = lambda run: re.sub("[A-Z]", lambda m: m[0].lower(), run)
    counts = Counter(lower(run) for text in texts for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""))
    counts = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    near = {w: [v for v in counts if one_letter_apart(w, v)] for w in counts}
    best = {w: min(vs, key=lambda v: (-counts[v], v)) for w, vs in near.items() if vs}
    form = {w: v for w, v in best.items() if counts[v] >= 2 * counts[w]}
    rows = set()
    for word, n in counts.items():
        root = word
        while root in form:
            root = form[root]
        rows.add((word, form.get(word), root, n, len(near[word]), counts.get(form.get(word))))
    return rows


def made_up_texts():
    rng = random.Random(12)
    base = ["".join(rng.choice("abcdeéÉstz") for _ in range(rng.randrange(4, 9))) for _ in range(60)]
    base += ["a" * 5, "a" * 6, "a" * 7, "abab" * 700, "abab" * 700 + "a", "ababa", "babab", "Straße", "straÿe"]
    words = []
    for n, word in enumerate(base):
        words += [word] * rng.choice([1, 3, 7, 20])
        for _ in range(6):
            at = rng.randrange(len(word))
            words += [word[:at] + rng.choice(["", "x", "É", word[at] + "b"]) + word[at + 1 :]] * rng.choice([1, 3, 4])
    rng.shuffle(words)
    return [None, "", "12 - 34"] + [rng.choice([" ", "-", "1"]).join(words[n : n + 50]) for n in range(0, len(words), 50)]


@pytest.mark.parametrize("together", [variants.WORDS_TOGETHER, 10])
def test_equals_comparing_all_words(spark, monkeypatch, together):
    monkeypatch.setattr(variants, "WORDS_TOGETHER", together)
    texts = made_up_texts()
    docs = spark.createDataFrame([(t, "x") for t in texts], "text string, word string")
    found = variants.spelling_variants(docs)
    rows = found.collect()
    assert found.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    assert len(rows) == len(set(rows)) and {tuple(r) for r in rows} == plain_variants(texts)


def test_no_words(spark):
    assert variants.spelling_variants(spark.createDataFrame([(None,), ("a bc",)], "text string")).count() == 0
