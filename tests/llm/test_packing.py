"""Packing: whole documents, gapless sequences, and few of them."""

from __future__ import annotations

import os
import random
import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from txrisk.llm.packing import pack_documents, plan_sequences


def _sequences(plan):
    found = defaultdict(list)
    for length, low, high, each, first, place in plan:
        for n in range(high - low):
            found[first + n // each].append((place + n % each * length, length))
    return found


def test_plan_is_gapless_and_near_the_lower_bound():
    rng = random.Random(1)
    for trial in range(60):
        capacity = rng.choice([10, 64, 4096])
        counts = {rng.randrange(1, capacity + 1): rng.randrange(1, 60) for _ in range(rng.choice([1, 5, 80]))}
        sequences = _sequences(plan_sequences(counts, capacity))
        placed = defaultdict(int)
        for pieces in sequences.values():
            at = 0
            for place, length in sorted(pieces):
                assert place == at
                at += length
                placed[length] += 1
            assert at <= capacity
        assert dict(placed) == counts
        total = sum(n * c for n, c in counts.items())
        halves = sum(c for n, c in counts.items() if 2 * n > capacity)
        assert len(sequences) <= 1.25 * max(-(-total // capacity), halves) + 1


def test_pieces_carry_the_documents_ids(spark, small_dir):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rows = [(1, "a b c", None), (2, None, "x"), (3, "", "x"), (4, "many words " * 90, "x"), (4, "many words " * 90, "x"), (None, "no id", "x")]
    rows += [(10 + n, "one two " * n, "x") for n in range(30)]
    out = pack_documents(spark.createDataFrame(rows, "doc_id long, text string, length string").repartition(3), path, capacity=50).collect()
    tokenizer = Tokenizer.from_file(path)
    want = []
    for doc_id, text, _ in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        want += [(doc_id, n // 50, n, len(ids[n : n + 50]), zlib.crc32(np.array(ids[n : n + 50], "<u4").tobytes())) for n in range(0, len(ids), 50)]
    assert sorted((tuple(r)[:5] for r in out), key=str) == sorted(want, key=str)
    places = defaultdict(list)
    for r in out:
        places[r.sequence_id].append((r.offset, r.length))
    for pieces in places.values():
        ends = [0, *(a + n for a, n in sorted(pieces))]
        assert ends[:-1] == [a for a, _ in sorted(pieces)] and ends[-1] <= 50
    assert pack_documents(spark.createDataFrame([], "doc_id long, text string"), path).count() == 0
