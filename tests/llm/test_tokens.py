"""Piecewise encoding against the tokenizer's own result for the full text."""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from txrisk.llm.tokens import TextEncoder


@pytest.mark.parametrize("file", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_equal_to_full_encoding(small_dir, file):
    encoder = TextEncoder(os.path.join(os.environ["TOKENIZER_DIR"], file))
    texts = pq.read_table(os.path.join(small_dir, "documents.parquet"))["text"].to_pylist()[:60]
    texts += [None, "", "  \n", "it's DON'T we'll 'start x'tra a'b", "ét é, ́x 1,000.5km x-1 ≠", "İ İstanbul ΣΑΣ. Kelvin"]
    texts += ["a<|endoftext|>b <|STARTOFTEXT|> <|x", "a b c\u0085d \x00 \x1f", "你好。한글 \U0001f600x", "word " * 3000, "x" * 5000, "ﬁn ½ ²"]
    ids, at = encoder.encode(pa.array(texts), 7)
    for n, text in enumerate(texts):
        assert ids[at[n] : at[n + 1]].tolist() == [*encoder.tokenizer.encode(text or "", add_special_tokens=False).ids, 7], text
    assert len(encoder.encode(pa.array([], pa.string()), 7)[0]) == 0 and at[-1] == len(ids) and ids.dtype == np.uint32
