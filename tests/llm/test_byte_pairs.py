"""The prefix encoder against the ``tokenizers`` library, on built texts and on the corpus."""

from __future__ import annotations

import hashlib
import os
import random

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from txrisk.llm.byte_pairs import decode_documents, encode_documents, encoded_documents, encoding_report, prefix_encoder

FILES = ["word_bpe_49k.json", "byte_bpe_50k.json"]
ODD = [None, "", "  \n", "a" * 3000, "aaaa aaa aa a", "x<|endoftext|> y<|", "don't they'll", "İstanbul ÀÉ é", "one two　three", "12.5%", "\U0001f600 中文", "same", "same"]


@pytest.mark.parametrize("name", FILES)
def test_ids_and_text_equal_the_library(name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    rng, known = random.Random(11), Tokenizer.from_file(path)
    texts = ODD + ["".join(rng.choice("aaabcdeeetthhiinngou éßя中'!,-09 \n") for _ in range(rng.randrange(60))) for _ in range(3000)]
    encoder = prefix_encoder(path)
    ids, at = encoder.encode_texts(pa.array(texts))
    decoded = encoder.decode_texts(ids, at)
    for n, text in enumerate(texts):
        expected = known.encode(text or "", add_special_tokens=False).ids
        assert ids[at[n] : at[n + 1]].tolist() == expected, text
        assert decoded[n].decode() == known.decode(expected, skip_special_tokens=False)


def test_documents(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], FILES[0])
    docs = spark.createDataFrame([(n, text, "x") for n, text in enumerate(ODD)], "doc_id long, text string, ids string")
    encoded = encode_documents(docs, path)
    known = Tokenizer.from_file(path)
    expected = {n: known.encode(text or "", add_special_tokens=False).ids for n, text in enumerate(ODD)}
    assert {r.doc_id: r.ids for r in encoded.collect()} == expected
    assert {r.doc_id: r.text for r in decode_documents(encoded, path).collect()} == {n: known.decode(ids, skip_special_tokens=False) for n, ids in expected.items()}
    assert encode_documents(docs.limit(0), path).count() == encoding_report(docs.limit(0), path).count() == 0


def test_corpus(spark, small_dir):
    known = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], FILES[0]))
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    got = {r.doc_id: tuple(r)[1:] for r in encoded_documents(spark, small_dir).collect()}
    docs = spark.read.parquet(os.path.join(small_dir, "documents.parquet")).select("doc_id", "text").collect()
    assert len(got) == len(docs)
    for doc_id, text in docs:
        ids = known.encode(text or "", add_special_tokens=False).ids
        assert got[doc_id] == (len(ids), digest(" ".join(map(str, ids))), digest(known.decode(ids, skip_special_tokens=False)))
