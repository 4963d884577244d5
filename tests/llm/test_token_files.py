"""Token files: exact round trips and codes as short as Huffman's."""

from __future__ import annotations

import heapq
import os
import zlib

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from txrisk.llm.token_files import Codebook, code_lengths, read_token_files, write_token_files


def _huffman_bits(counts):
    heap, bits = list(map(int, counts)), 0
    heapq.heapify(heap)
    while len(heap) > 1:
        both = heapq.heappop(heap) + heapq.heappop(heap)
        bits += both
        heapq.heappush(heap, both)
    return bits


def test_code_lengths():
    rng = np.random.default_rng(4)
    flat = rng.integers(1, 1000, 300)
    assert (flat * code_lengths(flat)).sum() == _huffman_bits(flat)
    steep = np.array([2**n for n in range(40)])
    assert code_lengths(steep).max() == 16 and (0.5 ** code_lengths(steep)).sum() <= 1
    assert code_lengths(np.array([5])).tolist() == [1] and len(code_lengths(np.array([], int))) == 0


def test_blocks_decode_independently():
    rng = np.random.default_rng(2)
    ids = np.minimum(rng.zipf(1.3, 5000), 3000).astype(np.uint32)
    kinds, uses = np.unique(ids, return_counts=True)
    book = Codebook(kinds.astype(np.int64), code_lengths(uses))
    at = np.array([0, 1, 1, 700, 5000])
    data, bounds, within = book.encode(ids, at)
    for n in range(4):
        for k in range(at[n], at[n + 1], 97):
            got = book.decode(data, np.array([8 * bounds[n] + within[k]]), np.array([min(50, at[n + 1] - k)]))
            assert got.tolist() == ids[k : min(k + 50, at[n + 1])].tolist()


def test_vocabularies_of_any_size():
    ids = np.random.default_rng(1).permutation(np.arange(70_000, dtype=np.uint32))
    book = Codebook(np.arange(70_000), code_lengths(np.where(np.arange(70_000) < 9, 10**7, 1)))
    data, bounds, _ = book.encode(ids, np.array([0, 30_001, 70_000]))
    assert np.array_equal(book.decode(data, 8 * bounds[:-1], np.array([30_001, 39_999])), ids)


def test_round_trip(spark, small_dir, tmp_path):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    odd = spark.createDataFrame([(-5, None), (10**12, ""), (7, "twice"), (7, "twice"), (None, "no id")], "doc_id long, text string")
    docs = spark.read.parquet(os.path.join(small_dir, "documents.parquet")).select("doc_id", "text").union(odd).repartition(5)
    write_token_files(docs, f"{tmp_path}/t", path)
    tokenizer, want, start = Tokenizer.from_file(path), [], 0
    for r in docs.orderBy(F.col("doc_id").asc_nulls_first(), "text").collect():
        ids = [*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 2]
        want.append((r.doc_id, start, ids))
        start += len(ids)
    got = sorted(read_token_files(spark, f"{tmp_path}/t").collect(), key=lambda r: r.start)
    # Two texts may share an id; their order among themselves is free.
    assert [(r.doc_id, len(r.ids)) for r in got if r.doc_id != 7] == [(d, len(i)) for d, _, i in want if d != 7]
    assert [r.start for r in got] == np.cumsum([0] + [r.n_tokens for r in got[:-1]]).tolist()
    assert sorted((str(r.doc_id), r.ids) for r in got) == sorted((str(d), i) for d, _, i in want)
    digests = {(r.start, r.ids_crc32) for r in read_token_files(spark, f"{tmp_path}/t", digest_only=True).collect()}
    assert digests == {(r.start, zlib.crc32(np.array(r.ids, "<u4").tobytes())) for r in got}


def test_empty_table(spark, tmp_path):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    write_token_files(spark.createDataFrame([], "doc_id long, text string"), f"{tmp_path}/t", path)
    assert read_token_files(spark, f"{tmp_path}/t").count() == 0
