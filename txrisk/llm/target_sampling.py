"""Drawing the documents that look most like a target text collection.

Documents and target texts are counted as hashed runs of one to three words.  A
bucket that is commoner in the target than in the corpus gains a document
weight, and one that is rarer costs it.  Noise of fixed seed added to the
weights turns the highest scores into a draw without replacement in which each
document's chance follows its weight.

The checksums that hash the features are taken for thousands at once: distinct
features of one length form the rows of a matrix of bytes, and each column
updates all of their checksums.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk.functions.ranking import rank_rows
from txrisk.llm.tables import free_name, keep, read_benchmark, read_documents
from txrisk.llm.words import LOWER_ASCII, flat_text, small_batches, split_words

BUCKETS = 10_000
LONGEST_RUN = 3
DRAWN_PERCENT = 5
LEAST_WORDS = 20
SEED = 42
#: Longer features are few, and a matrix for each of their lengths would hold a row or two.
_LONGEST_IN_MATRIX = 96
#: Bytes by what they are in a word: themselves (A-Z in lower case), or a separator.
_WORD_BYTE = np.where((LOWER_ASCII >= 48) & (LOWER_ASCII < 58) | (LOWER_ASCII >= 97) & (LOWER_ASCII < 123) | (LOWER_ASCII > 127), LOWER_ASCII, 32).astype(np.uint8)


def _crc_table() -> np.ndarray:
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, table >> 1 ^ 0xEDB88320, table >> 1).astype(np.uint32)
    return table


_CRC = _crc_table()


def checksums(rows: np.ndarray) -> np.ndarray:
    """CRC-32 of every row of a matrix of bytes."""
    crc = np.full(len(rows), 0xFFFFFFFF, np.uint32)
    for column in np.ascontiguousarray(rows.T):
        crc = _CRC[(crc ^ column) & 0xFF] ^ crc >> 8
    return ~crc


def feature_buckets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Buckets of all features, how many features each text has, and how many words."""
    data, offsets = flat_text(texts)
    words = split_words(_WORD_BYTE[data], offsets)
    # One separator stays after each word, so that neighbouring words are joined by one space.
    inside = words.data != 32
    stays = inside.copy()
    stays[1:] |= inside[:-1]
    place = np.cumsum(stays) - 1
    line = words.data[stays]
    starts, ends = place[words.starts], place[words.ends - 1] + 1
    text_of_word = np.repeat(np.arange(len(texts)), words.counts)
    begins, lengths, owners = [], [], []
    for n in range(min(LONGEST_RUN, len(starts))):
        together = text_of_word[: len(starts) - n] == text_of_word[n:]
        begins.append(starts[: len(starts) - n][together])
        lengths.append(ends[n:][together] - begins[-1])
        owners.append(text_of_word[n:][together])
    if not begins:
        return np.zeros(0, np.int64), np.zeros(len(texts), np.int64), words.counts
    begin, length, owner = (np.concatenate(x) for x in (begins, lengths, owners))
    by_owner = np.argsort(owner, kind="stable")
    begin, length = begin[by_owner], length[by_owner]
    buckets = np.empty(len(begin), np.int64)
    size_class = np.minimum(length, _LONGEST_IN_MATRIX + 1).astype(np.uint8)
    by_length = np.argsort(size_class, kind="stable")
    bounds = np.searchsorted(size_class[by_length], np.arange(1, _LONGEST_IN_MATRIX + 2))
    for size, (a, b) in enumerate(zip(bounds, bounds[1:]), 1):
        if b > a:
            own = by_length[a:b]
            rows = line[begin[own][:, None] + np.arange(size)]
            coded = pa.FixedSizeBinaryArray.from_buffers(pa.binary(size), b - a, [None, pa.py_buffer(rows)]).dictionary_encode()
            distinct = np.frombuffer(coded.dictionary.buffers()[1], np.uint8)[: size * len(coded.dictionary)].reshape(-1, size)
            buckets[own] = (checksums(distinct) % BUCKETS)[coded.indices.to_numpy()]
    raw = memoryview(line)
    for own in by_length[bounds[-1] :].tolist():
        buckets[own] = zlib.crc32(raw[begin[own] : begin[own] + length[own]]) % BUCKETS
    return buckets, np.bincount(owner, minlength=len(texts)), words.counts


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(BUCKETS, np.int64)
    for batch in small_batches(batches):
        total += np.bincount(feature_buckets(batch.column("text"))[0], minlength=BUCKETS)
    found = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], ["bucket", "uses"])


def bucket_counts(texts: DataFrame) -> np.ndarray:
    """How often each bucket occurs in all of ``text``."""
    counts = texts.select(F.col("text").cast("string").alias("text")).mapInArrow(_count, "bucket long, uses long").groupBy("bucket").agg(F.sum("uses").alias("uses"))
    out = np.zeros(BUCKETS, np.int64)
    for r in counts.collect():  # at most one row per bucket
        out[r.bucket] = r.uses
    return out


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """What an occurrence adds to a document's weight, in thousandths, by bucket."""
    s_all, t_all = float(corpus.sum() + BUCKETS), float(target.sum() + BUCKETS)
    return np.array([math.floor(1000 * math.log((t + 1) * s_all / ((s + 1) * t_all))) for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def weigh_documents(docs: DataFrame, gains: np.ndarray) -> DataFrame:
    """``doc_id, n_words, n_features, weight`` of every document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            buckets, counts, n_words = feature_buckets(batch.column("text"))
            sums = np.concatenate([[0], np.cumsum(gains[buckets])])
            ends = np.concatenate([[0], np.cumsum(counts)])
            columns = [pa.array(x.astype(np.int64)) for x in (n_words, counts, np.diff(sums[ends]))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], ["doc_id", "n_words", "n_features", "weight"])

    rows = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_words long, n_features long, weight long")


def score_documents(docs: DataFrame, target: DataFrame, percent: int = DRAWN_PERCENT, least_words: int = LEAST_WORDS, seed: int = SEED) -> DataFrame:
    """``doc_id, n_features, weight, score, rank`` of every document.

    ``rank`` counts from 1 through the drawn documents: of those with at least
    ``least_words`` words, ``percent`` in a hundred with the highest scores,
    the smaller id first on a tie.  All others have none.  Null and blank texts
    have no features and weight 0; a null id draws noise like an empty one.
    Rows that are equal or share an id are scored one by one.
    """
    weighed = weigh_documents(docs, bucket_gains(bucket_counts(docs), bucket_counts(target)))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    chance = (F.conv(F.left(digest, F.lit(8)), 16, 10).cast("double") + 0.5) / 4294967296.0
    noise = F.floor(-1000 * F.log(-F.log(chance)))
    scored = keep(weighed.withColumn("score", (F.col("weight") + noise).cast("long")), "document-scores")
    enough = scored.where(F.col("n_words") >= least_words)
    drawn = enough.count() * percent // 100
    ranked = rank_rows(enough.withColumn("order", -F.col("score")), ["order", "doc_id"], rank_col="place")
    rank = F.when(F.col("place") < drawn, F.col("place") + 1).cast("long").alias("rank")
    columns = ["doc_id", "n_features", "weight", "score"]
    return ranked.select(*columns, rank).unionByName(scored.where(F.col("n_words") < least_words).select(*columns, F.lit(None).cast("long").alias("rank")))


def draw_documents(docs: DataFrame, target: DataFrame, percent: int = DRAWN_PERCENT, least_words: int = LEAST_WORDS, seed: int = SEED) -> DataFrame:
    """``docs`` cut down to those drawn; rows without an id are never drawn."""
    name = free_name(docs, "drawn_id")
    drawn = score_documents(docs, target, percent, least_words, seed).where("rank is not null").select(F.col("doc_id").alias(name)).distinct()
    return docs.join(drawn, docs["doc_id"] == drawn[name], "left_semi")


def documents_like_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of all documents by their likeness to the benchmark, and which of them are drawn."""
    return score_documents(read_documents(spark, folder), read_benchmark(spark, folder))
