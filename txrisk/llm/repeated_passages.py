"""Removal of long passages that repeat anywhere in the corpus.

A window is 35 neighbouring words.  Windows are told apart exactly, but not
one by one: neighbouring windows that share their minimiser, the smallest hash
among their runs of eight words, travel together as one packed string to the
minimiser's bucket.  Equal windows have equal minimisers, so each bucket can
sort its windows and count them for itself.

Four things keep this small.  Only windows whose minimiser occurs twice in
the corpus travel at all.  Identical packed strings, as from many copies of a
page, are added up before and after the shuffle.  A minimiser that takes over a
thousandth of all occurrences, such as a common line between different
neighbours, yields to the next smallest one of each window.  And a bucket that
still holds over a megabyte of different strings is never gathered: its windows
are counted one by one, each dealt out by its own digest.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk.llm.tables import free_name, keep, read_documents
from txrisk.llm.words import flat_text, hash_windows, hash_words, small_batches, split_words

WINDOW = 35
SEED_WORDS = 8
HOT_SHARE = 1000
CHUNK_BYTES = 8_000_000
BUCKET_BYTES = 1_000_000
_LAST = np.uint64(1 << 63)


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest of every ``width`` neighbours, in a logarithmic number of passes."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:]) if len(values) > step else values[:0]
        covered += step
    return values


def _seeds(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of eight words, and where each document's words begin."""
    words = split_words(data, offsets)
    return hash_windows(hash_words(words), SEED_WORDS) >> np.uint64(1), words.first


def _pack(values: list[np.ndarray], kind: pa.DataType) -> pa.Array:
    ends = np.cumsum([0] + [len(v) for v in values], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([*values, np.zeros(0, np.int64)]).astype(np.int64), kind))


def _summaries(window: int):
    """Per document: its words' count and digest, and its minimisers with their occurrences."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            texts = batch.column("text")
            seeds, first = _seeds(*flat_text(texts))
            smallest = _sliding_min(seeds, window - SEED_WORDS + 1)
            values, times, digests = [], [], []
            for text, begin, end in zip(texts, first[:-1].tolist(), first[1:].tolist()):
                digests.append(hashlib.sha256(b" ".join((text.as_py() or "").encode().split())).hexdigest())
                own = np.unique(smallest[begin : max(begin, end - window + 1)])
                around = seeds[begin : end - SEED_WORDS + 1] if len(own) else seeds[:0]
                value, n = np.unique(around[np.isin(around, own)], return_counts=True)
                values.append(value.view(np.int64))
                times.append(n)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text_key"), pa.array(np.diff(first)), pa.array(digests, pa.string()), _pack(values, pa.int64()), _pack(times, pa.int64())],
                ["doc_id", "text_key", "n_words", "words_sha256", "seeds", "times"],
            )

    return run


def _packed_strings(window: int, hot: list[int]):
    """Runs of neighbouring windows that share a minimiser and may repeat."""
    hot_seeds = np.array(sorted(hot), np.uint64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, packed, ids, owners, begins = [], [], [], [], []
            for row in range(batch.num_rows):
                words = (batch.column("text")[row].as_py()).encode().split()
                line = b" ".join(words)
                seeds, _ = _seeds(np.frombuffer(line, np.uint8), np.array([0, len(line)]))
                width = window - SEED_WORDS + 1
                repeated = np.isin(_sliding_min(seeds, width), batch.column("seeds")[row].values.to_numpy().view(np.uint64))
                cool = np.where(np.isin(seeds, hot_seeds), seeds | _LAST, seeds) if len(hot_seeds) else seeds
                key = _sliding_min(cool, width)
                change = np.flatnonzero(np.concatenate([[True], (key[1:] != key[:-1]) | (repeated[1:] != repeated[:-1])]))
                stop = np.append(change[1:], len(key))
                at = np.concatenate([[0], np.cumsum([len(w) + 1 for w in words])])
                for a, b in zip(change[repeated[change]].tolist(), stop[repeated[change]].tolist()):
                    text = line[at[a] : at[b + window - 1] - 1]
                    keys.append(key[a])
                    packed.append(text)
                    ids.append(hashlib.blake2b(text, digest_size=16).digest())
                    owners.append(batch.column("text_key")[row].as_py())
                    begins.append(a)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.array(keys, np.uint64).view(np.int64)), pa.array(ids, pa.binary()), pa.array(packed, pa.binary()), pa.array(owners, pa.binary()), pa.array(begins, pa.int32())],
                ["seed", "packed_id", "packed", "text_key", "begin"],
            )

    return run


def _equal_windows(words: pa.Array, window: int) -> np.ndarray:
    """A number for each window start: equal exactly where the word sequences are equal."""
    rank = words.dictionary_encode().indices.to_numpy().astype(np.int64)
    covered = 1
    while covered < window:
        step = min(covered, window - covered)
        pairs = rank[:-step] * (len(words) + 1) + rank[step:]
        rank = np.unique(pairs, return_inverse=True)[1]
        covered += step
    return rank


def _repeats_in(packed: pa.Array, uses: np.ndarray, window: int) -> tuple[np.ndarray, pa.Array, pa.Array]:
    """Rows with repeated windows, and the first and end words of each stretch of them."""
    data, offsets = flat_text(packed)
    words = split_words(data, offsets)
    bounds = np.concatenate([[0], np.cumsum(words.ends - words.starts)])
    flat = pa.Array.from_buffers(pa.large_binary(), len(words.starts), [None, pa.py_buffer(bounds), pa.py_buffer(data[data != 32])])
    rank = _equal_windows(flat, window)
    owner = np.repeat(np.arange(len(packed)), words.counts)[: len(rank)]
    inside = np.arange(len(rank)) + window <= words.first[owner + 1]
    total = np.bincount(rank[inside], weights=uses[owner[inside]], minlength=len(rank))
    # The last windows of a string reach into the next one and never count, so stretches end with their string.
    edges = np.diff(np.concatenate([[False], inside & (total[rank] > 1), [False]]).astype(np.int8))
    begins, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1) + window - 1
    rows, at = np.unique(owner[begins], return_index=True)
    lists = pa.array(np.append(at, len(begins)).astype(np.int32))
    shift = words.first[owner[begins]]
    return rows, pa.ListArray.from_arrays(lists, pa.array(begins - shift)), pa.ListArray.from_arrays(lists, pa.array(ends - shift))


def _count_windows(window: int):
    """Counts the windows of whole buckets, which arrive one after another."""

    def settle(parts: list[pa.Table]) -> Iterator[pa.RecordBatch]:
        table = pa.concat_tables(parts).combine_chunks()
        if not len(table):
            return
        column = lambda name: table.column(name).chunk(0)
        rows, froms, tos = _repeats_in(column("packed"), column("uses").to_numpy(), window)
        yield pa.RecordBatch.from_arrays([column("packed_id").take(pa.array(rows)), froms, tos], ["packed_id", "froms", "tos"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.Table] = []
        size = 0
        for batch in batches:
            table = pa.Table.from_batches([batch])
            size += table.nbytes
            seeds = batch.column("seed").to_numpy()
            if size > CHUNK_BYTES and len(seeds) and (waiting or seeds[0] != seeds[-1]):
                cut = int(np.searchsorted(seeds, seeds[-1])) if seeds[0] != seeds[-1] else 0
                previous = waiting[-1].column("seed")[-1].as_py() if waiting else None
                if cut or previous != seeds[0]:
                    yield from settle([*waiting, table.slice(0, cut)])
                    waiting, table = [], table.slice(cut)
                    size = table.nbytes
            if len(table):
                waiting.append(table)
        if waiting:
            yield from settle(waiting)

    return run


def _single_windows(window: int):
    """Digest and first word of every window in each packed string."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "packed", 500_000):
            digests, begins, counts = [], [], []
            for text in batch.column("packed"):
                line = text.as_py()
                words = split_words(*flat_text(pa.array([line], pa.binary())))
                starts, ends = words.starts[: len(words.starts) - window + 1].tolist(), words.ends[window - 1 :].tolist()
                digests += [hashlib.blake2b(line[a:b], digest_size=16).digest() for a, b in zip(starts, ends)]
                begins.append(np.arange(len(ends)))
                counts.append(len(ends))
            rows = pa.array(np.repeat(np.arange(len(counts)), counts))
            yield pa.RecordBatch.from_arrays(
                [batch.column("packed_id").take(rows), batch.column("uses").take(rows), pa.array(digests, pa.binary()), pa.array(np.concatenate([*begins, np.zeros(0, np.int64)]).astype(np.int64))],
                ["packed_id", "uses", "window_id", "begin"],
            )

    return run


def _repeats(strings: DataFrame, window: int) -> DataFrame:
    """The stretches of repeated windows in each packed string that has any."""
    sizes = strings.select("seed", "packed_id", F.length("packed").alias("size")).distinct().groupBy("seed").agg(F.sum("size").alias("size"))
    large = keep(sizes.where(F.col("size") > BUCKET_BYTES).select("seed"), "large-buckets")
    whole, split = (
        strings.join(large, "seed", how).groupBy("seed", "packed_id", "packed").agg(F.count("*").alias("uses")) for how in ("left_anti", "left_semi")
    )
    gathered = whole.repartition("seed").sortWithinPartitions("seed").mapInArrow(_count_windows(window), "packed_id binary, froms array<long>, tos array<long>")
    windows = keep(
        split.select("packed_id", "packed", "uses").mapInArrow(_single_windows(window), "packed_id binary, uses long, window_id binary, begin long"), "single-windows"
    )
    repeated = windows.groupBy("window_id").agg(F.sum("uses").alias("total")).where("total > 1").select("window_id")
    froms = F.collect_list("begin")  # at most the words of one text
    single = windows.join(repeated, "window_id").groupBy("packed_id").agg(froms.alias("froms"))
    return gathered.union(single.select("packed_id", "froms", F.transform("froms", lambda a: a + window).alias("tos")))


def _remaining_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        removed, kept = [], []
        for row in range(batch.num_rows):
            words = batch.column("text")[row].as_py().encode().split()
            left = np.ones(len(words), bool)
            for stretch in batch.column("stretches")[row].as_py():
                for a, b in zip(stretch["froms"], stretch["tos"]):
                    left[stretch["begin"] + a : stretch["begin"] + b] = False
            removed.append(int(len(words) - left.sum()))
            kept.append(b" ".join(compress(words, left.tolist())).decode())
        yield pa.RecordBatch.from_arrays([batch.column("text_key"), pa.array(removed, pa.int64()), pa.array(kept, pa.string())], ["text_key", "n_removed", "kept_text"])


def _with_key(docs: DataFrame) -> DataFrame:
    return docs.withColumn("text_key", F.unhex(F.sha2(F.col("text").cast("string"), 256)))


def _find(docs: DataFrame, window: int) -> tuple[DataFrame, DataFrame]:
    """Summaries of all documents, and the remaining words of the texts with repeated passages."""
    rows = _with_key(docs.select("doc_id", F.col("text").cast("string").alias("text")))
    id_type = docs.schema["doc_id"].dataType.simpleString()
    summaries = keep(
        rows.mapInArrow(_summaries(window), f"doc_id {id_type}, text_key binary, n_words long, words_sha256 string, seeds array<long>, times array<long>"),
        "passage-summaries",
    )
    seeds = summaries.select("text_key", F.explode(F.arrays_zip("seeds", "times")).alias("s")).select("text_key", F.col("s.seeds").alias("seed"), F.col("s.times").alias("times"))
    uses = keep(seeds.groupBy("seed").agg(F.sum("times").alias("uses")).where("uses > 1"), "repeated-seeds")
    total = uses.agg(F.sum("uses")).first()[0] or 0
    hot = [r.seed for r in uses.where(F.col("uses") > max(2, total / HOT_SHARE)).select("seed").collect()]  # fewer than HOT_SHARE
    wanted = seeds.join(uses, "seed").select("text_key", "seed").distinct().groupBy("text_key").agg(F.collect_list("seed").alias("seeds"))

    suspects = keep(rows.join(wanted, "text_key").select("text_key", "text", "seeds"), "suspect-texts")
    strings = keep(
        suspects.mapInArrow(_packed_strings(window, hot), "seed long, packed_id binary, packed binary, text_key binary, begin int"), "packed-windows"
    )
    stretches = (
        strings.select("packed_id", "text_key", "begin").distinct().join(_repeats(strings, window), "packed_id")
        .groupBy("text_key").agg(F.collect_list(F.struct("begin", "froms", "tos")).alias("stretches"))
    )
    texts = suspects.select("text_key", "text").dropDuplicates(["text_key"])
    return summaries, texts.join(stretches, "text_key").mapInArrow(_remaining_words, "text_key binary, n_removed long, kept_text string")


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """``docs`` with every word of a repeated window of ``window`` words taken out of ``text``.

    A window counts as repeated when the same words in the same order also
    start anywhere else, in the same document or another.  Only texts that
    lose words change: their remaining words are joined by single spaces.
    Texts with fewer words than a window, blank texts and nulls stay as they
    are; rows that are equal or share an id are judged one by one.
    """
    _, remaining = _find(docs, window)
    key, kept = free_name(docs, "text_key"), free_name(docs, "kept_text")
    left = remaining.select(F.col("text_key").alias(key), F.col("kept_text").alias(kept))
    keyed = docs.withColumn(key, F.unhex(F.sha2(F.col("text").cast("string"), 256)))
    return keyed.join(left, key, "left").withColumn("text", F.coalesce(kept, "text")).select(*docs.columns)


def repeated_passage_report(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Per document: ``n_words``, ``n_removed`` and the digest of the words that stay."""
    summaries, remaining = _find(docs, window)
    changed = remaining.select("text_key", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
    return summaries.select("doc_id", "text_key", "n_words", "words_sha256").join(changed, "text_key", "left").select(
        "doc_id", "n_words", F.coalesce("n_removed", F.lit(0)).cast("long").alias("n_removed"), F.coalesce("kept_sha256", "words_sha256").alias("kept_sha256")
    )


def repeated_passages_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """What every document keeps once passages that repeat across the corpus are removed."""
    return repeated_passage_report(read_documents(spark, folder))
