"""Packing tokenized documents into training sequences of a fixed length.

Pieces longer than a third of a sequence pair up, at most two to a sequence,
each with the longest partner that fits; shorter pieces then fill the smallest
gap that holds them, longest first.  Pieces of one length are alike, so the plan
needs only how many there are of each length.  It says which places the n-th
piece of a length takes, and every piece finds its own by its rank: one pass
over the corpus, one small plan, no list of documents anywhere.
"""

from __future__ import annotations

import os
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk.functions.ranking import rank_rows
from txrisk.llm.tables import keep, read_documents
from txrisk.llm.tokens import encoder
from txrisk.llm.words import small_batches

CAPACITY = 4096
END_ID = 1
PLAN_SCHEMA = "length long, rank_from long, rank_to long, per_sequence long, first_sequence long, place long"


def _pair_large(counts: dict[int, int], capacity: int) -> Iterator[tuple[list[int], int]]:
    """Greedy matching: ``(lengths, how many sequences)`` for all pieces above a third of the capacity."""
    left = {n: c for n, c in counts.items() if 3 * n > capacity}
    lengths = sorted(left)
    while lengths:
        longest = lengths[-1]
        at = bisect_left(lengths, capacity - longest + 1) - 1
        if at == len(lengths) - 1 and left[longest] == 1:
            at -= 1
        if at < 0:
            yield [longest], left.pop(longest)
            lengths.pop()
            continue
        partner = lengths[at]
        times = left[longest] // 2 if partner == longest else min(left[longest], left[partner])
        yield [longest, partner], times
        for n in (longest, partner):
            left[n] -= times
        for n in {longest, partner}:
            if not left[n]:
                del left[n]
                lengths.remove(n)


def plan_sequences(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Where the pieces of each length go, as rows of ``PLAN_SCHEMA``.

    A row places the pieces ranked from ``rank_from`` up to ``rank_to`` among
    those of its length, ``per_sequence`` side by side from ``place`` on, into
    sequences numbered from ``first_sequence``.
    """
    plan, used, gaps, sequences = [], dict.fromkeys(counts, 0), [], 0

    def put(length: int, pieces: int, each: int, first: int, place: int) -> None:
        plan.append((length, used[length], used[length] + pieces, each, first, place))
        used[length] += pieces

    for lengths, times in _pair_large(counts, capacity):
        place = 0
        for n in lengths:
            put(n, times, 1, sequences, place)
            place += n
        insort(gaps, (capacity - place, sequences, times))
        sequences += times
    for length in sorted((n for n in counts if 3 * n <= capacity), reverse=True):
        while pieces := counts[length] - used[length]:
            at = bisect_left(gaps, (length,))
            if at == len(gaps):
                opened = -(-pieces // (capacity // length))
                gaps.append((capacity, sequences, opened))
                sequences += opened
            gap, first, free = gaps.pop(at)
            each = min(gap // length, pieces)
            filled = min(free, pieces // each)
            put(length, filled * each, each, first, capacity - gap)
            insort(gaps, (gap - each * length, first, filled))
            if free > filled:
                insort(gaps, (gap, first + filled, free - filled))
    return plan


def _pieces(tokenizer: str, end_id: int, capacity: int, with_ids: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            ids, at = encoder(tokenizer).encode(batch.column("text"), end_id)
            raw = memoryview(ids.astype("<u4")).cast("B")
            size = np.diff(at)
            pieces = -(-size // capacity)
            row = np.repeat(np.arange(len(size)), pieces)
            piece = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            start = piece * capacity
            length = np.minimum(size[row] - start, capacity)
            begin = at[row] + start
            crc = [zlib.crc32(raw[4 * a : 4 * b]) for a, b in zip(begin.tolist(), (begin + length).tolist())]
            columns = [batch.column("doc_id").take(pa.array(row)), pa.array(piece.astype(np.int32)), pa.array(start), pa.array(length), pa.array(crc, pa.int64())]
            names = ["doc_id", "piece", "start", "length", "ids_crc32"]
            if with_ids:
                bounds = np.concatenate([[0], np.cumsum(length)]).astype(np.int32)
                columns.append(pa.ListArray.from_arrays(pa.array(bounds), pa.array(ids.astype(np.int32))))
                names.append("ids")
            yield pa.RecordBatch.from_arrays(columns, names)

    return run


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, end_id: int = END_ID, with_ids: bool = False) -> DataFrame:
    """One row per piece of a document: which sequence holds it, and where.

    Each text is encoded with the tokenizer file and closed by ``end_id``; a
    null text counts as empty and so is one id long.  Only documents longer
    than ``capacity`` are cut, into full pieces and a rest.  Returns doc_id,
    piece, start, length, ids_crc32 (of little-endian 32-bit ids), sequence_id
    and offset; the pieces of a sequence lie side by side from 0.  Rows that
    repeat an id are packed as documents of their own.  ``with_ids`` adds the
    ids of each piece, from which :func:`training_sequences` builds the rows to
    train on.
    """
    ids = ["ids"] if with_ids else []
    id_type = docs.schema["doc_id"].dataType.simpleString()
    pieces = keep(
        docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(
            _pieces(tokenizer, end_id, capacity, with_ids), f"doc_id {id_type}, piece int, start long, length long, ids_crc32 long{', ids array<int>' if ids else ''}"
        ),
        "token-pieces",
    )
    counts = {r.length: r["count"] for r in pieces.groupBy("length").count().collect()}  # one row per length, at most the capacity
    plan = docs.sparkSession.createDataFrame(plan_sequences(counts, capacity), PLAN_SCHEMA)
    ranked = rank_rows(pieces, ["doc_id", "piece", "ids_crc32"], ["length"], "rank")
    turn = F.col("rank") - F.col("rank_from")
    return ranked.join(F.broadcast(plan), "length").where("rank >= rank_from and rank < rank_to").select(
        "doc_id", "piece", "start", "length", "ids_crc32",
        (F.col("first_sequence") + F.floor(turn / F.col("per_sequence"))).alias("sequence_id"),
        (F.col("place") + turn % F.col("per_sequence") * F.col("length")).alias("offset"), *ids,
    )


def training_sequences(packed: DataFrame) -> DataFrame:
    """``sequence_id`` and ``ids`` of each sequence, from packed pieces with their ids."""
    pieces = F.array_sort(F.collect_list(F.struct("offset", "ids")))  # at most one id a place
    return packed.groupBy("sequence_id").agg(F.flatten(F.transform(pieces, lambda p: p["ids"])).alias("ids"))


def packed_documents(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """All documents in as few 4096-token sequences as best-fit packing finds."""
    return pack_documents(read_documents(spark, folder), tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
