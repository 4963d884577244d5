"""Token-id files: canonical Huffman codes from the ids' counts over the whole corpus.

A token table is a folder with two Parquet tables:

* ``codes``: one row per id that occurs, with the length of its code.  Codes
  are canonical, so lengths alone determine them, and no code exceeds 16 bits
  (or one bit more than numbering the ids takes, if there are over 65,536).
* ``documents``: the encoded documents in ascending order of doc_id, file by
  file.  ``bits`` holds a document's codes, highest bit first; ``checkpoints``
  holds the bit offset of every 256th id, so blocks decode independently;
  ``file`` and ``start_in_file`` say how many ids of the same file come before.

Spark's own writer commits the files, so a task that is lost or runs twice
leaves no partial file behind.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txrisk.llm.tables import keep, read_documents
from txrisk.llm.tokens import encoder
from txrisk.llm.words import flat_text, small_batches
from txrisk.session import run_folder

LONGEST_CODE = 16
BLOCK_IDS = 256
END_ID = 2


def code_lengths(counts: np.ndarray, longest: int = LONGEST_CODE) -> np.ndarray:
    """Huffman code lengths of at most ``longest`` bits for positive counts (package-merge)."""
    n = len(counts)
    if n < 2:
        return np.ones(n, np.int64)
    if n > 1 << longest:
        longest = (n - 1).bit_length() + 1
    order = np.argsort(counts, kind="stable")
    leaves = counts[order].astype(np.int64)
    row, is_leaf = leaves, [np.ones(n, bool)]
    for _ in range(longest - 1):
        pairs = row[: len(row) // 2 * 2].reshape(-1, 2).sum(axis=1)
        both = np.concatenate([leaves, pairs])
        by_weight = np.argsort(both, kind="stable")
        row = both[by_weight]
        is_leaf.append(by_weight < n)
    lengths, take = np.zeros(n, np.int64), 2 * n - 2
    for leaf in reversed(is_leaf):
        chosen = int(leaf[:take].sum())
        lengths[:chosen] += 1
        take = 2 * (take - chosen)
    out = np.empty(n, np.int64)
    out[order] = lengths
    return out


class Codebook:
    """Canonical codes of token ids, with the table that decodes them."""

    def __init__(self, ids: np.ndarray, lengths: np.ndarray):
        order = np.lexsort((ids, lengths))
        ids, lengths = ids[order], lengths[order]
        self.longest = max(LONGEST_CODE, int(lengths.max(initial=0)))
        span = 1 << (self.longest - lengths)
        codes = (np.cumsum(span) - span) >> (self.longest - lengths)
        size = int(ids.max()) + 1 if len(ids) else 1
        self.code, self.length = np.zeros(size, np.int64), np.zeros(size, np.int64)
        self.code[ids], self.length[ids] = codes, lengths
        self.symbols = np.zeros(1 << self.longest, np.uint32)
        self.steps = np.ones(1 << self.longest, np.int64)
        self.symbols[: span.sum()] = np.repeat(ids, span)
        self.steps[: span.sum()] = np.repeat(lengths, span)

    def encode(self, ids: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Bits of all documents, each from a byte of its own; the bytes' bounds; every id's bit offset."""
        length = self.length[ids]
        ends = np.concatenate([[0], np.cumsum(length)])
        size = -(-np.diff(ends[at]) // 8)
        bounds = np.concatenate([[0], np.cumsum(size)])
        counts = np.diff(at)
        within = ends[:-1] - np.repeat(ends[at[:-1]], counts)
        place = within + np.repeat(8 * bounds[:-1], counts)
        reach = (self.longest + 14) // 8  # bytes that a code can touch; no two codes share a bit
        byte, window = place >> 3, self.code[ids] << (8 * reach - length - (place & 7))
        total = int(bounds[-1])
        out = np.zeros(total + reach)
        for k in range(reach):
            out += np.bincount(byte + k, weights=(window >> (8 * (reach - 1 - k))) & 255, minlength=total + reach)
        return out[:total].astype(np.uint8), bounds, within

    def decode(self, data: np.ndarray, first_bit: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Ids of many blocks, all read side by side, one id of each at a time."""
        order = np.argsort(-counts, kind="stable")
        place, counts_down = first_bit[order].copy(), counts[order]
        windows = np.ndarray((len(data) + 1,), ">u4", np.concatenate([data, np.zeros(4, np.uint8)]), strides=(1,))
        begins = (np.cumsum(counts) - counts)[order]
        out = np.empty(int(counts.sum()), np.uint32)
        for k in range(int(counts.max(initial=0))):
            live = int(np.searchsorted(-counts_down, -k, side="left"))
            now = place[:live]
            code = (windows[now >> 3].astype(np.int64) >> (32 - self.longest - (now & 7))) & ((1 << self.longest) - 1)
            out[begins[:live] + k] = self.symbols[code]
            place[:live] += self.steps[code]
        return out


def _binary(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(np.ascontiguousarray(data))])


def _tokenized(tokenizer: str, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            own = encoder(tokenizer)
            ids, at = own.encode(batch.column("text"), end_id)
            kind = np.dtype("<u2" if max(own.vocabulary_size, end_id + 1) <= 1 << 16 else "<u4")
            packed = _binary(ids.astype(kind).view(np.uint8), at * kind.itemsize)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), packed, pa.array(np.full(len(packed), kind.itemsize, np.int32))], ["doc_id", "ids", "width"])

    return run


def _ids_of(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    data, at = flat_text(batch.column("ids"))
    width = batch.column("width")[0].as_py()
    return np.ascontiguousarray(data).view(f"<u{width}"), at // width


def _count_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(0, np.int64)
    for batch in small_batches(batches, "ids"):
        found = np.bincount(_ids_of(batch)[0], minlength=len(total))
        found[: len(total)] += total
        total = found
    ids = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(total[ids])], ["id", "uses"])


def _encoded(book: Codebook):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "ids", 1_000_000):
            ids, at = _ids_of(batch)
            bits, bounds, within = book.encode(ids, at)
            blocks = -(-np.diff(at) // BLOCK_IDS)
            ends = np.cumsum(blocks)
            marks = np.repeat(at[:-1], blocks) + BLOCK_IDS * (np.arange(ends[-1]) - np.repeat(ends - blocks, blocks))
            checkpoints = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]).astype(np.int32)), pa.array(within[marks]))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(np.diff(at)), _binary(bits, bounds), checkpoints], ["doc_id", "n_tokens", "bits", "checkpoints"])

    return run


def _numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    before, file = 0, TaskContext.get().partitionId()
    for batch in batches:
        ends = before + np.cumsum(batch.column("n_tokens").to_numpy())
        starts = ends - batch.column("n_tokens").to_numpy()
        before = int(ends[-1]) if len(ends) else before
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.full(len(ends), file, np.int32)), pa.array(starts)], [*batch.schema.names, "file", "start_in_file"])


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int = END_ID) -> None:
    """Encodes every text, closes it with ``end_id`` and writes a token table to the new folder ``path``.

    A null text counts as empty.  Rows without an id come first; rows that
    repeat an id follow one another.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    tokens = keep(
        docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(_tokenized(tokenizer, end_id), f"doc_id {id_type}, ids binary, width int"),
        "token-ids",
    )
    counts = tokens.select("ids", "width").mapInArrow(_count_ids, "id long, uses long").groupBy("id").agg(F.sum("uses").alias("uses")).collect()  # at most the vocabulary
    ids, uses = (np.array([r[c] for r in counts], np.int64) for c in ("id", "uses"))
    lengths = code_lengths(uses)
    docs.sparkSession.createDataFrame(list(zip(ids.tolist(), lengths.tolist())), "id long, length int").coalesce(1).write.parquet(f"{path}/codes")
    encoded = tokens.mapInArrow(_encoded(Codebook(ids, lengths)), f"doc_id {id_type}, n_tokens long, bits binary, checkpoints array<long>")
    ordered = encoded.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(_numbered, f"doc_id {id_type}, n_tokens long, bits binary, checkpoints array<long>, file int, start_in_file long").write.option(
        "compression", "none"
    ).parquet(f"{path}/documents")


def _decoded(book: Codebook, digest_only: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "bits", 500_000):
            data, at = flat_text(batch.column("bits"))
            total = batch.column("n_tokens").to_numpy()
            marks = batch.column("checkpoints")
            blocks = -(-total // BLOCK_IDS)
            first = marks.flatten().to_numpy() + np.repeat(8 * at[:-1], blocks)
            counts = np.full(len(first), BLOCK_IDS)
            counts[np.cumsum(blocks) - 1] = total - BLOCK_IDS * (blocks - 1)
            ids = book.decode(data, first, counts)
            ends = np.concatenate([[0], np.cumsum(total)])
            if digest_only:
                raw = memoryview(ids.astype("<u4")).cast("B")
                last = pa.array([zlib.crc32(raw[4 * a : 4 * b]) for a, b in zip(ends.tolist(), ends[1:].tolist())], pa.int64())
            else:
                last = pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(ids.astype(np.int32)))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("doc_id", "file", "start_in_file", "n_tokens")), last], ["doc_id", "file", "start_in_file", "n_tokens", "ids"])

    return run


def read_token_files(spark: SparkSession, path: str, digest_only: bool = False) -> DataFrame:
    """Decodes a token table: doc_id, start (ids of all documents before), n_tokens and ids.

    With ``digest_only`` the last column is ``ids_crc32``, the CRC-32 of the
    ids as little-endian 32-bit integers.
    """
    codes = spark.read.parquet(f"{path}/codes").collect()  # at most the vocabulary
    book = Codebook(*(np.array([r[c] for r in codes], np.int64) for c in ("id", "length")))
    stored = spark.read.parquet(f"{path}/documents")
    files = stored.groupBy("file").agg(F.sum("n_tokens").alias("total"))
    before = files.select("file", (F.sum("total").over(Window.orderBy("file")) - F.col("total")).alias("before"))  # one row per file
    id_type = stored.schema["doc_id"].dataType.simpleString()
    decoded = stored.mapInArrow(_decoded(book, digest_only), f"doc_id {id_type}, file int, start_in_file long, n_tokens long, ids {'long' if digest_only else 'array<int>'}")
    return decoded.join(before, "file").select(
        "doc_id", (F.col("before") + F.col("start_in_file")).alias("start"), "n_tokens", F.col("ids").alias("ids_crc32" if digest_only else "ids")
    )


def token_file_round_trip(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Writes all documents as a token table and reports what reading it back gives."""
    path = f"{run_folder(spark, 'token-files')}/tokens"
    write_token_files(read_documents(spark, folder), path, tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return read_token_files(spark, path, digest_only=True)
