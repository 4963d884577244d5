"""Byte-pair encoding by dynamic programming over prefixes, and decoding.

Encoding usually merges pairs in the order in which they were learned.  The
same ids follow from one fact: the encoding of a prefix ends in exactly one
token, and that token can stand there only if it never merges with the last
token of what comes before it.  So an automaton finds all tokens that end at
each position, a test of neighbours picks the one that holds, and following the
stored tokens back from the end gives the ids, in one pass over the text.

Tokenizer files of the ``tokenizers`` library are read; of the library itself
only its normalizer and its split into pieces are used.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk.llm.tables import read_documents
from txrisk.llm.tokens import TextEncoder
from txrisk.llm.words import small_batches

_NEVER = 1 << 40
#: Tested pairs of neighbours that a worker remembers.
KNOWN_PAIRS = 1 << 17
#: The last symbol of a word is another symbol than the same one inside it.
_LAST = 0x10000
#: Stands before the first symbol of a piece.
_START = -1
#: Bytes as the symbols of byte-level vocabularies: printable characters are themselves, all others follow from 256 on.
_PRINTABLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
BYTE_SYMBOLS = {b: b for b in _PRINTABLE} | {b: 256 + n for n, b in enumerate(sorted(set(range(256)) - set(_PRINTABLE)))}


class PrefixEncoder(TextEncoder):
    """Encodes texts with the merges of a tokenizer file."""

    def __init__(self, path: str):
        super().__init__(path)
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model = spec["model"]
        if model["type"] != "BPE" or any(model.get(k) for k in ("dropout", "unk_token", "continuing_subword_prefix", "byte_fallback", "ignore_merges")):
            raise ValueError(f"{path} is not a plain byte-pair encoding")
        vocabulary = model["vocab"]
        self.suffix = model.get("end_of_word_suffix") or ""
        self.merged: dict[tuple[int, int], int] = {}  # two tokens, and when their merge was learned
        self.born, self.left, self.right = ([-1] * (max(vocabulary.values()) + 1) for _ in range(3))
        for when, merge in enumerate(model["merges"]):
            first, second = merge if isinstance(merge, list) else merge.split(" ")
            whole = vocabulary[first + second]
            if self.born[whole] >= 0:
                raise ValueError(f"{path} has two merges for one token")
            pair = vocabulary[first], vocabulary[second]
            self.merged[pair], self.born[whole], (self.left[whole], self.right[whole]) = when, when, pair
        self.endings = ahocorasick.Automaton()
        for token, number in vocabulary.items():
            symbols = self._symbols(token.removesuffix(self.suffix)) if self.suffix and token.endswith(self.suffix) else token
            self.endings.add_word(symbols, (number, len(symbols)))
        self.endings.make_automaton()
        if not all(symbol in self.endings for b in BYTE_SYMBOLS.values() for symbol in {chr(b), self._symbols(chr(b))}):
            raise ValueError(f"{path} is not a byte-level vocabulary")
        self.fits = lru_cache(KNOWN_PAIRS)(self._fits)
        self.normalize = self.tokenizer.normalizer.normalize_str if self.tokenizer.normalizer else str
        self.split = self.tokenizer.pre_tokenizer.pre_tokenize_str
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.around_special = re.compile("(" + "|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) + ")").split if self.special else lambda text: [text]
        names = {number: token for token, number in (vocabulary | self.special).items()}
        self.names = [names.get(n, "").encode() for n in range(max(names) + 1)]
        self.plain_decoding = spec["decoder"] is None

    def _symbols(self, piece: str) -> str:
        return piece[:-1] + chr(ord(piece[-1]) + _LAST) if self.suffix else piece

    def _fits(self, a: int, b: int) -> bool:
        """Whether ``a`` and ``b`` stay apart where ``b`` follows ``a``.

        Goes back in time: of the two tokens that touch at the border, the one
        formed last is taken apart.  If any two that touched would have merged
        before one of them was used up, ``a`` and ``b`` can't be neighbours.
        """
        merged, born = self.merged, self.born
        a_used = b_used = _NEVER
        while True:
            when = merged.get((a, b), _NEVER)
            # Of equal merges the leftmost comes first.
            if when < a_used and when <= b_used and when != _NEVER:
                return False
            if born[a] > born[b]:
                a_used, a = born[a], self.right[a]
            elif born[b] >= 0:
                b_used, b = born[b], self.left[b]
            else:
                return True

    def ids_of_piece(self, piece: str) -> list[int]:
        """Ids of one piece, in the symbols of the vocabulary."""
        last: list[int | None] = [None] * len(piece)
        last.append(_START)  # found at place -1
        size = [0] * len(piece)
        fits = self.fits
        for end, (token, length) in self.endings.iter(self._symbols(piece)):
            if last[end] is None:
                before = last[end - length]
                if before == _START or fits(before, token):
                    last[end], size[end] = token, length
        at, ids = len(piece) - 1, []
        while at >= 0:
            ids.append(last[at])
            at -= size[at]
        return ids[::-1]

    def ids_of_text(self, text: str) -> list[int]:
        """Ids of any text; names of special tokens in it stand for these tokens."""
        ids: list[int] = []
        for part in self.around_special(text):
            if part in self.special:
                ids.append(self.special[part])
            elif part:
                for piece, _ in self.split(self.normalize(part)):
                    ids += self.ids_of_piece(piece)
        return ids

    def _learn(self, pieces: list[bytes]) -> None:
        for begin in range(0, len(pieces), 1000):
            some = pieces[begin : begin + 1000]
            texts = self.normalize(b" ".join(some).decode()).split(" ")
            if len(texts) != len(some):  # white space outside ASCII parted one
                texts = [self.normalize(piece.decode()) for piece in some]
            for piece, text in zip(some, texts):
                if text.isalpha():  # one run of letters is one piece
                    ids = self.ids_of_piece(text if text.isascii() else text.encode().decode("latin-1").translate(BYTE_SYMBOLS))
                else:
                    ids = [i for part, _ in self.split(text) for i in self.ids_of_piece(part)]
                self.known[piece] = array("I", ids).tobytes()

    def _whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        found = [np.array(self.ids_of_text(text), np.uint32) for text in texts.to_pylist()]
        return np.concatenate([np.zeros(0, np.uint32), *found]), np.array([len(f) for f in found], np.int64)

    def encode_texts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids in one array, and where each text's begin."""
        ids, at = self.encode(texts, 0)
        inner = np.ones(len(ids), bool)
        inner[at[1:] - 1] = False
        return ids[inner], at - np.arange(len(at))

    def decode_texts(self, ids: np.ndarray, at: np.ndarray) -> list[bytes]:
        """The text of each stretch of ids in UTF-8, special tokens included."""
        if self.plain_decoding:
            return spaced(ids, at, self.names)
        parts = [ids[a:b].tolist() for a, b in zip(at.tolist(), at[1:].tolist())]
        return [text.encode() for text in self.tokenizer.decode_batch(parts, skip_special_tokens=False)]


def spaced(ids: np.ndarray, at: np.ndarray, names: list[bytes]) -> list[bytes]:
    """The names of each stretch of ids, joined by single spaces."""
    used, place = np.unique(ids, return_inverse=True)
    chosen = [names[n] + b" " for n in used.tolist()]
    size = np.array([len(name) for name in chosen], np.int64)
    pool, begin = np.frombuffer(b"".join(chosen), np.uint8), np.cumsum(size) - size
    length = size[place]
    ends = np.concatenate([[0], np.cumsum(length)])
    flat = pool[np.arange(ends[-1]) + np.repeat(begin[place] - ends[:-1], length)].tobytes()
    bounds = ends[at].tolist()
    return [flat[a : max(a, b - 1)] for a, b in zip(bounds, bounds[1:])]


@lru_cache(maxsize=1)
def prefix_encoder(path: str) -> PrefixEncoder:
    """The worker's encoder for a tokenizer file, loaded once per Python process."""
    return PrefixEncoder(path)


def encode_documents(docs: DataFrame, tokenizer: str) -> DataFrame:
    """``doc_id`` and ``ids`` of every text; a null text counts as empty, repeated rows are encoded one by one."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            ids, at = prefix_encoder(tokenizer).encode_texts(batch.column("text"))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.ListArray.from_arrays(pa.array(at.astype(np.int32)), pa.array(ids.astype(np.int32)))], ["doc_id", "ids"])

    return _id_and_text(docs).mapInArrow(run, f"doc_id {_id_type(docs)}, ids array<int>")


def decode_documents(encoded: DataFrame, tokenizer: str) -> DataFrame:
    """``doc_id`` and ``text`` from rows of ``doc_id`` and ``ids``; null ids give an empty text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin in range(0, batch.num_rows, 500):
                part = batch.slice(begin, 500)
                lists = part.column("ids")
                counts = np.array([len(x) if x.is_valid else 0 for x in lists], np.int64)
                at = np.concatenate([[0], np.cumsum(counts)])
                texts = prefix_encoder(tokenizer).decode_texts(lists.flatten().to_numpy(zero_copy_only=False).astype(np.int64), at)
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array([t.decode() for t in texts], pa.string())], ["doc_id", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(run, f"doc_id {_id_type(encoded)}, text string")


def encoding_report(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Per document: the number of its ids, their digest, and the digest of the text they decode to.

    A null text counts as empty and has no ids.  Equal texts get equal
    results; rows that repeat an id are reported one by one.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers: list[bytes] = []
        for batch in small_batches(batches):
            own = prefix_encoder(tokenizer)
            numbers = numbers or [str(n).encode() for n in range(len(own.names))]
            ids, at = own.encode_texts(batch.column("text"))
            digests = ([sha256(t).hexdigest() for t in texts] for texts in (spaced(ids, at, numbers), own.decode_texts(ids, at)))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(np.diff(at)), *(pa.array(d, pa.string()) for d in digests)], ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return _id_and_text(docs).mapInArrow(run, f"doc_id {_id_type(docs)}, n_tokens long, ids_sha256 string, decoded_sha256 string")


def _id_and_text(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", F.col("text").cast("string").alias("text"))


def _id_type(docs: DataFrame) -> str:
    return docs.schema["doc_id"].dataType.simpleString()


def encoded_documents(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Digests of all documents' token ids, and of the texts that decoding them gives."""
    return encoding_report(read_documents(spark, folder), tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
