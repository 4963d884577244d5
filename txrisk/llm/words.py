"""Words of whole text columns as NumPy arrays, one Arrow batch at a time.

Used inside ``mapInArrow`` functions.  A batch's texts stay one flat byte
array; words are index ranges into it, so no Python object exists per word and
a very long text costs no more than many short ones of the same total length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
LOWER_ASCII = np.arange(256, dtype=np.uint8)
LOWER_ASCII[65:91] += 32
_KEEP_BYTES = np.array([(1 << (8 * n)) - 1 for n in range(8)] + [2**64 - 1], np.uint64)
_M1, _M2 = np.uint64(0xFF51AFD7ED558CCD), np.uint64(0xC4CEB9FE1A85EC53)


@dataclass
class Words:
    """``starts[i]:ends[i]`` is word i in ``data``; document d owns words ``first[d]:first[d + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)


def flat_text(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts, and where each text starts; null counts as empty."""
    wide = pa.large_binary() if pa.types.is_binary(texts.type) else pa.large_string()
    texts = pc.fill_null(texts.cast(wide), b"" if wide == pa.large_binary() else "")
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    flat = np.frombuffer(data, np.uint8)[at[0] : at[-1]] if data is not None else np.zeros(0, np.uint8)
    return flat, at - at[0]


def small_batches(batches: Iterator[pa.RecordBatch], column: str = "text", limit: int = 1_500_000) -> Iterator[pa.RecordBatch]:
    """The same rows in slices of about ``limit`` bytes of text, so that memory doesn't follow the batch size."""
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(lengths, dtype=np.int64) // limit
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
        for begin, end in zip(cuts, cuts[1:]):
            if end > begin:
                yield batch.slice(begin, end - begin)


def split_words(data: np.ndarray, offsets: np.ndarray, cut_before: np.ndarray | None = None) -> Words:
    """Maximal runs of bytes other than ASCII white space, never crossing two texts.

    ``cut_before`` marks bytes at which a new word starts as well.
    """
    inside = ~_SPACE[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    if cut_before is not None:
        edge[:-1] |= cut_before
    opens = inside.copy()
    opens[1:] &= ~inside[:-1] | edge[1:-1]
    closes = inside
    closes[:-1] &= ~inside[1:] | edge[1:-1]
    starts = np.flatnonzero(opens)
    return Words(data, starts, np.flatnonzero(closes) + 1, np.searchsorted(starts, offsets))


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit integers (in place)."""
    x ^= x >> np.uint64(33)
    x *= _M1
    x ^= x >> np.uint64(33)
    x *= _M2
    x ^= x >> np.uint64(33)
    return x


def _weights(n: int, seed: int) -> np.ndarray:
    return mix(np.arange(seed, seed + n, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(1)) | np.uint64(1)


def hash_words(words: Words) -> np.ndarray:
    """A 64-bit hash of each word's bytes, eight bytes at a time."""
    padded = np.concatenate([words.data, np.zeros(8, np.uint8)])
    eights = np.ndarray((len(words.data) + 1,), "<u8", padded, strides=(1,))
    lengths = words.ends - words.starts
    out = lengths.astype(np.uint64)
    left, at, rest, block = None, words.starts, lengths, 0
    while len(at):
        part = mix((eights[at] & _KEEP_BYTES[np.minimum(rest, 8)]) + _weights(1, block + 7))
        if left is None:
            out += part
            left = np.flatnonzero(rest > 8)
        else:
            out[left] += part
            left = left[rest > 8]
        block += 1
        at, rest = words.starts[left] + 8 * block, lengths[left] - 8 * block
    return mix(out)


def hash_windows(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """A 64-bit hash of every run of ``width`` neighbouring words in the flat array."""
    n = len(word_hashes) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for k, weight in enumerate(_weights(width, 1_000_003)):
        total += word_hashes[k : k + n] * weight
    return mix(total)
