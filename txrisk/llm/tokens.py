"""Token ids of whole texts, from a tokenizer file of the ``tokenizers`` library.

Tokenizers that drop white space and never join letters with what follows them
encode a text piece by piece, so each distinct piece is encoded once and kept
for the worker's later batches.  All other tokenizers encode the full texts.
"""

from __future__ import annotations

import json
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from txrisk.llm.words import LOWER_ASCII, flat_text, split_words

KEPT_PIECES = 400_000
#: The pre-tokenizer pattern for which pieces are independent: no match spans white space or goes on from a letter to a mark.
_PIECEWISE_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_LETTER = np.zeros(256, bool)
_LETTER[97:123] = True
_MARK = np.zeros(256, bool)
_MARK[33:127] = True
_MARK[48:58] = _MARK[65:91] = _MARK[97:123] = False


class TextEncoder:
    """Encodes Arrow arrays of texts; null counts as empty."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            text = file.read()
        self.tokenizer = Tokenizer.from_str(text)
        self.vocabulary_size = self.tokenizer.get_vocab_size()
        spec = json.loads(text)
        special = [t["content"] for t in spec["added_tokens"]]
        steps = [n["type"] for n in (spec["normalizer"] or {}).get("normalizers", [])]
        patterns = [(p.get("pattern") or {}).get("Regex") for p in (spec["pre_tokenizer"] or {}).get("pretokenizers", [])]
        self.piecewise = steps == ["NFC", "Replace", "Lowercase"] and patterns[:1] == [_PIECEWISE_PATTERN] and all(s.startswith("<|") for s in special)
        self.known: dict[bytes, bytes] = {}

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """All ids in one array, each text's followed by ``end_id``, and where each text begins."""
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        if not self.piecewise:
            ids, counts = self._whole(texts)
        else:
            # A special token inside a text is found before letters are lowered, so such texts stay whole.
            special = pc.match_substring(texts, "<|").to_numpy(zero_copy_only=False)
            cuts = [0, *(np.flatnonzero(np.diff(special)) + 1).tolist(), len(texts)]
            parts = [(self._whole if special[a] else self._by_piece)(texts.slice(a, b - a)) for a, b in zip(cuts, cuts[1:]) if b > a]
            ids = np.concatenate([np.zeros(0, np.uint32), *(p[0] for p in parts)])
            counts = np.concatenate([np.zeros(0, np.int64), *(p[1] for p in parts)])
        at = np.concatenate([[0], np.cumsum(counts + 1)])
        out = np.full(at[-1], end_id, np.uint32)
        inner = np.ones(at[-1], bool)
        inner[at[1:] - 1] = False
        out[inner] = ids
        return out, at

    def _whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        found = [np.array(e.ids, np.uint32) for e in self.tokenizer.encode_batch_fast(texts.to_pylist(), add_special_tokens=False)]
        return np.concatenate([np.zeros(0, np.uint32), *found]), np.array([len(f) for f in found], np.int64)

    def _learn(self, pieces: list[bytes]) -> None:
        """Encodes new pieces; those of letters only go many to a text, one word each."""
        plain, others = [], []
        for piece in pieces:
            (plain if piece.decode().isalpha() else others).append(piece)
        groups = [plain[n : n + 500] for n in range(0, len(plain), 500)]
        for group, found in zip(groups, self.tokenizer.encode_batch([b" ".join(g).decode() for g in groups], add_special_tokens=False)):
            word = np.array(found.word_ids)
            if word[-1] + 1 != len(group):  # lowering a letter can leave a mark, which parts a word
                others += group
                continue
            ids = np.array(found.ids, np.uint32).tobytes()
            ends = (4 * np.searchsorted(word, np.arange(len(group)), side="right")).tolist()
            self.known.update(zip(group, (ids[a:b] for a, b in zip([0, *ends], ends))))
        for n in range(0, len(others), 20_000):
            some = others[n : n + 20_000]
            found = self.tokenizer.encode_batch_fast([p.decode() for p in some], add_special_tokens=False)
            self.known.update((piece, np.array(e.ids, np.uint32).tobytes()) for piece, e in zip(some, found))

    def _by_piece(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = flat_text(texts)
        data = LOWER_ASCII[data]
        cut = np.zeros(len(data), bool)
        cut[1:] = _LETTER[data[:-1]] & _MARK[data[1:]]
        words = split_words(data, offsets, cut)
        if not len(words.starts):
            return np.zeros(0, np.uint32), np.zeros(len(texts), np.int64)
        bounds = np.concatenate([[0], np.cumsum(words.ends - words.starts)])
        black = ~((data == 32) | ((data > 8) & (data < 14)))
        flat = pa.Array.from_buffers(pa.large_binary(), len(words.starts), [None, pa.py_buffer(bounds), pa.py_buffer(data[black])])
        coded = flat.dictionary_encode()
        pieces = coded.dictionary.to_pylist()
        new = [p for p in pieces if p not in self.known]
        if len(self.known) + len(new) > KEPT_PIECES:
            self.known = {}
            new = pieces
        self._learn(new)
        encoded = [self.known[p] for p in pieces]
        pool = np.frombuffer(b"".join(encoded), np.uint32)
        lengths = np.array([len(e) // 4 for e in encoded])
        begins = np.cumsum(lengths) - lengths
        index = coded.indices.to_numpy()
        counts = lengths[index]
        ends = np.concatenate([[0], np.cumsum(counts)])
        ids = pool[np.arange(ends[-1]) + np.repeat(begins[index] - ends[:-1], counts)]
        return ids, np.diff(ends[words.first])


@lru_cache(maxsize=2)
def encoder(path: str) -> TextEncoder:
    """The worker's encoder for a tokenizer file, loaded once per Python process."""
    return TextEncoder(path)
