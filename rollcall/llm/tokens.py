"""Token ids of whole texts from a byte-level BPE tokenizer file.

Byte-level BPE never merges across the pieces that its split pattern makes, so
the ids of a text are those of its pieces in a row.  The pieces of a block of
texts are found with array operations, and each piece is encoded by the
``tokenizers`` library only when a bounded cache does not hold it.  Texts that
hold one of the file's added tokens, and all texts if the file splits or
normalizes in another way, are encoded by the library as a whole.
"""

from __future__ import annotations

import functools
import json
import os
import sys
import unicodedata
from collections.abc import Iterator, Sequence

import numpy as np

from rollcall.llm.hashing import blocks, span_hashes

_CACHE_BITS = 21
_POOL_IDS = 1 << 23
SPACE, LETTER, NUMBER, OTHER = range(4)
# White space by the Unicode property, which differs from str.isspace() in four control characters.
_WHITE = {*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000}
# Endings that the split pattern takes as a piece of their own after an apostrophe.
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")


@functools.cache
def character_kinds() -> np.ndarray:
    """The kind of every code point, as the split pattern sees it."""
    kinds = {"L": LETTER, "N": NUMBER}
    table = np.fromiter((kinds.get(unicodedata.category(chr(c))[0], OTHER) for c in range(sys.maxunicode + 1)),
                        np.uint8, sys.maxunicode + 1)
    table[list(_WHITE)] = SPACE
    return table


def _piece_bounds(text: str, codes: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
    """Where pieces begin: runs of letters, of numbers or of other signs, each with one space before it."""
    kind = character_kinds()[codes]
    begins = np.empty(len(codes), bool)
    begins[:1] = True
    begins[1:] = kind[1:] != kind[:-1]
    begins[text_starts] = True
    # the last white space before a run stands alone, or joins the run if it is a plain space
    last = np.flatnonzero((kind[:-1] == SPACE) & (kind[1:] != SPACE))
    last = last[~np.isin(last + 1, text_starts)]
    begins[last] = True
    begins[last[codes[last] == 0x20] + 1] = False
    opens = np.zeros(len(codes) + 1, bool)
    opens[text_starts] = True
    for i in np.flatnonzero((codes == 0x27) & begins).tolist():
        for ending in _CONTRACTIONS:
            end = i + 1 + len(ending)
            if text.startswith(ending, i + 1) and not opens[i + 1: end].any():
                begins[i + 1] = False
                if end < len(begins):
                    begins[end] = True
                break
    return np.flatnonzero(begins)


class Encoder:
    """Encodes texts to ids; keep one for each worker process, as ``encoder`` does."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self._model = Tokenizer.from_file(path)
        parts = json.loads(self._model.to_str())
        split = parts["pre_tokenizer"] or {}
        self._by_pieces = (parts["model"]["type"] == "BPE" and not parts["normalizer"] and not parts["model"].get("ignore_merges")
                           and (split.get("type"), split.get("add_prefix_space"), split.get("use_regex", True)) == ("ByteLevel", False, True))
        self._added = [t.content for t in self._model.get_added_tokens_decoder().values()]
        self.vocabulary = self._model.get_vocab_size()
        self._clear()

    def _clear(self) -> None:
        self._keys = np.zeros(1 << _CACHE_BITS, np.uint64)
        self._at = np.zeros(1 << _CACHE_BITS, np.uint32)
        self._count = np.zeros(1 << _CACHE_BITS, np.uint32)
        self._pool = np.zeros(_POOL_IDS, np.uint32)
        self._used = 0

    def _encode_block(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        text = "".join(texts)
        lengths = np.fromiter(map(len, texts), np.int64, len(texts))
        if not text:
            return np.zeros(0, np.uint32), np.zeros(len(texts), np.int64)
        text_starts = np.cumsum(lengths) - lengths
        codes = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        starts = _piece_bounds(text, codes, np.unique(text_starts[lengths > 0]))
        ends = np.append(starts[1:], len(codes))
        keys = span_hashes(codes.astype(np.uint64) + np.uint64(1), starts, ends)
        slots = (keys >> np.uint64(64 - _CACHE_BITS)).astype(np.int64)
        found = self._keys[slots] == keys
        at, count = self._at[slots].astype(np.int64), self._count[slots].astype(np.int64)
        pool, missing = self._pool, np.flatnonzero(~found)
        if len(missing):
            _, first, inverse = np.unique(keys[missing], return_index=True, return_inverse=True)
            fresh = missing[first]
            lists = [self._model.encode(text[a:b], add_special_tokens=False).ids
                     for a, b in zip(starts[fresh].tolist(), ends[fresh].tolist())]
            sizes = np.fromiter(map(len, lists), np.int64, len(lists))
            new = np.fromiter((i for ids in lists for i in ids), np.uint32, int(sizes.sum()))
            places = np.cumsum(sizes) - sizes
            if self._used + len(new) <= _POOL_IDS:
                places += self._used
                pool[self._used: self._used + len(new)] = new
                self._used += len(new)
                self._keys[slots[fresh]], self._at[slots[fresh]], self._count[slots[fresh]] = keys[fresh], places, sizes
            else:  # the pool is full: serve this block from a longer copy and start afresh
                pool = np.concatenate((pool, new))
                places += _POOL_IDS
                self._clear()
            at[missing], count[missing] = places[inverse], sizes[inverse]
        before = np.cumsum(count) - count
        ids = pool[np.repeat(at - before, count) + np.arange(int(count.sum()))]
        total = np.append(before, len(ids))
        cuts = total[np.searchsorted(starts, np.append(text_starts, len(codes)))]
        return ids, np.diff(cuts)

    def encode(self, texts: Sequence[str]) -> Iterator[np.ndarray]:
        """Ids of each text, as uint32 arrays."""
        whole = [not self._by_pieces or any(token in t for token in self._added) for t in texts]
        for a, b in blocks(texts):
            ids, counts = self._encode_block(["" if w else t for t, w in zip(texts[a:b], whole[a:b])])
            end = 0
            for i, n in enumerate(counts.tolist(), a):
                if whole[i]:
                    yield np.array(self._model.encode(texts[i], add_special_tokens=False).ids, np.uint32)
                else:
                    yield ids[end: end + n]
                    end += n


@functools.cache
def encoder(path: str) -> Encoder:
    """The process's encoder for a tokenizer file."""
    return Encoder(path)


def tokenizer_file(path: str | None = None) -> str:
    """``path``, or the 50k byte-level BPE file in the folder that TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
