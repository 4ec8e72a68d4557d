"""Hashes of words and word windows, computed for whole blocks of text at once.

A running polynomial sum over the bytes of a block gives the hash of any span
as a difference, so a word costs a few array operations instead of a Python
object.  Hashes are 64 bits wide and the same on every machine.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

# Texts are joined into blocks of about this many bytes; a longer text is a block of its own.
BLOCK_BYTES = 1 << 20

# An odd base has an inverse modulo 2**64, which moves a span's hash to the origin.
_BASE = 0x9E3779B97F4A7C13
_WINDOW_BASE = np.uint64(0xD6E8FEB86659FD93)
_powers = np.ones(1, np.uint64)
_inverses = np.ones(1, np.uint64)

SPACES = b" \t\n\x0b\x0c\r"


def _byte_table(keep) -> np.ndarray:
    return np.array([keep(b) for b in range(256)], bool)


# Words as runs of bytes that are not white space, or as runs of letters and digits.
BETWEEN_SPACES = _byte_table(lambda b: b not in SPACES)
ALPHANUMERIC = _byte_table(lambda b: b >= 0x80 or chr(b).isalnum())
# Codes of bytes with A-Z read as a-z, or as they are.
FOLDED = np.array([ord(chr(b).lower()) + 1 if b < 0x80 else b + 1 for b in range(256)], np.uint64)
EXACT = np.arange(1, 257, dtype=np.uint64)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole hash."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0xFF51AFD7ED558CCD)
    return h ^ (h >> np.uint64(32))


def _grow(n: int) -> None:
    global _powers, _inverses
    if len(_powers) < n:
        size = max(n, 2 * len(_powers), BLOCK_BYTES)
        out = []
        for base in (_BASE, pow(_BASE, -1, 1 << 64)):
            steps = np.full(size, np.uint64(base))
            steps[0] = 1
            out.append(np.cumprod(steps, dtype=np.uint64))
        _powers, _inverses = out


def span_hashes(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of codes[start:end] for each span; ``codes`` are positive uint64."""
    _grow(len(codes) + 1)
    total = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes * _powers[: len(codes)], out=total[1:])
    return mix((total[ends] - total[starts]) * _inverses[starts])


def blocks(texts: Sequence[bytes], limit: int = BLOCK_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of consecutive texts that hold about ``limit`` bytes each."""
    first = size = 0
    for i, text in enumerate(texts):
        if size and size + len(text) > limit:
            yield first, i
            first, size = i, 0
        size += len(text) + 1
    if first < len(texts):
        yield first, len(texts)


def word_hashes(texts: Sequence[bytes], word_bytes: np.ndarray = BETWEEN_SPACES,
                codes: np.ndarray = FOLDED) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of the texts in order, and where each text's words begin (with the end)."""
    joined = np.frombuffer(b" ".join(texts) + b" ", np.uint8)
    inside = np.concatenate(([False], word_bytes[joined]))
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    lengths = np.fromiter((len(t) + 1 for t in texts), np.int64, len(texts))
    bounds = np.searchsorted(starts, np.concatenate(([0], np.cumsum(lengths))))
    return span_hashes(codes[joined], starts, ends), bounds


def windows(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` successive words."""
    n = len(words) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    h = np.zeros(n, np.uint64)
    for i in range(size):
        h = h * _WINDOW_BASE + words[i: i + n]
    return mix(h)


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """Distinct word windows of one text, sorted; a shorter text is one shingle, an empty one none."""
    return np.unique(windows(words, min(size, len(words)))) if len(words) else np.zeros(0, np.uint64)
