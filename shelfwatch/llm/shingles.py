"""Word and word-shingle fingerprints of whole texts, computed for a batch of texts at once."""

from __future__ import annotations

import hashlib

import numpy as np

#: Different words up to this length never cancel out in a sum of powers; longer ones have a hash of their own.
LONG_WORD = 256
_ODD = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xD6E8FEB86659FD93)
_powers = np.ones(1, np.uint64)
_inverse = np.ones(1, np.uint64)


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of an odd number and of its inverse, modulo 2**64."""
    global _powers, _inverse
    if len(_powers) < n:
        size = max(n, 1 << 20)
        back = np.uint64(pow(int(_ODD), -1, 1 << 64))
        _powers = np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(size - 1, _ODD)]), dtype=np.uint64)
        _inverse = np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(size - 1, back)]), dtype=np.uint64)
    return _powers[:n], _inverse[:n]


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    h = (h ^ (h >> np.uint64(32))) * _MIX
    h = (h ^ (h >> np.uint64(32))) * _MIX
    return h ^ (h >> np.uint64(32))


def span_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit fingerprints of ``data[start:end]`` for many spans at once."""
    up, down = powers(len(data) + 1)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[:-1], out=total[1:])
    return mixed((total[end] - total[start]) * down[start])


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and text number of every word; blanks are the bytes 0x20 and 0x09 to 0x0D."""
    if not len(data):
        return (np.zeros(0, np.int64),) * 3
    word = (data != 32) & ((data < 9) | (data > 13))
    first = np.zeros(len(data) + 1, bool)
    first[offsets] = True
    start = np.flatnonzero(word & (first[:-1] | ~np.concatenate([[False], word[:-1]])))
    end = np.flatnonzero(word & (first[1:] | ~np.concatenate([word[1:], [False]]))) + 1
    return start, end, np.searchsorted(offsets, start, "right") - 1


def shingle_sets(data: np.ndarray, offsets: np.ndarray, width: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Distinct word shingles of each text, as ``(shingles, bounds)``: text ``i`` has ``shingles[bounds[i]:bounds[i+1]]``.

    A-Z count as a-z.  A text of fewer than ``width`` words has its whole word
    sequence as its one shingle; a text without words has none.
    """
    n = len(offsets) - 1
    data = np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint8)
    start, end, text = word_spans(data, offsets)
    words = span_hashes(data, start, end)
    for i in np.flatnonzero(end - start > LONG_WORD):
        words[i] = int.from_bytes(hashlib.blake2b(data[start[i]:end[i]].tobytes(), digest_size=8).digest(), "little")
    count = np.bincount(text, minlength=n)
    before = np.concatenate([[0], np.cumsum(count)])
    up = powers(width + 1)[0]
    size = max(0, len(words) - width + 1)
    rolled = np.zeros(size, np.uint64)
    for k in range(width):
        rolled += words[k:k + size] * up[k + 1]
    at = np.flatnonzero(text[:size] == text[width - 1:]) if size else np.zeros(0, np.int64)
    values, owner = mixed(rolled[at]), text[at]
    short = np.flatnonzero((count > 0) & (count < width))
    whole = np.array([int(mixed((words[before[i]:before[i + 1]] * up[1:count[i] + 1]).sum(keepdims=True) + np.uint64(count[i]))[0]) for i in short], np.uint64)
    values, owner = np.concatenate([values, whole]), np.concatenate([owner, short])
    order = np.lexsort((values, owner))
    values, owner = values[order], owner[order]
    new = np.ones(len(values), bool)
    new[1:] = (values[1:] != values[:-1]) | (owner[1:] != owner[:-1])
    values, owner = values[new], owner[new]
    return values, np.searchsorted(owner, np.arange(n + 1))
