"""Hashes of words and word shingles for whole Arrow batches of texts.

A word is a run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return; A-Z count as a-z. All arithmetic is done on
the batch's UTF-8 bytes at once, in slices that end between two words, so the
memory needed is a few megabytes for any batch and any text length (a single
word longer than a slice is the only thing that enlarges it).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_ODD = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finalizer of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(n: int) -> np.ndarray:
    base = np.full(n, np.uint64(0xD6E8FEB86659FD93))
    base[:1] = 1
    return np.multiply.accumulate(base)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts end to end and the n+1 offsets between
    them. A null text is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    if len(texts) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[at[0]:at[-1]], at - at[0]


def text_slices(data: np.ndarray, offsets: np.ndarray, size: int = SLICE_BYTES,
                space: np.ndarray = _SPACE) -> Iterator[tuple[int, int]]:
    """The bounds of slices of a batch, of at most `size` bytes unless a single
    word is longer. No word lies across two slices."""
    at = 0
    while at < len(data):
        low, to = at, min(at + size, len(data))
        while to < len(data):
            free = np.flatnonzero(space[data[low:to]])
            last = int(offsets[np.searchsorted(offsets, to, "right") - 1])
            cut = max(last, low + int(free[-1]) + 1 if len(free) else 0)
            if cut > at:
                to = cut
                break
            low, to = to, min(to + size, len(data))
        yield at, to
        at = to


@dataclass
class Words:
    """Word hashes of a batch; text i has words `first[i]` to `first[i + 1]`.
    `start` and `end` are byte positions in the batch."""

    hashes: np.ndarray
    first: np.ndarray
    start: np.ndarray
    end: np.ndarray

    def of(self, i: int) -> np.ndarray:
        return self.hashes[self.first[i]:self.first[i + 1]]


def word_hashes(data: np.ndarray, offsets: np.ndarray, space: np.ndarray = _SPACE) -> Words:
    """Hash every word of a batch given as bytes and text offsets. `space`
    marks the bytes that part words."""
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[offsets] = True
    hashes, starts, ends = [], [], []
    at, powers = 0, _powers(64)
    while at < len(data):
        to = _cut(data, edge, at, space)
        part = _LOWER[data[at:to]]
        word = ~space[part]
        head = word.copy()
        head[1:] &= ~word[:-1] | edge[at + 1:to]
        start = np.flatnonzero(head)
        if len(start):
            tail = word.copy()
            tail[:-1] &= ~word[1:] | edge[at + 1:to]
            end = np.flatnonzero(tail) + 1
            length = end - start
            inside = np.arange(length.sum()) - np.repeat(np.cumsum(length) - length, length)
            if length.max() > len(powers):
                powers = _powers(int(length.max()))
            letters = (part[word].astype(np.uint64) + np.uint64(1)) * powers[inside]
            total = np.add.reduceat(letters, np.cumsum(length) - length)
            hashes.append(mix(total + length.astype(np.uint64) * _ODD))
            starts.append(start + at)
            ends.append(end + at)
        at = to
    if not hashes:
        none = np.zeros(0, np.int64)
        return Words(np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64), none, none)
    start = np.concatenate(starts)
    return Words(np.concatenate(hashes), np.searchsorted(start, offsets), start,
                 np.concatenate(ends))


def _cut(data: np.ndarray, edge: np.ndarray, at: int, space: np.ndarray) -> int:
    """The end of the slice that begins at `at`: no word lies across it."""
    to, size = at, SLICE_BYTES
    while to < len(data):
        lo, to = to, min(len(data), to + size)
        if to == len(data):
            break
        free = np.flatnonzero(space[data[lo:to]] | edge[lo + 1:to + 1])
        if len(free):
            return lo + int(free[-1]) + 1
    return to


def shingle_hashes(words: Words, k: int) -> tuple[np.ndarray, np.ndarray]:
    """All k-word shingles of a batch, in order, repeats included, and the
    offsets of each text's part.

    A text with fewer than k words has its whole word sequence as its only
    shingle; a text without words has none.
    """
    h, n = words.hashes, np.diff(words.first)
    total = np.zeros(max(0, len(h) - k + 1), np.uint64)
    for j in range(k):
        total = mix(total + h[j:j + len(total)] + _ODD)
    count = np.where(n >= k, n - k + 1, np.minimum(n, 1))
    first = np.concatenate([[0], np.cumsum(count)])
    at = np.arange(first[-1]) + np.repeat(words.first[:-1] - first[:-1], count)
    out = total[np.minimum(at, max(0, len(total) - 1))] if len(total) else np.zeros(len(at), np.uint64)
    for i in np.flatnonzero((n > 0) & (n < k)).tolist():
        whole = np.full(1, n[i], np.uint64)
        for word in words.of(i):
            whole = mix(whole + word + _ODD)
        out[first[i]] = whole[0]
    return out, first
