"""Vectorised words, word hashes and word shingles of the texts in an Arrow array.

A word is a run of characters other than space and U+0009 to U+000D.  Hashes are
unsigned 64-bit, the same on every machine and in every run.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

LONG_WORD = 64
STEP = np.uint64(0x9E3779B97F4A7C15)
#: By the number of bytes wanted of an 8-byte load: the bits that belong to them.
HEAD = np.array([(1 << 8 * n) - 1 for n in range(9)], dtype=np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Scrambles 64-bit values so that every bit of the result depends on every bit of the input."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def small_batches(batches: Iterable[pa.RecordBatch], column: str, limit: int = 1 << 22) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``limit`` bytes of text, or of one row."""
    for batch in batches:
        ends = np.cumsum(pa.compute.binary_length(batch[column]).fill_null(0).to_numpy(zero_copy_only=False))
        at, done = 0, 0
        while at < batch.num_rows:
            to = max(at + 1, int(np.searchsorted(ends, done + limit, side="right")))
            yield batch.slice(at, to - at)
            at, done = to, int(ends[to - 1])


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and where each text starts and the last one ends.

    A null text counts as empty.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


@dataclass
class Words:
    """The words of several texts in a row."""

    data: np.ndarray  #: bytes of all texts, followed by eight zeros
    inside: np.ndarray  #: for each byte, whether it belongs to a word
    starts: np.ndarray  #: first byte of each word
    lengths: np.ndarray  #: bytes of each word
    at: np.ndarray  #: first word of each text, then the number of all words
    offsets: np.ndarray  #: first byte of each text, then the number of all bytes

    def loads(self) -> np.ndarray:
        """For each byte, the number that it and the seven bytes after it spell."""
        return np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))

    def owners(self) -> np.ndarray:
        """For each word, the position of its text."""
        return np.repeat(np.arange(len(self.at) - 1), np.diff(self.at))

    def hashes(self) -> np.ndarray:
        """A hash of each whole word."""
        loads, lengths = self.loads(), self.lengths
        hashes = mix((loads[self.starts] & HEAD[np.minimum(lengths, 8)]) + lengths.astype(np.uint64) * STEP)
        left = np.flatnonzero(lengths > 8)
        for at in range(8, LONG_WORD, 8):
            more = loads[self.starts[left] + at] & HEAD[np.minimum(lengths[left] - at, 8)]
            hashes[left] = mix(hashes[left] * STEP + more)
            left = left[lengths[left] > at + 8]
        for i in left:
            word = self.data[self.starts[i] : self.starts[i] + lengths[i]]
            hashes[i] = int.from_bytes(hashlib.blake2b(word.tobytes(), digest_size=8).digest(), "little")
        return hashes


def split_words(texts: pa.Array, fold: bool = True, letters_only: bool = False, stops: bytes = b"") -> Words:
    """The words of each text; null texts have none.

    ``fold`` turns the letters A to Z into lower case.  ``letters_only`` also breaks
    words at every ASCII character that isn't a letter; it needs ``fold``.  ``stops`` are
    more ASCII characters that break words.
    """
    raw, offsets = text_bytes(texts)
    n = len(raw)
    data = np.zeros(n + 8, np.uint8)
    data[:n] = raw
    if fold:
        data[:n] += ((raw - np.uint8(65)) < 26).view(np.uint8) << np.uint8(5)
    if letters_only:
        inside = ((data[:n] - np.uint8(97)) < 26) | (data[:n] > 127)
    else:
        inside = ((data[:n] - np.uint8(9)) > 4) & (data[:n] != 32)
        for stop in stops:
            inside &= data[:n] != stop
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    edges = offsets[(offsets > 0) & (offsets < n)]
    first[edges] = inside[edges]
    last[edges - 1] = inside[edges - 1]
    starts = np.flatnonzero(first)
    return Words(data, inside, starts, np.flatnonzero(last) + 1 - starts, np.searchsorted(starts, offsets), offsets)


def count_between(marks: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """How many marks are set from each bound up to the next."""
    return np.diff(np.concatenate(([0], np.cumsum(marks)))[bounds])


def distinct(x: np.ndarray) -> np.ndarray:
    """The distinct values in ascending order."""
    x = np.sort(x)
    return x[np.concatenate(([True], x[1:] != x[:-1]))] if len(x) else x


def shingle_hashes(texts: pa.Array, width: int = 5) -> Iterator[np.ndarray]:
    """For each text the hashes of its ``width``-word shingles in text order, A to Z folded.

    A text of fewer words has one shingle, its whole word sequence; a text without
    words, or a null, has none.
    """
    words = split_words(texts)
    hashes = words.hashes()
    n = max(len(hashes) - width + 1, 0)
    windows = np.zeros(n, np.uint64)
    for i in range(width):
        windows = windows * STEP + hashes[i : i + n]
    windows = mix(windows)
    for a, b in zip(words.at[:-1].tolist(), words.at[1:].tolist(), strict=True):
        if b - a >= width or a == b:
            yield windows[a : max(b - width + 1, a)]
        else:
            whole = np.array([b - a], np.uint64)
            for i in range(a, b):
                whole = whole * STEP + hashes[i]
            yield mix(whole)


def shingle_sets(texts: pa.Array, width: int = 5) -> Iterator[np.ndarray]:
    """For each text its distinct ``width``-word shingles, as ascending hashes."""
    return map(distinct, shingle_hashes(texts, width))
