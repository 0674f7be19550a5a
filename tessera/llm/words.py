"""Words of many texts at once: positions and 64-bit hashes, found with NumPy.

A word is a run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return. Hashes are 64 bits wide: among ten billion
different keys, about three pairs are expected to share a value.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import pyarrow.compute

BREAKS = b" \t\n\v\f\r"
_IS_WORD = np.ones(256, bool)
_IS_WORD[list(BREAKS)] = False
_IS_WORD.flags.writeable = False

_BASE = 0x9E3779B97F4A7C15 | 1
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_LONG = 512  # bytes; longer words are hashed one by one
_powers = {_BASE: np.ones(1, np.uint64), _BASE_INVERSE: np.ones(1, np.uint64)}


def _power(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64, kept for later calls."""
    if len(_powers[base]) < n:
        steps = np.full(n, base, np.uint64)
        steps[0] = 1
        _powers[base] = np.cumprod(steps, dtype=np.uint64)
    return _powers[base][:n]


def mix(h: np.ndarray, seed: int = 0) -> np.ndarray:
    """Spread the bits of 64-bit values; one-to-one for each seed."""
    h = h ^ np.uint64(seed * 0xD6E8FEB86659FD93 & (1 << 64) - 1)
    h ^= h >> np.uint64(32)
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    return h


def span_hashes(values: np.ndarray, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
    """A hash of values[start:stop] for each span, whatever its place."""
    n = len(values)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(values * _power(_BASE, n), out=sums[1:])
    return mix((sums[stop] - sums[start]) * _power(_BASE_INVERSE, n + 1)[start])


class Words:
    """The words of a list of texts, in order.

    ``buffer`` holds the UTF-8 texts, each followed by a line feed. ``start``
    and ``stop`` are byte positions of the words, ``first[i]:first[i + 1]``
    the words of text i, and ``text`` the text of each word. Null texts have
    no words.
    """

    def __init__(self, texts: pa.Array, lower: bool = False):
        joined = "\n".join([t or "" for t in texts.to_pylist()] + [""]).encode("utf-8", "surrogatepass")
        if lower:
            joined = joined.lower()  # of bytes: changes A-Z only
        self._padded = joined + b"\0" * 8
        self.buffer = np.frombuffer(self._padded, np.uint8, len(joined))
        sizes = np.asarray(pa.compute.binary_length(texts.fill_null("")), np.int64) + 1
        self.bounds = np.concatenate([[0], np.cumsum(sizes)])
        inside = np.zeros(len(self.buffer) + 1, np.int8)
        inside[1:] = _IS_WORD[self.buffer]
        steps = np.diff(inside)
        self.start = np.flatnonzero(steps == 1)
        self.stop = np.flatnonzero(steps == -1)
        self.first = np.searchsorted(self.start, self.bounds)
        self.text = np.repeat(np.arange(len(sizes)), np.diff(self.first))

    def __len__(self) -> int:
        return len(self.start)

    @property
    def per_text(self) -> np.ndarray:
        return np.diff(self.first)

    def hashes(self) -> np.ndarray:
        """One 64-bit hash per word, taking in eight bytes at a time."""
        eights = np.ndarray(len(self.buffer) + 1, "<u8", self._padded, strides=(1,))
        length = self.stop - self.start
        out = mix(length.astype(np.uint64), 1)
        left = np.flatnonzero(length <= _LONG)
        for taken in range(0, _LONG, 8):
            if taken:
                left = left[length[left] > taken]
            if not len(left):
                break
            unused = np.clip(8 * (taken + 8 - length[left]), 0, 56).astype(np.uint64)
            out[left] = mix(out[left] ^ (eights[self.start[left] + taken] << unused), 2)
        for i in np.flatnonzero(length > _LONG):
            word = self._padded[self.start[i]:self.stop[i]]
            out[i] = int.from_bytes(hashlib.blake2b(word, digest_size=8).digest(), "little")
        return out

    def windows(self, hashes: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """First word and hash of every window of ``width`` words inside one text."""
        if len(self) < width:
            return np.zeros(0, np.int64), np.zeros(0, np.uint64)
        at = np.flatnonzero(self.text[width - 1:] == self.text[: len(self) - width + 1])
        return at, span_hashes(hashes, at, at + width)


def in_batches(batches, size: int = 4 << 20, rows: int = 60_000):
    """Regroup Arrow batches so that each holds about ``size`` bytes, or one long row."""
    held, held_bytes, held_rows = [], 0, 0
    for batch in batches:
        if not batch.num_rows:
            continue
        each = max(1, batch.nbytes // batch.num_rows)
        step = max(1, min(rows, size // each))
        for at in range(0, batch.num_rows, step):
            part = batch.slice(at, step)
            weight = each * part.num_rows
            if held and (held_bytes + weight > size or held_rows + part.num_rows > rows):
                yield pa.Table.from_batches(held).combine_chunks()
                held, held_bytes, held_rows = [], 0, 0
            held.append(part)
            held_bytes += weight
            held_rows += part.num_rows
    if held:
        yield pa.Table.from_batches(held).combine_chunks()
