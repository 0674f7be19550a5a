"""Range asymmetric numeral coding of token ids, in independent interleaved blocks.

A segment holds many ids under one static frequency table:

    magic, scale, number of table entries, blocks and ids       header
    id, frequency                                               table
    first word, number of ids, CRC-32 of the ids                one checkpoint per block
    states and words                                            the coded ids

Each block is coded by its own set of interleaved states, so blocks can be
decoded in any order or side by side from their checkpoints, and each is
checked against its sum. NumPy advances all states of a block at once.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

MAGIC = b"IDS1"
LANES = 4096
BLOCK = 1 << 19
_HEADER = struct.Struct("<4sIIIQ")
_CHECKPOINT = np.dtype([("word", "<u8"), ("ids", "<u4"), ("crc", "<u4")])
_LOW = np.uint64(1 << 31)
_WORD = np.uint64(32)


def _shares(counts: np.ndarray, scale: int) -> np.ndarray:
    """Counts scaled to sum to 2**scale, none below 1."""
    total = 1 << scale
    shares = np.maximum(1, counts * total // counts.sum())
    excess = int(shares.sum()) - total
    for i in np.argsort(-shares, kind="stable"):
        if excess <= 0:
            break
        cut = min(excess, int(shares[i]) // 2)
        shares[i] -= cut
        excess -= cut
    shares[np.argmax(shares)] -= min(excess, 0)
    return shares.astype(np.uint64)


def _encode_block(entries: np.ndarray, share: np.ndarray, begin: np.ndarray, scale: int) -> np.ndarray:
    """Words of one block: its final states, then the words in the order the decoder takes them."""
    x = np.full(min(LANES, len(entries)), _LOW, np.uint64)
    steps = []
    shift = np.uint64(scale)
    room = np.uint64(63 - scale)
    for at in range((len(entries) - 1) // LANES * LANES, -1, -LANES):
        e = entries[at:at + LANES]
        f, state = share[e], x[:len(e)]
        full = state >= f << room
        steps.append(state[full].astype("<u4"))
        state = np.where(full, state >> _WORD, state)
        quotient = state // f
        x[:len(e)] = (quotient << shift) + (state - quotient * f) + begin[e]
    return np.concatenate([x.astype("<u8").view("<u4"), *reversed(steps)])


def _decode_block(words: np.ndarray, n: int, entry_of: np.ndarray, share: np.ndarray, begin: np.ndarray,
                  scale: int) -> np.ndarray:
    lanes = min(LANES, n)
    x = words[:2 * lanes].copy().view("<u8").astype(np.uint64)
    words = words[2 * lanes:].astype(np.uint64)
    out = np.empty(n, np.int64)
    mask, shift, taken = np.uint64((1 << scale) - 1), np.uint64(scale), 0
    for at in range(0, n, LANES):
        state = x[:min(LANES, n - at)]
        slot = state & mask
        e = entry_of[slot]
        state = share[e] * (state >> shift) + slot - begin[e]
        low = np.flatnonzero(state < _LOW)
        state[low] = (state[low] << _WORD) | words[taken:taken + len(low)]
        taken += len(low)
        x[:len(state)] = state
        out[at:at + len(state)] = e
    if (x != _LOW).any():  # the states must end where the encoder began
        raise ValueError("damaged block")
    return out


def encode(ids: np.ndarray) -> bytes:
    """Code ids (at least one) as a segment; working memory grows with the largest id."""
    ids = np.ascontiguousarray(ids, "<u4")
    counts = np.bincount(ids)
    symbols = np.flatnonzero(counts).astype("<u4")
    place = np.zeros(len(counts), np.int32)
    place[symbols] = np.arange(len(symbols))
    entries, counts = place[ids], counts[symbols]
    scale = max(12, min(24, int(len(symbols)).bit_length() + 4))
    share = _shares(counts, scale)
    begin = np.cumsum(share) - share
    blocks, marks, word = [], [], 0
    for at in range(0, len(ids), BLOCK):
        block = _encode_block(entries[at:at + BLOCK], share, begin, scale)
        part = ids[at:at + BLOCK]
        marks.append((word, len(part), zlib.crc32(part.tobytes())))
        word += len(block)
        blocks.append(block)
    return b"".join([
        _HEADER.pack(MAGIC, scale, len(symbols), len(blocks), len(ids)), symbols.tobytes(),
        share.astype("<u4").tobytes(), np.array(marks, _CHECKPOINT).tobytes(), *(b.tobytes() for b in blocks)])


def decode(segment: bytes, only: int | None = None) -> np.ndarray:
    """The ids of a segment, or of its block ``only``; a damaged block raises ValueError."""
    magic, scale, entries, blocks, _ = _HEADER.unpack_from(segment)
    if magic != MAGIC:
        raise ValueError("not a token id segment")
    at = _HEADER.size
    symbols = np.frombuffer(segment, "<u4", entries, at)
    share = np.frombuffer(segment, "<u4", entries, at + 4 * entries).astype(np.uint64)
    at += 8 * entries
    marks = np.frombuffer(segment, _CHECKPOINT, blocks, at)
    words = np.frombuffer(segment, "<u4", offset=at + marks.nbytes)
    begin = np.cumsum(share) - share
    entry_of = np.repeat(np.arange(entries), share.astype(np.int64))
    ends = [*marks["word"][1:], len(words)]
    out = []
    for i in range(blocks) if only is None else [only]:
        part = symbols[_decode_block(
            words[int(marks["word"][i]):int(ends[i])], int(marks["ids"][i]), entry_of, share, begin, scale)]
        if zlib.crc32(part.tobytes()) != marks["crc"][i]:
            raise ValueError(f"damaged block {i}")
        out.append(part)
    return np.concatenate(out)
