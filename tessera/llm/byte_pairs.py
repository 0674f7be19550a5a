"""Encode texts by byte pair ranks, also words of many megabytes, and decode the ids again.

A text is split by a pattern, and the bytes of each part are merged on their own:
always the neighbouring pair of lowest rank, of equal ones the leftmost. Pairs
wait in one bucket per rank, which holds their places in a linked list. A bitmap
of two levels marks the ranks that have pairs; its lowest bit names the next
one. A merge looks at two new pairs only, and the entries of pairs that it broke
are skipped when they come up. So a part costs time in proportion to its length
however long it is, where looking for the lowest pair again after each merge
would cost the square.

Workers remember the ids of short parts they have met, which never changes a
result. What counts as a letter or number follows the Unicode tables of the
installed ``regex`` library.

Defined results for odd rows: a null or empty text has no ids and decodes to no
bytes; rows that repeat a document get equal ids; ids may be null; an empty
table gives an empty result. Columns other than id and text are not read.
"""

from __future__ import annotations

import base64
import os
from array import array
from collections.abc import Iterator
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.words import in_batches
from tessera.session import ship_package
from tessera.sources.tables import read_table

#: The split pattern that the rank files of this family were made with.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# A part never spans this place, so long texts are split one stretch at a time.
_BREAK = regex.compile(r"(?<=\S)(?= \S)")
_STRETCH = 1 << 20


def merge(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The ids of one part of a text; ``ranks`` holds every single byte."""
    size, rank_of = len(piece), ranks.get
    after = [*range(1, size + 2)]  # start of the next token, for each token's start
    before = [*range(-1, size)]
    pair = [rank_of(piece[start:start + 2], -1) for start in range(size - 1)] + [-1, -1]
    buckets: dict[int, list[int]] = {}  # places of the pairs of each rank, as heaps
    for start, rank in enumerate(pair):
        if rank in buckets:
            buckets[rank].append(start)
        else:
            buckets[rank] = [start]
    del buckets[-1]
    words: dict[int, int] = {}  # bits of the ranks that have a bucket
    filled = 0  # bits of the words that have a bit
    for rank in buckets:
        words[rank >> 8] = words.get(rank >> 8, 0) | 1 << (rank & 255)
        filled |= 1 << (rank >> 8)

    while filled:
        word = (filled & -filled).bit_length() - 1
        bits = words[word]
        rank = (word << 8) + (bits & -bits).bit_length() - 1
        places = buckets[rank]
        start = heappop(places)
        if not places:
            del buckets[rank]
            words[word] = bits = bits & bits - 1
            if not bits:
                filled &= filled - 1
        if pair[start] != rank:
            continue
        gone = after[start]
        stop = after[start] = after[gone]
        pair[start] = pair[gone] = -1
        before[stop] = start
        for start, stop in ((start, after[stop]), (before[start], stop)):
            if start < 0 or stop > size:
                continue
            rank = pair[start] = rank_of(piece[start:stop], -1)
            if rank in buckets:
                heappush(buckets[rank], start)
            elif rank >= 0:
                buckets[rank] = [start]
                words[rank >> 8] = words.get(rank >> 8, 0) | 1 << (rank & 255)
                filled |= 1 << (rank >> 8)

    ids, start = [], 0
    while start < size:
        ids.append(ranks[piece[start:after[start]]])
        start = after[start]
    return ids


class BytePairs(dict):
    """The ids of the parts met so far, as 32-bit integers."""

    def __init__(self, source: bytes, keep: int = 1_000_000):
        super().__init__()
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, source.splitlines())}
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self.split = regex.compile(PATTERN).findall
        self.keep = keep

    def __missing__(self, part: str) -> bytes:
        piece = part.encode()
        whole = self.ranks.get(piece)
        ids = array("i", merge(piece, self.ranks) if whole is None else [whole]).tobytes()
        if len(part) <= 64:
            if len(self) >= self.keep:
                self.clear()
            self[part] = ids
        return ids

    def encode(self, text: str) -> np.ndarray:
        found, at = [], 0
        while at < len(text):
            cut = _BREAK.search(text, at + _STRETCH) if len(text) - at > _STRETCH else None
            end = cut.start() if cut else len(text)
            found += map(self.__getitem__, self.split(text[at:end]))
            at = end
        return np.frombuffer(b"".join(found), np.int32)

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids.tolist()))


_coders: dict[int, BytePairs] = {}


def _coder(source: Broadcast) -> BytePairs:
    """This worker's coder for the content of a rank file."""
    key = hash(source.value)
    if key not in _coders:
        _coders[key] = BytePairs(source.value)
    return _coders[key]


def rank_file(spark: SparkSession, path: str) -> Broadcast:
    """Send a rank file (about a megabyte, whatever the corpus) to the workers.

    A bare file name is looked up in the folder that TOKENIZER_DIR names.
    """
    with open(path if os.sep in path else os.path.join(os.environ["TOKENIZER_DIR"], path), "rb") as file:
        return spark.sparkContext.broadcast(file.read())


def encode_texts(docs: DataFrame, source: Broadcast) -> DataFrame:
    """doc_id and ids of every text."""
    ship_package(docs.sparkSession)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _coder(source)
        for table in in_batches(batches):
            ids = [coder.encode(text or "") for text in table["text"].to_pylist()]
            ends = np.cumsum([0, *map(len, ids)])
            lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(ids), pa.int32()))
            yield pa.RecordBatch.from_arrays([table["doc_id"].combine_chunks(), lists], ["doc_id", "ids"])

    return docs.select("doc_id", "text").mapInArrow(encode, "doc_id long, ids array<int>")


def decode_ids(encoded: DataFrame, source: Broadcast) -> DataFrame:
    """The rows of ``encode_texts`` with the bytes that their ids stand for, as ``decoded``."""
    ship_package(encoded.sparkSession)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _coder(source)
        for table in in_batches(batches):
            texts = [coder.decode(ids.values.to_numpy()) for ids in table["ids"]]
            yield pa.RecordBatch.from_arrays(
                [*(table[c].combine_chunks() for c in ("doc_id", "ids")), pa.array(texts, pa.binary())],
                ["doc_id", "ids", "decoded"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, ids array<int>, decoded binary")


def byte_pair_documents(spark: SparkSession, root: str, ranks: str = "byte_bpe_multi_50k.tiktoken") -> DataFrame:
    """Count and SHA-256 of every document's ids, and SHA-256 of the bytes they decode to."""
    source = rank_file(spark, ranks)
    rows = decode_ids(encode_texts(read_table(spark, root, "documents"), source), source)
    return rows.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                       F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                       F.sha2("decoded", 256).alias("decoded_sha256"))
