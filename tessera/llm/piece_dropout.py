"""Encode texts with a SentencePiece merge model, skipping merges at random.

Encoding merges neighbouring pieces, best score first, as the model does. Each
merge that comes up is first put to a keyed hash of the seed, the document, the
word's place in it and the merge's place in the word; with probability
``dropout`` it is skipped for good. So a word may be cut differently each time
it occurs. The same seed gives the same pieces again, another seed other ones,
and all of them decode to the very text. With a dropout of 0 the ids are the
model's own.

Pieces of these models never span the end of a word, so words are encoded on
their own, many at a time. Each worker remembers the ways it has cut a common word, by
the merges that were skipped, and works out only new ones.

Defined results for odd rows: a null or empty text has no ids and decodes to
an empty text; characters that the model lacks, and the model's own sign for
spaces, become bytes; rows that repeat a document get equal ids; a null id
counts as 0; an empty table gives an empty result. Columns other than id and
text are not read.
"""

from __future__ import annotations

import os
import re
from collections import Counter
from collections.abc import Iterator
from heapq import heapify, heappop, heappush
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tessera.llm.words import in_batches, mix
from tessera.session import ship_package
from tessera.sources.tables import read_table

LONG = 50  # characters; longer words are merged one by one and not remembered
SPACE = "▁"
_WORD = re.compile(" *[^ ]+| +").findall
_NONE = np.iinfo(np.int64).max
_NO_CODES = np.zeros(0, np.int64)


def _code(begin, middle, end):
    """A merge by its place: where its pieces begin, meet and end."""
    return begin << 32 | middle - begin << 16 | end - begin


class PieceEncoder:
    """A merge model from the content of its file, with merge dropout."""

    def __init__(self, model: bytes, dropout: float = 0.1, seed: int = 0, keep: int = 1_000_000):
        from sentencepiece import SentencePieceProcessor

        pieces = SentencePieceProcessor(model_proto=model)
        names = [pieces.id_to_piece(i) for i in range(len(pieces))]
        plain = [not (pieces.is_byte(i) or pieces.is_control(i) or pieces.is_unknown(i)) for i in range(len(pieces))]
        ids = {name: i for i, name in enumerate(names) if plain[i]}
        self.byte_ids = [pieces.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.raw = [n.replace(SPACE, " ").encode() if p else b"" for n, p in zip(names, plain)]
        for b, i in enumerate(self.byte_ids):
            self.raw[i] = bytes([b])
        self.char = np.full(0x110000, -1, np.int32)
        for name, i in ids.items():
            if len(name) == 1:
                self.char[ord(name)] = i
        self.char[ord(" ")], self.char[ord(SPACE)] = self.char[ord(SPACE)], -1
        # Ranks follow the scores, best first; equal scores share a rank.
        scores = np.array([pieces.get_score(i) for i in range(len(pieces))])
        self.rank = np.unique(-scores, return_inverse=True)[1].astype(np.int64)
        merges = sorted((ids[name[:cut]] << 32 | ids[name[cut:]], i) for name, i in ids.items()
                        for cut in range(1, len(name)) if name[:cut] in ids and name[cut:] in ids)
        self.pairs, self.merged = np.array(merges, np.int64).reshape(-1, 2).T.copy()
        self.limit = np.uint64(int(dropout * ((1 << 64) - 1)))
        self.keep = keep
        self.after_pair = dict(zip(self.pairs.tolist(), self.merged.tolist()))
        self._forget()

    def _forget(self) -> None:
        """Start with one way, which stands for words that are not remembered."""
        self.known: dict[str, int] = {}
        self.word, self.ids = [""], [b""]
        # The merges of way i are code[first[i]:first[i] + count[i]]; the way that skips merge j as well is
        # child[j], or -1 while unknown, and a way came from merge born[i] of another, or -1.
        self.first, self.count, self.born = np.zeros(1, np.int64), np.zeros(1, np.int64), np.full(1, -1)
        self.code, self.child = _NO_CODES, _NO_CODES

    def _merge(self, words: list[str], skipped: np.ndarray = _NO_CODES,
               keys: np.ndarray | None = None) -> tuple[list[bytes], np.ndarray, np.ndarray]:
        """The ids of each word, as little-endian 32-bit integers; its merges in order; and their number.

        ``skipped`` holds merges to leave out, sorted, with places in the joined words; or else each word's
        key decides.
        """
        points = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), "<u4")
        sizes = np.array([len(w) for w in words])
        piece = self.char[points].astype(np.int64)
        word = np.repeat(np.arange(len(words)), sizes)
        first = np.cumsum(sizes) - sizes
        begin = np.arange(len(points))
        end = begin + 1
        done: list[tuple] = []
        merges = [(_NO_CODES, _NO_CODES)]
        joined = np.full(len(piece), -1)  # what each piece and the next one merge to
        changed = np.arange(len(piece) - 1)
        while len(piece):
            left, right = piece[changed], piece[changed + 1]
            changed = changed[(word[changed] == word[changed + 1]) & (left >= 0) & (right >= 0)]
            pair = piece[changed] << 32 | piece[changed + 1]
            at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
            able = self.pairs[at] == pair
            if len(skipped):
                code = _code(begin[changed], begin[changed + 1], end[changed + 1])
                able &= skipped[np.minimum(np.searchsorted(skipped, code), len(skipped) - 1)] != code
            if keys is not None and self.limit:
                code = _code(begin[changed], begin[changed + 1], end[changed + 1]) - (first[word[changed]] << 32)
                able &= mix(code.view(np.uint64) ^ keys[word[changed]]) >= self.limit
            joined[changed[able]] = self.merged[at[able]]
            # The best merge of each word; of equal ones the leftmost.
            able = np.flatnonzero(joined >= 0)
            order = (self.rank[joined[able]] << 32) | able
            best = np.full(len(words), _NONE)
            starts = np.flatnonzero(np.diff(word[able], prepend=-1))
            if len(able):
                best[word[able[starts]]] = np.minimum.reduceat(order, starts)
            busy = best[word] != _NONE
            done.append((begin[~busy], end[~busy], piece[~busy]))
            chosen = best[best != _NONE] & 0xFFFFFFFF
            owner = word[chosen]
            merges.append((owner, _code(begin[chosen], begin[chosen + 1], end[chosen + 1]) - (first[owner] << 32)))
            piece[chosen] = joined[chosen]
            end[chosen] = end[chosen + 1]
            busy[chosen + 1] = False
            chosen = (np.cumsum(busy) - 1)[chosen]
            piece, word, begin, end, joined = (x[busy] for x in (piece, word, begin, end, joined))
            changed = np.concatenate([chosen[chosen > 0] - 1, chosen])
            joined[changed] = -1
            changed = changed[changed < len(piece) - 1]
        begin, end, piece = map(np.concatenate, zip(*done)) if done else (np.zeros(0, np.int64),) * 3
        order = np.argsort(begin)
        begin, piece = begin[order], piece[order]
        cuts = np.searchsorted(begin, np.append(first, len(points)))
        ids = piece.astype("<i4")
        plain = np.ones(len(words), bool)
        plain[np.searchsorted(first, begin[piece < 0], side="right") - 1] = False
        data = ids.tobytes()
        owner, code = map(np.concatenate, zip(*merges))
        return ([data[4 * a:4 * b] if ok else self._with_bytes(points[begin[a:b]], ids[a:b])
                 for a, b, ok in zip(cuts[:-1], cuts[1:], plain)],
                code[np.argsort(owner, kind="stable")], np.bincount(owner, minlength=len(words)))

    def _merge_long(self, word: str, key: int) -> bytes:
        """The ids of one word by an agenda of merges, for words of any length."""
        points = np.frombuffer(word.encode("utf-32-le", "surrogatepass"), "<u4")
        piece, n = self.char[points].tolist(), len(word)
        after, before = [*range(1, n + 1), n], [*range(-1, n)]

        def candidate(a: int, b: int) -> list[tuple[int, int, int, int, int]]:
            merged = self.after_pair.get(piece[a] << 32 | piece[b]) if 0 <= a and b < n and min(
                piece[a], piece[b]) >= 0 else None
            return [] if merged is None else [(int(self.rank[merged]), a, b, after[b], merged)]

        agenda = [c for a in range(n - 1) for c in candidate(a, a + 1)]
        heapify(agenda)
        while agenda:
            _, a, b, end, merged = heappop(agenda)
            if after[a] != b or after[b] != end or self.limit and mix(
                    np.array([_code(a, b, end) ^ key], np.uint64))[0] < self.limit:
                continue
            piece[a], after[a], after[b], before[end] = merged, end, -1, a
            for new in (*candidate(before[a], a), *candidate(a, end)):
                heappush(agenda, new)
        begin = np.flatnonzero(np.array(after[:n]) >= 0)
        return self._with_bytes(points[begin], np.array(piece)[begin])

    def _with_bytes(self, points: np.ndarray, ids: np.ndarray) -> bytes:
        out: list[int] = []
        for point, i in zip(points.tolist(), ids.tolist()):
            out += [i] if i >= 0 else [self.byte_ids[b] for b in chr(point).encode("utf-8", "surrogatepass")]
        return np.array(out, "<i4").tobytes()

    def _add(self, words: list[str], born: np.ndarray, skipped: np.ndarray = _NO_CODES) -> None:
        """Remember a new way of each word."""
        ids, code, count = self._merge(words, skipped)
        self.first = np.append(self.first, len(self.code) + np.cumsum(count) - count)
        self.count, self.born = np.append(self.count, count), np.append(self.born, born)
        self.code, self.child = np.append(self.code, code), np.append(self.child, np.full(len(code), -1))
        self.word += words
        self.ids += ids

    def _branch(self, merges: np.ndarray) -> None:
        """Add the ways that skip one more merge each than the way the merge belongs to."""
        way = lambda merge: np.searchsorted(self.first, merge, side="right") - 1
        words = [self.word[i] for i in way(merges).tolist()]
        sizes = np.array([len(w) for w in words])
        start, merge, skipped = np.cumsum(sizes) - sizes, merges, []
        while len(merge):
            skipped.append(self.code[merge] + (start << 32))
            merge = self.born[way(merge)]
            start, merge = start[merge >= 0], merge[merge >= 0]
        self.child[merges] = len(self.ids) + np.arange(len(merges))
        self._add(words, merges, np.sort(np.concatenate(skipped)))

    def encode(self, texts: list[str | None], keys: np.ndarray) -> list[np.ndarray]:
        """The ids of each text; its key decides which merges are skipped."""
        if len(self.ids) > self.keep:
            self._forget()
        split = [_WORD(" " + t) if t else [] for t in texts]
        words, sizes = list(chain.from_iterable(split)), np.array([len(s) for s in split], np.int64)
        times = Counter(words)
        unknown = times.keys() - self.known.keys()
        passing = [w for w in unknown if times[w] == 1 or len(w) > LONG]  # not worth remembering
        new = list(unknown.difference(passing))
        self.known.update(zip(new, range(len(self.ids), len(self.ids) + len(new))))
        self.known.update(dict.fromkeys(passing, 0))
        if new:
            self._add(new, np.full(len(new), -1))
        way = np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))
        place = np.arange(len(words)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        key = mix(place.astype(np.uint64) ^ np.repeat(keys, sizes))
        left = np.arange(len(words) if self.limit else 0)
        while len(left):
            # Follow each word's way up to the first merge that is skipped, then go on with the way without it.
            count = self.count[way[left]]
            owner = np.repeat(left, count)
            merge = np.arange(len(owner)) + np.repeat(self.first[way[left]] - np.cumsum(count) + count, count)
            skips = np.flatnonzero(mix(self.code[merge].view(np.uint64) ^ key[owner]) < self.limit)
            skips = skips[np.diff(owner[skips], prepend=-1) != 0]
            left, merge = owner[skips], merge[skips]
            unknown = np.unique(merge[self.child[merge] < 0])
            if len(unknown):
                self._branch(unknown)
            way[left] = self.child[merge]
        ids = list(map(self.ids.__getitem__, way.tolist()))
        short = []
        for i in np.flatnonzero(way == 0).tolist():
            if len(words[i]) > LONG:
                ids[i] = self._merge_long(words[i], int(key[i]))
            else:
                short.append(i)
        for i, cut in zip(short, self._merge([words[i] for i in short], keys=key[short])[0] if short else ()):
            ids[i] = cut
        for word in passing:
            del self.known[word]
        ends = np.cumsum(sizes).tolist()
        return [np.frombuffer(b"".join(ids[a:b]), "<i4") for a, b in zip([0, *ends], ends)]

    def decode(self, ids: np.ndarray) -> str:
        """The text that was encoded; its first piece carries a space that is not part of it."""
        return b"".join(map(self.raw.__getitem__, ids.tolist()))[1:].decode("utf-8", "surrogatepass")


_encoders: dict[tuple, PieceEncoder] = {}


def _encoder(model: bytes, dropout: float, seed: int) -> PieceEncoder:
    """This worker's encoder with the words it has met."""
    key = (hash(model), dropout, seed)
    if key not in _encoders:
        _encoders[key] = PieceEncoder(model, dropout, seed)
    return _encoders[key]


def encode_pieces(docs: DataFrame, model: str = "piece_bpe_32k.model", dropout: float = 0.1,
                  seed: int = 0) -> DataFrame:
    """doc_id, ids of the text, and whether they decode to the very text.

    A bare file name is looked up in the folder that TOKENIZER_DIR names.
    """
    spark = docs.sparkSession
    ship_package(spark)
    with open(model if os.sep in model else os.path.join(os.environ["TOKENIZER_DIR"], model), "rb") as file:
        source = spark.sparkContext.broadcast(file.read())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(source.value, dropout, seed)
        for table in in_batches(batches):
            texts = table["text"].to_pylist()
            keys = table["doc_id"].fill_null(0).to_numpy().astype(np.uint64)
            ids = encoder.encode(texts, mix(keys, seed + 1))
            ends = np.cumsum([0, *map(len, ids)])
            yield pa.RecordBatch.from_arrays(
                [table["doc_id"].combine_chunks(),
                 pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(ids), pa.int32())),
                 pa.array([encoder.decode(i) == (t or "") for i, t in zip(ids, texts)])],
                ["doc_id", "ids", "lossless"])

    return docs.select("doc_id", "text").mapInArrow(encode, "doc_id long, ids array<int>, lossless boolean")


def varied_pieces(spark: SparkSession, root: str) -> DataFrame:
    """The ids of every document, encoded with merge dropout."""
    return encode_pieces(read_table(spark, root, "documents"))
