"""Remove passages that repeat across a corpus, found with suffix subtrees.

A suffix starts at each word that has ``width`` words from it on. Its path in
the corpus's suffix tree, cut at that depth, is kept as 64 bits: a hash of its
first words, then one of all ``width`` words, so sorted paths are the leaves of
the tree in order. Variable-length path prefixes, read off some chunks, split
the paths into groups of equal size that fit in memory. In a group's subtree
every node at full depth with several leaves is a repeat; all its leaves but
the first in the corpus are removed, and neighbouring removed windows join up
to the maximal repeated passage.

Two different windows share a path with a probability of about 2**-64 per
pair: none is expected below a few billion words.

Defined results for odd rows: a null text has no words and stays null; texts
shorter than ``width`` words are never changed; of rows that repeat an id, one
counts as earlier; a null id comes after all others; an empty table gives an
empty result. Every input column passes through.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.llm.chunks import (ask, gather_answers, group_count, load_chunk, store_chunks, unpack,
                                unpack_sorted)
from tessera.llm.words import Words, span_hashes
from tessera.session import ship_package
from tessera.sources.tables import read_table

WIDTH = 20
PREFIX = 4
PLANNING_CHUNKS = 32
_PREFIX_BITS = np.uint64(16)


class _Suffixes:
    """The suffixes of a chunk whose documents are in id order."""

    def __init__(self, chunk: pa.Table, width: int):
        ids = chunk["doc_id"].fill_null(np.iinfo(np.int64).max).to_numpy()
        self.order = np.argsort(ids, kind="stable")
        self.ids = ids[self.order]
        self.texts = chunk["text"].combine_chunks().take(pa.array(self.order))
        self.words = Words(self.texts)
        hashes = self.words.hashes()
        self.at, whole = self.words.windows(hashes, width)
        prefix = span_hashes(hashes, self.at, self.at + min(PREFIX, width))
        head = np.uint64(64) - _PREFIX_BITS
        self.path = (prefix >> head << head) | (whole >> _PREFIX_BITS)
        self.paths, self.first, self.leaf = np.unique(self.path, return_index=True, return_inverse=True)

    def question(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Paths, the document in which each comes first, and the ids of the documents."""
        documents = self.words.text[self.at[self.first]].astype(np.uint16)
        return self.paths, documents, self.ids


def _prefixes(chunks: DataFrame, groups: int, width: int) -> np.ndarray:
    """Path prefixes that split suffixes into about equal groups.

    They are read off at most PLANNING_CHUNKS chunks and only decide where a
    group ends, never what is found.
    """
    def quantiles(batches):
        for batch in batches:
            for data in batch["data"]:
                paths = _Suffixes(load_chunk(data.as_py()), width).paths
                picked = paths[np.linspace(0, len(paths) - 1, 4 * groups).astype(np.int64)] if len(paths) else paths
                yield pa.RecordBatch.from_arrays([pa.array(picked.view(np.int64))], ["path"])

    seen = chunks.limit(PLANNING_CHUNKS).mapInArrow(quantiles, "path long").toPandas()["path"].to_numpy()
    paths = np.sort(seen.astype(np.int64).view(np.uint64))
    return np.unique(paths[np.arange(1, groups) * len(paths) // groups]) if len(paths) else paths


def _later_leaves(group: pa.Table) -> pa.Table:
    """For each chunk of a group, a bit per path: does it also start in an earlier document elsewhere?"""
    paths, ids, chunk = [], [], []
    for i, (keys, notes, about) in enumerate(zip(*(group[c].to_pylist() for c in ("keys", "notes", "about")))):
        paths.append(unpack_sorted(keys))
        ids.append(np.cumsum(unpack(about, np.int64))[unpack(notes, np.uint16)])
        chunk.append(np.full(len(paths[-1]), group["chunk"][i].as_py()))
    sizes = [len(p) for p in paths]
    paths, ids, chunk = map(np.concatenate, (paths, ids, chunk))
    order = np.argsort(paths, kind="stable")
    ordered = paths[order]
    same = ordered[1:] == ordered[:-1]
    leaves = order[np.concatenate([same, [False]]) | np.concatenate([[False], same])]
    leaves = leaves[np.lexsort((chunk[leaves], ids[leaves], paths[leaves]))]
    later = np.zeros(len(paths), bool)
    later[leaves[1:]] = paths[leaves[1:]] == paths[leaves[:-1]]
    rows = [(c, b, np.packbits(bits).tobytes()) for c, b, bits in zip(
        group["chunk"].to_pylist(), group["bucket"].to_pylist(), np.split(later, np.cumsum(sizes)[:-1])) if bits.any()]
    columns = list(zip(*rows)) or [(), (), ()]
    return pa.table([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.binary()))],
                    ["chunk", "bucket", "answer"])


def _cut(words: Words, texts: list, gone: np.ndarray) -> list:
    """The texts without the words marked in ``gone`` and the white space after each."""
    follows = np.append(words.start[1:], 0)
    last = np.append(words.text[1:] != words.text[:-1], True) if len(words) else np.zeros(0, bool)
    follows[last] = words.bounds[words.text[last] + 1] - 1
    edges = np.zeros(len(words.buffer) + 1, np.int8)
    edges[words.start[gone]] += 1
    edges[follows[gone]] -= 1
    stays = np.cumsum(edges[:-1], dtype=np.int8) == 0
    kept = words.buffer[stays].tobytes()
    ends = np.concatenate([[0], np.cumsum(stays)])[words.bounds]
    changed = np.zeros(len(texts), bool)
    changed[words.text[gone]] = True
    return [kept[ends[i]:ends[i + 1] - 1].decode("utf-8", "surrogatepass") if changed[i] else t
            for i, t in enumerate(texts)]


def remove_repeats(docs: DataFrame, width: int = WIDTH) -> DataFrame:
    """Cut every word covered by a window of ``width`` words that also starts earlier in the corpus.

    All columns come back, with ``text`` shortened, ``n_chars`` (if there)
    brought up to date, and the added ``n_words`` and ``n_removed``. Windows
    are judged on the input, not on what is left of it.
    """
    ship_package(docs.sparkSession)
    chunks = store_chunks(docs.drop("n_words", "n_removed"))
    cuts = _prefixes(chunks, group_count(chunks), width)
    answers = (ask(chunks, lambda chunk: _Suffixes(chunk, width).question(), cuts)
               .groupBy("bucket").applyInArrow(_later_leaves, "chunk long, bucket long, answer binary"))

    def cut(chunk: pa.Table, answers: pa.Table) -> pa.Table:
        table = load_chunk(chunk["data"][0].as_py())
        suffixes = _Suffixes(table, width)
        later = gather_answers(answers, suffixes.paths, cuts, lambda bits, n: np.unpackbits(
            np.frombuffer(bits, np.uint8), count=n).astype(bool), False)
        again = later[suffixes.leaf]
        again |= suffixes.first[suffixes.leaf] != np.arange(len(again))
        edges = np.zeros(len(suffixes.words) + width + 1, np.int64)
        edges[suffixes.at[again]] += 1
        edges[suffixes.at[again] + width] -= 1
        gone = np.cumsum(edges)[:len(suffixes.words)] > 0
        texts = _cut(suffixes.words, suffixes.texts.to_pylist(), gone)
        removed = np.bincount(suffixes.words.text[gone], minlength=len(texts))
        table = table.take(pa.array(suffixes.order))
        new = {"text": texts}
        if "n_chars" in table.column_names:
            new["n_chars"] = [len(t) if r else n for t, r, n in zip(texts, removed, table["n_chars"].to_pylist())]
        for name, values in new.items():
            at = table.column_names.index(name)
            table = table.set_column(at, name, pa.array(values, table.schema.field(name).type))
        return (table.append_column("n_words", pa.array(suffixes.words.per_text, pa.int64()))
                .append_column("n_removed", pa.array(removed, pa.int64())))

    schema = T.StructType([*(T.StructField(f.name, f.dataType) for f in docs.drop("n_words", "n_removed").schema),
                           T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType())])
    return chunks.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInArrow(cut, schema)


def repeats_removed(spark: SparkSession, root: str) -> DataFrame:
    """Per document, how many words repeat an earlier passage, and a digest of the others."""
    kept = F.btrim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return remove_repeats(read_table(spark, root, "documents").select("doc_id", "text")).select(
        "doc_id", "n_words", "n_removed", F.sha2(kept, 256).alias("kept_sha256"))
