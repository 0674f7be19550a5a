"""Score texts with a language model learned from the corpus itself.

The model is a probabilistic suffix tree over the bytes of the lower-cased
words of the training documents, joined by single spaces and ended by a line
feed. Beside it stands a simple baseline: how frequent each word is in the
training documents.

The tree grows with the corpus, and so do the word counts. Both stay
distributed, and each chunk of documents asks for what its own strings and
words need. Strings are dealt out by the ``TOP`` bytes before their last one,
nearest first, so a group has all that follows its contexts and grows that part
of the tree. Only the tree of shorter contexts is known to all groups.

Defined results for odd rows: a null or blank text consists of its end alone;
rows that repeat a document are counted and scored once each; a null id counts
as training text; with no training rows both scores are still defined; an empty
table gives an empty result. Columns other than id and text are not read.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import suffix_model
from tessera.llm.chunks import (ask, even_cuts, gather_answers, group_count, load_chunk, pack, store_chunks, unpack,
                                unpack_sorted)
from tessera.llm.words import Words
from tessera.session import run_folder, ship_package
from tessera.sources.tables import read_table

TOP = 4
PLANNING_CHUNKS = 32
END_WORD = np.uint64(0x5DEECE66D1234567)
_SPREAD = 0x9E3779B97F4A7C15  # odd, so multiplying by it can be undone
_GATHER = np.uint64(pow(_SPREAD, -1, 1 << 64))
_END, _SPACE = 10, 32


def _strings(words: Words, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Each byte of the normalised texts after the ``depth`` bytes before it, turned; and where each text begins."""
    data = words.buffer.copy()
    kept = np.zeros(len(data) + 1, np.int8)
    kept[words.start] += 1
    kept[words.stop] -= 1
    kept = np.cumsum(kept[:-1], dtype=np.int8).astype(bool)
    between = words.stop[:-1][words.text[1:] == words.text[:-1]]
    kept[between], data[between] = True, _SPACE
    kept[words.bounds[1:] - 1] = True
    data = data[kept]
    ends = np.flatnonzero(data == _END)
    sizes = np.diff(ends, prepend=-1)
    # Line feeds before each text keep its strings clear of the text before it.
    place = np.arange(8, 8 + len(data)) + np.repeat(np.arange(1, len(ends) + 1) * depth, sizes)
    spaced = np.full(8 + len(data) + len(ends) * depth, _END, np.uint8)
    spaced[place] = data
    eights = np.ndarray(len(spaced) - 7, "<u8", spaced, strides=(1,))
    return eights[place - 8] >> np.uint64(64 - 8 * depth) << np.uint64(8) | data, ends + 1 - sizes


def _firsts(ordered: np.ndarray) -> np.ndarray:
    """Where each distinct value of a sorted array begins."""
    return np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1])[:len(ordered)])


def _count_words(chunk: pa.Table) -> tuple[np.ndarray, np.ndarray, None]:
    """A chunk's distinct words, each with its count in training texts."""
    words = Words(chunk["text"].combine_chunks(), lower=True)
    training = chunk["training"].to_numpy()
    keys = np.concatenate([words.hashes(), np.full(len(training), END_WORD)])
    distinct, at = np.unique(keys, return_inverse=True)
    counts = np.bincount(at, np.concatenate([training[words.text], training]), len(distinct))
    return distinct, counts.astype(np.uint32), None


def _turned(strings: np.ndarray, depth: int) -> np.ndarray:
    """Strings with the bytes before the last in reverse, so that in order they follow the tree; undoes itself."""
    before = (strings >> np.uint64(8)).byteswap() >> np.uint64(64 - 8 * depth)
    return before << np.uint64(8) | strings & np.uint64(255)


def _count_strings(chunk: pa.Table, depth: int) -> tuple[np.ndarray, np.ndarray, None]:
    """A chunk's distinct strings of depth + 1 bytes, turned, each with its count in training texts."""
    strings, first = _strings(Words(chunk["text"].combine_chunks(), lower=True), depth)
    training = np.repeat(chunk["training"].to_numpy(), np.diff(first, append=len(strings)))
    # The mark of training texts is the lowest bit, so one plain sort brings strings and marks together.
    marked = np.sort(strings << np.uint64(1) | training)
    strings = marked >> np.uint64(1)
    begin = _firsts(strings)
    counts = np.diff(np.append(np.uint32(0), np.cumsum(marked & np.uint64(1), dtype=np.uint32))[np.append(begin, len(strings))])
    return strings[begin], counts, None


def _count_short(chunk: pa.Table) -> tuple[np.ndarray, np.ndarray, None]:
    """The distinct strings of TOP bytes in a chunk's training texts, spread over all keys, and their counts."""
    training = chunk.filter(chunk["training"])
    strings = _strings(Words(training["text"].combine_chunks(), lower=True), TOP - 1)[0].astype(np.uint32)
    strings, counts = np.unique(strings, return_counts=True)
    keys = strings.astype(np.uint64) * np.uint64(_SPREAD)
    order = np.argsort(keys)
    return keys[order], counts[order].astype(np.uint32), None


def _sum_group(group: pa.Table) -> tuple[list[np.ndarray], np.ndarray, np.ndarray, np.ndarray]:
    """Each row's keys; the distinct keys of the group, their totals, and each key's place among them."""
    keys = [unpack_sorted(k) for k in group["keys"].to_pylist()]
    counts = np.concatenate([unpack(n, np.uint32) for n in group["notes"].to_pylist()])
    distinct, at = np.unique(np.concatenate(keys), return_inverse=True)
    return keys, distinct, np.bincount(at, counts, len(distinct)).astype(np.int64), at


def _rounded(values: np.ndarray) -> np.ndarray:
    """Values to 16 significant bits, which leaves the lowest byte of each float empty for compression."""
    bits = values.astype(np.float32).view(np.uint32)
    return (bits + np.uint32(128) & np.uint32(0xFFFFFF00)).view(np.float32)


def _top(chunks: DataFrame, groups: int) -> list[suffix_model.Level]:
    """The tree of contexts shorter than TOP bytes."""
    def total(group: pa.Table) -> pa.Table:
        _, distinct, totals, _ = _sum_group(group)
        return pa.table({"string": _turned(distinct * _GATHER, TOP - 1).view(np.int64), "n": totals})

    found = (ask(chunks, _count_short, even_cuts(groups))
             .groupBy("bucket").applyInArrow(total, "string long, n long").toPandas())
    return suffix_model.extend([], found["string"].to_numpy(np.int64).view(np.uint64), found["n"].to_numpy(np.int64), TOP - 1)


def _string_cuts(chunks: DataFrame, groups: int, depth: int) -> np.ndarray:
    """Turned strings that cut a sample into groups of like size, never between strings with the same TOP bytes."""
    def some(batches):
        for batch in batches:
            for data in batch["data"]:
                keys = _count_strings(load_chunk(data.as_py()), depth)[0]
                yield pa.RecordBatch.from_arrays([pa.array(keys[::1 + len(keys) // 10_000].view(np.int64))], ["key"])

    seen = chunks.limit(PLANNING_CHUNKS).mapInArrow(some, "key long").toPandas()["key"].to_numpy(np.int64).view(np.uint64)
    low = np.uint64(8 * (depth + 1 - TOP))
    at = np.arange(1, groups) * len(seen) // groups
    return np.unique(np.sort(seen)[at] >> low << low) if len(seen) else np.zeros(0, np.uint64)


def _word_totals(group: pa.Table) -> pa.Table:
    """Each chunk's answer, and a row without chunk with the group's number of words, distinct and all."""
    keys, _, totals, at = _sum_group(group)
    parts = np.split(totals[at], np.cumsum([len(k) for k in keys])[:-1])
    n = len(keys)
    return pa.table({
        "chunk": pa.array([*group["chunk"].to_pylist(), None], pa.int64()),
        "bucket": pa.array([*group["bucket"].to_pylist(), None], pa.int64()),
        "answer": pa.array([*map(pack, parts), None], pa.binary()),
        "distinct": pa.array([0] * n + [int((totals > 0).sum())]),
        "total": pa.array([0] * n + [int(totals.sum())])})


def _sum_by_text(strings: np.ndarray, first: np.ndarray, distinct: np.ndarray, likely: np.ndarray) -> np.ndarray:
    """Sums of the strings' values for up to 256 texts, whose numbers fill the byte that strings leave free."""
    text = np.repeat(np.arange(len(first), dtype=np.uint64), np.diff(first, append=len(strings)))
    marked = np.sort(strings << np.uint64(8) | text)
    strings = marked >> np.uint64(8)
    begin = _firsts(strings)
    values = np.repeat(likely[np.searchsorted(distinct, strings[begin])], np.diff(begin, append=len(strings)))
    return np.bincount((marked & np.uint64(255)).astype(np.int64), values, len(first))


def score_texts(docs: DataFrame, training: Column, depth: int = suffix_model.DEPTH) -> DataFrame:
    """Score every document (doc_id, text) with models learned from those where ``training`` holds.

    Scores are log10 probabilities of whole texts; ``n_known`` counts the
    tokens that occur in the training texts, ``train_tokens`` all of those.
    """
    spark = docs.sparkSession
    ship_package(spark)
    rows = docs.select("doc_id", "text", F.coalesce(training, F.lit(True)).alias("training"))
    chunks = store_chunks(rows)
    groups = group_count(chunks)
    cuts = even_cuts(groups)

    top = spark.sparkContext.broadcast(_top(chunks, groups))
    string_cuts = _string_cuts(chunks, groups, depth)

    def likelihoods(group: pa.Table) -> pa.Table:
        keys, distinct, totals, at = _sum_group(group)
        strings = _turned(distinct, depth)
        tree = suffix_model.extend(top.value, strings, totals, depth)
        likely = _rounded(np.log10(suffix_model.probability(tree, strings)))
        parts = np.split(likely[at], np.cumsum([len(k) for k in keys])[:-1])
        return pa.table({"chunk": group["chunk"], "bucket": group["bucket"],
                         "answer": pa.array([*map(pack, parts)], pa.binary())})

    of_strings = (ask(chunks, lambda chunk: _count_strings(chunk, depth), string_cuts)
                  .groupBy("bucket").applyInArrow(likelihoods, "chunk long, bucket long, answer binary"))

    path = run_folder(spark, "word-counts")
    (ask(chunks, _count_words, cuts).groupBy("bucket")
     .applyInArrow(_word_totals, "chunk long, bucket long, answer binary, distinct long, total long")
     .write.parquet(path))
    answers = spark.read.parquet(path)
    sums = answers.filter("chunk is null").agg(F.sum("distinct").alias("v"), F.sum("total").alias("n")).first()
    distinct, total = sums["v"] or 0, sums["n"] or 0

    def score(chunk: pa.Table, answers: pa.Table) -> pa.Table:
        table = load_chunk(chunk["data"][0].as_py())
        words = Words(table["text"].combine_chunks(), lower=True)
        n = len(table)
        keys, at = np.unique(np.concatenate([words.hashes(), np.full(n, END_WORD)]), return_inverse=True)
        of_words = answers.filter(pa.compute.invert(answers["of_strings"]))
        counts = gather_answers(of_words, keys, cuts, lambda data, _: unpack(data, np.int64), 0)
        text = np.concatenate([words.text, np.arange(n)])
        frequency = np.log10((counts + 0.5) / (total + 0.5 * (distinct + 1)))
        strings, first = _strings(words, depth)
        unique = np.sort(strings)
        unique = unique[_firsts(unique)]
        likely = gather_answers(answers.filter(answers["of_strings"]), unique, string_cuts,
                                lambda data, _: unpack(data, np.float32), 0.0)
        sums = [_sum_by_text(strings[a:b], first[i:i + 256] - a, unique, likely) for i, a, b in zip(
            range(0, n, 256), first[::256], np.append(first[256::256], len(strings)))]
        return pa.table({
            "doc_id": table["doc_id"], "held_out": pa.compute.invert(table["training"]),
            "n_tokens": words.per_text + 1,
            "n_known": np.bincount(text, counts[at] > 0, n).astype(np.int64),
            "train_tokens": np.full(n, total, np.int64),
            "base_score": np.bincount(text, frequency[at], n),
            "score": np.concatenate(sums)})

    both = (answers.filter("chunk is not null").select("chunk", "bucket", "answer", F.lit(False).alias("of_strings"))
            .unionByName(of_strings.withColumn("of_strings", F.lit(True))))
    return (chunks.groupBy("chunk").cogroup(both.groupBy("chunk"))
            .applyInArrow(score, "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, "
                                 "base_score double, score double"))


def scored_documents(spark: SparkSession, root: str) -> DataFrame:
    """Scores of all documents by models that four fifths of them train, picked by a checksum of the id."""
    training = F.crc32(F.col("doc_id").cast("string")) % 5 != 1
    return score_texts(read_table(spark, root, "documents"), training)
