"""How far the sources of each language differ in their use of words, and by which words.

The terms of a language are those found in at least ``LEAST`` of its documents.
Each source gives every term a share of its text, smoothed, in billionths; two
sources differ by the sum over all terms of (p - q)^2 / (p + q). A source's own
words are those whose share there most exceeds their share in the language.

The vocabulary may outgrow any one machine, so it is sorted and numbered, and
cut into segments of ``SEGMENT`` terms. Texts are then read again: each task
sends its words, sorted and with their counts, to the segments that may hold
them, where a minimal acyclic transducer, built from the segment's terms, turns
words into ordinals. A segment with many words to read is copied to several
tasks, so a language or word that fills a third of the corpus does not end up
in one. From there on terms are numbers in the order of their bytes, which also
settles ties. All arithmetic is on whole numbers and exact.

What the driver holds is one row per segment and one per language and source;
the report itself has a row for every two sources of a language.

Defined results for odd rows: a null text, language or source counts as an empty
one; a source without any term still has its rows; a language without terms has
pairs of value 0 alone; repeated rows count each; an empty table gives an empty
result. Columns other than text, lang and source are not read.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.transducer import Transducer
from tessera.llm.words import in_batches
from tessera.operators.ordering import order_and_number
from tessera.session import run_folder, ship_package
from tessera.sources.tables import read_table

LEAST = 10
TOP = 10
SEGMENT = 1 << 18  # terms per transducer
WORDS_PER_READER = 20_000_000  # words that one copy of a segment reads, at most on average
HELD = 1_000_000  # words that a task counts before it sends them on
CELLS = 1 << 21  # counts (terms x sources) that are compared at once
SHARES = 1_000_000_000

# Letters of ASCII after lower-casing them, and all characters beyond ASCII.
_TERMS = re.compile(rb"[a-z\x80-\xff]+").findall


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, str, list[bytes]]]:
    """Language, source and terms of each text."""
    for table in in_batches(batches):
        for lang, source, text in zip(table["lang"].to_pylist(), table["source"].to_pylist(),
                                      table["text"].cast(pa.binary()).to_pylist()):
            yield lang, source, _TERMS(text.lower())  # of bytes: changes A-Z only


def document_counts(docs: DataFrame) -> DataFrame:
    """In how many documents of its language each term occurs: lang, term, docs."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, Counter] = defaultdict(Counter)

        def rows() -> Iterator[pa.RecordBatch]:
            for lang, found in counts.items():
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(found), pa.string()), pa.array(found.keys(), pa.binary()),
                     pa.array(found.values(), pa.int64())], ["lang", "term", "docs"])
            counts.clear()

        for lang, _, terms in _texts(batches):
            counts[lang].update(set(terms))
            if sum(map(len, counts.values())) > HELD:
                yield from rows()
        yield from rows()

    found = docs.mapInArrow(count, "lang string, term binary, docs long")
    return found.groupBy("lang", "term").agg(F.sum("docs").alias("docs"))


def vocabulary(docs: DataFrame) -> DataFrame:
    """The kept terms, numbered in the order of language and bytes: lang, term, docs, ordinal, segment."""
    kept = document_counts(docs).filter(F.col("docs") >= LEAST)
    path = run_folder(docs.sparkSession, "vocabulary")
    (order_and_number(kept, ["lang", "term"], pos="ordinal")
     .withColumn("segment", F.floor(F.col("ordinal") / SEGMENT)).write.parquet(path))
    return docs.sparkSession.read.parquet(path)


def term_counts(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """How often each source uses each kept term: lang, source, ordinal, n."""
    copies = (F.floor(F.sum("docs") / WORDS_PER_READER) + 1).cast("int")
    segments = terms.groupBy("lang", "segment").agg(F.min("term").alias("first"), copies.alias("copies"))
    by_lang: dict[str, list] = defaultdict(list)
    for row in segments.orderBy("lang", "segment").collect():
        by_lang[row["lang"]].append((bytes(row["first"]), row["segment"], row["copies"]))

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[tuple[str, str], Counter] = defaultdict(Counter)
        sent = TaskContext.get().partitionId()

        def rows() -> Iterator[pa.RecordBatch]:
            nonlocal sent
            for (lang, source), found in counts.items():
                words = sorted(found)
                ends = [bisect_right(words, first) - (first in found) for first, _, _ in by_lang[lang][1:]]
                for (_, segment, copies), a, b in zip(by_lang[lang], [0, *ends], [*ends, len(words)]):
                    if a < b:
                        yield pa.RecordBatch.from_pylist([{
                            "lang": lang, "segment": segment, "copy": sent % copies, "source": source,
                            "words": b"\n".join(words[a:b]),
                            "counts": np.array([found[w] for w in words[a:b]], np.int64).tobytes()}], schema=packed)
            counts.clear()
            sent += 1

        held = 0
        for lang, source, found in _texts(batches):
            if lang in by_lang:
                known = counts[lang, source]
                held -= len(known)
                known.update(found)
                held += len(known)
                if held > HELD:
                    yield from rows()
                    held = 0
        yield from rows()

    def recount(terms: pa.Table, packs: pa.Table) -> pa.Table:
        sums: dict[str, np.ndarray] = {}
        if len(terms) and len(packs):
            terms = terms.sort_by("ordinal")
            transducer = Transducer(terms["term"].to_pylist())
            for source, words, counts in zip(packs["source"].to_pylist(), packs["words"], packs["counts"]):
                at = np.array(transducer.ordinals(words.as_py().split(b"\n")), np.int64)
                into = sums.setdefault(source, np.zeros(transducer.size, np.int64))
                into[at[at >= 0]] += np.frombuffer(counts.as_py(), np.int64)[at >= 0]
        parts = [pa.table([pa.array([packs["lang"][0].as_py()] * np.count_nonzero(n), pa.string()),
                           pa.array([source] * np.count_nonzero(n), pa.string()),
                           pa.array(np.flatnonzero(n) + terms["ordinal"][0].as_py()), pa.array(n[n > 0])],
                          ["lang", "source", "ordinal", "n"]) for source, n in sums.items()]
        return pa.concat_tables(parts) if parts else empty

    packed = pa.schema([("lang", pa.string()), ("segment", pa.int64()), ("copy", pa.int32()),
                        ("source", pa.string()), ("words", pa.binary()), ("counts", pa.binary())])
    empty = pa.schema([("lang", pa.string()), ("source", pa.string()), ("ordinal", pa.int64()),
                       ("n", pa.int64())]).empty_table()
    packs = docs.mapInArrow(send, "lang string, segment long, copy int, source string, words binary, counts binary")
    copied = terms.join(segments.select("lang", "segment", "copies"), ["lang", "segment"]).withColumn(
        "copy", F.explode(F.sequence(F.lit(0), F.col("copies") - 1)))
    keys = ["lang", "segment", "copy"]
    found = copied.select(*keys, "term", "ordinal").groupBy(*keys).cogroup(packs.groupBy(*keys)).applyInArrow(
        recount, "lang string, source string, ordinal long, n long")
    path = run_folder(docs.sparkSession, "term-counts")
    found.groupBy("lang", "source", "ordinal").agg(F.sum("n").alias("n")).write.parquet(path)
    return docs.sparkSession.read.parquet(path)


def shares(counts: np.ndarray, total: np.ndarray | int, terms: int) -> np.ndarray:
    """1 + floor(SHARES * (count + 2) / (total + 2 * terms)), by long division to stay within 64 bits."""
    whole, rest, out = total + 2 * terms, counts + 2, 0
    for _ in range(3):
        digits, rest = np.divmod(rest * 1000, whole)
        out = out * 1000 + digits
    return out + 1


def difference(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


def compare(counts: DataFrame, groups: dict[str, tuple[list[str], np.ndarray, int]]) -> DataFrame:
    """Parts of the pair sums (``other`` set) and the leading terms (``ordinal`` set) of blocks of terms.

    ``groups`` gives each language's sources, their totals and its number of terms.
    """
    width = {lang: max(1, CELLS // len(sources)) for lang, (sources, _, _) in groups.items()}

    def block(rows: pa.Table) -> pa.Table:
        sources, totals, terms = groups[rows["lang"][0].as_py()]
        place = {source: i for i, source in enumerate(sources)}
        ordinals, column = np.unique(rows["ordinal"].to_numpy(), return_inverse=True)
        n = np.zeros((len(sources), len(ordinals)), np.int64)
        n[[place[s] for s in rows["source"].to_pylist()], column] = rows["n"].to_numpy()
        p = shares(n, totals[:, None], terms)
        q = shares(n.sum(0), int(totals.sum()), terms)
        out = []
        for i, source in enumerate(sources):
            sums = difference(p[i], p[i + 1:]).sum(1)
            out += [(source, other, None, int(value)) for other, value in zip(sources[i + 1:], sums)]
            own = np.flatnonzero((n[i] > 0) & (p[i] > q))
            value = difference(p[i, own], q[own])
            out += [(source, None, int(ordinals[own[j]]), int(value[j])) for j in np.argsort(-value, kind="stable")[:TOP]]
        source, other, ordinal, value = zip(*out)
        return pa.table([pa.array([rows["lang"][0].as_py()] * len(out), pa.string()), pa.array(source, pa.string()),
                         pa.array(other, pa.string()), pa.array(ordinal, pa.int64()), pa.array(value, pa.int64())],
                        ["lang", "source", "other", "ordinal", "value"])

    widths = F.create_map(*(F.lit(x) for pair in width.items() for x in pair)).cast("map<string,int>")
    return (counts.withColumn("block", F.floor(F.col("ordinal") / widths[F.col("lang")]))
            .groupBy("lang", "block").applyInArrow(
                block, "lang string, source string, other string, ordinal long, value long"))


def source_divergence(docs: DataFrame) -> DataFrame:
    """lang, source, part, item, value and rank.

    Part ``pair`` ranks the other sources of the language by their difference,
    part ``term`` the ten terms that most set the source apart from its language.
    """
    spark = docs.sparkSession
    ship_package(spark)
    docs = docs.select(*(F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("lang", "source", "text")))
    terms = vocabulary(docs)
    counts = term_counts(docs, terms)

    named = docs.select("lang", "source").distinct()
    totals = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    sizes = dict(terms.groupBy("lang").count().collect())
    found = named.join(totals, ["lang", "source"], "left").fillna(0, ["total"]).orderBy("lang", "source").collect()
    members: dict[str, list] = defaultdict(list)
    for row in found:
        members[row["lang"]].append((row["source"], row["total"]))
    groups = {lang: ([s for s, _ in rows], np.array([n for _, n in rows], np.int64), sizes.get(lang, 0))
              for lang, rows in members.items()}

    path = run_folder(spark, "divergence")
    compare(counts, groups).write.parquet(path)
    parts = spark.read.parquet(path)
    sums = parts.filter("other IS NOT NULL").groupBy("lang", "source", "other").agg(F.sum("value").alias("value"))
    both = sums.select("lang", "source", "other", "value").union(sums.select("lang", "other", "source", "value"))
    names = spark.createDataFrame([(r["lang"], r["source"]) for r in found], "lang string, source string")
    # The report has a row for every two sources of a language, also where they share no term.
    pairs = (names.join(names.withColumnRenamed("source", "other"), "lang").filter("source <> other")
             .join(both, ["lang", "source", "other"], "left")
             .select("lang", "source", F.lit("pair").alias("part"), F.col("other").alias("item"),
                     F.coalesce("value", F.lit(0)).alias("value")))
    order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    first = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "ordinal")
    own = (parts.filter("ordinal IS NOT NULL").withColumn("rank", F.row_number().over(first))
           .filter(F.col("rank") <= TOP).join(terms.select("ordinal", "term"), "ordinal")
           .select("lang", "source", F.lit("term").alias("part"), F.col("term").cast("string").alias("item"),
                   "value", "rank"))
    return pairs.withColumn("rank", F.row_number().over(order)).union(own)


def audited_sources(spark: SparkSession, root: str) -> DataFrame:
    """The sources of all documents, compared within each language."""
    return source_divergence(read_table(spark, root, "documents"))
