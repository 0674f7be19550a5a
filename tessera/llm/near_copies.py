"""Find near copies of documents by weighted sampling of their shingles.

A shingle is five consecutive words. It weighs its count in the text times its
rarity in the corpus. Consistent weighted sampling draws the same shingle from
two texts with a probability equal to their weighted Jaccard similarity; draws
are grouped into bands, and texts that agree on a whole band become candidates.

Texts with equal words are first taken together. In each bucket of a band the
others first meet a few texts, which links most of a large group at little
cost. Then all texts of a bucket that are still in different classes are
compared: sketches of the samples tell which of them may be near copies, and
real shingles decide whether a pair is at least ``SIMILAR``. Links are followed
to classes, so a class holds all texts that a chain of links connects.

Defined results for odd rows: a text without words is in a class of its own;
one of fewer than five words is a copy only of texts with equal words; rows
that repeat an id share its class and stay or go together; a null id is never
the first of a class while another id is; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.chunks import ask_once, even_cuts, unpack, unpack_sorted
from tessera.llm.components import components
from tessera.llm.words import Words, in_batches, mix, span_hashes
from tessera.session import run_folder, ship_package
from tessera.sources.tables import read_table

SHINGLE = 5
SIMILAR = 0.8
BANDS, ROWS = 12, 4
#: Texts of a bucket that the others meet in a round.
LEADERS = 64
#: Bits kept of each sample in a text's sketch.
PLANES = 4
#: Samples that must agree before shingles are compared. Of pairs with a similarity of SIMILAR,
#: fewer than one in 50,000 agree in fewer.
LIKELY = 26
#: Texts of a bucket that are compared with as many others in one go.
PIECE = 256
GROUP_BYTES = 16 << 20
ROWS_PER_FILE = 500_000
#: Shingles in fewer than one document in COMMON are equally rare. So at most COMMON times the
#: shingles of an average document have a rarity of their own, whatever the corpus.
COMMON = 1000
#: A shingle that every document has weighs this much less than a rare one. The span is small, so that
#: a large group of near copies does not make its own shingles worthless.
RARITY_SPAN = 0.2


class _Rarity:
    """Weights of shingles by the share of documents that have them."""

    def __init__(self, keys: np.ndarray, documents: np.ndarray, total: int):
        order = np.argsort(keys)
        self.keys = keys[order]
        share = np.maximum(documents[order] / max(total, 1), 1 / COMMON)
        self.weight = 1 - RARITY_SPAN * (1 + np.log(share) / np.log(COMMON))

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        if not len(self.keys):
            return np.ones(len(keys))
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.weight[at], 1.0)


class _Shingles:
    """Distinct shingles of each text: ``text``, ``key`` (in order) and ``count``."""

    def __init__(self, texts: pa.Array):
        self.words = Words(texts)
        self.hashes = self.words.hashes()
        at, keys = self.words.windows(self.hashes, SHINGLE)
        text = self.words.text[at]
        order = np.argsort(keys)
        if len(texts) <= 1 << 16:  # short numbers are sorted much faster
            text = text.astype(np.uint16)
        order = order[np.argsort(text[order], kind="stable")]
        text, keys = text[order].astype(np.int64), keys[order]
        new = np.ones(len(keys), bool)
        new[1:] = (keys[1:] != keys[:-1]) | (text[1:] != text[:-1])
        first = np.flatnonzero(new)
        self.text, self.key = text[first], keys[first]
        self.count = np.diff(np.append(first, len(keys)))


def _document_counts(chunk: pa.Table) -> tuple[np.ndarray, np.ndarray, None]:
    keys, documents = np.unique(_Shingles(chunk["text"].combine_chunks()).key, return_counts=True)
    return keys, documents.astype(np.uint32), None


def rarity(docs: DataFrame) -> _Rarity:
    """Weigh shingles by the documents that have them, counted over all documents."""
    total, size = docs.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    least = max(2, total // COMMON)

    def common(group: pa.Table) -> pa.Table:
        keys = np.concatenate([unpack_sorted(k) for k in group["keys"].to_pylist()])
        counts = np.concatenate([unpack(n, np.uint32) for n in group["notes"].to_pylist()])
        order = np.argsort(keys)
        keys = keys[order]
        first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
        documents = np.add.reduceat(counts[order].astype(np.int64), first)
        return pa.table({"key": keys[first][documents >= least].view(np.int64), "n": documents[documents >= least]})

    found = (ask_once(docs.select("text"), _document_counts, even_cuts(max(parts, size // GROUP_BYTES)))
             .groupBy("bucket").applyInArrow(common, "key long, n long").toPandas())
    return _Rarity(found["key"].to_numpy(np.int64).view(np.uint64), found["n"].to_numpy(np.int64), total)


def _quantiles() -> tuple[np.ndarray, np.ndarray]:
    """Values of a Gamma(2, 1) variable at 65,536 even steps of its distribution, and their logarithms."""
    x = np.linspace(0, 40, 2_000_001)
    values = np.interp((np.arange(1 << 16) + 0.5) / (1 << 16), 1 - (1 + x) * np.exp(-x), x)
    return values, np.log(values)


_GAMMA, _LOG_GAMMA = _quantiles()
_LOW = np.uint64((1 << 16) - 1)
#: One multiplier per draw and one for all.
_ODD = mix(np.arange(1, 1025, dtype=np.uint64)) | np.uint64(1)


def sample(key: np.ndarray, weight: np.ndarray, first: np.ndarray, draws: int = BANDS * ROWS) -> np.ndarray:
    """Weighted samples of each set of keys; the sets start at ``first``.

    The smallest value of a set stands for the shingle and level drawn: equal
    values mean equal draws.
    """
    out = np.empty((len(first), draws))
    heavy = np.flatnonzero(weight != 1)  # a weight of 1 always has level 0
    log_weight = np.log(weight[heavy])
    for draw, odd in enumerate(_ODD[:draws]):
        bits = key * odd
        bits ^= bits >> np.uint64(32)
        bits *= _ODD[-1]
        r = _GAMMA[bits >> np.uint64(48)]
        shift = ((bits >> np.uint64(16)) & _LOW) * (1 / 65536)
        left = 1 - shift
        left[heavy] += np.floor(log_weight / r[heavy] + shift[heavy])
        value = _LOG_GAMMA[(bits >> np.uint64(32)) & _LOW] - r * left
        out[:, draw] = np.minimum.reduceat(value, first)
    return out


def _signatures(docs: DataFrame, weigh: Broadcast) -> DataFrame:
    """doc_id, a 128-bit hash of the words (null without words), bands and sketch (null for short texts).

    Number i of a sketch holds bit i of every sample.
    """
    places = np.uint64(1) << np.arange(BANDS * ROWS, dtype=np.uint64)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in in_batches(batches, 1 << 20):
            s = _Shingles(table["text"].combine_chunks())
            first, n = s.words.first, len(table)
            wordless = pa.array(s.words.per_text == 0)
            digests = [pa.array(span_hashes(h, first[:-1], first[1:]).view(np.int64), mask=wordless.to_numpy(False))
                       for h in (s.hashes, mix(s.hashes, 5))]
            starts = np.flatnonzero(np.diff(s.text, prepend=-1))
            bands: list = [None] * n
            sketches: list = [None] * n
            if len(starts):
                drawn = sample(s.key, s.count * weigh.value(s.key), starts).view(np.uint64)
                whole = np.zeros((len(starts), BANDS), np.uint64)
                for row in range(ROWS):
                    whole = mix(whole ^ drawn[:, row::ROWS], row + 1)
                whole = mix(whole ^ np.arange(BANDS, dtype=np.uint64), 9).view(np.int64)
                bits = mix(drawn, 3)
                planes = np.stack([(bits >> np.uint64(i) & np.uint64(1)) @ places for i in range(PLANES)], 1)
                for i, values, sketch in zip(s.text[starts], whole, planes.view(np.int64)):
                    bands[i], sketches[i] = values, sketch
            yield pa.RecordBatch.from_arrays(
                [table["doc_id"].combine_chunks(), *digests,
                 *(pa.array(c, pa.list_(pa.int64())) for c in (bands, sketches))],
                ["doc_id", "d1", "d2", "bands", "sketch"])

    return docs.select("doc_id", "text").mapInArrow(
        sign, "doc_id long, d1 long, d2 long, bands array<long>, sketch array<long>")


def _agreeing(a: Column, b: Column) -> Column:
    """Number of samples that agree in two sketches."""
    differ = reduce(Column.bitwiseOR, [a[i].bitwiseXOR(b[i]) for i in range(PLANES)])
    return F.lit(BANDS * ROWS) - F.bit_count(differ)


def _similar(pairs: DataFrame, texts: DataFrame, weigh: Broadcast) -> DataFrame:
    """The pairs (a, b) whose texts have a weighted Jaccard similarity of SIMILAR or more."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in in_batches(batches, 2 << 20):
            sides = [_Shingles(table[c].combine_chunks()) for c in ("text_a", "text_b")]
            text = np.concatenate([s.text for s in sides])
            key = np.concatenate([s.key for s in sides])
            weight = np.concatenate([s.count for s in sides]) * weigh.value(key)
            order = np.lexsort((key, text))
            text, key, weight = text[order], key[order], weight[order]
            both = np.flatnonzero((key[1:] == key[:-1]) & (text[1:] == text[:-1]))
            shared = np.bincount(text[both], np.minimum(weight[both], weight[both + 1]), len(table))
            union = np.bincount(text, weight, len(table)) - shared
            yield from table.select(["a", "b"]).filter(pa.array(shared >= SIMILAR * union - 1e-9)).to_batches()

    side = lambda name: texts.select(F.col("doc_id").alias(name), F.col("text").alias(f"text_{name}"))
    return (pairs.join(side("a"), "a").join(side("b"), "b").select("a", "b", "text_a", "text_b")
            .mapInArrow(compare, "a long, b long"))


def _meetings(known: DataFrame, slots: int, order: Column) -> DataFrame:
    """Pairs (a, b, class_a, class_b) of texts with the likeliest of up to ``slots`` leaders of their buckets.

    With one slot, each text meets the smallest of its leaders only.
    """
    leaders = (known.groupBy("bucket", F.pmod(F.xxhash64(order), F.lit(slots)).alias("slot"))
               .agg(F.min_by(F.struct("first_id", "class_id", "sketch"), order).alias("leader"),
                    F.min("class_id").alias("low"), F.max("class_id").alias("high"))
               .groupBy("bucket").agg(F.collect_list("leader").alias("leaders"),
                                      F.min("low").alias("low"), F.max("high").alias("high"))
               .filter("low < high").select("bucket", "leaders"))
    likeliest = F.array_max(F.transform("leaders", lambda leader: F.struct(
        F.when(leader["class_id"] != F.col("class_id"), _agreeing(leader["sketch"], F.col("sketch"))).alias("agree"),
        leader["first_id"].alias("b"), leader["class_id"].alias("class_b"))))
    met = (known.join(leaders, "bucket").select(F.col("first_id").alias("a"), F.col("class_id").alias("class_a"),
                                                likeliest.alias("met"))
           .filter(F.col("met.agree") >= LIKELY).select("a", "met.b", "class_a", "met.class_b"))
    if slots == 1:
        met = met.groupBy("a").agg(F.min(F.struct("b", "class_a", "class_b")).alias("met")).select("a", "met.*")
    return met.distinct()


def _in_pieces(known: DataFrame) -> DataFrame:
    """Rows (bucket, x, y, texts): pieces x and y of a bucket, which together hold each pair of its classes' texts.

    Texts of the bucket's largest class need no comparison with each other, so
    its pieces only meet those of the other texts.
    """
    largest = (known.groupBy("bucket", "class_id").agg(F.count(F.lit(1)).alias("n"))
               .groupBy("bucket").agg(F.max(F.struct("n", "class_id")).alias("home"), F.sum("n").alias("n"))
               .filter("n > home.n")
               .select("bucket", F.col("home.class_id").alias("home"),
                       F.ceil((F.col("n") - F.col("home.n")) / PIECE).alias("others"),
                       F.ceil(F.col("home.n") / PIECE).alias("homes")))
    at_home, spread = F.col("class_id") == F.col("home"), F.xxhash64("first_id")
    piece = F.when(at_home, F.col("others") + F.pmod(spread, "homes")).otherwise(F.pmod(spread, "others"))
    last = F.when(at_home, F.col("others")).otherwise(F.col("others") + F.col("homes")) - 1
    return (known.join(largest, "bucket").withColumn("piece", piece)
            .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), last))).filter("piece != other")
            .groupBy("bucket", F.least("piece", "other").alias("x"), F.greatest("piece", "other").alias("y"))
            .agg(F.collect_list(F.struct("first_id", "class_id", "sketch")).alias("texts")))


def _groups(lists: pa.ListArray) -> tuple[np.ndarray, list[pa.Array]]:
    """Where each list of structs starts and the last one ends, and the fields of all their structs."""
    return np.cumsum([0, *lists.value_lengths().to_pylist()]), lists.flatten().flatten()


def _maybe_similar(pieces: DataFrame) -> DataFrame:
    """The texts of each row that have a likely near copy of another class there."""
    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in in_batches(batches):
            ends, (first_id, class_id, sketch) = _groups(table["texts"].combine_chunks())
            classes = class_id.to_numpy()
            planes = sketch.flatten().to_numpy().view(np.uint64).reshape(-1, PLANES)
            chosen = np.zeros(len(classes), bool)
            for a, b in zip(ends[:-1], ends[1:]):
                differ = np.zeros((b - a, b - a), np.uint64)
                for plane in planes[a:b].T:
                    differ |= plane[:, None] ^ plane
                likely = np.bitwise_count(differ) <= BANDS * ROWS - LIKELY
                chosen[a:b] = (likely & (classes[a:b, None] != classes[a:b])).any(1)
            row = np.repeat(np.arange(len(table)), np.diff(ends))[chosen]
            keys = table.select(["bucket", "x", "y"]).take(pa.array(row))
            yield from (keys.append_column("first_id", first_id.filter(pa.array(chosen)))
                        .append_column("class_id", class_id.filter(pa.array(chosen))).to_batches())

    return pieces.mapInArrow(choose, "bucket long, x long, y long, first_id long, class_id long")


def _links_left(known: DataFrame, texts: DataFrame, weigh: Broadcast) -> DataFrame:
    """Classes a and b that hold similar texts, of all texts that share a bucket but no class."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in in_batches(batches, 2 << 20):
            ends, (class_id, text) = _groups(table["texts"].combine_chunks())
            classes = class_id.to_numpy()
            s = _Shingles(text)
            weight = s.count * weigh.value(s.key)
            whole = np.bincount(s.text, weight, len(classes))
            first = np.searchsorted(s.text, np.arange(len(classes) + 1))
            links = set()
            for a, b in zip(ends[:-1], ends[1:]):
                mine = slice(first[a], first[b])
                distinct, key = np.unique(s.key[mine], return_inverse=True)
                owner, heavy = s.text[mine] - a, weight[mine]
                names, n = np.unique(classes[a:b], return_counts=True)
                for i in np.flatnonzero(classes[a:b] != names[n.argmax()]):
                    own = slice(first[a + i] - first[a], first[a + i + 1] - first[a])
                    has = np.zeros(len(distinct))
                    has[key[own]] = heavy[own]
                    shared = np.bincount(owner, np.minimum(heavy, has[key]), b - a)
                    similar = shared >= SIMILAR * (whole[a:b] + whole[a + i] - shared) - 1e-9
                    links.update((int(classes[a + i]), c) for c in np.unique(classes[a:b][similar]).tolist())
            links = [(a, b) for a, b in links if a != b]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*links)] if links else
                                             [pa.array([], pa.int64())] * 2, ["a", "b"])

    return (_maybe_similar(_in_pieces(known)).join(texts.withColumnRenamed("doc_id", "first_id"), "first_id")
            .groupBy("bucket", "x", "y").agg(F.collect_list(F.struct("class_id", "text")).alias("texts"))
            .mapInArrow(compare, "a long, b long"))


def near_copy_classes(docs: DataFrame) -> DataFrame:
    """doc_id and class_id, the smallest id of the document's class."""
    spark = docs.sparkSession
    ship_package(spark)
    folder = run_folder(spark, "near-copies")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    weigh = spark.sparkContext.broadcast(rarity(docs))
    signed = stored(_signatures(docs, weigh), "signatures")
    firsts = stored(signed.filter("d1 is not null").groupBy("d1", "d2").agg(
        F.min("doc_id").alias("first_id"), F.first("bands").alias("bands"), F.first("sketch").alias("sketch")), "firsts")
    members = firsts.filter("first_id is not null").select("first_id", F.explode("bands").alias("bucket"))
    shared = members.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").drop("n")
    members = stored(members.join(shared, "bucket"), "members")
    parts = 1 + members.count() // ROWS_PER_FILE
    ids = members.select(F.col("first_id").alias("doc_id")).distinct()
    texts = stored(docs.select("doc_id", "text").join(ids.hint("merge"), "doc_id").dropDuplicates(["doc_id"]), "texts")

    # First each text meets one other, the smallest id of all its buckets: that links most texts of a
    # large group at one comparison each. Then LEADERS texts of each bucket, picked by a hash, do the same:
    # in each of its buckets a text is compared with the leader of another class whose sketch agrees most.
    # At last all texts that share a bucket but still no class are compared.
    members = members.coalesce(parts)
    classes = stored(firsts.join(members.select("first_id").distinct(), "first_id", "left_semi").select(
        "first_id", F.col("first_id").alias("class_id"), "sketch").coalesce(parts), "classes")
    for turn, (slots, order) in enumerate([(1, F.col("first_id")), (LEADERS, F.xxhash64("first_id")), (0, None)]):
        known = members.join(classes, "first_id")
        if slots:
            pairs = stored(_meetings(known, slots, order).coalesce(parts), f"pairs-{turn}")
            found = _similar(pairs.select("a", "b"), texts, weigh).join(pairs, ["a", "b"]).select(
                F.col("class_a").alias("a"), F.col("class_b").alias("b"))
        else:
            found = _links_left(known, texts, weigh)
        links = stored(found.distinct().coalesce(parts), f"links-{turn}")
        if not links.isEmpty():
            roots = components(links).withColumnRenamed("node", "class_id")
            classes = stored(classes.join(roots, "class_id", "left").select(
                "first_id", F.coalesce("root", "class_id").alias("class_id"), "sketch").coalesce(parts), f"classes-{turn}")

    of_words = firsts.join(classes, "first_id", "left").select(
        "d1", "d2", F.coalesce("class_id", "first_id").alias("class_id"))
    return signed.select("doc_id", "d1", "d2").join(of_words, ["d1", "d2"], "left").select(
        "doc_id", F.coalesce("class_id", "doc_id").alias("class_id"))


def drop_near_copies(docs: DataFrame) -> DataFrame:
    """One document of each class, the one with the smallest id, with all its columns."""
    dropped = near_copy_classes(docs).filter("doc_id != class_id").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)


def near_copies(spark: SparkSession, root: str) -> DataFrame:
    """The class of near copies that each document belongs to."""
    return near_copy_classes(read_table(spark, root, "documents"))
