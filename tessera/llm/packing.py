"""Pack tokenised documents into sequences of a fixed length with little padding.

Documents are cut into pieces of at most one sequence. Only the histogram of
piece lengths (one row per length) reaches the driver, where pieces are placed
longest first into the emptiest open pattern that has room. The patterns then
meet the pieces again through each piece's rank among those of equal length.

Defined results for odd rows: a null or empty text is its end id alone; rows
that repeat a document are packed once each; a null id stays null; an empty
table gives an empty result. Columns other than id and text are not read.
"""

from __future__ import annotations

import heapq
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.tokens import encoder, tokenizer_source
from tessera.llm.words import in_batches
from tessera.session import run_folder
from tessera.sources.tables import read_table

SEQUENCE = 1024
PIECES = "doc_id long, start long, length int, ids_crc32 long, doc_tokens long"


def cut_pieces(docs: DataFrame, tokenizer: str, end_id: int = 0, size: int = SEQUENCE,
               with_ids: bool = False) -> DataFrame:
    """Tokenise (doc_id, text) and cut each document into pieces of at most ``size`` ids.

    ``with_ids`` adds the ids of each piece as little-endian unsigned 32-bit integers.
    """
    source = tokenizer_source(docs.sparkSession, tokenizer)
    end = int(end_id).to_bytes(4, "little")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(source).encode
        for table in in_batches(batches):
            rows = []
            for doc, ids in zip(table["doc_id"].to_pylist(), encode(table["text"].to_pylist())):
                ids += end
                for at in range(0, len(ids), 4 * size):
                    piece = ids[at:at + 4 * size]
                    rows.append((doc, at // 4, len(piece) // 4, zlib.crc32(piece), len(ids) // 4)
                                + ((piece,) if with_ids else ()))
            names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "ids"]
            types = [pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows), types)], names[:len(rows[0])])

    return docs.select("doc_id", "text").mapInArrow(cut, PIECES + (", ids binary" if with_ids else ""))


def plan_patterns(histogram: dict[int, int], size: int = SEQUENCE) -> list[tuple[tuple[int, ...], int]]:
    """Patterns (piece lengths, number of sequences) that hold every piece of the histogram.

    Lengths are placed longest first, each into the open pattern with the most room.
    """
    open_patterns: list[tuple[int, tuple[int, ...], int]] = []  # (-room, lengths, sequences)
    for length in sorted(histogram, reverse=True):
        left = histogram[length]
        while left and open_patterns and -open_patterns[0][0] >= length:
            room, lengths, count = heapq.heappop(open_patterns)
            placed = min(left, count)
            if count > placed:
                heapq.heappush(open_patterns, (room, lengths, count - placed))
            heapq.heappush(open_patterns, (room + length, (*lengths, length), placed))
            left -= placed
        if left:
            heapq.heappush(open_patterns, (length - size, (length,), left))
    return [(lengths, count) for _, lengths, count in open_patterns]


def _places(patterns: list[tuple[tuple[int, ...], int]]) -> list[tuple[int, int, int, int, int]]:
    """(length, first rank, rank after the last, first sequence, offset) of each slot of each pattern."""
    taken: dict[int, int] = {}
    out, sequence = [], 0
    for lengths, count in patterns:
        offset = 0
        for length in lengths:
            rank = taken.get(length, 0)
            out.append((length, rank, rank + count, sequence, offset))
            taken[length] = rank + count
            offset += length
        sequence += count
    return out


def pack(pieces: DataFrame, size: int = SEQUENCE) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to stored pieces that have a ``length``.

    ``pieces`` is read several times, so it must be a table, not a computation.
    """
    spark = pieces.sparkSession
    salts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    salted = pieces.withColumn("_salt", F.pmod(F.xxhash64("doc_id", "start"), F.lit(salts)))
    counts = salted.groupBy("length", "_salt").agg(F.count(F.lit(1)).alias("_n"))
    histogram = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("_n").alias("n")).collect()}
    places = spark.createDataFrame(
        _places(plan_patterns(histogram, size)),
        "length int, _first long, _last long, _sequence long, offset long")

    # Equal lengths are ranked in salted groups, so a very frequent length is no single task's work.
    before = Window.partitionBy("length").orderBy("_salt").rowsBetween(Window.unboundedPreceding, -1)
    skipped = counts.select("length", "_salt", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_skipped"))
    within = Window.partitionBy("length", "_salt").orderBy("doc_id", "start")
    ranked = (salted.withColumn("_within", F.row_number().over(within) - 1)
              .join(skipped, ["length", "_salt"])
              .withColumn("_rank", F.col("_skipped") + F.col("_within")))
    # A few slots for each of at most ``size`` lengths: small for any corpus.
    fits = ((ranked["length"] == places["length"]) & (F.col("_rank") >= F.col("_first"))
            & (F.col("_rank") < F.col("_last")))
    return (ranked.join(F.broadcast(places), fits)
            .select(*(ranked[c] for c in pieces.columns),
                    (F.col("_sequence") + F.col("_rank") - F.col("_first")).alias("sequence_id"), "offset"))


def pack_documents(docs: DataFrame, tokenizer: str = "byte_bpe_50k.json", end_id: int = 0,
                   size: int = SEQUENCE, with_ids: bool = False) -> DataFrame:
    """Tokenise, cut and pack documents; one row per piece with its place."""
    spark = docs.sparkSession
    path = run_folder(spark, "pieces")
    cut_pieces(docs, tokenizer, end_id, size, with_ids).write.parquet(path)
    return pack(spark.read.parquet(path), size)


def sequences(packed: DataFrame) -> DataFrame:
    """The ids of each packed sequence, without padding, from pieces that carry their ids."""
    ordered = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    return packed.groupBy("sequence_id").agg(F.aggregate(
        ordered, F.lit(b""), lambda ids, piece: F.concat(ids, piece["ids"])).alias("ids"))


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of every document lies in sequences of 1,024 tokens."""
    return pack_documents(read_table(spark, root, "documents")).select(
        "doc_id", "start", F.col("length").cast("long").alias("length"), "ids_crc32", "doc_tokens",
        "sequence_id", "offset")
