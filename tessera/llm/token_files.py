"""Token id files: documents in id order, coded in self-contained segments.

A dataset has one row per segment: the part and place that order it, the ids
and lengths of its documents, and their token ids as coded by
``tessera.llm.ans``. Segments are filled in document order until they hold
``SEGMENT`` ids, so a worker never holds more than a segment and one document.

Defined results for odd rows: a null or empty text is its end id alone; rows
that repeat a document id follow each other; a null id comes first and stays
null; an empty table makes an empty dataset. Columns other than id and text
are not stored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm import ans
from tessera.llm.tokens import encoder, tokenizer_source
from tessera.llm.words import in_batches
from tessera.session import run_folder, ship_package
from tessera.sources.tables import read_table

SEGMENT = 2_000_000
_SEGMENTS = "part int, place int, doc_ids array<long>, lengths array<long>, n_ids long, coded binary"


def write_token_files(docs: DataFrame, path: str, tokenizer: str = "word_bpe_49k.json", end_id: int = 2) -> None:
    """Tokenise documents (doc_id, text), end each with ``end_id`` and write them in id order."""
    spark = docs.sparkSession
    source = tokenizer_source(spark, tokenizer)
    end = int(end_id).to_bytes(4, "little")

    def segment(part: int, place: int, doc_ids: list, held: list[bytes]) -> pa.RecordBatch:
        ids = np.frombuffer(b"".join(held), "<u4")
        row = (part, place, doc_ids, [len(h) // 4 for h in held], len(ids), ans.encode(ids))
        types = (pa.int32(), pa.int32(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.int64(), pa.binary())
        return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, types)],
                                          ["part", "place", "doc_ids", "lengths", "n_ids", "coded"])

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, place, doc_ids, held, size = TaskContext.get().partitionId(), 0, [], [], 0
        encode = encoder(source).encode
        for table in in_batches(batches):
            for doc, ids in zip(table["doc_id"].to_pylist(), encode(table["text"].to_pylist())):
                doc_ids.append(doc)
                held.append(ids + end)
                size += len(held[-1]) // 4
                if size >= SEGMENT:
                    yield segment(part, place, doc_ids, held)
                    place, doc_ids, held, size = place + 1, [], [], 0
        if held:
            yield segment(part, place, doc_ids, held)

    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    (docs.select("doc_id", "text").repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(write, _SEGMENTS).write.mode("errorifexists").parquet(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Each stored document: doc_id, start (ids before it), n_tokens and its ids.

    Ids come as little-endian unsigned 32-bit integers.
    """
    ship_package(spark)
    stored = spark.read.parquet(path)
    # Offsets are summed over parts (one row per written partition), then over a part's segments.
    before = lambda w: w.rowsBetween(Window.unboundedPreceding, -1)
    parts = (stored.groupBy("part").agg(F.sum("n_ids").alias("_ids"))
             .select("part", F.coalesce(F.sum("_ids").over(before(Window.orderBy("part"))), F.lit(0)).alias("_part")))
    places = stored.select("part", "place", F.coalesce(
        F.sum("n_ids").over(before(Window.partitionBy("part").orderBy("place"))), F.lit(0)).alias("_place"))
    starts = places.join(parts, "part").select("part", "place", (F.col("_part") + F.col("_place")).alias("start"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                doc_ids, lengths, coded, start = (batch.column(c)[row].as_py() for c in range(4))
                ids = ans.decode(coded).astype("<u4", copy=False)
                stops = np.cumsum(lengths)
                for at in range(0, len(doc_ids), 2000):
                    part = slice(at, at + 2000)
                    first = stops[part] - lengths[part]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(doc_ids[part], pa.int64()), pa.array(first + start, pa.int64()),
                         pa.array(lengths[part], pa.int64()),
                         pa.array([ids[a:b].tobytes() for a, b in zip(first, stops[part])], pa.binary())],
                        ["doc_id", "start", "n_tokens", "ids"])

    return (stored.join(starts, ["part", "place"]).select("doc_ids", "lengths", "coded", "start")
            .mapInArrow(read, "doc_id long, start long, n_tokens long, ids binary"))


def tokenised_documents(spark: SparkSession, root: str) -> DataFrame:
    """Write the ids of every document to token files and describe them as read back."""
    path = run_folder(spark, "token-files")
    write_token_files(read_table(spark, root, "documents"), path)
    return read_token_files(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
