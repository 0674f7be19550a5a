"""Questions that chunks of documents ask about the whole corpus, and their answers.

Some decisions about a text need a fact about each of its words or windows that
only the whole corpus knows, such as how often it occurs. Sending one row per
word would move many times the corpus. Instead documents are stored in chunks
of a few megabytes; a chunk sends each distinct 64-bit key once, sorted and
packed, to the group that owns the key's range, and gets one small packed
answer from each group. A key that fills a third of the corpus is still one
entry per chunk.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame

from tessera.llm.words import in_batches
from tessera.session import run_folder, ship_package

CHUNK = 4 << 20
CHUNKS_PER_GROUP = 4
QUESTIONS = "bucket long, chunk long, keys binary, notes binary, about binary"


def store_chunks(docs: DataFrame, size: int = CHUNK) -> DataFrame:
    """Store rows in chunks of about ``size`` bytes below the shared folder: (chunk, data)."""
    ship_package(docs.sparkSession)

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        for place, table in enumerate(in_batches(batches, size)):
            sink = pa.BufferOutputStream()
            packed = pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", compression_level=6))
            with pa.ipc.new_stream(sink, table.schema, options=packed) as out:
                out.write_table(table)
            yield pa.RecordBatch.from_arrays(
                [pa.array([part << 32 | place]), pa.array([sink.getvalue().to_pybytes()])], ["chunk", "data"])

    path = run_folder(docs.sparkSession, "chunks")
    docs.mapInArrow(gather, "chunk long, data binary").write.parquet(path, compression="none")
    return docs.sparkSession.read.parquet(path)


def load_chunk(data: bytes) -> pa.Table:
    return pa.ipc.open_stream(data).read_all().combine_chunks()


def pack(values: np.ndarray) -> bytes:
    """Numbers as compressed byte planes, in which unused high bytes take no room."""
    return zstandard.compress(values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes(), 3)


def unpack(data: bytes, dtype) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(np.dtype(dtype).itemsize, -1)
    return np.ascontiguousarray(planes.T).view(dtype).ravel()


def pack_sorted(keys: np.ndarray) -> bytes:
    return pack(np.diff(keys, prepend=np.uint64(0)))


def unpack_sorted(data: bytes) -> np.ndarray:
    return np.cumsum(unpack(data, np.uint64), dtype=np.uint64)


def even_cuts(groups: int) -> np.ndarray:
    """Keys that cut the 64-bit range into groups of equal width."""
    return np.array([(i << 64) // groups for i in range(1, groups)], np.uint64)


def group_count(chunks: DataFrame) -> int:
    """Groups that keep memory per group the same at any corpus size."""
    parts = int(chunks.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(parts, chunks.count() // CHUNKS_PER_GROUP)


def slices(keys: np.ndarray, cuts: np.ndarray) -> Iterator[tuple[int, slice]]:
    """The groups that own sorted keys, with the place of each group's keys."""
    ends = np.concatenate([[0], np.searchsorted(keys, cuts), [len(keys)]])
    for bucket in np.flatnonzero(np.diff(ends)):
        yield int(bucket), slice(int(ends[bucket]), int(ends[bucket + 1]))


def _rows(chunk: int, keys: np.ndarray, notes: np.ndarray | None, noted: np.ndarray | None,
          cuts: np.ndarray) -> Iterator[pa.RecordBatch]:
    rows = []
    for bucket, at in slices(keys, cuts):
        note, about = b"", b""
        if noted is not None:
            # A row carries what its own notes point to, so its size follows its number of keys.
            used, place = np.unique(notes[at], return_inverse=True)
            note, about = pack(place.astype(notes.dtype)), pack(np.diff(noted[used], prepend=noted.dtype.type(0)))
        elif notes is not None:
            note = pack(notes[at])
        rows.append((bucket, chunk, pack_sorted(keys[at]), note, about))
    if rows:
        yield pa.RecordBatch.from_arrays(
            [pa.array(c) for c in zip(*rows)], ["bucket", "chunk", "keys", "notes", "about"])


def ask(chunks: DataFrame, question: Callable[[pa.Table], tuple[np.ndarray, np.ndarray | None, np.ndarray | None]],
        cuts: np.ndarray) -> DataFrame:
    """One row per chunk and group with the chunk's keys of that group.

    ``question`` gives a chunk's distinct keys in order, a note for each (or
    None), and the sorted numbers that the notes are places of (or None).
    """
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk, data in zip(batch["chunk"].to_pylist(), batch["data"]):
                yield from _rows(chunk, *question(load_chunk(data.as_py())), cuts)

    return chunks.mapInArrow(send, QUESTIONS)


def ask_once(docs: DataFrame, question: Callable[[pa.Table], tuple[np.ndarray, np.ndarray | None, np.ndarray | None]],
             cuts: np.ndarray) -> DataFrame:
    """Like ``ask``, straight from documents, where no chunk waits for an answer."""
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in in_batches(batches, CHUNK):
            yield from _rows(0, *question(table), cuts)

    return docs.mapInArrow(send, QUESTIONS)


def gather_answers(answers: pa.Table, keys: np.ndarray, cuts: np.ndarray,
                   read: Callable[[bytes, int], np.ndarray], default) -> np.ndarray:
    """Line up a chunk's answers (bucket, answer) with its keys; ``default`` where a group sent none."""
    by_bucket = dict(zip(answers["bucket"].to_pylist(), answers["answer"].to_pylist()))
    out = np.full(len(keys), default)
    for bucket, at in slices(keys, cuts):
        if bucket in by_bucket:
            out[at] = read(by_bucket[bucket], at.stop - at.start)
    return out
