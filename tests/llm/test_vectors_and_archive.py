"""Top-k search, the id coder and the web archive against plain versions, on made-up rows."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from tessera.llm import ans, archive, nearest, suffix_model
from tessera.session import run_folder


def test_top_k(spark):
    rng = random.Random(3)
    rows = [(i, [rng.uniform(-1, 1) for _ in range(4)]) for i in range(60)]
    rows += [(60, rows[1][1]), (61, None), (62, [1.0, None, 0.0, 0.0]), (63, [math.nan] * 4), (64, [0.5])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>").repartition(3)
    got = {(r.query_id, r.rank): (r.vec_id, r.score) for r in nearest.top_k(vectors, vectors.vec_id % 10 == 0).collect()}
    whole = {r.vec_id: [math.floor(1024 * x) for x in r.embedding] for r in vectors.filter("vec_id < 61").collect()}
    for query in range(0, 61, 10):
        best = sorted((-sum(a * b for a, b in zip(whole[query], v)), i) for i, v in whole.items() if i != query)[:10]
        assert [got[query, n + 1] for n in range(10)] == [(i, -s) for s, i in best]
    assert len(got) == 70


def test_top_k_of_large_components(spark):
    rng = random.Random(4)
    rows = [(i, [rng.uniform(-1, 1) * 10 ** rng.choice([0, 2, 5]) for _ in range(3)]) for i in range(80)]
    rows += [(80, [3e38, 0.0, 0.0]), (81, [math.inf, 0.0, 0.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = {(r.query_id, r.rank): (r.vec_id, r.score) for r in nearest.top_k(vectors, vectors.vec_id % 8 == 0, 5).collect()}
    whole = {i: [math.floor(1024 * x) for x in v] for i, v in rows[:-1]}
    held = lambda score: max(-1 << 63, min((1 << 63) - 1, score))
    for query in range(0, 81, 8):
        best = sorted((-held(sum(a * b for a, b in zip(whole[query], v))), i) for i, v in whole.items() if i != query)
        assert [got[query, n + 1] for n in range(5)] == [(i, -s) for s, i in best[:5]]
    assert len(got) == 55


@pytest.mark.parametrize("ids", [[7], [0] * 5000, list(range(3000)) * 3])
def test_coder_round_trip(ids):
    assert ans.decode(ans.encode(np.array(ids))).tolist() == ids


def test_damaged_block_is_found():
    coded = bytearray(ans.encode(np.arange(9000) % 50))
    coded[-5] ^= 1
    with pytest.raises(ValueError):
        ans.decode(bytes(coded))


def test_next_byte_probabilities_add_up():
    text, size = b"the cat sat on the mat\n" * 20, suffix_model.DEPTH + 1
    found = Counter(int.from_bytes(text[i:i + size], "big") for i in range(len(text) - size + 1))
    strings = np.array(sorted(found), np.uint64)
    counts = np.array([found[int(s)] for s in strings])
    tree = suffix_model.extend([], strings, counts, suffix_model.DEPTH)
    assert len(tree) == size
    for context in (b"at the", b"zzzzzz", b"\n\n\n\n\n\n"):
        after = np.array([int.from_bytes(context + bytes([b]), "big") for b in range(256)], np.uint64)
        assert math.isclose(suffix_model.probability(tree, after).sum(), 1, rel_tol=1e-3)


def test_archive(spark):
    long, short = "a" * 120, "b" * 20
    pages = spark.createDataFrame(
        [(3, "u3", long), (1, "u1", long), (2, None, short), (4, "u4", short), (5, "u5", None)],
        "page_id long, url string, html string")
    path = run_folder(spark, "test-archive")
    archive.write_archive(pages, path)
    got = {r.page_id: (r.record_type, r.refers_to, r.payload.decode()) for r in archive.read_archive(spark, path).collect()}
    assert got == {1: ("response", None, long), 3: ("revisit", 1, long), 2: ("response", None, short),
                   4: ("response", None, short), 5: ("response", None, "")}
    assert spark.read.parquet(f"{path}/payloads").count() == 3
    records = {r.page_id: r.record.decode() for r in archive.read_archive(spark, path).collect()}
    head, block = records[1].split("\r\n\r\n", 1)
    assert head.startswith("WARC/1.1\r\nWARC-Type: response\r\n") and "Content-Length: 120" in head
    assert block == long + "\r\n\r\n"
    assert "WARC-Refers-To: <urn:page:1>" in records[3] and records[3].endswith("Content-Length: 0\r\n\r\n\r\n\r\n")


def test_archive_without_pages(spark):
    path = run_folder(spark, "test-archive")
    archive.write_archive(spark.createDataFrame([], "page_id long, url string, html string"), path)
    assert archive.read_archive(spark, path).count() == 0
