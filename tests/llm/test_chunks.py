"""The exchange between chunks and key groups: what a row carries follows its number of keys."""

import numpy as np

from tessera.llm import repeats
from tessera.llm.chunks import ask, even_cuts, store_chunks, unpack, unpack_sorted


def test_rows_name_only_the_documents_of_their_keys(spark):
    docs = spark.createDataFrame([(3 * i, " ".join(f"w{i}x{j}" for j in range(25))) for i in range(400)],
                                 "doc_id long, text string").coalesce(1)
    chunks = store_chunks(docs)
    question = lambda chunk: repeats._Suffixes(chunk, 20).question()
    sent = {}
    for groups in (2, 5000):
        named = keys = 0
        for row in ask(chunks, question, even_cuts(groups)).collect():
            ids, at = np.cumsum(unpack(row.about, np.int64)), unpack(row.notes, np.uint16)
            found = unpack_sorted(row.keys)
            assert len(found) == len(at) and set(at) == set(range(len(ids)))
            sent.update(zip(found.tolist(), ids[at].tolist()) if groups == 2 else ())
            assert groups == 2 or all(sent[k] == i for k, i in zip(found.tolist(), ids[at].tolist()))
            named, keys = named + len(ids), keys + len(found)
        assert keys == 400 * 6 and named <= keys
    assert set(sent.values()) == {3 * i for i in range(400)}
