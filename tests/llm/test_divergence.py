"""The transducer and the comparison of sources against plain versions, on made-up texts with odd rows."""

import random
import re
from collections import Counter, defaultdict

import pytest

from tessera.llm import divergence
from tessera.llm.transducer import Transducer

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def test_ordinals_follow_byte_order():
    rng = random.Random(2)
    terms = sorted({"".join(rng.choice("abcé日") for _ in range(rng.randint(1, 6))).encode() for _ in range(2000)})
    transducer = Transducer(terms)
    assert transducer.size == len(terms)
    assert transducer.ordinals(terms) == list(range(len(terms)))
    others = [t + b"a" for t in terms if t + b"a" not in set(terms)] + [b"", b"z", "é".encode()[:1]]
    assert set(transducer.ordinals(others)) == {-1}
    assert Transducer([]).ordinals([b"a", b""]) == [-1, -1]


def _expected(rows):
    lower = lambda t: re.sub("[A-Z]+", lambda m: m[0].lower(), t or "")
    docs, counts = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in rows:
        terms = TERM.findall(lower(text))
        docs[lang or ""].update(set(terms))
        counts[lang or "", source or ""].update(terms)
    out = set()
    for lang in docs:
        kept = sorted((t for t, n in docs[lang].items() if n >= 10), key=str.encode)
        total = sum((c for (l, _), c in counts.items() if l == lang), Counter())

        def share(c):
            n = sum(c[t] for t in kept) + 2 * len(kept)
            return {t: 1 + 10**9 * (c[t] + 2) // n for t in kept}

        p = {s: share(c) for (l, s), c in counts.items() if l == lang}
        f = lambda a, b: (a - b) ** 2 // (a + b)
        q = share(total)
        for s in p:
            pairs = sorted((-sum(f(p[s][t], p[o][t]) for t in kept), o.encode()) for o in p if o != s)
            own = sorted((-f(p[s][t], q[t]), t.encode()) for t in kept if counts[lang, s][t] and p[s][t] > q[t])
            out |= {(lang, s, "pair", o.decode(), -v, i + 1) for i, (v, o) in enumerate(pairs)}
            out |= {(lang, s, "term", t.decode(), -v, i + 1) for i, (v, t) in enumerate(own[:10])}
    return out


@pytest.mark.parametrize("segment, readers, held, cells", [(1 << 18, 20_000_000, 1_000_000, 1 << 21), (7, 90, 60, 12)])
def test_sources_equal_a_plain_version(spark, monkeypatch, segment, readers, held, cells):
    for name, value in {"SEGMENT": segment, "WORDS_PER_READER": readers, "HELD": held, "CELLS": cells}.items():
        monkeypatch.setattr(divergence, name, value)
    rng = random.Random(8)
    words = ["the", "The", "ÉTÉ", "été", "don't", "a1b", "日本", "x_y", *(f"w{chr(97 + i)}" for i in range(25))]
    text = lambda: " ".join(rng.choice(words[rng.randint(0, 9):]) for _ in range(rng.randint(0, 40)))
    rows = [(rng.choice(["en", "en", "fr", None]), rng.choice(["a", "b", "c", "é", None, "Z"]), text())
            for _ in range(260)]
    rows += [("en", "blank", None), ("en", "digits", "123 456"), ("rare", "a", "one two"), ("rare", "b", "three"),
             ("alone", "a", "one"), ("fr", "a", "the " * 3000), *[("en", "a", "same row")] * 12]
    docs = spark.createDataFrame(rows, "lang string, source string, text string").selectExpr(
        "*", "1 AS term", "'x' AS ordinal").repartition(3)
    got = divergence.source_divergence(docs).collect()
    assert len(got) == len(set(got)) and set(map(tuple, got)) == _expected(rows)


def test_shares_of_huge_counts_are_exact():
    import numpy as np
    n, total, terms = 5 * 10**14, 8 * 10**14 + 7, 10**9
    assert divergence.shares(np.array([n]), total, terms)[0] == 1 + 10**9 * (n + 2) // (total + 2 * terms)


def test_empty_table(spark):
    empty = spark.createDataFrame([], "lang string, source string, text string")
    assert divergence.source_divergence(empty).count() == 0
