"""Find credentials in texts through a trigram index.

Each rule's regular expression is turned into a Boolean query over the
trigrams that any match must contain. Every batch of documents gets an
inverted index of the trigrams that occur in queries; intersecting and joining
its postings gives a rule's candidate documents, and only those are searched
with the expression itself. A rule without mandatory trigrams searches every
document. Batches are indexed where they are read, so no row is shuffled.

Defined results for odd rows: a null text is an empty one and has no spans;
equal rows get equal spans; an empty table gives an empty result. Positions
count code points, ends are exclusive.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from re import _constants as op
from re import _parser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.llm.words import in_batches
from tessera.session import ship_package
from tessera.sources.tables import read_table


@dataclass(frozen=True)
class SecretRule:
    """A kind of secret: matches of ``pattern`` whose ``group`` has ``least`` characters or more."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 0


BASE_KINDS = ("assign", "access", "hex")

#: Kinds in the order in which spans with the same start are listed.
RULES = (
    SecretRule("assign", r"(?ai:(password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?"
                         r"([A-Za-z0-9+/_.=-]+)", 2, 8),
    SecretRule("access", r"AKIA[A-Z0-9]+", 0, 16),
    SecretRule("hex", r"[0-9a-f]{32,}"),
    SecretRule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"),
    SecretRule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("google", r"AIza[A-Za-z0-9_-]{35}"),
    SecretRule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
)

ALL = ("all",)
_MOST_STRINGS = 64


def _required(strings: set[str]) -> tuple:
    """The query that holds in a text with one of the strings, upper and lower case alike."""
    either = []
    for s in strings:
        raw = s.encode().lower()
        grams = sorted({raw[i:i + 3] for i in range(len(raw) - 2)})
        if not grams:
            return ALL
        either.append(("and", *grams))
    return ("or", *either)


def _options(items: list) -> set[str] | None:
    """The characters of a class if there are few, else None."""
    out: set[str] = set()
    for kind, value in items:
        if kind is op.LITERAL:
            out.add(chr(value))
        elif kind is op.RANGE and value[1] - value[0] < 8:
            out.update(map(chr, range(value[0], value[1] + 1)))
        else:
            return None
    return out if len(out) <= 8 else None


def _analyse(tree) -> tuple[set[str] | None, tuple]:
    """All strings that a part of an expression can match (None: too many), and its trigram query."""
    queries, run, exact = [], {""}, True
    for kind, value in tree:
        strings, query = None, ALL
        if kind is op.LITERAL:
            strings = {chr(value)}
        elif kind is op.IN:
            strings = _options(value)
        elif kind is op.SUBPATTERN:
            strings, query = _analyse(value[-1])
        elif kind is op.BRANCH:
            parts = [_analyse(branch) for branch in value[1]]
            if all(s is not None for s, _ in parts):
                strings = set().union(*(s for s, _ in parts))
            else:
                query = ("or", *(q if s is None else _required(s) for s, q in parts))
        elif kind in (op.MAX_REPEAT, op.MIN_REPEAT, op.POSSESSIVE_REPEAT):
            least, most, body = value
            inner, inner_query = _analyse(body)
            if inner is not None and (least, most) in ((0, 1), (1, 1)):
                strings = inner | ({""} if least == 0 else set())
            elif least:
                query = inner_query if inner is None else _required(inner)
        elif kind is op.AT:
            strings = {""}
        if strings is not None and len(run) * len(strings) <= _MOST_STRINGS:
            run = {a + b for a in run for b in strings}
        else:
            queries += [_required(run), query if strings is None else _required(strings)]
            run, exact = {""}, False
    if exact:
        return run, _required(run)
    return None, ("and", *queries, _required(run))


def trigram_query(pattern: str) -> tuple:
    """The trigrams, joined by "and" and "or", that every match of ``pattern`` contains.

    ``ALL`` where there are none; trigrams are lower-case bytes.
    """
    def simple(query):
        if isinstance(query, bytes) or query == ALL:
            return query
        parts = list(dict.fromkeys(simple(q) for q in query[1:]))
        if query[0] == "or" and ALL in parts:
            return ALL
        parts = [p for p in parts if p != ALL]
        return ALL if not parts else parts[0] if len(parts) == 1 else (query[0], *parts)

    return simple(_analyse(_parser.parse(pattern))[1])


def _trigrams(query) -> set[bytes]:
    return {query} if isinstance(query, bytes) else set().union(
        *(_trigrams(q) for q in query[1:]))


class _Index:
    """Postings of the given trigrams over a batch of texts."""

    def __init__(self, texts: list[str], slots: np.ndarray, grams: list[bytes]):
        raw = [t.encode("utf-8", "surrogatepass").lower() for t in texts]
        ends = np.cumsum([len(r) + 1 for r in raw])
        joined = np.frombuffer(b"\0".join([*raw, b"\0\0"]), np.uint8).astype(np.uint32)
        slot = slots[joined[:-2] | joined[1:-1] << 8 | joined[2:] << 16]
        at = np.flatnonzero(slot)
        where = np.unique(slot[at].astype(np.int64) * len(texts) + np.searchsorted(ends, at, side="right"))
        cuts = np.searchsorted(where, np.arange(1, len(grams) + 2) * len(texts))
        self.postings = {g: where[cuts[i]:cuts[i + 1]] - (i + 1) * len(texts) for i, g in enumerate(grams)}
        self.everything = np.arange(len(texts))

    def find(self, query) -> np.ndarray:
        if query == ALL:
            return self.everything
        if isinstance(query, bytes):
            return self.postings[query]
        found = self.find(query[1])
        for part in query[2:]:
            found = (np.intersect1d if query[0] == "and" else np.union1d)(found, self.find(part))
        return found


class Scanner:
    """Finds the spans of all rules in batches of texts."""

    def __init__(self, rules: Sequence[SecretRule]):
        self.rules = [(r, re.compile(r.pattern), trigram_query(r.pattern)) for r in rules]
        self.grams = sorted(set().union(*(_trigrams(q) for *_, q in self.rules)))
        self.slots = np.zeros(1 << 24, np.uint16)
        for i, gram in enumerate(self.grams):
            self.slots[int.from_bytes(gram, "little")] = i + 1

    def scan(self, texts: list[str | None]) -> list[list[tuple[str, int, int]]]:
        """(kind, start, end) of each text's matches, by start and then in rule order."""
        texts = [t or "" for t in texts]
        index = _Index(texts, self.slots, self.grams)
        found: list[list] = [[] for _ in texts]
        for place, (rule, pattern, query) in enumerate(self.rules):
            for i in index.find(query):
                found[i] += ((m.start(), place, rule.kind, m.end()) for m in pattern.finditer(texts[i])
                             if len(m[rule.group]) >= rule.least)
        return [[(kind, start, end) for start, _, kind, end in sorted(f)] for f in found]


def find_secrets(docs: DataFrame, rules: Sequence[SecretRule] = RULES) -> DataFrame:
    """doc_id and the secrets of each text: array of (kind, start, stop)."""
    ship_package(docs.sparkSession)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = Scanner(rules)
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("stop", pa.int64())]))
        for table in in_batches(batches):
            spans = [[dict(zip(("kind", "start", "stop"), s)) for s in f]
                     for f in scanner.scan(table["text"].to_pylist())]
            yield pa.RecordBatch.from_arrays(
                [table["doc_id"].combine_chunks(), pa.array(spans, kind)], ["doc_id", "secrets"])

    return docs.select("doc_id", "text").mapInArrow(
        scan, "doc_id long, secrets array<struct<kind: string, start: long, stop: long>>")


def mask(text: str | None, spans: list[tuple[str, int, int]]) -> str | None:
    """The text with each secret replaced by its kind; of overlapping ones the first names it."""
    if not spans:
        return text
    out, at = [], 0
    for kind, start, end in spans:
        if start >= at:
            out += [text[at:start], f"[{kind}]"]
        at = max(at, end)
    return "".join([*out, text[at:]])


def mask_secrets(docs: DataFrame, rules: Sequence[SecretRule] = RULES) -> DataFrame:
    """All rows and columns, with secrets in ``text`` masked and ``n_chars``, if there, brought up to date."""
    ship_package(docs.sparkSession)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = Scanner(rules)
        for table in in_batches(batches):
            texts = table["text"].to_pylist()
            masked = [mask(t, s) for t, s in zip(texts, scanner.scan(texts))]
            new = {"text": masked}
            if "n_chars" in table.column_names:
                new["n_chars"] = [n if a is b else len(b) for a, b, n in zip(
                    texts, masked, table["n_chars"].to_pylist())]
            for name, values in new.items():
                at = table.column_names.index(name)
                table = table.set_column(at, name, pa.array(values, table.schema.field(name).type))
            yield from table.to_batches()

    return docs.mapInArrow(scan, T.StructType([T.StructField(f.name, f.dataType) for f in docs.schema]))


def secret_scan(spark: SparkSession, root: str) -> DataFrame:
    """Per document, how many secrets of the base kinds it holds and where all its secrets lie."""
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["stop"].cast("string"))), ",")
    base = F.filter("secrets", lambda s: s["kind"].isin(*BASE_KINDS))
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return find_secrets(read_table(spark, root, "documents")).select(
        "doc_id", *map(count, BASE_KINDS), F.sha2(listed(base), 256).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"))
