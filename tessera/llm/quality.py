"""Quality rules: a threshold table over length, symbol, stop-word and line ratios.

The table is compiled into Spark column expressions, so no text leaves the
JVM and no row is shuffled. Words are runs of characters other than space,
tab, line feed, vertical tab, form feed and carriage return.

Defined results for odd rows: a null or blank text has no words and fails the
length rule; a language without a stop-word list, or an unknown one, passes the
stop-word rule with a null count; equal rows get equal verdicts; an empty table gives an empty
result. Every input column passes through; a column that shares a name with a
measure is replaced by the measure.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.sources.tables import read_table

BREAKS = r"[\x20\x09-\x0D]"
SYMBOLS = r"[^#*$%&|<>]+"
REPEAT_WIDTH = 5

#: Languages whose texts are held to the stop-word rule.
STOP_LANGUAGES = ("en", "de", "fr", "es")

#: Very frequent words of English, German, French and Spanish prose.
STOP_WORDS = (
    "the", "of", "and", "to", "a", "in", "is", "that", "for", "it", "was", "on", "with", "be", "as", "by", "are",
    "der", "die", "und", "den", "von", "zu", "das", "mit", "auf", "sich", "des", "ist", "im", "dem", "nicht", "ein",
    "de", "la", "le", "et", "les", "en", "un", "une", "du", "que", "est", "pour", "qui", "dans", "par", "pas",
    "el", "y", "los", "se", "del", "las", "por", "no", "con", "una", "su", "al",
)


@dataclass(frozen=True)
class Rule:
    """Texts pass while ``least <= measure <= most`` (either bound may be absent)."""

    name: str
    measure: str
    least: float | None = None
    most: float | None = None

    def passed(self) -> Column:
        value, ok = F.expr(self.measure), F.lit(True)
        if self.least is not None:
            ok = ok & (value >= self.least)
        if self.most is not None:
            ok = ok & (value <= self.most)
        return F.coalesce(ok, F.lit(True))


#: Limits that any text must meet, whatever the rule table says.
BASE_RULES = (
    Rule("too_short", "n_words", least=10),
    Rule("repeated_words", "100 * n_repeat_words - 20 * n_words", most=0),
)

#: Ratios are null, and their rules passed, where a text has no word. The last two allow a short
#: text one repeated line and twenty words without a stop word.
RULES = (
    Rule("word_length", "try_divide(word_chars, n_words)", least=2, most=20),
    Rule("symbols", "try_divide(n_symbols, n_words)", most=0.2),
    Rule("stop_words", "n_stop_words - 0.02 * (n_words - 20)", least=0),
    Rule("duplicate_lines", "n_dup_lines - 0.3 * n_lines", most=1),
)


def measure(docs: DataFrame, text: str = "text", lang: str | None = None) -> DataFrame:
    """Add the counts that the rules read to every row; ``lang`` names a column of language tags such as en or en-GB."""
    language = F.lit(None) if lang is None else F.lower(F.substring_index(F.col(lang).cast("string"), "-", 1))
    stop_words = [*STOP_WORDS, *map(str.capitalize, STOP_WORDS)]
    bare = F.btrim(F.coalesce(F.col(text), F.lit("")), F.lit(" \t\n\x0b\f\r"))
    lines = F.filter(F.split(F.coalesce(F.col(text), F.lit("")), "\n"),
                     lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    split = (docs
             .withColumn("_words", F.when(F.length(bare) == 0, F.array().cast("array<string>"))
                         .otherwise(F.split(bare, BREAKS + "+")))
             .withColumn("_lines", lines))
    counted = (split
               .withColumn("n_words", F.size("_words").cast("long"))
               .withColumn("word_chars", F.length(F.array_join("_words", "")).cast("long"))
               .withColumn("n_symbols", F.length(F.regexp_replace(
                   F.coalesce(F.col(text), F.lit("")), SYMBOLS, "")).cast("long"))
               .withColumn("n_lines", F.size("_lines").cast("long"))
               .withColumn("n_dup_lines", (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"))
               .withColumn("n_stop_words", F.when(language.isin(*STOP_LANGUAGES), F.size(F.filter(
                   "_words", lambda w: w.isin(*stop_words))).cast("long"))))
    # Each later step refers to its array more than once, so the planner keeps the steps apart and
    # computes each array once per row.
    last = F.size("_words") - REPEAT_WIDTH
    windows = F.when(last >= 0, F.transform(
        F.sequence(F.lit(0), last),
        lambda i: F.xxhash64(*(F.get("_words", i + k) for k in range(REPEAT_WIDTH)))))
    placed = F.when(F.size("_windows") > F.size(F.array_distinct("_windows")), F.sort_array(F.transform(
        "_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))))
    same = lambda x, at: F.coalesce(F.get("_placed", at)["h"] == x["h"], F.lit(False))
    starts = F.sort_array(F.transform(
        F.filter("_placed", lambda x, i: same(x, i - 1) | same(x, i + 1)), lambda x: x["i"]))
    width = F.lit(REPEAT_WIDTH)
    covered = F.aggregate(
        F.transform("_starts", lambda at, i: F.least(width, F.coalesce(F.get("_starts", i + 1) - at, width))),
        F.lit(0).cast("long"), lambda total, n: total + n)
    return (counted.withColumn("_windows", windows).withColumn("_placed", placed).withColumn("_starts", starts)
            .withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long"))
            .drop("_words", "_lines", "_windows", "_placed", "_starts"))


def judge(docs: DataFrame, rules: Sequence[Rule] = RULES, text: str = "text", lang: str | None = None) -> DataFrame:
    """Add the measures, ``base_failed``, ``failed_rules`` and the verdict ``kept``."""
    failed = F.filter(F.array(*(F.when(~r.passed(), F.lit(r.name)) for r in (*BASE_RULES, *rules))),
                      lambda name: name.isNotNull())
    return (measure(docs, text, lang)
            .withColumn("base_failed", ~(BASE_RULES[0].passed() & BASE_RULES[1].passed()))
            .withColumn("failed_rules", failed)
            .withColumn("kept", F.size("failed_rules") == 0))


def keep_good(docs: DataFrame, rules: Sequence[Rule] = RULES, text: str = "text") -> DataFrame:
    """The rows that pass every rule, with the columns they came with; ``lang``, if there, holds language tags."""
    others = [c for c in docs.columns if c != text]
    row = F.struct(F.lit(None), *(F.col(f"`{c}`") for c in others)).alias("_row")
    judged = judge(docs.select(row, F.col(text).alias("_text")), rules, "_text",
                   "_row.lang" if "lang" in others else None)
    # A generator, not a filter: a filter would be pushed below the measures and compute them twice.
    once, never = F.array(F.lit(True)), F.array().cast("array<boolean>")
    good = judged.select("_row", "_text", F.explode(F.when(F.col("kept"), once).otherwise(never)))
    return good.select(*(F.col("_text").alias(c) if c == text else F.col(f"_row.`{c}`") for c in docs.columns))


def quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """The measures and verdict of every document."""
    return judge(read_table(spark, root, "documents").select("doc_id", "text", "lang"), lang="lang").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "n_stop_words", "n_lines", "failed_rules")
