"""Heuristic quality rules, applied as a short-circuit cascade of column expressions.

A document is rejected as soon as one rule fires, so the order of the rules decides how
much work a corpus costs but never which documents survive. ``order_rules`` measures each
rule on a sample, its running time and the documents it rejects, and puts first the rules
that reject most per second among the documents still standing.

Words are runs of characters other than space and U+0009 to U+000D. A null text counts as
an empty one: no words, every measure zero, rejected for having too few words. Texts of any
length are read whole.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BREAKS = " \t\n\x0b\x0c\r"
SYMBOLS = "[#*$%&|<>]"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, also where lambdas inside ``body`` use it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def words(text: Column) -> Column:
    spaced = F.coalesce(text, F.lit(""))
    for character in BREAKS[1:]:
        spaced = F.replace(spaced, F.lit(character), F.lit(" "))
    return F.array_remove(F.split(spaced, " "), "")


def word_chars(word_list: Column) -> Column:
    """Code points in all words together."""
    return F.length(F.array_join(word_list, "")).cast("long")


def count_symbols(text: Column) -> Column:
    text = F.coalesce(text, F.lit(""))
    return (F.length(text) - F.length(F.regexp_replace(text, SYMBOLS, ""))).cast("long")


def count_lines(text: Column) -> Column:
    """Struct of ``repeated``, the lines with a word that equal an earlier one, and characters.

    ``chars`` counts those of all lines with a word, ``repeated_chars`` those of the repeated ones.
    """

    def chars(kept: Column) -> Column:
        return F.length(F.array_join(kept, "")).cast("long")

    lines = F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), lambda line: F.btrim(line, F.lit(BREAKS)) != "")
    return let(
        lines,
        lambda kept: F.struct(
            (F.size(kept) - F.size(F.array_distinct(kept))).cast("long").alias("repeated"),
            chars(kept).alias("chars"),
            (chars(kept) - chars(F.array_distinct(kept))).alias("repeated_chars"),
        ),
    )


def count_repeated_words(word_list: Column, width: int = 3) -> Column:
    """Words inside a window of ``width`` words that the text holds more than once.

    Each window becomes one number: its start in the low bits, as many as the word count
    needs, and a 64-bit hash in the rest. Sorting brings equal windows together without
    comparing every pair.
    """

    def count(kept: Column, bits: Column) -> Column:
        starts = F.slice(kept, 1, F.greatest(F.size(kept) - (width - 1), F.lit(0)))
        packed = F.transform(
            starts,
            lambda word, i: F.call_function(
                "shiftleft", F.xxhash64(word, *(F.get(kept, i + k) for k in range(1, width))), bits
            ).bitwiseOR(i.cast("long")),
        )
        return let(F.sort_array(packed), lambda windows: covered(windows, bits))

    def covered(windows: Column, bits: Column) -> Column:
        def equals(window: Column, other: Column) -> Column:
            return F.call_function("shiftrightunsigned", window.bitwiseXOR(other), bits) == 0

        repeated = F.filter(
            windows, lambda x, i: equals(x, F.get(windows, i + 1)) | equals(x, F.get(windows, i - 1))
        )
        low = F.call_function("shiftleft", F.lit(1).cast("long"), bits) - 1
        positions = F.transform(repeated, lambda x: F.array(*(x.bitwiseAND(low) + k for k in range(width))))
        return F.size(F.array_distinct(F.flatten(positions))).cast("long")

    return let(word_list, lambda kept: let(F.length(F.bin(F.size(kept).cast("long"))), lambda bits: count(kept, bits)))


@dataclass(frozen=True)
class Rule:
    """``rejects`` builds the condition from the text and its array of words."""

    name: str
    rejects: Callable[[Column, Column], Column]


def count_capitals(text: Column) -> Column:
    return F.length(F.regexp_replace(F.coalesce(text, F.lit("")), "[^\\p{Lu}]+", ""))


def fewer_words_than(least: int) -> Rule:
    return Rule("few_words", lambda text, word_list: F.size(word_list) < least)


#: A document needs this much running text.
BASE_RULES = (
    fewer_words_than(50),
    Rule("repeated_words", lambda text, word_list: 100 * count_repeated_words(word_list) > 50 * F.size(word_list)),
)
#: Signs of tables, markup, shouting and boilerplate.
STYLE_RULES = (
    Rule("symbols", lambda text, word_list: count_symbols(text) > 0.1 * F.size(word_list)),
    Rule("capitals", lambda text, word_list: count_capitals(text) > 0.3 * word_chars(word_list)),
    Rule("repeated_lines", lambda text, word_list: let(count_lines(text), lambda n: n["repeated_chars"] > 0.3 * n["chars"])),
    Rule("word_length", lambda text, word_list: ~word_chars(word_list).between(2 * F.size(word_list), 15 * F.size(word_list))),
)

#: For a corpus that keeps short texts, if there is nothing else against them.
CORPUS_RULES = (fewer_words_than(5), *BASE_RULES[1:], *STYLE_RULES)


def order_rules(texts: DataFrame, rules: tuple[Rule, ...], text: str = "text", sample_rows: int = 2000) -> list[Rule]:
    """The rules in the order that rejects most documents per second on a sample of about ``sample_rows``."""
    share = min(1.0, sample_rows / max(1, texts.count()))
    sample = texts.select(F.col(text).alias("text")).sample(share, seed=7)
    sample = sample.select("text", words(F.col("text")).alias("words")).persist()
    flags = {rule.name: F.coalesce(rule.rejects(F.col("text"), F.col("words")), F.lit(False)) for rule in rules}
    try:
        outcomes = sample.groupBy(*(flag.alias(name) for name, flag in flags.items())).count().collect()

        def seconds(flag: Column) -> float:
            started = time.perf_counter()
            sample.agg(F.count_if(flag)).collect()
            return time.perf_counter() - started

        idle = min(seconds(F.col("text").isNull()) for _ in range(3))
        cost = {name: max(min(seconds(flag) for _ in range(2)) - idle, 1e-3) for name, flag in flags.items()}
    finally:
        sample.unpersist()
    left, ordered = list(rules), []
    while left:
        best = max(left, key=lambda rule: sum(row["count"] for row in outcomes if row[rule.name]) / cost[rule.name])
        outcomes = [row for row in outcomes if not row[best.name]]
        left.remove(best)
        ordered.append(best)
    return ordered


def first_rejection(text: Column, word_list: Column, ordered: list[Rule]) -> Column:
    """Name of the first rule that rejects the document, null if none does; later rules aren't computed."""
    cascade = F
    for rule in ordered:
        cascade = cascade.when(rule.rejects(text, word_list), F.lit(rule.name))
    return cascade.otherwise(F.lit(None).cast("string")) if ordered else F.lit(None).cast("string")


def keep_good_documents(documents: DataFrame, text: str = "text", rules: tuple[Rule, ...] = CORPUS_RULES) -> DataFrame:
    """The documents that no rule rejects, with all their columns; repeated rows stay repeated."""
    ordered = order_rules(documents, rules, text)
    return documents.where(let(words(F.col(text)), lambda word_list: first_rejection(F.col(text), word_list, ordered)).isNull())


def quality_report(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Measures and verdict of every document.

    ``base_failed`` says that a base rule rejects it; the style rules run, in measured order,
    only on the others.
    """
    ordered = order_rules(documents, STYLE_RULES, text)
    measured = (
        documents.select(F.col(key).alias("doc_id"), F.col(text).alias("text"), words(F.col(text)).alias("words"))
        .withColumn("n_repeat_words", count_repeated_words(F.col("words")))
        .withColumn("n_words", F.size("words").cast("long"))
    )
    base_failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    verdict = F.when(base_failed, F.lit("base")).otherwise(first_rejection(F.col("text"), F.col("words"), ordered))
    return measured.select(
        "doc_id",
        "n_words",
        word_chars(F.col("words")).alias("word_chars"),
        count_symbols(F.col("text")).alias("n_symbols"),
        count_lines(F.col("text"))["repeated"].alias("n_dup_lines"),
        "n_repeat_words",
        base_failed.alias("base_failed"),
        verdict.isNull().alias("kept"),
    )
